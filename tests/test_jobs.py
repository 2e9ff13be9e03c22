"""Every writing job runs end to end on the smallest landed tables and leaves readable output."""

import pytest

from fathomline.plans import jobs

JOBS = [jobs.clean_fuel_job, jobs.clean_positions_job, jobs.clean_marine_job, jobs.clean_identity_job,
        jobs.modeling_job, jobs.query_points_job, jobs.sea_state_job, jobs.enrichment_job, jobs.recommend_job]


@pytest.mark.parametrize("job", JOBS, ids=[j.__name__ for j in JOBS])
def test_job_writes_readable_output(spark, data_root, tmp_path, job):
    paths = job(spark, f"{data_root}/sf0.001", str(tmp_path / "out"))
    assert paths
    for name, p in paths.items():
        if p.endswith(".parquet"):
            spark.read.parquet(p).schema
        elif "/reports/" in p:
            assert spark.read.json(p).count() >= 1, name


def test_compare_optimizers_job(spark, data_root, tmp_path):
    paths = jobs.compare_optimizers_job(spark, f"{data_root}/sf0.001", str(tmp_path / "cmp"), seeds=[11, 22],
                                        population=8, iterations=3)
    rec = spark.read.parquet(paths["run_records"])
    hist = spark.read.parquet(paths["convergence"])
    assert rec.count() * 3 == hist.count()
    summary = spark.read.parquet(paths["optimizer_summary"])
    assert summary.where("mean_runtime_seconds IS NOT NULL").count() == 0


def test_positions_written_partitioned_by_date(spark, data_root, tmp_path):
    import os

    paths = jobs.clean_positions_job(spark, f"{data_root}/sf0.001", str(tmp_path / "pos"))
    parts = [d for d in os.listdir(paths["parquet"]) if d.startswith("date=")]
    assert parts and all(len(d) == len("date=2025-03-01") for d in parts)
    back = spark.read.parquet(paths["parquet"])
    assert back.where("to_date(timestamp) <> date").count() == 0


def test_jobs_keep_payloads_and_describe_their_tables(spark, data_root, tmp_path):
    base = f"{data_root}/sf0.001"
    for job in (jobs.clean_marine_job, jobs.clean_identity_job):
        paths = job(spark, base, str(tmp_path / job.__name__))
        landed = spark.read.parquet(f"{base}/identity_responses.parquet").select("response_id", "body")
        kept = spark.read.parquet(paths["payloads"]).filter("endpoint = 'identity'").select("response_id", "payload")
        assert landed.exceptAll(kept).isEmpty() and kept.exceptAll(landed).isEmpty()
        assert spark.read.json(paths["schema"]).count() > 5
    mapping = spark.read.json(paths["canonical_fields"]).filter("canonical_field = 'flag'").orderBy("priority")
    assert [r["source_field"] for r in mapping.collect()] == ["registryInfo[0].flag", "selfReportedInfo.flag", "entry.flag"]
    dictionary = {r["column_name"]: r for r in spark.read.json(
        jobs.modeling_job(spark, base, str(tmp_path / "model"))["data_dictionary"]).collect()}
    assert dictionary["co2_emissions"]["unit"] == "unconfirmed" and dictionary["engine_efficiency"]["unit"] == "%"
    assert all(r["meaning"] for r in dictionary.values())
