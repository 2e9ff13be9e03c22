"""Jobs that write: clean tables, reports, archives and the position stream.

Each job takes its input folder and an output folder. The ``*_query``
functions run a job into a fresh folder under the shared checkpoint root and
return what it wrote, read back, so the written result can be inspected like
any other query.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.geo import half_degree_cell
from ..functions.units import MARINE_COLUMNS, MARINE_VARIABLES, STANDARD_UNITS
from ..operators import catalog, decisions, enrichment, fuel, fuel_quality, identity, marine, model, positions, runs, search, stays
from ..operators.spacetime_join import MATCHED
from ..session import cut_lineage, read_table, scratch_path, table_path
from ..sources import archive, sinks
from ..streaming.latest import read_latest_positions, start_latest_positions
from ..streaming.positions import read_counters, start_position_stream
from . import queries


# Units of the fuel data; the source does not state those of distance, fuel and CO2.
UNCONFIRMED = "unconfirmed"
FUEL_UNITS = {
    "distance": UNCONFIRMED, "fuel_consumption": UNCONFIRMED, "co2_emissions": UNCONFIRMED, "engine_efficiency": "%",
    "distance_per_efficiency": "distance unit / %", "efficiency_inverse": "1 / %", "month_number": "month of the year",
}


def clean_fuel_job(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Clean fuel table (CSV and Parquet) plus quality, distribution and mapping reports."""
    raw = read_table(spark, base, "fuel_logs")
    fuel.check_required(raw)
    typed = fuel.with_invalid_reason(fuel.typed_fuel(raw)).persist()
    try:
        clean = typed.where(F.col("invalid_reason").isNull()).drop("invalid_reason")
        paths = sinks.write_clean(clean, out, "fuel_clean")
        reports = {
            "fuel_quality": fuel_quality.fuel_quality_report(raw),
            "missing_profile": fuel_quality.missing_profile(typed),
            "category_counts": fuel_quality.category_counts(clean),
            "numeric_summary": fuel_quality.numeric_summary(clean),
            "canonical_fields": fuel.canonical_field_report(spark),
            "schema": sinks.schema_report(clean, FUEL_UNITS),
            "required_columns": fuel.require_columns(raw),
        }
        paths.update(sinks.write_reports(reports, out, sinks.input_provenance(raw)))
    finally:
        typed.unpersist()
    return paths


def clean_positions_job(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Clean positions as Parquet partitioned by UTC date, with counters, extent and schema."""
    raw = read_table(spark, base, "ais_broadcasts")
    clean = positions.clean_positions(raw).withColumn("date", F.to_date("timestamp"))
    path = f"{out.rstrip('/')}/positions_clean.parquet"
    # Rows of one date meet in few tasks, busy dates in several, so each date gets few files.
    clean.hint("rebalance", "date").write.mode("overwrite").partitionBy("date").parquet(path)
    written = spark.read.parquet(path).drop("date")
    reports = {
        "position_quality": positions.position_quality(raw),
        "position_extent": positions.position_extent(written),
        "schema": sinks.schema_report(written, positions.POSITION_UNITS),
    }
    paths = {"parquet": path}
    paths.update(sinks.write_reports(reports, out, sinks.input_provenance(raw)))
    return paths


def _keep_payloads(spark: SparkSession, base: str, path: str) -> str:
    """Append all landed response bodies to the archive at ``path``; those already there are left as they are."""
    tables = (read_table(spark, base, name) for name in ("marine_forecasts", "marine_archive", "identity_responses"))
    archive.append_to_archive(archive.landed_payloads(*tables), path)
    return path


def clean_marine_job(spark: SparkSession, base: str, out: str, archive_path: str | None = None) -> dict[str, str]:
    """Clean hourly sea state, quarantined rejects, quality, schema and unit-conversion reports.

    Landed bodies are kept unedited under ``archive_path``, by default in the output folder.
    """
    raw = read_table(spark, base, "marine_forecasts")
    kept = _keep_payloads(spark, base, archive_path or f"{out.rstrip('/')}/payload_archive")
    clean = marine.clean_marine(raw)
    paths = {"payloads": kept, **sinks.write_clean(clean, out, "marine_clean")}
    rejects = marine.rejected_responses(raw)
    rpath = f"{out.rstrip('/')}/marine_rejected.parquet"
    rejects.write.mode("overwrite").parquet(rpath)
    paths["rejected"] = rpath
    paths.update(sinks.write_reports({
        "marine_quality": marine.marine_quality(raw), "unit_conversion_log": marine.unit_conversion_log(raw),
        "schema": sinks.schema_report(clean, {MARINE_COLUMNS[v]: STANDARD_UNITS.get(v) for v in MARINE_VARIABLES}),
    }, out, sinks.input_provenance(raw)))
    return paths


def clean_identity_job(spark: SparkSession, base: str, out: str, archive_path: str | None = None) -> dict[str, str]:
    """Identity table (CSV and Parquet), per-page quality, schema and the mapping of source fields.

    Landed pages are kept unedited under ``archive_path``, by default in the output folder.
    """
    raw = read_table(spark, base, "identity_responses")
    ids = identity.clean_identity(raw).persist()
    try:
        kept = _keep_payloads(spark, base, archive_path or f"{out.rstrip('/')}/payload_archive")
        paths = {"payloads": kept, **sinks.write_clean(ids, out, "identity_clean")}
        paths.update(sinks.write_reports({
            "identity_quality": identity.identity_quality(raw, ids),
            "canonical_fields": identity.canonical_field_report(spark), "schema": sinks.schema_report(ids, {"speed_knots": "kn"}),
        }, out, sinks.input_provenance(raw)))
    finally:
        ids.unpersist()
    return paths


def modeling_job(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Feature table with data dictionary, profile, option domains and key-overlap counts."""
    raw = read_table(spark, base, "fuel_logs")
    fuel.check_required(raw)
    feats = model.modeling_dataset(raw)
    paths = sinks.write_clean(feats, out, "modeling_dataset")
    training = model.training_rows(feats)
    dictionary = spark.createDataFrame(
        [(c, "feature" if c in ("distance_per_efficiency", "efficiency_inverse", "month_number") else
          ("target" if c in model.TARGETS else ("key" if c == "record_id" else "input")), FUEL_UNITS.get(c),
          catalog.FEATURE_MEANINGS[c]) for c in feats.columns], "column_name string, role string, unit string, meaning string")
    paths.update(sinks.write_reports({
        "data_dictionary": dictionary,
        "missing_profile": fuel_quality.missing_profile(feats.select("record_id", *fuel.FUEL_COLUMNS)),
        "numeric_summary": fuel_quality.numeric_summary(feats),
        "option_domains": model.option_domains(training),
        "key_overlap": queries.key_overlap(spark, base),
    }, out, sinks.input_provenance(raw)))
    return paths


def marine_coverage_job(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Coverage of every forecast request; writes where positions lack sea state, by UTC date and half-degree cell."""
    matched = cut_lineage(queries.sea_state_for_positions(spark, base).select("timestamp", "latitude", "longitude", "match_status"))
    missing = matched.filter(F.col("match_status") != MATCHED).groupBy(
        F.to_date("timestamp").alias("date"), half_degree_cell(F.col("latitude")).alias("lat_cell"),
        half_degree_cell(F.col("longitude")).alias("lon_cell")).agg(F.count("*").alias("positions"))
    missing.write.parquet(f"{out.rstrip('/')}/positions_without_sea_state.parquet")
    return marine.request_coverage(matched, read_table(spark, base, "marine_forecasts"))


def voyage_sea_states_job(spark: SparkSession, base: str, out: str) -> str:
    """Write the table of voyages between two stays, with the waves met; returns its path."""
    tracks = positions.clean_positions(read_table(spark, base, "voyage_broadcasts"), queries.TRACK_COLUMNS)
    voyages = stays.voyage_sea_states(cut_lineage(tracks), marine.clean_marine(read_table(spark, base, "voyage_forecasts")))
    return sinks.write_clean(voyages, out, "voyages", formats=("parquet",))["parquet"]


# ---------------------------------------------------------------- query forms

def voyage_sea_states(spark: SparkSession, base: str) -> DataFrame:
    """The written table of voyages."""
    return spark.read.parquet(voyage_sea_states_job(spark, base, scratch_path(spark, "voyages")))


def marine_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Per forecast request, the share of positions in its reach that found a sea-state row."""
    return marine_coverage_job(spark, base, scratch_path(spark, "marine-coverage"))


def write_clean(spark: SparkSession, base: str) -> DataFrame:
    """Write the four clean tables to a fresh folder; list what was written with row counts."""
    out = scratch_path(spark, "clean-tables")
    rows = []
    for name, p in clean_fuel_job(spark, base, out).items():
        if name in ("csv", "parquet"):
            rows.append(("fuel", name, p))
    rows.append(("positions", "parquet", clean_positions_job(spark, base, out)["parquet"]))
    for name, p in clean_marine_job(spark, base, out).items():
        if name in ("csv", "parquet"):
            rows.append(("marine", name, p))
    for name, p in clean_identity_job(spark, base, out).items():
        if name in ("csv", "parquet"):
            rows.append(("identity", name, p))
    counted = []
    for table, fmt, p in rows:
        reader = spark.read.option("header", True).csv(p) if fmt == "csv" else spark.read.parquet(p)
        counted.append((table, fmt, p, reader.count()))
    return spark.createDataFrame(counted, "table_name string, format string, path string, rows bigint")


def write_reports(spark: SparkSession, base: str) -> DataFrame:
    """Write every cleaning job's reports; list each report with its rows and its sources."""
    out = scratch_path(spark, "reports")
    paths = {}
    for job in (clean_fuel_job, clean_positions_job, clean_marine_job, clean_identity_job, modeling_job):
        sub = f"{out}/{job.__name__}"
        for name, p in job(spark, base, sub).items():
            if "/reports/" in p:
                paths[f"{job.__name__}/{name}"] = p
    rows = [(name, p, spark.read.json(p).count()) for name, p in sorted(paths.items())]
    return spark.createDataFrame(rows, "report string, path string, rows bigint")


def archive_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Append every landed response to a fresh archive (twice: the rerun adds nothing) and read it back."""
    path = scratch_path(spark, "payload-archive")
    landed = archive.landed_payloads(read_table(spark, base, "marine_forecasts"),
                                     read_table(spark, base, "marine_archive"),
                                     read_table(spark, base, "identity_responses"))
    archive.append_to_archive(landed, path)
    archive.append_to_archive(landed, path)
    return spark.read.parquet(path).select(*archive.ARCHIVE_COLUMNS)


def _stream_source(spark: SparkSession, path: str) -> str:
    """A folder streams as is; a single file becomes a glob matching only itself."""
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = jp.getFileSystem(spark._jsc.hadoopConfiguration())
    if fs.getFileStatus(jp).isFile():
        return path[:-1] + "[" + path[-1] + "]"
    return path


def _run_stream(spark: SparkSession, base: str, lateness: str | None = None):
    table = table_path(base, "ais_broadcasts")
    schema = spark.read.parquet(table).schema
    source = _stream_source(spark, table)
    root = scratch_path(spark, "position-stream")
    job = start_position_stream(spark, source, schema, f"{root}/sink", f"{root}/counters", f"{root}/checkpoint",
                                lateness=lateness, available_now=True)
    job.await_all()
    job.stop()
    return job


def stream_positions(spark: SparkSession, base: str) -> DataFrame:
    """Broadcasts cleaned and deduplicated by the streaming job, read back from its Parquet sink."""
    job = _run_stream(spark, base)
    return spark.read.parquet(job.sink).select(*positions.POSITION_COLUMNS)


def stream_position_counters(spark: SparkSession, base: str) -> DataFrame:
    """The streaming job's running counters after the whole table has arrived."""
    job = _run_stream(spark, base)
    return read_counters(spark, job.counters, job.sink)


def stream_latest_positions(spark: SparkSession, base: str) -> DataFrame:
    """Every vessel's latest position and number of broadcasts after the whole table has arrived as a stream."""
    table, root = table_path(base, "ais_broadcasts"), scratch_path(spark, "latest-positions")
    landing = spark.readStream.schema(spark.read.parquet(table).schema).parquet(_stream_source(spark, table))
    start_latest_positions(landing, f"{root}/table", f"{root}/checkpoint", available_now=True).awaitTermination()
    return read_latest_positions(spark, f"{root}/table")


def query_points_job(spark: SparkSession, base: str, out: str, k: int = 200) -> dict[str, str]:
    """Write the sampled query points and a report of valid rows, points, vessels and ranges."""
    raw = read_table(spark, base, "ais_broadcasts")
    pts = positions.query_points(raw, k)
    paths = sinks.write_clean(pts, out, "query_points")
    written = spark.read.parquet(paths["parquet"])
    report = positions.position_extent(written).withColumn(
        "valid_rows", F.lit(positions.filter_valid_positions(raw).count())
    ).withColumn("point_count", F.lit(written.count()))
    paths.update(sinks.write_reports({"query_points_summary": report}, out, sinks.input_provenance(raw)))
    return paths


def sea_state_job(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write every clean position with its nearest sea-state row and the match details."""
    matched = queries.sea_state_for_positions(spark, base)
    path = f"{out.rstrip('/')}/positions_sea_state.parquet"
    matched.write.mode("overwrite").parquet(path)
    return {"parquet": path}


def enrichment_job(spark: SparkSession, base: str, out: str, batch_size: int = 50) -> dict[str, str]:
    """Write the pending request batches and the enriched points; rerun when new responses land."""
    pts = queries.clean_positions(spark, base, queries.POINT_COLUMNS)
    archive_df = read_table(spark, base, "marine_archive")
    pending = f"{out.rstrip('/')}/pending_requests.parquet"
    enrichment.pending_requests(pts, archive_df, batch_size).write.mode("overwrite").parquet(pending)
    enriched = f"{out.rstrip('/')}/enriched_points.parquet"
    enrichment.enrich_points(pts, archive_df).write.mode("overwrite").parquet(enriched)
    return {"pending": pending, "enriched": enriched}


def recommend_job(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Fit once, decide every context, and write decisions with the model they came from."""
    dm = queries.decision_model(spark, base)
    contexts = read_table(spark, base, "operating_contexts")
    path = f"{out.rstrip('/')}/decisions.parquet"
    decisions.recommend(contexts, dm).write.mode("overwrite").parquet(path)
    model_dir = f"{out.rstrip('/')}/model"
    paths = {"decisions": path}
    paths.update(sinks.write_reports({
        "coefficients": dm.fit.as_dataframe(spark), "fit_summary": dm.fit.summary(spark),
        "scales": spark.createDataFrame([(dm.fuel_scale, dm.co2_scale)], "fuel_scale double, co2_scale double"),
        "route_medians": dm.routes.select("route_id", F.col("distance").alias("median_distance")),
    }, model_dir, sinks.input_provenance(read_table(spark, base, "fuel_logs"))))
    return paths


def compare_optimizers_job(spark: SparkSession, base: str, out: str, seeds=None, population: int = 30,
                           iterations: int = 50) -> dict[str, str]:
    """Run both searches, write run records (with runtime), histories and the comparison tables.

    The comparison tables use objective and prediction columns only; runtime
    stays in the run records.
    """
    seeds = seeds or search.DEFAULT_SEEDS
    dm = queries.decision_model(spark, base)
    runs_df, choices = search.runs_table(read_table(spark, base, "operating_contexts"), dm, seeds), search.Choices.of(dm)
    root = out.rstrip("/")
    records, histories = None, None
    for opt in search.OPTIMIZERS:
        started = time.perf_counter()
        final = cut_lineage(search.run_search(runs_df, opt, choices, population, iterations))
        n = final.count()
        per_run = (time.perf_counter() - started) / max(n, 1)
        rec = search.run_records(final, dm).withColumn("runtime_seconds", F.lit(per_run))
        hist = search.convergence(final)
        records = rec if records is None else records.unionByName(rec)
        histories = hist if histories is None else histories.unionByName(hist)
    paths = {"run_records": f"{root}/run_records.parquet", "convergence": f"{root}/convergence.parquet"}
    records.write.mode("overwrite").parquet(paths["run_records"])
    histories.write.mode("overwrite").parquet(paths["convergence"])
    written = spark.read.parquet(paths["run_records"]).drop("runtime_seconds").withColumn(
        "runtime_seconds", F.lit(None).cast("double"))
    for name, df in (("optimizer_summary", runs.optimizer_summary(written)),
                     ("paired_difference", runs.paired_difference(written)),
                     ("improvement_percent", runs.improvement_percent(written))):
        paths[name] = f"{root}/{name}.parquet"
        df.write.mode("overwrite").parquet(paths[name])
    return paths


def catalog_job(spark: SparkSession, base: str, out: str) -> dict[str, str]:
    """Write the five cleaned tables, their columns' meanings in the schema, and a catalog of them beside them.

    The catalog counts rows and missing values in the written tables, so nothing is cleaned twice.
    """
    paths = {}
    for name in catalog.MEANINGS:
        paths[name] = f"{out.rstrip('/')}/{name}.parquet"
        catalog.with_meanings(getattr(queries, name)(spark, base), name).write.mode("overwrite").parquet(paths[name])
    described = catalog.catalog_of({name: spark.read.parquet(path) for name, path in paths.items()})
    paths["data_catalog"] = f"{out.rstrip('/')}/data_catalog.parquet"
    described.coalesce(1).write.mode("overwrite").parquet(paths["data_catalog"])
    return paths


def data_catalog(spark: SparkSession, base: str) -> DataFrame:
    """Type, unit, role, meaning and missing values of every column of the cleaned tables, as written beside them."""
    return spark.read.parquet(catalog_job(spark, base, scratch_path(spark, "catalog"))["data_catalog"])
