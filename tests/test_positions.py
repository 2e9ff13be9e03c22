"""Broadcast typing, validation, deduplication, thinning and samples on small built rows."""

import datetime as dt

import pandas as pd
from pyspark.sql import functions as F

from fathomline.operators import positions as pos
from fathomline.operators.ranking import global_rank, half_even_quotient

FIELDS = pos.RAW_POSITION_FIELDS


def raw_rows(spark, rows):
    """rows: (row_id, mmsi, time, lon, lat) plus optional extra field dict."""
    out = []
    for r in rows:
        extra = r[5] if len(r) > 5 else {}
        rec = {f: None for f in FIELDS}
        rec.update({"mmsi": r[1], "base_date_time": r[2], "longitude": r[3], "latitude": r[4]})
        rec.update(extra)
        out.append((r[0], *[rec[f] for f in FIELDS]))
    schema = "row_id bigint, " + ", ".join(f"{f} string" for f in FIELDS)
    return spark.createDataFrame(out, schema)


def test_three_row_counters(spark):
    raw = raw_rows(spark, [
        (0, "001234567", "2025-01-08 00:00:00", "-122.4", "47.6"),
        (1, "001234567", "2025-01-08 00:00:00", "-122.4", "47.6"),
        (2, "001234568", "2025-01-08 00:01:00", "181", "47.7"),
    ])
    q = pos.position_quality(raw).first()
    assert (q.raw_rows, q.kept_rows, q.duplicate_observations, q.invalid_coordinates) == (3, 1, 1, 1)
    assert q.blank_counts["imo"] == 3
    assert pos.position_extent(pos.clean_positions(raw)).first().distinct_vessels == 1
    assert [r.row_id for r in pos.clean_positions(raw).collect()] == [0]


def test_typing_trims_parses_and_keeps_every_row(spark):
    # Made-up broadcasts with deliberately dirty fields (padding, bad numbers, impossible times).
    raw = raw_rows(spark, [
        (0, " 000000001\t", "2025-03-01T10:00:00Z", " 4.5", "52.1", {"vessel_type": "70.0", "sog": "1d",
                                                                     "vessel_name": "  NAME@@ "}),
        (1, "   ", "12:00:00", "NaN", "90", {"vessel_type": "70.5", "heading": "511"}),
        (2, None, "2025-03-32T25:61:00", "-180", None),
    ])
    rows = {r.row_id: r for r in pos.canonicalize_positions(raw).collect()}
    assert len(rows) == 3
    assert rows[0].mmsi == "000000001" and rows[0].vessel_type == 70 and rows[0].speed_knots is None
    assert rows[0].longitude == 4.5 and rows[0].vessel_name == "NAME@@"
    assert rows[0].timestamp == dt.datetime(2025, 3, 1, 10, 0)
    assert rows[1].mmsi is None and rows[1].timestamp is None and rows[1].longitude is None
    assert rows[1].vessel_type is None and rows[1].heading_deg == 511.0 and rows[1].latitude == 90.0
    assert rows[2].timestamp is None and rows[2].longitude == -180.0
    assert [r.row_id for r in pos.filter_valid_positions(raw).collect()] == [0]


def test_mixed_timestamp_formats(spark):
    raw = raw_rows(spark, [
        (0, "1", "2025-03-01T10:20:30", "0", "0"), (1, "1", "2025-03-01 10:20:30", "0", "0"),
        (2, "1", "2025-03-01T10:20:30Z", "0", "0"), (3, "1", "2025-03-01T12:20:30+02:00", "0", "0"),
    ])
    out = pos.normalize_timestamps(raw).collect()
    assert {r.timestamp_text for r in out} == {"2025-03-01T10:20:30Z"}


def test_dedup_keeps_smallest_row_id_across_payloads(spark):
    raw = raw_rows(spark, [
        (5, "1", "2025-03-01T00:00:00", "1.0", "2.0", {"sog": "3"}),
        (2, "1", "2025-03-01T00:00:00", "1.00", "2.0", {"sog": "4"}),
        (9, "1", "2025-03-01T00:00:00", "1.0", "2.0"),
        (7, "2", "2025-03-01T00:00:00", "1.0", "2.0"),
    ])
    d = {r.mmsi: (r.row_id, r.copies) for r in pos.dedup_positions(raw).collect()}
    assert d == {"1": (2, 3), "2": (7, 1)}
    kept = {r.row_id: r.speed_knots for r in pos.clean_positions(raw).collect()}
    assert kept == {2: 4.0, 7: None}


def test_thin_by_cell_negative_edges(spark):
    raw = raw_rows(spark, [
        (0, "1", "2025-03-01T00:10:00", "-0.3", "0.5"),
        (1, "1", "2025-03-01T00:05:00", "-0.1", "0.9"),
        (2, "1", "2025-03-01T00:05:00", "-0.2", "0.6"),
        (3, "1", "2025-03-01T01:00:00", "-0.2", "0.6"),
    ])
    b = {r.row_id: (r.lat_cell, r.lon_cell) for r in pos.spacetime_bucket(raw).collect()}
    assert b[0] == (1, -1)
    kept = sorted(r.row_id for r in pos.thin_by_cell(raw).collect())
    assert kept == [2, 3]


def test_evenly_spaced_ranks_round_half_even():
    assert [half_even_quotient(i * 5, 2) for i in range(3)] == [0, 2, 5]
    assert half_even_quotient(1, 2) == 0 and half_even_quotient(3, 2) == 2


def test_evenly_spaced_sample_n6_k3(spark):
    rows = [(i, "000000001", f"2025-03-01T0{i}:00:00", str(float(i)), "1.0") for i in range(6)]
    out = pos.evenly_spaced_sample(raw_rows(spark, rows), k=3).orderBy("sample_pos").collect()
    assert [r["rank"] for r in out] == [0, 2, 5]
    assert pos.evenly_spaced_sample(raw_rows(spark, rows), k=10).count() == 6


def test_global_rank_matches_pandas(spark):
    pdf = pd.DataFrame({"k": [3, 1, 1, 2, 9, 9, 9, 0] * 50, "id": range(400)})
    ranked = global_rank(spark.createDataFrame(pdf), ["k", "id"], partitions=5).toPandas()
    expect = pdf.sort_values(["k", "id"]).reset_index(drop=True)
    expect["rank"] = range(len(expect))
    got = ranked.sort_values("rank").reset_index(drop=True)
    assert (got["id"].to_numpy() == expect["id"].to_numpy()).all()


def test_head_valid_sample_keeps_raw_text(spark):
    raw = raw_rows(spark, [
        (3, " 1 ", "2025-03-01T00:00:00", " 1.0", "2.0"),
        (1, "1", "2025-03-01T00:00:00", "1.0", "95"),
        (2, "1", "2025-03-01T00:00:00", "1.0", "2.0"),
    ])
    out = pos.head_valid_sample(raw, 1).collect()
    assert [(r.row_id, r.mmsi) for r in out] == [(2, "1")]
    out = pos.head_valid_sample(raw, 5).orderBy("row_id").collect()
    assert [r.longitude for r in out] == ["1.0", " 1.0"] and out[1].mmsi == "1"


def test_clean_positions_plan_has_no_window_over_everything(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/ais_broadcasts.parquet")
    plan = pos.clean_positions(raw)._jdf.queryExecution().executedPlan().toString()
    assert "Window" not in plan and "BroadcastNestedLoopJoin" not in plan and "PythonUDF" not in plan
    assert F is not None


def test_every_field_is_read_once(spark):
    # Repeated readings make the typing step too large to compile, which slows it many times over.
    raw = raw_rows(spark, [(1, "1", "2025-01-01", "1", "1")])
    for typed in (pos.canonicalize_positions(raw), pos.clean_positions(raw)):
        plan = typed._jdf.queryExecution().optimizedPlan().toString()
        assert plan.count("try_cast(") == len(pos.DOUBLE_FIELDS) + len(pos.INT_FIELDS) + 1


def test_quality_counters_type_every_broadcast_once(spark):
    raw = raw_rows(spark, [
        (0, "1", "2025-01-01", "1", "1"), (1, "1", "2025-01-01", "1.0", "1"), (2, "1", "never", "1", "95"), (3, "", "2025-01-01", None, "1"),
    ])
    counters = pos.position_quality(raw)
    # Two coordinates and the time.
    assert counters._jdf.queryExecution().optimizedPlan().toString().count("try_cast(") == 3
    got = counters.first()
    assert (got.raw_rows, got.kept_rows, got.duplicate_observations) == (4, 1, 1)
    assert (got.invalid_timestamps, got.missing_coordinates, got.invalid_coordinates) == (1, 1, 1)
    assert got.blank_counts["mmsi"] == 1 and got.blank_counts["longitude"] == 1
    empty = pos.position_quality(raw.limit(0)).first()
    assert (empty.raw_rows, empty.kept_rows, empty.invalid_timestamps, empty.duplicate_observations) == (0, 0, 0, 0)
