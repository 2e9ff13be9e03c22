"""Odd values that must not turn into plausible numbers. All bodies and positions are made up for the tests."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from fathomline.functions.text import normalized_names
from fathomline.functions.units import MARINE_VARIABLES
from fathomline.operators import decisions, fleet, identity, marine
from fathomline.plans import queries as q
from fathomline.session import use_utc


def forecast(spark, body):
    day = dt.date(2025, 3, 1)
    row = (1, 0.0, 0.0, day, day, "UTC", list(MARINE_VARIABLES), dt.datetime(2025, 3, 2), body)
    return spark.createDataFrame([row], (
        "response_id long, latitude double, longitude double, start_date date, end_date date, timezone string, "
        "variables array<string>, landed_at timestamp, body string"))


def test_only_numbers_become_measures(spark):
    cells = [1.5, True, "1d", "NaN", "Infinity", "2.5", None, {"a": 1}, -0.25]
    hourly = {"time": [f"2025-03-01T{h:02d}:00" for h in range(len(cells))], **{v: cells for v in MARINE_VARIABLES}}
    rows = marine.explode_marine(forecast(spark, json.dumps({"latitude": 1, "longitude": 2, "hourly": hourly})))
    found = [r["wave_height"] for r in rows.orderBy("time_index").collect()]
    assert found == [1.5, None, None, None, None, 2.5, None, None, -0.25]


def test_a_repeated_key_does_not_reject_a_response(spark):
    use_utc(spark)
    hourly = {"time": ["2025-03-01T00:00"], **{v: [1] for v in MARINE_VARIABLES}}
    body = json.dumps({"latitude": 1, "longitude": 2, "timezone": "UTC", "hourly": hourly}).replace('"latitude": 1', '"latitude": 9, "latitude": 1')
    items = marine.response_items(forecast(spark, body), "forecast").collect()
    assert [r["reject_reason"] for r in items] == [None]


def test_identity_numbers_keep_their_digits(spark):
    entries = [{"id": 900719925474099312, "imo": 1e25, "mmsi": 12345.0, "speedKnots": "5d"}, {"id": True, "imo": 0, "speedKnots": 0}]
    pages = spark.createDataFrame([(1, json.dumps({"entries": entries, "total": total})) for total in ("57", True, 57)],
                                  "response_id long, body string").withColumn("response_id", F.monotonically_increasing_id())
    rows = identity.flatten_identity(pages.limit(1)).orderBy("entry_pos").collect()
    assert (rows[0]["vessel_id"], rows[0]["mmsi"], rows[0]["speed_knots"]) == ("900719925474099312", "12345", None)
    assert len(rows[0]["imo"]) == 26
    assert (rows[1]["vessel_id"], rows[1]["imo"], rows[1]["speed_knots"]) == (None, None, 0.0)
    totals = identity.scan_identity_json(pages).groupBy("response_id").agg(F.first("total_reported").alias("n")).orderBy("response_id").collect()
    assert [r["n"] for r in totals] == [2, 2, 57]


def test_rejected_contexts_have_no_decision(spark, data_root):
    base = f"{data_root}/sf0.01"
    rows = q.recommend(spark, base).filter("reject_reason is not null").collect()
    assert {r["reject_reason"] for r in rows} >= {"unknown_ship_type", "invalid_weights", "efficiency_out_of_range"}
    decided = ["selected_route_id", "selected_fuel_type", "derived_distance", "predicted_fuel_consumption", "predicted_co2_emissions", "objective"]
    assert all(r[c] is None for r in rows for c in decided)


def test_vectors_score_like_scenarios(spark, data_root):
    base = f"{data_root}/sf0.01"
    dm, contexts = q.decision_model(spark, base), spark.read.parquet(f"{base}/operating_contexts.parquet")
    valid = decisions.validate_contexts(contexts, dm).filter("reject_reason is null").select("context_id").orderBy("context_id").limit(3)
    vectors = valid.crossJoin(spark.createDataFrame([(1.4, 0.0), (0.0, 0.6), (-0.1, 0.0), (0.0, 99.0)], "x double, y double"))
    scored = decisions.score_vectors(contexts, vectors, dm).collect()
    scenarios = {(r["context_id"], r["route_id"], r["fuel_type"]): r["objective"] for r in decisions.score_scenarios(contexts, dm).collect()}
    routes = {r["route_index"]: r["route_id"] for r in dm.routes.collect()}
    assert len(scored) == 12 and list(routes.values()) != [] and [routes[i] for i in range(len(routes))] == sorted(routes.values())
    for r in scored:
        inside = r["x"] >= 0 and r["y"] < 99
        assert r["feasible"] == inside
        if inside:
            assert (r["route_id"], r["fuel_type"]) == (routes[round(r["x"])], dm.fuels[round(r["y"])])
            assert r["objective"] == scenarios[r["context_id"], r["route_id"], r["fuel_type"]]
        else:
            assert r["objective"] == float("inf") and r["route_id"] is None


def test_headers_that_become_equal_are_refused():
    with pytest.raises(ValueError, match="ship_id"):
        normalized_names(["Ship ID", "ship-id"])


def test_tracks_and_unreachable_positions_across_midnight(spark):
    rows = [(1, "1", "2025-03-01 23:00:00", 0.0, 179.9, 5), (2, "1", "2025-03-02 01:00:00", 0.0, -179.9, None),
            (3, "1", "2025-03-02 02:00:00", 60.0, 0.0, None), (4, "1", "2025-03-02 03:00:00", 0.0, -179.8, None)]
    positions = spark.createDataFrame(rows, "row_id long, mmsi string, t string, latitude double, longitude double, navigation_status int").withColumn(
        "timestamp", F.col("t").cast("timestamp")).drop("t")
    flags = {r["row_id"]: r["unreachable"] for r in fleet.flag_unreachable_positions(positions).collect()}
    assert flags == {1: False, 2: False, 3: True, 4: False}
    first, second = fleet.position_tracks(positions.filter("row_id < 3")).orderBy("track_date").collect()
    assert (first["distance_km"], first["anchor_seconds"]) == (0.0, 0.0)
    assert abs(second["distance_km"] - 0.2 * 111.194927) < 1e-3 and second["anchor_seconds"] == 7200.0
