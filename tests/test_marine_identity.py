"""Sea-state and identity responses: malformed bodies, units, repeats, field precedence."""

import datetime as dt
import json

from pyspark.sql import functions as F

from fathomline.functions.units import MARINE_VARIABLES
from fathomline.operators import identity, marine

VARS = MARINE_VARIABLES


def forecasts(spark, bodies, variables=VARS):
    rows = [(i, 1.0, 2.0, dt.date(2025, 3, 1), dt.date(2025, 3, 7), "GMT", variables,
             dt.datetime(2025, 3, 8, 0, 0, i), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id bigint, latitude double, longitude double, start_date date, "
                                       "end_date date, timezone string, variables array<string>, "
                                       "landed_at timestamp, body string")


def hourly(times, **values):
    h = {"time": times}
    for v in VARS:
        h[v] = values.get(v, [1.0] * len(times))
    return h


def test_reject_reasons(spark):
    # Made-up response bodies, some deliberately truncated or mis-shaped for the test.
    ok = {"hourly": hourly(["2025-03-01T00:00", "2025-03-01T01:00"])}
    missing = {"hourly": {k: v for k, v in hourly(["2025-03-01T00:00"]).items() if k != "wave_height"}}
    bodies = [json.dumps(ok), json.dumps(missing), json.dumps({"x": 1}), json.dumps({"hourly": {"time": []}}),
              '{"hourly": ', "42", json.dumps([ok, "text", {"hourly": "no"}])]
    got = {(r.response_id, r.item_pos): (r.reject_reason, r.n_times)
           for r in marine.response_items(forecasts(spark, bodies), "forecast").collect()}
    assert got[(0, 0)] == (None, 2)
    assert got[(1, 0)][0] == "missing_variable" and got[(2, 0)][0] == "no_hourly"
    assert got[(3, 0)][0] == "empty_time" and got[(4, 0)][0] == "unparseable" and got[(5, 0)][0] == "unparseable"
    assert got[(6, 0)] == (None, 2) and got[(6, 1)][0] == "not_an_object" and got[(6, 2)][0] == "no_hourly"


def test_short_long_arrays_units_and_offset(spark):
    # A made-up forecast item with ragged arrays, a non-numeric cell and non-standard units.
    body = {"utc_offset_seconds": 3600,
            "hourly_units": {"wave_height": "ft", "wave_period": "ft", "ocean_current_velocity": "kn",
                             "sea_surface_temperature": "°F"},
            "hourly": hourly(["2025-03-01T00:00", "2025-03-01T01:00", "2025-03-01T00:00"],
                             wave_height=[10.0], wave_period=[5.0, 5.0, 5.0, 9.0],
                             ocean_current_velocity=[1.0, "x", None], sea_surface_temperature=[50.0, 50.0, 50.0])}
    rows = sorted(marine.clean_marine(forecasts(spark, [json.dumps(body)])).collect(), key=lambda r: r.time_index)
    assert len(rows) == 3
    assert abs(rows[0].wave_height_m - 3.048) < 1e-12 and rows[1].wave_height_m is None
    assert rows[0].wave_period_s == 5.0
    assert abs(rows[0].ocean_current_velocity_m_s - 0.514444) < 1e-12 and rows[1].ocean_current_velocity_m_s is None
    assert abs(rows[0].sea_surface_temperature_c - 10.0) < 1e-9
    assert rows[0].timestamp == dt.datetime(2025, 2, 28, 23, 0)
    assert rows[0].local_time == dt.datetime(2025, 3, 1, 0, 0)
    q = marine.marine_quality(forecasts(spark, [json.dumps(body)])).first()
    assert q.row_count == 3 and q.repeated_time_count == 1 and q.repeated_times == ["2025-03-01T00:00"]
    assert q.null_cells == 4
    log = {(r.variable, r.from_unit): r.converted_cells
           for r in marine.unit_conversion_log(forecasts(spark, [json.dumps(body)])).collect()}
    assert log == {("wave_height", "ft"): 1, ("ocean_current_velocity", "kn"): 1,
                   ("sea_surface_temperature", "°F"): 3}


def test_latest_landing_wins_and_invalid_rows_stay(spark):
    a = {"hourly": hourly(["2025-03-01T00:00"], wave_direction=[400.0])}
    b = {"hourly": hourly(["2025-03-01T00:00", "2025-03-01T01:00"], wave_height=[-1.0, None])}
    rows = marine.clean_marine(forecasts(spark, [json.dumps(a), json.dumps(b)])).collect()
    assert {r.response_id for r in rows} == {1}
    assert [r.is_invalid for r in sorted(rows, key=lambda r: r.time_index)] == [True, False]


def pages(spark, bodies):
    rows = [(i, "q", "ds", 25, 0, dt.datetime(2025, 3, 1), b) for i, b in enumerate(bodies)]
    return spark.createDataFrame(rows, "response_id bigint, query string, dataset string, page_limit int, "
                                       "page_offset int, landed_at timestamp, body string")


def test_identity_precedence(spark):
    # Made-up identity hits and a deliberately truncated page, invented for the test.
    hit = {"id": "", "vessel_id": "E-VID", "shiptype": "CARGO", "name": " Flat ", "flag": "",
           "mmsi": 37, "speedKnots": 0, "updated_at": "2024-01-26T21:49:05Z",
           "selfReportedInfo": {"id": "S-ID", "shipname": " ", "mmsi": "000000036", "vesselType": ""},
           "registryInfo": [{"shipname": "Reg Name", "flag": "NOR", "imo": 0, "vesselType": "TUG"}]}
    listed = {"id": "X", "selfReportedInfo": [{"shipname": "IGNORED"}], "registryInfo": [{"flag": "JPN"}],
              "name": "", "speedKnots": None}
    body = json.dumps({"entries": [], "data": [hit, "unexpected", None, listed], "total": 0})
    rows = {r.entry_pos: r for r in identity.clean_identity(pages(spark, [body, '{"entries": [', "[1]"])).collect()}
    assert set(rows) == {0, 3}
    r = rows[0]
    assert (r.vessel_id, r.vessel_type, r.name, r.flag, r.mmsi, r.imo) == ("S-ID", "TUG", "Reg Name", "NOR",
                                                                           "000000036", None)
    assert r.speed_knots == 0.0 and r.updated_at == dt.datetime(2024, 1, 26, 21, 49, 5)
    assert rows[3].name is None and rows[3].flag == "JPN" and rows[3].speed_knots is None
    scan = identity.scan_identity_json(pages(spark, [body])).collect()
    assert {x.source_key for x in scan} == {"data"} and {x.total_reported for x in scan} == {4}
    q = identity.identity_quality(pages(spark, [body, '{"entries": [', json.dumps({"total": 3})])).collect()
    q = {x.response_id: x for x in q}
    assert set(q) == {0, 2} and q[0].rows_kept == 2 and q[2].reported_total == 0
    assert q[0].null_counts["imo"] == 2


def test_rejected_responses_are_quarantined_with_body(spark):
    # Made-up forecast bodies: one good, one without hourly data, one deliberately truncated.
    good = json.dumps({"hourly": hourly(["2025-03-01T00:00"])})
    bodies = [good, json.dumps({"x": 1}), '{"hourly": ']
    df = forecasts(spark, bodies).withColumn("latitude", F.col("response_id").cast("double"))
    rows = {r.response_id: r for r in marine.rejected_responses(df).collect()}
    assert set(rows) == {1, 2}
    assert rows[1].reject_reason == "no_hourly" and rows[2].reject_reason == "unparseable"
    assert rows[2].body == '{"hourly": '
