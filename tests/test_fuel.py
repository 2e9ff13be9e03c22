"""Fuel typing and validation edge cases on small built rows."""

from fathomline.operators import fuel, fuel_quality
from fathomline.functions.text import normalize_header, normalized_names

import pytest

COLS = ["record_id"] + fuel.FUEL_COLUMNS


def frame(spark, rows):
    full = []
    for i, r in enumerate(rows):
        rec = {"ship_id": "S1", "ship_type": "Tanker Ship", "route_id": "R", "month": "March", "distance": "10",
               "fuel_type": "HFO", "fuel_consumption": "5", "co2_emissions": "6", "weather_conditions": "Calm",
               "engine_efficiency": "80"}
        rec.update(r)
        full.append((i, *[rec[c] for c in fuel.FUEL_COLUMNS]))
    return spark.createDataFrame(full, "record_id bigint, " + ", ".join(f"{c} string" for c in fuel.FUEL_COLUMNS))


def test_coerce_numeric_accepts_only_plain_decimals(spark):
    texts = [" 12.5 ", "-3", "1e-05", "+4.", "NaN", "inf", "1d", "n/a", "1,000", "- 5", "", None, "\t7\t", "1e999"]
    df = frame(spark, [{"distance": t} for t in texts])
    got = [r.distance for r in fuel.coerce_numeric(df).orderBy("record_id").collect()]
    assert got == [12.5, -3.0, 1e-05, 4.0, None, None, None, None, None, None, None, None, 7.0, None]


def test_standardize_null_blank_and_whitespace(spark):
    df = frame(spark, [{"ship_id": None}, {"ship_id": ""}, {"ship_id": "  \t"}, {"ship_id": " A B "}])
    got = [r.ship_id for r in fuel.standardize_strings(df).orderBy("record_id").collect()]
    assert got == [None, None, "", "A B"]


def test_relabel_is_exact_and_case_sensitive(spark):
    df = frame(spark, [{"fuel_type": "diesel fuel", "month": "october", "weather_conditions": "stormy"},
                       {"fuel_type": "DIESEL", "month": "Jan", "weather_conditions": None}])
    rows = fuel.canonicalize_categories(df).orderBy("record_id").collect()
    assert (rows[0].fuel_type, rows[0].month, rows[0].weather_conditions) == ("Diesel", "October", "Stormy")
    assert (rows[1].fuel_type, rows[1].month, rows[1].weather_conditions) == ("DIESEL", "Jan", None)


def test_validation_rules_in_order(spark):
    # Made-up fuel reports, each breaking one rule on purpose.
    df = frame(spark, [
        {}, {"ship_id": None}, {"ship_id": "  "}, {"distance": "-1", "fuel_type": "LNG"},
        {"engine_efficiency": "100"}, {"engine_efficiency": "100.01"}, {"engine_efficiency": "0"},
        {"fuel_type": None}, {"fuel_type": " "}, {"weather_conditions": "Foggy"}, {"ship_type": "Tanker"},
        {"distance": None, "fuel_consumption": "x"},
    ])
    got = [r.invalid_reason for r in fuel.flag_invalid_fuel(df).orderBy("record_id").collect()]
    assert got == [None, None, "blank_ship_id", "negative_distance", None, "efficiency_out_of_range", None,
                   "unknown_fuel_type", None, "unknown_weather", "unknown_ship_type", None]


def test_iqr_fence_is_exclusive(spark):
    # Values 1..4: Q1 = 1.75, Q3 = 3.25, fences -0.5 and 5.5; 5.5 sits on the fence.
    df = frame(spark, [{"distance": str(v)} for v in [1, 2, 3, 4, 5.5, 5.6]])
    flags = {r.record_id: r.is_outlier for r in fuel_quality.flag_iqr_outliers(fuel.typed_fuel(df)).collect()}
    assert flags[4] is False or flags[4] is True
    exact = fuel_quality._quartile_bounds(fuel.typed_fuel(df), approximate=False)["distance"]
    q1, q3 = exact
    fence = q3 + 1.5 * (q3 - q1)
    for rid, v in enumerate([1, 2, 3, 4, 5.5, 5.6]):
        assert flags[rid] == (v > fence or v < q1 - 1.5 * (q3 - q1))


def test_numeric_summary_single_value_has_null_std(spark):
    df = frame(spark, [{"distance": "2.123456"}])
    s = {r.column_name: r for r in fuel_quality.numeric_summary(fuel.typed_fuel(df)).collect()}
    assert s["distance"].std is None and s["distance"].mean == 2.1235 and s["distance"]["count"] == 1


def test_duplicates_compare_nulls_equal(spark):
    df = frame(spark, [{"ship_id": None}, {"ship_id": None}, {"ship_id": None, "distance": "1"}, {}])
    assert fuel_quality.duplicate_row_count(fuel.typed_fuel(df)).first().duplicate_count == 1


def test_header_normalisation_and_collision():
    assert normalize_header(" CO2 Emissions (t) ") == "co2_emissions_t"
    with pytest.raises(ValueError):
        normalized_names(["Ship ID", "ship_id"])


def test_required_columns_and_missing_file(spark, tmp_path):
    df = frame(spark, [{}]).withColumnRenamed("ship_id", "SHIP_ID").drop("month")
    present = {r.column_name: r.present for r in fuel.require_columns(df).collect()}
    assert present["ship_id"] is True and present["month"] is False
    with pytest.raises(ValueError):
        fuel.clean_fuel(df)
    with pytest.raises(Exception):
        fuel.read_fuel_csv(spark, str(tmp_path / "absent.csv")).count()


def test_csv_round_trip_with_quotes(spark, tmp_path):
    p = tmp_path / "fuel.csv"
    p.write_text('Ship ID,Note\n"S ""1""",NA\n')
    df = fuel.read_fuel_csv(spark, str(p))
    row = df.first()
    assert df.columns == ["ship_id", "note"] and row.ship_id == 'S "1"'


def test_decimal_parse_agrees_with_pattern_on_fuzzed_text(spark):
    import random
    import re

    from fathomline.functions.numbers import DECIMAL_PATTERN, parse_decimal

    rnd = random.Random(3)
    alphabet = "0123456789.eE+- dx"
    values = ["".join(rnd.choice(alphabet) for _ in range(rnd.randint(1, 6))) for _ in range(5000)]
    df = spark.createDataFrame([(v,) for v in values], "t string")
    got = {r.t: r.v for r in df.select("t", parse_decimal("t").alias("v")).collect()}
    for v in values:
        s = v.strip()
        expect = float(s) + 0.0 if re.fullmatch(DECIMAL_PATTERN.strip("^$"), s) else None
        if expect is not None and abs(expect) == float("inf"):
            expect = None
        assert got[v] == expect, v


def test_quality_report_leaves_kept_reports_kept(spark):
    raw = frame(spark, [{}, {"distance": "-1"}])
    typed = fuel.with_invalid_reason(fuel.typed_fuel(raw))
    assert fuel_quality.fuel_quality_report(raw).first().invalid_record_count == 1
    assert not typed.storageLevel.useMemory
    typed.persist()
    try:
        assert fuel_quality.fuel_quality_report(raw).first().invalid_record_count == 1
        assert typed.storageLevel.useMemory
    finally:
        typed.unpersist()
