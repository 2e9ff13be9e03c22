"""Hourly sea-state responses: item splitting, unrolling, units, validity, quality.

Bodies are parsed once with Spark's VARIANT type (``try_parse_json``), so
malformed, truncated or oddly shaped responses never fail a job: they are
rejected with a reason. Each accepted item is unrolled into one row per entry
of ``hourly.time`` with ``posexplode``; measures are read at the same position
of their arrays (short arrays give null, extra elements are ignored).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from ..functions.text import trim_ws
from ..functions.units import (
    DIRECTION_VARIABLES, FAHRENHEIT_UNITS, FEET_PER_SECOND_UNITS, FEET_UNITS, HEIGHT_VARIABLES, KMH_UNITS,
    KNOT_UNITS, MARINE_COLUMNS, MARINE_VARIABLES, STANDARD_UNITS, converted,
)
from .spacetime_join import MATCHED, requests_in_reach

# Label of forecast rows whose body names no source.
DEFAULT_FORECAST_SOURCE = "Open-Meteo Marine API"

ITEM_FIELDS = "struct<latitude:variant,longitude:variant,utc_offset_seconds:variant,timezone:variant," \
              "hourly_units:variant,hourly:variant,source:variant>"

# Fields that identify a forecast request; only its latest landing counts.
FORECAST_REQUEST = ["latitude", "longitude", "start_date", "end_date", "timezone"]

MEASURE_COLUMNS = [MARINE_COLUMNS[v] for v in MARINE_VARIABLES]


def body_parses() -> Column:
    """True when ``body`` is valid JSON whose top level is an object or a list."""
    first = F.substring(trim_ws(F.col("body")), 1, 1)
    return F.try_parse_json("body").isNotNull() & first.isin("{", "[")


def response_items(responses: DataFrame, endpoint: str) -> DataFrame:
    """Split each landed body into items and accept or reject each with a reason.

    Keeps the response's other columns, adds ``endpoint``, ``item_pos``,
    ``reject_reason``, ``n_times`` and the parsed item (``_item`` struct of
    variants, ``_hourly`` map, ``_time`` array) for later steps.
    """
    v = F.try_parse_json("body")
    first = F.substring(trim_ws(F.col("body")), 1, 1)
    parsed = responses.withColumn("_v", v).withColumn(
        "_kind",
        F.when(F.col("_v").isNull() | F.is_variant_null("_v"), F.lit("bad"))
        .when(first == "[", F.lit("list"))
        .when(first == "{", F.lit("object"))
        .otherwise(F.lit("bad")),
    )
    items = F.when(F.col("_kind") == "list", F.try_variant_get("_v", "$", "array<variant>")).when(
        F.col("_kind") == "object", F.array(F.col("_v"))
    ).otherwise(F.array(F.lit(None).cast("variant")))
    exploded = parsed.select("*", F.posexplode(items).alias("item_pos", "_raw_item")).drop("_v")
    item = F.try_variant_get("_raw_item", "$", ITEM_FIELDS)
    with_item = exploded.withColumn("_item", item).withColumn(
        "_hourly", F.try_variant_get("_item.hourly", "$", "map<string,variant>")
    ).withColumn("_time", F.try_variant_get("_item.hourly", "$.time", "array<string>"))
    keys = F.map_keys("_hourly")
    missing = F.exists("variables", lambda x: ~F.array_contains(keys, x))
    reason = (
        F.when(F.col("_kind") == "bad", F.lit("unparseable"))
        .when(F.col("_item").isNull(), F.lit("not_an_object"))
        .when(F.col("_hourly").isNull(), F.lit("no_hourly"))
        .when(F.col("_time").isNull() | (F.size("_time") == 0), F.lit("empty_time"))
        .when(F.coalesce(missing, F.lit(False)), F.lit("missing_variable"))
    )
    return (
        with_item.withColumn("endpoint", F.lit(endpoint))
        .withColumn("item_pos", F.col("item_pos").cast("int"))
        .withColumn("reject_reason", reason)
        .withColumn("n_times", F.when(reason.isNull(), F.size("_time")).cast("int"))
        .drop("_raw_item", "_kind")
    )


def scan_marine_json(forecasts: DataFrame, archive: DataFrame) -> DataFrame:
    """(endpoint, response_id, item_pos, reject_reason, n_times) for both response tables."""
    cols = ["endpoint", "response_id", "item_pos", "reject_reason", "n_times"]
    return response_items(forecasts, "forecast").select(*cols).unionByName(
        response_items(archive, "archive").select(*cols)
    )


def item_measures(items: DataFrame) -> DataFrame:
    """Per accepted item: measure arrays as text (numbers are read strictly later), units map, offset, coordinates, source."""
    arrays = [
        F.try_variant_get("_item.hourly", f"$.{v}", "array<string>").alias(f"_a_{v}") for v in MARINE_VARIABLES
    ]
    return items.where(F.col("reject_reason").isNull()).select(
        "*", *arrays,
        F.try_variant_get("_item.hourly_units", "$", "map<string,string>").alias("units"),
        F.coalesce(F.try_variant_get("_item.utc_offset_seconds", "$", "bigint"), F.lit(0)).alias("_offset"),
        parse_decimal(F.try_variant_get("_item.latitude", "$", "string")).alias("item_latitude"),
        parse_decimal(F.try_variant_get("_item.longitude", "$", "string")).alias("item_longitude"),
        F.try_variant_get("_item.source", "$", "string").alias("_source"),
    )


def unrolled(measured: DataFrame) -> DataFrame:
    """One row per hourly.time entry; measures in the response's own units."""
    rows = measured.select("*", F.posexplode("_time").alias("time_index", "time_text"))
    values = [parse_decimal(F.get(F.col(f"_a_{v}"), F.col("time_index"))).alias(v) for v in MARINE_VARIABLES]
    return rows.select("*", *values).withColumn("time_index", F.col("time_index").cast("int"))


def explode_marine(forecasts: DataFrame) -> DataFrame:
    """Every accepted forecast item unrolled to hourly rows, values as given."""
    rows = unrolled(item_measures(response_items(forecasts, "forecast")))
    return rows.select("response_id", "item_pos", "time_index", "time_text", *MARINE_VARIABLES)


def convert_units(forecasts: DataFrame) -> DataFrame:
    """One row per non-null forecast cell: stated unit, value, converted value and unit."""
    rows = unrolled(item_measures(response_items(forecasts, "forecast")))
    return _cells(rows).select(
        "response_id", "item_pos", "time_index", "variable", "source_unit", "value", "converted_value", "unit"
    )


def _cells(rows: DataFrame) -> DataFrame:
    cells = []
    for v in MARINE_VARIABLES:
        unit = F.col("units")[v]
        value, out_unit = converted(v, F.col(v), unit)
        cells.append(F.struct(
            F.lit(v).alias("variable"), unit.alias("source_unit"), F.col(v).alias("value"),
            value.alias("converted_value"), out_unit.alias("unit"),
        ))
    return rows.select("response_id", "item_pos", "time_index", F.explode(F.array(*cells)).alias("c")) \
        .select("response_id", "item_pos", "time_index", "c.*").where(F.col("value").isNotNull())


def latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Only the latest-landed response of each request (ties: larger response_id)."""
    winners = forecasts.groupBy(*FORECAST_REQUEST).agg(
        F.max(F.struct("landed_at", "response_id")).alias("_w")
    ).select(F.col("_w.response_id").alias("response_id"))
    return forecasts.join(winners, "response_id", "left_semi")


def request_coverage(matched: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Per forecast request, how many positions are in its reach and how many of them found a sea-state row."""
    requests = forecasts.select(*FORECAST_REQUEST).distinct()
    # The time zone asked for does not change the reach, so requests that differ only in it are measured once.
    reach = [c for c in FORECAST_REQUEST if c != "timezone"]
    points = matched.select("timestamp", "latitude", "longitude", (F.col("match_status") == MATCHED).alias("found"))
    counts = requests_in_reach(points, requests.select(*reach).distinct()).groupBy("request").agg(
        F.count("*").alias("reached"), F.count_if("point.found").alias("found"))
    keyed = requests.select(F.struct(*reach).alias("request"), "timezone")
    return keyed.join(counts, "request", "left").select(
        "request.*", "timezone", F.coalesce("reached", F.lit(0)).alias("positions_in_reach"), F.coalesce("found", F.lit(0)).alias("positions_found"),
        (F.col("found") / F.col("reached")).alias("found_share"))


def invalid_marine(row_cols: dict[str, Column]) -> Column:
    """True if any standard-unit measure is physically impossible; nulls never flag."""
    checks = []
    for v in DIRECTION_VARIABLES:
        c = row_cols[v]
        checks.append((c < 0) | (c > 360))
    for v in HEIGHT_VARIABLES + ["wave_period", "ocean_current_velocity"]:
        checks.append(row_cols[v] < 0)
    t = row_cols["sea_surface_temperature"]
    checks.append((t < -100) | (t > 100))
    return F.greatest(*[F.coalesce(c, F.lit(False)) for c in checks])


def clean_marine_rows(forecasts: DataFrame) -> DataFrame:
    """Hourly rows of the latest landing per request, standard units, with validity.

    Keeps helper columns (``units``, presence of each variable) for the quality reports.
    """
    items = response_items(latest_forecasts(forecasts), "forecast")
    rows = unrolled(item_measures(items))
    conv = {v: converted(v, F.col(v), F.col("units")[v])[0] for v in MARINE_VARIABLES}
    local = F.col("time_text").try_cast("timestamp_ntz")
    utc = F.timestamp_micros(F.unix_micros(local.cast("timestamp")) - F.col("_offset") * F.lit(1_000_000))
    out = rows.select(
        "response_id", "item_pos", "time_index", "time_text", local.alias("local_time"), utc.alias("timestamp"),
        "latitude", "longitude",
        *[conv[v].alias(MARINE_COLUMNS[v]) for v in MARINE_VARIABLES],
        F.coalesce(F.col("_source"), F.lit(DEFAULT_FORECAST_SOURCE)).alias("source"),
        "units", "_hourly", *[F.col(v).alias(f"_raw_{v}") for v in MARINE_VARIABLES],
    )
    return out.withColumn("is_invalid", invalid_marine({v: F.col(MARINE_COLUMNS[v]) for v in MARINE_VARIABLES}))


CLEAN_MARINE_COLUMNS = [
    "response_id", "item_pos", "time_index", "local_time", "timestamp", "latitude", "longitude",
    *MEASURE_COLUMNS, "source", "is_invalid",
]


def clean_marine(forecasts: DataFrame) -> DataFrame:
    return clean_marine_rows(forecasts).select(*CLEAN_MARINE_COLUMNS)


def flag_invalid_marine(forecasts: DataFrame) -> DataFrame:
    return clean_marine_rows(forecasts).select("response_id", "item_pos", "time_index", "is_invalid")


def rejected_responses(forecasts: DataFrame) -> DataFrame:
    """Items of the latest landings that were rejected, with the reason and the raw body."""
    items = response_items(latest_forecasts(forecasts), "forecast")
    return items.where(F.col("reject_reason").isNotNull()).select(
        "response_id", "item_pos", "reject_reason", "landed_at", "body"
    )


def marine_quality(forecasts: DataFrame) -> DataFrame:
    """Per accepted item of the latest landings: rows, null cells, repeated times, invalid rows, units."""
    rows = clean_marine_rows(forecasts)
    present = {v: F.map_contains_key("_hourly", F.lit(v)) for v in MARINE_VARIABLES}
    nulls = sum((F.when(present[v] & F.col(MARINE_COLUMNS[v]).isNull(), 1).otherwise(0) for v in MARINE_VARIABLES),
                F.lit(0))
    first_seen = F.min("time_index").over(Window.partitionBy("response_id", "item_pos", "time_text"))
    present_list = F.filter(
        F.array(*[F.when(present[v], F.lit(v)) for v in MARINE_VARIABLES]), lambda x: x.isNotNull()
    )
    # Only names travel with the hours, not the response's arrays.
    per_row = rows.select(
        "response_id", "item_pos", "time_index", "time_text", "is_invalid", "units",
        present_list.alias("_present"), nulls.alias("_nulls"),
    ).withColumn("_repeat", F.col("time_index") > first_seen)
    agg = per_row.groupBy("response_id", "item_pos").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.sum("_nulls").cast("bigint").alias("null_cells"),
        F.count_if("_repeat").alias("repeated_time_count"),
        F.array_sort(F.collect_list(F.when(F.col("_repeat"), F.struct("time_index", "time_text")))).alias("_rep"),
        F.count_if("is_invalid").alias("invalid_rows"),
        F.first("_present").alias("variables_present"),
        F.first("units").alias("units"),
    )
    return agg.select(
        "response_id", "item_pos", "row_count", "null_cells", "repeated_time_count",
        F.transform("_rep", lambda s: s["time_text"]).alias("repeated_times"),
        "invalid_rows", "variables_present", "units",
    )


def unit_conversion_log(forecasts: DataFrame) -> DataFrame:
    """Converted non-null cells of the latest landings, by variable and unit pair."""
    rows = clean_marine_rows(forecasts)
    cells = []
    for v in MARINE_VARIABLES:
        unit = F.col("units")[v]
        _, out_unit = converted(v, F.col(f"_raw_{v}"), unit)
        cells.append(F.struct(F.lit(v).alias("variable"), unit.alias("from_unit"), out_unit.alias("to_unit"),
                              F.col(f"_raw_{v}").alias("value")))
    exploded = rows.select(F.explode(F.array(*cells)).alias("c")).select("c.*")
    changed = exploded.where(
        F.col("value").isNotNull() & F.col("from_unit").isNotNull() & (F.col("from_unit") != F.col("to_unit"))
    )
    return changed.groupBy("variable", "from_unit", "to_unit").agg(F.count(F.lit(1)).alias("converted_cells"))


STANDARD_UNIT_ROWS = [(v, MARINE_COLUMNS[v], STANDARD_UNITS[v]) for v in MARINE_VARIABLES]


# ---------------------------------------------------------------- reference SQL

def _items_sql(table: str, endpoint: str) -> str:
    return f"""
SELECT '{endpoint}' AS endpoint, response_id, variables, body, ok, kind, req_lat, req_lon FROM (
  SELECT response_id, variables, body, ok, CASE WHEN ok THEN json_type(body) END AS kind,
         {"latitude" if endpoint == "forecast" else "NULL"} AS req_lat,
         {"longitude" if endpoint == "forecast" else "NULL"} AS req_lon
  FROM (SELECT *, json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END)
        IN ('OBJECT', 'ARRAY') AS ok FROM {table}))"""


def _split_sql(source: str) -> str:
    return f"""
WITH p AS ({source}),
items AS (
  SELECT endpoint, response_id, variables, req_lat, req_lon, 0 AS item_pos, CAST(NULL AS JSON) AS item,
         'unparseable' AS forced FROM p WHERE NOT ok
  UNION ALL SELECT endpoint, response_id, variables, req_lat, req_lon, 0, CAST(body AS JSON), NULL
  FROM p WHERE ok AND kind = 'OBJECT'
  UNION ALL SELECT endpoint, response_id, variables, req_lat, req_lon, CAST(i AS INTEGER),
         json_extract(body, '$[' || i || ']'), NULL
  FROM p, range(0, CAST(CASE WHEN ok AND kind = 'ARRAY' THEN json_array_length(body) ELSE 0 END AS BIGINT)) t(i)
),
parts AS (
  SELECT *, json_extract(item, '$.hourly') AS hourly FROM items
),
timed AS (
  SELECT *, CASE WHEN json_type(hourly) = 'OBJECT' THEN json_extract(hourly, '$.time') END AS times FROM parts
)
SELECT endpoint, response_id, item_pos, variables, req_lat, req_lon, item, hourly, times,
  CASE WHEN forced IS NOT NULL THEN forced
       WHEN json_type(item) <> 'OBJECT' OR item IS NULL THEN 'not_an_object'
       WHEN hourly IS NULL OR json_type(hourly) <> 'OBJECT' THEN 'no_hourly'
       WHEN times IS NULL OR json_type(times) <> 'ARRAY' OR json_array_length(times) = 0 THEN 'empty_time'
       WHEN NOT list_has_all(json_keys(hourly), variables) THEN 'missing_variable' END AS reject_reason
FROM timed"""


_SPLIT_SQL = _split_sql(
    _items_sql("marine_forecasts", "forecast") + " UNION ALL " + _items_sql("marine_archive", "archive")
)
SCAN_MARINE_JSON_SQL = (
    "SELECT endpoint, response_id, item_pos, reject_reason, CAST(CASE WHEN reject_reason IS NULL "
    f"THEN json_array_length(times) END AS INTEGER) AS n_times FROM ({_SPLIT_SQL})"
)
EXPLODE_MARINE_SQL = (
    "SELECT response_id, item_pos, CAST(i AS INTEGER) AS time_index, json_extract_string(times, '$[' || i || ']') "
    "AS time_text, "
    + ", ".join(f"TRY_CAST(json_extract(hourly, '$.{v}[' || i || ']') AS DOUBLE) AS {v}" for v in MARINE_VARIABLES)
    + f" FROM ({_split_sql(_items_sql('marine_forecasts', 'forecast'))}) s, range(0, CAST(CASE WHEN s.reject_reason "
    "IS NULL THEN json_array_length(s.times) ELSE 0 END AS BIGINT)) t(i) WHERE s.reject_reason IS NULL"
)


def _converted_sql(v: str, value: str, unit: str) -> tuple[str, str]:
    """(converted value, resulting unit) of one variable, as in :func:`converted`."""
    std = STANDARD_UNITS[v].replace("'", "''")

    def one_of(units):
        return f"{unit} IN ({', '.join(repr(u) for u in units)})"

    if v in HEIGHT_VARIABLES:
        hit = one_of(FEET_UNITS)
        return (f"CASE WHEN {hit} THEN {value} * 0.3048 ELSE {value} END",
                f"CASE WHEN {hit} OR {unit} IS NULL THEN '{std}' ELSE {unit} END")
    if v == "ocean_current_velocity":
        kmh, kn, fts = one_of(KMH_UNITS), one_of(KNOT_UNITS), one_of(FEET_PER_SECOND_UNITS)
        return (f"CASE WHEN {kmh} THEN {value} / 3.6 WHEN {kn} THEN {value} * 0.514444 "
                f"WHEN {fts} THEN {value} * 0.3048 ELSE {value} END",
                f"CASE WHEN {kmh} OR {kn} OR {fts} OR {unit} IS NULL THEN '{std}' ELSE {unit} END")
    if v == "sea_surface_temperature":
        hit = one_of(FAHRENHEIT_UNITS)
        return (f"CASE WHEN {hit} THEN ({value} - 32.0) * 5.0 / 9.0 ELSE {value} END",
                f"CASE WHEN {hit} OR {unit} IS NULL THEN '{std}' ELSE {unit} END")
    return value, f"CASE WHEN {unit} IS NULL THEN '{std}' ELSE {unit} END"


def _rows_sql(source: str) -> str:
    """Hourly rows of accepted items: raw values and stated units per variable."""
    cols = []
    for v in MARINE_VARIABLES:
        cols.append(f"TRY_CAST(json_extract(hourly, '$.{v}[' || i || ']') AS DOUBLE) AS {v}")
        cols.append(f"json_extract_string(item, '$.hourly_units.{v}') AS unit_{v}")
    return (
        "SELECT s.*, CAST(i AS INTEGER) AS time_index, json_extract_string(times, '$[' || i || ']') AS time_text, "
        + ", ".join(cols)
        + f" FROM ({_split_sql(source)}) s, range(0, CAST(CASE WHEN s.reject_reason IS NULL "
        "THEN json_array_length(s.times) ELSE 0 END AS BIGINT)) t(i) WHERE s.reject_reason IS NULL"
    )


CONVERT_UNITS_SQL = " UNION ALL ".join(
    f"SELECT response_id, item_pos, time_index, '{v}' AS variable, unit_{v} AS source_unit, {v} AS value, "
    f"{_converted_sql(v, v, 'unit_' + v)[0]} AS converted_value, {_converted_sql(v, v, 'unit_' + v)[1]} AS unit "
    f"FROM ({_rows_sql(_items_sql('marine_forecasts', 'forecast'))}) WHERE {v} IS NOT NULL"
    for v in MARINE_VARIABLES
)

_LATEST_FORECASTS = (
    "(SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY latitude, longitude, start_date, end_date, timezone "
    "ORDER BY landed_at DESC, response_id DESC) AS rn FROM marine_forecasts) WHERE rn = 1)"
)


def _latest_items_sql() -> str:
    return (f"SELECT 'forecast' AS endpoint, response_id, variables, body, ok, kind, latitude AS req_lat, "
            "longitude AS req_lon FROM ("
            "SELECT *, CASE WHEN ok THEN json_type(body) END AS kind FROM (SELECT *, json_valid(body) AND "
            "json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) IN ('OBJECT', 'ARRAY') AS ok "
            f"FROM {_LATEST_FORECASTS}))")


def _clean_marine_sql() -> str:
    rows = _rows_sql(_latest_items_sql())
    measures = ", ".join(f"{_converted_sql(v, v, 'unit_' + v)[0]} AS {MARINE_COLUMNS[v]}" for v in MARINE_VARIABLES)
    checks = [f"({MARINE_COLUMNS[v]} < 0 OR {MARINE_COLUMNS[v]} > 360)" for v in DIRECTION_VARIABLES]
    checks += [f"{MARINE_COLUMNS[v]} < 0" for v in HEIGHT_VARIABLES + ["wave_period", "ocean_current_velocity"]]
    checks.append("(sea_surface_temperature_c < -100 OR sea_surface_temperature_c > 100)")
    invalid = " OR ".join(f"COALESCE({c}, FALSE)" for c in checks)
    return (
        "SELECT response_id, item_pos, time_index, local_time, "
        "local_time - to_seconds(COALESCE(TRY_CAST(json_extract(item, '$.utc_offset_seconds') AS BIGINT), 0)) "
        f"AS timestamp, req_lat AS latitude, req_lon AS longitude, "
        f"{', '.join(MARINE_COLUMNS[v] for v in MARINE_VARIABLES)}, source, "
        f"{invalid} AS is_invalid FROM (SELECT *, TRY_CAST(time_text AS TIMESTAMP) AS local_time, "
        f"COALESCE(json_extract_string(item, '$.source'), '{DEFAULT_FORECAST_SOURCE}') AS source, {measures} "
        f"FROM ({rows}))"
    )


CLEAN_MARINE_SQL = _clean_marine_sql()
FLAG_INVALID_MARINE_SQL = f"SELECT response_id, item_pos, time_index, is_invalid FROM ({CLEAN_MARINE_SQL})"

_LATEST_ROWS = _rows_sql(_latest_items_sql())
UNIT_CONVERSION_LOG_SQL = (
    "SELECT variable, from_unit, to_unit, COUNT(*) AS converted_cells FROM ("
    + " UNION ALL ".join(
        f"SELECT '{v}' AS variable, unit_{v} AS from_unit, {_converted_sql(v, v, 'unit_' + v)[1]} AS to_unit, "
        f"{v} AS value FROM ({_LATEST_ROWS})" for v in MARINE_VARIABLES)
    + ") WHERE value IS NOT NULL AND from_unit IS NOT NULL AND from_unit <> to_unit GROUP BY 1, 2, 3"
)
_PRESENT = " + ".join(
    f"CASE WHEN list_contains(json_keys(hourly), '{v}') AND {MARINE_COLUMNS[v]} IS NULL THEN 1 ELSE 0 END"
    for v in MARINE_VARIABLES)
MARINE_QUALITY_SQL = (
    "WITH r AS (SELECT c.*, x.hourly, x.item, x.time_text FROM (" + CLEAN_MARINE_SQL + ") c JOIN (SELECT response_id, "
    f"item_pos, time_index, hourly, item, time_text FROM ({_LATEST_ROWS})) x USING (response_id, item_pos, "
    "time_index)), f AS (SELECT *, time_index > MIN(time_index) OVER (PARTITION BY response_id, item_pos, "
    f"time_text) AS rep, {_PRESENT} AS nulls FROM r) "
    "SELECT response_id, item_pos, COUNT(*) AS row_count, CAST(SUM(nulls) AS BIGINT) AS null_cells, "
    "COUNT(*) FILTER (WHERE rep) AS repeated_time_count, "
    "COALESCE(list(time_text ORDER BY time_index) FILTER (WHERE rep), []) AS repeated_times, "
    "COUNT(*) FILTER (WHERE is_invalid) AS invalid_rows, "
    "list_filter([" + ", ".join(
        f"CASE WHEN list_contains(json_keys(ANY_VALUE(hourly)), '{v}') THEN '{v}' END" for v in MARINE_VARIABLES)
    + "], lambda x: x IS NOT NULL) AS variables_present, "
    "CAST(json_extract(ANY_VALUE(item), '$.hourly_units') AS MAP(VARCHAR, VARCHAR)) AS units "
    "FROM f GROUP BY response_id, item_pos"
)
