"""Vessel position broadcasts: typing, validation, deduplication, thinning, samples.

The landed table keeps every CSV field as text plus ``row_id``, the landing
order. Typing never drops a row; validity needs a vessel, a time and in-range
coordinates; deduplication keeps the earliest landed row of each
(mmsi, timestamp, longitude, latitude) across the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.geo import half_degree_cell, hour_floor
from ..functions.numbers import finite, parse_decimal, plain_number, whole_int
from ..functions.text import blank_to_null, trim_ws
from ..functions.timestamps import iso_z, parse_utc_timestamp
from .ranking import global_rank, half_even_quotient
from . import sqltext as q

# Landed fields of a broadcast, in CSV order.
RAW_POSITION_FIELDS = [
    "mmsi", "base_date_time", "longitude", "latitude", "sog", "cog", "heading", "vessel_name", "imo",
    "call_sign", "vessel_type", "status", "length", "width", "draft", "cargo", "transceiver",
]
# Typed names of renamed fields.
POSITION_RENAMES = {
    "base_date_time": "timestamp", "sog": "speed_knots", "cog": "course_over_ground_deg",
    "heading": "heading_deg", "status": "navigation_status", "length": "length_m",
    "width": "width_m", "draft": "draft_m",
}
DOUBLE_FIELDS = ["longitude", "latitude", "sog", "cog", "heading", "length", "width", "draft"]
INT_FIELDS = ["vessel_type", "status", "cargo"]
TEXT_FIELDS = ["vessel_name", "imo", "call_sign", "transceiver"]

POSITION_COLUMNS = [
    "row_id", "mmsi", "timestamp", "longitude", "latitude", "speed_knots", "course_over_ground_deg",
    "heading_deg", "vessel_name", "imo", "call_sign", "vessel_type", "navigation_status", "length_m",
    "width_m", "draft_m", "cargo", "transceiver",
]
POSITION_KEY = ["mmsi", "timestamp", "longitude", "latitude"]

# Units of the typed position columns, kept in the written schema.
POSITION_UNITS = {
    "timestamp": "UTC", "longitude": "degree", "latitude": "degree", "speed_knots": "knot",
    "course_over_ground_deg": "degree", "heading_deg": "degree", "length_m": "m", "width_m": "m",
    "draft_m": "m",
}

# Raw fields of the valid-row sample, with landed names.
SAMPLE_FIELDS = [
    "mmsi", "base_date_time", "latitude", "longitude", "sog", "cog", "heading", "vessel_type",
    "length", "width", "draft",
]


def _typed_field(name: str, column: str | None = None) -> Column:
    """The typed value of a landed field, read from ``column`` if that is named otherwise."""
    column = column or name
    if name == "mmsi":
        return blank_to_null(column)
    if name == "base_date_time":
        return parse_utc_timestamp(column)
    if name in DOUBLE_FIELDS:
        return parse_decimal(column)
    if name in INT_FIELDS:
        return whole_int(parse_decimal(column))
    return trim_ws(column)


def typed_columns(columns: list[str] | None = None) -> list[Column]:
    """Typed expressions of the requested output columns (all by default), in output order."""
    wanted = set(columns or POSITION_COLUMNS)
    out = [F.col("row_id")] if "row_id" in wanted else []
    for f in RAW_POSITION_FIELDS:
        name = POSITION_RENAMES.get(f, f)
        if name in wanted:
            out.append(_typed_field(f).alias(name))
    return out


def canonicalize_positions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Every broadcast typed: trimmed text, renamed fields, UTC time, parsed numbers.

    ``columns`` limits the output (and so the fields read and parsed) to what a
    caller needs. Fields are trimmed, then read, then checked, each in a step of
    its own: a single expression would trim and read a field again wherever it
    is used, and grow too large to be compiled. The typed row is emitted through
    a one-element ``inline`` generator, which filters on typed fields cannot be
    pushed beneath.
    """
    cols = [c for c in POSITION_COLUMNS if c in set(columns or POSITION_COLUMNS)]
    names = {POSITION_RENAMES.get(f, f): f for f in RAW_POSITION_FIELDS}
    numbers = [c for c in cols if names.get(c) in {*DOUBLE_FIELDS, *INT_FIELDS}]
    whole = [c for c in cols if names.get(c) in INT_FIELDS]
    trimmed = raw.select(*[trim_ws(names[c]).alias(c) if c in numbers else F.col(names.get(c, c)).alias(c) for c in cols])
    read = trimmed.withColumns({c: plain_number(F.col(c)) for c in numbers})
    checked = read.withColumns({c: finite(F.col(c)) for c in numbers})
    typed = checked.select(*[
        whole_int(F.col(c)).alias(c) if c in whole else
        F.col(c) if c in numbers or c == "row_id" else _typed_field(names[c], c).alias(c) for c in cols])
    return typed.select(F.inline(F.array(F.struct(*cols)))).select(*cols)


def is_valid_position(mmsi: Column, ts: Column, lat: Column, lon: Column) -> Column:
    """Vessel, time and both coordinates present; latitude in [-90, 90], longitude in [-180, 180]."""
    return (
        mmsi.isNotNull() & ts.isNotNull() & lat.isNotNull() & lon.isNotNull()
        & lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)
    )


def valid_flag(df: DataFrame) -> Column:
    return is_valid_position(F.col("mmsi"), F.col("timestamp"), F.col("latitude"), F.col("longitude"))


def _with_key(columns: list[str] | None) -> list[str] | None:
    if columns is None:
        return None
    return [c for c in POSITION_COLUMNS if c in set(columns) | set(POSITION_KEY) | {"row_id"}]


def filter_valid_positions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed broadcasts that are valid; repeats stay."""
    typed = canonicalize_positions(raw, _with_key(columns))
    return typed.where(valid_flag(typed))


def dedup_key_counts(valid: DataFrame) -> DataFrame:
    """One row per distinct key: the smallest row_id and the number of copies."""
    return valid.groupBy(*POSITION_KEY).agg(
        F.min("row_id").alias("row_id"), F.count(F.lit(1)).alias("copies")
    ).select("row_id", *POSITION_KEY, "copies")


def dedup_positions(raw: DataFrame) -> DataFrame:
    return dedup_key_counts(filter_valid_positions(raw, POSITION_KEY))


def keep_first_per_key(valid: DataFrame) -> DataFrame:
    """The earliest landed row of each key; copies of a key collapse map-side first.

    Rows are sorted for this. With the time ahead of the vessel most comparisons end
    at the first eight bytes, which Spark keeps beside each row.
    """
    payload = [c for c in POSITION_COLUMNS if c in valid.columns and c not in POSITION_KEY and c != "row_id"]
    first = valid.groupBy("timestamp", "mmsi", "longitude", "latitude").agg(F.min(F.struct("row_id", *payload)).alias("_w"))
    out = first.select(F.col("_w.row_id").alias("row_id"), *POSITION_KEY,
                       *[F.col(f"_w.{c}").alias(c) for c in payload])
    return out.select(*[c for c in POSITION_COLUMNS if c in out.columns])


def clean_positions(raw: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Typed, valid, deduplicated broadcasts (one row per key, earliest landed).

    ``columns`` limits the typed fields carried (the key and row_id always are).
    """
    return keep_first_per_key(filter_valid_positions(raw, columns))


def normalize_timestamps(raw: DataFrame) -> DataFrame:
    """Broadcast times parsed to UTC and written back as YYYY-MM-DDTHH:MM:SSZ."""
    ts = parse_utc_timestamp("base_date_time")
    return raw.select("row_id", ts.alias("timestamp")).withColumn("timestamp_text", iso_z("timestamp"))


def with_spacetime_bucket(valid: DataFrame) -> DataFrame:
    return (
        valid.withColumn("hour", hour_floor(F.col("timestamp")))
        .withColumn("lat_cell", half_degree_cell(F.col("latitude")))
        .withColumn("lon_cell", half_degree_cell(F.col("longitude")))
    )


def spacetime_bucket(raw: DataFrame) -> DataFrame:
    """UTC hour and half-degree cell of every valid broadcast."""
    return with_spacetime_bucket(filter_valid_positions(raw, POSITION_KEY)).select(
        "row_id", "hour", "lat_cell", "lon_cell")


def thin_valid_by_cell(valid: DataFrame) -> DataFrame:
    """One row per (mmsi, hour, lat_cell, lon_cell): smallest (timestamp, latitude, longitude, row_id).

    An aggregate rather than a window, so a busy vessel's many rows in one cell
    are reduced map-side before the shuffle.
    """
    b = with_spacetime_bucket(valid)
    groups = ["mmsi", "hour", "lat_cell", "lon_cell"]
    first = b.groupBy(*groups).agg(
        F.min(F.struct("timestamp", "latitude", "longitude", "row_id", "speed_knots")).alias("_w")
    )
    return first.select(
        F.col("_w.row_id").alias("row_id"), *groups,
        F.col("_w.timestamp").alias("timestamp"), F.col("_w.latitude").alias("latitude"),
        F.col("_w.longitude").alias("longitude"), F.col("_w.speed_knots").alias("sog"),
    )


def thin_by_cell(raw: DataFrame) -> DataFrame:
    return thin_valid_by_cell(filter_valid_positions(raw, POSITION_KEY + ["speed_knots"])).drop("sog")


def evenly_spaced(rows: DataFrame, k: int = 200, order_cols: list[str] | None = None) -> DataFrame:
    """k rows at evenly spaced ranks round(i·(n-1)/(k-1)), half to even; all rows if n <= k.

    Adds ``rank`` (0-based, by ``order_cols``) and ``sample_pos``.
    """
    if k < 2:
        raise ValueError("k must be at least 2")
    order_cols = order_cols or ["mmsi", "timestamp", "latitude", "longitude", "row_id"]
    ranked = global_rank(rows, order_cols, "rank")
    n = ranked.count()
    spark = rows.sparkSession
    if n <= k:
        return ranked.withColumn("sample_pos", F.col("rank").cast("int"))
    targets = [(i, half_even_quotient(i * (n - 1), k - 1)) for i in range(k)]
    tdf = spark.createDataFrame(targets, "sample_pos int, rank bigint")
    return ranked.join(F.broadcast(tdf), "rank", "inner")


def evenly_spaced_sample(raw: DataFrame, k: int = 200) -> DataFrame:
    """(sample_pos, row_id, rank) of k evenly spaced thinned broadcasts."""
    return evenly_spaced(thin_by_cell(raw), k).select("sample_pos", "row_id", "rank")


def query_points(raw: DataFrame, k: int = 200) -> DataFrame:
    """A deterministic, evenly spread sample to request sea conditions for."""
    thinned = thin_valid_by_cell(filter_valid_positions(raw, POSITION_KEY + ["speed_knots"]))
    return evenly_spaced(thinned, k).select("row_id", "mmsi", "timestamp", "latitude", "longitude", "sog")


def head_valid_sample(raw: DataFrame, n: int = 10000) -> DataFrame:
    """The first n valid broadcasts in landing order, raw names and landed text (mmsi trimmed)."""
    if not 1 <= n <= 10000:
        raise ValueError("n must be between 1 and 10,000")
    mmsi = _typed_field("mmsi")
    valid = is_valid_position(mmsi, _typed_field("base_date_time"), _typed_field("latitude"),
                              _typed_field("longitude"))
    cols = [F.col("row_id")] + [(mmsi if f == "mmsi" else F.col(f)).alias(f) for f in SAMPLE_FIELDS]
    return raw.where(valid).select(*cols).orderBy("row_id").limit(n)


def position_quality(raw: DataFrame, clean: DataFrame | None = None) -> DataFrame:
    """One row of overlapping cleaning counters.

    Blanks are counted on landed text (null or ''); timestamps and coordinates
    after parsing; duplicates are valid rows minus distinct valid keys.
    """
    blank = F.create_map(*[
        x for f in RAW_POSITION_FIELDS
        for x in (F.lit(f), F.count_if(F.col(f).isNull() | (F.col(f) == "")))
    ])
    # Every broadcast is typed once: copies are counted by key, and the counters are sums over the keys.
    keys = canonicalize_positions(raw, POSITION_KEY).groupBy(*POSITION_KEY).agg(F.count("*").alias("_n"))
    lat, lon = F.col("latitude"), F.col("longitude")

    def rows(where: Column) -> Column:
        return F.coalesce(F.sum(F.when(where, F.col("_n"))), F.lit(0))

    counters = keys.agg(
        F.count_if(valid_flag(keys)).alias("kept_rows"),
        rows(F.col("timestamp").isNull()).alias("invalid_timestamps"),
        rows(lat.isNull() | lon.isNull()).alias("missing_coordinates"),
        rows(lat.isNotNull() & lon.isNotNull() & ~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)))
        .alias("invalid_coordinates"),
        rows(valid_flag(keys)).alias("_valid"),
    )
    landed = raw.agg(F.count(F.lit(1)).alias("raw_rows"), blank.alias("blank_counts"))
    both = counters.unionByName(landed, allowMissingColumns=True)
    agg = both.agg(*[F.first(c, ignorenulls=True).alias(c) for c in both.columns])
    return agg.select(
        "raw_rows", F.col("kept_rows").cast("bigint"), "blank_counts", "invalid_timestamps",
        "missing_coordinates", "invalid_coordinates",
        (F.col("_valid") - F.col("kept_rows")).cast("bigint").alias("duplicate_observations"),
    )


def position_extent(clean: DataFrame) -> DataFrame:
    """Exact distinct vessels and the time, latitude and longitude ranges."""
    return clean.agg(
        F.count_distinct("mmsi").cast("bigint").alias("distinct_vessels"),
        F.min("timestamp").alias("min_timestamp"), F.max("timestamp").alias("max_timestamp"),
        F.min("latitude").alias("min_latitude"), F.max("latitude").alias("max_latitude"),
        F.min("longitude").alias("min_longitude"), F.max("longitude").alias("max_longitude"),
    )


# ---------------------------------------------------------------- reference SQL

def _typed_positions_sql() -> str:
    iso = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?"
           r"(Z|[+-][0-9]{2}:[0-9]{2})?")
    trimmed = q.trim("base_date_time")
    # Zone-less text is UTC whatever the reading session's time zone is.
    t = (f"CASE WHEN regexp_matches({trimmed}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {trimmed} "
         f"ELSE {trimmed} || '+00:00' END")
    fill1 = f"regexp_replace({t}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '\\1T00:00:00\\2')"
    fill2 = (f"regexp_replace({fill1}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}})"
             f"(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '\\1:00\\2')")
    ts = (f"CASE WHEN regexp_full_match({trimmed}, '{iso}') "
          f"THEN timezone('UTC', TRY_CAST({fill2} AS TIMESTAMPTZ)) END")
    cols = ["row_id", f"NULLIF({q.trim('mmsi')}, '') AS mmsi", f"{ts} AS timestamp"]
    for f in RAW_POSITION_FIELDS[2:]:
        name = POSITION_RENAMES.get(f, f)
        if f in DOUBLE_FIELDS:
            cols.append(f"{q.decimal(f)} AS {name}")
        elif f in INT_FIELDS:
            d = q.decimal(f)
            cols.append(f"CASE WHEN ({d}) = floor({d}) AND abs({d}) < 2147483647 THEN CAST({d} AS INTEGER) END AS {name}")
        else:
            cols.append(f"{q.trim(f)} AS {name}")
    return f"SELECT {', '.join(cols)} FROM ais_broadcasts"


_VALID = ("mmsi IS NOT NULL AND timestamp IS NOT NULL AND latitude IS NOT NULL AND longitude IS NOT NULL "
          "AND latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180")
CANONICAL_POSITIONS_SQL = f"SELECT {', '.join(POSITION_COLUMNS)} FROM ({_typed_positions_sql()})"
VALID_POSITIONS_SQL = f"SELECT * FROM ({CANONICAL_POSITIONS_SQL}) WHERE {_VALID}"
DEDUP_POSITIONS_SQL = (
    "SELECT MIN(row_id) AS row_id, mmsi, timestamp, longitude, latitude, COUNT(*) AS copies "
    f"FROM ({VALID_POSITIONS_SQL}) GROUP BY mmsi, timestamp, longitude, latitude"
)
CLEAN_POSITIONS_SQL = (
    f"SELECT {', '.join(POSITION_COLUMNS)} FROM (SELECT *, row_number() OVER (PARTITION BY mmsi, timestamp, "
    f"longitude, latitude ORDER BY row_id) AS rn FROM ({VALID_POSITIONS_SQL})) WHERE rn = 1"
)
NORMALIZE_TIMESTAMPS_SQL = (
    "SELECT row_id, timestamp, strftime(timestamp, '%Y-%m-%dT%H:%M:%SZ') AS timestamp_text "
    f"FROM ({CANONICAL_POSITIONS_SQL})"
)
SPACETIME_BUCKET_SQL = (
    "SELECT row_id, date_trunc('hour', timestamp) AS hour, CAST(floor(latitude / 0.5) AS BIGINT) AS lat_cell, "
    f"CAST(floor(longitude / 0.5) AS BIGINT) AS lon_cell FROM ({VALID_POSITIONS_SQL})"
)
THIN_BY_CELL_SQL = (
    "SELECT row_id, mmsi, hour, lat_cell, lon_cell, timestamp, latitude, longitude FROM (SELECT *, "
    "row_number() OVER (PARTITION BY mmsi, hour, lat_cell, lon_cell ORDER BY timestamp, latitude, longitude, "
    "row_id) AS rn FROM (SELECT *, date_trunc('hour', timestamp) AS hour, "
    "CAST(floor(latitude / 0.5) AS BIGINT) AS lat_cell, CAST(floor(longitude / 0.5) AS BIGINT) AS lon_cell "
    f"FROM ({VALID_POSITIONS_SQL}))) WHERE rn = 1"
)
_RANKED_THIN_SQL = (
    "SELECT *, row_number() OVER (ORDER BY mmsi, timestamp, latitude, longitude, row_id) - 1 AS rank, "
    f"COUNT(*) OVER () AS n FROM (SELECT t.*, v.speed_knots AS sog FROM ({THIN_BY_CELL_SQL}) t "
    f"JOIN ({VALID_POSITIONS_SQL}) v USING (row_id))"
)
_SAMPLED_SQL = (
    f"SELECT r.*, CAST(s.i AS INTEGER) AS sample_pos FROM ({_RANKED_THIN_SQL}) r JOIN range(200) s(i) "
    "ON r.n > 200 AND r.rank = round_even(s.i * (r.n - 1) / 199.0, 0) "
    f"UNION ALL SELECT r.*, CAST(r.rank AS INTEGER) AS sample_pos FROM ({_RANKED_THIN_SQL}) r WHERE r.n <= 200"
)
EVENLY_SPACED_SAMPLE_SQL = f"SELECT sample_pos, row_id, rank FROM ({_SAMPLED_SQL})"
QUERY_POINTS_SQL = f"SELECT row_id, mmsi, timestamp, latitude, longitude, sog FROM ({_SAMPLED_SQL})"
HEAD_VALID_SAMPLE_SQL = (
    "SELECT a.row_id, v.mmsi, a.base_date_time, a.latitude, a.longitude, a.sog, a.cog, a.heading, a.vessel_type, "
    f"a.length, a.width, a.draft FROM ais_broadcasts a JOIN ({VALID_POSITIONS_SQL}) v USING (row_id) "
    "ORDER BY a.row_id LIMIT 10000"
)
POSITION_EXTENT_SQL = (
    "SELECT COUNT(DISTINCT mmsi) AS distinct_vessels, MIN(timestamp) AS min_timestamp, MAX(timestamp) AS "
    "max_timestamp, MIN(latitude) AS min_latitude, MAX(latitude) AS max_latitude, MIN(longitude) AS min_longitude, "
    f"MAX(longitude) AS max_longitude FROM ({CLEAN_POSITIONS_SQL})"
)
POSITION_QUALITY_SQL = (
    "SELECT CAST(COUNT(*) AS BIGINT) AS raw_rows, "
    f"(SELECT COUNT(*) FROM ({CLEAN_POSITIONS_SQL})) AS kept_rows, "
    "MAP {" + ", ".join(f"'{f}': (SELECT COUNT(*) FROM ais_broadcasts WHERE {f} IS NULL OR {f} = '')"
                        for f in RAW_POSITION_FIELDS) + "} AS blank_counts, "
    "COUNT(*) FILTER (WHERE timestamp IS NULL) AS invalid_timestamps, "
    "COUNT(*) FILTER (WHERE latitude IS NULL OR longitude IS NULL) AS missing_coordinates, "
    "COUNT(*) FILTER (WHERE latitude IS NOT NULL AND longitude IS NOT NULL AND NOT (latitude BETWEEN -90 AND 90 "
    "AND longitude BETWEEN -180 AND 180)) AS invalid_coordinates, "
    f"(SELECT COUNT(*) FROM ({VALID_POSITIONS_SQL})) - (SELECT COUNT(*) FROM ({CLEAN_POSITIONS_SQL})) "
    f"AS duplicate_observations FROM ({CANONICAL_POSITIONS_SQL})"
)
PLAN_REQUEST_BATCHES_SQL = (
    "SELECT query_date, latitude, longitude, coord_rank, CAST(floor(coord_rank / 50) AS INTEGER) AS batch_no, "
    "first_row_id, point_count FROM (SELECT *, row_number() OVER (PARTITION BY query_date ORDER BY first_row_id) - 1 "
    "AS coord_rank FROM (SELECT CAST(timestamp AS DATE) AS query_date, latitude, longitude, MIN(row_id) AS "
    f"first_row_id, COUNT(*) AS point_count FROM ({CLEAN_POSITIONS_SQL}) GROUP BY 1, 2, 3))"
)
STREAM_POSITION_COUNTERS_SQL = (
    "SELECT raw_rows, kept_rows, invalid_timestamps, missing_coordinates, invalid_coordinates, "
    f"duplicate_observations FROM ({POSITION_QUALITY_SQL})"
)
PENDING_REQUESTS_SQL = (
    f"WITH b AS ({PLAN_REQUEST_BATCHES_SQL}), "
    "batches AS (SELECT query_date, batch_no, list({'latitude': latitude, 'longitude': longitude} ORDER BY coord_rank) "
    "AS coordinates FROM b GROUP BY query_date, batch_no), "
    "landed AS (SELECT DISTINCT query_date, coordinates FROM marine_archive WHERE json_valid(body) AND "
    "json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) IN ('OBJECT', 'ARRAY')) "
    "SELECT query_date, batch_no, coordinates FROM batches WHERE NOT EXISTS (SELECT 1 FROM landed l "
    "WHERE l.query_date = batches.query_date AND l.coordinates = batches.coordinates)"
)
