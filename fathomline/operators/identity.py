"""Vessel identity search pages: hits, field precedence, per-page quality.

Each landed page is parsed once as VARIANT. The hit array is the first
non-empty array among ``entries``, ``data`` and ``results``; every object hit
becomes one identity row whose fields are chosen from the hit itself (E), its
self-reported part (S, when an object) and its first registry record (R).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from ..functions.text import trim_ws
from ..functions.timestamps import parse_utc_timestamp
from . import sqltext as q

# Keys that may hold the hits of a page, in the order they are tried.
HIT_KEYS = ["entries", "data", "results"]

# The eight identity fields of a hit, in output order.
IDENTITY_FIELDS = ["vessel_id", "vessel_type", "name", "flag", "mmsi", "imo", "speed_knots", "updated_at"]

_PART_FIELDS = [
    "id", "vessel_id", "vesselType", "shiptype", "shipname", "name", "vessel_name", "flag", "mmsi", "imo",
    "speedKnots", "updatedAt", "updated_at", "selfReportedInfo", "registryInfo",
]
_PART_TYPE = "struct<" + ",".join(f"{f}:variant" for f in _PART_FIELDS) + ">"

# Field precedence: (part, key) candidates in the order they are tried.
PRECEDENCE = {
    "vessel_id": [("E", "id"), ("S", "id"), ("R", "id"), ("E", "vessel_id")],
    "vessel_type": [("E", "vesselType"), ("S", "vesselType"), ("R", "vesselType"),
                    ("E", "shiptype"), ("S", "shiptype"), ("R", "shiptype")],
    "name": [("S", "shipname"), ("R", "shipname"), ("E", "shipname"), ("E", "name"), ("E", "vessel_name")],
    "flag": [("R", "flag"), ("S", "flag"), ("E", "flag")],
    "mmsi": [("S", "mmsi"), ("R", "mmsi"), ("E", "mmsi")],
    "imo": [("S", "imo"), ("R", "imo"), ("E", "imo")],
    "speed_knots": [("E", "speedKnots"), ("S", "speedKnots"), ("R", "speedKnots")],
    "updated_at": [("E", "updatedAt"), ("S", "updatedAt"), ("R", "updatedAt"), ("E", "updated_at")],
}

_WHOLE_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT")
_NUMERIC_TYPES = (*_WHOLE_TYPES, "DOUBLE", "FLOAT")


def _is_number(v: Column) -> Column:
    t = F.schema_of_variant(v)
    return t.isin(*_NUMERIC_TYPES) | t.startswith("DECIMAL")


def usable_text(v: Column) -> Column:
    """Text of a candidate, or null when it is missing, blank or the number 0.

    Numbers are written as integers; objects, lists and booleans are not usable.
    """
    kind = F.schema_of_variant(v)
    as_text = F.try_variant_get(v, "$", "string")
    # Whole numbers keep all their digits; a fraction is cut off.
    exact = F.when(F.schema_of_variant(v).isin(*_WHOLE_TYPES), as_text.try_cast("decimal(38,0)"))
    as_num = F.try_variant_get(v, "$", "double")
    whole = F.coalesce(exact, (as_num - as_num % 1).try_cast("decimal(38,0)"))
    trimmed = trim_ws(as_text)
    return (
        F.when(v.isNull(), F.lit(None).cast("string"))
        .when(kind == "STRING", F.when(trimmed != "", trimmed))
        .when(_is_number(v), F.when(as_num != 0, whole.cast("string")))
    )


def usable_speed(v: Column) -> Column:
    """Speed as a double; 0 is a real value, blank text is not."""
    kind = F.schema_of_variant(v)
    text = trim_ws(F.try_variant_get(v, "$", "string"))
    return (
        F.when(v.isNull(), F.lit(None).cast("double"))
        .when(_is_number(v), F.try_variant_get(v, "$", "double"))
        .when(kind == "STRING", parse_decimal(text))
    )


def page_hits(pages: DataFrame) -> DataFrame:
    """Pages parsed: ``_page`` (variant or null), ``source_key``, ``_hits`` array and ``total_reported``."""
    v = F.try_parse_json("body")
    first = F.substring(trim_ws(F.col("body")), 1, 1)
    is_object = v.isNotNull() & (first == "{")
    arrays = {k: F.try_variant_get(F.col("_page"), f"$.{k}", "array<variant>") for k in HIT_KEYS}
    key = None
    for k in HIT_KEYS:
        cond = F.coalesce(F.size(arrays[k]) > 0, F.lit(False))
        key = F.when(cond, F.lit(k)) if key is None else key.when(cond, F.lit(k))
    hits = None
    for k in HIT_KEYS:
        hits = F.when(F.col("source_key") == k, arrays[k]) if hits is None else hits.when(F.col("source_key") == k, arrays[k])
    stated = F.try_variant_get(F.col("_page"), "$.total", "variant")
    total = F.when(_is_number(stated), F.try_variant_get(stated, "$", "double"))
    total_reported = F.when(total > 0, total.cast("bigint")).otherwise(F.size("_hits").cast("bigint"))
    return (
        pages.withColumn("_page", F.when(is_object, v))
        .withColumn("source_key", key)
        .withColumn("_hits", hits)
        .withColumn("total_reported", F.when(F.col("_hits").isNotNull(), total_reported))
    )


def object_hits(pages: DataFrame) -> DataFrame:
    """One row per object hit with its position in the chosen array (non-objects still count)."""
    parsed = page_hits(pages)
    rows = parsed.select("*", F.posexplode("_hits").alias("entry_pos", "_hit"))
    e = F.try_variant_get("_hit", "$", _PART_TYPE)
    return rows.withColumn("_E", e).where(F.col("_E").isNotNull()).withColumn(
        "entry_pos", F.col("entry_pos").cast("int")
    )


def scan_identity_json(pages: DataFrame) -> DataFrame:
    """(response_id, source_key, entry_pos, entry_json, total_reported) per object hit."""
    return object_hits(pages).select(
        "response_id", "source_key", "entry_pos", F.to_json("_hit").alias("entry_json"), "total_reported"
    )


def flatten_hits(hits: DataFrame) -> DataFrame:
    """Choose each identity field from the hit's parts in the fixed precedence order."""
    parts = hits.withColumn("_S", F.try_variant_get("_E.selfReportedInfo", "$", _PART_TYPE)).withColumn(
        "_R", F.try_variant_get("_E.registryInfo", "$[0]", _PART_TYPE)
    ).withColumn(
        "_R", F.when(F.try_variant_get("_E.registryInfo", "$", "array<variant>").isNotNull(), F.col("_R"))
    )
    cols = []
    for field, chain in PRECEDENCE.items():
        pick = usable_speed if field == "speed_knots" else usable_text
        value = F.coalesce(*[pick(F.col(f"_{part}.{key}")) for part, key in chain])
        if field == "updated_at":
            value = parse_utc_timestamp(value)
        cols.append(value.alias(field))
    return parts.select("response_id", "entry_pos", *cols)


def canonical_field_report(spark: SparkSession) -> DataFrame:
    """Which source fields each identity field is taken from, in the order they are tried."""
    parts = {"E": "entry", "S": "selfReportedInfo", "R": "registryInfo[0]"}
    return spark.createDataFrame(
        [(field, place, f"{parts[part]}.{key}") for field, chain in PRECEDENCE.items() for place, (part, key) in enumerate(chain, 1)],
        "canonical_field string, priority int, source_field string")


def flatten_identity(pages: DataFrame) -> DataFrame:
    return flatten_hits(object_hits(pages))


def clean_identity(pages: DataFrame) -> DataFrame:
    """One identity row per object hit of every landed page (re-landed copies included)."""
    return flatten_identity(pages)


def identity_quality(pages: DataFrame, identities: DataFrame | None = None) -> DataFrame:
    """Per page that parses to an object: reported total, rows kept, nulls per field."""
    parsed = page_hits(pages).where(F.col("_page").isNotNull()).select(
        "response_id", F.coalesce("total_reported", F.lit(0)).cast("bigint").alias("reported_total")
    )
    ids = identities if identities is not None else clean_identity(pages)
    per_page = ids.groupBy("response_id").agg(
        F.count(F.lit(1)).alias("rows_kept"),
        *[F.count_if(F.col(f).isNull()).alias(f"_n_{f}") for f in IDENTITY_FIELDS],
    )
    joined = parsed.join(per_page, "response_id", "left")
    counts = F.create_map(*[x for f in IDENTITY_FIELDS for x in (F.lit(f), F.coalesce(F.col(f"_n_{f}"), F.lit(0)))])
    return joined.select(
        "response_id", "reported_total", F.coalesce("rows_kept", F.lit(0)).cast("bigint").alias("rows_kept"),
        counts.cast("map<string,bigint>").alias("null_counts"),
    )


# ---------------------------------------------------------------- reference SQL

def _identity_sql() -> str:
    def part(p: str, key: str) -> str:
        return {"E": f"json_extract(hit, '$.{key}')",
                "S": f"CASE WHEN json_type(json_extract(hit, '$.selfReportedInfo')) = 'OBJECT' "
                     f"THEN json_extract(hit, '$.selfReportedInfo.{key}') END",
                "R": f"CASE WHEN json_type(json_extract(hit, '$.registryInfo')) = 'ARRAY' AND "
                     f"json_type(json_extract(hit, '$.registryInfo[0]')) = 'OBJECT' "
                     f"THEN json_extract(hit, '$.registryInfo[0].{key}') END"}[p]

    numeric = "('BIGINT', 'UBIGINT', 'DOUBLE')"

    def text(v: str) -> str:
        s = q.trim(f"json_extract_string({v}, '$')")
        return (f"CASE WHEN json_type({v}) = 'VARCHAR' THEN NULLIF({s}, '') "
                f"WHEN json_type({v}) IN {numeric} AND CAST({v} AS DOUBLE) <> 0 "
                f"THEN CAST(CAST(trunc(CAST({v} AS DOUBLE)) AS BIGINT) AS VARCHAR) END")

    def speed(v: str) -> str:
        s = q.trim(f"json_extract_string({v}, '$')")
        return (f"CASE WHEN json_type({v}) IN {numeric} THEN CAST({v} AS DOUBLE) "
                f"WHEN json_type({v}) = 'VARCHAR' THEN TRY_CAST(NULLIF({s}, '') AS DOUBLE) END")

    cols = []
    for field, chain in PRECEDENCE.items():
        pick = speed if field == "speed_knots" else text
        expr = "COALESCE(" + ", ".join(pick(part(p, k)) for p, k in chain) + ")"
        if field == "updated_at":
            iso = (r"[0-9]{4}-[0-9]{2}-[0-9]{2}([T ]([01][0-9]|2[0-3]):[0-5][0-9](:[0-5][0-9](\.[0-9]+)?)?)?"
                   r"(Z|[+-][0-9]{2}:[0-9]{2})?")
            z = f"CASE WHEN regexp_matches({expr}, '(Z|[+-][0-9]{{2}}:[0-9]{{2}})$') THEN {expr} ELSE {expr} || '+00:00' END"
            f1 = f"regexp_replace({z}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}})(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '\\1T00:00:00\\2')"
            f2 = (f"regexp_replace({f1}, '^([0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}[T ][0-9]{{2}}:[0-9]{{2}})"
                  f"(Z|[+-][0-9]{{2}}:[0-9]{{2}})$', '\\1:00\\2')")
            expr = f"CASE WHEN regexp_full_match({expr}, '{iso}') THEN timezone('UTC', TRY_CAST({f2} AS TIMESTAMPTZ)) END"
        cols.append(f"{expr} AS {field}")
    keys = " ".join(
        f"WHEN json_type(json_extract(body, '$.{k}')) = 'ARRAY' AND json_array_length(json_extract(body, '$.{k}')) > 0 "
        f"THEN '{k}'" for k in HIT_KEYS)
    return f"""
WITH p AS (
  SELECT response_id, body FROM identity_responses
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) = 'OBJECT'
), k AS (SELECT *, CASE {keys} END AS source_key FROM p),
h AS (
  SELECT response_id, CAST(i AS INTEGER) AS entry_pos, json_extract(body, '$.' || source_key || '[' || i || ']') AS hit
  FROM k, range(0, CAST(CASE WHEN source_key IS NULL THEN 0
                        ELSE json_array_length(json_extract(body, '$.' || source_key)) END AS BIGINT)) t(i)
)
SELECT response_id, entry_pos, {', '.join(cols)} FROM h WHERE json_type(hit) = 'OBJECT'"""


FLATTEN_IDENTITY_SQL = _identity_sql()


def _identity_quality_sql() -> str:
    keys = " ".join(
        f"WHEN json_type(json_extract(body, '$.{k}')) = 'ARRAY' AND json_array_length(json_extract(body, '$.{k}')) > 0 "
        f"THEN '{k}'" for k in HIT_KEYS)
    total = "TRY_CAST(json_extract(body, '$.total') AS DOUBLE)"
    nulls = ", ".join(
        f"'{f}': COUNT(i.entry_pos) FILTER (WHERE i.{f} IS NULL)" for f in IDENTITY_FIELDS)
    return f"""
WITH p AS (
  SELECT response_id, body FROM identity_responses
  WHERE json_valid(body) AND json_type(CASE WHEN json_valid(body) THEN body ELSE 'null' END) = 'OBJECT'
), k AS (SELECT *, CASE {keys} END AS source_key FROM p),
t AS (
  SELECT response_id, CAST(CASE WHEN source_key IS NULL THEN 0 WHEN {total} > 0 THEN trunc({total})
         ELSE json_array_length(json_extract(body, '$.' || source_key)) END AS BIGINT) AS reported_total FROM k
), i AS ({FLATTEN_IDENTITY_SQL})
SELECT t.response_id, t.reported_total, COUNT(i.entry_pos) AS rows_kept, MAP {{{nulls}}} AS null_counts
FROM t LEFT JOIN i ON i.response_id = t.response_id GROUP BY t.response_id, t.reported_total"""


IDENTITY_QUALITY_SQL = _identity_quality_sql()
