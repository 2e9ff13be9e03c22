"""Monthly fuel reports: scanning, typing, canonical labels, validation, features.

The landed table holds every field as text, exactly as in the CSV line. These
operators type it without inventing values: unparseable numbers become null,
text is trimmed, known lower-case spellings are relabelled, and each report
gets the first validation rule it fails.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.numbers import parse_decimal
from ..functions.text import normalize_header, normalized_names, standardize_text
from . import sqltext as q

# The ten data columns of a fuel report, in landed order.
FUEL_COLUMNS = [
    "ship_id", "ship_type", "route_id", "month", "distance", "fuel_type",
    "fuel_consumption", "co2_emissions", "weather_conditions", "engine_efficiency",
]
FUEL_TEXT_COLUMNS = ["ship_id", "ship_type", "route_id", "month", "fuel_type", "weather_conditions"]
FUEL_NUMERIC_COLUMNS = ["distance", "fuel_consumption", "co2_emissions", "engine_efficiency"]

# Missing-value tokens of the CSV reader, case and spacing as written.
CSV_NULL_TOKENS = [
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
]

# Exact relabelling of known spellings to canonical labels.
FUEL_TYPE_LABELS = {"diesel": "Diesel", "diesel fuel": "Diesel", "hfo": "HFO", "heavy fuel oil": "HFO"}
WEATHER_LABELS = {"calm": "Calm", "moderate": "Moderate", "stormy": "Stormy"}
MONTH_NAMES = [
    "January", "February", "March", "April", "May", "June",
    "July", "August", "September", "October", "November", "December",
]
MONTH_LABELS = {m.lower(): m for m in MONTH_NAMES}

# Valid categories of a fuel report.
VALID_FUEL_TYPES = ["Diesel", "HFO"]
VALID_WEATHER = ["Calm", "Moderate", "Stormy"]
VALID_SHIP_TYPES = ["Fishing Trawler", "Oil Service Boat", "Surfer Boat", "Tanker Ship"]

# Validation rules, in the order they are tried.
INVALID_REASONS = [
    "blank_ship_id", "negative_distance", "negative_fuel_consumption", "negative_co2_emissions",
    "efficiency_out_of_range", "unknown_fuel_type", "unknown_weather", "unknown_ship_type",
]

# Canonical field names of a fuel record and the source column each comes from.
CANONICAL_FIELDS = [
    ("vessel_id", "ship_id"), ("vessel_type", "ship_type"), ("route_id", "route_id"),
    ("period", "month"), ("distance", "distance"), ("fuel_type", "fuel_type"),
    ("fuel_consumption", "fuel_consumption"), ("co2_emissions", "co2_emissions"),
    ("weather_condition", "weather_conditions"), ("engine_efficiency", "engine_efficiency"),
    ("cargo_capacity", None), ("cargo_load", None), ("speed", None),
    ("wind_speed", None), ("wave_height", None), ("current_speed", None),
]


# ---------------------------------------------------------------- sources

def read_fuel_csv(spark: SparkSession, path: str) -> DataFrame:
    """Read landed fuel CSV files as text with normalised headers.

    A missing path is an error, and so are files whose headers differ. Doubled quotes are unescaped. Missing-value
    tokens are left for :func:`scan_fuel_text`.
    """
    df = (
        spark.read.option("header", True).option("escape", '"').option("inferSchema", False)
        .option("nullValue", None).option("emptyValue", "").option("enforceSchema", False).csv(path)
    )
    return df.toDF(*normalized_names(df.columns, normalize_header))


def scan_fuel_text(raw: DataFrame) -> DataFrame:
    """Fuel fields as text; the CSV reader's missing-value tokens become null."""
    cols = [F.when(F.col(c).isin(CSV_NULL_TOKENS), F.lit(None).cast("string")).otherwise(F.col(c)).alias(c)
            for c in FUEL_COLUMNS]
    return raw.select("record_id", *cols)


def require_columns(df: DataFrame, required: list[str] = FUEL_COLUMNS) -> DataFrame:
    """(column_name, present) for each required column, matched ignoring case."""
    spark = df.sparkSession
    have = {c.lower() for c in df.columns}
    rows = [(c, c.lower() in have) for c in required]
    return spark.createDataFrame(rows, "column_name string, present boolean")


def missing_required(df: DataFrame, required: list[str] = FUEL_COLUMNS) -> list[str]:
    have = {c.lower() for c in df.columns}
    return [c for c in required if c.lower() not in have]


def check_required(df: DataFrame, required: list[str] = FUEL_COLUMNS) -> DataFrame:
    """Fail with the list of absent columns; otherwise bind them by their required names."""
    absent = missing_required(df, required)
    if absent:
        raise ValueError(f"required columns missing: {absent}")
    lookup = {c.lower(): c for c in df.columns}
    others = [c for c in df.columns if c.lower() not in {r.lower() for r in required}]
    return df.select(*others, *[F.col(lookup[r.lower()]).alias(r) for r in required])


# ---------------------------------------------------------------- typing

def _relabel(col: Column, mapping: dict[str, str]) -> Column:
    """Exact relabelling through a literal map; values not in the map pass unchanged."""
    lookup = F.create_map(*[F.lit(x) for kv in mapping.items() for x in kv])
    return F.coalesce(F.try_element_at(lookup, col), col)


def coerce_numeric(raw: DataFrame) -> DataFrame:
    """The four numeric fields parsed; anything but a plain decimal number is null."""
    return raw.select("record_id", *[parse_decimal(c).alias(c) for c in FUEL_NUMERIC_COLUMNS])


def standardize_strings(raw: DataFrame) -> DataFrame:
    """The six text fields: empty text to null, then surrounding white space removed."""
    return raw.select("record_id", *[standardize_text(c).alias(c) for c in FUEL_TEXT_COLUMNS])


def canonical_labels(df: DataFrame) -> DataFrame:
    """Relabel fuel type, weather and month spellings; other values pass unchanged."""
    return (
        df.withColumn("fuel_type", _relabel(F.col("fuel_type"), FUEL_TYPE_LABELS))
        .withColumn("weather_conditions", _relabel(F.col("weather_conditions"), WEATHER_LABELS))
        .withColumn("month", _relabel(F.col("month"), MONTH_LABELS))
    )


def canonicalize_categories(raw: DataFrame) -> DataFrame:
    """Canonical fuel type, weather and month of every report."""
    return canonical_labels(standardize_strings(raw)).select(
        "record_id", "fuel_type", "weather_conditions", "month"
    )


def typed_fuel(raw: DataFrame) -> DataFrame:
    """Every report with parsed numbers and standardised, canonical text (no row dropped).

    The typed row is emitted through a one-element ``inline`` generator so that
    validation and training filters stay above it: each field is typed once.
    """
    text = {c: standardize_text(c) for c in FUEL_TEXT_COLUMNS}
    text["fuel_type"] = _relabel(text["fuel_type"], FUEL_TYPE_LABELS)
    text["weather_conditions"] = _relabel(text["weather_conditions"], WEATHER_LABELS)
    text["month"] = _relabel(text["month"], MONTH_LABELS)
    cols = [
        (text[c] if c in text else parse_decimal(c)).alias(c) for c in FUEL_COLUMNS
    ]
    return raw.select(F.inline(F.array(F.struct(F.col("record_id"), *cols))))


def invalid_reason(df: DataFrame) -> Column:
    """First failing validation rule of a typed report, or null when it passes."""
    def unknown(c: str, valid: list[str]) -> Column:
        col = F.col(c)
        return col.isNull() | ((col != "") & ~col.isin(valid))

    eff = F.col("engine_efficiency")
    return (
        F.when(F.col("ship_id") == "", "blank_ship_id")
        .when(F.col("distance") < 0, "negative_distance")
        .when(F.col("fuel_consumption") < 0, "negative_fuel_consumption")
        .when(F.col("co2_emissions") < 0, "negative_co2_emissions")
        .when((eff < 0) | (eff > 100), "efficiency_out_of_range")
        .when(unknown("fuel_type", VALID_FUEL_TYPES), "unknown_fuel_type")
        .when(unknown("weather_conditions", VALID_WEATHER), "unknown_weather")
        .when(unknown("ship_type", VALID_SHIP_TYPES), "unknown_ship_type")
    )


def flag_invalid_fuel(raw: DataFrame) -> DataFrame:
    """(record_id, invalid_reason) for every landed report."""
    typed = typed_fuel(raw)
    return typed.select("record_id", invalid_reason(typed).alias("invalid_reason"))


def with_invalid_reason(typed: DataFrame) -> DataFrame:
    return typed.withColumn("invalid_reason", invalid_reason(typed))


def clean_fuel(raw: DataFrame) -> DataFrame:
    """Typed, canonical reports that pass validation; repeats and outliers stay."""
    typed = typed_fuel(check_required(raw))
    return typed.where(invalid_reason(typed).isNull())


def build_features(clean: DataFrame) -> DataFrame:
    """Clean reports plus the model's ratio and month features.

    Ratios are null when efficiency is 0 or an operand is null; the month number
    is 1-12 for an exact English month name and null otherwise.
    """
    eff = F.col("engine_efficiency")
    usable = eff.isNotNull() & (eff != 0)
    return (
        clean.withColumn("distance_per_efficiency", F.when(usable, F.col("distance") / eff))
        .withColumn("efficiency_inverse", F.when(usable, F.lit(1.0) / eff))
        .withColumn("month_number", month_number(F.col("month")))
    )


def month_number(month: Column) -> Column:
    """1 for January through 12 for December, by exact match; anything else is null."""
    lookup = F.create_map(*[x for i, m in enumerate(MONTH_NAMES) for x in (F.lit(m), F.lit(i + 1))])
    return F.try_element_at(lookup, month).cast("int")


def map_canonical(clean: DataFrame) -> DataFrame:
    """Clean reports under the sixteen canonical field names; unavailable fields are null."""
    cols = [
        (F.col(src) if src else F.lit(None).cast("double")).alias(dst) for dst, src in CANONICAL_FIELDS
    ]
    return clean.select("record_id", *cols)


def canonical_field_report(spark: SparkSession) -> DataFrame:
    """Which canonical fields the fuel source provides, and from which column."""
    rows = [(dst, src, src is not None) for dst, src in CANONICAL_FIELDS]
    return spark.createDataFrame(rows, "canonical_field string, source_column string, available boolean")


# ---------------------------------------------------------------- reference SQL

def _typed_sql(table: str = "fuel_logs") -> str:
    def relabel(expr: str, mapping: dict[str, str]) -> str:
        whens = " ".join(f"WHEN {expr} = '{s}' THEN '{d}'" for s, d in mapping.items())
        return f"CASE {whens} ELSE {expr} END"

    cols = []
    for c in FUEL_COLUMNS:
        if c in FUEL_NUMERIC_COLUMNS:
            cols.append(f"{q.decimal(c)} AS {c}")
        else:
            e = q.standardize(c)
            if c == "fuel_type":
                e = relabel(f"({e})", FUEL_TYPE_LABELS)
            elif c == "weather_conditions":
                e = relabel(f"({e})", WEATHER_LABELS)
            elif c == "month":
                e = relabel(f"({e})", MONTH_LABELS)
            cols.append(f"{e} AS {c}")
    return f"SELECT record_id, {', '.join(cols)} FROM {table}"


def _reason_sql() -> str:
    def unknown(c: str, valid: list[str]) -> str:
        lst = ", ".join(f"'{v}'" for v in valid)
        return f"({c} IS NULL OR ({c} <> '' AND {c} NOT IN ({lst})))"

    return (
        "CASE WHEN ship_id = '' THEN 'blank_ship_id' "
        "WHEN distance < 0 THEN 'negative_distance' "
        "WHEN fuel_consumption < 0 THEN 'negative_fuel_consumption' "
        "WHEN co2_emissions < 0 THEN 'negative_co2_emissions' "
        "WHEN engine_efficiency < 0 OR engine_efficiency > 100 THEN 'efficiency_out_of_range' "
        f"WHEN {unknown('fuel_type', VALID_FUEL_TYPES)} THEN 'unknown_fuel_type' "
        f"WHEN {unknown('weather_conditions', VALID_WEATHER)} THEN 'unknown_weather' "
        f"WHEN {unknown('ship_type', VALID_SHIP_TYPES)} THEN 'unknown_ship_type' END"
    )


TYPED_FUEL_SQL = _typed_sql()
FLAGGED_FUEL_SQL = f"SELECT *, {_reason_sql()} AS invalid_reason FROM ({TYPED_FUEL_SQL})"
CLEAN_FUEL_SQL = (
    f"SELECT record_id, {', '.join(FUEL_COLUMNS)} FROM ({FLAGGED_FUEL_SQL}) WHERE invalid_reason IS NULL"
)
COERCE_NUMERIC_SQL = (
    f"SELECT record_id, {', '.join(q.decimal(c) + ' AS ' + c for c in FUEL_NUMERIC_COLUMNS)} FROM fuel_logs"
)
STANDARDIZE_STRINGS_SQL = (
    f"SELECT record_id, {', '.join(q.standardize(c) + ' AS ' + c for c in FUEL_TEXT_COLUMNS)} FROM fuel_logs"
)
CANONICAL_CATEGORIES_SQL = (
    f"SELECT record_id, fuel_type, weather_conditions, month FROM ({TYPED_FUEL_SQL})"
)
INVALID_REASON_SQL = f"SELECT record_id, invalid_reason FROM ({FLAGGED_FUEL_SQL})"
SCAN_FUEL_TEXT_SQL = "SELECT record_id, " + ", ".join(
    f"CASE WHEN {c} IN ({', '.join(repr(t) for t in CSV_NULL_TOKENS)}) THEN NULL ELSE {c} END AS {c}"
    for c in FUEL_COLUMNS
) + " FROM fuel_logs"
FEATURES_SQL = (
    "SELECT record_id, "
    "CASE WHEN engine_efficiency <> 0 THEN distance / engine_efficiency END AS distance_per_efficiency, "
    "CASE WHEN engine_efficiency <> 0 THEN 1.0 / engine_efficiency END AS efficiency_inverse, "
    "CAST(CASE month " + " ".join(f"WHEN '{m}' THEN {i + 1}" for i, m in enumerate(MONTH_NAMES))
    + f" END AS INTEGER) AS month_number FROM ({CLEAN_FUEL_SQL})"
)
MODELING_DATASET_SQL = (
    "SELECT c.*, f.distance_per_efficiency, f.efficiency_inverse, f.month_number "
    f"FROM ({CLEAN_FUEL_SQL}) c JOIN ({FEATURES_SQL}) f USING (record_id)"
)
MAP_CANONICAL_SQL = (
    "SELECT record_id, "
    + ", ".join((f"{src} AS {dst}" if src else f"CAST(NULL AS DOUBLE) AS {dst}") for dst, src in CANONICAL_FIELDS)
    + f" FROM ({CLEAN_FUEL_SQL})"
)
REQUIRE_COLUMNS_SQL = (
    "SELECT r.column_name, EXISTS (SELECT 1 FROM information_schema.columns c WHERE c.table_name = 'fuel_logs' "
    "AND lower(c.column_name) = r.column_name) AS present FROM (VALUES "
    + ", ".join(f"('{c}')" for c in FUEL_COLUMNS) + ") r(column_name)"
)
