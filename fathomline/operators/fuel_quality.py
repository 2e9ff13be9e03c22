"""Quality profile of the fuel cleaning: missing values, repeats, outliers, distributions.

Counts that describe the landed data (missing, duplicate, invalid, outlier) are
taken before invalid rows are dropped; distributions describe the clean table.
Quartile-based figures come in an exact form (Spark's ``percentile``, whose
state grows with the number of distinct values) and an approximate form
(``percentile_approx``, bounded state) for very large histories.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from . import fuel
from .fuel import FUEL_COLUMNS, FUEL_NUMERIC_COLUMNS, FUEL_TEXT_COLUMNS
from .quantiles import exact_quantiles

# Rank accuracy of the approximate quartiles: relative rank error at most 1 / accuracy.
APPROX_ACCURACY = 10000


def missing_profile(typed: DataFrame) -> DataFrame:
    """Nulls per data column, their total and percentage of all cells (one row per column)."""
    aggs = [F.count_if(F.col(c).isNull()).alias(c) for c in FUEL_COLUMNS] + [F.count(F.lit(1)).alias("_rows")]
    one = typed.agg(*aggs)
    total = sum((F.col(c) for c in FUEL_COLUMNS), F.lit(0))
    pct = F.lit(100.0) * total / F.greatest(F.col("_rows") * len(FUEL_COLUMNS), F.lit(1))
    stacked = one.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("missing_count"))
                             for c in FUEL_COLUMNS])).alias("m"),
        total.cast("bigint").alias("total_missing"),
        pct.cast("double").alias("missing_percent"),
    )
    return stacked.select("m.column_name", F.col("m.missing_count").cast("bigint").alias("missing_count"),
                          "total_missing", "missing_percent")


def duplicate_row_count(typed: DataFrame) -> DataFrame:
    """Rows that repeat an earlier row in all ten data columns (nulls equal nulls)."""
    groups = typed.groupBy(*FUEL_COLUMNS).agg(F.count(F.lit(1)).alias("g"))
    return groups.agg(F.coalesce(F.sum(F.col("g") - 1), F.lit(0)).cast("bigint").alias("duplicate_count"))


def _quartile_bounds(typed: DataFrame, approximate: bool) -> dict[str, tuple[float | None, float | None]]:
    """(Q1, Q3) of each numeric column over non-null values; one row per column is collected."""
    if approximate:
        row = typed.agg(*[F.percentile_approx(c, [0.25, 0.75], APPROX_ACCURACY).alias(c) for c in FUEL_NUMERIC_COLUMNS]).first()
    else:
        found = exact_quantiles(typed, FUEL_NUMERIC_COLUMNS, [0.25, 0.75]).collect()
        row = dict.fromkeys(FUEL_NUMERIC_COLUMNS) | {r["column_name"]: r["quantiles"] for r in found}
    out = {}
    for c in FUEL_NUMERIC_COLUMNS:
        v = row[c]
        out[c] = (None, None) if v is None else (v[0], v[1])
    return out


def _flag_outliers(typed: DataFrame, bounds: dict) -> DataFrame:
    flags = []
    for c in FUEL_NUMERIC_COLUMNS:
        q1, q3 = bounds[c]
        if q1 is None:
            flags.append(F.lit(False))
            continue
        iqr = q3 - q1
        lo, hi = q1 - 1.5 * iqr, q3 + 1.5 * iqr
        flags.append(F.coalesce((F.col(c) < F.lit(lo)) | (F.col(c) > F.lit(hi)), F.lit(False)))
    names = F.filter(
        F.array(*[F.when(f, F.lit(c)) for f, c in zip(flags, FUEL_NUMERIC_COLUMNS)]),
        lambda x: x.isNotNull(),
    )
    return typed.select("record_id", names.alias("outlier_columns")).select(
        "record_id", (F.size("outlier_columns") > 0).alias("is_outlier"), "outlier_columns"
    )


def flag_iqr_outliers(typed: DataFrame) -> DataFrame:
    """Rows with a value strictly outside the 1.5-IQR fences of its column (exact quartiles)."""
    return _flag_outliers(typed, _quartile_bounds(typed, approximate=False))


def approx_iqr_outliers(typed: DataFrame) -> DataFrame:
    """As :func:`flag_iqr_outliers`, with approximate quartiles of bounded memory."""
    return _flag_outliers(typed, _quartile_bounds(typed, approximate=True)).select("record_id", "is_outlier")


def category_counts(clean: DataFrame) -> DataFrame:
    """Frequency of every value (null and '' included) of the six text columns."""
    stacked = clean.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value"))
                             for c in FUEL_TEXT_COLUMNS])).alias("kv")
    ).select("kv.column_name", "kv.value")
    return stacked.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("count"))


def _summary(clean: DataFrame, approximate: bool, digits: int | None) -> DataFrame:
    aggs = []
    for c in FUEL_NUMERIC_COLUMNS:
        x = F.col(c)
        pct = F.percentile_approx(x, [0.25, 0.5, 0.75], APPROX_ACCURACY) if approximate else F.lit(None)
        aggs.append(F.struct(
            F.lit(c).alias("column_name"), F.count(x).alias("count"), F.avg(x).alias("mean"),
            F.stddev_samp(x).alias("std"), F.min(x).alias("min"), pct.alias("p"), F.max(x).alias("max"),
        ).alias(c))
    one = clean.agg(*aggs)
    s = one.select(F.explode(F.array(*[F.col(c) for c in FUEL_NUMERIC_COLUMNS])).alias("s")).select("s.*")
    if not approximate:
        exact = exact_quantiles(clean, FUEL_NUMERIC_COLUMNS, [0.25, 0.5, 0.75]).withColumnRenamed("quantiles", "p")
        s = s.drop("p").join(exact, "column_name", "left")

    def r(e):
        return F.bround(e, digits) if digits is not None else e

    return s.select(
        "column_name", F.col("count").cast("bigint"),
        r(F.col("mean")).alias("mean"), r(F.col("std")).alias("std"), r(F.col("min")).alias("min"),
        r(F.col("p")[0]).alias("q25"), r(F.col("p")[1]).alias("median"), r(F.col("p")[2]).alias("q75"),
        r(F.col("max")).alias("max"),
    )


def numeric_summary(clean: DataFrame) -> DataFrame:
    """count, mean, sample std, min, quartiles (interpolated), max; rounded half-even to 4 places."""
    return _summary(clean, approximate=False, digits=4)


def approx_numeric_summary(clean: DataFrame) -> DataFrame:
    """As :func:`numeric_summary` with approximate quartiles and no rounding."""
    return _summary(clean, approximate=True, digits=None)


def fuel_quality_report(raw: DataFrame) -> DataFrame:
    """One-row summary: rows in and out, missing, duplicate, invalid and outlier counts.

    Spark keeps equal tables once. If the caller keeps the typed reports already, they
    are used and stay kept.
    """
    typed = fuel.with_invalid_reason(fuel.typed_fuel(raw))
    kept = typed.storageLevel.useMemory or typed.storageLevel.useDisk
    if not kept:
        typed.persist()
    try:
        counts = typed.agg(
            F.count(F.lit(1)).alias("original_row_count"),
            F.count_if(F.col("invalid_reason").isNull()).alias("processed_row_count"),
            F.count_if(F.col("invalid_reason").isNotNull()).alias("invalid_record_count"),
        ).first()
        missing = missing_profile(typed).select("total_missing", "missing_percent").first()
        dups = duplicate_row_count(typed).first()["duplicate_count"]
        outliers = flag_iqr_outliers(typed).where("is_outlier").count()
    finally:
        if not kept:
            typed.unpersist()
    row = (
        counts["original_row_count"], counts["processed_row_count"],
        missing["total_missing"] if missing else 0, missing["missing_percent"] if missing else 0.0,
        dups, counts["invalid_record_count"], outliers,
    )
    return raw.sparkSession.createDataFrame(
        [row],
        "original_row_count bigint, processed_row_count bigint, total_missing bigint, missing_percent double, "
        "duplicate_count bigint, invalid_record_count bigint, possible_outlier_count bigint",
    )


# ---------------------------------------------------------------- reference SQL

MISSING_PROFILE_SQL = (
    "WITH t AS (" + fuel.TYPED_FUEL_SQL + "), c AS (SELECT COUNT(*) AS n, "
    + ", ".join(f"COUNT(*) - COUNT({c}) AS {c}" for c in FUEL_COLUMNS)
    + " FROM t), u AS (" + " UNION ALL ".join(f"SELECT '{c}' AS column_name, {c} AS missing_count, n FROM c" for c in FUEL_COLUMNS)
    + ") SELECT column_name, CAST(missing_count AS BIGINT) AS missing_count, "
    "CAST(SUM(missing_count) OVER () AS BIGINT) AS total_missing, "
    "100.0 * SUM(missing_count) OVER () / GREATEST(n * 10, 1) AS missing_percent FROM u"
)
DUPLICATE_ROW_COUNT_SQL = (
    "WITH t AS (" + fuel.TYPED_FUEL_SQL + ") SELECT CAST((SELECT COUNT(*) FROM t) - "
    f"(SELECT COUNT(*) FROM (SELECT DISTINCT {', '.join(FUEL_COLUMNS)} FROM t)) AS BIGINT) AS duplicate_count"
)
CATEGORY_COUNTS_SQL = (
    "WITH t AS (" + fuel.CLEAN_FUEL_SQL + ") "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, {c} AS value, COUNT(*) AS count FROM t GROUP BY {c}" for c in FUEL_TEXT_COLUMNS
    )
)
NUMERIC_SUMMARY_SQL = (
    "WITH t AS (" + fuel.CLEAN_FUEL_SQL + ") "
    + " UNION ALL ".join(
        f"SELECT '{c}' AS column_name, COUNT({c}) AS count, round_even(AVG({c}), 4) AS mean, "
        f"round_even(STDDEV_SAMP({c}), 4) AS std, round_even(MIN({c}), 4) AS min, "
        f"round_even(quantile_cont({c}, 0.25), 4) AS q25, round_even(quantile_cont({c}, 0.5), 4) AS median, "
        f"round_even(quantile_cont({c}, 0.75), 4) AS q75, round_even(MAX({c}), 4) AS max FROM t"
        for c in FUEL_NUMERIC_COLUMNS
    )
)
_FENCES = ", ".join(
    f"quantile_cont({c}, 0.25) AS {c}_q1, quantile_cont({c}, 0.75) AS {c}_q3" for c in FUEL_NUMERIC_COLUMNS
)
_OUT = {
    c: f"COALESCE(t.{c} < b.{c}_q1 - 1.5 * (b.{c}_q3 - b.{c}_q1) OR t.{c} > b.{c}_q3 + 1.5 * (b.{c}_q3 - b.{c}_q1), FALSE)"
    for c in FUEL_NUMERIC_COLUMNS
}
FLAG_IQR_OUTLIERS_SQL = (
    "WITH t AS (" + fuel.TYPED_FUEL_SQL + f"), b AS (SELECT {_FENCES} FROM t) "
    "SELECT record_id, (" + " OR ".join(_OUT.values()) + ") AS is_outlier, "
    "list_filter([" + ", ".join(f"CASE WHEN {v} THEN '{c}' END" for c, v in _OUT.items())
    + "], lambda x: x IS NOT NULL) AS outlier_columns FROM t, b"
)
FUEL_QUALITY_REPORT_SQL = (
    "WITH f AS (" + fuel.FLAGGED_FUEL_SQL + "), t AS (" + fuel.TYPED_FUEL_SQL + "), "
    "o AS (" + FLAG_IQR_OUTLIERS_SQL.replace("WITH t AS (" + fuel.TYPED_FUEL_SQL + "), ", "WITH ") + ") "
    "SELECT CAST(COUNT(*) AS BIGINT) AS original_row_count, "
    "CAST(COUNT(*) FILTER (WHERE invalid_reason IS NULL) AS BIGINT) AS processed_row_count, "
    "(SELECT total_missing FROM (" + MISSING_PROFILE_SQL + ") LIMIT 1) AS total_missing, "
    "(SELECT missing_percent FROM (" + MISSING_PROFILE_SQL + ") LIMIT 1) AS missing_percent, "
    "(SELECT duplicate_count FROM (" + DUPLICATE_ROW_COUNT_SQL + ")) AS duplicate_count, "
    "CAST(COUNT(*) FILTER (WHERE invalid_reason IS NOT NULL) AS BIGINT) AS invalid_record_count, "
    "(SELECT CAST(COUNT(*) AS BIGINT) FROM o WHERE is_outlier) AS possible_outlier_count FROM f"
)
