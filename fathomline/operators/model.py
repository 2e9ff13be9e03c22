"""Log-linear fuel and CO2 model: training rows, domains, design matrix, fit.

The design row is an intercept, five numeric terms and full one-hot indicators
of ship type, route, fuel type and weather; no level is dropped, so the matrix
is rank-deficient and the fit is the minimum-norm least-squares solution.

A fleet may sail any number of routes, so their indicators are never written out.
A route's coefficient takes up the mean of its rows. What remains, the rows less
the means of their route, is a narrow matrix, which every task reduces to a small
upper triangle (QR). Means of one route that several tasks hold are merged the
same way: their differences are further rows of the narrow matrix. The driver
solves for the few other coefficients; the routes' own stay a table.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from . import fuel
from .fuel import MONTH_NAMES
from .quantiles import exact_quantiles

# Categories of the option domains, in report order.
DOMAIN_CATEGORIES = ["route_id", "fuel_type", "ship_type", "month", "weather_conditions"]
# One-hot groups of the design row, in term order.
ONE_HOT_GROUPS = ["ship_type", "route_id", "fuel_type", "weather_conditions"]
# Those that name kinds of things, few by nature; routes are as many as a fleet sails.
KINDS = ["ship_type", "fuel_type", "weather_conditions"]
NUMERIC_TERMS = ["intercept", "distance", "engine_efficiency", "month_number", "distance_per_efficiency",
                 "efficiency_inverse"]
TARGETS = ["fuel_consumption", "co2_emissions"]
# Largest number of kinds; the triangles grow with its square.
MAX_KINDS = 5000
# Tasks whose triangles meet on the driver.
MERGE_TASKS = 8
# Route means that a task holds before it merges equal routes and hands them on.
HELD_MEANS = 100_000
# Routes whose indicators are written out together in the long form of the design.
ROUTES_AT_ONCE = 1000


# ---------------------------------------------------------------- training rows

def modeling_dataset(raw_fuel: DataFrame) -> DataFrame:
    """Clean fuel reports with the ratio and month features; never joined to other sources."""
    return fuel.build_features(fuel.clean_fuel(raw_fuel))


def exclude_reason() -> Column:
    cat = F.greatest(*[F.col(c).isNull() for c in ["ship_type", "route_id", "fuel_type", "month",
                                                   "weather_conditions"]])
    num = F.greatest(*[F.col(c).isNull() for c in ["distance", "fuel_consumption", "co2_emissions",
                                                   "engine_efficiency"]])
    return (F.when(cat, F.lit("missing_category")).when(num, F.lit("missing_number"))
            .when(F.col("engine_efficiency") == 0, F.lit("zero_efficiency")))


def check_training_rows(modeling: DataFrame) -> DataFrame:
    """(record_id, usable, exclude_reason) for every modeling row."""
    r = exclude_reason()
    return modeling.select("record_id", r.isNull().alias("usable"), r.alias("exclude_reason"))


def training_rows(modeling: DataFrame) -> DataFrame:
    """Rows that can train the model; repeated rows all count."""
    return modeling.where(exclude_reason().isNull())


# ---------------------------------------------------------------- statistics

def option_domains(training: DataFrame) -> DataFrame:
    """Sorted levels (Unicode code point order) of the five categories, numbered from 0."""
    stacked = training.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("category"), F.col(c).alias("value")) for c in DOMAIN_CATEGORIES
    ])).alias("kv")).select("kv.*").distinct()
    return stacked.select(
        "category", "value",
        (F.row_number().over(Window.partitionBy("category").orderBy("value")) - 1).cast("int").alias("level_index"),
        F.count(F.lit(1)).over(Window.partitionBy("category")).cast("int").alias("cardinality"),
    )


def levels(training: DataFrame) -> dict[str, list[str]]:
    """Levels of each category but the routes, collected once."""
    rows = option_domains(training.withColumn("route_id", F.lit(""))).filter("category <> 'route_id'").select(
        "category", "value", "level_index").limit(MAX_KINDS + 1).collect()
    if len(rows) > MAX_KINDS:
        raise ValueError(f"more than {MAX_KINDS} ship types, fuel types, months and weather conditions; are these columns kinds?")
    out: dict[str, list[str]] = {c: [] for c in DOMAIN_CATEGORIES if c != "route_id"}
    for r in sorted(rows, key=lambda r: (r["category"], r["level_index"])):
        out[r["category"]].append(r["value"])
    return out


def route_median_distance(training: DataFrame) -> DataFrame:
    """Exact median distance of each route (mean of the middle two for an even count)."""
    return exact_quantiles(training, ["distance"], [0.5], ["route_id"]).select("route_id", F.col("quantiles")[0].alias("median_distance"))


def approx_route_median_distance(training: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Median distance per route from bounded-memory quantile sketches."""
    return training.groupBy("route_id").agg(
        F.percentile_approx("distance", 0.5, accuracy).cast("double").alias("median_distance")
    )


def common_context() -> list[Column]:
    """Aggregates: the most common ship type, month and weather (ties: smallest) and the range of efficiency."""
    return [*[F.mode(c, True).alias(c) for c in ("ship_type", "month", "weather_conditions")],
            F.min("engine_efficiency").alias("efficiency_min"), F.max("engine_efficiency").alias("efficiency_max")]


def default_context(training: DataFrame) -> DataFrame:
    """Modes of ship type, month and weather (ties: smallest), median and range of efficiency."""
    median = exact_quantiles(training, ["engine_efficiency"], [0.5]).select(F.col("quantiles")[0].alias("engine_efficiency"))
    rest = training.agg(*common_context())
    # Two rows, each with a part of the columns, become one.
    columns = ["ship_type", "month", "weather_conditions", "engine_efficiency", "efficiency_min", "efficiency_max"]
    return rest.unionByName(median, allowMissingColumns=True).agg(*[F.max(c).alias(c) for c in columns])


def target_scales(training: DataFrame) -> DataFrame:
    """Mean fuel and mean CO2 of the training rows: the divisors of the objective."""
    return training.agg(F.avg("fuel_consumption").alias("fuel_scale"), F.avg("co2_emissions").alias("co2_scale"))


# ---------------------------------------------------------------- design

def term_names(lv: dict[str, list[str]]) -> list[str]:
    """Terms of the design row other than the routes."""
    return NUMERIC_TERMS + [f"{g}_{level}" for g in KINDS for level in lv[g]]


def training_month_number(month: Column) -> Column:
    """Month number for training: 1-12 for an exact English month name, otherwise 1."""
    return F.coalesce(fuel.month_number(month), F.lit(1))


def design_terms(lv: dict[str, list[str]], month_number: Column) -> list[tuple[str, Column]]:
    d, e = F.col("distance"), F.col("engine_efficiency")
    terms = [
        ("intercept", F.lit(1.0)), ("distance", d), ("engine_efficiency", e),
        ("month_number", month_number.cast("double")), ("distance_per_efficiency", d / e),
        ("efficiency_inverse", F.lit(1.0) / e),
    ]
    for g in KINDS:
        for level in lv[g]:
            terms.append((f"{g}_{level}", F.when(F.col(g) == level, 1.0).otherwise(0.0)))
    return terms


def design_matrix(training: DataFrame) -> DataFrame:
    """(record_id, term, value) for every training row and every term, routes included."""
    few = F.array(*[F.struct(F.lit(n).alias("term"), v.cast("double").alias("value"))
                    for n, v in design_terms(levels(training), training_month_number(F.col("month")))])
    routes = cut_lineage(training.select(F.col("route_id").alias("route")).distinct())
    parts = max(1, -(-routes.count() // ROUTES_AT_ONCE))
    listed = routes.groupBy(F.pmod(F.xxhash64("route"), F.lit(parts)).cast("int").alias("part")).agg(F.collect_list("route").alias("routes"))
    own = F.transform("routes", lambda r: F.struct(
        F.concat(F.lit("route_id_"), r).alias("term"), F.when(F.col("route_id") == r, 1.0).otherwise(0.0).alias("value")))
    spread = training.withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    terms = F.when(F.col("part") == 0, F.concat(few, F.coalesce(own, F.array()))).otherwise(own)
    return spread.join(listed, "part", "left").select("record_id", F.explode(terms).alias("t")).select("record_id", "t.term", "t.value")


# ---------------------------------------------------------------- fit

# Rows of the narrow matrix: ``n`` training rows of a route with their mean, or, without a route, a row as it is.
_SUMMARY = "fold int, route_id string, n double, row array<double>"
_Rows = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]


def _design_numpy(pdf: pd.DataFrame, lv: dict[str, list[str]]) -> np.ndarray:
    d = pdf["distance"].to_numpy(dtype=float)
    e = pdf["engine_efficiency"].to_numpy(dtype=float)
    months = {m: i + 1 for i, m in enumerate(MONTH_NAMES)}
    mn = pdf["month"].map(months).fillna(1).to_numpy(dtype=float)
    cols = [np.ones_like(d), d, e, mn, d / e, 1.0 / e]
    for g in KINDS:
        values = pdf[g].to_numpy(dtype=object)
        for level in lv[g]:
            cols.append((values == level).astype(float))
    y = [np.log1p(pdf[t].to_numpy(dtype=float)) for t in TARGETS]
    return np.column_stack(cols + y)


def _triangle(*blocks: np.ndarray) -> np.ndarray:
    rows = np.vstack(blocks)
    return np.linalg.qr(rows, mode="r") if len(rows) else rows


def _pooled(routes: np.ndarray, n: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Each route once with its number of rows and their mean, and what the rows differ from it, by weight."""
    codes, names = pd.factorize(routes)
    order = np.argsort(codes, kind="stable")
    starts = np.searchsorted(codes[order], np.arange(len(names)))
    total = np.add.reduceat(n[order], starts)
    means = np.add.reduceat((n[:, None] * rows)[order], starts, axis=0) / total[:, None]
    return names, total, means, np.sqrt(n)[:, None] * (rows - means[codes])


def _condensed(parts: Iterator[_Rows], width: int) -> Iterator[pa.RecordBatch]:
    """Merge the means of equal routes, and all rows without a route into one triangle, for each fold."""
    triangles: dict[int, np.ndarray] = {}
    means: dict[int, list[tuple[np.ndarray, np.ndarray, np.ndarray]]] = {}

    def merge(fold: int, routes: np.ndarray, n: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        names, total, mean, rest = _pooled(routes, n, rows)
        triangles[fold] = _triangle(triangles.get(fold, np.zeros((0, width))), rest)
        return names, total, mean

    def batch(fold: int, routes: np.ndarray | list[None], n: np.ndarray, rows: np.ndarray) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays(
            [pa.array([fold] * len(n), pa.int32()), pa.array(routes, pa.string()), pa.array(n, pa.float64()),
             pa.array(list(rows), pa.list_(pa.float64()))], names=["fold", "route_id", "n", "row"])

    def settled() -> Iterator[pa.RecordBatch]:
        for fold, held in means.items():
            yield batch(fold, *merge(fold, *[np.concatenate(x) for x in zip(*held, strict=True)]))
        means.clear()

    for folds, routes, n, rows in parts:
        for fold in np.unique(folds).tolist():
            own, named = folds == fold, pd.notna(routes)
            triangles[fold] = _triangle(triangles.get(fold, np.zeros((0, width))), rows[own & ~named])
            if (own & named).any():
                means.setdefault(fold, []).append(merge(fold, *[x[own & named] for x in (routes, n, rows)]))
        if sum(len(m[0]) for held in means.values() for m in held) > HELD_MEANS:
            yield from settled()
    yield from settled()
    for fold, rows in triangles.items():
        yield batch(fold, [None] * len(rows), np.zeros(len(rows)), rows)


def _rows_of(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[_Rows]:
    for b in batches:
        if b.num_rows:
            yield (b.column("fold").to_numpy(), b.column("route_id").to_numpy(zero_copy_only=False), b.column("n").to_numpy(),
                   b.column("row").flatten().to_numpy().reshape(-1, width))


def summarise(training: DataFrame, lv: dict[str, list[str]], fold: Column | None = None) -> DataFrame:
    """All that fits of the training rows need to know, in one pass: route means and triangles, by fold."""
    width = len(term_names(lv)) + len(TARGETS)
    rows = training.select((F.lit(0) if fold is None else fold).cast("int").alias("fold"), "distance", "engine_efficiency", "month",
                           *ONE_HOT_GROUPS, *TARGETS)

    def designed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frames = (b.to_pandas() for b in batches if b.num_rows)
        return _condensed(((f["fold"].to_numpy(), f["route_id"].to_numpy(dtype=object), np.ones(len(f)), _design_numpy(f, lv)) for f in frames), width)

    return _merged(rows.mapInArrow(designed, _SUMMARY), width)


def merged_folds(summary: DataFrame, lv: dict[str, list[str]]) -> DataFrame:
    """The summaries of several folds as one."""
    return _merged(summary.withColumn("fold", F.lit(0)), len(term_names(lv)) + len(TARGETS))


def _merged(summary: DataFrame, width: int) -> DataFrame:
    # Rows without a route stay spread over the tasks.
    place = F.coalesce("route_id", F.spark_partition_id().cast("string"))
    return cut_lineage(summary.withColumn("place", place).repartition("place").drop("place").mapInArrow(
        lambda batches: _condensed(_rows_of(batches, width), width), _SUMMARY))


@dataclass
class LogLinearFit:
    """Coefficients of both targets plus what the fit saw.

    ``routes`` has the routes' own coefficients: ``route_id`` and a column for each target.
    """

    terms: list[str]
    coefficients: dict[str, np.ndarray]
    routes: DataFrame
    rows: int
    route_count: int
    rank: int

    def as_dataframe(self, spark: SparkSession) -> DataFrame:
        rows = [(t, term, float(self.coefficients[t][i])) for t in TARGETS for i, term in enumerate(self.terms)]
        own = self.routes.select(F.concat(F.lit("route_id_"), "route_id").alias("term"), F.explode(F.array(*[
            F.struct(F.lit(t).alias("target"), F.col(t).alias("coefficient")) for t in TARGETS])).alias("c"))
        return spark.createDataFrame(rows, "target string, term string, coefficient double").unionByName(
            own.select("c.target", "term", "c.coefficient"))

    def summary(self, spark: SparkSession) -> DataFrame:
        return spark.createDataFrame(
            [(self.rows, len(self.terms) + self.route_count, self.rank)], "training_rows bigint, term_count bigint, rank bigint"
        )


def _solve(within: np.ndarray, between: np.ndarray, cutoff: float) -> tuple[np.ndarray, int]:
    """Least squares of the narrow matrix; of all solutions the one with the smallest norm, route coefficients included."""
    q = within.shape[1] - len(TARGETS)
    _, s, vt = np.linalg.svd(np.vstack([within[:, :q], np.zeros((q, q))]), full_matrices=False)
    rank = int((s > cutoff).sum())
    span, free = vt[:rank].T, vt[rank:].T
    beta = span @ np.linalg.lstsq(within[:, :q] @ span, within[:, q:], rcond=None)[0] if rank else np.zeros((q, len(TARGETS)))
    if free.shape[1]:
        # A route's coefficient is its mean target less what the other terms explain of it.
        left = between[:, q:] - between[:, :q] @ beta
        beta = beta + free @ np.linalg.lstsq(np.vstack([free, between[:, :q] @ free]), np.vstack([-beta, left]), rcond=None)[0]
    return beta, rank


def fit_summary(summary: DataFrame, lv: dict[str, list[str]]) -> LogLinearFit:
    """The fit of summarised rows (one fold).

    Singular values at or below eps * max(rows, terms) * (norm of the design) count as zero.
    """
    terms = term_names(lv)
    q, width = len(terms), len(terms) + len(TARGETS)

    def triangles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = {named: np.zeros((0, width)) for named in (False, True)}
        count = squares = routes = 0.0
        for _, names, n, rows in _rows_of(batches, width):
            named = pd.notna(names)
            count, routes = count + n.sum(), routes + named.sum()
            squares += (np.where(named, n, 1.0)[:, None] * rows[:, :q] ** 2).sum()
            for kind in found:
                found[kind] = _triangle(found[kind], rows[named == kind])
        yield pa.RecordBatch.from_arrays(
            [pa.array([x]) for x in (count, squares, routes)] + [pa.array([found[k].ravel()], pa.list_(pa.float64())) for k in found],
            names=["n", "squares", "routes", "within", "between"])

    parts = summary.coalesce(MERGE_TASKS).mapInArrow(
        triangles, "n double, squares double, routes double, within array<double>, between array<double>").collect()
    n, squares, routes = (sum(r[k] for r in parts) for k in ("n", "squares", "routes"))
    within, between = (_triangle(np.zeros((0, width)), *[np.asarray(r[k], dtype=float).reshape(-1, width) for r in parts]) for k in ("within", "between"))
    beta, rank = _solve(within, between, np.finfo(float).eps * max(n, q + routes) * np.sqrt(squares))

    def own(target: int) -> Column:
        explained = F.aggregate(F.zip_with(F.slice("row", 1, q), F.lit([float(b) for b in beta[:, target]]), lambda x, b: x * b),
                                F.lit(0.0), lambda total, part: total + part)
        return F.element_at("row", q + target + 1) - explained

    table = summary.filter("route_id is not null").select("route_id", *[own(j).alias(t) for j, t in enumerate(TARGETS)])
    return LogLinearFit(terms, {t: beta[:, j] for j, t in enumerate(TARGETS)}, table, int(n), int(routes), int(routes) + rank)


def fit_log_linear(training: DataFrame, lv: dict[str, list[str]] | None = None) -> LogLinearFit:
    """Minimum-norm least squares of log1p(fuel) and log1p(CO2) on the design matrix."""
    lv = lv or levels(training)
    return fit_summary(summarise(training, lv), lv)


# ---------------------------------------------------------------- reference SQL

def _training_sql() -> str:
    return (
        f"SELECT * FROM ({fuel.MODELING_DATASET_SQL}) WHERE ship_type IS NOT NULL AND route_id IS NOT NULL "
        "AND fuel_type IS NOT NULL AND month IS NOT NULL AND weather_conditions IS NOT NULL "
        "AND distance IS NOT NULL AND fuel_consumption IS NOT NULL AND co2_emissions IS NOT NULL "
        "AND engine_efficiency IS NOT NULL AND engine_efficiency <> 0"
    )


TRAINING_ROWS_SQL = _training_sql()
CHECK_TRAINING_ROWS_SQL = (
    "SELECT record_id, r IS NULL AS usable, r AS exclude_reason FROM (SELECT record_id, CASE "
    "WHEN ship_type IS NULL OR route_id IS NULL OR fuel_type IS NULL OR month IS NULL OR weather_conditions IS NULL "
    "THEN 'missing_category' WHEN distance IS NULL OR fuel_consumption IS NULL OR co2_emissions IS NULL "
    "OR engine_efficiency IS NULL THEN 'missing_number' WHEN engine_efficiency = 0 THEN 'zero_efficiency' END AS r "
    f"FROM ({fuel.MODELING_DATASET_SQL}))"
)
OPTION_DOMAINS_SQL = (
    f"WITH t AS ({TRAINING_ROWS_SQL}), kv AS ("
    + " UNION ".join(f"SELECT '{c}' AS category, {c} AS value FROM t" for c in DOMAIN_CATEGORIES)
    + ") SELECT category, value, CAST(row_number() OVER (PARTITION BY category ORDER BY value) - 1 AS INTEGER) "
    "AS level_index, CAST(count(*) OVER (PARTITION BY category) AS INTEGER) AS cardinality FROM kv"
)
ROUTE_MEDIAN_DISTANCE_SQL = (
    f"SELECT route_id, quantile_cont(distance, 0.5) AS median_distance FROM ({TRAINING_ROWS_SQL}) GROUP BY route_id"
)


def _mode_sql(c: str) -> str:
    return (f"(SELECT {c} FROM (SELECT {c}, count(*) AS n FROM t GROUP BY {c}) ORDER BY n DESC, {c} ASC LIMIT 1)")


DEFAULT_CONTEXT_SQL = (
    f"WITH t AS ({TRAINING_ROWS_SQL}) SELECT {_mode_sql('ship_type')} AS ship_type, {_mode_sql('month')} AS month, "
    f"{_mode_sql('weather_conditions')} AS weather_conditions, "
    "(SELECT quantile_cont(engine_efficiency, 0.5) FROM t) AS engine_efficiency, "
    "(SELECT min(engine_efficiency) FROM t) AS efficiency_min, (SELECT max(engine_efficiency) FROM t) AS efficiency_max"
)
TARGET_SCALES_SQL = (
    f"SELECT avg(fuel_consumption) AS fuel_scale, avg(co2_emissions) AS co2_scale FROM ({TRAINING_ROWS_SQL})"
)
_ONE_HOT_MATCH = " OR ".join(f"(d.category = '{g}' AND t.{g} = d.value)" for g in ONE_HOT_GROUPS)
DESIGN_MATRIX_SQL = (
    f"WITH t AS ({TRAINING_ROWS_SQL}), d AS ({OPTION_DOMAINS_SQL}) "
    "SELECT record_id, 'intercept' AS term, 1.0 AS value FROM t "
    "UNION ALL SELECT record_id, 'distance', distance FROM t "
    "UNION ALL SELECT record_id, 'engine_efficiency', engine_efficiency FROM t "
    "UNION ALL SELECT record_id, 'month_number', CAST(COALESCE(month_number, 1) AS DOUBLE) FROM t "
    "UNION ALL SELECT record_id, 'distance_per_efficiency', distance / engine_efficiency FROM t "
    "UNION ALL SELECT record_id, 'efficiency_inverse', 1.0 / engine_efficiency FROM t "
    "UNION ALL SELECT t.record_id, d.category || '_' || d.value, "
    f"CASE WHEN {_ONE_HOT_MATCH} THEN 1.0 ELSE 0.0 END FROM t CROSS JOIN d "
    f"WHERE d.category IN ({', '.join(repr(g) for g in ONE_HOT_GROUPS)})"
)
DECODE_CANDIDATES_SQL = (
    f"WITH d AS ({OPTION_DOMAINS_SQL}), m AS ({ROUTE_MEDIAN_DISTANCE_SQL}), "
    "c AS (SELECT MAX(cardinality) FILTER (WHERE category = 'route_id') AS nr, "
    "MAX(cardinality) FILTER (WHERE category = 'fuel_type') AS nf FROM d), "
    "g AS (SELECT a.hx / 2.0 AS x, b.hy / 2.0 AS y, c.nr, c.nf FROM c, range(-2, 2 * c.nr + 1) a(hx), "
    "range(-2, 2 * c.nf + 1) b(hy)), "
    "k AS (SELECT x, y, x >= 0 AND x <= nr - 1 AND y >= 0 AND y <= nf - 1 AS feasible, "
    "CAST(LEAST(GREATEST(round_even(x, 0), 0), nr - 1) AS INTEGER) AS route_index, "
    "CAST(LEAST(GREATEST(round_even(y, 0), 0), nf - 1) AS INTEGER) AS fuel_index FROM g) "
    "SELECT k.x, k.y, k.feasible, k.route_index, k.fuel_index, r.value AS route_id, f.value AS fuel_type, "
    "m.median_distance AS distance FROM k "
    "JOIN d r ON r.category = 'route_id' AND r.level_index = k.route_index "
    "JOIN d f ON f.category = 'fuel_type' AND f.level_index = k.fuel_index "
    "JOIN m ON m.route_id = r.value"
)
