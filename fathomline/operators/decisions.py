"""Route and fuel decisions for whole tables of operating contexts.

The model is fitted once. What belongs to kinds of ships, fuels and weather is small and
becomes part of the expressions; what belongs to routes stays a table, however many there
are. For a decision, routes that another one beats in every possible context are ruled
out first. For any efficiency, the exponent of a prediction lies between its values at the
smallest and the largest one, so it is enough to compare these. The few routes left are
packed into arrays, and every context is scored against an array at once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import cut_lineage
from . import model
from .fuel import MONTH_NAMES, month_number
from .quantiles import exact_quantiles

DEFAULT_W_FUEL = 0.7
DEFAULT_W_CO2 = 0.3
# Routes in one array; a context meets them together.
ROUTES_AT_ONCE = 1000
# Routes that one task compares with each other.
ROUTES_PER_TASK = 100_000
# Far above rounding errors of an exponent, far below differences that matter.
_MARGIN = 1e-9

# Reasons a context is rejected, in the order they are checked.
CONTEXT_REJECT_REASONS = [
    "unknown_ship_type", "unknown_month", "unknown_weather", "unknown_route", "unknown_fuel_type",
    "efficiency_out_of_range", "invalid_weights",
]


@dataclass
class DecisionModel:
    """Everything a decision needs.

    ``routes`` has ``route_id``, ``route_index`` (in sorted order, from 0), the median
    ``distance`` and the route's coefficients ``k_fuel`` and ``k_co2``.
    """

    levels: dict[str, list[str]]
    routes: DataFrame
    route_count: int
    defaults: dict
    fuel_scale: float
    co2_scale: float
    fit: model.LogLinearFit

    @property
    def fuels(self) -> list[str]:
        return self.levels["fuel_type"]

    def coefficient(self, target: str, term: str) -> float:
        return float(self.fit.coefficients[target][self.fit.terms.index(term)])

    def fuel_table(self) -> Column:
        """All fuels in sorted order with their coefficients, as an array."""
        own = lambda fuel_type: [F.lit(self.coefficient(t, f"fuel_type_{fuel_type}")).alias(name)
                                 for t, name in zip(model.TARGETS, ("c_fuel", "c_co2"), strict=True)]
        return F.array(*[F.struct(F.lit(f).alias("fuel_type"), *own(f)) for f in self.fuels])


def route_table(domains: DataFrame, medians: DataFrame) -> DataFrame:
    """``route_id``, ``route_index`` and median ``distance`` of every route."""
    known = domains.filter("category = 'route_id'").select(F.col("value").alias("route_id"), F.col("level_index").alias("route_index"))
    return known.join(medians.select("route_id", F.col("median_distance").alias("distance")), "route_id")


def build_decision_model(training: DataFrame) -> DecisionModel:
    """Fit once and gather domains, medians, defaults and scales."""
    lv = model.levels(training)
    fit = model.fit_log_linear(training, lv)
    # The medians of each route's distance and of all efficiencies are found together.
    values = F.array(F.struct(F.concat(F.lit("="), "route_id").alias("part"), F.col("distance").alias("value")),
                     F.struct(F.lit("").alias("part"), F.col("engine_efficiency").alias("value")))
    medians = cut_lineage(exact_quantiles(training.select(F.inline(values)), ["value"], [0.5], ["part"]).select(
        "part", F.col("quantiles")[0].alias("median_distance")))
    named = medians.filter("part <> ''").select(F.substring("part", 2, 1 << 30).alias("route_id"), "median_distance")
    coefficients = fit.routes.select("route_id", F.col(model.TARGETS[0]).alias("k_fuel"), F.col(model.TARGETS[1]).alias("k_co2"))
    routes = cut_lineage(route_table(model.option_domains(training), named).join(coefficients, "route_id"))
    rest = training.agg(*model.common_context(), F.avg("fuel_consumption").alias("fuel_scale"), F.avg("co2_emissions").alias("co2_scale")).first()
    middle = medians.filter("part = ''").first()
    defaults = rest.asDict() | {"engine_efficiency": middle["median_distance"] if middle else None}
    return DecisionModel(lv, routes, fit.route_count, defaults, rest["fuel_scale"], rest["co2_scale"], fit)


def validate_contexts(contexts: DataFrame, dm: DecisionModel) -> DataFrame:
    """Contexts with unset fields filled and the first failing check as ``reject_reason``."""
    d = dm.defaults
    ship = F.coalesce(F.col("ship_type"), F.lit(d["ship_type"]))
    month = F.coalesce(F.col("month"), F.lit(d["month"]))
    weather = F.coalesce(F.col("weather_conditions"), F.lit(d["weather_conditions"]))
    eff = F.coalesce(F.col("engine_efficiency"), F.lit(d["engine_efficiency"]))
    w_fuel = F.coalesce(F.col("w_fuel"), F.lit(DEFAULT_W_FUEL))
    w_co2 = F.coalesce(F.col("w_co2"), F.lit(DEFAULT_W_CO2))
    lv = dm.levels
    known = dm.routes.select(F.col("route_id").alias("known_route"))
    resolved = contexts.join(known, F.col("route_id") == F.col("known_route"), "left").select(
        "context_id", ship.alias("ship_type"), month.alias("month"), weather.alias("weather_conditions"),
        eff.cast("double").alias("engine_efficiency"), "route_id", "fuel_type",
        w_fuel.cast("double").alias("w_fuel"), w_co2.cast("double").alias("w_co2"), "known_route",
    )
    e = F.col("engine_efficiency")
    reason = (
        F.when(~F.col("ship_type").isin(lv["ship_type"]), F.lit("unknown_ship_type"))
        .when(~(F.col("month").isin(lv["month"]) & F.col("month").isin(MONTH_NAMES)), F.lit("unknown_month"))
        .when(~F.col("weather_conditions").isin(lv["weather_conditions"]), F.lit("unknown_weather"))
        .when(F.col("route_id").isNotNull() & F.col("known_route").isNull(), F.lit("unknown_route"))
        .when(F.col("fuel_type").isNotNull() & ~F.col("fuel_type").isin(lv["fuel_type"]), F.lit("unknown_fuel_type"))
        .when((e < d["efficiency_min"]) | (e > d["efficiency_max"]) | (e == 0) | F.isnan(e),
              F.lit("efficiency_out_of_range"))
        .when((F.col("w_fuel") < 0) | (F.col("w_co2") < 0) | ((F.col("w_fuel") + F.col("w_co2")) <= 0)
              | F.isnan(F.col("w_fuel")) | F.isnan(F.col("w_co2")), F.lit("invalid_weights"))
    )
    return resolved.withColumn("reject_reason", reason).drop("known_route")


def _lookup(values: dict[str, float], key: Column) -> Column:
    expr = None
    for k, v in values.items():
        expr = F.when(key == k, F.lit(float(v))) if expr is None else expr.when(key == k, F.lit(float(v)))
    return expr.otherwise(F.lit(0.0)) if expr is not None else F.lit(0.0)


def with_parts(valid: DataFrame, dm: DecisionModel) -> DataFrame:
    """Adds what a context fixes: the exponents without route and fuel, their rise with distance, and the weights over the scales."""
    e = F.col("engine_efficiency")
    mn = month_number(F.col("month")).cast("double")
    columns = {}
    for target, name, weight, scale in zip(model.TARGETS, ("fuel", "co2"), ("w_fuel", "w_co2"), (dm.fuel_scale, dm.co2_scale), strict=True):
        b = lambda term, target=target: F.lit(dm.coefficient(target, term))
        kinds = [_lookup({lvl: dm.coefficient(target, f"{g}_{lvl}") for lvl in dm.levels[g]}, F.col(g)) for g in ("ship_type", "weather_conditions")]
        columns[f"base_{name}"] = (b("intercept") + b("engine_efficiency") * e + b("month_number") * mn
                                   + F.try_divide(b("efficiency_inverse"), e) + kinds[0] + kinds[1])
        columns[f"rise_{name}"] = b("distance") + F.try_divide(b("distance_per_efficiency"), e)
        columns[f"share_{name}"] = F.try_divide(F.col(weight), F.lit(scale))
    return valid.withColumns(columns)


PART_COLUMNS = [f"{part}_{name}" for part in ("base", "rise", "share") for name in ("fuel", "co2")]


def _score(route: Column, fuel_type: Column) -> Column:
    """Objective and predictions of one route and fuel for a context with its parts."""
    fuel, co2 = (F.expm1(F.col(f"base_{n}") + route[f"k_{n}"] + fuel_type[f"c_{n}"] + F.col(f"rise_{n}") * route["distance"]) for n in ("fuel", "co2"))
    # Structs compare by their first differing field: the objective, then route and fuel in sorted order.
    return F.struct((F.col("share_fuel") * fuel + F.col("share_co2") * co2).alias("objective"), route["route_id"].alias("route_id"),
                    fuel_type["fuel_type"].alias("fuel_type"), route["distance"].alias("derived_distance"), fuel.alias("fuel"), co2.alias("co2"))


def _scored(contexts: DataFrame, routes: DataFrame, dm: DecisionModel) -> DataFrame:
    """Each context once for every array of routes, with the scores of those routes and all fuels."""
    parts = max(1, -(-routes.count() // ROUTES_AT_ONCE))
    arrays = routes.groupBy(F.pmod("route_index", F.lit(parts)).alias("part")).agg(
        F.collect_list(F.struct("route_id", "distance", "k_fuel", "k_co2")).alias("routes"))
    spread = with_parts(contexts, dm).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(parts - 1))))
    scores = F.flatten(F.transform("routes", lambda r: F.transform(dm.fuel_table(), lambda f: _score(r, f))))
    return spread.join(arrays, "part", "left").withColumn("scores", scores)


def score_scenarios(contexts: DataFrame, dm: DecisionModel) -> DataFrame:
    """Predicted fuel, CO2 and objective of every route × fuel pair for every valid context."""
    valid = validate_contexts(contexts, dm).where(F.col("reject_reason").isNull())
    s = _scored(valid, dm.routes, dm).select("context_id", F.explode("scores").alias("s"))
    return s.select("context_id", "s.route_id", "s.fuel_type", "s.derived_distance",
                    F.col("s.fuel").alias("predicted_fuel_consumption"),
                    F.col("s.co2").alias("predicted_co2_emissions"), "s.objective")


# ---------------------------------------------------------------- best decision

def _unbeaten(points: np.ndarray) -> np.ndarray:
    """Places of the points that no other point beats in all coordinates."""
    left, kept = np.argsort(points.sum(axis=1), kind="stable"), []
    while len(left):
        best = points[left[0]]  # the smallest sum is beaten by none
        kept.append(left[0])
        left = left[1:][~(best <= points[left[1:]] - _MARGIN).all(axis=1)]
    return np.array(kept, dtype=np.int64)


def possible_routes(dm: DecisionModel) -> DataFrame:
    """The routes that can be the best one for some valid context; all others are beaten by one of these."""
    ends = [dm.defaults[f"efficiency_{end}"] for end in ("min", "max")]
    if None in ends:
        return dm.routes
    rises = {n: [dm.coefficient(t, "distance") + dm.coefficient(t, "distance_per_efficiency") / e for e in ends]
             for t, n in zip(model.TARGETS, ("fuel", "co2"), strict=True)}

    def frontier(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = pa.Table.from_batches(batches).combine_chunks() if (batches := [b for b in batches if b.num_rows]) else None
        if rows is None:
            return
        distance = rows["distance"].to_numpy()
        exponents = np.column_stack([rows[f"k_{n}"].to_numpy() + rise * distance for n, both in rises.items() for rise in both])
        yield from rows.take(_unbeaten(exponents)).to_batches()

    # Routes with equal figures differ in nothing but the name; the first one wins.
    figures = ["distance", "k_fuel", "k_co2"]
    apart = dm.routes.groupBy(*figures).agg(F.min(F.struct("route_id", "route_index")).alias("first")).select("first.*", *figures)
    near = cut_lineage(apart.mapInArrow(frontier, apart.schema))
    tasks = max(1, -(-near.count() // ROUTES_PER_TASK))
    return cut_lineage(near.repartition(tasks).mapInArrow(frontier, apart.schema))


def _decided(validated: DataFrame, dm: DecisionModel) -> DataFrame:
    best = F.when(F.col("reject_reason").isNull(), F.array_min("scores"))
    found = _scored(validated, possible_routes(dm), dm).groupBy(*validated.columns).agg(F.min(best).alias("best"))
    return found.select(
        *validated.columns, F.col("best.route_id").alias("selected_route_id"), F.col("best.fuel_type").alias("selected_fuel_type"),
        F.col("best.derived_distance").alias("derived_distance"),
        *[F.when(F.col(f"best.{part}").isNotNull(), F.greatest(F.col(f"best.{part}"), F.lit(0.0))).alias(name)
          for part, name in (("fuel", "predicted_fuel_consumption"), ("co2", "predicted_co2_emissions"))],
        F.col("best.objective").alias("objective"),
    )


def best_decision(contexts: DataFrame, dm: DecisionModel) -> DataFrame:
    """The exact lowest-objective route and fuel of every valid context."""
    valid = validate_contexts(contexts, dm).where(F.col("reject_reason").isNull())
    return _decided(valid, dm).select(
        "context_id", "selected_route_id", "selected_fuel_type", "derived_distance",
        "predicted_fuel_consumption", "predicted_co2_emissions", "objective",
    )


def recommend(contexts: DataFrame, dm: DecisionModel) -> DataFrame:
    """Every context validated and filled; valid ones get their best route and fuel."""
    return _decided(validate_contexts(contexts, dm), dm).select(
        "context_id", "ship_type", "month", "weather_conditions", "engine_efficiency", "w_fuel", "w_co2",
        "reject_reason", "selected_route_id", "selected_fuel_type", "derived_distance",
        "predicted_fuel_consumption", "predicted_co2_emissions", "objective",
    )


# ---------------------------------------------------------------- search vectors

def _inside(routes: int, fuels: int) -> Column:
    return (F.col("x") >= 0) & (F.col("x") <= routes - 1) & (F.col("y") >= 0) & (F.col("y") <= fuels - 1)


def score_vectors(contexts: DataFrame, vectors: DataFrame, dm: DecisionModel) -> DataFrame:
    """Score search vectors (``context_id``, ``x``, ``y``) for their valid contexts.

    x and y, rounded half to even, number the route and the fuel. Outside the bounds the
    predictions and the objective are infinite and no route or fuel is named.
    """
    valid = with_parts(validate_contexts(contexts, dm).where(F.col("reject_reason").isNull()), dm).select("context_id", *PART_COLUMNS)
    placed = valid.join(vectors, "context_id").withColumn("feasible", F.coalesce(_inside(dm.route_count, len(dm.fuels)), F.lit(False))).withColumn(
        "place", F.when(F.col("feasible"), F.bround("x", 0)).cast("int"))
    routes = dm.routes.select("route_index", F.struct("route_id", "distance", "k_fuel", "k_co2").alias("route"))
    own_fuel = F.get(dm.fuel_table(), F.when(F.col("feasible"), F.bround("y", 0)).cast("int"))
    scored = placed.join(routes, F.col("place") == F.col("route_index"), "left").withColumn("own_fuel", own_fuel).withColumn(
        "s", F.when(F.col("feasible"), _score(F.col("route"), F.col("own_fuel"))))
    number = lambda part: F.when(F.col("feasible"), F.col(f"s.{part}")).otherwise(F.lit(float("inf")))
    return scored.select("context_id", "x", "y", "feasible", "s.route_id", "s.fuel_type",
                         number("fuel").alias("predicted_fuel_consumption"), number("co2").alias("predicted_co2_emissions"),
                         number("objective").alias("objective"))


def decode_candidates(spark: SparkSession, fuels: list[str], routes: DataFrame) -> DataFrame:
    """Stand-in vectors (x, y) on a half-step grid around the bounds, decoded to route and fuel.

    ``routes`` is a table as :func:`route_table` makes it.
    """
    count = routes.count()
    grid = spark.range(-2, 2 * count + 1).select((F.col("id") / 2.0).alias("x"), F.explode(
        F.sequence(F.lit(-2), F.lit(2 * len(fuels)))).alias("hy")).select("x", (F.col("hy") / 2.0).alias("y"))
    clipped = lambda value, n: F.least(F.greatest(F.bround(value, 0), F.lit(0.0)), F.lit(float(n - 1))).cast("int")
    decoded = grid.select("x", "y", _inside(count, len(fuels)).alias("feasible"), clipped("x", count).alias("route_index"),
                          clipped("y", len(fuels)).alias("fuel_index"))
    return decoded.join(routes, "route_index").select(
        "x", "y", "feasible", "route_index", "fuel_index", "route_id", F.get(F.lit(fuels), F.col("fuel_index")).alias("fuel_type"), "distance")


# ---------------------------------------------------------------- reference SQL

def _validate_contexts_sql() -> str:
    def in_domain(col: str, cat: str) -> str:
        return f"{col} IN (SELECT value FROM d WHERE category = '{cat}')"

    months = ", ".join(repr(m) for m in MONTH_NAMES)
    return f"""
WITH d AS ({model.OPTION_DOMAINS_SQL}), dc AS ({model.DEFAULT_CONTEXT_SQL}),
r AS (
  SELECT c.context_id, COALESCE(c.ship_type, dc.ship_type) AS ship_type, COALESCE(c.month, dc.month) AS month,
         COALESCE(c.weather_conditions, dc.weather_conditions) AS weather_conditions,
         CAST(COALESCE(c.engine_efficiency, dc.engine_efficiency) AS DOUBLE) AS engine_efficiency,
         c.route_id, c.fuel_type, CAST(COALESCE(c.w_fuel, {DEFAULT_W_FUEL}) AS DOUBLE) AS w_fuel,
         CAST(COALESCE(c.w_co2, {DEFAULT_W_CO2}) AS DOUBLE) AS w_co2, dc.efficiency_min, dc.efficiency_max
  FROM operating_contexts c, dc
)
SELECT context_id, ship_type, month, weather_conditions, engine_efficiency, route_id, fuel_type, w_fuel, w_co2,
  CASE WHEN NOT COALESCE({in_domain('ship_type', 'ship_type')}, FALSE) THEN 'unknown_ship_type'
       WHEN NOT COALESCE({in_domain('month', 'month')} AND month IN ({months}), FALSE) THEN 'unknown_month'
       WHEN NOT COALESCE({in_domain('weather_conditions', 'weather_conditions')}, FALSE) THEN 'unknown_weather'
       WHEN route_id IS NOT NULL AND NOT {in_domain('route_id', 'route_id')} THEN 'unknown_route'
       WHEN fuel_type IS NOT NULL AND NOT {in_domain('fuel_type', 'fuel_type')} THEN 'unknown_fuel_type'
       WHEN engine_efficiency < efficiency_min OR engine_efficiency > efficiency_max OR engine_efficiency = 0
            OR isnan(engine_efficiency) THEN 'efficiency_out_of_range'
       WHEN w_fuel < 0 OR w_co2 < 0 OR w_fuel + w_co2 <= 0 OR isnan(w_fuel) OR isnan(w_co2) THEN 'invalid_weights'
  END AS reject_reason
FROM r"""


VALIDATE_CONTEXTS_SQL = _validate_contexts_sql()
