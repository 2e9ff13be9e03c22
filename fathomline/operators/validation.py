"""The fuel and CO2 model against what ships report: ships it has not seen, and ships that burn more than expected.

Ships are dealt to folds. The training rows are summarised once, by fold; the model that
leaves a fold out is fitted on the merged summaries of the others, so the rows are read
once for all models and once more for their predictions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from . import model
from .ranking import global_rank

FOLDS = 5


def with_folds(training: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Adds ``fold``: the ship's place among all ships (null first, then by code point) modulo ``folds``."""
    ships = global_rank(training.select(F.col("ship_id").alias("ship")).distinct(), ["ship"], "place")
    return training.join(ships, F.col("ship_id").eqNullSafe(F.col("ship"))).withColumn(
        "fold", (F.col("place") % folds).cast("int")).drop("ship", "place")


def _measures(error: Column, actual: Column) -> dict[str, Column]:
    spread = F.count("*") * F.var_pop(actual)
    return {
        "mean_error": F.avg(error), "mean_absolute_error": F.avg(F.abs(error)), "root_mean_squared_error": F.sqrt(F.avg(error * error)),
        "r_squared": F.when(F.min(actual) != F.max(actual), 1 - F.sum(error * error) / spread),
    }


def _design(lv: dict[str, list[str]]) -> Column:
    return F.array(*[value.cast("double") for _, value in model.design_terms(lv, model.training_month_number(F.col("month")))])


def _explained(coefficients: Column) -> Column:
    """What all terms but the route explain of a row with its ``design``."""
    return F.aggregate(F.zip_with("design", coefficients, lambda x, b: x * b), F.lit(0.0), lambda total, part: total + part)


def cross_validate(training: DataFrame, folds: int = FOLDS) -> DataFrame:
    """Errors of each fold's predictions by the model fitted on the other folds, one row per fold and target.

    Predictions are not floored. ``r_squared`` is null where all actual values are equal, and
    all measures are null where the other folds have no rows.
    """
    spark = training.sparkSession
    rows, lv = with_folds(training, folds), model.levels(training)
    summary = model.summarise(rows, lv, F.col("fold"))
    coefficients, routes = [], None
    for fold in range(folds):
        fit = model.fit_summary(model.merged_folds(summary.filter(F.col("fold") != fold), lv), lv)
        coefficients.append((fold, fit.rows, *[[float(b) for b in fit.coefficients[t]] for t in model.TARGETS]))
        own = fit.routes.select(F.lit(fold).alias("fold"), "route_id", *[F.col(t).alias(f"route_{t}") for t in model.TARGETS])
        routes = own if routes is None else routes.unionByName(own)
    models = spark.createDataFrame(coefficients, "fold int, fit_rows bigint, " + ", ".join(f"beta_{t} array<double>" for t in model.TARGETS))

    def predicted(target: str) -> Column:
        # A route that the model has not seen adds nothing.
        return F.expm1(_explained(F.col(f"beta_{target}")) + F.coalesce(f"route_{target}", F.lit(0.0)))

    found = rows.withColumn("design", _design(lv)).join(F.broadcast(models), "fold").join(routes, ["fold", "route_id"], "left").select(
        "fold", "fit_rows", F.inline(F.array(*[F.struct(F.lit(t).alias("target"), predicted(t).alias("predicted"), F.col(t).alias("actual"))
                                               for t in model.TARGETS])))
    measures = _measures(F.col("predicted") - F.col("actual"), F.col("actual"))
    return found.groupBy("fold", "target", "fit_rows").agg(F.count("*").alias("test_rows"), *[m.alias(n) for n, m in measures.items()]).select(
        "fold", "target", "fit_rows", "test_rows", *[F.when(F.col("fit_rows") > 0, F.col(n)).alias(n) for n in measures])


def ship_excess(training: DataFrame) -> DataFrame:
    """Mean residual of each ship's reports, as logarithm and in percent: above 0, the ship burns more than expected.

    Reports without a ship form one row with a null ``ship_id``.
    """
    lv = model.levels(training)
    fit = model.fit_log_linear(training, lv)
    routes = fit.routes.select("route_id", *[F.col(t).alias(f"route_{t}") for t in model.TARGETS])

    def residual(target: str) -> Column:
        return F.log1p(target) - _explained(F.lit([float(b) for b in fit.coefficients[target]])) - F.col(f"route_{target}")

    fuel, co2 = model.TARGETS
    reports = training.withColumn("design", _design(lv)).join(routes, "route_id").select(
        "ship_id", residual(fuel).alias("fuel"), residual(co2).alias("co2"))
    excess = lambda name: (100 * F.expm1(name)).alias(name.replace("residual", "excess_percent"))
    return reports.groupBy("ship_id").agg(
        F.count("*").alias("report_count"), F.avg("fuel").alias("fuel_residual"), F.avg("co2").alias("co2_residual"),
        F.max("fuel").alias("max_fuel_residual")).select(
        "ship_id", "report_count", "fuel_residual", "co2_residual", excess("fuel_residual"), excess("co2_residual"), "max_fuel_residual")
