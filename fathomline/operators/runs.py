"""Analysis of landed search-run records and convergence logs.

Records equal in every column but their record id are one run landed twice;
log rows equal in (context, seed, optimizer, iteration) are copies. Both are
counted once before any statistic.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .search import DE, QPSO

RUN_COLUMNS = [
    "context_id", "seed", "optimizer", "best_objective", "predicted_fuel_consumption", "predicted_co2_emissions",
    "selected_route_id", "selected_fuel_type", "derived_distance", "runtime_seconds", "population_size",
    "iterations", "evaluation_count",
]
LOG_KEY = ["context_id", "seed", "optimizer", "iteration"]


def distinct_runs(records: DataFrame) -> DataFrame:
    """Run records with re-landed copies (equal but for the record id) counted once."""
    return records.select(*[c for c in RUN_COLUMNS if c in records.columns]).dropDuplicates()


def distinct_log(log: DataFrame) -> DataFrame:
    return log.dropDuplicates(LOG_KEY)


def optimizer_summary(records: DataFrame) -> DataFrame:
    """Per (context, optimizer): runs, objective statistics, mean predictions and runtime."""
    return distinct_runs(records).groupBy("context_id", "optimizer").agg(
        F.count(F.lit(1)).alias("runs"),
        F.avg("best_objective").alias("mean_objective"),
        F.stddev_samp("best_objective").alias("std_objective"),
        F.min("best_objective").alias("min_objective"),
        F.max("best_objective").alias("max_objective"),
        F.avg("predicted_fuel_consumption").alias("mean_predicted_fuel_consumption"),
        F.avg("predicted_co2_emissions").alias("mean_predicted_co2_emissions"),
        F.avg("runtime_seconds").alias("mean_runtime_seconds"),
    )


def paired_difference(records: DataFrame) -> DataFrame:
    """QPSO minus DE best objective per (context, seed) with both; mean and deviation per context."""
    per_seed = distinct_runs(records).groupBy("context_id", "seed").agg(
        F.avg(F.when(F.col("optimizer") == DE, F.col("best_objective"))).alias("_de"),
        F.avg(F.when(F.col("optimizer") == QPSO, F.col("best_objective"))).alias("_q"),
        F.count_if(F.col("optimizer") == DE).alias("_nde"), F.count_if(F.col("optimizer") == QPSO).alias("_nq"),
    ).where((F.col("_nde") > 0) & (F.col("_nq") > 0))
    diff = per_seed.select("context_id", "seed", (F.col("_q") - F.col("_de")).alias("difference"))
    w = Window.partitionBy("context_id")
    return diff.select(
        "context_id", "seed", "difference",
        F.avg("difference").over(w).alias("mean_difference"),
        F.stddev_samp("difference").over(w).alias("std_difference"),
    )


def _pct(de: str, q: str):
    return F.when((F.col(de) != 0) & F.col(q).isNotNull(), (F.col(de) - F.col(q)) / F.col(de) * 100.0)


def improvement_percent(records: DataFrame) -> DataFrame:
    """(DE mean - QPSO mean) / DE mean · 100 for objective, fuel, CO2 and runtime, per context."""
    s = optimizer_summary(records)
    de = s.where(F.col("optimizer") == DE).select("context_id", *[F.col(c).alias("de_" + c) for c in s.columns[2:]])
    q = s.where(F.col("optimizer") == QPSO).select("context_id", *[F.col(c).alias("q_" + c) for c in s.columns[2:]])
    j = de.join(q, "context_id")
    return j.select(
        "context_id",
        _pct("de_mean_objective", "q_mean_objective").alias("objective_pct"),
        _pct("de_mean_predicted_fuel_consumption", "q_mean_predicted_fuel_consumption").alias("fuel_pct"),
        _pct("de_mean_predicted_co2_emissions", "q_mean_predicted_co2_emissions").alias("co2_pct"),
        _pct("de_mean_runtime_seconds", "q_mean_runtime_seconds").alias("runtime_pct"),
    )


def benchmark_summary(records: DataFrame) -> DataFrame:
    """One line per context with both optimizers: means, paired difference and improvements."""
    s = optimizer_summary(records)
    means = s.groupBy("context_id").agg(
        F.max(F.when(F.col("optimizer") == DE, F.col("mean_objective"))).alias("de_mean_objective"),
        F.max(F.when(F.col("optimizer") == QPSO, F.col("mean_objective"))).alias("qpso_mean_objective"),
        F.count_if(F.col("optimizer") == DE).alias("_d"), F.count_if(F.col("optimizer") == QPSO).alias("_q"),
    ).where((F.col("_d") > 0) & (F.col("_q") > 0)).drop("_d", "_q")
    pairs = paired_difference(records).groupBy("context_id").agg(
        F.count(F.lit(1)).alias("paired_seeds"), F.first("mean_difference").alias("mean_difference")
    )
    imp = improvement_percent(records).select("context_id", "objective_pct", "runtime_pct")
    return means.join(pairs, "context_id", "left").join(imp, "context_id", "left").select(
        "context_id", "de_mean_objective", "qpso_mean_objective",
        F.coalesce("paired_seeds", F.lit(0)).cast("bigint").alias("paired_seeds"), "mean_difference",
        "objective_pct", "runtime_pct",
    )


def align_convergence(log: DataFrame) -> DataFrame:
    """Both optimizers' logged best-so-far side by side per (context, seed, iteration)."""
    d = distinct_log(log)
    de = d.where(F.col("optimizer") == DE).select("context_id", "seed", "iteration",
                                                  F.col("best_objective").alias("de_best_objective"))
    q = d.where(F.col("optimizer") == QPSO).select("context_id", "seed", "iteration",
                                                   F.col("best_objective").alias("qpso_best_objective"))
    return de.join(q, ["context_id", "seed", "iteration"], "inner")


def convergence_history(log: DataFrame) -> DataFrame:
    """Running minimum of the logged best objective per run, over iterations up to each one."""
    w = Window.partitionBy("context_id", "seed", "optimizer").orderBy("iteration").rowsBetween(
        Window.unboundedPreceding, 0)
    return distinct_log(log).select(*LOG_KEY, F.min("best_objective").over(w).alias("best_so_far"))


def stack_runs(de_records: DataFrame, qpso_records: DataFrame) -> DataFrame:
    """Both optimizers' records in one table, tagged by optimizer."""
    return de_records.withColumn("optimizer", F.lit(DE)).unionByName(qpso_records.withColumn("optimizer", F.lit(QPSO)))


# ---------------------------------------------------------------- reference SQL

_DISTINCT_RUNS = f"SELECT DISTINCT {', '.join(RUN_COLUMNS)} FROM optimizer_runs"
OPTIMIZER_SUMMARY_SQL = (
    f"SELECT context_id, optimizer, COUNT(*) AS runs, AVG(best_objective) AS mean_objective, "
    "STDDEV_SAMP(best_objective) AS std_objective, MIN(best_objective) AS min_objective, "
    "MAX(best_objective) AS max_objective, AVG(predicted_fuel_consumption) AS mean_predicted_fuel_consumption, "
    "AVG(predicted_co2_emissions) AS mean_predicted_co2_emissions, AVG(runtime_seconds) AS mean_runtime_seconds "
    f"FROM ({_DISTINCT_RUNS}) GROUP BY context_id, optimizer"
)
PAIRED_DIFFERENCE_SQL = (
    "WITH s AS (SELECT context_id, seed, "
    f"AVG(best_objective) FILTER (WHERE optimizer = '{QPSO}') - AVG(best_objective) FILTER (WHERE optimizer = '{DE}') "
    f"AS difference FROM ({_DISTINCT_RUNS}) GROUP BY context_id, seed "
    f"HAVING COUNT(*) FILTER (WHERE optimizer = '{DE}') > 0 AND COUNT(*) FILTER (WHERE optimizer = '{QPSO}') > 0) "
    "SELECT context_id, seed, difference, AVG(difference) OVER (PARTITION BY context_id) AS mean_difference, "
    "STDDEV_SAMP(difference) OVER (PARTITION BY context_id) AS std_difference FROM s"
)
_P = "CASE WHEN d.{0} <> 0 AND q.{0} IS NOT NULL THEN (d.{0} - q.{0}) / d.{0} * 100 END"
IMPROVEMENT_PERCENT_SQL = (
    f"WITH s AS ({OPTIMIZER_SUMMARY_SQL}) SELECT d.context_id, "
    + _P.format("mean_objective") + " AS objective_pct, "
    + _P.format("mean_predicted_fuel_consumption") + " AS fuel_pct, "
    + _P.format("mean_predicted_co2_emissions") + " AS co2_pct, "
    + _P.format("mean_runtime_seconds") + " AS runtime_pct "
    f"FROM s d JOIN s q ON d.context_id = q.context_id AND d.optimizer = '{DE}' AND q.optimizer = '{QPSO}'"
)
BENCHMARK_SUMMARY_SQL = (
    f"WITH s AS ({OPTIMIZER_SUMMARY_SQL}), p AS ({PAIRED_DIFFERENCE_SQL}), i AS ({IMPROVEMENT_PERCENT_SQL}), "
    "pc AS (SELECT context_id, COUNT(*) AS paired_seeds, ANY_VALUE(mean_difference) AS mean_difference FROM p "
    "GROUP BY context_id) "
    "SELECT d.context_id, d.mean_objective AS de_mean_objective, q.mean_objective AS qpso_mean_objective, "
    "CAST(COALESCE(pc.paired_seeds, 0) AS BIGINT) AS paired_seeds, pc.mean_difference, i.objective_pct, "
    f"i.runtime_pct FROM s d JOIN s q ON d.context_id = q.context_id AND d.optimizer = '{DE}' "
    f"AND q.optimizer = '{QPSO}' LEFT JOIN pc ON pc.context_id = d.context_id "
    "LEFT JOIN i ON i.context_id = d.context_id"
)
_DISTINCT_LOG = "SELECT DISTINCT context_id, seed, optimizer, iteration, best_objective FROM convergence_log"
ALIGN_CONVERGENCE_SQL = (
    f"WITH d AS ({_DISTINCT_LOG}) SELECT a.context_id, a.seed, a.iteration, a.best_objective AS de_best_objective, "
    "b.best_objective AS qpso_best_objective FROM d a JOIN d b ON a.context_id = b.context_id AND a.seed = b.seed "
    f"AND a.iteration = b.iteration AND a.optimizer = '{DE}' AND b.optimizer = '{QPSO}'"
)
CONVERGENCE_HISTORY_SQL = (
    f"SELECT context_id, seed, optimizer, iteration, MIN(best_objective) OVER (PARTITION BY context_id, seed, "
    f"optimizer ORDER BY iteration ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far "
    f"FROM ({_DISTINCT_LOG})"
)
