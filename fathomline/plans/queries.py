"""Query catalogue: every job as a function of (spark, base_dir) returning a DataFrame.

``base_dir`` holds one Parquet dataset per landed table (``fuel_logs``,
``ais_broadcasts``, ``marine_forecasts``, ``marine_archive``,
``identity_responses``, ``operating_contexts``, ``optimizer_runs``,
``convergence_log``). Each function reads only what it needs, so Spark
prunes columns and pushes filters into the scans.
"""

from __future__ import annotations

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from ..functions.text import normalize_header, normalize_position_header, normalized_names
from ..operators import (
    decisions, fleet, fuel, fuel_quality, identity, marine, model, positions, runs, search, stays,
    validation,
)
from ..session import cut_lineage, read_table

MEASURES = marine.MEASURE_COLUMNS


# ---------------------------------------------------------------- fuel

def _fuel(spark, base):
    return read_table(spark, base, "fuel_logs")


def scan_fuel_csv(spark: SparkSession, base: str) -> DataFrame:
    return fuel.scan_fuel_text(_fuel(spark, base))


def coerce_numeric(spark, base):
    return fuel.coerce_numeric(_fuel(spark, base))


def standardize_strings(spark, base):
    return fuel.standardize_strings(_fuel(spark, base))


def canonicalize_categories(spark, base):
    return fuel.canonicalize_categories(_fuel(spark, base))


def flag_invalid_fuel(spark, base):
    return fuel.flag_invalid_fuel(_fuel(spark, base))


def clean_fuel(spark, base):
    return fuel.clean_fuel(_fuel(spark, base))


def build_features(spark, base):
    return fuel.build_features(clean_fuel(spark, base)).select(
        "record_id", "distance_per_efficiency", "efficiency_inverse", "month_number")


def map_canonical(spark, base):
    return fuel.map_canonical(clean_fuel(spark, base))


def require_columns(spark, base):
    return fuel.require_columns(_fuel(spark, base))


def missing_profile(spark, base):
    return fuel_quality.missing_profile(fuel.typed_fuel(_fuel(spark, base)))


def duplicate_row_count(spark, base):
    return fuel_quality.duplicate_row_count(fuel.typed_fuel(_fuel(spark, base)))


def category_counts(spark, base):
    return fuel_quality.category_counts(clean_fuel(spark, base))


def numeric_summary(spark, base):
    return fuel_quality.numeric_summary(clean_fuel(spark, base))


def approx_numeric_summary(spark, base):
    return fuel_quality.approx_numeric_summary(clean_fuel(spark, base))


def flag_iqr_outliers(spark, base):
    return fuel_quality.flag_iqr_outliers(fuel.typed_fuel(_fuel(spark, base)))


def approx_iqr_outliers(spark, base):
    return fuel_quality.approx_iqr_outliers(fuel.typed_fuel(_fuel(spark, base)))


def fuel_quality_report(spark, base):
    return fuel_quality.fuel_quality_report(_fuel(spark, base))


def normalize_headers(spark, base):
    """Landed header names of the fuel and broadcast tables and their normalised forms; two equal ones are an error."""
    rows = []
    for table, rule in (("fuel_logs", normalize_header), ("ais_broadcasts", normalize_position_header)):
        cols = read_table(spark, base, table).columns
        rows += [(table, c, n) for c, n in zip(cols, normalized_names(cols, rule), strict=True)]
    return spark.createDataFrame(rows, "table_name string, column_name string, normalized_name string")


# ---------------------------------------------------------------- positions

def _ais(spark, base):
    return read_table(spark, base, "ais_broadcasts")


def canonicalize_positions(spark, base):
    return positions.canonicalize_positions(_ais(spark, base))


def filter_valid_positions(spark, base):
    return positions.filter_valid_positions(_ais(spark, base))


def dedup_positions(spark, base):
    return positions.dedup_positions(_ais(spark, base))


def clean_positions(spark, base, columns: list[str] | None = None):
    return positions.clean_positions(_ais(spark, base), columns)


# Fields of a clean position that matching and enrichment use.
POINT_COLUMNS = ["row_id", "mmsi", "timestamp", "latitude", "longitude", "speed_knots"]


def normalize_timestamps(spark, base):
    return positions.normalize_timestamps(_ais(spark, base))


def spacetime_bucket(spark, base):
    return positions.spacetime_bucket(_ais(spark, base))


def thin_by_cell(spark, base):
    return positions.thin_by_cell(_ais(spark, base))


def evenly_spaced_sample(spark, base, k: int = 200):
    return positions.evenly_spaced_sample(_ais(spark, base), k)


def query_points(spark, base, k: int = 200):
    return positions.query_points(_ais(spark, base), k)


def head_valid_sample(spark, base, n: int = 10000):
    return positions.head_valid_sample(_ais(spark, base), n)


def position_quality(spark, base):
    return positions.position_quality(_ais(spark, base))


def position_extent(spark, base):
    return positions.position_extent(clean_positions(spark, base, positions.POSITION_KEY))


# ---------------------------------------------------------------- sea state

def _forecasts(spark, base):
    return read_table(spark, base, "marine_forecasts")


def _archive(spark, base):
    return read_table(spark, base, "marine_archive")


def scan_marine_json(spark, base):
    return marine.scan_marine_json(_forecasts(spark, base), _archive(spark, base))


def explode_marine(spark, base):
    return marine.explode_marine(_forecasts(spark, base))


def convert_units(spark, base):
    return marine.convert_units(_forecasts(spark, base))


def clean_marine(spark, base):
    return marine.clean_marine(_forecasts(spark, base))


def rejected_marine_responses(spark, base):
    """Rejected items of the latest forecast landings, with the reason and the raw body (the quarantine)."""
    return marine.rejected_responses(_forecasts(spark, base))


def flag_invalid_marine(spark, base):
    return marine.flag_invalid_marine(_forecasts(spark, base))


def marine_quality(spark, base):
    return marine.marine_quality(_forecasts(spark, base))


def unit_conversion_log(spark, base):
    return marine.unit_conversion_log(_forecasts(spark, base))


# ---------------------------------------------------------------- identity

def _pages(spark, base):
    return read_table(spark, base, "identity_responses")


def scan_identity_json(spark, base):
    return identity.scan_identity_json(_pages(spark, base))


def flatten_identity(spark, base):
    return identity.flatten_identity(_pages(spark, base))


def clean_identity(spark, base):
    return identity.clean_identity(_pages(spark, base))


def identity_quality(spark, base):
    return identity.identity_quality(_pages(spark, base))


# ---------------------------------------------------------------- vessels and ships

TRACK_COLUMNS = ["row_id", "mmsi", "timestamp", "latitude", "longitude", "navigation_status"]


def position_tracks(spark, base):
    return fleet.position_tracks(clean_positions(spark, base, TRACK_COLUMNS))


def flag_unreachable_positions(spark, base):
    return fleet.flag_unreachable_positions(clean_positions(spark, base, TRACK_COLUMNS))


def identify_vessels(spark, base):
    return fleet.identify_vessels(clean_positions(spark, base, POINT_COLUMNS), clean_identity(spark, base))


def ship_emissions(spark, base):
    return fleet.ship_emissions(clean_fuel(spark, base))


def _voyage_positions(spark, base, columns: list[str]):
    return positions.clean_positions(read_table(spark, base, "voyage_broadcasts"), columns)


def _voyage_sea_state(spark, base):
    return marine.clean_marine(read_table(spark, base, "voyage_forecasts"))


def anchorage_calls(spark, base):
    return stays.anchorage_calls(_voyage_positions(spark, base, TRACK_COLUMNS))


def port_congestion(spark, base):
    """Where vessels wait or berth, for how long, and how many lie there at once."""
    return stays.port_congestion(cut_lineage(anchorage_calls(spark, base)))


def speed_loss_in_waves(spark, base):
    return stays.speed_loss_in_waves(_voyage_positions(spark, base, [*TRACK_COLUMNS, "speed_knots"]), _voyage_sea_state(spark, base))


# ---------------------------------------------------------------- matching positions to sea state


# ---------------------------------------------------------------- model and decisions

def modeling_dataset(spark, base):
    return model.modeling_dataset(_fuel(spark, base))


def _training(spark, base):
    return model.training_rows(modeling_dataset(spark, base))


def check_training_rows(spark, base):
    return model.check_training_rows(modeling_dataset(spark, base))


def option_domains(spark, base):
    return model.option_domains(_training(spark, base))


def route_median_distance(spark, base):
    return model.route_median_distance(_training(spark, base))


def approx_route_median_distance(spark, base):
    return model.approx_route_median_distance(_training(spark, base))


def default_context(spark, base):
    return model.default_context(_training(spark, base))


def target_scales(spark, base):
    return model.target_scales(_training(spark, base))


def design_matrix(spark, base):
    return model.design_matrix(_training(spark, base))


def fit_log_linear(spark, base):
    return model.fit_log_linear(_training(spark, base)).as_dataframe(spark)


def cross_validate_model(spark, base):
    """Errors of the fuel and CO2 model on ships it has not seen, by fold and target."""
    return validation.cross_validate(_training(spark, base))


def ship_excess_fuel(spark, base):
    """How much more fuel and CO2 each ship reports than the model expects."""
    return validation.ship_excess(_training(spark, base))


def key_overlap(spark, base):
    """Clean fuel and position row counts and how many fuel ship ids also occur as MMSIs."""
    f = clean_fuel(spark, base)
    p = clean_positions(spark, base, positions.POSITION_KEY)
    shared = f.select(F.col("ship_id").alias("id")).where(F.col("id").isNotNull()).intersect(
        p.select(F.col("mmsi").alias("id")))
    return spark.createDataFrame(
        [(f.count(), p.count(), shared.count())], "fuel_rows bigint, position_rows bigint, shared_ids bigint")


def decision_model(spark, base) -> decisions.DecisionModel:
    return decisions.build_decision_model(_training(spark, base).persist())


def _contexts(spark, base):
    return read_table(spark, base, "operating_contexts")


def validate_contexts(spark, base):
    return decisions.validate_contexts(_contexts(spark, base), decision_model(spark, base))


def score_scenarios(spark, base):
    return decisions.score_scenarios(_contexts(spark, base), decision_model(spark, base))


def score_vectors(spark, base):
    """Score one vector per valid context; the vectors step through and beyond the bounds by context id."""
    dm, contexts = decision_model(spark, base), _contexts(spark, base)
    wide, high = 2 * dm.route_count + 3, 2 * len(dm.fuels) + 3
    n = F.col("context_id")
    vectors = contexts.select("context_id", (F.pmod(n, F.lit(wide)) / 2 - 1).alias("x"),
                              (F.pmod(F.floor(n / wide), F.lit(high)) / 2 - 1).alias("y"))
    return decisions.score_vectors(contexts, vectors, dm)


def best_decision(spark, base):
    return decisions.best_decision(_contexts(spark, base), decision_model(spark, base))


def recommend(spark, base):
    return decisions.recommend(_contexts(spark, base), decision_model(spark, base))


def decode_candidates(spark, base):
    tr = _training(spark, base)
    routes = decisions.route_table(model.option_domains(tr), model.route_median_distance(tr))
    return decisions.decode_candidates(spark, model.levels(tr)["fuel_type"], cut_lineage(routes))


# ---------------------------------------------------------------- searches

def _search(spark, base, optimizers, seeds, population, iterations):
    """The records of all runs of each optimizer."""
    dm = decision_model(spark, base)
    runs_df, choices = search.runs_table(_contexts(spark, base), dm, seeds), search.Choices.of(dm)
    return [search.run_records(search.run_search(runs_df, o, choices, population, iterations), dm) for o in optimizers]


SEARCH_COLUMNS = ["context_id", "seed", "best_objective", "selected_route_id", "selected_fuel_type", "iterations", "evaluation_count"]


def de_search(spark, base, seeds=search.DEFAULT_SEEDS, population=search.DEFAULT_POPULATION,
              iterations=search.DEFAULT_ITERATIONS):
    return _search(spark, base, [search.DE], seeds, population, iterations)[0].select(SEARCH_COLUMNS)


def qpso_search(spark, base, seeds=search.DEFAULT_SEEDS, population=search.DEFAULT_POPULATION,
                iterations=search.DEFAULT_ITERATIONS):
    return _search(spark, base, [search.QPSO], seeds, population, iterations)[0].select(SEARCH_COLUMNS)


def compare_optimizers(spark, base, seeds=search.DEFAULT_SEEDS, population=search.DEFAULT_POPULATION,
                       iterations=search.DEFAULT_ITERATIONS):
    recs = _search(spark, base, search.OPTIMIZERS, seeds, population, iterations)
    return recs[0].unionByName(recs[1]).drop("population_size")


def run_records(spark, base, seeds=search.DEFAULT_SEEDS, population=search.DEFAULT_POPULATION,
                iterations=search.DEFAULT_ITERATIONS):
    """Search run records with runtime: job time of each optimizer divided by its runs."""
    out = None
    for rec in _search(spark, base, search.OPTIMIZERS, seeds, population, iterations):
        started = time.perf_counter()
        rec = cut_lineage(rec)
        per_run = (time.perf_counter() - started) / max(rec.count(), 1)
        rec = rec.withColumn("runtime_seconds", F.lit(per_run))
        out = rec if out is None else out.unionByName(rec)
    return out


# ---------------------------------------------------------------- landed run records

def _runs(spark, base):
    return read_table(spark, base, "optimizer_runs")


def _log(spark, base):
    return read_table(spark, base, "convergence_log")


def optimizer_summary(spark, base):
    return runs.optimizer_summary(_runs(spark, base))


def paired_difference(spark, base):
    return runs.paired_difference(_runs(spark, base))


def improvement_percent(spark, base):
    return runs.improvement_percent(_runs(spark, base))


def benchmark_summary(spark, base):
    return runs.benchmark_summary(_runs(spark, base))


def align_convergence(spark, base):
    return runs.align_convergence(_log(spark, base))


def convergence_history(spark, base):
    return runs.convergence_history(_log(spark, base))


def stack_runs(spark, base):
    """Both optimizers' landed run records in one table, each with its logged history."""
    recs = runs.distinct_runs(_runs(spark, base))
    de = recs.where(F.col("optimizer") == search.DE).drop("optimizer")
    qp = recs.where(F.col("optimizer") == search.QPSO).drop("optimizer")
    stacked = runs.stack_runs(de, qp)
    hist = runs.distinct_log(_log(spark, base)).groupBy("context_id", "seed", "optimizer").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("iteration", "best_objective"))),
                    lambda s: s["best_objective"]).alias("history"))
    return stacked.join(hist, ["context_id", "seed", "optimizer"], "left")


# Reference SQL of the key-overlap counts over the landed tables.
KEY_OVERLAP_SQL = (
    f"WITH f AS ({fuel.CLEAN_FUEL_SQL}), p AS ({positions.CLEAN_POSITIONS_SQL}) "
    "SELECT (SELECT COUNT(*) FROM f) AS fuel_rows, (SELECT COUNT(*) FROM p) AS position_rows, "
    "(SELECT COUNT(DISTINCT ship_id) FROM f WHERE ship_id IN (SELECT mmsi FROM p)) AS shared_ids"
)
