"""Model fit, defaults, decisions and searches on the four-row example and on the landed tables."""

import random

import numpy as np
import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from fathomline.operators import decisions, model, search

FOUR = [
    (1, 50.0, 70.0, "Tanker", "R1", "January", "Diesel", "Calm", 100.0, 300.0),
    (2, 100.0, 80.0, "Tanker", "R2", "June", "HFO", "Stormy", 180.0, 550.0),
    (3, 150.0, 90.0, "Trawler", "R1", "December", "Diesel", "Moderate", 220.0, 650.0),
    (4, 80.0, 75.0, "Trawler", "R2", "March", "HFO", "Calm", 140.0, 420.0),
]
SCHEMA = ("record_id bigint, distance double, engine_efficiency double, ship_type string, route_id string, "
          "month string, fuel_type string, weather_conditions string, fuel_consumption double, co2_emissions double")


@pytest.fixture(scope="module")
def four(spark):
    return spark.createDataFrame(FOUR, SCHEMA)


def test_statistics_of_four_rows(spark, four):
    med = {r.route_id: r.median_distance for r in model.route_median_distance(four).collect()}
    assert med == {"R1": 100.0, "R2": 90.0}
    s = model.target_scales(four).first()
    assert (s.fuel_scale, s.co2_scale) == (160.0, 480.0)
    d = model.default_context(four).first()
    assert (d.ship_type, d.month, d.weather_conditions, d.engine_efficiency) == ("Tanker", "December", "Calm", 77.5)
    assert model.design_matrix(four).select("term").distinct().count() == 15
    assert model.design_matrix(four).count() == 60


def long_design(training):
    """The design matrix as NumPy array with its terms, and both targets, rows by record_id."""
    cells = training.transform(model.design_matrix).toPandas().pivot(index="record_id", columns="term", values="value")
    y = training.toPandas().set_index("record_id").loc[cells.index, model.TARGETS]
    return cells.to_numpy(dtype=float), list(cells.columns), np.log1p(y.to_numpy(dtype=float))


def coefficients(fit, spark, terms):
    """Coefficients of both targets in the order of ``terms``."""
    found = {(r.target, r.term): r.coefficient for r in fit.as_dataframe(spark).collect()}
    assert len(found) == 2 * len(terms)
    return np.array([[found[t, term] for t in model.TARGETS] for term in terms])


def test_fit_matches_numpy_lstsq(spark, four):
    fit = model.fit_log_linear(four.repartition(3))
    X, terms, y = long_design(four)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.allclose(coefficients(fit, spark, terms), beta, atol=1e-9)
    assert fit.rows == 4 and fit.rank == np.linalg.matrix_rank(X)


def test_fit_on_landed_rows_matches_numpy(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/fuel_logs.parquet")
    training = model.training_rows(model.modeling_dataset(raw)).dropDuplicates(["record_id"])
    fit = model.fit_log_linear(training)
    X, terms, y = long_design(training)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.allclose(X @ coefficients(fit, spark, terms), X @ beta, atol=1e-9)


def fleet_reports(routes, rows, seed):
    """Made-up reports: some routes have one row, one has a third of them, and some fix distance or ship type."""
    rng = random.Random(seed)
    found = []
    for i in range(rows):
        route = 0 if i % 3 == 0 else i % routes
        distance = float(100 + route % 50) if route % 4 else rng.uniform(50, 400)
        efficiency = rng.uniform(60, 95)
        ship = f"S{route % 3}" if route % 2 else f"S{rng.randrange(3)}"
        burnt = distance * (20 + route % 7) / efficiency * rng.uniform(0.9, 1.1)
        found.append((i, distance, efficiency, ship, f"R{route:05d}", rng.choice(["January", "June", "May"]), rng.choice(["Diesel", "HFO"]),
                      rng.choice(["Calm", "Stormy"]), burnt, 3 * burnt * rng.uniform(0.95, 1.05)))
    return found


@pytest.mark.parametrize(("routes", "rows"), [(1, 5), (25, 30), (12, 200)])
def test_minimum_norm_with_dependent_terms(spark, monkeypatch, routes, rows):
    monkeypatch.setattr(model, "HELD_MEANS", 10)
    training = spark.createDataFrame(fleet_reports(routes, rows, seed=rows), SCHEMA).repartition(5)
    fit = model.fit_log_linear(training)
    X, terms, y = long_design(training)
    beta, *_ = np.linalg.lstsq(X, y, rcond=None)
    assert np.allclose(coefficients(fit, spark, terms), beta, atol=1e-7)
    assert fit.rank == np.linalg.matrix_rank(X)


def test_twenty_thousand_routes(spark):
    """The fit meets the normal equations, and decisions equal a search over all routes and fuels."""
    reports = fleet_reports(20_000, 60_000, seed=1)
    training = spark.createDataFrame(reports, SCHEMA).repartition(8).cache()
    dm = decisions.build_decision_model(training)
    rows = training.toPandas()
    routes = dm.routes.toPandas().set_index("route_id").sort_index()
    assert dm.route_count == len(routes) == rows.route_id.nunique()
    assert (routes.distance == rows.groupby("route_id").distance.median()).all()
    narrow = model._design_numpy(rows, dm.levels)
    X, y = narrow[:, :-2], narrow[:, -2:]
    own = routes.loc[rows.route_id, ["k_fuel", "k_co2"]].to_numpy()
    beta = np.column_stack([dm.fit.coefficients[t] for t in model.TARGETS])
    residual = y - X @ beta - own
    assert np.abs(X.T @ residual / np.linalg.norm(X, axis=0)[:, None]).max() < 1e-6
    assert np.abs(rows.assign(a=residual[:, 0], b=residual[:, 1]).groupby("route_id")[["a", "b"]].sum().to_numpy()).max() < 1e-6

    few = decisions.possible_routes(dm)
    assert few.count() < 2_000
    ctx = contexts(spark, [(i, "f", f"S{i % 3}", "June", ["Calm", "Stormy"][i % 2], 61.0 + i % 30, None, None, (i % 5) / 4, 0.5) for i in range(40)])
    chosen = {r.context_id: r for r in decisions.recommend(ctx, dm).collect()}
    assert "R00017" not in decisions.recommend(ctx, dm)._jdf.queryExecution().analyzed().toString()
    at = {t: i for i, t in enumerate(dm.fit.terms)}
    for r in chosen.values():
        e, d = r.engine_efficiency, routes.distance.to_numpy()
        best = (np.inf,)
        for fuel_type in dm.fuels:
            value = 0.0
            for j, (weight, scale, k) in enumerate([(r.w_fuel, dm.fuel_scale, "k_fuel"), (r.w_co2, dm.co2_scale, "k_co2")]):
                b = beta[:, j]
                fixed = (b[at["intercept"]] + b[at["engine_efficiency"]] * e + 6 * b[at["month_number"]] + b[at["efficiency_inverse"]] / e
                         + b[at[f"ship_type_{r.ship_type}"]] + b[at[f"weather_conditions_{r.weather_conditions}"]] + b[at[f"fuel_type_{fuel_type}"]])
                value = value + weight / scale * np.expm1(fixed + routes[k].to_numpy() + (b[at["distance"]] + b[at["distance_per_efficiency"]] / e) * d)
            best = min(best, (value.min(), routes.index[value.argmin()], fuel_type))
        assert r.objective == pytest.approx(best[0], rel=1e-9) and (r.selected_route_id, r.selected_fuel_type) == best[1:]


def contexts(spark, rows):
    return spark.createDataFrame(rows, "context_id bigint, fleet_id string, ship_type string, month string, "
                                       "weather_conditions string, engine_efficiency double, route_id string, "
                                       "fuel_type string, w_fuel double, w_co2 double")


def test_context_validation_and_brute_force_decision(spark, four):
    dm = decisions.build_decision_model(four)
    ctx = contexts(spark, [
        (1, "f", None, None, None, None, None, None, None, None),
        (2, "f", "Tanker", "Smarch", "Calm", 75.0, None, None, None, None),
        (3, "f", "Tanker", "June", "Calm", 0.0, None, None, None, None),
        (4, "f", "Tanker", "June", "Calm", 75.0, "R9", None, None, None),
        (5, "f", "Tanker", "June", "Calm", 75.0, None, None, 0.0, 0.0),
        (6, "f", "tanker", "June", "Calm", 75.0, None, None, None, None),
        (7, "f", "Trawler", "March", "Stormy", 85.0, "R1", "HFO", 0.2, 0.8),
    ])
    rec = {r.context_id: r for r in decisions.recommend(ctx, dm).collect()}
    assert rec[1].reject_reason is None and rec[1].ship_type == "Tanker" and rec[1].engine_efficiency == 77.5
    assert (rec[1].w_fuel, rec[1].w_co2) == (0.7, 0.3)
    assert [rec[i].reject_reason for i in (2, 3, 4, 5, 6)] == [
        "unknown_month", "efficiency_out_of_range", "unknown_route", "invalid_weights", "unknown_ship_type"]
    assert rec[2].selected_route_id is None
    # Brute force in NumPy over every route and fuel.
    lv = dm.levels
    routes = {r.route_id: r for r in dm.routes.collect()}
    assert list(routes) and [r.route_index for r in sorted(routes.values())] == [0, 1]
    for cid in (1, 7):
        r = rec[cid]
        best = None
        for route in sorted(routes):
            for fuel_type in lv["fuel_type"]:
                import pandas as pd
                pdf = pd.DataFrame([dict(distance=routes[route].distance, engine_efficiency=r.engine_efficiency,
                                         month=r.month, ship_type=r.ship_type, route_id=route, fuel_type=fuel_type,
                                         weather_conditions=r.weather_conditions, fuel_consumption=0.0,
                                         co2_emissions=0.0)])
                x = model._design_numpy(pdf, lv)[0, :-2]
                f = np.expm1(x @ dm.fit.coefficients["fuel_consumption"] + routes[route].k_fuel)
                c = np.expm1(x @ dm.fit.coefficients["co2_emissions"] + routes[route].k_co2)
                obj = r.w_fuel * f / dm.fuel_scale + r.w_co2 * c / dm.co2_scale
                if best is None or obj < best[0] - 1e-15:
                    best = (obj, route, fuel_type, f, c)
        assert (r.selected_route_id, r.selected_fuel_type) == best[1:3]
        assert abs(r.objective - best[0]) < 1e-12
        assert r.predicted_fuel_consumption == pytest.approx(max(best[3], 0.0), rel=1e-12)


def test_decode_candidates_half_even(spark, four):
    routes = decisions.route_table(model.option_domains(four), model.route_median_distance(four))
    rows = {(r.x, r.y): r for r in decisions.decode_candidates(spark, ["Diesel", "HFO"], routes).collect()}
    assert rows[(1.0, 0.5)].distance == 90.0 and rows[(1.0, 0.5)].fuel_type == "Diesel"
    assert rows[(0.5, 0.0)].route_index == 0 and rows[(1.5, 0.0)].route_index == 1
    assert rows[(2.0, 0.0)].feasible is False and rows[(-1.0, -1.0)].route_id == "R1"
    assert len(rows) == (2 * 2 + 3) * (2 * 2 + 3)


def test_searches_repeatable_bounded_and_monotone(spark, data_root):
    raw = spark.read.parquet(f"{data_root}/sf0.001/fuel_logs.parquet")
    dm = decisions.build_decision_model(model.training_rows(model.modeling_dataset(raw)))
    ctx = spark.read.parquet(f"{data_root}/sf0.001/operating_contexts.parquet")
    runs, choices = search.runs_table(ctx, dm, [11, 22]), search.Choices.of(dm)
    best = decisions.best_decision(ctx, dm).select("context_id", F.col("objective").alias("opt"))
    for opt in search.OPTIMIZERS:
        final = search.run_search(runs, opt, choices, 8, 3)
        rec = search.run_records(final, dm)
        again = search.run_records(search.run_search(runs.repartition(5), opt, choices, 8, 3), dm)
        named = rec.join(decisions.score_scenarios(ctx, dm), ["context_id"]).filter("selected_route_id = route_id and selected_fuel_type = fuel_type")
        assert named.count() == rec.count() and named.filter("abs(objective - best_objective) > 1e-12").count() == 0
        assert rec.exceptAll(again).count() == 0
        j = rec.join(best, "context_id")
        assert j.where("best_objective < opt - 1e-9").count() == 0
        assert {r.evaluation_count for r in rec.collect()} == {32}
        hist = search.convergence(final)
        w = Window.partitionBy("context_id", "seed").orderBy("iteration")
        assert hist.withColumn("p", F.lag("best_objective").over(w)).where("best_objective > p").count() == 0
        assert {r.iteration for r in hist.collect()} == {1, 2, 3}


def test_parameter_limits(spark, data_root):
    from fathomline.operators import positions

    raw = spark.read.parquet(f"{data_root}/sf0.001/ais_broadcasts.parquet")
    with pytest.raises(ValueError):
        positions.head_valid_sample(raw, 0)
    with pytest.raises(ValueError):
        positions.head_valid_sample(raw, 10001)
    with pytest.raises(ValueError):
        positions.evenly_spaced_sample(raw, 1)
    runs = spark.range(1)
    choices = search.Choices(np.ones(1), np.zeros((2, 1)), np.zeros((2, 2)))
    with pytest.raises(ValueError):
        search.run_search(runs, search.DE, choices, population=3)
    with pytest.raises(ValueError):
        search.run_search(runs, search.QPSO, choices, iterations=0)


def test_search_runs_are_dealt_to_tasks_by_their_number(spark, four, monkeypatch):
    dm = decisions.build_decision_model(four)
    contexts = spark.range(400).coalesce(1).selectExpr("id as context_id", *[
        f"cast(null as {kind}) as {name}" for name, kind in (
            ("ship_type", "string"), ("month", "string"), ("weather_conditions", "string"), ("engine_efficiency", "double"),
            ("route_id", "string"), ("fuel_type", "string"), ("w_fuel", "double"), ("w_co2", "double"))])
    monkeypatch.setattr(search, "RUNS_PER_TASK", 20)
    runs = search.runs_table(contexts, dm, [11, 22])
    assert runs.rdd.getNumPartitions() == 40
    assert max(runs.groupBy(F.spark_partition_id()).count().toPandas()["count"]) < 60


def test_choices_by_bits_equal_those_by_value():
    seed, context = np.repeat([11, 22], 50), np.arange(100)
    u = search.draws(seed, context, 30)(3)
    for share in (0.5, search.DE_CROSSOVER):
        below = u.below(7, share)
        assert (below == (u(7) < share)).all() and 0 < below.mean() < 1
        a, b = -u(8), u(9)
        assert (search._choose(below, a, b) == np.where(below, a, b)).all()
