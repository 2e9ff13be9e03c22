import numpy as np

from fathomline.operators.quantiles import exact_quantiles


def test_exact_quantiles_equal_numpy(spark):
    rng = np.random.default_rng(1)
    routes = {"busy": rng.normal(size=5_000).round(2), "ties": np.repeat([1.0, 2.0], [3, 1]), "one": np.array([7.0]), "two": np.array([-1.5, 4.0])}
    rows = [(route, float(v), None if i % 3 else float(v) ** 2) for route, values in routes.items() for i, v in enumerate(values)]
    table = spark.createDataFrame(rows, "route string, a double, b double").repartition(6)
    points = [0.0, 0.25, 0.5, 0.9, 1.0]
    found = {(r["route"], r["column_name"]): r["quantiles"] for r in exact_quantiles(table, ["a", "b"], points, ["route"]).collect()}
    for route, values in routes.items():
        assert np.allclose(found[route, "a"], np.quantile(values, points), rtol=1e-12)
        assert np.allclose(found[route, "b"], np.quantile(values[::3] ** 2, points), rtol=1e-12)
    overall = exact_quantiles(table, ["a"], [0.5]).first()["quantiles"]
    assert np.allclose(overall, np.median(np.concatenate(list(routes.values()))))
    assert exact_quantiles(table.limit(0), ["a"], [0.5]).count() == 0
