"""Approximate quantile variants stay within their stated rank error on the landed tables."""

import numpy as np
import pytest

from fathomline.operators import fuel, fuel_quality, model
from fathomline.session import read_table


def rank_gap(values: np.ndarray, q: float, p: float) -> float:
    """Smallest distance between an exact rank p·(n-1) and any rank that value ``q`` occupies."""
    v = np.sort(values)
    lo, hi = np.searchsorted(v, q, "left"), np.searchsorted(v, q, "right") - 1
    target = p * (len(v) - 1)
    if lo > hi:
        return float("inf")
    return 0.0 if lo <= target <= hi else min(abs(lo - target), abs(hi - target))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_summary_ranks(spark, data_root, scale):
    raw = read_table(spark, f"{data_root}/{scale}", "fuel_logs")
    clean = fuel.clean_fuel(raw)
    pdf = clean.toPandas()
    approx = {r.column_name: r for r in fuel_quality.approx_numeric_summary(clean).collect()}
    for c in fuel.FUEL_NUMERIC_COLUMNS:
        vals = pdf[c].dropna().to_numpy(dtype=float)
        n = len(vals)
        r = approx[c]
        assert r["count"] == n and r["min"] == vals.min() and r["max"] == vals.max()
        for p, q in ((0.25, r.q25), (0.5, r.median), (0.75, r.q75)):
            assert rank_gap(vals, q, p) <= 0.01 * n


def test_approx_route_medians(spark, data_root):
    training = model.training_rows(model.modeling_dataset(read_table(spark, f"{data_root}/sf0.01", "fuel_logs")))
    pdf = training.toPandas()
    for r in model.approx_route_median_distance(training).collect():
        vals = pdf.loc[pdf.route_id == r.route_id, "distance"].to_numpy(dtype=float)
        assert rank_gap(vals, r.median_distance, 0.5) <= 0.01 * len(vals)


def test_approx_outlier_flags_differ_only_between_fences(spark, data_root):
    raw = read_table(spark, f"{data_root}/sf0.01", "fuel_logs")
    typed = fuel.typed_fuel(raw)
    exact = fuel_quality._quartile_bounds(typed, approximate=False)
    approx = fuel_quality._quartile_bounds(typed, approximate=True)
    e = {r.record_id: r.is_outlier for r in fuel_quality.flag_iqr_outliers(typed).collect()}
    a = {r.record_id: r.is_outlier for r in fuel_quality.approx_iqr_outliers(typed).collect()}
    pdf = typed.toPandas().set_index("record_id")
    for rid in e:
        if e[rid] == a[rid]:
            continue
        row = pdf.loc[rid]
        between = False
        for c in fuel.FUEL_NUMERIC_COLUMNS:
            x = row[c]
            if x is None or np.isnan(x):
                continue
            (q1, q3), (b1, b3) = exact[c], approx[c]
            lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
            alo, ahi = b1 - 1.5 * (b3 - b1), b3 + 1.5 * (b3 - b1)
            if min(lo, alo) <= x <= max(lo, alo) or min(hi, ahi) <= x <= max(hi, ahi):
                between = True
        assert between, rid
