"""Exact quantiles of large columns without gathering their values in one task.

Equal values are counted first. The distinct values of each column are then cut into
pieces by approximate quantiles; the pieces' totals show which of them hold the wanted
ranks, and only those are put in order.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

PIECES = 64


def exact_quantiles(rows: DataFrame, columns: Sequence[str], points: Sequence[float], groups: Sequence[str] = ()) -> DataFrame:
    """Quantiles at ``points``, interpolated between neighbouring ranks, per group and column.

    Returns the (non-null) ``groups``, ``column_name`` and ``quantiles``, an array in the
    order of ``points``. Null values do not count; columns without values give no row.
    """
    keys = [*groups, "column_name"]
    cells = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).cast("double").alias("value")) for c in columns])
    counts = rows.select(*groups, F.explode(cells).alias("cell")).select(*groups, "cell.*").filter("value is not null").groupBy(
        *keys, "value").agg(F.count("*").alias("n"))
    cuts = counts.groupBy(*keys).agg(F.percentile_approx("value", [i / PIECES for i in range(1, PIECES)], 10 * PIECES).alias("cuts"))
    placed = counts.join(cuts, keys).select(
        *keys, "value", "n", F.size(F.filter("cuts", lambda cut: cut < F.col("value"))).alias("piece"))

    column = Window.partitionBy(*keys)
    before = column.orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    totals = placed.groupBy(*keys, "piece").agg(F.sum("n").alias("held")).select(
        *keys, "piece", "held", F.coalesce(F.sum("held").over(before), F.lit(0)).alias("start"), F.sum("held").over(column).alias("total"))
    rank = lambda point: F.lit(float(point)) * (F.col("total") - 1)
    ends = [(F.floor(rank(p)), F.ceil(rank(p))) for p in points]
    inside = lambda at, start, held: (at >= F.col(start)) & (at < F.col(start) + F.col(held))
    wanted = totals.filter(F.greatest(*[inside(at, "start", "held") for pair in ends for at in pair], F.lit(False)))

    upto = Window.partitionBy(*keys, "piece").orderBy("value").rowsBetween(Window.unboundedPreceding, -1)
    ranked = placed.join(wanted.drop("held"), [*keys, "piece"]).withColumn(
        "first", F.col("start") + F.coalesce(F.sum("n").over(upto), F.lit(0)))
    found = ranked.groupBy(*keys, "total").agg(*[
        F.max(F.when(inside(at, "first", "n"), F.col("value"))).alias(f"{end}{i}")
        for i, pair in enumerate(ends) for end, at in zip(("low", "high"), pair, strict=True)])
    between = [F.when(F.col(f"low{i}") == F.col(f"high{i}"), F.col(f"low{i}")).otherwise(
        (high - rank(p)) * F.col(f"low{i}") + (rank(p) - low) * F.col(f"high{i}")) for i, (p, (low, high)) in enumerate(zip(points, ends, strict=True))]
    return found.select(*keys, F.array(*between).alias("quantiles"))
