"""Mix sources to target weights that change over the course of training.

Each source has a schedule: its weight at given times between 0 (start of training)
and 1 (end). The integral of the schedule is the source's share of all words; running
the integral backwards turns a document's place in its source's demand into the moment
of training at which it is read.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.ranking import global_rank
from ..session import cut_lineage
from .words import text_of, word_count

# (time, weight) points, times rising from 0 to 1; the weight runs straight between them.
Schedule = list[tuple[float, float]]

MOST_REPEATS = 3
ROWS_PER_PIECE = 5_000
# Documents above this part of their source are placed first, so that the last one taken is never a giant.
GIANT_PART = 0.01


def integral(schedule: Schedule) -> float:
    return sum((t1 - t0) * (w0 + w1) / 2 for (t0, w0), (t1, w1) in zip(schedule, schedule[1:], strict=False))


def share_out(total: float, weights: list[float], limits: list[float]) -> list[float]:
    """Share ``total`` by weight; who would exceed their limit stops there and the rest is shared anew."""
    shares = [0.0] * len(weights)
    open_to = [i for i, limit in enumerate(limits) if limit > 0]
    rest = total
    while open_to:
        weight = sum(weights[i] for i in open_to)
        full = [i for i in open_to if weight and rest * weights[i] / weight > limits[i]]
        if not full:
            for i in open_to:
                shares[i] = rest * weights[i] / weight if weight else 0.0
            break
        for i in full:
            shares[i] = float(limits[i])
        rest -= sum(limits[i] for i in full)
        open_to = [i for i in open_to if i not in full]
    return shares


def rising_weights(sources: list[str | None]) -> dict[str | None, Schedule]:
    """Weights 1, 2, 3, repeating in order of the source names (null last).

    Light sources fade out during training, heavy ones grow; the integrals are 1, 2 and 3.
    """
    ramps = [[(0.0, 1.5), (1.0, 0.5)], [(0.0, 2.0), (1.0, 2.0)], [(0.0, 1.5), (1.0, 4.5)]]
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {source: ramps[i % 3] for i, source in enumerate(ordered)}


def plan_mixture(docs: DataFrame, schedules=rising_weights, seed: int = 9) -> DataFrame:
    """How many words the mixture takes from every document, and when.

    ``schedules`` maps the list of sources to a schedule for each; one row per source
    reaches the driver. Returns per document ``doc_id``, ``size`` (words), ``source_size``,
    ``target`` (words due from its source, three times the source at most), ``taken``
    (a whole multiple of the size, up to three), ``positions`` (training time of each copy
    taken), and ``text_key``, a hash that tells rows of equal ``doc_id`` apart. Null and
    empty texts have size 0 and are not taken. Further columns are ignored.
    """
    spark = docs.sparkSession
    sized = docs.select("doc_id", "source", word_count(text_of("text")).alias("size"),
                        F.xxhash64(text_of("text")).alias("text_key"))
    totals = sorted(
        (tuple(r) for r in sized.groupBy("source").agg(F.sum("size"), F.count("*")).collect()),
        key=lambda r: (r[0] is None, r[0] or ""),
    )
    plans = schedules([r[0] for r in totals])
    targets = share_out(sum(r[1] for r in totals), [integral(plans[r[0]]) for r in totals],
                        [MOST_REPEATS * r[1] for r in totals])
    table = []
    for number, ((source, size, rows), target) in enumerate(zip(totals, targets, strict=True)):
        parts, done, whole = [], 0.0, integral(plans[source]) or 1.0
        for (t0, w0), (t1, w1) in zip(plans[source], plans[source][1:], strict=False):
            parts.append((done / whole, t0, t1 - t0, w0 / whole, w1 / whole))
            done += (t1 - t0) * (w0 + w1) / 2
        table.append((number, source, size, target, max(1, math.ceil(rows / ROWS_PER_PIECE)), parts))
    sources = spark.createDataFrame(table, (
        "number int, source string, source_size long, target double, pieces int, "
        "parts array<struct<done double, start double, width double, first double, last double>>"))

    # One row per source of the mixture, as many as the schedules name.
    known = sized.join(F.broadcast(sources), sized["source"].eqNullSafe(sources["source"])).drop("source")
    giant = F.col("size") > GIANT_PART * F.col("source_size")
    drawn = known.withColumn("draw", F.xxhash64(F.lit(seed), "doc_id", "text_key")).withColumn(
        "piece", F.when(giant, -1).otherwise(F.pmod("draw", F.col("pieces"))))
    before = Window.partitionBy("number").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = drawn.groupBy("number", "piece").agg(F.sum("size").alias("words")).select(
        "number", "piece", F.coalesce(F.sum("words").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("number", "piece").orderBy("draw", "doc_id", "text_key").rowsBetween(
        Window.unboundedPreceding, 0)
    placed = drawn.withColumn("upto", F.sum("size").over(inside)).join(starts, ["number", "piece"]).withColumn(
        "middle", F.col("start") + F.col("upto") - F.col("size") / 2)
    copies = F.when(F.col("size") > 0, F.greatest(F.lit(0), F.least(
        F.lit(MOST_REPEATS), F.ceil((F.col("target") - F.col("middle")) / F.col("source_size")))).cast("int")).otherwise(0)
    counted = placed.withColumn("copies", copies)

    def moment(copy):
        demand = (F.col("middle") + copy * F.col("source_size")) / F.col("target")
        part = F.element_at(F.filter("parts", lambda p: p["done"] <= demand), -1)
        first, last, rest = part["first"], part["last"], demand - part["done"]
        # The time at which a straight line from `first` to `last` over `width` has covered `rest`.
        root = F.sqrt(F.greatest(F.lit(0.0), first * first + 2 * rest * (last - first) / part["width"]))
        return part["start"] + 2 * rest / (first + root)

    return counted.select(
        "doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"),
        F.when(F.col("copies") > 0, F.transform(F.sequence(F.lit(0), F.col("copies") - 1), moment))
        .otherwise(F.array().cast("array<double>")).alias("positions"), "text_key")


def place_copies(plan: DataFrame) -> DataFrame:
    """Sort all copies that a planned mixture takes by their time in training, whatever their source.

    Adds ``places`` to every row of the plan: where each of its copies comes in training
    order, gapless from 0. The sort is by range, so no task sees the whole mixture.
    """
    # Rows may be equal; the number tells them apart, and the checkpoint keeps it.
    rows = cut_lineage(plan.withColumn("row", F.monotonically_increasing_id()))
    copies = rows.select("row", "doc_id", "text_key", F.explode("positions").alias("position"))
    order = ["position", "doc_id", "text_key", "row"]
    places = global_rank(copies, order, "place").groupBy("row").agg(F.array_sort(F.collect_list("place")).alias("places"))
    return rows.join(places, "row", "left").withColumn(
        "places", F.coalesce("places", F.array().cast("array<long>"))).drop("row")


def mix_documents(docs: DataFrame, schedules=rising_weights, seed: int = 9) -> DataFrame:
    """The documents in training order, each as often as the mixture takes it.

    All columns are kept. Documents that the mixture does not take are left out. Rows
    that are equal in ``doc_id`` and text count as copies and are taken alike.
    """
    plan = plan_mixture(docs, schedules, seed).filter("taken > 0").groupBy("doc_id", "text_key").agg(
        F.min("positions").alias("positions"))
    packed = docs.select(F.struct(*docs.columns).alias("row"), "doc_id",
                         F.xxhash64(text_of("text")).alias("text_key"))
    taken = packed.join(plan, packed["doc_id"].eqNullSafe(plan["doc_id"]) & (packed["text_key"] == plan["text_key"]))
    return taken.select("row", F.explode("positions").alias("position")).orderBy("position").select("row.*")
