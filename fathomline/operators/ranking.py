"""Distributed ranks without a single-partition window.

``row_number()`` over an unpartitioned window sends every row to one task. Here
rows are range-partitioned on the sort key (which must be unique, so hot values
are split across partitions), sorted within partitions, counted per partition,
and each row's rank is its partition's offset plus its position inside it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

# Largest offsets table joined by broadcast: one row per (partition, group) pair.
OFFSETS_BROADCAST_ROWS = 1_000_000


def rank_within(df: DataFrame, group_cols: list[str], order_cols: list[str], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """Add ``rank_col``: 0-based rank of each row by ``order_cols`` within ``group_cols``.

    ``group_cols + order_cols`` must identify rows uniquely for ranks to be
    deterministic. The sorted rows are checkpointed once, so the counts and the
    ranks see exactly the same partitions.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = group_cols + order_cols
    # Range partitioning samples its input in a job of its own; keep the input so
    # the sample, the shuffle and the checkpoint do not each recompute it.
    source = df.persist()
    tagged = (
        source.repartitionByRange(n, *keys)
        .sortWithinPartitions(*keys)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
    )
    tagged = cut_lineage(tagged)
    source.unpersist()
    counts = tagged.groupBy("_pid", *group_cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_mid").alias("_first")
    )
    w = Window.partitionBy(*group_cols).orderBy("_pid") if group_cols else Window.orderBy("_pid")
    offsets = counts.withColumn(
        "_offset", F.coalesce(F.sum("_n").over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    ).select("_pid", *group_cols, (F.col("_offset") - F.col("_first")).alias("_shift"))
    if offsets.count() <= OFFSETS_BROADCAST_ROWS:
        offsets = F.broadcast(offsets)
    ranked = tagged.join(offsets, ["_pid", *group_cols], "inner")
    return ranked.withColumn(rank_col, F.col("_mid") + F.col("_shift")).drop("_pid", "_mid", "_shift")


def global_rank(df: DataFrame, order_cols: list[str], rank_col: str = "rank",
                partitions: int | None = None) -> DataFrame:
    """0-based rank of every row by ``order_cols`` (which must be unique)."""
    return rank_within(df, [], order_cols, rank_col, partitions)


def half_even_quotient(num: int, den: int) -> int:
    """num / den rounded half to even, in exact integer arithmetic."""
    q, r = divmod(num, den)
    if 2 * r > den or (2 * r == den and q % 2 == 1):
        return q + 1
    return q
