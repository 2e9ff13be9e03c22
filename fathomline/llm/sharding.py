"""A uniform random shuffle of a table into shards whose sizes differ by one row at most.

The number of rows that each input partition sends to each shard is drawn first, from
the exact distribution these numbers have in a uniform shuffle (a matrix of
hypergeometric draws). Rows are then permuted inside their partition, cut at the drawn
numbers, exchanged, and permuted again inside their shard. Nothing is ranked across
the whole table.
"""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import text_of

# A shard is permuted in pieces of about this many rows.
ROWS_PER_PIECE = 5_000
_ROW_BITS = 33  # monotonically_increasing_id keeps the row number in these low bits


def hypergeometric(rng: np.random.Generator, wanted: int, others: int, draws: int) -> int:
    """How many of ``draws`` items taken without replacement are among the ``wanted``.

    Inverts the distribution outwards from its mode, which works for any population
    size (NumPy's own generator stops at a thousand million).
    """
    low, high = max(0, draws - others), min(draws, wanted)
    if low == high:
        return low
    share = wanted / (wanted + others)
    mode = min(high, max(low, (draws + 1) * (wanted + 1) // (wanted + others + 2)))
    reach = int(12 * math.sqrt(draws * share * (1 - share))) + 40
    first, last = max(low, mode - reach), min(high, mode + reach)
    up = np.arange(mode, last, dtype=float)
    down = np.arange(mode, first, -1, dtype=float)
    rise = np.cumprod((wanted - up) * (draws - up) / ((up + 1) * (others - draws + up + 1)))
    fall = np.cumprod(down * (others - draws + down) / ((wanted - down + 1) * (draws - down + 1)))
    chances = np.concatenate([fall[::-1], [1.0], rise])
    total = np.cumsum(chances)
    return first + int(np.searchsorted(total, rng.random() * total[-1], side="right").clip(0, last - first))


def communication_matrix(rng: np.random.Generator, block_rows: list[int], shard_rows: list[int]) -> list[list[int]]:
    """Rows that each block sends to each shard; line sums are the block sizes, column sums the shard sizes."""
    room = list(shard_rows)
    matrix = []
    for rows in block_rows:
        left, line, behind = rows, [], sum(room)
        for shard, free in enumerate(room):
            behind -= free
            taken = hypergeometric(rng, free, behind, left) if left else 0
            line.append(taken)
            left -= taken
            room[shard] = free - taken
        matrix.append(line)
    return matrix


def shuffle_into_shards(rows: DataFrame, shards: int, seed: int = 20) -> DataFrame:
    """Add ``shard`` (from 0) and ``slot`` (the row's place in its shard, gapless from 0).

    Every arrangement of the rows is equally likely, repeated rows included. Columns
    named ``shard`` or ``slot`` in the input are replaced. An empty table stays empty.
    """
    spark = rows.sparkSession
    names = [c for c in rows.columns if c not in ("shard", "slot")]
    packed = rows.select(F.struct(*names).alias("row"))
    # The seeded draws come from the row's place in its partition, so equal rows get different ones.
    placed = packed.withColumn("id", F.monotonically_increasing_id())
    permuted = (
        placed.sortWithinPartitions(F.xxhash64(F.lit(seed), "id"), "id")
        .select("row", F.monotonically_increasing_id().alias("id"))
        .select("row", "id", F.shiftright("id", _ROW_BITS).alias("block"),
                F.col("id").bitwiseAND((1 << _ROW_BITS) - 1).alias("at"))
    )
    permuted = cut_lineage(permuted)
    # One row per input partition reaches the driver.
    blocks = sorted((r["block"], r["n"]) for r in permuted.groupBy("block").agg(F.count("*").alias("n")).collect())
    total = sum(n for _, n in blocks)
    sizes = [total // shards + (s < total % shards) for s in range(shards)]
    matrix = communication_matrix(np.random.default_rng(seed), [n for _, n in blocks], sizes)
    cuts = spark.createDataFrame(
        [(b, [int(x) for x in np.cumsum(line)]) for (b, _), line in zip(blocks, matrix, strict=True)],
        "block long, cuts array<long>",
    )
    pieces = max(1, math.ceil(total / shards / ROWS_PER_PIECE))
    dealt = permuted.join(cuts, "block").select(
        "row", "id",
        F.size(F.filter("cuts", lambda cut: cut <= F.col("at"))).alias("shard"),
        F.xxhash64(F.lit(seed + 1), "id").alias("draw"),
    ).withColumn("piece", F.pmod("draw", F.lit(pieces)))
    before = Window.partitionBy("shard").orderBy("piece").rowsBetween(Window.unboundedPreceding, -1)
    starts = dealt.groupBy("shard", "piece").agg(F.count("*").alias("n")).select(
        "shard", "piece", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = F.row_number().over(Window.partitionBy("shard", "piece").orderBy("draw", "id"))
    return dealt.withColumn("inside", inside).join(starts, ["shard", "piece"]).select(
        "row.*", "shard", (F.col("start") + F.col("inside") - 1).alias("slot"))


def shard_documents(docs: DataFrame, shards: int = 8) -> DataFrame:
    """Deal documents into shards at random, row counts at most one apart.

    ``size`` is the bytes of the text plus one; a null text counts as empty. Columns
    other than ``doc_id`` and ``text`` play no part. ``grown_shard`` is null: with
    another shard count the whole table is shuffled anew.
    """
    raw: Column = F.encode(text_of("text"), "UTF-8")
    narrow = docs.select("doc_id", (F.octet_length(raw) + 1).cast("long").alias("size"), F.crc32(raw).alias("text_crc32"))
    return shuffle_into_shards(narrow, shards).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), F.col("shard").cast("int"),
        F.col("slot").cast("long"), F.lit(None).cast("int").alias("grown_shard"))
