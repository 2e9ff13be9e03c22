"""Groups of documents whose SimHash fingerprints nearly agree.

A fingerprint has 64 bits; a bit is set where most hashes of the text's three-word shingles
have it set. Every two different fingerprints are compared exactly, in tiles: a tile holds
fingerprints with the same four bit counts, one for each quarter. Fingerprints differ in
no fewer bits than their counts do, so only tiles whose counts lie within the radius meet;
for random fingerprints and a radius of two that is one pair in sixty.

Equal fingerprints are one throughout. Large tiles are cut into parts, and a pair of parts
returns only links that join what it has not joined yet, so a dense group gives no more
links than it has members.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, product, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .links import components

SHINGLE_WORDS = 3
SEED = 42
RADIUS = 2
QUARTERS, QUARTER_BITS = 4, 16
# Fingerprints in a part of a tile; two parts are compared in one go.
PART_ROWS = 4096
_HASHES_AT_ONCE = 1 << 16
_ROWS_AT_ONCE = 256


def fingerprint(text: str | None) -> int:
    """The 64 majority bits of the hashed shingles, repeats included.

    A text with fewer words is one shingle; one without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = zip(*[islice(words, k, None) for k in range(SHINGLE_WORDS)], strict=False) if len(words) >= SHINGLE_WORDS else [words]
    hashes = map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(SEED))
    ones, total = np.zeros(64, dtype=np.int64), 0
    while len(block := np.fromiter(islice(hashes, _HASHES_AT_ONCE), dtype=np.uint64)):
        ones += np.unpackbits(block.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
        total += len(block)
    return int(np.packbits(2 * ones > total, bitorder="little").view(np.uint64)[0])


def _fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        found = np.array([fingerprint(text.as_py()) for text in batch.column("text")], dtype=np.uint64)
        yield pa.RecordBatch.from_arrays([batch.column("doc_id"), pa.array(found.view(np.int64))], names=["doc_id", "print"])


def near_pairs(a: np.ndarray, b: np.ndarray, radius: int, same: bool) -> list[tuple[int, int]]:
    """Links between fingerprints of ``a`` and ``b`` that differ in at most ``radius`` bits.

    Links that would join fingerprints already joined by others are left out. ``same`` says
    that both arrays are one.
    """
    classes = np.arange(len(a) if same else len(a) + len(b))
    shift = 0 if same else len(a)
    links = []
    for start in range(0, len(a), _ROWS_AT_ONCE):
        near = np.bitwise_count(a[start : start + _ROWS_AT_ONCE, None] ^ b[None, :]) <= radius
        for row in np.flatnonzero(near.sum(axis=1) > same):
            i, others = start + row, np.flatnonzero(near[row])
            joined, first = np.unique(classes[shift + others], return_index=True)
            apart = joined != classes[i]
            links += [(int(a[i]), int(b[j])) for j in others[first[apart]]]
            if apart.any():
                classes[np.isin(classes, joined[apart])] = classes[i]
    return links


def _compare_parts(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        links = []
        for one, other, same in zip(batch.column("members"), batch.column("others"), batch.column("same").to_pylist(), strict=True):
            a, b = (x.values.to_numpy(zero_copy_only=False).view(np.uint64) for x in (one, other))
            links += near_pairs(a, b, radius, same)
        ends = np.array(links, dtype=np.uint64).reshape(-1, 2).view(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(ends[:, 0]), pa.array(ends[:, 1])], names=["a", "b"])


def _tile_steps(radius: int) -> tuple[int, list[int]]:
    """Base in which the bit counts are written as one number, and the steps to the tiles that a tile meets.

    Of two opposite steps one is enough. Counts start at ``radius``, so no step carries into the next place.
    """
    base = QUARTER_BITS + 1 + 2 * radius
    steps = [step for step in product(range(-radius, radius + 1), repeat=QUARTERS) if sum(map(abs, step)) <= radius]
    numbers = [sum(d * base**place for place, d in enumerate(step)) for step in steps]
    return base, [n for n in numbers if n >= 0]


def _tile_of(value: Column, base: int, radius: int) -> Column:
    counts = [F.bit_count(F.shiftrightunsigned(value, QUARTER_BITS * k).bitwiseAND(F.lit((1 << QUARTER_BITS) - 1))) for k in range(QUARTERS)]
    return sum(((count + radius) * base**place for place, count in enumerate(counts)), F.lit(0)).cast("int")


def near_fingerprints(prints: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Links ``a``, ``b`` that connect all distinct fingerprints (column ``print``) within ``radius`` bits of each other."""
    base, steps = _tile_steps(radius)
    tiled = prints.select("print", _tile_of(F.col("print"), base, radius).alias("tile"))
    sizes = tiled.groupBy("tile").agg(F.ceil(F.count("*") / PART_ROWS).alias("parts"))
    # There are at most 17 ** 4 tiles.
    parts = cut_lineage(tiled.join(F.broadcast(sizes), "tile").groupBy(
        "tile", F.pmod(F.xxhash64("print"), "parts").alias("part")).agg(F.collect_list("print").alias("members")))
    left = parts.select("part", "members", "tile", F.explode(F.array(*[F.lit(s) for s in steps])).alias("step"))
    right = parts.select(F.col("tile").alias("met"), F.col("part").alias("other_part"), F.col("members").alias("others"))
    met = left.join(right, F.col("tile") + F.col("step") == F.col("met")).filter((F.col("step") > 0) | (F.col("part") <= F.col("other_part")))
    return met.select("members", "others", ((F.col("step") == 0) & (F.col("part") == F.col("other_part"))).alias("same")).mapInArrow(
        lambda batches: _compare_parts(batches, radius), "a long, b long")


def fingerprint_classes(docs: DataFrame, radius: int = RADIUS) -> DataFrame:
    """Every document's ``fingerprint`` (16 hexadecimal digits) and ``component_id``.

    Documents whose fingerprints differ in at most ``radius`` bits are linked;
    ``component_id`` is the smallest ``doc_id`` that links lead to. Null texts and texts
    without words share the fingerprint 0. Repeated rows are kept; other columns are ignored.
    """
    printed = cut_lineage(docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_fingerprints, "doc_id long, print long"))
    firsts = cut_lineage(printed.groupBy("print").agg(F.min("doc_id").alias("first_id")))
    placed = firsts.join(components(near_fingerprints(firsts, radius)), F.col("print") == F.col("node"), "left").select(
        "print", "first_id", F.coalesce("component", "print").alias("component"))
    named = placed.join(placed.groupBy("component").agg(F.min("first_id").alias("component_id")), "component").select(
        F.col("print").alias("own"), "component_id")
    return printed.join(named, F.col("print") == F.col("own")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
