"""Approximate search for the vectors of largest cosine.

Vectors are filed in lists by their nearest centre, and a query scans the lists whose
centres are nearest to it. Within a list, rotated vectors are read in blocks of columns.
After each block a test on the part of the distance seen so far gives up candidates
that are very unlikely to be among the nearest, so most are dropped after few columns.
What remains is measured on the original vectors in double precision.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage

# Centres are fitted on this many vectors at most; every vector is filed and searched.
FIT_VECTORS = 10_000
MOST_LISTS = 1_024
# Lists are probed until this part of the true neighbours lies in them, measured on the fitted vectors.
NEIGHBOURS_IN_PROBES = 0.98
MEASURED_QUERIES = 400
COLUMNS = 16
# Larger values give up fewer candidates by mistake.
CAUTION = 2.1
ROWS_PER_TASK = 10_000
QUERIES_PER_TASK = 5_000


def usable_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``id`` and ``vector`` (array of double) of vectors with a direction.

    Null and zero vectors and those with null or non-finite parts are left out.
    """
    vector = F.col(column).cast("array<double>")
    sound = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))) & F.exists(vector, lambda x: x != 0)
    return vectors.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector")).filter("id is not null").filter(sound)


def _unit(matrix: np.ndarray) -> np.ndarray:
    largest = np.abs(matrix).max(axis=1, keepdims=True)
    scaled = matrix / largest  # squares of very large or small parts stay in range
    return scaled / np.sqrt((scaled * scaled).sum(axis=1, keepdims=True))


def fit_centres(sample: np.ndarray, count: int, passes: int = 8, seed: int = 3) -> np.ndarray:
    """Centres by k-means on the unit sphere."""
    rng = np.random.default_rng(seed)
    centres = sample[rng.choice(len(sample), size=min(count, len(sample)), replace=False)]
    for _ in range(passes):
        nearest = (sample @ centres.T).argmax(axis=1)
        sums = np.zeros_like(centres)
        np.add.at(sums, nearest, sample)
        sizes = np.linalg.norm(sums, axis=1)
        centres = np.where(sizes[:, None] > 1e-9, sums / np.maximum(sizes, 1e-9)[:, None], centres)
    return centres


def probes_needed(sample: np.ndarray, centres: np.ndarray, k: int) -> int:
    """How many lists to scan for nearly all of the k nearest, by exact search within the sample."""
    asked = sample[:MEASURED_QUERIES]
    likeness = asked @ sample.T
    likeness[np.arange(len(asked)), np.arange(len(asked))] = -2
    nearest = np.argsort(-likeness, axis=1)[:, :k]
    held_by = (sample @ centres.T).argmax(axis=1)
    place = np.argsort(np.argsort(-(asked @ centres.T), axis=1), axis=1)
    needed = np.take_along_axis(place, held_by[nearest], axis=1) + 1
    return int(np.quantile(needed, NEIGHBOURS_IN_PROBES, method="higher"))


def _matrix(column: pa.Array) -> np.ndarray:
    return np.array(column.to_pylist(), dtype=np.float64)


def _filed(batches: Iterator[pa.RecordBatch], centres: np.ndarray) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        if batch.num_rows:
            matrix = _matrix(batch.column("vector"))
            lists = (_unit(matrix) @ centres.T).argmax(axis=1)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(lists, pa.int64()), pa.array([row.tobytes() for row in matrix], pa.binary())],
                names=["id", "list", "vector"])


def _probes(batches: Iterator[pa.RecordBatch], centres: np.ndarray, sizes: np.ndarray, probes: int, wanted: int) -> Iterator[pa.RecordBatch]:
    """The lists that each query scans: the nearest, and more until they hold enough vectors."""
    for batch in batches:
        if batch.num_rows:
            matrix = np.stack([np.frombuffer(v, dtype=np.float64) for v in batch.column("vector").to_pylist()])
            order = np.argsort(-(_unit(matrix) @ centres.T), axis=1, kind="stable")
            before = np.cumsum(sizes[order], axis=1) - sizes[order]
            chosen = (np.arange(len(centres)) < probes) | (before <= wanted)
            rows, ranks = np.nonzero(chosen & (sizes[order] > 0))
            yield pa.RecordBatch.from_arrays(
                [batch.column("id").take(pa.array(rows)), pa.array(order[rows, ranks], pa.int64()), batch.column("vector").take(pa.array(rows))],
                names=["id", "list", "vector"])


def scan_list(ids: np.ndarray, vectors: np.ndarray, rotation: np.ndarray, query_id: int, query: np.ndarray, k: int,
              rotated: np.ndarray | None = None) -> list[tuple[float, int]]:
    """The k nearest of a list to a query as (cosine, id), by blocks of rotated columns."""
    rotated = _unit(vectors) @ rotation if rotated is None else rotated
    target = (_unit(query[None, :]) @ rotation)[0]
    width = len(target)
    alive = np.flatnonzero(ids != query_id)
    # The first candidates are measured in full and set the distance to beat.
    head = alive[: 4 * k]
    known = np.sort(((rotated[head] - target) ** 2).sum(axis=1))
    limit = known[k - 1] if len(known) >= k else np.inf
    partial_sums = np.zeros(len(alive))
    for start in range(0, width, COLUMNS):
        stop = min(start + COLUMNS, width)
        partial_sums += ((rotated[alive, start:stop] - target[start:stop]) ** 2).sum(axis=1)
        if stop < width:
            # A random direction holds about its share of the distance; far more than that rejects the candidate.
            allowed = limit * stop / width * (1 + CAUTION / sqrt(stop)) ** 2
        else:
            if len(partial_sums) > k:
                limit = min(limit, np.partition(partial_sums, k - 1)[k - 1])
            allowed = limit
        stay = partial_sums <= allowed + 1e-9
        alive, partial_sums = alive[stay], partial_sums[stay]
    original, chosen = query.astype(np.float64), vectors[alive]
    big, own = np.abs(original).max(), np.abs(chosen).max(axis=1, keepdims=True)
    original, chosen = original / big, chosen / own
    cosine = (chosen * original).sum(axis=1) / np.sqrt((chosen * chosen).sum(axis=1) * (original * original).sum())
    best = np.lexsort((ids[alive], -cosine))[:k]
    return list(zip(cosine[best].tolist(), ids[alive][best].tolist(), strict=True))


def _scan(candidates: pa.Table, queries: pa.Table, rotation: np.ndarray, k: int) -> pa.Table:
    found: list[tuple[int, int, float]] = []
    if candidates.num_rows and queries.num_rows:
        ids = candidates.column("id").to_numpy()
        vectors = np.frombuffer(b"".join(candidates.column("vector").to_pylist()), dtype=np.float64).reshape(len(ids), -1)
        rotated = _unit(vectors) @ rotation
        for query_id, query in zip(queries.column("id").to_pylist(), queries.column("vector").to_pylist(), strict=True):
            found += [(query_id, other, score) for score, other in scan_list(
                ids, vectors, rotation, query_id, np.frombuffer(query, dtype=np.float64), k, rotated)]
    return pa.table({"query_id": pa.array([f[0] for f in found], pa.int64()), "vec_id": pa.array([f[1] for f in found], pa.int64()),
                     "score": pa.array([f[2] for f in found], pa.float64())})


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 5) -> DataFrame:
    """For every query the k nearest vectors found: ``query_id``, ``rank`` (from 1), ``vec_id``, ``score`` (cosine).

    Both tables have ``id`` and ``vector`` as from ``usable_vectors``. A vector with the
    query's own id is no candidate. Ties go to the smaller id. With fewer than k
    candidates, all are returned. If vectors differ in length, only those of the most
    common length take part. Of queries with one id, the smallest vector is searched for.
    """
    spark = vectors.sparkSession
    schema = "query_id long, rank int, vec_id long, score double"
    lengths = vectors.groupBy(F.size("vector").alias("width")).count().orderBy(F.desc("count"), "width").first()
    if lengths is None:
        return spark.createDataFrame([], schema)
    width, total = lengths
    vectors, queries = (rows.filter(F.size("vector") == width) for rows in (vectors, queries))
    sample = _unit(np.array([r[0] for r in vectors.orderBy(F.xxhash64("id"), "id").limit(FIT_VECTORS).select("vector").collect()]))
    centres = fit_centres(sample, min(MOST_LISTS, max(1, round(sqrt(total)))))
    rotation = np.linalg.qr(np.random.default_rng(1).normal(size=(width, width)))[0]

    filing = partial(_filed, centres=centres)
    filed = cut_lineage(vectors.mapInArrow(filing, "id long, list long, vector binary"))
    counts = {r["list"]: r["count"] for r in filed.groupBy("list").count().collect()}  # one row per centre
    sizes = np.array([counts.get(i, 0) for i in range(len(centres))])
    asked = queries.groupBy("id").agg(F.min("vector").alias("vector")).mapInArrow(filing, "id long, list long, vector binary")
    probes = probes_needed(sample, centres, k)
    probing = cut_lineage(asked.mapInArrow(
        partial(_probes, centres=centres, sizes=sizes, probes=probes, wanted=4 * k), "id long, list long, vector binary"))

    # Long lists are split among tasks, and so are many queries to one list.
    busiest = probing.groupBy("list").count().agg(F.max("count")).first()[0] or 0
    groups = ceil(busiest / QUERIES_PER_TASK) or 1
    counted = [(i, max(1, ceil(int(n) / ROWS_PER_TASK))) for i, n in enumerate(sizes)]
    parts, copies = (F.broadcast(spark.createDataFrame(counted, "list long, parts int")) for _ in range(2))
    stored = filed.join(parts, "list").withColumn("part", F.pmod(F.xxhash64("id", "vector"), "parts")).withColumn(
        "query_group", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    sought = probing.join(copies, "list").withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1))).withColumn(
        "query_group", F.pmod(F.xxhash64("id"), F.lit(groups)).cast("int"))
    keys = ["list", "part", "query_group"]
    found = stored.groupBy(*keys).cogroup(sought.groupBy(*keys)).applyInArrow(
        partial(_scan, rotation=rotation, k=k), "query_id long, vec_id long, score double")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).filter(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
