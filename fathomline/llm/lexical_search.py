"""Ranked search for documents that share rare terms with given items.

Documents are indexed in blocks of bit slices. Every document has a Bloom signature of its
terms; a slice is one signature bit for all documents of the block, so one AND per hash
tells which documents may hold a term. A term enters the signature once more for each
doubling of its occurrences. The slices of an item's terms, weighted and added, thus give
an upper bound of every document's score, close to the score itself.

The best documents by bound are scored exactly first. Only documents whose bound reaches
the last score found in this way can still be among the best, and all of them are scored
exactly, from their texts. Items are treated in sets of bounded size, each against all
documents.

Terms are compared by 64-bit hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..session import cut_lineage
from .buffers import PieceHashes, chunks, mix, words

CHUNK_BYTES = 2 << 20
# Text of the items that are treated together.
ITEM_BYTES = 4 << 20
BITS_PER_TERM, HASHES = 12, 4
BROADCAST_ROWS = 1_000_000
# What a term and a document's length weigh in the score.
_SCALE, _OCCURRENCE, _LENGTH = 1_000_000_000, 1_000, 8
_LENGTH_PERCENT = 90
_DOCUMENTS, _TERMS = -1, -2  # keys of the corpus totals beside the terms' own counts


def _term_letters() -> np.ndarray:
    """Bytes of terms (letters, digits, everything beyond ASCII) in lower case; a blank for all others."""
    table = np.full(256, 0x20, dtype=np.uint8)
    for code in range(256):
        if code >= 0x80 or chr(code).isalnum():
            table[code] = ord(chr(code).lower()) if code < 0x80 else code
    return table


_LETTERS = _term_letters()


def term_hashes(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term in order, and the first term of every text (with the total at the end)."""
    letters = _LETTERS[data]
    begin, end, firsts = words(letters, bounds)
    return mix(PieceHashes(letters).of(begin, end) + (end - begin).astype(np.uint64)), firsts


def saturation(occurrences: np.ndarray | int, length: np.ndarray) -> np.ndarray:
    """How much a term counts by its occurrences in a document of relative ``length``."""
    return (_SCALE * occurrences) // (_OCCURRENCE * occurrences + _LENGTH * length)


@dataclass
class Items:
    """A set of items: sorted distinct terms with their weights, and each item's terms as places among them."""

    ids: np.ndarray
    terms: np.ndarray
    places: np.ndarray
    starts: np.ndarray
    weights: np.ndarray | None = None
    documents: int = 0
    total_terms: int = 0

    @classmethod
    def of(cls, rows: list[tuple[int, str | None]]) -> Items:
        """Rows with the same id are one item; items without terms are left out."""
        found: dict[int, set[int]] = {}
        for number, text in rows:
            data = np.frombuffer((text or "").encode(), dtype=np.uint8)
            found.setdefault(number, set()).update(term_hashes(data, np.array([0, len(data)]))[0].tolist())
        kept = sorted((number, sorted(terms)) for number, terms in found.items() if terms)
        every = np.array([t for _, terms in kept for t in terms], dtype=np.uint64)
        distinct, places = np.unique(every, return_inverse=True)
        starts = np.cumsum([0] + [len(terms) for _, terms in kept])
        return cls(np.array([number for number, _ in kept], dtype=np.int64), distinct, places, starts)

    def weigh(self, counts: dict[int, int]) -> None:
        """Set weights from the number of documents with each term and the corpus totals."""
        self.documents, self.total_terms = counts.get(_DOCUMENTS, 0), counts.get(_TERMS, 0)
        odds = ((2 * self.documents + 2) / (2 * counts.get(i, 0) + 1) for i in range(len(self.terms)))
        self.weights = np.array([math.floor(1000 * math.log(x)) for x in odds], dtype=np.int64)

    def relative_length(self, n: np.ndarray) -> np.ndarray:
        return 100 - _LENGTH_PERCENT + (_LENGTH_PERCENT * n * self.documents) // max(self.total_terms, 1)

    def occurrences(self, hashes: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Text, term (its place) and number of occurrences of all terms of the set, by text."""
        at = np.minimum(np.searchsorted(self.terms, hashes), len(self.terms) - 1)
        hit = np.flatnonzero(self.terms[at] == hashes)
        text = np.searchsorted(firsts, hit, side="right") - 1
        keys, n = np.unique(text * len(self.terms) + at[hit], return_counts=True)
        return keys // len(self.terms), keys % len(self.terms), n


def _counted(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """How many documents hold each term of the items, and the corpus totals, as far as one task sees."""
    held, documents, total = np.zeros(len(items.terms), dtype=np.int64), 0, 0
    for _, data, bounds in chunks(batches, "text"):
        hashes, firsts = term_hashes(data, bounds)
        held += np.bincount(items.occurrences(hashes, firsts)[1], minlength=len(held))
        documents, total = documents + int((np.diff(firsts) > 0).sum()), total + len(hashes)
    present = np.flatnonzero(held)
    yield pa.RecordBatch.from_arrays(
        [pa.array(np.append(present, [_DOCUMENTS, _TERMS])), pa.array(np.append(held[present], [documents, total]))], names=["term", "n"])


# --- The index ------------------------------------------------------------------------

def _slices_of(terms: np.ndarray, level: int, width: int) -> np.ndarray:
    """The signature bits that stand for 2 ** ``level`` occurrences of each term, one column for each hash."""
    mixed = mix(terms + np.uint64(level + 1))
    low, high = mixed & np.uint64(0xFFFFFFFF), (mixed >> np.uint64(32)) | np.uint64(1)
    steps = np.arange(HASHES, dtype=np.uint64)
    return ((((low[:, None] + high[:, None] * steps) & np.uint64(0xFFFFFFFF)) * np.uint64(width)) >> np.uint64(32)).astype(np.int64)


def _blocks(data: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[np.ndarray, int, np.ndarray, np.ndarray, np.ndarray]]:
    """Blocks of texts with similar numbers of terms.

    Each has the texts' places, the number of levels, the slices (packed along the texts),
    the texts' lengths in terms and hashes that are equal for equal terms.
    """
    hashes, firsts = term_hashes(data, bounds)
    lengths = np.diff(firsts)
    upto = np.zeros(len(hashes) + 1, dtype=np.uint64)
    np.cumsum(mix(hashes), out=upto[1:])
    alike = (upto[firsts[1:]] - upto[firsts[:-1]]).view(np.int64)
    # A text's number and the upper part of the hash are sorted as one number.
    text = np.repeat(np.arange(len(lengths)), lengths).astype(np.uint64)
    keys, n = np.unique((text << np.uint64(48)) | (hashes >> np.uint64(16)), return_counts=True)
    text, terms = (keys >> np.uint64(48)).astype(np.int64), keys & np.uint64((1 << 48) - 1)
    top = np.log2(n).astype(np.int64)  # exact below 2 ** 48
    entries = np.bincount(text, weights=top + 1, minlength=len(lengths)).astype(np.int64)
    size_class = np.ceil(np.log2(np.maximum(entries, 1))).astype(np.int64)
    for size in np.unique(size_class[lengths > 0]):
        members = np.flatnonzero((size_class == size) & (lengths > 0))
        column = np.full(len(lengths), -1)
        column[members] = np.arange(len(members))
        own = column[text] >= 0
        width = BITS_PER_TERM * int(entries[members].max())
        bits = np.zeros((width, len(members)), dtype=bool)
        levels = int(top[own].max()) + 1
        for level in range(levels):
            at = own & (top >= level)
            bits[_slices_of(terms[at], level, width), column[text[at]][:, None]] = True
        yield members, levels, np.packbits(bits, axis=1), lengths[members], alike[members]


def _indexed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in chunks(batches, "text", CHUNK_BYTES):
        ids = rows.column("doc_id").to_numpy(zero_copy_only=False)
        blocks = list(_blocks(data, bounds))
        yield pa.RecordBatch.from_pydict({
            "ids": pa.array([ids[b[0]] for b in blocks], pa.list_(pa.int64())), "levels": pa.array([b[1] for b in blocks], pa.int32()),
            "slices": pa.array([b[2].tobytes() for b in blocks], pa.binary()), "lengths": pa.array([b[3] for b in blocks], pa.list_(pa.int64())),
            "alike": pa.array([b[4] for b in blocks], pa.list_(pa.int64()))})


def index_documents(docs: DataFrame) -> DataFrame:
    """The bit-sliced index: one row for each block of documents. Documents without terms are in no block."""
    return docs.select(F.col("doc_id").cast("long"), "text").filter("doc_id is not null").mapInArrow(
        _indexed, "ids array<long>, levels int, slices binary, lengths array<long>, alike array<long>")


def upper_bounds(slices: np.ndarray, levels: int, lengths: np.ndarray, items: Items) -> np.ndarray:
    """For each item and document of a block a number that the document's score doesn't exceed."""
    relative = items.relative_length(lengths)
    bounds = np.zeros((len(items.ids), len(lengths)), dtype=np.int64)
    owner, places, reached = np.repeat(np.arange(len(items.ids)), np.diff(items.starts)), items.places, np.zeros_like(lengths)
    for level in range(levels):
        present, where = np.unique(places, return_inverse=True)
        packed = np.bitwise_and.reduce(slices[_slices_of(items.terms[present] >> np.uint64(16), level, len(slices))], axis=1)
        some = packed.any(axis=1)[where]
        owner, places, where = owner[some], places[some], where[some]
        if not len(owner):
            break
        held = np.unpackbits(packed, axis=1, count=len(lengths))[where] * items.weights[places][:, None]
        first = np.flatnonzero(np.concatenate([[True], owner[1:] != owner[:-1]]))
        most = saturation(2 ** (level + 1) - 1, relative)
        bounds[owner[first]] += np.add.reduceat(held, first, axis=0) * (most - reached)
        reached = most
    return bounds


def _bounded_blocks(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    for batch in batches:
        for k in range(batch.num_rows):
            ids, lengths, alike = (batch.column(c)[k].values.to_numpy(zero_copy_only=False) for c in ("ids", "lengths", "alike"))
            slices = np.frombuffer(batch.column("slices")[k].as_py(), dtype=np.uint8).reshape(-1, -(-len(ids) // 8))
            yield ids, alike, upper_bounds(slices, batch.column("levels")[k].as_py(), lengths, items)


def _candidates(item: np.ndarray, ids: np.ndarray, alike: np.ndarray, bounds: np.ndarray) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(x) for x in (item, ids, alike, bounds)], names=["item_id", "doc_id", "alike", "bound"])


_CANDIDATE = "item_id long, doc_id long, alike long, bound long"


def _highest_bounds(batches: Iterator[pa.RecordBatch], items: Items, best: int) -> Iterator[pa.RecordBatch]:
    """The ``best`` documents of a task by bound, for each item."""
    kept = [np.zeros((len(items.ids), 0), dtype=np.int64)] * 3
    for ids, alike, bounds in _bounded_blocks(batches, items):
        wide = [np.concatenate([old, np.broadcast_to(new, bounds.shape)], axis=1) for old, new in zip(kept, (ids, alike, bounds), strict=True)]
        order = np.argsort(-wide[2], axis=1, kind="stable")[:, :best]
        kept = [np.take_along_axis(x, order, axis=1) for x in wide]
    item, place = np.nonzero(kept[2] > 0)
    yield _candidates(items.ids[item], *[x[item, place] for x in kept])


def _not_excluded(batches: Iterator[pa.RecordBatch], items: Items, least: np.ndarray, best: int) -> Iterator[pa.RecordBatch]:
    """All documents whose bound reaches ``least`` of the item; of documents with equal terms the ``best`` first ones."""
    for ids, alike, bounds in _bounded_blocks(batches, items):
        item, place = np.nonzero(bounds >= least[:, None])
        order = np.lexsort((ids[place], alike[place], item))
        item, place = item[order], place[order]
        fresh = np.ones(len(item), dtype=bool)
        fresh[best:] = (item[best:] != item[:-best]) | (alike[place[best:]] != alike[place[:-best]])
        item, place = item[fresh], place[fresh]
        yield _candidates(items.ids[item], ids[place], alike[place], bounds[item, place])


# --- Exact scores -----------------------------------------------------------------------

def _scored(batches: Iterator[pa.RecordBatch], items: Items) -> Iterator[pa.RecordBatch]:
    """The exact score of each document for its ``items``."""
    place_of = {number: i for i, number in enumerate(items.ids.tolist())}
    for rows, data, bounds in chunks(batches, "text"):
        hashes, firsts = term_hashes(data, bounds)
        text, term, n = items.occurrences(hashes, firsts)
        parts = items.weights[term] * saturation(n, items.relative_length(np.diff(firsts))[text])
        upto = np.searchsorted(text, np.arange(rows.num_rows + 1))
        found, own = [], np.zeros(len(items.terms), dtype=np.int64)
        for i, (number, wanted) in enumerate(zip(rows.column("doc_id").to_pylist(), rows.column("items").to_pylist(), strict=True)):
            here = slice(upto[i], upto[i + 1])
            own[term[here]] = parts[here]
            for item in wanted:
                k = place_of[item]
                found.append((item, number, int(own[items.places[items.starts[k] : items.starts[k + 1]]].sum())))
            own[term[here]] = 0
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], pa.int64()) for k in range(3)], names=["item_id", "doc_id", "score"])


def _exact_scores(docs: DataFrame, candidates: DataFrame, items: Items) -> DataFrame:
    wanted = cut_lineage(candidates.groupBy("doc_id").agg(F.collect_set("item_id").alias("items")))
    if (wanted.agg(F.sum(F.size("items"))).first()[0] or 0) <= BROADCAST_ROWS:  # more are joined by a shuffle of the texts
        wanted = F.broadcast(wanted)
    return docs.select(F.col("doc_id").cast("long"), "text").join(wanted, "doc_id").mapInArrow(
        lambda batches: _scored(batches, items), "item_id long, doc_id long, score long").filter("score > 0")


def _first(rows: DataFrame, groups: list[str], order: list, count: int) -> DataFrame:
    return rows.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).filter(F.col("rank") <= count)


def _ranked(docs: DataFrame, index: DataFrame, items: Items, best: int) -> DataFrame:
    counts = docs.select("text").mapInArrow(lambda batches: _counted(batches, items), "term long, n long").groupBy("term").agg(F.sum("n"))
    items.weigh({term: n for term, n in counts.collect()})  # a row for each term of the items at most
    leading = index.mapInArrow(lambda batches: _highest_bounds(batches, items, best), _CANDIDATE)
    sure = _exact_scores(docs, _first(leading, ["item_id"], [F.desc("bound"), "doc_id"], best), items)
    lasts = {r["item_id"]: r["least"] for r in sure.groupBy("item_id").agg(
        F.count("*").alias("n"), F.get(F.sort_array(F.collect_list("score"), False), F.lit(best - 1)).alias("least")).filter(F.col("n") >= best).collect()}
    least = np.array([lasts.get(number, 1) for number in items.ids.tolist()], dtype=np.int64)
    open_ones = index.mapInArrow(lambda batches: _not_excluded(batches, items, least, best), _CANDIDATE)
    scores = _exact_scores(docs, _first(open_ones, ["item_id", "alike"], ["doc_id"], best), items)
    return _first(scores, ["item_id"], [F.desc("score"), "doc_id"], best).select("item_id", "rank", "doc_id", "score")


def rank_documents(docs: DataFrame, queries: DataFrame, best: int = 10) -> DataFrame:
    """The ``best`` documents for each item of ``queries`` (``item_id``, ``text``).

    Returns ``item_id``, ``rank`` from 1, ``doc_id`` and ``score`` (above 0); equal scores
    are ranked by ``doc_id``. A term weighs more the fewer documents hold it, counts less
    with each repetition, and less in long documents. Null texts and texts without letters
    or digits have no terms. Rows of ``queries`` that share an ``item_id`` are one item.
    Rows without an id are not returned, but their terms count. Other columns are ignored.
    """
    spark = docs.sparkSession
    asked = queries.select(F.col("item_id").cast("long"), "text").filter("item_id is not null")
    sets = max(1, math.ceil((asked.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / ITEM_BYTES))
    index = cut_lineage(index_documents(docs))
    ranked = spark.createDataFrame([], "item_id long, rank int, doc_id long, score long")
    for k in range(sets):
        items = Items.of([tuple(r) for r in asked.filter(F.pmod(F.xxhash64("item_id"), F.lit(sets)) == k).collect()])
        if len(items.ids):
            ranked = ranked.union(_ranked(docs, index, items, best))
    return ranked
