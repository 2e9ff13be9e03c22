"""Alignment of two tokenizers on the same texts.

A text is cut into tokens by a byte-level BPE (A) and by word pieces (B). Where tokens of
both end at the same byte there is a cut. Cuts are found by divide and conquer: of every
stretch between two known cuts, the common end nearest to its middle is looked up by
bisection and the stretch is divided there. A stretch without one is a group of tokens that
only correspond as a whole. All stretches of a level are treated together, over all texts
of a chunk.

How well two token ids fit is measured by the number of documents in which tokens with
these ids overlap. Chunks keep every such pair once, however many documents hold it, and
exchange only these pairs with the rest of the corpus. So no pair, however common, moves
more often than there are chunks.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Iterator
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
import sentencepiece
import tiktoken
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import scratch_path
from .buffers import chunks

_REACH = 8
# How byte-level vocabularies cut texts before merging.
_SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# What follows an id in the written form of the groups: within a side, before B, before the next group, at the end.
_MARKS = (b",", b"|", b";", b"")
_COUNTS = ("n_a", "n_b", "n_groups", "n_links")


def _byte_letters() -> dict[str, int]:
    """The letters by which byte-level vocabularies write bytes: printable ones as they are, others from U+0100 on."""
    shown = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in shown]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Tokenizers:
    """Both tokenizers with the bytes of all their tokens.

    The ids of byte-level BPE must rise in the order of the merges, as is usual. Then they are
    the ranks by which tiktoken merges, in a third of the time. Special tokens are left out,
    so their strings are ordinary text.
    """

    def __init__(self, bpe_json: str, piece_model: bytes):
        described = json.loads(bpe_json)
        special = {token["id"] for token in described.get("added_tokens", [])}
        letters, vocabulary = _byte_letters(), described["model"]["vocab"]
        merged = [vocabulary["".join(m.split(" ") if isinstance(m, str) else m)] for m in described["model"]["merges"]]
        if merged != sorted(merged):
            raise ValueError("the ids of the byte-level vocabulary are not in the order of its merges")
        ranks = {bytes(letters[c] for c in token): number for token, number in vocabulary.items() if number not in special}
        self.bpe = tiktoken.Encoding("byte-level", pat_str=_SPLIT, mergeable_ranks=ranks, special_tokens={})
        self.bytes_a = [b""] * (max(ranks.values()) + 1)
        for token, number in ranks.items():
            self.bytes_a[number] = token
        self.pieces = sentencepiece.SentencePieceProcessor(model_proto=piece_model)
        texts = [self.pieces.id_to_piece(i) for i in range(self.pieces.get_piece_size())]
        self.bytes_b = [bytes([int(t[3:5], 16)]) if self.pieces.is_byte(i) else t.replace("▁", " ").encode() for i, t in enumerate(texts)]
        self.length_a, self.length_b = (np.array([len(b) for b in table], dtype=np.int64) for table in (self.bytes_a, self.bytes_b))
        self.written = [b"%d%b" % (i, mark) for i in range(max(len(self.bytes_a), len(self.bytes_b))) for mark in _MARKS]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """Ids of both tokenizers; none where one of them does not give back the text."""
        if text:
            whole = b" " + text.encode()
            ids = self.bpe.encode_ordinary(" " + text), self.pieces.encode(text)
            if all(b"".join(map(table.__getitem__, side)) == whole for side, table in zip(ids, (self.bytes_a, self.bytes_b), strict=True)):
                # Lists of numbers take nine times the room, so only one text has them at a time.
                return np.array(ids[0], dtype=np.int32), np.array(ids[1], dtype=np.int32)
        return np.zeros(0, dtype=np.int32), np.zeros(0, dtype=np.int32)


_loaded = lru_cache(maxsize=1)(Tokenizers)


def _nearest_common(low: np.ndarray, high: np.ndarray, ends_a: np.ndarray, ends_b: np.ndarray) -> np.ndarray:
    """For each stretch of A tokens ``low:high`` the one nearest to the middle that ends with a B token; else -1."""
    middle, found = (low + high) // 2, np.full(len(low), -1)
    open_ones, reach = np.arange(len(low)), 0
    while len(open_ones):
        at = middle[open_ones]
        first, last = np.maximum(low[open_ones], at - reach), np.minimum(high[open_ones], at + reach + 1)
        width = last - first
        starts = np.cumsum(width) - width
        token = np.arange(width.sum()) + np.repeat(first - starts, width)
        common = ends_b[np.searchsorted(ends_b, ends_a[token])] == ends_a[token]
        centre = np.repeat(at, width)
        below = np.maximum.reduceat(np.where(common & (token <= centre), token, -1), starts)
        above = np.minimum.reduceat(np.where(common & (token >= centre), token, len(ends_a)), starts)
        nearer = (below >= 0) & (at - below <= above - at)
        best = np.where(nearer, below, np.where(above < len(ends_a), above, -1))
        found[open_ones] = best
        open_ones = open_ones[(best < 0) & (width < high[open_ones] - low[open_ones])]
        reach = max(_REACH, reach * _REACH)
    return found


def shared_cuts(ends_a: np.ndarray, ends_b: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """Which A tokens end where a B token ends.

    ``firsts`` has the first A token of every text and the total; the last tokens of a text
    always end together.
    """
    cut = np.zeros(len(ends_a), dtype=bool)
    low, high = firsts[:-1], firsts[1:] - 1
    cut[high[high >= low]] = True
    while len(low := low[open_ones := low < high]):
        high = high[open_ones]
        at = _nearest_common(low, high, ends_a, ends_b)
        low, high, at = low[at >= 0], high[at >= 0], at[at >= 0]
        cut[at] = True
        low, high = np.concatenate([low, at + 1]), np.concatenate([at, high])
        order = np.argsort(low, kind="stable")
        low, high = low[order], high[order]
    return cut


def _written_groups(ids: tuple[np.ndarray, np.ndarray], cuts: tuple[np.ndarray, np.ndarray], counts: tuple[np.ndarray, np.ndarray],
                    table: list[bytes]) -> list[str]:
    """``a1,a2|b1;a3|b2,b3`` for every text: the ids of each group, A's first."""
    a, b = ids
    upto_a, upto_b = (np.flatnonzero(c) + 1 for c in cuts)  # tokens up to the end of each group
    group_a, group_b = (np.cumsum(c) - c for c in cuts)
    coded = np.empty(len(a) + len(b), dtype=np.int64)
    # A's tokens come after B's of earlier groups, B's after A's of their own group too.
    coded[np.arange(len(a)) + np.concatenate([[0], upto_b])[group_a]] = a * len(_MARKS) + cuts[0]
    coded[np.arange(len(b)) + upto_a[group_b]] = b * len(_MARKS) + 2 * cuts[1]
    bounds = np.concatenate([[0], np.cumsum(counts[0] + counts[1])])
    coded[bounds[1:][counts[0] > 0] - 1] += 1  # no mark at the end of a text
    return [b"".join(map(table.__getitem__, coded[i:j].tolist())).decode() for i, j in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True)]


def _distinct(values: np.ndarray) -> np.ndarray:
    """The different values in order."""
    values = np.sort(values, kind="stable")
    return values[np.append(True, values[1:] != values[:-1])] if len(values) else values


def _pairs_of(links: np.ndarray, document: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The different links in order, the place of each link among them, and how many documents hold each."""
    pairs = _distinct(links)
    places = np.searchsorted(pairs, links)
    held = _distinct(places * count + document) // max(count, 1)
    return pairs, places, np.bincount(held, minlength=len(pairs))


def align_texts(texts: list[str], both: Tokenizers) -> dict[str, np.ndarray | list[str]]:
    """Groups and links of a chunk of texts; ``links`` are places in the sorted ``pairs``, text after text."""
    found = list(zip(*[both.encode(text) for text in texts], strict=True))
    counts = tuple(np.array([len(ids) for ids in side], dtype=np.int64) for side in found)
    a, b = (np.concatenate(side).astype(np.int64) for side in found)
    ends_a, ends_b = np.cumsum(both.length_a[a]), np.cumsum(both.length_b[b])
    firsts = np.concatenate([[0], np.cumsum(counts[0])])
    cut_a = shared_cuts(ends_a, ends_b, firsts)
    cut_b = np.zeros(len(b), dtype=bool)
    cut_b[np.searchsorted(ends_b, ends_a[cut_a])] = True
    # Between two neighbouring ends of any kind lies one token of A and one of B: a link.
    ends = _distinct(np.concatenate([ends_a, ends_b]))
    at = np.searchsorted(ends_a, ends)
    document = np.repeat(np.arange(len(texts)), counts[0])[at]
    pairs, links, held = _pairs_of(a[at] << 32 | b[np.searchsorted(ends_b, ends)], document, len(texts))
    n_groups = np.diff(np.concatenate([[0], np.cumsum(cut_a)])[firsts])
    return {"n_a": counts[0], "n_b": counts[1], "n_groups": n_groups, "n_links": np.bincount(document, minlength=len(texts)),
            "groups": _written_groups((a, b), (cut_a, cut_b), counts, both.written), "pairs": pairs, "held": held, "links": links}


def _place_type(pairs: int) -> type:
    """What holds a place among so many pairs."""
    return np.uint16 if pairs <= 1 << 16 else np.int32


def _one_list(values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), values)


def _aligned_chunks(batches: Iterator[pa.RecordBatch], bpe_json: str, piece_model: bytes) -> Iterator[pa.RecordBatch]:
    both = _loaded(bpe_json, piece_model)
    for rows, _, _ in chunks(batches, "text"):
        found = align_texts([text or "" for text in rows.column("text").to_pylist()], both)
        columns = {"ids": _one_list(rows.column("doc_id"))} | {
            name: _one_list(pa.array(found[name], pa.string() if name == "groups" else pa.int64())) for name in (*_COUNTS, "pairs", "held", "groups")}
        yield pa.RecordBatch.from_pydict(columns | {"links": pa.array([found["links"].astype(_place_type(len(found["pairs"]))).tobytes()], pa.binary())})


def _rated(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks with the corpus-wide counts of their pairs, taken apart into documents."""
    for batch in batches:
        for k in range(batch.num_rows):
            row = {name: batch.column(name)[k].values for name in ("ids", "groups", *_COUNTS)}
            bounds = np.concatenate([[0], np.cumsum(row["n_links"].to_numpy())])
            sums = {}
            rated = batch.column("rated")[k].values
            links = np.frombuffer(batch.column("links")[k].as_py(), dtype=_place_type(len(rated)))
            for name, field in (("n_best", "best"), ("count_sum", "documents")):
                values = rated.field(field).to_numpy(zero_copy_only=False).astype(np.int64)[links] if len(links) else np.zeros(0, np.int64)
                sums[name] = pa.array(np.diff(np.concatenate([[0], np.cumsum(values)])[bounds]))
            yield pa.RecordBatch.from_pydict({"doc_id": row.pop("ids")} | row | sums)


def align_tokens(docs: DataFrame, bpe_json: str, piece_model: bytes, keep: Callable[[Column], Column] = lambda groups: groups) -> DataFrame:
    """The groups of corresponding tokens of every document and how well they fit.

    ``bpe_json`` describes tokenizer A (byte-level BPE, applied to a blank and the text),
    ``piece_model`` tokenizer B (word pieces, which add the blank themselves). Returns
    ``doc_id``; the numbers of tokens ``n_a`` and ``n_b``, groups and links (overlapping
    tokens); ``n_best``, the links whose pair of ids occurs in as many documents as any
    pair with the same A id; ``count_sum``, the documents of all links' pairs added up; and
    ``groups``, written as ``a1,a2|b1;a3|b2,b3``. ``keep`` says what to keep of that text,
    for example its hash, so that long texts need not be stored.

    A null or empty text, and one that a tokenizer does not give back byte for byte, has no
    tokens. Repeated rows each count as a document. Other columns are ignored.
    """
    spark = docs.sparkSession
    lists = ", ".join(f"{name} array<long>" for name in ("ids", *_COUNTS, "pairs", "held"))
    aligned = docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_aligned_chunks, bpe_json=bpe_json, piece_model=piece_model), f"{lists}, groups array<string>, links binary")
    path = scratch_path(spark, "aligned-tokens")
    aligned.withColumn("groups", F.transform("groups", keep)).withColumn("chunk", F.monotonically_increasing_id()).write.parquet(path)
    aligned = spark.read.parquet(path)

    each = aligned.select("chunk", F.inline(F.arrays_zip("pairs", "held"))).withColumnRenamed("pairs", "pair")
    counts = each.groupBy("pair").agg(F.sum("held").alias("documents")).withColumn("a", F.shiftright("pair", 32))
    best = counts.groupBy("a").agg(F.max("documents").alias("most"))
    rated = counts.join(best, "a").select("pair", "documents", (F.col("documents") == F.col("most")).cast("int").alias("best"))
    returned = each.select("chunk", "pair").join(rated, "pair").groupBy("chunk").agg(
        F.sort_array(F.collect_list(F.struct("pair", "documents", "best"))).alias("rated"))
    nothing = F.array().cast("array<struct<pair: long, documents: long, best: int>>")
    return aligned.drop("pairs", "held").join(returned, "chunk", "left").withColumn("rated", F.coalesce("rated", nothing)).mapInArrow(
        _rated, f"doc_id long, groups string, {', '.join(f'{name} long' for name in (*_COUNTS, 'n_best', 'count_sum'))}")
