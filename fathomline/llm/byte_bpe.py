"""Byte-level BPE encoding and decoding of whole texts.

A text is cut into pre-tokens by the vocabulary's split pattern. Most of them are in
the vocabulary as they are: a minimal perfect hash finds their id at once. The others
are merged from single bytes, always the pair of lowest rank first, with a heap of
pairs over linked bytes.
"""

from __future__ import annotations

import base64
import hashlib
import heapq
from collections.abc import Iterator
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buffers import PieceHashes, chunks, mix

# The split pattern that belongs to the rank files: contractions, words, numbers, other signs, blanks.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
# Merged pre-tokens that a task remembers before it starts afresh.
REMEMBERED = 400_000


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """The pieces of a rank file (base64 piece, blank, rank on every line)."""
    lines = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    return {base64.b64decode(piece): int(rank) for piece, rank in lines}


def runs(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers start, start + 1, ... for every run, one run after another."""
    ends = np.cumsum(counts)
    return np.arange(ends[-1] if len(ends) else 0) + np.repeat(starts - ends + counts, counts)


class PerfectHash:
    """Maps each of n known 64-bit keys to its own number below n; other keys anywhere.

    Keys are grouped; for each group, largest first, a displacement is sought that puts
    all of its keys into free places. Groups of one take the places that remain.
    """

    def __init__(self, keys: np.ndarray):
        n = max(len(keys), 1)
        self.size, groups = n, max(1, n // 4)
        self.shift = np.zeros(groups, dtype=np.int64)
        group = (keys % np.uint64(groups)).astype(np.int64)
        order = np.argsort(group, kind="stable")
        members = np.split(order, np.flatnonzero(np.diff(group[order])) + 1) if len(keys) else []
        members.sort(key=len, reverse=True)
        taken = np.zeros(n, dtype=bool)
        for at, own in enumerate(members):
            if len(own) == 1:
                free = np.flatnonzero(~taken)
                for place, (key,) in zip(free, members[at:], strict=True):
                    self.shift[group[key]] = -place - 1
                break
            first, found = 1, np.zeros(0, dtype=np.int64)
            while not len(found):  # many displacements are tried at once
                shifts = np.arange(first, first + 64)
                places = np.sort(self._displaced(keys[own][None, :], shifts[:, None]), axis=1)
                found = np.flatnonzero(~taken[places].any(axis=1) & (places[:, 1:] != places[:, :-1]).all(axis=1))
                first += 64
            shift, places = shifts[found[0]], places[found[0]]
            taken[places] = True
            self.shift[group[own[0]]] = shift

    def _displaced(self, keys: np.ndarray, shift) -> np.ndarray:
        return (mix(keys + np.asarray(shift).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(self.size)).astype(np.int64)

    def place(self, keys: np.ndarray) -> np.ndarray:
        shift = self.shift[(keys % np.uint64(len(self.shift))).astype(np.int64)]
        return np.where(shift < 0, -shift - 1, self._displaced(keys, np.maximum(shift, 0)))


class Vocabulary:
    """Pieces with their ids, ready for encoding and decoding."""

    def __init__(self, ranks: dict[bytes, int]):
        pieces = [b""] * (max(ranks.values()) + 1)
        for piece, rank in ranks.items():
            pieces[rank] = piece
        self.ranks = ranks
        self.lengths = np.array([len(p) for p in pieces], dtype=np.int64)
        self.starts = np.cumsum(self.lengths) - self.lengths
        self.content = np.frombuffer(b"".join(pieces), dtype=np.uint8)
        ids = np.flatnonzero(self.lengths)
        keys = piece_keys(self.content, self.starts[ids], self.starts[ids] + self.lengths[ids])
        self.index = PerfectHash(keys)
        places = self.index.place(keys)
        self.keys, self.ids = np.zeros(len(ids), dtype=np.uint64), np.zeros(len(ids), dtype=np.int64)
        self.keys[places], self.ids[places] = keys, ids

    def known(self, keys: np.ndarray) -> np.ndarray:
        """The id of each piece in the vocabulary, -1 for others."""
        places = self.index.place(keys)
        return np.where(self.keys[places] == keys, self.ids[places], -1)

    def merge(self, piece: bytes) -> list[int]:
        """Ids of a piece that is not in the vocabulary as a whole."""
        ranks, n = self.ranks, len(piece)
        after = list(range(1, n + 1))  # where the part that starts here ends; 0 once it is merged away
        before = list(range(-1, n - 1))
        heap = []
        for i in range(n - 1):
            rank = ranks.get(piece[i : i + 2])
            if rank is not None:
                heap.append((rank, i, i + 2))
        heapq.heapify(heap)
        while heap:
            _, i, end = heapq.heappop(heap)
            middle = after[i]
            if not middle or middle >= n or after[middle] != end:
                continue  # one of the two parts has changed since
            after[i], after[middle] = end, 0
            if end < n:
                before[end] = i
                rank = ranks.get(piece[i : after[end]])
                if rank is not None:
                    heapq.heappush(heap, (rank, i, after[end]))
            if i:
                start = before[i]
                rank = ranks.get(piece[start:end])
                if rank is not None:
                    heapq.heappush(heap, (rank, start, end))
        ids, i = [], 0
        while i < n:
            ids.append(ranks[piece[i : after[i]]])
            i = after[i]
        return ids

    def decode(self, ids: np.ndarray) -> np.ndarray:
        """The bytes of all ids, one after another."""
        return self.content[runs(self.starts[ids], self.lengths[ids])]


def piece_keys(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    return mix(PieceHashes(data).of(starts, ends) + (ends - starts).astype(np.uint64))


def pre_tokens(data: np.ndarray, bounds: np.ndarray, pattern: regex.Pattern) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all pre-tokens in bytes (they cover the texts without gaps), and how many each text has."""
    content = data.tobytes()
    lengths, counts = [], []
    for first, last in zip(bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
        found = pattern.findall(content[first:last].decode("utf-8"))
        counts.append(len(found))
        lengths.extend(map(len, found))
    characters = np.append(np.flatnonzero((data & 0xC0) != 0x80), len(data))
    return characters[np.cumsum(np.array(lengths, dtype=np.int64))], np.array(counts, dtype=np.int64)


def encode(data: np.ndarray, bounds: np.ndarray, vocabulary: Vocabulary, pattern: regex.Pattern,
           remembered: dict[int, list[int]]) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts one after another, and how many each text has."""
    ends, counts = pre_tokens(data, bounds, pattern)
    starts = np.concatenate([np.zeros(min(1, len(ends)), dtype=np.int64), ends[:-1]])
    keys, first, which = np.unique(piece_keys(data, starts, ends), return_index=True, return_inverse=True)
    single = vocabulary.known(keys)
    sizes = np.ones(len(keys), dtype=np.int64)
    content, merged, at = data.tobytes(), [], np.flatnonzero(single < 0)
    for key, start, end in zip(keys[at].tolist(), starts[first[at]].tolist(), ends[first[at]].tolist(), strict=True):
        ids = remembered.get(key)
        if ids is None:
            ids = remembered[key] = vocabulary.merge(content[start:end])
        merged.append(ids)
    sizes[at] = [len(ids) for ids in merged]
    places = np.cumsum(sizes) - sizes
    flat = np.zeros(int(sizes.sum()), dtype=np.int64)
    flat[places[single >= 0]] = single[single >= 0]
    if len(at):
        flat[runs(places[at], sizes[at])] = np.concatenate([np.array(ids, dtype=np.int64) for ids in merged])
    ids = flat[runs(places[which], sizes[which])]
    upto = np.concatenate([[0], np.cumsum(sizes[which])])
    cuts = upto[np.concatenate([[0], np.cumsum(counts)])]
    if len(remembered) > REMEMBERED:
        remembered.clear()
    return ids, np.diff(cuts)


def _encoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary, column: str) -> Iterator[pa.RecordBatch]:
    pattern, remembered = regex.compile(SPLIT_PATTERN), {}
    for rows, data, bounds in chunks(batches, column):
        ids, counts = encode(data, bounds, vocabulary, pattern, remembered)
        cuts = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        lists = pa.ListArray.from_arrays(pa.array(cuts), pa.array(ids.astype(np.int32)))
        yield pa.RecordBatch.from_arrays([*[rows.column(i) for i in range(rows.num_columns)], lists], names=[*rows.schema.names, "ids"])


def _digest(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    """Check sums of ids and of the text that they decode to."""
    sha = lambda part: hashlib.sha256(part).hexdigest()
    for batch in batches:
        lists = batch.column("ids")
        doc_ids, ids_sha, text_sha, counts = batch.column("doc_id"), [], [], []
        for row in range(len(lists)):
            ids = lists[row].values.to_numpy(zero_copy_only=False)
            counts.append(len(ids))
            ids_sha.append(sha(ids.astype("<u4").tobytes()))
            text_sha.append(sha(vocabulary.decode(ids).tobytes()))
        yield pa.RecordBatch.from_arrays(
            [doc_ids, pa.array(counts, pa.int64()), pa.array(ids_sha, pa.string()), pa.array(text_sha, pa.string())],
            names=["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"])


def _decoded(batches: Iterator[pa.RecordBatch], vocabulary: Vocabulary) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        lists = batch.column("ids")
        texts = [vocabulary.decode(lists[i].values.to_numpy(zero_copy_only=False)).tobytes().decode("utf-8", "replace") for i in range(len(lists))]
        yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(texts, pa.string())], names=[*batch.schema.names, "text"])


def _schema_with(rows: DataFrame, without: str, added: str) -> str:
    kept = [f"`{f.name}` {f.dataType.simpleString()}" for f in rows.schema.fields if f.name != without]
    return ", ".join([*kept, added])


def encode_texts(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """All columns of ``docs`` and ``ids``, the text's tokens (``array<int>``; an old ``ids`` is replaced).

    A null text has no tokens. Special tokens have no part in this.
    """
    rows = docs.drop("ids")
    vocabulary = Vocabulary(read_ranks(ranks_path))
    return rows.mapInArrow(partial(_encoded, vocabulary=vocabulary, column="text"), _schema_with(rows, "ids", "ids array<int>"))


def decode_texts(tokens: DataFrame, ranks_path: str | Path) -> DataFrame:
    """All columns of ``tokens`` and ``text``, what ``ids`` stand for (an old ``text`` is replaced; null ids are an empty text)."""
    rows = tokens.drop("text").withColumn("ids", F.coalesce("ids", F.array().cast("array<int>")))
    vocabulary = Vocabulary(read_ranks(ranks_path))
    return rows.mapInArrow(partial(_decoded, vocabulary=vocabulary), _schema_with(rows, "text", "text string"))


def encode_and_decode_texts(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """All columns of ``docs``, ``ids`` (the text's tokens) and ``text`` as decoded from them.

    The same as ``decode_texts`` of ``encode_texts``, in one pass with one vocabulary in memory.
    """
    rows = docs.drop("ids")
    vocabulary = Vocabulary(read_ranks(ranks_path))

    def both(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encoded(batches, vocabulary, "text")
        return _decoded((batch.drop_columns(["text"]) for batch in encoded), vocabulary)

    kept = _schema_with(rows, "text", "ids array<int>")
    return rows.mapInArrow(both, f"{kept}, text string")


def token_digests(docs: DataFrame, ranks_path: str | Path) -> DataFrame:
    """Token count of every document, with check sums of its ids and of the text decoded from them.

    A null text counts as empty. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    vocabulary = Vocabulary(read_ranks(ranks_path))

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _digest(_encoded(batches, vocabulary, "text"), vocabulary)

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        digests, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
