"""Find and remove every 200-byte string that occurs more than once in a corpus.

All strings of that length cannot be sorted, so each one is filed under an anchor: of
the 50-byte pieces in it, the one with the smallest hash. Equal strings have equal
anchors. Neighbouring strings mostly share theirs and travel as one run. Runs that are
equal as a whole are repeated and need no text. The rest, where a repeated passage
begins or ends, is ordered as a suffix array: the texts from their anchor on are sorted
by multikey quicksort to a shallow depth, and blind tries order the groups that still
agree there. The depth at which two suffixes part, and how far their texts agree
before the anchor, tell which strings they share.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .buffers import PieceHashes, chunks, mix
from .byte_bpe import runs
from .words import text_of

LENGTH = 200
ANCHOR = 50
SHALLOW = 4
BUCKET_BYTES = 32 << 20
_FIELDS = {"anchor": np.uint64, "run": np.uint64, "row_key": np.int64, "start": np.int64, "size": np.int32, "before": np.int32}


def anchored_runs(data: np.ndarray, bounds: np.ndarray) -> dict[str, np.ndarray]:
    """Runs of neighbouring strings with one anchor, for all texts of a buffer.

    ``text`` is the number of the text, ``start`` and ``size`` the bytes that the run's
    strings cover in it, ``before`` how many of them precede the anchor, ``anchor`` and
    ``run`` hashes of the anchor and of the whole run.
    """
    reach = LENGTH - ANCHOR + 1
    counts = np.maximum(np.diff(bounds) - LENGTH + 1, 0)
    begins = runs(bounds[:-1], counts)
    if not len(begins):
        return {name: np.zeros(0, dtype=kind) for name, kind in {**_FIELDS, "text": np.int64}.items()}
    hashes = PieceHashes(data)
    places = np.arange(len(data) - ANCHOR + 1)
    pieces = mix(hashes.of(places, places + ANCHOR))
    # Leading half: hash; trailing half: place. The smallest is the leftmost of the least hashes.
    ranked = np.full(-(-len(pieces) // reach) * reach, np.iinfo(np.uint64).max, dtype=np.uint64)
    ranked[: len(pieces)] = (pieces & np.uint64(0xFFFFFFFF00000000)) | places.astype(np.uint64)
    blocks = ranked.reshape(-1, reach)
    onwards = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()
    upto = np.minimum.accumulate(blocks, axis=1).ravel()
    anchors = (np.minimum(onwards[begins], upto[begins + reach - 1]) & np.uint64(0xFFFFFFFF)).astype(np.int64)
    texts = np.repeat(np.arange(len(counts)), counts)
    fresh = np.ones(len(begins), dtype=bool)
    fresh[1:] = (anchors[1:] != anchors[:-1]) | (texts[1:] != texts[:-1])
    first = np.flatnonzero(fresh)
    last = np.append(first[1:], len(begins)) - 1
    start, end, anchor = begins[first], begins[last] + LENGTH, anchors[first]
    whole = mix(hashes.of(start, end) + (end - start).astype(np.uint64) + (np.uint64(1) + (anchor - start).astype(np.uint64) << np.uint64(32)))
    return {"text": texts[first], "start": start - bounds[texts[first]], "size": (end - start).astype(np.int32),
            "before": (anchor - start).astype(np.int32), "anchor": pieces[anchor], "run": whole}


def _run_entries(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    parts: list[dict[str, np.ndarray]] = []

    def packed() -> pa.RecordBatch:
        columns = {name: np.concatenate([p[name] for p in parts]) for name in _FIELDS}
        bucket = (columns["anchor"] >> np.uint64(16)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        present, starts = np.unique(bucket[order], return_index=True)
        cuts = list(zip(starts, np.append(starts[1:], len(order)), strict=True))
        return pa.RecordBatch.from_arrays(
            [pa.array(present.astype(np.int64)), *[pa.array([columns[n].astype(k)[order[a:b]].tobytes() for a, b in cuts], pa.binary()) for n, k in _FIELDS.items()]],
            names=["bucket", *_FIELDS])

    for rows, data, bounds in chunks(batches, "text"):
        found = anchored_runs(data, bounds)
        found["row_key"] = rows.column("row_key").to_numpy(zero_copy_only=False)[found["text"]]
        parts.append(found)
        if sum(len(p["run"]) for p in parts) > 1_000_000:
            yield packed()
            parts = []
    if parts and sum(len(p["run"]) for p in parts):
        yield packed()


def _sort_out(bucket: pa.Table) -> pa.Table:
    """Runs under an anchor that occurs again: ``settled`` ones are repeated as a whole.

    Where runs under one anchor differ, one of each kind is returned for the comparison
    of texts, with its anchor; ``alone`` if it occurs once.
    """
    columns = {n: np.concatenate([np.frombuffer(x, dtype=k) for x in bucket.column(n).to_pylist()]) for n, k in _FIELDS.items()}
    order = np.lexsort((columns["run"], columns["anchor"]))
    columns = {n: c[order] for n, c in columns.items()}
    new_anchor = np.ones(len(order), dtype=bool)
    new_anchor[1:] = columns["anchor"][1:] != columns["anchor"][:-1]
    new_run = new_anchor.copy()
    new_run[1:] |= columns["run"][1:] != columns["run"][:-1]
    run_number, anchor_number = np.cumsum(new_run) - 1, np.cumsum(new_anchor) - 1
    copies = np.bincount(run_number)[run_number]
    kinds = np.bincount(anchor_number[new_run])[anchor_number]
    lonely = np.bincount(anchor_number, weights=copies == 1)[anchor_number] > 0
    compare = new_run & (kinds > 1) & lonely
    settled = copies > 1
    rows = np.concatenate([np.flatnonzero(settled), np.flatnonzero(compare)])
    is_settled = np.arange(len(rows)) < settled.sum()
    return pa.table({
        "row_key": columns["row_key"][rows], "start": columns["start"][rows], "size": columns["size"][rows].astype(np.int64),
        "before": columns["before"][rows].astype(np.int64), "anchor": columns["anchor"][rows].view(np.int64),
        "settled": is_settled, "alone": copies[rows] == 1})


# --- Ordering suffixes ------------------------------------------------------------------

def common_length(a: bytes, b: bytes) -> int:
    """How many leading bytes two strings share."""
    size = min(len(a), len(b))
    differing = int.from_bytes(a[:size], "little") ^ int.from_bytes(b[:size], "little")
    return size if not differing else ((differing & -differing).bit_length() - 1) // 8


def _letter(suffix: bytes, depth: int, number: int) -> int:
    """The byte at a depth; past the end a sign of the suffix's own."""
    return suffix[depth] if depth < len(suffix) else -1 - number


def deep_shallow_tree(suffixes: list[bytes], members: list[int], depth: int, shallow: int):
    """Order suffixes that agree up to ``depth``. A leaf is a number, a node (depth at which its parts differ, parts)."""
    while len(members) > 1:
        if depth >= shallow:
            return _blind_trie(suffixes, members)
        pivot = _letter(suffixes[members[len(members) // 2]], depth, members[len(members) // 2])
        letters = [_letter(suffixes[m], depth, m) for m in members]
        less = [m for m, x in zip(members, letters, strict=True) if x < pivot]
        more = [m for m, x in zip(members, letters, strict=True) if x > pivot]
        equal = [m for m, x in zip(members, letters, strict=True) if x == pivot]
        if less or more:
            parts = [deep_shallow_tree(suffixes, part, depth + (part is equal), shallow) for part in (less, equal, more) if part]
            return depth, parts
        depth += 1
    return members[0]


def _blind_trie(suffixes: list[bytes], members: list[int]):
    """A trie that keeps only branching depths: a new suffix is compared with one leaf, then put in its place."""
    root: list | int = members[0]
    for number in members[1:]:
        suffix, node = suffixes[number], root
        while isinstance(node, list):
            node = node[1].get(_letter(suffix, node[0], number)) if _letter(suffix, node[0], number) in node[1] else next(iter(node[1].values()))
        depth, leaf = common_length(suffix, suffixes[node]), node
        above, node = None, root
        while isinstance(node, list) and node[0] < depth:
            above, node = node, node[1][_letter(suffix, node[0], number)]
        if isinstance(node, list) and node[0] == depth:
            node[1][_letter(suffix, depth, number)] = number
            continue
        fork = [depth, {_letter(suffixes[leaf], depth, leaf): node, _letter(suffix, depth, number): number}]
        if above is None:
            root = fork
        else:
            above[1][_letter(suffix, above[0], number)] = fork
    return root


def shared_offsets(texts: list[bytes], before: list[int]) -> list[list[tuple[int, int]]]:
    """For each text, ranges of distances from a string's start to the anchor at which the string is in another text too.

    ``before`` is the anchor's place in each text.
    """
    suffixes = [text[at:] for text, at in zip(texts, before, strict=True)]
    prefixes = [text[:at][::-1] for text, at in zip(texts, before, strict=True)]
    order = sorted(range(len(texts)), key=prefixes.__getitem__)
    rank = [0] * len(texts)
    for place, number in enumerate(order):
        rank[number] = place
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    tree = deep_shallow_tree(suffixes, list(range(len(texts))), ANCHOR, ANCHOR + SHALLOW)
    waiting, nodes = [tree], []
    while waiting:
        node = waiting.pop()
        if not isinstance(node, int):
            nodes.append(node)
            waiting.extend(node[1].values() if isinstance(node[1], dict) else node[1])
    below: dict[int, list[int]] = {}
    for node in reversed(nodes):  # parts before the nodes that hold them
        depth, parts = node[0], node[1].values() if isinstance(node[1], dict) else node[1]
        members: list[int] = []
        for part in parts:
            members += [part] if isinstance(part, int) else below.pop(id(part))
        members.sort(key=rank.__getitem__)
        below[id(node)] = members
        # Here suffixes agree for `depth` bytes; neighbours in the order of prefixes agree longest before the anchor.
        agree = [common_length(prefixes[a], prefixes[b]) for a, b in zip(members, members[1:], strict=False)]
        least = LENGTH - depth
        for place, number in enumerate(members):
            most = max(agree[place - 1] if place else -1, agree[place] if place < len(agree) else -1)
            if most >= least:
                found[number].append((max(least, 0), most))
    return found


def _compare_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor: yield the repeated parts of runs that occur once."""
    anchor, group = None, []

    def repeated() -> list[tuple[int, int, int]]:
        spans = []
        if len(group) > 1:
            for (key, start, before, alone, text), ranges in zip(group, shared_offsets([g[4] for g in group], [g[2] for g in group]), strict=True):
                for least, most in ranges if alone else ():
                    # Strings of this run start from `before` down to `low` bytes ahead of the anchor.
                    low, high = max(least, before + LENGTH - len(text)), min(most, before)
                    if low <= high:
                        spans.append((key, start + before - high, start + before - low + LENGTH))
        return spans

    def table(spans: list[tuple[int, int, int]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([s[k] for s in spans], pa.int64()) for k in range(3)], names=["row_key", "start", "end"])

    for batch in batches:
        spans = []
        for row in zip(*[batch.column(c).to_pylist() for c in ("anchor", "row_key", "start", "before", "alone", "text")], strict=True):
            if row[0] != anchor:
                spans += repeated()
                anchor, group = row[0], []
            group.append(row[1:])
        yield table(spans)
    yield table(repeated())


def _cut_runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The text of every wanted run of a document."""
    for rows, data, bounds in chunks(batches, "text"):
        found = []
        for first, key, wanted in zip(bounds[:-1].tolist(), rows.column("row_key").to_pylist(), rows.column("wanted").to_pylist(), strict=True):
            for run in wanted:
                at = first + run["start"]
                found.append((run["anchor"], key, run["start"], run["before"], run["alone"], data[at : at + run["size"]].tobytes()))
        kinds = [pa.int64()] * 4 + [pa.bool_(), pa.binary()]
        yield pa.RecordBatch.from_arrays([pa.array([f[k] for f in found], kind) for k, kind in enumerate(kinds)],
                                         names=["anchor", "row_key", "start", "before", "alone", "text"])


def _keyed(docs: DataFrame) -> DataFrame:
    return docs.select(F.col("doc_id").cast("long"), text_of("text").alias("text")).withColumn("row_key", F.xxhash64("doc_id", "text"))


def repeated_spans(docs: DataFrame) -> DataFrame:
    """Byte ranges (``start``, ``end``) covered by repeated strings; they may overlap.

    ``row_key`` is the hash of ``doc_id`` and text. Equal rows repeat each other.
    """
    rows = _keyed(docs)
    volume = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    entries = rows.select("row_key", "text").mapInArrow(
        partial(_run_entries, buckets=max(1, ceil(volume / BUCKET_BYTES))), "bucket long, " + ", ".join(f"{n} binary" for n in _FIELDS))
    sorted_out = cut_lineage(entries.groupBy("bucket").applyInArrow(
        _sort_out, "row_key long, start long, size long, before long, anchor long, settled boolean, alone boolean"))
    wanted = sorted_out.filter("not settled").groupBy("row_key").agg(
        F.collect_list(F.struct("anchor", "start", "size", "before", "alone")).alias("wanted"))
    compared = rows.select("row_key", "text").join(wanted, "row_key").mapInArrow(
        _cut_runs, "anchor long, row_key long, start long, before long, alone boolean, text binary").repartition("anchor").sortWithinPartitions(
        "anchor").mapInArrow(_compare_runs, "row_key long, start long, end long")
    whole = sorted_out.filter("settled").select("row_key", "start", (F.col("start") + F.col("size")).alias("end"))
    return whole.union(compared)


def _without_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in chunks(batches, "text"):
        removed, spans, kept = [], [], []
        for first, last, found in zip(bounds[:-1].tolist(), bounds[1:].tolist(), rows.column("spans").to_pylist(), strict=True):
            depth = np.zeros(last - first + 1, dtype=np.int32)
            for span in found or ():
                depth[span["start"]] += 1
                depth[span["end"]] -= 1
            gone = np.cumsum(depth)[:-1] > 0
            removed.append(int(gone.sum()))
            spans.append(int((gone[1:] & ~gone[:-1]).sum() + gone[:1].sum()))
            kept.append(data[first:last][~gone].tobytes())
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(bounds), pa.int64()), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())],
            names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])


def remove_repeats(docs: DataFrame) -> DataFrame:
    """Every document without the bytes of strings of 200 bytes that also start elsewhere.

    Returns ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` (removed stretches) and
    ``kept`` (the bytes that remain; a cut may fall inside a character). Strings are judged
    on the input. A null text counts as empty. Further columns are ignored.
    """
    spans = repeated_spans(docs).groupBy("row_key").agg(F.collect_set(F.struct("start", "end")).alias("spans"))
    return _keyed(docs).join(spans, "row_key", "left").select("doc_id", "text", "spans").mapInArrow(
        _without_spans, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
