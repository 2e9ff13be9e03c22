"""Exact join of documents whose word shingles are at least 80 % alike.

Sets are treated by size. Of a small set, all subsets of the sizes that a partner
would have to share are listed: two sets that meet in a subset are linked without
further ado. A large set is looked up in inverted lists. A list holds the sets that
agree on one block of shingles; sets are cut into more blocks than similar sets can
differ in, so similar sets meet in a list at least once, while documents that merely
share a passage seldom do. The boundary is where subsets would outnumber list entries.

Entries travel as packed arrays, dealt to buckets by hash, so that even a list with a
third of all documents is a small part of what is moved. Equal sets are one node
throughout (a 64-bit hash of the set).
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice
from math import ceil, comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .buffers import PieceHashes, chunks, mix, words
from .links import components

SHINGLE_WORDS = 5
PERCENT = 80
BUCKET_BYTES = 16 << 20
# Members of a list that the others are checked against before all open pairs are.
LEADERS = 1
BROADCAST_ROWS = 1_000_000
BATCH_ROWS = 10_000
# A list is cut into parts of about so many members, and so many shingles in all of them.
MEMBERS_PER_TASK = 2_000
SHINGLES_PER_TASK = 4_000_000
_MULTIPLIERS = np.random.default_rng(2).integers(0, 2**63, SHINGLE_WORDS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def shingle_sets(data: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """The sorted hashes of each text's distinct shingles."""
    begin, end, firsts = words(data, bounds)
    codes = mix(PieceHashes(data, lower=True).of(begin, end) + (end - begin).astype(np.uint64))
    sets = []
    span = len(codes) - SHINGLE_WORDS + 1
    joined = np.zeros(max(span, 0), dtype=np.uint64)
    for k in range(SHINGLE_WORDS):
        joined += codes[k : k + len(joined)] * _MULTIPLIERS[k]
    joined = mix(joined)
    for first, last in zip(firsts[:-1], firsts[1:], strict=True):
        if last - first >= SHINGLE_WORDS:
            sets.append(np.unique(joined[first : last - SHINGLE_WORDS + 1]))
        elif last > first:
            short = (codes[first:last] * _MULTIPLIERS[: last - first]).sum(dtype=np.uint64) + np.uint64(last - first)
            sets.append(mix(np.array([short], dtype=np.uint64)))
        else:
            sets.append(np.zeros(0, dtype=np.uint64))
    return sets


def set_node(hashes: np.ndarray) -> int:
    """One signed 64-bit number for a set; equal sets get the same."""
    return int(mix(np.array([mix(hashes).sum(dtype=np.uint64) + np.uint64(len(hashes))], dtype=np.uint64)).view(np.int64)[0])


def linked(common, size_a, size_b):
    """Whether sets of these sizes with ``common`` shared members are alike enough."""
    return 100 * common >= PERCENT * (size_a + size_b - common)


# --- What a set puts into the lists -------------------------------------------------

def _least_shared(n: int) -> int:
    """Members that a set of n shares at least with any partner: with one that it contains."""
    return -(-PERCENT * n // 100)


def _most_different(n: int, m: int) -> int:
    """Members in one of two linked sets of n and m but not in both: (1 - t) / (1 + t) of n + m."""
    return (100 - PERCENT) * (n + m) // (100 + PERCENT)


def _largest_partner(n: int) -> int:
    return 100 * n // PERCENT


def _subset_count(n: int) -> int:
    return sum(comb(n, c) for c in range(_least_shared(n), n + 1))


# The largest set whose subsets are no more than its own members, about what lists and checks would cost.
SMALL = max(n for n in range(1, 60) if all(_subset_count(k) <= k + 1 for k in range(1, n + 1)))


def _levels(top: int = 1 << 40) -> np.ndarray:
    """Upper size bounds of the classes in which sets are cut into equally many blocks."""
    bounds = [ceil((SMALL + 1) * PERCENT / 100)]
    while bounds[-1] < top:
        bounds.append(int(bounds[-1] * 1.6) + 1)
    return np.array(bounds)


_LEVELS = _levels()


def _block_entries(hashes: np.ndarray) -> list[np.ndarray]:
    """Signatures of the set's blocks, for its own class and, where it may be the larger partner, the class below."""
    n = len(hashes)
    own = int(np.searchsorted(_LEVELS, n))
    below = int(np.searchsorted(_LEVELS, max(_least_shared(n), int(_LEVELS[0]))))
    found = []
    mixed = np.zeros(n + 1, dtype=np.uint64)
    np.cumsum(mix(hashes ^ np.uint64(0xA5A5A5A5A5A5A5A5)), out=mixed[1:])
    for level in {own, below}:
        top = int(_LEVELS[level])
        blocks = int(1.08 * _most_different(top, _largest_partner(top))) + 2
        # Sorted hashes fall into blocks by their leading bits.
        place = ((hashes >> np.uint64(32)) * np.uint64(blocks)) >> np.uint64(32)
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        ends = np.append(starts[1:], n)
        found.append(mix(mixed[ends] - mixed[starts] + mix(place[starts] + np.uint64(level << 40))))
        differing = _most_different(n, _largest_partner(n) if level == own else min(n, top))
        if len(starts) <= differing:
            # Too many blocks are empty for a certain meeting: list the smallest members too.
            found.append(mix(hashes[: n - _least_shared(n) + 1] + np.uint64(level + 1)))
    return found


def _subset_entries(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Signatures and sizes of the subsets that linked partners of a small set share with it."""
    mixed = mix(hashes)
    keys, sizes = [], []
    for size in range(_least_shared(len(hashes)), len(hashes) + 1):
        for subset in combinations(range(len(hashes)), size):
            keys.append(mixed[list(subset)].sum(dtype=np.uint64))
            sizes.append(size)
    return mix(np.array(keys, dtype=np.uint64) + np.array(sizes, dtype=np.uint64)), np.array(sizes, dtype=np.int32)


def _list_entries(batches: Iterator[pa.RecordBatch], buckets: int) -> Iterator[pa.RecordBatch]:
    """Entries of all texts, packed by bucket. Texts with equal sets enter once per task."""
    seen: set[int] = set()
    parts: list[tuple[np.ndarray, int, int, np.ndarray]] = []
    held = 0

    def packed() -> pa.RecordBatch:
        keys = np.concatenate([p[0] for p in parts])
        counts = [len(p[0]) for p in parts]
        nodes = np.repeat(np.array([p[1] for p in parts], dtype=np.int64), counts)
        sizes = np.repeat(np.array([p[2] for p in parts], dtype=np.int32), counts)
        shared = np.concatenate([p[3] for p in parts])
        bucket = (keys >> np.uint64(20)) % np.uint64(buckets)
        order = np.argsort(bucket, kind="stable")
        present, starts = np.unique(bucket[order], return_index=True)
        cuts = np.append(starts, len(order))
        columns = [[x[order[a:b]].tobytes() for a, b in zip(cuts[:-1], cuts[1:], strict=True)] for x in (keys, nodes, sizes, shared)]
        return pa.RecordBatch.from_arrays(
            [pa.array(present.astype(np.int64)), *[pa.array(c, pa.binary()) for c in columns]],
            names=["bucket", "keys", "nodes", "sizes", "shared"])

    for _, data, bounds in chunks(batches, "text"):
        for hashes in shingle_sets(data, bounds):
            n = len(hashes)
            node = set_node(hashes) if n else 0
            if not n or node in seen:
                continue
            seen.add(node)
            if n <= SMALL:
                keys, shared = _subset_entries(hashes)
                parts.append((keys, node, n, shared))
                held += len(keys)
            if n >= _LEVELS[0]:
                for keys in _block_entries(hashes):
                    parts.append((keys, node, n, np.zeros(len(keys), dtype=np.int32)))
                    held += len(keys)
        if held > 3_000_000:
            yield packed()
            parts, held = [], 0
    if parts:
        yield packed()


def _shared_lists(bucket: pa.Table) -> pa.Table:
    """The lists of a bucket that two or more sets share, one row per member.

    Lists with the same members are returned once (``list`` is a hash of the members).
    For subsets, only the smallest set and those linked to it are returned, as pairs.
    """
    join = lambda name, kind: np.concatenate([np.frombuffer(x, dtype=kind) for x in bucket.column(name).to_pylist()] or [np.zeros(0, kind)])
    keys, nodes, sizes, shared = join("keys", np.uint64), join("nodes", np.int64), join("sizes", np.int32), join("shared", np.int32)
    order = np.argsort(keys, kind="stable")
    same = keys[order][1:] == keys[order][:-1]
    in_list = np.zeros(len(order), dtype=bool)
    in_list[1:] |= same
    in_list[:-1] |= same
    order = order[in_list]
    order = order[np.lexsort((nodes[order], sizes[order], keys[order]))]
    keys, nodes, sizes, shared = keys[order], nodes[order], sizes[order], shared[order]
    fresh = np.ones(len(keys), dtype=bool)
    fresh[1:] = (keys[1:] != keys[:-1]) | (nodes[1:] != nodes[:-1])
    keys, nodes, sizes, shared = keys[fresh], nodes[fresh], sizes[fresh], shared[fresh]
    starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]])) if len(keys) else np.zeros(0, np.int64)
    counts = np.diff(np.append(starts, len(keys)))
    number = np.repeat(np.arange(len(starts)), counts)
    smallest = sizes[starts][number] if len(starts) else sizes
    # A subset of `shared` members links sets up to a total size; blocks only suggest a link.
    proven = shared > 0
    fits = np.where(proven, linked(shared.astype(np.int64), sizes.astype(np.int64), smallest.astype(np.int64)), True)
    keys, nodes, sizes, proven, number = keys[fits], nodes[fits], sizes[fits], proven[fits], number[fits]
    counts = np.bincount(number, minlength=len(starts)) if len(starts) else np.zeros(0, np.int64)
    lists = np.zeros(len(starts), dtype=np.uint64)
    np.add.at(lists, number, mix(nodes.view(np.uint64)))
    lists = mix(lists + np.uint64(1))
    _, once = np.unique(lists, return_index=True)
    keep = np.zeros(len(starts), dtype=bool)
    keep[once] = True
    keep &= counts > 1
    rows = keep[number] if len(number) else np.zeros(0, bool)
    return pa.table({"list": lists[number][rows].view(np.int64), "node": nodes[rows], "size": sizes[rows].astype(np.int64), "proven": proven[rows]})


# --- Checking candidates --------------------------------------------------------------

def parity_bits(hashes: np.ndarray) -> bytes:
    """A short outline of a set: bit i tells whether an odd number of members falls on i.

    Two outlines differ in no more bits than the sets differ in members, which rules out
    most candidates without their sets. There are at least twice as many bits as members.
    """
    bits = max(64, 1 << (2 * len(hashes) - 1).bit_length()) if len(hashes) else 64
    odd = np.bincount((hashes & np.uint64(bits - 1)).astype(np.int64), minlength=bits).astype(np.uint8) & 1
    return np.packbits(odd, bitorder="little").tobytes()


def may_be_linked(outline_a: tuple[int, int], size_a: int, outline_b: tuple[int, int], size_b: int) -> bool:
    """Outlines are numbers with their bit counts; the longer one is folded onto the shorter."""
    if 100 * min(size_a, size_b) < PERCENT * max(size_a, size_b):
        return False
    (long, bits), (short, fewer) = (outline_a, outline_b) if outline_a[1] >= outline_b[1] else (outline_b, outline_a)
    while bits > fewer:
        bits //= 2
        long = (long >> bits) ^ (long & ((1 << bits) - 1))
    return (long ^ short).bit_count() <= _most_different(size_a, size_b)


def _outline(content: bytes) -> tuple[int, int]:
    return int.from_bytes(content, "little"), 8 * len(content)


def _pairs_batch(pairs: list[tuple[int, int]], names: list[str]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([p[k] for p in pairs], pa.int64()) for k in (0, 1)], names=names)


def _promising(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The pairs of a leader and a member that their outlines allow."""
    for batch in batches:
        rows = zip(*[batch.column(c).to_pylist() for c in ("leader", "leader_outline", "leader_size", "node", "outline", "size")], strict=True)
        yield _pairs_batch([(a, b) for a, bits_a, size_a, b, bits_b, size_b in rows
                            if may_be_linked(_outline(bits_a), size_a, _outline(bits_b), size_b)], ["leader", "node"])


def _gathered(rows: Iterator[tuple[int, ...]], names: list[str]) -> Iterator[pa.RecordBatch]:
    """Rows of whole numbers in batches of a fair size."""
    while some := list(islice(rows, BATCH_ROWS)):
        yield pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in zip(*some, strict=True)], names=names)


def _blocks(batches: Iterator[pa.RecordBatch], columns: tuple[str, ...]) -> Iterator[tuple[tuple[int, int, int], list[tuple]]]:
    """The members of every block (``list``, ``low``, ``high``), whose rows follow one another."""
    current, members = None, []
    for batch in batches:
        for block, low, high, *member in zip(*[batch.column(c).to_pylist() for c in ("list", "low", "high", *columns)], strict=True):
            if (block, low, high) != current:
                if members:
                    yield current, members
                current, members = (block, low, high), []
            members.append(tuple(member))
    if members:
        yield current, members


def _partners(block: tuple[int, int, int], members: list[tuple]) -> Iterator[tuple[int, int]]:
    """Every two members (by place) that this block has to compare: of one part, or of two different ones."""
    _, low, high = block
    first = [i for i, m in enumerate(members) if m[0] == low]
    second = first if low == high else [i for i, m in enumerate(members) if m[0] == high]
    return ((i, j) for at, i in enumerate(first) for j in (second[at + 1 :] if low == high else second))


def _hopeful_of(block: tuple[int, int, int], members: list[tuple]) -> list[tuple[int, ...]]:
    outlines = [_outline(m[4]) for m in members]
    hopeful = [False] * len(members)
    for i, j in _partners(block, members):
        if not (hopeful[i] and hopeful[j]) and members[i][2] != members[j][2] and may_be_linked(
                outlines[i], members[i][3], outlines[j], members[j][3]):
            hopeful[i] = hopeful[j] = True
    found = [m for m, h in zip(members, hopeful, strict=True) if h]
    nodes = np.array([m[1] for m in found], dtype=np.int64).view(np.uint64)
    name = int(mix(np.array([mix(nodes).sum(dtype=np.uint64)], dtype=np.uint64)).view(np.int64)[0])
    _, low, high = block
    return [(name, 0, int(low != high), int(m[0] != low), m[1], m[2]) for m in found]


def _hopeful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of each block that may be linked to one of another class, going by their outlines.

    ``list`` becomes a hash of these members and parts become 0 and 1, so that blocks with
    the same members are one.
    """
    blocks = _blocks(batches, ("part", "node", "component", "size", "outline"))
    rows = (row for block, members in blocks for row in _hopeful_of(block, members))
    yield from _gathered(rows, ["list", "low", "high", "part", "node", "component"])


def _connections(block: tuple[int, int, int], members: list[tuple]) -> Iterator[tuple[int, int]]:
    sets = [np.frombuffer(m[3], dtype=np.uint64) for m in members]
    outlines = [_outline(parity_bits(s)) for s in sets]
    above = {m[2]: m[2] for m in members}

    def top(component: int) -> int:
        while above[component] != component:
            above[component] = component = above[above[component]]
        return component

    for i, j in _partners(block, members):
        a, b = top(members[i][2]), top(members[j][2])
        if a != b and may_be_linked(outlines[i], len(sets[i]), outlines[j], len(sets[j])) and linked(
                _common(sets[i], sets[j]), len(sets[i]), len(sets[j])):
            above[a] = b
            yield members[i][1], members[j][1]


def _connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links between members of each block that connect two classes: fewer than the block has members.

    Classes are united as links are found, so no pair within a class is compared.
    """
    blocks = _blocks(batches, ("part", "node", "component", "members"))
    yield from _gathered((link for block, members in blocks for link in _connections(block, members)), ["a", "b"])


def _common(one: np.ndarray, other: np.ndarray) -> int:
    """How many members two sorted sets share."""
    at = np.minimum(np.searchsorted(one, other), len(one) - 1)
    return int((one[at] == other).sum())


def _packed_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The set of each row whose text has the wanted one; other texts under a repeated ``doc_id`` drop out."""
    for rows, data, bounds in chunks(batches, "text"):
        found = [(node, members.tobytes()) for node, members in zip(rows.column("node").to_pylist(), shingle_sets(data, bounds), strict=True)
                 if len(members) and set_node(members) == node]
        yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in found], pa.int64()), pa.array([f[1] for f in found], pa.binary())],
                                         names=["node", "members"])


def _check_against_leader(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by leader, its own set first: yield the pairs that are linked."""
    group, leading = None, np.zeros(0, np.uint64)
    for batch in batches:
        found = []
        for leader, part, node, members in zip(*[batch.column(c).to_pylist() for c in ("leader", "part", "node", "members")], strict=True):
            own = np.frombuffer(members, dtype=np.uint64)
            if (leader, part) != group:
                group, leading = (leader, part), own
                continue
            if linked(_common(leading, own), len(own), len(leading)):
                found.append((leader, node))
        yield _pairs_batch(found, ["a", "b"])


def _sets_of(nodes: DataFrame, texts: DataFrame, holders: DataFrame) -> DataFrame:
    """The packed set (``members``) of every wanted ``node``.

    ``holders`` names a document for every node; sets are made from its text again, which
    moves less than keeping all of them.
    """
    wanted = cut_lineage(holders.select("node", "doc_id").join(nodes.select("node").distinct(), "node"))
    if wanted.count() <= BROADCAST_ROWS:  # 16 bytes a row; more are joined by a shuffle of the texts
        wanted = F.broadcast(wanted)
    return cut_lineage(texts.join(wanted, "doc_id").select("node", "text").mapInArrow(_packed_sets, "node long, members binary"))


def _linked_pairs(pairs: DataFrame, texts: DataFrame, holders: DataFrame) -> DataFrame:
    """Those of the pairs (``leader``, ``node``) whose sets are alike enough, as links ``a``, ``b``.

    A leader of many is copied to several tasks.
    """
    pairs = cut_lineage(pairs.distinct())
    counts = pairs.groupBy("leader").agg(F.ceil(F.count("*") / MEMBERS_PER_TASK).alias("parts"))
    dealt = cut_lineage(pairs.join(counts, "leader").select("leader", "node", F.pmod(F.xxhash64("node"), "parts").alias("part")))
    sets = _sets_of(dealt.select("node").union(dealt.select("leader")), texts, holders)
    heads = dealt.select("leader", "part").distinct().withColumn("node", F.col("leader"))
    both = heads.withColumn("member", F.lit(0)).unionByName(dealt.withColumn("member", F.lit(1)))
    return both.join(sets, "node").repartition("leader", "part").sortWithinPartitions("leader", "part", "member").select(
        "leader", "part", "node", "members").mapInArrow(_check_against_leader, "a long, b long")


def _links_within_lists(lists: DataFrame, outlines: DataFrame, texts: DataFrame, holders: DataFrame) -> DataFrame:
    """Links ``a``, ``b`` that connect the classes that meet in ``lists`` (``list``, ``node``, ``component``, ``size``, ``parts``).

    Long lists are cut into parts, and every two parts meet in a task of their own. Sets
    travel only for members that their outlines leave a partner.
    """
    block = ["list", "low", "high"]
    dealt = lists.withColumn("part", F.pmod(F.xxhash64("node"), F.col("parts"))).withColumn(
        "other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("parts") - 1)))
    hopeful = dealt.join(outlines, "node").select(
        "list", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "part", "node", "component", "size",
        "outline").repartition(*block).sortWithinPartitions(*block).mapInArrow(
        _hopeful, "list long, low long, high long, part long, node long, component long")
    hopeful = cut_lineage(hopeful.distinct())
    return hopeful.join(_sets_of(hopeful, texts, holders), "node").select(*block, "part", "node", "component", "members").repartition(
        *block).sortWithinPartitions(*block, "node").mapInArrow(_connect, "a long, b long")


def _component_of(nodes: DataFrame, links: DataFrame) -> DataFrame:
    return nodes.join(components(links), "node", "left").withColumn("component", F.coalesce("component", "node"))


def similar_sets(docs: DataFrame) -> DataFrame:
    """Every document's set: ``node`` (equal for equal sets; null without words), ``n_shingles`` and ``outline``."""
    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, data, bounds in chunks(batches, "text"):
            sets = shingle_sets(data, bounds)
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([set_node(s) if len(s) else None for s in sets], pa.int64()),
                 pa.array([len(s) for s in sets], pa.int64()), pa.array([parity_bits(s) for s in sets], pa.binary())],
                names=["doc_id", "node", "n_shingles", "outline"])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        measured, "doc_id long, node long, n_shingles long, outline binary")


def similarity_classes(docs: DataFrame) -> DataFrame:
    """Classes of documents connected by links of at least 80 % common shingles.

    Returns ``doc_id``, ``n_shingles`` and ``component_id``, the smallest ``doc_id`` of the
    class. A document with fewer than five words is one shingle. One without words, or with
    a null text, has none and is a class of its own. Repeated rows are kept. Further
    columns are ignored.

    The members of each list are checked against one of them first. Lists whose members are
    still in different classes are then searched for links that connect two classes; no
    pair within a class is looked at, and a list gives fewer links than it has members.
    """
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    volume = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    entries = texts.select("text").mapInArrow(
        partial(_list_entries, buckets=max(1, ceil(volume / BUCKET_BYTES))),
        "bucket long, keys binary, nodes binary, sizes binary, shared binary")
    lists = cut_lineage(entries.groupBy("bucket").applyInArrow(
        _shared_lists, "list long, node long, size long, proven boolean").distinct())

    measured = cut_lineage(similar_sets(texts))
    holders = measured.filter("node is not null").groupBy("node").agg(F.min("doc_id").alias("doc_id"))
    nodes = cut_lineage(lists.select("node").distinct())
    outlines = cut_lineage(measured.select("node", "outline").join(nodes, "node").dropDuplicates(["node"]))

    # A subset list needs no check: its members are linked to the smallest one.
    proven = lists.filter("proven")
    links = cut_lineage(proven.join(proven.groupBy("list").agg(F.min("node").alias("a")), "list").select(
        "a", F.col("node").alias("b")).filter("a <> b").distinct())
    open_lists = lists.filter("not proven").select("list", "node", "size")
    for turn in range(LEADERS + 1):
        placed = open_lists.join(_component_of(nodes, links), "node")
        spans = placed.groupBy("list").agg(F.min("component").alias("least"), F.max("component").alias("most"),
                                           F.ceil(F.greatest(F.count("*") / MEMBERS_PER_TASK, F.sum("size") / SHINGLES_PER_TASK)).alias("parts")
                                           ).filter("least < most")
        split = cut_lineage(placed.join(spans.select("list", "parts"), "list"))
        open_lists = split.select("list", "node", "size")
        if turn < LEADERS:
            heads = split.groupBy("list").agg(F.min_by(
                F.struct("node", "component", "size"), F.struct(F.xxhash64(F.lit(turn), "node"), "node")).alias("head"))
            pairs = split.join(heads, "list").filter("component <> head.component").select(
                F.col("head.node").alias("leader"), F.col("head.size").alias("leader_size"), "node", "size").distinct()
            drawn = pairs.join(outlines, "node").join(
                outlines.select(F.col("node").alias("leader"), F.col("outline").alias("leader_outline")), "leader")
            found = _linked_pairs(drawn.mapInArrow(_promising, "leader long, node long"), texts, holders)
        else:
            found = _links_within_lists(split, outlines, texts, holders)
        links = cut_lineage(links.union(found))

    classes = _component_of(nodes, links).join(holders, "node")
    smallest = classes.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    named = classes.join(smallest, "component").select("node", "component_id")
    classed = holders.join(named, "node", "left").select("node", F.coalesce("component_id", "doc_id").alias("component_id"))
    return measured.join(classed, "node", "left").select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def keep_one_of_each_class(docs: DataFrame) -> DataFrame:
    """The document with the smallest ``doc_id`` of every class, all columns kept.

    Documents without words stay. Rows that share a ``doc_id`` stay or go together, but of
    rows with equal text only one stays.
    """
    keepers = similarity_classes(docs).filter(F.col("component_id").eqNullSafe(F.col("doc_id"))).select(
        F.col("doc_id").alias("kept_id")).distinct()
    rows = docs.select(F.struct(*docs.columns).alias("row"), F.col("doc_id").cast("long").alias("own_id"), F.xxhash64("text").alias("text_key"))
    kept = rows.join(keepers, F.col("own_id").eqNullSafe(F.col("kept_id")), "left_semi")
    return kept.dropDuplicates(["own_id", "text_key"]).select("row.*")
