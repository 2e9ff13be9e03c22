"""Count the word pieces of texts without building them.

Words are cut greedily into the longest pieces of a vocabulary. The vocabulary is kept
as a trie. Where no edge goes on, a failure link leads to the node of what remains after
the pieces that are certain by then, and the number of those pieces is stored with the
link. Each word is read once from start to end, all words of a chunk side by side.
"""

from __future__ import annotations

from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buffers import PieceHashes, chunks, mix, words

NOWHERE = -1


class PieceAutomaton:
    """Counts pieces by longest match; a word with a byte that no piece covers is one unknown piece."""

    def __init__(self, pieces: Iterable[bytes]):
        children: list[dict[int, int]] = [{}]
        final = {0: False}
        for piece in pieces:
            node = 0
            for byte in piece:
                step = children[node].get(byte)
                if step is None:
                    step = children[node][byte] = len(children)
                    children.append({})
                node = step
            if node:
                final[node] = True
        self.popped, self.failure = np.zeros(len(children), dtype=np.int64), np.full(len(children), NOWHERE, dtype=np.int64)
        popped, failure = [0] * len(children), [NOWHERE] * len(children)
        waiting = deque([0])
        while waiting:
            parent = waiting.popleft()
            for byte, node in children[parent].items():
                waiting.append(node)
                if final.get(node):
                    popped[node], failure[node] = 1, 0
                    continue
                certain, rest = popped[parent], failure[parent]
                while rest != NOWHERE and byte not in children[rest]:
                    certain, rest = certain + popped[rest], failure[rest]
                if rest != NOWHERE:
                    popped[node], failure[node] = certain, children[rest][byte]
        self.popped[:], self.failure[:] = popped, failure
        edges = sorted((node << 8 | byte, step) for node, steps in enumerate(children) for byte, step in steps.items())
        self.edges = np.array([e for e, _ in edges] + [1 << 62], dtype=np.int64)
        self.targets = np.array([t for _, t in edges] + [NOWHERE], dtype=np.int64)

    def _step(self, nodes: np.ndarray, data: np.ndarray) -> np.ndarray:
        wanted = nodes << 8 | data
        at = np.searchsorted(self.edges, wanted)
        return np.where(self.edges[at] == wanted, self.targets[at], NOWHERE)

    def count(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, opening: bytes = b"") -> np.ndarray:
        """Pieces of each word ``data[start:end]``, read after the bytes of ``opening``."""
        order = np.argsort(starts - ends, kind="stable")  # longest first: the words still running are a prefix
        starts, lengths = starts[order], (ends - starts)[order]
        nodes, counts = np.zeros(len(order), dtype=np.int64), np.zeros(len(order), dtype=np.int64)
        unknown = np.zeros(len(order), dtype=bool)
        longest = int(lengths[0]) if len(order) else 0
        running = np.searchsorted(-lengths, -np.arange(longest), side="left")

        def read(letters: np.ndarray) -> None:
            at = np.flatnonzero(~unknown[: len(letters)])
            while len(at):
                reached = self._step(nodes[at], letters[at])
                stuck = reached == NOWHERE
                nodes[at[~stuck]] = reached[~stuck]
                at = at[stuck]
                counts[at] += self.popped[nodes[at]]
                nodes[at] = self.failure[nodes[at]]
                lost = nodes[at] == NOWHERE
                unknown[at[lost]] = True
                at = at[~lost]

        for byte in opening:
            read(np.full(len(order), byte, dtype=np.int64))
        for k in range(longest):
            read(data[starts[: running[k]] + k].astype(np.int64))
        at = np.flatnonzero(~unknown & (nodes != 0))
        while len(at):
            counts[at] += self.popped[nodes[at]]
            nodes[at] = self.failure[nodes[at]]
            unknown[at[nodes[at] == NOWHERE]] = True
            at = at[nodes[at] > 0]
        counts[unknown] = 1
        found = np.zeros(len(order), dtype=np.int64)
        found[order] = counts
        return found


def _counted(batches: Iterator[pa.RecordBatch], automaton: PieceAutomaton, opening: bytes) -> Iterator[pa.RecordBatch]:
    for rows, data, bounds in chunks(batches, "text"):
        begin, end, firsts = words(data, bounds)
        keys = mix(PieceHashes(data).of(begin, end) + (end - begin).astype(np.uint64))
        _, first, which = np.unique(keys, return_index=True, return_inverse=True)
        pieces = automaton.count(data, begin[first], end[first], opening)[which]
        upto = np.concatenate([[0], np.cumsum(pieces)])
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), pa.array(np.diff(firsts).astype(np.int64)), pa.array(np.diff(upto[firsts]).astype(np.int64))],
            names=["doc_id", "n_words", "n_pieces"])


def count_pieces(docs: DataFrame, pieces: Iterable[bytes], opening: bytes = b" ") -> DataFrame:
    """Words and word pieces of every document.

    ``opening`` is what the vocabulary puts before the first piece of a word (a blank in
    byte-level vocabularies). A null text has no words. Columns other than ``doc_id`` and
    ``text`` are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_counted, automaton=PieceAutomaton(pieces), opening=opening), "doc_id long, n_words long, n_pieces long")
