"""Find credentials in texts: fixed patterns, and a small convolutional network for the rest.

The network reads the characters of a candidate and its surroundings. It is trained on
labelled findings; its threshold is the highest that still finds the demanded part of
the secrets in findings held back from training.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .buffers import chunks
from .secret_examples import labelled_findings
from .spans import Span, apart_from, digest, listed, masked

KINDS = ("assign", "access", "hex")
_ASSIGN = re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""")
_ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
_HEX = re.compile(r"[0-9a-f]{16,}")
_CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-][A-Za-z0-9+/_.=-]{14,}[A-Za-z0-9+/_=-]")

CONTEXT = 24
# Long findings are read in pieces of this many characters, and so many characters at a time, padding included.
PIECE = 512
BATCH_CHARACTERS = 1 << 15
TRAINING_FINDINGS = 4_000
RECALL = 0.95


def pattern_spans(text: str) -> list[Span]:
    """Secrets of a fixed form, by start and then by kind as in ``KINDS``."""
    found: list[tuple[int, int, int]] = []
    if ":" in text or "=" in text:
        found += [(m.start(), 0, m.end()) for m in _ASSIGN.finditer(text) if m.end(1) - m.start(1) >= 12]
    if "AKIA" in text:
        found += [(m.start(), 1, m.end()) for m in _ACCESS.finditer(text)]
    found += [(m.start(), 2, m.end()) for m in _HEX.finditer(text)]
    return [(KINDS[kind], start, end) for start, kind, end in sorted(found)]


def candidates(text: str) -> list[tuple[int, int]]:
    """Runs of 16 or more characters that credentials are made of."""
    return [m.span() for m in _CANDIDATE.finditer(text)]


class SecretNetwork:
    """Characters to vectors, one convolution, the strongest and the mean response, one score."""

    WIDTH, VECTOR, FILTERS = 5, 8, 24

    def __init__(self, seed: int = 4):
        rng = np.random.default_rng(seed)
        self.letters = rng.normal(0, 0.5, (130, self.VECTOR))
        self.filters = rng.normal(0, 0.2, (self.WIDTH * (self.VECTOR + 1), self.FILTERS))
        self.bias = np.zeros(self.FILTERS)
        self.weights = rng.normal(0, 0.2, 2 * self.FILTERS)
        self.offset = np.zeros(1)
        self.threshold = 0.5

    def _parameters(self) -> list[np.ndarray]:
        return [self.letters, self.filters, self.bias, self.weights, self.offset]

    @staticmethod
    def pieces(finding: tuple[str, int, int]) -> list[tuple[str, int, int, int]]:
        """A finding with its surroundings in pieces: characters, windows that start there, and where the finding lies."""
        text, start, end = finding
        first, last = max(0, start - CONTEXT), min(len(text), end + CONTEXT)
        return [(text[at : min(at + PIECE + SecretNetwork.WIDTH - 1, last)], min(PIECE, last - at), start - at, end - at)
                for at in range(first, last, PIECE)]

    @staticmethod
    def read(pieces: list[tuple[str, int, int, int]]) -> tuple[np.ndarray, np.ndarray]:
        """Character numbers (0: none, 129: beyond ASCII) and which belong to the finding."""
        room = max(p[1] for p in pieces) + SecretNetwork.WIDTH - 1
        letters, inside = np.zeros((len(pieces), room), dtype=np.int64), np.zeros((len(pieces), room))
        for row, (text, _, start, end) in enumerate(pieces):
            codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
            letters[row, : len(codes)] = np.minimum(codes, 128) + 1
            inside[row, max(start, 0) : max(end, 0)] = 1
        return letters, inside

    def _respond(self, letters: np.ndarray, inside: np.ndarray):
        """Windows of characters, the filters' responses to them, and how many windows start at a character."""
        seen = np.concatenate([self.letters[letters], inside[:, :, None]], axis=2)
        windows = np.lib.stride_tricks.sliding_window_view(seen, self.WIDTH, axis=1).transpose(0, 1, 3, 2)
        windows = windows.reshape(len(letters), -1, self.WIDTH * (self.VECTOR + 1))
        real = (letters[:, : windows.shape[1]] > 0)[:, :, None]
        return windows, np.maximum(windows @ self.filters + self.bias, 0) * real, real.sum(axis=1)

    def _judge(self, strongest: np.ndarray, total: np.ndarray, count: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.concatenate([strongest, total / count], axis=1)
        return pooled, 1 / (1 + np.exp(-np.clip(pooled @ self.weights + self.offset, -30, 30)))

    def _gradients(self, letters: np.ndarray, inside: np.ndarray, truth: np.ndarray) -> list[np.ndarray]:
        windows, response, count = self._respond(letters, inside)
        pooled, score = self._judge(response.max(axis=1), response.sum(axis=1), count)
        error = (score - truth) / len(truth)
        to_pool = error[:, None] * self.weights
        to_response = np.repeat((to_pool[:, self.FILTERS :] / count)[:, None, :], response.shape[1], axis=1)
        rows, filters = np.indices((len(letters), self.FILTERS))
        to_response[rows, response.argmax(axis=1), filters] += to_pool[:, : self.FILTERS]
        to_response *= response > 0
        to_windows = (to_response @ self.filters.T).reshape(len(letters), -1, self.WIDTH, self.VECTOR + 1)
        to_letters = np.zeros_like(self.letters)
        for k in range(self.WIDTH):
            np.add.at(to_letters, letters[:, k : k + to_windows.shape[1]], to_windows[:, :, k, : self.VECTOR])
        return [to_letters, np.einsum("blw,blf->wf", windows, to_response, optimize=True), to_response.sum(axis=(0, 1)),
                pooled.T @ error, np.array([error.sum()])]

    def fit(self, findings: list[tuple[str, int, int, bool]], recall: float = RECALL, passes: int = 8, seed: int = 5) -> SecretNetwork:
        """Train by Adam on four fifths of the findings, the first piece of each; set the threshold on the others."""
        rng = np.random.default_rng(seed)
        held = len(findings) // 5
        learned, checked = findings[held:], findings[:held]
        letters, inside = self.read([self.pieces(f[:3])[0] for f in learned])
        truth = np.array([f[3] for f in learned], dtype=float)
        means, squares, step = [np.zeros_like(p) for p in self._parameters()], [np.zeros_like(p) for p in self._parameters()], 0
        for _ in range(passes):
            for rows in np.array_split(rng.permutation(len(truth)), max(1, len(truth) // 64)):
                step += 1
                for k, (value, slope) in enumerate(zip(self._parameters(), self._gradients(letters[rows], inside[rows], truth[rows]), strict=True)):
                    means[k] += 0.1 * (slope - means[k])
                    squares[k] += 0.001 * (slope**2 - squares[k])
                    value -= 0.01 * (means[k] / (1 - 0.9**step)) / (np.sqrt(squares[k] / (1 - 0.999**step)) + 1e-8)
        scores = self.score([f[:3] for f in checked])
        secret = np.array([f[3] for f in checked])
        self.threshold = float(np.quantile(scores[secret], 1 - recall, method="lower"))
        return self

    def score(self, findings: list[tuple[str, int, int]]) -> np.ndarray:
        """The chance that each finding is a secret, however long it is: responses are pooled over all its pieces."""
        strongest, total = np.zeros((len(findings), self.FILTERS)), np.zeros((len(findings), self.FILTERS))
        count = np.zeros((len(findings), 1))

        def pool(batch: list[tuple[int, tuple[str, int, int, int]]]) -> None:
            rows = np.array([row for row, _ in batch])
            _, response, windows = self._respond(*self.read([piece for _, piece in batch]))
            np.maximum.at(strongest, rows, response.max(axis=1))
            np.add.at(total, rows, response.sum(axis=1))
            np.add.at(count, rows, windows)

        batch, longest = [], 0
        for row in sorted(range(len(findings)), key=lambda i: findings[i][2] - findings[i][1]):
            for piece in self.pieces(findings[row]):
                longest = max(longest, piece[1])
                if batch and (len(batch) + 1) * longest > BATCH_CHARACTERS:
                    pool(batch)
                    batch, longest = [], piece[1]
                batch.append((row, piece))
        if batch:
            pool(batch)
        return self._judge(strongest, total, count)[1]


def trained_network() -> SecretNetwork:
    return SecretNetwork().fit(labelled_findings(TRAINING_FINDINGS, seed=6))


def find_secrets(texts: list[str], network: SecretNetwork) -> list[tuple[list[Span], list[Span]]]:
    """For every text, the spans of fixed patterns and those that the network adds (kind ``learned``)."""
    fixed = [pattern_spans(text) for text in texts]
    open_to = [(row, text, start, end) for row, text in enumerate(texts) for start, end in candidates(text)]
    scores = network.score([f[1:] for f in open_to]) if open_to else []
    added: list[list[tuple[float, Span]]] = [[] for _ in texts]
    for (row, _, start, end), score in zip(open_to, scores, strict=True):
        if score >= network.threshold:
            added[row].append((float(score), ("learned", start, end)))
    return [(own, apart_from(more, own)) for own, more in zip(fixed, added, strict=True)]


def _texts(rows: pa.RecordBatch) -> list[str]:
    return [text or "" for text in rows.column("text").to_pylist()]


def _reported(batches: Iterator[pa.RecordBatch], network: SecretNetwork) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in chunks(batches, "text"):
        found = find_secrets(_texts(rows), network)
        count = lambda kind: pa.array([sum(s[0] == kind for s in own) for own, _ in found], pa.int64())
        order = lambda s: (s[1], (*KINDS, "learned").index(s[0]))
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), *[count(kind) for kind in KINDS], pa.array([digest(own) for own, _ in found]),
             pa.array([listed(sorted(own + more, key=order)) for own, more in found])],
            names=["doc_id", "n_assign", "n_access", "n_hex", "base_sha256", "spans"])


def scan_secrets(docs: DataFrame, network: SecretNetwork | None = None) -> DataFrame:
    """Secrets in every document: counts of the fixed patterns, their check sum, and all spans.

    A null text counts as empty. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_reported, network=network or trained_network()),
        "doc_id long, n_assign long, n_access long, n_hex long, base_sha256 string, spans string")


def _masked(batches: Iterator[pa.RecordBatch], network: SecretNetwork) -> Iterator[pa.RecordBatch]:
    for rows, _, _ in chunks(batches, "text"):
        texts = rows.column("text").to_pylist()
        found = find_secrets([text or "" for text in texts], network)
        clean = [text if text is None else masked(text, own + more) for text, (own, more) in zip(texts, found, strict=True)]
        yield rows.set_column(rows.schema.get_field_index("text"), "text", pa.array(clean, pa.string()))


def mask_secrets(docs: DataFrame, network: SecretNetwork | None = None) -> DataFrame:
    """The documents, all columns kept, with every secret in ``text`` replaced by its kind in brackets.

    A null text stays null and an empty one empty. Texts are read whole, whatever their length.
    """
    return docs.mapInArrow(partial(_masked, network=network or trained_network()), docs.schema)
