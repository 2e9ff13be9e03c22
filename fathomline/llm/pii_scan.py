"""Find personal data in texts: fixed patterns, and boosted trees for less certain forms.

Generous generators propose overlapping spans: a number is proposed with and without the figures beside it. Trees judge each by its form and
by the text around it, and spans whose calibrated chance passes the threshold are
reported, best first, as far as they do not overlap.
"""

from __future__ import annotations

import re
from collections import deque
from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .boosted_trees import BoostedTrees
from .buffers import chunks
from .pii_examples import labelled_spans
from .spans import Span, apart_from, digest, listed, masked

KINDS = ("email", "ip", "card", "phone")
_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match can only begin where a run of digits does, which saves trying every digit of a long one.
_IP = re.compile(r"(?<![0-9])[0-9]+(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[\x20-]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][\x20().0-9-]+[0-9]")
_NOT_DIGIT = re.compile(r"[^0-9]")

# Proposals for the trees: figures in groups, addresses spelled out, codes that open with letters.
_GROUP = re.compile(r"[0-9]+")
_BETWEEN_GROUPS = re.compile(r"\)?[\x20./:-]{1,2}\(?")
MOST_GROUPS = 8
GROUP_DIGITS, SPAN_DIGITS = 7, range(7, 21)
_SPELLED = [re.compile(p) for p in (
    r"[A-Za-z0-9._%+-]{2,40}\x20?[(\[]at[)\]]\x20?[A-Za-z0-9-]{2,40}(?:\x20?(?:\.|\x20dot\x20)\x20?[A-Za-z]{2,10})",
    r"[A-Za-z0-9._%+-]{2,40}\x20at\x20[A-Za-z0-9-]{2,40}\x20dot\x20[A-Za-z]{2,10}",
)]
_CODES = [re.compile(p) for p in (
    r"\b[A-Za-z]{1,2}[0-9]{2}(?:\x20?[A-Za-z0-9]{4}){2,7}(?:\x20?[A-Za-z0-9]{1,4})?\b",
    r"\b[A-Za-z][0-9]{8}\b",
    r"\b[0-9a-f]{1,4}(?::{1,2}[0-9a-f]{1,4}){3,7}\b",
)]
_FIGURE = re.compile(r"[0-9]")
# A figure that goes on beyond a span, perhaps after a separator.
_FIGURE_BEFORE = re.compile(r"[0-9]\)?[\x20./:-]{0,2}\(?$")
_FIGURE_AFTER = re.compile(r"\)?[\x20./:-]{0,2}\(?[0-9]")
_HINTS = ("phone", "call", "tel", "fax", "mobile", "mail", "write", "ssn", "security", "iban", "account", "address", "born", "passport", "number", "no.")
CONTEXT = 30
# Spans judged at a time.
JUDGED = 1 << 14
TRAINING_TEXTS = 6_000
PRECISION = 0.99


def passes_luhn(digits: str) -> bool:
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(sum(divmod(2 * n, 10)) for n in numbers[1::2])) % 10 == 0


def _is_byte(digits: str) -> bool:
    value = digits.lstrip("0") or "0"
    return len(value) <= 3 and int(value) <= 255


def _emails(text: str) -> Iterator[tuple[int, int]]:
    done, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > done and text[start - 1] in _LOCAL:
            start -= 1
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            done = domain.end()
            yield start, done
        at = text.find("@", max(at + 1, done))


def pattern_spans(text: str) -> list[Span]:
    """Personal data of a fixed form, by kind as in ``KINDS`` and then by start."""
    found: list[Span] = [("email", *span) for span in _emails(text)]
    found += [("ip", *m.span()) for m in _IP.finditer(text) if all(_is_byte(p) for p in m.group().split("."))]
    for m in _CARD.finditer(text):
        if m.end() - m.start() >= 13:
            digits = _NOT_DIGIT.sub("", m.group())
            if 13 <= len(digits) <= 19 and passes_luhn(digits):
                found.append(("card", *m.span()))
    if "+" in text:
        found += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= len(_NOT_DIGIT.sub("", m.group())) <= 15]
    return found


def _grouped_figures(text: str) -> Iterator[tuple[int, int]]:
    """From every group of digits on, a span for each number of groups that may belong together."""
    near: deque[tuple[int, int, int]] = deque()  # starts of spans that may go on: start, groups, digits

    end = 0
    for group in _GROUP.finditer(text):
        start, digits = group.start(), group.end() - group.start()
        if digits > GROUP_DIGITS or (near and not _BETWEEN_GROUPS.fullmatch(text, end, start)):
            near.clear()
        end = group.end()
        if digits > GROUP_DIGITS:
            continue
        near = deque((first, groups + 1, total + digits) for first, groups, total in near
                     if groups < MOST_GROUPS and total + digits < SPAN_DIGITS.stop)
        yield from ((first, end) for first, _, total in near if total in SPAN_DIGITS)
        if 2 <= digits <= 5:
            near.append((start - (text[start - 1 : start] == "(" and text[end : end + 1] == ")"), 1, digits))


def proposals(text: str) -> Iterator[tuple[int, int]]:
    """Spans that might be personal data; many overlap."""
    useful = _SPELLED if "(at)" in text or "[at]" in text or "\x20dot\x20" in text else []
    if _FIGURE.search(text):
        yield from _grouped_figures(text)
        useful = useful + _CODES
    yield from (m.span() for generator in useful for m in generator.finditer(text) if m.end() - m.start() >= 7)


def features(text: str, start: int, end: int) -> list[float]:
    """Form and surroundings of a span as numbers."""
    span, before, after = text[start:end], text[max(0, start - CONTEXT) : start].lower(), text[end : end + CONTEXT].lower()
    digits = sum("0" <= c <= "9" for c in span)
    groups = [len(g) for g in re.findall(r"[0-9]+", span)]
    return [
        len(span), digits, sum(c.isalpha() for c in span), len(groups), *(groups + [0] * 4)[:4], groups[-1] if groups else 0,
        *[span.count(c) for c in " -./:("], "at" in span.lower(), "dot" in span.lower(), span[:1].isalpha(), span[:1] == "0",
        before[-1:].isalnum(), after[:1].isalnum(), bool(_FIGURE_BEFORE.search(before)), bool(_FIGURE_AFTER.match(after)), *[float(hint in before) for hint in _HINTS],
    ]


class PersonalDataModel:
    """Boosted trees with the lowest threshold that keeps false reports rare on spans held back."""

    def fit(self, spans: list[tuple[str, int, int, bool]], precision: float = PRECISION) -> PersonalDataModel:
        held = len(spans) // 5
        table = np.array([features(*s[:3]) for s in spans], dtype=float)
        truth = np.array([s[3] for s in spans])
        self.trees = BoostedTrees().fit(table[held:], truth[held:])
        chance = self.trees.chance(table[:held])
        order = np.argsort(-chance, kind="stable")
        right = np.cumsum(truth[:held][order]) / np.arange(1, held + 1)
        good = np.flatnonzero(right >= precision)
        self.threshold = max(0.5, float(chance[order[good[-1]]])) if len(good) else 1.0
        return self

    def chance(self, spans: list[tuple[str, int, int]]) -> np.ndarray:
        return self.trees.chance(np.array([features(*s) for s in spans], dtype=float)) if spans else np.zeros(0)


def labelled_proposals(texts: list[tuple[str, int, int, bool]]) -> list[tuple[str, int, int, bool]]:
    """The labelled spans and all proposals in their texts: only those with the bounds of personal data are right."""
    return [(text, *span, personal and span == (start, end))
            for text, start, end, personal in texts for span in sorted({(start, end), *proposals(text)})]


def trained_model() -> PersonalDataModel:
    return PersonalDataModel().fit(labelled_proposals(labelled_spans(TRAINING_TEXTS, seed=8)))


def find_personal_data(texts: list[str], model: PersonalDataModel) -> list[tuple[list[Span], list[Span]]]:
    """For every text, the spans of fixed patterns and those that the trees add (kind ``learned``)."""
    fixed = [pattern_spans(text) for text in texts]
    added: list[list[tuple[float, Span]]] = [[] for _ in texts]
    for some in batched(((row, text, *span) for row, text in enumerate(texts) for span in proposals(text)), JUDGED):
        for (row, _, start, end), chance in zip(some, model.chance([f[1:] for f in some]), strict=True):
            if chance >= model.threshold:
                added[row].append((float(chance), ("learned", start, end)))
    return [(own, apart_from(more, own)) for own, more in zip(fixed, added, strict=True)]


def _reported(batches: Iterator[pa.RecordBatch], model: PersonalDataModel) -> Iterator[pa.RecordBatch]:
    order = lambda span: ((*KINDS, "learned").index(span[0]), span[1])
    for rows, _, _ in chunks(batches, "text"):
        found = find_personal_data([text or "" for text in rows.column("text").to_pylist()], model)
        count = lambda kind: pa.array([sum(s[0] == kind for s in own) for own, _ in found], pa.int64())
        yield pa.RecordBatch.from_arrays(
            [rows.column("doc_id"), *[count(kind) for kind in KINDS], pa.array([digest(own) for own, _ in found]),
             pa.array([listed(sorted(own + more, key=order)) for own, more in found])],
            names=["doc_id", *[f"n_{kind}" for kind in KINDS], "base_sha256", "spans"])


def scan_personal_data(docs: DataFrame, model: PersonalDataModel | None = None) -> DataFrame:
    """Personal data in every document: counts of the fixed patterns, their check sum, and all spans.

    A null text counts as empty. Columns other than ``doc_id`` and ``text`` are ignored.
    """
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(
        partial(_reported, model=model or trained_model()),
        "doc_id long, n_email long, n_ip long, n_card long, n_phone long, base_sha256 string, spans string")


def redact(text: str, model: PersonalDataModel) -> str:
    """The text with every finding replaced by its kind in brackets."""
    [(own, more)] = find_personal_data([text], model)
    return masked(text, own + more)
