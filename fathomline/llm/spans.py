"""Spans found in texts: how they are listed, digested and cut out."""

from __future__ import annotations

import hashlib
from bisect import bisect_left
from collections.abc import Iterable

# (kind, start, end) in characters, end exclusive.
Span = tuple[str, int, int]


def listed(spans: Iterable[Span]) -> str:
    """``kind:start:end`` of every span, joined by commas."""
    return ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)


def digest(spans: Iterable[Span]) -> str:
    return hashlib.sha256(listed(spans).encode()).hexdigest()


def apart_from(found: Iterable[tuple[float, Span]], taken: Iterable[Span]) -> list[Span]:
    """Scored spans, best first, that overlap neither each other nor the ``taken`` ones."""
    # Busy stretches lie apart, in order, so only the last one that starts before a span's end can overlap it.
    starts: list[int] = []
    ends: list[int] = []
    for start, end in sorted((start, end) for _, start, end in taken):
        if ends and start <= ends[-1]:
            ends[-1] = max(ends[-1], end)
        else:
            starts.append(start)
            ends.append(end)
    kept: list[Span] = []
    for _, span in sorted(found, key=lambda f: (-f[0], f[1])):
        place = bisect_left(starts, span[2])
        if not place or ends[place - 1] <= span[1]:
            starts.insert(place, span[1])
            ends.insert(place, span[2])
            kept.append(span)
    return kept


def masked(text: str, spans: Iterable[Span]) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(spans, key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])
