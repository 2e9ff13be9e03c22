"""SimHash groups against a plain version that compares all pairs."""

import random

import pytest
import xxhash

from fathomline.llm import simhash


def plain_fingerprint(text):
    words, word = [], ""
    for c in (text or "") + " ":
        if c in " \t\n\x0b\f\r":
            words, word = words + [word] * bool(word), ""
        else:
            word += chr(ord(c) + 32) if "A" <= c <= "Z" else c
    shingles = [" ".join(words[i : i + 3]) for i in range(len(words) - 2)] or [" ".join(words)] * bool(words)
    hashes = [xxhash.xxh64(s.encode(), seed=42).intdigest() for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_classes(prints, radius):
    """``prints``: (doc_id, fingerprint). The smallest id that links lead to, for each."""
    ids = [doc_id for doc_id, _ in prints]
    changed = True
    while changed:
        changed = False
        for i, (_, a) in enumerate(prints):
            low = min(ids[j] for j, (_, b) in enumerate(prints) if (a ^ b).bit_count() <= radius)
            if low < ids[i]:
                ids[i], changed = low, True
    return ids


@pytest.mark.parametrize("text", [None, "", " \n", "One", "one TWO", "Ä Öl à b\x0bc\td", "a b c " * 70, "É x y z"])
def test_fingerprint_of_one_text(text):
    assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_fingerprint_does_not_depend_on_blocks(monkeypatch):
    text = " ".join(str(i * i) for i in range(1_000))
    whole = simhash.fingerprint(text)
    monkeypatch.setattr(simhash, "_HASHES_AT_ONCE", 7)
    assert simhash.fingerprint(text) == whole == plain_fingerprint(text)


def test_classes_of_documents(odd_docs, odd_rows, no_docs):
    rows = [r for r in odd_rows if r[1] is None or len(r[1]) < 20_000]
    prints = [(r[0], plain_fingerprint(r[1])) for r in rows]
    found = simhash.fingerprint_classes(odd_docs.filter("text is null or length(text) < 20000")).collect()
    expected = [(i, f"{p:016x}", c) for (i, p), c in zip(prints, plain_classes(prints, 2), strict=True)]
    assert sorted(map(tuple, found)) == sorted(expected)
    assert simhash.fingerprint_classes(no_docs).count() == 0


@pytest.mark.parametrize(("radius", "part_rows"), [(2, 8), (2, 4096), (3, 16), (0, 8)])
def test_links_of_close_fingerprints(spark, monkeypatch, radius, part_rows):
    """Chains and a dense group of fingerprints give the classes of all pairs, and no more links than members need."""
    monkeypatch.setattr(simhash, "PART_ROWS", part_rows)
    rng = random.Random(radius)
    values = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for value in list(values)[:20]:
        for _ in range(6):
            value ^= 1 << rng.randrange(64) | 1 << rng.randrange(64)
            values.add(value)
    centre = rng.getrandbits(64)
    values |= {centre} | {centre ^ 1 << bit for bit in range(64)}
    values = sorted(values)
    links = simhash.near_fingerprints(spark.createDataFrame([(v - 2**64 if v >> 63 else v,) for v in values], "print long"), radius).collect()
    groups = {v: {v} for v in values}
    for a, b in ((a % 2**64, b % 2**64) for a, b in links):
        assert (a ^ b).bit_count() <= radius
        merged = groups[a] | groups[b]
        groups.update(dict.fromkeys(merged, merged))
    place = {v: i for i, v in enumerate(values)}
    assert [min(place[w] for w in groups[v]) for v in values] == plain_classes(list(enumerate(values)), radius)


def test_a_dense_group_gives_few_links():
    import numpy as np

    close = np.array([1 << bit for bit in range(64)], dtype=np.uint64)
    assert len(simhash.near_pairs(close, close, 2, True)) == 63
