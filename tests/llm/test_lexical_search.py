"""Ranked search against a plain version that scores every document for every item."""

import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from fathomline.llm import lexical_search
from fathomline.llm.lexical_search import Items, rank_documents


def terms_of(text):
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lower)


def plain_ranks(docs, items, best):
    counted = [(doc_id, Counter(terms_of(text))) for doc_id, text in docs]
    documents, total = sum(bool(c) for _, c in counted), sum(c.total() for _, c in counted)
    held = Counter(term for _, c in counted for term in c)
    found = []
    for item_id, text in items:
        scores = []
        for doc_id, c in counted:
            length = 10 + 90 * c.total() * documents // max(total, 1)
            score = sum(math.floor(1000 * math.log((2 * documents + 2) / (2 * held[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * length))
                        for t in set(terms_of(text)) if t in c)
            scores += [(-score, doc_id)] * (score > 0)
        found += [(item_id, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:best], 1)]
    return found


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(9)
    # Few frequent and many rare words, some of them often in one text.
    word = lambda: "wé" * (rng.random() < 0.1) + str(int(rng.paretovariate(0.7)) % 3_000)
    texts = [" ".join(word() + rng.choice(["", ",", ".", " X"]) for _ in range(rng.choice([3, 40, 300]))) for _ in range(250)]
    docs = list(enumerate(texts)) + [(1_000 + i, texts[0]) for i in range(30)] + [(2_000, None), (2_001, "!?"), (2_002, "the " * 500 + texts[1])]
    items = [(i, " ".join(rng.sample(rng.choice(texts).split(), 3) + [word()])) for i in range(25)]
    items += [(50, texts[0]), (51, None), (52, "..."), (53, "nowhere"), (54, texts[2] + " THE the"), (-5, "x")]
    return docs, items


def test_ranks_of_all_items(spark, corpus, monkeypatch):
    docs, items = corpus
    monkeypatch.setattr(lexical_search, "ITEM_BYTES", sum(len((t or "").encode()) for _, t in items) // 2 + 1)  # two sets of items
    queries = spark.createDataFrame(items, "item_id long, text string")
    frame = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    assert sorted(map(tuple, rank_documents(frame, queries, best=7).collect())) == sorted(plain_ranks(docs, items, 7))


def test_odd_documents_and_empty_tables(spark, odd_docs, odd_rows, no_docs):
    items = [(1, "changed abc the"), (2, "all RIGHTS reserved"), (3, None)]
    queries = spark.createDataFrame([(*i, 0, 0) for i in items], "item_id long, text string, doc_id int, score int")
    found = rank_documents(odd_docs, queries).collect()
    assert sorted(map(tuple, found)) == sorted(plain_ranks([(r[0], r[1]) for r in odd_rows], items, 10))
    assert rank_documents(no_docs, queries).count() == 0 and rank_documents(odd_docs, queries.limit(0)).count() == 0


def test_bounds_are_never_below_scores_and_exclude_most(corpus):
    docs, rows = corpus
    texts = [(t or "").encode() for _, t in docs]
    data, bounds = np.frombuffer(b"".join(texts), dtype=np.uint8), np.cumsum([0] + [len(t) for t in texts])
    items = Items.of(rows)
    hashes, firsts = lexical_search.term_hashes(data, bounds)
    held = np.bincount(items.occurrences(hashes, firsts)[1], minlength=len(items.terms))
    items.weigh(dict(enumerate(held.tolist())) | {-1: int((np.diff(firsts) > 0).sum()), -2: len(hashes)})
    exact = {(i, d): s for i, _, d, s in plain_ranks(docs, rows, len(docs))}
    above = 0
    for members, levels, slices, lengths, _ in lexical_search._blocks(data, bounds):
        upper = lexical_search.upper_bounds(slices, levels, lengths, items)
        for k, item in enumerate(items.ids.tolist()):
            scores = np.array([exact.get((item, docs[m][0]), 0) for m in members])
            assert (upper[k] >= scores).all()
            above += int((upper[k] > 1.25 * scores + 1_000_000).sum())
    assert above < 0.1 * len(docs) * len(items.ids)
