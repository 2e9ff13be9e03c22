"""Token alignment against a plain version that looks at every pair of tokens."""

import os
import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pytest
import tokenizers

from fathomline.llm import token_alignment
from fathomline.llm.token_alignment import Tokenizers, align_tokens, shared_cuts


@pytest.fixture(scope="module")
def files():
    folder = Path(os.environ["TOKENIZER_DIR"])
    return (folder / "byte_bpe_50k.json").read_text(), (folder / "piece_bpe_32k.model").read_bytes()


def plain_alignment(texts, bpe_json, both):
    """Groups and links of each text, token by token."""
    aligned, bpe = [], tokenizers.Tokenizer.from_str(bpe_json)
    bpe.encode_special_tokens = True
    for text in texts:
        whole = b" " + (text or "").encode()
        ids = bpe.encode(" " + (text or ""), add_special_tokens=False).ids, both.pieces.encode(text or "")
        tables = both.bytes_a, both.bytes_b
        if not text or any(b"".join(t[i] for i in side) != whole for side, t in zip(ids, tables, strict=True)):
            aligned.append(("", [], 0, 0, 0))
            continue
        spans = []
        for side, table in zip(ids, tables, strict=True):
            end, found = 0, []
            for i in side:
                found.append((i, end, end := end + len(table[i])))
            spans.append(found)
        cuts = sorted({s[2] for s in spans[0]} & {s[2] for s in spans[1]})
        groups, start = [], 0
        for cut in cuts:
            groups.append("|".join(",".join(str(i) for i, a, b in side if start <= a and b <= cut) for side in spans))
            start = cut
        links = [(i, j) for i, a, b in spans[0] for j, c, d in spans[1] if a < d and c < b]
        aligned.append((";".join(groups), links, len(ids[0]), len(ids[1]), len(groups)))
    counts = Counter(pair for _, links, *_ in aligned for pair in set(links))
    most = defaultdict(int)
    for (a, _), n in counts.items():
        most[a] = max(most[a], n)
    return [(groups, n_a, n_b, n_groups, len(links), sum(counts[p] == most[p[0]] for p in links), sum(counts[p] for p in links))
            for groups, links, n_a, n_b, n_groups in aligned]


def test_alignment_of_documents(spark, odd_docs, odd_rows, no_docs, files):
    both = Tokenizers(*files)
    short = [r for r in odd_rows if r[1] is None or len(r[1]) < 20_000]
    extra = ["<|endoftext|> <s> </s> <0x41> <unk>", "a▁b", "▁", "\x00\x01 tab\tand\r\n\n\n  lines   ", "日本語のテキスト 🙂🙃 é", " ", "=" * 300]
    rows = [(r[0], r[1]) for r in short] + [(300 + i, t) for i, t in enumerate(extra)]
    docs = odd_docs.filter("text is null or length(text) < 20000").select("doc_id", "text").union(
        spark.createDataFrame([(300 + i, t) for i, t in enumerate(extra)], "doc_id long, text string"))
    expected = [(i, *found) for (i, _), found in zip(rows, plain_alignment([t for _, t in rows], files[0], both), strict=True)]
    columns = ["doc_id", "groups", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum"]
    assert sorted(map(tuple, align_tokens(docs, *files).select(columns).collect())) == sorted(expected)
    assert align_tokens(no_docs, *files).count() == 0


def test_alignment_does_not_depend_on_chunks(files):
    both, rng = Tokenizers(*files), random.Random(4)
    texts = ["".join(rng.choices("ab é=\n'1日", k=rng.randint(0, 60))) for _ in range(50)]
    whole = token_alignment.align_texts(texts, both)
    for i, text in enumerate(texts):
        alone = token_alignment.align_texts([text], both)
        assert (alone["groups"][0], alone["n_links"][0]) == (whole["groups"][i], whole["n_links"][i])


def test_cuts_of_any_ends():
    """All common ends are found, also where long stretches have none."""
    rng = np.random.default_rng(5)
    for share in (0.02, 0.3, 0.9):
        for _ in range(30):
            ends_a, ends_b, firsts, offset = [], [], [0], 0
            for size in rng.integers(0, 200, 5):
                if size:
                    a, b = (np.flatnonzero(rng.random(size) < share) + 1 for _ in range(2))
                    ends_a += [*(offset + a[a < size]), offset + size]
                    ends_b += [*(offset + b[b < size]), offset + size]
                offset += size
                firsts.append(len(ends_a))
            cut = shared_cuts(np.array(ends_a), np.array(ends_b), np.array(firsts))
            assert cut.tolist() == [end in set(ends_b) for end in ends_a]
