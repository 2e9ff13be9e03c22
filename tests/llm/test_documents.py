"""Operations on documents against plain Python on small tables."""

import hashlib
import os
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import tiktoken

from fathomline.llm import byte_bpe, mixing, piece_counts, quality_rules, repeated_text, sharding, similarity_join
from fathomline.llm.links import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def ranks_path():
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


# --- quality rules

def quality_figures(text):
    words = WORD.findall(text or "")
    windows = Counter(tuple(words[i : i + 8]) for i in range(len(words) - 7))
    repeated = {i + k for i in range(len(words) - 7) if windows[tuple(words[i : i + 8])] > 1 for k in range(8)}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return (len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text or ""), len(lines) - len(set(lines)), len(repeated),
            len(words) < 20 or 100 * len(repeated) > 30 * len(words))


def test_quality_figures(odd_docs, odd_rows, no_docs):
    found = quality_rules.judge_documents(odd_docs).collect()
    expected = [(row[0], *quality_figures(row[1])) for row in odd_rows]
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    assert sorted(tuple(r[n] for n in names) for r in found) == sorted(expected)
    assert not any(r["kept"] for r in found if r["base_failed"])
    assert quality_rules.judge_documents(no_docs).count() == 0


def test_boilerplate_goes_but_copies_of_a_page_stay(spark):
    filler = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    notice, page = "Subscribe to our letter for more stories like this one every single week", f"{filler(999)}\n{filler(998)}\n{filler(997)}"
    rows = [(i, f"{filler(i)}\n{notice}\n{filler(i + 1000)}", "host") for i in range(60)]
    rows += [(100 + i, page.replace(f"w998x{i % 30}", "edited"), "host") for i in range(60)]
    rows += [(200, "\n".join([notice, "only a few words of its own here", notice.upper()]), "host")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = {r["doc_id"]: r["text"] for r in quality_rules.keep_good_documents(docs).collect()}
    assert set(kept) == set(range(60)) | set(range(100, 160))
    assert kept[3] == f"{filler(3)}\n{filler(1003)}"
    assert kept[105] == rows[65][1]


def test_boilerplate_of_pages_that_share_several_lines(spark):
    filler = lambda i: " ".join(f"w{i}x{k}" for k in range(30))
    shared = [" ".join(f"menu{k}x{i}" for i in range(8)) for k in range(10)]
    rows = [(i, "\n".join([*shared[:5], filler(i), filler(i + 1000), *shared[5:]]), "host") for i in range(100)]
    rows += [(200 + i, "\n".join([*shared, f"number {i}"]), "host") for i in range(3)]
    # Fifteen other pages in three copies each are too few to make their common line boilerplate.
    rows += [(300 + i, f"{filler(i % 15 + 5000)}\nA line of few pages\n{filler(i % 15 + 6000)}", "host") for i in range(45)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = {r["doc_id"]: r["text"] for r in quality_rules.keep_good_documents(docs).collect()}
    assert kept == {i: f"{filler(i)}\n{filler(i + 1000)}" for i in range(100)} | {r[0]: r[1] for r in rows[103:]}


def test_pages_of_little_but_their_template_are_rejected(spark):
    filler = lambda name, n: " ".join(f"{name}x{k}" for k in range(n))
    template = [filler(f"menu{k}", 12) for k in range(10)]
    rows = [(i, "\n".join([*template[:5], filler(f"own{i}", 10), *template[5:]]), "host") for i in range(200)]
    # An article in 80 near copies, each with another word or two changed, and 40 exact ones.
    article = [filler(f"article{k}", 14) for k in range(9)]
    for i in range(80):
        lines = list(article)
        for k in range(1 + i % 2):
            lines[(i + k) % 9] = lines[(i + k) % 9].replace(f"x{i % 12} ", f"edit{i} ")
        rows.append((1000 + i, "\n".join(lines), "host"))
    rows += [(2000 + i, "\n".join(article), "host") for i in range(40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(3)
    kept = {r["doc_id"]: r["text"] for r in quality_rules.keep_good_documents(docs).collect()}
    assert kept == {doc_id: text for doc_id, text, _ in rows if doc_id >= 1000}


# --- sharding and mixing

def test_shards_are_even_and_gapless(odd_docs, odd_rows, no_docs):
    found = sharding.shard_documents(odd_docs).collect()
    assert sorted((r["doc_id"], r["size"]) for r in found) == sorted((r[0], len((r[1] or "").encode()) + 1) for r in odd_rows)
    slots = defaultdict(list)
    for r in found:
        slots[r["shard"]].append(r["slot"])
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    sizes = [len(slots[s]) for s in range(8)]
    assert max(sizes) - min(sizes) <= 1
    assert sharding.shard_documents(no_docs).count() == 0


def test_hypergeometric_draws_follow_their_distribution():
    rng = np.random.default_rng(1)
    draws = np.array([sharding.hypergeometric(rng, 30, 70, 20) for _ in range(20_000)])
    assert abs(draws.mean() - 6) < 0.05
    assert abs(draws.var() - 20 * 0.3 * 0.7 * 80 / 99) < 0.15
    assert sharding.hypergeometric(rng, 5, 0, 3) == 3
    matrix = np.array(sharding.communication_matrix(rng, [5, 0, 9, 7], [7, 7, 7]))
    assert matrix.sum(axis=1).tolist() == [5, 0, 9, 7] and matrix.sum(axis=0).tolist() == [7, 7, 7]


def test_mixture_meets_targets(spark, odd_docs, no_docs):
    rows = [(i, "word " * (5 + i % 40), ["a", "b", "c"][min(i % 10, 2)]) for i in range(3_000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string").repartition(5)
    plan = mixing.plan_mixture(docs).join(docs.select("doc_id", "source"), "doc_id").collect()
    total = sum(r["size"] for r in plan)
    for source, share in (("a", 1), ("b", 2), ("c", 3)):
        own = [r for r in plan if r["source"] == source]
        size = sum(r["size"] for r in own)
        assert {r["source_size"] for r in own} == {size}
        assert abs(sum(r["taken"] for r in own) - own[0]["target"]) <= 60
        assert all(r["taken"] in (0, r["size"], 2 * r["size"], 3 * r["size"]) for r in own)
        assert own[0]["target"] <= 3 * size + 1e-6 and (source != "a" or own[0]["target"] >= total * share / 6 - 1e-6)
    assert sum({r["source"]: r["target"] for r in plan}.values()) - total < 1e-6
    # Sources of weight 3 grow during training, so their copies come late on average.
    moments = {s: np.mean([p for r in plan if r["source"] == s for p in r["positions"]]) for s in "abc"}
    assert moments["a"] < 0.5 < moments["c"]
    assert mixing.plan_mixture(odd_docs).count() == odd_docs.count()
    assert mixing.mix_documents(odd_docs).columns == odd_docs.columns
    assert mixing.plan_mixture(no_docs).count() == 0


def test_copies_are_placed_in_training_order(odd_docs, no_docs):
    rows = mixing.place_copies(mixing.plan_mixture(odd_docs)).collect()
    assert len(rows) == odd_docs.count()
    assert all(len(r["places"]) == len(r["positions"]) for r in rows)
    placed = sorted((place, time) for r in rows for place, time in zip(r["places"], r["positions"], strict=True))
    assert [place for place, _ in placed] == list(range(len(placed)))
    assert [time for _, time in placed] == sorted(time for _, time in placed)
    assert mixing.place_copies(mixing.plan_mixture(no_docs)).count() == 0


def test_share_out_respects_limits():
    assert mixing.share_out(60, [1, 2, 3], [100, 100, 100]) == [10, 20, 30]
    assert mixing.share_out(60, [1, 2, 3], [100, 100, 12]) == [16, 32, 12]
    assert mixing.share_out(0, [1, 2], [0, 0]) == [0, 0]


# --- tokens

def test_encoding_equals_the_reference_library_and_round_trips(odd_docs, odd_rows, no_docs):
    encoding = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(ranks_path()), special_tokens={})
    encoded = byte_bpe.encode_texts(odd_docs, ranks_path())
    expected = sorted((r[0], encoding.encode_ordinary(r[1] or "")) for r in odd_rows)
    assert sorted((r["doc_id"], r["ids"]) for r in encoded.collect()) == expected
    decoded = byte_bpe.decode_texts(encoded, ranks_path()).collect()
    assert sorted((r["doc_id"], r["text"]) for r in decoded) == sorted((r[0], r[1] or "") for r in odd_rows)
    both = byte_bpe.encode_and_decode_texts(odd_docs, ranks_path())
    assert both.columns == byte_bpe.decode_texts(encoded, ranks_path()).columns
    assert sorted((r["doc_id"], r["ids"], r["text"]) for r in both.collect()) == [(*e, t) for e, (_, t) in zip(
        expected, sorted((r[0], r[1] or "") for r in odd_rows), strict=True)]
    digests = {r["doc_id"]: (r["n_tokens"], r["decoded_sha256"]) for r in byte_bpe.token_digests(odd_docs, ranks_path()).collect()}
    assert digests == {r[0]: (len(encoding.encode_ordinary(r[1] or "")), hashlib.sha256((r[1] or "").encode()).hexdigest()) for r in odd_rows}
    assert byte_bpe.token_digests(no_docs, ranks_path()).count() == 0


def test_perfect_hash_is_minimal():
    keys = np.unique(np.random.default_rng(1).integers(0, 2**63, 5_000).astype(np.uint64))
    assert sorted(byte_bpe.PerfectHash(keys).place(keys).tolist()) == list(range(len(keys)))


def test_piece_counts_equal_greedy_matching(odd_docs, odd_rows, no_docs):
    pieces = {b" a", b" ab", b"ab", b"abc", b"a", b"b", b"c", b"cd", b"d", b"e", b"f", b"g", b" ", b"bcdefg"}

    def greedy(word):
        left, count = b" " + word.encode(), 0
        while left:
            size = next((n for n in range(len(left), 0, -1) if left[:n] in pieces), 0)
            if not size:
                return 1  # an unknown word
            left, count = left[size:], count + 1
        return count

    expected = sorted((r[0], len(WORD.findall(r[1] or "")), sum(map(greedy, WORD.findall(r[1] or "")))) for r in odd_rows)
    assert sorted(tuple(r) for r in piece_counts.count_pieces(odd_docs, pieces).collect()) == expected
    assert piece_counts.count_pieces(no_docs, pieces).count() == 0


# --- duplicates

def shingle_classes(rows):
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    sets = []
    for doc_id, text in rows:
        words = WORD.findall((text or "").translate(lower))
        sets.append((doc_id, {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()))
    parent = {doc_id: doc_id for doc_id, _ in sets}

    def root(x):
        return x if parent[x] == x else root(parent[x])

    for i, (a, first) in enumerate(sets):
        for b, second in sets[:i]:
            if first and 100 * len(first & second) >= 80 * len(first | second):
                low, high = sorted((root(a), root(b)))
                parent[high] = low
    return sorted((doc_id, len(own), root(doc_id)) for doc_id, own in sets)


def test_similarity_classes(odd_docs, odd_rows, no_docs):
    found = similarity_join.similarity_classes(odd_docs).collect()
    assert sorted(tuple(r) for r in found) == shingle_classes([r[:2] for r in odd_rows])
    kept = similarity_join.keep_one_of_each_class(odd_docs)
    assert kept.columns == odd_docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == sorted({r[2] for r in shingle_classes([r[:2] for r in odd_rows])})
    assert similarity_join.similarity_classes(no_docs).count() == 0


def test_similarity_near_the_threshold(spark):
    # Versions of a few texts with growing numbers of changed words, so that many pairs lie close to 80 %.
    rng = np.random.default_rng(5)
    rows = []
    for size in (6, 9, 10, 13, 14, 20, 45, 160):
        for base in range(3):
            words = [f"{base}{w}" for w in rng.integers(0, 10_000, size)]
            for version in range(14):
                own = list(words)
                for at in rng.integers(0, size, version * size // 160 + version % 3):
                    own[at] = f"n{rng.integers(0, 10**6)}"
                rows.append((len(rows), " ".join(own[: size - version % 2])))
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    assert sorted(tuple(r) for r in similarity_join.similarity_classes(docs).collect()) == shingle_classes(rows)


def test_a_large_group_gives_few_links():
    # Sixty versions of one text in one list, each a class of its own, and twenty texts that only share the list.
    rng = np.random.default_rng(6)
    base = rng.integers(0, 2**63, 200).astype(np.uint64)
    sets = [np.unique(np.concatenate([base[k % 7 :], rng.integers(0, 2**63, 5).astype(np.uint64)])) for k in range(60)]
    sets += [np.unique(rng.integers(0, 2**63, 200).astype(np.uint64)) for _ in range(20)]

    def rows(names, *columns):
        return iter([pa.RecordBatch.from_pydict({"list": [9] * 80, "low": [0] * 80, "high": [0] * 80, "part": [0] * 80, "node": list(range(80)),
                                                 "component": list(range(80)), **dict(zip(names, columns, strict=True))})])

    hopeful = list(similarity_join._hopeful(rows(["size", "outline"], [len(s) for s in sets], [similarity_join.parity_bits(s) for s in sets])))
    assert [n for b in hopeful for n in b.column("node").to_pylist()] == list(range(60))
    links = [pair for b in similarity_join._connect(rows(["members"], [s.tobytes() for s in sets]))
             for pair in zip(*[b.column(c).to_pylist() for c in "ab"], strict=True)]
    assert len(links) == 59 and {n for pair in links for n in pair} == set(range(60))


def test_components_of_a_long_chain(spark):
    links = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 50), (50, 100)], "a long, b long")
    assert {r["node"]: r["component"] for r in components(links).collect()} == {**dict.fromkeys(range(41), 0), 50: 50, 100: 50}


def test_repeated_text(odd_docs, odd_rows, no_docs):
    rows = [(r[0], (r[1] or "").encode()) for r in odd_rows]
    strings = Counter(text[i : i + 200] for _, text in rows for i in range(len(text) - 199))
    expected = []
    for doc_id, text in rows:
        gone = np.zeros(len(text), dtype=bool)
        for i in range(len(text) - 199):
            if strings[text[i : i + 200]] > 1:
                gone[i : i + 200] = True
        starts = int((gone & ~np.concatenate([[False], gone[:-1]])).sum()) if len(text) else 0
        expected.append((doc_id, len(text), int(gone.sum()), starts, bytes(b for b, g in zip(text, gone, strict=True) if not g)))
    assert sorted((*tuple(r)[:4], bytes(r["kept"])) for r in repeated_text.remove_repeats(odd_docs).collect()) == sorted(expected)
    assert repeated_text.remove_repeats(no_docs).count() == 0
