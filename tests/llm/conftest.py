import random

import pytest

SCHEMA = "doc_id long, text string, source string, shard string, ids string, size string, position string"


def _words(rng, count):
    return " ".join("".join(rng.choices("abcdefg", k=rng.randint(2, 6))) for _ in range(count))


@pytest.fixture(scope="session")
def odd_rows():
    """Texts made up for the tests: empty, null, very long, repeated, nearly equal, and columns named like results."""
    rng = random.Random(3)
    page, notice = _words(rng, 120), "All rights reserved by the example company."
    texts = [None, "", " \t\n\x0b ", "one", "two words", page, page, page.replace(page.split()[60], "changed", 1), page.upper(),
             _words(rng, 30_000), "x" * 5_000, "né " * 400, f"{_words(rng, 90)}\n{notice}\n{_words(rng, 40)}", f"{notice}\n{notice}\n{_words(rng, 30)}"]
    rows = [(i, text, ["a", "b", None][i % 3], "old", None, "old", None) for i, text in enumerate(texts)]
    rows += [(100 + i, _words(rng, rng.randint(3, 80)), "a", "old", None, "old", None) for i in range(40)]
    short = _words(rng, 9)
    rows += [(200, short, "b", None, None, None, None), (201, f"{short} more", "b", None, None, None, None)]
    return [*rows, rows[5]]  # one row twice


@pytest.fixture
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(3).cache()


@pytest.fixture
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)
