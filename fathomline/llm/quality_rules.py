"""Reject documents that repeat themselves, are too short, or consist of their site's boilerplate.

Boilerplate is found across documents: a line that many different documents of one
host share is counted once per document, and lines above the limit are removed. What
is left decides whether the document stays.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import cut_lineage
from .words import BLANKS, characters_in, text_of, words_of

SYMBOLS = "#*$%&|<>"
MIN_WORDS = 20
WINDOW = 8
MAX_REPEATED_PERCENT = 30
# A document is depleted when fewer characters than this are left of it.
MIN_CHARS_LEFT = 100
# A line is boilerplate when more documents of its host share it than both limits.
MAX_LINE_DOCUMENTS = 20
MAX_LINE_PART = 0.01
# Joins on a line are dealt over this many tasks each, as one line may occur in most documents.
SALTS = 16
BROADCAST_ROWS = 1_000_000
# Near copies are known by windows of three words, so many of each line, and have this part of their own lines in common.
LINE_WINDOWS = 8
COMMON_PART = 1 / 3


def _join_hashes(rows: DataFrame, name: str, apart: int) -> DataFrame:
    """Replace each hash of the array ``name`` by one of itself and the hash ``apart`` places later.

    A step of its own: the plan then computes the array once, though it is used several times.
    """
    whole = F.greatest(F.size(name) - apart, F.lit(0))
    return rows.withColumn(name, F.zip_with(
        F.slice(name, F.lit(1), whole), F.slice(name, F.lit(1 + apart), whole), lambda x, y: F.xxhash64(x, y)))


def repeated_words(rows: DataFrame) -> DataFrame:
    """Replace the array ``words`` by ``n_repeat_words``: words in a window of eight that occurs at least twice.

    A repeated window of eight repeats five windows of four, so most texts are done
    after their windows of four.
    """
    hashed = rows.withColumn("words", F.transform("words", lambda word: F.xxhash64(word)))
    quads = _join_hashes(_join_hashes(hashed, "words", 1), "words", 2)
    some = F.size("words") - F.size(F.array_distinct("words")) >= WINDOW - 3
    eights = _join_hashes(quads.withColumn("words", F.when(some, F.col("words")).otherwise(F.array())), "words", 4)
    return eights.withColumn("n_repeat_words", F.when(F.size("words") > 0, _covered(F.col("words"))).otherwise(0).cast("long")).drop("words")


def _covered(windows: Column) -> Column:
    """Words under windows that have an equal: sort windows by hash, then the repeated ones by place."""
    placed = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))

    def repeated(sorted_windows: Column) -> Column:
        same = lambda i, j: F.get(sorted_windows, i)["h"].eqNullSafe(F.get(sorted_windows, j)["h"])
        return F.sort_array(F.filter(F.transform(
            sorted_windows, lambda w, i: F.when(same(i, i - 1) | same(i, i + 1), w["i"])), lambda i: i.isNotNull()))

    def length(starts: Column) -> Column:
        steps = F.transform(starts, lambda s, k: F.least(F.lit(WINDOW), F.coalesce(F.get(starts, k + 1) - s, F.lit(WINDOW))))
        return F.aggregate(steps, F.lit(0), lambda total, step: total + step)

    # Each intermediate array is bound once by a one-element transform.
    once = lambda value, then: F.get(F.transform(F.array(value), then), F.lit(0))
    return once(placed, lambda p: once(repeated(p), length))


def lines_of(text: Column) -> Column:
    """Lines that hold a word, as written."""
    return F.filter(F.split(text, "\n"), lambda line: F.btrim(line, F.lit(BLANKS)) != "")


def line_key(line: Column) -> Column:
    """Hash of a line; case and blanks at its ends do not matter."""
    return F.xxhash64(F.lower(F.btrim(line, F.lit(BLANKS))))


def _page_key() -> Column:
    """Hash that stands for a row: its ``doc_id`` and text."""
    return F.xxhash64("doc_id", text_of("text"))


def _above_limits(counts: DataFrame, docs: DataFrame) -> DataFrame:
    """The lines (``source``, ``line``) whose number of ``documents`` passes both limits."""
    hosts = docs.groupBy(F.col("source").alias("host")).agg(F.count("*").alias("pages"))
    frequent = counts.filter(F.col("documents") > MAX_LINE_DOCUMENTS)
    return frequent.join(hosts, F.col("source").eqNullSafe(F.col("host"))).filter(
        F.col("documents") > MAX_LINE_PART * F.col("pages")).select("source", "line")


def _shared_lines(docs: DataFrame) -> DataFrame:
    """Each row's lines that pass the limits while copies still count: ``page``, ``source``, ``line``."""
    each = docs.select(_page_key().alias("page"), F.col("source").alias("host"),
                       F.explode(F.array_distinct(F.transform(lines_of(text_of("text")), line_key))).alias("key"))
    counts = each.groupBy(F.col("host").alias("source"), F.col("key").alias("line")).agg(F.count("*").alias("documents"))
    spread = _above_limits(counts, docs).withColumn("part", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    return each.join(spread, (F.col("key") == F.col("line")) & (F.pmod("page", F.lit(SALTS)) == F.col("part"))
                     & F.col("host").eqNullSafe(F.col("source"))).select("page", "source", "line")


def _line_windows(line: Column) -> Column:
    """The windows of three words of a line with the smallest hashes; a shorter line is one window."""
    once = lambda value, then: F.get(F.transform(F.array(value), then), F.lit(0))
    windows = lambda words: F.transform(F.slice(words, F.lit(1), F.greatest(F.size(words) - 2, F.lit(1))), lambda word, i: F.xxhash64(
        word, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(F.sort_array(F.array_distinct(once(words_of(F.lower(line)), windows))), 1, LINE_WINDOWS)


def _copies(docs: DataFrame, shared: DataFrame) -> DataFrame:
    """How many documents of its host each page with ``shared`` lines is a near copy of, itself included: ``page``, ``copies``.

    Only what a page has besides the shared lines tells. Of a near copy these are edited
    lines, and most of their windows occur in the other copies too; the number of
    documents that a third of them reaches is the number of copies. The own lines of a
    different page occur nowhere else, however few they are. Pages without own lines are
    copies when all their lines are equal.
    """
    pages = shared.groupBy("page").agg(F.collect_set("line").alias("shared"))
    ids = shared.select("page").distinct()
    lined = docs.select(_page_key().alias("page"), "source", lines_of(text_of("text")).alias("lines"))
    few = ids.count() <= BROADCAST_ROWS
    if few:
        lined = lined.join(F.broadcast(ids), "page")
    keyed = lined.select("page", "source", F.transform("lines", lambda line: F.struct(
        line_key(line).alias("line"), _line_windows(line).alias("windows"))).alias("lines"))
    # Many pages are joined by a shuffle, which then moves the windows and not the texts.
    keyed = cut_lineage(keyed if few else keyed.join(ids, "page"))
    in_host = lambda windows: F.transform(F.array_distinct(windows), lambda window: F.xxhash64("source", window))
    whole = F.array(F.xxhash64(F.lit("whole"), F.col("lines.line")))
    counts = keyed.select(F.explode(in_host(F.concat(F.flatten("lines.windows"), whole))).alias("window")).groupBy("window").agg(
        F.count("*").alias("documents")).filter("documents > 1")
    own = F.flatten(F.filter("lines", lambda line: ~F.array_contains("shared", line["line"]))["windows"])
    each = keyed.join(pages, "page").withColumn("own", own).select(
        "page", F.explode(in_host(F.when(F.size("own") > 0, F.col("own")).otherwise(whole))).alias("window"))
    found = each.join(counts, "window", "left").select("page", F.coalesce("documents", F.lit(1)).alias("documents"))
    return found.groupBy("page").agg(F.sort_array(F.collect_list("documents"), asc=False).alias("documents")).select(
        "page", F.element_at("documents", F.ceil(F.size("documents") * COMMON_PART).cast("int")).alias("copies"))


def _boilerplate_of(docs: DataFrame) -> DataFrame:
    """The boilerplate lines of each row that has any: ``page``, ``removed`` (hashes).

    Boilerplate are lines that too many different documents of a host share. Copies of one
    page must not turn its text into boilerplate, near copies included, so each document
    counts as one part in as many as it has copies.
    """
    shared = cut_lineage(_shared_lines(docs))
    copies = _copies(docs, shared)
    counts = shared.join(copies, "page").groupBy("source", "line").agg(F.sum(1 / F.col("copies")).alias("documents"))
    spread = _above_limits(counts, docs).select(
        F.col("source").alias("host"), F.col("line").alias("key"), F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))).alias("part"))
    hit = shared.join(spread, (F.col("key") == F.col("line")) & (F.pmod("page", F.lit(SALTS)) == F.col("part"))
                      & F.col("host").eqNullSafe(F.col("source")))
    return hit.groupBy("page").agg(F.collect_set("line").alias("removed"))


def _judged(docs: DataFrame, carried: list[Column]) -> DataFrame:
    """``carried`` columns, the quality figures, ``kept`` and the hashes of the ``removed`` lines."""
    text = text_of("text")
    own = [F.struct(*carried).alias("carried"), _page_key().alias("own_page")]
    figures = [F.length(F.translate(text, BLANKS, "")).cast("long").alias("word_chars"),
               characters_in(text, SYMBOLS).alias("n_symbols")]
    measured = docs.select(*own, *figures, lines_of(text).alias("lines"), words_of(text).alias("words")).select(
        "carried", "own_page", "word_chars", "n_symbols", F.size("words").cast("long").alias("n_words"),
        (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
        F.transform("lines", lambda line: F.struct(line_key(line).alias("line"), F.length(line).alias("chars"))).alias("lines"),
        "words")
    measured = repeated_words(measured)
    # A filter on these figures must not be moved below their computation, which would repeat it many times.
    measured = measured.select(F.inline(F.array(F.struct(*measured.columns))))
    removed = _boilerplate_of(docs)
    joined = measured.join(removed, measured["own_page"] == removed["page"], "left")
    characters = lambda lines: F.aggregate(lines, F.lit(0).cast("long"), lambda total, line: total + line["chars"])
    gone = F.when(F.col("removed").isNull(), F.lit(0).cast("long")).otherwise(
        characters(F.filter("lines", lambda line: F.array_contains("removed", line["line"]))))
    failed = (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEATED_PERCENT * F.col("n_words"))
    # Depleted: little is left, and most of the document was boilerplate.
    depleted = (F.col("n_boilerplate_chars") > 0) & (characters(F.col("lines")) - F.col("n_boilerplate_chars") < F.least(
        F.lit(MIN_CHARS_LEFT), F.col("n_boilerplate_chars")))
    return joined.withColumn("n_boilerplate_chars", gone).withColumn("base_failed", failed).withColumn(
        "kept", ~failed & ~depleted)


def judge_documents(docs: DataFrame) -> DataFrame:
    """Quality figures of every document and whether it is kept.

    Needs ``doc_id``, ``text`` and ``source``; further columns are ignored. A null text has
    no words and fails. A null source is a host of its own. Repeated rows get equal results.
    """
    return _judged(docs, [F.col("doc_id")]).select(
        "carried.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "n_boilerplate_chars")


def keep_good_documents(docs: DataFrame) -> DataFrame:
    """The documents that pass, all columns kept, without their boilerplate lines."""
    judged = _judged(docs, [F.col(c) for c in docs.columns]).filter("kept")
    text = F.array_join(F.filter(F.split(F.col("carried.text"), "\n"), lambda line: ~F.coalesce(
        F.array_contains("removed", line_key(line)), F.lit(False))), "\n")
    cleaned = F.when(F.col("removed").isNull(), F.col("carried.text")).otherwise(text)
    return judged.select(*[cleaned.alias(c) if c == "text" else F.col("carried")[c].alias(c) for c in docs.columns])
