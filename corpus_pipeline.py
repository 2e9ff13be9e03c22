"""From landed documents to training tokens, in five stages.

``STAGES`` lists ``(name, function)``; each function takes ``(spark, docs, base_dir)`` and
returns the documents that go on, with their columns. The last one adds the tokens and
each row's place in training order.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fathomline.llm import byte_bpe, mixing, quality_rules, secret_scan, similarity_join
from fathomline.llm.words import read_documents
from fathomline.session import scratch_path


def _measured(docs: DataFrame) -> DataFrame:
    """Bring the column ``n_chars``, where there is one, up to date with the text."""
    return docs.withColumn("n_chars", F.length("text").cast("long")) if "n_chars" in docs.columns else docs


def good_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, and boilerplate lines from the others."""
    return _measured(quality_rules.keep_good_documents(docs))


def distinct_documents(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Keep one document, the one with the smallest id, of every group of near duplicates."""
    return similarity_join.keep_one_of_each_class(docs)


def without_secrets(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Replace credentials in the texts by their kind."""
    return _measured(secret_scan.mask_secrets(docs))


def mixed_sources(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Take documents as often as their source's weight asks for, in training order."""
    return mixing.mix_documents(docs)


def _placed(docs: DataFrame) -> DataFrame:
    """Add ``training_place``, a number that rises in the order in which the rows were written.

    Reading deals files out by size, so the order of the rows read says nothing. Spark
    numbers the files it writes by partition, and a partition's further files after ``-c``.
    """
    number = lambda pattern: F.regexp_extract("_metadata.file_name", pattern, 1).try_cast("long")
    place = F.shiftleft(number("^part-([0-9]+)-"), 43) + F.shiftleft(number(r"-c([0-9]+)\."), 33) + F.col("_metadata.row_index")
    try:
        return docs.withColumn("training_place", place)
    except AnalysisException:  # not read from files: the rows are still in order
        return docs.withColumn("training_place", F.monotonically_increasing_id())


def tokens(spark: SparkSession, docs: DataFrame, base_dir: str) -> DataFrame:
    """Add the tokens (``ids``) of every text and its ``training_place``; ``text`` is what the tokens decode to."""
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    return byte_bpe.encode_and_decode_texts(_placed(docs), ranks)


STAGES = [
    ("quality rules", good_documents),
    ("near duplicates", distinct_documents),
    ("secrets", without_secrets),
    ("source mixture", mixed_sources),
    ("tokens", tokens),
]


def run(spark: SparkSession, base_dir: str) -> DataFrame:
    """Apply all stages to the landed documents. Each result is written to the shared folder and read again."""
    docs = read_documents(spark, base_dir)
    for name, stage in STAGES:
        path = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, base_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
