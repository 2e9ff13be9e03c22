"""Each operation applied to its landed table: ``(spark, base_dir) -> DataFrame``."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from . import (
    byte_bpe,
    lexical_search,
    mixing,
    nearest_vectors,
    pii_scan,
    piece_counts,
    quality_rules,
    repeated_text,
    secret_scan,
    sharding,
    similarity_join,
    simhash,
    token_alignment,
)
from .words import read_documents


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality figures and verdict of every document."""
    return quality_rules.judge_documents(read_documents(spark, base_dir))


def document_shards(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's shard and place in it, after a uniform shuffle into eight shards."""
    return sharding.shard_documents(read_documents(spark, base_dir))


def source_mixture(spark: SparkSession, base_dir: str) -> DataFrame:
    """Words that the training mixture takes from every document, and where in training order they come."""
    return mixing.place_copies(mixing.plan_mixture(read_documents(spark, base_dir)))


def near_duplicate_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's class of texts with at least 80 % common five-word shingles."""
    return similarity_join.similarity_classes(read_documents(spark, base_dir))


def _rank_file() -> str:
    """Ranks of the byte-level vocabulary for many languages, in the folder TOKENIZER_DIR."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")


def document_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """Token count and check sums of every document, encoded and decoded again."""
    return byte_bpe.token_digests(read_documents(spark, base_dir), _rank_file())


def document_piece_counts(spark: SparkSession, base_dir: str) -> DataFrame:
    """How many word pieces every document has."""
    return piece_counts.count_pieces(read_documents(spark, base_dir), byte_bpe.read_ranks(_rank_file()))


def repeated_text_removal(spark: SparkSession, base_dir: str) -> DataFrame:
    """How much of every document repeats elsewhere, and a check sum of the rest."""
    return repeated_text.remove_repeats(read_documents(spark, base_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def secret_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secret_scan.scan_secrets(read_documents(spark, base_dir))


def personal_data_findings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Personal data in every document."""
    return pii_scan.scan_personal_data(read_documents(spark, base_dir))


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five nearest embeddings to every fiftieth one."""
    vectors = nearest_vectors.usable_vectors(read_documents(spark, base_dir, "embeddings"))
    return nearest_vectors.nearest_vectors(vectors, vectors.filter(F.col("id") % 50 == 0))


def ranked_documents(spark: SparkSession, base_dir: str) -> DataFrame:
    """The ten documents that best match each benchmark item by their rare terms."""
    return lexical_search.rank_documents(read_documents(spark, base_dir), read_documents(spark, base_dir, "benchmark"))


def aligned_tokens(spark: SparkSession, base_dir: str) -> DataFrame:
    """How the tokens of two vocabularies correspond in every document; the groups as a check sum."""
    folder = Path(os.environ["TOKENIZER_DIR"])
    digest = lambda groups: F.when(groups == "", groups).otherwise(F.sha2(groups, 256))
    return token_alignment.align_tokens(
        read_documents(spark, base_dir), (folder / "byte_bpe_50k.json").read_text(encoding="utf-8"),
        (folder / "piece_bpe_32k.model").read_bytes(), keep=digest).withColumnRenamed("groups", "groups_sha256")


def fingerprint_groups(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document's SimHash fingerprint and the group of documents with nearly the same one."""
    return simhash.fingerprint_classes(read_documents(spark, base_dir))
