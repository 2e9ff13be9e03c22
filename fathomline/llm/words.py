"""Column expressions for words and lines, shared by the operations on documents.

A word is a run of characters other than space, tab, line feed, vertical tab, form
feed and carriage return. A null text has no words.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import table_path

BLANKS = " \t\n\x0b\f\r"
_BLANK_RUN = r"[\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, base_dir: str, name: str = "documents") -> DataFrame:
    """The landed table ``name`` as it is."""
    return spark.read.parquet(table_path(base_dir, name))


def text_of(column: str | Column) -> Column:
    """The text, empty where it is null."""
    return F.coalesce(F.col(column) if isinstance(column, str) else column, F.lit(""))


def words_of(text: Column) -> Column:
    """The words of a text in order, as an array."""
    bare = F.btrim(text, F.lit(BLANKS))
    return F.when(bare == "", F.array().cast("array<string>")).otherwise(F.split(bare, _BLANK_RUN))


def word_count(text: Column) -> Column:
    return F.size(words_of(text)).cast("long")


def characters_in(text: Column, characters: str) -> Column:
    """How many characters of the text are among ``characters``."""
    return (F.length(text) - F.length(F.translate(text, characters, ""))).cast("long")
