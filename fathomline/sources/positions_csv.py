"""Zstandard-compressed broadcast CSV files, as a table or as a stream.

Files are told by their content, not their name: the first four bytes must be the
Zstandard magic number, or the file is refused. Spark reads the compressed files where
they lie, in many tasks, and each task decompresses and cuts its own into rows. Columns go
by header name, so files may order them differently or lack some.
"""

from __future__ import annotations

import csv
import io
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import normalize_position_header, normalized_names
from ..operators.positions import RAW_POSITION_FIELDS
from ..operators.ranking import global_rank

# The first four bytes of every Zstandard frame.
ZSTD_MAGIC = bytes([0x28, 0xB5, 0x2F, 0xFD])
ROWS_AT_ONCE = 20_000
_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"


def _lines(content: bytes) -> Iterator[list[str]]:
    """The rows of a compressed file, header first; blank lines are passed over."""
    plain = zstandard.ZstdDecompressor().stream_reader(io.BytesIO(content), read_across_frames=True)
    return filter(None, csv.reader(io.TextIOWrapper(plain, encoding="utf-8-sig", errors="replace", newline="")))


def _headers(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each file's path and normalised column names; null for what is not Zstandard."""
    for batch in batches:
        contents = (c.as_py() for c in batch.column("content"))
        names = [normalized_names(next(_lines(c), []), normalize_position_header) if c.startswith(ZSTD_MAGIC) else None for c in contents]
        yield pa.RecordBatch.from_arrays([batch.column("path"), pa.array(names, pa.list_(pa.string()))], names=["path", "names"])


def _rows(batches: Iterator[pa.RecordBatch], columns: list[str]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, landed, content in zip(*[batch.column(c) for c in ("path", "landed", "content")], strict=True):
            content = content.as_py()
            if not content.startswith(ZSTD_MAGIC):
                raise ValueError(f"not Zstandard-compressed (first bytes differ from 28 B5 2F FD): {path}")
            lines, count = _lines(content), 0
            names = normalized_names(next(lines, []), normalize_position_header)
            places = [names.index(c) if c in names else len(names) for c in columns]
            while rows := list(islice(lines, ROWS_AT_ONCE)):
                cells = [pa.array([row[k] or None if k < len(row) and k < len(names) else None for row in rows], pa.string()) for k in places]
                numbers = pa.array(range(count, count + len(rows)), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array([path.as_py()] * len(rows)), pa.array([landed.as_py()] * len(rows), pa.int64()), numbers, *cells],
                                                 names=["file", "landed", "line", *columns])
                count += len(rows)


def _read(files: DataFrame, columns: list[str]) -> DataFrame:
    """Rows of all files with their ``file``, the second it ``landed``, and ``line``."""
    known = ["file string", "landed bigint", "line bigint"]
    return files.select("path", F.unix_timestamp("modificationTime").alias("landed"), "content").mapInArrow(
        partial(_rows, columns=columns), ", ".join(known + [f"`{c}` string" for c in columns]))


def scan_positions(spark: SparkSession, path: str, columns: list[str] | None = None, partitions: int | None = None) -> DataFrame:
    """Broadcast CSV files as text with normalised headers and a landing-order ``row_id``.

    ``columns`` names the columns wanted; without it, the headers of all files are read first
    and the columns of any of them returned. Empty fields are null. ``row_id`` follows file
    path, then line order; each file is read by one task, and rows are spread over
    ``partitions`` afterwards.
    """
    files = spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    if columns is None:
        headers = files.select("path", "content").mapInArrow(_headers, "path string, names array<string>")
        kinds = headers.groupBy("names").agg(F.min("path").alias("path")).orderBy("path").collect()
        bad = [k["path"] for k in kinds if k["names"] is None]
        if bad:
            raise ValueError(f"not Zstandard-compressed (first bytes differ from 28 B5 2F FD), among others: {bad}")
        columns = list(dict.fromkeys(name for k in kinds for name in k["names"]))
    ranked = global_rank(_read(files, columns), ["file", "line"], "row_id", partitions)
    return ranked.select("row_id", *columns)


def stream_positions_csv(spark: SparkSession, path: str, columns: list[str] = RAW_POSITION_FIELDS, max_files_per_trigger: int | None = None) -> DataFrame:
    """The same files as a stream of rows, as they land.

    ``row_id`` rises with the second in which a file landed, then with the line. Numbers of
    files that land in the same second may coincide.
    """
    reader = spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return _read(reader.load(path), columns).select((F.shiftleft("landed", 32) + F.col("line")).alias("row_id"), *columns)
