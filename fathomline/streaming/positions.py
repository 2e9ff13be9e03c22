"""Streaming cleaning of vessel broadcasts as files land.

Two streaming queries read the same landing folder:

* **positions** types and validates each row like the batch cleaning, drops
  repeats of (mmsi, timestamp, longitude, latitude) with Spark's state store,
  and appends to a Parquet sink. With no lateness bound the state keeps every
  key; with a bound ``d`` the event-time watermark lets rows more than ``d``
  behind the latest seen time be dropped and their keys be evicted.
* **counters** keeps running totals (rows in, bad times, missing and
  out-of-range coordinates, valid rows) as a complete-mode aggregate, written
  per micro-batch id so a replayed batch overwrites itself.

Both checkpoint their progress, so a stopped job restarts without loss or
repeats. Rows kept so far are the rows of the sink (committed files only).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from ..operators.positions import POSITION_COLUMNS, POSITION_KEY, canonicalize_positions, filter_valid_positions, valid_flag
from ..session import use_utc

COUNTER_COLUMNS = ["raw_rows", "invalid_timestamps", "missing_coordinates", "invalid_coordinates", "valid_rows"]


@dataclass
class PositionStream:
    """Locations of one streaming job and its running queries."""

    sink: str
    counters: str
    checkpoint: str
    queries: list[StreamingQuery]

    def await_all(self) -> None:
        for q in self.queries:
            q.processAllAvailable()

    def stop(self) -> None:
        for q in self.queries:
            q.stop()


def start_position_stream(
    spark: SparkSession, source: str | DataFrame, schema: StructType | None, sink: str, counters: str, checkpoint: str,
    lateness: str | None = None, max_files_per_trigger: int | None = None, available_now: bool = False,
) -> PositionStream:
    """Start the positions and counters queries over ``source``.

    That is a folder in which Parquet files with the given ``schema`` land, or a stream of
    landed rows, such as compressed CSV files give.
    ``lateness`` is a delay such as ``"2 hours"``; None keeps every key.
    """
    use_utc(spark)
    if isinstance(source, str):
        reader = spark.readStream.schema(schema)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        source = reader.parquet(source)
    kept = filter_valid_positions(source)
    if lateness:
        kept = kept.withWatermark("timestamp", lateness)
    kept = kept.dropDuplicates(POSITION_KEY).select(*POSITION_COLUMNS)
    w = kept.writeStream.format("parquet").outputMode("append").option("checkpointLocation", f"{checkpoint}/positions")
    w = w.trigger(availableNow=True) if available_now else w
    q1 = w.start(sink)

    typed = canonicalize_positions(source, POSITION_KEY)
    lat, lon = F.col("latitude"), F.col("longitude")
    totals = typed.agg(
        F.count(F.lit(1)).alias("raw_rows"),
        F.count_if(F.col("timestamp").isNull()).alias("invalid_timestamps"),
        F.count_if(lat.isNull() | lon.isNull()).alias("missing_coordinates"),
        F.count_if(lat.isNotNull() & lon.isNotNull() & ~(lat.between(-90.0, 90.0) & lon.between(-180.0, 180.0)))
        .alias("invalid_coordinates"),
        F.count_if(valid_flag(typed)).alias("valid_rows"),
    )

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id)).coalesce(1).write.mode("overwrite").parquet(
            f"{counters}/batch_id={batch_id}"
        )

    w2 = totals.writeStream.outputMode("complete").foreachBatch(save).option(
        "checkpointLocation", f"{checkpoint}/counters")
    w2 = w2.trigger(availableNow=True) if available_now else w2
    q2 = w2.start()
    return PositionStream(sink, counters, checkpoint, [q1, q2])


def read_counters(spark: SparkSession, counters: str, sink: str) -> DataFrame:
    """Latest running counters plus rows kept so far and the repeats dropped among valid rows."""
    totals = spark.read.option("basePath", counters).parquet(f"{counters}/batch_id=*")
    latest = totals.orderBy(F.col("batch_id").desc()).limit(1)
    kept = spark.read.parquet(sink).count()
    return latest.withColumn("kept_rows", F.lit(kept)).select(
        F.col("raw_rows").cast("bigint"), F.col("kept_rows").cast("bigint"),
        F.col("invalid_timestamps").cast("bigint"), F.col("missing_coordinates").cast("bigint"),
        F.col("invalid_coordinates").cast("bigint"),
        (F.col("valid_rows") - F.col("kept_rows")).cast("bigint").alias("duplicate_observations"),
    )
