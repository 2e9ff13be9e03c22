"""The latest known position of every vessel, kept up to date while broadcasts land.

Spark's state store holds each vessel's latest broadcast and the number of its valid ones.
Each micro-batch writes the vessels it changed to a folder named for the batch, so a batch
that is repeated after a failure replaces itself and nothing is counted twice. Readers take
a vessel's row from the last finished batch that has one; they can read at any time.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..operators.positions import typed_columns, valid_flag
from ..session import use_utc

LATEST_COLUMNS = ["row_id", "timestamp", "latitude", "longitude", "speed_knots", "course_over_ground_deg", "heading_deg",
                  "navigation_status", "vessel_name"]
_SCHEMA = ("mmsi string, row_id bigint, timestamp timestamp, latitude double, longitude double, speed_knots double, "
           "course_over_ground_deg double, heading_deg double, navigation_status int, vessel_name string, broadcast_count bigint")


def start_latest_positions(raw: DataFrame, table: str, checkpoint: str, available_now: bool = False) -> StreamingQuery:
    """Keep ``table`` up to date from a stream of landed broadcasts (text fields and ``row_id``).

    The row with the latest timestamp counts, of several the one landed last, however late
    any of them arrives. ``available_now`` stops when all files present are read.
    """
    use_utc(raw.sparkSession)
    typed = raw.select(*typed_columns(["mmsi", *LATEST_COLUMNS]))
    # Structs compare by their first fields.
    order = ["timestamp", "row_id"]
    last = F.struct(*order, *[c for c in LATEST_COLUMNS if c not in order])
    latest = typed.where(valid_flag(typed)).groupBy("mmsi").agg(F.max(last).alias("last"), F.count("*").alias("broadcast_count"))

    def save(batch: DataFrame, batch_id: int) -> None:
        batch.select("mmsi", *[f"last.{c}" for c in LATEST_COLUMNS], "broadcast_count").write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")

    writer = latest.writeStream.outputMode("update").foreachBatch(save).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_latest_positions(spark: SparkSession, table: str) -> DataFrame:
    """One row per vessel, as of the last finished micro-batch."""
    marks = spark._jvm.org.apache.hadoop.fs.Path(f"{table}/batch_id=*/_SUCCESS")
    finished = [str(f.getPath().getParent()) for f in marks.getFileSystem(spark._jsc.hadoopConfiguration()).globStatus(marks) or []]
    if not finished:
        return spark.createDataFrame([], _SCHEMA)
    changed = spark.read.schema(f"{_SCHEMA}, batch_id bigint").option("basePath", table).parquet(*finished)
    columns = [c for c in changed.columns if c not in ("mmsi", "batch_id")]
    return changed.groupBy("mmsi").agg(F.max_by(F.struct(*columns), "batch_id").alias("last")).select("mmsi", "last.*")
