"""Append-only archive of landed response bodies, keyed by request.

Bodies are kept byte for byte, including ones that do not parse. A rerun only
appends responses whose (endpoint, response_id) is not archived yet, so
archived rows are never rewritten.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.keys import sea_state_request_key

ARCHIVE_COLUMNS = ["endpoint", "response_id", "request_key", "landed_at", "payload"]


def forecast_request_key() -> F.Column:
    """Key of a forecast request: place, period, time zone and variables."""
    return F.sha2(F.to_json(F.struct(
        F.col("latitude").cast("decimal(10,6)").cast("string").alias("latitude"),
        F.col("longitude").cast("decimal(10,6)").cast("string").alias("longitude"),
        F.date_format("start_date", "yyyy-MM-dd").alias("start_date"),
        F.date_format("end_date", "yyyy-MM-dd").alias("end_date"),
        F.col("timezone").alias("timezone"), F.col("variables").alias("variables"),
    )), 256)


def identity_request_key() -> F.Column:
    """Key of an identity search page: query, dataset, page size and offset."""
    return F.sha2(F.to_json(F.struct("query", "dataset", "page_limit", "page_offset")), 256)


def landed_payloads(forecasts: DataFrame, archive: DataFrame, identity: DataFrame) -> DataFrame:
    """Every landed response of the three endpoints with its request key and raw body."""
    f = forecasts.select(F.lit("forecast").alias("endpoint"), "response_id",
                         forecast_request_key().alias("request_key"), "landed_at", F.col("body").alias("payload"))
    a = archive.select(F.lit("archive").alias("endpoint"), "response_id",
                       sea_state_request_key(F.col("query_date"), F.col("coordinates"), F.col("variables"))
                       .alias("request_key"), "landed_at", F.col("body").alias("payload"))
    i = identity.select(F.lit("identity").alias("endpoint"), "response_id",
                        identity_request_key().alias("request_key"), "landed_at", F.col("body").alias("payload"))
    return f.unionByName(a).unionByName(i)


def _exists(spark: SparkSession, path: str) -> bool:
    jp = spark._jvm.org.apache.hadoop.fs.Path(path)
    return jp.getFileSystem(spark._jsc.hadoopConfiguration()).exists(jp)


def append_to_archive(landed: DataFrame, archive_path: str) -> int:
    """Append responses not archived yet; returns the number of rows added."""
    spark = landed.sparkSession
    new = landed
    if _exists(spark, archive_path):
        have = spark.read.parquet(archive_path).select("endpoint", "response_id")
        new = landed.join(have, ["endpoint", "response_id"], "left_anti")
    new = new.select(*ARCHIVE_COLUMNS).persist()
    try:
        added = new.count()
        if added or not _exists(spark, archive_path):
            new.write.mode("append").partitionBy("endpoint").parquet(archive_path)
    finally:
        new.unpersist()
    return added
