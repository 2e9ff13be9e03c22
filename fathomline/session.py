"""Session helpers shared by every job: UTC time, table paths, checkpoints."""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def use_utc(spark: SparkSession) -> SparkSession:
    """Pin the session time zone to UTC; every instant in this library is UTC.

    JSON objects that repeat a key are valid too; the last value counts.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.variant.allowDuplicateKeys", "true")
    return spark


def table_path(base_dir: str, name: str) -> str:
    """Location of a landed table under ``base_dir`` (one Parquet dataset per table)."""
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one landed table, with the session pinned to UTC.

    Parquet splits only at row-group boundaries, so a small table in one or two
    row groups would be typed by one or two tasks. When the scan yields fewer
    tasks than the cluster has cores, rows are spread round-robin first; large
    tables already have enough splits and are read as they are.
    """
    use_utc(spark)
    df = spark.read.parquet(table_path(base_dir, name))
    cores = spark.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        df = df.repartition(cores)
    return df


def checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this must be set to a folder every executor can reach. Only a
    local-mode session without the setting gets a fresh private folder, so
    tests and single-machine runs work out of the box.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a shared folder "
                "(for example on HDFS or object storage) before running this job"
            )
        root = tempfile.mkdtemp(prefix="fathomline-ckpt-")
        spark.conf.set("spark.checkpoint.dir", root)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def scratch_path(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder name under the checkpoint root for one job's state."""
    root = checkpoint_root(spark)
    return os.path.join(root, f"{purpose}-{uuid.uuid4().hex}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and restart its lineage.

    Used where later steps read the same rows more than once and must see exactly
    the same partitioning and order (ranks, iterative searches).
    """
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)
