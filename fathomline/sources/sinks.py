"""Writers for clean tables and reports.

Clean tables are written as CSV (with a header, also when empty) and as
Parquet, overwriting. Reports are small tables written as JSON lines, each
with the provenance of its sources (path and size of every input file).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def write_clean(df: DataFrame, out_dir: str, name: str, partition_by: list[str] | None = None,
                formats: tuple[str, ...] = ("csv", "parquet")) -> dict[str, str]:
    """Save ``df`` as ``out_dir/name.csv`` and ``out_dir/name.parquet``, overwriting."""
    paths = {}
    for fmt in formats:
        path = f"{out_dir.rstrip('/')}/{name}.{fmt}"
        w = df.write.mode("overwrite")
        if partition_by:
            w = w.partitionBy(*partition_by)
        if fmt == "csv":
            csv_ready = df.select(*[
                F.to_json(F.col(f.name)).alias(f.name)
                if f.dataType.typeName() in ("map", "array", "struct", "variant") else F.col(f.name)
                for f in df.schema.fields
            ])
            w = csv_ready.write.mode("overwrite")
            if partition_by:
                w = w.partitionBy(*partition_by)
            w.option("header", True).csv(path)
        else:
            w.parquet(path)
        paths[fmt] = path
    return paths


def input_provenance(df: DataFrame) -> DataFrame:
    """Path and size of every file a file-based DataFrame reads (from Spark's file metadata)."""
    return df.select(F.col("_metadata.file_path").alias("source_path"),
                     F.col("_metadata.file_size").alias("source_size")).distinct()


def source_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Provenance rows (path, size) of the given input folders or files, from the file system."""
    rows = []
    for p in paths:
        jp = spark._jvm.org.apache.hadoop.fs.Path(p)
        fs = jp.getFileSystem(spark._jsc.hadoopConfiguration())
        it = fs.listFiles(jp, True)
        while it.hasNext():
            st = it.next()
            if not st.getPath().getName().startswith((".", "_")):
                rows.append((st.getPath().toString(), int(st.getLen())))
    return spark.createDataFrame(rows, "source_path string, source_size bigint")


def write_reports(reports: dict[str, DataFrame], out_dir: str, provenance: DataFrame | None = None) -> dict[str, str]:
    """Save each report as JSON lines under ``out_dir/reports/NAME``; provenance goes alongside."""
    paths = {}
    base = f"{out_dir.rstrip('/')}/reports"
    for name, df in reports.items():
        path = f"{base}/{name}"
        df.write.mode("overwrite").json(path)
        paths[name] = path
    if provenance is not None:
        path = f"{base}/provenance"
        provenance.write.mode("overwrite").json(path)
        paths["provenance"] = path
    return paths


def schema_report(df: DataFrame, units: dict[str, str] | None = None) -> DataFrame:
    """The output schema as a table: column, type, nullability and unit."""
    units = units or {}
    rows = [(f.name, f.dataType.simpleString(), f.nullable, units.get(f.name)) for f in df.schema.fields]
    return df.sparkSession.createDataFrame(rows, "column_name string, data_type string, nullable boolean, unit string")
