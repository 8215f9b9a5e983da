"""Batch and streaming readers for the input tables, always with a declared schema."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.schemas import INPUT_TABLES


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read one input table from ``<tables_dir>/<name>.parquet`` with its declared schema."""
    return spark.read.schema(INPUT_TABLES[name]).parquet(table_path(tables_dir, name))


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file on its file system, which may be any that Hadoop reads."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isFile()


def read_table_stream(
    spark: SparkSession, tables_dir: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read an input table as a file stream with its declared schema.

    ``<name>.parquet`` may be a folder of files landing over time or a single
    file; a single file is watched through its folder with a name filter, since
    the file source lists folders.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(INPUT_TABLES[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if _is_file(spark, path):
        return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))
    return reader.parquet(path)


def kafka_message_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topics: list[str],
    starting_offsets: str = "latest",
    max_offsets_per_trigger: int | None = None,
    extra_options: dict | None = None,
) -> DataFrame:
    """Audit or page-event topics from Kafka, in the columns of ``audit_messages``.

    A first run starts at the newest offsets; later runs resume from the query's
    checkpoint. ``max_offsets_per_trigger`` caps a micro-batch over all
    partitions together. Needs the spark-sql-kafka package on the classpath.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", max_offsets_per_trigger)
    for key, value in (extra_options or {}).items():
        reader = reader.option(key, value)
    return reader.load().select(
        "topic",
        "partition",
        "offset",
        F.col("timestamp").cast("timestamp_ntz").alias("ingest_time"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("value").cast("string").alias("value"),
    )


def read_text_logs(spark: SparkSession, path: str, kind: str | None = None) -> DataFrame:
    """Raw log files as one row per line (``value``), tagged with the file they came from."""
    df = spark.read.text(path).select("value", F.col("_metadata.file_name").alias("file_name"))
    return df.withColumn("kind", F.lit(kind)) if kind else df
