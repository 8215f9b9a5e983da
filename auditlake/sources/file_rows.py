"""Tables of lines that came in files: loading a file again replaces everything it gave before."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from auditlake.session import cut_lineage
from auditlake.sources.store import path_exists

FILE_GROUPS = 64


def file_group(name: str = "file_name") -> Column:
    """A partition for rows without a day: one of 64 groups of files, so folders do not grow with the number of files."""
    return (F.crc32(F.col(name).cast("binary")) % FILE_GROUPS).cast("int")


def _write(rows: DataFrame, path: str, partition: str, mode: str) -> None:
    ordered = rows.hint("rebalance", partition).sortWithinPartitions(partition, "file_name", "line_no")
    ordered.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(partition).parquet(path)


def replace_files(rows: DataFrame, files: DataFrame, path: str, schema: StructType, partition: str) -> None:
    """Store ``rows`` in place of all that the files named in ``files`` (column ``file_name``) gave before.

    Only partitions that hold older rows of these files are rewritten; new files are appended.
    Rows are sorted by file within a partition, so the search for older rows skips most of
    the table by its statistics. A load that died half-way is put right by running it again.
    """
    spark, names = rows.sparkSession, [f.name for f in schema.fields]
    rows = rows.select(*names)
    if not path_exists(spark, path):
        return _write(rows, path, partition, "append")
    files = files.select("file_name").distinct()
    span = files.agg(F.min("file_name").alias("first"), F.max("file_name").alias("last")).first()
    stored = spark.read.schema(schema).parquet(path).select(*names)
    older = stored.where(F.col("file_name").between(span.first, span.last)).join(files, "file_name", "left_semi")
    stale = [r[0] for r in older.select(partition).distinct().collect()]  # at most one row per partition
    if not stale:
        return _write(rows, path, partition, "append")
    inside = F.col(partition).isin(stale)
    whole = cut_lineage(stored.where(inside).join(files, "file_name", "left_anti").unionByName(rows.where(inside)))
    _write(whole, path, partition, "overwrite")
    left = {r[0] for r in whole.select(partition).distinct().collect()}
    for value in set(stale) - left:  # an overwrite leaves partitions alone of which it has no rows
        whole.limit(0).drop(partition).write.mode("overwrite").parquet(f"{path}/{partition}={value}")
    _write(rows.where(~inside), path, partition, "append")
