"""Continuous load of service-call files as they land in a folder.

Each file arrives whole and is read once: the file source records processed
files in the query's checkpoint, so a restart neither skips nor repeats a
file. Large files are read in blocks by several tasks, and lines are numbered from the
line counts of the blocks before them, so keys are ``(file_name, line_no)``
exactly as in the batch load, which also stores the lines of each micro-batch.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.operators.service_calls import bulk_load


def number_lines(lines: DataFrame) -> DataFrame:
    """``file_name, line_no, value`` from ``file_name, block, value`` as the text source reads them.

    ``block`` is where in its file a line's block starts. The text source reads
    the lines of a block in order and in one task, so their row ids grow by one.
    """
    rows = lines.withColumn("id", F.monotonically_increasing_id())
    before = Window.partitionBy("file_name").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = rows.groupBy("file_name", "block").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
    blocks = blocks.select("file_name", "block", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("shift"))
    return rows.join(blocks, ["file_name", "block"]).select("file_name", (F.col("id") + F.col("shift")).alias("line_no"), "value")


def start_service_file_stream(
    spark: SparkSession,
    landing: str,
    out: str,
    checkpoint: str,
    available_now: bool = False,
    trigger: str = "1 minute",
    max_files_per_trigger: int | None = None,
    file_name: Column | None = None,
) -> StreamingQuery:
    """Watch ``landing`` for new files; store calls in ``out/calls`` and bad lines in ``out/rejects``.

    ``file_name`` names a line's file from the source's ``_metadata``; by default it is the name of the file itself.
    """
    reader = spark.readStream.format("text").option("lineSep", "\n").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    name = F.col("_metadata.file_name") if file_name is None else file_name
    lines = reader.load(landing).select(name.alias("file_name"), F.col("_metadata.file_block_start").alias("block"), "value")

    def body(batch: DataFrame, batch_id: int) -> None:
        bulk_load(number_lines(batch), out)

    w = lines.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)).start()
