"""Streaming page popularity: running all-time totals and the current top ten.

Two chained queries, so that every message counts exactly once however the
source delivers it:

1. ``start_page_landing`` parses each micro-batch and appends events and
   rejects whose position ``(partition, offset)`` is not stored yet (the
   store's range-checked anti-join): copies and replayed batches add nothing,
   and no arrival-time watermark can drop an old message that arrives late.
2. ``start_page_totals`` reads the stored events as a file stream (each file
   once, tracked in its checkpoint) and keeps per-page totals in Spark's state
   store, restored from the checkpoint after a restart. Each trigger upserts
   the pages whose totals changed into the complete totals table and appends
   the top ten of the whole table (seed page included).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType

from auditlake.operators.pages import (
    DEFAULT_WEIGHTS,
    PAGE_KEY,
    SEED_PAGE,
    add_seed,
    parse_page_messages,
    score_expr,
    top_pages,
)
from auditlake.schemas import PAGE_EVENTS, D, L, S, I, TS
from auditlake.sources.store import append_new

STORED_EVENTS = StructType([*PAGE_EVENTS.fields, StructField("ingest_time", TS), StructField("day", D)])
STORED_REJECTS = StructType(
    [StructField("partition", I), StructField("offset", L), StructField("raw_line", S), StructField("reason", S), StructField("day", D)]
)
STORED_TEXT = StructType(
    [StructField("partition", I), StructField("offset", L), StructField("ingest_time", TS), StructField("value", S), StructField("day", D)]
)


def _start(writer, available_now: bool, trigger: str) -> StreamingQuery:
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=trigger)).start()


def start_page_text(messages: DataFrame, path: str, checkpoint: str, available_now: bool = False,
                    trigger: str = "10 seconds") -> StreamingQuery:
    """Land the page topic as text rows ``partition, offset, ingest_time, value``, one per message position.

    Nothing is parsed or trimmed; a null value is stored as ''. Rows are filed
    by arrival day.
    """

    def body(batch: DataFrame, batch_id: int) -> None:
        rows = batch.select(
            *PAGE_KEY, "ingest_time", F.coalesce(F.col("value").cast("string"), F.lit("")).alias("value"),
            F.to_date("ingest_time").alias("day"),
        )
        append_new(rows, path, STORED_TEXT, key=PAGE_KEY)

    return _start(messages.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint), available_now, trigger)


def start_page_landing(messages: DataFrame, out: str, checkpoint: str, available_now: bool = False,
                       trigger: str = "10 seconds") -> StreamingQuery:
    """Parse page messages and store new events (``out/events``) and rejects (``out/rejects``)."""

    def body(batch: DataFrame, batch_id: int) -> None:
        parsed = parse_page_messages(batch).withColumn("day", F.to_date("ingest_time")).persist()
        try:
            events = parsed.where(F.col("reason").isNull())
            append_new(events.select(*[f.name for f in STORED_EVENTS.fields]), f"{out}/events", STORED_EVENTS, key=PAGE_KEY)
            rejects = parsed.where(F.col("reason").isNotNull())
            append_new(rejects.select(*[f.name for f in STORED_REJECTS.fields]), f"{out}/rejects", STORED_REJECTS, key=PAGE_KEY)
        finally:
            parsed.unpersist()

    return _start(messages.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint), available_now, trigger)


TOTAL_BUCKETS = 64


def start_page_totals(spark: SparkSession, out: str, checkpoint: str, top_n: int = 10, weights=DEFAULT_WEIGHTS,
                      seed_page: str = SEED_PAGE, available_now: bool = False, trigger: str = "10 seconds",
                      buckets: int = TOTAL_BUCKETS) -> StreamingQuery:
    """Keep per-page totals over the stored events in ``out/totals``; append each trigger's top ``top_n`` to ``out/top``.

    The aggregation runs in update mode: each trigger hands over only the
    pages whose totals changed, and those rows replace their old values in a
    table bucketed by a hash of the page id (only touched buckets are
    rewritten). The top ``top_n`` of the whole table, seed page included, is
    then appended under ``top/batch_id=N``.
    """
    from auditlake.streaming.aggregates import replace_keys

    events = spark.readStream.schema(STORED_EVENTS).parquet(f"{out}/events")
    totals = events.groupBy("page_id").agg(F.sum(score_expr(weights)).alias("_score"))

    def emit(batch: DataFrame, batch_id: int) -> None:
        changed = batch.select(
            "page_id",
            F.col("_score").cast("double").alias("score"),
            F.pmod(F.xxhash64("page_id"), F.lit(buckets)).cast("int").alias("bucket"),
        )
        replace_keys(changed, f"{out}/totals", ["page_id"], "bucket")
        current = add_seed(read_totals(spark, out, seed_page=None), seed_page)
        top = top_pages(current, top_n).withColumn("batch_id", F.lit(batch_id))
        top.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(f"{out}/top")

    writer = totals.writeStream.outputMode("update").foreachBatch(emit).option("checkpointLocation", checkpoint)
    return _start(writer, available_now, trigger)


def read_totals(spark: SparkSession, out: str, seed_page: str | None = SEED_PAGE) -> DataFrame:
    """The complete totals table ``page_id, score``, with the seed page added when it has no events."""
    totals = spark.read.parquet(f"{out}/totals").select("page_id", "score")
    return add_seed(totals, seed_page) if seed_page is not None else totals


def run_page_popularity(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str, **kwargs) -> None:
    """Process everything available once: land the events, then bring the totals up to date."""
    from auditlake.streaming.ingest import await_all

    await_all([start_page_landing(messages, out, f"{checkpoint}/landing", available_now=True)])
    await_all([start_page_totals(spark, out, f"{checkpoint}/totals", available_now=True, **kwargs)])


def start_page_popularity(spark: SparkSession, messages: DataFrame, out: str, checkpoint: str, **kwargs) -> list[StreamingQuery]:
    """Start both queries to run continuously."""
    return [
        start_page_landing(messages, out, f"{checkpoint}/landing"),
        start_page_totals(spark, out, f"{checkpoint}/totals", **kwargs),
    ]


def latest_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """The rows of the newest ``batch_id`` partition of a snapshot folder."""
    df = spark.read.parquet(path)
    latest = df.agg(F.max("batch_id")).scalar()
    return df.where(F.col("batch_id") == latest).drop("batch_id")
