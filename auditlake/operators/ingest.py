"""Audit ingest: parse a batch of messages and store records and rejects.

``store_batch`` is the body of every ingest, batch or streaming: a streaming
query calls it from ``foreachBatch`` with each micro-batch, a batch job calls
it once with a whole table. Messages are arranged by day and position before they
are parsed, so that records are made distinct, sorted and written where they
are parsed. Only what is not stored as a record is kept in between.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.audit_parse import (
    DEFAULT_YARN_SKIP_FIELD_COUNTS,
    KIND_TOPICS,
    REJECTED,
    SKIPPED,
    STORED,
    parse_audit,
    record_columns,
)
from auditlake.operators.topic_log import positions_rows
from auditlake.schemas import AUDIT_REJECTS, MESSAGE_KEY, RECORD_SCHEMAS, SKIPPED_POSITIONS, STREAM_POSITIONS
from auditlake.session import cut_lineage
from auditlake.sources import ledger, store

log = logging.getLogger(__name__)


def with_day(parsed: DataFrame, day_basis: str = "ingest") -> DataFrame:
    """Choose the day a record is filed under: arrival (``ingest``) or ``event`` day.

    Filing by event day puts late records under the day they were logged; for
    unparseable lines the arrival day is kept.
    """
    if day_basis == "ingest":
        return parsed
    if day_basis == "event":
        return parsed.withColumn("day", F.coalesce(F.to_date("op_time"), F.col("day")))
    raise ValueError("day_basis must be 'ingest' or 'event'")


def store_batch(
    messages: DataFrame,
    kind: str,
    root: str,
    day_basis: str = "ingest",
    yarn_skip_field_counts=DEFAULT_YARN_SKIP_FIELD_COUNTS,
) -> dict[str, int]:
    """Parse the messages of one kind that the ledger does not hold yet, and store them.

    Returns how many new messages were stored, rejected and skipped.
    """
    spark = messages.sparkSession
    ledger.recover(spark, root, kind)
    new = ledger.without_held(messages.where(F.col("topic") == KIND_TOPICS[kind]), ledger.read_ledger(spark, root, kind))
    dated = new.withColumn("day", F.to_date("ingest_time"))
    counts = dict.fromkeys((STORED, REJECTED, SKIPPED), 0)
    total = ledger.begin_batch(dated, root, kind)
    if total:
        by_arrival = day_basis == "ingest"
        records = parse_audit(store.arranged(dated, total) if by_arrival else dated, kind, yarn_skip_field_counts, outcomes=(STORED,))
        append = store.append_arranged if by_arrival else store.append
        append(with_day(records, day_basis), store.records_path(root, kind), RECORD_SCHEMAS[kind])
        others = parse_audit(dated, kind, yarn_skip_field_counts, outcomes=(REJECTED, SKIPPED))
        others = with_day(others.select(*MESSAGE_KEY, "op_time", "outcome", "reason", "raw_line", "day"), day_basis).persist()
        try:
            counts |= {r.outcome: r.n for r in others.select(*MESSAGE_KEY, "outcome").distinct().groupBy("outcome").agg(F.count(F.lit(1)).alias("n")).collect()}
            for outcome, (rows, path, schema) in _other_tables(others, kind, root).items():
                if counts[outcome]:
                    store.append(rows, path, schema)
        finally:
            others.unpersist()
        counts[STORED] = total - counts[REJECTED] - counts[SKIPPED]
        ledger.finish_batch(spark, root, kind)
    log.info("%s batch: new messages by outcome: %s", kind, counts)
    return counts


def _tables(parsed: DataFrame, kind: str, root: str) -> dict:
    """Per outcome: the rows to store, their folder and their schema."""
    return {
        STORED: (parsed.where(F.col("outcome") == STORED).select(*record_columns(kind)), store.records_path(root, kind), RECORD_SCHEMAS[kind]),
        **_other_tables(parsed, kind, root),
    }


def _other_tables(parsed: DataFrame, kind: str, root: str) -> dict:
    """The same for messages that gave no record."""
    return {
        REJECTED: (
            parsed.where(F.col("outcome") == REJECTED).select(*MESSAGE_KEY, F.lit(kind).alias("kind"), "raw_line", "reason", "day"),
            store.rejects_path(root, kind), AUDIT_REJECTS,
        ),
        SKIPPED: (parsed.where(F.col("outcome") == SKIPPED).select(*MESSAGE_KEY, "day"), store.skipped_path(root, kind), SKIPPED_POSITIONS),
    }


def ingest_batch(messages: DataFrame, root: str, kinds=("hdfs", "hive", "yarn"), day_basis: str = "ingest") -> dict:
    """Ingest a whole table of messages into the store (a batch run of the streaming ingest)."""
    return {kind: store_batch(messages, kind, root, day_basis) for kind in kinds}


def outcome_counts(messages: DataFrame, kind: str, yarn_skip_field_counts=DEFAULT_YARN_SKIP_FIELD_COUNTS) -> DataFrame:
    """Distinct messages per topic, arrival day and outcome ('stored', 'rejected', 'skipped')."""
    parsed = parse_audit(messages, kind, yarn_skip_field_counts)
    return (
        parsed.select(*MESSAGE_KEY, "day", "outcome")
        .distinct()
        .groupBy("topic", "day", "outcome")
        .agg(F.count(F.lit(1)).alias("messages"))
    )


def stored_outcomes(spark, root: str, kinds=("hdfs", "hive", "yarn")) -> DataFrame:
    """Distinct stored messages per topic, day and outcome, read back from the store."""
    frames = []
    for kind in kinds:
        for outcome, df in (
            (STORED, store.read_records(spark, root, kind)),
            (REJECTED, store.read_rejects(spark, root, kind)),
            (SKIPPED, store._read(spark, store.skipped_path(root, kind), SKIPPED_POSITIONS)),
        ):
            frames.append(df.select(*MESSAGE_KEY, "day").distinct().withColumn("outcome", F.lit(outcome)))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out.groupBy("topic", "day", "outcome").agg(F.count(F.lit(1)).alias("messages"))


def reingest_day(messages: DataFrame, root: str, day, kinds=("hdfs", "hive", "yarn")) -> None:
    """Parse one arrival day again and replace what is stored of that day; other days are untouched."""
    d = F.lit(str(day)).cast("date")
    todays = messages.where(F.to_date("ingest_time") == d)
    for kind in kinds:
        parsed = parse_audit(todays, kind).persist()
        try:
            for rows, path, schema in _tables(parsed, kind, root).values():
                store.replace_days(rows, path, schema, [day])
            ledger.replace_day(parsed, root, kind, day)
        finally:
            parsed.unpersist()


def starting_offsets(messages: DataFrame, positions: DataFrame, consumer: str, new_partitions: str = "newest") -> DataFrame:
    """``topic, partition, is_new, start_offset`` per partition with messages or a stored position of the consumer.

    A stored position is the largest ``offsets`` of the consumer there. For partitions without
    one, ``new_partitions`` says where to start: ``newest`` (after the present messages),
    ``first`` (offset 0), or ``gained``: at 0 if the consumer knows the topic, whose partitions
    have then grown in number, and after the present messages where it starts on the topic for the first time.
    """
    present = messages.groupBy("topic", "partition").agg((F.max("offset") + 1).alias("newest"))
    mine = positions.where(F.col("consumer") == consumer)
    stored = mine.groupBy("topic", F.col("partition_num").alias("partition")).agg(F.max("offsets").alias("stored"))
    topics = stored.select("topic", F.lit(True).alias("known")).distinct()
    first = {"newest": F.lit(False), "first": F.lit(True), "gained": F.coalesce("known", F.lit(False))}[new_partitions]
    return present.join(stored, ["topic", "partition"], "full").join(topics, "topic", "left").select(
        "topic", "partition", F.col("stored").isNull().alias("is_new"),
        F.coalesce("stored", F.when(first, F.lit(0)).otherwise(F.col("newest"))).cast("long").alias("start_offset"),
    )


def ingest_unread(messages: DataFrame, positions_path: str, consumer: str, root: str, kinds=("hdfs", "hive", "yarn"), new_partitions: str = "newest") -> DataFrame:
    """Ingest what a consumer has not read yet, then store its new positions.

    Unread messages go through the normal ingest, which stores none twice, so a rerun after a failure adds nothing.
    Only when every write has succeeded are positions appended: those of new partitions and those that moved.
    Returns ``topic, partition, is_new, start_offset, messages, next_offset``; ``messages`` counts each message once.
    """
    spark = messages.sparkSession
    starts = cut_lineage(starting_offsets(messages, spark.read.schema(STREAM_POSITIONS).parquet(positions_path), consumer, new_partitions))
    unread = messages.join(starts.select("topic", "partition", "start_offset"), ["topic", "partition"]).where("offset >= start_offset").select(*messages.columns)
    for kind in kinds:
        store_batch(unread, kind, root)
    read = unread.select(*MESSAGE_KEY).distinct().groupBy("topic", "partition").agg(F.count(F.lit(1)).alias("messages"), (F.max("offset") + 1).alias("next"))
    report = cut_lineage(starts.join(read, ["topic", "partition"], "left").select(
        "topic", "partition", "is_new", "start_offset", F.coalesce("messages", F.lit(0)).alias("messages"), F.coalesce("next", "start_offset").alias("next_offset")
    ))
    moved = report.where(F.col("is_new") | (F.col("next_offset") != F.col("start_offset")))
    positions_rows(moved.withColumn("consumer", F.lit(consumer))).coalesce(1).write.mode("append").parquet(positions_path)
    return report


__all__ = ["ingest_unread", "starting_offsets", "store_batch", "ingest_batch", "outcome_counts", "reingest_day", "with_day", "SKIPPED"]
