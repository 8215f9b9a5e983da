"""Checks and positions over the raw topic log (``audit_messages``)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.columns import day_key
from auditlake.operators.audit_parse import TOPIC_KINDS, kind_of_topic
from auditlake.schemas import MESSAGE_KEY


def offset_gap_check(messages: DataFrame) -> DataFrame:
    """Per topic partition: offset range, distinct messages, repeated rows and offsets never seen.

    Two aggregation levels: rows per offset (exact, skew-free since an offset
    has only its copies), then per partition with map-side partial aggregation.
    """
    per_offset = messages.groupBy(*MESSAGE_KEY).agg(F.count(F.lit(1)).alias("_rows"))
    return (
        per_offset.groupBy("topic", "partition")
        .agg(
            F.min("offset").alias("first_offset"),
            F.max("offset").alias("last_offset"),
            F.count(F.lit(1)).alias("messages"),
            F.sum("_rows").alias("_rows"),
        )
        .select(
            "topic",
            "partition",
            "first_offset",
            "last_offset",
            "messages",
            (F.col("_rows") - F.col("messages")).alias("repeated_rows"),
            (F.col("last_offset") - F.col("first_offset") + 1 - F.col("messages")).alias("missing"),
        )
    )


def positions_rows(progress: DataFrame, updated_at_col=None) -> DataFrame:
    """Progress rows in the layout of the stored-positions table, ready to append to it."""
    return progress.select(
        "consumer",
        "topic",
        F.col("partition").alias("partition_num"),
        F.col("next_offset").alias("offsets"),
        (updated_at_col if updated_at_col is not None else F.localtimestamp()).alias("updated_at"),
    )


def day_keys(messages: DataFrame) -> DataFrame:
    """Each distinct arrival day with its ``yyyyMMdd`` key and those of the next and previous day."""
    days = messages.select(F.to_date("ingest_time").alias("day")).distinct()
    return days.select(
        "day",
        day_key(F.col("day")).alias("day_key"),
        day_key(F.date_add("day", 1)).alias("next_day_key"),
        day_key(F.date_sub("day", 1)).alias("prev_day_key"),
    )


def text_lines(messages: DataFrame) -> DataFrame:
    """Raw lines for a batch parse: one per distinct message, tagged with its log kind, nothing trimmed."""
    return messages.where(F.col("topic").isin(*TOPIC_KINDS)).select(
        *MESSAGE_KEY, kind_of_topic(F.col("topic")).alias("kind"), F.coalesce("value", F.lit("")).alias("line")
    ).distinct()


def producer_host_volume(messages: DataFrame) -> DataFrame:
    """Distinct messages per topic, arrival day and producing host (a missing host as '').

    Shows which hosts feed each audit topic and when one goes quiet.
    """
    return (
        messages.select(*MESSAGE_KEY, F.to_date("ingest_time").alias("day"), F.coalesce("msg_key", F.lit("")).alias("host"))
        .distinct()
        .groupBy("topic", "day", "host")
        .agg(F.count(F.lit(1)).alias("messages"))
    )
