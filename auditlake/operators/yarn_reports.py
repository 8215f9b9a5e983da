"""YARN resource-manager analytics over parsed YARN records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FINISHED_PREFIX = "Application Finished - "


def failed_operations(records: DataFrame) -> DataFrame:
    """Failed operations per event day, user, application and operation, with distinct containers."""
    container = F.when(F.col("container_id") != "", F.col("container_id"))
    return (
        records.where(F.col("result") == "FAILURE")
        .groupBy(F.to_date("op_time").alias("day"), "user_name", "app_id", "operation")
        .agg(F.count(F.lit(1)).alias("failures"), F.count_distinct(container).alias("containers"))
    )


def app_lifecycle(records: DataFrame) -> DataFrame:
    """One row per application: owner (user of the earliest record), time span, records, final status.

    ``min``/``max`` over structs pick "the earliest record, ties to the smallest
    user" and "the latest finish record, ties to the largest status" in one
    partial-aggregated pass, without a window or a self-join.
    """
    op = F.col("operation")
    finish = F.when(
        op.startswith(FINISHED_PREFIX),
        F.struct(F.col("op_time").alias("t"), F.substring(op, len(FINISHED_PREFIX) + 1, 1 << 30).alias("s")),
    )
    return (
        records.where(F.col("app_id") != "")
        .groupBy("app_id")
        .agg(
            F.min(F.struct("op_time", "user_name")).getField("user_name").alias("user_name"),
            F.min("op_time").alias("first_time"),
            F.max("op_time").alias("last_time"),
            F.count(F.lit(1)).alias("records"),
            F.max(finish).getField("s").alias("finish_status"),
        )
    )
