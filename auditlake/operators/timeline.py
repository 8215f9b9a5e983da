"""Everything one user did, across the three audit logs and the service calls, as one numbered timeline."""

from __future__ import annotations

import datetime as dt
import functools

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.ranking import running_count

MAX_DAYS = 7


def _days(first_day: str, last_day: str) -> None:
    span = (dt.date.fromisoformat(last_day) - dt.date.fromisoformat(first_day)).days + 1
    if not 1 <= span <= MAX_DAYS:
        raise ValueError(f"{first_day} to {last_day} must be a span of 1 to {MAX_DAYS} days")


def user_timeline(hdfs: DataFrame, hive: DataFrame, yarn: DataFrame, calls: DataFrame, user_name: str, first_day: str, last_day: str) -> DataFrame:
    """``seq, op_time, log_name, partition, position, ip, action, object, outcome`` of a user's records and calls.

    They count by the day they were logged, whenever they arrived. Raises ``ValueError`` for a reversed span or one of more than
    seven days. Numbering follows time, then log, partition and position, and runs in many tasks.
    """
    _days(first_day, last_day)
    access = F.when(F.col("allowed"), "allowed").when(~F.col("allowed"), "denied").otherwise("")
    named = F.filter(F.array("db", "table_name"), lambda x: x != "")
    nothing = F.lit("")
    shapes = [
        (hdfs, "topic", "partition", "offset", F.col("cmd"), F.col("src"), access),
        (hive, "topic", "partition", "offset", F.col("cmd"), F.array_join(named, "."), nothing),
        (yarn, "topic", "partition", "offset", F.col("operation"), F.col("app_id"), F.col("result")),
        (calls.withColumn("partition", F.lit(None).cast("int")), "file_name", "partition", "line_no", F.col("service_name"), nothing, F.col("result")),
    ]
    mine = (F.col("user_name") == user_name) & F.to_date("op_time").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date"))
    parts = [
        df.where(mine).select("op_time", F.col(log).alias("log_name"), F.col(part).alias("partition"), F.col(at).alias("position"), "ip",
                              action.alias("action"), thing.alias("object"), outcome.alias("outcome"), F.lit(0).alias("all"))
        for df, log, part, at, action, thing, outcome in shapes
    ]
    rows = functools.reduce(DataFrame.unionByName, parts)
    order = [F.col("op_time"), F.col("log_name"), F.col("partition"), F.col("position")]
    rows = running_count(rows, "all", order, F.lit(True), "earlier")
    return rows.select((F.col("earlier") + 1).alias("seq"), "op_time", "log_name", "partition", "position", "ip", "action", "object", "outcome")
