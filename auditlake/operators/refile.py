"""Filing stored records under the day they were logged instead of the day they arrived.

Only days that gain or lose records change. Their new contents are written
beside the store first, then noted, then swapped in, and their reports are rebuilt.
The note is cleared last, so a run that died is completed by the next one.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators.audit_parse import KIND_TOPICS
from auditlake.operators.reports import daily_counts, write_report
from auditlake.schemas import RECORD_SCHEMAS
from auditlake.session import cut_lineage
from auditlake.sources import store

log = logging.getLogger(__name__)


def _complete(spark: SparkSession, root: str, kind: str, reports: str | None) -> None:
    """Swap in the days that were noted, rebuild their reports and clear the note."""
    staged = f"{root}/refiled/{kind}"
    if not store.path_exists(spark, f"{staged}/days/_SUCCESS"):
        return
    noted = spark.read.parquet(f"{staged}/days")
    days = sorted(r.day for r in noted.collect())  # as many as there are days
    if not days:
        return
    schema = RECORD_SCHEMAS[kind]
    rows = store._read(spark, f"{staged}/rows", schema)
    store.replace_days(rows, store.records_path(root, kind), schema, days)
    log.info("%s reports to rebuild: %s", kind, ", ".join(map(str, days)))
    if reports:
        write_report(daily_counts(store.scan_days(spark, root, kind, days), kind), f"{reports}/{kind}", days=days)
    noted.limit(0).write.mode("overwrite").parquet(f"{staged}/days")


def refile_by_event_day(spark: SparkSession, root: str, reports: str | None = None, kinds=store.KINDS) -> DataFrame:
    """Move every stored record to the day of its own time, and rebuild the reports below ``reports`` of the days this changes.

    Returns ``topic, day, records_before, moved_in, moved_out, records_after`` for each day that holds records before or after.
    Run again, it moves nothing.
    """
    moves = []
    for kind in kinds:
        _complete(spark, root, kind, reports)
        records = store.read_records(spark, root, kind).withColumn("event_day", F.to_date("op_time"))
        counts = cut_lineage(records.groupBy("day", "event_day").agg(F.count(F.lit(1)).alias("n")))  # at most one row per pair of days
        late = counts.where("day != event_day")
        changed = cut_lineage(late.select("day").union(late.select("event_day")).distinct())
        if not changed.isEmpty():
            days = [r.day for r in changed.collect()]
            sources = [r.day for r in counts.where(F.col("event_day").isin(days)).select("day").distinct().collect()]
            new = records.where(F.col("day").isin(sources) & F.col("event_day").isin(days)).withColumn("day", F.col("event_day")).drop("event_day")
            new.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy("day").parquet(f"{root}/refiled/{kind}/rows")
            changed.coalesce(1).write.mode("overwrite").parquet(f"{root}/refiled/{kind}/days")
            _complete(spark, root, kind, reports)
        moves.append(counts.withColumn("topic", F.lit(KIND_TOPICS[kind])))
    counts = functools.reduce(DataFrame.unionByName, moves)
    moved, none = F.when(F.col("day") != F.col("event_day"), F.col("n")).otherwise(0), F.lit(0).cast("long")
    left = counts.select("topic", "day", F.col("n").alias("before"), none.alias("moved_in"), moved.alias("moved_out"))
    came = counts.select("topic", F.col("event_day").alias("day"), none.alias("before"), moved.alias("moved_in"), none.alias("moved_out"))
    days = left.union(came).groupBy("topic", "day").agg(*[F.sum(c).alias(c) for c in ("before", "moved_in", "moved_out")])
    return days.select(
        "topic", "day", F.col("before").alias("records_before"), "moved_in", "moved_out", (F.col("before") + F.col("moved_in") - F.col("moved_out")).alias("records_after")
    )
