"""Jobs over the stored audit tables: scans, the union view, compaction, re-ingest, scheduled reports.

Each job first ingests ``audit_messages`` into a fresh store below
``spark.checkpoint.dir`` (the same write path as the streaming ingest, run
once over the whole table) and then works on that store.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from auditlake.operators import activity, reports
from auditlake.operators.ingest import ingest_batch, ingest_unread, reingest_day as reingest
from auditlake.operators.refile import refile_by_event_day
from auditlake.session import cut_lineage, new_workspace
from auditlake.sources import store
from auditlake.sources.tables import read_table

DEFAULT_DAY = "2026-02-16"
DEFAULT_CONSUMER = "audit-ingest"
ALIAS = "audit_records"


def build_store(spark: SparkSession, tables_dir: str, name: str = "store", kinds=store.KINDS) -> str:
    """Ingest all messages of ``kinds`` into a new store folder and return its root."""
    root = new_workspace(spark, name)
    ingest_batch(read_table(spark, tables_dir, "audit_messages"), root, kinds)
    return root


def scan_day(spark, tables_dir, day: str = DEFAULT_DAY):
    root = build_store(spark, tables_dir, kinds=("hdfs",))
    return store.scan_day(spark, root, "hdfs", day)


def alias_union(spark, tables_dir, name: str = ALIAS):
    root = build_store(spark, tables_dir)
    return store.alias_union(spark, root, name)


def compact_closed_day(spark, tables_dir, day: str = DEFAULT_DAY):
    root = build_store(spark, tables_dir)
    rows = []
    for kind, topic in (("hdfs", "audit.hdfs"), ("hive", "audit.hive"), ("yarn", "audit.yarn")):
        before, after = store.compact_day(spark, root, kind, day)
        rows.append((topic, before, after))
    return spark.createDataFrame(rows, "topic string, records_before bigint, records_after bigint").select(
        "topic", F.lit(day).cast("date").alias("day"), "records_before", "records_after"
    )


def reingest_day(spark, tables_dir, day: str = DEFAULT_DAY):
    root = build_store(spark, tables_dir)
    reingest(read_table(spark, tables_dir, "audit_messages"), root, day)
    frames = [
        store.scan_day(spark, root, kind, day).select("topic", "partition", "offset").distinct()
        for kind in store.KINDS
    ]
    counts = functools.reduce(DataFrame.unionByName, frames).groupBy("topic").agg(F.count(F.lit(1)).alias("records"))
    topics = spark.createDataFrame([("audit.hdfs",), ("audit.hive",), ("audit.yarn",)], "topic string")
    return topics.join(counts, "topic", "left").select(
        "topic", F.lit(day).cast("date").alias("day"), F.coalesce("records", F.lit(0)).cast("long").alias("records")
    )


def _stored_report(spark, tables_dir, kind, days=()):
    """Count the stored records of ``days`` (all days if none are given), write the report by day and read it back."""
    root, out = build_store(spark, tables_dir, kinds=(kind,)), new_workspace(spark, "report")
    records = store.scan_days(spark, root, kind, days) if days else store.read_records(spark, root, kind)
    report = reports.daily_counts(records, kind)
    reports.write_report(report, out, days=days)
    return spark.read.schema(report.schema).parquet(out).select(*report.columns)


def yarn_daily_counts(spark, tables_dir, days=()):
    """How often each user did each YARN operation, per stored day."""
    return _stored_report(spark, tables_dir, "yarn", days)


def hive_daily_counts(spark, tables_dir, days=()):
    """How often each user asked the metastore for what, per stored day."""
    return _stored_report(spark, tables_dir, "hive", days)


def daily_report_run(spark, tables_dir, report_day: str = DEFAULT_DAY):
    """Write the Hive and YARN reports for one day (scanning only that day) and summarise what was written."""
    root = build_store(spark, tables_dir, kinds=("hive", "yarn"))
    out = new_workspace(spark, "reports")
    return reports.run_daily_reports(spark, root, report_day, out=out)


def _unread(spark, tables_dir, consumer, new_partitions, known=True):
    """Run a consumer's ingest from (a copy of) its stored positions; its report and the folder of its positions."""
    ws = new_workspace(spark, "consumer")
    positions = read_table(spark, tables_dir, "stream_positions")
    (positions if known else positions.limit(0)).write.parquet(f"{ws}/positions")
    report = ingest_unread(read_table(spark, tables_dir, "audit_messages"), f"{ws}/positions", consumer, f"{ws}/store", new_partitions=new_partitions)
    return report, ws


def ingest_progress(spark, tables_dir, consumer: str = DEFAULT_CONSUMER):
    """Ingest the whole topic log as a new consumer; returns the positions from which its next run starts."""
    _, ws = _unread(spark, tables_dir, consumer, "first", known=False)
    return spark.read.parquet(f"{ws}/positions").select("consumer", "topic", F.col("partition_num").alias("partition"), F.col("offsets").alias("next_offset"))


def ingest_resume_from_positions(spark, tables_dir, consumer: str = DEFAULT_CONSUMER):
    """Ingest what lies at or after the consumer's positions and store the new ones; returns the messages read."""
    report, _ = _unread(spark, tables_dir, consumer, "newest")
    messages = read_table(spark, tables_dir, "audit_messages")
    read = messages.join(report.select("topic", "partition", "start_offset"), ["topic", "partition"]).where("offset >= start_offset")
    return read.select("topic", "partition", "offset", "ingest_time").distinct()


def restart_with_new_partitions(spark, tables_dir, consumer: str = DEFAULT_CONSUMER):
    """Restart a consumer whose topics may have gained partitions: those are read whole, the others from their positions on."""
    return _unread(spark, tables_dir, consumer, "gained")[0]


def stream_late_records(spark, tables_dir):
    """Count the stored records that arrived on a later day than they were logged, then file them under that day and rebuild its reports."""
    root = build_store(spark, tables_dir)
    late = cut_lineage(activity.late_records(store.alias_union(spark, root)))
    refile_by_event_day(spark, root, f"{root}/reports")
    return late


def refile_late_records(spark, tables_dir):
    """File all stored records under their event days and rebuild the reports of the days this changes."""
    root = build_store(spark, tables_dir)
    return refile_by_event_day(spark, root, f"{root}/reports")
