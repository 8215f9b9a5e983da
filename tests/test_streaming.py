"""Streams equal their batch form across several batches, restarts and repeated deliveries."""

import os
import uuid

import pytest
from pyspark.sql import functions as F

from auditlake.operators.audit_parse import audit_records
from auditlake.operators.ingest import store_batch
from auditlake.session import new_workspace
from auditlake.sources import store
from auditlake.sources.tables import read_table

SCHEMA = "topic string, partition int, offset bigint, ingest_time timestamp_ntz, msg_key string, value string"


def land(df, folder):
    # Each call lands one more file in the watched folder.
    df.coalesce(1).write.mode("overwrite").parquet(os.path.join(folder, f"part-{uuid.uuid4().hex}"))


def test_replayed_batch_is_stored_once(spark, odd_dir):
    msgs = read_table(spark, odd_dir, "audit_messages").where(F.col("topic") == "audit.hive")
    root = new_workspace(spark, "test-replay")
    store_batch(msgs, "hive", root)
    store_batch(msgs, "hive", root)
    stored = store.read_records(spark, root, "hive")
    assert stored.count() == audit_records(msgs, "hive").count()


def _day_counts(spark, *rows):
    return spark.createDataFrame(list(rows), "user_name string, day string, n bigint").withColumn("day", F.to_date("day"))


def test_replayed_session_batch_changes_nothing(spark):
    from auditlake.streaming.sessions import merge_batch, read_sessions

    path = new_workspace(spark, "test-session-replay")

    def records(*times):
        rows = spark.createDataFrame([("u", t, "hdfs") for t in times], "user_name string, op_time string, kind string")
        return rows.withColumn("op_time", F.to_timestamp_ntz("op_time"))

    merge_batch(records("2026-02-02 23:50:00", "2026-02-03 12:00:00"), path, 0)
    # The late record moves the session's end to the next day.
    for _ in range(2):
        merge_batch(records("2026-02-03 00:10:00"), path, 1)
    got = [(str(r.session_start), str(r.session_end), r.records) for r in read_sessions(spark, path).orderBy("session_start").collect()]
    assert got == [("2026-02-02 23:50:00", "2026-02-03 00:10:00", 2), ("2026-02-03 12:00:00", "2026-02-03 12:00:00", 1)]
