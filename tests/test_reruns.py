"""Reruns over the store: repaired lines, days without records, and partitions a consumer has not met before.

The audit lines are made up for these tests.
"""

import datetime as dt

from auditlake.operators.ingest import ingest_unread, reingest_day, store_batch
from auditlake.operators.reports import run_daily_reports
from auditlake.session import new_workspace
from auditlake.sources import ledger, store

SCHEMA = "topic string, partition int, offset long, ingest_time timestamp_ntz, msg_key string, value string"
GOOD = "2026-02-03 08:00:00,123 INFO FSNamesystem.audit: allowed=true\tugi=ana (auth:SIMPLE)\tip=/10.0.0.9\tcmd=open\tsrc=/a\tdst=null\tperm=null\tproto=rpc"
NOON = dt.datetime(2026, 2, 3, 12)


def messages(spark, rows):
    return spark.createDataFrame([("audit.hdfs", p, o, NOON, None, v) for p, o, v in rows], SCHEMA)


def test_a_repaired_line_leaves_no_reject_and_an_empty_day_reports_zero(spark):
    root = new_workspace(spark, "test-reruns")
    reingest_day(messages(spark, [(0, 1, "corrupt 1"), (0, 2, GOOD)]), root, "2026-02-03", ["hdfs"])
    assert (store.read_records(spark, root, "hdfs").count(), store.read_rejects(spark, root, "hdfs").count()) == (1, 1)
    reingest_day(messages(spark, [(0, 1, GOOD), (0, 2, GOOD)]), root, "2026-02-03", ["hdfs"])
    assert (store.read_records(spark, root, "hdfs").count(), store.read_rejects(spark, root, "hdfs").count()) == (2, 0)
    out = run_daily_reports(spark, root, "2026-02-09", out=f"{root}/reports", kinds=("hdfs",)).collect()
    assert [(r.groups, r.records) for r in out] == [(0, 0)]


def test_a_partition_first_seen_in_one_run_is_read_from_the_next(spark):
    root = new_workspace(spark, "test-positions")
    positions = f"{root}/positions"
    spark.createDataFrame([("c", "audit.hdfs", 0, 1, NOON)], "consumer string, topic string, partition_num int, offsets long, updated_at timestamp_ntz").write.parquet(positions)
    stored = []
    for upto in (2, 4, 6):
        ingest_unread(messages(spark, [(p, o, GOOD) for p in (0, 1) for o in range(upto)]), positions, "c", root, ["hdfs"])
        rows = store.read_records(spark, root, "hdfs").select("partition", "offset").collect()
        stored.append(({r.offset for r in rows if r.partition == 0}, {r.offset for r in rows if r.partition == 1}))
    assert stored == [({1}, set()), ({1, 2, 3}, {2, 3}), ({1, 2, 3, 4, 5}, {2, 3, 4, 5})]


POSITIONS = "consumer string, topic string, partition_num int, offsets long, updated_at timestamp_ntz"


def test_a_restart_reads_gained_partitions_whole_and_then_nothing(spark):
    root = new_workspace(spark, "test-gained")
    spark.createDataFrame([("c", "audit.hdfs", 0, 2, NOON), ("other", "audit.hdfs", 1, 3, NOON)], POSITIONS).write.parquet(f"{root}/positions")
    log = messages(spark, [(p, o, GOOD if o else "corrupt 1") for p in (0, 1) for o in range(5)])
    run = lambda: sorted(tuple(r) for r in ingest_unread(log, f"{root}/positions", "c", root, ["hdfs"], "gained").collect())
    assert run() == [("audit.hdfs", 0, False, 2, 3, 5), ("audit.hdfs", 1, True, 0, 5, 5)]
    before = spark.read.parquet(f"{root}/positions").count()
    assert run() == [("audit.hdfs", 0, False, 5, 0, 5), ("audit.hdfs", 1, False, 5, 0, 5)]
    assert spark.read.parquet(f"{root}/positions").count() == before and store.read_records(spark, root, "hdfs").count() == 7


def runs(spark, root):
    return sorted((r.partition, r.first_offset, r.last_offset) for r in ledger.read_ledger(spark, root, "hdfs").collect())


def test_the_ledger_joins_runs_and_keeps_replayed_messages_out(spark, monkeypatch):
    root, kept = new_workspace(spark, "test-ledger"), lambda: store.read_records(spark, root, "hdfs").count()
    batch = lambda *offsets: messages(spark, [(0, o, GOOD) for o in offsets])
    far = ledger.STRETCH
    store_batch(batch(1, 2, 2, 5, far - 1, far, far + 1), "hdfs", root)
    assert runs(spark, root) == [(0, 1, 2), (0, 5, 5), (0, far - 1, far + 1)] and kept() == 6
    # From here on ingest must manage without reading what is stored.
    monkeypatch.setattr(store, "stored_positions", None)
    monkeypatch.setattr(store, "read_records", None)
    assert store_batch(batch(1, 2, 3, 4, 5, far), "hdfs", root)["stored"] == 2
    assert store_batch(batch(far + 2), "hdfs", root)["stored"] == 1
    assert store_batch(batch(3, far), "hdfs", root) == {"stored": 0, "rejected": 0, "skipped": 0}
    monkeypatch.undo()
    assert runs(spark, root) == [(0, 1, 5), (0, far - 1, far + 2)] and kept() == 9


def test_a_batch_that_died_half_way_is_completed_once(spark, monkeypatch):
    root = new_workspace(spark, "test-died")
    store_batch(messages(spark, [(0, 1, GOOD), (0, 2, "corrupt 1")]), "hdfs", root)
    batch = messages(spark, [(0, 2, "corrupt 1"), (0, 3, GOOD), (0, 4, "corrupt 2"), (0, 5, GOOD)])

    def fail_on_rejects(df, path, schema, write=store.append):
        if "rejects" in path:
            raise OSError("made up for this test")
        write(df, path, schema)

    monkeypatch.setattr(store, "append", fail_on_rejects)
    try:
        store_batch(batch, "hdfs", root)
    except OSError:
        pass
    monkeypatch.undo()
    assert runs(spark, root) == [(0, 1, 2)] and store.read_records(spark, root, "hdfs").count() == 3
    assert store_batch(batch, "hdfs", root) == {"stored": 0, "rejected": 1, "skipped": 0}
    assert runs(spark, root) == [(0, 1, 5)]
    assert (store.read_records(spark, root, "hdfs").count(), store.read_rejects(spark, root, "hdfs").count()) == (3, 2)


def test_a_store_from_before_the_ledger_gets_one(spark):
    root = new_workspace(spark, "test-old")
    store_batch(messages(spark, [(0, o, GOOD) for o in (1, 2, 4)]), "hdfs", f"{root}/a")
    store.read_records(spark, f"{root}/a", "hdfs").write.partitionBy("day").parquet(f"{root}/b/hdfs")
    assert store_batch(messages(spark, [(0, o, GOOD) for o in (2, 3, 4)]), "hdfs", f"{root}/b")["stored"] == 1
    assert runs(spark, f"{root}/b") == [(0, 1, 4)]
