"""Page events, service-call search and cache-key expiry on small hand-made inputs.

Page ids, users, services and keys below are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from auditlake.operators import cache_keys, search, service_calls
from auditlake.operators.ingest import ingest_unread
from auditlake.session import new_workspace
from auditlake.sources import store


def page_messages(spark, batches):
    rows = []
    for b, lines in enumerate(batches):
        for i, line in enumerate(lines):
            rows.append((0, b * 100 + i, dt.datetime(2026, 2, 2 + b), line))
    return spark.createDataFrame(rows, "partition int, offset bigint, ingest_time timestamp_ntz, value string")


@pytest.mark.parametrize(
    "start,end,ok",
    [("20180115", "20180115", True), ("20171229", "20180104", True), ("20200228", "20200301", True),
     ("20180101", "20180108", False), ("20190101", "20180103", False), ("2018-01-01", "20180102", False)],
)
def test_single_search_validation(start, end, ok):
    args = ("alice", "lookup", "192.0.2.1", "ok", start, end, 10)
    if ok:
        search.check_request(*args)
    else:
        with pytest.raises(ValueError):
            search.check_request(*args)


def test_single_search_limits_and_orders(spark):
    lines = spark.createDataFrame(
        [("f1", i, f"{i}|lookup|alice|2018-01-15 08:00:{59 - i:02d}|35|192.0.2.1|ok") for i in range(1, 6)]
        + [("f1", 9, "9|lookup|alice|2018-01-17 08:00:00|35|192.0.2.1|ok"), ("f2", 1, "1|lookup|bob|2018-01-15 08:00:00|1|192.0.2.1|ok")],
        "file_name string, line_no bigint, value string",
    )
    calls = service_calls.load_service_calls(lines)
    got = search.search_calls(calls, "alice", "lookup", "192.0.2.1", "ok", "20180115", "20180116", 3).collect()
    assert [(r.rank, r.line_no) for r in got] == [(1, 5), (2, 4), (3, 3)]
    with pytest.raises(ValueError):
        search.search_calls(calls, "alice", "lookup", "192.0.2.1", "ok", "20180115", "20180125", 3)


def test_day_distance_across_years(spark):
    req = spark.createDataFrame([(1, "20190101", "20180103"), (2, "20171229", "20180104"), (3, "2018013", "20180104")],
                                "request_id bigint, start_day string, end_day string")
    got = {r.request_id: r.day_distance for r in search.day_distance(req).collect()}
    assert got == {1: -363, 2: 6, 3: None}


def test_expiry_is_exact_on_prefix(spark):
    lines = spark.createDataFrame(
        [("k1", 1, "order:1"), ("k1", 2, "ORDER:1"), ("k1", 3, " order:1"), ("k1", 4, "orders:1"), ("k2", 1, "order:1"), ("k2", 2, "")],
        "file_name string, line_no bigint, key_text string",
    )
    exp = cache_keys.expire_keys(lines, as_of="2026-03-02 00:00:00")
    got = {(r.file_name, r.line_no): r.expires_at for r in exp.collect()}
    five_days = dt.datetime(2026, 3, 7)
    assert got == {("k1", 1): five_days, ("k1", 2): None, ("k1", 3): None, ("k1", 4): None, ("k2", 1): five_days, ("k2", 2): None}
    counts = {r.file_name: (r.keys_read, r.keys_expired) for r in cache_keys.expired_key_counts(exp).collect()}
    assert counts == {"k1": (4, 1), "k2": (2, 1)}
    keys = [tuple(r) for r in cache_keys.keys_to_expire(exp).collect()]
    assert keys == [("order:1", 2, "k1", five_days)]
    assert cache_keys.live_keys(exp, "2026-03-08 00:00:00").count() == 4


def test_ingest_unread_reads_from_positions_and_records_them(spark, sf_tiny):
    from auditlake.sources.tables import read_table

    msgs = read_table(spark, sf_tiny, "audit_messages")
    ws = new_workspace(spark, "test-resume")
    first = msgs.groupBy("topic", "partition").agg(F.max("offset").alias("o")).first()
    positions = spark.createDataFrame(
        [("audit-ingest", first.topic, first.partition, first.o, dt.datetime(2026, 3, 1))],
        "consumer string, topic string, partition_num int, offsets bigint, updated_at timestamp_ntz",
    )
    positions.write.parquet(f"{ws}/positions")
    report = ingest_unread(msgs, f"{ws}/positions", "audit-ingest", f"{ws}/store").collect()
    assert [(r.topic, r.partition, r.messages, r.next_offset) for r in report if not r.is_new] == [(first.topic, first.partition, 1, first.o + 1)]
    # Partitions without a stored position start after their present messages, and that position is stored too.
    newest = {(r.topic, r.partition): r.o + 1 for r in msgs.groupBy("topic", "partition").agg(F.max("offset").alias("o")).collect()}
    kept = spark.read.parquet(f"{ws}/positions").groupBy("topic", "partition_num").agg(F.max("offsets").alias("o")).collect()
    assert {(r.topic, r.partition_num): r.o for r in kept} == newest and not any(r.messages for r in report if r.is_new)
    kind = first.topic.split(".")[1]
    stored = store.read_records(spark, f"{ws}/store", kind).collect()
    assert all(r.partition == first.partition and r.offset >= first.o for r in stored)


def test_write_expiry_logs_each_file(spark):
    lines = spark.createDataFrame(
        [("k1", 1, "order:1"), ("k1", 2, "tmp:1"), ("k2", 1, "order:2")], "file_name string, line_no bigint, key_text string"
    )
    path = new_workspace(spark, "test-expiry")
    run_log = cache_keys.write_expiry(cache_keys.expire_keys(lines, as_of="2026-03-02 00:00:00"), path)
    got = {r.file_name: (r.keys_read, r.keys_expired, r.started_at <= r.finished_at) for r in run_log.collect()}
    assert got == {"k1": (2, 1, True), "k2": (1, 1, True)}
    assert spark.read.parquet(f"{path}/keys").count() == 3


def test_a_repaired_file_leaves_no_old_row_or_reject(spark):
    out, schema = new_workspace(spark, "test-repair"), "file_name string, line_no bigint, value string"
    call = lambda day: f"1|lookup|ana|2026-02-{day} 08:00:00|35|192.0.2.1|ok"
    load = lambda rows: service_calls.bulk_load(spark.createDataFrame(rows, schema), out)
    load([("a", 1, call("03")), ("a", 2, "broken"), ("a", 3, call("05")), ("b", 1, call("05")), ("b", 2, "broken")])
    load([("a", 1, call("04")), ("a", 2, call("05"))])
    load([("c", 1, call("03"))])
    stored = sorted((r.file_name, r.line_no, r.day.day) for r in service_calls.read_loaded_calls(spark, out).collect())
    assert stored == [("a", 1, 4), ("a", 2, 5), ("b", 1, 5), ("c", 1, 3)]
    assert [(r.file_name, r.line_no) for r in spark.read.parquet(f"{out}/rejects").collect()] == [("b", 2)]


def test_listing_a_key_file_again_replaces_its_keys(spark):
    path = new_workspace(spark, "test-expiry-again")
    for rows in ([("k1", 1, "order:1"), ("k1", 2, "order:2"), ("k2", 1, "tmp:1")], [("k1", 1, "order:3")]):
        lines = spark.createDataFrame(rows, "file_name string, line_no bigint, key_text string")
        run_log = cache_keys.write_expiry(cache_keys.expire_keys(lines, as_of="2026-03-02 00:00:00"), path)
    assert [(r.file_name, r.keys_read) for r in run_log.collect()] == [("k1", 1)]
    assert sorted(r.key_text for r in spark.read.parquet(f"{path}/keys").collect()) == ["order:3", "tmp:1"]
