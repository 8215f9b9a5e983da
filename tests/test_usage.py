"""Outages, direct reads, timelines and refiled records on small inputs. All lines and calls are made up for these tests."""

import datetime as dt
import random

import pytest

from auditlake.operators.ingest import store_batch
from auditlake.operators.outages import service_outages
from auditlake.operators.refile import refile_by_event_day
from auditlake.operators.timeline import user_timeline
from auditlake.operators.warehouse import direct_reads, idle_tables
from auditlake.session import new_workspace
from auditlake.sources import store

START = dt.datetime(2026, 2, 3)
CALLS = "file_name string, line_no long, day date, service_name string, user_name string, op_time timestamp_ntz, elapsed string, ip string, result string"


def plain_outages(calls):
    out = []
    for service in {c[3] for c in calls}:
        run, number = [], 0
        for c in [*sorted((c for c in calls if c[3] == service), key=lambda c: (c[5], c[0], c[1])), None]:
            if c is not None and c[8].strip(" ").lower() != "ok":
                run.append(c)
                continue
            if len(run) >= 3:
                number += 1
                out.append((service, number, run[0][5], run[-1][5], c and c[5], len(run), len({r[4] for r in run})))
            run = []
    return sorted(out, key=str)


def test_outages_equal_a_plain_loop_over_many_tasks(spark):
    rng = random.Random(3)
    calls = [
        (f"f{rng.randrange(4)}", i, START.date(), service, f"u{rng.randrange(5)}", START + dt.timedelta(seconds=rng.randrange(900)), "1", "", rng.choice(results))
        for i, (service, results) in enumerate([("busy", ["ok"] + ["failed"] * 6)] * 900 + [("calm", [" OK ", "ok", "error"])] * 300)
    ]
    # One outage of 700 calls runs through several partitions of the sorted calls.
    calls += [("g", i, START.date(), "busy", f"u{i % 50}", START + dt.timedelta(hours=1, seconds=i), "1", "", "timeout") for i in range(700)]
    got = service_outages(spark.createDataFrame(calls, CALLS).repartition(7))
    assert sorted((tuple(r) for r in got.collect()), key=str) == plain_outages(calls)


def test_late_metastore_records_still_cover_later_reads(spark):
    at = lambda h: START + dt.timedelta(hours=h)
    hive = spark.createDataFrame(
        [("ana", at(2), "get_table", "d", "t"), ("ana", at(1), "get_table", "d", "t"), ("bo", at(9), "drop_table", "d", "t"), ("bo", at(9), "create_table", "d", "t"), ("bo", at(60), "x", "", "")],
        "user_name string, op_time timestamp_ntz, cmd string, db string, table_name string",
    )
    reads = [("ana", 0, "d.db/t/f1"), ("ana", 0, "d.db/t"), ("ana", 1, "d.db/t/f1"), ("ana", 5, "d.db/t2/f"), ("bo", 5, "d.db/t/f"), ("bo", 5, ".db/t/f"), ("bo", 5, "d.db/"), ("bo", 5, "d.dbx/t")]
    hdfs = spark.createDataFrame([(u, at(h), True, "open", f"/warehouse/managed/{p}") for u, h, p in reads] + [("cy", at(3), False, "open", "/warehouse/managed/d.db/t/f"), ("cy", at(3), True, "open", None)],
                                 "user_name string, op_time timestamp_ntz, allowed boolean, cmd string, src string")
    day = START.date()
    assert sorted(tuple(r) for r in direct_reads(hdfs, hive).collect()) == [
        (day, "ana", "d", "t", 2, 2, at(0)), (day, "ana", "d", "t2", 1, 1, at(5)), (day, "bo", "d", "t", 1, 1, at(5))
    ]
    assert sorted(tuple(r) for r in idle_tables(hdfs, hive).collect()) == [("d", "t", at(9), at(5), 2, True), ("d", "t2", None, at(5), 2, False)]


@pytest.mark.parametrize("first, last", [("2026-02-03", "2026-02-02"), ("2026-02-03", "2026-02-10")])
def test_a_reversed_or_long_span_raises(first, last):
    with pytest.raises(ValueError):
        user_timeline(None, None, None, None, "ana", first, last)


def line(day):
    return f"2026-02-{day:02} 08:00:00,123 INFO FSNamesystem.audit: allowed=true\tugi=ana (auth:SIMPLE)\tip=/10.0.0.9\tcmd=open\tsrc=/a\tdst=null\tperm=null\tproto=rpc"


def filled_store(spark):
    root = new_workspace(spark, "test-refile")
    logged = [(3, 3), (3, 3), (4, 2), (5, 2), (5, 5), (6, 5)]  # arrival day, day logged
    rows = [("audit.hdfs", 0, i, dt.datetime(2026, 2, a, 12), None, line(b)) for i, (a, b) in enumerate(logged)]
    store_batch(spark.createDataFrame(rows, "topic string, partition int, offset long, ingest_time timestamp_ntz, msg_key string, value string"), "hdfs", root)
    return root


def days(df, column="day"):
    return sorted((r[column].day, r["count"]) for r in df.groupBy(column).count().collect())


def test_refiling_moves_late_records_and_rebuilds_changed_reports_only(spark):
    root = filled_store(spark)
    run = lambda: sorted((r.day.day, *tuple(r)[2:]) for r in refile_by_event_day(spark, root, f"{root}/reports", ["hdfs"]).collect())
    assert run() == [(2, 0, 2, 0, 2), (3, 2, 0, 0, 2), (4, 1, 0, 1, 0), (5, 2, 1, 1, 2), (6, 1, 0, 1, 0)]
    assert days(store.read_records(spark, root, "hdfs")) == [(2, 2), (3, 2), (5, 2)]
    assert sorted((r.report_day.day, r.op_count) for r in spark.read.parquet(f"{root}/reports/hdfs").collect()) == [(2, 2), (5, 2)]
    assert run() == [(2, 2, 0, 0, 2), (3, 2, 0, 0, 2), (5, 2, 0, 0, 2)]


def test_a_swap_that_died_is_completed_by_the_next_run(spark, monkeypatch):
    root = filled_store(spark)

    def half(rows, path, schema, days, write=store.replace_days):
        write(rows.where("day = '2026-02-02'"), path, schema, days[:1])
        raise OSError("made up for this test")

    monkeypatch.setattr(store, "replace_days", half)
    with pytest.raises(OSError):
        refile_by_event_day(spark, root, f"{root}/reports", ["hdfs"])
    monkeypatch.undo()
    refile_by_event_day(spark, root, f"{root}/reports", ["hdfs"])
    assert days(store.read_records(spark, root, "hdfs")) == [(2, 2), (3, 2), (5, 2)]
    assert store.read_records(spark, root, "hdfs").select("offset").distinct().count() == 6
    assert sorted((r.report_day.day, r.op_count) for r in spark.read.parquet(f"{root}/reports/hdfs").collect()) == [(2, 2), (5, 2)]
