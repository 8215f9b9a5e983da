"""User analytics against straightforward Python recomputations over the same records."""

import collections
import datetime as dt

import pytest
from pyspark.sql import functions as F

from auditlake.operators import activity, graph, yarn_reports
from auditlake.operators.audit_parse import all_audit_records, audit_records
from auditlake.sources.tables import read_table


@pytest.fixture(scope="module")
def recs(spark, odd_dir):
    msgs = read_table(spark, odd_dir, "audit_messages")
    df = all_audit_records(msgs).persist()
    return df, [r.asDict() for r in df.collect()]


def test_sessions_match_bruteforce(spark, recs):
    df, rows = recs
    # Small buckets so that sessions cross bucket boundaries.
    got = sorted(tuple(r) for r in activity.user_sessions(df, gap_seconds=1800, bucket_seconds=600).collect())
    by_user = collections.defaultdict(list)
    for r in rows:
        by_user[r["user_name"]].append((r["op_time"], r["kind"]))
    want = []
    gap = dt.timedelta(seconds=1800)
    for user, evs in by_user.items():
        evs.sort()
        cur = None
        for t, k in evs:
            if cur is None or t - cur[2] > gap:
                if cur:
                    want.append((user, cur[1], cur[2], cur[3], len(cur[4])))
                cur = [user, t, t, 0, set()]
            cur[2], cur[3] = t, cur[3] + 1
            cur[4].add(k)
        want.append((user, cur[1], cur[2], cur[3], len(cur[4])))
    assert got == sorted(want)


def test_exact_gap_continues_session(spark):
    t0 = dt.datetime(2026, 2, 2, 10, 0, 0)
    rows = [("u", t0, "hdfs"), ("u", t0 + dt.timedelta(minutes=30), "hive"), ("u", t0 + dt.timedelta(minutes=60, microseconds=1), "yarn")]
    df = spark.createDataFrame(rows, "user_name string, op_time timestamp_ntz, kind string")
    got = [tuple(r) for r in activity.user_sessions(df).orderBy("session_start").collect()]
    assert [(g[3], g[4]) for g in got] == [(2, 2), (1, 1)]


def test_sequence_matches_bruteforce(spark, recs):
    df, rows = recs
    got = {(r.topic, r.partition, r.offset): (r.seq, r.gap_seconds) for r in activity.activity_sequence(df, bucket_seconds=600).collect()}
    by_user = collections.defaultdict(list)
    for r in rows:
        by_user[r["user_name"]].append((r["op_time"], r["topic"], r["partition"], r["offset"]))
    for user, evs in by_user.items():
        evs.sort()
        prev = None
        for i, e in enumerate(evs, 1):
            gap = None if prev is None else (e[0] - prev).total_seconds()
            seq, g = got[e[1:]]
            assert seq == i
            assert (g is None and gap is None) or abs(g - gap) < 1e-6
            prev = e[0]


def test_components_match_union_find(spark, recs):
    df, rows = recs
    got = {r.user_name: (r.component, r.size) for r in graph.shared_address_components(df).collect()}
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            x = parent[x]
        return x

    by_ip = collections.defaultdict(set)
    for r in rows:
        if r["ip"]:
            by_ip[r["ip"]].add(r["user_name"])
            find(r["user_name"])
    for users in by_ip.values():
        users = sorted(users)
        for u in users[1:]:
            a, b = find(users[0]), find(u)
            if a != b:
                parent[max(a, b)] = min(a, b)
    members = collections.defaultdict(list)
    for u in parent:
        members[find(u)].append(u)
    want = {}
    for ms in members.values():
        for u in ms:
            want[u] = (min(ms), len(ms))
    assert got == want


def test_first_seen_and_fanout(spark, recs):
    df, rows = recs
    first = {r.user_name: tuple(r)[1:] for r in activity.user_first_seen(df).collect()}
    fan = {r.user_name: tuple(r)[1:] for r in activity.user_ip_fanout(df).collect()}
    by_user = collections.defaultdict(list)
    for r in rows:
        by_user[r["user_name"]].append(r)
    for user, rs in by_user.items():
        t = min(r["op_time"] for r in rs)
        k = min(r["kind"] for r in rs if r["op_time"] == t)
        assert first[user] == (t, k, len({r["kind"] for r in rs}), len(rs))
        ips = collections.Counter(r["ip"] for r in rs if r["ip"])
        if ips:
            top = sorted(ips.items(), key=lambda kv: (-kv[1], kv[0]))[0][0]
            assert fan[user] == (len(ips), sum(ips.values()), top)
        else:
            assert user not in fan


def test_top_users_and_heavy_hitters(spark, recs):
    df, rows = recs
    counts = collections.Counter((r["op_time"].date(), r["user_name"]) for r in rows)
    got = [tuple(r) for r in activity.top_users_per_day(df).collect()]
    by_day = collections.defaultdict(list)
    for (d, u), n in counts.items():
        by_day[d].append((-n, u))
    want = []
    for d, lst in by_day.items():
        for rank, (neg, u) in enumerate(sorted(lst)[:10], 1):
            want.append((d, rank, u, -neg))
    assert sorted(got) == sorted(want)
    totals = collections.Counter(r["user_name"] for r in rows)
    n = sum(totals.values())
    hh = {r.user_name: r.records for r in activity.heavy_hitters(df, "user_name").collect()}
    assert hh == {u: c for u, c in totals.items() if c >= 0.01 * n}


def test_app_lifecycle(spark, odd_dir):
    msgs = read_table(spark, odd_dir, "audit_messages")
    yarn = audit_records(msgs, "yarn").persist()
    got = {r.app_id: tuple(r)[1:] for r in yarn_reports.app_lifecycle(yarn).collect()}
    apps = collections.defaultdict(list)
    for r in yarn.collect():
        if r.app_id:
            apps[r.app_id].append(r)
    prefix = "Application Finished - "
    for app, rs in apps.items():
        t0 = min(r.op_time for r in rs)
        owner = min(r.user_name for r in rs if r.op_time == t0)
        fin = [(r.op_time, r.operation[len(prefix):]) for r in rs if r.operation.startswith(prefix)]
        status = max(fin)[1] if fin else None
        assert got[app] == (owner, t0, max(r.op_time for r in rs), len(rs), status)


def test_table_ranking_matches_sort(spark, odd_dir):
    from auditlake.operators import hive_reports

    msgs = read_table(spark, odd_dir, "audit_messages")
    hive = audit_records(msgs, "hive", columns=["db", "table_name", "user_name"]).collect()
    got = [tuple(r) for r in hive_reports.table_access_ranking(spark.createDataFrame(hive)).collect()]
    acc = collections.defaultdict(list)
    for r in hive:
        if r.db and r.table_name:
            acc[(r.db, r.table_name)].append(r.user_name)
    order = sorted(acc.items(), key=lambda kv: (-len(kv[1]), kv[0][0], kv[0][1]))
    want = [(db, t, len(us), len(set(us)), rank) for rank, ((db, t), us) in enumerate(order, 1)]
    assert sorted(got, key=lambda r: r[4]) == want


def test_global_row_number_over_many_partitions(spark):
    from auditlake.operators.ranking import global_row_number

    df = spark.range(0, 5000, 1, 7).select((F.col("id") * 7919 % 5000).alias("v"))
    ranked = global_row_number(df, [F.col("v").desc()])
    assert [(r.v, r.rank) for r in ranked.orderBy("rank").collect()] == [(4999 - i, i + 1) for i in range(5000)]
