"""Golden audit lines: one per line layout, plus malformed lines.

All lines, users, hosts and addresses here are made up for the test.
"""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from auditlake.operators.audit_parse import audit_records, audit_rejects, parse_audit

T = "\t"
HDFS_HEAD = "2018-05-04 15:40:18,123 INFO FSNamesystem.audit: "
HDFS_TAIL = f"{T}ip=/192.0.2.1{T}cmd=open{T}src=%s{T}dst=null{T}perm=null{T}proto=rpc"
HDFS = {
    "hdfs_direct": HDFS_HEAD + f"allowed=true{T}ugi=alice@EXAMPLE.COM (auth:KERBEROS)" + HDFS_TAIL % "/data/a",
    "hdfs_service": HDFS_HEAD + f"allowed=true{T}ugi=hive/node1@EXAMPLE.COM (auth:KERBEROS)" + HDFS_TAIL % "/t/dt=1/f",
    "hdfs_simple": HDFS_HEAD + f"allowed=false{T}ugi=alice (auth:SIMPLE)" + HDFS_TAIL % "/data/a",
    "hdfs_proxy": HDFS_HEAD + f"allowed=true{T}ugi=bob (auth:PROXY) via hive/node1@EXAMPLE.COM (auth:KERBEROS)" + HDFS_TAIL % "/data/a",
    "hdfs_space": HDFS_HEAD + f"allowed=true{T}ugi=alice@EXAMPLE.COM (auth:KERBEROS)" + HDFS_TAIL % "/data/a b",
}
HDFS_EXPECTED = {
    "hdfs_direct": ("alice", True, "/data/a"),
    "hdfs_service": ("hive", True, "/t/dt=1/f"),
    "hdfs_simple": ("alice", False, "/data/a"),
    "hdfs_proxy": ("bob", True, "/data/a"),
    "hdfs_space": ("alice", True, "/data/a b"),
}

HIVE_PREFIX = f"2018-05-28 09:00:01,456 INFO  [pool-1] HiveMetaStore.audit - ugi=alice@EXAMPLE.COM{T}ip=/192.0.2.1{T}cmd="
HIVE = {
    "hive_bare": ("get_all_databases", ("get_all_databases", "", "", "")),
    "hive_one_arg": ("get_database: sales", ("get_database: sales", "", "", "")),
    "hive_pattern": ("get_tables: db=sales pat=ord*", ("get_tables:", "sales", "ord*", "")),
    "hive_three_words": ("Metastore shutdown complete.", ("Metastore shutdown complete.", "", "", "")),
    "hive_table": (f"get_table : db=sales tbl=orders{T}", ("get_table :", "sales", "", "orders")),
    "hive_five_words": ("Shutting down the object store...", ("Shutting down the object store...", "", "", "")),
    "hive_object": (
        "create_table: Table(tableName:orders, dbName:sales, owner:alice, createTime:0, retention:0)",
        ("create_table:", "sales", "", "orders"),
    ),
}

YARN_PREFIX = f"18/05/31 10:48:07|~|WARN|~|resourcemanager.RMAuditLogger|~|USER=alice{T}"
FAIL_BODY = (
    f"IP=192.0.2.1{T}OPERATION=AM Released Container{T}TARGET=Scheduler%sRESULT=FAILURE{T}"
    f"DESCRIPTION=Trying to release container not owned by app or with invalid id.{T}"
    f"PERMISSIONS=Unauthorized access or invalid container{T}APPID=application_1%sCONTAINERID=container_1"
)
YARN = {
    "yarn_container": f"OPERATION=AM Allocated Container{T}TARGET=SchedulerApp{T}RESULT=SUCCESS{T}APPID=application_1{T}CONTAINERID=container_1",
    "yarn_container_glued": f"OPERATION=AM Allocated Container{T}TARGET=SchedulerApp{T}RESULT=SUCCESS{T}APPID=application_1CONTAINERID=container_1",
    "yarn_failure": FAIL_BODY % (T, T),
    "yarn_failure_spaced": FAIL_BODY % ("      ", T),
    "yarn_sample": FAIL_BODY % ("      ", ""),
    "yarn_app": f"OPERATION=Application Finished - Succeeded{T}TARGET=RMAppManager{T}RESULT=SUCCESS{T}APPID=application_1",
    "yarn_app_spaced": f"OPERATION=Application Finished - Succeeded{T}TARGET=RMAppManager   RESULT=SUCCESS{T}APPID=application_1",
    "yarn_other": f"OPERATION=Kill Application Request{T}TARGET=ClientRMService{T}RESULT=SUCCESS",
}
FAILURE = dict(
    ip="192.0.2.1", operation="AM Released Container", target="Scheduler", result="FAILURE",
    description="Trying to release container not owned by app or with invalid id.",
    permissions="Unauthorized access or invalid container", app_id="application_1", container_id="container_1",
)
CONTAINER = dict(operation="AM Allocated Container", target="SchedulerApp", result="SUCCESS", app_id="application_1", container_id="container_1")
APP = dict(operation="Application Finished - Succeeded", target="RMAppManager", result="SUCCESS", app_id="application_1")
YARN_EXPECTED = {
    "yarn_container": CONTAINER,
    "yarn_container_glued": CONTAINER,
    "yarn_failure": FAILURE,
    "yarn_failure_spaced": FAILURE,
    "yarn_sample": FAILURE,
    "yarn_app": APP,
    "yarn_app_spaced": APP,
    "yarn_other": dict(operation="Kill Application Request", target="ClientRMService", result="SUCCESS"),
}
YARN_FIELDS = ["ip", "operation", "target", "result", "description", "permissions", "app_id", "container_id"]


def messages(spark, topic, lines):
    rows = [(topic, 0, i, dt.datetime(2018, 6, 1, 12, 0, 0), None, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "topic string, partition int, offset bigint, ingest_time timestamp_ntz, msg_key string, value string")


def by_offset(df):
    return {r["offset"]: r for r in df.collect()}


def test_hdfs_golden_lines(spark):
    names = list(HDFS)
    recs = by_offset(audit_records(messages(spark, "audit.hdfs", [HDFS[n] for n in names]), "hdfs"))
    for i, name in enumerate(names):
        r = recs[i]
        assert (r.user_name, r.allowed, r.src) == HDFS_EXPECTED[name], name
        assert r.op_time == dt.datetime(2018, 5, 4, 15, 40, 18)
        assert (r.ip, r.cmd, r.proto, r.dst, r.perm) == ("192.0.2.1", "open", "rpc", "null", "null")
        assert r.day == dt.date(2018, 6, 1)


def test_hive_golden_lines(spark):
    names = list(HIVE)
    recs = by_offset(audit_records(messages(spark, "audit.hive", [HIVE_PREFIX + HIVE[n][0] for n in names]), "hive"))
    for i, name in enumerate(names):
        r = recs[i]
        assert (r.cmd, r.db, r.pattern, r.table_name) == HIVE[name][1], name
        assert (r.user_name, r.log_level, r.ip) == ("alice", "INFO", "192.0.2.1")
        assert r.op_time == dt.datetime(2018, 5, 28, 9, 0, 1)


def test_yarn_golden_lines_without_skip(spark):
    names = list(YARN)
    msgs = messages(spark, "audit.yarn", [YARN_PREFIX + YARN[n] for n in names])
    recs = by_offset(audit_records(msgs, "yarn", yarn_skip_field_counts=()))
    for i, name in enumerate(names):
        r = recs[i]
        want = {f: "" for f in YARN_FIELDS} | YARN_EXPECTED[name]
        assert {f: r[f] for f in YARN_FIELDS} == want, name
        assert (r.user_name, r.log_level, r.op_time) == ("alice", "WARN", dt.datetime(2018, 5, 31, 10, 48, 7))


def test_yarn_default_skips_six_and_seven_fields(spark):
    names = list(YARN)
    msgs = messages(spark, "audit.yarn", [YARN_PREFIX + YARN[n] for n in names])
    outcomes = {r["offset"]: r["outcome"] for r in parse_audit(msgs, "yarn").collect()}
    skipped = {names[o] for o, v in outcomes.items() if v == "skipped"}
    assert skipped == {"yarn_container", "yarn_sample"}
    # A trailing tab does not count as a field.
    msgs = messages(spark, "audit.yarn", [YARN_PREFIX + YARN["yarn_container_glued"] + T + T])
    assert [r.outcome for r in parse_audit(msgs, "yarn").collect()] == ["stored"]


@pytest.mark.parametrize(
    "topic,kind,line,reason",
    [
        ("audit.hdfs", "hdfs", "", "bad_time"),
        ("audit.hive", "hive", "", "bad_time"),
        ("audit.yarn", "yarn", "", "bad_time"),
        ("audit.hdfs", "hdfs", None, "bad_time"),
        ("audit.hdfs", "hdfs", "corrupt 1", "bad_time"),
        ("audit.hive", "hive", "corrupt 1", "bad_time"),
        ("audit.yarn", "yarn", "corrupt 1", "bad_time"),
        ("audit.hdfs", "hdfs", "2018-05-04 15:40:18,123 INFO", "missing_field"),
        ("audit.hdfs", "hdfs", HDFS["hdfs_direct"].replace("2018-05-04 15:40:18", "2026-02-30 25:61:00"), "bad_time"),
        ("audit.yarn", "yarn", "26/02/30 25:61:00|~|INFO|~|x|~|USER=x" + T + "OPERATION=y", "bad_time"),
        ("audit.yarn", "yarn", "26/02/03 01:02:03|~|INFO|~|x|~|USER=" + T + "OPERATION=y", "missing_field"),
    ],
)
def test_malformed_lines_are_rejected(spark, topic, kind, line, reason):
    rows = audit_rejects(messages(spark, topic, [line]), kinds=(kind,)).collect()
    assert [(r.kind, r.reason, r.raw_line) for r in rows] == [(kind, reason, line or "")]


def test_carriage_return_and_copies(spark):
    line = HDFS["hdfs_direct"] + "\r"
    msgs = messages(spark, "audit.hdfs", [line]).unionByName(messages(spark, "audit.hdfs", [line]))
    recs = audit_records(msgs, "hdfs").collect()
    assert len(recs) == 1 and recs[0].proto == "rpc"


def test_every_message_has_exactly_one_outcome(spark, odd_dir):
    from auditlake.sources.tables import read_table

    msgs = read_table(spark, odd_dir, "audit_messages")
    for kind, topic in (("hdfs", "audit.hdfs"), ("hive", "audit.hive"), ("yarn", "audit.yarn")):
        outcomes = parse_audit(msgs, kind).select("topic", "partition", "offset", "outcome").distinct()
        per_key = outcomes.groupBy("topic", "partition", "offset").count()
        assert per_key.where(F.col("count") > 1).count() == 0
        distinct = msgs.where(F.col("topic") == topic).select("partition", "offset").distinct().count()
        assert outcomes.count() == distinct
