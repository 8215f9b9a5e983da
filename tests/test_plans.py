"""Plans stay on the JVM and push their filters into the scans."""

import pytest

from auditlake.operators.audit_parse import audit_records, audit_rejects
from auditlake.operators.pseudonyms import pseudonymised
from auditlake.operators.reports import daily_counts
from auditlake.sources import ledger, store
from auditlake.sources.tables import read_table


def hdfs_report(spark, tables_dir):
    return daily_counts(audit_records(read_table(spark, tables_dir, "audit_messages"), "hdfs"), "hdfs")


def hive_report(spark, tables_dir):
    return daily_counts(audit_records(read_table(spark, tables_dir, "audit_messages"), "hive"), "hive")


def yarn_report(spark, tables_dir):
    return daily_counts(audit_records(read_table(spark, tables_dir, "audit_messages"), "yarn"), "yarn")


def rejects(spark, tables_dir):
    return audit_rejects(read_table(spark, tables_dir, "audit_messages"))


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_topic_filter_and_pruning_reach_the_scan(spark, sf_tiny):
    plan = plan_of(hive_report(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(topic), EqualTo(topic,audit.hive)]" in plan
    assert "ReadSchema: struct<topic:string,partition:int,offset:bigint,ingest_time:timestamp_ntz,value:string>" in plan


def test_raw_lines_stay_where_they_are_read(spark, sf_tiny):
    df = audit_records(read_table(spark, sf_tiny, "audit_messages"), "hdfs", columns=["user_name", "cmd"])
    exchanges = [line for line in plan_of(df).splitlines() if "Exchange" in line]
    assert len(exchanges) == 1
    assert "user_name" in exchanges[0] and "value" not in exchanges[0] and "raw_line" not in exchanges[0]


def test_search_reads_only_requested_days(spark):
    from pyspark.sql import functions as F

    from auditlake.operators import search
    from auditlake.session import new_workspace

    rows = spark.createDataFrame(
        [("f", 1, "2018-01-15", "s", "u", "2018-01-15 01:00:00", "1", "i", "ok")],
        "file_name string, line_no bigint, day string, service_name string, user_name string, op_time string, elapsed string, ip string, result string",
    ).withColumn("day", F.to_date("day")).withColumn("op_time", F.to_timestamp_ntz("op_time"))
    path = new_workspace(spark, "test-search")
    rows.write.partitionBy("day").parquet(path)
    calls = spark.read.parquet(path)
    df = search.search_calls(calls, "u", "s", "i", "ok", "20180115", "20180116", 5)
    assert "PartitionFilters: [isnotnull(day" in plan_of(df)
    assert df.count() == 1


def test_records_get_their_pseudonyms_where_they_are_written(spark, tmp_path):
    plan = plan_of(pseudonymised(store.alias_union(spark, str(tmp_path)), "made up for this test", written_by=["kind", "day"]))
    written, moved = plan.split("REBALANCE_PARTITIONS_BY_COL")
    assert "sha2(" in written and "sha2(" not in moved


def test_copies_of_a_position_need_no_exchange_of_their_own(spark):
    rows = [("t", 0, o, "2026-02-03") for o in (4, 5, 5, 5, 6, 9, 9, ledger.STRETCH - 1, ledger.STRETCH)]
    positions = spark.createDataFrame(rows, "topic string, partition int, offset long, day string").repartition(3)
    runs = ledger.position_runs(positions)
    assert plan_of(runs).count("Exchange hashpartitioning") == 2  # by stretch, then by partition and day
    assert sorted((r.first_offset, r.last_offset) for r in runs.collect()) == [(4, 6), (9, 9), (ledger.STRETCH - 1, ledger.STRETCH)]
