"""Store operations: day scans prune partitions, compaction and re-ingest keep the same rows."""

import pytest
from pyspark.sql import functions as F

from auditlake.operators import reports
from auditlake.operators.audit_parse import audit_records
from auditlake.operators.ingest import ingest_batch, reingest_day, store_batch
from auditlake.schemas import SKIPPED_POSITIONS
from auditlake.session import new_workspace
from auditlake.sources import store
from auditlake.sources.tables import read_table
from tests.helpers import spark_rows

DAY = "2026-02-16"


@pytest.fixture(scope="module")
def built(spark, sf_tiny):
    msgs = read_table(spark, sf_tiny, "audit_messages")
    root = new_workspace(spark, "test-store")
    ingest_batch(msgs, root)
    return msgs, root


def test_scan_day_prunes_to_one_partition(spark, built):
    _, root = built
    df = store.scan_day(spark, root, "hdfs", DAY)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [isnotnull(day" in plan and "2026-02-16" in plan
    assert df.where(F.col("day") != F.lit(DAY).cast("date")).count() == 0
    empty = store.scan_day(spark, root, "hdfs", "1999-01-01")
    assert empty.count() == 0 and empty.columns == df.columns


def test_compaction_keeps_rows(spark, built):
    _, root = built
    before = spark_rows(store.read_records(spark, root, "yarn"))
    n_before, n_after = store.compact_day(spark, root, "yarn", DAY)
    assert n_before == n_after > 0
    assert spark_rows(store.read_records(spark, root, "yarn")) == before


def test_reingest_day_is_idempotent(spark, built):
    msgs, root = built
    before = spark_rows(store.read_records(spark, root, "hive"))
    reingest_day(msgs, root, DAY)
    reingest_day(msgs, root, DAY)
    assert spark_rows(store.read_records(spark, root, "hive")) == before


def test_report_write_overwrites_only_its_days(spark, built):
    msgs, root = built
    out = new_workspace(spark, "test-report")
    full = reports.daily_counts(audit_records(msgs, "yarn"), "yarn")
    reports.write_report(full, out)
    one_day = reports.daily_counts(store.scan_day(spark, root, "yarn", DAY), "yarn")
    reports.write_report(one_day, out)
    reports.write_report(one_day, out)
    got = spark.read.parquet(out).select(*full.columns)
    assert spark_rows(got) == spark_rows(full)


def test_alias_union_registers_view(spark, built):
    _, root = built
    assert not store.alias_exists(spark, "audit_union_test")
    df = store.alias_union(spark, root, "audit_union_test")
    assert store.alias_exists(spark, "audit_union_test")
    total = sum(store.read_records(spark, root, k).count() for k in store.KINDS)
    assert spark.table("audit_union_test").count() == df.count() == total


def test_backfill_day_and_bulk_load(spark, built, sf_tiny):
    from auditlake.operators import service_calls
    from auditlake.sources.tables import read_table
    from auditlake.plans import service_jobs

    msgs, root = built
    stored = store.read_records(spark, root, "hive")
    day_report = reports.backfill_day(stored, "hive", DAY)
    assert day_report.where(F.col("report_day") != F.lit(DAY).cast("date")).count() == 0
    full = reports.event_day_counts(audit_records(msgs, "hive"), "hive").where(F.col("report_day") == F.lit(DAY).cast("date"))
    assert spark_rows(day_report) == spark_rows(full)
    out = new_workspace(spark, "test-bulk")
    lines = read_table(spark, sf_tiny, "service_call_lines")
    service_calls.bulk_load(lines, out)
    service_calls.bulk_load(lines, out)
    assert spark_rows(service_calls.read_loaded_calls(spark, out)) == spark_rows(service_jobs.service_call_bulk_load(spark, sf_tiny))


def test_daily_run_summary(spark, built):
    _, root = built
    out = new_workspace(spark, "test-daily")
    summary = {r.report: (r.groups, r.records) for r in reports.run_daily_reports(spark, root, DAY, out=out).collect()}
    for kind in ("hive", "yarn"):
        day = store.scan_day(spark, root, kind, DAY)
        assert summary[kind][1] == day.count()
        assert summary[kind][0] == spark.read.parquet(f"{out}/{kind}").count()


def test_outcome_report_matches_store(spark, built):
    from auditlake.operators.ingest import outcome_counts, stored_outcomes

    msgs, root = built
    batch = outcome_counts(msgs, "hdfs").unionByName(outcome_counts(msgs, "hive")).unionByName(outcome_counts(msgs, "yarn"))
    assert spark_rows(stored_outcomes(spark, root).select(*batch.columns)) == spark_rows(batch)
    two = store.scan_days(spark, root, "hive", ["2026-02-16", "2026-02-17"])
    assert {r.day.isoformat() for r in two.select("day").distinct().collect()} <= {"2026-02-16", "2026-02-17"}


def test_records_are_written_where_they_are_parsed(spark, sf_tiny, tmp_path, monkeypatch):
    """One exchange brings copies together and sorts days apart; the parsed batch is not kept or dealt out again."""
    plans = []
    real = store._write

    def noting(df, path, *args, **kwargs):
        if path == store.records_path(str(tmp_path), "hdfs"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
            assert kwargs.get("is_arranged")
        return real(df, path, *args, **kwargs)

    monkeypatch.setattr(store, "_write", noting)
    counts = store_batch(read_table(spark, sf_tiny, "audit_messages"), "hdfs", str(tmp_path))
    assert len(plans) == 1 and plans[0].count("Exchange ") == 1 and "InMemoryTableScan" not in plans[0]
    stored = store.read_records(spark, str(tmp_path), "hdfs")
    assert counts["stored"] == stored.count() == stored.select("topic", "partition", "offset").distinct().count() > 0


def test_replacing_days_computes_each_row_once(spark, tmp_path):
    """Which days are present is read from the day alone; the other columns are not computed again for it."""
    seen = spark.sparkContext.accumulator(0)

    def noted(offset):
        seen.add(1)
        return offset

    offsets = spark.range(5).select(F.lit("t").alias("topic"), F.lit(0).alias("partition"), F.udf(noted, "long")("id").alias("offset"), F.lit(DAY).cast("date").alias("day"))
    store.replace_days(offsets, str(tmp_path / "days"), SKIPPED_POSITIONS, [DAY, "2026-02-17"])
    assert seen.value == 5
    assert store._read(spark, str(tmp_path / "days"), SKIPPED_POSITIONS).count() == 5
