"""Daily activity reports over stored audit records, and their writers.

Each report counts one kind's records per report day and dimension set; the
counts are partial-aggregated on the map side, so a hot user or address costs
one row per map task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.session import cut_lineage

REPORT_KEYS = {
    "hdfs": ["cmd", "ip", "src"],
    # Address before command, as the report table lays them out.
    "hive": ["log_level", "ip", "cmd", "db", "table_name"],
    "yarn": ["log_level", "ip", "operation", "app_id", "result"],
}


def daily_counts(records: DataFrame, kind: str, day_col: str = "day") -> DataFrame:
    """``user_name, report_day, <kind keys>, op_count`` from one record per message.

    ``day_col`` is the stored (arrival) day by default; pass an event-day column
    to report by the day events happened.
    """
    keys = REPORT_KEYS[kind]
    return (
        records.groupBy("user_name", F.col(day_col).alias("report_day"), *keys)
        .agg(F.count(F.lit(1)).alias("op_count"))
        .select("user_name", "report_day", *keys, "op_count")
    )


def event_day_counts(records: DataFrame, kind: str) -> DataFrame:
    """Report rows stamped with the day each event happened (``op_time``'s date)."""
    return daily_counts(records.withColumn("event_day", F.to_date("op_time")), kind, "event_day")


def write_report(report: DataFrame, path: str, fmt: str = "parquet", days=()) -> None:
    """Write report rows partitioned by ``report_day``, replacing the days present and those of ``days``.

    Dynamic partition overwrite makes a rerun of the same days idempotent and
    leaves every other day untouched. A day of ``days`` without rows loses its old ones.
    """
    def write(rows: DataFrame, to: str) -> None:
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("report_day").format(fmt).save(to)

    report = cut_lineage(report) if days else report
    write(report.hint("rebalance", "report_day"), path)
    if days:
        present = {str(r.report_day) for r in report.select("report_day").distinct().collect()}
        for day in {str(d) for d in days} - present:
            report.limit(0).drop("report_day").write.mode("overwrite").format(fmt).save(f"{path}/report_day={day}")


def report_totals(report: DataFrame, name: str, report_day) -> DataFrame:
    """One row ``report, report_day, groups, records`` for a day's report rows (zeros when empty)."""
    return report.agg(
        F.lit(name).alias("report"),
        F.to_date(F.lit(str(report_day))).alias("report_day"),
        F.count(F.lit(1)).alias("groups"),
        F.coalesce(F.sum("op_count"), F.lit(0)).cast("long").alias("records"),
    )


def records_of_event_day(records: DataFrame, day) -> DataFrame:
    """Records whose own time falls on ``day``, whatever day they are stored under."""
    return records.where(F.to_date("op_time") == F.lit(str(day)).cast("date"))


def backfill_day(records: DataFrame, kind: str, day) -> DataFrame:
    """One event day's report rebuilt from a store holding mixed arrival days, stamped with that day."""
    return event_day_counts(records_of_event_day(records, day), kind)


def run_daily_reports(spark, root: str, report_day, out: str | None = None, jdbc: dict | None = None,
                      kinds=("hive", "yarn")) -> DataFrame:
    """The scheduled daily run: each kind's report for ``report_day`` in one job.

    Only that day's partition of each stored table is scanned. Reports go to
    ``out/<kind>`` (replacing that day, so a rerun leaves the same rows) or,
    with ``jdbc={"url": ..., "tables": {"hive": ..., "yarn": ...}}``, are
    appended to relational tables. Returns one summary row per report.
    """
    from auditlake.sources import store
    from auditlake.sources.jdbc import export_report

    totals = []
    for kind in kinds:
        report = cut_lineage(daily_counts(store.scan_day(spark, root, kind, report_day), kind))
        if jdbc:
            export_report(report, jdbc["url"], jdbc["tables"][kind], jdbc.get("properties"))
        if out:
            write_report(report, f"{out}/{kind}", days=[report_day])
        totals.append(report_totals(report, kind, report_day))
    result = totals[0]
    for t in totals[1:]:
        result = result.unionByName(t)
    return result


def yesterday() -> str:
    """The report day of a scheduled run: the day before today."""
    import datetime as dt

    return (dt.date.today() - dt.timedelta(days=1)).isoformat()
