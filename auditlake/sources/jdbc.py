"""Report tables in a relational database through Spark's JDBC source.

Exports append in batches through a bounded number of connections (one per
write partition); any failed insert fails the job. Reads are split into
parallel partitions by equality predicates or a numeric column range.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_COLUMN_TYPES = {
    "user_name": "VARCHAR(256)",
    "log_level": "VARCHAR(32)",
    "ip": "VARCHAR(64)",
    "operation": "VARCHAR(512)",
    "app_id": "VARCHAR(128)",
    "result": "VARCHAR(64)",
    "cmd": "VARCHAR(512)",
    "db": "VARCHAR(256)",
    "table_name": "VARCHAR(256)",
    "src": "VARCHAR(4000)",
}


def export_report(report: DataFrame, url: str, table: str, properties: dict | None = None,
                  connections: int = 15, batch_size: int = 10_000) -> None:
    """Append report rows to ``table``, keeping the report's column order.

    At most ``connections`` JDBC connections are open at once; rows go in
    batches of ``batch_size``. The table is append-only: running the same days
    again appends the same rows again.
    """
    types = ", ".join(f"{c} {REPORT_COLUMN_TYPES[c]}" for c in report.columns if c in REPORT_COLUMN_TYPES)
    writer = (
        report.coalesce(connections)
        .write.mode("append")
        .option("batchsize", batch_size)
        .option("numPartitions", connections)
        .option("isolationLevel", "READ_COMMITTED")
    )
    if types:
        writer = writer.option("createTableColumnTypes", types)
    writer.jdbc(url, table, properties=properties or {})


def read_report(spark: SparkSession, url: str, table: str, user_name: str, report_day: str,
                properties: dict | None = None, predicates: list[str] | None = None) -> DataFrame:
    """Rows of ``table`` for one user and report day, every stored copy returned.

    ``predicates`` split the read into parallel partitions (one query each);
    the equality conditions are pushed down to the database.
    """
    reader_props = properties or {}
    if predicates:
        df = spark.read.jdbc(url, table, predicates=predicates, properties=reader_props)
    else:
        df = spark.read.jdbc(url, table, properties=reader_props)
    return df.where((F.col("user_name") == user_name) & (F.col("report_day") == F.lit(report_day).cast("date")))
