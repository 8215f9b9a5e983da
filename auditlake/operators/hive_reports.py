"""Hive metastore analytics over parsed Hive records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.ranking import global_row_number

DDL_VERBS = ("create_table", "drop_table", "alter_table")


def table_access_ranking(records: DataFrame) -> DataFrame:
    """Tables ranked by metastore requests (descending), then db and table name."""
    counts = (
        records.where((F.col("db") != "") & (F.col("table_name") != ""))
        .groupBy("db", "table_name")
        .agg(F.count(F.lit(1)).alias("accesses"), F.count_distinct("user_name").alias("users"))
    )
    ranked = global_row_number(counts, [F.col("accesses").desc(), F.col("db").asc(), F.col("table_name").asc()])
    return ranked.select("db", "table_name", "accesses", "users", "rank")


def ddl_changes(records: DataFrame, verbs=DDL_VERBS) -> DataFrame:
    """Table creations, drops and alterations per event day, database, table and verb."""
    verb = F.lit(None).cast("string")
    for v in reversed(verbs):
        verb = F.when(F.col("cmd").startswith(v), F.lit(v)).otherwise(verb)
    return (
        records.withColumn("verb", verb)
        .where(F.col("verb").isNotNull())
        .groupBy(F.to_date("op_time").alias("day"), "db", "table_name", "verb")
        .agg(F.count(F.lit(1)).alias("changes"), F.count_distinct("user_name").alias("users"))
    )
