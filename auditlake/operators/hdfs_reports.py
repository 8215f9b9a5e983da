"""HDFS access analytics over parsed HDFS records."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.functions.columns import normalize_principal


def denied_access(records: DataFrame) -> DataFrame:
    """Denied accesses per event day, user, command and path, with first and last time."""
    return (
        records.where(F.col("allowed") == F.lit(False))
        .groupBy(F.to_date("op_time").alias("day"), "user_name", "cmd", "src")
        .agg(
            F.count(F.lit(1)).alias("attempts"),
            F.min("op_time").alias("first_time"),
            F.max("op_time").alias("last_time"),
        )
    )


def hot_directories(records: DataFrame, levels: int = 3) -> DataFrame:
    """Accesses below each ``levels``-deep directory prefix of absolute paths.

    ``src`` is cut before its ``levels + 1``-th '/', so ``/warehouse/managed/a.db/t/f``
    counts under ``/warehouse/managed/a.db``; shorter paths count as themselves.
    """
    return (
        records.where(F.col("src").startswith("/"))
        .groupBy(F.substring_index("src", "/", levels + 1).alias("directory"))
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("user_name").alias("users"),
            F.count_if(F.col("allowed") == F.lit(False)).alias("denied"),
        )
    )


def data_changes(records: DataFrame, commands=("delete", "rename")) -> DataFrame:
    """Audit trail of path-changing commands: who changed which path, when, and if allowed."""
    return records.where(F.col("cmd").isin(*commands)).select(
        "topic", "partition", "offset", "op_time", "user_name", "cmd", "src", "dst", "allowed"
    )


def proxy_access(records_with_ugi: DataFrame) -> DataFrame:
    """Accesses made on behalf of a user by a proxying service (``ugi`` holds `` via ``)."""
    ugi = F.col("ugi")
    proxy = normalize_principal(F.regexp_extract(ugi, r" via ([^ ]*)", 1))
    return (
        records_with_ugi.where(ugi.contains(" via "))
        .groupBy(F.to_date("op_time").alias("day"), "user_name", proxy.alias("proxy_user"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def principal_directory(records_with_ugi: DataFrame) -> DataFrame:
    """Each principal (first word of ``ugi``) with the user name it reduces to and its record count."""
    principal = F.substring_index("ugi", " ", 1)
    return (
        records_with_ugi.groupBy(principal.alias("principal"))
        .agg(F.count(F.lit(1)).alias("records"))
        .select("principal", normalize_principal(F.col("principal")).alias("user_name"), "records")
    )


def command_mix(records: DataFrame) -> DataFrame:
    """Per event day and command: records, distinct users and the share of denied attempts."""
    return (
        records.groupBy(F.to_date("op_time").alias("day"), "cmd")
        .agg(
            F.count(F.lit(1)).alias("records"),
            F.count_distinct("user_name").alias("users"),
            F.count_if(F.col("allowed") == F.lit(False)).alias("denied"),
        )
        .withColumn("denied_share", F.col("denied") / F.col("records"))
    )
