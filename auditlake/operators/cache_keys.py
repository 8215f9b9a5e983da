"""Cache-key expiry: give keys with a configured prefix a time to live.

Matching is exact: case matters and nothing is trimmed, so ``ORDER:1``,
`` order:1`` and ``orders:1`` do not match the prefix ``order:``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.session import cut_lineage
from auditlake.sources.file_rows import file_group, replace_files

DEFAULT_PREFIX = "order:"
DEFAULT_TTL_SECONDS = 432_000  # five days


def expiry_time(as_of: str, ttl_seconds: int) -> str:
    t = dt.datetime.fromisoformat(as_of) + dt.timedelta(seconds=ttl_seconds)
    return t.strftime("%Y-%m-%d %H:%M:%S.%f")


def expire_keys(lines: DataFrame, as_of: str, prefix: str = DEFAULT_PREFIX, ttl_seconds: int = DEFAULT_TTL_SECONDS) -> DataFrame:
    """Every listed key with ``expires_at`` = as_of + ttl when it starts with ``prefix``, else null."""
    expires = F.to_timestamp_ntz(F.lit(expiry_time(as_of, ttl_seconds)))
    return lines.select(
        "file_name",
        "line_no",
        "key_text",
        F.when(F.startswith(F.col("key_text"), F.lit(prefix)), expires).alias("expires_at"),
    )


def live_keys(expiry: DataFrame, at: str) -> DataFrame:
    """Keys still live at time ``at``: no expiry, or an expiry later than ``at``."""
    t = F.to_timestamp_ntz(F.lit(at))
    return expiry.where(F.col("expires_at").isNull() | (F.col("expires_at") > t))


def expired_key_counts(expiry: DataFrame) -> DataFrame:
    """Per key file: lines read (empty ones included) and lines given an expiry."""
    return expiry.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("keys_read"), F.count("expires_at").alias("keys_expired")
    )


def keys_to_expire(expiry: DataFrame) -> DataFrame:
    """Distinct keys with an expiry: how many lines list them, the first file by name, and the expiry."""
    return (
        expiry.where(F.col("expires_at").isNotNull())
        .groupBy("key_text")
        .agg(
            F.count(F.lit(1)).alias("listings"),
            F.min("file_name").alias("first_file"),
            F.max("expires_at").alias("expires_at"),
        )
    )


def write_expiry(expiry: DataFrame, path: str) -> DataFrame:
    """Write the expiry table ``<path>/keys`` and a log of its files; return this run's log.

    Each key is stored with the time it was set, read from the clock of the task that set it. The log table
    ``<path>/runs`` has, per file, the first and last of these times and how many keys were read and set.
    Loading a file again replaces its keys.
    """
    millis = F.reflect(F.lit("java.lang.System"), F.lit("currentTimeMillis")).cast("long")
    timed = expiry.withColumns({"set_at": F.timestamp_millis(millis).cast("timestamp_ntz"), "file_group": file_group()})
    replace_files(timed, expiry, f"{path}/keys", timed.schema, "file_group")
    files = expiry.select("file_name").distinct()
    keys = expiry.sparkSession.read.schema(timed.schema).parquet(f"{path}/keys").join(files, "file_name", "left_semi")
    run_log = cut_lineage(keys.groupBy("file_name").agg(
        F.count(F.lit(1)).alias("keys_read"),
        F.count("expires_at").alias("keys_expired"),
        F.min("set_at").alias("started_at"),
        F.max("set_at").alias("finished_at"),
    ))
    run_log.write.mode("append").parquet(f"{path}/runs")
    return run_log
