"""Service-call lines: loading, rejects and call analytics.

A line is ``seq|service|user|yyyy-MM-dd HH:mm:ss|elapsed|ip|result``; field 0
is ignored and fields after 6 are ignored. Values are kept exactly as written.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from auditlake.functions.columns import parse_ntz
from auditlake.operators.ranking import top_n_per_group
from auditlake.schemas import SERVICE_CALL_REJECTS, SERVICE_CALLS
from auditlake.sources.file_rows import file_group, replace_files

TIME_FORMAT = "yyyy-MM-dd HH:mm:ss"
# Formats that different sources write; with slashes the day comes before the month.
TIME_FORMATS = (TIME_FORMAT, "dd/MM/yyyy HH:mm:ss")
PLACEHOLDER_TIME = "1999-09-09 09:09:09"
STORED_REJECTS = StructType([*SERVICE_CALL_REJECTS.fields, StructField("file_group", IntegerType())])
FIELDS = ["service_name", "user_name", "op_time", "elapsed", "ip", "result"]


def parse_service_lines(lines: DataFrame, time_formats=(TIME_FORMAT,)) -> DataFrame:
    """Every line with its fields, ``day`` and a reject ``reason`` (null when it loads).

    A time may have any of ``time_formats``, whatever the other lines of its file have.
    """
    fields = F.split(F.col("value"), r"\|", -1)
    op_time = F.coalesce(*(parse_ntz(F.get(fields, 3), f) for f in time_formats))
    reason = F.when(F.size(fields) < 7, F.lit("missing_field")).when(op_time.isNull(), F.lit("bad_time"))
    return lines.select(
        "file_name",
        "line_no",
        F.to_date(op_time).alias("day"),
        F.get(fields, 1).alias("service_name"),
        F.get(fields, 2).alias("user_name"),
        op_time.alias("op_time"),
        F.get(fields, 4).alias("elapsed"),
        F.get(fields, 5).alias("ip"),
        F.get(fields, 6).alias("result"),
        F.col("value").alias("raw_line"),
        reason.alias("reason"),
    )


def load_service_calls(lines: DataFrame) -> DataFrame:
    """Loadable lines: ``file_name, line_no, day, service_name, user_name, op_time, elapsed, ip, result``."""
    return parse_service_lines(lines).where(F.col("reason").isNull()).drop("raw_line", "reason")


def service_call_rejects(lines: DataFrame) -> DataFrame:
    """Lines that do not load, with ``missing_field`` (fewer than 7 fields) or ``bad_time``."""
    return parse_service_lines(lines).where(F.col("reason").isNotNull()).select("file_name", "line_no", "raw_line", "reason")


def fill_missing_timestamps(lines: DataFrame, placeholder: str = PLACEHOLDER_TIME) -> DataFrame:
    """Times with a placeholder for a missing (null or empty) one instead of a reject."""
    raw = F.get(F.split(F.col("value"), r"\|", -1), 3)
    missing = raw.isNull() | (raw == "")
    return lines.select(
        "file_name",
        "line_no",
        raw.alias("raw_time"),
        F.when(missing, F.to_timestamp_ntz(F.lit(placeholder))).otherwise(parse_ntz(raw, TIME_FORMAT)).alias("op_time"),
        missing.alias("filled"),
    )


def failure_rates(calls: DataFrame) -> DataFrame:
    """Per service and day: calls, calls whose result is 'ok' (any case, spaces ignored) and the failure share."""
    ok = F.lower(F.trim(F.col("result"))) == "ok"
    return (
        calls.groupBy("service_name", "day")
        .agg(F.count(F.lit(1)).alias("calls"), F.count_if(ok).alias("ok_calls"))
        .withColumn("failure_share", (F.col("calls") - F.col("ok_calls")) / F.col("calls"))
    )


def with_elapsed_ms(calls: DataFrame) -> DataFrame:
    """Calls whose ``elapsed`` is a whole number of digits, with it as ``elapsed_ms``."""
    return calls.where(F.col("elapsed").rlike("^[0-9]+$")).withColumn("elapsed_ms", F.col("elapsed").try_cast("bigint")).where(
        F.col("elapsed_ms").isNotNull()
    )


def latency_quantiles(calls: DataFrame, accuracy: int = 10_000) -> DataFrame:
    """Approximate p50, p95, p99 of elapsed per service (rank error at most 1/accuracy of the calls)."""
    q = F.percentile_approx("elapsed_ms", [0.5, 0.95, 0.99], accuracy)
    return (
        with_elapsed_ms(calls)
        .groupBy("service_name")
        .agg(F.count(F.lit(1)).alias("calls"), q.alias("_q"))
        .select(
            "service_name",
            "calls",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p95"),
            F.col("_q")[2].alias("p99"),
        )
    )


def slowest_calls(calls: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` slowest calls of each service (ties by time, file and line)."""
    order = [F.col("elapsed_ms").desc(), F.col("op_time").asc(), F.col("file_name").asc(), F.col("line_no").asc()]
    ranked = top_n_per_group(with_elapsed_ms(calls), ["service_name"], order, n)
    return ranked.select("service_name", "rank", "elapsed_ms", "user_name", "op_time", "file_name", "line_no")


def bulk_load(lines: DataFrame, out: str, time_formats=(TIME_FORMAT,)) -> None:
    """Load service-call lines into ``out/calls`` (partitioned by day) and ``out/rejects`` (by group of files).

    Loading a file again replaces all its rows and rejects, also where a repaired line moved to another day.
    """
    parsed = parse_service_lines(lines, time_formats).persist()
    try:
        files = parsed.select("file_name")
        replace_files(parsed.where(F.col("reason").isNull()), files, f"{out}/calls", SERVICE_CALLS, "day")
        rejects = parsed.where(F.col("reason").isNotNull()).withColumn("file_group", file_group())
        replace_files(rejects, files, f"{out}/rejects", STORED_REJECTS, "file_group")
    finally:
        parsed.unpersist()


def read_loaded_calls(spark, out: str) -> DataFrame:
    """The loaded calls in their declared column order (the table the search reads)."""
    return spark.read.schema(SERVICE_CALLS).parquet(f"{out}/calls").select(*[f.name for f in SERVICE_CALLS.fields])
