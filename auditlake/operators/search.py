"""Service-call search: exact match on user, service, address and result over one to seven days.

Requests are validated as data (``validate_requests``) and a single request
is validated in Python before any data is read (``search_calls``). Matching
rows come back ordered by time, file and line, ranked, up to the request's
row limit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.columns import parse_yyyymmdd

MAX_DAYS = 7
MAX_ROWS = 10_000
MATCH_FIELDS = ["user_name", "service_name", "ip", "result"]
RESULT_ORDER = ["op_time", "file_name", "line_no"]
# First-phase spread of one request's matches over this many tasks.
SALT_BUCKETS = 32


def day_distance(requests: DataFrame) -> DataFrame:
    """Signed calendar days from ``start_day`` to ``end_day`` (``yyyyMMdd``); null if either is not a date."""
    return requests.select(
        "request_id",
        F.datediff(parse_yyyymmdd(F.col("end_day")), parse_yyyymmdd(F.col("start_day"))).alias("day_distance"),
    )


def validate_requests(requests: DataFrame, max_days: int = MAX_DAYS, max_rows: int = MAX_ROWS) -> DataFrame:
    """Each request with its dates, signed span, ``valid`` and the first failing ``reason``."""
    start, end = parse_yyyymmdd(F.col("start_day")), parse_yyyymmdd(F.col("end_day"))
    span = F.datediff(end, start)
    missing = None
    for f in MATCH_FIELDS:
        m = F.col(f).isNull() | (F.col(f) == "")
        missing = m if missing is None else missing | m
    limit = F.col("max_rows")
    reason = (
        F.when(start.isNull() | end.isNull(), F.lit("bad_day"))
        .when(span < 0, F.lit("reversed"))
        .when(span > max_days - 1, F.lit("span_too_long"))
        .when(limit.isNull() | (limit < 1) | (limit > max_rows), F.lit("bad_limit"))
        .when(missing, F.lit("missing_value"))
    )
    return requests.select(
        "request_id",
        start.alias("start_date"),
        end.alias("end_date"),
        span.alias("day_span"),
        reason.isNull().alias("valid"),
        reason.alias("reason"),
    )


def search_requests(calls: DataFrame, requests: DataFrame, salt_buckets: int = SALT_BUCKETS) -> DataFrame:
    """Answer every valid request; invalid ones give no rows.

    Each request is expanded to its (at most seven) days and equi-joined with
    the stored calls on day and the four match fields. The requested days are
    few, so they also go to the scan as a filter that picks day partitions. The first ``max_rows``
    per request are picked in two phases: first within (request, salt)
    groups, capped at the largest allowed limit, then per request over at most
    ``salt_buckets * 10,000`` rows, so a request matching a hot user never
    sorts all its matches in one task.
    """
    checked = validate_requests(requests).where("valid")
    wanted = (
        requests.join(checked.select("request_id", "start_date", "end_date"), "request_id")
        .select("request_id", *MATCH_FIELDS, "max_rows", F.explode(F.sequence("start_date", "end_date")).alias("day"))
    )
    days = [r.day for r in wanted.select("day").distinct().collect()]
    matches = calls.where(F.col("day").isin(days)).join(wanted, ["day", *MATCH_FIELDS])
    salt = F.pmod(F.xxhash64("file_name", "line_no"), F.lit(salt_buckets))
    order = [F.col(c).asc() for c in RESULT_ORDER]
    w1 = Window.partitionBy("request_id", "_salt").orderBy(*order)
    phase1 = (
        matches.withColumn("_salt", salt)
        .withColumn("_r1", F.row_number().over(w1))
        .where((F.col("_r1") <= F.lit(MAX_ROWS)) & (F.col("_r1") <= F.col("max_rows")))
    )
    w2 = Window.partitionBy("request_id").orderBy(*order)
    ranked = phase1.withColumn("rank", F.row_number().over(w2).cast("int")).where(F.col("rank") <= F.col("max_rows"))
    return ranked.select(
        "request_id", "rank", "file_name", "line_no", "op_time", "service_name", "user_name", "elapsed", "ip", "result"
    )


def check_request(user_name, service_name, ip, result, start_day: str, end_day: str, max_rows: int,
                  max_days: int = MAX_DAYS, max_rows_limit: int = MAX_ROWS) -> tuple[dt.date, dt.date]:
    """Validate one search request; raise ``ValueError`` with the reason, else return its dates."""
    try:
        start = dt.datetime.strptime(start_day, "%Y%m%d").date()
        end = dt.datetime.strptime(end_day, "%Y%m%d").date()
        if len(start_day) != 8 or len(end_day) != 8:
            raise ValueError
    except (TypeError, ValueError):
        raise ValueError(f"bad_day: start {start_day!r} and end {end_day!r} must be yyyyMMdd dates") from None
    span = (end - start).days
    if span < 0:
        raise ValueError(f"reversed: end {end_day} precedes start {start_day}")
    if span > max_days - 1:
        raise ValueError(f"span_too_long: {span + 1} days, at most {max_days}")
    if max_rows is None or not 1 <= max_rows <= max_rows_limit:
        raise ValueError(f"bad_limit: max_rows must be 1..{max_rows_limit}, got {max_rows}")
    for name, v in (("user_name", user_name), ("service_name", service_name), ("ip", ip), ("result", result)):
        if v is None or v == "":
            raise ValueError(f"missing_value: {name} is required")
    return start, end


def search_calls(calls: DataFrame, user_name: str, service_name: str, ip: str, result: str,
                 start_day: str, end_day: str, max_rows: int) -> DataFrame:
    """One search over a day-partitioned call table; the request is checked before any data is read.

    The day range becomes a partition filter on ``day``; the ordered limit is
    a distributed top-k.
    """
    start, end = check_request(user_name, service_name, ip, result, start_day, end_day, max_rows)
    hits = calls.where(F.col("day").between(F.lit(start), F.lit(end)))
    for f, v in zip(MATCH_FIELDS, (user_name, service_name, ip, result)):
        hits = hits.where(F.col(f) == F.lit(v))
    top = hits.orderBy(*RESULT_ORDER).limit(max_rows)
    return top.withColumn("rank", F.row_number().over(Window.orderBy(*RESULT_ORDER)).cast("int"))


def results_json(results: DataFrame) -> DataFrame:
    """One JSON document per result row with the call's fields as strings."""
    doc = F.to_json(
        F.struct(
            "service_name",
            "user_name",
            F.date_format("op_time", "yyyy-MM-dd HH:mm:ss").alias("op_time"),
            "elapsed",
            "ip",
            "result",
        )
    )
    return results.select("request_id", "rank", doc.alias("doc"))


def write_results_json(results: DataFrame, path: str) -> None:
    """Write result documents as JSON lines to a folder (one object per matched row)."""
    results_json(results).select(F.col("doc").alias("value")).write.mode("overwrite").text(path)
