"""Service outages: stretches in which call after call of a service failed.

Failed calls between the same two successful ones have the same number of
successes before them. So one running count per service, which spreads over
many tasks, and one aggregate find every outage, however busy the service.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.ranking import running_count

MIN_CALLS = 3


def service_outages(calls: DataFrame, min_calls: int = MIN_CALLS) -> DataFrame:
    """One row per run of at least ``min_calls`` failed calls without a success between them.

    A call succeeds if its result is 'ok', whatever its case and surrounding spaces. Calls are ordered by time, file and line.
    ``recovered_at`` is the time of the success that ends the outage, null while it lasts.
    """
    ok = F.coalesce(F.lower(F.trim("result")) == "ok", F.lit(False))
    rows = calls.select("service_name", "op_time", "file_name", "line_no", "user_name", ok.alias("ok"))
    rows = running_count(rows, "service_name", [F.col("op_time"), F.col("file_name"), F.col("line_no")], F.col("ok"), "successes")
    failed = lambda c: F.when(~F.col("ok"), F.col(c))
    # Users are reduced first, so that a long outage does not gather its calls in one task.
    by_user = rows.groupBy("service_name", "successes", "user_name").agg(
        F.count_if(~F.col("ok")).alias("failed"), F.min(failed("op_time")).alias("first"), F.max(failed("op_time")).alias("last"), F.min(F.when(F.col("ok"), F.col("op_time"))).alias("success")
    )
    outages = by_user.groupBy("service_name", "successes").agg(
        F.min("first").alias("first_failure"), F.max("last").alias("last_failure"), F.min("success").alias("recovered_at"),
        F.sum("failed").alias("failed_calls"), F.count_if((F.col("failed") > 0) & F.col("user_name").isNotNull()).alias("users"),
    ).where(F.col("failed_calls") >= min_calls)
    numbered = running_count(outages, "service_name", [F.col("successes")], F.lit(True), "earlier")
    return numbered.select(
        "service_name", (F.col("earlier") + 1).alias("outage_no"), "first_failure", "last_failure", "recovered_at", "failed_calls", "users"
    )
