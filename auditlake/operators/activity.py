"""User activity analytics across the HDFS, Hive and YARN records.

Inputs are records of all kinds in one frame (``topic, partition, offset,
kind, day, user_name, op_time, ip``), one row per distinct message.

Per-user ordering (sessions, sequences) must not put a hot user's whole
history into one task: rows are first ordered inside ``(user, time bucket)``
windows (ten minutes by default, so even a user with a third of all records
spreads over thousands of tasks), and only the small per-bucket summaries are
ordered per user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.functions.columns import hour_of, seconds_between
from auditlake.operators.ranking import top_n_per_group

KINDS = ("hdfs", "hive", "yarn")


def epoch_micros(ts: Column) -> Column:
    """Microseconds since 1970-01-01 of a ``timestamp_ntz`` (no time zone involved)."""
    return F.timestamp_diff("MICROSECOND", F.to_timestamp_ntz(F.lit("1970-01-01 00:00:00")), ts)


def user_daily_activity(records: DataFrame, service_calls: DataFrame | None = None) -> DataFrame:
    """Per user and event day: records of each kind, plus service calls when given."""
    rows = records.select("user_name", F.to_date("op_time").alias("day"), "kind")
    if service_calls is not None:
        rows = rows.unionByName(service_calls.select("user_name", "day", F.lit("service").alias("kind")))
    aggs = [F.count_if(F.col("kind") == k).alias(f"{k}_records") for k in KINDS]
    if service_calls is not None:
        aggs.append(F.count_if(F.col("kind") == "service").alias("service_calls"))
    return rows.groupBy("user_name", "day").agg(*aggs)


def hourly_activity(records: DataFrame) -> DataFrame:
    """Records and distinct users per kind and event hour."""
    return records.groupBy("kind", hour_of(F.col("op_time")).alias("hour")).agg(
        F.count(F.lit(1)).alias("records"), F.count_distinct("user_name").alias("users")
    )


def top_users_per_day(records: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` most active users of each event day (ties by user name)."""
    counts = records.groupBy(F.to_date("op_time").alias("day"), "user_name").agg(F.count(F.lit(1)).alias("records"))
    ranked = top_n_per_group(counts, ["day"], [F.col("records").desc(), F.col("user_name").asc()], n)
    return ranked.select("day", "rank", "user_name", "records")


def user_first_seen(records: DataFrame) -> DataFrame:
    """First appearance of each user, the kind of that first record, and how widely they are active."""
    return records.groupBy("user_name").agg(
        F.min("op_time").alias("first_time"),
        F.min(F.struct("op_time", "kind")).getField("kind").alias("first_kind"),
        F.count_distinct("kind").alias("kinds"),
        F.count(F.lit(1)).alias("records"),
    )


def user_ip_fanout(records: DataFrame) -> DataFrame:
    """Distinct client addresses per user, records, and the most used address (ties: smallest)."""
    per_ip = (
        records.where(F.col("ip") != "").groupBy("user_name", "ip").agg(F.count(F.lit(1)).alias("n"))
    )
    return per_ip.groupBy("user_name").agg(
        F.count(F.lit(1)).alias("addresses"),
        F.sum("n").alias("records"),
        F.min(F.struct((-F.col("n")).alias("neg_n"), F.col("ip"))).getField("ip").alias("top_address"),
    )


def distinct_users_per_day_approx(records: DataFrame, rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per kind and event day.

    Copies of a message never change a distinct count, so this runs straight
    off the parsed lines without the message-level deduplication shuffle.
    """
    return records.groupBy("kind", F.to_date("op_time").alias("day")).agg(
        F.approx_count_distinct("user_name", rsd).cast("double").alias("approx_users")
    )


def heavy_hitters(records: DataFrame, key: str, min_share: float = 0.01, count_name: str = "records") -> DataFrame:
    """Keys holding at least ``min_share`` of all rows, with their counts.

    Counts are exact (map-side partial aggregation keeps a hot key to one row
    per task); the total is a scalar subquery over the same aggregate, so the
    shuffle is reused and nothing passes through the driver.
    """
    counts = records.groupBy(key).agg(F.count(F.lit(1)).alias(count_name))
    total = counts.agg(F.sum(count_name)).scalar()
    return counts.where(F.col(count_name) >= total * F.lit(min_share))


def ingest_lag_stats(records_with_ingest_time: DataFrame, late_seconds: int = 3600) -> DataFrame:
    """Per topic and arrival day: records, records later than ``late_seconds``, largest lag."""
    lag = seconds_between(F.col("op_time"), F.col("ingest_time"))
    return records_with_ingest_time.groupBy("topic", F.to_date("ingest_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_if(lag > late_seconds).alias("late_records"),
        F.max(lag).alias("max_lag_seconds"),
    )


def late_records(records: DataFrame) -> DataFrame:
    """Records that arrived on a later day than they were logged, per topic, event day and arrival day."""
    return (
        records.withColumn("event_day", F.to_date("op_time"))
        .where(F.col("event_day") < F.col("day"))
        .groupBy("topic", "event_day", F.col("day").alias("ingest_day"))
        .agg(F.count(F.lit(1)).alias("records"))
    )


def report_days_to_rebuild(records: DataFrame) -> DataFrame:
    """Distinct event days that received late records, i.e. the report days to rerun."""
    return late_records(records).select(F.col("event_day").alias("report_day")).distinct()


def user_sessions(records: DataFrame, gap_seconds: int = 1800, bucket_seconds: int = 600) -> DataFrame:
    """Sessions per user: a record more than ``gap_seconds`` after the user's previous one starts a new session.

    Phase 1 orders records inside ``(user, bucket)`` and forms local sessions;
    phase 2 orders the local sessions of each user (a few per active bucket)
    and joins neighbours that are at most ``gap_seconds`` apart.
    """
    gap = gap_seconds * 1_000_000
    t = epoch_micros(F.col("op_time"))
    rows = records.select("user_name", "op_time", "kind", t.alias("_t"), F.floor(t / (bucket_seconds * 1_000_000)).alias("_b"))
    w1 = Window.partitionBy("user_name", "_b").orderBy("_t")
    rows = rows.withColumn("_new", (F.col("_t") - F.lag("_t").over(w1) > gap).cast("int"))
    rows = rows.withColumn("_local", F.sum(F.coalesce("_new", F.lit(1))).over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    local = rows.groupBy("user_name", "_b", "_local").agg(
        F.min("_t").alias("_s"),
        F.max("_t").alias("_e"),
        F.min("op_time").alias("session_start"),
        F.max("op_time").alias("session_end"),
        F.count(F.lit(1)).alias("records"),
        F.collect_set("kind").alias("_kinds"),
    )
    w2 = Window.partitionBy("user_name").orderBy("_s")
    local = local.withColumn("_new", (F.col("_s") - F.lag("_e").over(w2) > gap).cast("int"))
    local = local.withColumn("_sid", F.sum(F.coalesce("_new", F.lit(1))).over(w2.rowsBetween(Window.unboundedPreceding, 0)))
    return local.groupBy("user_name", "_sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("records").alias("records"),
        F.size(F.array_distinct(F.flatten(F.collect_list("_kinds")))).cast("long").alias("kinds"),
    ).drop("_sid")


def activity_sequence(records: DataFrame, bucket_seconds: int = 600) -> DataFrame:
    """Number each user's records in time order (ties by message position) with the gap to the previous one.

    Rows are numbered inside ``(user, bucket)``; each bucket's starting number
    and the last time of the bucket before it come from a per-bucket summary,
    so no task ever holds a whole user's history.
    """
    order = ["op_time", "topic", "partition", "offset"]
    rows = records.select("topic", "partition", "offset", "user_name", "op_time").withColumn(
        "_b", F.floor(epoch_micros(F.col("op_time")) / (bucket_seconds * 1_000_000))
    )
    w = Window.partitionBy("user_name", "_b").orderBy(*order)
    rows = rows.withColumn("_local", F.row_number().over(w)).withColumn("_prev", F.lag("op_time").over(w))
    # Derived from the windowed rows, so it shares their (user, bucket) shuffle.
    buckets = rows.groupBy("user_name", "_b").agg(F.count(F.lit(1)).alias("_n"), F.max("op_time").alias("_last"))
    wb = Window.partitionBy("user_name").orderBy("_b")
    buckets = buckets.select(
        "user_name",
        "_b",
        F.coalesce(F.sum("_n").over(wb.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_before"),
        F.lag("_last").over(wb).alias("_prev_bucket_last"),
    )
    out = rows.join(buckets, ["user_name", "_b"])
    prev = F.coalesce(F.col("_prev"), F.col("_prev_bucket_last"))
    return out.select(
        "topic",
        "partition",
        "offset",
        "user_name",
        "op_time",
        (F.col("_before") + F.col("_local")).cast("long").alias("seq"),
        seconds_between(prev, F.col("op_time")).alias("gap_seconds"),
    )


def access_anomaly_scores(records: DataFrame, threshold: float = 3.0, min_history_days: int = 5) -> DataFrame:
    """Score each user-day against the same user's other days.

    For records and distinct addresses, the day's value is compared with the
    mean and standard deviation of that user's other active days
    (leave-one-out, so a burst does not hide itself). ``score`` is the larger
    of the two z-scores; ``flagged`` marks days at or above ``threshold`` with
    at least ``min_history_days`` other days of history. One window row per
    user-day: a user's history is bounded by the number of days, not records.
    """
    daily = records.groupBy("user_name", F.to_date("op_time").alias("day")).agg(
        F.count(F.lit(1)).alias("records"),
        F.count_distinct(F.when(F.col("ip") != "", F.col("ip"))).alias("addresses"),
        F.count_distinct("kind").alias("kinds"),
    )
    w = Window.partitionBy("user_name")
    out = daily.withColumn("history_days", F.count(F.lit(1)).over(w) - 1)

    def loo_z(col: str) -> Column:
        x = F.col(col).cast("double")
        s = F.sum(x).over(w) - x
        ss = F.sum(x * x).over(w) - x * x
        n = F.col("history_days")
        mean = s / n
        var = F.greatest(ss / n - mean * mean, F.lit(0.0))
        std = F.sqrt(var)
        return F.when(n > 0, (x - mean) / F.greatest(std, F.lit(1.0)))

    out = out.withColumn("records_z", loo_z("records")).withColumn("addresses_z", loo_z("addresses"))
    out = out.withColumn("score", F.greatest("records_z", "addresses_z"))
    return out.withColumn(
        "flagged", F.coalesce((F.col("score") >= threshold) & (F.col("history_days") >= min_history_days), F.lit(False))
    ).select("user_name", "day", "records", "addresses", "kinds", "history_days", "records_z", "addresses_z", "score", "flagged")
