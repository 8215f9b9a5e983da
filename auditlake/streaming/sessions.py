"""Streaming sessionization of user audit activity over the audit store.

Each micro-batch of stored records is first cut into local sessions (the
batch form, ``user_sessions``, restricted to the batch). Stored sessions
that lie within the gap of a new one are found by an equi-join on
``(user, time bucket)``, so no user's records are paired with their whole
history. The two sets are stitched per user, and the result replaces the
affected sessions in a table partitioned by the day sessions end.

A late record that joins or splits nothing new simply merges into the
session around it; one that bridges two sessions merges them, however late
it arrives, because nothing depends on a watermark. A replayed batch puts the
same result in place again. A session is closed once no record can still
extend it: ``session_end`` plus the gap lies before any record still to come.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from auditlake.operators.activity import epoch_micros
from auditlake.session import cut_lineage
from auditlake.sources import store
from auditlake.streaming.aggregates import apply_batch, require_own_output, store_stream

GAP_SECONDS = 1800
BUCKET_SECONDS = 600
SESSION_COLUMNS = ["user_name", "session_start", "session_end", "records", "kinds"]


def local_sessions(records: DataFrame, gap_seconds: int = GAP_SECONDS, bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    """Sessions of ``records`` alone: ``user_name, session_start, session_end, records, kinds`` (kinds as an array)."""
    gap = gap_seconds * 1_000_000
    t = epoch_micros(F.col("op_time"))
    rows = records.select("user_name", "op_time", "kind", t.alias("_t"), F.floor(t / (bucket_seconds * 1_000_000)).alias("_b"))
    w1 = Window.partitionBy("user_name", "_b").orderBy("_t")
    rows = rows.withColumn("_new", (F.col("_t") - F.lag("_t").over(w1) > gap).cast("int"))
    rows = rows.withColumn("_local", F.sum(F.coalesce("_new", F.lit(1))).over(w1.rowsBetween(Window.unboundedPreceding, 0)))
    pieces = rows.groupBy("user_name", "_b", "_local").agg(
        F.min("op_time").alias("session_start"),
        F.max("op_time").alias("session_end"),
        F.count(F.lit(1)).alias("records"),
        F.collect_set("kind").alias("kinds"),
    )
    return stitch(pieces.select(*SESSION_COLUMNS), gap_seconds)


def stitch(pieces: DataFrame, gap_seconds: int = GAP_SECONDS) -> DataFrame:
    """Merge time-ordered pieces of each user whose distance is at most the gap.

    One row per piece enters the per-user window; pieces are local sessions,
    a handful per active time bucket, never single records of a busy user.
    """
    gap = gap_seconds * 1_000_000
    w = Window.partitionBy("user_name").orderBy("session_start", "session_end")
    prev_end = F.max(epoch_micros(F.col("session_end"))).over(w.rowsBetween(Window.unboundedPreceding, -1))
    pieces = pieces.withColumn("_new", F.coalesce((epoch_micros(F.col("session_start")) - prev_end > gap).cast("int"), F.lit(1)))
    pieces = pieces.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return pieces.groupBy("user_name", "_sid").agg(
        F.min("session_start").alias("session_start"),
        F.max("session_end").alias("session_end"),
        F.sum("records").cast("long").alias("records"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_list("kinds")))).alias("kinds"),
    ).drop("_sid")


def _buckets(start: Column, end: Column, bucket_seconds: int) -> Column:
    b = bucket_seconds * 1_000_000
    return F.explode(F.sequence(F.floor(epoch_micros(start) / b), F.floor(epoch_micros(end) / b)))


def read_sessions(spark: SparkSession, path: str, closed_before=None) -> DataFrame:
    """Stored sessions (kinds as a count); with ``closed_before``, only sessions that can no longer grow."""
    df = spark.read.parquet(path).where(F.col("user_name").isNotNull())
    if closed_before is not None:
        df = df.where(F.col("session_end") + F.expr(f"INTERVAL {GAP_SECONDS} SECONDS") < F.lit(closed_before))
    return df.select("user_name", "session_start", "session_end", "records", F.size("kinds").cast("long").alias("kinds"))


def merge_batch(batch: DataFrame, path: str, batch_id: int, gap_seconds: int = GAP_SECONDS,
                bucket_seconds: int = BUCKET_SECONDS) -> None:
    """Stitch one batch of records into the stored sessions at ``path``."""
    apply_batch(batch.sparkSession, path, batch_id, lambda: _merged_days(batch, path, gap_seconds, bucket_seconds))


def _merged_days(batch: DataFrame, path: str, gap_seconds: int, bucket_seconds: int) -> DataFrame:
    """All sessions of the days whose sessions ``batch`` starts, extends or joins.

    Every touched day also has one row without a user, so that a day whose last
    session moved to another day is replaced too.
    """
    spark = batch.sparkSession
    columns = [*SESSION_COLUMNS, "day"]
    new = cut_lineage(local_sessions(batch, gap_seconds, bucket_seconds))
    end_day = F.to_date("session_end").alias("day")
    if new.isEmpty() or not store.path_exists(spark, path):
        return new.select(*SESSION_COLUMNS, end_day)
    gap = F.expr(f"INTERVAL {gap_seconds} SECONDS")
    bounds = new.agg(F.min("session_start").alias("lo"), F.max("session_end").alias("hi")).first()
    table = spark.read.parquet(path).select(*columns)
    stored = table.where(F.col("user_name").isNotNull() & (F.col("day") >= F.to_date(F.lit(bounds.lo) - gap)))
    stored = stored.where((F.col("session_end") >= F.lit(bounds.lo) - gap) & (F.col("session_start") <= F.lit(bounds.hi) + gap))
    probe = new.select("user_name", _buckets(F.col("session_start") - gap, F.col("session_end") + gap, bucket_seconds).alias("_b"),
                       F.col("session_start").alias("_ns"), F.col("session_end").alias("_ne"))
    near = (
        stored.select("*", _buckets(F.col("session_start"), F.col("session_end"), bucket_seconds).alias("_b"))
        .join(probe, ["user_name", "_b"])
        .where((F.col("session_start") <= F.col("_ne") + gap) & (F.col("session_end") >= F.col("_ns") - gap))
    )
    affected = cut_lineage(near.select(*columns).distinct())
    merged = cut_lineage(stitch(new.unionByName(affected.select(*SESSION_COLUMNS)), gap_seconds).select(*SESSION_COLUMNS, end_day))
    days = merged.select("day").union(affected.select("day")).distinct()
    touched = [r.day for r in days.collect()]  # bounded by how late records arrive
    kept = table.where(F.col("day").isin(touched) & F.col("user_name").isNotNull())
    kept = kept.join(affected.select("user_name", "session_start"), ["user_name", "session_start"], "left_anti")
    return merged.unionByName(kept).unionByName(days, allowMissingColumns=True)


def start_user_sessions(spark: SparkSession, root: str, out: str, checkpoint: str, available_now: bool = False,
                        trigger: str = "1 minute", gap_seconds: int = GAP_SECONDS) -> StreamingQuery:
    """Keep ``out/sessions`` up to date from the stored records of all three kinds."""
    require_own_output(spark, f"{out}/sessions", checkpoint)
    recs = store_stream(spark, root, columns=("user_name", "op_time"))

    def body(batch: DataFrame, batch_id: int) -> None:
        merge_batch(batch, f"{out}/sessions", batch_id, gap_seconds)

    w = recs.writeStream.foreachBatch(body).option("checkpointLocation", checkpoint)
    return (w.trigger(availableNow=True) if available_now else w.trigger(processingTime=trigger)).start()
