"""Which topic positions a store has handled, as runs of consecutive offsets.

One small table per log kind, ``<root>/ledger/<kind>/runs``, partitioned by
arrival day: ``topic, partition, day, first_offset, last_offset``. Every message counts,
whether it was stored, rejected or skipped. Ingest asks the ledger which messages
are new, so it never reads stored records back.

Before a batch is written, its runs are noted in ``<root>/ledger/<kind>/open``,
together with the rows of the ledger that they will change. If the job dies before the ledger is
updated, the next batch finds that note, looks up which of those messages
were stored, and brings the ledger up to date first.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from auditlake.schemas import LEDGER_RUNS, MESSAGE_KEY
from auditlake.session import cut_lineage
from auditlake.sources import store

STREAM = ["topic", "partition"]
# Offsets are looked up and numbered in stretches of this length, so that no task holds a whole partition.
STRETCH = 1 << 16


def _path(root: str, kind: str, table: str) -> str:
    return f"{root.rstrip('/')}/ledger/{kind}/{table}"


def joined_runs(runs: DataFrame) -> DataFrame:
    """Runs that touch or overlap joined into the longest possible ones, per topic, partition and day."""
    before = Window.partitionBy(*STREAM, "day").orderBy("first_offset", "last_offset")
    earlier = F.max("last_offset").over(before.rowsBetween(Window.unboundedPreceding, -1))
    apart = runs.withColumn("_new", F.coalesce((F.col("first_offset") > earlier + 1).cast("int"), F.lit(1)))
    return (
        apart.withColumn("_run", F.sum("_new").over(before.rowsBetween(Window.unboundedPreceding, 0)))
        .groupBy(*STREAM, "day", "_run")
        .agg(F.min("first_offset").alias("first_offset"), F.max("last_offset").alias("last_offset"))
        .select(*STREAM, "day", "first_offset", "last_offset")
    )


def position_runs(positions: DataFrame) -> DataFrame:
    """The runs of consecutive offsets in ``positions`` (``topic, partition, day, offset``; copies change nothing)."""
    stretch = [*STREAM, "day", "_stretch"]
    placed = positions.select(*MESSAGE_KEY, "day", F.expr(f"offset div {STRETCH}").alias("_stretch"))
    # Copies share their rank, so they need not be removed first: one exchange serves the ranks and the runs.
    ranked = placed.withColumn("_run", F.col("offset") - F.dense_rank().over(Window.partitionBy(*stretch).orderBy("offset")))
    return joined_runs(ranked.groupBy(*stretch, "_run").agg(F.min("offset").alias("first_offset"), F.max("offset").alias("last_offset")))


def read_ledger(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """The kind's runs; empty before the first ingest."""
    return store._read(spark, _path(root, kind, "runs"), LEDGER_RUNS)


def _by_stretch(runs: DataFrame, spans: DataFrame) -> DataFrame:
    """``runs`` once for each stretch of offsets they share with ``spans`` (``topic, partition, lo, hi``)."""
    near = runs.join(spans, STREAM).where("first_offset <= hi and last_offset >= lo")
    covered = F.sequence(F.expr(f"greatest(first_offset, lo) div {STRETCH}"), F.expr(f"least(last_offset, hi) div {STRETCH}"))
    return near.withColumn("_stretch", F.explode(covered)).drop("lo", "hi")


def without_held(messages: DataFrame, runs: DataFrame) -> DataFrame:
    """``messages`` at positions that no run covers. Above all runs of their partitions, they are returned as they are."""
    if runs.isEmpty():
        return messages
    spans = cut_lineage(messages.groupBy(*STREAM).agg(F.min("offset").alias("lo"), F.max("offset").alias("hi")))  # one row per partition
    held = runs.join(spans, STREAM).where("first_offset <= hi and last_offset >= lo")
    if held.isEmpty():
        return messages
    return _matched(messages, _by_stretch(runs, spans), "left_anti")


def _matched(messages: DataFrame, stretches: DataFrame, how: str) -> DataFrame:
    s = stretches.select(*(F.col(c).alias(f"_{c}") for c in STREAM), "first_offset", "last_offset", F.col("_stretch"), F.col("day").alias("_day"))
    here = (F.col("topic") == F.col("_topic")) & (F.col("partition") == F.col("_partition")) & (F.expr(f"offset div {STRETCH}") == F.col("_stretch"))
    return messages.join(s, here & F.col("offset").between(F.col("first_offset"), F.col("last_offset")), how)


def _replace(runs: DataFrame, root: str, kind: str) -> None:
    """Write the whole runs of the days in ``runs``; other days stay."""
    rows = cut_lineage(joined_runs(runs))
    rows.repartition("day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(_path(root, kind, "runs"))


def begin_batch(messages: DataFrame, root: str, kind: str) -> int:
    """Note the positions of ``messages`` (all new to the ledger), before any of them is written; returns how many there are."""
    spark = messages.sparkSession
    new = cut_lineage(position_runs(messages))
    count = new.agg(F.sum(F.expr("last_offset - first_offset + 1"))).first()[0]
    if not count:
        return 0
    old = read_ledger(spark, root, kind).join(new.select("day").distinct(), "day", "left_semi").select(*new.columns)
    note = new.withColumn("is_new", F.lit(True)).union(old.withColumn("is_new", F.lit(False)))
    cut_lineage(note).coalesce(1).write.mode("overwrite").parquet(_path(root, kind, "open"))
    return count


def finish_batch(spark: SparkSession, root: str, kind: str) -> None:
    """Enter the noted batch in the ledger once all of it is written."""
    note = spark.read.parquet(_path(root, kind, "open"))
    _replace(note.drop("is_new"), root, kind)
    note.limit(0).write.mode("overwrite").parquet(_path(root, kind, "open"))


def recover(spark: SparkSession, root: str, kind: str) -> None:
    """Bring the ledger up to date after a batch that did not finish; does nothing otherwise.

    A store that has records but no ledger yet gets one from all its positions, under the days they are stored under.
    """
    if not store.path_exists(spark, _path(root, kind, "runs")) and not store.path_exists(spark, _path(root, kind, "open")):
        if store.path_exists(spark, store.records_path(root, kind)):
            _replace(position_runs(store.stored_positions(spark, root, kind)), root, kind)
        return
    if not store.path_exists(spark, _path(root, kind, "open/_SUCCESS")):
        return  # the note was not complete, so nothing of its batch was written
    note = spark.read.parquet(_path(root, kind, "open"))
    new = note.where("is_new").drop("is_new")
    if new.isEmpty():
        return
    spans = cut_lineage(new.groupBy(*STREAM).agg(F.min("first_offset").alias("lo"), F.max("last_offset").alias("hi")))
    low, high = spans.agg(F.min("lo"), F.max("hi")).first()
    stored = store.stored_positions(spark, root, kind).where(F.col("offset").between(low, high)).drop("day")
    found = _matched(stored, _by_stretch(new, spans), "inner").select(*MESSAGE_KEY, F.col("_day").alias("day"))
    _replace(note.where("not is_new").drop("is_new").union(position_runs(found)), root, kind)
    note.limit(0).write.mode("overwrite").parquet(_path(root, kind, "open"))


def replace_day(messages: DataFrame, root: str, kind: str, day) -> None:
    """Make the runs of one arrival day those of ``messages``, after that day was ingested anew."""
    runs = cut_lineage(position_runs(messages))
    store.replace_days(runs, _path(root, kind, "runs"), LEDGER_RUNS, [day])
