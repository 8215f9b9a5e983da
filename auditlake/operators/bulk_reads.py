"""The hour in which each user read the most different files, to spot bulk copying."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

USER = "user_name"


def read_peaks(hdfs: DataFrame, minutes: int = 60) -> DataFrame:
    """``user_name, day, window_start, files, reads``: per user and day, the window with the most different files read.

    Windows start at each read and last ``minutes``, past midnight too; the earliest of equal windows counts.

    No window lists its reads. A read at time t lies in the windows that start after t - ``minutes`` and not after t. Its file
    is new to those that also start after the file's previous read. So every read opens and closes two
    ranges of window starts, and running sums over the openings and closings give both counts at each start.
    Time is cut into slots, so a busy user or file is many small groups.
    """
    width = minutes * 60_000_000
    slot_of = lambda at: at - F.pmod(at, F.lit(width))
    at = F.unix_micros(F.col("op_time").cast("timestamp"))
    opened = hdfs.where("allowed and cmd = 'open'").select(USER, "src", at.alias("at"), slot_of(at).alias("slot"))
    moments = opened.groupBy(USER, "src", "slot", "at").agg(F.count(F.lit(1)).alias("n"))

    # A read before the previous slot is too old to share a window.
    last = moments.groupBy(USER, "src", (F.col("slot") + width).alias("slot")).agg(F.max("at").alias("last"))
    earlier = F.lag("at").over(Window.partitionBy(USER, "src", "slot").orderBy("at"))
    reads = moments.withColumn("earlier", earlier).join(last, [USER, "src", "slot"], "left")
    oldest = F.col("at") - width
    fresh = F.greatest(oldest, F.coalesce("earlier", "last", oldest))

    change = lambda when, files, reads, start: F.struct(when.alias("at"), F.lit(files).alias("files"), reads.alias("reads"), F.lit(start).alias("start"))
    none = F.lit(0).cast("long")
    changes = F.array(change(oldest, 0, F.col("n"), False), change(fresh, 1, none, False), change(F.col("at"), -1, -F.col("n"), True))
    steps = reads.select(USER, F.explode(changes).alias("c")).groupBy(USER, slot_of(F.col("c.at")).alias("slot"), F.col("c.at").alias("at")).agg(
        F.sum("c.files").alias("files"), F.sum("c.reads").alias("reads"), F.max("c.start").alias("start"))

    # What changed before a moment: in its slot, and in all slots before.
    here = Window.partitionBy(USER, "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, -1)
    before = Window.partitionBy(USER).orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = steps.groupBy(USER, "slot").agg(F.sum("files").alias("f"), F.sum("reads").alias("r"))
    slots = slots.select(USER, "slot", F.sum("f").over(before).alias("files_before"), F.sum("r").over(before).alias("reads_before"))
    total = lambda c: (F.coalesce(c, none) + F.coalesce(f"{c}_before", none)).alias(c)
    sums = steps.select(USER, "slot", "at", "start", F.sum("files").over(here).alias("files"), F.sum("reads").over(here).alias("reads"))
    windows = sums.where("start").join(slots, [USER, "slot"]).select(USER, "at", total("files"), total("reads"))

    start = F.timestamp_micros("at").cast("timestamp_ntz")
    best = F.max_by(F.struct("at", "files", "reads"), F.struct("files", -F.col("at"))).alias("best")
    peaks = windows.groupBy(USER, F.to_date(start).alias("day")).agg(best).select(USER, "day", "best.*")
    return peaks.select(USER, "day", start.alias("window_start"), "files", "reads")
