"""Ranking without funnelling a whole table through one task.

``global_row_number`` numbers the rows of a frame in a total order the way a
distributed sort does it: range-partition and sort, count each partition, and
add the counts of the partitions before it. Only the per-partition counts (one
row per shuffle partition) are gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.session import cut_lineage


def global_row_number(df: DataFrame, order: list[Column], name: str = "rank", materialize: bool = True) -> DataFrame:
    """Add ``name`` = 1, 2, ... following ``order``, which must be a total order.

    The sorted frame is checkpointed (to the shared checkpoint folder) so the
    partition ids and row ids are computed once and stay stable even if an
    executor is lost.
    """
    ordered = (
        df.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_rid", F.monotonically_increasing_id())
    )
    if materialize:
        ordered = cut_lineage(ordered)
    counts = ordered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"), F.min("_rid").alias("_first"))
    # One row per partition: bounded by the shuffle partition count, not the data.
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", "_first", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"))
    return (
        ordered.join(F.broadcast(offsets), "_pid")
        .withColumn(name, (F.col("_rid") - F.col("_first") + F.col("_before") + 1).cast("int"))
        .drop("_pid", "_rid", "_first", "_before")
    )


def top_n_per_group(df: DataFrame, group: list[str], order: list[Column], n: int, name: str = "rank") -> DataFrame:
    """The first ``n`` rows of each group in ``order`` (a total order), ranked 1..n.

    ``n`` is a literal, so Spark inserts a partial per-group limit before the
    shuffle (``WindowGroupLimit``): a hot group sends at most ``n`` rows per
    map task, however large it is.
    """
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(name, F.row_number().over(w)).where(F.col(name) <= F.lit(n)).withColumn(
        name, F.col(name).cast("int")
    )


def running_count(df: DataFrame, group: str, order: list[Column], counted: Column, name: str) -> DataFrame:
    """Add ``name``: how many rows before this one, in its ``group`` and in ``order`` (a total order), satisfy ``counted``.

    A large group spreads over many tasks: each counts its own stretch of the
    order, and the counts of the stretches before it (one row per task and group) are added.
    """
    order = [F.col(group), *order]
    rows = df.withColumn("_counted", counted.cast("long")).repartitionByRange(*order).sortWithinPartitions(*order)
    rows = cut_lineage(rows.withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()}))
    here = F.coalesce(F.sum("_counted").over(Window.partitionBy("_part", group).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = rows.groupBy("_part", group).agg(F.sum("_counted").alias("_n"))
    parts = parts.select(F.col("_part").alias("_p"), F.col(group).alias("_g"), F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    same = (F.col("_part") == F.col("_p")) & F.col(group).eqNullSafe(F.col("_g"))
    return rows.withColumn("_here", here).join(parts, same).withColumn(name, F.col("_here") + F.col("_before")).select(*df.columns, name)
