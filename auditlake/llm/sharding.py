"""Cutting a corpus into contiguous shards of nearly equal bytes.

Every row gets the total size of all rows before it, built from one total per
partition; the shards are the stretches between equal targets of that running
total. A row belongs to the shard that holds its middle byte, so a shard's
size differs from the target by less than one row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.prefix_sums import running_totals


def balanced_shards(df: DataFrame, shards: int, size: Column, order: list[Column]) -> DataFrame:
    """``df`` with ``shard`` (0 to shards - 1) and ``slot`` (the place in the shard, gapless from 0).

    ``size`` must be positive. Rows keep the order of ``order`` across and
    within shards; rows equal in ``order`` are placed in any order. An empty
    frame gives no rows; with fewer rows than shards, some shards stay empty.
    """
    placed = running_totals(df.withColumn("_size", size.cast("long")), {"_start": F.col("_size"), "_index": F.lit(1)}, order)
    total = placed.agg(F.max(F.col("_start") + F.col("_size"))).first()[0] or 1
    placed = placed.withColumn("shard", F.expr(f"cast((2 * _start + _size) * {shards} div (2L * {total}) as int)"))
    # One row per shard.
    first = placed.groupBy("shard").agg(F.min("_index").alias("_first"))
    return placed.join(F.broadcast(first), "shard").select(
        *df.columns, "shard", (F.col("_index") - F.col("_first")).alias("slot")
    )
