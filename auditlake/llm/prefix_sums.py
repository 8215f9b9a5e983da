"""Running totals over a whole table in a global order, without a single-task window.

The rows are range-partitioned and sorted, every partition is summed, and the
sums of the partitions before it are added to the totals inside it. The last
sort key is a row number, so even rows that are equal in every other key spread
over several partitions.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.session import cut_lineage


def running_totals(df: DataFrame, measures: dict[str, Column], order: list[Column], group: Column | None = None) -> DataFrame:
    """Add, for each ``name: value`` in ``measures``, the sum of value over all rows that sort before this one.

    With ``group``, totals start anew in each group; null is a group of its own. Values must not be null.
    """
    # '0' and '1' mark values and null, so the key is never null and null sorts last.
    key = F.lit("") if group is None else F.coalesce(F.concat(F.lit("0"), group.cast("string")), F.lit("1"))
    rows = df.withColumns({"_group": key, "_row": F.monotonically_increasing_id(), **{f"_{m}": v.cast("long") for m, v in measures.items()}})
    keys = [F.col("_group"), *order, F.col("_row")]
    rows = cut_lineage(
        rows.repartitionByRange(*keys)
        .sortWithinPartitions(*keys)
        .withColumns({"_part": F.spark_partition_id(), "_row": F.monotonically_increasing_id()})
    )
    inside = Window.partitionBy("_part", "_group").orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    # One row per partition and group in it: as few as there are partitions plus groups.
    earlier = Window.partitionBy("_group").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = rows.groupBy("_part", "_group").agg(*[F.sum(f"_{m}").alias(f"_{m}") for m in measures])
    sums = sums.select("_part", "_group", *[F.coalesce(F.sum(f"_{m}").over(earlier), F.lit(0)).alias(f"_{m}_before") for m in measures])
    inner = rows.withColumns({f"_{m}_here": F.coalesce(F.sum(f"_{m}").over(inside), F.lit(0)) for m in measures})
    total = {m: F.col(f"_{m}_before") + F.col(f"_{m}_here") for m in measures}
    return inner.join(sums, ["_part", "_group"]).select(*df.columns, *[v.alias(m) for m, v in total.items()])
