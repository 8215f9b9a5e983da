"""Behaviour clusters of users from their mix of HDFS, Hive and YARN activity.

Per-user features are aggregated with DataFrame operations, then grouped with
Spark ML's distributed k-means. Service accounts (many records, few
addresses, machine-like mixes) and unusual roles land in their own clusters.
"""

from __future__ import annotations

from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

FEATURES = [
    "log_records",
    "hdfs_share",
    "hive_share",
    "yarn_share",
    "log_addresses",
    "log_operations",
    "active_hours_share",
]


def user_features(records: DataFrame) -> DataFrame:
    """One row per user: volume, kind shares, address and operation variety, time-of-day spread.

    ``records`` needs ``user_name, kind, ip, op_time`` and an ``action`` column
    (the command or operation of the record).
    """
    n = F.count(F.lit(1))
    agg = records.groupBy("user_name").agg(
        n.alias("records"),
        F.count_if(F.col("kind") == "hdfs").alias("hdfs_records"),
        F.count_if(F.col("kind") == "hive").alias("hive_records"),
        F.count_if(F.col("kind") == "yarn").alias("yarn_records"),
        F.count_distinct(F.when(F.col("ip") != "", F.col("ip"))).alias("addresses"),
        F.count_distinct("kind", "action").alias("operations"),
        F.count_distinct(F.hour("op_time")).alias("active_hours"),
    )
    r = F.col("records").cast("double")
    return agg.select(
        "user_name",
        "records",
        "addresses",
        "operations",
        F.log1p(r).alias("log_records"),
        (F.col("hdfs_records") / r).alias("hdfs_share"),
        (F.col("hive_records") / r).alias("hive_share"),
        (F.col("yarn_records") / r).alias("yarn_share"),
        F.log1p(F.col("addresses").cast("double")).alias("log_addresses"),
        F.log1p(F.col("operations").cast("double")).alias("log_operations"),
        (F.col("active_hours") / F.lit(24.0)).alias("active_hours_share"),
    )


def behavior_clusters(records: DataFrame, k: int = 5, seed: int = 7, max_iter: int = 40) -> DataFrame:
    """``user_name, cluster`` plus the features, clustered with standardised k-means."""
    feats = user_features(records)
    assembled = VectorAssembler(inputCols=FEATURES, outputCol="_raw").transform(feats)
    scaled = StandardScaler(inputCol="_raw", outputCol="_features", withMean=True, withStd=True).fit(assembled).transform(assembled)
    model = KMeans(k=k, seed=seed, maxIter=max_iter, featuresCol="_features", predictionCol="cluster").fit(scaled)
    return model.transform(scaled).select(
        "user_name", F.col("cluster").cast("int").alias("cluster"), "records", "addresses", "operations",
        "hdfs_share", "hive_share", "yarn_share", "active_hours_share",
    )
