"""The day-partitioned audit store.

Layout under a store root::

    <root>/hdfs/day=YYYY-MM-DD/part-*.parquet     HDFS records
    <root>/hive/day=...                           Hive records
    <root>/yarn/day=...                           YARN records
    <root>/rejects/<kind>/day=...                 lines that did not parse

Each kind has its own folder so concurrent streaming queries never share an
output path. Files are written sorted by (partition, offset), so a filter on a
message position skips row groups by their statistics.

Writes are idempotent: the ledger (``auditlake.sources.ledger``) knows which message
positions a store has handled, so a replayed micro-batch, a retried job or a
repeated message adds nothing.
"""

from __future__ import annotations

import functools
import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from auditlake.operators.audit_parse import KIND_TOPICS
from auditlake.schemas import AUDIT_REJECTS, MESSAGE_KEY, RECORD_SCHEMAS, SKIPPED_POSITIONS
from auditlake.session import cut_lineage

log = logging.getLogger(__name__)

KINDS = tuple(KIND_TOPICS)


def records_path(root: str, kind: str) -> str:
    return f"{root.rstrip('/')}/{kind}"


def rejects_path(root: str, kind: str) -> str:
    return f"{root.rstrip('/')}/rejects/{kind}"


def skipped_path(root: str, kind: str) -> str:
    return f"{root.rstrip('/')}/skipped/{kind}"


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (any Hadoop-supported scheme)."""
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def _read(spark: SparkSession, path: str, schema) -> DataFrame:
    """Read a stored table with its declared schema, columns in declared order."""
    names = [f.name for f in schema.fields]
    try:
        return spark.read.schema(schema).parquet(path).select(*names)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return spark.createDataFrame([], schema)
        raise


def read_records(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """A kind's stored records with the declared schema; an empty store still has all columns."""
    return _read(spark, records_path(root, kind), RECORD_SCHEMAS[kind])


def read_rejects(spark: SparkSession, root: str, kind: str | None = None) -> DataFrame:
    kinds = [kind] if kind else list(KINDS)
    frames = [_read(spark, rejects_path(root, k), AUDIT_REJECTS) for k in kinds]
    return functools.reduce(DataFrame.unionByName, frames)


def scan_day(spark: SparkSession, root: str, kind: str, day) -> DataFrame:
    """One stored day of one kind; the day filter prunes to that partition's folder."""
    return read_records(spark, root, kind).where(F.col("day") == F.lit(str(day)).cast("date"))


def scan_days(spark: SparkSession, root: str, kind: str, days) -> DataFrame:
    """Several stored days of one kind, read by partition pruning."""
    return read_records(spark, root, kind).where(F.col("day").isin([F.lit(str(d)).cast("date") for d in days]))


# Format and options of the store's files; another file-based source can be configured here.
STORE_FORMAT = "parquet"
STORE_OPTIONS: dict = {}


# Messages that one task parses and writes: no fewer while cores are free, no more when there are many.
FEWEST_ROWS, MOST_ROWS = 10_000, 250_000


def arranged(messages: DataFrame, count: int) -> DataFrame:
    """``messages`` (about ``count``) in ranges of day and position, copies of a message together.

    Rows derived from them need no further exchange to be made distinct, and few files per day hold them.
    """
    cores = messages.sparkSession.sparkContext.defaultParallelism
    tasks = max(1, min(cores, count // FEWEST_ROWS), -(-count // MOST_ROWS))
    return messages.repartitionByRange(tasks, "day", *MESSAGE_KEY)


def _write(df: DataFrame, path: str, mode: str, fmt: str | None = None, options: dict | None = None, is_arranged: bool = False) -> None:
    """Write day partitions as a few right-sized files each.

    ``rebalance`` on the day lets adaptive execution size the output
    partitions by bytes (merging small ones, splitting a hot day), so a
    write neither scatters one file per task into every day nor funnels a
    whole day through one task. Rows that are ``arranged`` stay where they are.
    """
    (
        (df if is_arranged else df.hint("rebalance", "day"))
        .sortWithinPartitions("day", *[c for c in ("topic", "partition", "offset") if c in df.columns])
        .write.mode(mode)
        .option("partitionOverwriteMode", "dynamic")
        .options(**{**STORE_OPTIONS, **(options or {})})
        .partitionBy("day")
        .format(fmt or STORE_FORMAT)
        .save(path)
    )


def stored_positions(spark: SparkSession, root: str, kind: str) -> DataFrame:
    """``topic, partition, offset, day`` of everything a kind's tables hold: records, rejects and skipped lines."""
    frames = [
        read_records(spark, root, kind), read_rejects(spark, root, kind), _read(spark, skipped_path(root, kind), SKIPPED_POSITIONS)
    ]
    return functools.reduce(DataFrame.unionByName, [df.select(*MESSAGE_KEY, "day") for df in frames])


def append(df: DataFrame, path: str, schema) -> None:
    """Append rows that are known to be new, one per distinct row."""
    _write(df.select(*[f.name for f in schema.fields]).distinct(), path, "append")


def append_arranged(df: DataFrame, path: str, schema) -> None:
    """The same for rows parsed from ``arranged`` messages, written by the tasks that parse them."""
    _write(df.select(*[f.name for f in schema.fields]).distinct(), path, "append", is_arranged=True)


def append_new(df: DataFrame, path: str, schema, key=MESSAGE_KEY) -> int:
    """Append the rows of ``df`` whose message position is not stored yet; return how many were new (-1: all, uncounted).

    Only the stored keys inside each touched day's offset range are read back
    (partition pruning on day, row-group skipping on offset), so the check
    costs about the size of the touched days, not of the table.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        # Nothing stored yet: every position in the batch is new.
        _write(df.select(*[f.name for f in schema.fields]).distinct(), path, "append")
        return -1
    df = df.distinct().persist()
    try:
        pos = key[-1]
        ranges = df.groupBy("day").agg(F.min(pos).alias("lo"), F.max(pos).alias("hi")).collect()  # one row per touched day
        if not ranges:
            return 0
        touched = functools.reduce(Column.__or__, [(F.col("day") == F.lit(r.day)) & F.col(pos).between(r.lo, r.hi) for r in ranges])
        stored = _read(spark, path, schema).select("day", *key).where(touched)
        fresh = df.join(stored, ["day", *key], "left_anti")
        fresh = fresh.persist()
        n = fresh.count()
        if n:
            _write(fresh.select(*[f.name for f in schema.fields]), path, "append")
        fresh.unpersist()
        return n
    finally:
        df.unpersist()


def replace_days(df: DataFrame, path: str, schema, days=()) -> None:
    """Replace the day partitions present in ``df``, and those of ``days`` even if ``df`` has no rows of them."""
    rows = df.select(*[f.name for f in schema.fields]).distinct()
    _write(rows, path, "overwrite")
    if days:
        present = {str(r.day) for r in df.where(F.col("day").cast("string").isin([str(d) for d in days])).select("day").distinct().collect()}
        for day in {str(d) for d in days} - present:
            rows.limit(0).drop("day").write.mode("overwrite").parquet(f"{path}/day={day}")


def alias_union(spark: SparkSession, root: str, name: str | None = None) -> DataFrame:
    """The three record tables as one frame aligned by column name, every record kept.

    Registers it as a temporary view ``name`` when given.
    """
    frames = [read_records(spark, root, k).withColumn("kind", F.lit(k)) for k in KINDS]
    union = functools.reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), frames)
    cols = [
        "kind", "topic", "partition", "offset", "day", "user_name", "op_time", "ip", "log_level", "allowed", "cmd",
        "src", "dst", "perm", "proto", "db", "pattern", "table_name", "operation", "target", "result",
        "description", "permissions", "app_id", "container_id",
    ]
    union = union.select(*cols)
    if name:
        log.info("view %s %s", name, "was registered already and is replaced" if alias_exists(spark, name) else "is new")
        union.createOrReplaceTempView(name)
    return union


def alias_exists(spark: SparkSession, name: str) -> bool:
    """Whether a table or view is already registered under ``name``."""
    return spark.catalog.tableExists(name)


def compact_day(spark: SparkSession, root: str, kind: str, day) -> tuple[int, int]:
    """Rewrite one closed day of a kind's table as a single load; return (records before, after).

    Repeated rows stay, and files are sized by bytes. The day's rows are first
    materialised in the checkpoint folder, then
    written back with a dynamic overwrite of that one partition: Spark stages
    the new files and swaps the partition folder, so the day is replaced by a
    complete load and no other day is touched. Run it on closed days only,
    and only once file streams over the store (the streaming aggregates) have
    processed that day and are restarted from fresh checkpoints: a file
    stream treats rewritten files as new input.
    """
    snapshot = cut_lineage(scan_day(spark, root, kind, day))
    before = snapshot.count()
    if before:
        _write(snapshot, records_path(root, kind), "overwrite")
    after = scan_day(spark, root, kind, day).count()
    log.info("compacted %s %s: %d records before, %d after", kind, day, before, after)
    return before, after
