"""Use of Hive tables seen from both sides: the metastore's log and the files below the warehouse folder."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WAREHOUSE = "/warehouse/managed"
TABLE = ["db", "table_name"]


def table_of(path: str, warehouse: str = WAREHOUSE) -> Column:
    """The table whose folder, ``<warehouse>/<db>.db/<table_name>``, holds a path: a struct of both names, null for other paths."""
    below = F.substr(path, F.lit(len(warehouse) + 2))
    folder = F.substring_index(below, "/", 1)
    db = F.when(F.col(path).startswith(warehouse + "/") & folder.endswith(".db"), F.left(folder, F.length(folder) - 3))
    name = F.split_part(below, F.lit("/"), F.lit(2))
    return F.when((db != "") & (name != ""), F.struct(db.alias("db"), name.alias("table_name")))


def with_table(records: DataFrame, warehouse: str = WAREHOUSE) -> DataFrame:
    """HDFS records whose ``src`` lies in a table's folder, with ``db`` and ``table_name``."""
    found = records.where(F.col("src").startswith(warehouse + "/")).withColumn("_table", table_of("src", warehouse))
    return found.where("_table is not null").select(*records.columns, "_table.*")


def direct_reads(hdfs: DataFrame, hive: DataFrame, warehouse: str = WAREHOUSE) -> DataFrame:
    """Reads of table files by users who had not asked the metastore about the table by then, per day, user and table.

    Only the earliest metastore request per user and table matters, so the join has at most one partner per read.
    """
    asked = hive.groupBy("user_name", *TABLE).agg(F.min("op_time").alias("asked_at"))
    reads = with_table(hdfs.where((F.col("cmd") == "open") & F.col("allowed")), warehouse)
    direct = reads.join(asked, ["user_name", *TABLE], "left").where("asked_at is null or asked_at > op_time")
    # One row per file first: a file read very often crosses the network once per task.
    files = direct.groupBy(F.to_date("op_time").alias("day"), "user_name", *TABLE, "src").agg(F.count(F.lit(1)).alias("reads"), F.min("op_time").alias("first_time"))
    return files.groupBy("day", "user_name", *TABLE).agg(F.sum("reads").alias("reads"), F.count(F.lit(1)).alias("files"), F.min("first_time").alias("first_time"))


def _starts(*commands: str) -> Column:
    found = F.lit(False)
    for c in commands:
        found = found | F.col("cmd").startswith(c)
    return found


def idle_tables(hdfs: DataFrame, hive: DataFrame, warehouse: str = WAREHOUSE) -> DataFrame:
    """When each table was last used through the metastore and through its files, and for how many days it has been idle.

    Days count up to the newest record of either log. A table is ``dropped`` if its latest creation or drop is a drop; a drop wins a tie.
    """
    change = F.when(_starts("create_table", "drop_table"), F.struct("op_time", _starts("drop_table").alias("drop")))
    named = (F.col("db") != "") & (F.col("table_name") != "")
    asked = hive.where(named).groupBy(*TABLE).agg(F.max("op_time").alias("last_metastore_time"), F.max(change).alias("change"))
    touched = with_table(hdfs.where("allowed"), warehouse).groupBy(*TABLE).agg(F.max("op_time").alias("last_file_time"))
    newest = hdfs.select("op_time").union(hive.select("op_time")).agg(F.max("op_time").alias("newest"))
    last_use = F.greatest("last_metastore_time", "last_file_time")
    return asked.join(touched, TABLE, "full").join(F.broadcast(newest)).select(
        *TABLE, "last_metastore_time", "last_file_time", F.date_diff("newest", last_use).alias("idle_days"), F.coalesce("change.drop", F.lit(False)).alias("dropped")
    )


def rights_in_use(hdfs: DataFrame, hive: DataFrame, warehouse: str = WAREHOUSE) -> DataFrame:
    """Per user and table, how often and when last it was read or written through its files, or managed through the metastore.

    Opening a file reads its table. Creating, appending, deleting and renaming write; a rename between two tables writes both.
    """
    cmd, source = F.col("cmd"), table_of("src", warehouse)
    tables = F.when(cmd.isin("open", "create", "append", "delete"), F.array(source)).when(
        cmd == "rename", F.array_distinct(F.array(source, table_of("dst", warehouse))))
    right = F.when(cmd == "open", "read").otherwise("write")
    files = hdfs.where("allowed").select("user_name", "op_time", right.alias("access_right"), F.explode(F.array_compact(tables)).alias("t"))
    managed = hive.where("db != '' and table_name != ''").where(_starts("create_table", "drop_table", "alter_table"))
    uses = files.select("user_name", "t.*", "access_right", "op_time").unionByName(
        managed.select("user_name", *TABLE, F.lit("manage").alias("access_right"), "op_time"))
    return uses.groupBy("user_name", *TABLE, "access_right").agg(F.count(F.lit(1)).alias("uses"), F.max("op_time").alias("last_time"))


def table_lineage(hdfs: DataFrame, minutes: int = 30, warehouse: str = WAREHOUSE) -> DataFrame:
    """Tables that were written by users who had read another table at most ``minutes`` before, with the number of such writes.

    Time is cut into slots of ``minutes``. A write has a source if the user's first read in the same slot was not later, or the last
    read of the slot before is recent enough. So reads shrink to one row per user, table and slot before they meet
    the writes, which are counted per user, table and moment.
    """
    width = minutes * 60_000_000
    micros = F.unix_micros(F.col("op_time").cast("timestamp"))
    files = hdfs.where("allowed").withColumns({"at": micros, "slot": micros - F.pmod(micros, F.lit(width))})
    reads = files.where("cmd = 'open'").select("user_name", "slot", "at", table_of("src", warehouse).alias("source")).where("source is not null")
    reads = reads.groupBy("user_name", "source", "slot").agg(F.min("at").alias("first"), F.max("at").alias("last"))
    nothing = F.lit(None).cast("long")
    seen = reads.select("user_name", "source", "slot", "first", nothing.alias("before")).unionByName(
        reads.select("user_name", "source", (F.col("slot") + width).alias("slot"), nothing.alias("first"), F.col("last").alias("before")))
    seen = seen.groupBy("user_name", "source", "slot").agg(F.max("first").alias("first"), F.max("before").alias("before"))
    target = F.when(F.col("cmd").isin("create", "append"), table_of("src", warehouse)).when(F.col("cmd") == "rename", table_of("dst", warehouse))
    writes = files.select("user_name", "slot", "at", "op_time", target.alias("target")).where("target is not null")
    writes = writes.groupBy("user_name", "slot", "target", "at", "op_time").agg(F.count(F.lit(1)).alias("n"))
    fed = writes.join(seen, ["user_name", "slot"]).where("source != target").where((F.col("first") <= F.col("at")) | (F.col("before") >= F.col("at") - width))
    users = fed.groupBy("source", "target", "user_name").agg(F.sum("n").alias("n"), F.min("op_time").alias("first_time"), F.max("op_time").alias("last_time"))
    pairs = users.groupBy("source", "target").agg(
        F.sum("n").alias("writes"), F.count(F.lit(1)).alias("users"), F.min("first_time").alias("first_time"), F.max("last_time").alias("last_time"))
    return pairs.select(
        F.col("source.db").alias("source_db"), F.col("source.table_name").alias("source_table"),
        F.col("target.db").alias("target_db"), F.col("target.table_name").alias("target_table"), "writes", "users", "first_time", "last_time")
