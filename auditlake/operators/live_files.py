"""Which logged files still exist, after replaying creations, renames and deletions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.operators.ranking import running_count
from auditlake.session import cut_lineage

MOMENT = ["op_time", "partition", "offset"]


def _folders(path: str):
    """A path and every folder above it, as far as ``/``-separated beginnings name one."""
    parts = F.split(path, "/", -1)
    return F.transform(F.sequence(F.lit(2), F.size(parts)), lambda n: F.array_join(F.slice(parts, F.lit(1), n), "/"))


def live_files(hdfs: DataFrame) -> DataFrame:
    """``path, created_path, created_by, created_at, moves`` of each file that exists after all ``hdfs`` records.

    Every created file is followed on its own: the next deletion or renaming of its path or of a folder above it ends or
    moves it. All files take their next step together, so there are as many rounds as the most often moved file has moves.

    Files that replace others need no replay. Two files at one path stay together from then on, and the one that came later
    is the one that exists. So of the files that end at a path, the one whose arrivals, latest first, are
    latest stays.
    """
    events = hdfs.where("allowed and cmd in ('create', 'rename', 'delete') and startswith(src, '/') and (cmd != 'rename' or startswith(dst, '/'))")
    events = cut_lineage(events.select(*MOMENT, "user_name", "cmd", "src", "dst"))
    moment = F.struct(*MOMENT)
    files = events.where("cmd = 'create'").select(
        F.struct(*MOMENT).alias("id"), F.col("src").alias("path"), F.col("src").alias("created_path"), F.col("user_name").alias("created_by"),
        F.col("op_time").alias("created_at"), F.array(moment).alias("arrivals"))
    changes = events.where("cmd != 'create'").select(F.col("src").alias("at"), moment.alias("moment"), F.lit(0).alias("is_file"), F.lit(None).cast(files.schema["id"].dataType).alias("id"), "dst", "cmd")
    changed = changes.select("at").distinct()

    settled = []
    while True:
        # Only folders that some change names can matter; then each looks up the next change of its path.
        looks = files.select(F.explode(_folders("path")).alias("at"), F.element_at("arrivals", 1).alias("moment"), F.lit(1).alias("is_file"), "id")
        looks = looks.join(changed, "at", "left_semi").withColumns({"dst": F.lit(None).cast("string"), "cmd": F.lit(None).cast("string")})
        rows = running_count(changes.unionByName(looks), "at", [F.col("moment"), F.col("is_file"), F.col("id")], F.col("is_file") == 0, "n")
        after = rows.where("is_file = 0").select("at", "n", F.struct("moment", "at", "cmd", "dst").alias("next"))
        steps = rows.where("is_file = 1").select("at", "n", "id").join(after, ["at", "n"]).groupBy("id").agg(F.min("next").alias("next"))
        files = cut_lineage(files.join(steps, "id", "left"))
        settled.append(files.where("next is null").drop("next"))
        moved = F.concat("next.dst", F.substr("path", F.length("next.at") + 1))
        files = files.where("next.cmd = 'rename'").select(
            "id", moved.alias("path"), "created_path", "created_by", "created_at", F.concat(F.array("next.moment"), "arrivals").alias("arrivals"))
        if files.isEmpty():
            break
    ended = settled[0]
    for more in settled[1:]:
        ended = ended.unionByName(more)
    rest = F.struct("created_path", "created_by", "created_at", (F.size("arrivals") - 1).cast("long").alias("moves"))
    return ended.groupBy("path").agg(F.max_by(rest, "arrivals").alias("file")).select("path", "file.*")
