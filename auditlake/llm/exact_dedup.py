"""Exact duplicates by sorting the texts.

Splitters sampled from the normalised texts range-partition them, each
partition is sorted (spilling to disk where needed), and neighbours are compared in
full: a run of equal neighbours is a group of copies. The sort key is the start
of the text, then its digest, then the identifier, so the sampled splitters stay small
and a group of any size spreads over several partitions. Runs that go on
across a partition's edge are joined from one summary row per edge.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.session import cut_lineage

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX_CHARS = 64


def ascii_lower(text: Column) -> Column:
    """Lower-cases A-Z and nothing else. ``lower`` is the faster way for texts of single-byte characters."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def _runs(batches):
    """Runs of equal neighbours in one sorted partition: per row its run, the run's first identifier and its length."""
    part = TaskContext.get().partitionId()
    names = ["id", "sha", "part", "run", "first", "keep_id", "size", "edge"]
    out = {n: [] for n in names}
    ids, sha, text, run = [], None, None, -1

    def close(last: bool):
        n = len(ids)
        edge = [text if run == 0 or last else None] + [None] * (n - 1)
        for name, values in zip(names, (ids, [sha] * n, [part] * n, [run] * n, [True] + [False] * (n - 1), ids[:1] * n, [n] * n, edge)):
            out[name].extend(values)

    def flush():
        batch = pa.RecordBatch.from_pydict(out, schema=schema)
        for values in out.values():
            values.clear()
        return batch

    schema = None
    for batch in batches:
        if schema is None:
            schema = pa.schema([("id", batch.schema.field("id").type), ("sha", pa.string()), ("part", pa.int32()), ("run", pa.int64()),
                                ("first", pa.bool_()), ("keep_id", batch.schema.field("id").type), ("size", pa.int64()), ("edge", pa.binary())])
        texts = batch.column("text")
        for i, (row_id, row_sha) in enumerate(zip(batch.column("id").to_pylist(), batch.column("sha").to_pylist())):
            if row_sha == sha and texts[i].as_py() == text:
                ids.append(row_id)
                continue
            if ids:
                close(last=False)
            ids, sha, text, run = [row_id], row_sha, texts[i].as_py(), run + 1
            if len(out["id"]) >= 10_000:
                yield flush()
    if ids:
        close(last=True)
        yield flush()


def exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """One row per input row: ``doc_id, keep_id, group_size, kept, text_sha256``.

    Texts are equal when they match after lower-casing A-Z; a null text counts
    as empty. Of a group, the row with the smallest (or ``keep="largest"``)
    identifier stays, rows without one last; of rows that repeat in full, exactly one stays.
    """
    by_id = F.asc_nulls_last("id") if keep == "smallest" else F.desc_nulls_last("id")
    rows = docs.select(F.col(doc_id).alias("id"), ascii_lower(F.coalesce(text, F.lit(""))).alias("text"))
    rows = rows.select("id", F.substring("text", 1, PREFIX_CHARS).alias("head"), F.sha2("text", 256).alias("sha"), F.col("text").cast("binary").alias("text"), F.monotonically_increasing_id().alias("n"))
    order = ["head", "sha", by_id, "n"]  # n spreads rows that repeat in full
    id_type = docs.schema[doc_id].dataType.simpleString()
    runs = cut_lineage(
        rows.repartitionByRange(*order).sortWithinPartitions(*order).select("id", "sha", "text")
        .mapInArrow(_runs, f"id {id_type}, sha string, part int, run long, first boolean, keep_id {id_type}, size long, edge binary")
    )
    joined = _joined_runs(runs)
    if joined is None:
        size, keep_id, kept = F.col("size"), F.col("keep_id"), F.col("first")
    else:
        # At most two rows per partition.
        runs = runs.join(F.broadcast(joined), ["part", "run"], "left")
        size, keep_id = F.coalesce("all_size", "size"), F.when(F.col("all_size").isNull(), F.col("keep_id")).otherwise(F.col("all_keep_id"))
        kept = F.col("first") & F.coalesce("leads", F.lit(True))
    return runs.select(F.col("id").alias(doc_id), keep_id.alias("keep_id"), size.alias("group_size"), kept.alias("kept"), F.col("sha").alias("text_sha256"))


def _joined_runs(runs: DataFrame) -> DataFrame | None:
    """Totals of the runs that go on from one partition to the next, or None if there are none."""
    edges = runs.where("edge is not null")
    ends = edges.select("part", "run", "sha", "keep_id", "size").orderBy("part", "run").collect()
    near = [(a, b) for a, b in zip(ends, ends[1:]) if a.part != b.part and a.sha == b.sha]
    if not near:
        return None
    spark = runs.sparkSession
    pairs = spark.createDataFrame([(a.part, a.run, b.part, b.run) for a, b in near], "p int, r long, part int, run long")
    before = edges.select(F.col("part").alias("p"), F.col("run").alias("r"), F.col("edge").alias("text"))
    equal = {(x.part, x.run) for x in edges.join(pairs, ["part", "run"]).join(before, ["p", "r"]).where("edge = text").select("part", "run").collect()}
    chains: list[list] = []
    for row in ends:
        if (row.part, row.run) in equal:
            chains[-1].append(row)
        else:
            chains.append([row])
    return spark.createDataFrame(
        [(x.part, x.run, x is c[0], c[0].keep_id, sum(y["size"] for y in c)) for c in chains if len(c) > 1 for x in c],
        f"part int, run long, leads boolean, all_keep_id {runs.schema['keep_id'].dataType.simpleString()}, all_size long",
    )


def drop_exact_duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", keep: str = "smallest") -> DataFrame:
    """``docs`` without the rows that ``exact_duplicates`` does not keep. Texts are shuffled once more, to meet their verdicts."""

    def key(digest: Column) -> Column:
        return F.concat_ws(":", digest, F.col(doc_id).cast("string"))  # a null identifier is left out, so it equals itself

    kept = exact_duplicates(docs, text, doc_id, keep).where("kept").select(key(F.col("text_sha256")).alias("_key"))
    rows = docs.withColumn("_key", key(F.sha2(ascii_lower(F.coalesce(text, F.lit(""))), 256)))
    return rows.join(kept, "_key", "left_semi").dropDuplicates(["_key"]).drop("_key")
