"""Near duplicates by SimHash fingerprints.

A fingerprint has one bit for each bit of a 64-bit hash: 1 if more than half
of the text's word shingles have it set. Documents link when their
fingerprints differ in at most two bits, and groups are the connected
components of these links.

Candidates come from a grid. A fingerprint is embedded as the vector of its
bit counts per segment; the Manhattan distance of two such vectors is never
more than the number of differing bits, so fingerprints within two bits lie
within Manhattan distance two, and there is a grid cell within one step of
both. Every distinct fingerprint enters the cells within one step, and only cells
that two or more reach are looked at further. The exact check uses the same idea
on the bits: two fingerprints differ in at most two bits exactly when some
64-bit value differs from each in at most one. So the members of a cell are
grouped by these values and each is linked to the smallest member of its group: no
pairs are listed, and a large cloud of near copies stays linear.
"""

from __future__ import annotations

from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from auditlake.llm.texts import map_texts
from auditlake.operators.graph import linked_components
from auditlake.session import cut_lineage

SEGMENT_BITS = 4
BLOCK = 1 << 15


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """SimHash of the lower-cased (A-Z only) words of ``text``; 0 if there are none.

    ``bytes.split`` cuts at space and \\t to \\r, the white space meant here.
    """
    words = text.lower().split()
    if not words:
        return 0
    n = max(1, len(words) - shingle + 1)
    ones = np.zeros(64, np.int64)
    for start in range(0, n, BLOCK):  # bounded memory however long the text
        part = words[start : start + BLOCK + shingle - 1]
        grams = map(b" ".join, zip(*(part[i:] for i in range(shingle)))) if len(words) >= shingle else [b" ".join(words)]
        hashes = np.array([xxhash.xxh64_intdigest(g, 42) for g in grams], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > n, bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, text: str = "text", shingle: int = 3, keep: list[str] | None = None) -> DataFrame:
    """``row`` (the columns ``keep`` of ``docs``, all by default) and ``fingerprint`` as a signed 64-bit value; null texts count as empty."""

    def signed(value: bytes) -> int:
        bits = fingerprint(value, shingle)
        return bits - (1 << 64) if bits >> 63 else bits

    return map_texts(docs, text, signed, LongType(), pa.int64(), keep).withColumnRenamed("value", "fingerprint")


def near_fingerprints(prints: DataFrame, fp: str = "fingerprint") -> DataFrame:
    """``a, b``: links that connect exactly the distinct fingerprints within two differing bits, directly or through others."""
    size, packed = SEGMENT_BITS, SEGMENT_BITS.bit_length()  # a count of 0 to SEGMENT_BITS takes ``packed`` bits of the cell
    segments = range(64 // size)
    # A stated number of partitions, because each small row dealt out here becomes dozens.
    tasks = int(prints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    prints = prints.select(F.col(fp).alias("fp")).repartition(tasks, "fp").distinct().withColumns(
        {f"n{s}": F.bit_count(F.shiftrightunsigned("fp", size * s).bitwiseAND(F.lit(2**size - 1))).cast("long") for s in segments}
    )
    stay = F.struct(F.lit(0).alias("segment"), F.lit(0).alias("step"))
    steps = [
        F.when((F.col(f"n{s}") + d).between(0, size), F.struct(F.lit(s).alias("segment"), F.lit(d).alias("step")))
        for s in segments for d in (1, -1)
    ]
    own = reduce(add, [F.shiftleft(f"n{s}", packed * s) for s in segments])
    cells = prints.select("fp", own.alias("own"), F.explode(F.array_compact(F.array(stay, *steps))).alias("move")).select(
        "fp", "move.segment", "move.step", F.expr(f"own + shiftleft(cast(move.step as long), {packed} * move.segment)").alias("cell")
    )
    shared = cells.groupBy("cell").agg(F.min("fp").alias("lo"), F.max("fp").alias("hi")).where("lo != hi").select("cell")
    # In its own cell a fingerprint stands for itself; a step up or down in a segment sets or clears one bit of it.
    bits = f"if(step = 0, array(0L), transform(sequence(0, {size - 1}), i -> shiftleft(1L, {size} * segment + i)))"
    # Estimates of table sizes leave out what an explode multiplies; a merge join never broadcasts such a side.
    middles = (
        cells.hint("merge").join(shared, "cell")
        .select("fp", "step", F.explode(F.expr(bits)).alias("bit"))
        .where("step = 0 or ((fp & bit) = 0) = (step = 1)")
        .select("fp", F.expr("fp ^ bit").alias("middle"))
    )
    first = middles.groupBy("middle").agg(F.min("fp").alias("a"), F.max("fp").alias("hi")).where("a != hi").select("middle", "a")
    return middles.hint("merge").join(first, "middle").where("fp != a").select("a", F.col("fp").alias("b")).distinct()


def near_duplicate_groups(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3) -> DataFrame:
    """``doc_id, fingerprint, component_id`` per row; the component is the smallest identifier reachable through links.

    Texts without words share fingerprint 0 and link like any other. Rows
    without an identifier take part, but never name a component; a component
    of such rows alone has none.
    """
    texts = docs.select(F.col(doc_id).alias(doc_id), F.col(text).alias("text"))
    prints = cut_lineage(fingerprints(texts, "text", shingle, [doc_id]).select(f"row.{doc_id}", "fingerprint"))
    distinct = prints.groupBy("fingerprint").agg(F.min(doc_id).alias("first_id"))
    groups = linked_components(near_fingerprints(distinct), "a", "b")
    named = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    named = named.select("fingerprint", "first_id", "component").join(
        named.groupBy("component").agg(F.min("first_id").alias("group_id")), "component"
    )
    names = distinct.join(named.select("fingerprint", "group_id"), "fingerprint", "left").select(
        "fingerprint", F.coalesce("group_id", "first_id").alias("component_id")
    )
    return prints.join(names, "fingerprint").select(
        doc_id, F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )


def keep_one_of_each_group(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", shingle: int = 3) -> DataFrame:
    """``docs`` with one row of each near-duplicate group: the one with the smallest identifier.

    Only identifiers, a hash of each row and fingerprints are compared; whole rows are read again once
    the choice is made. Ties go to the smallest hash, and of equal rows one stays.
    """
    key = lambda: [F.col(f"`{doc_id}`").alias("id"), F.xxhash64(*(F.col(f"`{c}`") for c in docs.columns)).alias("hash")]
    prints = fingerprints(docs.select(*key(), F.col(f"`{text}`").alias("text")), "text", shingle, ["id", "hash"])
    counted = cut_lineage(prints.select("row.id", "row.hash", "fingerprint")).groupBy("fingerprint", "id", "hash").agg(F.count(F.lit(1)).alias("times"))
    rank = F.struct(F.col("id").isNull().alias("no_id"), "id", "hash", "times")
    firsts = cut_lineage(counted.groupBy("fingerprint").agg(F.min(rank).alias("rank")))
    groups = linked_components(near_fingerprints(firsts), "a", "b").withColumnRenamed("node", "fingerprint")
    chosen = firsts.join(groups, "fingerprint", "left").groupBy(F.coalesce("component", "fingerprint").alias("component"))
    chosen = cut_lineage(chosen.agg(F.min("rank").alias("rank")).select(F.col("rank.id").alias("chosen_id"), F.col("rank.hash").alias("chosen_hash"), "rank.times"))
    rows = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"), *key())
    same = lambda these: (F.col("hash") == these["chosen_hash"]) & F.col("id").eqNullSafe(these["chosen_id"])
    single, repeated = chosen.where("times = 1"), chosen.where("times > 1")
    out = rows.join(single, same(single), "left_semi")
    if not repeated.isEmpty():
        out = out.union(rows.join(repeated, same(repeated), "left_semi").dropDuplicates(["id", "hash"]))
    return out.select("row.*")
