"""Removing passages that repeat across documents.

Every window of a fixed number of words gets a Rabin-Karp hash, rolled over
the document in one pass. Spark finds for each hash the first document it starts in, and
a document loses every word of a window that also starts in an earlier
document; overlapping windows merge into maximal intervals.

Most windows occur once, so they are kept off the network: a window is named by the
smallest hash of the half-windows in it. Equal windows have equal names, and there is
about one name for every thirteen windows. Only windows whose name
occurs in two documents are hashed in full and counted. Documents with the
same words are counted as one: all copies but the first lose everything.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.session import cut_lineage

WINDOW = 50
BASE = 0x9E3779B97F4A7C15
INVERSE = pow(BASE, -1, 1 << 64)


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


def _mixed(x: np.ndarray) -> np.ndarray:
    """A bijection that spreads every input bit over the value."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def rolling_hashes(values: np.ndarray, size: int) -> np.ndarray:
    """Polynomial hash, modulo 2^64, of every ``size`` consecutive values."""
    n = len(values) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _powers(BASE, len(values)), out=sums[1:])
    return _mixed((sums[size:] - sums[:-size]) * _powers(INVERSE, n))


def _word_values(words: list[bytes]) -> np.ndarray:
    return np.fromiter(map(xxhash.xxh64_intdigest, words), np.uint64, len(words))


def window_names(values: np.ndarray, window: int) -> np.ndarray:
    """For each window, the smallest hash of the half-windows inside it."""
    half = window // 2
    smallest, width, wanted = rolling_hashes(values, half), 1, window - half + 1
    while width < wanted:  # minimum over a doubling number of neighbours
        step = min(width, wanted - width)
        smallest = np.minimum(smallest[:-step], smallest[step:])
        width += step
    return smallest


def _described(window: int):
    """Per document: number of words, digest of its words and the distinct names of its windows."""

    def run(batches):
        for batch in batches:
            counts, digests, names = [], [], []
            for text in batch.column("text"):
                words = text.as_py().split()
                counts.append(len(words))
                digests.append(hashlib.sha256(b" ".join(words)).hexdigest())
                names.append(np.unique(window_names(_word_values(words), window)).view(np.int64) if len(words) >= window else None)
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(counts, pa.int64()), pa.array(digests), pa.array(names, pa.list_(pa.int64()))], names=["id", "n_words", "sha", "names"]
            )

    return run


def _window_rows(window: int):
    """Hashes (96 bits) and places of the windows with a shared name."""

    def run(batches):
        for batch in batches:
            for i, text in enumerate(batch.column("text")):
                values = _word_values(text.as_py().split())
                shared = batch.column("names")[i].values.to_numpy().view(np.uint64)
                at = np.flatnonzero(np.isin(window_names(values, window), shared))
                h1 = rolling_hashes(values, window)[at].view(np.int64)
                h2 = (rolling_hashes(_mixed(values), window)[at] >> np.uint64(32)).astype(np.uint32).view(np.int32)
                same = pa.array(np.full(len(at), i))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(same), batch.column("sha").take(same), pa.array(h1), pa.array(h2), pa.array(at.astype(np.int32))],
                    names=["id", "sha", "h1", "h2", "at"],
                )

    return run


def _cut(window: int):
    """Each text without the words of the given windows."""

    def run(batches):
        for batch in batches:
            texts, removed = [], []
            for text, starts in zip(batch.column("text"), batch.column("starts")):
                words = text.as_py().split()
                edges = np.zeros(len(words) + 1, np.int64)
                at = starts.values.to_numpy()
                np.add.at(edges, at, 1)
                np.add.at(edges, at + window, -1)
                keep = np.cumsum(edges[:-1]) == 0
                texts.append(b" ".join(w for w, k in zip(words, keep) if k).decode("utf-8", "replace"))
                removed.append(len(words) - int(keep.sum()))
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("sha"), pa.array(removed, pa.int64()), pa.array(texts)], names=["id", "sha", "n_removed", "kept_text"])

    return run


def repeated_passages(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", window: int = WINDOW) -> DataFrame:
    """``doc_id, n_words, n_removed, words_sha256, kept_text`` per row of ``docs``.

    ``kept_text`` holds the words left, joined by single spaces, and is null
    where nothing was removed; ``words_sha256`` is the digest of all words, joined
    likewise. A null text has no words. Rows without an identifier neither lose words nor cost others any.
    """
    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    described = cut_lineage(rows.mapInArrow(_described(window), f"id {kind}, n_words long, sha string, names array<long>"))
    long_ones = described.where("names is not null and id is not null")
    firsts = long_ones.groupBy("sha").agg(F.min("id").alias("first_id"), F.any_value("names").alias("names"))
    # Many rows: the digest goes along as a short hash, which only has to tell texts with the same identifier apart.
    names = firsts.select(F.xxhash64("sha").alias("k"), F.col("first_id").alias("id"), F.explode("names").alias("name"))
    shared = names.groupBy("name").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("name")
    wanted = names.join(shared, "name").groupBy("id", "k").agg(F.collect_list("name").alias("names"))
    partly = cut_lineage(rows.join(wanted, "id").withColumn("sha", _words_digest()).where(F.xxhash64("sha") == F.col("k")))
    windows = partly.mapInArrow(_window_rows(window), f"id {kind}, sha string, h1 long, h2 int, at int").withColumn("k", F.xxhash64("sha")).drop("sha")
    first_in = windows.groupBy("h1", "h2").agg(F.min("id").alias("lo"), F.max("id").alias("hi")).where("lo < hi").select("h1", "h2", "lo")
    # Stored first: a join of two plain exchanges can be split where one passage is very common.
    first_in = cut_lineage(first_in)
    starts = windows.join(first_in, ["h1", "h2"]).where("id > lo").groupBy("id", "k").agg(F.collect_set("at").alias("starts"))
    cut = partly.join(starts, ["id", "k"]).select("id", "sha", "text", "starts")
    cut = cut.mapInArrow(_cut(window), f"id {kind}, sha string, n_removed long, kept_text string").dropDuplicates(["id", "sha"])
    copies = long_ones.groupBy("sha").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("n")).where("n > 1").select("sha", "first_id")
    out = described.select("id", "n_words", "sha").join(copies, "sha", "left").join(cut, ["id", "sha"], "left")
    copy = F.coalesce(F.col("id") > F.col("first_id"), F.lit(False))
    return out.select(
        F.col("id").alias(doc_id), "n_words", F.when(copy, F.col("n_words")).otherwise(F.coalesce("n_removed", F.lit(0))).alias("n_removed"),
        F.col("sha").alias("words_sha256"), F.when(copy, F.lit("")).otherwise(F.col("kept_text")).alias("kept_text"),
    )


def _words_digest():
    """Digest of the words of ``text`` joined by single spaces."""
    words = F.regexp_replace(F.col("text").cast("string"), r"[\x20\x09-\x0D]+", " ")
    return F.sha2(F.trim(words), 256)
