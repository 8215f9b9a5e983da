"""Finding benchmark passages in documents, by winnowing.

Every run of a few words (a gram) gets a rolling hash, and of the grams in each
window of words only the smallest hash is kept as a fingerprint. Equal windows
keep equal fingerprints, so every shared window shows up as a shared fingerprint,
though only about two grams in seven are kept. Fingerprints of documents and
benchmark items are joined, and each hit is extended word by word to both sides:
words in a common run of at least one whole window are hit.

Items shorter than a window are a window of their own; their hash covers all their words.

Most documents share nothing with a benchmark. A bit table of fixed size,
filled from the benchmark's fingerprints, lets tasks leave out nearly all of a
document's fingerprints before the join. It never loses a shared one.
"""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.llm.substring_dedup import _word_values, rolling_hashes
from auditlake.session import cut_lineage

WINDOW, GRAM = 10, 5
TABLE_BITS = 25  # 2^25 bits: 4 MB, however large the benchmark

# Words are runs of ASCII letters and digits and of all characters beyond ASCII.
_WORD_BYTES = {*b"abcdefghijklmnopqrstuvwxyz0123456789", *range(0x80, 0x100)}
_TO_WORDS = bytes(b if b in _WORD_BYTES else 0x20 for b in bytes(range(256)).lower())


def split_words(text: bytes) -> list[bytes]:
    """Words of a UTF-8 text, with A-Z in lower case."""
    return text.translate(_TO_WORDS).split()


def _kept(hashes: np.ndarray, grams: int) -> np.ndarray:
    """Places of the first smallest hash in every ``grams`` consecutive ones."""
    if len(hashes) < grams:
        return np.zeros(0, np.int64)
    return np.unique(np.arange(len(hashes) - grams + 1) + sliding_window_view(hashes, grams).argmin(axis=1))


def _sized(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hashes that also tell how many words an item has in all, if it is shorter than a window."""
    return hashes ^ np.uint64(size * 0xD6E8FEB86659FD93 % (1 << 64))


def _hits(words: list[bytes], places: np.ndarray, hashes: np.ndarray, window: int, gram: int) -> list[dict]:
    """Fingerprints with the words around them: as many to each side as a window with this gram can reach."""
    before = window - gram
    return [
        {"print": h, "at": p, "left": words[max(0, p - before) : p][::-1], "right": words[p : p + window]}
        for p, h in zip(places.tolist(), hashes.view(np.int64).tolist())
    ]


_HIT = pa.struct([("print", pa.int64()), ("at", pa.int32()), ("left", pa.list_(pa.binary())), ("right", pa.list_(pa.binary()))])
_HIT_SQL = "struct<print: bigint, at: int, left: array<binary>, right: array<binary>>"


def _item_prints(window: int, gram: int):
    def run(batches):
        for batch in batches:
            sizes, prints = [], []
            for text in batch.column("text"):
                words = split_words(text.as_py())
                values, size = _word_values(words), min(len(words), window)
                if size == window:
                    hashes = rolling_hashes(values, gram)
                    places = _kept(hashes, window - gram + 1)
                    prints.append(_hits(words, places, hashes[places], window, gram))
                else:
                    prints.append(_hits(words, np.zeros(1, np.int64), _sized(rolling_hashes(values, size), size), window, gram) if size else [])
                sizes.append(size)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(sizes, pa.int32()), pa.array(prints, pa.list_(_HIT))], names=["id", "need", "prints"])

    return run


def _document_prints(window: int, gram: int, short: list[int], table: np.ndarray):
    """Number of words of each document and its fingerprints that the benchmark may have too."""

    def listed(hashes):
        slot = hashes & np.uint64(len(table) * 8 - 1)
        return (table[(slot >> np.uint64(3)).astype(np.int64)] >> (slot & np.uint64(7)).astype(np.uint8)) & 1 != 0

    def run(batches):
        for batch in batches:
            counts, prints = [], []
            for text in batch.column("text"):
                words = split_words(text.as_py())
                values, found = _word_values(words), []
                hashes = rolling_hashes(values, gram)
                maybe = listed(hashes)
                if maybe.any():
                    places = _kept(hashes, window - gram + 1)
                    places = places[maybe[places]]
                    found += _hits(words, places, hashes[places], window, gram)
                for size in short:
                    hashes = _sized(rolling_hashes(values, size), size)
                    places = np.flatnonzero(listed(hashes))
                    found += _hits(words, places, hashes[places], window, gram)
                counts.append(len(words))
                prints.append(found)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.array(counts, pa.int64()), pa.array(prints, pa.list_(_HIT))], names=["id", "n_words", "prints"])

    return run


def _bit_table(prints: DataFrame, bits: int) -> np.ndarray:
    """A table of 2^bits bits with the bit of each fingerprint's last ``bits`` bits set."""
    slot = F.col("print").bitwiseAND(F.lit((1 << bits) - 1))
    cells = prints.select(F.shiftright(slot, 3).alias("cell"), F.expr("shiftleft(1, cast(print & 7 as int))").alias("bit"))
    table = np.zeros(1 << (bits - 3), np.uint8)
    filled = cells.groupBy("cell").agg(F.bit_or("bit").alias("bits")).toArrow()
    table[filled["cell"].to_numpy()] = filled["bits"].to_numpy().astype(np.uint8)
    return table


def _common(a: Column, b: Column) -> Column:
    """How many words two lists have in common from their start."""
    differ = F.array_position(F.zip_with(a, b, lambda x, y: F.coalesce(x == y, F.lit(False))), False)
    return F.when(differ > 0, differ - 1).otherwise(F.size(a)).cast("int")


def benchmark_hits(docs: DataFrame, benchmark: DataFrame, text: str = "text", doc_id: str = "doc_id", item_text: str = "text", item_id: str = "item_id",
                   window: int = WINDOW, gram: int = GRAM) -> DataFrame:
    """``doc_id, n_words, spans, items`` per row of ``docs``.

    ``spans`` are the hit words as ascending, separate ``first, end`` (end excluded); ``items`` the
    identifiers, as sorted strings, of the items with a hit window. Both are empty for a text without hits. Null texts
    have no words and items without words no windows. Repeated identifiers of items count
    as one item, a null one as the empty string. Rows of ``docs`` are judged each by itself, also those with equal or no identifiers.
    """
    items = benchmark.select(F.coalesce(F.col(item_id).cast("string"), F.lit("")).alias("id"), F.coalesce(item_text, F.lit("")).cast("binary").alias("text"))
    items = items.mapInArrow(_item_prints(window, gram), f"id string, need int, prints array<{_HIT_SQL}>")
    items = cut_lineage(items.select("id", "need", F.inline("prints")))
    short = [r.need for r in items.where(F.col("need") < window).select("need").distinct().collect()]  # at most window - 1 rows

    kind = docs.schema[doc_id].dataType.simpleString()
    rows = docs.select(F.col(doc_id).alias("id"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    found = _document_prints(window, gram, sorted(short), _bit_table(items, TABLE_BITS))
    # Numbered only once it is stored, so that retries give a row the same number.
    rows = cut_lineage(rows.mapInArrow(found, f"id {kind}, n_words long, prints array<{_HIT_SQL}>")).withColumn("row", F.monotonically_increasing_id())

    theirs = items.select("id", "need", "print", F.col("left").alias("item_left"), F.col("right").alias("item_right"))
    hits = rows.select("row", F.inline("prints")).join(theirs, "print")
    left = F.when(F.col("need") == window, _common(F.col("left"), F.col("item_left"))).otherwise(0)
    hits = hits.select("row", "id", "need", "at", left.alias("l"), _common(F.col("right"), F.col("item_right")).alias("r"))
    hits = hits.where(F.col("l") + F.col("r") >= F.col("need"))
    runs = hits.select("row", (F.col("at") - F.col("l")).alias("first"), (F.col("at") + F.col("r")).alias("end"))
    # Of the runs that start at a word the longest covers the others.
    runs = runs.groupBy("row", "first").agg(F.max("end").alias("end")).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("first", "end"))).alias("runs"))
    names = hits.select("row", "id").distinct().groupBy("row").agg(F.array_sort(F.collect_list("id")).alias("items"))
    return rows.select("row", "id", "n_words").join(runs, "row", "left").join(names, "row", "left").select(
        F.col("id").alias(doc_id), "n_words", _merged(F.col("runs")).alias("spans"), F.coalesce("items", F.array().cast("array<string>")).alias("items")
    )


def _merged(runs: Column) -> Column:
    """Ascending runs joined where they touch or overlap."""

    def add(spans: Column, run: Column) -> Column:
        last = F.try_element_at(spans, F.lit(-1))
        joined = F.struct(last["first"].alias("first"), F.greatest(last["end"], run["end"]).alias("end"))
        touches = F.coalesce(last["end"] >= run["first"], F.lit(False))
        return F.when(touches, F.concat(F.slice(spans, 1, F.greatest(F.size(spans) - 1, F.lit(0))), F.array(joined))).otherwise(F.concat(spans, F.array(run)))

    return F.aggregate(F.coalesce(runs, F.array().cast("array<struct<first: int, end: int>>")), F.array().cast("array<struct<first: int, end: int>>"), add)
