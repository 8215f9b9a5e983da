"""Packing tokenised documents into fixed-length training sequences.

Documents longer than a sequence are cut into full pieces and a rest. Each
partition packs its own pieces by best fit, largest first. Sequences that are
nearly full are done; the others become items themselves and are merged, in fewer and
fewer tasks, by the same best fit until one task has seen all that is left or
a round no longer saves sequences. A task never holds more than a set number of items.
"""

from __future__ import annotations

import os
import re
import struct
import zlib
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from auditlake.session import cut_lineage

CAPACITY = 2048
SEPARATOR_ID = 0
ITEMS_PER_TASK = 200_000
CACHED_WORDS, CACHED_LENGTH = 600_000, 64


# Characters that byte-level vocabularies use for the 256 bytes: printable ones stand for themselves.
_PRINTABLE = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
BYTE_CHARS = {b: b for b in _PRINTABLE} | {b: 256 + i for i, b in enumerate(x for x in range(256) if x not in _PRINTABLE)}
# Words of Latin letters, digits and signs need no Unicode normalisation; the apostrophe starts contractions.
SIMPLE = regex.compile(r"[^\x00-\x20\x7F-\xA0'\u0130\u0180-\U0010FFFF]+")
PARTS = regex.compile(r"\p{L}+|\p{N}|[^\p{L}\p{N}]+")


class WordTokenizer:
    """Token ids of words as little-endian 32-bit bytes, each distinct word tokenised once.

    For tokenizer models that lower-case, drop white space and never join what white space parts.
    Simple words go to the model directly; the others take the tokenizer's whole path.
    """

    def __init__(self, tokenizer_json: str):
        from tokenizers import Tokenizer

        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        self.words: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.parts: dict[str, bytes] = {}
        # Tokens that a text may spell out have ids of their own; only the tokenizer itself finds them all.
        names = [t.content for t in self.tokenizer.get_added_tokens_decoder().values()]
        self.named = re.compile("|".join(map(re.escape, names)).encode() or rb"(?!)", re.IGNORECASE)

    def _part(self, part: str) -> bytes:
        ids = self.parts.get(part)
        if ids is None:
            coded = part if part.isascii() else part.encode().decode("latin-1").translate(BYTE_CHARS)
            ids = self.parts[part] = _packed([t.id for t in self.model.tokenize(coded)])
        return ids

    def text_ids(self, text: bytes) -> bytes:
        """Ids of a whole text."""
        if self.named.search(text):
            return _packed(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids)
        words = text.lower().split()
        return b"".join(self.ids(words[k : k + 50_000]) for k in range(0, len(words), 50_000))

    def ids(self, words: list[bytes]) -> bytes:
        """Ids of ``words``, which are in lower case as far as A-Z go."""
        if len(self.words) > CACHED_WORDS // 2:  # the recent half of the cache stays
            self.words, self.older = {}, self.words
        if len(self.parts) > CACHED_WORDS // 2:
            self.parts = {}
        known, older = self.words, self.older
        new, others = [], []
        for word in {w for w in words if w not in known}:
            if word in older:
                known[word] = older[word]
            else:
                new.append(word)
        for word in new:
            text = word.decode("utf-8", "replace")
            if SIMPLE.fullmatch(text):
                known[word] = b"".join(map(self._part, PARTS.findall(text.lower())))
            else:
                others.append((word, text))
        for (word, _), coded in zip(others, self.tokenizer.encode_batch([t for _, t in others], add_special_tokens=False)):
            known[word] = _packed(coded.ids)
        out = b"".join(map(known.__getitem__, words))
        for word in new:
            if len(word) > CACHED_LENGTH:
                del known[word]
        return out


def _packed(ids: list[int]) -> bytes:
    return struct.pack(f"<{len(ids)}I", *ids)


@lru_cache(maxsize=2)
def _tokenizer(tokenizer_json: str) -> WordTokenizer:
    return WordTokenizer(tokenizer_json)


def token_pieces(docs: DataFrame, tokenizer_file: str, text: str = "text", doc_id: str = "doc_id", capacity: int = CAPACITY) -> DataFrame:
    """``doc_id, piece, start, length, ids_crc32``: each document's tokens and a closing separator, cut at ``capacity``.

    Every document, even an empty or null text, has at least the separator.
    ``tokenizer_file`` is a ``tokenizers`` file as ``WordTokenizer`` describes.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        tokenizer_json = f.read()
    separator = _packed([SEPARATOR_ID])

    def run(batches):
        tokenizer = _tokenizer(tokenizer_json)
        for batch in batches:
            source, rows = [], []
            for i, value in enumerate(batch.column("text")):
                ids = tokenizer.text_ids(value.as_py()) + separator
                for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                    part = ids[at : at + 4 * capacity]
                    source.append(i)
                    rows.append((piece, at // 4, len(part) // 4, zlib.crc32(part)))
            columns = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id").take(pa.array(source, pa.int64())), pa.array(columns[0].astype(np.int32)), *map(pa.array, columns[1:])],
                names=["doc_id", "piece", "start", "length", "ids_crc32"],
            )

    rows = docs.select(F.col(doc_id).alias("doc_id"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))
    kind = docs.schema[doc_id].dataType.simpleString()
    return rows.mapInArrow(run, f"doc_id {kind}, piece int, start long, length long, ids_crc32 long").withColumnRenamed("doc_id", doc_id)


def best_fit(lengths: np.ndarray, capacity: int) -> np.ndarray:
    """The bin of each item: largest items first, each into the fullest bin that still holds it."""
    bins = np.zeros(len(lengths), np.int64)
    by_room: list[list[int]] = [[] for _ in range(capacity + 1)]
    rooms, count = 0, 0  # bit r of rooms: some bin has room r
    for item in np.argsort(-lengths, kind="stable").tolist():
        length = int(lengths[item])
        fitting = rooms >> length
        if fitting:
            room = length + (fitting & -fitting).bit_length() - 1
            chosen = by_room[room].pop()
            if not by_room[room]:
                rooms ^= 1 << room
        else:
            room, chosen, count = capacity, count, count + 1
        bins[item] = chosen
        by_room[room - length].append(chosen)
        rooms |= 1 << (room - length)
    return bins


def _pack_partition(capacity: int, slack: int):
    """Best fit over one partition's items; each carries its members, whose offsets move along."""

    def run(batches):
        batches = [b for b in batches if b.num_rows]
        if not batches:
            return
        items = pa.Table.from_batches(batches)
        used = items.column("used").to_numpy()
        bins = best_fit(used, capacity)
        order = np.argsort(bins, kind="stable")
        ends = np.flatnonzero(np.r_[np.diff(bins[order]) != 0, True]) + 1
        before = np.cumsum(used[order]) - used[order]
        starts = np.r_[0, ends[:-1]]
        shift = before - np.repeat(before[starts], ends - starts)
        members = items.column("members").combine_chunks().take(pa.array(order))
        counts = members.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
        values = members.flatten()
        offsets = values.field("offset").to_numpy() + np.repeat(shift, counts)
        fields = [pa.array(offsets) if f.name == "offset" else values.field(f.name) for f in values.type]
        values = pa.StructArray.from_arrays(fields, fields=list(values.type))
        edges = np.r_[0, np.cumsum(counts)[ends - 1]].astype(np.int32)
        full = np.add.reduceat(used[order], starts)
        out = pa.table({"used": full, "open": full < capacity - slack, "members": pa.ListArray.from_arrays(pa.array(edges), values)})
        yield from out.to_batches(max_chunksize=2_000)

    return run


def pack(pieces: DataFrame, length: str = "length", capacity: int = CAPACITY, slack: int = 8) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``, in few sequences of at most ``capacity``.

    Lengths run from 1 to ``capacity``. A sequence with at most ``slack`` free
    places is done and takes part in no further round. Sequences are gapless from offset 0.
    """
    member = F.struct(*(F.col(f"`{c}`").alias(f"c{i}") for i, c in enumerate(pieces.columns)), F.lit(0).cast("long").alias("offset"))
    items = pieces.select(F.col(length).cast("long").alias("used"), F.array(member).alias("members"))
    schema = f"used long, open boolean, members {items.schema['members'].dataType.simpleString()}"
    run = _pack_partition(capacity, slack)
    packed = cut_lineage(items.mapInArrow(run, schema))
    done, rest = packed.where("not open"), packed.where("open")
    left, tasks, saved = rest.count(), 2, True
    while left and tasks > 1 and saved:
        tasks = -(-left // ITEMS_PER_TASK)
        packed = cut_lineage(rest.select("used", "members").repartition(tasks).mapInArrow(run, schema))
        done, rest = done.union(packed.where("not open")), packed.where("open")
        before, left = left, rest.count()
        saved = left < before
    sequences = done.union(rest).withColumn("sequence_id", F.monotonically_increasing_id())
    sequences = sequences.select("sequence_id", F.explode("members").alias("m"))
    return sequences.select(*(F.col(f"m.c{i}").alias(c) for i, c in enumerate(pieces.columns)), "sequence_id", "m.offset")
