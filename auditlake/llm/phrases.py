"""Mining collocations: phrases whose words occur together far more often than apart.

Each word of a piece of text starts one window: the word and the ones that
follow it, padded with nulls where the piece ends. Only these longest windows are
counted. A shorter phrase occurs once for every window that begins with it, so
a ROLLUP over the window's columns gives the counts of all phrases, of
words and of whole languages.

Most windows of a large corpus occur once. So windows that begin with the same
word travel together, as one row of text, and before the rollup they
lose the words that make them too rare to matter. Beginnings so common that one
task would be too large for them are spread by the words that follow.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.session import cut_lineage

LONGEST = 4
MIN_COUNT, INSIDE_PERCENT, TOP = 30, 80, 2000
CHUNK_TOKENS, HELD_BYTES = 1 << 20, 1 << 24
SAMPLE_TEXTS, COMMON_SHARE = 2_000, 1 / 500
WORDS = [f"w{i}" for i in range(1, LONGEST + 1)]

# Lower case, a line feed for each character that ends a piece, spaces between words.
_TO_PIECES = bytes(0x0A if b in b".,;:!?\n\x0b\x0c\r" else 0x20 if b == 0x09 else b for b in bytes(range(256)).lower())


def _tokens(text: bytes) -> list[bytes | None]:
    """Words of a text, with a null after each piece."""
    out: list[bytes | None] = []
    for piece in text.translate(_TO_PIECES).split(b"\n"):
        words = [w for w in piece.split(b" ") if w]
        if words:
            out += words
            out.append(None)
    return out


def _summed(columns: list[np.ndarray], n: np.ndarray) -> tuple[list[np.ndarray], np.ndarray]:
    """Distinct rows of ``columns`` (numbers from 0), in ascending order, and the sum of ``n`` for each."""
    if not len(n):
        return columns, n
    key, top = columns[0], int(columns[0].max()) + 1
    for c in columns[1:]:
        width = int(c.max()) + 1
        if top * width >= 1 << 62:
            key = np.unique(key, return_inverse=True)[1]  # ranks need fewer bits
            top = int(key.max()) + 1
        key, top = key * width + c, top * width
    order = np.argsort(key, kind="stable")
    starts = np.flatnonzero(np.diff(key[order], prepend=-1))
    return [c[order[starts]] for c in columns], np.add.reduceat(n[order], starts)


def _changes(columns: list[np.ndarray]) -> list[np.ndarray]:
    """For each k, where the first k + 1 of the columns differ from the row before."""
    out, fresh = [], np.arange(len(columns[0])) == 0
    for c in columns:
        fresh = fresh | (np.diff(c, prepend=c[:1]) != 0)
        out.append(fresh)
    return out


def _named(words: pa.Array, code: np.ndarray) -> pa.Array:
    """Words by their codes, which start at 1; 0 is null."""
    return words.take(pa.array(code - 1, mask=code == 0))


class _Counted:
    """Distinct windows that start in ``tokens``, which ``ahead`` follows, in order of their words' codes; ``count`` has their numbers."""

    def __init__(self, langs: list[str], lengths: list[int], tokens: list[bytes | None], ahead: list[bytes | None]):
        words, lang = pa.array(tokens + ahead, pa.binary()).dictionary_encode(), pa.array(langs, pa.binary()).dictionary_encode()
        code = np.r_[words.indices.fill_null(-1).to_numpy().astype(np.int64) + 1, np.zeros(LONGEST, np.int64)]
        n = len(tokens)
        columns = [np.repeat(lang.indices.to_numpy().astype(np.int64) + 1, lengths), code[:n]]
        for k in range(1, LONGEST):
            columns.append(np.where(columns[-1] == 0, 0, code[k : k + n]))
        starts = np.flatnonzero(columns[1])
        self.lang, self.words = lang.dictionary, words.dictionary
        self.codes, self.count = _summed([c[starts] for c in columns], np.ones(len(starts), np.int64))

    def column(self, k: int, at=slice(None)) -> pa.Array:
        """The language (0) or the k-th word of the windows; null past the end of a piece."""
        return _named(self.words if k else self.lang, self.codes[k][at])

    def starting(self, beginnings: list[tuple]) -> np.ndarray:
        """Which windows begin with one of ``beginnings``, which are a language and equally many words."""
        found = np.zeros(len(self.count), bool)
        wanted = [pc.index_in(pa.array(c, pa.binary()), self.words if k else self.lang).fill_null(-2).to_numpy() + 1 for k, c in enumerate(zip(*beginnings))]
        for begin in zip(*wanted):
            low, high = 0, len(found)  # windows are in order of their codes
            for k, code in enumerate(begin):
                low, high = low + np.searchsorted(self.codes[k][low:high], [code, code + 1])
            found[low:high] = True
        return found

    def packed(self, common: list[list[tuple]]) -> pa.RecordBatch:
        """One row per first word, or per longer beginning (of ``depth`` words) where the shorter one is common.

        ``windows`` lists how often each window occurs and the words after the first: ``1 in the end,2 in a``. Words hold no commas or spaces.
        """
        depth = np.ones(len(self.count), np.int64)
        for k, beginnings in enumerate(common, 2):
            depth[self.starting(beginnings)] = k
        rows = np.flatnonzero(np.choose(depth - 1, _changes(self.codes)[1:]))
        join = lambda *columns: pc.binary_join_element_wise(*columns, b" ", null_handling="skip")
        number = pc.cast(pc.cast(pa.array(self.count), pa.string()), pa.binary())
        windows = join(number, *(self.column(k) for k in range(2, LONGEST + 1)))
        windows = pc.binary_join(pa.ListArray.from_arrays(pa.array(np.r_[rows, len(windows)], pa.int32()), windows), b",")
        none = pa.repeat(pa.scalar(b"", pa.binary()), len(rows))
        route = pc.choose(pa.array(depth[rows] - 1), none, *(join(none, *(self.column(k, rows) for k in range(2, d + 1))) for d in range(2, LONGEST + 1)))
        return pa.RecordBatch.from_arrays([self.column(0, rows), self.column(1, rows), route, pa.array(depth[rows].astype(np.int32)), windows], names=_PACKED)


_PACKED = ["lang", "w1", "route", "depth", "windows"]


def _merged(packed: pa.Table, min_count: int, whole: np.ndarray) -> pa.RecordBatch:
    """Summed windows of rows in order of their beginnings, without words that make a window rarer than ``min_count``.

    A word stays if the rows with its beginning are not all here: beyond the first row's beginning where ``whole``
    is false for a row, and within the words that tell tasks apart.
    """
    begin = [packed.column(c).combine_chunks().dictionary_encode().indices.to_numpy().astype(np.int64) for c in _PACKED[:3]]
    group = np.cumsum(_changes(begin)[-1]) - 1
    first = np.flatnonzero(np.diff(group, prepend=-1))
    windows = pc.split_pattern(packed.column("windows").combine_chunks(), b",")
    group_of = np.repeat(group, windows.value_lengths().to_numpy(zero_copy_only=False))
    parts = pc.split_pattern(windows.flatten(), b" ")
    length, at = parts.value_lengths().to_numpy(zero_copy_only=False), parts.offsets.to_numpy()[:-1]
    parts = parts.values
    number = pc.cast(pc.cast(parts.take(pa.array(at)), pa.string()), pa.int64()).to_numpy()
    words = parts.dictionary_encode()
    code = np.r_[words.indices.to_numpy().astype(np.int64) + 1, np.zeros(LONGEST, np.int64)]
    columns, number = _summed([group_of, *(np.where(length > k, code[at + k], 0) for k in range(1, LONGEST))], number)
    fixed = np.where(whole, packed.column("depth").to_numpy(), LONGEST + 1)[first][columns[0]]
    for k, fresh in enumerate(_changes(columns)[1:], 2):
        starts = np.flatnonzero(fresh)
        total = np.repeat(np.add.reduceat(number, starts), np.diff(np.r_[starts, len(number)]))
        columns[k - 1] = np.where((total >= min_count) | (fixed > k), columns[k - 1], 0)
    columns, number = _summed(columns, number)
    rows = pa.array(first[columns[0]])
    named = [packed.column(c).combine_chunks().take(rows) for c in ("lang", "w1")]
    return pa.RecordBatch.from_arrays([*named, *(_named(words.dictionary, c) for c in columns[1:]), pa.array(number)], names=["lang", *WORDS, "n"])


def _beginning(packed: pa.Table, begin: tuple | None) -> np.ndarray:
    """Which rows have this language, first word and route."""
    if begin is None:
        return np.zeros(packed.num_rows, bool)
    return np.logical_and.reduce([pc.equal(packed.column(c), pa.scalar(v, pa.binary())).to_numpy() for c, v in zip(_PACKED, begin)])


def _merge_sorted(min_count: int, held_bytes: int):
    """Merges packed rows that come in order of their beginnings, a bounded number of bytes at a time."""

    def run(batches):
        held, size, cut = [], 0, None  # cut: a beginning of which rows were merged already

        def merge(rows: pa.Table, whole: bool):
            return _resized(_merged(rows, min_count, ~_beginning(rows, cut) if whole else np.zeros(rows.num_rows, bool)))

        for batch in batches:
            held.append(batch)
            size += batch.nbytes
            if size < held_bytes:
                continue
            rows = pa.Table.from_batches(held)
            last = tuple(rows.column(c)[-1].as_py() for c in _PACKED[:3])
            done = rows.num_rows - int(_beginning(rows, last).sum())
            if done:
                yield from merge(rows.slice(0, done), True)
                held = rows.slice(done).to_batches()
            else:
                yield from merge(rows, False)
                held, cut = [], last
            size = sum(b.nbytes for b in held)
        if held:
            yield from merge(pa.Table.from_batches(held), True)

    return run


def _in_stretches(chunk: int, result):
    """``result`` of the windows of up to twice ``chunk`` tokens at a time; a longer text takes several turns."""

    def run(batches):
        langs, lengths, tokens = [], [], []
        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                new = _tokens(text.as_py())
                for at in range(0, len(new), chunk):
                    part, end = new[at : at + chunk], at + chunk
                    langs.append(lang)
                    lengths.append(len(part))
                    tokens += part
                    if len(tokens) >= chunk:
                        yield from _resized(result(_Counted(langs, lengths, tokens, new[end : end + LONGEST - 1])))
                        langs, lengths, tokens = [], [], []
        if tokens:
            yield from _resized(result(_Counted(langs, lengths, tokens, [])))

    return run


def _resized(batch: pa.RecordBatch, rows: int = 5_000):
    return (batch.slice(at, rows) for at in range(0, batch.num_rows, rows))


def _texts(docs: DataFrame, text: str, lang: str) -> DataFrame:
    return docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).cast("binary").alias("lang"), F.coalesce(text, F.lit("")).cast("binary").alias("text"))


def common_beginnings(docs: DataFrame, text: str = "text", lang: str = "lang") -> list[list[tuple]]:
    """Beginnings of 1, 2 and 3 words that hold more than ``COMMON_SHARE`` of the windows in a sample, so there are few of each length.

    Only the balance of tasks depends on the sample, never a count.
    """
    def listed(found: _Counted) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([found.column(k) for k in range(LONGEST)], names=["lang", *WORDS[:-1]])

    share = min(1.0, SAMPLE_TEXTS / max(1, docs.count()))
    seen = _texts(docs.sample(share, seed=1), text, lang).mapInArrow(_in_stretches(CHUNK_TOKENS, listed), "lang binary, w1 binary, w2 binary, w3 binary")
    seen = cut_lineage(seen.groupBy("lang", *WORDS[:-1]).agg(F.count(F.lit(1)).alias("n")))
    least = (seen.agg(F.sum("n")).first()[0] or 0) * COMMON_SHARE
    out = []
    for k in range(1, LONGEST):
        begin = ["lang", *WORDS[:k]]
        often = seen.where(F.col(f"w{k}").isNotNull()).groupBy(*begin).agg(F.sum("n").alias("n")).where(F.col("n") > least)
        out.append([tuple(bytes(v) for v in r) for r in often.select(*begin).collect()])
    return out


def phrase_counts(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, chunk: int = CHUNK_TOKENS, held_bytes: int = HELD_BYTES) -> DataFrame:
    """``lang, words, n``: every phrase of 1 to 4 words that occurs at least ``min_count`` times; an empty list counts all words of the language.

    A task works on up to twice ``chunk`` tokens, then on ``held_bytes`` of packed windows, at a time; results do not depend on either.
    """
    common = common_beginnings(docs, text, lang)
    packed = _texts(docs, text, lang).mapInArrow(
        _in_stretches(chunk, lambda found: found.packed(common)), "lang binary, w1 binary, route binary, depth int, windows binary"
    )
    packed = packed.repartition("w1", "lang", "route").sortWithinPartitions("w1", "lang", "route")
    merged = packed.mapInArrow(_merge_sorted(min_count, held_bytes), "lang binary, w1 binary, w2 binary, w3 binary, w4 binary, n long")
    merged = merged.select(*(F.col(c).cast("string").alias(c) for c in ("lang", *WORDS)), "n")
    rolled = merged.rollup("lang", *WORDS).agg(F.sum("n").alias("n"), F.grouping_id().alias("left_out"))
    words = F.array_compact(F.array(*WORDS)).alias("words")
    # A row that groups by k words stands for a phrase only if it has k words.
    rolled = rolled.select("lang", words, "n", (LONGEST - F.bit_count("left_out")).alias("grouped")).where(F.size("words") == F.col("grouped"))
    return rolled.where((F.col("n") >= min_count) | (F.size("words") == 0)).select("lang", "words", "n")


def _joined(words: Column) -> Column:
    return F.array_join(words, " ")


def top_phrases(docs: DataFrame, text: str = "text", lang: str = "lang", min_count: int = MIN_COUNT, inside_percent: int = INSIDE_PERCENT, top: int = TOP) -> DataFrame:
    """``lang, rank, phrase, a, l, r, n, score``: each language's ``top`` phrases of 2 to 4 words.

    ``a`` is the phrase's count, ``l`` and ``r`` those of its two parts where it is cut so that it scores lowest, and ``n`` the number of
    words in the language. The score is 2,000,000 a / (l + r), rounded down: a million if the parts only occur together.
    A phrase is left out if a longer one around it has at least ``inside_percent`` of its count. A null language is ``und``, null texts have no words.
    """
    counts = cut_lineage(phrase_counts(docs, text, lang, min_count))
    known = counts.where(F.size("words") > 0).select("lang", _joined(F.col("words")).alias("part"), F.col("n").alias("part_n"))
    phrases = counts.where(F.size("words") > 1).select("lang", "words", _joined(F.col("words")).alias("phrase"), F.col("n").alias("a"))

    cuts = phrases.select("lang", "phrase", "a", "words", F.explode(F.sequence(F.lit(1), F.size("words") - 1)).alias("k"))
    cuts = cuts.select("lang", "phrase", "a", "k", _joined(F.slice("words", F.lit(1), F.col("k"))).alias("head"), _joined(F.slice("words", F.col("k") + 1, F.lit(LONGEST))).alias("tail"))
    cuts = cuts.join(known.withColumnsRenamed({"part": "head", "part_n": "l"}), ["lang", "head"]).join(known.withColumnsRenamed({"part": "tail", "part_n": "r"}), ["lang", "tail"])
    score = F.expr("cast(a as decimal(20, 0)) * 2000000 div (cast(l as decimal(20, 0)) + r)")
    scored = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("cut"))

    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), F.size("words") - 1), lambda size: F.transform(
        F.sequence(F.lit(1), F.size("words") - size + 1), lambda at: _joined(F.slice("words", at, size))))))
    around = phrases.where(F.size("words") > 2).select("lang", inner.alias("phrase"), "a").groupBy("lang", "phrase").agg(F.max("a").alias("around"))
    inside = F.coalesce(100 * F.col("around").cast("decimal(20, 0)") >= inside_percent * F.col("a").cast("decimal(20, 0)"), F.lit(False))
    best = scored.join(around, ["lang", "phrase"], "left").where(~inside)
    place = Window.partitionBy("lang").orderBy(F.desc("cut.score"), F.desc("a"), "phrase")
    best = best.withColumn("rank", F.row_number().over(place)).where(F.col("rank") <= top)
    totals = counts.where(F.size("words") == 0).select("lang", "n")
    return best.join(totals, "lang").select("lang", "rank", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
