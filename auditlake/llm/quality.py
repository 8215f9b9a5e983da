"""Quality rules with thresholds that adapt to language and source.

Fixed rules reject texts that are very short or mostly repeat themselves. For
the rest, quantile sketches of each measure are built per language and source
and merged per language and over all, and a text is rejected when a measure
lies far outside the middle half of its own group. A group also allows part of what is
usual in its language, and a language part of what is usual in everything: nearly all of it for
a few texts, less with every text more. So no group size changes verdicts at a stroke.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from auditlake.session import cut_lineage

SPACE = r"[\x20\x09-\x0D]+"
WORD = r"[^\x20\x09-\x0D]"
WINDOW = 8
MIN_WORDS, MAX_REPEAT_PERCENT = 20, 30
HALF_WAY = 100  # with so many texts, a group still gets half of what its language allows beyond its own range
SPREAD = 3.0
# Measures of a text, and how far each may lie outside the usual range in any case.
MEASURES = {
    "symbols_per_word": ("n_symbols / n_words", 0.1),
    "chars_per_word": ("word_chars / n_words", 0.75),
    "repeated_lines_per_word": ("n_dup_lines / n_words", 0.1),
}


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def _repeated_words(words: Column) -> Column:
    """Words covered by windows that occur twice or more in ``words``."""
    hashes = F.when(F.size(words) >= WINDOW, F.transform(F.sequence(F.lit(1), F.size(words) - WINDOW + 1), lambda i: F.xxhash64(F.slice(words, i, WINDOW))))

    def covered(h: Column) -> Column:
        places = F.array_sort(F.transform(h, lambda x, i: F.struct(x.alias("h"), i.alias("i"))))
        zero = F.lit(0)
        # Sorted by hash: a window repeats if its neighbour has the same one.
        twice = F.filter(
            F.zip_with(places, F.slice(places, 2, F.size(places)), lambda a, b: F.struct(a.alias("a"), b.alias("b"))),
            lambda x: F.coalesce(x.a.h == x.b.h, F.lit(False)),
        )
        at = F.array_sort(F.array_distinct(F.flatten(F.transform(twice, lambda x: F.array(x.a.i, x.b.i)))))
        count = F.aggregate(
            at, F.struct(zero.alias("n"), zero.alias("end")),
            lambda acc, i: F.struct((acc.n + i + WINDOW - F.greatest(i, acc.end)).alias("n"), (i + WINDOW).alias("end")),
        )
        return count.n

    return _let(hashes, lambda h: F.when(h.isNull() | (F.size(F.array_distinct(h)) == F.size(h)), F.lit(0)).otherwise(covered(h)))


def text_measures(text: Column) -> Column:
    """Struct of ``n_words, word_chars, n_symbols, n_dup_lines, n_repeat_words`` of a text; zeros for null."""
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return _let(
        F.filter(F.split(text, SPACE), lambda w: w != ""),
        lambda words: F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            F.regexp_count(text, F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
            _let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        ),
    )


def usual_ranges(measured: DataFrame, groups: list[str]) -> DataFrame:
    """Per group: lowest and highest usual value of each measure, from quantile sketches of the rows that pass the fixed rules."""
    sketches = measured.where("not base_failed").groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n"), *[F.kll_sketch_agg_double(F.expr(e).cast("double")).alias(m) for m, (e, _) in MEASURES.items()]
    )
    sketches = cut_lineage(sketches)
    merged = [F.sum("n").alias("n"), *[F.kll_merge_agg_double(m).alias(m) for m in MEASURES]]
    levels = [(groups, sketches)] + [(groups[:k], sketches.groupBy(*groups[:k]).agg(*merged)) for k in range(len(groups) - 1, -1, -1)]
    out = measured.select(*groups).distinct()
    for depth, (keys, level) in enumerate(levels):
        level = level.select(*(F.col(k).alias(f"_{k}") for k in keys), F.struct("n", *MEASURES).alias(f"level{depth}"))
        same = F.lit(True)
        for k in keys:
            same = same & F.col(k).eqNullSafe(F.col(f"_{k}"))
        out = out.join(level, same, "left").drop(*(f"_{k}" for k in keys))
    ranges = []
    for m, (_, slack) in MEASURES.items():
        low, high = F.lit(None).cast("double"), F.lit(None).cast("double")
        for depth in reversed(range(len(levels))):  # from all rows to the group itself
            level = F.col(f"level{depth}")
            first, third = (F.kll_sketch_get_quantile_double(level[m], F.lit(q)) for q in (0.25, 0.75))
            reach = (third - first) * SPREAD + slack
            # Each row of a group takes away a little of what the wider group allows in addition.
            left = 1 / (1 + F.pow(F.coalesce(level["n"], F.lit(0)) / HALF_WAY, F.lit(4.0)))
            own_low, own_high = first - reach, third + reach
            low = F.coalesce(own_low - left * F.greatest(own_low - low, F.lit(0.0)), own_low, low)
            high = F.coalesce(own_high + left * F.greatest(high - own_high, F.lit(0.0)), own_high, high)
        ranges += [low.alias(f"{m}_low"), high.alias(f"{m}_high")]
    return out.select(*groups, *ranges)


def quality_verdicts(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """Measures of each row with ``base_failed`` and ``kept``. Null languages and sources are groups of their own."""
    measured = docs.select(F.col(doc_id).alias("doc_id"), F.col(lang).alias("lang"), F.col(source).alias("source"), text_measures(F.col(text)).alias("m"))
    measured = cut_lineage(measured.select("doc_id", "lang", "source", "m.*").withColumn(
        "base_failed", (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))
    ))
    ranges = usual_ranges(measured, ["lang", "source"]).withColumnsRenamed({"lang": "_lang", "source": "_source"})
    joined = measured.join(ranges, F.col("lang").eqNullSafe(F.col("_lang")) & F.col("source").eqNullSafe(F.col("_source")), "left")
    usual = F.lit(True)
    for m, (e, _) in MEASURES.items():
        usual = usual & F.expr(e).between(F.col(f"{m}_low"), F.col(f"{m}_high"))
    kept = F.when(F.col("base_failed"), F.lit(False)).otherwise(F.coalesce(usual, F.lit(True)))
    return joined.select("doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", kept.alias("kept"))
