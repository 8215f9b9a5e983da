"""Mixing sources to target weights.

Each source's words form one stream, cut into blocks of fixed length. A
source's target sets how many slots of the mix it fills. A pseudorandom
permutation of all slots deals them to the output shards, so that a shard's
counts per source are a multinomial draw which adds up to the targets over all
shards. A source's slots go through its own permutation of block indexes, one
for each pass over the source, and fetch their blocks by index. All draws are
hashes of a seed and an index: reruns and retries agree.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from auditlake.llm.prefix_sums import running_totals

SPACE = r"[\x20\x09-\x0D]+"
BLOCK_WORDS = 128
SLOTS_PER_SHARD = 8192
MAX_REPEATS = 3
ROUNDS = 24
CHUNK = 10_000


def word_count(text: Column) -> Column:
    """Number of maximal runs of characters other than space and \\t to \\r; 0 for null."""
    parts = F.split(F.coalesce(text, F.lit("")), SPACE)
    last = F.element_at(parts, -1)
    return (F.size(parts) - (parts[0] == "").cast("int") - ((F.size(parts) > 1) & (last == "")).cast("int")).cast("long")


def permuted(index: Column, n: Column, seed: Column) -> Column:
    """Pseudorandom permutation of 0 to n - 1 (swap-or-not: each round swaps an index with its partner or leaves both)."""

    def step(x, r):
        key = F.pmod(F.xxhash64(seed, r), n)
        partner = F.pmod(key - x, n)
        return F.when(F.xxhash64(seed, r, F.greatest(x, partner)).bitwiseAND(F.lit(1)) == 1, partner).otherwise(x)

    return F.aggregate(F.sequence(F.lit(1), F.lit(ROUNDS)), index.cast("long"), step)


def source_targets(sources: DataFrame, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """``sources`` (``source_key, source_size``; few rows) with ``target``.

    In order of their keys the sources weigh 1, 2, 3, repeating, and share the
    total size by weight. No target exceeds ``max_repeats`` times its source; the excess goes
    to the others by weight. Taken in order of limit per weight, the limited
    sources come first, so one running sum finds them all.
    """
    everything, in_order = Window.partitionBy(), Window.partitionBy().orderBy("source_key")
    below = Window.partitionBy().orderBy("fill", "source_key").rowsBetween(Window.unboundedPreceding, -1)
    s = sources.withColumn("weight", (F.row_number().over(in_order) - 1) % 3 + 1)
    s = s.withColumns({"most": F.col("source_size") * max_repeats, "total": F.sum("source_size").over(everything), "weights": F.sum("weight").over(everything)})
    s = s.withColumn("fill", F.col("most") / F.col("weight"))
    s = s.withColumn("level", (F.col("total") - F.coalesce(F.sum("most").over(below), F.lit(0))) / (F.col("weights") - F.coalesce(F.sum("weight").over(below), F.lit(0))))
    s = s.withColumn("limited", F.col("fill") <= F.col("level"))
    fixed = F.sum(F.when(F.col("limited"), F.col("most")).otherwise(0)).over(everything)
    free = F.sum(F.when(F.col("limited"), 0).otherwise(F.col("weight"))).over(everything)
    s = s.withColumns({"fixed": fixed, "free": free})
    target = F.when(F.col("limited"), F.col("most").cast("double")).otherwise((F.col("total") - F.col("fixed")) / F.nullif("free", F.lit(0)) * F.col("weight"))
    return s.select("source_key", "source_size", target.alias("target"))


def mix(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", block_words: int = BLOCK_WORDS, seed: int = 1):
    """``(documents, slots, spans)`` of the mix.

    ``documents``: per input row ``doc_id, text_hash, source_key, size`` (words), ``start`` (words
    before it in its source), ``source_size, target``. ``slots``: per slot of the mix
    ``source_key, block, shard, place``. ``spans``: which words of which document a block holds,
    ``source_key, start, block, first, words``.
    """
    # '0' and '1' mark values and null: null is a source of its own and sorts last.
    key = F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1"))
    rows = docs.select(F.col(doc_id).alias("doc_id"), key.alias("source_key"), word_count(F.col(text)).alias("size"), F.xxhash64(F.col(text)).alias("text_hash"))
    placed = running_totals(rows, {"start": F.col("size")}, [F.asc_nulls_last("doc_id"), F.col("text_hash"), F.col("size")], F.col("source_key"))
    targets = source_targets(placed.groupBy("source_key").agg(F.sum("size").alias("source_size")))
    blocks = F.ceil(F.col("source_size") / block_words).cast("long")
    draws = targets.where("source_size > 0").withColumn("blocks", blocks).withColumn(
        "draws", F.least(F.col("blocks") * MAX_REPEATS, F.round(F.col("target") * F.col("blocks") / F.col("source_size")).cast("long"))
    )
    order = Window.partitionBy().orderBy("source_key")
    draws = draws.withColumns({"all_draws": F.sum("draws").over(Window.partitionBy()), "draws_before": F.sum("draws").over(order) - F.col("draws")})
    chunks = draws.where("draws > 0").withColumn("from", F.explode(F.sequence(F.lit(0).cast("long"), F.col("draws") - 1, F.lit(CHUNK).cast("long"))))
    # A stated number of partitions, because the few small rows dealt out here each become thousands.
    tasks = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    drawn = chunks.repartition(tasks, "source_key", "from").withColumn("draw", F.explode(F.sequence("from", F.least(F.col("from") + CHUNK, F.col("draws")) - 1)))
    turn = F.expr("draw div blocks")
    slots = drawn.select(
        "source_key",
        permuted(F.expr("draw % blocks"), F.col("blocks"), F.xxhash64(F.lit(seed), "source_key", turn)).alias("block"),
        permuted(F.col("draws_before") + F.col("draw"), F.col("all_draws"), F.lit(seed)).alias("slot"),
    ).select("source_key", "block", F.expr(f"slot div {SLOTS_PER_SHARD}").alias("shard"), F.expr(f"slot % {SLOTS_PER_SHARD}").alias("place"))
    spans = placed.where("size > 0").withColumn("block", F.explode(F.expr(f"sequence(start div {block_words}, (start + size - 1) div {block_words})")))
    spans = spans.withColumn("first", F.greatest(F.col("start"), F.col("block") * block_words) - F.col("start")).select(
        "source_key", "start", "block", "first",
        (F.least(F.col("start") + F.col("size"), (F.col("block") + 1) * block_words) - F.col("start") - F.col("first")).alias("words"),
    )
    return placed.join(targets, "source_key"), slots, spans


def _taken_spans(slots: DataFrame, spans: DataFrame) -> DataFrame:
    times = slots.groupBy("source_key", "block").agg(F.count(F.lit(1)).alias("times"))
    # Estimates of table sizes leave out what an explode multiplies; a merge join never broadcasts such a side.
    return spans.hint("merge").join(times, ["source_key", "block"])


def mix_counts(docs: DataFrame, **options) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` per row: the words the mix takes of it, repeats counted."""
    documents, slots, spans = mix(docs, **options)
    taken = _taken_spans(slots, spans).groupBy("source_key", "start").agg(F.sum(F.col("words") * F.col("times")).alias("taken"))
    # Rows without words share their place with the next row and take nothing.
    return documents.hint("merge").join(taken, ["source_key", "start"], "left").select(
        "doc_id", "size", "source_size", "target", F.when(F.col("size") > 0, F.coalesce("taken", F.lit(0))).otherwise(0).cast("long").alias("taken")
    )


def mixed_documents(docs: DataFrame, text: str = "text", source: str = "source", doc_id: str = "doc_id", **options) -> DataFrame:
    """The mix as documents with the columns of ``docs``: each appears once for each pass that takes words of it.

    A pass that takes all words keeps the text as it is; otherwise the taken
    words are joined by single spaces. Rows that no pass takes are left out.
    """
    documents, slots, spans = mix(docs, text, source, doc_id, **options)
    parts = F.array_sort(F.collect_list(F.struct("first", "words", "times"))).alias("parts")
    taken = _taken_spans(slots, spans).groupBy("source_key", "start").agg(parts)
    passes = documents.where("size > 0").hint("merge").join(taken, ["source_key", "start"]).select(
        F.col("doc_id").isNull().alias("_no_id"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")).alias("_id"), F.col("text_hash").alias("_hash"),
        F.col("source_key").alias("_source"), F.col("size").alias("_size"), F.col("parts").alias("_parts"),
        F.explode(F.sequence(F.lit(1).cast("long"), F.array_max(F.transform("parts", lambda p: p.times)))).alias("_pass"),
    )
    keys = ["_no_id", "_id", "_hash", "_source"]
    texts = docs.withColumns({
        "_no_id": F.col(doc_id).isNull(), "_id": F.coalesce(F.col(doc_id).cast("string"), F.lit("")), "_hash": F.xxhash64(F.col(text)),
        "_source": F.coalesce(F.concat(F.lit("0"), F.col(source).cast("string")), F.lit("1")),
    }).dropDuplicates(keys)
    rows = passes.join(texts, keys).withColumn("_parts", F.filter("_parts", lambda p: p.times >= F.col("_pass")))
    whole = F.aggregate("_parts", F.lit(0).cast("long"), lambda n, p: n + p.words) == F.col("_size")
    words = F.filter(F.split(F.col(text), SPACE), lambda w: w != "")
    cut = F.array_join(F.flatten(F.transform("_parts", lambda p: F.slice(words, (p.first + 1).cast("int"), p.words.cast("int")))), " ")
    return rows.withColumn(text, F.when(whole, F.col(text)).otherwise(cut)).select(*docs.columns)
