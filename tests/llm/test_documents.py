"""Operators on documents against their plain versions, on rows with nulls, ties, repeats, long texts and clashing columns.

All texts are made up for these tests.
"""

import os
import random
import struct
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from auditlake.llm.exact_dedup import drop_exact_duplicates, exact_duplicates
from auditlake.llm.mixing import mix_counts, mixed_documents
from auditlake.llm.packing import best_fit, pack, token_pieces
from auditlake.llm.quality import quality_verdicts
from auditlake.llm.sharding import balanced_shards
from auditlake.llm.simhash import keep_one_of_each_group, near_duplicate_groups, near_fingerprints
from auditlake.llm.substring_dedup import repeated_passages
from auditlake.llm.toxicity import score_texts, train
from pyspark.sql import functions as F
from tests.llm import plain

# Extra columns have names that operators might use themselves.
SCHEMA = "doc_id long, text string, lang string, source string, size int, id string, shard string, _text string"


def make_rows():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choice("abcdeéßÄÉ") for _ in range(rng.randrange(1, 9))) for _ in range(3000)]
    prose = lambda n: rng.choice([" ", "  ", " \t"]).join(rng.choice(vocabulary) for _ in range(n))
    passage = prose(70)
    texts = [prose(rng.randrange(1, 300)) for _ in range(60)]
    texts += [f"{prose(20)} {passage} {prose(30)}" for _ in range(6)] + [passage, "Ä" + passage]
    texts += ["Copy of a text"] * 40 + ["cOPY OF A TEXT"] * 5 + [None, None, "", " \n\t ", "one", "one two", "a\nb\na\nb\n\n\n", "x\x1cy\x85z"]
    texts += [texts[3] + " more", texts[3] + " words", prose(6000), "again and again " * 60, "# $ % " * 30]
    rows = [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "a", "a", "b", "c", None]), 1, "x", None, "y") for i, t in enumerate(texts)]
    rows += [rows[5], rows[5], rows[70], (7, "another text with a known number", "en", "b", 1, "x", None, "y"), (None, texts[2], None, None, 1, "x", None, "y"),
             (None, texts[2], None, None, 1, "x", None, "y")]
    rng.shuffle(rows)
    return rows


@pytest.fixture(scope="module")
def rows():
    return make_rows()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(5).cache()


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.mark.parametrize("keep", ["largest", "smallest"])
def test_exact_duplicates(docs, rows, keep):
    out = exact_duplicates(docs, keep=keep).collect()
    assert Counter((r.doc_id, r.keep_id, r.group_size, r.text_sha256) for r in out) == plain.exact([r[:2] for r in rows], keep == "largest")
    kept = [r for r in out if r.kept]
    assert all(r.doc_id == r.keep_id for r in kept)
    assert Counter(r.text_sha256 for r in kept) == Counter({r.text_sha256 for r in out})


def test_copies_over_many_partitions_are_one_group(spark):
    copies = spark.range(5000).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 > 0, F.lit("Same")).otherwise(F.col("id").cast("string")).alias("text"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        out = exact_duplicates(copies)
        assert {(r.keep_id, r.group_size, r.n, r.kept) for r in out.groupBy("keep_id", "group_size").agg(F.count("*").alias("n"), F.sum(F.col("kept").cast("int")).alias("kept")).where("n > 1").collect()} == {(1, 4900, 4900, 1)}
        assert drop_exact_duplicates(copies).count() == 101
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


def test_dropping_copies_keeps_columns_and_one_row_each(docs, rows):
    out = drop_exact_duplicates(docs)
    assert out.columns == docs.columns
    normal = lambda t: (t or "").translate(plain.UPPER)
    assert Counter(normal(r.text) for r in out.collect()) == Counter({normal(r[1]) for r in rows})


def test_near_duplicate_groups(docs, rows):
    out = Counter((r.doc_id, r.fingerprint, r.component_id) for r in near_duplicate_groups(docs).collect())
    assert out == plain.near_groups([(r[0], plain.simhash(r[1])) for r in rows])
    groups = {(r.component_id) for r in near_duplicate_groups(docs).collect()}
    kept = keep_one_of_each_group(docs)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == groups


def test_links_join_exactly_the_fingerprints_within_two_bits(spark):
    rng = random.Random(2)
    centres = [rng.getrandbits(64) for _ in range(30)] + [0, 2**64 - 1]
    prints = {c ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(6))) for c in centres for _ in range(12)}
    signed = lambda x: x - 2**64 if x >= 2**63 else x
    links = near_fingerprints(spark.createDataFrame([(signed(p),) for p in prints], "fingerprint long")).collect()
    assert all(1 <= ((r.a ^ r.b) & (2**64 - 1)).bit_count() <= 2 for r in links)
    label = {signed(p): signed(p) for p in prints}

    def root(x):
        while label[x] != x:
            x = label[x]
        return x

    for r in links:
        label[root(r.a)] = root(r.b)
    near = [(signed(a), signed(b)) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 2]
    assert near and all(root(a) == root(b) for a, b in near)


def test_repeated_passages(docs, rows):
    out = repeated_passages(docs).collect()
    left = lambda r: r.words_sha256 if r.n_removed == 0 else plain.sha(r.kept_text)
    assert Counter((r.doc_id, r.n_words, r.n_removed, left(r)) for r in out) == plain.repeats([r[:2] for r in rows])
    assert any(r.n_removed for r in out)


@pytest.mark.parametrize("end", ["\x85", "\u2028", "\u2029"])
def test_passages_are_found_in_texts_that_end_in_a_line_separator(spark, end):
    passage = " ".join(f"w{i}" for i in range(60))
    rows = [(1, f"first {passage} {end}"), (2, f"second {passage} {end}"), (3, f"third {passage}")]
    out = repeated_passages(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: r.n_removed for r in out} == {1: 0, 2: 61, 3: 60}


def test_quality_measures_and_verdicts(spark, docs, rows):
    out = quality_verdicts(docs).collect()
    assert Counter((r.doc_id, r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) for r in out) == Counter((r[0], *plain.measures(r[1])) for r in rows)
    assert all(r.base_failed == (r.n_words < 20 or 100 * r.n_repeat_words > 30 * r.n_words) and not (r.base_failed and r.kept) for r in out)
    # 300 usual texts and one full of signs: only that one lies outside.
    usual = [(i, " ".join(f"word{(i * 7 + j) % 89}" for j in range(40)), "en", "s") for i in range(300)] + [(300, "a# b$ " * 5 + " ".join(f"w{j}%" for j in range(40)), "en", "s")]
    verdicts = {r.doc_id: r.kept for r in quality_verdicts(spark.createDataFrame(usual, "doc_id long, text string, lang string, source string")).collect()}
    assert [i for i, kept in verdicts.items() if not kept] == [300]


def test_a_small_source_is_judged_by_its_own_texts(spark):
    prose = [(i, " ".join(f"word{(i * 7 + j) % 89}" for j in range(40)), "en", "news") for i in range(300)]
    markup = [(1000 + i, " ".join(f"<t{(i * 7 + j) % 89}>" for j in range(40)), "en", "code") for i in range(20)]
    markup.append((2000, " ".join(f"word{j}" for j in range(40)), "en", "code"))
    out = quality_verdicts(spark.createDataFrame(prose + markup, "doc_id long, text string, lang string, source string")).collect()
    assert [r.doc_id for r in out if not r.kept] == []


def test_one_more_text_in_a_source_changes_no_verdict(spark):
    prose = [(i, " ".join(f"word{(i * 7 + j) % 89}" for j in range(40)), "en", "news") for i in range(600)]
    noisy = [(600 + i, " ".join(f"# word{(i * 7 + j) % 89}" for j in range(20)), "en", "mail") for i in range(300)]
    kept = []
    for size in (60, 99, 100, 101, 140):
        source = [(1000 + i, prose[i][1], "en", "small") for i in range(size)] + [(5000, " ".join(f"# word{j}" for j in range(20)), "en", "small")]
        out = quality_verdicts(spark.createDataFrame(prose + noisy + source, "doc_id long, text string, lang string, source string"))
        kept.append(out.where("doc_id = 5000").first().kept)
    assert kept[1] == kept[2] == kept[3] and sorted(kept, reverse=True) == kept


def test_one_row_stays_of_each_group_of_near_copies(docs, rows):
    rows = [r for r in rows if r[1] != "another text with a known number"]  # its identifier is taken
    out = keep_one_of_each_group(docs.where("text is null or text != 'another text with a known number'"))
    assert out.columns == docs.columns
    groups = plain.near_groups([(r[0], plain.simhash(r[1])) for r in rows])
    kept = [tuple(r) for r in out.collect()]
    assert Counter(r[0] for r in kept) == Counter({component: 1 for _, _, component in groups}) and set(kept) <= set(rows)


def test_shards_are_contiguous_gapless_and_balanced(docs, rows):
    size = F.coalesce(F.octet_length("text"), F.lit(0)) + 1
    out = balanced_shards(docs.withColumn("bytes", size), 4, F.col("bytes"), [F.asc_nulls_last("doc_id"), F.xxhash64("text")])
    shards = defaultdict(list)
    for r in out.collect():
        shards[r[-2]].append((r[-1], r.doc_id if r.doc_id is not None else 10**9, r.bytes))
    sizes = {s: sum(b for *_, b in m) for s, m in shards.items()}
    assert all(sorted(slot for slot, *_ in m) == list(range(len(m))) for m in shards.values())
    assert sum(map(len, shards.values())) == len(rows)
    target, largest = sum(sizes.values()) / 4, max(b for m in shards.values() for *_, b in m)
    assert all(abs(s - target) <= largest for s in sizes.values())
    in_order = [i for s in sorted(shards) for _, i, _ in sorted(shards[s])]
    assert in_order == sorted(in_order)


def test_pieces_and_packing(docs, rows):
    from tokenizers import Tokenizer

    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(file)
    spelled = [(9000 + i, t, *rows[0][2:]) for i, t in enumerate(["<|endoftext|>", "end<|endoftext|>of <|ENDOFTEXT|> Text", "<|startoftext|> <|endoftext", "it's DON'T 1,234"])]
    want = Counter()
    for r in rows + spelled:
        ids = [*tokenizer.encode(r[1] or "", add_special_tokens=False).ids, 0]
        for k in range(0, len(ids), 512):
            part = ids[k : k + 512]
            want[r[0], k // 512, k, len(part), zlib.crc32(struct.pack(f"<{len(part)}I", *part))] += 1
    every = docs.union(docs.sparkSession.createDataFrame(spelled, SCHEMA))
    out = pack(token_pieces(every, file, capacity=512), capacity=512).collect()
    assert Counter((r.doc_id, r.piece, r.start, r.length, r.ids_crc32) for r in out) == want
    sequences = defaultdict(list)
    for r in out:
        sequences[r.sequence_id].append((r.offset, r.length))
    for members in sequences.values():
        at = 0
        for offset, length in sorted(members):
            assert offset == at
            at += length
        assert at <= 512
    assert len(sequences) <= 1.03 * sum(r.length for r in out) / 512 + 1


def test_best_fit_never_overfills():
    lengths = np.random.default_rng(0).integers(1, 101, 2000)
    bins = best_fit(lengths, 100)
    assert np.bincount(bins, lengths).max() <= 100
    assert bins.max() + 1 <= 1.03 * lengths.sum() / 100


def test_mix_follows_targets(docs, rows):
    out = mix_counts(docs, block_words=8).collect()
    assert Counter((r.doc_id, r["size"]) for r in out) == Counter((r[0], len(plain.words(r[1]))) for r in rows)
    sizes, taken = Counter(), Counter()
    for r in rows:
        sizes[r[3]] += len(plain.words(r[1]))
    for r in out:
        assert r.taken <= 3 * r["size"]
        taken[round(r.target, 6)] += r.taken
    want = Counter()
    for target in plain.targets(sizes).values():
        want[round(target, 6)] += target
    assert taken.keys() == want.keys() and all(abs(taken[t] - want[t]) <= 16 for t in want)
    assert Counter(out) == Counter(mix_counts(docs, block_words=8).collect())


def test_mixed_documents_hold_the_taken_words(docs):
    taken, words = Counter(), Counter()
    for r in mix_counts(docs, block_words=8).collect():
        taken[r.doc_id] += r.taken
    mixed = mixed_documents(docs, block_words=8)
    for r in mixed.collect():
        words[r.doc_id] += len(plain.words(r.text))
    assert mixed.columns == docs.columns and +taken == +words


def test_toxicity_learns_words_that_only_labels_show(spark):
    rng = random.Random(4)
    text = lambda bad: " ".join([f"plain{rng.choice('abcdefgh')}{rng.choice('abcdefgh')}" for _ in range(30)] + [f"zorgg{rng.choice('abc')}"] * bad)
    rows = [(i, text(i % 6 == 0), int(i % 6 == 0)) for i in range(600)]
    docs = spark.createDataFrame([(i, t, 0.5) for i, t, _ in rows] + [(900, None, 0.5), (901, "", 0.5), (902, "you idiot", 0.5)], "doc_id long, text string, toxicity double")
    labels = spark.createDataFrame([(i, y) for i, _, y in rows] + [(1, None)], "doc_id long, toxic int")
    scores = {r.doc_id: r.toxicity for r in score_texts(docs, train(docs, labels, F.col("doc_id") % 2 == 0)).collect()}
    assert all((scores[i] >= 0.3) == bool(y) for i, _, y in rows)
    assert scores[900] == scores[901] < 0.3 <= scores[902]


def test_empty_tables(spark, nothing):
    file = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    labels = spark.createDataFrame([], "doc_id long, toxic int")
    frames = [
        exact_duplicates(nothing), drop_exact_duplicates(nothing), near_duplicate_groups(nothing), keep_one_of_each_group(nothing), repeated_passages(nothing),
        quality_verdicts(nothing), balanced_shards(nothing, 3, F.lit(1), [F.col("doc_id")]), pack(token_pieces(nothing, file)), mix_counts(nothing),
        mixed_documents(nothing), score_texts(nothing, train(nothing, labels, F.lit(True))),
    ]
    assert [f.count() for f in frames] == [0] * len(frames)
