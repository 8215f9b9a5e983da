"""Top phrases against a count of every phrase, on rows with nulls, odd signs and repeats. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from auditlake.llm import phrases
from auditlake.llm.phrases import top_phrases

UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, lang string, n int, w1 string, words string"


def plain_phrases(docs, least=30, percent=80, top=2000):
    count, total = Counter(), Counter()
    for _, text, lang, *_ in docs:
        lang = "und" if lang is None else lang
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", (text or "").translate(UPPER)):
            w = re.findall(r"[^\x20\x09]+", piece)
            total[lang] += len(w)
            count.update((lang, *w[i : i + k]) for k in range(1, 5) for i in range(len(w) - k + 1))
    often = {p: a for p, a in count.items() if len(p) > 2 and a >= least}
    hidden = {(p[0], *p[i : i + k]) for p, a in often.items() for k in range(2, len(p) - 1) for i in range(1, len(p) - k + 1)
              if 100 * a >= percent * count[(p[0], *p[i : i + k])]}
    rows = {}
    for (lang, *w), a in often.items():
        if (lang, *w) not in hidden:
            cuts = [(count[(lang, *w[:k])], count[(lang, *w[k:])]) for k in range(1, len(w))]
            score, _, l, r = min((2_000_000 * a // (l + r), k, l, r) for k, (l, r) in enumerate(cuts))
            rows.setdefault(lang, []).append((-score, -a, " ".join(w).encode(), l, r))
    return sorted((lang, i, p.decode(), -a, l, r, total[lang], -s) for lang, found in rows.items() for i, (s, a, p, l, r) in enumerate(sorted(found)[:top], 1))


def make_docs():
    rng = random.Random(6)
    vocabulary = ["".join(rng.choice("abcdeéßÄÉ\x01\x1c\x85") for _ in range(rng.randrange(1, 4))) for _ in range(60)]
    sets = ["new york city hall", "once upon a time", "a a a a a a", "of the", "of the new york"]
    word = lambda: rng.choice(sets) if rng.random() < 0.2 else vocabulary[min(rng.randrange(60), rng.randrange(60))]
    prose = lambda n: "".join(word() + rng.choice([" ", " ", " ", "  ", "\t", ", ", "\n", "?! ", "\r\n"]) for _ in range(n))
    docs = [(i, prose(rng.randrange(0, 120)), rng.choice(["en", "en", "de", None, "und"])) for i in range(300)]
    docs += [(400 + i, "Terms Of use apply here. Terms of use", "fr") for i in range(40)] + [(500, None, "en"), (501, "", "xx"), (502, " ,.", "xx"), (503, prose(9000), "de"), docs[3], docs[3]]
    return [(*d, 1, "x", None) for d in docs]


@pytest.mark.parametrize("share", [1 / 500, 1 / 50, 1.0])
def test_phrases_equal_a_count_of_every_phrase(spark, monkeypatch, share):
    monkeypatch.setattr(phrases, "COMMON_SHARE", share)
    docs = make_docs()
    got = top_phrases(spark.createDataFrame(docs, SCHEMA).repartition(5))
    assert got.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert sorted(tuple(r) for r in got.collect()) == plain_phrases(docs)


@pytest.mark.parametrize("chunk, held_bytes", [(700, 1 << 24), (5000, 1), (5000, 3000)])
def test_counts_do_not_depend_on_how_work_is_cut(spark, chunk, held_bytes):
    docs = spark.createDataFrame(make_docs(), SCHEMA)
    rows = lambda df: {(r.lang, *r.words): r.n for r in df.collect()}
    assert rows(phrases.phrase_counts(docs, chunk=chunk, held_bytes=held_bytes)) == rows(phrases.phrase_counts(docs))


def test_limits_and_empty_tables(spark):
    docs = make_docs()
    got = top_phrases(spark.createDataFrame(docs, SCHEMA), min_count=5, inside_percent=50, top=7)
    assert sorted(tuple(r) for r in got.collect()) == plain_phrases(docs, 5, 50, 7)
    assert top_phrases(spark.createDataFrame([], SCHEMA)).count() == 0
