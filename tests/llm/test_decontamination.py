"""Benchmark passages in documents against a comparison of every window, on rows with nulls, repeats, short items and overlaps. All texts are made up."""

import random
import re
from collections import Counter

import pytest

from auditlake.llm.decontamination import benchmark_hits

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
UPPER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
SCHEMA = "doc_id long, text string, row int, print string, words string"


def words(text):
    return tuple(WORD.findall((text or "").translate(UPPER)))


def plain_hits(docs, benchmark):
    windows = {}
    for item, text in benchmark:
        w = words(text)
        for i in range(max(1, len(w) - 9) if w else 0):
            windows.setdefault(w[i : i + 10], set()).add("" if item is None else str(item))
    out = []
    for doc_id, text, *_ in docs:
        w, hit, items = words(text), set(), set()
        for size in {len(x) for x in windows}:
            for i in range(len(w) - size + 1):
                if found := windows.get(w[i : i + size]):
                    hit.update(range(i, i + size))
                    items |= found
        out.append((doc_id, len(w), tuple(sorted(hit)), tuple(sorted(items))))
    return Counter(out)


def make_texts():
    rng = random.Random(4)
    vocabulary = ["".join(rng.choice("abcdeéßÄÉ7") for _ in range(rng.randrange(1, 7))) for _ in range(400)]
    prose = lambda n: "".join(rng.choice(vocabulary) + rng.choice([" ", " ", ", ", "\n", "--", "\x1c"]) for _ in range(n))
    items = [(i, prose(rng.randrange(10, 60))) for i in range(30)]
    items += [(30, "a b c d e a b c d e a b c d e"), (31, vocabulary[0]), (32, f"{vocabulary[1]} {vocabulary[2]}"), (33, prose(9)), (34, prose(7)), (10, prose(20))]
    items += [(None, prose(15)), (None, None), (40, None), (41, ""), (42, "... !"), (43, items[2][1]), items[4]]
    docs = [(i, prose(rng.randrange(0, 200))) for i in range(60)]
    for i in range(120):
        w = WORD.findall(rng.choice(items)[1] or "")
        a = rng.randrange(max(1, len(w) - 8))
        part = " ".join(w[a : a + rng.randrange(8, 40)])
        docs.append((100 + i, f"{prose(rng.randrange(30))} {part.upper() if i % 2 else part} {prose(rng.randrange(30))} {part}"))
    docs += [(300, "x a b c d e a b c d e a b c d e a b y"), (301, None), (302, ""), (303, "?"), (None, items[3][1]), (None, items[3][1]), docs[70], docs[70], (304, prose(9000) + items[5][1])]
    return [(*d, 1, "x", None) for d in docs], items


def test_hits_equal_a_comparison_of_every_window(spark):
    docs, items = make_texts()
    got = benchmark_hits(spark.createDataFrame(docs, SCHEMA).repartition(5), spark.createDataFrame(items, "item_id int, text string"))
    assert got.columns == ["doc_id", "n_words", "spans", "items"]
    rows = got.collect()
    for r in rows:
        assert all(a.end < b.first for a, b in zip(r.spans, r.spans[1:]))
    found = Counter((r.doc_id, r.n_words, tuple(i for s in r.spans for i in range(s.first, s.end)), tuple(r["items"])) for r in rows)
    assert found == plain_hits(docs, items)


@pytest.mark.parametrize("docs, items", [(0, 5), (5, 0), (0, 0)])
def test_empty_tables(spark, docs, items):
    texts, benchmark = make_texts()
    got = benchmark_hits(spark.createDataFrame(texts[:docs], SCHEMA), spark.createDataFrame(benchmark[:items], "item_id int, text string")).collect()
    assert len(got) == docs and not any(r.spans or r["items"] for r in got)
