"""Toxicity scores by weak supervision.

Voters are words of a lexicon and word beginnings that labelled texts show
to be telling. A generative model of the votes estimates how often each voter
fires on toxic and on other texts, and how far voters repeat each other; its posterior labels
train a linear classifier on the same votes, which scores every text.

Everything is learned from at most ``MAX_ROWS`` labelled rows, chosen by a
hash of the identifier; scoring reads whole texts and is one pass without a shuffle.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType

from auditlake.llm.texts import map_texts

MAX_ROWS = 10_000
MAX_VOTERS = 400
STEMS = (4, 5, 6, 7)
VOICES = 2
WORDS = re.compile(r"[^\W\d_]+")
# Common English insults that are rarely anything else, in alphabetical order.
LEXICON = (
    "asshole bastard bitch cretin dumbass fuck fucking idiot idiots imbecile loser losers moron morons pathetic retard scum scumbag shithead stupid worthless"
).split()
PRIOR, FIRES, MISFIRES = 0.05, 0.3, 0.003


@dataclass
class ToxicityModel:
    """Weights of the voters: whole words, or word beginnings if they end in ``*``."""

    weights: dict[str, float]
    bias: float

    def score(self, words: set[str]) -> float:
        odds = self.bias + sum(self.weights[v] for v in votes(words, self.weights))
        return 1 / (1 + math.exp(-max(-30.0, min(30.0, odds))))


def votes(words: set[str], voters: dict) -> list[str]:
    """The ``voters`` that fire on a text with these distinct words."""
    found = [w for w in words if w in voters]
    for n in STEMS:
        found += [s for s in {w[:n] + "*" for w in words if len(w) >= n} if s in voters]
    return found


def distinct_words(text: str) -> set[str]:
    return set(WORDS.findall(text.lower()))


def _stems(text: str) -> set[str]:
    words = text.split(" ")
    return {*words, *(w[:n] + "*" for w in words for n in STEMS if len(w) >= n)}


def telling_stems(texts: list[str], toxic: np.ndarray) -> list[str]:
    """Words and word beginnings that toxic texts have far more often than chance explains, most frequent first.

    ``texts`` are distinct words joined by spaces. The chance of a split as uneven as a stem's is bounded by
    its relative entropy against the share of toxic texts, and must stay below 1 % over all stems tried.
    """
    base = min(max(toxic.mean(), 1e-6), 0.5) if len(toxic) else 0.5
    seen = Counter(s for text, t in zip(texts, toxic) if t for s in _stems(text))
    seen = {s: k for s, k in seen.items() if k >= 3}
    clean = Counter(s for text, t in zip(texts, toxic) if not t for s in _stems(text) & seen.keys())
    tried = seen.keys()
    found = []
    for stem in tried:
        n, share = seen[stem] + clean[stem], seen[stem] / (seen[stem] + clean[stem])
        if share < 0.7:
            continue
        entropy = share * math.log(share / base) + (0 if share == 1 else (1 - share) * math.log((1 - share) / (1 - base)))
        if n * entropy > math.log(100 * len(tried)):
            found.append((-seen[stem] * share**4, len(stem), stem))
    # Texts that share a passage share all its words. A stem is chosen only if it speaks for texts that few chosen ones speak for.
    places = {stem: [] for _, _, stem in found}
    for row, (text, t) in enumerate(zip(texts, toxic)):
        if t:
            for stem in _stems(text) & places.keys():
                places[stem].append(row)
    spoken, chosen = np.zeros(len(texts), int), []
    for _, _, stem in sorted(found):
        rows = np.array(places[stem])
        if (spoken[rows] < VOICES).sum() >= max(3, 0.2 * len(rows)):
            spoken[rows] += 1
            chosen.append(stem)
    return chosen[:MAX_VOTERS]


def label_model(fired: np.ndarray, given: np.ndarray, rounds: int = 10) -> np.ndarray:
    """Posterior probability of each row being toxic, from its votes and its given label as one more voter.

    Alternates between each voter's rates of firing in both classes and the posteriors. Voters that go together
    more than their class explains share their weight.
    """
    all_votes = np.column_stack([fired, given]).astype(np.float32)
    posterior = np.where(given > 0, 0.95, 0.02)
    for _ in range(rounds):
        rates, excess = [], []
        for p in (posterior, 1 - posterior):
            rate = (p @ all_votes + 0.5) / (p.sum() + 1)
            rates.append(np.clip(rate, 1e-4, 1 - 1e-4))
            spread = (all_votes - rates[-1]) * np.sqrt(p)[:, None]
            cov = spread.T @ spread / (p.sum() + 1)
            sd = np.sqrt(np.diag(cov) + 1e-9)
            excess.append(np.clip(cov / np.outer(sd, sd), 0, 1) ** 2)
        share = 1 / np.maximum(1, np.maximum(*excess).sum(axis=1))
        on, off = np.log(rates[0] / rates[1]), np.log((1 - rates[0]) / (1 - rates[1]))
        prior = np.clip(posterior.mean(), 1e-3, 1 - 1e-3)
        # A voter that is silent abstains: most know only one language. The given label always speaks.
        odds = math.log(prior / (1 - prior)) + all_votes @ (on * share) + (1 - given) * off[-1]
        posterior = 1 / (1 + np.exp(-np.clip(odds, -30, 30)))
    return posterior


def linear_classifier(fired: np.ndarray, target: np.ndarray, start: np.ndarray, bias: float, penalty: float = 0.02, steps: int = 30) -> tuple[np.ndarray, float]:
    """Logistic regression on soft labels by Newton steps, held towards ``start`` where there is little evidence."""
    x = np.column_stack([fired, np.ones(len(fired))]).astype(np.float32)
    first = np.append(start, bias)
    w, hold = first.copy(), np.append(np.full(len(start), penalty), 1e-3)
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        gradient = x.T @ (p - target) + hold * (w - first)
        move = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + np.diag(hold), gradient)
        w -= np.clip(move, -2, 2)
        if np.abs(move).max() < 1e-6:
            break
    return np.maximum(w[:-1], 0), float(w[-1])


def train(docs: DataFrame, labels: DataFrame, usable: Column, text: str = "text", doc_id: str = "doc_id", label: str = "toxic") -> ToxicityModel:
    """Fit on the labelled rows for which ``usable`` (over ``doc_id``) holds, at most ``MAX_ROWS`` of them.

    From these it learns at most ``MAX_VOTERS`` telling words and word beginnings, the most frequent first, beside the lexicon.
    Without labels the lexicon votes with default rates.
    """
    chosen = labels.where(usable & F.col(label).isNotNull()).groupBy(doc_id).agg(F.max(label).alias("_label"))
    chosen = chosen.orderBy(F.xxhash64(doc_id), doc_id).limit(MAX_ROWS)

    def words_only(batches):
        for batch in batches:
            words = [" ".join(sorted(distinct_words(t.as_py()))) for t in batch.column("text")]
            yield pa.RecordBatch.from_arrays([batch.column("label"), pa.array(words, pa.string())], names=["label", "words"])

    # ``chosen`` has at most MAX_ROWS narrow rows.
    rows = docs.select(doc_id, F.coalesce(text, F.lit("")).alias("text")).join(F.broadcast(chosen), doc_id)
    table = rows.select(F.col("_label").cast("int").alias("label"), "text").mapInArrow(words_only, "label int, words string").toArrow()
    # Copies of one text are one observation.
    rows = dict(sorted(zip(table.column("words").to_pylist(), table.column("label").to_pylist())))
    texts, toxic = list(rows), (np.array(list(rows.values()), int) > 0).astype(int)
    stems = telling_stems(texts, toxic)
    voters = stems + [w for w in LEXICON if w not in stems]
    weight, bias = math.log(FIRES / MISFIRES), math.log(PRIOR / (1 - PRIOR))
    start = np.full(len(voters), weight)
    if not toxic.any() or toxic.all():
        return ToxicityModel(dict.fromkeys(voters, weight), bias)
    index = {v: i for i, v in enumerate(voters)}
    fired = np.zeros((len(texts), len(voters)), np.int8)
    for row, text in enumerate(texts):
        fired[row, [index[v] for v in votes(set(text.split(" ")), index)]] = 1
    weights, bias = linear_classifier(fired, label_model(fired, toxic), start, bias)
    return ToxicityModel(dict(zip(voters, weights.tolist())), bias)


def score_texts(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``toxicity`` from 0 to 1; null and empty texts get the score of a text without any sign."""
    scored = map_texts(docs, text, lambda t: model.score(distinct_words(t.decode("utf-8", "replace"))), DoubleType(), pa.float64())
    return scored.select(*(F.col("row")[c].alias(c) for c in docs.columns if c != "toxicity"), F.col("value").alias("toxicity"))
