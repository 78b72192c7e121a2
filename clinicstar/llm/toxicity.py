"""Toxic passages by maximum-scoring segments of word log-odds.

Each word's weight is its log-odds between toxic and other labelled documents,
smoothed by a Dirichlet prior from the word's overall frequency; differences
that may be chance weigh nothing.  Words without evidence cost a little, so a text's total falls
except where toxic words lie close together.  One linear scan finds every
passage that no longer or shorter passage beats.  How high such passages score
by chance follows an extreme-value distribution that grows with the length of
the text; fitted to each class, it turns the passages into a probability.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from . import simhash
from .common import join_ids, text_or_empty

WORD = re.compile(r"\w+")
# What a word without evidence costs.
DRIFT = 0.02
# Lengths of the word beginnings that share their evidence with rarer and unseen forms.
STEMS = (4, 5, 6)
# Words whose weight a task keeps at most; then it starts afresh.
MAX_KEPT = 300_000
# Labelled documents used at most to learn the weights; a hash of the id picks them.
MAX_FIT_ROWS = 300_000
# Documents a form of a word must occur in to get a weight.
MIN_DOCS = 4
# Log-likelihood ratio (twice, in nats) that a form must reach for its class counts not to be chance: among a
# million forms, a few at most get this far without cause.
MIN_EVIDENCE = 20.0
# Log-odds below this don't tell a toxic text even at the usual share of one in ten.
MIN_WEIGHT = 3.0
PASSAGES = "array<struct<first_word:int,last_word:int,score:double>>"


def forms(word: str) -> list[str]:
    """The word and its beginnings, marked as such."""
    return [word, *("^" + word[:n] for n in STEMS if len(word) >= n)]


class WordWeights(dict):
    """The weight of any word: the strongest evidence among its forms."""

    def __init__(self, known: dict[str, float]):
        super().__init__()
        self.known = known

    def __missing__(self, word: str) -> float:
        if len(self) >= MAX_KEPT:
            self.clear()
        weight = self[word] = max((self.known.get(f, 0.0) for f in forms(word)), key=abs)
        return weight


def maximal_segments(scores: list[tuple[int, int, float]]) -> list[tuple[int, int, float]]:
    """All maximal scoring segments of a sequence, in linear time.

    ``scores`` holds (first position, last position, score) of consecutive
    stretches; so does the result, with positive scores only."""
    # Each entry: first, last, total before it, total after it, index of the nearest earlier one that starts lower.
    found: list[tuple[int, int, float, float, int]] = []
    total = 0.0
    for first, last, score in scores:
        before, total = total, total + score
        if score <= 0:
            continue
        at = len(found) - 1
        while True:
            while at >= 0 and found[at][2] >= before:
                at = found[at][4]
            if at < 0 or found[at][3] >= total:
                found.append((first, last, before, total, at))
                break
            first, before = found[at][0], found[at][2]
            at, keep = found[at][4], at
            del found[keep:]
    return [(f, e, after - before) for f, e, before, after, _ in found]


@dataclass
class ToxicityModel:
    """Word weights and, for each class, the location, growth with log length and scale of its passages' scores."""

    weights: dict[str, float]
    clean: tuple[float, float, float] = (0.0, 0.0, 0.3)
    toxic: tuple[float, float, float] = (2.0, 0.0, 0.3)
    prior: float = 0.5

    def __post_init__(self):
        self.by_word = WordWeights(self.weights)

    def passages(self, text: str) -> tuple[int, list[tuple[int, int, float]]]:
        """Number of words, and the maximal passages as (first word, last word, score)."""
        stretches, at = [], 0
        words = WORD.findall(text.lower())
        for i, weight in enumerate(map(self.by_word.__getitem__, words)):
            if weight:
                if i > at:
                    stretches.append((at, i - 1, -DRIFT * (i - at)))
                stretches.append((i, i, weight))
                at = i + 1
        return len(words), maximal_segments(stretches)

    @staticmethod
    def _beyond(x: float, n_words: int, law: tuple[float, float, float]) -> float:
        """The chance that an extreme-value variable exceeds ``x`` in a text of ``n_words``."""
        place, growth, scale = law
        return float(-np.expm1(-np.exp(-np.clip((x - place - growth * np.log1p(n_words)) / scale, -3, 500))))

    def probability(self, n_words: int, evidence: float) -> float:
        toxic = self.prior * self._beyond(evidence, n_words, self.toxic)
        clean = (1 - self.prior) * self._beyond(evidence, n_words, self.clean)
        return toxic / (toxic + clean) if toxic + clean > 0 else 1.0


def _evidence(passages: list[tuple[int, int, float]]) -> float:
    return float(np.log1p(sum(p[2] for p in passages)))


def _weights(counts: DataFrame, toxic_docs: int, clean_docs: int) -> dict[str, float]:
    """Log-odds under a Dirichlet prior, for the forms whose counts are not chance; the driver gets no others.

    ``counts`` holds each ``word`` with the texts that have it (``n``) and the toxic ones among them (``toxic``)."""
    mean = counts.agg(F.avg("n")).first()[0]
    if mean is None:
        return {}
    prior = 0.5 + 0.01 * F.col("n") / mean
    bad, good = F.col("toxic"), F.col("n") - F.col("toxic")
    odds = F.log((bad + prior) / (toxic_docs + 1)) - F.log((good + prior) / (clean_docs + 1))
    share = toxic_docs / (toxic_docs + clean_docs)
    evidence = 2 * sum(seen * F.log(F.greatest(seen.cast("double"), F.lit(1e-9)) / (F.col("n") * part))
                       for seen, part in ((bad, share), (good, 1 - share)))
    telling = counts.select("word", odds.alias("odds"), evidence.alias("evidence")).where(
        (F.col("evidence") >= MIN_EVIDENCE) & (F.abs("odds") >= MIN_WEIGHT))
    return {r["word"]: r["odds"] for r in telling.select("word", "odds").collect()}


def fit(docs: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
        label: str = "toxic") -> ToxicityModel:
    """Learn from the documents that ``labels`` marks 1 (toxic) or 0.

    Near copies of one text count once as evidence, but each in the share of
    toxic texts.  Without documents of both classes
    nothing is learnt, and every text gets the same score."""
    known = labels.where(F.col(label).isin(0, 1)).groupBy(F.col(doc_id).alias("doc_id")).agg(
        F.max(label).cast("int").alias("toxic")).where("doc_id is not null")
    n_known = known.count()
    if n_known > MAX_FIT_ROWS:
        known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(n_known)) < MAX_FIT_ROWS)
    texts = docs.select(F.col(doc_id).alias("doc_id"), text_or_empty(text).alias("text"))

    labelled = join_ids(texts, known, "doc_id")
    groups = simhash.near_duplicates(labelled).join(known, "doc_id")
    chosen = materialize(groups.groupBy("toxic", "component_id").agg(
        F.min("doc_id").alias("doc_id"), F.count("*").alias("rows")), "toxicity_sample")
    totals = chosen.groupBy("toxic").agg(F.count("*").alias("texts"), F.sum("rows").alias("rows")).collect()
    sizes, rows = ({r["toxic"]: r[c] for r in totals} for c in ("texts", "rows"))
    if len(sizes) < 2:
        return ToxicityModel({})
    sample = join_ids(texts, chosen.select("doc_id", "toxic"), "doc_id")

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            every, bad = Counter(), Counter()
            for t, toxic in zip(batch["text"], batch["toxic"]):
                words = {f for w in set(WORD.findall(t.lower())) for f in forms(w)}
                every.update(words)
                if toxic:
                    bad.update(words)
            yield pd.DataFrame({"word": list(every), "n": list(every.values()), "toxic": [bad[w] for w in every]})

    counts = materialize(sample.mapInPandas(count, "word string, n long, toxic long").groupBy("word").agg(
        F.sum("n").alias("n"), F.sum("toxic").alias("toxic")).where(F.col("n") >= MIN_DOCS), "toxicity_words")
    model = ToxicityModel(_weights(counts, sizes[1], sizes[0]))
    scored = with_passages(sample, model).select(
        "toxic", "n_words",
        F.log1p(F.aggregate("passages", F.lit(0.0), lambda s, p: s + p["score"])).alias("x")).toPandas()
    laws = []
    for toxic in (0, 1):
        part = scored[scored["toxic"] == toxic]
        x, length = part["x"].to_numpy(), np.log1p(part["n_words"].to_numpy())
        growth = max(0.0, float(np.polyfit(length, x, 1)[0])) if np.ptp(length) > 0 else 0.0
        rest = x - growth * length
        scale = max(0.3, float(rest.std()) * 6**0.5 / np.pi)
        laws.append((float(rest.mean()) - 0.5772 * scale, growth, scale))
    model.clean, model.toxic, model.prior = laws[0], laws[1], rows[1] / (rows[0] + rows[1])
    return model


def with_passages(docs: DataFrame, model: ToxicityModel, text: str = "text") -> DataFrame:
    """``docs`` with ``n_words``, ``passages`` (every maximal passage with its score) and ``toxicity`` (0 to 1).

    Columns of these names are replaced.  Null texts count as empty; a text
    without evidence gets the lowest score.  Repeated rows stay and score alike,
    and an empty table gives an empty result."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf(f"n_words int, passages {PASSAGES}, toxicity double")
    def score(texts: pd.Series) -> pd.DataFrame:
        own, rows = shared.value, []
        for t in texts:
            n_words, found = own.passages(t)
            rows.append((n_words, [{"first_word": a, "last_word": b, "score": s} for a, b, s in found],
                         own.probability(n_words, _evidence(found))))
        return pd.DataFrame(rows, columns=["n_words", "passages", "toxicity"])

    found = F.col("_toxic_passages")
    return docs.withColumn("_toxic_passages", score(text_or_empty(text))).withColumns(
        {c: found[c] for c in ("n_words", "passages", "toxicity")}).drop("_toxic_passages")
