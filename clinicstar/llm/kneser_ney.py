"""Quality filtering by the perplexity of an n-gram model of trusted text.

A word is predicted from the word before it, by the counts of all word pairs in
trusted text.  These grow with the corpus, so they stay in a table sharded by
pair, and each document's distinct pairs are joined to it.  A trusted document
is judged by the others: its own counts are taken off first.

Words that never followed the word before them are spelled out by an
interpolated modified Kneser-Ney model over characters, which are folded into 64
classes.  It has at most ``64 ** ORDER`` numbers, so every task holds it.

Words in an unusual order, noise and foreign symbols raise a document's perplexity above the range of
trusted text.  Generated filler instead repeats itself: words in a passage that
the document has already used are predicted by the document and cost nothing,
and with them left out its perplexity falls below that range.
"""

from __future__ import annotations

import unicodedata
import zlib
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import join_ids, small_batches, text_or_empty

ORDER = 4
CLASSES = 64
# Characters scored or counted at a time, which bounds the memory for a very long text.
BLOCK = 1 << 16
# Characters of average trusted text that every document is taken to hold besides its own,
# so that a few words are not judged by chance.
PRIOR_CHARS = 100
# A language with fewer trusted documents than this uses the limits of all languages together.
MIN_TRUSTED = 100
# Share of the probability that is kept for spelling a word out, and what is taken off each pair's count for unseen ones.
SPELLED = 0.5
DISCOUNT = 0.75
# Bits of the table that tells most pairs unknown to trusted text before the join, and rows handed on at a time.
FILTER_BITS = 26
PAIR_ROWS = 50_000
# Pairs that make up at least one in so many are common: there are no more of them than this, so every task holds them.
COMMON_PAIRS = 1 << 19


@cache
def _character_classes() -> np.ndarray:
    """The class of each code point: letters a-z, the common signs, and groups for the rest."""
    own = {c: i for i, c in enumerate("abcdefghijklmnopqrstuvwxyz .,'-")}
    table = np.full(0x10000, CLASSES - 1, np.uint8)
    for point in range(0x10000):
        char = chr(point)
        kind = unicodedata.category(char)
        if char in own:
            table[point] = own[char]
        elif char.isspace():
            table[point] = own[" "]
        elif kind == "Lu":
            table[point] = 31
        elif kind[0] in "LM":
            table[point] = 32 + point % 20
        elif kind[0] == "N":
            table[point] = 52
        elif point < 0x80:
            table[point] = 53 + point % 9
        else:
            table[point] = 62
    return table


def _grams(text: str, table: np.ndarray) -> Iterator[np.ndarray]:
    """The number of every n-gram of the text, which starts after a space, in blocks."""
    padded = " " * (ORDER - 1) + text
    for at in range(0, len(text), BLOCK):
        points = np.frombuffer(padded[at : at + BLOCK + ORDER - 1].encode("utf-32-le", "surrogatepass"), "<u4")
        codes = table[np.minimum(points, 0xFFFF)].astype(np.int64)
        n = len(codes) - ORDER + 1
        gram = np.zeros(n, np.int64)
        for i in range(ORDER):
            gram = gram * CLASSES + codes[i : i + n]
        yield gram


@cache
def _word_signs() -> tuple[np.ndarray, np.ndarray]:
    """For each code point its lower case, and 0 outside words, 1 in words, 2 for signs of scripts without spaces."""
    lower, kind = np.arange(0x10000, dtype=np.uint64), np.zeros(0x10000, np.uint8)
    for point in range(0x10000):
        char = chr(point)
        if len(char.lower()) == 1:
            lower[point] = ord(char.lower())
        if unicodedata.category(char)[0] in "LMN":
            kind[point] = 2 if 0x0E00 <= point < 0x0F00 or 0x1000 <= point < 0x10A0 or 0x1780 <= point < 0x1800 or \
                0x3040 <= point < 0xA000 else 1
    kind[0xFFFF] = 2  # stands for all higher code points
    return lower, kind


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


def _words(text: str, signs: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where words start, which characters belong to words, and the hash of each word."""
    parts, at = [], 0
    while at < len(text) or not parts:
        # A block ends before a space, so no word is cut.
        end = text.find(" ", at + BLOCK)
        end = len(text) if end < 0 else end
        starts, inside, words = _block_words(text[at:end], signs)
        parts.append((starts + at, inside, words))
        at = end
    return parts[0] if len(parts) == 1 else tuple(map(np.concatenate, zip(*parts)))


def _block_words(text: str, signs: tuple[np.ndarray, np.ndarray]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    lower, kinds = signs
    points = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), "<u4")
    low = np.minimum(points, 0xFFFF)
    kind = kinds[low]
    inside = kind > 0
    begins = inside.copy()
    begins[1:] &= (kind[1:] == 2) | (kind[:-1] != 1)
    starts = np.flatnonzero(begins)
    if not len(starts):
        return starts, inside, np.zeros(0, np.uint64)
    place = np.arange(len(points)) - starts[np.maximum(np.cumsum(begins) - 1, 0)]
    place[~inside] = 0
    powers = np.cumprod(np.full(int(place.max()) + 1, 0x9E3779B97F4A7C15, np.uint64))
    letters = np.where(points > 0xFFFF, points, lower[low]).astype(np.uint64)
    return starts, inside, _mixed(np.add.reduceat(np.where(inside, _mixed(letters) * powers[place], np.uint64(0)), starts))


@dataclass
class Model:
    """``costs`` holds the negative log-probability of each n-gram's last character."""

    costs: np.ndarray
    mean: float

    def __getstate__(self) -> tuple[list[bytes], float]:
        # N-grams that differ in the first character mostly cost the same, so they are packed side by side.
        parts = np.split(self.costs.reshape(CLASSES, -1), CLASSES, axis=1)
        return [zlib.compress(np.ascontiguousarray(part.T), 1) for part in parts], self.mean

    def __setstate__(self, state: tuple[list[bytes], float]):
        # Unpacked part by part, so that a task never holds the costs twice.
        costs = np.empty((CLASSES, CLASSES ** (ORDER - 1)), np.float32)
        for part, packed in zip(np.split(costs, CLASSES, axis=1), state[0]):
            part[:] = np.frombuffer(zlib.decompress(packed), np.float32).reshape(-1, CLASSES).T
        self.costs, self.mean = costs.ravel(), state[1]

    def spelled(self, text: str, table: np.ndarray, signs: tuple[np.ndarray, np.ndarray]) -> tuple[float, float, int, int]:
        """The cost of the text spelled out, the share of it outside repeated passages, its characters and word pairs."""
        total = sum(float(self.costs[g].sum(dtype=np.float64)) for g in _grams(text, table))
        words = text.split()
        threes = max(0, len(words) - 2)
        fresh = len(set(zip(words, words[1:], words[2:]))) / threes if threes else 1.0
        return total, fresh, len(text), max(0, len(_words(text, signs)[0]) - 1)

    def pairs(self, text: str, table: np.ndarray, signs: tuple[np.ndarray, np.ndarray]) -> dict[str, np.ndarray]:
        """The distinct word pairs: ``pair``, its first word ``context``, how often both occur, and the second's cost."""
        starts, inside, words = _words(text, signs)
        if len(starts) < 2:
            return {}
        costs = np.where(inside, np.concatenate([self.costs[g] for g in _grams(text, table)]), 0)
        spelled = np.add.reduceat(costs, starts)[1:]
        pair, first, at, n = np.unique(_mixed(words[:-1]) + words[1:], return_index=True, return_inverse=True,
                                       return_counts=True)
        _, word, uses = np.unique(words[:-1], return_inverse=True, return_counts=True)
        return {"pair": pair.view(np.int64), "context": words[first].view(np.int64), "n": n, "context_n": uses[word[first]],
                "cost": np.bincount(at, spelled) / n}


def _counts(texts: DataFrame) -> DataFrame:
    """``gram``, ``n``: how often each n-gram occurs in ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, seen = _character_classes(), np.zeros(CLASSES**ORDER, np.int64)
        for batch in batches:
            for text in batch["text"]:
                for gram in _grams(text, table):
                    found, n = np.unique(gram, return_counts=True)
                    seen[found] += n
        found = np.flatnonzero(seen)
        yield pd.DataFrame({"gram": found, "n": seen[found]})

    return texts.select(text_or_empty().alias("text")).mapInPandas(count, "gram long, n long").groupBy("gram").agg(
        F.sum("n").alias("n"))


def train(texts: DataFrame) -> Model:
    """The model of all rows of ``text``; without any text every character is equally likely."""
    counts = materialize(_counts(texts), "ngrams")
    cost_counts = counts
    shares, order = [], ORDER
    while order:
        # The discounts of the modified method, from how many n-grams occur once to four times.
        n1, n2, n3, n4 = counts.agg(*[F.count_if(F.col("n") == i) for i in (1, 2, 3, 4)]).first()
        y = n1 / (n1 + 2 * n2) if n1 else 0.5
        d1, d2, d3 = (min(max(i - (i + 1) * y * more / less if less else 0.5, 0.1), i - 0.1)
                      for i, less, more in ((1, n1, n2), (2, n2, n3), (3, n3, n4)))
        cut = F.when(F.col("n") == 1, d1).when(F.col("n") == 2, d2).otherwise(d3)
        keyed = counts.select("gram", "n", F.floor(F.col("gram") / CLASSES).alias("context"), cut.alias("cut"))
        contexts = keyed.groupBy("context").agg(F.sum("n").alias("total"), F.sum("cut").alias("left"))
        share = keyed.join(contexts, "context").select(
            "gram", ((F.col("n") - F.col("cut")) / F.col("total")).alias("p"),
            "context", (F.col("left") / F.col("total")).alias("rest")).toArrow().to_pandas()
        shares.append((order, share))
        order -= 1
        # A shorter n-gram counts once for each character seen before it.
        counts = counts.groupBy((F.col("gram") % CLASSES**order).alias("gram")).agg(F.count("n").alias("n"))
    chance = np.full(1, 1 / CLASSES)
    for order, share in reversed(shares):
        rest = np.ones(CLASSES ** (order - 1))
        rest[share["context"].to_numpy()] = share["rest"]
        lower = np.full(CLASSES, 1 / CLASSES) if order == 1 else chance
        # An n-gram's last ``order - 1`` characters number the shorter n-gram.
        chance = (np.repeat(rest, CLASSES).reshape(-1, len(lower)) * lower).ravel()
        chance[share["gram"].to_numpy()] += share["p"].to_numpy()
    costs = (-np.log(chance)).astype(np.float32)
    seen = shares[0][1]["gram"].to_numpy()
    weights = cost_counts.toArrow().to_pandas().set_index("gram")["n"].reindex(seen).to_numpy(float) if len(seen) else None
    return Model(costs, float(np.average(costs[seen], weights=weights)) if len(seen) else float(np.log(CLASSES)))


def _text_hash(text: str = "text") -> Column:
    return F.xxhash64(text_or_empty(text))


def _pairs(texts: DataFrame, model: Model, lookups: Lookups | None = None) -> DataFrame:
    """The distinct word pairs of each row of ``text_hash`` and ``text``.

    With ``lookups``, pairs that trusted text lacks are left out, and common
    ones are priced at once: their sums are in the row whose ``context_n`` is 0,
    ``gain`` for a new text and ``own_gain`` for one of the trusted texts."""
    shared = texts.sparkSession.sparkContext.broadcast((model, lookups))

    def split(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        (own, tables), table, signs = shared.value, _character_classes(), _word_signs()
        held, rows = [], 0
        for batch in batches:
            for key, text in zip(batch["text_hash"], batch["text"]):
                found = own.pairs(text, table, signs)
                if found and tables:
                    found = tables.price(found)
                if found:
                    held.append({"text_hash": np.full(len(found["pair"]), key)} | found)
                    rows += len(found["pair"])
                if rows >= PAIR_ROWS:
                    yield _joined(held)
                    held, rows = [], 0
        if held:
            yield _joined(held)

    prices = ", gain double, own_gain double" if lookups else ""
    return texts.mapInPandas(split, f"text_hash long, pair long, context long, n int, context_n int, cost float{prices}")


def _first_words(texts: DataFrame) -> DataFrame:
    """``context``, ``total``: how often each word is followed by another one in ``text``."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        signs = _word_signs()
        for batch in batches:
            words = [_words(text, signs)[2][:-1] for text in batch["text"]]
            found, n = np.unique(np.concatenate(words), return_counts=True) if words else (np.zeros(0, np.uint64), [])
            yield pd.DataFrame({"context": found.view(np.int64), "total": n})

    return texts.select("text").mapInPandas(count, "context long, total long").groupBy("context").agg(
        F.sum("total").alias("total"))


def _joined(held: list[dict[str, np.ndarray]]) -> pd.DataFrame:
    return pd.DataFrame({k: np.concatenate([h[k] for h in held]) for k in held[0]})


@dataclass
class Lookups:
    """What every task knows of the pairs of trusted text, in tables of a fixed largest size.

    ``bits`` has a bit for each slot that a known pair falls into; ``pair``, ``seen`` and ``total`` are the common pairs."""

    bits: np.ndarray
    pair: np.ndarray
    seen: np.ndarray
    total: np.ndarray

    def price(self, found: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
        """The known pairs that are not common, after a row with the gains of those that are."""
        slot = found["pair"].view(np.uint64) >> np.uint64(64 - FILTER_BITS)
        keep = (self.bits[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
        at = np.minimum(np.searchsorted(self.pair, found["pair"]), max(len(self.pair) - 1, 0))
        common = self.pair[at] == found["pair"] if len(self.pair) else np.zeros(len(at), bool)
        sums = []
        for own in (0, 1):
            n, seen = found["n"][common], self.seen[at[common]] - own * found["n"][common]
            rest = self.total[at[common]] - own * found["context_n"][common]
            more = np.log(np.maximum(seen - DISCOUNT, 1e-9) / np.maximum(rest, 1) * (1 - SPELLED) / SPELLED) + found["cost"][common]
            sums.append(float((n * np.logaddexp(0, more))[seen > 0].sum()))
        rare = {k: v[keep & ~common] for k, v in found.items()}
        size = len(rare["pair"])
        if not common.any():
            return rare | {"gain": np.zeros(size), "own_gain": np.zeros(size)} if size else {}
        first = {k: np.concatenate([np.zeros(1, v.dtype), v]) for k, v in rare.items()}
        return first | {"gain": np.append(sums[0], np.zeros(size)), "own_gain": np.append(sums[1], np.zeros(size))}


@dataclass
class WordPairs:
    """``counts`` has ``pair``, its count ``seen`` and that of its first word, ``total``; ``texts`` the trusted ``text_hash``.

    ``priced`` keeps the gains of texts that were asked for before."""

    counts: DataFrame
    texts: DataFrame
    lookups: Lookups
    priced: DataFrame | None = None

    @classmethod
    def count(cls, texts: DataFrame, model: Model) -> WordPairs:
        """Count the pairs of all rows of ``text``."""
        hashed = texts.select(_text_hash().alias("text_hash"), text_or_empty().alias("text"))
        pairs = _pairs(hashed, model).groupBy("pair").agg(F.sum("n").alias("seen"), F.max("context").alias("context"))
        totals = materialize(_first_words(hashed), "first_words")
        counts = materialize(join_ids(pairs, totals, "context").select("pair", "seen", "total"), "pair_counts")
        # One bit for each slot that a known pair falls into: a table of fixed size, whatever the number of pairs.
        slot = F.shiftrightunsigned("pair", 64 - FILTER_BITS)
        words = counts.groupBy(F.shiftright(slot, 6).alias("at")).agg(
            F.bit_or(F.expr(f"shiftleft(1L, cast(shiftrightunsigned(pair, {64 - FILTER_BITS}) & 63 as int))")).alias("bits")).toArrow().to_pandas()
        bits = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
        bits[words["at"].to_numpy(np.int64)] = words["bits"].to_numpy(np.int64).view(np.uint64)
        n = counts.agg(F.coalesce(F.sum("seen"), F.lit(0))).first()[0]
        common = counts.where(F.col("seen") * COMMON_PAIRS >= n).toArrow().to_pandas().sort_values("pair")
        lookups = Lookups(bits, *[common[c].to_numpy(np.int64) for c in ("pair", "seen", "total")])
        return cls(counts, materialize(hashed.select("text_hash").distinct(), "trusted_texts"), lookups)

    def gains(self, texts: DataFrame, model: Model) -> DataFrame:
        """``text_hash``, ``gain``: by how much known pairs lower the cost of each row of ``text``, and maybe of others.

        Texts that were priced before are not priced again."""
        hashed = texts.select(_text_hash().alias("text_hash"), text_or_empty().alias("text"))
        # Equal texts ask alike, so their sum is divided by their number.
        copies = hashed.groupBy("text_hash").agg(F.count("*").alias("copies"))
        if self.priced is not None:
            copies = materialize(copies.join(self.priced, "text_hash", "left_anti"), "new_texts")
            if copies.isEmpty():
                return self.priced
            hashed = join_ids(hashed, copies.select("text_hash"), "text_hash", "left_semi")
        trusted = self.texts.withColumn("trusted", F.lit(1))
        copies = materialize(copies.join(trusted, "text_hash", "left").select(
            "text_hash", "copies", F.coalesce("trusted", F.lit(0)).alias("own")), "copies")
        # Rows with sums over common pairs look up nothing; the hash of their text spreads them over the tasks.
        is_pair = F.col("context_n") > 0
        asked = _pairs(hashed, model, self.lookups).drop("context").withColumn(
            "pair", F.when(is_pair, F.col("pair")).otherwise(F.col("text_hash")))
        found = join_ids(join_ids(asked, copies, "text_hash"), self.counts, "pair", "left")
        share = (F.col("seen") - F.col("own") * F.col("n") - DISCOUNT) / (F.col("total") - F.col("own") * F.col("context_n"))
        more = F.log(share * (1 - SPELLED) / SPELLED) + F.col("cost")
        rare = F.when(F.col("seen") > F.col("own") * F.col("n"),
                      F.col("n") * (F.greatest(more, F.lit(0.0)) + F.log1p(F.exp(-F.abs(more)))))
        common = F.when(F.col("own") == 1, F.col("own_gain")).otherwise(F.col("gain"))
        gain = F.when(is_pair, F.coalesce(rare, F.lit(0.0))).otherwise(common) / F.col("copies")
        sums = found.groupBy("text_hash").agg(F.sum(gain).alias("gain"))
        priced = copies.join(sums, "text_hash", "left").select("text_hash", F.coalesce("gain", F.lit(0.0)).alias("gain"))
        self.priced = materialize(priced if self.priced is None else priced.union(self.priced), "gains")
        return self.priced


def _with_costs(docs: DataFrame, model: Model, pairs: WordPairs, text: str = "text") -> DataFrame:
    """``docs`` with ``_costs``: ``total`` for the whole text, ``fresh`` spelled out without repeated passages, ``n``."""
    shared = docs.sparkSession.sparkContext.broadcast(model)
    gains = pairs.gains(docs.select(F.col(text).alias("text")), model)

    @F.pandas_udf("total double, fresh double, n long, pairs long")
    def spelled(texts: pd.Series) -> pd.DataFrame:
        table, signs = _character_classes(), _word_signs()
        return pd.DataFrame([shared.value.spelled(t, table, signs) for t in texts], columns=["total", "fresh", "n", "pairs"])

    own = F.col("_spelled")
    total = own["total"] - own["pairs"] * float(np.log(SPELLED)) - F.coalesce("_gain", F.lit(0.0))
    keyed = docs.withColumn("_spelled", spelled(text_or_empty(text))).withColumn("_text_hash", _text_hash(text))
    return join_ids(keyed, gains.toDF("_text_hash", "_gain"), "_text_hash", "left").withColumn("_costs", F.struct(
        total.alias("total"), (own["total"] * own["fresh"]).alias("fresh"), own["n"].alias("n"))).drop(
        "_spelled", "_text_hash", "_gain")


def _perplexity(cost: str, mean: float) -> Column:
    """Per character, with characters of average trusted text added."""
    return F.exp((F.col("_costs")[cost] + PRIOR_CHARS * mean) / (F.col("_costs")["n"] + PRIOR_CHARS))


@dataclass
class QualityFilter:
    """A trained model with the range of perplexity accepted for each language.

    ``mean`` is the cost of a character of trusted text."""

    model: Model
    pairs: WordPairs
    mean: float
    ranges: dict[str | None, tuple[float, float]]

    def judge(self, docs: DataFrame, text: str = "text", lang: str = "lang") -> DataFrame:
        """``docs`` with both perplexities, their limits ``highest`` and ``lowest``, and ``accepted``.

        Null texts count as empty; texts without any word are never accepted.
        A null or unknown language uses the limits of all languages together."""
        limits = [F.lit(x) for x in self.ranges[None]]
        for name, own in self.ranges.items():
            if name is not None:
                limits = [F.when(F.col(lang) == name, F.lit(x)).otherwise(rest) for x, rest in zip(own, limits)]
        scored = _with_costs(docs, self.model, self.pairs, text).withColumns({
            "perplexity": _perplexity("total", self.mean),
            "fresh_perplexity": _perplexity("fresh", self.model.mean)}).drop("_costs")
        return scored.withColumns({"lowest": limits[0], "highest": limits[1]}).withColumn(
            "accepted", (F.col("perplexity") <= F.col("highest")) & (F.col("fresh_perplexity") >= F.col("lowest"))
            & text_or_empty(text).rlike(r"\S"))


def fit_filter(docs: DataFrame, trusted: DataFrame, tail: float = 0.001, slack: float = 1.1, doc_id: str = "doc_id",
               text: str = "text", lang: str = "lang") -> QualityFilter:
    """Train on the documents whose id is in ``trusted`` and take each language's limits from them.

    The limits are the ``tail`` and ``1 - tail`` quantiles of the trusted
    documents' perplexities, widened by the factor ``slack``.  Without trusted
    documents everything with a word is accepted."""
    small_batches(docs.sparkSession)
    ids = trusted.select(F.col(doc_id).alias("doc_id")).where("doc_id is not null").distinct()
    good = join_ids(docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"), F.col(lang).alias("lang")),
                    ids, "doc_id", "left_semi")
    model = train(good)
    pairs = WordPairs.count(good, model)
    pairs.gains(docs.select(F.col(text).alias("text")), model)  # all at once, the trusted ones among them
    costs = materialize(_with_costs(good, model, pairs).select("lang", "_costs"), "trusted_costs")
    mean = costs.agg(F.try_divide(F.sum("_costs.total"), F.sum("_costs.n"))).first()[0]
    mean = model.mean if mean is None else mean
    scores = costs.withColumns({"perplexity": _perplexity("total", mean), "fresh_perplexity": _perplexity("fresh", model.mean)})
    ends = F.array(F.percentile_approx("fresh_perplexity", tail, 10_000),
                   F.percentile_approx("perplexity", 1 - tail, 10_000))
    overall = scores.agg(ends).first()[0]
    overall = [0.0, float("inf")] if overall[0] is None else overall
    rows = scores.where("lang is not null").groupBy("lang").agg(F.count("*").alias("n"), ends.alias("ends")).where(
        F.col("n") >= MIN_TRUSTED).collect()  # one row per language
    found = {None: overall} | {r["lang"]: r["ends"] for r in rows}
    return QualityFilter(model, pairs, mean, {k: (lo / slack, hi * slack) for k, (lo, hi) in found.items()})
