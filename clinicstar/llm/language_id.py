"""Language identification by prediction by partial matching.

For each language, a tree of byte contexts predicts the next byte from up to
``ORDER`` bytes before it.  A byte that never followed the longest context
costs an escape, which leaves the rest of the probability to the context one
byte shorter, down to a uniform choice of 256 bytes.  The statistics are frozen
after training, so a text's exact code length under each language is a sum over
its byte sequences, and the language that codes it shortest is predicted.

All training text is counted.  A sequence stays in a tree if it makes up at
least one in ``NODES`` of its order, so no order keeps more than ``NODES``
sequences, however large the corpus is.  What is left out counts as escapes.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize

ORDER = 4
NODES = 1 << 17
# Bytes of text handled at a time, and distinct sequences that a task counts before it hands them on.
BLOCK = 1 << 22
HELD = 1 << 21


def _mask(length: int) -> np.uint64:
    return np.uint64((1 << 8 * length) - 1)


def _sequences(texts: list[bytes], skips: list[int]) -> np.ndarray:
    """For every byte, itself and the ``ORDER`` bytes before it as one number; texts start after zero bytes.

    The first ``skips`` bytes of each text only serve as contexts."""
    start = bytes(ORDER)
    flat = np.frombuffer(start + start.join(texts), np.uint8).astype(np.uint64)
    n = len(flat) - ORDER
    found = np.zeros(n, np.uint64)
    for i in range(ORDER + 1):
        found = (found << np.uint64(8)) | flat[i : i + n]
    # Between two texts lie the zero bytes that start the next one.
    keep, at = np.ones(n, bool), 0
    for text, skip in zip(texts, skips):
        keep[at : at + skip] = False
        at += len(text)
        keep[at : at + ORDER] = False
        at += ORDER
    return found[keep]


def _blocks(texts: pd.Series) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sequences of about ``BLOCK`` bytes of text at a time, with the position of the text that each belongs to.

    Longer texts come in slices that start with the context of their first byte."""
    rows, held, skips, size = [], [], [], 0
    for row, text in enumerate(texts):
        for at in range(0, len(text), BLOCK):
            rows.append(row)
            skips.append(min(at, ORDER))
            held.append(text[at - skips[-1] : at + BLOCK])
            size += len(held[-1])
            if size >= BLOCK:
                yield np.repeat(rows, [len(t) - s for t, s in zip(held, skips)]), _sequences(held, skips)
                rows, held, skips, size = [], [], [], 0
    if held:
        yield np.repeat(rows, [len(t) - s for t, s in zip(held, skips)]), _sequences(held, skips)


def count_sequences(texts: DataFrame) -> DataFrame:
    """``lang``, ``seq``, ``n``: how often each sequence of ``ORDER + 1`` bytes occurs in the rows of ``text`` (binary)."""

    def merged(parts: list[tuple[np.ndarray, np.ndarray]]) -> tuple[np.ndarray, np.ndarray]:
        seq, at = np.unique(np.concatenate([p[0] for p in parts]), return_inverse=True)
        return seq, np.bincount(at, np.concatenate([p[1] for p in parts]), len(seq)).astype(np.int64)

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, tuple[np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for lang, own in batch.groupby("lang"):
                for _, seqs in _blocks(own["text"]):
                    found = np.unique(seqs, return_counts=True)
                    seen[lang] = merged([seen[lang], found]) if lang in seen else found
                if len(seen.get(lang, [[]])[0]) > HELD:
                    seq, n = seen.pop(lang)
                    yield pd.DataFrame({"lang": lang, "seq": seq.view(np.int64), "n": n})
        for lang, (seq, n) in seen.items():
            yield pd.DataFrame({"lang": lang, "seq": seq.view(np.int64), "n": n})

    return texts.mapInPandas(count, "lang string, seq long, n long").groupBy("lang", "seq").agg(F.sum("n").alias("n"))


@dataclass
class Tree:
    """Costs in bits, for each length: ``seqs`` with the cost of their last byte, ``contexts`` with that of an escape."""

    seqs: list[np.ndarray]
    costs: list[np.ndarray]
    contexts: list[np.ndarray]
    escapes: list[np.ndarray]

    def code_lengths(self, seqs: np.ndarray) -> np.ndarray:
        """The cost of the last byte of each sequence."""
        cost, left = np.zeros(len(seqs)), np.arange(len(seqs))
        for length in range(ORDER + 1, 0, -1):
            own = seqs[left] & _mask(length)
            at, known = _find(self.seqs[length - 1], own)
            cost[left[known]] += self.costs[length - 1][at[known]]
            left, own = left[~known], own[~known]
            at, known = _find(self.contexts[length - 1], own >> np.uint64(8))
            cost[left[known]] += self.escapes[length - 1][at[known]]
        cost[left] += 8
        return cost


def _find(table: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    if not len(table):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    at = np.minimum(np.searchsorted(table, keys), len(table) - 1)
    return at, table[at] == keys


def train(docs: DataFrame, text: str = "text", lang: str = "lang") -> dict[str, Tree]:
    """A tree for each language, from all rows with a language and a text."""
    rows = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("binary").alias("text")).where(
        "lang is not null and length(text) > 0")
    counts = materialize(count_sequences(rows), "sequences")
    trees: dict[str, Tree] = {}
    for length in range(1, ORDER + 2):
        seqs = counts.groupBy("lang", F.col("seq").bitwiseAND(F.lit((1 << 8 * length) - 1)).alias("seq")).agg(F.sum("n").alias("n"))
        seqs = materialize(seqs, f"sequences{length}")
        total = seqs.groupBy("lang").agg(F.sum("n").alias("total"))
        # Only sequences with a fixed share of their order are kept, so this table and its contexts have a proven bound.
        kept = seqs.join(F.broadcast(total), "lang").where(F.col("n") * NODES >= F.col("total"))
        context = F.shiftright("seq", 8).alias("context")
        contexts = seqs.groupBy("lang", context).agg(F.sum("n").alias("all"), F.count("*").alias("kinds"))
        known = kept.select("lang", "seq", "n", context).join(contexts, ["lang", "context"])
        found = known.select("lang", "seq", "n", "context", "all", "kinds").toArrow().to_pandas()
        for name, own in found.sort_values("seq").groupby("lang"):
            tree = trees.setdefault(name, Tree([], [], [], []))
            mass = own["all"] + own["kinds"]
            ends = own.assign(mass=mass).groupby("context").agg(n=("n", "sum"), mass=("mass", "first"))
            tree.seqs.append(own["seq"].to_numpy().astype(np.uint64))
            tree.costs.append(-np.log2((own["n"] / mass).to_numpy()))
            tree.contexts.append(ends.index.to_numpy().astype(np.uint64))
            tree.escapes.append(-np.log2((1 - ends["n"] / ends["mass"]).to_numpy()))
        for tree in trees.values():
            if len(tree.seqs) < length:  # no sequence of this length is common enough
                for part in (tree.seqs, tree.contexts):
                    part.append(np.zeros(0, np.uint64))
                for part in (tree.costs, tree.escapes):
                    part.append(np.zeros(0))
    return dict(sorted(trees.items()))


def score_texts(texts: pd.Series, trees: dict[str, Tree]) -> np.ndarray:
    """The code length in bits of each text (bytes) under each language."""
    total = np.zeros((len(texts), len(trees)))
    for owner, found in _blocks(texts):
        # Most sequences repeat, so each is looked up once.
        at, seqs = pd.factorize(found)
        for i, tree in enumerate(trees.values()):
            total[:, i] += np.bincount(owner, tree.code_lengths(seqs)[at], len(texts))
    return total


def predict(docs: DataFrame, trees: dict[str, Tree], text: str = "text", name: str = "language") -> DataFrame:
    """``docs`` with column ``name``: a struct of the predicted ``lang`` and its ``score``.

    The score is the language's probability if all are equally likely before.
    Texts that are null or have no letter, and all texts if no language was
    learnt, are ``und`` with score 0.  A tie goes to the first name.  Repeated
    rows are scored alike; an empty table stays empty.  A column that is
    already called ``name`` is an error."""
    if name in docs.columns:
        raise ValueError(f"the documents already have a column {name}")
    shared, langs = docs.sparkSession.sparkContext.broadcast(trees), list(trees)

    @F.pandas_udf("lang string, score double")
    def best(texts: pd.Series) -> pd.DataFrame:
        bits = score_texts(texts, shared.value)
        at = bits.argmin(axis=1)
        likely = np.exp2(bits.min(axis=1, keepdims=True) - bits)
        return pd.DataFrame({"lang": np.array(langs, object)[at], "score": 1 / likely.sum(axis=1)})

    unknown = F.struct(F.lit("und").alias("lang"), F.lit(0.0).alias("score"))
    if not langs:
        return docs.withColumn(name, unknown)
    lettered = F.coalesce(F.col(text).rlike(r"\p{L}"), F.lit(False))
    scored = best(F.when(lettered, F.col(text)).otherwise("").cast("binary"))
    return docs.withColumn(name, F.when(lettered, scored).otherwise(unknown))
