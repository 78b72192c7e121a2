"""Near-duplicate embeddings by spherical-cap filters.

Every unit vector is assigned to all filter directions that it points towards
by more than a threshold (the spherical caps that hold it).  Close vectors
share caps, so candidates are the vectors that meet under the same filter,
and their cosine is then verified in double precision.  The directions form a
random product code: one codeword for each half of the space.  A vector's caps
can then be listed from two short sorted lists, without visiting all
``codewords ** 2`` directions.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from math import isqrt

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import connected_components

# Independent codes.  A vector that lies badly in one, far from most of its directions, lies well in another.
CODES = 4
# Mean number of caps of each code that a vector lies in.
CAPS_PER_VECTOR = 32
# Random vectors from which a code's threshold is found.
PROBES = 64


def _sum_exceeded(first: np.ndarray, second: np.ndarray, wanted: int) -> float:
    """The value that about ``wanted`` sums of one number of each row of ``first`` and ``second`` (sorted) exceed.

    Halving the range and counting needs one list of each half, never their product."""
    low, high = float(first.min() + second.min()), float(first.max() + second.max())
    for _ in range(30):
        middle = (low + high) / 2
        over = sum(b.size * a.size - int(np.searchsorted(b, middle - a, side="right").sum()) for a, b in zip(first, second))
        low, high = (middle, high) if over > wanted else (low, middle)
    return low


class ProductCode:
    """Random filter directions for vectors of ``dim`` components; the same for every task."""

    def __init__(self, dim: int, codewords: int, caps: int = CAPS_PER_VECTOR, seed: int = 7):
        rng = np.random.default_rng([seed, dim, codewords])
        self.turn = np.linalg.qr(rng.standard_normal((dim, dim)))[0]
        self.half, self.size = dim // 2, codewords
        self.words = []
        for width in (self.half, dim - self.half):
            w = rng.standard_normal((width, codewords))
            self.words.append(w / np.maximum(np.linalg.norm(w, axis=0), 1e-12))
        probe = rng.standard_normal((PROBES, dim))
        first, second = self._scores(probe / np.linalg.norm(probe, axis=1, keepdims=True))
        self.threshold = _sum_exceeded(first, np.sort(second, axis=1), PROBES * min(caps, codewords**2))

    def _scores(self, units: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        turned = units @ self.turn
        return turned[:, : self.half] @ self.words[0], turned[:, self.half :] @ self.words[1]

    def decode(self, units: np.ndarray) -> list[np.ndarray]:
        """The numbers of all directions that each vector exceeds the threshold on, its nearest one at least."""
        out = []
        for first, second in zip(*self._scores(units)):
            order = np.argsort(-second)
            threshold = min(self.threshold, first.max() + second.max() - 1e-9)
            reach = np.searchsorted(-second[order], first - threshold, side="right")
            rows = np.flatnonzero(reach)
            out.append(np.concatenate([r * self.size + order[: reach[r]] for r in rows.tolist()] or [order[:0]]))
        return out


@cache
def _codes(dim: int, codewords: int) -> list[ProductCode]:
    """The codes for vectors of ``dim`` components, made once in each worker process."""
    return [ProductCode(dim, codewords, seed=i) for i in range(CODES)]


def caps_of(units: np.ndarray, codes: list[ProductCode]) -> list[np.ndarray]:
    """The caps of every vector in all codes, numbered through."""
    found = [[caps + i * code.size**2 for caps in code.decode(units)] for i, code in enumerate(codes)]
    return [np.concatenate(own) for own in zip(*found)]


def _usable(vector: str):
    bad = F.exists(vector, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    return F.col(vector).isNotNull() & ~bad & F.exists(vector, lambda x: x != 0)


def near_vectors(vectors: DataFrame, min_cosine: float = 0.93, vec_id: str = "vec_id", vector: str = "embedding",
                 label: str = "label") -> DataFrame:
    """Links between vectors of one label whose cosine is at least ``min_cosine``.

    Returns one row per vector: ``vec_id``, ``n_links`` (other vectors linked
    directly), ``component_id`` (smallest id reachable) and ``kept`` (whether
    it is its own component's smallest).  Vectors that are null, zero or hold
    null or non-finite components, and vectors with a null label, link with
    nothing; vectors of different lengths never link.  Exact copies are
    searched once, and counted as links of one another."""
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast("array<double>").alias("vector"),
                          F.col(label).alias("label"))
    linkable = rows.where(_usable("vector") & F.col("label").isNotNull())
    first = materialize(linkable.groupBy("label", "vector").agg(
        F.min("vec_id").alias("node"), F.count("vec_id").alias("copies")), "vectors")
    # The code grows with the number of vectors, so the lists under its filters stay short.
    codewords = max(64, 4 * isqrt(first.count()))

    def caps(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for dim, part in batch.groupby(batch["vector"].map(len)):
                units = np.stack(part["vector"].to_list())
                units = units / np.abs(units).max(axis=1, keepdims=True)
                found = caps_of(units / np.linalg.norm(units, axis=1, keepdims=True), _codes(dim, codewords))
                sizes = [len(f) for f in found]
                yield pd.DataFrame({"label": np.repeat(part["label"].to_numpy(), sizes), "dim": dim,
                                    "cap": np.concatenate(found), "node": np.repeat(part["node"].to_numpy(), sizes)})

    label_type, id_type = first.schema["label"].dataType.simpleString(), first.schema["node"].dataType.simpleString()
    met = first.select("label", "vector", "node").mapInPandas(
        caps, f"label {label_type}, dim int, cap long, node {id_type}")
    met = materialize(met, "caps")
    pairs = (met.join(met.withColumnRenamed("node", "other"), ["label", "dim", "cap"]).where("node < other")
             .select("node", "other").distinct())
    # Scaling by the largest component keeps the squares of very large or small vectors finite.
    scaled = first.select("node", "copies", F.transform(
        "vector", lambda x: x / F.array_max(F.transform("vector", F.abs))).alias("v"))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    unit = scaled.withColumn("length", length)
    sides = pairs.join(unit, "node").join(
        unit.select(*[F.col(c).alias(d) for c, d in zip(unit.columns, ("other", "copies2", "v2", "length2"))]), "other")
    dot = F.aggregate(F.zip_with("v", "v2", lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    links = materialize(sides.where(dot / (F.col("length") * F.col("length2")) >= min_cosine)
                        .select("node", "other", "copies", "copies2"), "close_vectors")
    groups = connected_components(links, "node", "other")
    others = (links.select("node", F.col("copies2").alias("n"))
              .union(links.select("other", "copies")).groupBy("node").agg(F.sum("n").alias("others")))
    by_vector = (first.join(others, "node", "left").join(groups, "node", "left")
                 .select("label", "vector", (F.col("copies") - 1 + F.coalesce("others", F.lit(0))).alias("n_links"),
                         F.coalesce("component", "node").alias("component_id")))
    found = linkable.join(by_vector, ["label", "vector"]).select("vec_id", "n_links", "component_id")
    alone = rows.where(~F.coalesce(_usable("vector") & F.col("label").isNotNull(), F.lit(False))).select(
        "vec_id", F.lit(0).cast("long"), "vec_id")
    return found.union(alone).withColumn("kept", F.col("vec_id") == F.col("component_id"))
