"""Near-duplicate documents by SimHash, found with multi-index hashing.

A 64-bit fingerprint is the bitwise majority of the hashes of a document's
word shingles.  To find all pairs within ``max_distance`` bits, fingerprints
are cut into segments.  Two fingerprints that close must agree up to a small
number of bits in at least one segment, so every fingerprint is looked up
under the small Hamming ball around each of its segments, and the whole
distance of each match is verified.  No pair within the distance is lost.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import connected_components, text_or_empty

HASH_SEED = 42
# Shingles hashed at a time, which bounds the memory for a very long text.
BLOCK = 1 << 16


def simhash(text: str, shingle_words: int) -> int:
    """The fingerprint as an unsigned 64-bit number.

    Letters A-Z are lower-cased and words end at ASCII white space.  Repeated
    shingles count as often as they occur; a text with fewer words than a
    shingle is one shingle; a text without words has fingerprint 0."""
    words = text.encode("utf-8", "surrogatepass").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    starts = np.zeros(len(words) + 1, np.int64)
    np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1, out=starts[1:])
    width = min(shingle_words, len(words))
    begins, ends = starts[: len(words) - width + 1], starts[width:] - 1
    ones = np.zeros(64, np.int64)
    for at in range(0, len(begins), BLOCK):
        spans = zip(begins[at : at + BLOCK].tolist(), ends[at : at + BLOCK].tolist())
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], HASH_SEED) for i, j in spans], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(ones * 2 > len(begins), bitorder="little").view("<u8")[0])


def add_fingerprint(docs: DataFrame, name: str, shingle_words: int, text: str = "text") -> DataFrame:
    """``docs`` with the fingerprint in ``name``, as a signed long of the same bits; null texts count as empty."""

    @F.pandas_udf("long")
    def fingerprint(texts: pd.Series) -> pd.Series:
        prints = np.array([simhash(t, shingle_words) for t in texts], np.uint64)
        return pd.Series(prints.view(np.int64))

    return docs.withColumn(name, fingerprint(text_or_empty(text)))


def _segments(max_distance: int, count: int) -> list[tuple[int, int, int]]:
    """(first bit, width, radius) of each segment to search.

    If two fingerprints differ in at most ``max_distance`` bits and more than
    ``radius`` of them fall into each earlier segment, too few are left for
    the later ones to differ by that much."""
    edges = [round(64 * i / count) for i in range(count + 1)]
    radius, wider = divmod(max_distance, count)
    found = [(lo, hi - lo, radius if i <= wider else radius - 1) for i, (lo, hi) in enumerate(zip(edges, edges[1:]))]
    return [s for s in found if s[2] >= 0]


def close_pairs(prints: DataFrame, fingerprint: str, max_distance: int, segments: int = 3) -> DataFrame:
    """All pairs of rows of ``prints`` (unique on ``fingerprint``) within ``max_distance`` bits.

    Returns ``a`` and ``b``, structs of the two rows.  Each pair is looked up
    from one side only: the one with a 0 in the lowest bit that differs."""
    row = F.struct(*prints.columns).alias("row")
    stored, probes = None, None
    for lo, width, radius in _segments(max_distance, segments):
        value = F.shiftrightunsigned(F.col(fingerprint), lo).bitwiseAND(F.lit((1 << width) - 1))
        masks = [sum(1 << i for i in bits) for r in range(radius + 1) for bits in combinations(range(width), r)]
        ball = F.filter(F.array(*[F.lit(m).cast("long") for m in masks]),
                        lambda m: value.bitwiseAND(m).bitwiseAND(-m) == 0)
        entry = prints.select(F.lit(lo).alias("at"), value.alias("value"), row)
        probe = prints.select(F.lit(lo).alias("at"), value.alias("own"), row, F.explode(ball).alias("mask")).select(
            "at", F.col("own").bitwiseXOR(F.col("mask")).alias("value"), F.col("row").alias("other"), "mask")
        stored = entry if stored is None else stored.union(entry)
        probes = probe if probes is None else probes.union(probe)
    a, b = F.col(f"other.{fingerprint}"), F.col(f"row.{fingerprint}")
    near = F.bit_count(a.bitwiseXOR(b)) <= max_distance
    return (stored.join(probes.hint("merge"), ["at", "value"]).where(near & ((F.col("mask") != 0) | (a < b)))
            .select(F.col("other").alias("a"), F.col("row").alias("b")))


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, doc_id: str = "doc_id",
                    text: str = "text") -> DataFrame:
    """Groups of near-duplicate documents.

    Returns one row per document: ``doc_id``, ``fingerprint`` (long) and
    ``component_id``, the smallest id reachable over links, the document's own
    included.  Documents with equal fingerprints are one entry in the search,
    so a huge group of copies costs no pairs.  An empty table gives an empty
    result; documents without words all have fingerprint 0.  Tables with a row
    per fingerprint are merged, never broadcast through the driver."""
    narrow = docs.select(F.col(doc_id).alias("doc_id"), F.col(text).alias("text"))
    prints = materialize(add_fingerprint(narrow, "fingerprint", shingle_words).drop("text"), "simhash")
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    pairs = close_pairs(first.select("fingerprint"), "fingerprint", max_distance)
    # Fingerprints are grouped, not ids, so that ids of any type cost the same.
    groups = connected_components(pairs, "a.fingerprint", "b.fingerprint")
    grouped = first.join(groups.hint("merge"), F.col("fingerprint") == F.col("node"), "left").select(
        "fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("group"))
    smallest = grouped.groupBy("group").agg(F.min("first_id").alias("component_id"))
    found = grouped.join(smallest.hint("merge"), "group").select("fingerprint", "component_id")
    return prints.join(found.hint("merge"), "fingerprint").select("doc_id", "fingerprint", "component_id")
