"""Phrases whose words keep company, mined as growing relations of occurrences.

The corpus becomes one relation, stored in text order: every word by its hash,
with a gap wherever a piece of text ends or a word is too rare.  An occurrence
of ``k + 1`` words is a join of that relation with itself: two frequent phrases
of ``k`` words that start at neighbouring positions of one piece.  Because the
relation is sorted, the join is one pass over it.  Occurrences are then grouped
and counted, and only those of frequent groups are extended to the next length.

Groups are first counted by a hash of their words, which takes little room, and
then exactly where that count is high enough.  The semi-join with the frequent
groups uses a table of ``2 ** FILTER_BITS`` bits, so what every task holds does
not grow with the corpus.  It lets all frequent groups pass and a few others,
which their own exact count removes.
"""

from __future__ import annotations

import re
import zlib
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..operators.joins import BROADCAST_MAX_ROWS, lookup_join, row_count_at_most
from ..session import materialize
from .common import small_batches

LONGEST = 4
FILTER_BITS = 26
# Bytes of text split at a time and words in a row of the relation, which bound the memory for a very long text.
BLOCK = 1 << 20
ROW_WORDS = 1 << 16
# Distinct words that a task counts before it hands them on, and those of a language whose hashes it remembers.
HELD_WORDS = 1 << 17
# Words of the relation that a task hands on at a time.
HANDED_WORDS = 1 << 20
# Pieces end at these bytes; words also end at spaces and tabs.
PIECE_ENDS = b".,;:!?\n\x0b\x0c\r"
_ENDS = re.compile(rb"[ \t.,;:!?\n\x0b\x0c\r]")
_PLAIN = bytes(ord(".") if i in PIECE_ENDS else ord(" ") if i == 9 else i for i in range(256))


def _words(text: bytes) -> Iterator[list[bytes]]:
    """The words of a text with A-Z lower-cased, in blocks; ``.`` stands where a piece ends."""
    at = 0
    while at < len(text):
        cut = _ENDS.search(text, at + BLOCK)
        end = cut.start() if cut else len(text)
        yield text[at:end].lower().translate(_PLAIN).replace(b".", b" . ").split()
        at = end


class _Hashes(dict):
    """The hash of each word of one language, as Spark's ``xxhash64(lang, word)``; 0 for gaps and words that ``known`` rules out."""

    def __init__(self, lang: str, known: bytes):
        super().__init__({b".": 0})
        self.seed, self.known = xxhash.xxh64_intdigest(lang.encode(), 42), known

    def __missing__(self, word: bytes) -> int:
        if len(self) > HELD_WORDS:
            self.clear()
            self[b"."] = 0
        key = xxhash.xxh64_intdigest(word, self.seed)
        slot = key >> (64 - FILTER_BITS)
        found = key - (key >> 63 << 64) if self.known[slot >> 3] >> (slot & 7) & 1 else 0
        self[word] = found
        return found


def _passes(known: np.ndarray, keys: np.ndarray) -> np.ndarray:
    slot = keys >> np.uint64(64 - FILTER_BITS)
    return (known[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1


def _filter_table(groups: DataFrame, key: str) -> bytes:
    """A bit for each slot that a key falls into: a table of fixed size, whatever the number of groups."""
    slot = F.shiftrightunsigned(key, 64 - FILTER_BITS)
    bit = F.expr(f"shiftleft(1L, cast(shiftrightunsigned({key}, {64 - FILTER_BITS}) & 63 as int))")
    rows = groups.groupBy(F.shiftright(slot, 6).alias("at")).agg(F.bit_or(bit).alias("bits")).toArrow().to_pandas()
    known = np.zeros(1 << (FILTER_BITS - 6), np.uint64)
    known[rows["at"].to_numpy(np.int64)] = rows["bits"].to_numpy(np.int64).view(np.uint64)
    return zlib.compress(known, 1)


def _table(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint64)


def count_words(texts: DataFrame) -> DataFrame:
    """``lang``, ``word``, its hash ``key`` and ``f``, how often it occurs, for rows of ``lang`` and ``text`` (binary)."""

    def rows(seen: dict[str, Counter]) -> Iterator[pd.DataFrame]:
        for lang, counts in seen.items():
            del counts[b"."]
            if not counts:
                continue
            yield pd.DataFrame({"lang": lang, "word": [w.decode() for w in counts], "f": list(counts.values())})
        seen.clear()

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        seen: dict[str, Counter] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"], batch["text"]):
                own = seen.setdefault(lang, Counter())
                for words in _words(text):
                    own.update(words)
                if sum(map(len, seen.values())) > HELD_WORDS:
                    yield from rows(seen)
        yield from rows(seen)

    # Hashed after the shuffle, as the hash would take as much room there as the word.
    return texts.mapInPandas(count, "lang string, word string, f long").groupBy("lang", "word").agg(F.sum("f").alias("f")).select(
        "lang", "word", F.xxhash64("lang", "word").alias("key"), "f")


def occurrences(texts: DataFrame, known: bytes) -> DataFrame:
    """The relation of words in text order.

    Each row holds a stretch of ``words``; a phrase counts in the stretch that
    has its first word among its first ``own`` words."""
    shared = texts.sparkSession.sparkContext.broadcast(known)

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        table, langs = zlib.decompress(shared.value), {}
        for batch in batches:
            words, own, held = [], [], 0
            for lang, text in zip(batch["lang"], batch["text"]):
                if lang not in langs:
                    langs[lang] = _Hashes(lang, table)
                rest = np.zeros(0, np.int64)
                for block in _words(text):
                    rest = np.concatenate([rest, np.fromiter(map(langs[lang].__getitem__, block), np.int64, len(block))])
                    while len(rest) >= ROW_WORDS + LONGEST:
                        words.append(rest[: ROW_WORDS + LONGEST - 1])
                        own.append(ROW_WORDS)
                        rest = rest[ROW_WORDS:]
                        held += ROW_WORDS
                    if held > HANDED_WORDS:
                        yield pd.DataFrame({"words": words, "own": own})
                        words, own, held = [], [], 0
                if len(rest):
                    words.append(rest)
                    own.append(len(rest))
                    held += len(rest)
            if words:
                yield pd.DataFrame({"words": words, "own": own})

    return texts.mapInPandas(hashed, "words array<long>, own int")


def _mixed(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit numbers."""
    x = (x ^ (x >> np.uint64(33))) * np.uint64(0xFF51AFD7ED558CCD)
    return x ^ (x >> np.uint64(33))


def count_phrases(relation: DataFrame, length: int, frequent: list[bytes]) -> DataFrame:
    """``key`` and ``f`` of all phrases whose shorter parts may be frequent.

    Phrases are told apart by the upper half of their key, which is all that
    the filter tables use.  ``frequent`` has those tables of the phrases of 2,
    3, ... words.  If it has one for ``length`` too, only phrases that pass it
    are counted, by their words ``w1`` to ``w<length>`` in place of ``key``."""
    shared = relation.sparkSession.sparkContext.broadcast(frequent)
    names = [f"w{i + 1}" for i in range(length)] if len(frequent) == length - 1 else []

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        tables = [_table(t) for t in shared.value]
        for batch in batches:
            gap = np.zeros(1, np.int64)
            flat = np.concatenate([part for words in batch["words"] for part in (words, gap)]).view(np.uint64)
            sizes = batch["words"].map(len).to_numpy() + 1
            first = np.arange(len(flat)) - np.repeat(np.cumsum(sizes) - sizes, sizes) < np.repeat(batch["own"], sizes)
            key, there = flat, flat != 0
            for n in range(2, length + 1):
                # Phrases of n - 1 words joined with those that start one word later.
                there = there[:-1] & there[1:]
                key = _mixed(key[:-1]) + flat[n - 1 :]
                if n - 2 < len(tables):
                    there = there & _passes(tables[n - 2], key)
            there = there & first[: len(there)]
            if not names:
                found, n = np.unique((key[there] >> np.uint64(32)).astype(np.uint32), return_counts=True)
                yield pd.DataFrame({"half": found.view(np.int32), "f": n})
                continue
            at = np.flatnonzero(there)
            _, where, n = np.unique(key[at], return_index=True, return_counts=True)
            yield pd.DataFrame({w: flat[at[where] + i].view(np.int64) for i, w in enumerate(names)} | {"f": n})

    if names:
        schema = ", ".join(f"{c} long" for c in [*names, "f"])
        return relation.mapInPandas(count, schema).groupBy(*names).agg(F.sum("f").alias("f"))
    return relation.mapInPandas(count, "half int, f long").groupBy("half").agg(F.sum("f").alias("f")).select(
        F.shiftleft(F.col("half").cast("long"), 32).alias("key"), "f")


def _look_up(rows: DataFrame, table: DataFrame, key: str, how: str = "inner") -> DataFrame:
    """Join to a table that is unique on ``key``: broadcast if it has few rows, else with hot keys spread."""
    small = row_count_at_most(table, BROADCAST_MAX_ROWS)
    return lookup_join(rows, table, key, how, small=small, hot_from=rows.select(key))


def _scored(phrases: DataFrame, parts: DataFrame) -> DataFrame:
    """``phrases`` with the lowest ``score`` of all cuts in two, and the counts ``l`` and ``r`` of its parts."""
    side = lambda name: parts.select(F.col("words").alias(name), F.col("a").alias(name[0]))
    size = F.size("words")
    cuts = phrases.select("words", "a", F.explode(F.sequence(F.lit(1), size - 1)).alias("k")).select(
        "*", F.slice("words", F.lit(1), F.col("k")).alias("left"), F.slice("words", F.col("k") + 1, size - F.col("k")).alias("right"))
    counted = _look_up(_look_up(cuts, side("left"), "left"), side("right"), "right")
    # Decimals, as the product may pass 64 bits.
    score = F.expr("(cast(a as decimal(20, 0)) * 2000000) div cast(l + r as decimal(20, 0))")
    best = counted.groupBy("words", "a").agg(F.min(F.struct(score.alias("score"), "k", "l", "r")).alias("best"))
    return best.select("words", "a", "best.l", "best.r", "best.score")


def _not_absorbed(phrases: DataFrame, counts: DataFrame, percent: int) -> DataFrame:
    """``phrases`` without those of which a longer one holds at least ``percent`` of the occurrences."""
    size, spans = F.size("words"), []
    for width in range(2, LONGEST):
        for start in range(1, LONGEST - width + 2):
            spans.append(F.when((size > width) & (size >= start + width - 1), F.slice("words", start, width)))
    inner = counts.where(size > 2).select("a", F.explode(F.array_compact(F.array(*spans))).alias("words"))
    # Both sides meet in one aggregation; a phrase that no longer one holds has no ``inside``.
    both = phrases.select("words", "a", F.lit(None).cast("long").alias("inside")).union(
        inner.select("words", F.lit(None).cast("long"), "a"))
    found = both.groupBy("words").agg(F.max("a").alias("a"), F.max("inside").alias("inside")).where("a is not null")
    kept = found.where(F.coalesce(F.col("inside") * 100 < F.col("a") * percent, F.lit(True)))
    return materialize(kept.drop("inside"), "kept")


def phrases(docs: DataFrame, min_count: int = 30, absorbed_percent: int = 80, top: int = 2000, text: str = "text",
            lang: str = "lang") -> DataFrame:
    """The ``top`` phrases of two to four words of each language, those that keep together best first.

    A phrase is scored at its weakest cut in two: ``2,000,000 * a / (l + r)``,
    rounded down, from the occurrences of the phrase and of both parts.
    Phrases found at least ``min_count`` times count, unless a longer one holds
    ``absorbed_percent`` of their occurrences.  Returns ``lang``, ``rank``,
    ``phrase``, ``a``, ``l``, ``r``, ``n`` (words of the language) and ``score``.

    A null ``lang`` is ``und``; null and empty texts have no words; repeated
    rows count as often as they occur; an empty table gives an empty result."""
    small_batches(docs.sparkSession)
    texts = docs.select(F.coalesce(F.col(lang).cast("string"), F.lit("und")).alias("lang"),
                        F.col(text).cast("binary").alias("text")).where("length(text) > 0")
    words = materialize(count_words(texts), "words")
    known = words.where(F.col("f") >= min_count)
    relation = materialize(occurrences(texts, _filter_table(known, "key")), "occurrences")
    counts, tables = known.select(F.array("key").alias("words"), F.col("f").alias("a")), []
    longer = None
    for length in range(2, LONGEST + 1):
        # Counts by key alone find the groups that may be frequent; only those are counted with their words.
        tables.append(_filter_table(count_phrases(relation, length, tables).where(F.col("f") >= min_count), "key"))
        groups = materialize(count_phrases(relation, length, tables).where(F.col("f") >= min_count), f"phrases{length}")
        own = groups.select(F.array(*[f"w{i + 1}" for i in range(length)]).alias("words"), F.col("f").alias("a"))
        longer = own if longer is None else longer.union(own)
    # A word that only passed the filter by chance has no count of its own, and a phrase with it is too rare.
    scored = _scored(_not_absorbed(longer, longer, absorbed_percent), counts.union(longer))
    spelled = scored.select("*", F.posexplode("words").alias("at", "key"))
    spelled = _look_up(spelled, known.select("key", "lang", "word"), "key").groupBy("words", "lang", "a", "l", "r", "score").agg(
        F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("at", "word"))), lambda x: x["word"]), " ").alias("phrase"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    best = spelled.withColumn("rank", F.row_number().over(order).cast("long")).where(F.col("rank") <= top)
    total = words.groupBy("lang").agg(F.sum("f").alias("n"))
    return best.join(total, "lang").select("lang", "rank", "phrase", "a", "l", "r", "n", "score")
