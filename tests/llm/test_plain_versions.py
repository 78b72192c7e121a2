"""Fingerprints and shards of made-up texts against plain versions."""

import math
import random
from collections import Counter

import regex
import xxhash
from pyspark.sql import functions as F

from clinicstar.llm import lexicon_fingerprints, sharding

SUBSETS, DIGITS = 32, 6


def _terms(text: str) -> set[int]:
    return {xxhash.xxh64_intdigest(w, 42) >> 20 for w in regex.split(r"[^\p{L}\p{N}]+", text.lower()) if w}


def _digest(terms: list[int]) -> str:
    number = 42
    for term in sorted(terms):
        number = xxhash.xxh64_intdigest(term.to_bytes(8, "little"), number)
    return f"{(number - (number >> 63 << 64)) % (16**DIGITS - 1) + 1:0{DIGITS}x}" if terms else "0" * DIGITS


def _fingerprint(text: str, known: set[int]) -> str:
    usable = _terms(text) & known
    level = max(0, math.floor(math.log2(max(len(usable), 1) / SUBSETS)) + 1)
    at = lambda halvings: [t for t in usable if t // SUBSETS % 2**halvings == 0]
    if not at(level):
        return f"text:{xxhash.xxh64_intdigest(text, 42):x}"
    rows = ["".join(_digest([t for t in at(n) if t % SUBSETS == i]) for i in range(SUBSETS)) for n in (level, level + 1)]
    return f"{level:02d}:{''.join(rows)}"


def test_fingerprints_equal_a_plain_version(spark):
    rng = random.Random(3)
    words = [f"word{i}" for i in range(900)] + ["Élan", "naïve", "7up", "各"]
    texts = ["", "!?", "the only one"] + [
        " The, ".join(rng.choices(words, k=size)) for size in [3, 20, 60, 150, 400] for _ in range(12)]
    texts += texts[5:8]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    seen = Counter(t for text in texts for t in _terms(text))
    known = {t for t, n in seen.items() if 2 <= n <= max(2, int(0.1 * len(texts)))}
    lexicon = lexicon_fingerprints.lexicon(docs)
    assert {r["term"] for r in lexicon.where("usable").collect()} == known
    got = {r["doc_id"]: r["fingerprint"] for r in lexicon_fingerprints.fingerprints(docs, lexicon).collect()}
    assert got == {i: _fingerprint(t, known) for i, t in enumerate(texts)}
    # Terms are found alike whether they are looked up by broadcast or by shuffle.
    some = lexicon.withColumn("frequent", F.col("term") % 3 == 0)
    revised = [" ".join(t.split()[: -len(t.split()) // 3]) + " " + texts[i - 1][:50] for i, t in enumerate(texts)]
    both = spark.createDataFrame([(i, t, revised[i]) for i, t in enumerate(texts)], "doc_id long, text string, other string")
    for r in lexicon_fingerprints.fingerprints(both, some, revised="other").collect():
        assert r["fingerprint"] == got[r["doc_id"]]
        assert r["revised_fingerprint"] == _fingerprint(revised[r["doc_id"]], known)


def test_rare_terms_are_listed_after_their_shuffle(spark):
    docs = spark.createDataFrame([(i, f"one{i % 9} two{i % 7}") for i in range(60)], "doc_id long, text string")
    prints = lexicon_fingerprints.fingerprints(docs, lexicon_fingerprints.lexicon(docs))
    steps = [line.lstrip(" :+-") for line in prints._jdf.queryExecution().executedPlan().toString().splitlines()]
    below = [steps[i + 1].split(" ")[0] for i, step in enumerate(steps) if "partial_collect_list" in step]
    # Frequent terms stay where their text is, so only rare ones are listed anew.
    assert [step == "Exchange" for step in below] == [True]


def test_shards_are_even_and_keep_copies_together(spark):
    rng = random.Random(4)
    texts = ["".join(rng.choices("abc ", k=rng.randint(0, 60))) + str(i) for i in range(3000)]
    texts += texts[:300]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = sharding.assign_shards(docs, 4).collect()
    sizes, homes = Counter(), {}
    for r in rows:
        sizes[r["shard"]] += r["size"]
        homes.setdefault(texts[r["doc_id"]], set()).add(r["shard"])
    assert set(sizes) == {0, 1, 2, 3} and max(sizes.values()) - min(sizes.values()) < 4 * 65
    assert all(len(shards) == 1 for shards in homes.values())
