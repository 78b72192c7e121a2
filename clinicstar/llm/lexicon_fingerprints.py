"""Document fingerprints from randomised subsets of a lexicon (I-Match).

The lexicon holds the terms whose inverse document frequency lies in a band:
neither so common that every text has them nor so rare that they may be typing
errors.  It is divided at random into subsets, and a document has one hash for
each subset, made of its sorted distinct terms there.  A small edit changes few
terms and so leaves most hashes as they are.

Long texts would have terms of every subset replaced by any edit, so each text
uses subsets thinned to the number of its terms in the lexicon.  A fingerprint holds the hashes at two
neighbouring densities; texts with up to about twice as many can be compared.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import materialize
from .common import text_or_empty

SUBSETS = 32
# Hex digits of each subset's hash; zeros stand for a subset without terms.
DIGITS = 6
# The band: terms in at least MIN_DOCS documents and at most this share of all.
MIN_DOCS = 2
MAX_SHARE = 0.1
# Terms are known by this many bits of their hash.
TERM_BITS = 44
# Terms in more than this share of the documents are looked up where they are.  There are at most as many of them as
# a document has terms on average, divided by this share.
FREQUENT_SHARE = 0.001


def terms(text: Column) -> Column:
    """The distinct terms of a text, lower-cased runs of letters and digits, as hashes."""
    words = F.array_remove(F.split(F.lower(text), r"[^\p{L}\p{N}]+"), "")
    return F.array_distinct(F.transform(words, lambda w: F.shiftrightunsigned(F.xxhash64(w), 64 - TERM_BITS)))


def lexicon(docs: DataFrame, text: str = "text") -> DataFrame:
    """The terms of the corpus, counted over all documents, but for those in one document only.

    Returns ``term``, whether it is ``usable`` (within the band) and whether it is ``frequent``."""
    counts = materialize(docs.select(F.explode(terms(text_or_empty(text))).alias("term")).groupBy("term").agg(
        F.count("*").alias("docs")).where(F.col("docs") >= MIN_DOCS), "terms")
    n = docs.count()
    return counts.select("term", (F.col("docs") <= max(MIN_DOCS, int(MAX_SHARE * n))).alias("usable"),
                         (F.col("docs") > FREQUENT_SHARE * n).alias("frequent"))


def _level(n_terms: Column) -> Column:
    """How often the subsets are halved so that each holds about one of a text's terms or less."""
    return F.greatest(F.lit(0), F.floor(F.log2(F.greatest(n_terms, F.lit(1)) / SUBSETS)) + 1).cast("int")


def _digest(found: Column) -> Column:
    """The hash of a set of terms as hex digits: all zeros for an empty set, and for no other."""
    number = F.pmod(F.xxhash64(F.array_sort(found)), F.lit(16**DIGITS - 1)) + 1
    return F.when(F.size(found) > 0, F.lower(F.lpad(F.hex(number), DIGITS, "0"))).otherwise("0" * DIGITS)


def _numbered(part: int) -> Callable[[Column], Column]:
    return lambda term: term * 4 + part


def _usable_others(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The usable terms among the ``others`` of each ``row_id``, as the list ``seldom``.

    None of these terms is in so many texts that it overfills a task."""
    held = rows.select("row_id", F.explode("others").alias("number")).select(
        "row_id", F.expr("number div 4").alias("term"), (F.col("number") % 4).cast("int").alias("part"))
    found = held.join(known.where("usable and not frequent").select("term"), "term")
    # A text's rare terms come from many tasks.  They travel as plain numbers, as lists of one take several times the room.
    return found.select("row_id", (F.col("term") * 4 + F.col("part")).alias("number")).repartition("row_id").groupBy(
        "row_id").agg(F.collect_list("number").alias("seldom"))


def _with_print(found: DataFrame, held: Column, n_terms: Column, name: str) -> DataFrame:
    """``found`` with the fingerprint of a text in ``name``, null if no term is left in any subset.

    The text has ``n_terms`` usable terms; ``held`` may lack those that its density leaves out."""
    dense = found.withColumn("_held", held).withColumn("_level", _level(n_terms))
    at = f"filter({{}}, t -> ((t div {SUBSETS}) & (shiftleft(1L, _level + {{}}) - 1)) = 0)"
    dense = dense.withColumn("_own", F.expr(at.format("_held", 0))).withColumn("_thin", F.expr(at.format("_own", 1)))
    hashes = [_digest(F.expr(f"filter({c}, t -> t % {SUBSETS} = {i})")) for c in ("_own", "_thin") for i in range(SUBSETS)]
    level = F.lpad(F.col("_level").cast("string"), 2, "0")
    return dense.withColumn(name, F.when(F.size("_own") > 0, F.concat(level, F.lit(":"), *hashes))).drop(
        "_held", "_level", "_own", "_thin")


def fingerprints(texts: DataFrame, known: DataFrame, text: str = "text", revised: str | None = None) -> DataFrame:
    """``texts`` without the text, and with its ``fingerprint``.

    ``known`` is a lexicon.  ``revised`` may name a column with another version
    of each text; it is replaced by ``revised_fingerprint``, and terms that both
    versions hold are looked up once.  Equal texts have equal fingerprints, so
    repeated rows stay and are alike.  Null texts count as empty.  A text
    without terms of the lexicon has the hash of its whole text instead, so it
    is like equal texts only.  An empty table gives an empty result.  ``texts``
    may not have columns named like the results."""
    names = {text: "fingerprint"} | ({revised: "revised_fingerprint"} if revised else {})
    keep = [c for c in texts.columns if c not in names]
    if clash := set(keep) & set(names.values()):
        raise ValueError(f"columns named like results: {sorted(clash)}")
    split = texts.select(F.struct(F.lit(0).alias("_"), *keep).alias("row"), F.monotonically_increasing_id().alias("row_id"),
                         *[F.xxhash64(text_or_empty(c)).alias(f"{n}_hash") for c, n in names.items()],
                         terms(text_or_empty(text)).alias("a"), terms(text_or_empty(revised or text)).alias("b"))
    hashes = [f"{n}_hash" for n in names.values()]
    # Terms of both versions, of the first alone and of the second alone; a term and its part are one number.
    parts = [F.array_intersect("a", "b"), F.array_except("a", "b"), F.array_except("b", "a")] if revised else [F.col("a")]
    numbered = split.select("row", "row_id", *hashes, F.concat(
        *[F.transform(part, _numbered(i)) for i, part in enumerate(parts)]).alias("numbers"))
    # Frequent terms make up most of a text.  There are few different ones, so they are told apart where the text is.
    frequent = known.where("frequent").select("term", "usable").collect()
    chosen = "filter(numbers, t -> t div 4 {} ({}))"
    listed = lambda rows: ", ".join(["-1L", *[f"{r['term']}L" for r in rows]])  # no term is negative
    versions = list(zip(names.values(), (2, 1)))
    of_version = "filter({}, t -> t % 4 != {})"
    told = numbered.select(
        "row", "row_id", *hashes, F.expr(chosen.format("in", listed(r for r in frequent if r["usable"]))).alias("often"),
        F.expr(chosen.format("not in", listed(frequent))).alias("others")).withColumns(
        {f"{n}_often": F.size(F.expr(of_version.format("often", other))) for n, other in versions})
    # A text has at least its frequent terms, so what their number alone leaves out is left out in any case.
    least = _level(F.least(*[f"{n}_often" for n in names.values()]) if revised else F.col("fingerprint_often"))
    rows = materialize(told.withColumn("_least", least).withColumn("often", F.expr(
        f"filter(often, t -> ((t div {4 * SUBSETS}) & (shiftleft(1L, _least) - 1)) = 0)")).drop("_least"), "text_terms")
    prints = rows.drop("others").join(_usable_others(rows, known), "row_id", "left").withColumn(
        "seldom", F.coalesce("seldom", F.array().cast("array<bigint>"))).withColumn("found", F.concat("often", "seldom"))
    for name, other in versions:
        held = F.expr(f"transform({of_version.format('found', other)}, t -> t div 4)")
        n_terms = F.col(f"{name}_often") + F.size(F.expr(of_version.format("seldom", other)))
        prints = _with_print(prints, held, n_terms, name)
    alone = lambda n: F.concat(F.lit("text:"), F.lower(F.hex(f"{n}_hash")))
    return prints.select(
        *[F.col("row")[c].alias(c) for c in keep], *[F.coalesce(n, alone(n)).alias(n) for n in names.values()])


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprints are: the share of equal hashes among the subsets that either text has terms in."""
    width = SUBSETS * DIGITS
    levels = [F.try_to_number(F.substring(x, 1, 2), F.lit("99")).cast("int") for x in (a, b)]
    part = lambda x, second: F.substring(x, 4 + width * second, width)
    step = levels[1] - levels[0]
    ours = F.when(step == 1, part(a, 1)).otherwise(part(a, 0))
    theirs = F.when(step == -1, part(b, 1)).otherwise(part(b, 0))
    empty = "0" * DIGITS
    slots = F.transform(F.sequence(F.lit(0), F.lit(SUBSETS - 1)), lambda i: F.struct(
        F.substring(ours, i * DIGITS + 1, F.lit(DIGITS)).alias("x"),
        F.substring(theirs, i * DIGITS + 1, F.lit(DIGITS)).alias("y")))
    used = F.size(F.filter(slots, lambda s: (s["x"] != empty) | (s["y"] != empty)))
    same = F.size(F.filter(slots, lambda s: (s["x"] == s["y"]) & (s["x"] != empty)))
    return (F.when(a == b, 1.0).when(F.abs(step) <= 1, F.coalesce(F.try_divide(same, used), F.lit(0.0)))
            .otherwise(0.0).cast("double"))
