"""URL filtering by rules and by trust that spreads over links between hosts.

Rules allow or block a host with its subdomains, or a part of it.  Hosts that
no rule covers are judged by the company they keep: trust flows from hosts
with allowed pages to the hosts they link to (personalised PageRank), and
distrust flows from hosts with blocked pages back to the hosts that link to
them.  A host with more distrust than trust is blocked.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.joins import lookup_join
from ..session import materialize
from .common import join_ids

# Share of a host's score that its links pass on.
DAMPING = 0.85
# The scores are final when a round moves less than this much of them.  Each round moves at most the share
# ``DAMPING`` of what the last one moved, so that takes at most 76 rounds, and scores reach as many links far.
TOLERANCE = 1e-5
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class Rule:
    """A hand-written rule for a host, all its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    allow: bool

    @property
    def name(self) -> str:
        return self.host + self.path


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    """What follows the host up to a question mark or hash; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _first_fit(rules: list[Rule], host: Column, path: Column) -> Column:
    """The number of the longest rule that fits, else null; ``rules`` are sorted by length."""
    found = F.lit(None).cast("int")
    for number, rule in reversed(list(enumerate(rules))):
        fits = ((host == rule.host) | host.endswith("." + rule.host)) & path.startswith(rule.path)
        found = F.when(fits, F.lit(number)).otherwise(found)
    return found


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """``source``, ``target``, ``n``: how many pages of one host link to another."""
    links = F.array_distinct(F.transform(
        F.regexp_extract_all(F.col(html), F.lit(r"""(?i)\bhref\s*=\s*["']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^"'\s>]+)"""), F.lit(1)),
        lambda link: host_of(F.when(link.startswith("//"), F.concat(F.lit("http:"), link)).otherwise(link))))
    return (pages.select(host_of(F.col(url)).alias("source"), F.explode(links).alias("target"))
            .where("source != '' and target != '' and source != target")
            .groupBy("source", "target").agg(F.count("*").alias("n")))


def host_scores(links: DataFrame, seeds: DataFrame) -> DataFrame:
    """``host``, ``trust``, ``distrust`` of all hosts that either reaches.

    ``seeds`` has ``host``, ``trusted`` and ``blocked``, the weight of each.
    Both flows run in one loop, keyed by flow and host; each round sums partly
    before the shuffle, so a host that everyone links to is no hot key."""
    flows = links.select(F.lit("trust").alias("flow"), F.col("source").alias("host"), "target", "n").union(
        links.select(F.lit("distrust"), "target", "source", "n"))
    out = flows.groupBy("flow", "host").agg(F.sum("n").alias("total"))
    edges = materialize(flows.join(out, ["flow", "host"]).select("flow", "host", "target", (F.col("n") / F.col("total"))
                                                                 .alias("share")), "host_edges")
    start = seeds.select("host", F.explode(F.create_map(
        F.lit("trust"), F.col("trusted").cast("double"), F.lit("distrust"), F.col("blocked").cast("double")))
        .alias("flow", "seed")).where("seed > 0")
    totals = start.groupBy("flow").agg(F.sum("seed").alias("all"))
    base = materialize(start.join(F.broadcast(totals), "flow").select(
        "flow", "host", ((1 - DAMPING) * F.col("seed") / F.col("all")).alias("score")), "host_seeds")
    scores, moved = base, 1.0
    while moved >= TOLERANCE:
        # Few hosts are broadcast, so that the links of a host that everyone links to stay spread.
        passed = join_ids(edges, scores, ["flow", "host"]).select(
            "flow", F.col("target").alias("host"), (DAMPING * F.col("score") * F.col("share")).alias("score"))
        after = materialize(base.union(passed).groupBy("flow", "host").agg(F.sum("score").alias("score")), "host_scores")
        # Scores only grow from round to round, so their sum tells how much moved.
        moved = (after.agg(F.sum("score")).first()[0] or 0.0) - (scores.agg(F.sum("score")).first()[0] or 0.0)
        scores = after
    one = lambda flow: F.sum(F.when(F.col("flow") == flow, F.col("score")).otherwise(0.0)).alias(flow)
    return scores.groupBy("host").agg(one("trust"), one("distrust"))


def judge_urls(pages: DataFrame, rules: list[Rule], page_id: str = "page_id", url: str = "url",
               html: str = "html") -> DataFrame:
    """A verdict for every page.

    Returns ``page_id``, ``host``, ``path``, ``rule`` (the longest that fits,
    else null), ``verdict`` (allow or block), ``trust`` and ``distrust``.
    Hosts that no link connects to a judged page, and pages without a usable
    address, are allowed unless a rule blocks them."""
    rules = sorted(rules, key=lambda r: (-len(r.name), r.name))
    judged = pages.select(F.col(page_id).alias("page_id"), host_of(F.col(url)).alias("host"),
                          path_of(F.col(url)).alias("path")).withColumn(
        "fit", _first_fit(rules, F.col("host"), F.col("path")))
    names = F.array(*[F.lit(r.name) for r in rules]) if rules else F.array(F.lit(""))
    allows = F.array(*[F.lit(r.allow) for r in rules]) if rules else F.array(F.lit(True))
    judged = judged.withColumn("allowed", F.get(allows, F.col("fit")))
    seeds = judged.where("host != '' and fit is not null").groupBy("host").agg(
        F.count_if("allowed").alias("trusted"), F.count_if(~F.col("allowed")).alias("blocked"))
    scores = host_scores(host_links(pages, url, html), seeds)
    found = lookup_join(judged, scores, "host", "left", hot_from=judged.select("host")).fillna(0.0, ["trust", "distrust"])
    allowed = F.coalesce("allowed", F.col("distrust") <= F.col("trust"))
    return found.select("page_id", "host", "path", F.get(names, F.col("fit")).alias("rule"),
                        F.when(allowed, "allow").otherwise("block").alias("verdict"), "trust", "distrust")
