"""Allow or block URLs: explicit rules first, then a path-template tree.

Every host gets a tree of path templates. Segments that vary (with digits, or
too rare among their siblings) become wildcards, so ``/de/448`` and ``/de/32``
are one template ``/de/*``. The explicit rules label part of the pages; the
share of blocked ones among a branch's labelled pages is its purity. Going down
the tree, a branch whose purity does not differ from its parent's beyond chance
is merged with it, any other gets its own, smoothed towards the parent's. Pages
without a rule are blocked if their template's purity is over one half. Only
column functions, joins and aggregations are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.common import lower_ascii, saved

DEPTH = 4  # segments told apart; deeper ones are one wildcard
LEAST_SHARE = 0.02  # of its parent's pages, for a segment to stay literal
PRIOR = 5.0  # labelled pages that a parent's purity weighs
CHANCE = 2.0  # standard errors within which branches count as alike


@dataclass(frozen=True)
class UrlRule:
    """Applies to a host, its subdomains, and paths that start with ``path``."""

    verdict: str
    host: str
    path: str

    def fits(self, host: Column, path: Column) -> Column:
        return ((host == self.host) | host.endswith(f".{self.host}")) & path.startswith(self.path)


def host_of(url: Column) -> Column:
    """What follows the first ``://`` up to a slash, question mark or hash, in lower case (A-Z)."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1))


def path_of(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def matching_rule(rules: list[UrlRule], host: Column, path: Column) -> Column:
    """The longest fitting rule as ``rule, verdict``, or null."""
    longest = sorted(rules, key=lambda r: len(r.host + r.path), reverse=True)
    return F.coalesce(
        F.lit(None).cast("struct<rule:string,verdict:string>"),
        *(
            F.when(r.fits(host, path), F.struct(F.lit(r.host + r.path).alias("rule"), F.lit(r.verdict).alias("verdict")))
            for r in longest
        ),
    )


def shape(path: Column) -> Column:
    """A path's segments, those with a digit as ``*``, those beyond DEPTH as one ``**``."""
    segments = F.filter(F.split(path, "/"), lambda s: s != "")
    first = F.transform(F.slice(segments, 1, DEPTH), lambda s: F.when(s.rlike("[0-9]"), "*").otherwise(s))
    return F.when(F.size(segments) > DEPTH, F.concat(first, F.array(F.lit("**")))).otherwise(first)


def templates(shapes: DataFrame) -> DataFrame:
    """Adds ``template`` to rows ``host, shape, pages, ...``: rare segments become wildcards, level by level.

    At most 1 / LEAST_SHARE segments stay literal under one parent, however many a host has.
    """
    current = shapes.withColumn("template", F.array().cast("array<string>"))
    for level in range(1, DEPTH + 2):
        segment = F.get("shape", F.lit(level - 1))
        placed = current.withColumn("segment", segment).checkpoint()
        parents = placed.groupBy("host", "template").agg(F.sum("pages").alias("all"))
        common = (
            placed.groupBy("host", "template", "segment")
            .agg(F.sum("pages").alias("n"))
            .join(parents, ["host", "template"])
            .filter((F.col("n") > 1) & (F.col("n") >= LEAST_SHARE * F.col("all")) & F.col("segment").isNotNull())
            .select("host", "template", "segment", F.lit(True).alias("literal"))
        )
        named = F.when(F.col("literal") | (F.col("segment") == "**"), F.col("segment")).otherwise("*")
        current = (
            placed.join(common, ["host", "template", "segment"], "left")
            .withColumn("template", F.when(F.col("segment").isNull(), F.col("template")).otherwise(F.concat("template", F.array(named))))
            .drop("segment", "literal")
        )
    return current.checkpoint()


def purities(found: DataFrame) -> DataFrame:
    """``host, template, purity`` for every template, from the whole tree's labels."""
    leaves = found.groupBy("host", "template").agg(F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked"))
    whole = leaves.agg(F.sum("labelled"), F.sum("blocked")).first()
    overall = (whole[1] or 0) / whole[0] if whole[0] else 0.0
    current = leaves.withColumn("purity", F.lit(overall)).checkpoint()
    for level in range(DEPTH + 2):
        branch = F.slice("template", 1, level) if level else F.array().cast("array<string>")
        placed = current.withColumn("branch", branch)
        sums = placed.groupBy("host", "branch").agg(
            F.sum("labelled").alias("n"), F.sum("blocked").alias("bad"), F.first("purity").alias("parent")
        )
        spread = F.sqrt(F.greatest(F.col("parent") * (1 - F.col("parent")), F.lit(0.01)) / F.greatest("n", F.lit(1)))
        differs = (F.col("n") > 0) & (F.abs(F.col("bad") / F.greatest("n", F.lit(1)) - F.col("parent")) > CHANCE * spread)
        own = (F.col("bad") + PRIOR * F.col("parent")) / (F.col("n") + PRIOR)
        branches = sums.select("host", "branch", F.when(differs, own).otherwise(F.col("parent")).alias("own"))
        current = placed.join(branches, ["host", "branch"]).select("host", "template", "labelled", "blocked", F.col("own").alias("purity")).checkpoint()
    return current.select("host", "template", "purity")


def judge_urls(pages: DataFrame, rules: list[UrlRule], key: str = "page_id", url: str = "url") -> DataFrame:
    """A verdict for every row: ``key, host, path, rule, verdict, template, purity``.

    ``rule`` is the deciding rule's host and path, or null where the template
    tree decided. Null URLs and URLs without ``://`` have an empty host and
    path and are judged by the tree like all others. Without any labelled page
    everything is allowed.
    """
    split = pages.select(F.col(key), host_of(F.col(url)).alias("host"), path_of(F.col(url)).alias("path"))
    known = saved(
        split.withColumn("found", matching_rule(rules, F.col("host"), F.col("path"))).select(
            key, "host", "path", "found.rule", "found.verdict", shape(F.col("path")).alias("shape")
        ),
        "page-urls",
    )
    shapes = known.groupBy("host", "shape").agg(
        F.count("*").alias("pages"),
        F.count("verdict").alias("labelled"),
        F.count_if(F.col("verdict") == "block").alias("blocked"),
    )
    found = templates(shapes)
    judged = found.select("host", "shape", "template").join(purities(found), ["host", "template"])
    by_tree = F.when(F.col("purity") > 0.5, "block").otherwise("allow")
    return known.join(judged, ["host", "shape"]).select(
        key, "host", "path", "rule", F.coalesce("verdict", by_tree).alias("verdict"), F.array_join("template", "/").alias("template"), "purity"
    )
