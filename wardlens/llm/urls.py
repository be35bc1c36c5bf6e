"""URL filter: rules decide what they cover, a path-template tree decides the rest.

The tree has a node per host and path prefix. Variable segments of a path
become wildcards: numbers by their form, other segments where they are one of
many among their siblings. Each node collects how many of its URLs the rules
block or allow. Siblings whose shares do not differ significantly are merged
and speak for each other. A template is rejected if its share of blocked URLs,
smoothed towards that of the folders above it, is high. Only labels of its own
host count: what a path holds on one host says nothing about another. The host
as a whole is too little evidence to reject a folder that has no labels.

Only DataFrame functions are used. URLs are counted per template first, so all
later steps work on counts. Each level of the tree reads the one above it
several times and is therefore kept in the checkpoint folder.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardlens.llm.words import ascii_lower

#: Path segments that the tree tells apart; what follows counts as one more segment.
DEPTH = 4
#: A segment stays literal if it has at least this share of its parent's URLs.
LEAST_SHARE = 0.01
#: Among more siblings than this, it must also have this many times their mean number of URLs.
FEW_SIBLINGS = 20
STANDS_OUT = 3.0
#: Branches merge if their shares of blocked URLs differ by fewer standard errors.
SIMILAR_ERRORS = 2.0
#: How far the prior of a node moves from one half towards the share of its host or of the folder above it.
HOST_TRUST, FOLDER_TRUST = 0.5, 0.8
#: Weight of the prior, in URLs, and the smoothed share from which a template is rejected.
PRIOR_WEIGHT = 5.0
REJECT_SHARE = 0.8


@dataclass(frozen=True)
class Rule:
    """``text`` is a host with a path prefix, such as ``example.com/en/``."""

    text: str
    verdict: str

    def fits(self, host: Column, path: Column) -> Column:
        name, slash, rest = self.text.partition("/")
        return ((host == name) | host.endswith("." + name)) & path.startswith(slash + rest)


RULES = (
    Rule("com/", "allow"),
    Rule("example.com/en/", "block"),
    Rule("www.example.com/en/", "allow"),
    Rule("net/es/", "block"),
    Rule("net/fr/", "block"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty without a ``://``."""
    mark = F.locate("://", url)
    rest = F.when(mark > 0, F.substring(url, mark + 3, F.length(url))).otherwise(F.lit(""))
    return ascii_lower(F.regexp_extract(rest, r"^([^/?#]*)", 1)), F.regexp_extract(rest, r"^[^/?#]*([^?#]*)", 1)


def longest_rule(rules: Sequence[Rule], host: Column, path: Column) -> Column:
    """Struct of text and verdict of the longest rule that fits, else null."""
    found = F.lit(None).cast("struct<text:string,verdict:string>")
    for r in sorted(rules, key=lambda r: len(r.text)):
        found = F.when(r.fits(host, path), F.struct(F.lit(r.text).alias("text"), F.lit(r.verdict).alias("verdict"))).otherwise(found)
    return found


def segments(path: Column) -> Column:
    """The first segments of a path with digits generalised, the last one for all that follows."""
    parts = F.split(F.regexp_replace(path, "^/", ""), "/")
    forms = F.transform(parts, lambda s: F.when(s.rlike("[0-9]"), F.lit("*")).otherwise(s))
    rest = F.when(F.size(forms) > DEPTH, F.array(F.lit("**"))).otherwise(F.array().cast("array<string>"))
    return F.concat(F.slice(forms, 1, DEPTH), rest)


def generalise(counts: DataFrame) -> DataFrame:
    """Turn segments that are one of many under their parent into wildcards, level by level.

    ``counts`` has host, raw (segments) and n. Adds ``template``, the segments
    joined by slashes, and ``nodes``, the templates from the host's root down to it.
    """
    out = counts.withColumn("template", F.lit("")).withColumn("nodes", F.array("template"))
    for level in range(DEPTH):
        child = F.get("raw", F.lit(level))
        seen = out.filter(child.isNotNull()).groupBy("host", "template", child.alias("child")).agg(F.sum("n").alias("own"))
        parent = seen.groupBy("host", "template").agg(F.sum("own").alias("all"), F.count("*").alias("siblings"))
        kept = (
            seen.join(parent, ["host", "template"])
            .filter(F.col("own") >= LEAST_SHARE * F.col("all"))
            .filter((F.col("siblings") <= FEW_SIBLINGS) | (F.col("own") * F.col("siblings") >= STANDS_OUT * F.col("all")))
            .select("host", "template", "child", F.lit(True).alias("literal"))
        )
        named = F.when(child.isNull(), F.lit("")).when(F.col("literal"), F.concat(F.lit("/"), child)).otherwise("/*")
        out = (
            out.withColumn("child", child)
            .join(kept, ["host", "template", "child"], "left")
            .withColumn("template", F.concat("template", named))
            .select(*counts.columns, "template", F.array_union("nodes", F.array("template")).alias("nodes"))
            .checkpoint()
        )
    return out


def merge_similar(nodes: DataFrame) -> DataFrame:
    """Pool the labels of siblings that do not differ significantly from the rest of their siblings.

    ``nodes`` has host, parent, node, labelled and blocked. Adds ``pool_labelled``
    and ``pool_blocked``: the labels of all merged siblings for a merged node, its
    own for one that stands apart or has no labels.
    """
    family = nodes.groupBy("host", "parent").agg(F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked"))
    out = nodes.join(family, ["host", "parent"])
    others = F.col("all_labelled") - F.col("labelled")
    share = F.try_divide(F.col("blocked"), F.col("labelled"))
    rest = F.try_divide(F.col("all_blocked") - F.col("blocked"), others)
    pooled = (F.col("all_blocked") + 1) / (F.col("all_labelled") + 2)
    error = F.sqrt(pooled * (1 - pooled) * (F.try_divide(F.lit(1.0), F.col("labelled")) + F.try_divide(F.lit(1.0), others)))
    similar = F.coalesce(F.abs(share - rest) < SIMILAR_ERRORS * error, F.lit(False))
    out = out.withColumn("group", F.when(similar, F.lit("")).otherwise(F.col("node")))
    pools = out.groupBy("host", "parent", "group").agg(F.sum("labelled").alias("pool_labelled"), F.sum("blocked").alias("pool_blocked"))
    return out.join(pools, ["host", "parent", "group"]).select(*nodes.columns, "pool_labelled", "pool_blocked")


def smoothed_share(path: Column) -> Column:
    """Share of blocked URLs at the end of ``path``, the nodes from the host's root down, each smoothed towards the one above."""

    def descend(above: Column, node: Column) -> Column:
        trust = F.when(node["level"] == 0, 0.0).when(node["level"] == 1, HOST_TRUST).otherwise(FOLDER_TRUST)
        prior = 0.5 + trust * (above - 0.5)
        return (node["pool_blocked"] + PRIOR_WEIGHT * prior) / (node["pool_labelled"] + PRIOR_WEIGHT)

    return F.aggregate(path, F.lit(0.5).cast("double"), descend)


def judge_templates(counts: DataFrame) -> DataFrame:
    """``purity`` per host and raw segments: the smoothed share of blocked URLs of its template.

    ``counts`` has host, raw, n, labelled and blocked. Only labels of the
    template's own host are used.
    """
    named = generalise(counts.checkpoint())
    labels = [F.sum("labelled").alias("labelled"), F.sum("blocked").alias("blocked")]
    templates = named.groupBy("host", "template", "nodes").agg(*labels)
    steps = templates.select("host", "template", "nodes", "labelled", "blocked", F.posexplode("nodes").alias("level", "node"))
    # The root has no parent; no node is called ":".
    steps = steps.withColumn("parent", F.when(F.col("level") > 0, F.get("nodes", F.col("level") - 1)).otherwise(":"))
    merged = merge_similar(steps.groupBy("host", "parent", "node").agg(*labels)).drop("labelled", "blocked")
    path = F.array_sort(F.collect_list(F.struct("level", "pool_labelled", "pool_blocked")))
    judged = steps.join(merged, ["host", "parent", "node"]).groupBy("host", "template").agg(smoothed_share(path).alias("purity"))
    return named.join(judged, ["host", "template"]).select("host", "raw", "template", "purity")


def judge_urls(pages: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Host, path, deciding rule and verdict of every page.

    ``pages`` has page_id and url. The longest rule that fits decides; without
    one, ``rule`` is null and the page's template decides. Null URLs have an
    empty host and path. Further columns: template, purity.
    """
    host, path = host_and_path(F.coalesce("url", F.lit("")))
    parsed = pages.select("page_id", host.alias("host"), path.alias("path"))
    parsed = parsed.withColumn("found", longest_rule(rules, F.col("host"), F.col("path"))).withColumn("raw", segments(F.col("path")))
    known, blocked = F.col("found").isNotNull(), F.col("found.verdict") == "block"
    counts = parsed.groupBy("host", "raw").agg(
        F.count("*").alias("n"), F.count_if(known).alias("labelled"), F.count_if(known & blocked).alias("blocked")
    )
    by_method = F.when(F.col("purity") >= REJECT_SHARE, "block").otherwise("allow")
    return parsed.join(judge_templates(counts), ["host", "raw"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("found.text").alias("rule"),
        F.coalesce("found.verdict", by_method).alias("verdict"),
        "template",
        "purity",
    )
