"""Judge URLs by the path templates of their host.

The paths of each host form a tree.  Segments that vary become wildcards, so a
template such as ``/news/*`` stands for all that match it.  Branches whose
share of blocked URLs does not differ from the rest of their parent's are
merged with it; what remains is blocked if its smoothed share is high.

URLs that a rule decides are the labelled ones; the others get the verdict of
their template.
"""

from __future__ import annotations

from itertools import count
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .staging import stage
from .text import let

# URLs that a segment needs to stay literal on its own account.
LEAST_URLS = 5
# Standard errors by which a branch must differ from its parent to stand alone.
DIFFERENT = 2.0
# Weight of the parent's share, in URLs, and the share from which a template is blocked.
PRIOR, BLOCKED_SHARE = 5.0, 0.5


class Rule(NamedTuple):
    """Decides the URLs of a host and its subdomains whose path starts with ``path``."""

    verdict: str
    host: str
    path: str


def judge(
    pages: DataFrame, rules: tuple[Rule, ...], *, id_column: str = "page_id", url_column: str = "url"
) -> DataFrame:
    """Return ``(page_id, host, path, rule, verdict, template, blocked_share)`` for every row.

    The longest rule that fits decides; ``rule`` is null if none does.  URLs
    without ``://`` have an empty host and path.  Templates without any
    labelled URL take the share that their paths have over all hosts; without
    any label there either, they are allowed.  Repeated
    and null ids are judged row by row.
    """
    split = _located(pages.select(F.col(id_column).alias("page_id"), F.coalesce(F.col(url_column), F.lit("")).alias("url")))
    urls = split.withColumn("rule", _rule(rules)).withColumn(
        "blocked", F.when(F.col("rule").isNotNull(), F.col("rule.verdict") == "block").cast("int")
    ).withColumn("segments", _segments(F.col("path")))
    paths = stage(
        urls.groupBy("host", "segments").agg(
            F.count("*").alias("urls"), F.count("blocked").alias("labelled"), F.coalesce(F.sum("blocked"), F.lit(0)).alias("blocked")
        ),
        "paths",
    )
    everywhere = paths.groupBy("segments").agg(*(F.sum(name).alias(name) for name in ("urls", "labelled", "blocked")))
    common = _judged(everywhere.withColumn("host", F.lit("")), apart=False).select("segments", F.col("share").alias("common"))
    judged = stage(
        _judged(paths, apart=True).join(common, "segments").select(
            "host", "segments", F.concat(F.lit("/"), F.array_join("nodes", "/")).alias("template"),
            F.coalesce("share", "common").alias("blocked_share"),
        ),
        "judged-paths",
    )
    method = F.when(F.col("blocked_share") >= BLOCKED_SHARE, "block").otherwise("allow")
    return urls.join(judged, ["host", "segments"]).select(
        "page_id", "host", "path", F.concat("rule.host", "rule.path").alias("rule"),
        F.coalesce("rule.verdict", method).alias("verdict"), "template", "blocked_share",
    )


def _located(urls: DataFrame) -> DataFrame:
    """Host, lower-cased in A-Z, and path of each URL."""
    after = F.regexp_extract("url", r"(?s)^.*?://(.*)$", 1)
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return urls.withColumn("rest", after).select(
        "page_id",
        F.translate(F.regexp_extract("rest", r"^[^/?#]*", 0), upper, upper.lower()).alias("host"),
        F.regexp_extract("rest", r"^[^/?#]*([^?#]*)", 1).alias("path"),
    )


def _rule(rules: tuple[Rule, ...]) -> Column:
    """The longest rule that fits, as ``(host, path, verdict)``."""
    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    fits = lambda rule: (
        (F.col("host") == rule.host) | F.col("host").endswith(f".{rule.host}")
    ) & F.col("path").startswith(rule.path)
    of = lambda rule: F.struct(*(F.lit(getattr(rule, name)).alias(name) for name in ("host", "path", "verdict")))
    return F.coalesce(*(F.when(fits(rule), of(rule)) for rule in longest_first), F.lit(None))


def _segments(path: Column) -> Column:
    """The segments of a path, without empty ones."""
    return F.filter(F.split(path, "/"), lambda segment: segment != "")


def _templates(paths: DataFrame, apart: bool) -> DataFrame:
    """``paths`` with ``nodes``, each segment as it is or ``*``, from the root down.

    On one host, rules label whole sections, so what they label says nothing of
    a section beside it: with ``apart``, named branches without labels are never
    merged with labelled ones.  Over all hosts, rare ones are.
    """
    paths = stage(paths.withColumn("nodes", F.array().cast("array<string>")), "templates")
    for depth in count():
        segment = F.get("segments", F.lit(depth))
        children = stage(
            paths.filter(segment.isNotNull()).groupBy("host", "nodes", segment.alias("segment")).agg(
                *(F.sum(name).alias(name) for name in ("urls", "labelled", "blocked"))
            ),
            "branches",
        )
        if children.isEmpty():
            return paths
        parents = children.groupBy("host", "nodes").agg(
            F.sum("labelled").alias("all_labelled"), F.sum("blocked").alias("all_blocked")
        )
        named = ~F.col("segment").rlike("^[0-9]+([.][a-z]+)?$")
        alone = F.when(F.col("labelled") > 0, (F.col("labelled") >= LEAST_URLS) & _differs()).otherwise(
            (F.col("urls") >= LEAST_URLS) | (F.lit(apart) & (F.col("all_labelled") > 0))
        )
        literal = stage(
            children.join(stage(parents, "parents"), ["host", "nodes"]).filter(named & alone)
            .select("host", "nodes", "segment", F.lit(True).alias("literal")),
            "literal-branches",
        )
        node = F.when(F.col("segment").isNull(), F.lit(None)).when(F.col("literal"), F.col("segment")).otherwise("*")
        paths = stage(
            paths.withColumn("segment", segment).join(literal, ["host", "nodes", "segment"], "left")
            .withColumn("nodes", F.array_compact(F.concat("nodes", F.array(node)))).drop("segment", "literal"),
            "templates",
        )


def _differs() -> Column:
    """Whether a labelled branch's share of blocked URLs is unlike its siblings'."""
    others = F.col("all_labelled") - F.col("labelled")
    share = let(
        (F.col("all_blocked") + 0.5) / (F.col("all_labelled") + 1.0),
        lambda p: F.sqrt(p * (1 - p) * (1 / F.greatest("labelled", F.lit(1)) + 1 / F.greatest(others, F.lit(1)))),
    )
    gap = F.abs(
        F.col("blocked") / F.greatest("labelled", F.lit(1)) - (F.col("all_blocked") - F.col("blocked")) / F.greatest(others, F.lit(1))
    )
    return gap > DIFFERENT * share


def _judged(paths: DataFrame, apart: bool) -> DataFrame:
    """``(host, segments, nodes, share)``; ``share`` is null for templates without labels.

    The blocked share of a template is drawn towards its host's.
    """
    templates = _templates(paths, apart)
    total = [F.sum(name).alias(name) for name in ("labelled", "blocked")]
    hosts = stage(
        templates.groupBy("host").agg(*total).filter("labelled > 0").select("host", (F.col("blocked") / F.col("labelled")).alias("usual")),
        "host-shares",
    )
    shares = stage(
        templates.groupBy("host", "nodes").agg(*total).filter("labelled > 0").join(hosts, "host").select(
            "host", "nodes", ((F.col("blocked") + PRIOR * F.col("usual")) / (F.col("labelled") + PRIOR)).alias("share")
        ),
        "template-shares",
    )
    return templates.select("host", "segments", "nodes").join(shares, ["host", "nodes"], "left")
