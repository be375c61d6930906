"""Allow or block web pages by URL rules, and by trust spread over links between hosts."""

from __future__ import annotations

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from grantgraph.session import cut_lineage

ALLOW, BLOCK = "allow", "block"
URL_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
LINKS = r"""(?i)<a\s[^>]*?href\s*=\s*["']([a-z][a-z0-9+.-]*://[^"']*)"""


def url_host(url: Column) -> Column:
    """From after the first ``://`` up to ``/``, ``?`` or ``#``, A-Z lower-cased; empty without ``://``."""
    host = F.coalesce(F.regexp_extract(url, URL_PARTS, 1), F.lit(""))
    return F.translate(host, ascii_uppercase, ascii_lowercase)


def url_path(url: Column) -> Column:
    """From the host's end up to ``?`` or ``#``; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, URL_PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str]], value: int) -> Column:
    """The longest rule that fits (``value`` 0) or its verdict (1), else NULL.

    A rule is a host and the start of a path, as ``example.org/en/``, with a verdict. It fits
    the host and its subdomains. The rules are a short hand-kept list, held in the plan.
    """
    found = F.lit(None).cast("string")
    for rule in sorted(rules, key=lambda x: len(x[0])):
        name, slash, start = rule[0].partition("/")
        fits = ((host == name) | host.endswith("." + name)) & path.startswith(slash + start)
        found = F.when(fits, F.lit(rule[value])).otherwise(found)
    return found


def host_links(pages: DataFrame, url: str = "url", html: str = "html") -> DataFrame:
    """Count the absolute links from each host to each other one: source, target, links."""
    target = F.explode(F.regexp_extract_all(F.col(html), F.lit(LINKS), F.lit(1)))
    return (
        pages.select(url_host(F.col(url)).alias("source"), target.alias("target"))
        .select("source", url_host(F.col("target")).alias("target"))
        .where("source <> '' and target <> '' and source <> target")
        .groupBy("source", "target")
        .agg(F.count("*").alias("links"))
    )


def spread_trust(links: DataFrame, seeds: DataFrame, follow: float = 0.85, rounds: int = 12) -> DataFrame:
    """Personalised PageRank of trust along links, and of distrust against them.

    ``seeds`` has host, kind (allow or block) and weight. Trust flows from a host to those that
    it links to, distrust from a host to those that link to it; each round passes on ``follow``
    of a score in proportion to the link counts and refills the seeds with the rest. Scores of
    one kind sum to 1 at most. Returns host, kind, score.
    """
    total = seeds.groupBy("kind").agg(F.sum("weight").alias("total"))
    seeds = cut_lineage(
        seeds.groupBy("host", "kind").agg(F.sum("weight").alias("weight")).join(total, "kind")
        .select("host", "kind", (F.col("weight") / F.col("total")).alias("score"))
    )
    flows = links.select("source", "target", "links", F.lit(ALLOW).alias("kind")).unionByName(
        links.select(F.col("target").alias("source"), F.col("source").alias("target"), "links", F.lit(BLOCK).alias("kind"))
    )
    out = flows.groupBy("source", "kind").agg(F.sum("links").alias("out"))
    flows = cut_lineage(
        flows.join(out, ["source", "kind"]).select(
            F.col("source").alias("host"), "kind", "target", (F.col("links") / F.col("out")).alias("share")
        )
    )
    scores = seeds
    for done in range(1, rounds + 1):
        passed = scores.join(flows, ["host", "kind"]).select(
            F.col("target").alias("host"), "kind", (F.col("score") * F.col("share") * follow).alias("score")
        )
        refill = seeds.withColumn("score", F.col("score") * (1 - follow))
        scores = passed.unionByName(refill).groupBy("host", "kind").agg(F.sum("score").alias("score"))
        if done % 4 == 0:
            scores = cut_lineage(scores)
    return scores


def judge_pages(
    pages: DataFrame, rules: Sequence[tuple[str, str]], distrust: float = 1.0,
    id: str = "page_id", url: str = "url", html: str = "html",
) -> DataFrame:
    """Give every page a verdict: its longest URL rule's, else its host's.

    The hosts of pages that rules allow or block are the seeds, weighted by how many such pages
    they have. A host is blocked if its distrust exceeds ``distrust`` times its trust; a host
    that no score reaches is allowed. Returns ``id``, host, path, rule (NULL if none fits),
    verdict, trust and distrust. A NULL url, or one without ``://``, has an empty host and path
    and is allowed. Repeated rows are judged each.
    """
    found = pages.select(F.col(id).alias("id"), url_host(F.col(url)).alias("host"), url_path(F.col(url)).alias("path"))
    host, path = F.col("host"), F.col("path")
    found = found.select(
        "id", "host", "path", matching_rule(host, path, rules, 0).alias("rule"), matching_rule(host, path, rules, 1).alias("given")
    )
    seeds = found.where("given is not null").groupBy("host", F.col("given").alias("kind")).agg(F.count("*").alias("weight"))
    scores = spread_trust(host_links(pages, url, html), seeds)
    scores = scores.groupBy("host").agg(
        F.coalesce(F.sum(F.when(F.col("kind") == ALLOW, F.col("score"))), F.lit(0.0)).alias("trust"),
        F.coalesce(F.sum(F.when(F.col("kind") == BLOCK, F.col("score"))), F.lit(0.0)).alias("distrust"),
    )
    method = F.when(F.col("distrust") > distrust * F.col("trust"), BLOCK).otherwise(ALLOW)
    return found.join(scores, "host", "left").select(
        F.col("id").alias(id), "host", "path", "rule", F.coalesce("given", method).alias("verdict"),
        F.coalesce("trust", F.lit(0.0)).alias("trust"), F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
    )
