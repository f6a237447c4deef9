"""Allowing and blocking web pages by host, from a few listed rules.

A rule decides the pages that it fits.  For all other pages the link graph
decides: trust flows from hosts with allowed pages along links (personalised
PageRank), distrust flows from hosts with blocked pages against links, since
a host answers for what it links to.  A host that gathers more distrust than
trust is blocked.

All steps are DataFrame operations.  What each round moves is one row per
host and per pair of linked hosts, however many pages there are.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from termwise.llm.steps import read, written


@dataclass(frozen=True)
class Rule:
    """``host`` and its subdomains, for paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def name(self) -> str:
        return self.host + self.path


RULES = (
    Rule("org", "/", "allow"),
    Rule("example.org", "/es/", "block"),
    Rule("example.org", "/en/1", "block"),
    Rule("com", "/fr/", "allow"),
    Rule("com", "/de/", "block"),
)

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

# The host of an absolute link, as it stands in an href attribute.
_LINKED_HOST = r"""(?i)\shref\s*=\s*["']?\s*https?://([^/?#"'\s>]+)"""


def host_of(url: Column) -> Column:
    """From the first ``://`` up to ``/``, ``?``, ``#`` or the end."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, _UPPER, _LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def fitting_rule(host: Column, path: Column, rules: tuple[Rule, ...] = RULES) -> Column:
    """The longest rule that fits, as ``struct(rule, verdict)``, or null."""
    fits = [
        F.when(
            ((host == r.host) | host.endswith("." + r.host)) & path.startswith(r.path),
            F.struct(F.lit(r.name).alias("rule"), F.lit(r.verdict).alias("verdict")),
        )
        for r in sorted(rules, key=lambda r: -len(r.name))
    ]
    return F.coalesce(*fits)


def host_links(pages: DataFrame) -> DataFrame:
    """Weighted edges between hosts: ``src, dst, weight``.

    A page's absolute links lead from its host to theirs.  A subdomain and
    the domain it belongs to also vouch for each other, which joins hosts
    that never link; top-level domains take no part.
    """
    links = (
        pages.select(F.col("host").alias("src"), F.explode(F.array_distinct(F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1))).alias("dst"))
        .withColumn("dst", F.translate("dst", _UPPER, _LOWER))
        .groupBy("src", "dst")
        .agg(F.count("*").cast("double").alias("weight"))
    )
    labels = F.split("host", r"\.")
    chain = F.transform(
        F.sequence(F.lit(1), F.size(labels) - 1),
        lambda i: F.struct(
            F.array_join(F.slice(labels, i, F.size(labels)), ".").alias("src"),
            F.array_join(F.slice(labels, i + 1, F.size(labels)), ".").alias("dst"),
        ),
    )
    up = (
        pages.select("host")
        .distinct()
        .filter(F.size(labels) > 2)
        .select(F.inline(chain))
        .filter(F.col("dst").contains("."))
        .distinct()
        .withColumn("weight", F.lit(1.0))
    )
    both = up.unionByName(up.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight"))
    return (
        links.unionByName(both)
        .filter((F.col("src") != "") & (F.col("dst") != "") & (F.col("src") != F.col("dst")))
        .groupBy("src", "dst")
        .agg(F.sum("weight").alias("weight"))
    )


def propagate(seeds: DataFrame, links: DataFrame, rounds: int = 12, damping: float = 0.85, save_every: int = 4) -> DataFrame:
    """Personalised PageRank: ``host, score`` of every host that is reached.

    ``seeds`` has ``host, mass``; each round a host passes ``damping`` of its
    score along its links by weight, and the seeds receive the rest.
    """
    shares = written(
        links.join(links.groupBy("src").agg(F.sum("weight").alias("total")), "src").select(
            "src", "dst", (F.col("weight") / F.col("total")).alias("share")
        ),
        "host-shares",
    )
    start = seeds.select("host", (F.col("mass") * (1 - damping)).alias("score"))
    scores = seeds.select("host", F.col("mass").alias("score"))
    for i in range(1, rounds + 1):
        passed = scores.join(shares, scores["host"] == shares["src"]).select(
            F.col("dst").alias("host"), (F.col("score") * F.col("share") * damping).alias("score")
        )
        scores = passed.unionByName(start).groupBy("host").agg(F.sum("score").alias("score"))
        if i % save_every == 0:
            scores = written(scores, "host-scores")
    return scores


def judge_hosts(pages: DataFrame, threshold: float = 0.5) -> DataFrame:
    """``host, trust, distrust, host_verdict`` for every host of ``pages``
    (``host, html, ruling``).

    A host's seed mass is its share of all allowed, or all blocked, pages.
    It is blocked when distrust makes up more than ``threshold`` of what it
    gathers; a host that nothing reaches is allowed.
    """
    counts = written(
        pages.filter("host != ''")
        .groupBy("host")
        .agg(F.count_if(F.col("ruling.verdict") == "allow").alias("allow"), F.count_if(F.col("ruling.verdict") == "block").alias("block")),
        "host-rulings",
    )
    links = written(host_links(pages), "host-links")
    turned = links.select(F.col("dst").alias("src"), F.col("src").alias("dst"), "weight")

    def gathered(verdict: str, edges: DataFrame, name: str) -> DataFrame:
        total = counts.agg(F.sum(verdict)).first()[0] or 1
        seeds = counts.filter(F.col(verdict) > 0).select("host", (F.col(verdict) / F.lit(total)).alias("mass"))
        return propagate(seeds, edges).withColumnRenamed("score", name)

    judged = counts.join(gathered("allow", links, "trust"), "host", "left").join(gathered("block", turned, "distrust"), "host", "left")
    trust, distrust = F.coalesce("trust", F.lit(0.0)), F.coalesce("distrust", F.lit(0.0))
    return judged.select(
        "host",
        trust.alias("trust"),
        distrust.alias("distrust"),
        F.when(distrust > threshold * (trust + distrust), "block").otherwise("allow").alias("host_verdict"),
    )


def page_verdicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """``page_id, host, path, rule, verdict`` and the host's scores for every
    page.  Pages without a host (null urls, or no ``://``) have no rule and
    are allowed; pages without html have no links."""
    url = F.col("url")
    pages = read(spark, tables_dir, "pages").select("page_id", "html", host_of(url).alias("host"), path_of(url).alias("path"))
    pages = pages.withColumn("ruling", fitting_rule(F.col("host"), F.col("path")))
    return pages.drop("html").join(judge_hosts(pages), "host", "left").select(
        "page_id",
        "host",
        "path",
        F.col("ruling.rule").alias("rule"),
        F.coalesce("ruling.verdict", "host_verdict", F.lit("allow")).alias("verdict"),
        "trust",
        "distrust",
    )
