"""URL filter: path rules first, then trust and distrust spread over the links between hosts.

Rules name hosts and paths to allow or block. For pages that no rule covers, the link graph of hosts
decides: trust flows from hosts with allowed pages along their links, and distrust flows from hosts
with blocked pages backwards, to those that link to them (personalised PageRank in both directions).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rosterlens.llm.batches import stored

PASSED_ON = 0.75  # share of its trust a host passes on in each round
ROUNDS = 12  # what later rounds would still move is below 0.75 ** 12, or 3 %
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
_LINKS = r"(?is)<a\s[^>]*?href\s*=\s*[\"']?\s*((?:[a-z][a-z0-9+.-]*:)?//[^\"'\s>]+)"


def url_host(url: Column) -> Column:
    """The host of an absolute URL in lower case; empty for anything else."""
    return F.coalesce(F.translate(F.regexp_extract(url, _PARTS, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """The path of an absolute URL, as written; empty for anything else."""
    return F.coalesce(F.regexp_extract(url, _PARTS, 2), F.lit(""))


def matching_rule(host: Column, path: Column, rules: dict[str, str]) -> Column:
    """The longest rule (``host/path``) that covers a page, or null.

    A rule covers its host and all subdomains, for paths that start with the rule's path.
    """
    fits = []
    for rule in sorted(rules, key=lambda r: (-len(r), r)):
        name, slash, start = rule.partition("/")
        covered = (host == name) | host.endswith(f".{name}")
        fits.append(F.when(covered & path.startswith(slash + start), F.lit(rule)))
    return F.coalesce(*fits, F.lit(None).cast("string"))


def _arcs(pages: DataFrame) -> DataFrame:
    """``(source, target, trust, distrust)``: what share a host passes to another, in either direction."""
    url = F.when(F.col("url").startswith("//"), F.concat(F.lit("https:"), "url")).otherwise(F.col("url"))
    links = (
        pages.select("host", F.explode(F.regexp_extract_all(F.col("html"), F.lit(_LINKS), F.lit(1))).alias("url"))
        .select("host", url_host(url).alias("to"))
        .where("host != '' AND to != '' AND host != to")
        .distinct()
    )
    links = stored(links, "host-links")
    forward = links.groupBy("host").agg((1 / F.count("*")).alias("share"))
    backward = links.groupBy("to").agg((1 / F.count("*")).alias("share"))
    none = F.lit(0.0)
    return stored(
        links.join(forward, "host")
        .select(F.col("host").alias("source"), F.col("to").alias("target"), F.col("share").alias("to_trust"), none.alias("to_distrust"))
        .union(links.join(backward, "to").select("to", "host", none, "share")),
        "host-arcs",
    )


def host_trust(pages: DataFrame) -> DataFrame:
    """``(host, trust, distrust)`` from pages with ``host``, ``html`` and the rule's ``ruled`` verdict.

    A host is a seed in proportion to its allowed and blocked pages. Hosts that are only linked to,
    and have no page, are scored too.
    """
    seeds = stored(
        pages.where("host != ''")
        .groupBy("host")
        .agg(
            F.avg(F.when(F.col("ruled") == "allow", 1.0).otherwise(0.0)).alias("trust"),
            F.avg(F.when(F.col("ruled") == "block", 1.0).otherwise(0.0)).alias("distrust"),
        ),
        "host-seeds",
    )
    arcs = _arcs(pages)
    start = seeds.select("host", *((1 - PASSED_ON) * F.col(c) for c in ("trust", "distrust"))).toDF(*seeds.columns)
    scores = seeds
    if arcs.isEmpty():
        return scores
    for turn in range(ROUNDS):
        moved = arcs.join(scores, arcs["source"] == scores["host"]).select(
            F.col("target").alias("host"),
            (PASSED_ON * F.col("to_trust") * F.col("trust")).alias("trust"),
            (PASSED_ON * F.col("to_distrust") * F.col("distrust")).alias("distrust"),
        )
        scores = moved.union(start).groupBy("host").agg(F.sum("trust").alias("trust"), F.sum("distrust").alias("distrust"))
        if turn % 3 == 2:
            scores = stored(scores, "host-scores")
    return scores


def judge_pages(
    pages: DataFrame,
    rules: dict[str, str],
    id_column: str = "page_id",
    url_column: str = "url",
    html_column: str = "html",
) -> DataFrame:
    """Allow or block every page by its URL.

    ``rules`` maps ``host/path`` to ``allow`` or ``block``. Returns one row per input row: ``id``,
    ``host``, ``path``, ``rule`` (the longest that fits, else null), ``trust`` and ``distrust`` of the
    host, and ``verdict``: the rule's, or else ``block`` if the host's distrust outweighs its trust.

    A null URL or one without ``://`` has an empty host and path, fits no rule and is allowed, since
    nothing speaks against it. Null HTML has no links. Other columns are ignored.
    """
    url = F.col(url_column)
    parts = pages.select(
        F.col(id_column).alias("id"), url_host(url).alias("host"), url_path(url).alias("path"), F.col(html_column).alias("html")
    )
    rule = matching_rule(F.col("host"), F.col("path"), rules)
    verdicts = F.create_map(*(F.lit(x) for pair in rules.items() for x in pair)) if rules else None
    ruled = parts.withColumn("rule", rule).withColumn("ruled", verdicts[F.col("rule")] if rules else F.lit(None).cast("string"))
    scores = host_trust(ruled)
    return ruled.drop("html").join(scores, "host", "left").select(
        "id",
        "host",
        "path",
        "rule",
        F.coalesce("trust", F.lit(0.0)).alias("trust"),
        F.coalesce("distrust", F.lit(0.0)).alias("distrust"),
        F.coalesce("ruled", F.when(F.col("distrust") > F.col("trust"), "block").otherwise("allow")).alias("verdict"),
    )
