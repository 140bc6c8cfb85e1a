"""URL filtering with allow/block rules, falling back to host trust scores from the link graph."""

import string
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from erario.llm.link_graph import TOLERANCE, trust_scores
from erario.operators.reuse import materialize
from erario.operators.skew import lookup_join

ALLOW, BLOCK = "allow", "block"
MIN_DISTRUST = 0.01

# Hostname keywords that indicate gambling, adult, pill-selling, spam and tracking sites.
BLOCKED_WORDS = tuple("casino poker bets adult porn xxx pills viagra spam ads".split())

_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
_LINKED_HOST = (
    r"""<[aA]\s(?i)(?:[^<>]*?\s)?href\s*=\s*["']?(?:https?:)?//([^/?#"'\s<>]+)"""
)


class UrlRule(NamedTuple):
    """An allow or block rule for a path prefix on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def _lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _host_and_path() -> dict[str, Column]:
    host, path = (
        F.regexp_extract(F.coalesce("url", F.lit("")), _HOST_AND_PATH, n)
        for n in (1, 2)
    )
    return {"host": _lower_ascii(host), "path": path}


def _longest_matching_rule(
    rules: Sequence[UrlRule], host: Column, path: Column
) -> Column:
    """Return a struct of the longest matching rule's `name` and `verdict`. Block rules win ties."""

    def add_branch(case_expr: Column, rule: UrlRule) -> Column:
        is_match = F.concat(F.lit("."), host).endswith(
            f".{rule.host}"
        ) & path.startswith(rule.path)
        name = F.lit(rule.host + rule.path)
        verdict = F.lit(rule.verdict)
        return case_expr.when(
            is_match, F.struct(name.alias("name"), verdict.alias("verdict"))
        )

    sorted_rules = sorted(
        rules, key=lambda rule: (-len(rule.host + rule.path), rule.verdict != BLOCK)
    )
    no_rule = F.lit(None).cast("struct<name: string, verdict: string>")
    return reduce(add_branch, sorted_rules, F.when(F.lit(False), no_rule))


def build_host_edges(pages: DataFrame) -> DataFrame:
    """Build the host graph's (`source`, `target`) edges from the pages' `url` and `html`.

    Edges run from each host to the hosts it links to, and from each domain to its subdomains.
    """
    host = _host_and_path()["host"]
    linked_hosts = F.array_distinct(
        F.regexp_extract_all("html", F.lit(_LINKED_HOST), 1)
    )
    links = pages.select(
        host.alias("source"), F.explode_outer(linked_hosts).alias("target")
    )
    parent_domain = F.regexp_extract(host, r"^[^.]+\.([^.]+\..*[^0-9])$", 1)
    links = links.withColumn("target", _lower_ascii(F.col("target")))
    edges = links.union(pages.select(parent_domain, host))
    return edges.filter((F.col("source") != "") & (F.col("target") != ""))


def select_seed_hosts(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = BLOCKED_WORDS,
) -> DataFrame:
    """Derive seed hosts (`host`, `trusted`) for use when no curated list is available.

    Checks every crawled or linked host in the pages' `url` and `html`. A host is distrusted if a
    component of its name is a blocked word. Otherwise a rule covering the whole host sets its
    label. Hosts that match neither are excluded.
    """
    host = F.col("host")
    has_blocked_word = F.arrays_overlap(
        F.split(host, "[.-]"), F.lit(list(blocked_words))
    )
    is_allowed = _longest_matching_rule(rules, host, F.lit("/"))["verdict"] == ALLOW
    trusted = F.when(has_blocked_word, False).otherwise(is_allowed)
    crawled_hosts = pages.select(_host_and_path()["host"].alias("host"))
    hosts = crawled_hosts.union(build_host_edges(pages).select("target")).distinct()
    return hosts.withColumn("trusted", trusted).dropna()


def host_verdicts(
    edges: DataFrame, seeds: DataFrame, min_distrust: float = MIN_DISTRUST
) -> DataFrame:
    """Compute and materialize `trust`, `distrust` and `is_blocked` for each scored `host`.

    Seeds keep their label, and a seed with conflicting labels is blocked. Any other host is blocked
    if its distrust is at least `min_distrust` and exceeds its trust. If `min_distrust` is positive,
    scores are underestimated by at most `min_distrust / 1000`.
    """
    tolerance = min(TOLERANCE, min_distrust / 1000) if min_distrust > 0 else TOLERANCE
    seed_labels = materialize(
        seeds.groupBy("host").agg(F.min("trusted").alias("trusted")), "seeds"
    )
    is_distrusted = (F.col("distrust") >= min_distrust) & (
        F.col("distrust") > F.col("trust")
    )
    verdicts = (
        trust_scores(edges, seed_labels, tolerance=tolerance)
        .join(seed_labels, "host", "left")
        .withColumn("is_blocked", F.coalesce(~F.col("trusted"), is_distrusted))
    )
    return materialize(verdicts.drop("trusted"), "host-verdicts")


def with_url_verdicts(
    pages: DataFrame, rules: Sequence[UrlRule], hosts: DataFrame
) -> DataFrame:
    """Add `host`, `path`, `rule`, `verdict`, `trust` and `distrust` from `url` and `host_verdicts`.

    The longest matching rule sets the verdict, falling back to the host's verdict. Unknown hosts
    are allowed. A URL that is null or lacks `://` has an empty host and path. Duplicate rows each
    get a verdict, and empty input gives empty output. Existing columns with the output names are
    replaced; all others pass through.
    """
    url_parts = _host_and_path()
    passthrough_df = pages.drop(*url_parts, "rule", "verdict", "trust", "distrust")
    wrapped_pages = passthrough_df.select(
        F.struct("*").alias("row"), "url"
    ).withColumns(url_parts)
    rule = _longest_matching_rule(rules, F.col("host"), F.col("path"))
    host_verdict = F.when(F.col("is_blocked"), BLOCK).otherwise(ALLOW)
    return lookup_join(wrapped_pages, hosts, ["host"], "left").select(
        "row.*",
        *url_parts,
        rule["name"].alias("rule"),
        F.coalesce(rule["verdict"], host_verdict).alias("verdict"),
        *(
            F.coalesce(score, F.lit(0.0)).alias(score)
            for score in ("trust", "distrust")
        ),
    )
