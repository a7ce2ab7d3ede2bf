"""Allow or block web pages using explicit URL rules, falling back to link-based host trust scores."""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    coalesce,
    col,
    concat,
    count,
    count_if,
    exists,
    explode,
    lit,
    min_by,
    regexp_extract,
    regexp_extract_all,
    split,
    struct,
    translate,
    when,
)

from touchline.llm.frames import Workspace
from touchline.llm.link_rank import TOLERANCE, propagate_trust

# Terms that flag a host as spam when they appear as a whole word in its name.
SPAM_TERMS = (
    "ads",
    "adult",
    "bets",
    "betting",
    "casino",
    "escort",
    "malware",
    "payday",
    "phishing",
    "pills",
    "poker",
    "porn",
    "spam",
    "viagra",
    "warez",
    "xxx",
)

# One third of the distrust score of an isolated blocked seed.
MIN_DISTRUST = 0.05

# Weight of the edge between a host and its registered domain; a hyperlink has weight 1.
SITE_WEIGHT = 0.25

_RULE_VERDICT_SCHEMA = "struct<rule:string,verdict:string>"

# These rel values mark links that the host does not endorse, such as those in user comments.
_NOFOLLOW_PATTERN = (
    r"""[^<>]*(?<=\s)rel\s*=\s*(?:["'][^"'<>]*\b)?(?:nofollow|sponsored|ugc)\b"""
)
_HREF_HOST_PATTERN = (
    r"""(?:[^<>]*?\s)?href\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s<>]+)"""
)
_LINKED_HOST_PATTERN = rf"(?i)<a\s(?!{_NOFOLLOW_PATTERN}){_HREF_HOST_PATTERN}"

# The last two labels of a hostname, or three under a country-code suffix such as co.uk.
_REGISTERED_DOMAIN_PATTERN = (
    r"(?:\A|\.)([^.]+\.(?:(?:ac|co|com|edu|gov|net|org)\.[a-z]{2}|[a-z]+))\z"
)


class UrlRule(NamedTuple):
    """A rule to ``allow`` or ``block`` the prefix ``path`` on a host and its subdomains."""

    verdict: str
    host: str
    path: str = "/"


def classify_pages(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    seeds: DataFrame | None = None,
    spam_terms: Sequence[str] = SPAM_TERMS,
    min_distrust: float = MIN_DISTRUST,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Classify each page as allowed or blocked.

    Returns ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest matching rule applies, and block rules win ties. If no rule matches, a page is
    blocked when its host's distrust is at least ``min_distrust`` and exceeds its trust. A host is a
    blocked seed if its name contains a spam term or rules block most of its pages; otherwise it is
    a trusted seed if rules allow more of its pages than they block. ``seeds`` (``host``,
    ``trusted``) overrides this with an allowlist and blocklist of any size; a host on both is
    blocked. Link scores never unblock a blocked seed or block an allowlisted host. Host matching
    ignores ASCII case. Scores are iterated until they converge within ``tolerance``.

    A URL that is null or lacks ``://`` has an empty host and path, and pages without a host are
    blocked. Null HTML has no links, and links marked ``nofollow``, ``sponsored`` or ``ugc`` are
    skipped. Duplicate rows and rows with a null id are classified normally, and HTML is not
    truncated. Other columns are ignored. Empty input produces an empty result.
    """
    parsed_pages = _match_url_rules(pages, rules)
    with Workspace(pages.sparkSession) as workspace:
        hosts = workspace.save(
            parsed_pages.filter("host != ''")
            .groupBy("host")
            .agg(
                count("*").alias("pages"),
                count_if(col("ruled.verdict") == "allow").alias("allowed"),
                count_if(col("ruled.verdict") == "block").alias("blocked"),
            )
        )
        seed_hosts = workspace.save(_build_seed_hosts(hosts, spam_terms, seeds))
        scores = propagate_trust(
            workspace.save(build_host_edges(parsed_pages, hosts)),
            seed_hosts,
            tolerance=tolerance,
        )
        overrides = seed_hosts.filter("listed OR NOT trusted").select("host", "trusted")
        scores = workspace.save(scores.join(overrides, "host", "left"), lasting=True)
    is_distrusted = (col("distrust") >= min_distrust) & (col("distrust") > col("trust"))
    is_blocked = coalesce(~col("trusted"), is_distrusted) | (col("host") == "")
    host_verdict = when(is_blocked, "block").otherwise("allow")
    scored = parsed_pages.join(scores, "host", "left").fillna(
        0.0, ["trust", "distrust"]
    )
    verdict = coalesce("ruled.verdict", host_verdict).alias("verdict")
    return scored.select(
        "page_id", "host", "path", "ruled.rule", verdict, "trust", "distrust"
    )


def build_host_edges(parsed_pages: DataFrame, hosts: DataFrame) -> DataFrame:
    """Build deduplicated host-to-host link edges, plus low-weight edges between host and domain."""
    linked_hosts = array_distinct(regexp_extract_all("html", lit(_LINKED_HOST_PATTERN)))
    links = parsed_pages.select("host", explode(linked_hosts).alias("target"))
    links = links.select("host", _lower_ascii(col("target")), lit(1.0))
    sites = hosts.select(
        "host", regexp_extract("host", _REGISTERED_DOMAIN_PATTERN, 1).alias("site")
    )
    site_edges = sites.union(sites.select("site", "host")).withColumn(
        "weight", lit(SITE_WEIGHT)
    )
    return (
        links.union(site_edges)
        .toDF("source", "target", "weight")
        .filter("source != target AND source != '' AND target != ''")
        .groupBy("source", "target")
        .agg(F.max("weight").alias("weight"))
    )


def _match_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Parse URLs into ``host`` and ``path``, and add the best match's name and verdict as ``ruled``."""
    if any(rule.verdict not in ("allow", "block") for rule in rules):
        raise ValueError("a rule must allow or block")
    rules = [rule._replace(host=rule.host.encode().lower().decode()) for rule in rules]
    url = coalesce("url", lit(""))
    host = col("host")
    path = col("path")
    url_host, url_path = (
        regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    parsed_pages = pages.select(
        "page_id", "html", _lower_ascii(url_host).alias("host"), url_path.alias("path")
    )
    rule_matches = [
        when(
            concat(lit("."), host).endswith(f".{rule.host}")
            & path.startswith(rule.path),
            struct(lit(rule.host + rule.path), lit(rule.verdict)).cast(
                _RULE_VERDICT_SCHEMA
            ),
        )
        for rule in sorted(
            rules, key=lambda rule: (len(rule.host + rule.path), rule), reverse=True
        )
    ]
    return parsed_pages.withColumn(
        "ruled", coalesce(*rule_matches, lit(None).cast(_RULE_VERDICT_SCHEMA))
    )


def _build_seed_hosts(
    hosts: DataFrame, spam_terms: Sequence[str], explicit_seeds: DataFrame | None
) -> DataFrame:
    """Return one row per seed ``host``, with flags for ``trusted`` and explicitly ``listed``."""
    is_spam = exists(split("host", "[^a-z]+"), lambda part: part.isin(list(spam_terms)))
    is_blocked = is_spam | (2 * col("blocked") > col("pages"))
    is_trusted = when(is_blocked, False).when(col("allowed") > col("blocked"), True)
    seeds = hosts.select(
        "host", is_trusted.alias("trusted"), lit(False).alias("listed")
    )
    if explicit_seeds is not None:
        seeds = seeds.union(
            explicit_seeds.select(_lower_ascii(col("host")), "trusted", lit(True))
        )
    resolved_trust = min_by("trusted", struct(~col("listed"), "trusted")).alias(
        "trusted"
    )
    return (
        seeds.dropna()
        .groupBy("host")
        .agg(resolved_trust, F.max("listed").alias("listed"))
    )


def _lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)
