"""Allow and block rules for URLs, matched by hashed host and path expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """What follows the first `://` up to `/`, `?`, `#` or the end, A-Z lower-cased; else empty."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host up to `?`, `#` or the end; else empty."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _expressions(host: Column, path: Column, labels: int, segments: int) -> Column:
    """Every host suffix joined to every path prefix that ends in a slash."""
    hosts = F.transform(
        F.array(F.split(host, r"\.")),
        lambda parts: F.transform(
            F.sequence(F.lit(1), F.least(F.size(parts), F.lit(labels))),
            lambda k: F.array_join(F.slice(parts, -k, k), "."),
        ),
    )[0]
    paths = F.transform(
        F.array(F.split(path, "/", segments + 1)),
        lambda parts: F.transform(
            F.filter(F.sequence(F.lit(0), F.size(parts) - 1), lambda k: k > 0),
            lambda k: F.concat(F.array_join(F.slice(parts, 1, k), "/"), F.lit("/")),
        ),
    )[0]
    return F.flatten(F.transform(hosts, lambda h: F.transform(paths, lambda p: F.concat(h, p))))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """Add `host`, `path`, `rule` and `verdict` to every row of `pages`.

    `rules` has `host`, `path` (starting and ending with `/`) and `verdict`. A
    rule covers its host and all subdomains where the path starts with the
    rule's. The longest rule wins; of equal ones the longer host, then a
    block. Urls without a rule, null ones included, get
    `default`. Columns of `pages` named like the added ones are replaced.

    Each distinct url is expanded only as deep as the deepest rule. The equi-join
    uses four digest bytes, which keeps its keys short however long the rules
    are; the full digest then confirms each hit.
    """
    clash = [c for c in ("host", "path", "rule", "verdict") if c in pages.columns]
    pages = pages.drop(*clash)
    deepest = rules.agg(
        F.max(F.size(F.split("host", r"\."))).alias("labels"), F.max(F.size(F.split("path", "/")) - 1).alias("segments")
    ).first()
    labels, segments = deepest["labels"] or 1, deepest["segments"] or 1
    rule = F.concat("host", "path")
    known = rules.select(
        rule.alias("rule"), F.length("host").alias("_host_length"), "verdict", F.sha2(rule, 256).alias("_rule_digest")
    ).withColumn("_short", F.substring("_rule_digest", 1, 8))
    asked = (
        pages.select(F.col(url).alias("_url")).where(F.col("_url").contains("://")).distinct()
        .select("_url", F.explode(_expressions(url_host(F.col("_url")), url_path(F.col("_url")), labels, segments)).alias("_e"))
        .select("_url", F.sha2("_e", 256).alias("_digest"))
        .withColumn("_short", F.substring("_digest", 1, 8))
    )
    order = F.struct(F.length("rule"), "_host_length", F.when(F.col("verdict") == "block", 1).otherwise(0))
    judged = (
        asked.join(known, "_short").where(F.col("_digest") == F.col("_rule_digest"))
        .groupBy("_url").agg(F.max_by(F.struct("rule", "verdict"), order).alias("_won"))
    )
    return (
        pages.join(judged, pages[url] == judged["_url"], "left")
        .withColumns({
            "host": url_host(F.col(url)), "path": url_path(F.col(url)), "rule": F.col("_won.rule"),
            "verdict": F.coalesce("_won.verdict", F.lit(default)),
        })
        .drop("_url", "_won")
    )
