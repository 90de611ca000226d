"""Allow and block rules for URLs, by host suffix and path prefix.

Each URL is expanded into the host-suffix and path-prefix expressions that a
rule could have, and these meet the rules in an equi-join on a short hash
prefix. The full digests are compared after it, and the longest fitting rule
decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from newslens.operators.joins import broadcast_if_small

HASH_PREFIX = 8  # hex digits of the digest that the join compares


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def _digest(host: Column, path: Column) -> Column:
    return F.sha2(F.concat(host, F.lit("\n"), path), 256)


def url_parts(url: Column) -> tuple[Column, Column]:
    """Host (A to Z lower-cased) and path; both empty for a null or a URL without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.substring(url, F.instr(url, "://") + 3, F.length(url)))
    host = F.regexp_extract(rest, "^[^/?#]*", 0)
    path = F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1)
    return F.coalesce(_lower(host), F.lit("")), F.coalesce(path, F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on every page's URL: (page_id, host, path, rule, verdict).

    ``rules`` has (verdict, host, path). A rule fits its host and all subdomains
    where the URL's path starts with the rule's path. The longest rule decides;
    among equally long ones the longer host, then ``block``. URLs that no rule fits
    get the ``default`` verdict and a null rule. Rules with a null part are ignored.
    Repeated pages are judged one by one; other columns of ``pages`` are ignored."""
    known = rules.select(
        "verdict", _lower(F.col("host")).alias("rule_host"), F.col("path").alias("rule_path")).dropna()
    # A rule can only fit an expression of its own shape, so only shapes that
    # rules have are expanded. There are as many as label counts times path lengths.
    shapes = known.select(F.size(F.split("rule_host", r"\.")).alias("labels"),
                          F.length("rule_path").alias("size")).distinct().collect()
    host, path = url_parts(F.col("url"))
    urls = pages.select(F.monotonically_increasing_id().alias("row"), "page_id", host.alias("host"),
                        path.alias("path"))
    expressions = [
        F.when((F.size(F.split("host", r"\.")) >= s.labels) & (F.length("path") >= s.size),
               _digest(F.substring_index("host", ".", -s.labels), F.substring("path", 1, s.size)))
        for s in shapes]
    expanded = urls.withColumn(
        "digest", F.explode_outer(F.array_compact(F.array(*expressions, F.lit(None).cast("string")))))
    rule = F.concat("rule_host", "rule_path")
    hashed = known.select(
        _digest(F.col("rule_host"), F.col("rule_path")).alias("rule_digest"),
        F.struct(F.length(rule).alias("size"), F.length("rule_host").alias("host_size"),
                 (F.col("verdict") == "block").alias("blocks"), rule.alias("rule"), "verdict").alias("fit"))
    matched = expanded.join(
        broadcast_if_small(hashed), F.substring("digest", 1, HASH_PREFIX) == F.substring("rule_digest", 1, HASH_PREFIX),
        "left").withColumn("fit", F.when(F.col("digest") == F.col("rule_digest"), F.col("fit")))
    best = matched.groupBy("row").agg(*[F.first(c).alias(c) for c in ("page_id", "host", "path")],
                                      F.max("fit").alias("fit"))
    return best.select("page_id", "host", "path", F.col("fit.rule").alias("rule"),
                       F.coalesce("fit.verdict", F.lit(default)).alias("verdict"))
