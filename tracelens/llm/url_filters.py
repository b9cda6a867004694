"""Allow and block rules for URLs, matched by hashed host-suffix and path-prefix expressions.

A rule names a host and the start of a path. Each URL is expanded into every combination of a
suffix of its host and a directory prefix of its path, as far as any rule goes; the expressions meet the rules in an
equi-join on the first four bytes of their SHA-256, and the full digest then confirms the
match. Nothing here depends on the number of rules or of pages per host: a rule table too large
to broadcast is joined by a shuffle whose hot hosts adaptive execution splits.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREFIX_HEX = 8  # four bytes of the digest, as hex digits
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """The part after the first `://` up to `/`, `?`, `#` or the end, with A-Z lower-cased.
    Empty for null and for text without `://`."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def url_path(url: Column) -> Column:
    """The part between the host and `?`, `#` or the end; empty like `url_host`."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _directory(path: Column) -> Column:
    """A path up to and including its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _depth(path: Column) -> Column:
    """Number of directories that a path goes down."""
    return F.regexp_count(path, F.lit("/"))


def _expressions(host: Column, path: Column, labels: int, depth: int) -> Column:
    """Every host suffix of at most `labels` labels joined to every directory prefix of at most `depth`
    slashes of the path, the empty one included."""
    names, parts = F.split(host, r"\.", -1), F.split(path, "/", depth + 1)
    suffixes = F.transform(
        F.sequence(F.lit(1), F.least(F.size(names), F.lit(labels))), lambda i: F.array_join(F.slice(names, -i, i), ".")
    )
    prefixes = F.transform(
        F.sequence(F.lit(0), F.size(parts) - 1),
        lambda i: F.concat(F.array_join(F.slice(parts, 1, i), "/"), F.when(i > 0, "/").otherwise("")),
    )
    return F.array_distinct(F.flatten(F.transform(suffixes, lambda s: F.transform(prefixes, lambda p: F.concat_ws("\n", s, p)))))


def judge_urls(
    pages: DataFrame, rules: DataFrame, id_column: str = "page_id", url_column: str = "url", default: str = "allow"
) -> DataFrame:
    """One row per page: id, host, path, the rule that decides and its verdict.

    `rules` has the columns host, path and verdict (allow or block). A rule fits its host and all
    subdomains when the URL's path starts with the rule's. The longest fitting rule wins; of
    equally long ones that with the longer host, then block. Pages that no rule fits, null URLs
    and text without `://` among them, get a null rule and `default`. Repeated pages are judged
    alike, repeated rules count once, and other columns of `pages` are not read.
    """
    keyed = pages.select(F.col(id_column).alias("_id"), F.col(url_column).alias("_url"))
    keyed = keyed.select("_id", "_url", url_host(F.col("_url")).alias("host"), url_path(F.col("_url")).alias("path"))

    digest = lambda e: F.sha2(e, 256)
    hashed_rules = (
        rules.select(F.lower("host").alias("rule_host"), F.coalesce("path", F.lit("")).alias("rule_path"), "verdict")
        .where("rule_host != ''")
        .withColumn("digest", digest(F.concat_ws("\n", "rule_host", _directory(F.col("rule_path")))))
        .withColumn("prefix", F.substring("digest", 1, PREFIX_HEX))
    )
    # Longer expressions match no rule, so a URL's expansion is bounded by the rules, whatever its length.
    reach = hashed_rules.agg(F.max(F.size(F.split("rule_host", r"\.", -1))), F.max(_depth(F.col("rule_path")))).first()
    labels, depth = (int(most or 0) for most in reach)
    expanded = (
        keyed.where("host != ''")
        .select("_id", "_url", "path", F.explode(_expressions(F.col("host"), F.col("path"), max(labels, 1), depth)).alias("e"))
        .select("_id", "_url", "path", digest(F.col("e")).alias("_digest"))
        .withColumn("prefix", F.substring("_digest", 1, PREFIX_HEX))
    )
    order = F.struct(
        (F.length("rule_host") + F.length("rule_path")).alias("length"),
        F.length("rule_host").alias("host_length"),
        F.col("verdict"),
        F.concat("rule_host", "rule_path").alias("rule"),
    )
    best = (
        expanded.join(hashed_rules, "prefix")
        .where((F.col("digest") == F.col("_digest")) & F.col("path").startswith(F.col("rule_path")))
        .groupBy("_id", "_url")
        .agg(F.max(order).alias("best"))
        .withColumnsRenamed({"_id": "_best_id", "_url": "_best_url"})
    )
    same = F.col("_id").eqNullSafe(F.col("_best_id")) & (F.col("_url") == F.col("_best_url"))
    return keyed.join(best, same, "left").select(
        F.col("_id").alias(id_column),
        "host",
        "path",
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(default)).alias("verdict"),
    )
