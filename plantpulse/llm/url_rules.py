"""Allow and block rules for URLs, found by hashes of host suffixes and path prefixes.

A rule is a host and the beginning of a path, such as ``example.org/es/``. A URL is expanded into the
host suffixes and path prefixes that a rule could have, and these are looked up by the first four
bytes of their SHA-256 digests. Such short hashes keep the lookup table small. What meets by chance is
sorted out by the full digests, and the longest rule that is left decides.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PARTS = r"(?s)^.*?://([^/?#]*)([^?#]*)"
SPREAD = 16  # copies of a rule, dealt out over tasks, as one rule may fit a third of all URLs


def lower_ascii(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A-Z as a-z. A null URL
    or one without ``://`` has an empty host and path."""
    return lower_ascii(F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 1))


def url_path(url: Column) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), PARTS, 2)


def labels(host: Column) -> Column:
    """How many parts between dots a host has."""
    return F.char_length(host) - F.char_length(F.replace(host, F.lit("."), F.lit(""))) + 1


def rule_table(rules: DataFrame) -> DataFrame:
    """``rules`` (``rule``, ``verdict``) with what is needed to find them. Of equal rules with
    different verdicts, ``block`` holds. Null rules are left out."""
    text = F.concat(lower_ascii(F.substring_index("rule", "/", 1)),
                    F.expr("substring(rule, char_length(substring_index(rule, '/', 1)) + 1)"))
    host = F.substring_index("rule", "/", 1)
    return (rules.where("rule is not null").select(text.alias("rule"), "verdict")
            .groupBy("rule").agg(F.max("verdict").alias("verdict"))
            .select("rule", "verdict", F.sha2("rule", 256).alias("digest"), labels(host).alias("labels"),
                    (F.char_length("rule") - F.char_length(host)).alias("path_chars")))


def short(digest: Column) -> Column:
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("long")


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """The verdict on each ``url`` of ``pages`` (``page_id``, ``url``).

    ``rules`` has the columns ``rule`` (a host and the beginning of a path) and ``verdict`` (``allow``
    or ``block``). A rule fits its host and all subdomains if the URL's path starts with the rule's.
    The longest one wins. Returns one row per input row: ``page_id``, ``host``, ``path``, the ``rule``
    that decided and its ``verdict``; where no rule fits, null and ``default``. Repeated rows and null
    ids stay as they are.

    Only shapes that rules have, so many labels and so many characters of a path, are looked up. These
    shapes are all that is collected; their number is bounded by the length of the rules, not by how
    many there are.
    """
    known = rule_table(rules)
    shapes = [F.struct(F.lit(r.labels).alias("labels"), F.lit(r.path_chars).alias("path_chars"))
              for r in known.select("labels", "path_chars").distinct().collect()]
    # The number tells equal rows apart when their lookups are put together again.
    urls = pages.select(F.monotonically_increasing_id().alias("row"), "page_id",
                        url_host(F.col("url")).alias("host"), url_path(F.col("url")).alias("path"))
    if not shapes:
        return urls.select("page_id", "host", "path", F.lit(None).cast("string").alias("rule"),
                           F.lit(default).alias("verdict"))

    host, path = F.col("host"), F.col("path")
    fitting = F.filter(F.array(*shapes), lambda s: (s["labels"] <= labels(host))
                       & (s["path_chars"] <= F.char_length(path)))
    looked_up = (urls.withColumn("shape", F.explode_outer(fitting))
                 .withColumn("digest", F.sha2(F.expr(
                     "substring_index(host, '.', -shape.labels) || substring(path, 1, shape.path_chars)"), 256))
                 .withColumn("part", F.pmod("row", F.lit(SPREAD))))
    dealt = known.select(short(F.col("digest")).alias("key"), F.col("digest").alias("rule_digest"), "rule",
                         "verdict", F.explode(F.sequence(F.lit(0), F.lit(SPREAD - 1))).alias("part"))
    met = looked_up.withColumn("key", short(F.col("digest"))).join(dealt, ["key", "part"], "left")
    fits = F.when(F.col("digest") == F.col("rule_digest"), F.struct(
        F.char_length("rule").alias("length"), "rule", "verdict"))
    return (met.groupBy("row").agg(F.first("page_id").alias("page_id"), F.first("host").alias("host"),
                                   F.first("path").alias("path"), F.max(fits).alias("best"))
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
