"""Allow and block lists for URLs, matched through hashed host and path expressions.

Each URL is expanded into its host suffixes times its path prefixes. Expressions
meet the rules in an equi-join on the first 32 bits of their SHA-256 digest; the
full digest then confirms a match, and the longest matching rule decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def url_host(url: Column) -> Column:
    """After the first ``://`` up to ``/``, ``?``, ``#`` or the end, A-Z lower-cased; else empty."""
    rest = F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1)
    return F.coalesce(F.translate(rest, UPPER, LOWER), F.lit(""))


def url_path(url: Column) -> Column:
    """What follows the host, up to ``?``, ``#`` or the end; empty without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def filter_urls(pages: DataFrame, rules: DataFrame, id_col: str = "page_id", url_col: str = "url",
                default: str = "allow") -> DataFrame:
    """Judge every URL by the longest rule that fits it.

    ``rules`` has ``host``, ``path`` (starting with ``/``) and ``verdict``. A rule
    fits its host and all subdomains when the URL's path starts with the rule's.
    Of several, the longest ``host + path`` wins, then the longer host; if one
    expression is both allowed and blocked, ``block`` wins.

    Returns one row per input row: ``page_id``, ``host``, ``path``, ``rule``
    (host and path together, null when no rule fits) and
    ``verdict`` (``default`` when none fits). A null URL or one without ``://``
    has an empty host and path and takes the default. The decision depends on
    the URL alone, so each distinct host and path is judged once however often it occurs.
    """
    listed = (rules.select("host", "path", "verdict").where("host is not null and path is not null")
              .groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
              .withColumn("digest", F.sha2(F.concat("host", "path"), 256))
              .select(F.substring("digest", 1, 8).alias("short"), "digest", "verdict",
                      F.concat("host", "path").alias("rule"), F.length("host").alias("host_length")))
    # prefixes of other lengths cannot equal a rule's path; there are no more lengths than a URL has letters
    lengths = [r[0] for r in rules.select(F.length("path")).where("path is not null").distinct().collect()]
    lengths = F.array(*map(F.lit, sorted(lengths))).cast("array<int>")

    urls = pages.select(pages[id_col].alias("page_id"), url_host(pages[url_col]).alias("host"),
                        url_path(pages[url_col]).alias("path"))
    labels = F.split("host", r"\.")
    suffixes = F.transform(F.sequence(F.lit(1), F.size(labels)),
                           lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    expressions = (urls.select("host", "path").where("host != ''").distinct()
                   .withColumn("prefix", F.explode(F.transform(
                       F.filter(lengths, lambda n: n <= F.length("path")),
                       lambda n: F.col("path").substr(F.lit(1), n))))
                   .withColumn("suffix", F.explode(suffixes))
                   .withColumn("digest", F.sha2(F.concat("suffix", "prefix"), 256))
                   .select("host", "path", "digest", F.substring("digest", 1, 8).alias("short")))
    matched = (expressions.join(listed.withColumnRenamed("digest", "full"), "short")
               .where(F.col("digest") == F.col("full"))
               .groupBy("host", "path")
               .agg(F.max(F.struct(F.length("rule").alias("length"), "host_length", "rule", "verdict")).alias("best")))
    return (urls.join(matched, ["host", "path"], "left")
            .select("page_id", "host", "path", F.col("best.rule").alias("rule"),
                    F.coalesce("best.verdict", F.lit(default)).alias("verdict")))
