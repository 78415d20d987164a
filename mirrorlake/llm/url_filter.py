"""Allowing or blocking web addresses by a list of sites and paths.

The list holds canonical keys, a host followed by a path. An address is
looked up under its host and each parent domain, with as much of its path as
the list's paths are long. A blocked Bloom filter of the listed keys, one
64-bit word for each block, drops nearly all of these look-ups at once; the
few that pass meet the list in an exact join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mirrorlake.llm.bloom import bloom_filter, filter_size, possible

_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
_URL = r"(?s)^.*?://([^/?#]*)([^?#]*)"

def url_host(url: Column | str) -> Column:
    """Between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    return F.coalesce(F.translate(F.regexp_extract(url, _URL, 1), _UPPER, _LOWER), F.lit(""))


def url_path(url: Column | str) -> Column:
    """Behind the host up to ? or #; else empty."""
    return F.coalesce(F.regexp_extract(url, _URL, 2), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """pages with four more columns: host and path of `url`, rule and verdict.

    rules has host, path and verdict. A rule holds for its host and all
    subdomains where the address's path starts with the rule's; the one with
    the longest host and path wins, then the longest host, then `block` over
    `allow`. `rule` is its host and path, null if none holds, and then the
    verdict is `default`.

    A null address, or one without ://, has an empty host and path. Repeated
    rows are judged alike, rules with a null are left out, and columns of pages
    with these names are replaced.
    """
    pages = pages.drop("host", "path", "rule", "verdict").withColumns({"host": url_host("url"), "path": url_path("url")})
    rules = rules.dropna(subset=["host", "path", "verdict"]).groupBy("host", "path").agg(F.max("verdict").alias("verdict")).withColumn("key", F.concat("host", F.lit("\n"), "path"))
    lengths = sorted(r.n for r in rules.select(F.length("path").alias("n")).distinct().collect())  # no more than the longest path has characters
    blocks = filter_size(rules.count())

    sites = pages.select("host", "path").where("host != ''").distinct()
    labels = F.split("host", r"\.")
    parents = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.filter(F.array(*[F.when(F.length("path") >= n, F.left("path", F.lit(n))) for n in lengths] or [F.lit(None).cast("string")]), lambda p: p.isNotNull())
    looked_up = (sites.select("host", "path", F.explode(parents).alias("site"), starts.alias("starts"))
                 .select("host", "path", "site", F.explode("starts").alias("start"))
                 .withColumn("key", F.concat("site", F.lit("\n"), "start")))
    passed = possible(looked_up, "key", bloom_filter(rules, "key", blocks), blocks)
    best = F.max(F.struct(F.length("key").alias("n"), F.length("site").alias("h"), "verdict", F.concat("site", "start").alias("rule"))).alias("best")
    held = passed.join(rules.select("key", "verdict"), "key").groupBy("host", "path").agg(best)
    return (pages.join(held, ["host", "path"], "left").withColumns({"rule": F.col("best.rule"), "verdict": F.coalesce("best.verdict", F.lit(default))})
            .select(*pages.columns, "rule", "verdict"))
