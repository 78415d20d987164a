"""Listing jobs: validation, symbol discovery, glob filter, prefixes and URLs.

A job is a path template with a `SYMBOL` placeholder plus a shell glob over
symbol names. Its listing root is the template before the placeholder; the
root's sub-directories are the symbols, the matching ones are filled into the
template, and the archives under those prefixes become the job's manifest.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorlake.functions.glob import glob_regex
from mirrorlake.functions.text import fill_template, listing_root, manifest_name
from mirrorlake.session import ship_package

PLACEHOLDER = "SYMBOL"


def validate_jobs(jobs: DataFrame, check_collisions: bool = True) -> DataFrame:
    """pattern, symbol_glob, manifest, valid, reason per distinct job.

    Reasons: 'no_glob' (null or empty glob), 'no_placeholder' (no template, a
    template not ending in '/', or no segment exactly SYMBOL), and
    'name_collision' (another job gets the same manifest name)."""
    pairs = jobs.select("pattern", "symbol_glob").dropDuplicates()
    pattern, glob = F.col("pattern"), F.col("symbol_glob")
    named = pairs.withColumn("manifest", manifest_name(pattern, glob))
    same_name = F.count(F.lit(1)).over(Window.partitionBy("manifest"))
    reason = (
        F.when(glob.isNull() | (glob == ""), F.lit("no_glob"))
        .when(pattern.isNull() | ~pattern.endswith("/")
              | ~F.array_contains(F.split(pattern, "/"), PLACEHOLDER), F.lit("no_placeholder"))
    )
    if check_collisions:
        reason = reason.when(F.col("manifest").isNotNull() & (same_name > 1), F.lit("name_collision"))
    return named.select("pattern", "symbol_glob", "manifest", reason.isNull().alias("valid"), reason.alias("reason"))


def with_roots(valid_jobs: DataFrame) -> DataFrame:
    return valid_jobs.withColumn("root", listing_root("pattern", PLACEHOLDER))


def prefix_health(buckets: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Per prefix with a browse page: resolved (has a bucket), walked (its
    paged listing completes; a prefix with no recorded first page lists as
    empty) and usable = both."""
    walks = outcomes.select("prefix", F.col("ok").alias("walk_ok"))
    return buckets.select("prefix", "bucket_url").join(walks, "prefix", "left").select(
        "prefix",
        F.col("bucket_url").isNotNull().alias("resolved"),
        F.coalesce("walk_ok", F.lit(True)).alias("walked"),
        (F.col("bucket_url").isNotNull() & F.coalesce("walk_ok", F.lit(True))).alias("usable"),
    )


def discover_symbols(valid_jobs: DataFrame, health: DataFrame, entries: DataFrame) -> DataFrame:
    """Sub-directories of each valid job's listing root, when the root lists."""
    jobs = with_roots(valid_jobs).select("pattern", "symbol_glob", "root")
    usable_roots = health.where("usable").select(F.col("prefix").alias("root"))
    dirs = entries.where(F.col("kind") == "dir").select(F.col("prefix").alias("root"), F.col("name").alias("symbol")).distinct()
    return jobs.join(usable_roots, "root", "left_semi").join(dirs, "root").select("pattern", "symbol_glob", "symbol")


def filter_symbols(symbols: DataFrame, valid_jobs: DataFrame) -> DataFrame:
    """Symbols matching their job's glob over the whole name, case-sensitively.
    Globs are translated once per distinct glob of the (small) job table."""
    ship_package(symbols.sparkSession)
    regexes = valid_jobs.select("symbol_glob").distinct().withColumn("glob_re", glob_regex("symbol_glob"))
    return symbols.join(regexes, "symbol_glob").where(F.regexp_like(F.col("symbol"), F.col("glob_re"))).select(
        "pattern", "symbol_glob", "symbol")


def expand_prefixes(matched: DataFrame) -> DataFrame:
    return matched.withColumn("prefix", fill_template("pattern", "symbol", PLACEHOLDER))


def build_urls(expanded: DataFrame, valid_jobs: DataFrame, health: DataFrame, entries: DataFrame,
               base_url: str) -> DataFrame:
    """manifest, prefix, url: one row per distinct archive under each usable
    expanded prefix, on the public host `base_url` (ending in '/')."""
    named = expanded.join(valid_jobs.select("pattern", "symbol_glob", "manifest"), ["pattern", "symbol_glob"])
    usable = named.join(health.where("usable").select("prefix"), "prefix", "left_semi")
    files = entries.where(F.col("kind") == "file").select("prefix", "name")
    return usable.join(files, "prefix").select(
        "manifest", "prefix", F.concat(F.lit(base_url), F.col("prefix"), F.col("name")).alias("url")).distinct()


def run_counts(valid_jobs: DataFrame, health: DataFrame, symbols: DataFrame, matched: DataFrame,
               expanded: DataFrame, urls: DataFrame) -> DataFrame:
    """manifest, all_symbols, matched_symbols, urls, published per valid job.

    Counts are null when the root cannot be resolved or walked; urls is null
    when any matched prefix fails. A job publishes when nothing failed."""
    jobs = with_roots(valid_jobs).select("pattern", "symbol_glob", "manifest", "root")
    root_ok = jobs.join(health.select(F.col("prefix").alias("root"), F.col("usable").alias("root_ok")), "root", "left")
    keys = ["pattern", "symbol_glob"]
    n_all = symbols.groupBy(keys).agg(F.count(F.lit(1)).alias("n_all"))
    n_matched = matched.groupBy(keys).agg(F.count(F.lit(1)).alias("n_matched"))
    bad = expanded.join(health.select("prefix", "usable"), "prefix", "left").groupBy(keys).agg(
        F.count_if(~F.coalesce(F.col("usable"), F.lit(False))).alias("n_bad"))
    n_urls = urls.groupBy("manifest").agg(F.count(F.lit(1)).alias("n_urls"))
    j = (root_ok.join(n_all, keys, "left").join(n_matched, keys, "left").join(bad, keys, "left")
         .join(n_urls, "manifest", "left"))
    root_good = F.coalesce(F.col("root_ok"), F.lit(False))
    prefixes_good = root_good & (F.coalesce(F.col("n_bad"), F.lit(0)) == 0)
    zero = F.lit(0).cast("bigint")
    return j.select(
        "manifest",
        F.when(root_good, F.coalesce("n_all", zero)).alias("all_symbols"),
        F.when(root_good, F.coalesce("n_matched", zero)).alias("matched_symbols"),
        F.when(prefixes_good, F.coalesce("n_urls", zero)).alias("urls"),
        prefixes_good.alias("published"),
        "pattern", "symbol_glob",
    )


def listing_request_counts(valid_jobs: DataFrame, buckets: DataFrame, health: DataFrame,
                           steps: DataFrame, expanded: DataFrame) -> DataFrame:
    """Requests per valid job to the archive site (browse pages) and to the
    bucket (listing pages): the root first, then every expanded prefix once the
    root lists. A recorded request costs attempts up to its first success (or
    three); an unrecorded one costs one."""
    landing = buckets.select("prefix", F.col("requests_made").alias("landing_cost"))
    walk = steps.groupBy("prefix").agg(F.sum("requests_made").alias("walk_cost"))
    cost = (health.select("prefix", "resolved", "usable")
            .join(landing, "prefix", "left").join(walk, "prefix", "left"))

    def priced(df: DataFrame, key: str) -> DataFrame:
        c = df.join(cost.withColumnRenamed("prefix", key), key, "left")
        resolved = F.coalesce(F.col("resolved"), F.lit(False))
        return c.select(
            "*",
            F.coalesce(F.col("landing_cost"), F.lit(1)).cast("bigint").alias("l_cost"),
            F.when(resolved, F.coalesce(F.col("walk_cost"), F.lit(1))).otherwise(F.lit(0)).cast("bigint").alias("w_cost"),
            F.coalesce(F.col("usable"), F.lit(False)).alias("ok"),
        )

    jobs = priced(with_roots(valid_jobs).select("pattern", "symbol_glob", "manifest", "root"), "root")
    per_prefix = priced(expanded.select("pattern", "symbol_glob", "prefix").distinct(), "prefix")
    sums = per_prefix.groupBy("pattern", "symbol_glob").agg(
        F.sum("l_cost").alias("pl"), F.sum("w_cost").alias("pw"))
    j = jobs.join(sums, ["pattern", "symbol_glob"], "left")
    zero = F.lit(0).cast("bigint")
    return j.select(
        "manifest",
        (F.col("l_cost") + F.when(F.col("ok"), F.coalesce("pl", zero)).otherwise(zero)).alias("landing_requests"),
        (F.col("w_cost") + F.when(F.col("ok"), F.coalesce("pw", zero)).otherwise(zero)).alias("listing_requests"),
    )
