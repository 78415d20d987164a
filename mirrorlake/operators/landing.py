"""Browse pages: which bucket endpoint each listing prefix points at."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.functions.text import text_between
from mirrorlake.operators.listing import answer_order

# The script statement a browse page uses to name its bucket endpoint; only
# this exact spelling counts (single quotes, one space around '=').
BUCKET_STATEMENT_START = "var BUCKET_URL = '"
BUCKET_STATEMENT_END = "';"

_MAX_ATTEMPTS = 3


def resolve_buckets(landing_pages: DataFrame) -> DataFrame:
    """prefix, bucket_url, error, attempts_recorded, requests_made, page_url,
    last_status per distinct prefix.

    The answer is the lowest attempt among 1-3 with status 200 (the one
    fetched last if that attempt was recorded twice); without one the error
    is 'fetch_failed'. bucket_url is the text of the first bucket
    statement ('no_bucket' when there is none). The extraction runs before the
    shuffle, so only the short bucket text travels, not the page."""
    ok = (F.col("status") == 200) & F.col("attempt").between(1, _MAX_ATTEMPTS)
    slim = landing_pages.select(
        "prefix", "attempt", "status", "page_url", "fetched_at",
        F.when(ok, F.struct(
            answer_order().alias("order"),
            F.col("attempt"),
            text_between("html", BUCKET_STATEMENT_START, BUCKET_STATEMENT_END).alias("bucket_url"),
        )).alias("answer"),
    )
    agg = slim.groupBy("prefix").agg(
        F.min("answer").alias("answer"),
        F.count_distinct("attempt").alias("attempts_recorded"),
        F.max(F.struct("attempt", "status")).alias("highest"),
        F.min("page_url").alias("page_url"),
    )
    return agg.select(
        "prefix",
        F.col("answer.bucket_url").alias("bucket_url"),
        F.when(F.col("answer").isNull(), F.lit("fetch_failed"))
        .when(F.col("answer.bucket_url").isNull(), F.lit("no_bucket"))
        .alias("error"),
        F.col("attempts_recorded").cast("int").alias("attempts_recorded"),
        F.coalesce(F.col("answer.attempt"), F.lit(_MAX_ATTEMPTS)).cast("int").alias("requests_made"),
        "page_url",
        F.col("highest.status").alias("last_status"),
    )


def landing_errors(buckets: DataFrame) -> DataFrame:
    """Prefixes whose browse page failed or names no bucket."""
    return buckets.where(F.col("error").isNotNull()).select(
        "prefix", "error", F.col("attempts_recorded").alias("attempts"))


def bucket_mismatches(buckets: DataFrame) -> DataFrame:
    """Prefixes whose bucket differs from that of their root: the longest other
    resolved prefix that the prefix starts with.

    Instead of a non-equi "starts with" join, a prefix is cut at the lengths
    that other prefixes have and equi-joined with them. Object keys hold at
    most 1024 bytes, which bounds the lengths fetched here."""
    resolved = buckets.where(F.col("bucket_url").isNotNull()).select("prefix", "bucket_url")
    lengths = [r[0] for r in resolved.select(F.length("prefix")).distinct().collect()]
    heads = resolved.select(
        "prefix", "bucket_url", F.explode(F.lit(lengths).cast("array<int>")).alias("n"),
    ).where(F.col("n") < F.length("prefix")).select(
        "prefix", "bucket_url", F.substring("prefix", F.lit(1), F.col("n")).alias("root"))
    roots = resolved.select(F.col("prefix").alias("root"), F.col("bucket_url").alias("root_bucket_url"))
    best = heads.join(roots, "root").groupBy("prefix", "bucket_url").agg(
        F.max(F.struct(F.length("root").alias("n"), F.col("root"), F.col("root_bucket_url"))).alias("r"))
    return best.where(F.col("r.root_bucket_url") != F.col("bucket_url")).select(
        "prefix", "bucket_url", F.col("r.root").alias("root"), F.col("r.root_bucket_url").alias("root_bucket_url"))
