"""Failure logs: requests and downloads that used up their attempts."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.functions.text import mirror_path, strip_ws


def listing_failures(buckets: DataFrame, requests: DataFrame) -> DataFrame:
    """stage, url, attempts, last_status, prefix: every browse-page or listing
    request that has rows but no success among attempts 1-3."""
    landing = buckets.where(F.col("error") == "fetch_failed").select(
        F.lit("landing").alias("stage"), F.col("page_url").alias("url"),
        F.least(F.col("attempts_recorded"), F.lit(3)).cast("int").alias("attempts"),
        F.col("last_status").cast("int").alias("last_status"), "prefix")
    listing = requests.where(~F.col("answered")).select(
        F.lit("listing").alias("stage"), F.col("request_url").alias("url"),
        F.least(F.col("attempts_recorded"), F.lit(3)).cast("int").alias("attempts"),
        F.col("last_status").cast("int").alias("last_status"), "prefix")
    return landing.unionByName(listing)


def failure_history(failure_logs: DataFrame, mirror_paths: DataFrame) -> DataFrame:
    """manifest, url, logged, mirrored: earlier download failures per URL, and
    whether the archive has reached the mirror since."""
    logs = failure_logs.where(F.col("log_file").endswith(".txt.failed")).select(
        F.regexp_replace("log_file", r"\.failed\z", "").alias("manifest"), strip_ws("line").alias("url"))
    per_url = logs.where(F.col("url") != "").groupBy("manifest", "url").agg(F.count(F.lit(1)).alias("logged"))
    have = mirror_paths.select(F.col("path").alias("p"), F.lit(True).alias("hit"))
    return per_url.join(have, mirror_path("url") == F.col("p"), "left").select(
        "manifest", "url", "logged", F.coalesce("hit", F.lit(False)).alias("mirrored"))
