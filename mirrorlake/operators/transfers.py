"""Deciding what to download again, in which form, and on which machine."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from mirrorlake.functions.text import mirror_path
from mirrorlake.operators.catalog import archive_day, archives

# Monthly archive names end with '-YYYY-MM.zip'.
MONTH_RE = r"-(\d{4}-\d{2})\.zip\z"

# Running sums are taken within hash groups and shifted by the groups before,
# so no task ever orders all rows.
_SUM_GROUPS = 4096


def refetch_plan(catalog: DataFrame, mirror_files: DataFrame, urls: DataFrame, base_url: str, host: str,
                 min_lag_days: int = 7) -> DataFrame:
    """manifest, url, partial, outdated, republished, bytes, manifest_bytes:
    mirrored archives worth downloading again, once per manifest that names
    them (null when none does), and the bytes that each manifest would move."""
    listed = archives(catalog).select(
        F.concat(F.lit(host), "key").alias("path"), F.concat(F.lit(base_url), "key").alias("url"),
        F.col("size_bytes").alias("bytes"), "last_modified", archive_day(F.col("key")).alias("day"))
    no = F.lit(False)
    found = listed.join(mirror_files.select("path", "size_bytes", "modified_at"), "path").select(
        "url", "bytes",
        F.coalesce(F.col("size_bytes") != F.col("bytes"), no).alias("partial"),
        F.coalesce(F.col("modified_at") < F.col("last_modified"), no).alias("outdated"),
        F.coalesce(F.datediff(F.to_date("last_modified"), "day") > min_lag_days, no).alias("republished"),
    ).where("partial OR outdated OR republished")
    rows = found.join(urls.select("manifest", "url").distinct(), "url", "left")
    totals = rows.groupBy(F.col("manifest").alias("m")).agg(
        F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("manifest_bytes"))
    return rows.join(totals, F.col("manifest").eqNullSafe(F.col("m"))).select(
        "manifest", "url", "partial", "outdated", "republished", "bytes", "manifest_bytes")


def monthly_first(catalog: DataFrame, base_url: str) -> DataFrame:
    """series, url, first_day, last_day, bytes: every monthly archive, and the
    daily ones of months without a monthly archive. A series is a prefix with
    its first 'daily' or 'monthly' segment replaced by '*'."""
    segments = F.split("prefix", "/")
    at = F.array_position(F.transform(segments, lambda s: s.isin("daily", "monthly")), F.lit(True))
    series = F.array_join(F.transform(segments, lambda s, i: F.when(i + 1 == at, F.lit("*")).otherwise(s)), "/")
    month = F.try_to_date(F.concat(F.regexp_extract("key", MONTH_RE, 1), F.lit("-01")), "yyyy-MM-dd")
    dated = archives(catalog).select(
        series.alias("series"), F.concat(F.lit(base_url), "key").alias("url"), archive_day(F.col("key")).alias("day"),
        month.alias("month"), F.col("size_bytes").alias("bytes"))
    monthly = dated.where(F.col("month").isNotNull())
    daily = dated.where(F.col("day").isNotNull()).withColumn("month", F.trunc("day", "month"))
    uncovered = daily.join(monthly.select("series", "month").distinct(), ["series", "month"], "left_anti")
    return monthly.select("series", "url", F.col("month").alias("first_day"), F.last_day("month").alias("last_day"),
                          "bytes").unionByName(
        uncovered.select("series", "url", F.col("day").alias("first_day"), F.col("day").alias("last_day"), "bytes"))


def split_evenly(urls: DataFrame, parts: int) -> DataFrame:
    """url, part, bytes for distinct (url, bytes) rows: laid end to end, the
    bytes are cut into `parts` equal stretches and a url goes where it starts.
    So no part exceeds its share by more than one url."""
    grouped = urls.withColumn("g", F.pmod(F.xxhash64("url"), F.lit(_SUM_GROUPS)))
    totals = grouped.groupBy("g").agg(F.sum("bytes").alias("n"))
    every = Window.partitionBy(F.lit(0))  # one row per hash group
    offsets = totals.select("g", (F.sum("n").over(every.orderBy("g")) - F.col("n")).alias("offset"),
                            F.sum("n").over(every).alias("total"))
    within = F.sum("bytes").over(Window.partitionBy("g").orderBy("url")) - F.col("bytes")
    placed = grouped.withColumn("start", within).join(offsets, "g").withColumn("start", F.col("start") + F.col("offset"))
    part = F.when(F.col("total") > 0, F.least(F.expr(f"start * {parts} div total"), F.lit(parts - 1))).otherwise(F.lit(0))
    return placed.select("url", part.cast("int").alias("part"), "bytes")


def refresh_targets(pending: DataFrame, refetch: DataFrame) -> DataFrame:
    """path, url, reason: what a refresh downloads, each path once through the
    greatest of its urls. 'missing' archives are not in the mirror, 'stale'
    ones are there but partial or outdated."""
    stale = refetch.where("partial OR outdated").select(
        mirror_path("url").alias("path"), "url", F.lit("stale").alias("reason"))
    return pending.select("path", "url", F.lit("missing").alias("reason")).unionByName(stale).groupBy("path").agg(
        F.max(F.struct("url", "reason")).alias("t")).select("path", "t.url", "t.reason")


def checked_bodies(fetched: DataFrame, checks: DataFrame, catalog: DataFrame, base_url: str) -> DataFrame:
    """Fetched rows (url, ok, body and others) with size_ok and checksum_ok: whether
    the announced length equals the listed size, and the body's SHA-256 the
    published one. Null where there is nothing to compare."""
    sizes = catalog.select(F.concat(F.lit(base_url), "key").alias("url"), "size_bytes")
    rows = fetched.join(checks.select("url", "content_length", "checksum"), "url", "left").join(sizes, "url", "left")
    digest = F.lower(F.substring("checksum", 1, 64))
    body = F.coalesce("body", F.lit(b""))
    return rows.select(
        *fetched.columns,
        F.when(F.col("ok"), F.col("content_length") == F.col("size_bytes")).alias("size_ok"),
        F.when(F.col("ok") & digest.rlike(r"\A[0-9a-f]{64}\z"), digest == F.sha2(body, 256)).alias("checksum_ok"))
