"""Incremental download of manifests into the mirror.

One run: every distinct (manifest, url) gets its mirror path; paths that the
mirror already holds (file or done-marker, any size) are skipped; paths that
would leave the mirror root are rejected; every other distinct path is
fetched once, through one of its URLs, however many lines or manifests name
it. Bodies are written atomically, the per-path outcome is stored once as a
table (so later actions never repeat downloads), failed URLs are appended to
the failure log under the run id, and each manifest's completion is
recorded. Nothing is ever deleted.
"""

from __future__ import annotations

import os
import datetime as dt
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.functions.text import mirror_path, path_escapes_root
from mirrorlake.operators.fetch import MAX_ATTEMPTS, fetch_urls
from mirrorlake.operators.mirror import scan_mirror
from mirrorlake.session import cut_lineage, path_exists
from mirrorlake.sinks.mirror import HttpFetcher, write_bodies

SYNC_COLUMNS = ["manifest", "url", "path", "action", "attempts", "bytes"]


@dataclass
class SyncRun:
    run_id: str
    rows: DataFrame      # manifest, url, path, action, attempts, bytes, error
    paths: DataFrame     # path, url, ok, attempts, status, error, bytes, written (requested paths)
    state_dir: str

    def result(self) -> DataFrame:
        return self.rows.select(*SYNC_COLUMNS)


def new_run_id() -> str:
    """Run ids sort by the time at which they were made."""
    return f"{dt.datetime.now(dt.timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"


def _targets(urls: DataFrame, mirror_files: DataFrame) -> tuple[DataFrame, DataFrame]:
    pairs = (urls.where(F.col("url").isNotNull()).select("manifest", "url").distinct()
             .withColumn("path", mirror_path("url")))
    held = scan_mirror(mirror_files).select("path", F.lit(True).alias("held"))
    # Written once: the requests and the outcome of every line start from it.
    flagged = cut_lineage(pairs.join(held, "path", "left").select(
        "manifest", "url", "path",
        F.coalesce("held", F.lit(False)).alias("held"),
        path_escapes_root("path").alias("unsafe")), "sync-targets")
    wanted = flagged.where(~F.col("held") & ~F.col("unsafe")).groupBy("path").agg(F.min("url").alias("url"))
    return flagged, wanted


def sync_manifests(spark: SparkSession, urls: DataFrame, mirror_files: DataFrame, mirror_root: str,
                   state_dir: str, responses: DataFrame | None = None, fetcher: HttpFetcher | None = None,
                   prior: DataFrame | None = None, run_id: str | None = None,
                   max_attempts: int = MAX_ATTEMPTS) -> SyncRun:
    """Run the downloader once over `urls` (manifest, url).

    The origin is either a recorded answer table `responses` (url, answers,
    body), replayed with pure column expressions, or a live `fetcher`.
    `prior` (url, prior) continues request numbering from earlier runs."""
    run_id = run_id or new_run_id()
    flagged, wanted = _targets(urls, mirror_files)
    paths_dir = os.path.join(state_dir, "paths", f"run_id={run_id}")
    paths = fetch_and_write(spark, wanted, mirror_root, paths_dir, responses, fetcher, prior, max_attempts)

    outcome = paths.select(
        "path", F.col("ok").alias("p_ok"), F.col("attempts").alias("p_attempts"),
        F.col("bytes").alias("p_bytes"), F.col("written").alias("p_written"),
        F.coalesce(F.col("write_error"), F.col("error")).alias("p_error"))
    j = flagged.join(outcome, "path", "left")
    fetched = F.coalesce(F.col("p_ok") & F.col("p_written"), F.lit(False))
    action = (F.when(F.col("held"), F.lit("skipped")).when(F.col("unsafe"), F.lit("rejected"))
              .when(fetched, F.lit("fetched")).otherwise(F.lit("failed")))
    rows = j.select(
        "manifest", "url", "path", action.alias("action"),
        F.when(F.col("held") | F.col("unsafe"), F.lit(0)).otherwise(F.col("p_attempts")).cast("int").alias("attempts"),
        F.when(fetched, F.col("p_bytes")).cast("bigint").alias("bytes"),
        F.when(~fetched & ~F.col("held") & ~F.col("unsafe"), F.col("p_error")).alias("error"),
    )
    return SyncRun(run_id, cut_lineage(rows, "sync-rows"), paths, state_dir)


def fetch_and_write(spark: SparkSession, wanted: DataFrame, mirror_root: str, status_dir: str,
                    responses: DataFrame | None = None, fetcher: HttpFetcher | None = None,
                    prior: DataFrame | None = None, max_attempts: int = MAX_ATTEMPTS) -> DataFrame:
    """Fetch every (path, url) row once, write the bodies into the mirror and
    store one status row per path at `status_dir` (written once, then read
    back, so no later action repeats a download): path, url, ok, attempts,
    status, error, bytes, written, write_error."""
    if responses is not None:
        if prior is not None:
            wanted = wanted.join(prior.select("url", "prior"), "url", "left").fillna(0, ["prior"])
        rows = fetch_urls(wanted, responses, max_attempts, with_body=True).select(
            "path", "url", "ok", "attempts", "status", "error", "bytes",
            F.when(F.col("ok"), F.coalesce("body", F.lit(b"").cast("binary"))).alias("body"))
        written = write_bodies(rows, mirror_root)
    elif fetcher is not None:
        written = fetcher.run(wanted, mirror_root).withColumn("written", F.col("ok")).withColumn(
            "write_error", F.lit(None).cast("string"))
    else:
        raise ValueError("an origin is needed: a responses table or a fetcher")
    written.write.mode("overwrite").parquet(status_dir)
    return spark.read.parquet(status_dir)


def failed_downloads(run: SyncRun) -> DataFrame:
    """run_id, stage, manifest, url, attempts, error of the run's failed fetches."""
    return run.rows.where(F.col("action") == "failed").select(
        F.lit(run.run_id).alias("run_id"), F.lit("download").alias("stage"),
        "manifest", "url", "attempts", "error")


def append_failure_log(df: DataFrame, log_dir: str) -> None:
    """Append rows to the failure log, one partition per run id; earlier runs
    stay as they are."""
    df.write.mode("append").partitionBy("run_id").parquet(log_dir)


def manifest_status(run: SyncRun, files: DataFrame) -> DataFrame:
    """manifest, urls, pending, failed, complete for every manifest file.
    Completion is judged on this run only, so an earlier failure that now
    succeeds leaves the manifest complete."""
    # run.rows holds one row per distinct (manifest, url), so plain counts
    # are distinct counts here.
    per = run.rows.groupBy("manifest").agg(
        F.count(F.lit(1)).alias("urls"),
        F.count_if(F.col("action") != "skipped").alias("pending"),
        F.count_if(F.col("action").isin("failed", "rejected")).alias("failed"))
    zero = F.lit(0).cast("bigint")
    return files.select("manifest").distinct().join(per, "manifest", "left").select(
        "manifest", F.coalesce("urls", zero).alias("urls"), F.coalesce("pending", zero).alias("pending"),
        F.coalesce("failed", zero).alias("failed"), (F.coalesce("failed", zero) == 0).alias("complete"))


def mirror_after(mirror_files: DataFrame, run: SyncRun) -> DataFrame:
    """The mirror's file list after a run: earlier files plus fetched paths."""
    new = run.paths.where(F.col("ok") & F.col("written")).select("path")
    return mirror_files.select("path").unionByName(new)


def requests_after(prior: DataFrame | None, run: SyncRun) -> DataFrame:
    """url, prior: requests made per URL up to and including this run."""
    made = run.paths.select("url", F.col("attempts").alias("n"))
    if prior is None:
        return made.select("url", F.col("n").cast("int").alias("prior"))
    return (prior.select("url", F.col("prior").alias("n")).unionByName(made)
            .groupBy("url").agg(F.sum("n").cast("int").alias("prior")))


def recorded_progress(spark: SparkSession, mirror_files: DataFrame, state_dir: str) -> tuple[DataFrame, DataFrame | None]:
    """What all runs recorded in `state_dir` left behind: the mirror's paths, and
    the requests made per URL (url, prior; None before the first run)."""
    folder = os.path.join(state_dir, "paths")
    if not path_exists(spark, folder):
        return mirror_files.select("path"), None
    done = spark.read.schema("path string, url string, ok boolean, written boolean, attempts int").parquet(folder)
    held = mirror_files.select("path").unionByName(done.where("ok and written").select("path"))
    return held, done.groupBy("url").agg(F.sum("attempts").cast("int").alias("prior"))
