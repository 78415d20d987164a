"""Downloading archives continuously as manifest lines stream in.

Each micro-batch records its (manifest, url, path) rows and fetches the
paths that are new: not in the mirror, not outside the mirror root and not
handled by an earlier batch. Outcomes are stored per batch id, so a
restarted stream skips every path it already handled and a replayed batch
overwrites its own records. The result at any time is the batch sync's
answer over all lines received so far.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mirrorlake.functions.text import mirror_path, path_escapes_root
from mirrorlake.operators.mirror import scan_mirror
from mirrorlake.plans.sync import SYNC_COLUMNS, fetch_and_write
from mirrorlake.session import child_names, path_exists
from mirrorlake.sinks.mirror import HttpFetcher
from mirrorlake.sources.manifests import manifest_rows


def _read_or_none(spark: SparkSession, path: str, before: int | None = None) -> DataFrame | None:
    if not any(n.startswith("batch_id=") for n in child_names(spark, path)):
        return None
    df = spark.read.parquet(path)
    return df if before is None else df.where(F.col("batch_id") < before)


def apply_lines(batch: DataFrame, batch_id: int, mirror_files: DataFrame, responses: DataFrame | None,
                state_dir: str, mirror_root: str, fetcher: HttpFetcher | None = None) -> None:
    spark = batch.sparkSession
    pairs = (manifest_rows(batch).select("manifest", "url").distinct()
             .withColumn("path", mirror_path("url")))
    rows_dir = os.path.join(state_dir, "rows", f"batch_id={batch_id}")
    pairs.write.mode("overwrite").parquet(rows_dir)
    pairs = spark.read.parquet(rows_dir)
    held = scan_mirror(mirror_files).select("path")
    wanted = (pairs.where(~path_escapes_root("path")).join(held, "path", "left_anti")
              .groupBy("path").agg(F.min("url").alias("url")))
    earlier = _read_or_none(spark, os.path.join(state_dir, "paths"), before=batch_id)
    if earlier is not None:
        wanted = wanted.join(earlier.select("path"), "path", "left_anti")
    fetch_and_write(spark, wanted, mirror_root, os.path.join(state_dir, "paths", f"batch_id={batch_id}"),
                    responses=responses, fetcher=fetcher)
    # A line that names a path which failed in an earlier batch is logged as
    # well, each line's URL once, whatever batch repeats it. A path is requested
    # with its first line, so the log itself tells which lines it already has.
    failures = _read_or_none(spark, os.path.join(state_dir, "paths"), before=batch_id + 1).where(
        ~(F.col("ok") & F.col("written"))).drop("url", "batch_id")
    failed = pairs.join(failures, "path").select(
        F.lit("download").alias("stage"), "manifest", "url",
        "attempts", F.coalesce("write_error", "error").alias("error"))
    log_dir = os.path.join(state_dir, "failure_log")
    if path_exists(spark, log_dir):
        logged = spark.read.schema("manifest string, url string, run_id bigint").parquet(log_dir).where(F.col("run_id") < batch_id)
        failed = failed.join(logged, ["manifest", "url"], "left_anti").select(*failed.columns)
    failed.write.mode("overwrite").parquet(os.path.join(log_dir, f"run_id={batch_id}"))


def stream_manifest_sync(lines: DataFrame, mirror_files: DataFrame, responses: DataFrame | None, state_dir: str,
                         mirror_root: str, checkpoint_dir: str, available_now: bool = True,
                         fetcher: HttpFetcher | None = None) -> StreamingQuery:
    """Start the stream over a streaming DataFrame of manifest lines
    (manifest, line_no, line), downloading from recorded `responses` or
    through a live `fetcher`."""
    writer = (lines.writeStream
              .foreachBatch(lambda df, bid: apply_lines(df, bid, mirror_files, responses, state_dir, mirror_root, fetcher))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def synced_rows(spark: SparkSession, state_dir: str, mirror_files: DataFrame) -> DataFrame:
    """manifest, url, path, action, attempts, bytes over all lines received."""
    rows = spark.read.parquet(os.path.join(state_dir, "rows")).select("manifest", "url", "path").distinct()
    held = scan_mirror(mirror_files).select("path", F.lit(True).alias("held"))
    paths = _read_or_none(spark, os.path.join(state_dir, "paths"))
    if paths is None:
        paths = spark.createDataFrame([], "path string, ok boolean, written boolean, attempts int, bytes bigint, batch_id int")
    first = paths.withColumn("rk", F.row_number().over(
        Window.partitionBy("path").orderBy("batch_id"))).where("rk = 1").select(
        "path", (F.col("ok") & F.col("written")).alias("got"), F.col("attempts").alias("n"), F.col("bytes").alias("b"))
    j = rows.join(held, "path", "left").join(first, "path", "left")
    held_c = F.coalesce("held", F.lit(False))
    unsafe = path_escapes_root("path")
    action = (F.when(held_c, F.lit("skipped")).when(unsafe, F.lit("rejected"))
              .when(F.col("got"), F.lit("fetched")).otherwise(F.lit("failed")))
    return j.select(
        "manifest", "url", "path", action.alias("action"),
        F.when(held_c | unsafe, F.lit(0)).otherwise(F.col("n")).cast("int").alias("attempts"),
        F.when(~held_c & ~unsafe & F.col("got"), F.col("b")).cast("bigint").alias("bytes"),
    ).select(*SYNC_COLUMNS)
