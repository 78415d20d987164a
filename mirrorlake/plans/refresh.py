"""Bringing a mirror up to date with checked downloads.

Sound bodies replace the copy at their path by a rename; bodies that fail a
check go to a folder beside the mirror, and the old copy stays.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.functions.text import path_escapes_root
from mirrorlake.operators.fetch import fetch_urls
from mirrorlake.operators.transfers import checked_bodies
from mirrorlake.plans.sync import append_failure_log, new_run_id
from mirrorlake.session import cut_lineage
from mirrorlake.sinks.mirror import write_bodies


def refresh_mirror(targets: DataFrame, responses: DataFrame, checks: DataFrame, catalog: DataFrame, base_url: str,
                   out_dir: str) -> DataFrame:
    """path, url, reason, attempts, size_ok, checksum_ok, result for every row
    of `targets` (path, url, reason). Archives land in `<out>/mirror`, unsound
    ones in `<out>/quarantine`, failed urls in `<out>/failure_log`."""
    targets = cut_lineage(targets, "refresh-targets")
    safe = targets.where(~path_escapes_root("path"))
    got = fetch_urls(safe.select("url"), responses, with_body=True)
    sound = F.coalesce("size_ok", F.lit(True)) & F.coalesce("checksum_ok", F.lit(True))
    judged = checked_bodies(got, checks, catalog, base_url).join(safe, "url").select(
        F.concat(F.when(sound, F.lit("mirror/")).otherwise(F.lit("quarantine/")), "path").alias("path"),
        "url", "reason", "ok", "attempts", "error", "size_ok", "checksum_ok", sound.alias("sound"),
        F.when(F.col("ok"), F.coalesce("body", F.lit(b""))).alias("body"))
    done = cut_lineage(write_bodies(judged, out_dir), "refresh-status")
    result = (F.when(~F.col("written"), F.lit("failed")).when(F.col("sound"), F.lit("stored"))
              .otherwise(F.lit("quarantined")))
    rows = done.withColumn("result", result).withColumn("path", F.regexp_replace("path", r"\A[a-z]+/", ""))
    append_failure_log(rows.where("result = 'failed'").select(
        F.lit(new_run_id()).alias("run_id"), F.lit("refresh").alias("stage"), "url", "attempts",
        F.coalesce("write_error", "error").alias("error")), os.path.join(out_dir, "failure_log"))
    none = F.lit(None).cast("boolean")
    rejected = targets.where(path_escapes_root("path")).select(
        "path", "url", "reason", F.lit(0).alias("attempts"), none.alias("size_ok"), none.alias("checksum_ok"),
        F.lit("rejected").alias("result"))
    return rows.select(rejected.columns).unionByName(rejected)
