"""The local mirror: what it holds, what is missing, and unsafe targets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.functions.text import HTTPS, mirror_path, path_escapes_root

DONE_SUFFIX = ".done"


def scan_mirror(mirror_files: DataFrame) -> DataFrame:
    """path, has_file, has_marker: a '<path>.done' file marks <path> as done;
    any other file stands for itself. Sizes are ignored, so empty files count."""
    p = F.col("path")
    is_marker = p.endswith(DONE_SUFFIX)
    target = F.when(is_marker, F.expr(f"substring(path, 1, length(path) - {len(DONE_SUFFIX)})")).otherwise(p)
    return mirror_files.select(target.alias("path"), is_marker.alias("m")).groupBy("path").agg(
        F.bool_or(~F.col("m")).alias("has_file"), F.bool_or("m").alias("has_marker"))


def map_paths(urls: DataFrame) -> DataFrame:
    """url, path for every distinct URL."""
    return urls.select("url").distinct().select("url", mirror_path("url").alias("path"))


def pending_urls(urls: DataFrame, held: DataFrame) -> DataFrame:
    """manifest, url, path of every distinct (manifest, url) whose archive is
    neither in the mirror nor marked done. `held` is scan_mirror's output."""
    pairs = urls.select("manifest", "url").distinct().withColumn("path", mirror_path("url"))
    return pairs.join(held.select("path"), "path", "left_anti").select("manifest", "url", "path")


def unsafe_paths(rows: DataFrame) -> DataFrame:
    """Rows (manifest, line_no, url) whose URL is not https ('not_https') or
    whose mirror path leaves the root ('escapes_root')."""
    path = mirror_path("url")
    reason = (F.when(~F.col("url").startswith(HTTPS), F.lit("not_https"))
              .when(path_escapes_root(path), F.lit("escapes_root")))
    return rows.select("manifest", "line_no", "url", path.alias("path"), reason.alias("reason")).where(
        F.col("reason").isNotNull())


def mirror_usage(mirror_files: DataFrame) -> DataFrame:
    """folder, files, markers, bytes per folder of the mirror tree."""
    p = F.col("path")
    folder = F.regexp_extract(p, r"(?s)\A(.*)/", 1)
    return mirror_files.select(
        F.when(F.instr(p, "/") > 0, folder).otherwise(F.lit("")).alias("folder"),
        p.endswith(DONE_SUFFIX).alias("m"), "size_bytes",
    ).groupBy("folder").agg(
        F.count_if(~F.col("m")).alias("files"), F.count_if("m").alias("markers"),
        F.coalesce(F.sum("size_bytes"), F.lit(0)).cast("bigint").alias("bytes"))
