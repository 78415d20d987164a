"""Manifests: text files of archive URLs, one per line.

Two sources give the same rows. `manifest_rows` reads the line table form
(manifest, line_no, line); `read_manifest_dir` reads a folder of real `*.txt`
files with the text source.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from mirrorlake.functions.text import strip_ws

MANIFEST_SUFFIX = ".txt"

# Characters that a file name can't have, or that readers take for a pattern;
# names that start with the last two would count as hidden.
_ESCAPED = re.compile(r"[%/*?\[\]{}\\]|\A[_.]")


def file_name(manifest: str) -> str:
    """The name of a manifest's file: special characters percent-encoded."""
    return _ESCAPED.sub(lambda m: f"%{ord(m[0]):02X}", manifest)


def manifest_rows(manifest_lines: DataFrame) -> DataFrame:
    """manifest, line_no, url: every '.txt' file's lines, stripped of white
    space at both ends, blank ones dropped. Repeated URLs stay."""
    return manifest_lines.where(F.col("manifest").endswith(MANIFEST_SUFFIX)).select(
        "manifest", "line_no", strip_ws("line").alias("url")
    ).where(F.col("url") != "")


def manifest_files(manifest_lines: DataFrame) -> DataFrame:
    """Every manifest file, also those without a URL line."""
    return manifest_lines.where(F.col("manifest").endswith(MANIFEST_SUFFIX)).select("manifest").distinct()


def read_manifest_dir(spark: SparkSession, folder: str) -> DataFrame:
    """manifest, url from every `*.txt` file in a folder (not recursive).

    The folder is read whole with a file-name filter, never with a path glob,
    so file names holding glob characters ('*', '?', '[') are read exactly
    once. The name comes from the hidden `_metadata` column, which encodes it
    once more, and characters that `file_name` escaped are put back."""
    raw = spark.read.option("pathGlobFilter", "*" + MANIFEST_SUFFIX).text(folder)
    name = _decoded(_decoded(F.col("_metadata.file_name")))
    return raw.select(name.alias("manifest"), strip_ws("value").alias("url")).where(F.col("url") != "")


def _decoded(name: Column) -> Column:
    """Percent-decoded; a name that isn't encoded stays as it is."""
    return F.coalesce(F.try_url_decode(F.replace(name, F.lit("+"), F.lit("%2B"))), name)
