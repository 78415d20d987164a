"""Named Parquet tables of an archive mirror, one file or folder per table."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# The raw inputs of a mirror: listing jobs, browse pages, bucket listing
# pages, manifests on disk, the mirror tree, the origin's download answers,
# lengths and checksums, and the append-only failure logs.
MIRROR_TABLES = (
    "catalog_jobs",
    "landing_pages",
    "listing_pages",
    "manifest_lines",
    "mirror_files",
    "fetch_responses",
    "fetch_checks",
    "failure_logs",
)


def table_path(base_dir: str, name: str) -> str:
    return os.path.join(base_dir, f"{name}.parquet")


def load(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Read one named table from a folder of `<name>.parquet` files."""
    return spark.read.parquet(table_path(base_dir, name))
