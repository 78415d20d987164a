"""Scanning a real mirror tree.

Only the folders that matter are listed: the distinct parent folders of the
paths a job is about to check. Each folder is listed (not recursively) by an
executor task through `pyarrow.fs`, so the scan is spread over the cluster
and works on any shared file system. Zero-byte files such as done-markers
are listed like any other file (a file-content source would skip them).
The rows have the schema of the `mirror_files` table (path relative to the
mirror root, size_bytes, modified_at), so `operators.mirror.scan_mirror`
and the sync jobs use them unchanged.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.functions.text import parent_folder
from mirrorlake.session import ship_package

MIRROR_FILES_DDL = "path string, size_bytes bigint, modified_at timestamp_ntz"
_SCHEMA = pa.schema([("path", pa.string()), ("size_bytes", pa.int64()), ("modified_at", pa.timestamp("us"))])


def list_folders(folders: DataFrame, root: str, partitions: int | None = None) -> DataFrame:
    """path, size_bytes, modified_at of every file directly inside each
    `folder` (relative to root) of the input rows."""
    from mirrorlake.sinks.mirror import open_root

    ship_package(folders.sparkSession)
    n = partitions or int(folders.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import pyarrow.fs as pafs

        fs, base = open_root(root)
        for b in batches:
            out = {"path": [], "size_bytes": [], "modified_at": []}
            for folder in b.column("folder").to_pylist():
                where = f"{base}/{folder}" if folder else base
                infos = fs.get_file_info(pafs.FileSelector(where, allow_not_found=True, recursive=False))
                for info in infos:
                    if info.type != pafs.FileType.File:
                        continue
                    rel = info.path[len(base) + 1:]
                    mtime = info.mtime
                    if mtime is not None and mtime.tzinfo is not None:
                        mtime = mtime.astimezone(dt.timezone.utc).replace(tzinfo=None)
                    out["path"].append(rel)
                    out["size_bytes"].append(info.size)
                    out["modified_at"].append(mtime)
            yield pa.RecordBatch.from_pydict(out, schema=_SCHEMA)

    return folders.select("folder").distinct().repartition(n, "folder").mapInArrow(task, MIRROR_FILES_DDL)


def mirror_files_for(paths: DataFrame, root: str) -> DataFrame:
    """The mirror files in the folders of `paths` (rows with a `path`)."""
    folders = paths.select(parent_folder("path").alias("folder")).where(F.col("folder").isNotNull())
    return list_folders(folders, root)
