"""State tables kept as versioned Parquet folders, merged by key.

Each merge writes a complete new version (`version=N`) and never touches
the earlier ones, so readers of an older version are undisturbed and a
failed merge leaves the previous state in place. Merging the same input
again produces the same content.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession


def _versions(spark: SparkSession, table_dir: str) -> list[int]:
    jvm = spark.sparkContext._jvm
    path = jvm.org.apache.hadoop.fs.Path(table_dir)
    fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not fs.exists(path):
        return []
    found = []
    for st in fs.listStatus(path):
        name = st.getPath().getName()
        if st.isDirectory() and name.startswith("version=") and fs.exists(
                jvm.org.apache.hadoop.fs.Path(st.getPath(), "_SUCCESS")):
            found.append(int(name.split("=", 1)[1]))
    return sorted(found)


def read_latest(spark: SparkSession, table_dir: str) -> DataFrame | None:
    versions = _versions(spark, table_dir)
    if not versions:
        return None
    return spark.read.parquet(os.path.join(table_dir, f"version={versions[-1]}"))


def upsert(updates: DataFrame, table_dir: str, keys: list[str]) -> DataFrame:
    """Merge `updates` into the table by `keys`: rows of `updates` replace
    rows with the same key, other rows stay. Returns the merged table."""
    spark = updates.sparkSession
    versions = _versions(spark, table_dir)
    current = read_latest(spark, table_dir)
    merged = updates if current is None else updates.unionByName(
        current.select(*updates.columns).join(updates.select(*keys), keys, "left_anti"))
    target = os.path.join(table_dir, f"version={(versions[-1] + 1) if versions else 1}")
    merged.write.mode("errorifexists").parquet(target)
    return spark.read.parquet(target)
