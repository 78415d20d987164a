"""Keeping the object catalog current while listing pages stream in.

Pages may arrive in any order, late and more than once. Every micro-batch
stores its parsed pages (once per batch id, so a replayed batch overwrites its
own copy), lists the prefixes it touched again from all their pages received
so far, and stores what it found with the prefixes it touched. The catalog
takes each prefix from the last batch that touched it and each key from the
page fetched last, so it equals the batch catalog of the whole table, whatever
the split, order or repeats, and a batch never rewrites what it didn't touch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from mirrorlake.operators import listing as LS
from mirrorlake.operators.catalog import catalog_snapshot
from mirrorlake.session import child_names

CATALOG_COLUMNS = ["key", "prefix", "size_bytes", "last_modified", "etag", "is_archive"]

# Received pages are stored by a hash bucket of their prefix, so a batch
# reads back only the buckets it touched, not everything received so far.
PREFIX_BUCKETS = 256


def _bucket(col: str = "prefix"):
    return F.pmod(F.xxhash64(col), F.lit(PREFIX_BUCKETS)).cast("int")


def apply_pages(batch: DataFrame, batch_id: int, state_dir: str) -> None:
    spark = batch.sparkSession
    pages_dir = os.path.join(state_dir, "pages")
    stored = os.path.join(pages_dir, f"batch_id={batch_id}")
    parsed = LS.parse_listing_pages(batch).withColumn("bucket", _bucket())
    # By bucket first, or every task would write a file for each of them.
    parsed.hint("rebalance", "bucket").write.mode("overwrite").partitionBy("bucket").parquet(stored)
    mine = spark.read.schema(parsed.schema).parquet(stored)
    buckets = [r[0] for r in mine.select("bucket").distinct().collect()]
    if not buckets:
        return
    received = (spark.read.parquet(pages_dir)
                .where(F.col("bucket").isin(buckets) & (F.col("batch_id") <= batch_id))
                .drop("batch_id", "bucket"))
    touched = mine.select("prefix").distinct()
    pages = received.join(touched, "prefix", "left_semi")
    steps, outcomes = LS.walk_listings(LS.listing_requests(pages))
    LS.walked_objects(pages, steps, outcomes).write.mode("overwrite").parquet(
        os.path.join(state_dir, "objects", f"batch_id={batch_id}"))
    touched.write.mode("overwrite").parquet(os.path.join(state_dir, "touched", f"batch_id={batch_id}"))


def stream_listing_catalog(pages: DataFrame, state_dir: str, checkpoint_dir: str,
                           available_now: bool = True) -> StreamingQuery:
    """Start the stream over a streaming DataFrame of listing pages."""
    writer = (pages.writeStream.foreachBatch(lambda df, bid: apply_pages(df, bid, state_dir))
              .option("checkpointLocation", checkpoint_dir))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


CATALOG_SCHEMA = ("key string, prefix string, size_bytes bigint, last_modified timestamp_ntz, etag string, "
                  "is_archive boolean")


def current_catalog(spark: SparkSession, state_dir: str) -> DataFrame:
    """The catalog after the latest processed batch (empty before the first)."""
    touched_dir = os.path.join(state_dir, "touched")
    if not child_names(spark, touched_dir):
        return spark.createDataFrame([], CATALOG_SCHEMA)
    latest = spark.read.parquet(touched_dir).groupBy("prefix").agg(F.max("batch_id").alias("batch_id"))
    objects = spark.read.parquet(os.path.join(state_dir, "objects")).join(latest, ["prefix", "batch_id"], "left_semi")
    return catalog_snapshot(objects).select(*CATALOG_COLUMNS)
