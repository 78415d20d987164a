"""Jobs that run again, with nothing to report, or beyond old format limits."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from mirrorlake import runs
from mirrorlake.functions.listing import utc_wall_clock
from mirrorlake.plans.listing import ListingRun
from mirrorlake.plans.sync import new_run_id
from mirrorlake.sinks.mirror import arrow_uri
from mirrorlake.sources.tables import load

from table_folders import table_dirs

TABLES = table_dirs()[0]


def test_a_later_listing_sees_new_pages(spark, tmp_path):
    pages = load(spark, TABLES, "listing_pages").where("prefix like '%/'")
    first = pages.groupBy("prefix").count().orderBy("prefix").first()["prefix"]
    folder = str(tmp_path / "listing_pages.parquet")
    pages.where(F.col("prefix") == first).coalesce(1).write.parquet(folder)

    def listed():
        return {r.prefix for r in ListingRun(load(spark, TABLES, "landing_pages"), load(spark, str(tmp_path), "listing_pages")).requests.select("prefix").collect()}

    assert listed() == {first}
    pages.where(F.col("prefix") != first).limit(5).write.mode("append").parquet(folder)
    assert len(listed()) > 1


def test_a_job_without_matches_publishes_nothing_to_read(spark):
    assert runs.generate_manifest(spark, TABLES, glob="no such symbol").collect() == []
    assert runs.generate_manifest(spark, TABLES, pattern="without/placeholder/").collect() == []


def test_no_failures_give_an_empty_log(spark, tmp_path):
    for name in ("manifest_lines", "mirror_files", "fetch_responses"):
        load(spark, TABLES, name).limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    out = runs.write_failures(spark, str(tmp_path), run_id="20270101")
    assert out.columns == ["run_id", "stage", "manifest", "url", "attempts", "error"] and out.collect() == []


@pytest.mark.parametrize("zone", ["UTC", "America/New_York"])
def test_times_do_not_depend_on_the_session_zone(spark, zone):
    before = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        texts = [("2025-11-02T06:30:00.000Z",), ("2025-11-02T06:30:00",), ("2025-11-02T08:30:00+02:00",), ("soon",)]
        got = [r.t for r in spark.createDataFrame(texts, "s string").select(utc_wall_clock("s").alias("t")).collect()]
        assert got == [dt.datetime(2025, 11, 2, 6, 30)] * 3 + [None]
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_cloud_paths_are_named_for_arrow():
    assert [arrow_uri(p) for p in ("/a/b", "s3a://b/c", "gs://b/c")] == ["file:///a/b", "s3://b/c", "gs://b/c"]
