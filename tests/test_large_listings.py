"""Listings of many keys: what each step reads of a page, and that the results stay right."""

import datetime as dt
import xml.etree.ElementTree as ET

import pytest
from pyspark.sql import functions as F

from mirrorlake.functions.listing import may_be_since, utc_wall_clock
from mirrorlake.operators import listing as LS
from mirrorlake.plans.listing import ListingRun

PAGES = "request_url string, prefix string, marker string, attempt int, status int, fetched_at timestamp_ntz, xml string"
AT = dt.datetime(2027, 1, 1)


def page(keys, after=""):
    head = f"<IsTruncated>{'true' if after else 'false'}</IsTruncated>" + (f"<NextMarker>{after}</NextMarker>" if after else "")
    return f"<ListBucketResult>{head}{''.join(f'<Contents><Key>{k}</Key></Contents>' for k in keys)}</ListBucketResult>"


def test_cursors_are_followed_without_reading_keys(spark):
    rows = [("u", "p/", None, 1, 200, AT, page(["p/a.zip"], "p/a.zip")), ("u", "p/", "p/a.zip", 1, 200, AT, page(["p/b.zip"]))]
    run = ListingRun(spark.createDataFrame([], "prefix string"), spark.createDataFrame(rows, PAGES))
    plan = LS.listing_requests(run.pages)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema" in plan and "Contents" not in plan


def test_entries_of_repeated_answers_come_once(spark):
    first = ("u", "p/", None, 1, 200, AT, page(["p/a.zip", "p/b.zip"], "p/b.zip"))
    rows = [first, first, ("u", "p/", "p/b.zip", 1, 200, AT, page(["p/c.zip"]))]
    run = ListingRun(spark.createDataFrame([], "prefix string"), spark.createDataFrame(rows, PAGES))
    assert sorted(tuple(r) for r in run.entries.collect()) == [
        ("p/", 0, 0, "file", "a.zip"), ("p/", 0, 1, "file", "b.zip"), ("p/", 1, 0, "file", "c.zip")]


def test_late_times_are_never_missed(spark):
    moment = dt.datetime(2026, 12, 18)
    texts = ["2026-12-18T00:00:00.000Z", "2026-12-17T23:59:59.999Z", "2026-12-17T20:00:00-08:00", " 2027-1-2T00:00:00Z", "2026-12-18",
             "+2027-01-01T00:00:00Z", "12027-01-01T00:00:00Z", "2026-2-3", "2025-01-01T00:00:00Z", "soon", "", None]
    rows = spark.createDataFrame([(t,) for t in texts], "t string").select(
        "t", may_be_since("t", moment).alias("maybe"), F.coalesce(utc_wall_clock("t") >= F.lit(moment).cast("timestamp_ntz"), F.lit(False)).alias("late")).collect()
    assert {r.t for r in rows if r.late} >= {texts[0], texts[2], texts[3], texts[4]}
    assert all(r.maybe for r in rows if r.late)
    assert not [r.t for r in rows if r.t and r.t.startswith("2025") and r.maybe]
