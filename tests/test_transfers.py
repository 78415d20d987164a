"""Refetching, monthly manifests, split downloads and checked refreshes against plain Python."""

import calendar
import datetime as dt
import hashlib
import os
import re

import brute
import pytest
from pyspark.sql import functions as F

from mirrorlake import runs
from mirrorlake.operators.listing import parse_listing_pages
from mirrorlake.operators.transfers import split_evenly
from mirrorlake.sources.manifests import read_manifest_dir
from mirrorlake.sources.tables import load

S3 = "http://s3.amazonaws.com/doc/2006-03-01/"


def as_set(df):
    rows = [tuple(r) for r in df.collect()]
    assert len(rows) == len(set(rows))
    return set(rows)


def archives(tables):
    return {k: v for k, v in brute.catalog(tables).items() if k.endswith(".zip")}


def wanted_again(spark, tables):
    files = {r.path: r for r in load(spark, tables, "mirror_files").collect()}
    out = {}
    for key, (_, size, modified, *_rest) in archives(tables).items():
        f = files.get(brute.HOST + key)
        if f is None:
            continue
        day = brute.day_of(key)
        tests = (size is not None and f.size_bytes != size, modified is not None and f.modified_at < modified,
                 day is not None and modified is not None and (modified.date() - day).days > 7)
        if any(tests):
            out[brute.BASE + key] = (*tests, size)
    return out


def test_refetch_plan(spark, tables):
    manifests = {}
    for m, u in {(m, u) for m, _, u in brute.read_manifests(tables)}:
        manifests.setdefault(u, []).append(m)
    rows = [(m, u, *v) for u, v in wanted_again(spark, tables).items() for m in manifests.get(u, [None])]
    total = {}
    for r in rows:
        total[r[0]] = total.get(r[0], 0) + (r[-1] or 0)
    assert as_set(runs.refetch_plan(spark, tables)) == {(*r, total[r[0]]) for r in rows}


def test_monthly_first_manifest(spark, tables, tmp_path):
    monthly, daily = [], []
    for key, (prefix, size, *_rest) in archives(tables).items():
        segments = prefix.split("/")
        at = next((i for i, s in enumerate(segments) if s in ("daily", "monthly")), None)
        if at is not None:
            segments[at] = "*"
        series, url = "/".join(segments), brute.BASE + key
        month = re.search(r"-(\d{4})-(0[1-9]|1[0-2])\.zip\Z", key)
        if month:
            y, m = int(month[1]), int(month[2])
            monthly.append((series, url, dt.date(y, m, 1), dt.date(y, m, calendar.monthrange(y, m)[1]), size))
        elif brute.day_of(key):
            daily.append((series, url, brute.day_of(key), brute.day_of(key), size))
    covered = {(s, first) for s, _, first, *_rest in monthly}
    want = set(monthly) | {r for r in daily if (r[0], r[2].replace(day=1)) not in covered}
    assert as_set(runs.monthly_first_manifest(spark, tables, str(tmp_path))) == want
    assert {r.url for r in read_manifest_dir(spark, str(tmp_path / "urls")).collect()} == {r[1] for r in want}


def test_split_download(spark, tables, tmp_path):
    rows = runs.split_download(spark, tables, 5, str(tmp_path)).collect()
    listed = brute.catalog(tables)
    pending = {r.url for r in runs.pending_urls(spark, tables).collect()}
    assert sorted(r.url for r in rows) == sorted(pending)
    assert all(r.bytes == max((listed.get(r.url.removeprefix(brute.BASE)) or (0, 0))[1] or 0, 0) for r in rows)
    sums = [sum(r.bytes for r in rows if r.part == p) for p in range(5)]
    assert max(sums) <= sum(sums) / 5 + max((r.bytes for r in rows), default=0)
    assert sorted(os.listdir(tmp_path / "urls"))[-5:] == [f"part-{p:03d}.txt" for p in range(5)]


@pytest.mark.parametrize("sizes", [[], [0, 0, 0], [7], [100, 1, 1, 1, 1, 0], [3] * 50])
def test_even_parts_of_odd_sizes(spark, sizes):
    df = spark.createDataFrame([(f"u{i}", s) for i, s in enumerate(sizes)], "url string, bytes long")
    rows = split_evenly(df, 3).collect()
    assert sorted((r.url, r.bytes) for r in rows) == sorted((f"u{i}", s) for i, s in enumerate(sizes))
    for p in range(3):
        assert sum(r.bytes for r in rows if r.part == p) <= sum(sizes) / 3 + max(sizes, default=0)


def test_refresh_mirror(spark, tables, tmp_path):
    got = {r.path: r for r in runs.refresh_mirror(spark, tables, str(tmp_path)).collect()}
    pending = {}
    for r in runs.pending_urls(spark, tables).collect():
        pending[r.path] = max(pending.get(r.path, ""), r.url, key=str.encode)
    stale = {u.removeprefix("https://"): u for u, v in wanted_again(spark, tables).items() if v[0] or v[1]}
    assert {p: (r.url, r.reason) for p, r in got.items()} == {
        **{p: (u, "missing") for p, u in pending.items()}, **{p: (u, "stale") for p, u in stale.items()}}
    checks = {r.url: r for r in load(spark, tables, "fetch_checks").collect()}
    bodies = {r.url: r.body for r in load(spark, tables, "fetch_responses").select("url", "body").collect()}
    listed = brute.catalog(tables)
    for path, r in got.items():
        if r.result in ("failed", "rejected"):
            assert (r.size_ok, r.checksum_ok) == (None, None)
            continue
        c, size = checks.get(r.url), (listed.get(r.url.removeprefix(brute.BASE)) or (None, None))[1]
        length = c.content_length if c else None
        assert r.size_ok == (None if length is None or size is None else length == size)
        digest = ((c.checksum if c else None) or "")[:64].lower()
        body = bytes(bodies[r.url] or b"")
        assert r.checksum_ok == (digest == hashlib.sha256(body).hexdigest() if re.fullmatch("[0-9a-f]{64}", digest) else None)
        bad = r.size_ok is False or r.checksum_ok is False
        assert r.result == ("quarantined" if bad else "stored")
        assert (tmp_path / ("quarantine" if bad else "mirror") / path).read_bytes() == body


def test_which_pages_are_well_formed_listings(spark):
    body = "<IsTruncated>true</IsTruncated><NextMarker>m</NextMarker>"
    good = [
        f'<ListBucketResult xmlns="{S3}">{body}</ListBucketResult>\n',
        f"<?xml version='1.0'?><!-- a -->\n<ListBucketResult>{body}</ListBucketResult><!-- b -->",
        f'<ListBucketResult xmlns="{S3}" xmlns:x="urn:x">{body}</ListBucketResult>',
        f'<s3:ListBucketResult xmlns:s3="{S3}">{re.sub("<(/?)", r"<\1s3:", body)}</s3:ListBucketResult>',
    ]
    bad = [
        f"<ListBucketResult>{body}</ListBucketResult>text", f"<ListBucketResult>{body}</ListBucketResult><a/>",
        f'<ListBucketResult xmlns="urn:x">{body}</ListBucketResult>', f"<ListBucketResults>{body}</ListBucketResults>",
        f'<x:ListBucketResult xmlns:x="urn:x" xmlns="{S3}">{body}</x:ListBucketResult>', "<Error/>", "",
    ]
    rows = spark.createDataFrame([(i, x) for i, x in enumerate(good + bad)], "attempt int, xml string").select(
        F.lit("p/").alias("prefix"), F.lit(None).cast("string").alias("marker"), "attempt", F.lit(200).alias("status"),
        F.current_timestamp().alias("fetched_at"), F.lit("u").alias("request_url"), "xml")
    got = {r.attempt: (r.malformed, r.page and r.page.NextMarker) for r in parse_listing_pages(rows).collect()}
    assert [got[i] for i in range(len(good))] == [(False, "m")] * len(good)
    assert all(got[i][0] for i in range(len(good), len(got)))
