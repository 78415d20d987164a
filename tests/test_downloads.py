"""Manifest, mirror and download jobs against the plain-Python model."""

import os
from collections import Counter, defaultdict

from pyspark.sql import functions as F

from mirrorlake import runs

import brute


def as_set(df):
    return {tuple(r) for r in df.collect()}


def test_read_manifests(spark, tables):
    got = Counter(tuple(r) for r in runs.read_manifests(spark, tables).collect())
    assert got == Counter(brute.read_manifests(tables))


def test_map_paths_and_unsafe(spark, tables):
    urls = {u for _, _, u in brute.read_manifests(tables)}
    assert as_set(runs.map_paths(spark, tables)) == {(u, brute.path_of(u)) for u in urls}
    want = set()
    for m, n, u in brute.read_manifests(tables):
        p = brute.path_of(u)
        reason = "not_https" if not u.startswith("https://") else ("escapes_root" if brute.unsafe(p) else None)
        if reason:
            want.add((m, n, u, p, reason))
    assert as_set(runs.unsafe_paths(spark, tables)) == want


def test_scan_and_pending(spark, tables):
    files = brute.rows(tables, "mirror_files")
    flags = defaultdict(lambda: [False, False])
    for r in files:
        p = r["path"]
        if p.endswith(".done"):
            flags[p[:-5]][1] = True
        else:
            flags[p][0] = True
    assert as_set(runs.scan_mirror(spark, tables)) == {(p, f, m) for p, (f, m) in flags.items()}
    have = brute.held(tables)
    want = {(m, u, brute.path_of(u)) for m, _, u in brute.read_manifests(tables) if brute.path_of(u) not in have}
    assert as_set(runs.pending_urls(spark, tables)) == want


def test_sync_manifests_writes_mirror(spark, tables):
    want, outcome = brute.sync(tables)
    got = {(r[0], r[1]): tuple(r[2:]) for r in runs.sync_manifests(spark, tables).collect()}
    assert got == want
    requested = Counter(url for url, *_ in outcome.values())
    assert max(requested.values(), default=1) == 1


def test_write_mirror_bytes(spark, tables, tmp_path):
    _, bodies = brute.responses(tables)
    out = str(tmp_path / "run")
    rows = runs.write_mirror(spark, tables, out).collect()
    by_path = {r["path"]: r for r in rows}
    _, outcome = brute.sync(tables)
    assert set(by_path) >= set(outcome)
    for path, (url, ok, n, size) in outcome.items():
        assert (by_path[path]["ok"], by_path[path]["attempts"], by_path[path]["bytes"]) == (ok, n, size)
    unsafe = [r for r in rows if r["error"] == "unsafe_path"]
    assert all(r["attempts"] == 0 and not r["ok"] for r in unsafe)
    # The mirror holds exactly the ok bodies, byte for byte, and no temporary files.
    root = os.path.join(out, "mirror")
    on_disk = {os.path.relpath(os.path.join(b, f), root) for b, _, fs in os.walk(root) for f in fs}
    assert on_disk == {p for p, (_, ok, _, _) in outcome.items() if ok}
    for path, (url, ok, n, size) in outcome.items():
        if ok:
            with open(os.path.join(root, path), "rb") as f:
                assert f.read() == (bodies.get(url) or b"")


def test_resume_and_until_complete(spark, tables):
    first, outcome1 = brute.sync(tables)
    have = brute.held(tables) | {p for p, (_, ok, _, _) in outcome1.items() if ok}
    prior = {url: n for url, _, n, _ in outcome1.values()}
    second, _ = brute.sync(tables, have, prior)
    got = {(r[0], r[1]): tuple(r[2:]) for r in runs.resume_sync(spark, tables).collect()}
    assert got == second

    final = {(r[0], r[1]): tuple(r[2:]) for r in runs.sync_until_complete(spark, tables).collect()}
    have, prior, k, fetched_in, requests = brute.held(tables), {}, 0, {}, Counter()
    while True:
        k += 1
        rows, outcome = brute.sync(tables, have, prior)
        if k == 1:
            base = rows
        new = 0
        for p, (url, ok, n, _) in outcome.items():
            requests[p] += n
            prior[url] = prior.get(url, 0) + n
            if ok:
                fetched_in[p] = k
                have.add(p)
                new += 1
        if new == 0:
            break
    for (m, u), (p, action, _, _) in base.items():
        if action == "skipped":
            want = (p, "mirrored_before", None, 0)
        elif action == "rejected":
            want = (p, "rejected", None, 0)
        elif p in fetched_in:
            want = (p, "fetched", fetched_in[p], requests[p])
        else:
            want = (p, "failed", k, requests[p])
        assert final[(m, u)] == want


def test_manifest_status(spark, tables):
    rows, _ = brute.sync(tables)
    files = {r["manifest"] for r in brute.rows(tables, "manifest_lines") if r["manifest"].endswith(".txt")}
    want = {}
    for m in files:
        mine = {u: v for (mm, u), v in rows.items() if mm == m}
        failed = sum(1 for v in mine.values() if v[1] in ("failed", "rejected"))
        pending = sum(1 for v in mine.values() if v[1] != "skipped")
        want[m] = (len(mine), pending, failed, failed == 0)
    got = {r[0]: tuple(r[1:]) for r in runs.manifest_status(spark, tables).collect()}
    assert got == want


def test_write_failures(spark, tables):
    answers, _ = brute.responses(tables)
    have = brute.held(tables)
    want = set()
    for m, u in {(m, u) for m, _, u in brute.read_manifests(tables)}:
        if brute.path_of(u) in have:
            continue
        ok, n, _, err = brute.fetch(answers, u)
        if not ok:
            want.add(("download", m, u, 3, err))
    got = {tuple(r[1:]) for r in runs.write_failures(spark, tables).collect()}
    assert got == want


def test_manifest_line_quality_and_duplicates(spark, tables):
    per = defaultdict(list)
    for r in sorted(brute.rows(tables, "manifest_lines"), key=lambda r: r["line_no"]):
        per[r["manifest"]].append(r["line"])
    want = {}
    for m, lines in per.items():
        stripped = [x.strip() for x in lines]
        nonblank = [s for s in stripped if s]
        want[m] = (len(lines), len(lines) - len(nonblank),
                   sum(1 for x, s in zip(lines, stripped) if s and s != x),
                   len(nonblank) - len(set(nonblank)), len(set(nonblank)))
    got = {r[0]: tuple(r[1:]) for r in runs.manifest_line_quality(spark, tables).collect()}
    assert got == want
    lines_per, manifests_per = Counter(), defaultdict(set)
    for m, _, u in brute.read_manifests(tables):
        lines_per[u] += 1
        manifests_per[u].add(m)
    dup = {(u, n, len(manifests_per[u])) for u, n in lines_per.items() if n > 1}
    assert as_set(runs.duplicate_urls(spark, tables)) == dup


def test_approx_distinct_urls(spark, tables):
    exact = defaultdict(set)
    for m, _, u in brute.read_manifests(tables):
        exact[m].add(u)
    got = {r[0]: r[1] for r in runs.approx_distinct_urls(spark, tables).collect()}
    assert set(got) == set(exact)
    for m, urls in exact.items():
        n = len(urls)
        if n < 100:
            assert got[m] == n
        else:
            assert abs(got[m] - n) <= 0.05 * n


def test_failure_history(spark, tables):
    have = brute.held(tables)
    per = Counter()
    for r in brute.rows(tables, "failure_logs"):
        if r["log_file"].endswith(".txt.failed"):
            u = r["line"].strip()
            if u:
                per[(r["log_file"][: -len(".failed")], u)] += 1
    want = {(m, u, n, brute.path_of(u) in have) for (m, u), n in per.items()}
    assert as_set(runs.failure_history(spark, tables)) == want


def test_mirror_usage(spark, tables):
    want = defaultdict(lambda: [0, 0, 0])
    for r in brute.rows(tables, "mirror_files"):
        p = r["path"]
        folder = p.rsplit("/", 1)[0] if "/" in p else ""
        want[folder][1 if p.endswith(".done") else 0] += 1
        want[folder][2] += r["size_bytes"]
    assert as_set(runs.mirror_usage(spark, tables)) == {(f, *v) for f, v in want.items()}


def test_mirror_merge(spark, tables):
    _, outcome = brute.sync(tables)
    _, bodies = brute.responses(tables)
    want = {r["path"]: (r["size_bytes"], "existing") for r in brute.rows(tables, "mirror_files")}
    for p, (url, ok, _, size) in outcome.items():
        if ok:
            want[p] = (size, "fetched")
    got = {r[0]: (r[1], r[2]) for r in runs.mirror_merge(spark, tables).collect()}
    assert got == want


def test_sync_counts_requests_once_per_path(spark, tables):
    df = runs.sync_manifests(spark, tables)
    per_path = df.where(F.col("action").isin("fetched", "failed")).groupBy("path").agg(
        F.countDistinct("attempts").alias("n"))
    assert per_path.where("n > 1").count() == 0
