"""Catalog reports and job comparisons against the plain-Python model."""

import datetime as dt
from collections import Counter, defaultdict

from mirrorlake import runs

import brute


def as_set(df):
    return {tuple(r) for r in df.collect()}


def archives(tables):
    return {k: v for k, v in brute.catalog(tables).items() if v[4]}


def test_coverage_and_largest(spark, tables):
    have = brute.held(tables)
    per = defaultdict(lambda: [0, 0, 0, 0])
    for key, (prefix, size, *_rest) in archives(tables).items():
        per[prefix][0] += 1
        if brute.HOST + key in have:
            per[prefix][1] += 1
        else:
            per[prefix][2] += 1
            per[prefix][3] += size or 0
    assert as_set(runs.coverage_by_prefix(spark, tables)) == {(p, *v) for p, v in per.items()}
    sizes = defaultdict(int)
    for key, (prefix, size, *_rest) in archives(tables).items():
        sizes[prefix] += size or 0
    order = sorted(per, key=lambda p: (-per[p][0], p.encode()))[:20]
    want = {(p, per[p][0], sizes[p], i + 1) for i, p in enumerate(order)}
    assert as_set(runs.largest_prefixes(spark, tables)) == want


def dataset(key):
    segs = key.split("/")
    if len(segs) > 4:
        segs[4] = "SYMBOL"
    return "/".join(segs[:-1]) + "/"


def test_size_quantiles(spark, tables):
    per = defaultdict(list)
    for key, (_, size, *_rest) in archives(tables).items():
        if size is not None:
            per[dataset(key)].append(size)
    got = {r[0]: tuple(r[1:]) for r in runs.approx_archive_size_quantiles(spark, tables).collect()}
    assert set(got) == set(per)
    for ds, values in per.items():
        n, p50, p90, p99 = got[ds]
        assert n == len(values)
        for q, v in ((0.5, p50), (0.9, p90), (0.99, p99)):
            assert brute.quantile_rank_ok(values, v, q), (ds, q, v)


def test_spans_and_missing_days(spark, tables):
    days = defaultdict(set)
    for key, (prefix, *_rest) in archives(tables).items():
        d = brute.day_of(key)
        if d is not None:
            days[prefix].add(d)
    counts = Counter()
    for key, (prefix, *_rest) in archives(tables).items():
        if brute.day_of(key) is not None:
            counts[prefix] += 1
    want = {(p, min(s), max(s), counts[p], (max(s) - min(s)).days + 1) for p, s in days.items()}
    assert as_set(runs.archive_span_by_prefix(spark, tables)) == want
    missing = set()
    for p, s in days.items():
        d = min(s) + dt.timedelta(days=1)
        while d < max(s):
            if d not in s:
                missing.add((p, d))
            d += dt.timedelta(days=1)
    assert as_set(runs.missing_archive_days(spark, tables)) == missing


def test_checksums(spark, tables):
    keys = set(brute.catalog(tables))
    want = {(k, "no_checksum") for k in keys if k.endswith(".zip") and k + ".CHECKSUM" not in keys}
    want |= {(k, "no_archive") for k in keys if k.endswith(".zip.CHECKSUM") and k[: -len(".CHECKSUM")] not in keys}
    assert as_set(runs.missing_checksums(spark, tables)) == want


def test_mirror_against_catalog(spark, tables):
    cat = brute.catalog(tables)
    arch = {brute.HOST + k: v for k, v in cat.items() if v[4]}
    files = brute.rows(tables, "mirror_files")
    partial = {(r["path"], r["size_bytes"], arch[r["path"]][1]) for r in files
               if not r["path"].endswith(".done") and r["path"] in arch and arch[r["path"]][1] is not None
               and r["size_bytes"] != arch[r["path"]][1]}
    assert as_set(runs.partial_downloads(spark, tables)) == partial
    outdated = {(r["path"], r["modified_at"], arch[r["path"]][2]) for r in files
                if not r["path"].endswith(".done") and r["path"] in arch and arch[r["path"]][2] is not None
                and r["modified_at"] < arch[r["path"]][2]}
    assert as_set(runs.outdated_mirror_files(spark, tables)) == outdated
    listed = {brute.HOST + k for k in cat}
    orphans = {(r["path"], r["size_bytes"], r["path"].endswith(".done")) for r in files
               if r["path"] not in listed and not (r["path"].endswith(".done") and r["path"][:-5] in listed)}
    assert as_set(runs.orphan_mirror_files(spark, tables)) == orphans


def test_download_volume(spark, tables):
    cat = brute.catalog(tables)
    have = brute.held(tables)
    manifests = {m for m, _, _ in brute.read_manifests(tables)}
    pending = defaultdict(set)
    for m, _, u in brute.read_manifests(tables):
        if brute.path_of(u) not in have:
            pending[m].add(u)
    want = set()
    for m in manifests:
        urls = pending.get(m, set())
        keys = [u[len(brute.BASE):] if u.startswith(brute.BASE) else None for u in urls]
        unlisted = sum(1 for k in keys if k not in cat)
        size = sum(cat[k][1] or 0 for k in keys if k in cat)
        want.add((m, len(urls), unlisted, size))
    assert as_set(runs.download_volume(spark, tables)) == want


def test_catalog_merge(spark, tables):
    cat = archives(tables)
    known = {u[len(brute.BASE):] for _, _, u in brute.read_manifests(tables) if u.startswith(brute.BASE)}
    want = set()
    for k in known | set(cat):
        if k in cat:
            want.add((k, "kept" if k in known else "new", cat[k][1], cat[k][2]))
        else:
            want.add((k, "withdrawn", None, None))
    assert as_set(runs.catalog_merge(spark, tables)) == want


def test_bucket_mismatches(spark, tables):
    b = {p: v[0] for p, v in brute.resolve_buckets(tables).items() if v[0] is not None}
    want = set()
    for p, url in b.items():
        roots = [r for r in b if r != p and p.startswith(r)]
        if roots:
            r = max(roots, key=len)
            if b[r] != url:
                want.add((p, url, r, b[r]))
    assert as_set(runs.bucket_mismatches(spark, tables)) == want


def test_listing_failures(spark, tables):
    want = set()
    by = defaultdict(list)
    for r in brute.dedupe(brute.rows(tables, "landing_pages")):
        by[r["prefix"]].append(r)
    for rs in by.values():
        if not any(r["status"] == 200 and 1 <= r["attempt"] <= 3 for r in rs):
            hi = max(rs, key=lambda r: r["attempt"])
            want.add(("landing", rs[0]["page_url"], min(3, len({r["attempt"] for r in rs})), hi["status"]))
    for (p, m), info in brute.requests(tables).items():
        if info["answer"] is None:
            want.add(("listing", info["url"], min(3, info["attempts"]), info["last_status"]))
    assert as_set(runs.listing_failures(spark, tables)) == want


def test_new_archives_symbols_overlaps(spark, tables):
    gen = brute.generation(tables)
    on_disk = defaultdict(set)
    for m, _, u in brute.read_manifests(tables):
        on_disk[m].add(u)
    want = {(v["manifest"], u) for v in gen.values() if v["published"] for _, u in v["urls"]
            if u not in on_disk[v["manifest"]]}
    assert as_set(runs.new_archives(spark, tables)) == want

    urls = [u for _, _, u in brute.read_manifests(tables)]
    want = set()
    for v in gen.values():
        for s in v["symbols"]:
            head = brute.BASE + v["root"] + s + "/"
            if not any(u.startswith(head) for u in urls):
                want.add((v["root"], s))
    assert as_set(runs.new_symbols(spark, tables)) == want

    holders = defaultdict(set)
    for v in gen.values():
        if v["published"]:
            for _, u in v["urls"]:
                holders[u].add(v["manifest"])
    pairs = Counter()
    for ms in holders.values():
        for a in ms:
            for b in ms:
                if a < b:
                    pairs[(a, b)] += 1
    assert as_set(runs.overlapping_jobs(spark, tables)) == {(a, b, n) for (a, b), n in pairs.items()}


def test_generate_and_write_manifests(spark, tables):
    gen = brute.generation(tables)
    published = {v["manifest"]: v for v in gen.values() if v["published"]}
    want = {(m, u) for m, v in published.items() for _, u in v["urls"]}
    want |= {(m, None) for m, v in published.items() if not v["urls"]}
    assert as_set(runs.generate_manifests(spark, tables)) == want
    sizes = {(m, len(v["urls"]), sum(len(u.encode()) + 1 for _, u in v["urls"])) for m, v in published.items()}
    assert as_set(runs.write_manifests(spark, tables)) == sizes
    job = ("data/spot/daily/bars/SYMBOL/1m/", "*ZUSD")
    one = brute.generation(tables, [job])[job]
    want_one = {(one["manifest"], u) for _, u in one["urls"]} if one["published"] else set()
    assert as_set(runs.generate_manifest(spark, tables)) == want_one


def test_dataset_coverage(spark, tables):
    have = brute.held(tables)
    per = defaultdict(lambda: [0, 0, 0, 0, 0])
    for key, (_, size, *_rest) in archives(tables).items():
        v = per[dataset(key)]
        v[0] += 1
        if brute.HOST + key in have:
            v[1] += 1
            v[3] += size or 0
        else:
            v[2] += 1
            v[4] += size or 0
    assert as_set(runs.dataset_coverage(spark, tables)) == {(d, *v) for d, v in per.items()}


def test_stale_manifest_urls(spark, tables):
    cat = brute.catalog(tables)
    complete = {p for p, w in brute.walks(tables).items() if w[0]}
    want = set()
    for m, u in {(m, u) for m, _, u in brute.read_manifests(tables)}:
        if not u.startswith(brute.BASE):
            continue
        key = u[len(brute.BASE):]
        prefix = key[: key.rfind("/") + 1]
        if prefix in complete and key not in cat:
            want.add((m, u, prefix))
    assert as_set(runs.stale_manifest_urls(spark, tables)) == want


def test_symbol_lifecycle(spark, tables):
    per = defaultdict(list)
    for key in archives(tables):
        d = brute.day_of(key)
        segs = key.split("/")
        if d is not None and len(segs) >= 5:
            per[(dataset(key), segs[4])].append(d)
    latest = defaultdict(lambda: dt.date.min)
    for (ds, _), days in per.items():
        latest[ds] = max(latest[ds], max(days))
    want = {(ds, s, min(days), max(days), len(days), max(days) < latest[ds]) for (ds, s), days in per.items()}
    assert as_set(runs.symbol_lifecycle(spark, tables)) == want


def test_republished_archives(spark, tables):
    want = set()
    for key, (prefix, _, modified, _, _) in archives(tables).items():
        d = brute.day_of(key)
        if d is not None and modified is not None and (modified.date() - d).days > 7:
            want.add((key, prefix, d, modified, (modified.date() - d).days))
    assert as_set(runs.republished_archives(spark, tables)) == want


def test_bundle_manifests(spark, tables):
    gen = brute.generation(tables)
    published = {v["manifest"]: v for v in gen.values() if v["published"]}
    got = {(r.member, r.urls, r.bytes) for r in runs.bundle_manifests(spark, tables, dt.date(2027, 1, 1)).collect()}
    want = {(m, len(v["urls"]), sum(len(u.encode()) + 1 for _, u in v["urls"])) for m, v in published.items()}
    assert got == want
    bundles = {r.bundle for r in runs.bundle_manifests(spark, tables, dt.date(2027, 1, 1)).collect()}
    assert bundles <= {"urls/20270101.zip"}
