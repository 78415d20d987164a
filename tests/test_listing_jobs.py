"""Listing, catalog and job queries against the plain-Python model."""

from mirrorlake import runs

import brute


def as_set(df, cols=None):
    return {tuple(r) for r in (df.select(*cols) if cols else df).collect()}


def test_resolve_buckets(spark, tables):
    got = as_set(runs.resolve_buckets(spark, tables))
    want = {(p, b[0], b[1]) for p, b in brute.resolve_buckets(tables).items()}
    assert got == want


def test_landing_errors(spark, tables):
    got = as_set(runs.landing_errors(spark, tables))
    want = {(p, b[1], b[2]) for p, b in brute.resolve_buckets(tables).items() if b[1]}
    assert got == want


def test_listing_cursors(spark, tables):
    got = as_set(runs.listing_cursors(spark, tables))
    want = set()
    for (p, m), info in brute.requests(tables).items():
        if info["answer"] is None:
            continue
        malformed, trunc, cursor = info["parsed"][:3]
        err = "malformed" if malformed else ("no_cursor" if trunc and cursor is None else None)
        want.add((p, m, None if malformed else trunc, None if malformed else cursor, err))
    assert got == want


def test_parse_listing_entries(spark, tables):
    got = as_set(runs.parse_listing_entries(spark, tables))
    want = set()
    for (p, m), info in brute.requests(tables).items():
        if info["answer"] is None:
            continue
        for pos, (kind, name) in enumerate(brute.entries_of(p, info["parsed"])):
            want.add((p, m, pos, kind, name))
    assert got == want


def test_list_prefixes(spark, tables):
    assert as_set(runs.list_prefixes(spark, tables)) == brute.list_prefixes(tables)


def test_listing_errors(spark, tables):
    got = as_set(runs.listing_errors(spark, tables))
    want = {(p, w[1], w[2]) for p, w in brute.walks(tables).items() if not w[0]}
    assert got == want


def test_catalog_snapshot(spark, tables):
    got = {r[0]: tuple(r[1:]) for r in runs.catalog_snapshot(spark, tables).collect()}
    assert got == brute.catalog(tables)


def test_validate_jobs(spark, tables):
    got = {(r[0], r[1]): tuple(r[2:]) for r in runs.validate_jobs(spark, tables).collect()}
    assert got == brute.validate_jobs(tables)


def test_generation(spark, tables):
    gen = brute.generation(tables)
    sym = as_set(runs.discover_symbols(spark, tables))
    assert sym == {(p, g, s) for (p, g), v in gen.items() for s in v["symbols"]}
    matched = as_set(runs.filter_symbols(spark, tables))
    assert matched == {(p, g, s) for (p, g), v in gen.items() for s in v["matched"]}
    expanded = as_set(runs.expand_prefixes(spark, tables))
    assert expanded == {(p, g, s, pf) for (p, g), v in gen.items() for s, pf in v["prefixes"]}
    urls = as_set(runs.build_urls(spark, tables))
    assert urls == {(v["manifest"], pf, u) for v in gen.values() for pf, u in v["urls"]}


def test_run_counts(spark, tables):
    got = {r[0]: tuple(r[1:]) for r in runs.run_counts(spark, tables).collect()}
    want = {}
    for v in brute.generation(tables).values():
        ok = v["root_ok"]
        want[v["manifest"]] = (len(v["symbols"]) if ok else None, len(v["matched"]) if ok else None,
                               v["n_urls"], v["published"])
    assert got == want


def test_listing_request_counts(spark, tables):
    got = {r[0]: (r[1], r[2]) for r in runs.listing_request_counts(spark, tables).collect()}
    assert got == brute.request_counts(tables)


def test_pending_archives(spark, tables):
    job = ("data/spot/daily/bars/SYMBOL/1m/", "*ZUSD")
    g = brute.generation(tables, [job])[job]
    have = brute.held(tables)
    want = {(u, brute.path_of(u)) for _, u in g["urls"] if brute.path_of(u) not in have}
    assert as_set(runs.pending_archives(spark, tables)) == want


def test_listing_page_sizes(spark, tables):
    reqs, ws = brute.requests(tables), brute.walks(tables)
    want = set()
    for prefix, (ok, _, _, path, _) in ws.items():
        sizes = []
        for marker, _ in path:
            info = reqs.get((prefix, marker))
            if info is None or info["answer"] is None or info["parsed"][0]:
                sizes.append(0)
            else:
                sizes.append(len([c for c in info["parsed"][5] if c["Key"]]))
        want.add((prefix, ok, len(path), sum(sizes), max(sizes)))
    assert as_set(runs.listing_page_sizes(spark, tables)) == want
