"""Hand-made inputs for the corner cases of parsing, walking, globbing,
fetching and the sinks. Every page, job, URL and answer here is made up
for the test."""

import datetime as dt
import fnmatch
import os
import zipfile

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from mirrorlake.functions.glob import glob_like, glob_to_regex
from mirrorlake.operators import jobs as J
from mirrorlake.operators import listing as LS
from mirrorlake.sinks.mirror import HttpFetcher
from mirrorlake.sinks.tables import upsert
from mirrorlake.sources.manifests import read_manifest_dir

NS = 'xmlns="http://s3.amazonaws.com/doc/2006-03-01/"'
PAGES_SCHEMA = ("request_url string, prefix string, marker string, attempt int, status int, "
                "fetched_at timestamp_ntz, xml string")
T0 = dt.datetime(2027, 1, 1)


def page(keys=(), dirs=(), truncated=None, next_marker=None, ns=True):
    body = "".join(f"<Contents><Key>{k}</Key><Size>1</Size></Contents>" if k else "<Contents><Key/></Contents>"
                   for k in keys)
    body += "".join(f"<CommonPrefixes><Prefix>{d}</Prefix></CommonPrefixes>" for d in dirs)
    if truncated is not None:
        body = f"<IsTruncated>{truncated}</IsTruncated>" + body
    if next_marker is not None:
        body = (f"<NextMarker>{next_marker}</NextMarker>" if next_marker else "<NextMarker/>") + body
    root = f"<ListBucketResult {NS}>" if ns else "<ListBucketResult>"
    return f'<?xml version="1.0" encoding="UTF-8"?>\n{root}{body}</ListBucketResult>'


def pages_df(spark, rows):
    full = [(f"u/{p}/{m}", p, m, a, s, T0, x) for p, m, a, s, x in rows]
    return spark.createDataFrame(full, PAGES_SCHEMA)


def walk(spark, rows):
    pages = LS.parse_listing_pages(pages_df(spark, rows))
    steps, outcomes = LS.walk_listings(LS.listing_requests(pages))
    entries = LS.list_prefixes(pages, steps, outcomes)
    return pages, steps, outcomes, entries


def test_page_entries_and_cursor(spark):
    xml = page(keys=["p/B.ZIP", "p/a&amp;b.zip", "", "p/c.zip", "p/c.zip.CHECKSUM"], dirs=["p/", "p/ETHUSDT/"],
               truncated=" TRUE ")
    pages = LS.parse_listing_pages(pages_df(spark, [("p/", None, 1, 200, xml)]))
    entries = [tuple(r) for r in LS.parse_listing_entries(pages).orderBy("pos").select("kind", "name").collect()]
    assert entries == [("dir", "ETHUSDT"), ("file", "a&b.zip"), ("file", "c.zip")]
    cur = LS.listing_cursors(LS.listing_requests(pages)).collect()[0]
    assert (cur.is_truncated, cur.next_cursor, cur.error) == (True, "p/c.zip.CHECKSUM", None)


def test_cursor_variants(spark):
    rows = [
        ("a/", None, 1, 200, page(keys=["a/x.zip"], truncated="true", next_marker="m")),
        ("b/", None, 1, 200, page(keys=["b/x.zip"], truncated="true", next_marker="")),
        ("c/", None, 1, 200, page(keys=["c/x.zip"])),
        ("d/", None, 1, 200, page(truncated="true")),
        ("e/", None, 1, 200, "<ListBucketResult><IsTruncated>true"),
        ("f/", None, 1, 200, '<?xml version="1.0"?><Error><Code>SlowDown</Code></Error>'),
        ("g/", None, 1, 200, page(keys=["g/x.zip"], ns=False)),
    ]
    pages = LS.parse_listing_pages(pages_df(spark, rows))
    got = {r.prefix: (r.is_truncated, r.next_cursor, r.error)
           for r in LS.listing_cursors(LS.listing_requests(pages)).collect()}
    assert got == {
        "a/": (True, "m", None), "b/": (True, "b/x.zip", None), "c/": (False, None, None),
        "d/": (True, None, "no_cursor"), "e/": (None, None, "malformed"), "f/": (None, None, "malformed"),
        "g/": (False, None, None),
    }


def test_walk_outcomes(spark):
    rows = [
        # Three pages, the last one not recorded: an empty page that ends the walk.
        ("ok/", None, 1, 200, page(keys=["ok/1.zip"], truncated="true")),
        ("ok/", "ok/1.zip", 1, 503, "<Error/>"),
        ("ok/", "ok/1.zip", 2, 200, page(keys=["ok/2.zip"], truncated="true")),
        # A request nobody reaches is ignored.
        ("ok/", "zzz", 1, 200, page(keys=["ok/9.zip"])),
        # A page that hands back its own marker.
        ("self/", None, 1, 200, page(keys=["self/1.zip"], truncated="true")),
        ("self/", "self/1.zip", 1, 200, page(keys=["self/2.zip"], truncated="true", next_marker="self/1.zip")),
        # A longer loop back to the first cursor.
        ("loop/", None, 1, 200, page(keys=["loop/a.zip"], truncated="true")),
        ("loop/", "loop/a.zip", 1, 200, page(keys=["loop/b.zip"], truncated="true")),
        ("loop/", "loop/b.zip", 1, 200, page(keys=["loop/c.zip"], truncated="true", next_marker="loop/a.zip")),
        # Three failed attempts.
        ("down/", None, 1, 500, "x"), ("down/", None, 2, 500, "x"), ("down/", None, 3, 500, "x"),
        # Truncated without any cursor.
        ("stuck/", None, 1, 200, page(truncated="true")),
    ]
    _, steps, outcomes, entries = walk(spark, rows)
    got = {r.prefix: (r.ok, r.marker, r.error) for r in outcomes.collect()}
    assert got == {
        "ok/": (True, None, None), "self/": (False, "self/1.zip", "cursor_loop"),
        "loop/": (False, "loop/b.zip", "cursor_loop"), "down/": (False, None, "fetch_failed"),
        "stuck/": (False, None, "no_cursor"),
    }
    ok_steps = {(r.marker, r.page_no, r.recorded, r.requests_made) for r in steps.where("prefix = 'ok/'").collect()}
    assert ok_steps == {(None, 0, True, 1), ("ok/1.zip", 1, True, 2), ("ok/2.zip", 2, False, 1)}
    assert {(r.page_no, r.name) for r in entries.collect()} == {(0, "1.zip"), (1, "2.zip")}
    loop_steps = sorted((r.page_no, r.marker) for r in steps.where("prefix = 'loop/'").collect())
    assert loop_steps == [(0, None), (1, "loop/a.zip"), (2, "loop/b.zip")]


def paged(prefix, names, size, use_next_marker):
    """The listing pages of one prefix served with a given page size."""
    rows, marker = [], None
    keys = sorted(prefix + n for n in names)
    for start in range(0, max(len(keys), 1), size):
        chunk = keys[start:start + size]
        more = start + size < len(keys)
        nm = chunk[-1] if (more and use_next_marker) else None
        rows.append((prefix, marker, 1, 200, page(keys=chunk, truncated="true" if more else "false", next_marker=nm)))
        marker = chunk[-1] if chunk else None
    return rows


@settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))
@given(names=st.lists(st.from_regex(r"[A-Z]{1,3}-[0-9]{1,2}\.zip", fullmatch=True), min_size=0, max_size=12,
                      unique=True),
       size_a=st.integers(1, 5), size_b=st.integers(1, 5), next_marker=st.booleans())
def test_walk_same_entries_for_any_page_size(spark, names, size_a, size_b, next_marker):
    def entries(size):
        _, _, _, e = walk(spark, paged("q/", names, size, next_marker))
        return [r.name for r in e.orderBy("page_no", "pos").collect()]

    want = sorted(names)
    assert entries(size_a) == want
    assert entries(size_b) == want


SYMBOLS = ["ETHUSDT", "BTCUSDT", "WETHUSDT", "ethusdt", "USDT", "ETHUSDT_240329", "A.B", "AxB", "A[B"]
GLOBS = {
    "*USDT": {"ETHUSDT", "BTCUSDT", "WETHUSDT", "USDT"},
    "*ETHUSDT": {"ETHUSDT", "WETHUSDT"},
    "ETH*": {"ETHUSDT", "ETHUSDT_240329"},
    "???USDT": {"ETHUSDT", "BTCUSDT"},
    "[!B]*USDT": {"ETHUSDT", "WETHUSDT"},
    "A.B": {"A.B"},
    "A[B": {"A[B"},
    "A[x[]B": {"AxB", "A[B"},
    "A_B": set(),
}


def test_glob_table(spark):
    jobs = spark.createDataFrame([("p/SYMBOL/", g) for g in GLOBS], "pattern string, symbol_glob string")
    symbols = spark.createDataFrame([("p/SYMBOL/", g, s) for g in GLOBS for s in SYMBOLS],
                                    "pattern string, symbol_glob string, symbol string")
    got = {}
    for r in J.filter_symbols(symbols, jobs).collect():
        got.setdefault(r.symbol_glob, set()).add(r.symbol)
    assert {g: got.get(g, set()) for g in GLOBS} == GLOBS


GLOB_CHARS = st.sampled_from(list("ab-]![*?.\\^&|~_%/Z$") + ["é", "\n"])


@settings(max_examples=300, deadline=None)
@given(glob=st.text(GLOB_CHARS, max_size=8), names=st.lists(st.text(GLOB_CHARS, max_size=6), max_size=6))
def test_glob_matches_fnmatchcase(glob, names):
    import re

    rx = glob_to_regex(glob).replace(r"\A", "^").replace(r"\z", r"\Z")
    rx = re.sub(r"\\x\{([0-9a-f]+)\}", lambda m: "\\U%08x" % int(m.group(1), 16), rx)
    for n in names:
        assert (re.search(rx, n) is not None) == fnmatch.fnmatchcase(n, glob), (glob, n, rx)


@settings(max_examples=60, deadline=None, suppress_health_check=list(HealthCheck))
@given(glob=st.text(GLOB_CHARS, max_size=6), names=st.lists(st.text(GLOB_CHARS, max_size=5), min_size=1, max_size=5))
def test_glob_on_jvm_matches_fnmatchcase(spark, glob, names):
    df = spark.createDataFrame([(n,) for n in names], "s string")
    got = [r[0] for r in df.select(F.col("s").rlike(glob_to_regex(glob))).collect()]
    assert got == [fnmatch.fnmatchcase(n, glob) for n in names]
    like = glob_like(glob)
    if like is not None:
        assert [r[0] for r in df.select(F.col("s").like(like)).collect()] == got


def test_templates_and_names(spark):
    jobs = spark.createDataFrame([
        ("data/spot/daily/klines/SYMBOL/1m/", "*USDT"), ("a/SYMBOL/b/SYMBOL/", "*USDT"), ("a/b/", "*USDT"),
        ("a/SYMBOLX/", "*"), ("x/SYMBOL/", None), ("x/SYMBOL/", ""), ("a_b/SYMBOL/", "*"), ("a/b_SYMBOL/", "*"),
        ("a/SYMBOL", "*"),
    ], "pattern string, symbol_glob string")
    got = {(r.pattern, r.symbol_glob): (r.manifest, r.reason) for r in J.validate_jobs(jobs).collect()}
    assert got[("data/spot/daily/klines/SYMBOL/1m/", "*USDT")] == ("data_spot_daily_klines_SYMBOL_1m_$*USDT.txt", None)
    assert got[("a/SYMBOL/b/SYMBOL/", "*USDT")] == ("a_SYMBOL_b_SYMBOL_$*USDT.txt", None)
    assert got[("a/b/", "*USDT")][1] == "no_placeholder"
    assert got[("a/SYMBOLX/", "*")][1] == "no_placeholder"
    assert got[("a/SYMBOL", "*")][1] == "no_placeholder"
    assert got[("x/SYMBOL/", None)] == (None, "no_glob")
    assert got[("x/SYMBOL/", "")][1] == "no_glob"
    assert got[("a_b/SYMBOL/", "*")][1] == "name_collision"
    assert got[("a/b_SYMBOL/", "*")][1] == "no_placeholder"
    expanded = J.expand_prefixes(spark.createDataFrame(
        [("a/SYMBOL/b/SYMBOL/", "*", "X")], "pattern string, symbol_glob string, symbol string"))
    assert expanded.first().prefix == "a/X/b/X/"


def test_http_fetcher_retries_and_writes(spark, tmp_path):
    # A made-up origin: the n-th request of a URL gets the n-th answer.
    script = {
        "https://h/a/ok.zip": [(200, b"PK1", None)],
        "https://h/a/late.zip": [(500, None, "boom"), (0, None, "timeout"), (200, b"", None)],
        "https://h/a/gone.zip": [(404, None, "not found")] * 3,
    }
    calls = {}

    def transport(url):
        n = calls.get(url, 0)
        calls[url] = n + 1
        answers = script.get(url, [(404, None, "unknown")])
        return answers[min(n, len(answers) - 1)]

    waits = []
    fetcher = HttpFetcher(transport, max_concurrency=2, sleep=waits.append)
    rows = spark.createDataFrame([(u.removeprefix("https://"), u) for u in script], "path string, url string")
    root = str(tmp_path / "mirror")
    got = {r.path: (r.ok, r.attempts, r.bytes) for r in fetcher.run(rows, root).collect()}
    assert got == {"h/a/ok.zip": (True, 1, 3), "h/a/late.zip": (True, 3, 0), "h/a/gone.zip": (False, 3, None)}
    assert open(os.path.join(root, "h/a/ok.zip"), "rb").read() == b"PK1"
    assert os.path.getsize(os.path.join(root, "h/a/late.zip")) == 0
    assert not os.path.exists(os.path.join(root, "h/a/gone.zip"))
    assert sorted(os.listdir(os.path.join(root, "h/a"))) == ["late.zip", "ok.zip"]
    # A second run over the same rows finds every written file in place and
    # requests nothing again, as a retried task would.
    again = {r.path: (r.ok, r.attempts) for r in fetcher.run(rows, root).collect()}
    assert again["h/a/ok.zip"] == (True, 0) and again["h/a/late.zip"] == (True, 0)
    assert again["h/a/gone.zip"] == (False, 3)
    backoff = HttpFetcher(transport, sleep=waits.append)
    waits.clear()
    backoff.fetch_one(transport, "https://h/never")
    assert waits == [1, 2]


def test_manifest_dir_reads_glob_names_once(spark, tmp_path):
    d = tmp_path / "m"
    d.mkdir()
    (d / "d$*USDT.txt").write_text("u1\r\n\n\t u2 \nu1")
    (d / "d$*ETHUSDT.txt").write_text("u3\n")
    (d / "notes.md").write_text("x\n")
    got = sorted((r.manifest, r.url) for r in read_manifest_dir(spark, str(d)).collect())
    assert got == [("d$*ETHUSDT.txt", "u3"), ("d$*USDT.txt", "u1"), ("d$*USDT.txt", "u1"), ("d$*USDT.txt", "u2")]


def test_upsert_is_idempotent(spark, tmp_path):
    table = str(tmp_path / "t")
    a = spark.createDataFrame([("k1", 1), ("k2", 2)], "key string, v int")
    upsert(a, table, ["key"])
    b = spark.createDataFrame([("k2", 20), ("k3", 3)], "key string, v int")
    once = sorted(tuple(r) for r in upsert(b, table, ["key"]).collect())
    twice = sorted(tuple(r) for r in upsert(b, table, ["key"]).collect())
    assert once == twice == [("k1", 1), ("k2", 20), ("k3", 3)]


def test_mirror_tree_scan_sees_empty_markers(spark, tmp_path):
    from mirrorlake.operators.mirror import pending_urls, scan_mirror
    from mirrorlake.sources.mirror_tree import mirror_files_for

    root = tmp_path / "mirror"
    (root / "h" / "a").mkdir(parents=True)
    (root / "h" / "a" / "x.zip").write_bytes(b"PK")
    (root / "h" / "a" / "y.zip.done").write_bytes(b"")
    (root / "h" / "a" / "_z.zip").write_bytes(b"")
    urls = spark.createDataFrame(
        [("m.txt", "https://h/a/x.zip"), ("m.txt", "https://h/a/y.zip"), ("m.txt", "https://h/a/_z.zip"),
         ("m.txt", "https://h/a/w.zip"), ("m.txt", "https://h/b/v.zip")], "manifest string, url string")
    from mirrorlake.functions.text import mirror_path

    files = mirror_files_for(urls.select(mirror_path("url").alias("path")), str(root))
    got = {(r.path, r.size_bytes) for r in files.collect()}
    assert got == {("h/a/x.zip", 2), ("h/a/y.zip.done", 0), ("h/a/_z.zip", 0)}
    pending = {r.url for r in pending_urls(urls, scan_mirror(files)).collect()}
    assert pending == {"https://h/a/w.zip", "https://h/b/v.zip"}


def test_sync_with_live_fetcher(spark, tmp_path):
    from mirrorlake.plans.sync import sync_manifests

    # A made-up origin: one archive succeeds on the second try, one is gone.
    def transport(url, calls={}):
        calls[url] = calls.get(url, 0) + 1
        if url.endswith("ok.zip"):
            return 200, b"PK-ok", None
        if url.endswith("late.zip"):
            return (500, None, "busy") if calls[url] == 1 else (200, b"PK-late", None)
        return 404, None, "gone"

    urls = spark.createDataFrame(
        [("a.txt", "https://h/d/ok.zip"), ("b.txt", "https://h/d/ok.zip"), ("a.txt", "https://h/d/late.zip"),
         ("a.txt", "https://h/d/gone.zip"), ("a.txt", "https://h/d/have.zip"), ("a.txt", "https://h/../x.zip")],
        "manifest string, url string")
    mirror = spark.createDataFrame([("h/d/have.zip.done", 0, T0)], "path string, size_bytes bigint, modified_at timestamp_ntz")
    root = str(tmp_path / "mirror")
    run = sync_manifests(spark, urls, mirror, root, str(tmp_path / "state"),
                         fetcher=HttpFetcher(transport, max_concurrency=2, sleep=lambda s: None))
    got = {(r.manifest, r.url): (r.action, r.attempts, r.bytes) for r in run.result().collect()}
    assert got == {
        ("a.txt", "https://h/d/ok.zip"): ("fetched", 1, 5), ("b.txt", "https://h/d/ok.zip"): ("fetched", 1, 5),
        ("a.txt", "https://h/d/late.zip"): ("fetched", 2, 7), ("a.txt", "https://h/d/gone.zip"): ("failed", 3, None),
        ("a.txt", "https://h/d/have.zip"): ("skipped", 0, None), ("a.txt", "https://h/../x.zip"): ("rejected", 0, None),
    }
    assert sorted(os.listdir(os.path.join(root, "h", "d"))) == ["late.zip", "ok.zip"]
