"""Plain-Python model of the mirror jobs, for checking the Spark versions.

Written straight from the rules the jobs follow, with the standard library:
ElementTree for listing pages, fnmatch for globs, str.strip for lines and
loops for the paged walk. It loads whole tables into memory, which is only
fine for the small test tables.
"""

from __future__ import annotations

import datetime as dt
import fnmatch
import math
import re
import xml.etree.ElementTree as ET
from collections import defaultdict

import pyarrow.parquet as pq

S3_NS = "http://s3.amazonaws.com/doc/2006-03-01/"
BASE = "https://archive.example/"
HOST = "archive.example/"


def rows(d: str, name: str) -> list[dict]:
    return pq.read_table(f"{d}/{name}.parquet").to_pylist()


def dedupe(rs: list[dict]) -> list[dict]:
    seen, out = set(), []
    for r in rs:
        k = tuple((k, repr(v)) for k, v in sorted(r.items()))
        if k not in seen:
            seen.add(k)
            out.append(r)
    return out


def answers_first(rs):
    """Successful rows of one request, the answering one first: lowest
    attempt, then the one fetched last."""
    ok = [r for r in rs if r["status"] == 200 and 1 <= r["attempt"] <= 3]
    ok.sort(key=lambda r: r["fetched_at"], reverse=True)
    ok.sort(key=lambda r: r["attempt"])
    return ok


# -- browse pages -----------------------------------------------------------

def resolve_buckets(d):
    by = defaultdict(list)
    for r in dedupe(rows(d, "landing_pages")):
        by[r["prefix"]].append(r)
    out = {}
    for p, rs in by.items():
        ok = answers_first(rs)
        attempts = len({r["attempt"] for r in rs})
        cost = ok[0]["attempt"] if ok else 3
        if not ok:
            out[p] = (None, "fetch_failed", attempts, cost)
            continue
        html = ok[0]["html"]
        start = "var BUCKET_URL = '"
        i = html.find(start)
        j = html.find("';", i + len(start)) if i >= 0 else -1
        if i < 0 or j < 0:
            out[p] = (None, "no_bucket", attempts, cost)
        else:
            out[p] = (html[i + len(start):j], None, attempts, cost)
    return out


# -- listing pages ----------------------------------------------------------

def parse(xml: str):
    """(malformed, is_truncated, cursor, dirs, keys, contents)."""
    try:
        root = ET.fromstring(xml.encode("utf-8"))
    except ET.ParseError:
        return True, None, None, [], [], []
    if root.tag not in (f"{{{S3_NS}}}ListBucketResult", "ListBucketResult"):
        return True, None, None, [], [], []
    ns = f"{{{S3_NS}}}" if root.tag.startswith("{") else ""

    def kids(el, name):
        return [c for c in el if c.tag == ns + name]

    trunc_el = kids(root, "IsTruncated")
    truncated = bool(trunc_el) and (trunc_el[0].text or "").strip().lower() == "true"
    dirs = []
    for cp in kids(root, "CommonPrefixes"):
        for p in kids(cp, "Prefix"):
            dirs.append(p.text or "")
    contents = []
    for c in kids(root, "Contents"):
        def t(name):
            e = kids(c, name)
            return (e[0].text or "") if e else None
        contents.append({"Key": t("Key"), "Size": t("Size"), "LastModified": t("LastModified"), "ETag": t("ETag")})
    keys = [c["Key"] for c in contents if c["Key"]]
    nm = kids(root, "NextMarker")
    next_marker = (nm[0].text or "") if nm else None
    cursor = None
    if truncated:
        cursor = next_marker if next_marker else (keys[-1] if keys else None)
    return False, truncated, cursor, dirs, keys, contents


def requests(d):
    by = defaultdict(list)
    for r in dedupe(rows(d, "listing_pages")):
        by[(r["prefix"], r["marker"])].append(r)
    out = {}
    for k, rs in by.items():
        ok = answers_first(rs)
        hi = max(rs, key=lambda r: r["attempt"])
        info = {"answer": ok[0] if ok else None, "attempts": len({r["attempt"] for r in rs}),
                "cost": ok[0]["attempt"] if ok else 3, "url": rs[0]["request_url"], "last_status": hi["status"]}
        if ok:
            info["parsed"] = parse(ok[0]["xml"])
        out[k] = info
    return out


def entries_of(prefix, parsed):
    malformed, _, _, dirs, _, contents = parsed
    if malformed:
        return []
    out = []
    for p in dirs:
        name = p[len(prefix):].strip("/")
        if name:
            out.append(("dir", name))
    for c in contents:
        key = c["Key"]
        if key and key.endswith(".zip"):
            name = key[len(prefix):]
            if name:
                out.append(("file", name))
    return out


def walks(d):
    """prefix -> (ok, fail_marker, error, [(marker, page_no)], cost)."""
    reqs = requests(d)
    out = {}
    for prefix in {p for (p, m) in reqs if m is None}:
        marker, seen, path, cost = None, set(), [], 0
        result = None
        while True:
            seen.add(marker)
            path.append(marker)
            info = reqs.get((prefix, marker))
            if info is None:
                cost += 1
                result = (True, None, None)
                break
            cost += info["cost"]
            if info["answer"] is None:
                result = (False, marker, "fetch_failed")
                break
            malformed, truncated, cursor = info["parsed"][:3]
            if malformed:
                result = (False, marker, "malformed")
                break
            if not truncated:
                result = (True, None, None)
                break
            if cursor is None:
                result = (False, marker, "no_cursor")
                break
            if cursor in seen:
                result = (False, marker, "cursor_loop")
                break
            marker = cursor
        out[prefix] = (*result, [(m, i) for i, m in enumerate(path)], cost)
    return out


def list_prefixes(d):
    reqs, ws = requests(d), walks(d)
    out = set()
    for prefix, (ok, _, _, path, _) in ws.items():
        if not ok:
            continue
        for marker, page_no in path:
            info = reqs.get((prefix, marker))
            if info is None:
                continue
            for pos, (kind, name) in enumerate(entries_of(prefix, info["parsed"])):
                out.add((prefix, page_no, pos, kind, name))
    return out


def usable(d):
    buckets, ws = resolve_buckets(d), walks(d)
    return {p: b[0] is not None and ws.get(p, (True,))[0] for p, b in buckets.items()}


def utc_naive(text):
    if text is None:
        return None
    try:
        t = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    except ValueError:
        return None
    if t.tzinfo is not None:
        t = t.astimezone(dt.timezone.utc).replace(tzinfo=None)
    return t


def catalog(d):
    reqs, ws = requests(d), walks(d)
    best = {}
    for prefix, (ok, _, _, path, _) in ws.items():
        if not ok:
            continue
        for marker, page_no in path:
            info = reqs.get((prefix, marker))
            if info is None or info["parsed"][0]:
                continue
            fetched = info["answer"]["fetched_at"]
            for c in info["parsed"][5]:
                if not c["Key"]:
                    continue
                rank = (fetched, page_no)
                if c["Key"] not in best or rank > best[c["Key"]][0]:
                    best[c["Key"]] = (rank, prefix, c)
    out = {}
    for key, (_, prefix, c) in best.items():
        try:
            size = int(c["Size"].strip()) if c["Size"] is not None else None
        except ValueError:
            size = None
        etag = c["ETag"].strip('"') if c["ETag"] is not None else None
        out[key] = (prefix, size, utc_naive(c["LastModified"]), etag, key.endswith(".zip"))
    return out


# -- jobs -------------------------------------------------------------------

def manifest_name(p, g):
    return None if p is None or g is None else p.replace("/", "_") + "$" + g + ".txt"


def validate_jobs(d, collisions=True):
    pairs = sorted({(r["pattern"], r["symbol_glob"]) for r in rows(d, "catalog_jobs")}, key=repr)
    names = defaultdict(int)
    for p, g in pairs:
        if manifest_name(p, g) is not None:
            names[manifest_name(p, g)] += 1
    out = {}
    for p, g in pairs:
        m = manifest_name(p, g)
        if g is None or g == "":
            reason = "no_glob"
        elif p is None or not p.endswith("/") or "SYMBOL" not in p.split("/"):
            reason = "no_placeholder"
        elif collisions and names[m] > 1:
            reason = "name_collision"
        else:
            reason = None
        out[(p, g)] = (m, reason is None, reason)
    return out


def generation(d, jobs=None):
    """Per valid job: symbols, matched, prefixes, urls, counts, published."""
    valid = jobs if jobs is not None else [k for k, v in validate_jobs(d).items() if v[1]]
    entries = list_prefixes(d)
    use = usable(d)
    dirs = defaultdict(set)
    files = defaultdict(set)
    for prefix, _, _, kind, name in entries:
        (dirs if kind == "dir" else files)[prefix].add(name)
    out = {}
    for p, g in valid:
        root = p.split("SYMBOL")[0]
        root_ok = use.get(root, False)
        symbols = sorted(dirs.get(root, set())) if root_ok else []
        matched = [s for s in symbols if fnmatch.fnmatchcase(s, g)]
        prefixes = [(s, p.replace("SYMBOL", s)) for s in matched]
        bad = [pf for _, pf in prefixes if not use.get(pf, False)]
        urls = {(pf, BASE + pf + n) for _, pf in prefixes if use.get(pf, False) for n in files.get(pf, set())}
        out[(p, g)] = {
            "manifest": manifest_name(p, g), "root": root, "root_ok": root_ok, "symbols": symbols,
            "matched": matched, "prefixes": prefixes, "urls": urls, "published": root_ok and not bad,
            "n_urls": len(urls) if root_ok and not bad else None,
        }
    return out


def request_counts(d):
    buckets, ws, gen = resolve_buckets(d), walks(d), generation(d)

    def costs(prefix):
        b = buckets.get(prefix)
        landing = b[3] if b else 1
        resolved = b is not None and b[0] is not None
        walk = (ws[prefix][4] if prefix in ws else 1) if resolved else 0
        return landing, walk

    out = {}
    for job, g in gen.items():
        lr, wr = costs(g["root"])
        if g["root_ok"]:
            for _, pf in g["prefixes"]:
                a, b = costs(pf)
                lr, wr = lr + a, wr + b
        out[g["manifest"]] = (lr, wr)
    return out


# -- manifests and downloads ------------------------------------------------

def read_manifests(d):
    out = []
    for r in rows(d, "manifest_lines"):
        if r["manifest"].endswith(".txt"):
            u = r["line"].strip()
            if u:
                out.append((r["manifest"], r["line_no"], u))
    return out


def held(d):
    have = set()
    for r in rows(d, "mirror_files"):
        p = r["path"]
        have.add(p[:-5] if p.endswith(".done") else p)
    return have


def path_of(url):
    return url.replace("https://", "")


def unsafe(path):
    return path == "" or path.startswith("/") or ".." in path.split("/")


def fetch(answers_by_url, url, prior=0, attempts=3):
    answers = answers_by_url.get(url) or [{"status": 404, "error": None}]
    last = None
    for k in range(1, attempts + 1):
        a = answers[min(prior + k, len(answers)) - 1]
        last = a
        if a["status"] == 200:
            return True, k, 200, None
    return False, attempts, last["status"], last["error"]


def responses(d):
    rs = rows(d, "fetch_responses")
    return {r["url"]: r["answers"] for r in rs}, {r["url"]: r["body"] for r in rs}


def sync(d, have=None, prior=None):
    answers, bodies = responses(d)
    have = held(d) if have is None else have
    prior = prior or {}
    pairs = sorted({(m, u) for m, _, u in read_manifests(d)})
    by_path = defaultdict(set)
    for m, u in pairs:
        by_path[path_of(u)].add(u)
    outcome = {}
    for path, urls in by_path.items():
        if path in have or unsafe(path):
            continue
        url = min(urls)
        ok, n, status, err = fetch(answers, url, prior.get(url, 0))
        size = len(bodies.get(url) or b"") if ok else None
        outcome[path] = (url, ok, n, size)
    out = {}
    for m, u in pairs:
        p = path_of(u)
        if p in have:
            out[(m, u)] = (p, "skipped", 0, None)
        elif unsafe(p):
            out[(m, u)] = (p, "rejected", 0, None)
        else:
            _, ok, n, size = outcome[p]
            out[(m, u)] = (p, "fetched" if ok else "failed", n, size if ok else None)
    return out, outcome


def quantile_rank_ok(values, got, q):
    """Is `got` a value whose rank in sorted order is within 1% of ceil(q*n)?"""
    s = sorted(values)
    n = len(s)
    target = math.ceil(q * n)
    tol = 0.01 * n
    return any(abs((i + 1) - target) <= tol for i, v in enumerate(s) if v == got)


DAY = re.compile(r"-(\d{4}-\d{2}-\d{2})\.zip\Z")


def day_of(key):
    m = DAY.search(key)
    if not m:
        return None
    try:
        return dt.date.fromisoformat(m.group(1))
    except ValueError:
        return None
