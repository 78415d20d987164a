"""Downloads in pieces from an origin in memory. All archives are made up."""

import hashlib
import io
import os

import pytest

from mirrorlake.plans.sync import sync_manifests
from mirrorlake.sinks.mirror import open_root
from mirrorlake.sinks.pieces import PieceFetcher, _Store, file_digests

DATA = bytes(range(256)) * 40


def make_origin(archives, breaks=None):
    """An origin that serves {url: (version, bytes)}. Each transfer ends after
    `breaks` bytes. It is defined in here, so that executors receive it whole."""

    class Stream(io.BytesIO):
        def __init__(self, data, log):
            super().__init__(data)
            self.log = log

        def read(self, size=-1):
            if breaks is not None:
                size = min(size, breaks - self.tell())
                if size <= 0:
                    raise OSError("connection lost")
            data = super().read(size)
            self.log.append(len(data))
            return data

    class Origin:
        def __init__(self):
            self.reads, self.starts = [], []

        def stat(self, url):
            if url not in archives:
                raise OSError("not found")
            version, data = archives[url]
            return version, len(data)

        def open(self, url, start, version):
            self.starts.append(start)
            return Stream(archives[url][1][start:], self.reads)

    return Origin()


def fetch(tmp_path, origin, run, attempts=3, piece=1000):
    fs, base = open_root(str(tmp_path / "mirror"))
    return PieceFetcher(origin, piece, attempts, sleep=lambda s: None).fetch_one(fs, base, "h/a.zip", "a", run)


@pytest.mark.parametrize("piece", [1, 999, 1 << 20])
def test_no_byte_is_fetched_twice(tmp_path, piece):
    data = DATA[:3000]
    broken = make_origin({"a": ("v1", data)}, breaks=1001)
    first = fetch(tmp_path, broken, "r1", 2, piece)
    assert (first["ok"], first["attempts"], first["received"]) == (False, 2, 2002)
    assert broken.starts == [0, 1001] and max(broken.reads) <= piece
    assert not (tmp_path / "mirror/h/a.zip").exists()
    second = fetch(tmp_path, make_origin({"a": ("v1", data)}), "r2", 1, piece)
    assert (second["ok"], second["bytes"], second["received"]) == (True, 3000, 998)
    assert (tmp_path / "mirror/h/a.zip").read_bytes() == data


def test_an_archive_published_again_is_fetched_whole(tmp_path):
    fetch(tmp_path, make_origin({"a": ("v1", DATA)}, breaks=5000), "r1", 1)
    new = DATA[::-1]
    again = fetch(tmp_path, make_origin({"a": ('W/"2/é"', new)}), "r2")
    assert again["ok"] and again["received"] == len(new)
    assert (tmp_path / "mirror/h/a.zip").read_bytes() == new
    newest = fetch(tmp_path, make_origin({"a": ("v3", b"")}), "r3")
    assert newest["ok"] and newest["received"] == 0 and (tmp_path / "mirror/h/a.zip").read_bytes() == b""


def test_a_task_that_runs_again_reports_the_same(tmp_path):
    origin = make_origin({"a": ("v1", DATA)})
    first = fetch(tmp_path, origin, "r1")
    assert fetch(tmp_path, origin, "r1") == first and origin.starts == [0]
    assert fetch(tmp_path, origin, "r2")["received"] == 0


def test_manifests_are_synced_in_pieces(spark, tmp_path):
    urls = spark.createDataFrame([("m.txt", "https://h/a"), ("m.txt", "https://h/b"), ("m.txt", "https://h/gone")], "manifest string, url string")
    none = spark.createDataFrame([], "path string, size_bytes bigint, modified_at timestamp")
    origin = make_origin({"https://h/a": ("1", DATA), "https://h/b": ("1", b"")})
    run = sync_manifests(spark, urls, none, str(tmp_path / "mirror"), str(tmp_path / "state"), fetcher=PieceFetcher(origin, 100, sleep=lambda s: None))
    assert {(r.path, r.action, r.bytes) for r in run.result().collect()} == {("h/a", "fetched", len(DATA)), ("h/b", "fetched", 0), ("h/gone", "failed", None)}
    digests = {r.path: (r.size, r.sha256) for r in file_digests(run.paths, str(tmp_path / "mirror"), 77).collect()}
    assert digests == {"h/a": (len(DATA), hashlib.sha256(DATA).hexdigest()), "h/b": (0, hashlib.sha256().hexdigest()), "h/gone": (None, None)}
    assert not any(".tmp-" in f for _, _, names in os.walk(tmp_path) for f in names)


def test_pieces_of_many_archives_share_folders_but_not_one(tmp_path):
    fs, base = open_root(str(tmp_path / "mirror"))
    urls = [str(i) for i in range(300)]
    origin = make_origin({u: ("v1", DATA[:10]) for u in urls}, breaks=5)
    fetcher = PieceFetcher(origin, 1000, 1)
    assert [fetcher.fetch_one(fs, base, f"h/{u}.zip", u, "r1")["received"] for u in urls] == [5] * 300
    folders = [(d, names) for d, _, names in os.walk(tmp_path / "mirror.pieces") if names]
    assert sum(len(names) for _, names in folders) == 300
    assert max(len(names) for _, names in folders) < 10
    assert all(os.path.dirname(d) == str(tmp_path / "mirror.pieces") and len(os.path.basename(d)) == 3 for d, _ in folders)


def test_a_piece_replaced_by_another_run_is_not_joined(tmp_path):
    fetch(tmp_path, make_origin({"a": ("v1", DATA)}, breaks=1000), "r1", 1)
    fs, base = open_root(str(tmp_path / "mirror"))
    ours = _Store(fs, f"{base}.pieces", "h/a.zip", "v1", "r2")
    assert ours.size == 1000
    other = _Store(fs, f"{base}.pieces", "h/a.zip", "v1", "r3")
    other.size = 0
    other.add(DATA[:700])
    with pytest.raises(OSError, match="replaced"):
        ours.finish(f"{base}/h/a.zip", 100)
    assert not (tmp_path / "mirror/h/a.zip").exists()
