"""Downloads in pieces, for archives larger than memory.

`PieceFetcher` takes the place of `sinks.mirror.HttpFetcher`. It asks the origin
for an archive's size and version, then reads the bytes that are still missing
and stores them piece by piece, in files beside the mirror. A broken transfer
leaves its pieces there, and the next attempt or the next run continues behind
them. Once all bytes are there, the pieces are joined under a temporary name and
renamed into the mirror.

Pieces belong to one version of an archive. If it is published again, all of it
is fetched, and the older pieces are never read again. They stay on disk, like
everything that earlier runs wrote.
"""

from __future__ import annotations

import hashlib
import time
import urllib.request
import uuid
from collections.abc import Callable, Iterator
from typing import BinaryIO, Protocol

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mirrorlake.operators.fetch import MAX_ATTEMPTS
from mirrorlake.session import ship_package
from mirrorlake.sinks.mirror import open_root, put_file

#: Bytes of an archive held in memory and stored at a time.
PIECE_BYTES = 16 << 20


class Origin(Protocol):
    """Where archives come from. Both calls raise OSError if they fail."""

    def stat(self, url: str) -> tuple[str, int]:
        """The archive's present version and its size in bytes."""

    def open(self, url: str, start: int, version: str) -> BinaryIO:
        """Its bytes from `start` on; an error if the version has changed."""


class HttpOrigin:
    """HEAD requests, then ranges that are only valid for the same entity tag."""

    def __init__(self, timeout: float = 60.0):
        self.timeout = timeout

    def stat(self, url: str) -> tuple[str, int]:
        with urllib.request.urlopen(urllib.request.Request(url, method="HEAD"), timeout=self.timeout) as r:
            if not r.headers["ETag"] or not r.headers["Content-Length"]:
                raise OSError("the origin tells no version or no length")
            return r.headers["ETag"], int(r.headers["Content-Length"])

    def open(self, url: str, start: int, version: str) -> BinaryIO:
        r = urllib.request.urlopen(urllib.request.Request(url, headers={"Range": f"bytes={start}-", "If-Match": version}), timeout=self.timeout)
        if r.status != 206 and start:
            r.close()
            raise OSError("the origin doesn't serve ranges")
        return r


class _Store:
    """The stored pieces of one version of one archive.

    A piece's name has the place of its first byte, and its first bytes tell the
    run that fetched it. So the next piece is found by name: no archive needs a
    folder of its own. Archives are dealt out to folders by a hash, as tasks that
    add files to one folder wait for each other."""

    def __init__(self, fs: FileSystem, pieces: str, path: str, version: str, run: str):
        self.fs, self.version, self.run, self.own = fs, version, run, []
        self.mark = _mark(run)
        key = hashlib.sha256(f"{path}\0{version}".encode()).hexdigest()
        self.name = f"{pieces}/{key[:3]}/{key}"
        self.found: list[tuple[str, int, bytes]] = []
        self.size = self.fetched = 0
        while piece := self._stored(f"{self.name}-{self.size}"):
            self._add(*piece)

    def _stored(self, name: str) -> tuple[str, int, bytes] | None:
        """A piece's name, size and mark, if it is there."""
        try:
            with self.fs.open_input_file(name) as f:
                size, mark = f.size() - len(self.mark), f.read(len(self.mark))
        except FileNotFoundError:
            return None
        return (name, size, mark) if size > 0 else None

    def _add(self, name: str, size: int, mark: bytes) -> None:
        self.found.append((name, size, mark))
        self.size += size
        self.fetched += size * (mark == self.mark)

    def add(self, data: bytes) -> None:
        name = f"{self.name}-{self.size}"
        put_file(self.fs, name, [self.mark, data])
        self.own.append(name)
        self._add(name, len(data), self.mark)

    def finished(self) -> tuple[str, int] | None:
        """The run that completed this version, and the bytes which it fetched."""
        try:
            with self.fs.open_input_file(f"{self.name}-done") as f:
                run, fetched = f.read().decode().split()
        except FileNotFoundError:
            return None
        return run, int(fetched)

    def _joined(self, piece_bytes: int) -> Iterator[bytes]:
        for name, size, mark in self.found:
            with self.fs.open_input_file(name) as f:
                if (f.size() - len(mark), f.read(len(mark))) != (size, mark):
                    raise OSError("another run has replaced a piece")
                while data := f.read(piece_bytes):
                    yield data

    def finish(self, final: str, piece_bytes: int) -> None:
        """Join the pieces at their final path, and drop those of this task."""
        put_file(self.fs, final, self._joined(piece_bytes))
        put_file(self.fs, f"{self.name}-done", [f"{self.run} {self.fetched}".encode()])
        for name in self.own:
            piece = self._stored(name)
            if piece and piece[2] == self.mark:
                self.fs.delete_file(name)


def _mark(run: str) -> bytes:
    return hashlib.sha256(run.encode()).digest()


def _read_piece(stream: BinaryIO, size: int) -> tuple[bytes, OSError | None]:
    """Up to `size` bytes, and the error that ended them early."""
    parts, left = [], size
    try:
        while left and (data := stream.read(left)):
            parts.append(data)
            left -= len(data)
    except OSError as e:
        return b"".join(parts), e
    return b"".join(parts), None


class PieceFetcher:
    """Fetch (path, url) rows into the mirror, at most `max_concurrency` at once.

    A broken transfer is continued up to `max_attempts` times, after waits of 1,
    2, 4... seconds. An archive that is in the mirror in its present version is
    not read again. Results have the columns of `HttpFetcher` and `received`, the
    bytes that arrived in this run, also those of a task that was lost."""

    SCHEMA = "path string, url string, ok boolean, attempts int, status int, error string, bytes bigint, received bigint"

    def __init__(self, origin: Origin | None = None, piece_bytes: int = PIECE_BYTES, max_attempts: int = MAX_ATTEMPTS,
                 max_concurrency: int = 10, sleep: Callable[[float], None] = time.sleep):
        self.origin = origin or HttpOrigin()
        self.piece_bytes = piece_bytes
        self.max_attempts = max_attempts
        self.max_concurrency = max_concurrency
        self.sleep = sleep

    def fetch_one(self, fs: FileSystem, base: str, path: str, url: str, run: str) -> dict:
        """Download one archive as far as the origin lets it."""
        row = {"path": path, "url": url, "ok": False, "attempts": 0, "status": None, "error": None, "bytes": None, "received": 0}
        received: dict[str, int] = {}
        store = None
        for k in range(1, self.max_attempts + 1):
            row["attempts"] = k
            try:
                version, size = self.origin.stat(url)
                if not store or store.version != version:
                    store = _Store(fs, f"{base}.pieces", path, version, run)
                done = store.finished()
                if done and fs.get_file_info(f"{base}/{path}").type.name == "File":
                    received[version] = done[1] if done[0] == run else 0
                    return row | {"ok": True, "bytes": size, "error": None, "received": sum(received.values())}
                try:
                    if store.size < size:
                        with self.origin.open(url, store.size, version) as stream:
                            while store.size < size:
                                data, error = _read_piece(stream, min(self.piece_bytes, size - store.size))
                                if data:
                                    store.add(data)
                                if error or not data:
                                    raise error or OSError("the transfer ended early")
                finally:
                    received[version] = store.fetched
                whole, store = store, None  # if joining fails, look again at what is stored
                whole.finish(f"{base}/{path}", self.piece_bytes)
                return row | {"ok": True, "bytes": size, "error": None, "received": sum(received.values())}
            except OSError as e:
                row |= {"status": getattr(e, "code", None), "error": f"{type(e).__name__}: {e}", "received": sum(received.values())}
            if k < self.max_attempts:
                self.sleep(2 ** (k - 1))
        return row

    def run(self, rows: DataFrame, root: str) -> DataFrame:
        ship_package(rows.sparkSession)
        fetch_one, run = self.fetch_one, uuid.uuid4().hex
        schema = pa.schema([("path", pa.string()), ("url", pa.string()), ("ok", pa.bool_()), ("attempts", pa.int32()),
                            ("status", pa.int32()), ("error", pa.string()), ("bytes", pa.int64()), ("received", pa.int64())])

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            fs, base = open_root(root)
            for b in batches:
                yield pa.RecordBatch.from_pylist([fetch_one(fs, base, r["path"], r["url"], run) for r in b.to_pylist()], schema=schema)

        return rows.select("path", "url").repartition(self.max_concurrency, F.col("path")).mapInArrow(task, self.SCHEMA)


def file_digests(paths: DataFrame, root: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """path, size, sha256 (lower-case hex) of the files at `path` below `root`,
    read piece by piece. Both are null where there is no file."""
    ship_package(paths.sparkSession)
    schema = pa.schema([("path", pa.string()), ("size", pa.int64()), ("sha256", pa.string())])

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_root(root)
        for b in batches:
            found = []
            for path in b["path"].to_pylist():
                size = digest = None
                if fs.get_file_info(f"{base}/{path}").type.name == "File":
                    size, h = 0, hashlib.sha256()
                    with fs.open_input_stream(f"{base}/{path}") as f:
                        while data := f.read(piece_bytes):
                            size += len(data)
                            h.update(data)
                    digest = h.hexdigest()
                found.append({"path": path, "size": size, "sha256": digest})
            yield pa.RecordBatch.from_pylist(found, schema=schema)

    n = int(paths.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return paths.select("path").repartition(n, "path").mapInArrow(task, "path string, size bigint, sha256 string")
