"""Writing archives into the mirror tree.

Bodies are written by the executors with `mapInArrow`, one Arrow batch at a
time, through `pyarrow.fs`, so the mirror root can be any shared file system
(local, HDFS, S3, GCS). Every body goes to a temporary name first and is then
renamed, so a stop or a lost executor never leaves a partial file at a final
path; a retried task simply writes the same bytes again. Only status rows go
back to the JVM, never the bodies.

`HttpFetcher` is the live downloader: it applies the retry policy of
operators.fetch to real GET requests through an injectable transport and
streams each body to the mirror in the same task.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, StringType, StructField, StructType

from mirrorlake.operators.fetch import MAX_ATTEMPTS
from mirrorlake.session import ship_package



def arrow_uri(root: str) -> str:
    """A Hadoop path as pyarrow names it: local without a scheme, s3a as s3."""
    if "://" not in root:
        return "file://" + root
    scheme, rest = root.split("://", 1)
    return f"{'s3' if scheme in ('s3a', 's3n') else scheme}://{rest}"


def open_root(root: str):
    """File system and base path of a folder on any storage pyarrow knows."""
    import pyarrow.fs as pafs

    fs, base = pafs.FileSystem.from_uri(arrow_uri(root))
    return fs, base.rstrip("/")


def put_file(fs, final: str, parts: Iterable[bytes]) -> None:
    """Write `parts` under a temporary name and rename the file to `final`."""
    tmp = f"{final}.tmp-{uuid.uuid4().hex}"
    try:
        out = fs.open_output_stream(tmp)
    except (FileNotFoundError, NotADirectoryError):
        # Only if it is missing: asking for a folder makes every task that does
        # so wait for the one above it.
        fs.create_dir(final.rsplit("/", 1)[0], recursive=True)
        out = fs.open_output_stream(tmp)
    with out:
        for part in parts:
            out.write(part)
    fs.move(tmp, final)


def write_bodies(rows: DataFrame, root: str) -> DataFrame:
    """Write `body` at `path` under `root` for rows (path, body, ...); a null
    body writes nothing, an empty body an empty file. Returns the rows without
    the body, plus `written` and `write_error`."""
    ship_package(rows.sparkSession)
    kept = [f for f in rows.schema.fields if f.name != "body"]
    out_schema = StructType(kept + [StructField("written", BooleanType()), StructField("write_error", StringType())])
    kept_names = [f.name for f in kept]

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = open_root(root)
        for batch in batches:
            paths = batch.column("path").to_pylist()
            bodies = batch.column("body").to_pylist()
            written, errors = [], []
            for path, body in zip(paths, bodies):
                if body is None:
                    written.append(False)
                    errors.append(None)
                    continue
                try:
                    put_file(fs, f"{base}/{path}", [body])
                    written.append(True)
                    errors.append(None)
                except OSError as exc:
                    written.append(False)
                    errors.append(f"write_failed: {exc}")
            arrays = [batch.column(n) for n in kept_names]
            arrays += [pa.array(written, pa.bool_()), pa.array(errors, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, names=kept_names + ["written", "write_error"])

    return rows.mapInArrow(write, out_schema)


def urllib_transport(timeout: float = 60.0) -> Callable[[str], tuple[int, bytes | None, str | None]]:
    """GET one URL: (status, body, error). Status 0 means no answer."""
    import urllib.error
    import urllib.request

    def get(url: str):
        try:
            with urllib.request.urlopen(url, timeout=timeout) as resp:
                return resp.status, resp.read(), None
        except urllib.error.HTTPError as exc:
            return exc.code, None, str(exc)
        except Exception as exc:  # any transport error counts as one failed attempt
            return 0, None, f"{type(exc).__name__}: {exc}"

    return get


class HttpFetcher:
    """Fetch (path, url) rows with retries and write each body to the mirror.

    At most `max_concurrency` tasks, each with one request in flight, run at
    once, whatever the cluster size, which caps the load on the origin. A
    failed attempt is followed by a wait of 2**(k-1) seconds, except after the
    last one. Rows are only paths the mirror lacked when the run started, so
    a file already at its final path was written by an earlier attempt of
    the same task (a retry after a lost executor); it is kept and reported
    with 0 requests instead of being requested again."""

    SCHEMA = "path string, url string, ok boolean, attempts int, status int, error string, bytes bigint"

    def __init__(self, transport: Callable | None = None, max_attempts: int = MAX_ATTEMPTS,
                 max_concurrency: int = 10, sleep: Callable[[float], None] = time.sleep):
        self.transport = transport
        self.max_attempts = max_attempts
        self.max_concurrency = max_concurrency
        self.sleep = sleep

    def fetch_one(self, get, url: str):
        status, error = 0, None
        for k in range(1, self.max_attempts + 1):
            status, body, error = get(url)
            if status == 200:
                return True, k, status, None, body if body is not None else b""
            if k < self.max_attempts:
                self.sleep(2 ** (k - 1))
        return False, self.max_attempts, status, error, None

    def run(self, rows: DataFrame, root: str) -> DataFrame:
        ship_package(rows.sparkSession)
        transport, fetch_one = self.transport, self.fetch_one

        def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            get = transport or urllib_transport()
            fs, base = open_root(root)
            for batch in batches:
                cols = {n: [] for n in ("path", "url", "ok", "attempts", "status", "error", "bytes")}
                for path, url in zip(batch.column("path").to_pylist(), batch.column("url").to_pylist()):
                    present = fs.get_file_info(f"{base}/{path}")
                    if present.type.name == "File":
                        for n, v in zip(cols, (path, url, True, 0, None, None, present.size)):
                            cols[n].append(v)
                        continue
                    ok, attempts, status, error, body = fetch_one(get, url)
                    size = None
                    if ok:
                        try:
                            put_file(fs, f"{base}/{path}", [body])
                            size = len(body)
                        except OSError as exc:
                            ok, error = False, f"write_failed: {exc}"
                    for n, v in zip(cols, (path, url, ok, attempts, status, error, size)):
                        cols[n].append(v)
                yield pa.RecordBatch.from_pydict(cols, schema=pa.schema([
                    ("path", pa.string()), ("url", pa.string()), ("ok", pa.bool_()), ("attempts", pa.int32()),
                    ("status", pa.int32()), ("error", pa.string()), ("bytes", pa.int64())]))

        spread = rows.select("path", "url").repartition(self.max_concurrency, F.col("path"))
        return spread.mapInArrow(task, self.SCHEMA)
