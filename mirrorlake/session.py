"""Session settings and the shared work folder.

Jobs that write (manifests, mirror files, failure logs, state tables) and the
iterative listing walk need a folder that every executor can reach. That is
the folder the cluster names in `spark.checkpoint.dir`; it is read from the
session and only filled in here when nothing set it (a local run or a test).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Side-effecting stages (downloads, file writes) must not run twice at once.
    "spark.speculation": "false",
    "spark.ui.enabled": "false",
}


def build_session(master: str | None = None, app_name: str = "mirrorlake", **conf: str) -> SparkSession:
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for k, v in {**DEFAULT_CONF, **conf}.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder. Only a local session may fall
    back to a fresh temporary folder: on a cluster the executors could not
    see it, so the folder has to be set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if not current:
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured and not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage that every executor can reach")
        target = configured or tempfile.mkdtemp(prefix="mirrorlake-")
        sc.setCheckpointDir(target)
        current = sc.getCheckpointDir()
    return current.removeprefix("file:")


def work_dir(spark: SparkSession, name: str) -> str:
    """A new folder for one run of a job, under the shared folder."""
    path = os.path.join(shared_dir(spark), "work", f"{name}-{uuid.uuid4().hex[:12]}")
    if "://" not in path:
        os.makedirs(path, exist_ok=True)
    return path


def cut_lineage(df: DataFrame, name: str = "stage", **options: str) -> DataFrame:
    """Materialise an intermediate result as a Parquet table in the shared
    folder and read it back, so later stages (and task retries after a lost
    executor) start from it instead of recomputing the whole plan. One write
    job, unlike RDD checkpointing, which computes its input twice. Options go
    to the Parquet writer."""
    spark = df.sparkSession
    path = os.path.join(shared_dir(spark), "tables", f"{name}-{uuid.uuid4().hex}")
    df.write.options(**options).parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a file or folder exists, on any file system Spark can reach."""
    fs, p = _hadoop_fs(spark, path)
    return bool(fs.exists(p))


def child_names(spark: SparkSession, path: str) -> list[str]:
    """Names directly under a folder (empty when it does not exist)."""
    fs, p = _hadoop_fs(spark, path)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p)]


_SHIPPED_KEY = "spark.mirrorlake.shipped"


def ship_package(spark: SparkSession) -> None:
    """Make this package importable in executor Python workers (UDFs and
    Arrow-batched tasks reference its modules). Zipped once per session into
    the shared folder and distributed with addPyFile."""
    if spark.conf.get(_SHIPPED_KEY, "false") == "true":
        return
    import hashlib
    import zipfile

    pkg = os.path.dirname(os.path.abspath(__file__))
    files = []
    for base, _, names in os.walk(pkg):
        for n in sorted(names):
            if n.endswith(".py") or n.endswith(".sql"):
                files.append(os.path.join(base, n))
    digest = hashlib.sha1()
    for f in sorted(files):
        with open(f, "rb") as fh:
            digest.update(f.encode() + fh.read())
    # The zip is code, not data: like --py-files it is built on the driver and
    # Spark's file server hands it to every executor.
    target_dir = os.path.join(tempfile.gettempdir(), "mirrorlake-pylib")
    os.makedirs(target_dir, exist_ok=True)
    target = os.path.join(target_dir, f"mirrorlake-{digest.hexdigest()[:12]}.zip")
    if not os.path.exists(target):
        tmp = f"{target}.tmp-{uuid.uuid4().hex}"
        with zipfile.ZipFile(tmp, "w", zipfile.ZIP_DEFLATED) as z:
            for f in sorted(files):
                z.write(f, os.path.relpath(f, os.path.dirname(pkg)))
        os.replace(tmp, target)
    spark.sparkContext.addPyFile(target)
    spark.conf.set(_SHIPPED_KEY, "true")
