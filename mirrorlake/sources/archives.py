"""Loading the CSV rows inside downloaded ZIP archives into a typed table.

A mirror keeps archives as they came. This module opens them, one archive in
one task, and appends their rows to a lasting table. The table remembers which
archives it holds, and in which version, so a later load opens only new ones
and those that were published again, whose rows then replace the earlier ones.

Each load is a folder of its own, and counts once Spark has marked it as
complete. A load that was stopped leaves a folder that no reader looks at, so
nothing is loaded by halves or twice. An archive is read to its end before the
first of its rows leaves the task; one that can't be is set aside with the
reason, and the others are loaded.
"""

from __future__ import annotations

import os
import zipfile
import zlib
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.csv as pa_csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import LongType, StringType, StructField, StructType, _parse_datatype_string

from mirrorlake.plans.sync import new_run_id
from mirrorlake.session import child_names, path_exists, ship_package
from mirrorlake.sinks.mirror import open_root

#: Bytes of CSV text parsed at a time; no row may be longer.
BLOCK_BYTES = 8 << 20
#: Errors of an archive that is cut short, damaged, locked or holds other rows.
_UNREADABLE = (OSError, EOFError, RuntimeError, NotImplementedError, ValueError, zipfile.BadZipFile, zlib.error)


def csv_batches(file, schema: pa.Schema, block_bytes: int = BLOCK_BYTES) -> Iterator[pa.RecordBatch]:
    """Typed rows of all CSV members of an open ZIP file, in pieces.

    Each member starts with a line of column names. An empty field is null, and
    a quoted empty one is an empty text. Everything inside quotes is kept."""
    read = pa_csv.ReadOptions(block_size=block_bytes, use_threads=False)
    parse = pa_csv.ParseOptions(newlines_in_values=True, ignore_empty_lines=False)
    convert = pa_csv.ConvertOptions(column_types=schema, include_columns=schema.names, null_values=[""], strings_can_be_null=True, quoted_strings_can_be_null=False)
    with zipfile.ZipFile(file) as z:
        for member in z.namelist():
            if not member.lower().endswith(".csv"):
                continue
            with z.open(member) as raw, pa_csv.open_csv(pa.PythonFile(raw, mode="r"), read, parse, convert) as rows:
                yield from rows


def _fields(schema: StructType) -> StructType:
    return StructType([StructField("archive", StringType()), StructField("version", StringType()), StructField("rows", LongType()), StructField("error", StringType()), StructField("row", schema)])


def _loads(spark: SparkSession, table: str) -> list[str]:
    """Folders of complete loads, the latest last."""
    names = sorted(n for n in child_names(spark, table) if n.startswith("load="))
    return [p for n in names if path_exists(spark, os.path.join(p := os.path.join(table, n), "_SUCCESS"))]


def _all_loads(spark: SparkSession, table: str, schema: StructType) -> DataFrame:
    """Rows of every complete load, with its name."""
    fields = _fields(schema)
    paths = _loads(spark, table)
    if not paths:
        return spark.createDataFrame([], fields).withColumn("load", F.lit(""))
    return spark.read.schema(fields).parquet(*paths).withColumn("load", F.regexp_extract("_metadata.file_path", "/load=([^/]+)/", 1))


def archive_record(spark: SparkSession, table: str, schema: str | StructType) -> DataFrame:
    """archive, version, rows, error, load: the latest load of every archive that
    was opened or set aside. Rows of an archive set aside are not in the table."""
    schema = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    found = _all_loads(spark, table, schema).where("row is null")
    latest = F.max(F.struct("load", "version", "rows", "error")).alias("last")
    return found.groupBy("archive").agg(latest).select("archive", "last.version", "last.rows", "last.error", "last.load")


def loaded_rows(spark: SparkSession, table: str, schema: str | StructType) -> DataFrame:
    """Every row of the table, from the latest version of each archive. If that
    version was set aside, the archive has no rows."""
    schema = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    current = archive_record(spark, table, schema).where("rows > 0").select("archive", "load")
    rows = _all_loads(spark, table, schema).where("row is not null")
    return rows.join(current, ["archive", "load"], "left_semi").select("row.*")


def load_archives(spark: SparkSession, mirror: str, table: str, schema: str | StructType) -> DataFrame:
    """Load the archives (`*.zip`) below folder `mirror` that `table` doesn't hold
    yet in their present version, and return `archive_record` of these.

    `schema` has the columns to load, in any order of the files' own; they may
    have more. A version is an archive's size and time of change. Loading again
    opens nothing and changes nothing. An archive without rows is recorded too.
    """
    schema = _parse_datatype_string(schema) if isinstance(schema, str) else schema
    ship_package(spark)
    files = (spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").option("recursiveFileLookup", "true").load(mirror)
             .select(F.col("path").alias("archive"), F.concat_ws("-", "length", F.unix_micros("modificationTime")).alias("version")))
    new = files.join(archive_record(spark, table, schema), ["archive", "version"], "left_anti")
    target = to_arrow_schema(_fields(schema))
    columns = to_arrow_schema(schema)

    def load(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for archive, version in zip(b["archive"].to_pylist(), b["version"].to_pylist(), strict=True):
                fs, path = open_root(archive.removeprefix("file:") if archive.startswith("file:/") else archive)
                n, error = 0, None
                try:
                    with fs.open_input_file(path) as f:
                        n = sum(rows.num_rows for rows in csv_batches(f, columns))
                except _UNREADABLE as e:
                    n, error = 0, f"{type(e).__name__}: {e}"
                if n:
                    with fs.open_input_file(path) as f:
                        for rows in csv_batches(f, columns):
                            k = rows.num_rows
                            yield pa.RecordBatch.from_arrays([pa.repeat(pa.scalar(x, t), k) for x, t in ((archive, pa.string()), (version, pa.string()), (None, pa.int64()), (None, pa.string()))]
                                                             + [pa.StructArray.from_arrays(rows.columns, fields=list(columns))], schema=target)
                yield pa.RecordBatch.from_pylist([{"archive": archive, "version": version, "rows": n, "error": error, "row": None}], schema=target)

    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    name = new_run_id()
    new.repartition(tasks, "archive").mapInArrow(load, _fields(schema)).write.parquet(os.path.join(table, f"load={name}"))
    return archive_record(spark, table, schema).where(F.col("load") == name)
