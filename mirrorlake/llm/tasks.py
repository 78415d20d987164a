"""Running Python over Arrow batches inside Spark tasks."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from mirrorlake.session import ship_package


def map_batches(df: DataFrame, f: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]], schema: str | StructType) -> DataFrame:
    """`mapInArrow` with this package importable on every executor."""
    ship_package(df.sparkSession)
    return df.mapInArrow(f, schema)


def batch(**columns) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([c if isinstance(c, (pa.Array, pa.ChunkedArray)) else pa.array(c) for c in columns.values()], list(columns))


def runs_of(batches: Iterator[pa.RecordBatch], key: str) -> Iterator[tuple[pa.RecordBatch, object, object]]:
    """Batches of rows sorted by an integer key, each with, by row, whether
    the row before it and the row after it have the same key. Holds two
    batches, however many rows share a key."""
    held = last = None
    for b in batches:
        if not b.num_rows:
            continue
        keys = b.column(key).to_numpy(zero_copy_only=False)
        if held is not None:
            yield _marked(held, last, keys[0])
            last = held[1][-1]
        held = (b, np.asarray(keys))
    if held is not None:
        yield _marked(held, last, None)


def _marked(held, before, after):
    b, keys = held
    same = keys[1:] == keys[:-1]
    return b, np.concatenate([[before is not None and before == keys[0]], same]), np.concatenate([same, [after is not None and after == keys[-1]]])
