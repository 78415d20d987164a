"""Spark jobs against the reference SQL, run by DuckDB over the same tables."""

import datetime as dt
import math

import duckdb
import pytest

from mirrorlake import runs
from mirrorlake.operators.sql import available, reference_sql
from mirrorlake.sources.tables import MIRROR_TABLES


def normal(v):
    if isinstance(v, float):
        return round(v, 6) if not math.isnan(v) else "nan"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


@pytest.mark.parametrize("name", available())
def test_query_matches_reference_sql(spark, tables, name):
    con = duckdb.connect()
    for t in MIRROR_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables}/{t}.parquet')")
    want = sorted((tuple(normal(v) for v in r) for r in con.execute(reference_sql(name)).fetchall()), key=repr)
    df = getattr(runs, name)(spark, tables)
    got = sorted((tuple(normal(v) for v in r) for r in df.collect()), key=repr)
    cols = [d[0] for d in con.execute(reference_sql(name)).description]
    assert cols == df.columns
    assert got == want
