"""Jobs against their DuckDB reference statements on the smallest tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from decimal import Decimal

import duckdb
import pytest

from pricelens import jobs, reference

TABLES = ("raw_listings", "listing_feed", "tracked_searches", "task_runs")


def _norm(v):
    if isinstance(v, float):
        return ("f", round(v, 9))
    if isinstance(v, list):
        return ("l", tuple(v))
    return ("v", v)


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def _close(a, b) -> bool:
    if isinstance(a, float) or isinstance(b, float):
        return a is not None and b is not None and math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, Decimal) and isinstance(b, Decimal):
        return a == b
    if isinstance(a, dt.datetime) and isinstance(b, dt.datetime):
        return a == b
    return a == b


def duckdb_rows(folder: str, sql: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(folder, t)}.parquet')")
    return con.execute(sql).fetchall(), [d[0] for d in con.description]


@pytest.mark.parametrize("name", reference.available())
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_job_matches_reference(spark, data_dir, name, scale):
    folder = os.path.join(data_dir, scale)
    df = getattr(jobs, name)(spark, folder)
    got = [tuple(r) for r in df.collect()]
    want, cols = duckdb_rows(folder, reference.reference_sql(name))
    assert cols == df.columns
    assert len(got) == len(want)
    got.sort(key=_key)
    want = sorted((tuple(r) for r in want), key=_key)
    for g, w in zip(got, want):
        assert all(_close(a, b) for a, b in zip(g, w)), (g, w)
