"""Histogram-based ranks and quantiles against brute force on skewed, NULL-keyed data."""

from __future__ import annotations

import random

import pandas as pd
from pyspark.sql import functions as F

from pricelens.operators.ranks import exact_quantiles, order_bucket, with_rank


def _data(seed: int, n: int = 3000):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        # one hot group holds about half the rows; NULL and '' are groups of their own
        g = rng.choice(["hot"] * 10 + ["a", "b", None, ""])
        v = rng.choice([rng.randrange(0, 10**9), rng.randrange(0, 50), 5000, 2**40 + rng.randrange(3)])
        rows.append((i, g, v))
    return rows


def test_order_bucket_is_monotone(spark):
    values = sorted({0, 1, 2, 3, 1023, 1024, 1025, 2047, 2048, 10**9, 2**40, 2**40 + 1, 2**62} | set(range(0, 5000, 7)))
    df = spark.createDataFrame([(v,) for v in values], "v long")
    buckets = [r.b for r in df.select(order_bucket(F.col("v")).alias("b")).collect()]
    assert buckets == sorted(buckets)


def test_ranks_match_brute_force(spark):
    rows = _data(1)
    df = spark.createDataFrame(rows, "i long, g string, v long")
    got = {r.i: (r.rank, r.n) for r in with_rank(df, ["g"], F.col("v"), "rank", total_col="n").collect()}
    pdf = pd.DataFrame(rows, columns=["i", "g", "v"]).fillna({"g": "<null>"})
    pdf["rank"] = pdf.groupby("g")["v"].rank(method="min").astype(int)
    pdf["n"] = pdf.groupby("g")["v"].transform("size")
    want = {r.i: (r.rank, r.n) for r in pdf.itertuples()}
    assert got == want


def test_quantiles_match_pandas(spark):
    rows = _data(2)
    df = spark.createDataFrame(rows, "i long, g string, v long")
    got = {
        r.g: (float(r.q1), float(r.med), float(r.q3))
        for r in exact_quantiles(df, ["g"], F.col("v"), {"q1": 0.25, "med": 0.5, "q3": 0.75}).collect()
    }
    pdf = pd.DataFrame(rows, columns=["i", "g", "v"])
    for key, part in pdf.groupby(pdf["g"].fillna("<null>")):
        k = None if key == "<null>" else key
        s = part["v"].astype("float64")
        assert got[k] == (s.quantile(0.25), s.quantile(0.5), s.quantile(0.75))


def test_top_rank_cut_keeps_ties(spark):
    df = spark.createDataFrame([(i, "x", v) for i, v in enumerate([5, 5, 5, 7, 9, 9])], "i long, g string, v long")
    got = sorted((r.v, r.rank) for r in with_rank(df, ["g"], F.col("v"), "rank", max_rank=4).collect())
    assert got == [(5, 1), (5, 1), (5, 1), (7, 4)]
