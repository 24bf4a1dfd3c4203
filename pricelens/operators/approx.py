"""Estimates in bounded memory: sketch quantiles and distinct counts.

``percentile_approx`` keeps a Greenwald-Khanna summary per group whose size
depends on the accuracy, not on the rows, and merges partial summaries, so a
hot group costs no more memory than a small one.  With accuracy A the rank
error is at most n / A.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ACCURACY = 10_000  # rank error <= n / 10,000


def approx_median_by_model(cleaned: DataFrame, keys: Sequence[str] = ("brand", "model"), accuracy: int = ACCURACY) -> DataFrame:
    """Per group: exact row count and an approximate median price (rank within n/accuracy)."""
    keys = list(keys)
    return cleaned.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("listings_count"),
        F.percentile_approx("price_rub", 0.5, accuracy).cast("decimal(12,2)").alias("approx_median"),
    )


def approx_price_deciles(cleaned: DataFrame, accuracy: int = ACCURACY) -> DataFrame:
    """Deciles 1..9 of all prices, each an actual price within n/accuracy ranks."""
    probs = [d / 10 for d in range(1, 10)]
    q = cleaned.agg(F.percentile_approx("price_rub", probs, accuracy).alias("_q"))
    return q.select(F.posexplode("_q").alias("_i", "_p")).select(
        (F.col("_i") + 1).cast("int").alias("decile"), F.col("_p").cast("decimal(12,2)").alias("approx_price")
    )


def approx_distinct_urls_by_day(cleaned: DataFrame, rsd: float = 0.01, exact_below: int = 1_000) -> DataFrame:
    """Per day: rows and an estimate of distinct urls (HyperLogLog++, ~rsd error).

    Days whose estimate is under ``exact_below`` are recounted exactly, so
    small days are exact and large days stay sketch-sized.
    """
    rows = cleaned.where(F.col("url").isNotNull())
    est = rows.groupBy("parsing_date").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("url", rsd).alias("_est")
    )
    small = est.where(F.col("_est") < exact_below).select("parsing_date")
    exact = (
        rows.join(small, "parsing_date", "left_semi")
        .groupBy("parsing_date")
        .agg(F.count_distinct("url").alias("_exact"))
    )
    out = est.join(exact, "parsing_date", "left")
    return out.select("parsing_date", "rows", F.coalesce("_exact", "_est").cast("long").alias("approx_urls"))
