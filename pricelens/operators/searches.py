"""Tracked searches: which cleaned listings each active search matches.

A listing matches a search when its brand equals the search's brand after
trimming and Unicode lower-casing both, its model (without one trailing
comma) equals the search's model exactly, its city equals the region when
one is set, and its year lies in ``[min_year, max_year]``.

The join is an equi-join on (folded brand, model) with the rest as a
residual filter.  Searches are a small registry; the join broadcasts them
only after checking their row count, and otherwise shuffles both sides,
where adaptive execution splits a hot model.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions.text import fold
from pricelens.operators.ranks import group_price_stats

BROADCAST_MAX_SEARCHES = 100_000


def active_searches(searches: DataFrame) -> DataFrame:
    return searches.where(F.col("is_active"))


def matches(cleaned: DataFrame, searches: DataFrame, max_broadcast: int = BROADCAST_MAX_SEARCHES) -> DataFrame:
    """Pairs of (active search, matching cleaned row)."""
    s = active_searches(searches).select(
        "search_id",
        fold("brand").alias("_bk"),
        F.col("model").alias("_mk"),
        F.col("region").alias("_region"),
        "min_year",
        "max_year",
        "listings_target",
    )
    if s.count() <= max_broadcast:
        s = F.broadcast(s)
    rows = cleaned.select(
        "*",
        fold("brand").alias("_bk"),
        F.regexp_replace(F.col("model"), ",$", "").alias("_mk"),
    )
    cond = [
        rows["_bk"] == s["_bk"],
        rows["_mk"] == s["_mk"],
        s["_region"].isNull() | (rows["city"] == s["_region"]),
        rows["year"] >= s["min_year"],
        s["max_year"].isNull() | (rows["year"] <= s["max_year"]),
    ]
    return rows.join(s, cond).drop(s["_bk"]).drop(s["_mk"])


def search_coverage(cleaned: DataFrame, searches: DataFrame) -> DataFrame:
    """Per active search: matching rows, distinct urls and days meeting its target."""
    m = matches(cleaned, searches)
    per_day = m.groupBy("search_id", "parsing_date", "listings_target").agg(
        F.count(F.lit(1)).alias("_rows"), F.count_distinct("url").alias("_urls")
    )
    totals = m.groupBy("search_id").agg(
        F.count(F.lit(1)).alias("matched_rows"), F.count_distinct("url").alias("matched_urls")
    )
    days = per_day.groupBy("search_id").agg(
        F.count_if(F.col("_rows") >= F.col("listings_target")).alias("days_meeting_target")
    )
    ids = active_searches(searches).select("search_id")
    out = ids.join(totals, "search_id", "left").join(days, "search_id", "left")
    return out.select(
        "search_id",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("matched_rows", "matched_urls", "days_meeting_target")],
    )


def tracked_search_mart(cleaned: DataFrame, searches: DataFrame) -> DataFrame:
    """Mart statistics of the cleaned rows each active search matches."""
    m = matches(cleaned, searches)
    stats = group_price_stats(m, ["search_id"])
    return stats.select(
        "search_id",
        "listings_count",
        "avg_price",
        "median_price",
        "min_price",
        "max_price",
        F.col("avg_mileage").alias("avg_mileage_km"),
    )
