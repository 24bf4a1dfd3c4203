"""Analytical reports over the cleaned layer: rankings, shares and outliers."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.numeric import money_mean, share_pct, to_cents
from pricelens.operators.ranks import group_key, group_price_stats, with_rank
from pricelens.session import materialize

# Ceiling for descending ranks of prices in cents (prices stay below 10^11 cents).
_CENTS_CEILING = 10**11
_COUNT_CEILING = 2**62


def _global_stats(cleaned: DataFrame) -> DataFrame:
    """One row: n, exact price sum and sample standard deviation."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("_n"),
        F.sum("price_rub").alias("_sum"),
        F.stddev_samp("price_rub").alias("_sd"),
    )


def with_scalars(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Attach every column of a one-row frame to each row, as scalar subqueries.

    Spark merges the subqueries over one plan into a single aggregation and
    runs it once, so no join is planned.
    """
    return df.select("*", *[one_row.select(c).scalar().alias(c) for c in one_row.columns])


def _percentile(rank: Column, n: Column) -> Column:
    return F.when(n > 1, (rank - 1).cast("double") / (n - 1).cast("double")).otherwise(F.lit(0.0))


def _deviation(price: Column, n: Column, total: Column) -> Column:
    """price - exact mean, rounded half away from zero to 6 places."""
    diff = price.cast("decimal(12,2)") * n.cast("decimal(20,0)") - total.cast("decimal(22,2)")
    return F.round(diff / n.cast("long"), 6).cast("decimal(18,6)")


def price_ranking(cleaned: DataFrame, k: int | None = 10) -> DataFrame:
    """The k cheapest listings with rank, percentile and deviation against all rows.

    The k rows come from a distributed top-k; ranking them among themselves is
    exact because every cheaper row is among them.  ``k=None`` ranks all rows.
    """
    if k is None:
        return price_ranking_full(cleaned, columns=("id", "title", "price_rub", "mileage_km", "city"))
    top = cleaned.select("id", "title", "price_rub", "mileage_km", "city").orderBy("price_rub", "id").limit(k)
    ranked = top.withColumn("price_rank", F.rank().over(Window.orderBy("price_rub")).cast("long"))
    out = with_scalars(ranked, _global_stats(cleaned))
    return out.select(
        "id",
        "title",
        "price_rub",
        "mileage_km",
        "city",
        "price_rank",
        _percentile(F.col("price_rank"), F.col("_n")).alias("price_percentile"),
        _deviation(F.col("price_rub"), F.col("_n"), F.col("_sum")).alias("deviation_from_avg"),
    ).orderBy("price_rank", "id")


def price_ranking_full(
    cleaned: DataFrame,
    columns: Sequence[str] = ("url", "parsing_date", "title", "price_rub", "mileage_km", "city"),
) -> DataFrame:
    """Every cleaned listing with its global price rank, percentile and deviation."""
    base = cleaned.select(*columns)
    ranked = with_rank(base, [], to_cents("price_rub"), "price_rank")
    out = with_scalars(ranked, _global_stats(cleaned))
    return out.select(
        *columns,
        F.col("price_rank").cast("long").alias("price_rank"),
        _percentile(F.col("price_rank"), F.col("_n")).alias("price_percentile"),
        _deviation(F.col("price_rub"), F.col("_n"), F.col("_sum")).alias("deviation_from_avg"),
    )


def city_market(cleaned: DataFrame, by: str = "city") -> DataFrame:
    """Per city: count, mean price and mileage, market share and price rank."""
    stats = materialize(group_price_stats(cleaned, [by], median=False, extremes=False))
    total = stats.agg(F.sum("listings_count").alias("_all"))
    stats = with_scalars(stats, total).select(
        by,
        "listings_count",
        "avg_price",
        "avg_mileage",
        share_pct(F.col("listings_count"), F.col("_all")).alias("market_share"),
    )
    desc_price = F.lit(_CENTS_CEILING) - to_cents("avg_price")
    ranked = with_rank(stats, [], desc_price, "price_rank")
    return ranked.select(
        by, "listings_count", "avg_price", "avg_mileage", "market_share", F.col("price_rank").cast("long")
    ).orderBy(F.col("listings_count").desc(), F.col(by))


def price_outliers(cleaned: DataFrame, threshold: float = 2.0) -> DataFrame:
    """Listings more than ``threshold`` sample deviations from the global mean."""
    joined = with_scalars(cleaned, _global_stats(cleaned))
    return _z_filter(joined, threshold, ["id", "title", "price_rub", "mileage_km", "city"])


def _z_filter(joined: DataFrame, threshold: float, columns: Sequence[str]) -> DataFrame:
    mean = F.col("_sum").cast("decimal(22,2)") / F.col("_n").cast("long")
    z = (F.col("price_rub") - mean).cast("double") / F.col("_sd")
    ok = (F.col("_n") >= 2) & F.col("_sd").isNotNull() & (F.col("_sd") > 0)
    flagged = joined.where(ok).select(*columns, z.alias("_z")).where(F.round(F.abs("_z"), 9) > threshold)
    return flagged.select(*columns, F.round("_z", 2).cast("decimal(12,2)").alias("z_score"), F.abs("_z").alias("_abs")) \
        .orderBy(F.col("_abs").desc(), *columns[:1]).drop("_abs")


def outliers_by_model(cleaned: DataFrame, threshold: float = 2.0, keys: Sequence[str] = ("brand", "model")) -> DataFrame:
    """Listings more than ``threshold`` sample deviations from their own model's mean."""
    keys = list(keys)
    stats = cleaned.groupBy(group_key(keys).alias("_g")).agg(
        F.count(F.lit(1)).alias("_n"), F.sum("price_rub").alias("_sum"), F.stddev_samp("price_rub").alias("_sd")
    )
    joined = cleaned.withColumn("_g", group_key(keys)).join(stats.where(F.col("_n") >= 2), "_g")
    return _z_filter(joined, threshold, ["url", "parsing_date", "brand", "model", "price_rub"])


def top_models(cleaned: DataFrame, k: int = 10, keys: Sequence[str] = ("brand", "model")) -> DataFrame:
    """Groups whose count rank (1 + groups with a larger count) is at most k."""
    keys = list(keys)
    counts = materialize(cleaned.groupBy(*keys).agg(F.count(F.lit(1)).alias("listings_count")))
    desc = F.lit(_COUNT_CEILING) - F.col("listings_count")
    ranked = with_rank(counts, [], desc, "rank", max_rank=k)
    return ranked.select(*keys, "listings_count", F.col("rank").cast("long")).orderBy("rank", *keys)


def price_histogram(cleaned: DataFrame, width: int = 100_000) -> DataFrame:
    """Listings per price bucket of ``width`` roubles (bucket start, whole roubles)."""
    start = (F.floor(F.col("price_rub") / width) * width).cast("long")
    return cleaned.groupBy(start.alias("bucket_start")).agg(F.count(F.lit(1)).alias("listings_count")) \
        .orderBy("bucket_start")


def shares_within(cleaned: DataFrame, outer: Sequence[str], inner: Sequence[str], extra_mean: bool = False) -> DataFrame:
    """Row count of each (outer, inner) group and its share of the outer group."""
    outer, inner = list(outer), list(inner)
    aggs = [F.count(F.lit(1)).alias("listings_count")]
    if extra_mean:
        aggs += [F.sum("price_rub").alias("_psum")]
    counts = cleaned.groupBy(*outer, *inner).agg(*aggs)
    totals = counts.groupBy(group_key(outer).alias("_g")).agg(F.sum("listings_count").alias("_tot"))
    joined = counts.withColumn("_g", group_key(outer)).join(totals, "_g")
    cols = [*outer, *inner, "listings_count", share_pct(F.col("listings_count"), F.col("_tot")).alias("share")]
    if extra_mean:
        cols.append(money_mean(F.col("_psum"), F.col("listings_count")).alias("avg_price"))
    return joined.select(*cols)


def model_share_by_city(cleaned: DataFrame) -> DataFrame:
    """Each (brand, model)'s share of its city's listings and its rank in the city."""
    shares = materialize(shares_within(cleaned, ["city"], ["brand", "model"]))
    desc = F.lit(_COUNT_CEILING) - F.col("listings_count")
    ranked = with_rank(shares, ["city"], desc, "rank_in_city")
    return ranked.select("city", "brand", "model", "listings_count", "share", F.col("rank_in_city").cast("long"))


def brand_share_by_day(cleaned: DataFrame) -> DataFrame:
    """Each brand's share of the day's listings and its mean price."""
    return shares_within(cleaned, ["parsing_date"], ["brand"], extra_mean=True).select(
        "parsing_date", "brand", "listings_count", "share", "avg_price"
    )


def seller_mix_by_city(cleaned: DataFrame) -> DataFrame:
    """How each city's listings split between seller types."""
    return shares_within(cleaned, ["city"], ["seller_type"])


def cheapest_per_model(cleaned: DataFrame, k: int = 3, keys: Sequence[str] = ("brand", "model")) -> DataFrame:
    """Rows ranked k or better by price within their group, ties included."""
    keys = list(keys)
    ranked = with_rank(cleaned, keys, to_cents("price_rub"), "price_rank", max_rank=k)
    return ranked.select(*keys, F.col("price_rank").cast("long"), "price_rub", "url", "parsing_date", "city")


def price_percentile_by_model(cleaned: DataFrame, keys: Sequence[str] = ("brand", "model")) -> DataFrame:
    """Every row's price rank and percent rank within its own group."""
    keys = list(keys)
    ranked = with_rank(cleaned, keys, to_cents("price_rub"), "price_rank", total_col="_n")
    return ranked.select(
        "url",
        "parsing_date",
        "brand",
        "model",
        "price_rub",
        F.col("price_rank").cast("long"),
        _percentile(F.col("price_rank"), F.col("_n")).alias("price_percentile"),
    )


def iqr_outliers_by_model(cleaned: DataFrame, keys: Sequence[str] = ("brand", "model"), fence: float = 1.5) -> DataFrame:
    """Rows outside their group's interquartile fences (exact interpolated quartiles)."""
    keys = list(keys)
    q = group_price_stats(cleaned, keys, median=False, extremes=False, mileage=False, quantiles={"q1": 0.25, "q3": 0.75})
    q = q.select(group_key(keys).alias("_g"), "q1", "q3")
    joined = cleaned.withColumn("_g", group_key(keys)).join(q, "_g")
    iqr = F.col("q3") - F.col("q1")
    low = F.col("price_rub") < F.col("q1") - F.lit(Decimal(str(fence))) * iqr
    high = F.col("price_rub") > F.col("q3") + F.lit(Decimal(str(fence))) * iqr
    side = F.when(low, F.lit("low")).when(high, F.lit("high"))
    return joined.where(side.isNotNull()).select(
        "url", "parsing_date", "brand", "model", "price_rub", "q1", "q3", side.alias("side")
    )

