"""Price movement across time, age, mileage and seller kind."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.numeric import ratio_pct
from pricelens.functions.text import fold
from pricelens.operators.ranks import group_key, group_price_stats

_MODEL = ("brand", "model")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str], how: str = "inner") -> DataFrame:
    """Join on keys where NULL matches NULL (keys packed into one struct)."""
    l2 = left.withColumn("_jk", group_key(keys))
    r2 = right.withColumn("_jk", group_key(keys)).drop(*keys)
    return l2.join(r2, "_jk", how).drop("_jk")


def previous_in_group(df: DataFrame, keys: Sequence[str], order: str, value: str) -> DataFrame:
    """Pair each row with the group's previous row by ``order``.

    A group here is a model's days or model years, one row each, so windows
    hold one row per day or year of one model.
    """
    w = Window.partitionBy(group_key(keys)).orderBy(order)
    return df.withColumn(f"prev_{order}", F.lag(order).over(w)).withColumn(f"prev_{value}", F.lag(value).over(w))


def mart_day_over_day(daily_mart: DataFrame) -> DataFrame:
    """Each model's median price change since its previous listed day."""
    rows = daily_mart.select(*_MODEL, "parsing_date", "median_price")
    paired = previous_in_group(rows, _MODEL, "parsing_date", "median_price").where(F.col("prev_parsing_date").isNotNull())
    change = F.col("median_price") - F.col("prev_median_price")
    return paired.select(
        *_MODEL,
        "parsing_date",
        F.col("prev_parsing_date").alias("prev_date"),
        F.col("prev_median_price").alias("prev_median"),
        "median_price",
        change.cast("decimal(13,2)").alias("change"),
        ratio_pct(change, F.col("prev_median_price"), 2, 10).alias("change_pct"),
    )


def depreciation_curve(by_year: DataFrame) -> DataFrame:
    """Median price of each model year against the next newer model year."""
    older = by_year.select(*_MODEL, "year", "median_price")
    newer = by_year.select(*_MODEL, (F.col("year") - 1).alias("year"), F.col("median_price").alias("newer_median_price"))
    pairs = _null_safe_join(older, newer, [*_MODEL, "year"])
    retention = F.when(
        F.col("newer_median_price") != 0, F.col("median_price") / F.col("newer_median_price")
    )
    return pairs.select(
        *_MODEL,
        "year",
        "median_price",
        "newer_median_price",
        F.round(retention, 4).try_cast("decimal(10,4)").alias("retention"),
    )


def weekly_price_index(cleaned: DataFrame) -> DataFrame:
    """Weekly median per model, indexed to the model's first listed week (= 100)."""
    weekly = cleaned.withColumn("week_start", F.date_trunc("week", "parsing_date").cast("date"))
    stats = group_price_stats(weekly, [*_MODEL, "week_start"], extremes=False, mileage=False)
    w = Window.partitionBy(group_key(_MODEL)).orderBy("week_start")
    stats = stats.withColumn("_base", F.first("median_price").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return stats.select(
        *_MODEL,
        "week_start",
        "listings_count",
        "median_price",
        ratio_pct(F.col("median_price"), F.col("_base"), 2, 10).alias("price_index"),
    )


def mileage_band_prices(cleaned: DataFrame, width: int = 50_000) -> DataFrame:
    """Count, mean and median price per model and mileage band."""
    banded = cleaned.withColumn("band_start", (F.floor(F.col("mileage_km") / width) * width).cast("int"))
    stats = group_price_stats(banded, [*_MODEL, "band_start"], extremes=False, mileage=False)
    return stats.select(*_MODEL, "band_start", "listings_count", "avg_price", "median_price")


DEALER = "дилер"
PRIVATE = "частный продавец"


def dealer_premium_by_model(cleaned: DataFrame) -> DataFrame:
    """Median dealer price against median private-seller price, per model."""
    kind = F.when(fold("seller_type") == DEALER, "dealer").when(fold("seller_type") == PRIVATE, "private")
    rows = cleaned.withColumn("_kind", kind).where(F.col("_kind").isNotNull())
    stats = group_price_stats(rows, [*_MODEL, "_kind"], extremes=False, mileage=False)
    pivot = stats.groupBy(group_key(_MODEL).alias("_m")).agg(
        F.max(F.when(F.col("_kind") == "dealer", F.col("listings_count"))).alias("dealer_rows"),
        F.max(F.when(F.col("_kind") == "private", F.col("listings_count"))).alias("private_rows"),
        F.max(F.when(F.col("_kind") == "dealer", F.col("median_price"))).alias("dealer_median"),
        F.max(F.when(F.col("_kind") == "private", F.col("median_price"))).alias("private_median"),
    )
    both = pivot.where(F.col("dealer_rows").isNotNull() & F.col("private_rows").isNotNull())
    return both.select(
        F.col("_m.brand").alias("brand"),
        F.col("_m.model").alias("model"),
        "dealer_rows",
        "private_rows",
        "dealer_median",
        "private_median",
        ratio_pct(F.col("dealer_median") - F.col("private_median"), F.col("private_median"), 2, 10).alias("premium_pct"),
    )
