"""Whether a price cut makes a listing disappear sooner."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def price_cut_effect(cleaned: DataFrame) -> DataFrame:
    """Per model, how long listings stay after their first price cut, and how long uncut ones of the same age do.

    Only urls that left the board before the newest scrape count.  A cut is compared with all
    snapshots of its brand and model, at the same number of days since their url appeared,
    whose url was not cheaper before.  Cuts without such snapshots are left out.

    Sums by model and age hold all that the comparison needs, so no pairs are listed.
    """
    newest = cleaned.agg(F.max("parsing_date")).scalar()
    url = Window.partitionBy("url")
    rows = cleaned.where(F.col("url").isNotNull()).select("url", "brand", "model", "parsing_date", "price_rub")
    cut = F.col("price_rub") < F.lag("price_rub").over(url.orderBy("parsing_date"))
    rows = rows.withColumn("cut_on", F.when(cut, F.col("parsing_date"))).select(
        "brand",
        "model",
        "parsing_date",
        F.min("parsing_date").over(url).alias("first"),
        F.max("parsing_date").over(url).alias("last"),
        F.min("cut_on").over(url).alias("first_cut"),
    )
    aged = rows.where(F.col("last") < newest).select(
        "brand",
        "model",
        F.date_diff("parsing_date", "first").alias("age"),
        F.date_diff("last", "parsing_date").alias("days"),
        F.coalesce(F.col("parsing_date") == F.col("first_cut"), F.lit(False)).alias("cut"),
        F.coalesce(F.col("parsing_date") < F.col("first_cut"), F.lit(True)).alias("uncut"),
    )
    by_age = aged.groupBy("brand", "model", "age").agg(
        F.count_if("cut").alias("cuts"),
        F.sum(F.when(F.col("cut"), F.col("days"))).alias("days_after"),
        F.avg(F.when(F.col("uncut"), F.col("days"))).alias("days_uncut"),
    )
    compared = by_age.where("cuts > 0 and days_uncut is not null")
    return compared.groupBy("brand", "model").agg(
        F.sum("cuts").alias("cut_listings"),
        (F.sum("days_after") / F.sum("cuts")).alias("days_after_cut"),
        (F.sum(F.col("cuts") * F.col("days_uncut")) / F.sum("cuts")).alias("days_uncut"),
    )
