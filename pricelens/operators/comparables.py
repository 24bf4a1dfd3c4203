"""The closest comparable cars of each listing, as evidence for its price."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.operators.joins import join_copies
from pricelens.session import materialize

KEYS = ("brand", "model", "year")
SECTION_KM = 1000


def comparable_listings(current: DataFrame, k: int = 5) -> DataFrame:
    """For each row of ``current`` (one per url) the ``k`` others of its model and year with the nearest mileage.

    Ties go to the url that sorts first.  Text compares exactly, and NULL equals NULL.

    Only distinct mileages are compared.  Each keeps its first ``k + 1`` urls, as no listing
    needs more of them, and looks at ``k`` mileages on either side.  A model's mileages are
    dealt into sections of ``SECTION_KM``; what lies next to a section's edges comes from a
    short list of the outermost mileages of all sections.
    """
    key = F.struct(*KEYS).alias("key")
    rows = materialize(current.select(key, F.col("mileage_km").alias("km"), "url", "price_rub"))
    first = Window.partitionBy("key", "km").orderBy("url")
    offers = rows.withColumn("place", F.row_number().over(first)).where(F.col("place") <= k + 1)
    values = offers.groupBy("key", "km").agg(F.collect_list(F.struct("km", "url", "price_rub")).alias("offers"))
    values = values.withColumn("section", F.floor(F.col("km") / SECTION_KM))

    inside = Window.partitionBy("key", "section")
    edges = (
        values.withColumn("up", F.row_number().over(inside.orderBy("km")))
        .withColumn("down", F.row_number().over(inside.orderBy(F.desc("km"))))
        .where((F.col("up") <= k) | (F.col("down") <= k))
    )
    # a section's lowest mileage has its lower neighbours before it in this list, its highest the upper ones behind
    along = Window.partitionBy("key").orderBy("km")
    outer = edges.select(
        "key", "section",
        F.when(F.col("up") == 1, F.collect_list("offers").over(along.rowsBetween(-k, -1))).alias("below"),
        F.when(F.col("down") == 1, F.collect_list("offers").over(along.rowsBetween(1, k))).alias("above"),
    )
    outer = outer.groupBy("key", "section").agg(F.max("below").alias("below"), F.max("above").alias("above"))

    near = inside.orderBy("km")
    known = values.join(outer, ["key", "section"]).select(
        "key", "km", "offers", "below", "above",
        F.collect_list("offers").over(near.rowsBetween(-k, -1)).alias("lower"),
        F.collect_list("offers").over(near.rowsBetween(1, k)).alias("upper"),
    )
    candidates = F.flatten(F.concat("lower", "upper", "below", "above", F.array("offers")))
    ranked = F.array_sort(F.transform(candidates, lambda c: F.struct(F.abs(c["km"] - F.col("km")).alias("diff"), c["url"], c["price_rub"])))
    best = known.select(F.struct("key", "km").alias("place"), F.slice(ranked, 1, k + 1).alias("best"))

    copies = rows.groupBy(F.struct("key", "km").alias("place")).agg(F.count(F.lit(1)).alias("n"))
    own = rows.select(F.struct("key", "km").alias("place"), "url", "price_rub")
    joined = join_copies(own, materialize(best.join(copies, "place")), "place", "n")
    others = F.slice(F.filter("best", lambda b: b["url"] != F.col("url")), 1, k)
    return joined.select("url", "price_rub", F.posexplode(others).alias("at", "other")).select(
        "url",
        (F.col("at") + 1).alias("comparable_rank"),
        "price_rub",
        F.col("other.url").alias("comparable_url"),
        F.col("other.price_rub").alias("comparable_price"),
        F.col("other.diff").alias("mileage_diff"),
    )
