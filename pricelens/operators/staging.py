"""Raw listings to the staging layer, and the staging profile."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.functions import parse
from pricelens.functions.text import raw_row_json
from pricelens.operators.ids import with_dense_id
from pricelens.schemas import STAGING_COLUMNS


def staging_projection(raw: DataFrame, extra: Iterable[str] = ()) -> DataFrame:
    """Staging columns (without id) of raw rows, all text kept as landed."""
    return raw.select(
        parse.date_value("parsing_date").alias("parsing_date"),
        "url",
        "title",
        F.col("price").alias("price_raw"),
        F.col("year").alias("year_raw"),
        F.col("mileage").alias("mileage_raw"),
        "city",
        "seller_type",
        raw_row_json().alias("raw_json"),
        *extra,
    )


def stage_listings(raw: DataFrame, stable_input: bool = True) -> DataFrame:
    """Every raw row, unfiltered and repeats included, shaped as the staging layer.

    ``stable_input`` states that ``raw`` is a scan, possibly round-robin
    repartitioned (the usual case), so ids can be numbered without
    materialising it first.
    """
    return with_dense_id(staging_projection(raw), "id", stable=stable_input).select(*STAGING_COLUMNS)


def bad_parsing_dates(raw: DataFrame) -> DataFrame:
    """Raw rows whose parsing_date is not a real yyyy-MM-dd date."""
    return raw.where(~F.coalesce(parse.is_date_text("parsing_date"), F.lit(False)))


def staging_profile(staging: DataFrame, price_col: str = "price_raw") -> DataFrame:
    """Row count and the lowest, highest and exact mean parsed raw price.

    Prices parse as the cleaner reads them (ASCII spaces removed, decimal
    shape); others are skipped by the statistics but counted as rows.  A sum
    beyond the decimal range gives a NULL mean rather than an error.
    """
    value = parse.decimal_value(parse.price_text(price_col))
    prof = staging.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.min(value).alias("_min"),
        F.max(value).alias("_max"),
        F.try_sum(value).alias("_sum"),
        F.count(value).alias("_n"),
    )
    return prof.select(
        "row_count",
        F.round("_min", 2).try_cast("decimal(20,2)").alias("min_price"),
        F.round("_max", 2).try_cast("decimal(20,2)").alias("max_price"),
        F.round(F.col("_sum") / F.col("_n"), 2).try_cast("decimal(20,2)").alias("avg_price"),
    )


def incremental_file_load(
    raw: DataFrame,
    loaded: Iterable[str] = (),
    start_id: int = 0,
    stable_input: bool = True,
) -> DataFrame:
    """Staging rows of the landed files not yet loaded, with ids above ``start_id``.

    Rows keep ``source_file`` and ``landed_at`` so the staging table records
    which files it holds; a restarted load passes those names as ``loaded``.
    """
    loaded = sorted(set(loaded))
    todo = raw.where(~F.col("source_file").isin(loaded)) if loaded else raw
    shaped = staging_projection(todo, extra=("source_file", "landed_at"))
    numbered = with_dense_id(shaped, "id", stable=stable_input)
    return numbered.select((F.col("id") + F.lit(start_id)).alias("id"), *STAGING_COLUMNS[1:], "source_file", "landed_at")
