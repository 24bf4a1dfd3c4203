"""Data-quality profiles of the raw and cleaned layers."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions import parse
from pricelens.functions.text import UNICODE_SPACE as _WS
from pricelens.operators.cleaning import annotate
from pricelens.schemas import LISTING_FIELDS

ROWS_PER_PARTITION = 200_000


def cleaning_profile(cleaned: DataFrame) -> DataFrame:
    """Cleaned row count and distinct non-NULL cities and seller types (exact text)."""
    return cleaned.agg(
        F.count(F.lit(1)).alias("total_cleaned"),
        F.count_distinct("city").alias("unique_cities"),
        F.count_distinct("seller_type").alias("unique_seller_types"),
    )


def raw_completeness_profile(raw: DataFrame, columns=(*LISTING_FIELDS, "source_file")) -> DataFrame:
    """NULL, empty, blank and padded values per raw text column (one pass)."""
    aggs = []
    for c in columns:
        col = F.col(c)
        blank = (col != "") & col.rlike(f"^{_WS}+$")
        padded = ~blank & col.rlike(f"^{_WS}|{_WS}$")
        aggs += [
            F.count(F.lit(1)).alias(f"{c}__total"),
            F.count_if(col.isNull()).alias(f"{c}__nulls"),
            F.count_if(col == "").alias(f"{c}__empties"),
            F.count_if(blank).alias(f"{c}__blanks"),
            F.count_if(padded).alias(f"{c}__padded"),
        ]
    wide = raw.agg(*aggs)
    rows = F.array(
        *[
            F.struct(
                F.lit(c).alias("column_name"),
                *[F.col(f"{c}__{m}").alias(m) for m in ("total", "nulls", "empties", "blanks", "padded")],
            )
            for c in columns
        ]
    )
    return wide.select(F.inline(rows))


def _format(c: Column) -> Column:
    spaced_core = F.replace(c, F.lit(" "), F.lit(""))
    return (
        F.when(c.isNull(), "null")
        .when(c == "", "empty")
        .when(c.contains("\u00a0"), "nbsp")
        .when(c.rlike(r"^[0-9]+\z"), "digits")
        .when(c.rlike(r"^[0-9]+\.[0-9]+\z"), "decimal")
        .when(c.contains(" ") & spaced_core.rlike(r"^[0-9]+(\.[0-9]+)?\z"), "spaced")
        .when(c.rlike(r"^-[0-9]+(\.[0-9]+)?\z"), "signed")
        .otherwise("other")
    )


def raw_value_formats(raw: DataFrame, columns=("price", "year", "mileage")) -> DataFrame:
    """Rows per (column, text format) of the raw measures, with one example value."""
    cells = raw.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in columns])).alias("_c")
    ).select("_c.column_name", "_c.value")
    return cells.groupBy("column_name", _format(F.col("value")).alias("format")).agg(
        F.count(F.lit(1)).alias("n_rows"), F.min("value").alias("example")
    )


def title_anomalies(raw: DataFrame) -> DataFrame:
    """Raw titles that break '<brand> <model>, <year>', counted per kind."""
    t = F.col("title")
    tail_year = F.regexp_extract(t, r", ([0-9]{4})\z", 1)
    year_t = F.trim(F.col("year"))
    kinds = {
        "null": t.isNull(),
        "empty": t == "",
        "no_year": (t != "") & ~t.rlike(r", [0-9]{4}\z"),
        "double_space": t.contains("  "),
        "long": F.length(t) > 200,
        "year_mismatch": t.rlike(r", [0-9]{4}\z") & year_t.rlike(r"^[0-9]{4}\z") & (tail_year != year_t),
    }
    counts = raw.agg(*[F.count_if(F.coalesce(cond, F.lit(False))).alias(k) for k, cond in kinds.items()])
    rows = F.array(*[F.struct(F.lit(k).alias("kind"), F.col(k).cast("long").alias("n_rows")) for k in kinds])
    return counts.select(F.inline(rows))


def city_spelling_variants(raw: DataFrame) -> DataFrame:
    """City keys (trimmed, lower-cased) written in two or more raw spellings."""
    key = F.lower(F.regexp_replace(F.col("city"), f"^{_WS}+|{_WS}+$", ""))
    per_spelling = raw.where(F.col("city").isNotNull()).groupBy(key.alias("city_key"), "city").agg(
        F.count(F.lit(1)).alias("_n")
    )
    return (
        per_spelling.groupBy("city_key")
        .agg(F.count(F.lit(1)).alias("spellings"), F.sum("_n").alias("n_rows"))
        .where(F.col("spellings") > 1)
    )


def url_variants(raw: DataFrame) -> DataFrame:
    """Listing ids seen under two or more url texts, with the sorted url list.

    The url list is bounded by the url spellings of one listing, which the
    de-duplicating first aggregation keeps small.
    """
    pairs = raw.where(F.col("url").isNotNull()).select("listing_id", "url").distinct()
    per_id = pairs.groupBy("listing_id").agg(
        F.count(F.lit(1)).alias("n_urls"), F.array_sort(F.collect_list("url")).alias("urls")
    )
    return per_id.where(F.col("n_urls") > 1)


def _equal_rows_together(raw: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Deal rows by ``columns`` to as many partitions as keep each small enough to group in memory.

    Nearly all raw rows differ, so grouping them before they are dealt would hold a whole
    file in memory and save nothing.
    """
    least = int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return raw.repartition(max(least, raw.count() // ROWS_PER_PARTITION + 1), *columns)


def exact_duplicate_rows(raw: DataFrame) -> DataFrame:
    """Raw rows (all columns) delivered two or more times, with their copy count."""
    cols = raw.columns
    counts = _equal_rows_together(raw, cols).groupBy(*cols).agg(F.count(F.lit(1)).alias("copies")).where(F.col("copies") > 1)
    return counts.select("listing_id", "url", "parsing_date", "source_file", "copies")


def conflicting_snapshots(raw: DataFrame) -> DataFrame:
    """Listings scraped more than once on a date with differing content."""
    distinct_rows = raw.groupBy(*LISTING_FIELDS).agg(F.count(F.lit(1)).alias("_n"))
    return (
        distinct_rows.groupBy("listing_id", "parsing_date")
        .agg(
            F.count(F.lit(1)).alias("variants"),
            F.sum("_n").alias("n_rows"),
            F.count_distinct("price").alias("distinct_prices"),
        )
        .where(F.col("variants") > 1)
    )


def late_arrivals(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, rows scraped before the landing day and the largest lag."""
    landed_day = F.to_date("landed_at")
    scraped = parse.date_value("parsing_date")
    lag = F.date_diff(landed_day, scraped)
    late = scraped.isNotNull() & (scraped < landed_day)
    return raw.groupBy("source_file").agg(
        F.min(landed_day).alias("landed_day"),
        F.count(F.lit(1)).alias("rows"),
        F.count_if(late).alias("late_rows"),
        F.max(F.when(late, lag)).cast("int").alias("max_lag_days"),
    )


def file_load_profile(raw: DataFrame) -> DataFrame:
    """Per landed file: rows, distinct rows, rows valid for cleaning and their prices."""
    cols = ["source_file", *LISTING_FIELDS]
    per_row = _equal_rows_together(raw, cols).groupBy(*cols).agg(
        F.count(F.lit(1)).alias("_n"), F.min("landed_at").alias("_landed")
    )
    a = annotate(per_row)
    valid = F.col("_reason").isNull()
    return a.groupBy("source_file").agg(
        F.min("_landed").alias("landed_at"),
        F.sum("_n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(valid).alias("valid_rows"),
        F.min(F.when(valid, F.col("_price"))).alias("min_price"),
        F.max(F.when(valid, F.col("_price"))).alias("max_price"),
    )
