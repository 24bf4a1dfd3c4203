"""Raw listings to the cleaned layer, and the checks that guard it.

Rules, in the order a rejected row reports them:

``incomplete``     price, year or mileage is NULL or ''
``malformed``      price (ASCII spaces removed) is not a decimal number, year or
                   mileage not an integer, or parsing_date not a yyyy-MM-dd date
``price_range``    not 0 < price < 10,000,000 (before rounding to cents)
``year_range``     not 1990 <= year <= 2024
``mileage_range``  not 0 <= mileage < 1,000,000
``too_wide``       brand, model or seller_type over 50 characters, city over 100
``duplicate_url``  another kept row has the same non-NULL url and parsing_date

Raw rows equal in the nine listing fields count once.  The de-duplication and
the url check share one shuffle: rows are grouped by ``(url, parsing_date)``
(by the whole row when the url is NULL) and the minimum and maximum of the
row are kept, so a group with one distinct row keeps it and a group with two
drops both.  Map-side combining collapses copies of one row before the shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions import parse
from pricelens.functions.text import title_word
from pricelens.operators.ids import with_dense_id
from pricelens.schemas import CLEANED_COLUMNS, DEFAULT_BOUNDS, LISTING_FIELDS, Bounds

REASONS = (
    "incomplete",
    "malformed",
    "price_range",
    "year_range",
    "mileage_range",
    "too_wide",
    "duplicate_url",
)


class ValidationError(ValueError):
    """Raised in strict mode when rows break a rule of the cleaned layer."""


def annotate(raw: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Add parsed values and the first broken rule (except the url check).

    Input columns are kept; the nine listing fields must be among them.
    Adds ``_date, brand, model, _year, _price, _mileage, _malformed`` (first
    unparsable field) and ``_reason`` (NULL when the row is valid).

    Each text is parsed once, in a projection of its own, and the rules
    refer to the parsed columns.
    """
    price_t = parse.price_text("price")
    parsed = raw.select(
        *raw.columns,
        parse.is_decimal_text(price_t).alias("_p_fmt"),
        parse.decimal_value(price_t).alias("_p_val"),
        parse.is_integer_text("year").alias("_y_fmt"),
        parse.integer_value("year").alias("_y_val"),
        parse.is_integer_text("mileage").alias("_m_fmt"),
        parse.integer_value("mileage").alias("_m_val"),
        parse.date_value("parsing_date").alias("_date"),
        title_word("title", 1).alias("brand"),
        title_word("title", 2).alias("model"),
    )
    complete = ~(parse.is_blank_or_null("price") | parse.is_blank_or_null("year") | parse.is_blank_or_null("mileage"))
    malformed = (
        F.when(~F.col("_p_fmt"), F.lit("price"))
        .when(~F.col("_y_fmt"), F.lit("year"))
        .when(~F.col("_m_fmt"), F.lit("mileage"))
        .when(F.col("_date").isNull(), F.lit("parsing_date"))
    )
    p, y, m = F.col("_p_val"), F.col("_y_val"), F.col("_m_val")
    price_ok = p.isNotNull() & (p > bounds.min_price) & (p < bounds.max_price)
    year_ok = y.isNotNull() & y.between(bounds.min_year, bounds.max_year)
    mileage_ok = m.isNotNull() & (m >= bounds.min_mileage) & (m < bounds.max_mileage)

    def too_long(c: Column, limit: int) -> Column:
        return F.coalesce(F.length(c) > limit, F.lit(False))

    wide = (
        too_long(F.col("brand"), bounds.max_name_width)
        | too_long(F.col("model"), bounds.max_name_width)
        | too_long(F.col("seller_type"), bounds.max_name_width)
        | too_long(F.col("city"), bounds.max_city_width)
    )
    bad = F.when(complete, malformed)
    reason = (
        F.when(~complete, F.lit("incomplete"))
        .when(bad.isNotNull(), F.lit("malformed"))
        .when(~price_ok, F.lit("price_range"))
        .when(~year_ok, F.lit("year_range"))
        .when(~mileage_ok, F.lit("mileage_range"))
        .when(wide, F.lit("too_wide"))
    )
    return parsed.select(
        *raw.columns,
        "_date",
        "brand",
        "model",
        F.when(price_ok, F.round(p, 2).cast("decimal(12,2)")).alias("_price"),
        F.when(year_ok, y.cast("int")).alias("_year"),
        F.when(mileage_ok, m.cast("int")).alias("_mileage"),
        bad.alias("_malformed"),
        reason.alias("_reason"),
    )


CLEAN_FIELDS = (
    ("_date", "parsing_date"),
    ("url", "url"),
    ("title", "title"),
    ("brand", "brand"),
    ("model", "model"),
    ("_year", "year"),
    ("_price", "price_rub"),
    ("_mileage", "mileage_km"),
    ("city", "city"),
    ("seller_type", "seller_type"),
)


# The nine raw fields followed by the parsed ones: a row as one comparable struct.
_ROW_FIELDS = (*LISTING_FIELDS, "_date", "brand", "model", "_year", "_price", "_mileage")


def _kept_groups(raw: DataFrame, bounds: Bounds, within: Sequence[str]) -> DataFrame:
    """The cleaning aggregation: one row per kept listing, the whole row in ``_lo``."""
    a = annotate(raw, bounds)
    row = F.struct(F.col("_reason"), *[F.col(c) for c in _ROW_FIELDS])
    by_row = F.when(F.col("url").isNull() | F.col("_reason").isNotNull(), F.struct(*[F.col(n) for n in LISTING_FIELDS]))
    keys = [*within, F.col("url").alias("_u"), F.col("parsing_date").alias("_d"), by_row.alias("_k")]
    grouped = a.groupBy(*keys).agg(F.min(row).alias("_lo"), F.max(row).alias("_hi"))
    return grouped.where(F.col("_lo").eqNullSafe(F.col("_hi")) & F.col("_lo._reason").isNull())


def listing_quality_flags(raw: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Per cleaned listing, the repairs its raw text needed to pass the rules.

    Flags: price written with spaces or a fraction, year or mileage padded
    with spaces, brand in lower case, title with doubled spaces or text
    after the year, city or seller type padded with white space.
    """
    kept = _kept_groups(raw, bounds, []).select("_lo.*")
    t = F.col("title")
    flags = {
        "price_spaced": F.col("price").contains(" "),
        "price_fraction": F.col("price").contains("."),
        "year_padded": F.col("year") != F.trim("year"),
        "mileage_padded": F.col("mileage") != F.trim("mileage"),
        "brand_lower_case": (F.col("brand") == F.lower("brand")) & (F.col("brand") != F.upper("brand")),
        "title_double_space": t.contains("  "),
        "title_extra_text": ~t.rlike(r", [0-9]{4}$"),
        "city_padded": F.col("city") != F.regexp_replace("city", r"^\s+|\s+$", ""),
        "seller_type_padded": F.col("seller_type") != F.regexp_replace("seller_type", r"^\s+|\s+$", ""),
    }
    cols = [F.coalesce(c, F.lit(False)).alias(n) for n, c in flags.items()]
    out = kept.select(F.col("url"), F.col("_date").alias("parsing_date"), "brand", "model", *cols)
    n_flags = sum(F.col(n).cast("int") for n in flags)
    return out.withColumn("n_flags", n_flags.cast("int"))


def cleaned_rows(raw: DataFrame, bounds: Bounds = DEFAULT_BOUNDS, within: Sequence[str] = ()) -> DataFrame:
    """Cleaned rows without id and created_at, in one shuffle.

    Valid rows are grouped by ``(url, parsing_date)``, all others (and rows
    without a url) by the whole row; a group is kept when its smallest and
    largest row are the same valid row.  Deciding validity after the
    aggregation keeps each text parsed once, in the scan's projection.
    ``within`` names columns (such as ``source_file``) that split the input
    into parts cleaned separately; they are kept in the output.
    """
    within = list(within)
    kept = _kept_groups(raw, bounds, within)
    return kept.select(*within, *[F.col(f"_lo.{src}").alias(dst) for src, dst in CLEAN_FIELDS])


def clean_listings(
    raw: DataFrame,
    bounds: Bounds = DEFAULT_BOUNDS,
    errors: str = "drop",
    created_at: dt.datetime | None = None,
) -> DataFrame:
    """The cleaned layer: complete, parsable, in-range rows with unique url per day.

    ``errors='raise'`` first runs the checks (``malformed_values``,
    ``duplicate_urls``, ``width_violations``) and raises ``ValidationError``
    if any reports a row; ``'drop'`` leaves such rows out silently.
    ``created_at`` defaults to the load time.
    """
    if errors not in ("drop", "raise"):
        raise ValueError("errors must be 'drop' or 'raise'")
    if errors == "raise":
        check_or_raise(raw, bounds)
    rows = cleaned_rows(raw, bounds)
    stamp = F.lit(created_at).cast("timestamp_ntz") if created_at is not None else F.localtimestamp()
    rows = rows.withColumn("created_at", stamp)
    return with_dense_id(rows, "id").select(*CLEANED_COLUMNS)


def check_or_raise(raw: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> None:
    problems = {
        "malformed values": malformed_values(raw),
        "duplicate urls": duplicate_urls(raw, bounds),
        "width violations": width_violations(raw, bounds),
    }
    found = [name for name, df in problems.items() if not df.isEmpty()]
    if found:
        raise ValidationError("raw listings break the cleaned layer's rules: " + ", ".join(found))


def distinct_raw(raw: DataFrame) -> DataFrame:
    """Raw rows reduced to the nine listing fields, each distinct row once."""
    return raw.select(*LISTING_FIELDS).distinct()


def malformed_values(raw: DataFrame) -> DataFrame:
    """Complete distinct raw rows with unparsable text, with the first bad field."""
    a = annotate(distinct_raw(raw))
    return a.where(F.col("_malformed").isNotNull()).select(*LISTING_FIELDS, F.col("_malformed").alias("reason"))


def width_violations(raw: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """One row per otherwise valid distinct row and over-wide column."""
    a = annotate(distinct_raw(raw), bounds).where(F.col("_reason").isNull() | (F.col("_reason") == "too_wide"))
    limits = [
        ("brand", bounds.max_name_width),
        ("model", bounds.max_name_width),
        ("seller_type", bounds.max_name_width),
        ("city", bounds.max_city_width),
    ]
    checks = F.array(
        *[
            F.when(F.length(name) > limit, F.struct(F.lit(name).alias("column_name"), F.length(name).alias("length")))
            for name, limit in limits
        ]
    )
    exploded = a.select("listing_id", "url", F.col("_date").alias("parsing_date"), F.explode(checks).alias("_w"))
    return exploded.where(F.col("_w").isNotNull()).select(
        "listing_id", "url", "parsing_date", "_w.column_name", F.col("_w.length").cast("int").alias("length")
    )


def duplicate_urls(raw: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """(url, parsing_date) pairs held by two or more distinct valid rows."""
    a = annotate(distinct_raw(raw), bounds)
    held = F.count_if(F.col("_reason").isNull())
    per_key = a.where(F.col("url").isNotNull()).groupBy("url", F.col("_date").alias("parsing_date")).agg(held.alias("n_rows"))
    return per_key.where(F.col("n_rows") > 1)


def rejected_listings(raw: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """Every distinct raw row the cleaned layer leaves out, with its first broken rule.

    Valid rows with a url are counted per (url, parsing_date) in a window;
    every other row is a window partition of its own.
    """
    a = annotate(distinct_raw(raw), bounds)
    valid_with_url = F.col("_reason").isNull() & F.col("url").isNotNull()
    key = F.struct(
        F.when(valid_with_url, F.col("url")).alias("url"),
        F.when(valid_with_url, F.col("_date")).alias("day"),
        F.when(~valid_with_url, F.struct(*[F.col(c) for c in LISTING_FIELDS])).alias("row"),
    )
    counted = a.withColumn("_holders", F.count(F.lit(1)).over(Window.partitionBy(key)))
    reason = F.coalesce(F.col("_reason"), F.when(valid_with_url & (F.col("_holders") > 1), F.lit("duplicate_url")))
    return counted.select(*LISTING_FIELDS, reason.alias("reason")).where(F.col("reason").isNotNull())
