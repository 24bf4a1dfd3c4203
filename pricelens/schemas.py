"""Layer schemas, column lists and the default cleaning bounds."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import types as T

# The nine listing fields of a landed file, in file order.
LISTING_FIELDS: tuple[str, ...] = (
    "listing_id",
    "url",
    "title",
    "year",
    "price",
    "mileage",
    "city",
    "seller_type",
    "parsing_date",
)

RAW_SCHEMA = T.StructType([T.StructField(c, T.StringType(), True) for c in LISTING_FIELDS])

STAGING_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("parsing_date", T.DateType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("price_raw", T.StringType(), True),
        T.StructField("year_raw", T.StringType(), True),
        T.StructField("mileage_raw", T.StringType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("seller_type", T.StringType(), True),
        T.StructField("raw_json", T.StringType(), True),
    ]
)

CLEANED_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("parsing_date", T.DateType(), True),
        T.StructField("url", T.StringType(), True),
        T.StructField("title", T.StringType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("year", T.IntegerType(), True),
        T.StructField("price_rub", T.DecimalType(12, 2), True),
        T.StructField("mileage_km", T.IntegerType(), True),
        T.StructField("city", T.StringType(), True),
        T.StructField("seller_type", T.StringType(), True),
        T.StructField("created_at", T.TimestampNTZType(), True),
    ]
)

MART_SCHEMA = T.StructType(
    [
        T.StructField("id", T.LongType(), False),
        T.StructField("report_date", T.DateType(), True),
        T.StructField("brand", T.StringType(), True),
        T.StructField("model", T.StringType(), True),
        T.StructField("avg_price", T.DecimalType(12, 2), True),
        T.StructField("median_price", T.DecimalType(12, 2), True),
        T.StructField("min_price", T.DecimalType(12, 2), True),
        T.StructField("max_price", T.DecimalType(12, 2), True),
        T.StructField("listings_count", T.LongType(), True),
        T.StructField("avg_mileage_km", T.IntegerType(), True),
    ]
)

STAGING_COLUMNS = [f.name for f in STAGING_SCHEMA.fields]
CLEANED_COLUMNS = [f.name for f in CLEANED_SCHEMA.fields]
MART_COLUMNS = [f.name for f in MART_SCHEMA.fields]


@dataclass(frozen=True)
class Bounds:
    """Validity ranges of the cleaned layer (prices in roubles, mileage in km).

    Prices must lie strictly between the price bounds; years and mileage are
    inclusive below; mileage is exclusive above.
    """

    min_price: int = 0
    max_price: int = 10_000_000
    min_year: int = 1990
    max_year: int = 2024
    min_mileage: int = 0
    max_mileage: int = 1_000_000
    max_name_width: int = 50  # brand, model, seller_type
    max_city_width: int = 100


DEFAULT_BOUNDS = Bounds()
