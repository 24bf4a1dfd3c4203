"""Builders for small raw-listing inputs used across tests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.schemas import RAW_SCHEMA


def raw_rows(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Raw listings from tuples of the nine text fields."""
    return spark.createDataFrame(rows, RAW_SCHEMA)


_DEFAULT = object()


def listing(i: int, price: str, *, year: str = "2018", mileage: str = "50000", title=_DEFAULT,
            city: str = "Москва", seller: str = "dealer", url: str | None = "", date: str = "2024-06-01") -> tuple:
    """One raw row; url defaults to a distinct one per listing id."""
    return (
        str(i),
        f"u{i}" if url == "" else url,
        f"Alpha One, {year}" if title is _DEFAULT else title,
        year,
        price,
        mileage,
        city,
        seller,
        date,
    )


# Eight made-up listings with hand-checked expected values.
GOLDEN = [
    ("1", "u1", "Alpha One, 2015", "2015", "1000000", "140000", "Москва", "dealer", "2024-06-01"),
    ("2", "u2", "Alpha One, 2016", "2016", "1000000.0", "120001", "Москва", "private", "2024-06-01"),
    ("3", "u3", "Alpha One, 2018", "2018", "1 200 000.01", "90000", "Казань", "dealer", "2024-06-01"),
    ("4", "u4", "Alpha One, 2019", "2019", "1300000", "75001", "Москва", "dealer", "2024-06-01"),
    ("5", "u5", "Beta Two, 2020", "2020", "1400000", "60000", "Казань", "private", "2024-06-01"),
    ("6", "u6", "Beta Two, 2021", "2021", "1500000", "45000", "Новосибирск", "dealer", "2024-06-01"),
    ("7", "u7", "Beta Two, 2024", "2024", "9000000", "0", "Москва", "dealer", "2024-06-01"),
    ("8", "u8", "Gamma", "1990", "1100000", "999999", "Казань", "private", "2024-06-01"),
]

__all__ = ["raw_rows", "listing", "GOLDEN"]
