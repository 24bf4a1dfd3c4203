"""Eight hand-checked listings with expected values for every layer and report."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal as D

import pytest
from helpers import GOLDEN, raw_rows

from pricelens.operators import cleaning, profiles, reports, staging


@pytest.fixture(scope="module")
def raw(spark):
    return raw_rows(spark, GOLDEN)


@pytest.fixture(scope="module")
def cleaned(raw):
    return cleaning.clean_listings(raw, created_at=dt.datetime(2024, 6, 1, 8, 0))


def test_all_rows_valid_and_split(cleaned):
    rows = {r["url"]: r for r in cleaned.collect()}
    assert len(rows) == 8
    assert rows["u3"]["price_rub"] == D("1200000.01")
    assert (rows["u1"]["brand"], rows["u1"]["model"]) == ("Alpha", "One,")
    assert (rows["u8"]["brand"], rows["u8"]["model"]) == ("Gamma", "")
    assert sorted(r["id"] for r in rows.values()) == list(range(1, 9))


def test_staging_profile(raw):
    r = staging.staging_profile(raw, price_col="price").first()
    assert (r.row_count, r.min_price, r.max_price, r.avg_price) == (8, D("1000000.00"), D("9000000.00"), D("2187500.00"))


def test_cleaning_profile(cleaned):
    r = profiles.cleaning_profile(cleaned).first()
    assert tuple(r) == (8, 3, 2)


def test_price_ranking(cleaned):
    ranked = reports.price_ranking(cleaned, k=10).collect()
    by_url_price = [(r.price_rank, r.price_percentile, r.deviation_from_avg) for r in ranked]
    assert [r[0] for r in by_url_price] == [1, 1, 3, 4, 5, 6, 7, 8]
    assert by_url_price[2][1] == pytest.approx(2 / 7)
    assert by_url_price[0][2] == D("-1187500.001250")
    assert by_url_price[3][2] == D("-987499.991250")
    assert by_url_price[-1][2] == D("6812499.998750")


def test_city_market(cleaned):
    rows = reports.city_market(cleaned).collect()
    got = [(r.city, r.listings_count, r.avg_price, r.avg_mileage, r.market_share, r.price_rank) for r in rows]
    assert got == [
        ("Москва", 4, D("3075000.00"), 83751, D("50.00"), 1),
        ("Казань", 3, D("1233333.34"), 383333, D("37.50"), 3),
        ("Новосибирск", 1, D("1500000.00"), 45000, D("12.50"), 2),
    ]


def test_price_outliers(cleaned):
    rows = reports.price_outliers(cleaned).collect()
    assert [(r.title, r.z_score) for r in rows] == [("Beta Two, 2024", D("2.47"))]


def test_staging_keeps_every_row(raw, spark):
    staged = staging.stage_listings(raw, stable_input=False).collect()
    assert len(staged) == 8
    assert sorted(r.id for r in staged) == list(range(1, 9))
    first = [r for r in staged if r.url == "u1"][0]
    assert first.raw_json == (
        '{"listing_id": "1", "url": "u1", "title": "Alpha One, 2015", "year": "2015", "price": "1000000", '
        '"mileage": "140000", "city": "Москва", "seller_type": "dealer", "parsing_date": "2024-06-01"}'
    )
    assert first.parsing_date == dt.date(2024, 6, 1)
