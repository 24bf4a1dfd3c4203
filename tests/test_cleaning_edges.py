"""Filter boundaries, malformed text, duplicates and width limits of the cleaned layer."""

from __future__ import annotations

from decimal import Decimal as D

import pytest
from helpers import listing, raw_rows

from pricelens.operators import cleaning, profiles, reports


# All listings below are made up for the tests; malformed values are deliberate.


def kept_prices(spark, rows):
    return sorted(r.price_rub for r in cleaning.cleaned_rows(raw_rows(spark, rows)).collect())


def reasons(spark, rows):
    return {r.listing_id: r.reason for r in cleaning.rejected_listings(raw_rows(spark, rows)).collect()}


def test_incomplete_rows_dropped(spark):
    rows = [listing(1, ""), listing(2, None), listing(3, "1000", year=""), listing(4, "1000", mileage=None), listing(5, "1000")]
    assert kept_prices(spark, rows) == [D("1000.00")]
    assert reasons(spark, rows) == {"1": "incomplete", "2": "incomplete", "3": "incomplete", "4": "incomplete"}


def test_price_bounds_tested_before_rounding(spark):
    rows = [listing(i, p) for i, p in enumerate(["0", "-1", "10000000", "0.004", "9999999.999", "1 250 000"])]
    assert kept_prices(spark, rows) == [D("0.00"), D("1250000.00"), D("10000000.00")]
    assert reasons(spark, rows) == {"0": "price_range", "1": "price_range", "2": "price_range"}


def test_year_and_mileage_bounds(spark):
    years = [listing(i, "1000", year=y) for i, y in enumerate(["1989", "1990", "2024", "2025", " 2018"])]
    assert len(kept_prices(spark, years)) == 3
    miles = [listing(10 + i, "1000", mileage=m) for i, m in enumerate(["-1", "0", "999999", "1000000"])]
    got = reasons(spark, miles)
    assert got == {"10": "mileage_range", "13": "mileage_range"}


def test_malformed_values_reported_and_strict_mode_raises(spark):
    rows = [
        listing(1, "abc"),
        listing(2, "1,5"),
        listing(3, "   "),
        listing(4, "1 000"),
        listing(5, "1000", year="2020.0"),
        listing(6, "1000", mileage="10 000"),
        listing(7, "1000", date="01.03.2024"),
        listing(8, "1000", date="2024-02-30"),
        listing(9, "1000"),
    ]
    raw = raw_rows(spark, rows)
    got = {r.listing_id: r.reason for r in cleaning.malformed_values(raw).collect()}
    assert got == {"1": "price", "2": "price", "3": "price", "4": "price", "5": "year", "6": "mileage",
                   "7": "parsing_date", "8": "parsing_date"}
    assert kept_prices(spark, rows) == [D("1000.00")]
    with pytest.raises(cleaning.ValidationError):
        cleaning.clean_listings(raw, errors="raise")


def test_title_split(spark):
    rows = [
        listing(1, "1000", title="Land Rover Defender, 2020"),
        listing(2, "1000", title="Alpha  One, 2020"),
        listing(3, "1000", title=None),
    ]
    got = {r.url: (r.brand, r.model) for r in cleaning.cleaned_rows(raw_rows(spark, rows)).collect()}
    assert got == {"u1": ("Land", "Rover"), "u2": ("Alpha", ""), "u3": (None, None)}


def test_duplicate_urls_drop_both_and_exact_copies_count_once(spark):
    rows = [
        listing(1, "1000", url="same"),
        listing(2, "2000", url="same"),
        listing(3, "3000", url=None),
        listing(4, "4000", url=None),
        listing(5, "5000", url="other"),
        listing(5, "5000", url="other"),  # an exact copy
        listing(6, "0", url="other"),  # filtered out, so no conflict
    ]
    raw = raw_rows(spark, rows)
    assert kept_prices(spark, rows) == [D("3000.00"), D("4000.00"), D("5000.00")]
    dups = [(r.url, r.n_rows) for r in cleaning.duplicate_urls(raw).collect()]
    assert dups == [("same", 2)]
    assert reasons(spark, rows) == {"1": "duplicate_url", "2": "duplicate_url", "6": "price_range"}
    with pytest.raises(cleaning.ValidationError):
        cleaning.clean_listings(raw, errors="raise")


def test_same_url_on_other_days_is_allowed(spark):
    rows = [listing(1, "1000", url="x", date="2024-06-01"), listing(2, "900", url="x", date="2024-06-02")]
    assert kept_prices(spark, rows) == [D("900.00"), D("1000.00")]


def test_width_limits(spark):
    rows = [
        listing(1, "1000", title="B" * 51 + " Model, 2018"),
        listing(2, "1000", city="C" * 101),
        listing(3, "1000", city="C" * 100, seller="S" * 50),
    ]
    raw = raw_rows(spark, rows)
    got = sorted((r.listing_id, r.column_name, r.length) for r in cleaning.width_violations(raw).collect())
    assert got == [("1", "brand", 51), ("2", "city", 101)]
    assert len(kept_prices(spark, rows)) == 1


def test_null_and_empty_cities_are_groups(spark):
    rows = [listing(1, "1000", city=None), listing(2, "1000", city=""), listing(3, "1000", city="A")]
    cleaned = cleaning.cleaned_rows(raw_rows(spark, rows))
    assert reports.city_market(cleaned).count() == 3
    assert profiles.cleaning_profile(cleaned).first().unique_cities == 2


def test_top_k_with_ties(spark):
    rows = [listing(i, "100") for i in range(12)] + [listing(100 + i, str(200 + i)) for i in range(5)]
    cleaned = cleaning.clean_listings(raw_rows(spark, rows))
    top = reports.price_ranking(cleaned, k=10).collect()
    assert len(top) == 10 and {r.price_rank for r in top} == {1}


def test_exact_two_sigma_is_not_an_outlier(spark):
    rows = [listing(1, "98"), listing(2, "102")] + [listing(10 + i, "100") for i in range(7)]
    cleaned = cleaning.clean_listings(raw_rows(spark, rows))
    assert reports.price_outliers(cleaned).count() == 0


def test_single_row_and_equal_prices(spark):
    one = cleaning.clean_listings(raw_rows(spark, [listing(1, "100")]))
    assert reports.price_outliers(one).count() == 0
    assert reports.price_ranking(one).first().price_percentile == 0.0
    same = cleaning.clean_listings(raw_rows(spark, [listing(i, "100") for i in range(4)]))
    assert reports.price_outliers(same).count() == 0


def test_quality_flags(spark):
    rows = [
        listing(1, "1 000.50", city=" Москва ", title="alpha One, 2018"),
        listing(2, "1000", year=" 2018", title="Alpha  One, 2018 new tyres"),
        listing(3, "1000"),
        listing(4, "1000", title="BMW X5, 2018"),
    ]
    got = {r.url: r for r in cleaning.listing_quality_flags(raw_rows(spark, rows)).collect()}
    assert got["u1"].price_spaced and got["u1"].price_fraction and got["u1"].city_padded and got["u1"].brand_lower_case
    assert got["u2"].year_padded and got["u2"].title_double_space and got["u2"].title_extra_text
    assert got["u3"].n_flags == got["u4"].n_flags == 0 and got["u1"].n_flags == 4 and got["u2"].n_flags == 3
