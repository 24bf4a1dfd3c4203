"""The mix-adjusted index against a dense least-squares fit."""

from __future__ import annotations

import datetime as dt
import random
from decimal import Decimal

import numpy as np
import pytest

from pricelens.operators.comparables import comparable_listings
from pricelens.operators.market_index import mix_adjusted_price_index

CLEANED = "brand string, model string, year int, price_rub decimal(12,2), parsing_date date"


def dense_index(rows):
    weeks = sorted({d - dt.timedelta(d.weekday()) for *_, d in rows})
    strata = sorted({str(r[:3]) for r in rows})
    design = np.zeros((len(rows), len(strata) + len(weeks)))
    for i, r in enumerate(rows):
        design[i, strata.index(str(r[:3]))] = 1
        design[i, len(strata) + weeks.index(r[4] - dt.timedelta(r[4].weekday()))] = 1
    effects = np.linalg.lstsq(np.delete(design, len(strata), axis=1), np.log([float(r[3]) for r in rows]), rcond=None)[0]
    return dict(zip(weeks, [100.0, *100 * np.exp(effects[len(strata) :])], strict=True))


def test_index_equals_dense_fit(spark):
    rng = random.Random(5)
    first = dt.date(2024, 1, 1)
    rows = [
        (rng.choice(("A", None, "")), "m", 2000 + rng.randrange(4), rng.randrange(100, 900), first + dt.timedelta(rng.randrange(45))) for _ in range(300)
    ]
    apart = [("Z", "alone", 1999, 500, first + dt.timedelta(70 + i)) for i in (0, 7)]  # linked with each other only
    table = spark.createDataFrame([(*r[:3], Decimal(r[3]), r[4]) for r in rows + apart], CLEANED)
    found = {r.week_start: r for r in mix_adjusted_price_index(table).collect()}
    expected = dense_index(rows)
    assert found[first].price_index == 100 and len(found) == len(expected) + 2
    assert {w: found[w].price_index for w in expected} == pytest.approx(expected, rel=1e-9)
    assert all(r.price_index is None and r.listings_count == 1 for w, r in found.items() if w not in expected)
    doubled = table.selectExpr("brand", "model", "year", "if(year = 2001, price_rub * 2, price_rub) as price_rub", "parsing_date")
    assert {r.week_start: r.price_index for r in mix_adjusted_price_index(doubled).collect() if r.price_index} == pytest.approx(expected, rel=1e-9)
    assert mix_adjusted_price_index(table.limit(0)).count() == 0


def test_comparables_of_many_equal_mileages(spark):
    """New cars share a mileage, and sections of the mileages hold fewer than five values."""
    rng = random.Random(6)
    rows = [(f"u{i:03}", None, "m", 2020, rng.choice((0, 0, 0, 999, 1000, 5000, rng.randrange(90_000))), i) for i in range(150)]
    current = spark.createDataFrame(rows, "url string, brand string, model string, year int, mileage_km int, price_rub int")
    found = sorted((r.url, r.comparable_rank, r.comparable_url, r.mileage_diff) for r in comparable_listings(current).collect())
    expected = []
    for url, *_, km, _ in rows:
        nearest = sorted((abs(km - r[4]), r[0]) for r in rows if r[0] != url)[:5]
        expected += [(url, i + 1, other, diff) for i, (diff, other) in enumerate(nearest)]
    assert found == sorted(expected)
