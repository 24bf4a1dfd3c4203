"""Jobs without a SQL statement, checked against plain-Python versions on the smallest tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import defaultdict
from decimal import Decimal

import numpy as np
import pytest

from pricelens import jobs
from pricelens.operators import approx, models, relisting
from pricelens.operators.cleaning import cleaned_rows
from pricelens.sources import tables


@pytest.fixture(scope="module")
def cleaned(spark, small_dir):
    return cleaned_rows(tables.raw_listings(spark, small_dir)).cache()


@pytest.fixture(scope="module")
def rows(cleaned):
    return [r.asDict() for r in cleaned.collect()]


def _fold(v):
    return None if v is None else v.strip().lower()


def _groups(rows):
    g = defaultdict(list)
    for r in rows:
        g[(r["brand"], r["model"])].append(r)
    return g


def test_least_squares(cleaned, rows):
    got = {(r.brand, r.model): r for r in models.price_regression_by_model(cleaned).collect()}
    expected = set()
    for key, members in _groups(rows).items():
        x = np.array([[1.0, 2024 - r["year"], r["mileage_km"]] for r in members])
        y = np.array([float(r["price_rub"]) for r in members])
        if len(members) < 3 or np.linalg.matrix_rank(x) < 3:
            continue
        expected.add(key)
        coef = np.linalg.lstsq(x, y, rcond=None)[0]
        r = got[key]
        assert r.n == len(members)
        assert np.allclose([r.intercept, r.age_coef, r.mileage_coef], coef, rtol=1e-6, atol=1e-6), key
    assert set(got) == expected


def _brute_cars(rows):
    per_url = defaultdict(list)
    for r in rows:
        if r["url"] is not None:
            per_url[r["url"]].append(r)
    prof = {}
    for url, rs in per_url.items():
        last = max(rs, key=lambda r: r["parsing_date"])
        prof[url] = (
            (_fold(last["brand"]), _fold(last["model"]), last["year"], _fold(last["city"]), _fold(last["seller_type"])),
            last["mileage_km"], min(r["parsing_date"] for r in rs), max(r["parsing_date"] for r in rs),
        )
    parent = {u: u for u in prof}

    def find(u):
        while parent[u] != u:
            parent[u] = parent[parent[u]]
            u = parent[u]
        return u

    urls = sorted(prof)
    for i, a in enumerate(urls):
        for b in urls[i + 1:]:
            pa, pb = prof[a], prof[b]
            if pa[0] == pb[0] and abs(pa[1] - pb[1]) <= 500 and (pa[3] < pb[2] or pb[3] < pa[2]):
                parent[find(a)] = find(b)
    comps = defaultdict(list)
    for u in urls:
        comps[find(u)].append(u)
    return {
        (min(m, key=lambda u: (prof[u][2], u)), len(m), min(prof[u][2] for u in m), max(prof[u][3] for u in m))
        for m in comps.values() if len(m) >= 2
    }


def test_relisted_cars_dense_profiles(spark):
    import datetime as dt
    import random

    from helpers import listing, raw_rows

    rng = random.Random(5)
    raw = []
    for i in range(600):
        day = dt.date(2024, 1, 1) + dt.timedelta(days=rng.randrange(60))
        for k in range(rng.choice([1, 1, 2, 3])):
            d = day + dt.timedelta(days=k * rng.randrange(1, 4))
            # made-up listings: two dense profiles, mileages a few bands apart
            raw.append(listing(10_000 + i * 10 + k, "100000", url=f"car{i}", title=rng.choice(["Alpha One, 2018", "Beta Two, 2018"]),
                               mileage=str(rng.randrange(0, 30000) + k * 7), date=d.isoformat()))
    cleaned = cleaned_rows(raw_rows(spark, raw))
    rows = [r.asDict() for r in cleaned.collect()]
    got = {tuple(r) for r in relisting.relisted_cars(cleaned).collect()}
    want = _brute_cars(rows)
    assert got == want
    assert len(want) >= 3 and max(c[1] for c in want) >= 10  # several cars, some of many urls


def test_relisted_cars_components(cleaned, rows):
    got = {tuple(r) for r in relisting.relisted_cars(cleaned).collect()}
    assert got == _brute_cars(rows)


def test_estimates_within_bounds(cleaned, rows):
    for r in approx.approx_median_by_model(cleaned).collect():
        prices = sorted(x["price_rub"] for x in rows if (x["brand"], x["model"]) == (r.brand, r.model))
        n = len(prices)
        below = sum(p < r.approx_median for p in prices)
        at_or_below = sum(p <= r.approx_median for p in prices)
        assert r.listings_count == n and below < 0.51 * n and at_or_below >= 0.49 * n
    prices = sorted(x["price_rub"] for x in rows)
    n = len(prices)
    deciles = approx.approx_price_deciles(cleaned).orderBy("decile").collect()
    assert [d.approx_price for d in deciles] == sorted(d.approx_price for d in deciles)
    for d in deciles:
        assert sum(p < d.approx_price for p in prices) < (d.decile / 10 + 0.005) * n
        assert sum(p <= d.approx_price for p in prices) >= (d.decile / 10 - 0.005) * n
    exact = defaultdict(set)
    for x in rows:
        if x["url"] is not None:
            exact[x["parsing_date"]].add(x["url"])
    for r in approx.approx_distinct_urls_by_day(cleaned).collect():
        assert abs(r.approx_urls - len(exact[r.parsing_date])) <= 0.05 * len(exact[r.parsing_date])


def test_fair_price_model_beats_baseline_and_reloads(spark, data_dir, scratch_dir):
    cleaned = cleaned_rows(tables.raw_listings(spark, os.path.join(data_dir, "sf0.01")))
    metrics, model = models.fair_price_evaluation(cleaned)
    m = metrics.first()
    assert m.test_rows > 0 and m.median_ape <= 0.25 and m.median_ape <= m.baseline_ape
    path = os.path.join(scratch_dir, "model")
    model.save(path)
    again = models.FairPriceModel.load(spark, path)
    sample = spark.createDataFrame(cleaned.limit(50).collect(), cleaned.schema)
    a = sorted((str(r.url), str(r.parsing_date), r.prediction) for r in model.predict(sample).collect())
    b = sorted((str(r.url), str(r.parsing_date), r.prediction) for r in again.predict(sample).collect())
    assert [x[:2] for x in a] == [x[:2] for x in b]
    assert all(math.isclose(x[2], y[2], rel_tol=1e-12) for x, y in zip(a, b))


def test_fair_price_model_knows_cities_and_survives_tiny_prices(spark):
    rows = []
    for i in range(400):
        day = dt.date(2024, 5, 1) if i < 300 else dt.date(2024, 6, 3)
        price = (1_000_000 - 2 * i % 7) * (2 if i % 2 else 1)
        rows.append((f"u{i}", "A", "One", 2010 + i % 5, Decimal(price), 1000 * (i % 11), (" Ufa", "Omsk")[i % 2], "dealer", day))
    rows.append(("cheap", "A", "One", 2012, Decimal("0.01"), 1000, "Ufa", "dealer", dt.date(2024, 6, 4)))
    schema = "url string, brand string, model string, year int, price_rub decimal(12,2), mileage_km int, city string, seller_type string, parsing_date date"
    metrics, _ = models.fair_price_evaluation(spark.createDataFrame(rows, schema))
    found = metrics.first()
    assert found.test_rows == 101 and found.median_ape < 0.1 < found.baseline_ape


def test_relisting_price_change_pairs_each_relisting(cleaned):
    cars = relisting.relisted_cars(cleaned).collect()
    changes = relisting.relisting_price_change(cleaned).collect()
    assert len(changes) == sum(c.n_urls - 1 for c in cars)
    assert {c.first_url for c in changes} == {c.first_url for c in cars}
    for c in changes:
        assert c.change == c.first_price - c.previous_price
        assert c.previous_last_seen < c.first_seen or c.previous_url != c.url
