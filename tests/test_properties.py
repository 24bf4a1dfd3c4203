"""Laws of the mart and reports that hold for any input and any partitioning."""

from __future__ import annotations

import random

from helpers import listing, raw_rows

from pricelens.operators import cleaning, reports


def _raw(spark, seed: int, n: int = 800):
    rng = random.Random(seed)
    rows = []
    for i in range(n):
        brand = rng.choice(["Hot"] * 6 + ["Cold", "Mild", ""])
        price = rng.choice([str(rng.randrange(1, 10**6)), f"{rng.randrange(1, 10**6)}.{rng.randrange(100):02d}", "500000"])
        rows.append(listing(i, price, title=f"{brand} M{rng.randrange(3)}, 2018", city=rng.choice(["A", "B", None, ""]),
                            date=f"2024-06-0{rng.randrange(1, 4)}", mileage=str(rng.randrange(0, 300000))))
    return raw_rows(spark, rows)


def test_city_shares_and_ranks(spark):
    cleaned = cleaning.cleaned_rows(_raw(spark, 12))
    rows = reports.city_market(cleaned).collect()
    assert sum(r.listings_count for r in rows) == cleaned.count()
    prices = sorted((r.avg_price for r in rows), reverse=True)
    assert all(r.price_rank == 1 + sum(p > r.avg_price for p in prices) for r in rows)
    counts = [r.listings_count for r in rows]
    assert counts == sorted(counts, reverse=True)
