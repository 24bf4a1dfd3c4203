"""Canonical brand and model names recovered from noisy titles whose truth the test knows."""

from __future__ import annotations

import random

from helpers import listing, raw_rows

from pricelens.operators.canonical import canonical_price_mart, canonical_titles
from pricelens.operators.cleaning import cleaned_rows

# made-up brands and models; "Vela Nova" is a two-word brand, "Brava 4" a two-word model
TRUTH = [("Vela Nova", "Orbit"), ("Vela Nova", "Crest"), ("Veltra", "Brava 4"), ("Veltra", "Quill"),
         ("Ormand", "Kestrel"), ("Ormand", "Tavor"), ("Ладога", "Кречет"), ("Ладога", "Норд")]
NOISE = ["", "", "", "", "", "", " new tyres", " один владелец"]


def _variant(rng, brand, model, year):
    title = f"{brand} {model}, {year}" + rng.choice(NOISE)
    pick = rng.random()
    if pick < 0.05:
        title = title.lower()
    elif pick < 0.1:
        title = title.replace(" ", "  ", 1)
    elif pick < 0.13:
        title = f'"{title}"'
    return title


def test_recovers_known_names(spark):
    rng = random.Random(7)
    rows, truth = [], {}
    for i in range(3000):
        brand, model = rng.choice(TRUTH)
        title = _variant(rng, brand, model, rng.randrange(2000, 2024))
        truth[title] = (brand, model)
        rows.append(listing(i, "1000", title=title))
    got = {r.title: (r.canonical_brand, r.canonical_model) for r in canonical_titles(raw_rows(spark, rows)).collect()}
    assert set(got) == set(truth)
    wrong = {t: (got[t], truth[t]) for t in truth if got[t] != truth[t]}
    assert not wrong


def test_mart_counts_listings_without_names(spark):
    titles = ["Veltra Quill, 2015"] * 3 + [None, None, '""', ", 2015"]
    raw = raw_rows(spark, [listing(i, str(1000 + i), title=t) for i, t in enumerate(titles)])
    cleaned = cleaned_rows(raw)
    found = {(r.canonical_brand, r.canonical_model): r.listings_count for r in canonical_price_mart(cleaned, raw).collect()}
    assert found == {("Veltra", "Quill"): 3, (None, None): cleaned.count() - 3} and cleaned.count() > 3
