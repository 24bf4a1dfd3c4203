"""Work on many rows is dealt out by the number of rows, and stored results are read back."""

from __future__ import annotations

import re

from helpers import listing, raw_rows
from pricelens import jobs
from pricelens.operators import cleaning, models, profiles, relisting
from pyspark.sql import functions as F


def _landed(spark):
    rows = raw_rows(spark, [listing(i % 60, "1000") for i in range(90)])
    return rows.withColumn("source_file", F.lit("a.csv")).withColumn("landed_at", F.lit("2024-06-02").cast("timestamp_ntz"))


def _dealt_to(df, capsys) -> list[int]:
    df.explain()
    return [int(n) for n in re.findall(r", (\d+)\), REPARTITION_BY_NUM", capsys.readouterr().out)]


def test_duplicates_are_counted_in_parts_of_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(profiles, "ROWS_PER_PARTITION", 5)
    twice = profiles.exact_duplicate_rows(_landed(spark))
    assert _dealt_to(twice, capsys) == [19]
    assert [r.copies for r in twice.collect()] == [2] * 30


def test_files_are_profiled_in_parts_of_bounded_size(spark, monkeypatch, capsys):
    monkeypatch.setattr(profiles, "ROWS_PER_PARTITION", 5)
    profile = profiles.file_load_profile(_landed(spark))
    assert _dealt_to(profile, capsys) == [19]
    assert [(r.rows, r.distinct_rows, r.valid_rows) for r in profile.collect()] == [(90, 60, 60)]


def _relisted(spark):
    days = ("2024-01-01", "2024-02-01", "2024-03-01")
    return cleaning.cleaned_rows(raw_rows(spark, [listing(i, str(1000 - i), mileage=str(5000 + 490 * i), date=day) for i, day in enumerate(days)]))


def test_links_between_urls_carry_numbers(spark):
    links = relisting.relisting_links(relisting.url_profiles(_relisted(spark)))
    assert links.dtypes == [("a", "bigint"), ("b", "bigint")]
    changes = relisting.relisting_price_change(_relisted(spark)).collect()
    assert sorted((r.first_url, r.previous_url, r.url, int(r.change)) for r in changes) == [("u0", "u0", "u1", -1), ("u0", "u1", "u2", -1)]


def test_cleaned_rows_are_stored_as_a_table(spark, small_dir):
    assert jobs._stored_cleaned(spark, small_dir).inputFiles()


def test_price_model_is_computed_once(spark):
    rows = raw_rows(spark, [listing(i, str(1000 + 7 * i * i), mileage=str(100 * i), year=str(2010 + i % 5)) for i in range(12)])
    assert models.FairPriceModel.fit(cleaning.cleaned_rows(rows)).params.inputFiles()
