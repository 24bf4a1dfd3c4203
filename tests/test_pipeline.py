"""The stored-layer refresh: reruns, strict mode, partitions, backfill and incremental loads."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from helpers import GOLDEN, listing, raw_rows
from pyspark.sql import functions as F

from pricelens.operators import cleaning
from pricelens.plans import refresh

RUN = dict(run_date=dt.date(2024, 6, 1), load_time=dt.datetime(2024, 6, 1, 8, 0))


def _layer_rows(spark, target, layer, drop=("id", "created_at")):
    df = refresh.read_layer(spark, target, layer)
    return sorted(tuple(r) for r in df.drop(*[c for c in drop if c in df.columns]).collect())


def test_refresh_twice_gives_same_layers(spark, scratch_dir):
    raw = raw_rows(spark, GOLDEN)
    target = os.path.join(scratch_dir, "layers")
    first = refresh.daily_refresh(spark, raw, target, stable_input=False, **RUN).first()
    snapshot = {layer: _layer_rows(spark, target, layer) for layer in refresh.LAYERS}
    second = refresh.daily_refresh(spark, raw, target, stable_input=False, **RUN).first()
    assert (first.ods_count, first.mart_count) == (8, 3)
    assert tuple(first) == tuple(second)
    assert {layer: _layer_rows(spark, target, layer) for layer in refresh.LAYERS} == snapshot
    staged = refresh.read_layer(spark, target, "staging_listings")
    assert sorted(r.id for r in staged.collect()) == list(range(1, 9))


def test_strict_refresh_stops_and_keeps_previous_layers(spark, scratch_dir):
    target = os.path.join(scratch_dir, "layers")
    refresh.daily_refresh(spark, raw_rows(spark, GOLDEN), target, stable_input=False, **RUN)
    before = _layer_rows(spark, target, "clean_listings")
    bad = raw_rows(spark, GOLDEN + [listing(99, "abc")])
    with pytest.raises(cleaning.ValidationError):
        refresh.daily_refresh(spark, bad, target, errors="raise", stable_input=False, **RUN)
    assert _layer_rows(spark, target, "clean_listings") == before


@pytest.mark.parametrize("step", ["price_mart", "run_summary"])
def test_stopped_refresh_changes_all_layers_or_none(spark, scratch_dir, monkeypatch, step):
    target = os.path.join(scratch_dir, "layers")
    refresh.daily_refresh(spark, raw_rows(spark, GOLDEN), target, stable_input=False, **RUN)
    old = {layer: _layer_rows(spark, target, layer) for layer in refresh.LAYERS}
    more = raw_rows(spark, [*GOLDEN, listing(99, "700")])

    def stop(*_, **__):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh.marts, step, stop)
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.daily_refresh(spark, more, target, stable_input=False, **RUN)
    changed = [_layer_rows(spark, target, layer) != old[layer] for layer in refresh.LAYERS]
    assert changed == [step == "run_summary"] * 3
    assert refresh.daily_refresh(spark, more, target, stable_input=False, **RUN).first().ods_count == 9


def test_stopped_append_leaves_no_part_of_a_file(spark, scratch_dir, monkeypatch):
    landed = lambda rows, name: raw_rows(spark, rows).withColumns({"source_file": F.lit(name), "landed_at": F.lit(dt.datetime(2024, 6, 1))})
    refresh.incremental_load(spark, landed([listing(1, "100")], "a.csv"), scratch_dir)
    second = landed([listing(2, "100"), listing(3, "100")], "b.csv")

    def stop(*_):
        raise RuntimeError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(refresh.Layers, "commit", stop)  # all rows are written by then
        with pytest.raises(RuntimeError, match="stopped"):
            refresh.incremental_load(spark, second, scratch_dir)
    assert [r.id for r in refresh.incremental_load(spark, second.limit(0), scratch_dir).collect()] == [1]
    assert sorted(r.id for r in refresh.incremental_load(spark, second, scratch_dir).collect()) == [1, 2, 3]


def test_daily_mart_rewrites_only_touched_days(spark, scratch_dir):
    target = os.path.join(scratch_dir, "layers")
    day1 = [listing(1, "100", date="2024-06-01"), listing(2, "300", date="2024-06-01")]
    day2 = [listing(3, "500", date="2024-06-02")]
    cleaned = cleaning.cleaned_rows(raw_rows(spark, day1 + day2))
    refresh.write_daily_mart(cleaned, target)
    late = cleaning.cleaned_rows(raw_rows(spark, day1 + day2 + [listing(4, "700", date="2024-06-01")]))
    touched = spark.createDataFrame([(dt.date(2024, 6, 1),)], "parsing_date date")
    refresh.write_daily_mart(late, target, touched)
    got = {(r.parsing_date, r.listings_count) for r in refresh.read_daily_mart(spark, target).collect()}
    assert got == {(dt.date(2024, 6, 1), 3), (dt.date(2024, 6, 2), 1)}


def test_backfill_is_idempotent(spark, scratch_dir):
    target = os.path.join(scratch_dir, "layers")
    cleaned = cleaning.cleaned_rows(raw_rows(spark, [listing(1, "100", date="2024-06-01"), listing(2, "200", date="2024-06-03")]))
    missed = spark.createDataFrame([(dt.date(2024, 6, 1),), (dt.date(2024, 6, 2),)], "logical_date date")
    first = sorted(tuple(r) for r in refresh.backfill_days(cleaned, missed, target).collect())
    again = sorted(tuple(r) for r in refresh.backfill_days(cleaned, missed, target).collect())
    assert first == again and [r[0] for r in first] == [dt.date(2024, 6, 1)]
    rebuilt = spark.read.parquet(os.path.join(target, refresh.REBUILT_DAYS)).count()
    assert rebuilt == 2  # both missed days are recorded, the empty one too


def test_backfill_of_days_without_rows(spark, scratch_dir):
    cleaned = cleaning.cleaned_rows(raw_rows(spark, [listing(1, "100", date="2024-06-01")]))
    missed = spark.createDataFrame([(dt.date(2024, 6, 2),)], "logical_date date")
    rebuilt = refresh.backfill_days(cleaned, missed, os.path.join(scratch_dir, "layers"))
    assert rebuilt.columns[0] == "parsing_date" and rebuilt.isEmpty()


def test_incremental_load_loads_each_file_once(spark, scratch_dir):
    rows = [listing(i, "100") for i in range(6)]
    raw = raw_rows(spark, rows).withColumn(
        "source_file", F.concat(F.lit("listings_"), (F.col("listing_id").cast("int") % 3).cast("string"), F.lit(".csv"))
    ).withColumn("landed_at", F.lit(dt.datetime(2024, 6, 1, 8, 0)))
    path = os.path.join(scratch_dir, "staging")
    part = raw.where(F.col("source_file") == "listings_0.csv")
    refresh.incremental_load(spark, part, path)
    refresh.incremental_load(spark, raw, path)
    total = refresh.incremental_load(spark, raw, path)
    ids = sorted(r.id for r in total.collect())
    assert ids == list(range(1, 7))
    assert total.groupBy("source_file").count().where("count != 2").count() == 0
