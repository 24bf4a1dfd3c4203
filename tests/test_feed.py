"""Feed parsing, quarantine and the streaming jobs against their batch twins."""

from __future__ import annotations

import datetime as dt
import glob
import os

from pyspark.sql import functions as F

from pricelens.operators import feed
from pricelens.streaming import feed as feed_streams

T0 = dt.datetime(2024, 6, 1, 9, 0)
KEYS = ("listing_id", "url", "title", "year", "price", "mileage", "city", "seller_type", "parsing_date")


def _payload(i: int, price: str, date: str = "2024-06-01", numbers: bool = False) -> str:
    # made-up listing messages for the test
    values = {
        "listing_id": f'"{i}"', "url": f'"u{i % 3}"', "title": '"Alpha One, 2018"', "year": "2018" if numbers else '"2018"',
        "price": price if numbers else f'"{price}"', "mileage": '"1000"', "city": '"Москва"', "seller_type": '"dealer"',
        "parsing_date": f'"{date}"',
    }
    return "{" + ", ".join(f'"{k}": {v}' for k, v in values.items()) + "}"


def _messages(spark):
    rows = [
        (100, 0, T0, "u0", _payload(0, "1000")),
        (101, 0, T0 + dt.timedelta(hours=1), "u1", _payload(1, "10000000.0", numbers=True)),
        (101, 0, T0 + dt.timedelta(hours=1), "u1", _payload(1, "10000000.0", numbers=True)),  # redelivered copy
        (102, 0, T0 + dt.timedelta(hours=2), "u2", '{"listing_id": "2", "url": "u2", "pri'),  # made-up cut-off payload
        (103, 0, T0 + dt.timedelta(hours=3), "u0", None),  # withdrawal
        (104, 1, T0 + dt.timedelta(days=4), "u3", _payload(3, "2500", date="2024-06-01")),
        (105, 1, T0 + dt.timedelta(hours=5), "u4", '{"listing_id": "4"}'),
    ]
    return spark.createDataFrame(rows, feed_streams.FEED_SCHEMA)


def test_numbers_kept_as_written_and_copies_once(spark):
    staged = {r.msg_offset: r for r in feed.stage_feed(_messages(spark)).collect()}
    assert sorted(staged) == [100, 101, 104, 105]
    assert staged[101].price == "10000000.0" and staged[101].year == "2018"
    assert staged[105].url is None


def test_bad_messages(spark):
    got = {(r.msg_offset, r.reason) for r in feed.bad_messages(_messages(spark)).collect()}
    assert got == {(102, "not_json"), (105, "missing_field")}


def test_current_by_key_removes_withdrawn(spark):
    keys = {r.msg_key for r in feed.current_by_key(_messages(spark)).collect()}
    assert keys == {"u1", "u3", "u4"}


def test_late_messages(spark):
    late = feed.late_messages(feed.stage_feed(_messages(spark))).collect()
    assert [(r.msg_offset, r.lag_hours) for r in late] == [(104, 105.0)]


def _run_stream(spark, messages, folder, start):
    os.makedirs(folder, exist_ok=True)
    messages.write.mode("append").parquet(folder)
    stream = feed_streams.read_feed_stream(spark, folder)
    start(stream).awaitTermination()


def test_streams_equal_batch_and_survive_restart(spark, scratch_dir):
    msgs = _messages(spark)
    landing = os.path.join(scratch_dir, "landing")
    table = os.path.join(scratch_dir, "clean")
    ckpt = os.path.join(scratch_dir, "ckpt")
    first, rest = msgs.where("msg_offset < 103"), msgs.where("msg_offset >= 103")
    _run_stream(spark, first, landing, lambda s: feed_streams.clean_feed_stream(s, table, ckpt))
    _run_stream(spark, rest, landing, lambda s: feed_streams.clean_feed_stream(s, table, ckpt))
    got = sorted(tuple(r) for r in spark.read.parquet(table).select(*feed.FEED_CLEAN_COLUMNS).collect())
    want = sorted(tuple(r) for r in feed.clean_feed(feed.stage_feed(msgs)).collect())
    assert got == want


def test_current_listings_stream(spark, scratch_dir):
    msgs = _messages(spark)
    landing = os.path.join(scratch_dir, "landing")
    table = os.path.join(scratch_dir, "current")
    ckpt = os.path.join(scratch_dir, "ckpt")
    _run_stream(spark, msgs, landing, lambda s: feed_streams.current_listings_stream(s, table, ckpt))
    got = {r.msg_key for r in feed.live_listings(spark.read.parquet(table).drop("key_bucket")).collect()}
    assert got == {"u1", "u3", "u4"}


def test_stage_stream_once_per_message_with_quarantine(spark, scratch_dir):
    msgs = _messages(spark)
    landing = os.path.join(scratch_dir, "landing")
    staging, quarantine = os.path.join(scratch_dir, "staging"), os.path.join(scratch_dir, "quarantine")
    ckpt = os.path.join(scratch_dir, "ckpt")
    _run_stream(spark, msgs.where("msg_offset < 102"), landing,
                lambda s: feed_streams.stage_feed_stream(s, staging, quarantine, ckpt))
    _run_stream(spark, msgs.where("msg_offset >= 102"), landing,
                lambda s: feed_streams.stage_feed_stream(s, staging, quarantine, ckpt))
    cols = [*feed.MESSAGE_COLUMNS, *KEYS]
    got = sorted(tuple(r) for r in spark.read.parquet(staging).select(*cols).collect())
    want = sorted(tuple(r) for r in feed.stage_feed(msgs).collect())
    assert got == want
    assert [r.msg_offset for r in spark.read.parquet(quarantine).collect()] == [102]


def test_daily_counts_stream_equals_batch(spark, scratch_dir):
    msgs = _messages(spark)
    landing = os.path.join(scratch_dir, "landing")
    state, counts = os.path.join(scratch_dir, "state"), os.path.join(scratch_dir, "counts")
    ckpt = os.path.join(scratch_dir, "ckpt")
    _run_stream(spark, msgs, landing, lambda s: feed_streams.daily_model_counts_stream(s, state, counts, ckpt))
    cols = ["parsing_date", "brand", "model", "listings_count", "avg_price"]
    got = sorted(tuple(r) for r in spark.read.parquet(counts).select(*cols).collect())
    want = sorted(tuple(r) for r in feed.daily_model_counts(feed.stage_feed(msgs)).collect())
    assert got == want and len(want) == 1  # the four-day-late message is dropped


def test_only_top_level_fields_of_whole_objects(spark):
    # made-up payloads
    payloads = {
        '{"loan": {"price": 5}, "price": "100"}': "100",
        '{"title": "x \\" \\"price\\": 7", "price": 10000000.0}': "10000000.0",
        '{"photos": [1, {"price": 2}], "price": -0.10}': "-0.10",
        '{"loan": {"price": 5}}': None,
        '{"price": null}': None,
    }
    broken = ['{"price": 1} tail', '{"price": 1}, {"price": 2}', '{"price": 1} ] x}', '[{"price": 1}]', '{"price": 1']
    rows = spark.createDataFrame([(p,) for p in [*payloads, *broken]], "payload string")
    good = rows.where(feed.is_json_object(F.col("payload"))).select("payload", *feed.parsed_fields(F.col("payload")))
    assert {r.payload: r.price for r in good.collect()} == payloads


def test_each_payload_is_parsed_once(spark, capsys):
    messages = spark.createDataFrame([], feed_streams.FEED_SCHEMA)
    feed.clean_feed(feed.stage_feed(messages.repartition(2))).explain()
    assert capsys.readouterr().out.count("from_json(") == 1


def _distinct_rows(rows):
    return rows.groupBy("id", "day").count().drop("count").repartition(8)


def test_rewritten_partitions_have_few_files(spark, scratch_dir):
    rows = spark.range(800).selectExpr("id", "id % 3 as day")
    feed_streams.upsert_partitions(rows, f"{scratch_dir}/table", "day", _distinct_rows, f"{scratch_dir}/merge")
    assert len(glob.glob(f"{scratch_dir}/table/day=*/*.parquet")) == 3
    assert spark.read.parquet(f"{scratch_dir}/table").count() == 800


def test_changed_days_come_back_whole(spark, scratch_dir):
    for batch, first in enumerate((0, 1000)):
        rows = spark.range(first, first + 10).selectExpr("id", f"id % {2 - batch} as day")
        merged = feed_streams.upsert_partitions(rows, f"{scratch_dir}/table", "day", _distinct_rows, f"{scratch_dir}/merge{batch}")
    assert sorted(r.id for r in merged.collect()) == [*range(0, 10, 2), *range(1000, 1010)]
