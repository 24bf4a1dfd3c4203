"""Search alerts: the stream against its batch version and a plain walk over the messages."""

from __future__ import annotations

import datetime as dt
import json
import os
import random
from decimal import Decimal

from pricelens.streaming import alerts
from pricelens.streaming.feed import FEED_SCHEMA, read_feed_stream, read_stored

SEARCHES = "search_id long, brand string, model string, region string, min_year int, max_year int, listings_target long, is_active boolean"


def test_alerts_survive_restarts_and_copies(spark, scratch_dir):
    rng = random.Random(4)
    messages, expected, held = [], set(), {}
    for offset in range(160):  # a made-up feed of one partition
        key = f"u{rng.randrange(9)}"
        price = rng.choice((100, 110, 120, 130))
        kind = rng.choice(("offer",) * 6 + ("withdrawn", "cut off", "no price"))
        offer = {"url": key, "title": "Alpha One, 2018", "year": 2018, "price": "" if kind == "no price" else price, "mileage": "5", "city": "Ufa", "parsing_date": "2024-03-01"}
        payload = None if kind == "withdrawn" else json.dumps(offer)[: 30 if kind == "cut off" else None]
        messages.append((offset, 3, dt.datetime(2024, 3, 1, 0, 0, offset % 60), key, payload))
        if kind == "withdrawn":
            held.pop(key, None)
        elif kind == "offer":
            if key not in held or price < held[key]:
                expected |= {(s, offset, "price_cut" if key in held else "new", Decimal(price), Decimal(held[key]) if key in held else None) for s in (1, 2)}
            held[key] = price

    tracked = spark.createDataFrame(
        [(1, "alpha ", "One", None, 2000, None, 1, True), (2, "ALPHA", "One", "Ufa", 2018, 2018, 1, True), (3, "Alpha", "One", "Omsk", 2000, None, 1, True), (4, "Alpha", "One", None, 2000, None, 1, False)],
        SEARCHES,
    )
    plain = lambda df: sorted((r.search_id, r.msg_offset, r.kind, r.price_rub, r.old_price) for r in df.collect())
    order = lambda rows: sorted(rows, key=lambda r: r[:2])
    batch = alerts.search_alerts(spark.createDataFrame([*messages, *messages[:50]], FEED_SCHEMA), tracked)
    assert order(plain(batch)) == order(expected)

    feed, stored = f"{scratch_dir}/feed", f"{scratch_dir}/alerts"
    for part in (messages[:60], messages[40:110], messages[100:]):  # each run meets some messages again
        spark.createDataFrame(part, FEED_SCHEMA).coalesce(1).write.mode("append").parquet(feed)
        stream = read_feed_stream(spark, feed)
        alerts.search_alerts_stream(stream, tracked, stored, f"{scratch_dir}/checkpoint").awaitTermination()
    assert order(plain(read_stored(spark, stored, batch.schema))) == order(expected)


def test_no_messages(spark, scratch_dir):
    tracked = spark.createDataFrame([], SEARCHES)
    none = spark.createDataFrame([], FEED_SCHEMA)
    none.write.parquet(f"{scratch_dir}/feed")
    alerts.search_alerts_stream(read_feed_stream(spark, f"{scratch_dir}/feed"), tracked, f"{scratch_dir}/alerts", f"{scratch_dir}/checkpoint").awaitTermination()
    assert read_stored(spark, f"{scratch_dir}/alerts", alerts.search_alerts(none, tracked).schema).count() == 0


def test_offers_are_compared_with_stored_ones(spark):
    at = dt.datetime(2024, 3, 1)
    columns = "feed_partition int, msg_offset bigint, msg_key string, received_at timestamp_ntz, price_rub decimal(12,2)"
    news = [(0, 5, "a", at, Decimal(90)), (0, 7, "a", at, Decimal(80)), (0, 7, "a", at, Decimal(80)), (0, 3, "a", at, Decimal(10)), (0, 8, "b", at, None), (0, 9, "b", at, Decimal(70))]
    stored = spark.createDataFrame([(0, "a", 5, Decimal(90)), (0, "b", 4, Decimal(50)), (0, "c", 6, None)], alerts.LAST_OFFERS)
    rows = alerts.compare_offers(spark.createDataFrame(news, columns), stored).collect()
    assert sorted((r.msg_key, r.msg_offset, r.kind, r.old_price) for r in rows if r.kind) == [("a", 7, "price_cut", Decimal(90)), ("b", 9, "new", None)]
    assert sorted((r.msg_key, *r.last) for r in rows if r.last) == [("a", 7, Decimal(80)), ("b", 9, Decimal(70)), ("c", 6, None)]


def test_a_batch_that_runs_again_gives_the_same_alerts(spark, scratch_dir):
    tracked = spark.createDataFrame([(1, "Alpha", "One", None, 2000, None, 1, True)], SEARCHES)
    stored, checkpoint = f"{scratch_dir}/alerts", f"{scratch_dir}/checkpoint"

    def run():
        alerts.search_alerts_stream(read_feed_stream(spark, f"{scratch_dir}/feed"), tracked, stored, checkpoint).awaitTermination()
        return sorted((r.msg_offset, r.kind, r.old_price) for r in spark.read.parquet(stored).collect())

    for offset, price in enumerate((120, 110, 100)):  # made-up offers of one listing, a batch each
        offer = {"url": "u", "title": "Alpha One, 2018", "year": "2018", "price": price, "mileage": "5", "city": "Ufa", "parsing_date": "2024-03-01"}
        message = (offset, 0, dt.datetime(2024, 3, 1), "u", json.dumps(offer))
        spark.createDataFrame([message], FEED_SCHEMA).coalesce(1).write.mode("append").parquet(f"{scratch_dir}/feed")
        expected = run()
    assert expected == [(0, "new", None), (1, "price_cut", Decimal(120)), (2, "price_cut", Decimal(110))]
    for name in ("2", ".2.crc"):  # as if stopped before the last batch was recorded
        os.remove(f"{checkpoint}/commits/{name}")
    assert run() == expected
