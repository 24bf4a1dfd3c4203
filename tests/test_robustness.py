"""Odd prices, old backlogs, feeds of many files and batches without usable messages."""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from pricelens import jobs
from pricelens.functions import numeric, parse
from pricelens.streaming import feed

FEED = "msg_offset bigint, feed_partition int, received_at timestamp_ntz, msg_key string, payload string"


def test_text_shapes_allow_no_final_line_break(spark):
    rows = spark.createDataFrame([("1000\n", "2018\n", "2024-06-01\n"), ("1000", " 2018 ", "2024-06-01")], "p string, y string, d string")
    found = rows.select(parse.decimal_value(F.col("p")), parse.integer_value("y"), parse.date_value("d")).collect()
    assert tuple(found[0]) == (None, None, None) and None not in tuple(found[1])


def test_digits_far_behind_the_point_count_in_comparisons(spark):
    values = ["0.00000000001", "-0.00000000001", "10.00499999999999", "0.000000000000", "10000000.00000000000001"]
    value = parse.decimal_value(F.col("t"))
    found = spark.createDataFrame([(v,) for v in values], "t string").select(value > 0, F.round(value, 2).cast("string"), value > 10_000_000)
    assert [tuple(r) for r in found.collect()] == [
        (True, "0.00", False), (False, "0.00", False), (True, "10.00", False), (False, "0.00", False), (True, "10000000.00", True),
    ]


def test_a_huge_ratio_is_null(spark):
    ratio = numeric.ratio_pct(F.lit(9_999_999).cast("decimal(12,2)"), F.lit("0.01").cast("decimal(12,2)"))
    assert spark.range(1).select(ratio).first()[0] is None


def message(offset, day, received):
    # made up for the test
    fields = dict(listing_id=str(offset), url=f"u{offset}", title="Ormand Kestrel, 2018", year="2018", price="100000", mileage="5",
                  city="A", seller_type="B", parsing_date=day)
    return offset, 0, dt.datetime.fromisoformat(received), f"u{offset}", json.dumps(fields)


def test_old_messages_are_staged_once(spark, scratch_dir):
    paths = [f"{scratch_dir}/{x}" for x in ("in", "staging", "bad", "checkpoint")]
    new, old = message(2, "2024-06-01", "2024-06-01"), message(1, "2024-01-01", "2024-01-01")
    for rows in ([new], [old, old, new]):
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(paths[0])
        feed.stage_feed_stream(feed.read_feed_stream(spark, paths[0]), *paths[1:]).awaitTermination()
    assert sorted(r.msg_offset for r in spark.read.parquet(paths[1]).collect()) == [1, 2]


def test_feed_may_be_a_folder_of_files(spark, small_dir, scratch_dir):
    whole = spark.read.parquet(f"{small_dir}/listing_feed.parquet")
    whole.repartition(3).write.parquet(f"{scratch_dir}/listing_feed.parquet")
    assert jobs.stream_stage_feed(spark, scratch_dir).count() == jobs.stream_stage_feed(spark, small_dir).count() > 0


def test_first_batch_may_be_late(spark, scratch_dir):
    paths = [f"{scratch_dir}/{x}" for x in ("in", "state", "counts", "checkpoint")]
    for rows in ([message(1, "2024-01-01", "2024-03-01")], [message(2, "2024-03-01", "2024-03-01")]):
        spark.createDataFrame(rows, FEED).coalesce(1).write.mode("append").parquet(paths[0])
        feed.daily_model_counts_stream(feed.read_feed_stream(spark, paths[0]), *paths[1:]).awaitTermination()
    assert [r.listings_count for r in spark.read.parquet(paths[2]).collect()] == [1]
