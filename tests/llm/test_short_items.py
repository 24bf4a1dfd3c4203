"""Benchmark items shorter than the least match."""

from __future__ import annotations

from pricelens.llm import tiling


def test_short_items_leak_as_a_whole(spark):
    items = [(1, "Quick red fox"), (2, "fox"), (3, ""), (4, None), (5, "?!"), (6, "one two three four five six")]
    texts = ["the quick, red FOX ran", "red quick fox", "quick red", "fox", "", None, "one two three four five", "one two three four"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = tiling.leaks(docs, spark.createDataFrame(items, "item_id long, text string")).collect()
    assert sorted((r.doc_id, r.item_id, r.matched_words) for r in found) == [(0, 1, 3), (0, 2, 1), (1, 2, 1), (3, 2, 1), (6, 6, 5)]
