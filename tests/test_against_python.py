"""JSON copies, feed parsing and raw profiles against plain-Python readings of the same tables."""

from __future__ import annotations

import json
import os
import re
from collections import Counter

import pandas as pd
import pytest

from pricelens import jobs
from pricelens.schemas import LISTING_FIELDS


@pytest.fixture(scope="module")
def raw_frame(small_dir):
    df = pd.read_parquet(os.path.join(small_dir, "raw_listings.parquet"))
    return df.astype(object).where(df.notna(), None)


def test_staging_json_copies(spark, small_dir, raw_frame):
    got = sorted(r.raw_json for r in jobs.stage_listings(spark, small_dir).select("raw_json").collect())
    want = sorted(json.dumps({k: r[k] for k in LISTING_FIELDS}, ensure_ascii=False) for _, r in raw_frame.iterrows())
    assert got == want


def test_feed_fields_as_written(spark, small_dir):
    feed = pd.read_parquet(os.path.join(small_dir, "listing_feed.parquet")).drop_duplicates(["feed_partition", "msg_offset"])
    want = []
    for _, r in feed.iterrows():
        try:
            obj = json.loads(r.payload, parse_float=str, parse_int=str) if r.payload is not None else None
        except ValueError:
            continue
        if isinstance(obj, dict):
            want.append((int(r.feed_partition), int(r.msg_offset), *[obj.get(k) for k in LISTING_FIELDS]))
    got = [tuple(x) for x in jobs.stage_feed(spark, small_dir).select("feed_partition", "msg_offset", *LISTING_FIELDS).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


def _format(v):
    if v is None:
        return "null"
    if v == "":
        return "empty"
    if " " in v:
        return "nbsp"
    if re.fullmatch(r"[0-9]+", v):
        return "digits"
    if re.fullmatch(r"[0-9]+\.[0-9]+", v):
        return "decimal"
    if " " in v and re.fullmatch(r"[0-9]+(\.[0-9]+)?", v.replace(" ", "")):
        return "spaced"
    if re.fullmatch(r"-[0-9]+(\.[0-9]+)?", v):
        return "signed"
    return "other"


def test_raw_value_formats(spark, small_dir, raw_frame):
    want = Counter((c, _format(v)) for c in ("price", "year", "mileage") for v in raw_frame[c])
    got = {(r.column_name, r.format): r.n_rows for r in jobs.raw_value_formats(spark, small_dir).collect()}
    assert got == dict(want)


def test_raw_completeness(spark, small_dir, raw_frame):
    got = {r.column_name: tuple(r)[1:] for r in jobs.raw_completeness_profile(spark, small_dir).collect()}
    for col in (*LISTING_FIELDS, "source_file"):
        vals = list(raw_frame[col])
        blank = [v is not None and v != "" and v.isspace() for v in vals]
        padded = [v is not None and v != "" and not b and (v[0].isspace() or v[-1].isspace()) for v, b in zip(vals, blank)]
        want = (len(vals), sum(v is None for v in vals), sum(v == "" for v in vals), sum(blank), sum(padded))
        assert got[col] == want, col
