"""Physical plans: work stays in the JVM and filters reach the Parquet scan."""

from __future__ import annotations

import contextlib
import io
import re

import pytest

from pricelens import jobs

PYTHON_NODES = ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def plan_text(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


@pytest.mark.parametrize(
    "name",
    ["price_mart", "city_market", "price_ranking_full", "seller_comparison", "cheapest_per_model",
     "outliers_by_model", "current_listings", "search_coverage", "price_regression_by_model", "stage_listings"],
)
def test_no_python_evaluation(spark, small_dir, name):
    text = plan_text(getattr(jobs, name)(spark, small_dir))
    assert not any(node in text for node in PYTHON_NODES)


def test_scan_reads_only_needed_columns(spark, small_dir):
    text = plan_text(jobs.feed_partition_lag(spark, small_dir))
    assert "ReadSchema: struct<msg_offset:bigint,feed_partition:int,received_at:timestamp_ntz>" in text


def test_cleaning_shuffles_once_before_aggregating(spark, small_dir):
    from pricelens.operators import cleaning
    from pricelens.sources import tables

    text = plan_text(cleaning.cleaned_rows(tables.raw_listings(spark, small_dir, parallel=False)))
    assert len(re.findall(r"^\(\d+\) Exchange", text, flags=re.M)) == 1
