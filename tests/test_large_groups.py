"""Moments of groups too large to build here, from large values and from counted ones."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from pricelens.operators import models


def test_fit_of_values_whose_squares_exceed_a_decimal(spark):
    rows = spark.range(200).select(F.lit("A").alias("g"), (F.col("id") % 7).alias("a"), (F.col("id") % 11).alias("b"))
    y = F.lit(4e18) + F.lit(3e17) * F.col("a") - F.lit(2e17) * F.col("b")
    fit = models.ols_fits(rows, ["g"], y, F.col("a"), F.col("b")).first()
    assert (fit.n, fit.intercept, fit.b1, fit.b2, fit.r2) == pytest.approx((200, 4e18, 3e17, -2e17, 1))


def test_rows_with_nulls_do_not_count_in_a_fit(spark):
    rows = spark.createDataFrame([("A", a, b, 5.0 + 2 * a - b) for a in range(3) for b in range(3)] + [("A", None, 1, 9.0), ("A", 1, 1, None)], "g string, a int, b int, y double")
    fit = models.ols_fits(rows, ["g"], F.col("y"), F.col("a"), F.col("b")).first()
    assert (fit.n, fit.intercept, fit.b1, fit.b2) == pytest.approx((9, 5, 2, -1))
