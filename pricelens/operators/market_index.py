"""A price index of the whole market that does not follow the mix of cars on offer."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.session import materialize

STRATUM = ("brand", "model", "year")


def linked_to_first(weights: np.ndarray) -> np.ndarray:
    """Which weeks hang together with the first one through shared strata."""
    found = np.zeros(len(weights), bool)
    found[:1] = True
    while True:
        wider = found | (weights[found] != 0).any(axis=0)
        if (wider == found).all():
            return found
        found = wider


def mix_adjusted_price_index(cleaned: DataFrame) -> DataFrame:
    """The level of prices per week, 100 in the first, with the effects of model and year taken out.

    Fits ``log(price) = stratum + week`` by least squares over all rows with a price above 0.
    A stratum is a brand, model and year.  Its effect is the mean of what weeks leave over, so
    it drops out of the equations, and sums over (stratum, week) cells are all that the weeks'
    own equations need.  Only these, one for each pair of weeks, reach the driver.

    ``price_index`` is NULL for weeks that no chain of shared strata links to the first one.
    """
    week = F.date_trunc("week", "parsing_date").cast("date").alias("week_start")
    rows = cleaned.where("price_rub > 0").select(F.struct(*STRATUM).alias("stratum"), week, F.log(F.col("price_rub").cast("double")).alias("y"))
    cells = materialize(rows.groupBy("stratum", "week_start").agg(F.count(F.lit(1)).alias("n"), F.sum("y").alias("y")))
    strata = cells.groupBy("stratum").agg(F.sum("n").alias("all_n"), (F.sum("y") / F.sum("n")).alias("mean"))
    cells = materialize(cells.join(strata, "stratum"))
    weeks = cells.groupBy("week_start").agg(F.sum("n").alias("n"), F.sum(F.col("y") - F.col("n") * F.col("mean")).alias("excess"))
    weeks = sorted(weeks.collect())
    other = cells.select("stratum", F.col("week_start").alias("other_week"), F.col("n").alias("other_n"))
    shared = cells.join(other, "stratum").groupBy("week_start", "other_week").agg(F.sum(F.col("n") * F.col("other_n") / F.col("all_n")).alias("n"))

    place = {w.week_start: i for i, w in enumerate(weeks)}
    weights = np.zeros((len(weeks), len(weeks)))
    for pair in shared.collect():
        weights[place[pair.week_start], place[pair.other_week]] = pair.n
    linked = linked_to_first(weights)
    free = np.flatnonzero(linked)[1:]
    equations = np.diag([float(w.n) for w in weeks]) - weights if weeks else weights
    effects = np.zeros(len(weeks))
    effects[free] = np.linalg.solve(equations[np.ix_(free, free)], np.array([weeks[i].excess for i in free]))
    index = [(w.week_start, w.n, float(100 * np.exp(e)) if known else None) for w, e, known in zip(weeks, effects, linked, strict=True)]
    return cleaned.sparkSession.createDataFrame(index, "week_start date, listings_count long, price_index double")
