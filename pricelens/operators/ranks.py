"""Exact ranks, quantiles and group statistics that stay distributed under skew.

A window ``PARTITION BY model ORDER BY price`` puts a whole model in one task,
and a model may hold a large part of all listings.  Here every ordered
question is answered from a *value histogram* instead:

1. ``(group, value) -> rows`` with map-side combining, so a hot group or a hot
   value collapses before the shuffle;
2. each value goes into a monotone bucket (1,024 sub-buckets per power of two
   of the value), so a bucket spans about 0.1% of its values; a running count
   inside ``(group, bucket)`` and bucket offsets from a running count over the
   group's bucket totals give every value the number of rows below it.

Window partitions are therefore bounded by the distinct values of one bucket
and by the bucket count of one group (at most 65,536), never by group size.
Ranks join back on ``(group, value)``: adaptive execution broadcasts the rank
table when it is small and splits a skewed value otherwise.

Values are non-negative longs (prices in cents, counts); descending orders
rank ``ceiling - value``.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from pricelens.functions.numeric import cents_to_price, money_mean, to_cents, whole_mean

GROUP = "_g"
VALUE = "_v"
ROWS = "_c"
BELOW = "_below"
TOTAL = "_n"

_SUB_BITS = 10


def order_bucket(v: Column) -> Column:
    """Monotone bucket of a non-negative long: 1,024 buckets per power of two."""
    bits = F.length(F.bin(v)) - 1  # floor(log2(v)) for v >= 1
    low = F.pow(F.lit(2.0), bits).cast("long")
    shift = F.greatest(bits - _SUB_BITS, F.lit(0))
    inner = F.call_function("shiftright", v - low, shift)
    return F.when(v <= 0, F.lit(-1).cast("long")).otherwise(bits.cast("long") * (1 << _SUB_BITS) + inner)


def group_key(keys: Sequence[str]) -> Column:
    """All grouping columns as one non-null struct; NULL and '' stay distinct groups."""
    if not keys:
        return F.struct(F.lit(0).alias("_all"))
    return F.struct(*[F.col(k) for k in keys])


def value_histogram(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    sums: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Rows per (group, value), plus optional per-value sums of other columns."""
    sums = dict(sums or {})
    aggs = [F.count(F.lit(1)).alias(ROWS)] + [F.sum(F.col(n)).alias(n) for n in sums]
    return df.select(group_key(keys).alias(GROUP), value.alias(VALUE), *[c.alias(n) for n, c in sums.items()]) \
        .groupBy(GROUP, VALUE).agg(*aggs)


def cumulative(hist: DataFrame) -> DataFrame:
    """Add BELOW (rows of the group with a smaller value) and TOTAL (group rows)."""
    bucket = "_b"
    h = hist.withColumn(bucket, order_bucket(F.col(VALUE)))
    within = Window.partitionBy(GROUP, bucket).orderBy(VALUE).rowsBetween(Window.unboundedPreceding, -1)
    h = h.withColumn("_in", F.coalesce(F.sum(ROWS).over(within), F.lit(0)))
    totals = h.groupBy(GROUP, bucket).agg(F.sum(ROWS).alias("_bc"))
    earlier = Window.partitionBy(GROUP).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    totals = totals.select(
        GROUP,
        bucket,
        F.coalesce(F.sum("_bc").over(earlier), F.lit(0)).alias("_off"),
        F.sum("_bc").over(Window.partitionBy(GROUP)).alias(TOTAL),
    )
    out = h.join(totals, [GROUP, bucket])
    rest = [c for c in hist.columns if c not in (GROUP, VALUE, ROWS)]
    return out.select(GROUP, VALUE, ROWS, (F.col("_off") + F.col("_in")).alias(BELOW), TOTAL, *rest)


def rank_table(df: DataFrame, keys: Sequence[str], value: Column, sums: Mapping[str, Column] | None = None) -> DataFrame:
    return cumulative(value_histogram(df, keys, value, sums))


def with_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    rank_col: str = "rank",
    total_col: str | None = None,
    max_rank: int | None = None,
) -> DataFrame:
    """Add the competition rank (1 + rows of the group with a smaller value).

    ``max_rank`` keeps only rows ranked at or above it (ties included).
    ``total_col`` also adds the group's row count.
    """
    table = rank_table(df, keys, value)
    table = table.select(GROUP, VALUE, (F.col(BELOW) + 1).alias(rank_col), TOTAL)
    if max_rank is not None:
        table = table.where(F.col(rank_col) <= max_rank)
    tagged = df.select("*", group_key(keys).alias(GROUP), value.alias(VALUE))
    out = tagged.join(table, [GROUP, VALUE])
    keep = df.columns + [rank_col] + ([F.col(TOTAL).alias(total_col)] if total_col else [])
    return out.select(*keep)


def _hits(position: Column, lo_name: str, hi_name: str, frac_name: str) -> list[Column]:
    lo = F.floor(position).cast("long")
    hi = F.ceil(position).cast("long")
    return [
        (lo + 1).alias(lo_name),
        (hi + 1).alias(hi_name),
        (position - lo).alias(frac_name),
    ]


def _covers(rank: Column) -> Column:
    return (F.col(BELOW) < rank) & (rank <= F.col(BELOW) + F.col(ROWS))


def quantile_columns(probs: Mapping[str, float]) -> tuple[list[Column], list[Column], list[Column]]:
    """Pieces to read continuous quantiles off a cumulative table.

    Returns (columns to add per value row, aggregates per group, final
    expressions in value units as decimals).  A quantile p sits at 0-based
    position p * (n - 1) and interpolates linearly between its neighbours.
    """
    add, aggs, finals = [], [], []
    for name, p in probs.items():
        pos = F.lit(Decimal(str(p))).cast("decimal(10,6)") * (F.col(TOTAL) - 1).cast("decimal(20,0)")
        lo_r, hi_r, frac = f"_{name}_lo", f"_{name}_hi", f"_{name}_f"
        add += _hits(pos, lo_r, hi_r, frac)
        aggs += [
            F.max(F.when(_covers(F.col(lo_r)), F.col(VALUE))).alias(f"_{name}_vlo"),
            F.max(F.when(_covers(F.col(hi_r)), F.col(VALUE))).alias(f"_{name}_vhi"),
            F.max(frac).alias(f"_{name}_frac"),
        ]
        vlo = F.col(f"_{name}_vlo").cast("decimal(20,0)")
        vhi = F.col(f"_{name}_vhi").cast("decimal(20,0)")
        finals.append((vlo + F.col(f"_{name}_frac") * (vhi - vlo)).alias(name))
    return add, aggs, finals


def exact_quantiles(df: DataFrame, keys: Sequence[str], value: Column, probs: Mapping[str, float]) -> DataFrame:
    """Exact continuous quantiles of ``value`` per group, as decimals in value units."""
    table = rank_table(df, keys, value)
    add, aggs, finals = quantile_columns(probs)
    per_group = table.select("*", *add).groupBy(GROUP).agg(*aggs)
    return per_group.select(*[F.col(f"{GROUP}.{k}").alias(k) for k in keys], *finals)


def group_price_stats(
    cleaned: DataFrame,
    keys: Sequence[str],
    *,
    median: bool = True,
    extremes: bool = True,
    mileage: bool = True,
    quantiles: Mapping[str, float] | None = None,
) -> DataFrame:
    """Per-group price statistics of cleaned listings, computed from one histogram.

    Columns: the keys, ``listings_count``, ``avg_price``, then (as requested)
    ``median_price``, ``min_price``, ``max_price``, ``avg_mileage`` and any
    extra ``quantiles`` in roubles as decimal(14,4).  Means are exact and all
    rounding is half away from zero.
    """
    sums = {"_msum": F.col("mileage_km").cast("long")} if mileage else {}
    hist = value_histogram(cleaned, keys, to_cents("price_rub"), sums)
    probs = {"_median": 0.5} if median else {}
    probs.update(quantiles or {})
    if probs:
        table = cumulative(hist)
        add, q_aggs, finals = quantile_columns(probs)
        table = table.select("*", *add)
    else:
        table, q_aggs, finals = hist, [], []
    price_sum = F.sum(F.col(ROWS).cast("decimal(20,0)") * F.col(VALUE).cast("decimal(20,0)")) / F.lit(100)
    aggs = [
        F.sum(ROWS).alias("listings_count"),
        price_sum.alias("_psum"),
        F.min(VALUE).alias("_vmin"),
        F.max(VALUE).alias("_vmax"),
    ] + ([F.sum("_msum").alias("_msum")] if mileage else []) + q_aggs
    g = table.groupBy(GROUP).agg(*aggs)
    out = [F.col(f"{GROUP}.{k}").alias(k) for k in keys]
    out += [F.col("listings_count"), money_mean(F.col("_psum"), F.col("listings_count")).alias("avg_price")]
    g = g.select("*", *finals)
    if median:
        out.append(F.round(F.col("_median"), 0).cast("decimal(20,0)").alias("_mc"))
    if extremes:
        out += [cents_to_price("_vmin").alias("min_price"), cents_to_price("_vmax").alias("max_price")]
    if mileage:
        out.append(whole_mean(F.col("_msum"), F.col("listings_count")).alias("avg_mileage"))
    for name in quantiles or {}:
        out.append((F.col(name) / F.lit(100)).cast("decimal(14,4)").alias(name))
    res = g.select(*out)
    if median:
        res = res.withColumn("median_price", cents_to_price("_mc")).drop("_mc")
    return res
