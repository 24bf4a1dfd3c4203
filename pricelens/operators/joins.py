"""A join for keys that may hold a large share of all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def join_copies(rows: DataFrame, once: DataFrame, key: str, copies: str, shares: int = 1000) -> DataFrame:
    """Left-join ``rows`` to ``once``, which holds one row for each ``key`` and how many rows have it.

    A key with over one ``shares``-th of all rows is dealt over several tasks, with a copy of
    its row in each.  At most ``shares`` keys are so frequent, so their list is broadcast.
    """
    total = once.agg(F.sum(copies)).first()[0] or 0
    parts = F.ceil(F.col(copies) * shares / max(1, total)).cast("int")
    frequent = once.where(F.col(copies) * shares > total).select(key, parts.alias("_parts"))
    part = F.pmod(F.xxhash64(*(F.col(f"`{c}`") for c in rows.columns)), F.coalesce("_parts", F.lit(1))).cast("int")
    dealt = rows.join(F.broadcast(frequent), key, "left").withColumn("_part", part).drop("_parts")
    spread = once.withColumn("_part", F.explode(F.sequence(F.lit(0), F.greatest(parts, F.lit(1)) - 1)))
    return dealt.join(spread.hint("merge"), [key, "_part"], "left").drop("_part")
