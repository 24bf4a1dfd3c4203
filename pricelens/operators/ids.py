"""Dense surrogate keys 1..n without funnelling rows through one task.

Each row gets ``offset(partition) + position in partition + 1``.  Partition
row counts are a table with one row per partition, so the running offsets are
computed over a table bounded by the partition count and broadcast back.

The count job and the numbering job evaluate the input twice; both must see
partitions of the same sizes (the order inside a partition may differ).  A
file scan is stable, and so is a round-robin ``repartition(n)`` of one, which
Spark makes deterministic by sorting before distributing; any other input is
first checkpointed to the session's checkpoint folder, which also cuts its
lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricelens.session import checkpoint_dir

_ROW_BITS = 33  # monotonically_increasing_id keeps the row index in the low 33 bits


def with_dense_id(df: DataFrame, name: str = "id", stable: bool = False) -> DataFrame:
    """Prepend a column ``name`` numbering the rows 1..n in an open order.

    ``stable=True`` states that the input's partitions are reproducible (a
    scan, possibly round-robin repartitioned, and projections); otherwise the
    input is checkpointed first.
    """
    cols = df.columns
    if not stable:
        checkpoint_dir(df.sparkSession)
        df = df.checkpoint(eager=True)
    tagged = df.select(
        F.spark_partition_id().alias("_pid"),
        F.monotonically_increasing_id().alias("_mid"),
        *cols,
    )
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_rows"))
    before = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_pid", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_off"))
    position = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), _ROW_BITS)
    return tagged.join(F.broadcast(offsets), "_pid").select(
        (F.col("_off") + position + F.lit(1)).cast("long").alias(name), *cols
    )
