"""The refresh's own run log: missed days and task reliability."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricelens.operators.ranks import exact_quantiles


def landing_days(raw: DataFrame) -> DataFrame:
    """Distinct calendar days on which listing files landed."""
    return raw.select(F.to_date("landed_at").alias("logical_date")).distinct()


def missed_refresh_dates(days: DataFrame, task_runs: DataFrame, task: str = "transform") -> DataFrame:
    """Landing days whose ``task`` never succeeded, with the day's last attempt state.

    The last attempt is the one started latest (never-started rows first),
    larger try_number breaking ties.
    """
    per_day = task_runs.groupBy("logical_date").agg(
        F.count(F.lit(1)).alias("_rows"),
        F.count_if((F.col("task_id") == task) & (F.col("state") == "success")).alias("_ok"),
        F.max(
            F.when(
                F.col("task_id") == task,
                F.struct(
                    F.col("started_at").isNotNull().alias("_started"),
                    F.col("started_at"),
                    F.col("try_number"),
                    F.col("state"),
                ),
            )
        ).alias("_last"),
    )
    joined = days.join(per_day, "logical_date", "left")
    missed = joined.where(F.coalesce(F.col("_ok"), F.lit(0)) == 0)
    return missed.select(
        "logical_date",
        F.coalesce(F.col("_rows") > 0, F.lit(False)).alias("has_run"),
        F.col("_last.state").alias("last_transform_state"),
    )


def refresh_reliability(task_runs: DataFrame) -> DataFrame:
    """Per task: attempts, failures, retried runs, never-started rows, median run time."""
    per_task = task_runs.groupBy("task_id").agg(
        F.count_if(F.col("try_number") >= 1).alias("attempts"),
        F.count_if(F.col("state") == "failed").alias("failures"),
        F.count_distinct(F.when(F.col("try_number") == 2, F.col("run_id"))).alias("retried_runs"),
        F.count_if(F.col("state") == "upstream_failed").alias("never_started"),
    )
    done = task_runs.where(
        (F.col("state") == "success") & F.col("started_at").isNotNull() & F.col("ended_at").isNotNull()
    )
    micros = F.timestamp_diff("MICROSECOND", F.col("started_at"), F.col("ended_at"))
    med = exact_quantiles(done, ["task_id"], micros, {"_m": 0.5})
    med = med.select("task_id", (F.col("_m").cast("double") / F.lit(1_000_000.0)).alias("median_seconds"))
    return per_task.join(med, "task_id", "left").select(
        "task_id", "attempts", "failures", "retried_runs", "never_started", "median_seconds"
    )
