"""Reading the landed tables of a data folder."""

from __future__ import annotations

from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession

from pricelens.schemas import LISTING_FIELDS

RAW_COLUMNS = (*LISTING_FIELDS, "source_file", "landed_at")


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table stored as ``<source_dir>/<name>.parquet``."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scan that yields fewer partitions than the session has cores.

    A landed table of many files scans in parallel and is returned as is; a
    single-row-group file would otherwise parse every row in one task.
    """
    try:
        parallelism = df.sparkSession.sparkContext.defaultParallelism
        partitions = df.rdd.getNumPartitions()
    except PySparkException:
        return df  # a remote session exposes no partition count; leave the scan as it is
    if partitions >= parallelism:
        return df
    return df.repartition(parallelism)


def raw_listings(spark: SparkSession, source_dir: str, parallel: bool = True) -> DataFrame:
    """Landed listing rows: the nine text fields plus source_file and landed_at.

    ``parallel=False`` keeps the scan's own partitions, which are reproducible
    (needed where ids are numbered straight off the scan).
    """
    df = read_table(spark, source_dir, "raw_listings").select(*RAW_COLUMNS)
    return spread(df) if parallel else df


def listing_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "listing_feed")


def tracked_searches(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "tracked_searches")


def task_runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return read_table(spark, source_dir, "task_runs")
