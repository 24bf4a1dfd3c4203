"""Relational database source and sink over JDBC.

The caller supplies the connection url and credentials (``properties``:
``user``, ``password``, ``driver``).  Publishing replaces the rows of an
existing table while keeping its definition, by truncating inside the
database's own transaction; reads split the table into parallel id ranges.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession


def publish_table(df: DataFrame, url: str, table: str, properties: Mapping[str, str], batch_size: int = 10_000) -> None:
    """Replace all rows of ``table`` with ``df``, keeping the table definition.

    ``truncate`` keeps the table and its grants; with ``isolationLevel``
    set, each partition's insert runs in a transaction.  Readers needing an
    all-or-nothing swap should publish into a staging table and rename it in
    the database.
    """
    (
        df.write.mode("overwrite")
        .option("truncate", "true")
        .option("batchsize", str(batch_size))
        .option("isolationLevel", "READ_COMMITTED")
        .jdbc(url, table, properties=dict(properties))
    )


def id_bounds(spark: SparkSession, url: str, table: str, properties: Mapping[str, str], id_col: str = "id") -> tuple[int, int]:
    """Smallest and largest id of ``table``, read with one aggregate query."""
    query = f"(SELECT MIN({id_col}) AS lo, MAX({id_col}) AS hi FROM {table}) bounds"
    row = spark.read.jdbc(url, query, properties=dict(properties)).first()
    return (row["LO"] if "LO" in row else row["lo"]), (row["HI"] if "HI" in row else row["hi"])


def read_by_id_ranges(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    partitions: int,
    id_col: str = "id",
) -> DataFrame:
    """The whole table, read as ``partitions`` parallel queries over id ranges.

    Spark's range split puts rows below the first bound and above the last
    one into the outer ranges, so no row is missed or read twice.
    """
    lo, hi = id_bounds(spark, url, table, properties, id_col)
    if lo is None:
        return spark.read.jdbc(url, table, properties=dict(properties))
    return spark.read.jdbc(
        url,
        table,
        column=id_col,
        lowerBound=int(lo),
        upperBound=int(hi) + 1,
        numPartitions=max(1, partitions),
        properties=dict(properties),
    ).select("*")
