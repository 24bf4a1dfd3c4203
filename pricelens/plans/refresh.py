"""The daily refresh: land, clean and aggregate into stored layers.

Layers live as Parquet tables under a target folder (one sub-folder per
layer), so the jobs need no metastore:

``staging_listings``  every landed row, ids 1..n, with its JSON copy
``clean_listings``    the validated, typed listings
``price_mart``        statistics per brand and model
``daily_price_mart``  statistics per day, brand and model, partitioned by day

Each step reads the layer before it back from storage.  The first three layers
change together, at the end of a refresh: a run that fails or stops anywhere,
strict validation included, leaves all of them as they were, and may simply run
again.  Folders of earlier refreshes stay until their owner removes them, so
readers that are still busy with one can finish.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricelens.operators import cleaning, marts, staging
from pricelens.schemas import CLEANED_SCHEMA, DEFAULT_BOUNDS, LISTING_FIELDS, MART_SCHEMA, STAGING_SCHEMA, Bounds
from pricelens.sources.layers import Layers

LAYERS = {
    "staging_listings": STAGING_SCHEMA,
    "clean_listings": CLEANED_SCHEMA,
    "price_mart": MART_SCHEMA,
}


LOG = "finished_at timestamp"


def layer_path(target: str, layer: str) -> str:
    return f"{target.rstrip('/')}/{layer}"


def _exists(spark: SparkSession, path: str) -> bool:
    """Whether a Parquet table is stored at ``path``."""
    try:
        spark.read.parquet(path).schema
    except AnalysisException:
        return False
    return True


def _columns(schema: StructType) -> str:
    return ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in schema.fields)


def _read(layers: Layers, layer: str) -> DataFrame:
    return layers.read(layer, _columns(LAYERS[layer]))


def _replace(layers: Layers, layer: str, rows: DataFrame) -> DataFrame:
    """Write a layer's new rows, in its column order, and return them as stored."""
    layers.replace(layer, rows.select(*LAYERS[layer].names))
    return _read(layers, layer)


def create_layers(spark: SparkSession, target: str) -> None:
    """Create any missing layer as an empty table with its schema."""
    layers = Layers(spark, target, LOG)
    missing = [layer for layer in LAYERS if layer not in layers.folders]
    for layer in missing:
        _replace(layers, layer, spark.createDataFrame([], LAYERS[layer]))
    if missing:
        layers.commit([])


def read_layer(spark: SparkSession, target: str, layer: str) -> DataFrame:
    """A layer as the last finished refresh left it."""
    return _read(Layers(spark, target, LOG), layer)


def raw_from_staging(staged: DataFrame) -> DataFrame:
    """The nine raw text fields of staged rows, recovered from their JSON copy."""
    fields = ", ".join(f"{c} string" for c in LISTING_FIELDS)
    return staged.select(F.from_json("raw_json", fields).alias("_r")).select("_r.*")


def daily_refresh(
    spark: SparkSession,
    raw: DataFrame,
    target: str,
    bounds: Bounds = DEFAULT_BOUNDS,
    errors: str = "drop",
    run_date: dt.date | None = None,
    load_time: dt.datetime | None = None,
    stable_input: bool = True,
) -> DataFrame:
    """Rewrite staging, then cleaned, then mart under ``target``; return the run summary.

    ``errors='raise'`` stops when any row breaks a rule.  All layers then stay as they were.
    """
    create_layers(spark, target)
    layers = Layers(spark, target, LOG)
    staged = _replace(layers, "staging_listings", staging.stage_listings(raw, stable_input=stable_input))
    cleaned = cleaning.clean_listings(raw_from_staging(staged), bounds=bounds, errors=errors, created_at=load_time)
    stored = _replace(layers, "clean_listings", cleaned)
    mart = _replace(layers, "price_mart", marts.price_mart(stored, report_date=run_date))
    layers.commit([(dt.datetime.now(),)])
    return marts.run_summary(stored, mart)


# --- the daily mart, one partition per parsing date -------------------------------------------

DAILY_MART = "daily_price_mart"


def write_daily_mart(cleaned: DataFrame, target: str, days: DataFrame | None = None) -> DataFrame:
    """Recompute the daily mart for ``days`` (default all) and overwrite only those partitions.

    ``days`` is a one-column frame of ``parsing_date``: the days a run
    touched, late rows included, so a late row rewrites its own day.
    Returns the rows written.
    """
    rows = cleaned if days is None else cleaned.join(days.select("parsing_date").distinct(), "parsing_date", "left_semi")
    mart = marts.daily_price_mart(rows)
    (
        mart.write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("parsing_date")
        .parquet(layer_path(target, DAILY_MART))
    )
    return mart


def read_daily_mart(spark: SparkSession, target: str) -> DataFrame:
    df = spark.read.parquet(layer_path(target, DAILY_MART))
    return df.select("parsing_date", *[c for c in df.columns if c != "parsing_date"])


REBUILT_DAYS = "rebuilt_days"


def backfill_days(cleaned: DataFrame, missed: DataFrame, target: str) -> DataFrame:
    """Rebuild the daily mart partitions of missed days not yet rebuilt; record them.

    A day is recorded in ``rebuilt_days`` only after its partition was
    written, so a rerun (after success or a stop) skips finished days.
    Returns the daily-mart rows of all missed days.
    """
    spark = cleaned.sparkSession
    log_path = layer_path(target, REBUILT_DAYS)
    todo = missed.select(F.col("logical_date").alias("parsing_date")).distinct()
    if _exists(spark, log_path):
        todo = todo.join(spark.read.parquet(log_path), "parsing_date", "left_anti")
    if not todo.isEmpty():
        write_daily_mart(cleaned, target, todo)
        todo.withColumn("rebuilt_at", F.localtimestamp()).write.mode("append").parquet(log_path)
    all_missed = missed.select(F.col("logical_date").alias("parsing_date"))
    if not _exists(spark, layer_path(target, DAILY_MART)):  # no missed day had any rows
        return spark.createDataFrame([], marts.daily_price_mart(cleaned).schema)
    return read_daily_mart(spark, target).join(all_missed, "parsing_date", "left_semi")


# --- incremental landing -------------------------------------------------------------------------

LANDED = _columns(STAGING_SCHEMA) + ", source_file string, landed_at timestamp_ntz"


def incremental_load(spark: SparkSession, raw: DataFrame, target: str) -> DataFrame:
    """Append the rows of files not yet in staging; return the whole staging table.

    ``raw`` has ``source_file`` and ``landed_at`` beside the listing fields.  The rows of
    one call count all at once or, if it stops, not at all; a restart thus loads each
    file once and whole.  Ids continue above the largest stored id.
    """
    layers = Layers(spark, target, LOG)
    stored = layers.read("staging", LANDED)
    todo = raw.join(stored.select("source_file").distinct(), "source_file", "left_anti")
    if not todo.isEmpty():
        start = stored.agg(F.max("id")).first()[0] or 0
        rows = staging.incremental_file_load(todo, start_id=start, stable_input=False)
        layers.add("staging", rows.withColumn("landed_at", F.col("landed_at").cast("timestamp_ntz")))
        layers.commit([(dt.datetime.now(),)])
    return layers.read("staging", LANDED)
