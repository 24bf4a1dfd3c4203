"""The listing feed as Structured Streaming queries.

Messages are read as a stream of Parquet files; each query keeps its
progress in its own checkpoint folder, so a restart neither skips nor
repeats a message.  Stored tables are Parquet folders:

* ``stage_feed_stream``: each message once, however late a copy comes, parsed
  into staging rows, appended per micro-batch; non-object payloads go to
  quarantine.
* ``clean_feed_stream``: valid rows upserted per (url, scrape day), the latest
  message winning, into a table partitioned by scrape day.
* ``current_listings_stream``: latest message per listing key, upserted into
  a table partitioned by a hash bucket of the key; withdrawals are kept as
  tombstones so an older copy arriving later cannot revive a listing.
* ``daily_model_counts_stream``: on-time messages cleaned and merged per day
  as above, then the counts of the days a batch touched are rewritten.
  Messages later than the allowed lateness are dropped before any state is
  touched, so only days inside the lateness horizon are ever rewritten.

Upserts go through ``upsert_partitions``: the rows stored in the partitions a
micro-batch touches are merged with the batch by the query's merge rule, and
only those partitions are replaced (dynamic partition overwrite).  The merge
rules are idempotent, so a micro-batch replayed after a failure changes
nothing.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from pricelens.operators import feed as feed_ops

FEED_SCHEMA = "msg_offset bigint, feed_partition int, received_at timestamp_ntz, msg_key string, payload string"
KEY_BUCKETS = 64


def read_feed_stream(spark: SparkSession, path: str, glob: str = "*.parquet", max_files: int | None = None) -> DataFrame:
    """Feed messages landed as Parquet at ``path``, a folder of files or one file, read as a stream."""
    reader = spark.readStream.schema(FEED_SCHEMA).option("pathGlobFilter", glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", max_files)
    # as a pattern, since Spark takes the plain path of a stream for a folder
    parent, _, name = path.rstrip("/").rpartition("/")
    return reader.parquet(f"{parent}/{{{name}}}")


def _read_or_none(spark: SparkSession, path: str) -> DataFrame | None:
    try:
        return spark.read.parquet(path)
    except AnalysisException:
        return None


def upsert_partitions(
    batch_rows: DataFrame,
    table_path: str,
    partition_col: str,
    merge: Callable[[DataFrame], DataFrame],
    scratch_path: str,
) -> DataFrame:
    """Merge ``batch_rows`` into the table, rewriting only the partitions they touch.

    Returns all rows of these partitions.
    """
    spark = batch_rows.sparkSession
    stored = _read_or_none(spark, table_path)
    candidates = batch_rows
    if stored is not None:
        touched = batch_rows.select(partition_col).distinct()
        candidates = stored.join(touched, partition_col, "left_semi").select(*batch_rows.columns).unionByName(batch_rows)
    merge(candidates).write.mode("overwrite").parquet(scratch_path)
    merged = spark.read.parquet(scratch_path)
    replace_partitions(merged, table_path, partition_col)
    return merged


def replace_partitions(rows: DataFrame, table_path: str, partition_col: str) -> None:
    """Write ``rows`` in place of the partitions they belong to, each in few files."""
    (
        rows.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_path)
    )


def start(stream: DataFrame, handler, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def new_messages(batch: DataFrame, batch_id: int, stored_paths: tuple[str, ...]) -> DataFrame:
    """Messages of the batch that earlier batches have not stored, each once, however old.

    Only stored rows within the batch's range of offsets are read.
    """
    keys = ["feed_partition", "msg_offset"]
    fresh = batch.dropDuplicates(keys)
    low, high = batch.agg(F.min("msg_offset"), F.max("msg_offset")).first()
    for path in stored_paths:
        stored = _read_or_none(batch.sparkSession, path)
        if stored is not None and low is not None:
            earlier = stored.where(F.col("msg_offset").between(low, high) & (F.col("batch_id") < batch_id))
            fresh = fresh.join(earlier.select(*keys), keys, "left_anti")
    return fresh


def append_batch(df: DataFrame, path: str, batch_id: int) -> None:
    # one partition per micro-batch: a replayed batch overwrites its own output
    (
        df.withColumn("batch_id", F.lit(batch_id))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("batch_id")
        .parquet(path)
    )


def stage_feed_stream(
    stream: DataFrame, staging_path: str, quarantine_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append parsed messages to staging and non-object payloads to quarantine."""

    def handle(batch: DataFrame, batch_id: int) -> None:
        present = new_messages(batch.where(F.col("payload").isNotNull()), batch_id, (staging_path, quarantine_path))
        good = present.where(feed_ops.is_json_object(F.col("payload")))
        append_batch(good.select(*feed_ops.MESSAGE_COLUMNS, *feed_ops.parsed_fields(F.col("payload"))), staging_path, batch_id)
        bad = present.where(~feed_ops.is_json_object(F.col("payload")))
        append_batch(bad.withColumn("reason", F.lit("not_json")), quarantine_path, batch_id)

    return start(stream, handle, checkpoint, available_now)


def _staged(batch: DataFrame) -> DataFrame:
    good = batch.where(F.col("payload").isNotNull() & feed_ops.is_json_object(F.col("payload")))
    return good.select(*feed_ops.MESSAGE_COLUMNS, *feed_ops.parsed_fields(F.col("payload")))


def clean_feed_stream(stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Upsert valid feed rows per (url, scrape day) into a day-partitioned table."""
    scratch = checkpoint.rstrip("/") + "_merge"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = feed_ops.valid_feed_rows(_staged(batch))
        upsert_partitions(rows, table_path, "parsing_date", feed_ops.latest_per_url_day, f"{scratch}/{batch_id}")

    return start(stream, handle, checkpoint, available_now)


def current_listings_stream(
    stream: DataFrame, table_path: str, checkpoint: str, available_now: bool = True, buckets: int = KEY_BUCKETS
) -> StreamingQuery:
    """Upsert the latest message per msg_key (tombstones kept) into a bucketed table.

    ``buckets`` sets how many partitions the state table is split into; size
    it so that one partition is a fair unit of rewrite for a micro-batch.
    """
    scratch = checkpoint.rstrip("/") + "_merge"

    def merge(rows: DataFrame) -> DataFrame:
        latest = feed_ops.latest_by_key(rows)
        return latest.withColumn("key_bucket", F.pmod(F.xxhash64("msg_key"), F.lit(buckets)))

    def handle(batch: DataFrame, batch_id: int) -> None:
        kept = batch.where(F.col("payload").isNull() | feed_ops.is_json_object(F.col("payload")))
        rows = kept.select("msg_key", "feed_partition", "msg_offset", "received_at", "payload").withColumn(
            "key_bucket", F.pmod(F.xxhash64("msg_key"), F.lit(buckets))
        )
        upsert_partitions(rows, table_path, "key_bucket", lambda r: merge(r.drop("key_bucket")), f"{scratch}/{batch_id}")

    return start(stream, handle, checkpoint, available_now)


def daily_model_counts_stream(
    stream: DataFrame, state_path: str, counts_path: str, checkpoint: str, lateness_days: int = 2, available_now: bool = True
) -> StreamingQuery:
    """Keep per-day counts and mean price per model for on-time messages."""
    scratch = checkpoint.rstrip("/") + "_merge"

    def handle(batch: DataFrame, batch_id: int) -> None:
        rows = feed_ops.valid_feed_rows(feed_ops.on_time(_staged(batch), lateness_days))
        days = upsert_partitions(rows, state_path, "parsing_date", feed_ops.latest_per_url_day, f"{scratch}/{batch_id}")
        replace_partitions(feed_ops.model_counts(days), counts_path, "parsing_date")

    return start(stream, handle, checkpoint, available_now)


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """The columns of ``schema`` of a stored stream table; no rows if no message has come yet."""
    stored = _read_or_none(spark, path)
    return spark.createDataFrame([], schema) if stored is None else stored.select(*schema.names)
