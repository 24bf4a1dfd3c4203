"""Alerts to users who follow a search, raised as feed messages arrive.

The last offer of every listing is stored beside the stream's checkpoint.  A micro-batch
reads what the batch before it stored and writes to another folder, and its alerts go to a
partition of their own, so a batch that runs again after a stop gives and replaces the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from pricelens.operators import feed, searches
from pricelens.operators.cleaning import annotate
from pricelens.streaming.feed import append_batch, start

ALERTS = (
    "search_id bigint, feed_partition int, msg_offset bigint, msg_key string, received_at timestamp_ntz, "
    "kind string, price_rub decimal(12,2), old_price decimal(12,2)"
)
LAST_OFFERS = "feed_partition int, msg_key string, msg_offset bigint, price_rub decimal(12,2)"


def offers(messages: DataFrame) -> DataFrame:
    """Messages with a valid listing, and withdrawals, which have no price."""
    withdrawn = F.col("payload").isNull()
    usable = messages.where(withdrawn | feed.is_json_object(F.col("payload")))
    parsed = annotate(usable.select(*feed.MESSAGE_COLUMNS, withdrawn.alias("withdrawn"), *feed.parsed_fields(F.col("payload"))))
    return parsed.where("withdrawn or _reason is null").select(
        *("feed_partition", "msg_offset", "msg_key", "received_at", "brand", "model"),
        F.col("_year").alias("year"),
        "city",
        F.when(~F.col("withdrawn"), F.col("_price")).alias("price_rub"),
    )


def _for_searches(news: DataFrame, tracked: DataFrame) -> DataFrame:
    names = [column.split()[0] for column in ALERTS.split(", ")]
    return searches.matches(news, tracked).select(*names)


def search_alerts(messages: DataFrame, tracked: DataFrame) -> DataFrame:
    """The alerts that a whole feed raises, as one batch: for backfills and checks."""
    key = Window.partitionBy("feed_partition", "msg_key").orderBy("msg_offset")
    rows = offers(feed.distinct_messages(messages)).withColumn("old_price", F.lag("price_rub").over(key)).where("price_rub is not null")
    kind = F.when(F.col("old_price").isNull(), "new").when(F.col("price_rub") < F.col("old_price"), "price_cut")
    return _for_searches(rows.withColumn("kind", kind).where("kind is not null"), tracked)


def compare_offers(news: DataFrame, last_offers: DataFrame) -> DataFrame:
    """New offers and price cuts (``kind``), and each listing's last offer (``last``).

    Messages no newer than the listing's last offer were seen before and count for nothing.
    """
    rows = news.withColumn("known", F.lit(False)).unionByName(last_offers.withColumn("known", F.lit(True)), allowMissingColumns=True)
    order = Window.partitionBy("feed_partition", "msg_key").orderBy(F.desc("known"), "msg_offset")
    offer = F.struct("msg_offset", "price_rub")
    rows = rows.select(
        "*",
        F.max(offer).over(order.rowsBetween(Window.unboundedPreceding, -1)).alias("before"),
        F.lead(F.lit(True)).over(order).isNull().alias("ends"),
    )
    fresh = ~F.col("known") & (F.col("before").isNull() | (F.col("msg_offset") > F.col("before.msg_offset")))
    old_price = F.col("before.price_rub")
    change = F.when(old_price.isNull(), "new").when(F.col("price_rub") < old_price, "price_cut")
    compared = rows.select(
        *news.columns,
        F.when(fresh & F.col("price_rub").isNotNull(), change).alias("kind"),
        old_price.alias("old_price"),
        F.when(F.col("ends"), F.greatest("before", offer)).alias("last"),
    )
    return compared.where("kind is not null or last is not null")


def search_alerts_stream(
    stream: DataFrame, tracked: DataFrame, alerts_path: str, checkpoint: str, available_now: bool = True
) -> StreamingQuery:
    """Append alerts for new offers and price cuts that active searches match.

    A listing is new when its key has no earlier valid offer since its last withdrawal.
    Offsets grow with arrival, so what comes again after a restart of the feed's reader has an
    offset that the stored offers have passed, and is left out.
    """
    compared_path = checkpoint.rstrip("/") + "_offers"

    def handle(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        if batch_id == 0:
            last_offers = spark.createDataFrame([], LAST_OFFERS)
        else:
            before = spark.read.parquet(f"{compared_path}/{(batch_id - 1) % 2}").where("last is not null")
            last_offers = before.select("feed_partition", "msg_key", "last.*")
        path = f"{compared_path}/{batch_id % 2}"
        compare_offers(offers(batch), last_offers).write.mode("overwrite").parquet(path)
        news = spark.read.parquet(path).where("kind is not null")
        append_batch(_for_searches(news, tracked), alerts_path, batch_id)

    return start(stream, handle, checkpoint, available_now)
