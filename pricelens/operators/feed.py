"""The keyed listing feed: parsing, quarantine and feed-level reports.

A message is ``(feed_partition, msg_offset, received_at, msg_key, payload)``;
copies delivered again after a consumer restart repeat the whole row.  A
payload is a JSON object of the nine listing fields, NULL for a withdrawal,
or (rarely) cut-off text.  Values arrive as JSON strings or numbers; a number
is kept as the text it was written with, which is why numbers are quoted before
the payload is parsed (the parser would turn ``10000000.0`` into ``1.0E7``).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricelens.functions.numeric import money_mean
from pricelens.functions.parse import date_value
from pricelens.operators.cleaning import annotate
from pricelens.schemas import LISTING_FIELDS

MESSAGE_COLUMNS = ("feed_partition", "msg_offset", "received_at", "msg_key")
_STRING_FIELDS = ", ".join(f"{c} string" for c in LISTING_FIELDS)
_STRING_OR_NUMBER = r'("[^"\\]*+(?:\\.[^"\\]*+)*+")|(-?[0-9][0-9.eE+-]*+)'


def distinct_messages(feed: DataFrame) -> DataFrame:
    """One row per (feed_partition, msg_offset); redelivered copies are identical."""
    return feed.dropDuplicates(["feed_partition", "msg_offset"])


def is_json_object(payload: Column) -> Column:
    """Whether the payload is one JSON object and nothing else.

    The parser ignores text behind a value.  Only a single value is valid both
    as the element of an array and as the field of an object.
    """
    element = F.try_parse_json(F.concat(F.lit("["), payload, F.lit("]")))
    field = F.try_parse_json(F.concat(F.lit('{"value":'), payload, F.lit("}")))
    return element.isNotNull() & field.isNotNull() & payload.rlike(r"^\s*\{")


def quoted_numbers(payload: Column) -> Column:
    """The JSON text with every number turned into a string of the characters it was written with."""
    marked = F.regexp_replace(payload, _STRING_OR_NUMBER, "$1\x01$2\x01")  # valid JSON holds no raw \x01
    return F.replace(F.replace(marked, F.lit("\x01\x01"), F.lit("")), F.lit("\x01"), F.lit('"'))


def parsed_fields(payload: Column) -> list[Column]:
    """The listing fields at the payload's top level, as text.

    The object is unpacked as a row of its own, so each payload is parsed once.  Taken
    one by one, every field, and every later filter on one, would parse it again.
    """
    return [F.inline(F.array(F.from_json(quoted_numbers(payload), _STRING_FIELDS)))]


def stage_feed(feed: DataFrame) -> DataFrame:
    """Messages with a JSON-object payload, once each, with the nine fields as text."""
    msgs = distinct_messages(feed).where(F.col("payload").isNotNull() & is_json_object(F.col("payload")))
    return msgs.select(*MESSAGE_COLUMNS, *parsed_fields(F.col("payload")))


def bad_messages(feed: DataFrame) -> DataFrame:
    """Non-NULL payloads that are not JSON objects or lack a listing field."""
    msgs = distinct_messages(feed).where(F.col("payload").isNotNull())
    variant = F.try_parse_json("payload")
    missing = F.lit(False)
    for c in LISTING_FIELDS:
        missing = missing | F.try_variant_get(variant, f"$.{c}", "variant").isNull()
    reason = F.when(~is_json_object(F.col("payload")), "not_json").when(missing, "missing_field")
    return msgs.select("feed_partition", "msg_offset", "msg_key", reason.alias("reason"), "payload").where(
        F.col("reason").isNotNull()
    )


def replay_duplicates(feed: DataFrame) -> DataFrame:
    """Messages delivered two or more times, with their copy count."""
    return (
        feed.groupBy("feed_partition", "msg_offset")
        .agg(F.count(F.lit(1)).alias("copies"))
        .where(F.col("copies") > 1)
    )


def partition_lag(feed: DataFrame) -> DataFrame:
    """Per feed partition: messages, offset range, missing offsets, arrival span."""
    per = feed.groupBy("feed_partition").agg(
        F.count_distinct("msg_offset").alias("messages"),
        F.min("msg_offset").alias("min_offset"),
        F.max("msg_offset").alias("max_offset"),
        F.min("received_at").alias("first_received"),
        F.max("received_at").alias("last_received"),
    )
    return per.select(
        "feed_partition",
        "messages",
        "min_offset",
        "max_offset",
        (F.col("max_offset") - F.col("min_offset") + 1 - F.col("messages")).alias("missing_offsets"),
        "first_received",
        "last_received",
    )


def _scrape_day(staged: DataFrame) -> Column:
    return date_value(F.col("parsing_date"))


def hours_after(day: Column, ts: Column) -> Column:
    """Hours from 00:00 of ``day`` to ``ts`` (time-zone free), as a double."""
    micros = F.timestamp_diff("MICROSECOND", day.cast("timestamp_ntz"), ts)
    return micros.cast("double") / F.lit(3_600_000_000.0)


def late_messages(staged: DataFrame, min_days: int = 1) -> DataFrame:
    """Messages that arrived ``min_days`` or more after the day they describe."""
    day = _scrape_day(staged)
    rows = staged.select(*MESSAGE_COLUMNS, day.alias("_day")).where(F.col("_day").isNotNull())
    due = F.date_add("_day", min_days).cast("timestamp_ntz")
    return rows.where(F.col("received_at") >= due).select(
        "feed_partition",
        "msg_offset",
        "msg_key",
        F.col("_day").alias("parsing_date"),
        "received_at",
        hours_after(F.col("_day"), F.col("received_at")).alias("lag_hours"),
    )


FEED_CLEAN_COLUMNS = (
    "parsing_date",
    "url",
    "title",
    "brand",
    "model",
    "year",
    "price_rub",
    "mileage_km",
    "city",
    "seller_type",
    "received_at",
)


def valid_feed_rows(staged: DataFrame) -> DataFrame:
    """Staged messages that pass the batch cleaning rules, as cleaned columns plus message ids."""
    valid = annotate(staged).where(F.col("_reason").isNull())
    return valid.select(
        "feed_partition",
        "msg_offset",
        F.col("_date").alias("parsing_date"),
        "url",
        "title",
        "brand",
        "model",
        F.col("_year").alias("year"),
        F.col("_price").alias("price_rub"),
        F.col("_mileage").alias("mileage_km"),
        "city",
        "seller_type",
        "received_at",
    )


def latest_per_url_day(rows: DataFrame) -> DataFrame:
    """Of rows sharing a non-NULL url and day, the latest received (then larger offset).

    Rows with a NULL url all survive, once per message.  Applying it again to
    its own output, or to output plus new rows, gives the same winners, so it
    also serves as the merge rule of incremental upserts.
    """
    order = F.struct(F.col("received_at"), F.col("msg_offset"), F.col("feed_partition"))
    row = F.struct(order.alias("_o"), *[F.col(c) for c in rows.columns])
    solo = F.when(F.col("url").isNull(), F.struct("feed_partition", "msg_offset"))
    latest = rows.groupBy("url", F.col("parsing_date").alias("_d"), solo.alias("_k")).agg(F.max(row).alias("_r"))
    return latest.select(*[F.col(f"_r.{c}").alias(c) for c in rows.columns])


def clean_feed(staged: DataFrame) -> DataFrame:
    """Valid feed rows by the batch rules; the latest message wins per (url, date).

    Ties in arrival go to the larger offset; rows with a NULL url all survive.
    """
    return latest_per_url_day(valid_feed_rows(staged)).select(*FEED_CLEAN_COLUMNS)


def latest_by_key(messages: DataFrame) -> DataFrame:
    """Latest message (largest offset) per msg_key, withdrawals included as NULL payloads."""
    latest = messages.groupBy("msg_key").agg(
        F.max(F.struct("msg_offset", "feed_partition", "received_at", "payload")).alias("_m")
    )
    return latest.select(
        "msg_key",
        F.col("_m.feed_partition").alias("feed_partition"),
        F.col("_m.msg_offset").alias("msg_offset"),
        F.col("_m.received_at").alias("received_at"),
        F.col("_m.payload").alias("payload"),
    )


def live_listings(latest: DataFrame) -> DataFrame:
    """Keys whose latest message is not a withdrawal, with the nine fields parsed."""
    live = latest.where(F.col("payload").isNotNull())
    return live.select("msg_key", "feed_partition", "msg_offset", "received_at", *parsed_fields(F.col("payload")))


def current_by_key(feed: DataFrame) -> DataFrame:
    """Latest state per msg_key; a NULL payload as latest message removes the key."""
    msgs = distinct_messages(feed)
    kept = msgs.where(F.col("payload").isNull() | is_json_object(F.col("payload")))
    return live_listings(latest_by_key(kept))


def on_time(staged: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Messages that arrive before 00:00 of their scrape day plus ``lateness_days + 1`` days."""
    day = _scrape_day(staged)
    deadline = F.date_add(day, lateness_days + 1).cast("timestamp_ntz")
    return staged.where(day.isNotNull() & (F.col("received_at") < deadline))


def model_counts(rows: DataFrame) -> DataFrame:
    """Rows and exact mean price per (parsing_date, brand, model) of cleaned feed rows."""
    per = rows.groupBy("parsing_date", "brand", "model").agg(
        F.count(F.lit(1)).alias("listings_count"), F.sum("price_rub").alias("_s")
    )
    return per.select(
        "parsing_date", "brand", "model", "listings_count", money_mean(F.col("_s"), F.col("listings_count")).alias("avg_price")
    )


def daily_model_counts(staged: DataFrame, lateness_days: int = 2) -> DataFrame:
    """Feed listings and mean price per scrape day and model, late messages dropped."""
    return model_counts(clean_feed(on_time(staged, lateness_days)))


def reconcile_with_scrape(feed_clean: DataFrame, cleaned: DataFrame) -> DataFrame:
    """(url, day) pairs where the feed's price differs from the scraped price."""
    f = feed_clean.where(F.col("url").isNotNull()).select("url", "parsing_date", F.col("price_rub").alias("feed_price"))
    s = cleaned.where(F.col("url").isNotNull()).select("url", "parsing_date", F.col("price_rub").alias("scrape_price"))
    pairs = f.join(s, ["url", "parsing_date"])
    return pairs.where(F.col("feed_price") != F.col("scrape_price")).select(
        "url", "parsing_date", "feed_price", "scrape_price", (F.col("feed_price") - F.col("scrape_price")).alias("diff")
    )
