"""Jobs over a data folder: each takes ``(spark, source_dir)`` and returns a DataFrame.

``source_dir`` holds the landed tables as ``<name>.parquet`` (``raw_listings``,
``listing_feed``, ``tracked_searches``, ``task_runs``).  Each job reads them and
runs the library's operators with their default parameters; the cleaned
layer is derived from ``raw_listings`` with the default bounds and the drop
error mode.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from pricelens.operators import (
    approx,
    canonical,
    cleaning,
    clipping,
    comparables,
    feed,
    history,
    market_index,
    marts,
    models,
    price_cuts,
    profiles,
    relisting,
    reports,
    revisions,
    runs,
    searches,
    staging,
    trends,
)
from pricelens.plans import refresh
from pricelens.session import checkpoint_dir, materialize, stored
from pricelens.sources import tables
from pricelens.streaming import alerts
from pricelens.streaming import feed as feed_streams


def _raw(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.raw_listings(spark, source_dir)


def _cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows without ids, for jobs that read them once."""
    return cleaning.cleaned_rows(_raw(spark, source_dir))


def _stored_cleaned(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cleaned rows stored once, for jobs whose plans read them in several branches.

    Spark does not share a shuffle between branches that prune different
    columns, so without storing, each branch would clean the raw rows again.
    """
    return stored(_cleaned(spark, source_dir))


def stage_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.stage_listings(_raw(spark, source_dir))


def staging_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.staging_profile(_raw(spark, source_dir), price_col="price")


def clean_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.clean_listings(_raw(spark, source_dir))


def cleaning_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.cleaning_profile(_cleaned(spark, source_dir))


def price_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.price_mart(_cleaned(spark, source_dir))


def price_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_ranking(cleaning.clean_listings(_raw(spark, source_dir)))


def price_ranking_full(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_ranking_full(_stored_cleaned(spark, source_dir))


def city_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.city_market(_cleaned(spark, source_dir))


def price_outliers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_outliers(cleaning.clean_listings(_raw(spark, source_dir)))


def seller_comparison(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.seller_comparison(_cleaned(spark, source_dir))


def run_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = _stored_cleaned(spark, source_dir)
    return marts.run_summary(cleaned, marts.price_mart(cleaned))


def mart_sample_row(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.mart_sample_row(marts.price_mart(_cleaned(spark, source_dir)))


def daily_price_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.daily_price_mart(_cleaned(spark, source_dir))


def duplicate_urls(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.duplicate_urls(_raw(spark, source_dir))


def width_violations(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.width_violations(_raw(spark, source_dir))


def malformed_values(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.malformed_values(_raw(spark, source_dir))


def rejected_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.rejected_listings(_raw(spark, source_dir))


def top_models(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_models(_cleaned(spark, source_dir))


def price_histogram(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_histogram(_cleaned(spark, source_dir))


def model_share_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.model_share_by_city(_cleaned(spark, source_dir))


def brand_share_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.brand_share_by_day(_cleaned(spark, source_dir))


def seller_mix_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.seller_mix_by_city(_cleaned(spark, source_dir))


def cheapest_per_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.cheapest_per_model(_stored_cleaned(spark, source_dir))


def price_percentile_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.price_percentile_by_model(_stored_cleaned(spark, source_dir))


def outliers_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.outliers_by_model(_stored_cleaned(spark, source_dir))


def iqr_outliers_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.iqr_outliers_by_model(_stored_cleaned(spark, source_dir))


def price_mart_by_city(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.grouped_price_stats(_cleaned(spark, source_dir), ["brand", "model", "city"])


def price_by_model_year(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.grouped_price_stats(_cleaned(spark, source_dir), ["brand", "model", "year"])


def _searches(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.tracked_searches(spark, source_dir)


def _feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return tables.listing_feed(spark, source_dir)


def mileage_band_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.mileage_band_prices(_cleaned(spark, source_dir))


def depreciation_curve(spark: SparkSession, source_dir: str) -> DataFrame:
    by_year = materialize(marts.grouped_price_stats(_cleaned(spark, source_dir), ["brand", "model", "year"]))
    return trends.depreciation_curve(by_year)


def weekly_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.weekly_price_index(_cleaned(spark, source_dir))


def mart_day_over_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.mart_day_over_day(marts.daily_price_mart(_cleaned(spark, source_dir)))


def dealer_premium_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return trends.dealer_premium_by_model(_cleaned(spark, source_dir))


def sigma_clipped_model_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    return clipping.sigma_clipped_model_prices(_cleaned(spark, source_dir))


def approx_median_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_median_by_model(_cleaned(spark, source_dir))


def approx_price_deciles(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_price_deciles(_cleaned(spark, source_dir))


def approx_distinct_listings_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return approx.approx_distinct_urls_by_day(_stored_cleaned(spark, source_dir))


def price_regression_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return models.price_regression_by_model(_cleaned(spark, source_dir))


def bargain_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    cleaned = _stored_cleaned(spark, source_dir)
    return models.bargain_listings(cleaned, models.price_regression_by_model(cleaned))


def fair_price_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Train, store and judge the price model; ``models.FairPriceModel.load`` reads it for later listings."""
    metrics, model = models.fair_price_evaluation(_stored_cleaned(spark, source_dir))
    model.save(f"{_fresh_folder(spark, 'layers')}/fair_price_model")
    return metrics


def current_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.current_listings(_cleaned(spark, source_dir))


def listing_price_history(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.listing_price_history(_cleaned(spark, source_dir))


def price_drops(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.price_drops(_cleaned(spark, source_dir))


def days_on_market(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.days_on_market(_stored_cleaned(spark, source_dir))


def new_and_delisted_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.new_and_delisted_by_day(_stored_cleaned(spark, source_dir))


def relisted_cars(spark: SparkSession, source_dir: str) -> DataFrame:
    return relisting.relisted_cars(_stored_cleaned(spark, source_dir))


def listing_merge_log(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = _raw(spark, source_dir)
    per_file = cleaning.cleaned_rows(raw, within=["source_file", "landed_at"])
    return history.listing_merge_log(per_file, files=raw)


def exact_duplicate_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.exact_duplicate_rows(_raw(spark, source_dir))


def conflicting_snapshots(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.conflicting_snapshots(_raw(spark, source_dir))


def late_arrivals(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.late_arrivals(_raw(spark, source_dir))


def raw_value_formats(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.raw_value_formats(_raw(spark, source_dir))


def raw_completeness_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.raw_completeness_profile(_raw(spark, source_dir))


def file_load_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.file_load_profile(_raw(spark, source_dir))


def city_spelling_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.city_spelling_variants(_raw(spark, source_dir))


def title_anomalies(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.title_anomalies(_raw(spark, source_dir))


def url_variants(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.url_variants(_raw(spark, source_dir))


def missed_refresh_dates(spark: SparkSession, source_dir: str) -> DataFrame:
    days = runs.landing_days(_raw(spark, source_dir))
    return runs.missed_refresh_dates(days, tables.task_runs(spark, source_dir))


def refresh_reliability(spark: SparkSession, source_dir: str) -> DataFrame:
    return runs.refresh_reliability(tables.task_runs(spark, source_dir))


def backfill_missed_days(spark: SparkSession, source_dir: str) -> DataFrame:
    days = runs.landing_days(_raw(spark, source_dir))
    missed = runs.missed_refresh_dates(days, tables.task_runs(spark, source_dir))
    target = _fresh_folder(spark, "layers")
    return refresh.backfill_days(_cleaned(spark, source_dir), missed, target)


def search_coverage(spark: SparkSession, source_dir: str) -> DataFrame:
    return searches.search_coverage(_stored_cleaned(spark, source_dir), _searches(spark, source_dir))


def tracked_search_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return searches.tracked_search_mart(_cleaned(spark, source_dir), _searches(spark, source_dir))


def stage_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.stage_feed(_feed(spark, source_dir))


def clean_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.clean_feed(feed.stage_feed(_feed(spark, source_dir)))


def feed_current_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.current_by_key(_feed(spark, source_dir))


def feed_daily_model_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.daily_model_counts(feed.stage_feed(_feed(spark, source_dir)))


def feed_late_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.late_messages(feed.stage_feed(_feed(spark, source_dir)))


def feed_bad_messages(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.bad_messages(_feed(spark, source_dir)).drop("payload")


def feed_replay_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.replay_duplicates(_feed(spark, source_dir))


def feed_partition_lag(spark: SparkSession, source_dir: str) -> DataFrame:
    return feed.partition_lag(_feed(spark, source_dir))


def feed_vs_scrape_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    feed_rows = feed.clean_feed(feed.stage_feed(_feed(spark, source_dir)))
    return feed.reconcile_with_scrape(feed_rows, _cleaned(spark, source_dir))


# --- jobs that store layers or run streams ------------------------------------------------------
# They write under the session's SQL warehouse (layers) or checkpoint folder
# (stream state), each run in a fresh sub-folder, and return what they stored.


def _fresh_folder(spark: SparkSession, kind: str) -> str:
    import uuid

    if kind == "layers":
        base = spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/pricelens_layers"
    else:
        base = checkpoint_dir(spark).rstrip("/") + "/streams"
    return f"{base}/{uuid.uuid4().hex}"


def daily_refresh(spark: SparkSession, source_dir: str) -> DataFrame:
    raw = tables.raw_listings(spark, source_dir, parallel=False)
    return refresh.daily_refresh(spark, raw, _fresh_folder(spark, "layers"))


def incremental_file_load(spark: SparkSession, source_dir: str) -> DataFrame:
    return staging.incremental_file_load(_raw(spark, source_dir))


def stream_stage_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _fresh_folder(spark, "streams")
    stream = feed_streams.read_feed_stream(spark, f"{source_dir}/listing_feed.parquet")
    feed_streams.stage_feed_stream(stream, f"{base}/staging", f"{base}/quarantine", f"{base}/checkpoint").awaitTermination()
    return feed_streams.read_stored(spark, f"{base}/staging", stage_feed(spark, source_dir).schema)


def stream_clean_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _fresh_folder(spark, "streams")
    stream = feed_streams.read_feed_stream(spark, f"{source_dir}/listing_feed.parquet")
    feed_streams.clean_feed_stream(stream, f"{base}/clean", f"{base}/checkpoint").awaitTermination()
    return feed_streams.read_stored(spark, f"{base}/clean", clean_feed(spark, source_dir).schema)


def stream_current_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _fresh_folder(spark, "streams")
    stream = feed_streams.read_feed_stream(spark, f"{source_dir}/listing_feed.parquet")
    feed_streams.current_listings_stream(stream, f"{base}/current", f"{base}/checkpoint").awaitTermination()
    latest = feed.latest_by_key(_feed(spark, source_dir)).schema
    return feed.live_listings(feed_streams.read_stored(spark, f"{base}/current", latest))


def stream_daily_model_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    base = _fresh_folder(spark, "streams")
    stream = feed_streams.read_feed_stream(spark, f"{source_dir}/listing_feed.parquet")
    feed_streams.daily_model_counts_stream(stream, f"{base}/state", f"{base}/counts", f"{base}/checkpoint").awaitTermination()
    return feed_streams.read_stored(spark, f"{base}/counts", feed_daily_model_counts(spark, source_dir).schema)


def stream_search_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """New offers and price cuts in the feed, for each search that follows them."""
    base = _fresh_folder(spark, "streams")
    stream = feed_streams.read_feed_stream(spark, f"{source_dir}/listing_feed.parquet")
    alerts.search_alerts_stream(stream, _searches(spark, source_dir), f"{base}/alerts", f"{base}/checkpoint").awaitTermination()
    return feed_streams.read_stored(spark, f"{base}/alerts", alerts.search_alerts(_feed(spark, source_dir), _searches(spark, source_dir)).schema)


def canonical_brand_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return canonical.canonical_titles(_raw(spark, source_dir))


def canonical_price_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    return canonical.canonical_price_mart(_cleaned(spark, source_dir), _raw(spark, source_dir))


def relisting_price_change(spark: SparkSession, source_dir: str) -> DataFrame:
    return relisting.relisting_price_change(_stored_cleaned(spark, source_dir))


def listing_quality_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    return cleaning.listing_quality_flags(_raw(spark, source_dir))


def days_on_market_by_model(spark: SparkSession, source_dir: str) -> DataFrame:
    return history.days_on_market_by_model(_stored_cleaned(spark, source_dir))


def comparable_listings(spark: SparkSession, source_dir: str) -> DataFrame:
    return comparables.comparable_listings(history.current_listings(_cleaned(spark, source_dir)))


def mix_adjusted_price_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return market_index.mix_adjusted_price_index(_cleaned(spark, source_dir))


def price_cut_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return price_cuts.price_cut_effect(_stored_cleaned(spark, source_dir))


def mart_revisions(spark: SparkSession, source_dir: str) -> DataFrame:
    return revisions.mart_revisions(_raw(spark, source_dir))
