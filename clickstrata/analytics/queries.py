"""Named report queries that run against a directory of input tables."""

from pyspark.sql import DataFrame, SparkSession

from clickstrata.analytics import (
    audits,
    cross_selling,
    drift,
    funnels,
    journeys,
    products,
    quality,
    sales,
    sessions,
    sketches,
    timings,
    traffic,
    users,
)
from clickstrata.operators import cleaning
from clickstrata.operators.sessions import Sessionizer
from clickstrata.schema import EVENT_COLUMNS
from clickstrata.sources.history import cast_timings
from clickstrata.sources.scratch import scratch_folder
from clickstrata.sources.tables import load


def _load_raw(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "raw_events")


def _load_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "silver_events")


def _load_timings(spark: SparkSession, data_dir: str) -> DataFrame:
    return cast_timings(load(spark, data_dir, "step_timings"))


def event_typing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Raw events cast to their column types, with the number of cast failures per event."""
    return cleaning.cast_events_with_error_count(_load_raw(spark, data_dir))


def price_null_policy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Late-arriving events after applying the null price policy: keep, drop or fill."""
    return quality.price_policy_effect(load(spark, data_dir, "late_events"))


def duplicate_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duplicate events in the raw export, ignoring formatting differences."""
    return quality.duplicates(_load_raw(spark, data_dir))


def layer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily row count reconciliation between the raw and silver layers."""
    return quality.reconciliation(_load_raw(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Missing values, cast failures, cardinality and most frequent value of each raw column."""
    return quality.column_profile(_load_raw(spark, data_dir))


def export_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-column distribution drift of the raw export relative to silver."""
    return drift.export_drift(_load_raw(spark, data_dir), _load_silver(spark, data_dir))


def quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of each data quality rule in silver."""
    return quality.report(_load_silver(spark, data_dir))


def product_funnel_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products whose counts violate purchases <= carts <= views."""
    return quality.funnel_violations(_load_silver(spark, data_dir))


def message_delay_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Arrival delays and malformed messages on the message bus, by hour."""
    return quality.message_delays(load(spark, data_dir, "bus_messages"))


def silver_session_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Events whose stored session doesn't match the 30-minute inactivity rule, by day."""
    return audits.session_audit(_load_silver(spark, data_dir))


def price_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prices that differ from the product median by a factor of ten, with their revenue impact."""
    return audits.price_outliers(_load_silver(spark, data_dir))


def brand_spellings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Brand spelling variants, with the canonical spelling and each variant's revenue."""
    return audits.brand_spellings(_load_silver(spark, data_dir))


def funnel_without_crawlers(spark: SparkSession, data_dir: str) -> DataFrame:
    """The gold funnel, excluding crawler accounts."""
    return funnels.funnel(users.exclude_crawlers(_load_silver(spark, data_dir)))


def funnel_step_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overall conversion rates between views, carts and purchases."""
    return funnels.step_rates(_load_silver(spark, data_dir))


def daily_category_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The funnel by day and category, with subtotals."""
    return funnels.by_day_and_category(_load_silver(spark, data_dir))


def ordered_session_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions that viewed, carted and bought each product in that order."""
    return funnels.in_order_by_product(_load_silver(spark, data_dir))


def top_brands(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five brands with the highest revenue."""
    return sales.top_by_revenue(_load_silver(spark, data_dir), "brand")


def top_products_per_category(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products with the highest revenue in each category."""
    return sales.top_products_per_category(_load_silver(spark, data_dir))


def sliding_sales_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """The streaming job's sliding-window sales, backfilled from historical events."""
    return sales.sliding_sales(_load_silver(spark, data_dir))


def daily_sales_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily sales with rolling seven-day and cumulative totals."""
    return sales.daily_trend(_load_silver(spark, data_dir))


def category_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views, sales and distinct users at every level of the category hierarchy."""
    return sales.category_rollup(_load_silver(spark, data_dir))


def weekly_brand_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's share of a department's purchases, week over week."""
    return sales.weekly_brand_share(_load_silver(spark, data_dir))


def product_abc_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ranked products in ABC classes that account for 80, 15 and 5 percent of revenue."""
    return sales.abc_classes(_load_silver(spark, data_dir))


def peak_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five busiest hours of the day."""
    return traffic.peak_hours(_load_silver(spark, data_dir))


def hourly_traffic_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct users per hour compared with the baseline, with outages and spikes flagged."""
    return traffic.hourly_anomalies(_load_silver(spark, data_dir))


def concurrent_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Open sessions per minute."""
    return traffic.concurrent_sessions(_load_silver(spark, data_dir))


def latest_product_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """The current state of each product, taken from its latest event."""
    return products.latest_state(_load_silver(spark, data_dir))


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each product's prices with their validity periods."""
    return products.price_history(_load_silver(spark, data_dir))


def trending_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty products with the largest increase in viewers each week."""
    return products.trending(_load_silver(spark, data_dir))


def products_viewed_next(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten products most often viewed right after each product."""
    return products.viewed_next(_load_silver(spark, data_dir))


def products_bought_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Product pairs bought in the same basket, with confidence and lift."""
    return cross_selling.bought_together(_load_silver(spark, data_dir))


def viewed_then_bought(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five products most often bought instead of each viewed product."""
    return cross_selling.viewed_then_bought(_load_silver(spark, data_dir))


def sessionize_raw_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessions in the raw export, split at inactivity gaps longer than 30 minutes."""
    return Sessionizer().spans(cleaning.cast_events(_load_raw(spark, data_dir)))


def session_gap_sensitivity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session count and duration in the raw export for inactivity gaps of 5 to 120 minutes."""
    return sessions.gap_sensitivity(cleaning.cast_events(_load_raw(spark, data_dir)))


def session_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Duration, event counts, revenue, and entry and exit products of each session."""
    return sessions.summary(_load_silver(spark, data_dir))


def daily_session_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Session count, bounce rate, conversion rate and session duration per day."""
    return sessions.daily_metrics(_load_silver(spark, data_dir))


def top_session_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 100 most common session paths through view, cart and purchase."""
    return sessions.top_paths(_load_silver(spark, data_dir))


def source_session_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-user comparison of source session IDs with the computed sessions."""
    return sessions.source_agreement(_load_silver(spark, data_dir))


def cart_abandonment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Products left in a cart, and whether the user bought them within a week."""
    return journeys.cart_abandonment(_load_silver(spark, data_dir))


def time_to_purchase(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elapsed time and number of views before a user's first purchase of a product."""
    return journeys.time_to_purchase(_load_silver(spark, data_dir))


def purchase_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """First-touch, last-touch and linear attribution of purchases to entry categories."""
    return journeys.purchase_attribution(_load_silver(spark, data_dir))


def user_rfm_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recency, frequency and monetary (RFM) scores for each buyer."""
    return users.rfm_scores(_load_silver(spark, data_dir))


def weekly_retention_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retention, purchases and revenue for user cohorts defined by first active week."""
    return users.retention_cohorts(_load_silver(spark, data_dir))


def rolling_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact daily, weekly and monthly active users for every day."""
    return users.rolling_active(_load_silver(spark, data_dir))


def repeat_purchase_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repeat buyers and days between purchases for each category."""
    return users.repeat_purchases(_load_silver(spark, data_dir))


def crawler_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Likely crawlers: highly active accounts with no purchases."""
    return users.crawlers(_load_silver(spark, data_dir))


def user_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """A deterministic 10% sample of users, with all their events."""
    return users.sample(_load_silver(spark, data_dir)).select(
        *EVENT_COLUMNS, "session_id"
    )


def step_time_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each step's share of total duration in the latest run of each job and label."""
    return timings.step_shares(_load_timings(spark, data_dir))


def timing_regressions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each step's latest duration compared with the median of its earlier runs."""
    return timings.regressions(_load_timings(spark, data_dir))


def approx_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Event counts per type, with estimated distinct users and sessions."""
    return sketches.funnel(_load_silver(spark, data_dir))


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated price quantiles by category and event type."""
    return sketches.price_quantiles(_load_silver(spark, data_dir))


def approx_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Users, products and brands that account for at least 1% of rows in the raw export."""
    return sketches.heavy_hitters(_load_raw(spark, data_dir))


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated number of users shared by each pair of departments."""
    return sketches.audience_overlap(_load_silver(spark, data_dir))


def approx_weekly_reach(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each brand's weekly reach, computed only from stored daily sketches."""
    path = scratch_folder(spark, "daily-audiences")
    sketches.write_daily_user_sketches(_load_silver(spark, data_dir), path)
    return sketches.weekly_reach(spark.read.parquet(path))
