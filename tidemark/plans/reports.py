"""Report entry points over a folder of stored tables.

Each function takes a SparkSession and ``tables_dir`` (the folder holding
``<name>.parquet`` tables) and returns the report as a lazy DataFrame. Reports
that publish a stored table write it into a fresh warehouse folder under the
session's shared checkpoint folder and return it read back.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import baskets, tracking
from tidemark.operators import events as ev
from tidemark.operators.behaviour import features_before_events
from tidemark.operators.ingest import check_click_json
from tidemark.operators import features as feat
from tidemark.operators import graph, models
from tidemark.operators import quality
from tidemark.operators import reports as rep
from tidemark.plans.clock import resolve, to_day
from tidemark.plans.pipeline import open_warehouse, stored_tables
from tidemark.session import stored


def _facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_tables(spark, tables_dir).read("click_facts")


def _customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stored_tables(spark, tables_dir).read("customer_dim")


def _deduped(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per event id, always from the current fact."""
    return ev.dedup_events(_facts(spark, tables_dir))


def _sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ev.sessions_from_events(ev.session_events(_deduped(spark, tables_dir)))


# -- event base and activity ------------------------------------------------

def fact_event_dedup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per click event id, conflicting copies resolved by a fixed rule."""
    return _deduped(spark, tables_dir)


def daily_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active users and events per UTC day, with how many users are customers."""
    return rep.daily_active_users(_deduped(spark, tables_dir), _customers(spark, tables_dir))


def approx_daily_uniques(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct active users per day from HLL sketches."""
    return rep.approx_daily_uniques(_deduped(spark, tables_dir))


def new_vs_returning_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per day, active users split into first-time and returning."""
    return rep.new_vs_returning_daily(_deduped(spark, tables_dir))


def rolling_active_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """DAU, WAU, MAU and stickiness for every day of the event span."""
    return rep.rolling_active_users(_deduped(spark, tables_dir))


def hourly_traffic_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events and users by UTC weekday and hour, with the average per calendar day."""
    return rep.hourly_traffic_profile(_deduped(spark, tables_dir))


def daily_engagement_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Events, users and duration per day and event type, stored partitioned by day."""
    wh = open_warehouse(spark, tables_dir, "daily-engagement-summary")
    summary = rep.daily_engagement_summary(_deduped(spark, tables_dir))
    written = wh.replace("daily_engagement_summary", summary, partition_by=["event_date"])
    return written.select(*summary.columns)


def engagement_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Daily events, active customers and time spent per cleaned customer region."""
    return rep.engagement_by_region(_deduped(spark, tables_dir), _customers(spark, tables_dir))


def customers_by_region(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer counts per cleaned region, with rows that needed cleaning."""
    return rep.customers_by_region(_customers(spark, tables_dir))


def signup_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    """New customers per ISO week and cleaned region."""
    return rep.signup_trend(_customers(spark, tables_dir))


def signup_cohort_retention(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Share of each signup-month cohort active in each later month."""
    return rep.signup_cohort_retention(_customers(spark, tables_dir), _deduped(spark, tables_dir))


def customer_360(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer row with lifetime engagement totals."""
    deduped = _deduped(spark, tables_dir)
    sessions = ev.sessions_from_events(ev.session_events(deduped))
    return rep.customer_360(_customers(spark, tables_dir), deduped, sessions)


def engagement_rfm(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Recency, frequency and engagement-time quintile scores over 90 days."""
    wh = stored_tables(spark, tables_dir)
    day = to_day(as_of) if as_of is not None else resolve(wh)[0].date()
    return rep.engagement_rfm(_deduped(spark, tables_dir), day)


def crawler_detection(spark: SparkSession, tables_dir: str, min_events_per_hour: int = 30,
                      min_hours: int = 24) -> DataFrame:
    """Users with many busy hours: likely automated traffic."""
    return rep.crawler_detection(_deduped(spark, tables_dir), min_events_per_hour, min_hours)


def orphan_click_events(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Click users without a customer row, with their event counts and time span."""
    return rep.orphan_click_events(_facts(spark, tables_dir), _customers(spark, tables_dir))


# -- pages and search -------------------------------------------------------

def top_pages_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten most viewed pages per day, with viewers."""
    return rep.top_pages_daily(_deduped(spark, tables_dir))


def approx_top_pages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pages with at least 1% of all page views, with their view counts."""
    return rep.heavy_pages(_deduped(spark, tables_dir))


def page_dwell_time(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count, mean, lower median and maximum of event duration per page."""
    return rep.page_dwell_time(_deduped(spark, tables_dir))


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, p90 and p99 of event duration per event type."""
    return rep.duration_quantiles(_deduped(spark, tables_dir))


def product_views_by_category(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Product views, distinct products, top product and viewers per category."""
    return rep.product_views_by_category(_deduped(spark, tables_dir))


def products_viewed_together(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The ten products most often viewed by the same users on the same day, for every product."""
    deduped = _deduped(spark, tables_dir)
    return baskets.viewed_together(stored(baskets.daily_baskets(deduped, rep.crawler_detection(deduped)), "baskets"))


def search_terms_top(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The twenty most frequent search terms per month."""
    return rep.search_terms_top(_deduped(spark, tables_dir))


# -- sessions ---------------------------------------------------------------

def click_sessions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions of each user with a 30-minute inactivity gap."""
    return _sessions(spark, tables_dir)


def session_stats_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session count, mean and longest duration and events per session, per user."""
    return rep.session_stats_per_user(_sessions(spark, tables_dir))


def page_transitions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Counts of moves from one page to the next within sessions."""
    deduped = _deduped(spark, tables_dir).withColumn(
        "page", F.regexp_extract(F.col("page_url"), r"^[^?#]*", 0))
    deduped = deduped.withColumn("page", F.when(F.col("page_url").isNotNull(), F.col("page")))
    return rep.page_transitions(ev.session_events(deduped, carry=["page"]))


def cart_abandonment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions with a cart add but no later purchase, per day."""
    return rep.cart_abandonment(ev.session_events(_deduped(spark, tables_dir)))


def conversion_funnel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions reaching view, cart, checkout and purchase in order, per day."""
    return rep.conversion_funnel(ev.session_events(_deduped(spark, tables_dir)))


def utm_campaign_performance(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sessions, users, events and purchases per UTM source, medium and campaign."""
    return rep.utm_campaign_performance(_sessions(spark, tables_dir))


def campaign_attribution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First- and last-touch campaign of each buyer's first purchase."""
    deduped = _deduped(spark, tables_dir)
    sessions = ev.sessions_from_events(ev.session_events(deduped))
    return rep.campaign_attribution(deduped, sessions)


# -- load monitoring --------------------------------------------------------

def late_arrival_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Load delay distribution of click events per load day."""
    return rep.late_arrival_report(_facts(spark, tables_dir))


def freshness_check(spark: SparkSession, tables_dir: str, run_ts=None,
                    max_lag_hours: int = 36) -> DataFrame:
    """Latest event and load times and late rows of the fact, against a run time."""
    wh = stored_tables(spark, tables_dir)
    run, _ = resolve(wh, run_ts)
    return rep.freshness_check(wh.read("click_facts"), run, max_lag_hours)


def clickstream_dq_report(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Quality checks of the stored click fact, appended to dq_log."""
    wh = open_warehouse(spark, tables_dir, "clickstream-dq-report")
    run, _ = resolve(wh, run_ts)
    # Five report rows reach the driver, never the data.
    rows = quality.click_fact_checks(wh.read("click_facts"), wh.read("customer_dim")).collect()
    report = spark.createDataFrame(
        rows, "check_name string, status string, result_value bigint, message string")
    wh.append("dq_log", report.withColumn("run_time", F.lit(run)))
    return report


def customer_dim_dq_report(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Attribute checks of the customer dimension (e-mails, signup dates, regions), logged to dq_log."""
    wh = open_warehouse(spark, tables_dir, "customer-dim-dq-report")
    run, as_of = resolve(wh, run_ts)
    # Six report rows reach the driver, never the data.
    rows = quality.customer_dim_checks(wh.read("customer_dim"), as_of).collect()
    report = spark.createDataFrame(
        rows, "check_name string, status string, result_value bigint, message string")
    wh.append("dq_log", report.withColumn("run_time", F.lit(run)))
    return report


def dq_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Runs, failures, errors and last outcome per quality check."""
    return rep.dq_history_summary(stored_tables(spark, tables_dir).read("dq_log"))


def run_history_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Entries, errors, rows loaded and last success per load step."""
    return rep.run_history_summary(stored_tables(spark, tables_dir).read("run_log"))


# -- stored layouts ---------------------------------------------------------

def fact_partitioned_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The click fact rewritten partitioned by event date, sorted by event time."""
    wh = open_warehouse(spark, tables_dir, "fact-partitioned-write")
    facts = wh.read("click_facts").withColumn("event_date", F.to_date("event_time"))
    # Ranges of time, so that a busy day has several writers; the id splits rows without a time.
    laid_out = facts.repartitionByRange("event_date", "event_time", "event_id")
    return wh.replace("click_facts_by_day", laid_out, partition_by=["event_date"],
                      sort_by=["event_date", "event_time"])


def fact_archive_split(spark: SparkSession, tables_dir: str, cutoff=None) -> DataFrame:
    """Split the fact at a cutoff day into archive and current parts (both stored)."""
    wh = open_warehouse(spark, tables_dir, "fact-archive-split")
    run, as_of = resolve(wh)
    cut = to_day(cutoff) if cutoff is not None else as_of - dt.timedelta(days=feat.LOOKBACK_DAYS)
    facts = wh.read("click_facts")
    is_archive = F.col("event_time") < F.lit(dt.datetime(cut.year, cut.month, cut.day,
                                                          tzinfo=dt.timezone.utc))
    tiered = facts.withColumn("tier", F.when(is_archive, "archive").otherwise("current"))
    staged = wh.replace("_click_facts_tiered", tiered)
    archive = wh.replace("click_facts_archive", staged.where(F.col("tier") == "archive"))
    current = wh.replace("click_facts", staged.where(F.col("tier") == "current").drop("tier"))
    return archive.unionByName(current.withColumn("tier", F.lit("current")))


def clustered_dim_write(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The customer dimension rewritten range-clustered and sorted by customer_id."""
    wh = open_warehouse(spark, tables_dir, "clustered-dim-write")
    return wh.replace("customer_dim", wh.read("customer_dim"), cluster_by="customer_id")


# -- feature reports --------------------------------------------------------

def feature_wide_view(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per customer and day with one column per feature."""
    return feat.pivot_features(stored_tables(spark, tables_dir).read("feature_snapshots"))


def feature_expectation_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """NULL share, sentinel share, value range and status per feature and day."""
    return rep.feature_expectation_check(stored_tables(spark, tables_dir).read("feature_snapshots"))


def _latest_days(snapshots: DataFrame, n: int) -> list[dt.date]:
    days = (snapshots.select("feature_date").distinct()
            .orderBy(F.desc("feature_date")).limit(n).collect())
    return sorted(r.feature_date for r in days)


def feature_drift(spark: SparkSession, tables_dir: str, day_a=None, day_b=None) -> DataFrame:
    """Population stability and changed share of each feature between two days.

    Defaults to the two latest stored days.
    """
    snapshots = stored_tables(spark, tables_dir).read("feature_snapshots")
    if day_a is None or day_b is None:
        latest = _latest_days(snapshots, 2)
        if len(latest) < 2:
            latest = latest * 2
        day_a = day_a if day_a is not None else latest[0]
        day_b = day_b if day_b is not None else latest[-1]
    return rep.feature_drift(snapshots, to_day(day_a), to_day(day_b))


def recency_segments(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Active, cooling, lapsed and dormant customers from a day's recency feature.

    Defaults to the latest stored day.
    """
    snapshots = stored_tables(spark, tables_dir).read("feature_snapshots")
    if as_of is None:
        latest = _latest_days(snapshots, 1)
        as_of = latest[0] if latest else dt.datetime.now(dt.timezone.utc).date()
    return rep.recency_segments(snapshots, to_day(as_of))



# -- graphs and models ------------------------------------------------------

def identity_resolution(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer ids grouped into persons by shared e-mail, with a stable person id."""
    return graph.resolve_identities(_customers(spark, tables_dir))


def page_rank(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Importance of each page in the navigation graph of page transitions."""
    return graph.page_rank(page_transitions(spark, tables_dir))


def similar_users_by_pages(spark: SparkSession, tables_dir: str, threshold: float = 0.6) -> DataFrame:
    """Pairs of users whose visited page sets have Jaccard index >= threshold."""
    return graph.similar_user_pairs(graph.user_page_sets(_deduped(spark, tables_dir)), threshold)


def customer_segments_kmeans(spark: SparkSession, tables_dir: str, as_of=None,
                             k: int = 5) -> DataFrame:
    """Behavioural segments of customers by k-means over engagement features."""
    wh = stored_tables(spark, tables_dir)
    day = to_day(as_of) if as_of is not None else resolve(wh)[0].date()
    deduped = _deduped(spark, tables_dir)
    sessions = ev.sessions_from_events(ev.session_events(deduped))
    features = models.engagement_features(deduped, sessions, wh.read("customer_dim"), day)
    return models.segment_customers(features, k)


def churn_propensity(spark: SparkSession, tables_dir: str, cutoff="2024-05-31") -> DataFrame:
    """Probability that an active user has no activity in the 30 days after the cutoff."""
    day = to_day(cutoff)
    deduped = _deduped(spark, tables_dir)
    labelled = models.churn_labels(deduped, day)
    features = models.user_history_features(deduped, day, labelled)
    return models.fit_and_score(features, "churn_score")


def purchase_propensity(spark: SparkSession, tables_dir: str, cutoff="2024-06-01") -> DataFrame:
    """Probability that a recently active user purchases in the 14 days after the cutoff."""
    day = to_day(cutoff)
    deduped = _deduped(spark, tables_dir)
    labelled = models.purchase_labels(deduped, day)
    features = models.user_history_features(deduped, day, labelled)
    return models.fit_and_score(features, "purchase_score")


def point_in_time_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each click event with its customer's stored features from before that day, as training data for models."""
    return features_before_events(_deduped(spark, tables_dir), stored_tables(spark, tables_dir).read("feature_snapshots"))


# -- click tracking -----------------------------------------------------------

def event_volume_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each day's events of each type against the four weeks before, to notice broken or doubled tracking."""
    return tracking.event_volumes(_deduped(spark, tables_dir))


def resent_event_differences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stored events that the source sent again with other values, which no load takes over."""
    lines = stored_tables(spark, tables_dir).read("click_json")
    return tracking.resent_differences(check_click_json(lines), _facts(spark, tables_dir))
