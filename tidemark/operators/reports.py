"""Engagement reports over the click fact and the customer dimension.

Inputs are DataFrames; most reports start from de-duplicated events
(:func:`tidemark.operators.events.dedup_events`). Hot users are absorbed by
aggregating per user (and day) before any join, so joins see one row per user.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import clean_event_type, clean_region, page_path, url_param, url_path
from tidemark.functions.time import MICROS_PER_DAY, elapsed_days, elapsed_hours, utc_midnight
from tidemark.operators.baskets import PRODUCT_PATH
from tidemark.operators.events import exact_rank, first_of
from tidemark.session import shared_dir, stored

PURCHASE, PAGE_VIEW, ADD_TO_CART, CHECKOUT = "purchase", "page_view", "add_to_cart", "checkout_start"


def _etype() -> Column:
    return clean_event_type(F.col("event_type"))


def _known_users(pairs: DataFrame, customers: DataFrame, user: str = "user_id") -> DataFrame:
    """Add ``__known``: the user's decimal text is a customer id."""
    keys = customers.select(F.col("customer_id").alias("__uid")).distinct() \
        .withColumn("__known", F.lit(True))
    return (pairs.withColumn("__uid", F.col(user).cast("string"))
            .join(keys, "__uid", "left")
            .withColumn("__known", F.coalesce("__known", F.lit(False))).drop("__uid"))


# -- activity per day -------------------------------------------------------

def daily_active_users(deduped: DataFrame, customers: DataFrame) -> DataFrame:
    per_user_day = (deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
                    .groupBy(F.to_date("event_time").alias("activity_date"), "user_id")
                    .agg(F.count(F.lit(1)).alias("__events")))
    tagged = _known_users(per_user_day, customers)
    return tagged.groupBy("activity_date").agg(
        F.count(F.lit(1)).alias("active_users"),
        F.count_if("__known").alias("known_users"),
        F.sum("__events").cast("bigint").alias("events"))


def approx_daily_uniques(deduped: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct users per day from mergeable HLL sketches (about 1% error)."""
    scoped = deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return (scoped.groupBy(F.to_date("event_time").alias("activity_date"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("user_id", lg_k)).cast("bigint")
                 .alias("approx_users")))


def new_vs_returning_daily(deduped: DataFrame) -> DataFrame:
    pairs = (deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
             .select("user_id", F.to_date("event_time").alias("activity_date")).distinct())
    first = pairs.groupBy("user_id").agg(F.min("activity_date").alias("__first"))
    return (pairs.join(first, "user_id")
            .groupBy("activity_date")
            .agg(F.count(F.lit(1)).alias("active_users"),
                 F.count_if(F.col("activity_date") == F.col("__first")).alias("new_users"))
            .withColumn("returning_users", F.col("active_users") - F.col("new_users")))


def _coverage_counts(pairs: DataFrame, window_days: int, name: str) -> DataFrame:
    """Per day d, distinct users with an active date in [d - window_days + 1, d].

    Each user's active dates become covered runs (per-user ordering over at
    most one row per calendar day), then +1/-1 deltas per day are summed and
    accumulated over the calendar.
    """
    w = Window.partitionBy("user_id").orderBy("activity_date")
    gap = F.datediff("activity_date", F.lag("activity_date").over(w))
    runs = (pairs.withColumn("__new_run", F.coalesce(gap > window_days, F.lit(True)).cast("int"))
            .withColumn("__run", F.sum("__new_run").over(w.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy("user_id", "__run")
            .agg(F.min("activity_date").alias("__from"), F.max("activity_date").alias("__to")))
    deltas = runs.select(F.explode(F.array(
        F.struct(F.col("__from").alias("day"), F.lit(1).alias("delta")),
        F.struct(F.date_add("__to", window_days).alias("day"), F.lit(-1).alias("delta")))).alias("d"))
    return deltas.groupBy(F.col("d.day").alias("activity_date")).agg(
        F.sum("d.delta").cast("bigint").alias(name))


def rolling_active_users(deduped: DataFrame) -> DataFrame:
    """DAU, WAU (7 days) and MAU (28 days) for every day of the event span."""
    pairs = (deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
             .select("user_id", F.to_date("event_time").alias("activity_date")).distinct())
    span = pairs.agg(F.min("activity_date").alias("lo"), F.max("activity_date").alias("hi"))
    days = span.select(F.explode(F.sequence("lo", "hi")).alias("activity_date"))
    dau = pairs.groupBy("activity_date").agg(F.count(F.lit(1)).alias("dau"))
    wau = _coverage_counts(pairs, 7, "__wau_delta")
    mau = _coverage_counts(pairs, 28, "__mau_delta")
    # One row per calendar day: the running sums are over a bounded table.
    joined = (days.join(dau, "activity_date", "left").join(wau, "activity_date", "left")
              .join(mau, "activity_date", "left"))
    running = Window.orderBy("activity_date").rowsBetween(Window.unboundedPreceding, 0)
    out = joined.select(
        "activity_date",
        F.coalesce("dau", F.lit(0)).cast("bigint").alias("dau"),
        F.sum(F.coalesce("__wau_delta", F.lit(0))).over(running).cast("bigint").alias("wau"),
        F.sum(F.coalesce("__mau_delta", F.lit(0))).over(running).cast("bigint").alias("mau"))
    return out.withColumn("stickiness", F.when(F.col("mau") > 0, F.col("dau") / F.col("mau")))


def hourly_traffic_profile(deduped: DataFrame) -> DataFrame:
    scoped = deduped.where(F.col("event_time").isNotNull())
    weekday = ((F.dayofweek("event_time") + 5) % 7 + 1)
    counts = (scoped.groupBy(weekday.cast("int").alias("weekday"),
                             F.hour("event_time").cast("int").alias("hour_of_day"))
              .agg(F.count(F.lit(1)).alias("events"),
                   F.count_distinct("user_id").alias("users")))
    span = scoped.agg(F.to_date(F.min("event_time")).alias("lo"),
                      F.to_date(F.max("event_time")).alias("hi"))
    day_counts = (span.select(F.explode(F.sequence("lo", "hi")).alias("d"))
                  .groupBy(((F.dayofweek("d") + 5) % 7 + 1).cast("int").alias("weekday"))
                  .agg(F.count(F.lit(1)).alias("__days")))
    return (counts.join(day_counts, "weekday", "left")
            .select("weekday", "hour_of_day", "events", "users",
                    (F.col("events") / F.col("__days")).alias("avg_events_per_day")))


def daily_engagement_summary(deduped: DataFrame) -> DataFrame:
    scoped = deduped.where(F.col("event_time").isNotNull())
    return (scoped.groupBy(F.to_date("event_time").alias("event_date"),
                           _etype().alias("event_type"))
            .agg(F.count(F.lit(1)).alias("events"),
                 F.count_distinct("user_id").alias("users"),
                 F.sum("duration_ms").cast("bigint").alias("total_duration_ms"),
                 F.avg("duration_ms").alias("avg_duration_ms")))


def customer_regions(customers: DataFrame) -> DataFrame:
    """One cleaned region per customer id: the smallest over its rows."""
    return customers.groupBy("customer_id").agg(F.min(clean_region("region")).alias("region"))


def engagement_by_region(deduped: DataFrame, customers: DataFrame) -> DataFrame:
    per_user_day = (deduped.where(F.col("event_time").isNotNull() & F.col("user_id").isNotNull())
                    .groupBy(F.col("user_id").cast("string").alias("customer_id"),
                             F.to_date("event_time").alias("activity_date"))
                    .agg(F.count(F.lit(1)).alias("__events"),
                         F.sum("duration_ms").alias("__duration")))
    joined = per_user_day.join(customer_regions(customers), "customer_id")
    return joined.groupBy("activity_date", "region").agg(
        F.sum("__events").cast("bigint").alias("events"),
        F.count_distinct("customer_id").alias("active_customers"),
        F.sum("__duration").cast("bigint").alias("total_duration_ms"))


def customers_by_region(customers: DataFrame) -> DataFrame:
    cleaned = clean_region("region")
    differs = F.col("region").isNull() | (F.col("region") != cleaned)
    return (customers.groupBy(cleaned.alias("__clean"))
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("row_count"),
                 F.count_if(differs).alias("cleaned_rows"))
            .withColumnRenamed("__clean", "region"))


def signup_trend(customers: DataFrame) -> DataFrame:
    per_id = (customers.where(F.col("signup_date").isNotNull())
              .groupBy("customer_id")
              .agg(F.min("signup_date").alias("signup_date"))
              .join(customer_regions(customers), "customer_id"))
    week = F.date_sub("signup_date", (F.dayofweek("signup_date") + 5) % 7)
    return per_id.groupBy(week.alias("week_start"), "region").agg(
        F.count(F.lit(1)).alias("signups"))


# -- pages ------------------------------------------------------------------

def _page_views(deduped: DataFrame) -> DataFrame:
    return deduped.where(F.col("page_url").isNotNull() & (_etype() == PAGE_VIEW))


def top_pages_daily(deduped: DataFrame, top: int = 10) -> DataFrame:
    views = (_page_views(deduped).where(F.col("event_time").isNotNull())
             .groupBy(F.to_date("event_time").alias("activity_date"),
                      page_path("page_url").alias("page"))
             .agg(F.count(F.lit(1)).alias("views"), F.count_distinct("user_id").alias("viewers")))
    w = Window.partitionBy("activity_date").orderBy(F.desc("views"), F.asc("page"))
    return (views.withColumn("page_rank", F.row_number().over(w).cast("int"))
            .where(F.col("page_rank") <= top)
            .select("activity_date", "page_rank", "page", "views", "viewers"))


def page_view_counts(deduped: DataFrame) -> DataFrame:
    return (_page_views(deduped).groupBy(page_path("page_url").alias("page"))
            .agg(F.count(F.lit(1)).alias("views")))


def heavy_pages(deduped: DataFrame, min_share: float = 0.01, tracked: int = 10_000) -> DataFrame:
    """Pages with at least ``min_share`` of all views, and about how many each has.

    A sketch of frequent items keeps ``tracked`` pages at most, however many there are, and sketches of all tasks merge
    into one. Its counts are wrong by at most 3.5 / ``tracked`` of all views. Every page with the share is found, and
    none with less than half of it.
    """
    views = _page_views(deduped).select(page_path().alias("page"))
    most = int(2 / min_share)
    found = views.agg(F.count(F.lit(1)).alias("__all"), F.expr(f"approx_top_k(page, {most}, {tracked})").alias("__top"))
    return (found.select("__all", F.inline("__top"))
            .where(F.col("count") >= 0.75 * min_share * F.col("__all"))
            .select(F.col("item").alias("page"), F.col("count").alias("est_views")))


def page_dwell_time(deduped: DataFrame) -> DataFrame:
    """Events, mean, exact lower median and maximum of the durations on each page.

    Durations are counted by value, then by the whole part of their square root. The median's
    part is found among a page's parts and the median among that part's values, so no task holds
    more than about the square root of a page's distinct durations.
    """
    scoped = deduped.where(F.col("page_url").isNotNull() & (F.col("duration_ms") >= 0))
    counts = stored(scoped.groupBy(page_path("page_url").alias("page"), "duration_ms")
                    .agg(F.count(F.lit(1)).alias("n"))
                    .withColumn("part", F.floor(F.sqrt("duration_ms"))), "page-durations")
    pages = counts.groupBy("page").agg(
        F.sum("n").alias("events"), F.sum(F.col("n") * F.col("duration_ms").cast("double")).alias("__total"),
        F.max("duration_ms").alias("max_duration_ms"))
    before = Window.partitionBy("page").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    parts = counts.groupBy("page", "part").agg(F.sum("n").alias("n"))
    parts = parts.withColumn("before", F.coalesce(F.sum("n").over(before), F.lit(0))).join(pages, "page")
    middle = F.floor((F.col("events") + 1) / 2)
    parts = parts.where((F.col("before") < middle) & (middle <= F.col("before") + F.col("n"))).drop("n")
    upto = Window.partitionBy("page").orderBy("duration_ms").rowsBetween(Window.unboundedPreceding, 0)
    values = counts.join(parts, ["page", "part"]).withColumn("upto", F.col("before") + F.sum("n").over(upto))
    return (values.where(F.col("upto") >= middle)
            .groupBy("page", "events", (F.col("__total") / F.col("events")).alias("avg_duration_ms"), "max_duration_ms")
            .agg(F.min("duration_ms").alias("median_duration_ms"))
            .select("page", "events", "avg_duration_ms", "median_duration_ms", "max_duration_ms"))


def duration_quantiles(deduped: DataFrame, accuracy: int = 10_000) -> DataFrame:
    scoped = deduped.where(F.col("duration_ms") >= 0)
    q = F.percentile_approx("duration_ms", [0.5, 0.9, 0.99], accuracy)
    return (scoped.groupBy(_etype().alias("event_type"))
            .agg(F.count(F.lit(1)).alias("events"), q.alias("__q"))
            .select("event_type", "events", F.col("__q")[0].cast("bigint").alias("p50"),
                    F.col("__q")[1].cast("bigint").alias("p90"),
                    F.col("__q")[2].cast("bigint").alias("p99")))


def product_views_by_category(deduped: DataFrame) -> DataFrame:
    path = url_path("page_url")
    products = (deduped.where(F.col("page_url").isNotNull() & path.rlike(PRODUCT_PATH))
                .select("user_id", _etype().alias("__type"),
                        F.regexp_extract(path, PRODUCT_PATH, 1).alias("category"),
                        F.regexp_extract(path, PRODUCT_PATH, 2).alias("product")))
    is_view = F.col("__type") == PAGE_VIEW
    per_product = products.groupBy("category", "product").agg(F.count_if(is_view).alias("__views"))
    top = (per_product.where(F.col("__views") > 0).groupBy("category")
           .agg(first_of("product", [-F.col("__views"), F.col("product")]).alias("top_product"),
                F.count(F.lit(1)).alias("products")))
    totals = products.groupBy("category").agg(
        F.count_if(is_view).alias("product_views"),
        F.count_distinct(F.when(is_view, F.col("user_id"))).alias("viewers"))
    return (totals.join(top, "category", "left")
            .select("category", "product_views",
                    F.coalesce("products", F.lit(0)).cast("bigint").alias("products"),
                    "top_product", "viewers"))


def search_terms_top(deduped: DataFrame, top: int = 20) -> DataFrame:
    search_path = F.regexp_extract(F.col("page_url"), r"^[^?]*", 0)
    raw = url_param(F.col("page_url"), "q")
    # A term with a stray percent sign isn't encoded; it counts as it stands.
    term = F.lower(F.trim(F.coalesce(F.try_url_decode(raw), raw)))
    searches = (deduped.where(F.col("event_time").isNotNull() & F.col("page_url").isNotNull()
                              & search_path.endswith("/search"))
                .select("user_id", F.trunc("event_time", "month").alias("search_month"),
                        term.alias("term"))
                .where(F.col("term").isNotNull() & (F.col("term") != "")))
    counts = searches.groupBy("search_month", "term").agg(
        F.count(F.lit(1)).alias("searches"), F.count_distinct("user_id").alias("searchers"))
    w = Window.partitionBy("search_month").orderBy(F.desc("searches"), F.asc("term"))
    return (counts.withColumn("term_rank", F.row_number().over(w).cast("int"))
            .where(F.col("term_rank") <= top)
            .select("search_month", "term_rank", "term", "searches", "searchers"))


# -- sessions ---------------------------------------------------------------

def session_stats_per_user(sessions: DataFrame) -> DataFrame:
    return sessions.groupBy("user_id").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.avg("duration_s").alias("avg_duration_s"),
        F.max("duration_s").alias("max_duration_s"),
        F.avg("events").alias("avg_events"),
        F.min("session_start").alias("first_session_start"),
        F.max("session_start").alias("last_session_start"))


def page_transitions(tagged: DataFrame) -> DataFrame:
    """Consecutive page pairs within sessions (from events tagged with ``page``)."""
    pairs = tagged.where(~F.col("__is_start") & F.col("page").isNotNull()
                         & F.col("__prev_page").isNotNull())
    return pairs.groupBy(F.col("__prev_page").alias("from_page"), F.col("page").alias("to_page")) \
        .agg(F.count(F.lit(1)).alias("transitions"),
             F.count_distinct("user_id", "session_start").alias("sessions"))


def cart_abandonment(tagged: DataFrame) -> DataFrame:
    t = _etype()
    per_session = (tagged.groupBy("user_id", "session_start")
                   .agg(F.min(F.when(t == ADD_TO_CART, F.col("event_time"))).alias("__cart"),
                        F.max(F.when(t == PURCHASE, F.col("event_time"))).alias("__bought"))
                   .where(F.col("__cart").isNotNull()))
    abandoned = F.col("__bought").isNull() | (F.col("__bought") < F.col("__cart"))
    return (per_session.groupBy(F.to_date("session_start").alias("session_date"))
            .agg(F.count(F.lit(1)).alias("cart_sessions"), F.count_if(abandoned).alias("abandoned"))
            .withColumn("abandonment_rate", F.col("abandoned") / F.col("cart_sessions")))


def conversion_funnel(tagged: DataFrame) -> DataFrame:
    """Sessions reaching view, cart, checkout and purchase in time order.

    The earliest qualifying event of each step is the best choice for the next
    step. One pass builds a narrow table (one row per session with its first
    page view, plus the rarer cart, checkout and purchase events), which is
    checkpointed; each later step is then one aggregate over that step's
    events joined to the session's previous step time.
    """
    t = _etype()
    key = ["user_id", "session_start"]
    step = (F.when(t == ADD_TO_CART, 2).when(t == CHECKOUT, 3).when(t == PURCHASE, 4))
    firsts = tagged.groupBy(*key).agg(
        F.lit(1).alias("step"), F.min(F.when(t == PAGE_VIEW, F.col("event_time"))).alias("event_time"))
    later = tagged.select(*key, step.alias("step"), "event_time").where(F.col("step").isNotNull())
    narrow = firsts.unionByName(later)
    shared_dir(narrow.sparkSession)
    narrow = narrow.checkpoint(eager=True)
    reached = narrow.where(F.col("step") == 1).select(*key, F.col("event_time").alias("__t1"))
    prev = "__t1"
    for i in (2, 3, 4):
        candidates = (narrow.where(F.col("step") == i)
                      .join(reached.where(F.col(prev).isNotNull()).select(*key, prev), key)
                      .where(F.col("event_time") >= F.col(prev))
                      .groupBy(*key).agg(F.min("event_time").alias(f"__t{i}")))
        reached = reached.join(candidates, key, "left")
        prev = f"__t{i}"
    day = F.to_date("session_start")
    return (reached.groupBy(day.alias("session_date"))
            .agg(F.count(F.lit(1)).alias("sessions"),
                 *[F.count(f"__t{i}").alias(f"step{i}") for i in range(1, 5)])
            .withColumn("conversion", F.col("step4") / F.col("sessions")))


def utm_sessions(sessions: DataFrame) -> DataFrame:
    """Sessions with the UTM tags of their landing page (raw values)."""
    return sessions.select("*", *[url_param(F.col("landing_url"), name).alias(name)
                                  for name in ("utm_source", "utm_medium", "utm_campaign")])


def utm_campaign_performance(sessions: DataFrame) -> DataFrame:
    tagged = utm_sessions(sessions).where(F.col("utm_campaign").isNotNull())
    return tagged.groupBy("utm_source", "utm_medium", "utm_campaign").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.sum("events").cast("bigint").alias("events"),
        F.count_if(F.col("purchases") > 0).alias("purchase_sessions"),
        F.sum("purchases").cast("bigint").alias("purchases"))


def campaign_attribution(deduped: DataFrame, sessions: DataFrame) -> DataFrame:
    buyers = (deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
                            & (_etype() == PURCHASE))
              .groupBy("user_id").agg(F.min("event_time").alias("first_purchase_time")))
    touches = (utm_sessions(sessions).where(F.col("utm_campaign").isNotNull())
               .select("user_id", "session_start", "utm_campaign")
               .join(buyers, "user_id")
               .where(F.col("session_start") <= F.col("first_purchase_time")))
    per_user = touches.groupBy("user_id").agg(
        first_of("utm_campaign", [F.col("session_start"), F.col("utm_campaign")])
        .alias("first_touch_campaign"),
        first_of("utm_campaign", [-F.unix_micros("session_start"), F.col("utm_campaign")])
        .alias("last_touch_campaign"),
        F.count(F.lit(1)).alias("touches"))
    return (buyers.join(per_user, "user_id", "left")
            .select("user_id", "first_purchase_time", "first_touch_campaign",
                    "last_touch_campaign",
                    F.coalesce("touches", F.lit(0)).cast("bigint").alias("touches")))


def customer_360(customers: DataFrame, deduped: DataFrame, sessions: DataFrame) -> DataFrame:
    per_user = (deduped.where(F.col("user_id").isNotNull())
                .groupBy(F.col("user_id").cast("string").alias("customer_id"))
                .agg(F.count(F.lit(1)).alias("__events"),
                     F.min("event_time").alias("first_event_time"),
                     F.max("event_time").alias("last_event_time"),
                     F.count_if(_etype() == PURCHASE).alias("__purchases"),
                     F.sum("duration_ms").alias("__duration")))
    per_user_sessions = sessions.groupBy(F.col("user_id").cast("string").alias("customer_id")) \
        .agg(F.count(F.lit(1)).alias("__sessions"))
    return (customers.join(per_user, "customer_id", "left")
            .join(per_user_sessions, "customer_id", "left")
            .select("customer_id", "first_name", "email", "signup_date", "region",
                    F.coalesce("__events", F.lit(0)).cast("bigint").alias("events"),
                    F.coalesce("__sessions", F.lit(0)).cast("bigint").alias("sessions"),
                    "first_event_time", "last_event_time",
                    F.coalesce("__purchases", F.lit(0)).cast("bigint").alias("purchases"),
                    F.coalesce("__duration", F.lit(0)).cast("bigint").alias("total_duration_ms")))


# -- users ------------------------------------------------------------------

def crawler_detection(deduped: DataFrame, min_events_per_hour: int = 30,
                      min_hours: int = 24) -> DataFrame:
    scoped = deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    hourly = scoped.groupBy("user_id", F.date_trunc("hour", "event_time").alias("__hour")).agg(
        F.count(F.lit(1)).alias("__n"))
    per_user = hourly.groupBy("user_id").agg(
        F.count_if(F.col("__n") >= min_events_per_hour).alias("busy_hours"),
        F.sum("__n").cast("bigint").alias("events"),
        F.max("__n").alias("max_events_per_hour"))
    total = scoped.agg(F.count(F.lit(1)).alias("n")).first()["n"] or 0
    return (per_user.where(F.col("busy_hours") >= min_hours)
            .withColumn("share_of_all_events", F.col("events") / F.lit(float(total) if total else None)))


def orphan_click_events(facts: DataFrame, customers: DataFrame) -> DataFrame:
    per_user = (facts.where(F.col("user_id").isNotNull())
                .groupBy("user_id")
                .agg(F.count(F.lit(1)).alias("event_rows"),
                     F.count_distinct("event_id").alias("distinct_events"),
                     F.min("event_time").alias("first_event_time"),
                     F.max("event_time").alias("last_event_time")))
    keys = customers.select(F.col("customer_id").alias("__uid")).distinct()
    return (per_user.join(keys, per_user.user_id.cast("string") == keys.__uid, "left_anti")
            .select("user_id", "event_rows", "distinct_events", "first_event_time",
                    "last_event_time"))


def engagement_rfm(deduped: DataFrame, as_of: dt.date, lookback_days: int = 90) -> DataFrame:
    midnight = utc_midnight(as_of)
    lower = utc_midnight(as_of - dt.timedelta(days=lookback_days))
    scoped = deduped.where(F.col("user_id").isNotNull() & (F.col("event_time") >= lower)
                           & (F.col("event_time") < midnight))
    per_user = scoped.groupBy("user_id").agg(
        F.max("event_time").alias("__last"),
        F.count(F.lit(1)).alias("frequency"),
        F.coalesce(F.sum("duration_ms"), F.lit(0)).cast("bigint").alias("total_duration_ms"))
    per_user = per_user.withColumn("recency_days", elapsed_days("__last", midnight)).drop("__last")
    # Ranked three times and counted: cut the lineage once (one row per user).
    shared_dir(per_user.sparkSession)
    per_user = per_user.checkpoint(eager=True)
    n = per_user.count()
    ranked = exact_rank(per_user, "recency_days", descending=True, out="__pr")
    ranked = exact_rank(ranked, "frequency", out="__pf")
    ranked = exact_rank(ranked, "total_duration_ms", out="__pm")

    def score(p: str) -> Column:
        return (F.lit(1) + F.floor(F.lit(5) * (F.col(p) - 1) / F.lit(max(n, 1)))).cast("int")

    return ranked.select("user_id", "recency_days", "frequency", "total_duration_ms",
                         score("__pr").alias("r_score"), score("__pf").alias("f_score"),
                         score("__pm").alias("m_score"))


def signup_cohort_retention(customers: DataFrame, deduped: DataFrame) -> DataFrame:
    """Active customers per signup month and months since; events before the day of signup don't count."""
    signups = (customers.where(F.col("signup_date").isNotNull()).groupBy("customer_id")
               .agg(F.min("signup_date").alias("__signup")))
    cohort = F.trunc("__signup", "month")
    sizes = signups.groupBy(cohort.alias("cohort_month")).agg(F.count(F.lit(1)).alias("cohort_size"))
    # A customer is active in a month from signup on if the last event of that month is.
    active = (deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
              .groupBy(F.col("user_id").cast("string").alias("customer_id"), F.trunc("event_time", "month").alias("__month"))
              .agg(F.max("event_time").alias("__last")))
    counts = (active.join(signups, "customer_id").where(F.to_date("__last") >= F.col("__signup"))
              .groupBy(cohort.alias("cohort_month"), F.months_between("__month", cohort).cast("int").alias("months_since"))
              .agg(F.count(F.lit(1)).alias("active_customers")))
    return (counts.join(sizes, "cohort_month")
            .select("cohort_month", "months_since", "cohort_size", "active_customers",
                    (F.col("active_customers") / F.col("cohort_size")).alias("retention")))


# -- load and freshness -----------------------------------------------------

def late_arrival_report(facts: DataFrame) -> DataFrame:
    scoped = facts.where(F.col("event_time").isNotNull())
    delay = F.unix_micros("created_at") - F.unix_micros("event_time")
    two_days, week = 2 * MICROS_PER_DAY, 7 * MICROS_PER_DAY
    return (scoped.groupBy(F.to_date("created_at").alias("load_date"))
            .agg(F.count(F.lit(1)).alias("loaded_rows"),
                 F.count_if(delay <= two_days).alias("on_time"),
                 F.count_if((delay > two_days) & (delay <= week)).alias("late_2d_7d"),
                 F.count_if(delay > week).alias("late_over_7d"),
                 F.count_if(F.col("event_time") > F.col("created_at")).alias("future_stamped"),
                 F.floor(F.max(delay) / F.lit(MICROS_PER_DAY)).cast("bigint").alias("max_delay_days")))


def freshness_check(facts: DataFrame, run_ts: dt.datetime, max_lag_hours: int = 36) -> DataFrame:
    run = F.lit(run_ts)
    late = (F.unix_micros("created_at") - F.unix_micros("event_time")) > 2 * MICROS_PER_DAY
    summary = facts.agg(F.max("event_time").alias("max_event_time"),
                        F.max("created_at").alias("max_created_at"),
                        F.count_if(F.col("event_time") > run).alias("future_rows"),
                        F.count_if(late).alias("late_rows"))
    return (summary.withColumn("lag_hours", elapsed_hours("max_event_time", run))
            .withColumn("status", F.when(F.col("lag_hours").isNull()
                                         | (F.col("lag_hours") > max_lag_hours), F.lit("FAILED"))
                        .otherwise(F.lit("PASSED")))
            .select("max_event_time", "max_created_at", "lag_hours", "future_rows", "late_rows",
                    "status"))


# -- logs -------------------------------------------------------------------

def dq_history_summary(dq_log: DataFrame) -> DataFrame:
    status_order = (F.when(F.col("status") == "ERROR", 0).when(F.col("status") == "FAILED", 1)
                    .when(F.col("status") == "PASSED", 2).otherwise(3))
    failed = F.col("status") == "FAILED"
    return dq_log.groupBy("check_name").agg(
        F.count(F.lit(1)).alias("runs"),
        F.count_if(failed).alias("failed"),
        F.count_if(F.col("status") == "ERROR").alias("errors"),
        F.max("run_time").alias("last_run"),
        first_of("status", [-F.unix_micros("run_time"), status_order]).alias("last_status"),
        F.max(F.when(failed, F.col("run_time"))).alias("last_failure"),
        F.max(F.when(failed, F.col("result_value"))).alias("max_failed_value"))


def run_history_summary(run_log: DataFrame) -> DataFrame:
    is_error = F.col("log_level") == "ERROR"
    success = ((F.col("log_level") == "INFO")
               & (F.col("records_loaded").isNotNull() | F.col("message").contains("successfully")))
    return run_log.groupBy("step_name").agg(
        F.count(F.lit(1)).alias("entries"),
        F.count_if(is_error).alias("errors"),
        F.sum("records_loaded").cast("bigint").alias("loaded_rows_total"),
        F.avg("records_loaded").alias("loaded_rows_avg"),
        F.max(F.when(success, F.col("log_timestamp"))).alias("last_success"),
        F.max(F.when(is_error, F.col("log_timestamp"))).alias("last_error"),
        F.max_by(F.when(is_error, F.col("error_details")), F.when(is_error, F.col("log_id")))
        .alias("last_error_details"))


# -- features ---------------------------------------------------------------

SIGNUP, ACTIVITY = "days_since_signup", "days_since_last_activity"
_DRIFT_BUCKETS = [  # (label, lower bound inclusive, upper bound inclusive)
    ("lt0", None, -1), ("0-7", 0, 7), ("8-30", 8, 30), ("31-90", 31, 90), ("91-365", 91, 365),
    ("366-9998", 366, 9998), ("9999", 9999, 9999), ("ge10000", 10000, None)]


def _drift_bucket(value: Column) -> Column:
    expr = F.when(value.isNull(), F.lit("null"))
    for label, lo, hi in _DRIFT_BUCKETS:
        cond = F.lit(True)
        if lo is not None:
            cond = cond & (value >= lo)
        if hi is not None:
            cond = cond & (value <= hi)
        expr = expr.when(cond, F.lit(label))
    return expr


def feature_drift(snapshots: DataFrame, day_a: dt.date, day_b: dt.date) -> DataFrame:
    names = [SIGNUP, ACTIVITY]
    scoped = snapshots.where(F.col("feature_name").isin(*names)
                             & F.col("feature_date").isin(day_a, day_b))
    side = F.when(F.col("feature_date") == F.lit(day_a), "a").otherwise("b")
    counts = (scoped.groupBy("feature_name", side.alias("__side"),
                             _drift_bucket(F.col("feature_value")).alias("__bucket"))
              .agg(F.count(F.lit(1)).alias("__n")))
    rows = counts.groupBy("feature_name").agg(
        F.sum(F.when(F.col("__side") == "a", F.col("__n"))).alias("rows_a"),
        F.sum(F.when(F.col("__side") == "b", F.col("__n"))).alias("rows_b"))
    labels = ["null"] + [b[0] for b in _DRIFT_BUCKETS]
    grid = rows.where(F.col("rows_a").isNotNull() & F.col("rows_b").isNotNull()).select(
        "feature_name", "rows_a", "rows_b",
        F.explode(F.array(*[F.lit(x) for x in labels])).alias("__bucket"))
    per_bucket = counts.groupBy("feature_name", "__bucket").agg(
        F.sum(F.when(F.col("__side") == "a", F.col("__n"))).alias("__na"),
        F.sum(F.when(F.col("__side") == "b", F.col("__n"))).alias("__nb"))
    shares = grid.join(per_bucket, ["feature_name", "__bucket"], "left").select(
        "feature_name", "rows_a", "rows_b",
        (F.coalesce(F.col("__na"), F.lit(0)) / F.col("rows_a")).alias("__pa"),
        (F.coalesce(F.col("__nb"), F.lit(0)) / F.col("rows_b")).alias("__pb"))
    pa = F.when(F.col("__pa") == 0, F.lit(0.0001)).otherwise(F.col("__pa"))
    pb = F.when(F.col("__pb") == 0, F.lit(0.0001)).otherwise(F.col("__pb"))
    psi = shares.groupBy("feature_name", "rows_a", "rows_b").agg(
        F.sum((pb - pa) * F.log(pb / pa)).alias("psi"))
    # Customers with exactly one row of the feature on each day.
    per_customer = (scoped.groupBy("feature_name", "customer_id")
                    .agg(F.count_if(F.col("feature_date") == F.lit(day_a)).alias("__ca"),
                         F.count_if(F.col("feature_date") == F.lit(day_b)).alias("__cb"),
                         F.max_by("feature_value", F.col("feature_date") == F.lit(day_a)).alias("__va"),
                         F.max_by("feature_value", F.col("feature_date") == F.lit(day_b)).alias("__vb"))
                    .where((F.col("__ca") == 1) & (F.col("__cb") == 1)))
    changed = per_customer.groupBy("feature_name").agg(
        (F.count_if(~F.col("__va").eqNullSafe(F.col("__vb"))) / F.count(F.lit(1)))
        .alias("changed_share"))
    return (psi.join(changed, "feature_name", "left")
            .select("feature_name", F.col("rows_a").cast("bigint"), F.col("rows_b").cast("bigint"),
                    "psi", "changed_share"))


def feature_expectation_check(snapshots: DataFrame, sentinel: int = 9999) -> DataFrame:
    value = F.col("feature_value")
    checked = F.when(value.isNotNull() & (value != sentinel), value)
    stats = snapshots.groupBy("feature_name", "feature_date").agg(
        F.count(F.lit(1)).alias("row_count"),
        (F.lit(100.0) * F.count_if(value.isNull()) / F.count(F.lit(1))).alias("null_pct"),
        (F.lit(100.0) * F.count_if(value == sentinel) / F.count(F.lit(1))).alias("sentinel_pct"),
        F.min(checked).alias("min_value"), F.max(checked).alias("max_value"))
    status = (F.when(F.col("feature_name") == SIGNUP,
                     F.when((F.col("null_pct") == 0)
                            & (F.col("min_value").isNull() | (F.col("min_value") >= 0)), "PASSED")
                     .otherwise("FAILED"))
              .when(F.col("feature_name") == ACTIVITY,
                    F.when(F.col("null_pct") < 5, "PASSED").otherwise("FAILED"))
              .otherwise("UNCHECKED"))
    return stats.withColumn("status", status)


def recency_segments(snapshots: DataFrame, as_of: dt.date) -> DataFrame:
    v = F.col("feature_value")
    segment = (F.when(v.isNull() | (v == 9999), "dormant").when(v <= 7, "active")
               .when(v <= 30, "cooling").otherwise("lapsed"))
    return (snapshots.where((F.col("feature_date") == F.lit(as_of))
                            & (F.col("feature_name") == ACTIVITY))
            .groupBy(segment.alias("segment"))
            .agg(F.count_distinct("customer_id").alias("customers"),
                 F.count(F.lit(1)).alias("row_count")))
