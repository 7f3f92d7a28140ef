"""Features from what customers do, and features as they were known before an event."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import clean_event_type, url_path
from tidemark.functions.time import utc_midnight
from tidemark.operators.baskets import PRODUCT_PATH
from tidemark.operators.events import first_of, session_events
from tidemark.operators.features import FEATURE_NAMES, pivot_features


def behaviour_features(customers: DataFrame, deduped: DataFrame, day: dt.date, session_days: int = 30,
                       cart_days: int = 90) -> DataFrame:
    """Recent sessions, cart adds and most viewed product category of every customer, from events before ``day``.

    Customers without events have 0 sessions and cart adds, and no category.
    """
    since = lambda days: F.col("event_time") >= utc_midnight(day - dt.timedelta(days=days))
    past = deduped.where(F.col("user_id").isNotNull() & (F.col("event_time") < utc_midnight(day)))
    # Events before the period can't split or join sessions inside it, so only its own events are put in order.
    sessions = (session_events(past.where(since(session_days))).groupBy("user_id")
                .agg(F.count_if("__is_start").alias("sessions_last_30d")))
    carts = (past.where(since(cart_days) & (clean_event_type() == "add_to_cart")).groupBy("user_id")
             .agg(F.count(F.lit(1)).alias("cart_adds_90d")))
    path = url_path("page_url")
    views = (past.where((clean_event_type() == "page_view") & path.rlike(PRODUCT_PATH))
             .groupBy("user_id", F.regexp_extract(path, PRODUCT_PATH, 1).alias("category"))
             .agg(F.count(F.lit(1)).alias("views")))
    favourite = views.groupBy("user_id").agg(
        first_of("category", [-F.col("views"), F.col("category")]).alias("preferred_category"))
    behaviour = (sessions.join(carts, "user_id", "full").join(favourite, "user_id", "full")
                 .withColumn("customer_id", F.col("user_id").cast("string")))
    return (customers.select("customer_id").distinct().join(behaviour, "customer_id", "left")
            .select("customer_id", F.lit(day).alias("feature_date"),
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in ("sessions_last_30d", "cart_adds_90d")],
                    "preferred_category"))


def features_before_events(deduped: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Each event with its customer's latest stored features from a day before the event's own.

    The day's own snapshot may already contain the event, so it never counts. Features are looked up once for each
    customer and day with events, so a very active user costs no more than others until the last join.
    """
    events = (deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
              .select("event_id", "user_id", "event_time", F.to_date("event_time").alias("__date")))
    known = pivot_features(snapshots).select(
        F.col("customer_id").alias("__customer"), F.col("feature_date").alias("__date"),
        F.struct("feature_date", *FEATURE_NAMES).alias("__features"))
    asked = events.select(F.col("user_id").cast("string").alias("__customer"), "__date").distinct()
    earlier = (Window.partitionBy("__customer").orderBy(F.unix_date("__date"))
               .rangeBetween(Window.unboundedPreceding, -1))
    found = (known.withColumn("__asked", F.lit(False))
             .unionByName(asked.withColumn("__asked", F.lit(True)), allowMissingColumns=True)
             .withColumn("__features", F.last("__features", ignorenulls=True).over(earlier))
             .where("__asked").select(F.col("__customer").cast("bigint").alias("user_id"), "__date", "__features"))
    return events.join(found, ["user_id", "__date"], "left").select(
        "event_id", "user_id", "event_time", "__features.feature_date", *[f"__features.{name}" for name in FEATURE_NAMES])
