"""Daily per-customer recency features.

``days_since_signup`` is the day count from signup to the snapshot day.
``days_since_last_activity`` is the floor of whole days from the latest click
(within a lookback) to the snapshot day's UTC midnight, or a sentinel when the
customer has no click in the lookback. Features are published in long form:
one row per customer row, feature and day.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.functions.time import elapsed_days, utc_midnight

SIGNUP = "days_since_signup"
ACTIVITY = "days_since_last_activity"
FEATURE_NAMES = [SIGNUP, ACTIVITY]
LOOKBACK_DAYS = 90
NO_ACTIVITY = 9999


def _as_date(day: dt.date | str) -> dt.date:
    return dt.date.fromisoformat(day) if isinstance(day, str) else day


def last_activity_by_day(events: DataFrame, start: dt.date, end: dt.date,
                         lookback_days: int = LOOKBACK_DAYS,
                         see_only_past: bool = False) -> DataFrame:
    """Latest event time per user key and snapshot day in ``[start, end]``.

    An event counts for day d when it is at or after the midnight of
    d - lookback_days; with ``see_only_past`` it must also lie before the end
    of d. Events are first reduced to the latest time per user and event date
    (a partial aggregate, so hot users cost nothing extra), and each such row
    is fanned out only to the days it can affect, at most lookback_days + 1.

    Returns ``(user_key string, feature_date date, last_event_time)``.
    """
    lower = utc_midnight(start - dt.timedelta(days=lookback_days))
    scoped = events.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull()
                          & (F.col("event_time") >= lower))
    if see_only_past:
        scoped = scoped.where(F.col("event_time") < utc_midnight(end + dt.timedelta(days=1)))
    daily = (scoped.groupBy(F.col("user_id").cast("string").alias("user_key"),
                            F.to_date("event_time").alias("event_date"))
             .agg(F.max("event_time").alias("last_event_time")))
    first_day = (F.greatest(F.lit(start), F.col("event_date")) if see_only_past
                 else F.lit(start))
    last_day = F.least(F.lit(end), F.date_add("event_date", lookback_days))
    fanned = daily.where(first_day <= last_day).select(
        "user_key", "last_event_time",
        F.explode(F.sequence(first_day, last_day)).alias("feature_date"))
    return fanned.groupBy("user_key", "feature_date").agg(
        F.max("last_event_time").alias("last_event_time"))


def features_wide(customers: DataFrame, events: DataFrame, start: dt.date | str,
                  end: dt.date | str | None = None, lookback_days: int = LOOKBACK_DAYS,
                  no_activity: int = NO_ACTIVITY, see_only_past: bool = False,
                  calendar_recency: bool = False) -> DataFrame:
    """One row per customer row and day: ``customer_id, feature_date`` and both features.

    Recency is the floor of elapsed days from the latest event to the day's
    midnight; with ``calendar_recency`` it is the count of calendar days
    between the event's UTC date and the day instead.
    """
    start = _as_date(start)
    end = _as_date(end) if end is not None else start
    days = F.sequence(F.lit(start), F.lit(end))
    base = customers.select("customer_id", "signup_date", F.explode(days).alias("feature_date"))
    activity = last_activity_by_day(events, start, end, lookback_days, see_only_past)
    recency = elapsed_days("last_event_time", F.col("feature_date").cast("timestamp"))
    if calendar_recency:
        recency = F.datediff(F.col("feature_date"), F.to_date("last_event_time")).cast("bigint")
    activity = activity.withColumnRenamed("feature_date", "__day")
    joined = base.join(activity, (F.col("customer_id") == F.col("user_key"))
                       & (F.col("feature_date") == F.col("__day")), "left")
    return joined.select(
        "customer_id", "feature_date",
        F.datediff("feature_date", "signup_date").cast("bigint").alias(SIGNUP),
        F.coalesce(recency, F.lit(no_activity).cast("bigint")).alias(ACTIVITY))


def features_long(wide: DataFrame) -> DataFrame:
    """Unpivot to ``customer_id, feature_name, feature_value, feature_date``; NULLs kept."""
    return (wide.unpivot(["customer_id", "feature_date"], FEATURE_NAMES,
                         "feature_name", "feature_value")
            .select("customer_id", "feature_name", "feature_value", "feature_date"))


def customer_features(customers: DataFrame, events: DataFrame, as_of: dt.date | str,
                      lookback_days: int = LOOKBACK_DAYS, no_activity: int = NO_ACTIVITY
                      ) -> DataFrame:
    """Both features for every customer row on ``as_of``, in long form.

    The lookback has no upper bound: events after ``as_of`` count and give
    negative recency.
    """
    return features_long(features_wide(customers, events, as_of, as_of, lookback_days,
                                       no_activity))


def pivot_features(snapshots: DataFrame) -> DataFrame:
    """One row per customer and day with one column per known feature.

    Repeated rows for one customer, day and name resolve to the latest
    created_at, then the largest value. Rows of other names still create the
    customer-day row.
    """
    columns = []
    for name in FEATURE_NAMES:
        is_name = F.col("feature_name") == name
        latest = F.max_by(F.when(is_name, F.col("feature_value")),
                          F.when(is_name, F.struct("created_at", "feature_value")))
        columns.append(latest.cast("bigint").alias(name))
    return snapshots.groupBy("customer_id", "feature_date").agg(*columns)
