"""Daily feature job: catalog first, then the day's snapshot, then reports on it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators import catalog as cat
from tidemark.operators import features as feat
from tidemark.plans.clock import to_day, to_instant
from tidemark.sources.warehouse import Warehouse


def next_feature_day(wh: Warehouse) -> dt.date:
    """The day after the latest stored snapshot day (today for an empty table)."""
    latest = wh.read("feature_snapshots").agg(F.max("feature_date").alias("d")).first()["d"]
    if latest is None:
        return dt.datetime.now(dt.timezone.utc).date()
    return latest + dt.timedelta(days=1)


def register_features(wh: Warehouse, run_ts: dt.datetime,
                      definitions: DataFrame | None = None) -> DataFrame:
    """Upsert the feature definitions into ``feature_registry``; returns the catalog."""
    wh.create_if_absent("feature_registry")
    incoming = definitions if definitions is not None else cat.definitions(wh.spark)
    merged = cat.upsert_catalog(wh.read("feature_registry"), incoming, F.lit(run_ts))
    return wh.replace("feature_registry", merged)


def _stamp(rows: DataFrame, catalog: DataFrame, run_ts: dt.datetime) -> DataFrame:
    """Attach catalog ids and the batch time (truncated to the second)."""
    created = F.date_trunc("second", F.lit(run_ts))
    return (cat.attach_feature_ids(rows, catalog)
            .select("customer_id", "feature_id", "feature_name", "feature_value", "feature_date",
                    created.alias("created_at")))


def publish_snapshot(wh: Warehouse, as_of: dt.date | str, run_ts: dt.datetime | str) -> DataFrame:
    """Register features, compute the day's features and replace that day.

    Rows of other days stay; the day is cleared even when no row replaces it.
    Returns the whole snapshot table afterwards.
    """
    as_of, run_ts = to_day(as_of), to_instant(run_ts)
    catalog = register_features(wh, run_ts)
    rows = feat.customer_features(wh.read("customer_dim"), wh.read("click_facts"), as_of)
    stamped = _stamp(rows, catalog, run_ts)
    return wh.replace_partition("feature_snapshots", "feature_date", as_of.isoformat(), stamped)


def backfill_snapshots(wh: Warehouse, start_day: dt.date | str, end_day: dt.date | str,
                       run_ts: dt.datetime | str) -> DataFrame:
    """Recompute and replace every day in ``[start_day, end_day]``.

    Each day sees only events before its end. All days are computed in one
    plan (events fan out only to the days they affect), then each day's
    partition is replaced; the result does not depend on the order of days.
    """
    start_day, end_day, run_ts = to_day(start_day), to_day(end_day), to_instant(run_ts)
    if start_day > end_day:
        raise ValueError("start_day must not be after end_day")
    catalog = register_features(wh, run_ts)
    wide = feat.features_wide(wh.read("customer_dim"), wh.read("click_facts"), start_day,
                              end_day, see_only_past=True)
    stamped = _stamp(feat.features_long(wide), catalog, run_ts)
    # Written once, then each day's slice replaces its partition.
    computed = wh.replace("_backfill_rows", stamped, partition_by=["feature_date"])
    day = start_day
    result = None
    while day <= end_day:
        slice_ = computed.where(F.col("feature_date") == F.lit(day))
        result = wh.replace_partition("feature_snapshots", "feature_date", day.isoformat(), slice_)
        day += dt.timedelta(days=1)
    return result


def fill_feature_ids(wh: Warehouse) -> DataFrame:
    """Rewrite ``feature_snapshots`` with missing ids filled from the catalog."""
    snapshots = wh.read("feature_snapshots")
    filled = cat.attach_feature_ids(snapshots, wh.read("feature_registry")).select(
        *snapshots.columns)
    return wh.replace("feature_snapshots", filled, partition_by=["feature_date"])


# Versions of the published features: (name, version, description, transformation).
# Version 1 is what the daily job publishes; version 2 of recency counts calendar
# days, the form the feature documentation describes.
FEATURE_VERSIONS = [
    ("days_since_signup", 1, "Number of days since customer signed up",
     "DATEDIFF(current_date, signup_date)"),
    ("days_since_last_activity", 1, "Days since last recorded click event",
     "FLOOR((midnight(as_of) - MAX(event_time)) / 1 day) grouped by customer_id"),
    ("days_since_last_activity", 2, "Calendar days since the day of the last click event",
     "DATEDIFF(as_of, DATE(MAX(event_time))) grouped by customer_id"),
]
VERSIONS_SCHEMA = ("feature_name string, version int, description string, "
                   "transformation_summary string, registered_at timestamp")


def publish_versions(wh: Warehouse, as_of: dt.date | str, run_ts: dt.datetime | str) -> DataFrame:
    """Register every feature version and store each version's values for a day.

    ``feature_versions`` holds one row per (name, version); a version already
    registered keeps its registration time. ``feature_snapshots_versioned``
    holds values keyed by (customer, name, version, day); the day is replaced.
    """
    as_of, run_ts = to_day(as_of), to_instant(run_ts)
    spark = wh.spark
    catalog = register_features(wh, run_ts)
    incoming = spark.createDataFrame([(*v, run_ts) for v in FEATURE_VERSIONS], VERSIONS_SCHEMA)
    if wh.exists("feature_versions"):
        stored = wh.read("feature_versions")
        incoming = stored.unionByName(incoming.join(stored.select("feature_name", "version"),
                                                    ["feature_name", "version"], "left_anti"))
    wh.replace("feature_versions", incoming)
    customers, clicks = wh.read("customer_dim"), wh.read("click_facts")
    current = feat.features_long(feat.features_wide(customers, clicks, as_of))
    calendar = feat.features_long(feat.features_wide(customers, clicks, as_of, calendar_recency=True))
    rows = (current.withColumn("version", F.lit(1))
            .unionByName(calendar.where(F.col("feature_name") == feat.ACTIVITY)
                         .withColumn("version", F.lit(2))))
    stamped = (cat.attach_feature_ids(rows, catalog)
               .select("customer_id", "feature_id", "feature_name", "version", "feature_value",
                       "feature_date", F.date_trunc("second", F.lit(run_ts)).alias("created_at")))
    return wh.replace_partition("feature_snapshots_versioned", "feature_date", as_of.isoformat(),
                                stamped)
