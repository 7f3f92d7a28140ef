"""Edge cases of checks, features and the catalog, on rows built here."""

from __future__ import annotations

import datetime as dt
import hashlib

from pyspark.sql import functions as F

from tidemark.operators import catalog, features, quality


def test_checks_on_an_empty_load(spark):
    empty = spark.createDataFrame([], "customer_id bigint")
    rows = {r.check_name: (r.status, r.result_value, r.message)
            for r in quality.customer_key_checks(empty).collect()}
    assert rows == {
        "Null customer_id check": ("PASSED", 0, "No NULLs found"),
        "Unique customer_id check": ("PASSED", 0, "All values unique"),
        "Row count check": ("FAILED", 0, "No rows found in raw_customer_demographics"),
    }


def test_null_keys_count_as_duplicates(spark):
    keys = spark.createDataFrame([(1,), (2,), (None,)], "customer_id bigint")
    rows = {r.check_name: r.result_value for r in quality.customer_key_checks(keys).collect()}
    assert rows == {"Null customer_id check": 1, "Unique customer_id check": 1, "Row count check": 3}


def test_no_events_in_the_lookback_gives_the_sentinel(spark):
    # Made-up customers and a click far outside the lookback.
    customers = spark.createDataFrame([("1", dt.date(2024, 1, 1)), ("2", None)],
                                      "customer_id string, signup_date date")
    events = spark.createDataFrame(
        [(1, dt.datetime(2023, 1, 1, tzinfo=dt.timezone.utc)), (None, None)],
        "user_id bigint, event_time timestamp")
    rows = features.customer_features(customers, events, dt.date(2024, 1, 31)).collect()
    values = {(r.customer_id, r.feature_name): r.feature_value for r in rows}
    assert values == {("1", "days_since_signup"): 30, ("1", "days_since_last_activity"): 9999,
                      ("2", "days_since_signup"): None, ("2", "days_since_last_activity"): 9999}


def test_unknown_feature_names_keep_their_rows(spark):
    stored = spark.createDataFrame([(5, "days_since_signup")], "feature_id bigint, feature_name string")
    rows = spark.createDataFrame([("c", "days_since_signup", 1), ("c", "other", 2)],
                                 "customer_id string, feature_name string, feature_value bigint")
    got = {r.feature_name: r.feature_id for r in catalog.attach_feature_ids(rows, stored).collect()}
    assert got == {"days_since_signup": 5, "other": None}


def test_feature_ids_are_stable_md5_prefixes(spark):
    name = "days_since_last_activity"
    expected = int(hashlib.md5(name.encode("utf-8")).hexdigest()[:15], 16)
    got = spark.range(1).select(catalog.feature_id(F.lit(name)).alias("id")).first().id
    assert got == expected
