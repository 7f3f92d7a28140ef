"""Atomic table writes, and physical plans that push work to the scan and stay in the JVM."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidemark.plans import pipeline, reports
from tidemark.sources.warehouse import Warehouse


def plan_of(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_failed_replace_keeps_previous_content(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.replace("t", spark.range(10).withColumn("v", F.col("id") * 2))
    broken = spark.range(10).withColumn("v", F.when(F.col("id") == 7, F.raise_error(F.lit("boom")))
                                        .otherwise(F.col("id")))
    with pytest.raises(Exception):
        wh.replace("t", broken)
    assert sorted(r.v for r in wh.read("t").collect()) == [i * 2 for i in range(10)]


def test_partition_replace_clears_a_day(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), seed=data_dir("sf0.001"))
    days = sorted(r.feature_date for r in wh.read("feature_snapshots").select("feature_date").distinct().collect())
    empty = spark.createDataFrame([], wh.read("feature_snapshots").schema)
    after = wh.replace_partition("feature_snapshots", "feature_date", days[-1].isoformat(), empty)
    left = sorted(r.feature_date for r in after.select("feature_date").distinct().collect())
    assert left == days[:-1]


def test_lookback_reaches_the_scan(spark):
    df = pipeline.customer_features(spark, data_dir("sf0.001"), as_of="2024-06-30")
    plan = plan_of(df)
    assert "GreaterThanOrEqual(event_time" in plan
    assert "ReadSchema: struct<user_id:bigint,event_time:timestamp>" in plan


@pytest.mark.parametrize("name", ["daily_active_users", "click_sessions", "page_transitions",
                                  "conversion_funnel", "customer_360", "engagement_by_region",
                                  "top_pages_daily", "campaign_attribution"])
def test_reports_stay_in_the_jvm(spark, name):
    plan = plan_of(getattr(reports, name)(spark, data_dir("sf0.001")))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct",
                      "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden
