"""Column expressions on values built here."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.functions.text import clean_event_type, clean_region, page_path, url_param, url_path
from tidemark.functions.time import elapsed_days, elapsed_hours, format_day, format_instant, utc_midnight


def test_text_functions(spark):
    # Made-up event types, regions and URLs.
    rows = [(" Page_View ", " west", "https://shop.example/p/a/b?utm_source=x&q=a+b#top"),
            (None, "N/A", "/search?q=%C3%A9t%C3%A9&utm_source="),
            ("click", None, None)]
    df = spark.createDataFrame(rows, "event_type string, region string, page_url string")
    out = df.select(clean_event_type("event_type").alias("t"), clean_region("region").alias("r"),
                    page_path("page_url").alias("p"), url_path("page_url").alias("u"),
                    url_param(F.col("page_url"), "utm_source").alias("s"),
                    url_param(F.col("page_url"), "utm_medium").alias("m")).collect()
    assert [tuple(r) for r in out] == [
        ("page_view", "West", "https://shop.example/p/a/b", "/p/a/b", "x", None),
        (None, "Unknown", "/search", "/search", "", None),
        ("click", "Unknown", None, None, None, None)]


def test_time_functions(spark):
    day = dt.date(2024, 1, 31)
    rows = [(dt.datetime(2024, 1, 30, 15, tzinfo=dt.timezone.utc),),
            (dt.datetime(2024, 1, 31, 9, tzinfo=dt.timezone.utc),),
            (None,)]
    df = spark.createDataFrame(rows, "t timestamp")
    out = df.select(elapsed_days("t", utc_midnight(day)).alias("d"),
                    elapsed_hours("t", utc_midnight(day)).alias("h"),
                    format_instant("t").alias("f"), format_day(F.to_date("t")).alias("g")).collect()
    assert [tuple(r) for r in out] == [(0, 9, "2024-01-30 15:00:00", "2024-01-30"),
                                       (-1, -9, "2024-01-31 09:00:00", "2024-01-31"),
                                       (None, None, None, None)]
