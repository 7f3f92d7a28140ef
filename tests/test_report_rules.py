"""Rules of single reports, with expected rows written by hand."""

from __future__ import annotations

import datetime as dt
import os

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidemark.operators import reports
from tidemark.plans.reports import fact_partitioned_write

FACT = ("event_id string, user_id bigint, event_type string, page_url string, "
        "duration_ms bigint, event_time timestamp, created_at timestamp")
T = dt.datetime(2024, 3, 1, 10, tzinfo=dt.timezone.utc)


def click(i, url="/x", ms=1, user=1, kind="page_view"):
    return f"e{i}", user, kind, url, ms, T, T


def test_dwell_time_takes_the_lower_median(spark):
    # Made-up clicks.
    times = {"/even": [40, 10, 30, 20], "/odd": [900_000, 5, 5], "/one": [0], "/ties": [7, 7, 7, 8, 9, 9]}
    rows = [click(f"{page}{i}", page + "?q=1", ms) for page, values in times.items() for i, ms in enumerate(values)]
    rows += [click("a", "/even", None), click("b", "/even", -1), click("c", None, 3)]
    found = {r.page: r[1:] for r in reports.page_dwell_time(spark.createDataFrame(rows, FACT)).collect()}
    assert found == {"/even": (4, 25.0, 20, 40), "/odd": (3, 900_010 / 3, 5, 900_000), "/one": (1, 0.0, 0, 0),
                     "/ties": (6, 47 / 6, 7, 9)}


def test_search_terms_with_a_stray_percent_sign_count(spark):
    # Made-up searches.
    rows = [click(1, "/search?q=100%"), click(2, "/search?q=Red%20Shoes"), click(3, "/search?q="), click(4, "/search")]
    found = reports.search_terms_top(spark.createDataFrame(rows, FACT)).collect()
    assert [(r.term_rank, r.term) for r in found] == [(1, "100%"), (2, "red shoes")]


def test_days_are_written_by_several_tasks_in_time_order(spark):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.minPartitionSize", "1k")
    try:
        table = fact_partitioned_write(spark, data_dir("sf0.001"))
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.minPartitionSize")
    ranges = {}
    for path in {r.p for r in table.select(F.input_file_name().alias("p")).distinct().collect()}:
        times = pq.ParquetFile(path.removeprefix("file://")).read(["event_time"])["event_time"].to_pylist()
        known = [t for t in times if t is not None]
        assert known == sorted(known)
        if known:
            ranges.setdefault(os.path.dirname(path), []).append((known[0], known[-1]))
    assert max(map(len, ranges.values())) > 1
    for files in ranges.values():
        files.sort()
        assert all(a[1] <= b[0] for a, b in zip(files, files[1:]))
