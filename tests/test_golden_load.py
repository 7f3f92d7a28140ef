"""The daily load and feature job on two small batches built here.

All customers, e-mails and events below are made up for the test.
"""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidemark.operators.events import dedup_events
from tidemark.operators.features import customer_features
from tidemark.plans import features as feature_jobs
from tidemark.plans import reports
from tidemark.plans import load
from tidemark.sources.warehouse import Warehouse

FIRST_CSV = """customer_id,first_name,last_name,email,region,signup_date
1,Ana,Ito,ana@example.com,East,2024/01/01
2,Bo,Lund,bo@example.com,West,2023/12/01
2,Bo,Lunde,bo@example.com,West,2023/12/01
3,Cy,De Vos,cy@example.com,North,
4,Di,Roy,di@example.com,South,2024/02/05
5,Ed,Kim,ed@example.com,East,2023-01-31
,Flo,Ng,flo@example.com,West,2024/01/10"""

FIRST_JSON = """{"event_id":"e1","timestamp":"2024-01-30T15:00:00Z","user_id":1,"event_type":"click","page_url":"/a","duration_ms":120}
{"EVENT_ID":"e2","Timestamp":"2024-01-10T08:00:00Z","USER_ID":"1","Event_Type":"view","extra":{"x":1}}
{"event_id":"e3","timestamp":"2024-01-31T09:00:00Z","user_id":2}
{"event_id":"e3","timestamp":"2024-01-31T09:00:00Z","user_id":2}
{"event_id":"e4","timestamp":"2023-11-02T00:00:00Z","user_id":3}
{"event_id":"e5","timestamp":"2023-11-02T00:59:59+01:00","user_id":4}
{"event_id":"e6","timestamp":"2024-01-20T12:00:00Z","user_id":99}
{"event_id":null,"timestamp":"2024-01-29T12:00:00Z","user_id":5}"""

SECOND_CSV = """customer_id,first_name,last_name,email,region,signup_date
1,Ana,Ito,,West,2024/01/01
6,Gus,Oh,gus@example.com,North,2024/01/30"""

SECOND_JSON = """{"event_id":"e1","timestamp":"2024-01-31T01:00:00Z","user_id":1,"duration_ms":999}
{"event_id":"e7","timestamp":"2024-01-30T00:00:00Z","user_id":6}"""

AS_OF = dt.date(2024, 1, 31)
RUN_1 = dt.datetime(2024, 1, 31, 6, tzinfo=dt.timezone.utc)
RUN_2 = dt.datetime(2024, 2, 1, 6, tzinfo=dt.timezone.utc)


def landed(spark, path, text):
    rows = [(path, i + 1, line) for i, line in enumerate(text.split("\n"))]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, line string")


def first_warehouse(spark, scratch) -> Warehouse:
    wh = Warehouse(spark, os.path.join(scratch, "wh"))
    wh.replace("signup_csv", landed(spark, "landing/customers/dt=2024-01-31/a.csv", FIRST_CSV))
    wh.replace("click_json", landed(spark, "landing/clickstream/dt=2024-01-31/a.json", FIRST_JSON))
    return wh


def table_rows(df) -> list[str]:
    """Rows of a table as a sorted list, for order-free comparison."""
    return sorted(repr(tuple(row)) for row in df.collect())


def features_wide(wh):
    rows = customer_features(wh.read("customer_dim"), wh.read("click_facts"), AS_OF).collect()
    wide = {}
    for r in rows:
        wide.setdefault(r.customer_id, {})[r.feature_name] = r.feature_value
    return wide


def test_first_load(spark, scratch):
    wh = first_warehouse(spark, scratch)
    audit = load.star_schema_load(wh, RUN_1).collect()
    assert wh.read("raw_customers").count() == 7
    assert wh.read("raw_clickstream").count() == 8
    checks = {r.check_name: (r.status, r.result_value, r.message) for r in wh.read("dq_log").collect()}
    assert checks == {
        "Null customer_id check": ("FAILED", 1, "1 NULL customer_id(s) found"),
        "Unique customer_id check": ("FAILED", 2, "2 duplicate customer_id(s) found"),
        "Row count check": ("PASSED", 7, "Rows exist"),
    }
    assert wh.read("customer_dim").count() == 5
    facts = wh.read("click_facts")
    assert facts.count() == 7
    assert facts.where(F.col("event_id") == "e3").count() == 2
    assert [(r.log_id, r.step_name, r.records_loaded) for r in audit] == [
        (1, "load_csv", None), (2, "load_csv", 7), (3, "load_json", None), (4, "load_json", 8),
        (5, "load_dim_customer", None), (6, "load_fact_click_events", 7)]
    wide = features_wide(wh)
    assert wide == {
        "1": {"days_since_signup": 30, "days_since_last_activity": 0},
        "2": {"days_since_signup": 61, "days_since_last_activity": -1},
        "3": {"days_since_signup": None, "days_since_last_activity": 90},
        "4": {"days_since_signup": -5, "days_since_last_activity": 9999},
        "5": {"days_since_signup": 365, "days_since_last_activity": 9999},
    }


def test_second_load_and_rerun(spark, scratch):
    wh = first_warehouse(spark, scratch)
    load.star_schema_load(wh, RUN_1)
    first_created = {r.customer_id: r.created_at for r in wh.read("customer_dim").collect()}
    wh.replace("signup_csv", landed(spark, "landing/customers/dt=2024-02-01/b.csv", SECOND_CSV))
    wh.replace("click_json", landed(spark, "landing/clickstream/dt=2024-02-01/b.json", SECOND_JSON))
    audit = load.star_schema_load(wh, RUN_2).collect()
    assert audit[-1].records_loaded == 1 and audit[0].log_id == 7
    latest = wh.read("dq_log").where(F.col("run_time") == F.lit(RUN_2)).collect()
    assert {(r.check_name, r.status, r.result_value) for r in latest} == {
        ("Null customer_id check", "PASSED", 0), ("Unique customer_id check", "PASSED", 2),
        ("Row count check", "PASSED", 2)}
    dim = {r.customer_id: r for r in wh.read("customer_dim").collect()}
    assert len(dim) == 6
    assert dim["1"].email is None and dim["1"].region == "West"
    assert dim["1"].created_at == first_created["1"]
    assert dim["2"].email == "bo@example.com"
    facts = wh.read("click_facts")
    assert facts.count() == 8
    assert facts.where(F.col("event_id") == "e1").first().duration_ms == 120
    wide = features_wide(wh)
    assert len(wide) == 6 and wide["6"] == {"days_since_signup": 1, "days_since_last_activity": 1}
    before = (table_rows(wh.read("customer_dim")),
              table_rows(wh.read("click_facts")))
    load.star_schema_load(wh, RUN_2)
    after = (table_rows(wh.read("customer_dim")),
             table_rows(wh.read("click_facts")))
    assert before == after


@pytest.mark.parametrize("stop_before", load.STEPS[1:])
def test_restart_equals_clean_run(spark, scratch, stop_before):
    clean = first_warehouse(spark, os.path.join(scratch, "clean"))
    load.star_schema_load(clean, RUN_1)
    wh = first_warehouse(spark, os.path.join(scratch, "stopped"))
    with pytest.raises(load.StopRequested):
        load.star_schema_load(wh, RUN_1, stop_before=stop_before)
    load.star_schema_load(wh, RUN_1)
    for table in ("raw_customers", "raw_clickstream", "customer_dim", "click_facts"):
        assert table_rows(wh.read(table)) == \
            table_rows(clean.read(table)), table


def test_conflicting_rows_for_a_stored_key_fail_before_writing(spark, scratch):
    wh = first_warehouse(spark, scratch)
    load.star_schema_load(wh, RUN_1)
    conflict = "customer_id,first_name,last_name,email,region,signup_date\n" \
               "1,Ana,Ito,a1@example.com,East,2024/01/01\n1,Ana,Ito,a2@example.com,East,2024/01/01"
    wh.replace("signup_csv", landed(spark, "landing/customers/c.csv", conflict))
    before = table_rows(wh.read("customer_dim"))
    with pytest.raises(Exception):
        load.star_schema_load(wh, RUN_2)
    assert table_rows(wh.read("customer_dim")) == before
    errors = wh.read("run_log").where(F.col("log_level") == "ERROR").collect()
    assert [r.step_name for r in errors] == ["load_dim_customer"]


def test_snapshot_day_is_replaced_and_catalog_keeps_ids(spark, scratch):
    wh = first_warehouse(spark, scratch)
    load.star_schema_load(wh, RUN_1)
    feature_jobs.publish_snapshot(wh, AS_OF, RUN_1)
    catalog = {r.feature_name: r for r in wh.read("feature_registry").collect()}
    assert catalog["days_since_signup"].last_updated_at is None
    snap = feature_jobs.publish_snapshot(wh, AS_OF, RUN_2)
    assert snap.count() == 10
    assert snap.where(F.col("feature_id").isNull()).count() == 0
    again = {r.feature_name: r for r in wh.read("feature_registry").collect()}
    assert again["days_since_signup"].feature_id == catalog["days_since_signup"].feature_id
    assert again["days_since_signup"].created_at == catalog["days_since_signup"].created_at
    assert again["days_since_signup"].last_updated_at is not None
    empty = wh.spark.createDataFrame([], wh.read("feature_snapshots").schema)
    cleared = wh.replace_partition("feature_snapshots", "feature_date", AS_OF.isoformat(), empty)
    assert cleared.count() == 0


def test_feature_versions_side_by_side(spark, scratch):
    wh = first_warehouse(spark, scratch)
    load.star_schema_load(wh, RUN_1)
    rows = feature_jobs.publish_versions(wh, AS_OF, RUN_1).collect()
    recency = {(r.customer_id, r.version): r.feature_value for r in rows
               if r.feature_name == "days_since_last_activity"}
    assert recency[("1", 1)] == 0 and recency[("1", 2)] == 1
    assert recency[("2", 1)] == -1 and recency[("2", 2)] == 0
    assert recency[("5", 1)] == 9999 and recency[("5", 2)] == 9999
    assert {r.version for r in rows if r.feature_name == "days_since_signup"} == {1}
    versions = {(r.feature_name, r.version) for r in wh.read("feature_versions").collect()}
    assert versions == {("days_since_signup", 1), ("days_since_last_activity", 1),
                        ("days_since_last_activity", 2)}


def test_clean_events_extend_by_load(spark, scratch):
    wh = Warehouse(spark, os.path.join(scratch, "wh"), seed=data_dir("odd"))
    facts = wh.read("click_facts")
    last_load = facts.agg(F.max("created_at")).first()[0]
    wh.replace("click_facts", facts.where(F.col("created_at") < F.lit(last_load)))
    load.refresh_clean_events(wh)
    wh.replace("click_facts", facts)
    extended = load.refresh_clean_events(wh)
    full = dedup_events(facts)
    assert table_rows(extended) == table_rows(full)


def test_reports_ignore_an_outdated_clean_table(spark, scratch):
    source = data_dir("sf0.001")
    folder = os.path.join(scratch, "tables")
    os.makedirs(folder)
    for name in os.listdir(source):
        os.symlink(os.path.join(source, name), os.path.join(folder, name))
    before = table_rows(reports.daily_active_users(spark, folder))
    wh = Warehouse(spark, folder, seed=folder)
    wh.replace("clean_click_events", wh.read("click_facts").limit(1))
    assert table_rows(reports.daily_active_users(spark, folder)) == before
