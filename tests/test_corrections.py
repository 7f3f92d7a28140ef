"""Undoing a load and erasing a person, with expected rows written by hand. All people and events are made up."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tests.helpers import data_dir
from tidemark.plans import load
from tidemark.plans.corrections import LOADED_TABLES, erase_person, undo_load
from tidemark.schemas import TABLES
from tidemark.sources.warehouse import Warehouse

MORNING = dt.datetime(2024, 3, 1, 6, tzinfo=dt.timezone.utc)
HEADER = "customer_id,first_name,last_name,email,region,signup_date"


def content(table) -> list:
    return sorted(map(str, table.collect()))


def fill(wh: Warehouse, **rows) -> None:
    for name, values in rows.items():
        wh.append(name, wh.spark.createDataFrame(values, TABLES[name]))


def customer(i: str, email: str | None):
    return i, "Ann", email, dt.date(2024, 1, 1), "East", True, MORNING


def click(i: str, user: int | None):
    return i, user, "page_view", "/", 1, MORNING, MORNING


def test_undone_load_leaves_every_table_as_before(spark, scratch):
    wh = Warehouse(spark, scratch)
    fill(wh, customer_dim=[customer("1", "old@x"), customer("2", "b@x"), customer("2", "b@x")],
         click_facts=[click("a", 1), click("a", 1)], run_log=[], dq_log=[],
         signup_csv=[("c.csv", n, line) for n, line in enumerate([HEADER, "1,Ann,,new@x,East,2024-01-01",
                                                                 "3,Cy,,c@x,West,2024-01-02"], 1)],
         click_json=[("c.json", 1, json.dumps({"event_id": "b", "user_id": 1}))])
    before, names = wh.versions(list(LOADED_TABLES)), ["customer_dim", "click_facts"]
    rows = {name: content(wh.read(name)) for name in names}
    load.star_schema_load(wh, MORNING + dt.timedelta(days=1))
    open_report = wh.read("customer_dim")
    counts = {tuple(r) for r in undo_load(wh, before).collect()}
    assert counts == {("raw_customer_demographics", 0, 2, 2, 0), ("raw_clickstream", 0, 1, 1, 0),
                      ("dim_customer", 3, 4, 2, 1), ("fact_click_events", 2, 3, 1, 0)}
    assert {name: content(wh.read(name)) for name in names} == rows
    assert open_report.count() == 4  # a report that began before the undoing keeps its rows
    assert wh.read("run_log").count() > 0
    assert all(r.rows_removed == r.rows_restored == 0 for r in undo_load(wh, before).collect())


@pytest.fixture()
def people(spark, scratch):
    """Customer 1 and 7 are one person; 2 is another. Landed lines name the person in every way that counts."""
    wh = Warehouse(spark, scratch)
    csv = [HEADER, "7,Ann,,A@x ,East,2024-01-01", '" 1 ",broken', "007,Ann,,other@x,East,2024-01-01", "x,,, a@X,too,many,fields\r",
           "2,Bo,,b@x,West,2024-01-01", "17,Di,,aa@x,West,2024-01-01", ""]
    clicks = ['{"event_id": "a", "USER_ID": "7"}', '{"user_id": 1, "timestamp": "broken"}', '{"user_id": 2, "page_url": "/1"}',
              '{"user_id": 17}', '[{"user_id": 1}]', '{"user_id": 1} {"user_id": 1}', "not json, user_id 1", ""]
    fill(wh, customer_dim=[customer("1", " A@X"), customer("1", None), customer("2", "b@x"), customer("3", None)],
         feature_snapshots=[(i, 1, "f", 1, dt.date(2024, 1, 1), MORNING) for i in "127"],
         signup_csv=[("any.txt", n, line) for n, line in enumerate(csv, 1)],
         click_json=[("c.json", n, line) for n, line in enumerate(clicks, 1)])
    fill(wh, signup_csv=[("c.csv", 1, HEADER), ("c.csv", 2, csv[1])])
    return wh


def test_erased_person_is_gone_from_every_table(spark, people):
    wh = people
    fill(wh, click_facts=[click("a", 1), click("a", 1), click("b", 2), click("c", None)])
    fill(wh, click_facts=[click("d", 2)])
    untouched = wh.versions(["click_facts"])["click_facts"]["folders"][1]
    counts = {tuple(r) for r in erase_person(wh, "a@x ").collect()}
    assert counts == {("customer_dim", 4, 2), ("feature_snapshots", 3, 2), ("click_facts", 5, 2),
                      ("signup_csv", 10, 5), ("click_json", 8, 2)}
    assert untouched in wh.versions(["click_facts"])["click_facts"]["folders"]
    assert {r.event_id for r in wh.read("click_facts").collect()} == {"b", "c", "d"}
    assert {r.line.split(",")[0] for r in wh.read("signup_csv").collect()} == {"customer_id", "2", "17", ""}
    assert all(r.rows_erased == 0 for r in erase_person(wh, "a@x").collect())


def test_rows_leave_single_files_of_a_partitioned_table(spark, people):
    wh = people
    rows = spark.range(40).select(*[F.lit(None).cast(f.dataType).alias(f.name) for f in TABLES["click_facts"].fields[2:]],
                                  F.col("id").cast("string").alias("event_id"), (F.col("id") % 4).alias("user_id"),
                                  F.concat(F.lit("a b%"), F.col("id") % 2).alias("part"))
    wh.replace("numbers", rows.repartition(2, "user_id"), partition_by=["part"])
    assert wh.remove("numbers", "user_id", spark.createDataFrame([(1,), (9,)], "u bigint")) == (40, 10)
    assert {(r.user_id, r.part) for r in wh.read("numbers").collect()} == {(0, "a b%0"), (2, "a b%0"), (3, "a b%1")}
    left = wh.replace_partition("numbers", "part", "a b%1", wh.read("numbers").limit(0))
    assert left.count() == 20


def test_seeded_table_loses_rows_without_change_of_the_seed(spark, scratch):
    wh = Warehouse(spark, scratch, seed=data_dir("odd"))
    before = wh.read("customer_dim").count()
    one = wh.read("customer_dim").select("customer_id").limit(1)
    total, removed = wh.remove("customer_dim", "customer_id", spark.createDataFrame(one.collect(), one.schema))
    assert total == before and removed >= 1 and wh.read("customer_dim").count() == before - removed
    assert Warehouse(spark, data_dir("odd"), seed=data_dir("odd")).read("customer_dim").count() == before
