"""Loads lose nothing: stops inside a table swap, reruns, broken logs, odd lines."""

from __future__ import annotations

import datetime as dt

import pytest

from tests.helpers import data_dir
from tidemark.operators import ingest
from tidemark.operators.graph import connected_components
from tidemark.plans import load
from tidemark.schemas import TABLES
from tidemark.sources import warehouse
from tidemark.sources.warehouse import Warehouse

RUN = dt.datetime(2024, 7, 2, 2, tzinfo=dt.timezone.utc)


def test_readers_and_stops_at_any_step_see_the_old_or_the_new_table(spark, scratch, monkeypatch):
    wh, reader = Warehouse(spark, scratch), Warehouse(spark, scratch)
    wh.replace("numbers", spark.range(3))
    opened, seen, create = wh.read("numbers"), [], warehouse._create_text

    def look(*args):
        seen.append(reader.read("numbers").count())  # the new rows are written, but not published
        create(*args)
        seen.append(reader.read("numbers").count())

    def stop_while_writing(spark, path, text):
        create(spark, path, text[:20])
        raise InterruptedError

    with monkeypatch.context() as m:
        m.setattr(warehouse, "_create_text", look)
        wh.replace("numbers", spark.range(5))
        wh.append("numbers", spark.range(2))
        m.setattr(warehouse, "_create_text", stop_while_writing)
        with pytest.raises(InterruptedError):
            wh.replace("numbers", spark.range(9))
    assert seen == [3, 5, 5, 7] and opened.count() == 3
    assert reader.read("numbers").count() == 7
    assert wh.replace("numbers", spark.range(1)).count() == 1


def test_an_append_leaves_the_seed_where_it_is(spark, scratch):
    spark.range(3).write.parquet(f"{scratch}/seed/numbers.parquet")
    wh = Warehouse(spark, f"{scratch}/root", seed=f"{scratch}/seed")
    wh.append("numbers", spark.range(3, 5))
    assert sorted(r.id for r in wh.read("numbers").collect()) == [0, 1, 2, 3, 4]
    assert spark.read.parquet(f"{scratch}/root/numbers").count() == 2


def test_a_restart_forgets_only_what_the_stopped_attempt_inserted(spark, scratch):
    # Customers made up for the test. Id 7 was stored at the same run time by another run, and is inactive.
    wh = Warehouse(spark, scratch)
    stored = spark.createDataFrame([("7", "A", None, None, None, False, RUN)], TABLES["customer_dim"])
    wh.replace("customer_dim", stored)
    header = "customer_id,first_name,last_name,email,region,signup_date"
    lines = [header, "7,B,x,b@x.example,east,", "8,C,x,c@x.example,east,", "8,D,x,c@x.example,east,"]
    wh.replace("signup_csv", spark.createDataFrame([("a.csv", i, x) for i, x in enumerate(lines, 1)], TABLES["signup_csv"]))
    wh.replace("click_json", spark.createDataFrame([], TABLES["click_json"]))
    with pytest.raises(load.StopRequested):
        load.star_schema_load(wh, RUN, stop_before=load.LOAD_FACT)
    load.star_schema_load(wh, RUN)  # two rows of the new id 8 would conflict if it counted as stored
    rows = sorted((r.customer_id, r.first_name, r.is_active) for r in wh.read("customer_dim").collect())
    assert rows == [("7", "B", False), ("8", "C", True), ("8", "D", True)]
    with pytest.raises(Exception, match="several source rows"):
        load.star_schema_load(wh, RUN)  # the load had ended, so this is another run


def test_a_missing_table_is_an_error(spark, scratch):
    with pytest.raises(FileNotFoundError):
        Warehouse(spark, scratch).read("click_facts")


def test_a_rerun_with_another_file_keeps_all_customers(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = TABLES.get("raw_customers")
    for number in (1, 2):
        row = {"customer_id": number, "email": f"c{number}@example.com"}
        wh.replace("raw_customers", spark.createDataFrame([tuple(row.get(f) for f in schema.fieldNames())], schema))
        load.merge_dimension(wh, load.Audit(wh), RUN)
    assert {r["customer_id"] for r in wh.read("customer_dim").collect()} == {"1", "2"}


def test_a_log_that_cannot_be_written_does_not_stop_the_load(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch)
    monkeypatch.setattr(wh, "append", lambda *a, **k: (_ for _ in ()).throw(OSError("read-only")))
    with load.Audit(wh) as audit:
        audit.log("INFO", "load_csv", "started")


def test_long_quoted_fields_and_quoted_empty_keys(spark):
    long = '"' + 'a,""b""' * 150_000 + '"'  # made up for the test
    lines = [("x.csv", 1, "header"), ("x.csv", 2, f"1,{long},b,c,d,2024/01/02"), ("x.csv", 3, '"",b,,,"d ""e""",""'),
             ("x.csv", 4, '1,a"b,c,d,e,')]
    valid, rejects = ingest.parse_customer_csv(spark.createDataFrame(lines, "file_path string, line_no long, line string"))
    rows = {r["customer_id"]: r for r in valid.collect()}
    assert rows[1]["first_name"] == 'a,"b"' * 150_000
    assert (rows[None]["first_name"], rows[None]["region"], rows[None]["signup_date"]) == ("b", 'd "e"', None)
    assert [r["line_no"] for r in rejects.collect()] == [4]


def test_large_ids_beside_nulls_half_characters_and_minute_times(spark):
    lines = ['{"event_id": "a", "user_id": 1234567890123456789, "timestamp": "2024-01-01T10:00Z"}',
             '{"event_id": "b", "user_id": null}', '{"event_id": "c", "page_url": "\\ud83d"}']  # made up for the test
    df = spark.createDataFrame([("x.json", i, line) for i, line in enumerate(lines)],
                               "file_path string, line_no long, line string").coalesce(1)
    valid, rejects = ingest.parse_click_json(df)
    assert {r["event_id"]: r["user_id"] for r in valid.collect()} == {"a": 1234567890123456789, "b": None}
    assert [r["reason"] for r in rejects.collect()] == ["json"]


def test_a_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b").union(spark.createDataFrame([(900, 901)], "a long, b long"))
    found = {r["node"]: r["component"] for r in connected_components(links).collect()}
    assert found == {**dict.fromkeys(range(301), 0), 900: 900, 901: 900}


def test_an_error_while_checking_is_logged_and_stops_the_load(spark, scratch, monkeypatch):
    wh = Warehouse(spark, scratch, seed=data_dir("sf0.001"))

    def broken(raw):
        raise ValueError("no checks today")

    monkeypatch.setattr(load.quality, "customer_key_checks", broken)
    history = wh.read("dq_log").count()
    with pytest.raises(ValueError, match="no checks today"):
        load.star_schema_load(wh, "2024-07-02T02:00:00Z")
    assert wh.read("dq_log").count() == history + 1
    row = wh.read("dq_log").where("run_time = '2024-07-02 02:00:00'").collect()
    assert [(r.check_name, r.status) for r in row] == [("DQ Check Exception", "ERROR")]
    last = wh.read("run_log").orderBy("log_id", ascending=False).first()
    assert (last.log_level, last.step_name, last.error_details) == ("ERROR", "dq_checks", "no checks today")
