"""Upkeep of derived history tables, with expected rows written by hand. All events and customers are made up."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.operators import ingest, reports
from tidemark.operators.baskets import viewed_together
from tidemark.operators.customer_history import customer_versions
from tidemark.operators.landed_schema import CLICK_TYPES, key_types
from tidemark.plans.stored_history import refresh_session_table, restate_summary, summary_of_days
from tidemark.schemas import TABLES
from tidemark.sources.warehouse import Warehouse


def at(day: int, hour: int = 0, minute: int = 0) -> dt.datetime:
    return dt.datetime(2024, 3, day, hour, minute, tzinfo=dt.timezone.utc)


def event(i: str, user: int, time: dt.datetime, load: int, kind: str = "page_view", ms: int = 1):
    return i, user, kind, f"/{i}", ms, time, at(load, 2)


def sessions(table) -> set:
    return {(r.user_id, r.session_start.strftime("%d %H:%M"), r.session_end.strftime("%d %H:%M"), r.events, r.landing_url,
             r.purchases, r.load_date.day) for r in table.collect()}


def test_late_events_change_only_the_sessions_near_them(spark, scratch):
    wh = Warehouse(spark, scratch)
    schema = TABLES["click_facts"]
    first = [event("a", 1, at(1, 10), 2), event("b", 1, at(1, 10, 50), 2), event("c", 2, at(1, 9), 2, "purchase"),
             event("d", 3, at(2, 1, 45), 2)]
    wh.append("click_facts", spark.createDataFrame(first, schema))
    one, two = (1, "01 10:00", "01 10:00", 1, "/a", 0, 2), (1, "01 10:50", "01 10:50", 1, "/b", 0, 2)
    other = (2, "01 09:00", "01 09:00", 1, "/c", 1, 2)
    assert sessions(refresh_session_table(wh)) == {one, two, other}  # user 3 may still be active

    # A late event joins both sessions of user 1; an id that comes again, with another time, is no new event.
    second = [event("e", 1, at(1, 10, 25), 3, " Purchase"), event("c", 2, at(1, 9, 10), 3)]
    wh.append("click_facts", spark.createDataFrame(second, schema))
    joined, closed = (1, "01 10:00", "01 10:50", 3, "/a", 1, 3), (3, "02 01:45", "02 01:45", 1, "/d", 0, 3)
    assert sessions(refresh_session_table(wh)) == {joined, other, closed}
    assert sessions(refresh_session_table(wh)) == {joined, other, closed}

    # Exactly the gap before a stored session: it starts earlier now. Of earlier loads only ids are read, so
    # their other columns can be gone.
    gone = [F.lit(None).cast(f.dataType).alias(f.name) for f in schema.fields[1:-1]]
    wh.replace("click_facts", wh.read("click_facts").select("event_id", *gone, "created_at"))
    third = [event("f", 2, at(1, 8, 30), 4), event("g", 4, at(9), 4), event("h", 1, at(1, 11, 21), 4)]
    wh.append("click_facts", spark.createDataFrame(third, schema))
    later = (1, "01 11:21", "01 11:21", 1, "/h", 0, 4)
    assert sessions(refresh_session_table(wh)) == {joined, later, closed, (2, "01 08:30", "01 09:00", 2, "/f", 1, 4)}


def test_customer_versions_start_when_an_attribute_changes(spark):
    signup = dt.date(2024, 1, 5)
    stored = [("1", "Ann", "old@x", signup, "East", True, at(1)), ("1", "Ann", "a@x", signup, None, True, at(2)),
              ("3", "Cy", None, None, None, True, at(1))]
    path = "landing/customers/dt=2024-07-{}/{}.csv".format
    records = [(path("01", "b"), 2, 1, "Ann", "x", "a@x", None, signup),  # equals the stored row
               (path("03", "a"), 9, 1, "Ann", "x", "early@x", None, signup), (path("03", "b"), 2, 1, "Ann", "x", "b@x", None, signup),
               (path("02", "late"), 2, 1, "Ann", "x", "b@x", None, signup), (path("04", "a"), 2, 1, "Ann", "x", "a@x", None, signup),
               (path("02", "a"), 2, 2, None, "x", None, None, None), (path("02", "a"), 3, None, "No", "id", None, None, None)]
    table = customer_versions(
        spark.createDataFrame(stored, TABLES["customer_dim"]),
        spark.createDataFrame(records, "file_path string, line_no long, " + ", ".join(
            f"{f.name} {f.dataType.simpleString()}" for f in TABLES["raw_customers"].fields)))
    july = lambda day: day and dt.date(2024, 7, day)
    assert {(r.customer_id, r.first_name, r.email, r.valid_from, r.valid_to) for r in table.collect()} == {
        ("1", "Ann", "a@x", None, july(2)), ("1", "Ann", "b@x", july(2), july(4)), ("1", "Ann", "a@x", july(4), None),
        ("2", None, None, july(2), None), ("3", "Cy", None, None, None)}


def test_keys_and_types_of_landed_records(spark):
    lines = [("a", '{"EVENT_ID":"x","user_id":"5","duration_ms":1.0,"timestamp":null,"event_type":"t","page_url":"u"}'),
             ("b", '{"event_id":7,"user_id":5,"duration_ms":2,"new":{"user_id":1},"New":{}}'), ("b", "[1]"), ("b", "{"), ("b", "")]
    found = key_types(spark.createDataFrame([(f, 1, x) for f, x in lines], TABLES["click_json"]), CLICK_TYPES).collect()
    assert {tuple(r) for r in found} == {
        ("event_id", "string", 1, 1, "a", "ok"), ("event_id", "integer", 1, 1, "b", "retyped"),
        ("user_id", "string", 1, 1, "a", "retyped"), ("user_id", "integer", 1, 1, "b", "ok"),
        ("duration_ms", "decimal", 1, 1, "a", "retyped"), ("duration_ms", "integer", 1, 1, "b", "ok"),
        ("timestamp", "null", 1, 1, "a", "ok"), ("timestamp", "missing", 1, 1, "b", "missing"),
        ("event_type", "string", 1, 1, "a", "ok"), ("event_type", "missing", 1, 1, "b", "missing"),
        ("page_url", "string", 1, 1, "a", "ok"), ("page_url", "missing", 1, 1, "b", "missing"),
        ("new", "object", 1, 1, "b", "extra")}


def test_events_before_signup_are_no_retention(spark):
    customers = [(str(i), None, None, dt.date(2024, 3, 10), None, True, at(1)) for i in (1, 2, 3)]
    events = [event("a", 1, at(9, 23, 59), 20), event("b", 2, at(10), 20), event("c", 3, at(1), 20), event("d", 3, at(11), 20)]
    found = reports.signup_cohort_retention(spark.createDataFrame(customers, TABLES["customer_dim"]),
                                            spark.createDataFrame(events, TABLES["click_facts"])).collect()
    assert [tuple(r) for r in found] == [(dt.date(2024, 3, 1), 0, 3, 2, 2 / 3)]


def test_the_loads_run_without_python_workers(spark):
    lines = spark.createDataFrame([], TABLES["click_json"])
    for df in (*ingest.parse_click_json(lines), *ingest.parse_customer_csv(lines)):
        plan = df._jdf.queryExecution().executedPlan().toString()
        assert "EvalPython" not in plan and "MapIn" not in plan


def test_only_days_whose_figures_change_are_written_again(spark, scratch):
    wh, schema = Warehouse(spark, scratch), TABLES["click_facts"]
    wh.append("click_facts", spark.createDataFrame([event("a", 1, at(1), 5), event("b", 1, at(2), 5, None)], schema))
    wh.replace("daily_engagement_summary", reports.daily_engagement_summary(wh.read("click_facts")), partition_by=["event_date"])
    files = lambda: {f.rsplit("/", 1)[1] for f in wh.read("daily_engagement_summary").inputFiles() if "event_date=2024-03-01" in f}
    untouched = files()
    # One more event of a known user, one of a new type, and a copy that says nothing new.
    new = spark.createDataFrame([event("c", 1, at(2, 1), 6, None, 4), event("d", None, at(3), 6, " Click", None), event("d", None, at(3), 6, " Click", None)], schema)
    wh.append("click_facts", new)
    rows = {tuple(r) for r in restate_summary(wh, new).collect()}
    assert rows == {(dt.date(2024, 3, 2), None, 1, 2, 1, 1, 1, 5), (dt.date(2024, 3, 3), "click", 0, 1, 0, 0, None, None)}
    assert files() == untouched and wh.read("daily_engagement_summary").count() == 3
    assert restate_summary(wh, new).count() == 0


def test_days_are_summed_up_from_one_pass_over_the_fact(spark, scratch):
    wh = Warehouse(spark, scratch)
    wh.append("click_facts", spark.createDataFrame([
        event("a", 1, at(1), 5), event("a", 1, at(2), 6),  # the copy loaded first counts, on a day not asked for
        event("b", 1, at(3), 6), event("b", 1, at(2), 5),
        event("c", 2, at(2), 5, None, None), event("c", 2, at(2), 5, None, None),
        event(None, 3, at(2), 5), event("d", 3, None, 5)], TABLES["click_facts"]))
    found = summary_of_days(wh.read("click_facts"), [at(2).date()])
    plan = found._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("parquet") == 1 and "Join" not in plan
    scan = found._jdf.queryExecution().executedPlan().toString().split("ReadSchema:")[1]
    assert "page_url" not in scan and "event_time" in scan
    assert {(r.event_type, r.events, r.users) for r in found.collect()} == {("page_view", 1, 1), (None, 1, 1)}
    assert summary_of_days(wh.read("click_facts"), []).count() == 0


def test_large_baskets_are_paired_in_chunks(spark):
    baskets = [(1, at(1).date(), p) for p in "abcdefg"] + [(2, at(1).date(), p) for p in "ab"] + [(1, at(2).date(), p) for p in "az"]
    table = spark.createDataFrame(baskets, "user_id long, day date, product string")
    found = {(r.product, r.related_rank): tuple(r)[2:] for r in viewed_together(table, top=3, chunk=2).collect()}
    assert [found["a", k] for k in (1, 2, 3)] == [("b", 2, 2 / 3), ("c", 1, 1 / 3), ("d", 1, 1 / 3)]
    assert found["b", 1] == ("a", 2, 1.0) and found["z", 1] == ("a", 1, 1.0) and ("z", 2) not in found
    assert len(found) == 7 * 3 + 1
