"""Jobs that keep derived tables up to date: closed sessions, customer versions and the daily summary."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest, session_table
from tidemark.operators.customer_history import customer_versions
from tidemark.operators.events import dedup_events
from tidemark.operators.merge import ids_stored
from tidemark.operators.reports import daily_engagement_summary
from tidemark.plans import load
from tidemark.plans.clock import resolve
from tidemark.plans.pipeline import open_warehouse
from tidemark.sources.warehouse import Warehouse

SESSIONS = "session_table"


def _loads(facts: DataFrame) -> list[tuple[dt.date, dt.datetime]]:
    """Each UTC date with loaded rows, and its latest ``created_at``: one row a day."""
    days = facts.groupBy(F.to_date("created_at").alias("day")).agg(F.unix_micros(F.max("created_at")).alias("latest"))
    epoch = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    return [(r.day, epoch + dt.timedelta(microseconds=r.latest)) for r in days.orderBy("day").collect()]


def refresh_session_table(wh: Warehouse, until: dt.date | None = None) -> DataFrame:
    """Bring the stored session table up to the rows of ``click_facts`` loaded by the end of ``until``.

    The first run builds the table from the whole fact. Later runs take in, load by load, the rows created after
    the latest one that the table has seen, which is noted with its version; running again changes nothing. Of the
    earlier fact they read only event ids, since an id that comes again is no new event.
    """
    facts = wh.read("click_facts")
    if until is not None:
        facts = facts.where(F.to_date("created_at") <= F.lit(until))
    seen = wh.note(SESSIONS)
    if seen is None:
        loads = _loads(facts)
        table = session_table.first_table(dedup_events(facts), loads)
        wh.replace(SESSIONS, table.repartition("part"), partition_by=["part"],
                   note=loads[-1][1].isoformat() if loads else None)
        return session_table.closed_sessions(wh.read(SESSIONS))
    new = facts.where(F.col("created_at") > F.lit(dt.datetime.fromisoformat(seen)))
    for day, latest in _loads(new):
        rows = new.where(F.to_date("created_at") == F.lit(day))
        before = facts.where(F.col("created_at") <= F.lit(dt.datetime.fromisoformat(wh.note(SESSIONS))))
        events = dedup_events(rows.join(ids_stored(before, rows, "event_id"), "event_id", "left_anti"))
        fresh = wh.replace("_fresh_sessions", session_table.summarise(events))
        table = wh.read(SESSIONS)
        old = wh.replace("_outdated_sessions", session_table.outdated_sessions(table, fresh))
        changed = wh.replace("_renewed_sessions", session_table.renewed_sessions(old, fresh, day, latest))
        # One value for each month with a change.
        parts = [r.part for r in changed.select("part").union(old.select("part")).distinct().collect()]
        kept = table.where(F.col("part").isin(parts)).join(
            old.select("user_id", "session_start"), ["user_id", "session_start"], "left_anti")
        wh.replace_partitions(SESSIONS, "part", kept.unionByName(changed).repartition("part"), parts,
                              note=latest.isoformat())
    return session_table.closed_sessions(wh.read(SESSIONS))


def session_table_daily(spark: SparkSession, tables_dir: str, daily_loads: int = 3) -> DataFrame:
    """The stored table of closed sessions after the last load.

    The history before the last ``daily_loads`` loads is built at once, and these are taken in one by one.
    """
    wh = open_warehouse(spark, tables_dir, "session-table-daily")
    days = [day for day, _ in _loads(wh.read("click_facts"))]
    if len(days) > daily_loads:
        refresh_session_table(wh, until=days[-daily_loads - 1])
    return refresh_session_table(wh)


def summary_of_days(facts: DataFrame, days: list[dt.date]) -> DataFrame:
    """The ``daily_engagement_summary`` of some days, from one pass over the fact.

    Conflicting copies of an event can lie on several days, and which one counts depends on all of them, so days are
    chosen after copies are resolved. Rows without an event id don't count.
    """
    # Page addresses only break ties between copies that have the same figures; without them far fewer bytes move.
    rows = facts.where(F.col("event_id").isNotNull()).withColumn("page_url", F.lit(None).cast("string"))
    return daily_engagement_summary(dedup_events(rows).where(F.to_date("event_time").isin(days)))


def restate_summary(wh: Warehouse, new_rows: DataFrame) -> DataFrame:
    """Bring the stored ``daily_engagement_summary`` up to newly inserted fact rows; returns what changed.

    Only days with new events are computed again, and only days whose figures change are written. Without new rows
    nothing is.
    """
    rows = new_rows.where(F.col("event_time").isNotNull())
    days = [r.day for r in rows.select(F.to_date("event_time").alias("day")).distinct().collect()]
    summary = wh.read("daily_engagement_summary")
    fresh = wh.replace("_fresh_summary", summary_of_days(wh.read("click_facts"), days))
    keys, values = ["event_date", "event_type"], ["events", "users", "total_duration_ms"]
    before = summary.where(F.col("event_date").isin(days)).select(*keys, *[F.col(c).alias(f"{c}_before") for c in values])
    same_key = (before.event_date == fresh.event_date) & before.event_type.eqNullSafe(fresh.event_type)
    figures = [c for v in values for c in (
        (F.col(f"{v}_before") if v == "total_duration_ms" else F.coalesce(f"{v}_before", F.lit(0))).alias(f"{v}_before"),
        fresh[v].alias(f"{v}_after"))]
    compared = fresh.join(before, same_key, "left").select(*[fresh[k] for k in keys], *figures)
    differs = [~F.col(f"{v}_before").eqNullSafe(F.col(f"{v}_after")) for v in values]
    changes = wh.replace("_summary_changes", compared.where(differs[0] | differs[1] | differs[2]))
    changed = [r.event_date for r in changes.select("event_date").distinct().collect()]
    if changed:
        wh.replace_partitions("daily_engagement_summary", "event_date", fresh.where(F.col("event_date").isin(changed)),
                              [day.isoformat() for day in changed])
    return changes


def summary_restatement(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Old and new daily engagement figures where the landed clickstream files change them."""
    wh = open_warehouse(spark, tables_dir, "summary-restatement")
    run_ts, _ = resolve(wh, run_ts)
    wh.replace("daily_engagement_summary", daily_engagement_summary(dedup_events(wh.read("click_facts"))),
               partition_by=["event_date"])
    with load.Audit(wh) as audit:
        load.load_clickstream(wh, audit)
        load.insert_facts(wh, audit, run_ts)
    return restate_summary(wh, wh.read("_new_click_facts"))


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Dated versions of every customer's attributes, from the dimension and the landed files, as a stored table."""
    wh = open_warehouse(spark, tables_dir, "customer-history")
    records = ingest.located_customers(wh.read("signup_csv"))
    return wh.replace("customer_history", customer_versions(wh.read("customer_dim"), records))
