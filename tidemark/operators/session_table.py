"""Upkeep of a stored session table: a load recomputes only the sessions near its own events.

A session is stored with its totals and its first event. Events that arrive later are
sessionized among themselves, and whatever lies within the gap of them is merged with them as intervals, so no
earlier event is read again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import clean_event_type
from tidemark.functions.time import elapsed_seconds
from tidemark.operators.events import SESSION_GAP_SECONDS, session_events

# The part of sessions that may still go on; the others lie by month of their start, because late events
# reach most days of the last weeks anyway.
OPEN = "open"
VALUES = ["user_id", "session_start", "session_end", "events", "purchases", "first_event_id", "landing_url"]
GAP = dt.timedelta(seconds=SESSION_GAP_SECONDS)


def summarise(deduped: DataFrame) -> DataFrame:
    """Sessions of de-duplicated events, with ``last_load``, the latest UTC date on which one was loaded."""
    first = F.min(F.struct("event_time", "event_id", "page_url"))
    return (session_events(deduped).groupBy("user_id", "session_start")
            .agg(F.max("event_time").alias("session_end"), F.count(F.lit(1)).alias("events"),
                 F.count_if(clean_event_type(F.col("event_type")) == "purchase").alias("purchases"),
                 first.event_id.alias("first_event_id"), first.page_url.alias("landing_url"),
                 F.max(F.to_date("created_at")).alias("last_load")))


def merge_near(sessions: DataFrame) -> DataFrame:
    """Join the sessions of a user that lie no more than the gap apart."""
    earlier = Window.partitionBy("user_id").orderBy("session_start", "first_event_id")
    end_before = F.max("session_end").over(earlier.rowsBetween(Window.unboundedPreceding, -1))
    starts = end_before.isNull() | (F.col("session_start") > end_before + GAP)
    marked = sessions.withColumn("__start", F.when(starts, F.col("session_start")))
    grouped = marked.withColumn("__group", F.max("__start").over(earlier.rowsBetween(Window.unboundedPreceding, 0)))
    first = F.min(F.struct("session_start", "first_event_id", "landing_url"))
    return (grouped.groupBy("user_id", F.col("__group").alias("session_start"))
            .agg(F.max("session_end").alias("session_end"), F.sum("events").alias("events"),
                 F.sum("purchases").alias("purchases"), first.first_event_id.alias("first_event_id"),
                 first.landing_url.alias("landing_url")))


def with_part(sessions: DataFrame, load_date: Column) -> DataFrame:
    """Add the load that closed each session (NULL while it is open) and the part that stores it."""
    return (sessions.select(*VALUES, load_date.alias("load_date"))
            .withColumn("part", F.when(F.col("load_date").isNull(), OPEN)
                        .otherwise(F.date_format("session_start", "yyyy-MM"))))


def first_table(deduped: DataFrame, loads: list[tuple[dt.date, dt.datetime]]) -> DataFrame:
    """The table after several loads at once; ``loads`` has each date and the latest ``created_at`` until then."""
    closing = F.array(*[F.struct(F.lit(day).alias("day"), F.lit(latest).alias("latest")) for day, latest in loads])
    closed = F.filter(closing, lambda x: (x.day >= F.col("last_load")) & (x.latest > F.col("session_end") + GAP))
    return with_part(summarise(deduped), F.array_min(closed).day)


def outdated_sessions(table: DataFrame, fresh: DataFrame) -> DataFrame:
    """Stored sessions that a load may change: those within the gap of one of its own, and all open ones."""
    bounds = fresh.select(F.col("user_id").alias("__user"), (F.col("session_start") - GAP).alias("__from"),
                          (F.col("session_end") + GAP).alias("__to"))
    near = table.join(bounds, (F.col("user_id") == F.col("__user")) & (F.col("session_end") >= F.col("__from"))
                      & (F.col("session_start") <= F.col("__to")), "left_semi")
    return near.where(F.col("part") != OPEN).unionByName(table.where(F.col("part") == OPEN))


def renewed_sessions(outdated: DataFrame, fresh: DataFrame, load: dt.date, latest: dt.datetime) -> DataFrame:
    """What replaces the outdated sessions after the load of a date; ``latest`` is its latest ``created_at``.

    Open sessions may close by the passing of time alone.
    """
    merged = merge_near(fresh.select(*VALUES).unionByName(outdated.select(*VALUES)))
    return with_part(merged, F.when(F.lit(latest) > F.col("session_end") + GAP, F.lit(load)))


def closed_sessions(table: DataFrame) -> DataFrame:
    """The published columns of all sessions that have ended."""
    return table.where(F.col("part") != OPEN).select(
        "user_id", "session_start", "session_end", "events", elapsed_seconds("session_start", "session_end").alias("duration_s"),
        "landing_url", "purchases", "load_date")
