"""Checks that notice broken, doubled or changed click tracking."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import clean_event_type
from tidemark.functions.time import format_instant
from tidemark.operators.events import dedup_events
from tidemark.session import stored

USUAL_DAYS = 28
FEW_EVENTS = 20


def event_volumes(deduped: DataFrame, usual_days: int = USUAL_DAYS, few: int = FEW_EVENTS) -> DataFrame:
    """Each day's events of each type against the median of the ``usual_days`` days before.

    A day is 'low' below half of the usual number and 'high' above twice it, unless both numbers are below ``few``.
    Days without events count as 0, so a type that stops still has its rows. Events dated after their load don't count.
    """
    scoped = deduped.where(F.col("event_time") <= F.col("created_at"))
    # One row for each day and type.
    counts = stored(scoped.groupBy(F.to_date("event_time").alias("activity_date"), clean_event_type().alias("event_type"))
                    .agg(F.count(F.lit(1)).alias("events"), F.to_date(F.max("created_at")).alias("loaded")), "event-volumes")
    first, last = counts.agg(F.min("activity_date"), F.max("loaded")).first()
    start, end = F.lit(first).cast("date"), F.date_sub(F.lit(last).cast("date"), 1)
    every_day = counts.select("event_type").distinct().select(
        F.explode(F.sequence(start, end)).alias("activity_date"), "event_type", F.lit(0).cast("bigint").alias("events"))
    daily = (every_day.unionByName(counts.drop("loaded")).groupBy("activity_date", "event_type")
             .agg(F.sum("events").alias("events")))
    before = Window.partitionBy("event_type").orderBy("activity_date").rowsBetween(-usual_days, -1)
    checked = daily.select("*", F.percentile("events", F.lit(0.5)).over(before).alias("usual_events"),
                           F.count(F.lit(1)).over(before).alias("__days"))
    events, usual = F.col("events"), F.col("usual_events")
    status = (F.when((events < few) & (usual < few), "ok").when(events < usual / 2, "low")
              .when(events > 2 * usual, "high").otherwise("ok"))
    return (checked.where((F.col("__days") == usual_days) & (F.col("activity_date") <= end))
            .select("activity_date", "event_type", "events", "usual_events", status.alias("status")))


def resent_differences(checked: DataFrame, facts: DataFrame) -> DataFrame:
    """Values of stored events that differ from those the source sent last, one row for each event and column.

    ``checked`` holds landed lines with their check result. Of an event that landed several times, the last line
    counts, by file and line number. Times compare in whole seconds.
    """
    names = ["user_id", "event_type", "page_url", "duration_ms", "event_time"]
    place = F.struct("file_path", "line_no")
    valid = checked.where(F.col("reason").isNull() & F.col("event_id").isNotNull()).withColumnRenamed("timestamp", "event_time")
    landed = valid.groupBy("event_id").agg(F.max_by(F.struct("file_path", "line_no", *names), place).alias("landed"))
    landed = stored(landed, "landed-events")
    ours = dedup_events(facts.join(landed.select("event_id"), "event_id", "left_semi"))
    both = ours.select("event_id", F.struct(*names).alias("stored")).join(landed, "event_id")
    text = lambda side, name: (format_instant if name == "event_time" else F.col)(f"{side}.{name}").cast("string")
    values = F.array(*[F.struct(F.lit(name).alias("column_name"), text("stored", name).alias("stored_value"),
                                text("landed", name).alias("landed_value")) for name in names])
    differing = F.filter(values, lambda v: ~v.stored_value.eqNullSafe(v.landed_value))
    return both.select("event_id", F.inline(differing), "landed.file_path", "landed.line_no")
