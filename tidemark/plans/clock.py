"""Run times of the daily jobs.

A job runs for one ``run_ts`` (the instant stamped on rows it inserts) and one
``as_of`` day (the day features describe). Both can be passed explicitly. When
they are not, they follow from the audit log so that reruns on the same tables
give the same result: the next daily run starts at the UTC midnight after the
latest logged step.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from tidemark.sources.warehouse import Warehouse


def to_instant(value: dt.datetime | str) -> dt.datetime:
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value.replace("Z", "+00:00"))
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def to_day(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return to_instant(value).date()
    return dt.date.fromisoformat(value) if isinstance(value, str) else value


def next_run_ts(wh: Warehouse) -> dt.datetime:
    """UTC midnight after the latest audit-log entry (now, for an empty log)."""
    latest = wh.read("run_log").agg(F.to_date(F.max("log_timestamp")).alias("d")).first()["d"]
    if latest is None:
        return dt.datetime.now(dt.timezone.utc).replace(microsecond=0)
    day = latest + dt.timedelta(days=1)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def resolve(wh: Warehouse, run_ts=None, as_of=None) -> tuple[dt.datetime, dt.date]:
    """``run_ts`` and ``as_of`` with their defaults filled in."""
    run = to_instant(run_ts) if run_ts is not None else next_run_ts(wh)
    day = to_day(as_of) if as_of is not None else run.date()
    return run, day
