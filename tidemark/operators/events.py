"""Event-level building blocks: de-duplication, sessions and ordered neighbours.

Several users are far more active than others (a crawler can hold a tenth of
all clicks), so nothing here puts all events of one user into one task.
Ordered work per user runs inside (user, hour) buckets, which are bounded by
time rather than by how active a user is, and a small table of one row per
(user, bucket) stitches consecutive buckets together.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import clean_event_type
from tidemark.functions.time import elapsed_seconds
from tidemark.session import stored

SESSION_GAP_SECONDS = 30 * 60
BUCKET_UNIT = "hour"


def dedup_events(facts: DataFrame) -> DataFrame:
    """One row per event id, resolving repeated and conflicting copies.

    Among the copies of an id the kept one has the earliest created_at, then
    the largest duration_ms (NULL lowest), then the earliest event_time, then
    the smallest user_id, event_type and page_url (NULL lowest in each).
    Event ids are nearly unique, so the shuffle by id has no hot key; the
    first-row filter plans as a per-group limit of one.
    """
    order = Window.partitionBy("event_id").orderBy(
        F.col("created_at").asc(), F.col("duration_ms").desc_nulls_last(),
        F.col("event_time").asc_nulls_first(), F.col("user_id").asc_nulls_first(),
        F.col("event_type").asc_nulls_first(), F.col("page_url").asc_nulls_first())
    return (facts.withColumn("__rn", F.row_number().over(order)).where(F.col("__rn") == 1)
            .select("event_id", "user_id", "event_type", "page_url", "duration_ms", "event_time",
                    "created_at"))


def with_previous(events: DataFrame, key: str, time: str, tiebreak: str,
                  carry: list[str], gap_seconds: int, bucket_unit: str = BUCKET_UNIT) -> DataFrame:
    """Add ``__prev_<c>`` for ``time`` and each ``carry`` column: the values of
    the preceding row of the same ``key`` in (time, tiebreak) order; and
    ``__run_start``: the time of the latest row so far that has no preceding row
    or follows it by more than ``gap_seconds``.

    Rows are ordered inside (key, time bucket) windows. What a bucket's rows need
    from earlier buckets is found in one table with one row per (key, bucket).
    """
    def after_gap(before: Column, at: Column) -> Column:
        return F.unix_micros(at) - F.unix_micros(before) > F.lit(gap_seconds * 1_000_000)

    cols = [time, tiebreak, *[c for c in carry if c not in (time, tiebreak)]]
    # The join below drops rows without a key or time. Dropped here, both of its sides can read the same shuffle.
    bucketed = (events.withColumn("__bucket", F.date_trunc(bucket_unit, F.col(time)))
                .where(F.col(key).isNotNull() & F.col("__bucket").isNotNull()))
    w_in = Window.partitionBy(key, "__bucket").orderBy(time, tiebreak)
    inner = bucketed.select("*", F.lag(F.lit(True)).over(w_in).alias("__has_in"),
                            F.lead(F.lit(True)).over(w_in).alias("__has_next"),
                            *[F.lag(c).over(w_in).alias(f"__in_{c}") for c in cols])
    so_far = w_in.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    local_start = F.when(after_gap(F.col(f"__in_{time}"), F.col(time)), F.col(time))
    inner = inner.select("*", F.max(local_start).over(so_far).alias("__local_start"),
                         F.min(time).over(so_far).alias("__first"))
    # The last row of each bucket, read off the window output (no aggregate).
    buckets = inner.where(F.col("__has_next").isNull()).select(
        key, "__bucket", "__first", "__local_start", F.struct(*[F.col(c).alias(c) for c in cols]).alias("__last"))
    w_b = Window.partitionBy(key).orderBy("__bucket")
    buckets = buckets.withColumn("__before", F.lag("__last").over(w_b))
    before = F.col(f"__before.{time}")
    first_start = F.when(before.isNull() | after_gap(before, F.col("__first")), F.col("__first"))
    # The latest start in earlier buckets, for rows before the bucket's first start.
    carried = F.max(F.coalesce(F.col("__local_start"), first_start)).over(
        w_b.rowsBetween(Window.unboundedPreceding, -1))
    buckets = buckets.select(key, "__bucket", "__before", F.coalesce(first_start, carried).alias("__carried_start"))
    joined = inner.join(buckets, [key, "__bucket"])
    first_in_bucket = F.col("__has_in").isNull()
    prev = [F.when(first_in_bucket, F.col(f"__before.{c}")).otherwise(F.col(f"__in_{c}"))
            .alias(f"__prev_{c}") for c in cols]
    return joined.select(*events.columns, "__bucket", *prev,
                         F.coalesce("__local_start", "__carried_start").alias("__run_start"))


def assign_sessions(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS,
                    key: str = "user_id", time: str = "event_time", tiebreak: str = "event_id",
                    carry: list[str] | None = None, bucket_unit: str = BUCKET_UNIT) -> DataFrame:
    """Add ``session_start`` and ``__is_start`` to each event (plus ``__prev_*``).

    A session starts at a key's first event and at every event more than
    ``gap_seconds`` after the previous one; exactly the gap stays in the
    session. Events need non-NULL key and time.
    """
    prev = with_previous(events, key, time, tiebreak, carry or [], gap_seconds, bucket_unit)
    gap = F.unix_micros(F.col(time)) - F.unix_micros(F.col(f"__prev_{time}"))
    return prev.withColumn(
        "__is_start", F.col(f"__prev_{time}").isNull() | (gap > F.lit(gap_seconds * 1_000_000))
    ).withColumnRenamed("__run_start", "session_start")


def session_events(deduped: DataFrame, carry: list[str] | None = None) -> DataFrame:
    """Deduplicated events with non-NULL user and time, each tagged with its session."""
    scoped = deduped.where(F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return assign_sessions(scoped, carry=carry)


def sessions_from_events(tagged: DataFrame) -> DataFrame:
    """One row per session from :func:`session_events` output.

    Aggregates are all partial, so a session spanning months costs no more
    than many short ones.
    """
    first = F.min(F.struct(F.col("event_time"), F.col("event_id"), F.col("page_url")))
    purchase = clean_event_type(F.col("event_type")) == "purchase"
    return (tagged.groupBy("user_id", "session_start")
            .agg(F.max("event_time").alias("session_end"),
                 F.count(F.lit(1)).alias("events"),
                 first.page_url.alias("landing_url"),
                 F.count_if(purchase).alias("purchases"))
            .select("user_id", "session_start", "session_end", "events",
                    elapsed_seconds("session_start", "session_end").alias("duration_s"),
                    "landing_url", "purchases"))


def exact_rank(df: DataFrame, value: str, descending: bool = False, out: str = "rank") -> DataFrame:
    """Add ``out`` = 1 + number of rows whose ``value`` is strictly smaller
    (strictly larger when ``descending``): SQL ``rank()`` over the whole table.

    Distributed: rows collapse to one per distinct value with its count (a
    value shared by many rows is one row), Spark cuts the distinct values into as
    many ranges as it shuffles partitions, running counts are computed inside
    each range, and range offsets come from a table with one row per range.
    ``value`` must not be NULL.
    """
    key = F.col(value) if not descending else -F.col(value)
    counts = df.groupBy(key.alias("__v")).agg(F.count(F.lit(1)).alias("__n"))
    # Stored, because a range keeps its number only as long as nothing runs again.
    ranged = stored(counts.repartitionByRange("__v").withColumn("__part", F.spark_partition_id()), "rank-ranges")
    w_in = (Window.partitionBy("__part").orderBy("__v")
            .rowsBetween(Window.unboundedPreceding, -1))
    local = ranged.withColumn("__before", F.coalesce(F.sum("__n").over(w_in), F.lit(0)))
    totals = ranged.groupBy("__part").agg(F.sum("__n").alias("__total"))
    w_parts = Window.orderBy("__part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select("__part", F.coalesce(F.sum("__total").over(w_parts), F.lit(0))
                            .alias("__offset"))
    ranks = (local.join(offsets, "__part")
             .select("__v", (F.col("__before") + F.col("__offset") + 1).cast("bigint").alias(out)))
    return df.withColumn("__v", key).join(ranks, "__v").drop("__v")


def first_of(col: Column | str, order: list[Column]) -> Column:
    """Value of ``col`` on the row that is smallest by ``order`` (an aggregate)."""
    target = F.col(col) if isinstance(col, str) else col
    return F.min(F.struct(*order, target.alias("__value"))).getField("__value")
