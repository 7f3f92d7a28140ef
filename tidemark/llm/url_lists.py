"""Filtering of captured pages by dated URL lists.

A list says when an address was added and when it was removed. Each addition becomes the interval
in which the entry holds, and every capture is judged by the entries that held when it was fetched.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def host_of(url: Column) -> Column:
    """Host of a URL in lower case, without user, port or final dot; NULL without one."""
    authority = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/?#:@]*)", 1)
    return F.nullif(F.rtrim(authority, F.lit(".")), F.lit(""))


def list_intervals(changes: DataFrame) -> DataFrame:
    """When each entry held: from an addition to the entry's next change.

    ``changes`` has ``list_name, domain, action`` ('add' or 'remove') ``, changed_at``. Of changes at the same
    moment the removal counts. Rows with a NULL in any of these are no changes. ``held_until`` is NULL
    for entries that still hold.
    """
    changes = changes.select("list_name", F.lower("domain").alias("domain"), "action", "changed_at").dropna()
    last = changes.groupBy("list_name", "domain", "changed_at").agg(F.max("action").alias("action"))
    order = Window.partitionBy("list_name", "domain").orderBy("changed_at")
    return (last.withColumn("held_until", F.lead("changed_at").over(order)).where(F.col("action") == "add")
            .select("list_name", "domain", F.col("changed_at").alias("held_from"), "held_until"))


def filter_captures(captures: DataFrame, changes: DataFrame) -> DataFrame:
    """Judge every capture by the list entries that held when it was fetched.

    ``captures`` has ``page_id, url, fetched_at``. An entry covers its domain and all hosts below it.
    Entries and captures meet by domain and calendar month, so a busy host with a long history
    is split over many keys. A capture without a host or a time matches nothing and is kept;
    repeated rows count once.

    Returns ``page_id, url, fetched_at, blocked, list_names`` (sorted, empty if kept).
    """
    month = lambda t: F.trunc(t, "month")
    labels = F.split("host", "\\.")
    domains = F.when(F.col("host").isNotNull(), F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")))
    asked = (captures.select("page_id", "url", "fetched_at", host_of(F.col("url")).alias("host"))
             .select("page_id", "url", "fetched_at", F.explode_outer(domains).alias("domain"))
             .withColumn("month", month(F.col("fetched_at"))))
    latest = captures.agg(F.max("fetched_at")).first()[0]
    until = F.least(F.coalesce("held_until", F.lit(latest)), F.lit(latest))
    entries = (list_intervals(changes).where(F.col("held_from") <= F.lit(latest))
               .withColumn("month", F.explode(F.sequence(month(F.col("held_from")), month(until), F.expr("interval 1 month")))))
    held = ((F.col("fetched_at") >= F.col("held_from"))
            & (F.col("held_until").isNull() | (F.col("fetched_at") < F.col("held_until"))))
    matched = asked.join(entries.withColumnsRenamed({"domain": "d", "month": "m"}),
                         (F.col("domain") == F.col("d")) & (F.col("month") == F.col("m")) & held, "left")
    return (matched.groupBy("page_id", "url", "fetched_at")
            .agg(F.array_sort(F.collect_set("list_name")).alias("list_names"))
            .select("page_id", "url", "fetched_at", (F.size("list_names") > 0).alias("blocked"), "list_names"))
