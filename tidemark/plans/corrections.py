"""Jobs that take something back: a faulty load, or all data of one person."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import erasure
from tidemark.plans import load
from tidemark.plans.clock import resolve
from tidemark.plans.pipeline import open_warehouse
from tidemark.session import stored
from tidemark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

# The tables that a daily load changes, besides its logs, under the names its audit messages use.
LOADED_TABLES = {"raw_customers": "raw_customer_demographics", "raw_clickstream": "raw_clickstream",
                 "customer_dim": "dim_customer", "click_facts": "fact_click_events"}

# Tables derived from customers and events that hold an id of the person, and the column with it.
DERIVED_TABLES = {"raw_customers": "customer_id", "customer_history": "customer_id", "behaviour_features": "customer_id",
                  "feature_snapshots_versioned": "customer_id", "raw_clickstream": "user_id",
                  "clean_click_events": "user_id", "session_table": "user_id"}


def undo_load(wh: Warehouse, before: dict[str, dict | None]) -> DataFrame:
    """Put tables back to the versions that ``wh.versions`` gave before a load; returns one row of counts per table.

    Each table changes as one step, so a report sees it whole, as before or after. Undoing again changes nothing.
    """
    counts = []
    for name, version in before.items():
        wh.create_if_absent(name)
        loaded = wh.read(name).count()
        removed, restored = wh.differences(name, version)
        wh.restore(name, version)
        counts.append((LOADED_TABLES.get(name, name), loaded - removed + restored, loaded, removed, restored))
    return wh.spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_loaded bigint, "
                                            "rows_removed bigint, rows_restored bigint")


def load_rollback(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Run the daily load and undo it, also if it fails on the way; returns what changed in each table."""
    wh = open_warehouse(spark, tables_dir, "load-rollback")
    run_ts, _ = resolve(wh, run_ts)
    before = wh.versions(list(LOADED_TABLES))
    try:
        load.star_schema_load(wh, run_ts)
    except Exception:
        logger.warning("the load failed and is undone as far as it came", exc_info=True)
    return undo_load(wh, before)


def erase_person(wh: Warehouse, email: str) -> DataFrame:
    """Remove everyone with an e-mail address from all stored and landed tables; returns the counts of each table.

    Landed lines go too, so no later load brings the person back. Only files that hold a match are written again.
    Earlier versions of the tables keep the rows until the files that no version needs any more are purged. Daily
    totals, which name nobody, stay.
    """
    customers, csv_lines, click_lines = wh.read("customer_dim"), wh.read("signup_csv"), wh.read("click_json")
    # Stored, because the tables that the ids come from change below, and so that the joins know their size.
    ids = stored(erasure.ids_of_person(customers, csv_lines, email), "erased-ids")
    number = F.col("id").try_cast("bigint")
    keys = {"customer_id": ids, "user_id": ids.where(number.cast("string") == F.col("id")).select(number.alias("id"))}
    doomed = [
        ("customer_dim", "customer_id", ids), ("feature_snapshots", "customer_id", ids),
        ("click_facts", "user_id", keys["user_id"]),
        ("signup_csv", "line", stored(erasure.customer_lines_of(csv_lines, ids, email), "erased-customer-lines")),
        ("click_json", "line", stored(erasure.click_lines_of(click_lines, ids), "erased-click-lines"))]
    for name, column in DERIVED_TABLES.items():
        if wh.exists(name):
            numeric = dict(wh.read(name).dtypes)[column] == "bigint"
            doomed.append((name, column, keys["user_id" if numeric else "customer_id"]))
    counts = [(name, *wh.remove(name, column, values)) for name, column, values in doomed]
    return wh.spark.createDataFrame(counts, "table_name string, rows_before bigint, rows_erased bigint")


def customer_erasure(spark: SparkSession, tables_dir: str, email: str | None = None) -> DataFrame:
    """Erase one person from all tables; by default whoever holds most customer ids under one address."""
    wh = open_warehouse(spark, tables_dir, "customer-erasure")
    email = email or erasure.most_shared_email(wh.read("customer_dim"))
    return erase_person(wh, email or "")
