"""Entry points of the load and feature jobs over a folder of stored tables.

Each function takes a SparkSession and ``tables_dir``, the folder holding the
stored tables as ``<name>.parquet``. Jobs that write do so into a fresh
warehouse folder under the session's shared checkpoint folder, seeded from
``tables_dir`` (which is only read), and return what they wrote, read back.
Parameters left as None follow from the data (see :mod:`tidemark.plans.clock`).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import features as feature_ops
from tidemark.operators import ingest, merge
from tidemark.operators.behaviour import behaviour_features as customer_behaviour
from tidemark.operators.events import dedup_events
from tidemark.operators.landed_schema import CLICK_TYPES, key_types
from tidemark.plans import features as feature_jobs
from tidemark.plans import load
from tidemark.plans.clock import resolve, to_day
from tidemark.session import new_work_dir, prepare
from tidemark.sources.warehouse import Warehouse


def open_warehouse(spark: SparkSession, tables_dir: str, label: str) -> Warehouse:
    """A fresh writable warehouse seeded (read-only) from ``tables_dir``."""
    prepare(spark)
    return Warehouse(spark, new_work_dir(spark, label), seed=tables_dir)


def stored_tables(spark: SparkSession, tables_dir: str) -> Warehouse:
    """Read access to the stored tables in ``tables_dir`` (nothing is written)."""
    prepare(spark)
    return Warehouse(spark, tables_dir, seed=tables_dir)


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """A stored table, read with its declared schema."""
    return stored_tables(spark, tables_dir).read(name)


# -- landed files to raw tables ---------------------------------------------

def customer_csv_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse landed customer CSV into the raw customer table (rejects aside)."""
    wh = open_warehouse(spark, tables_dir, "customer-csv-load")
    with load.Audit(wh) as audit:
        load.load_customers(wh, audit)
    return wh.read("raw_customers")


def customer_csv_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer CSV records that cannot be typed, with location, text and reason."""
    wh = open_warehouse(spark, tables_dir, "customer-csv-quarantine")
    _, rejects = ingest.parse_customer_csv(wh.read("signup_csv"))
    return wh.replace("customer_rejects", rejects)


def clickstream_json_load(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse landed clickstream JSON Lines into the raw clickstream table."""
    wh = open_warehouse(spark, tables_dir, "clickstream-json-load")
    with load.Audit(wh) as audit:
        load.load_clickstream(wh, audit)
    return wh.read("raw_clickstream")


def click_json_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clickstream lines that are not valid records, with location, text and reason."""
    wh = open_warehouse(spark, tables_dir, "click-json-quarantine")
    _, rejects = ingest.parse_click_json(wh.read("click_json"))
    return wh.replace("clickstream_rejects", rejects)


def clickstream_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys and types in the landed clickstream files, against the expected ones."""
    return key_types(read_table(spark, tables_dir, "click_json"), CLICK_TYPES)


# -- checks and merges ------------------------------------------------------

def dq_suite_run(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """The three customer checks over the parsed landed customers, logged to dq_log."""
    wh = open_warehouse(spark, tables_dir, "dq-suite-run")
    run_ts, _ = resolve(wh, run_ts)
    valid, _ = ingest.parse_customer_csv(wh.read("signup_csv"))
    return load.check_customers(wh, run_ts, valid)


def dim_customer_upsert(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """The customer dimension after merging the landed customers into it."""
    wh = open_warehouse(spark, tables_dir, "dim-customer-upsert")
    run_ts, _ = resolve(wh, run_ts)
    with load.Audit(wh) as audit:
        load.load_customers(wh, audit)
        return load.merge_dimension(wh, audit, run_ts)


def upsert_conflict_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed customer keys with several distinct candidate rows, and whether stored."""
    prepare(spark)
    valid, _ = ingest.parse_customer_csv(read_table(spark, tables_dir, "signup_csv"))
    return merge.candidate_conflicts(merge.customer_source(valid),
                                     read_table(spark, tables_dir, "customer_dim"))


def fact_click_insert(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """The click fact after inserting landed events whose id is not stored yet."""
    wh = open_warehouse(spark, tables_dir, "fact-click-insert")
    run_ts, _ = resolve(wh, run_ts)
    with load.Audit(wh) as audit:
        load.load_clickstream(wh, audit)
        load.insert_facts(wh, audit, run_ts)
    return wh.read("click_facts")


def star_schema_load(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """Run the daily load end to end; returns the audit rows it appended."""
    wh = open_warehouse(spark, tables_dir, "star-schema-load")
    run_ts, _ = resolve(wh, run_ts)
    return load.star_schema_load(wh, run_ts)


def load_restart_recovery(spark: SparkSession, tables_dir: str, run_ts=None,
                          stop_before: str = load.LOAD_FACT) -> DataFrame:
    """Stop the daily load part-way, run it again from the start; returns the fact.

    The fact, dimension and raw tables end equal to one clean run.
    """
    wh = open_warehouse(spark, tables_dir, "load-restart-recovery")
    run_ts, _ = resolve(wh, run_ts)
    try:
        load.star_schema_load(wh, run_ts, stop_before=stop_before)
    except load.StopRequested:
        pass
    load.star_schema_load(wh, run_ts)
    return wh.read("click_facts")


# -- features ---------------------------------------------------------------

def _feature_day(wh: Warehouse, as_of) -> dt.date:
    return to_day(as_of) if as_of is not None else feature_jobs.next_feature_day(wh)


def customer_features(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    """Both recency features of every customer row for one day, in long form."""
    wh = stored_tables(spark, tables_dir)
    day = _feature_day(wh, as_of)
    return feature_ops.customer_features(wh.read("customer_dim"), wh.read("click_facts"), day)


def feature_catalog_register(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """The feature catalog after upserting the two feature definitions."""
    wh = open_warehouse(spark, tables_dir, "feature-catalog-register")
    run_ts, _ = resolve(wh, run_ts)
    return feature_jobs.register_features(wh, run_ts)


def feature_snapshot_publish(spark: SparkSession, tables_dir: str, as_of=None,
                             run_ts=None) -> DataFrame:
    """The snapshot table after replacing one day with freshly computed features."""
    wh = open_warehouse(spark, tables_dir, "feature-snapshot-publish")
    run_ts, _ = resolve(wh, run_ts)
    return feature_jobs.publish_snapshot(wh, _feature_day(wh, as_of), run_ts)


def feature_backfill(spark: SparkSession, tables_dir: str, start_day=None, end_day=None,
                     run_ts=None) -> DataFrame:
    """The snapshot table after recomputing a range of days (default: the stored days)."""
    wh = open_warehouse(spark, tables_dir, "feature-backfill")
    run_ts, _ = resolve(wh, run_ts)
    if start_day is None or end_day is None:
        span = wh.read("feature_snapshots").agg(F.min("feature_date").alias("a"),
                                                F.max("feature_date").alias("b")).first()
        start_day = start_day if start_day is not None else span["a"]
        end_day = end_day if end_day is not None else span["b"]
    return feature_jobs.backfill_snapshots(wh, start_day, end_day, run_ts)


def feature_id_backfill(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The snapshot table with missing feature ids filled from the catalog."""
    wh = open_warehouse(spark, tables_dir, "feature-id-backfill")
    return feature_jobs.fill_feature_ids(wh)


def feature_versioning(spark: SparkSession, tables_dir: str, as_of=None, run_ts=None) -> DataFrame:
    """Every version of each feature for one day, side by side, keyed by version."""
    wh = open_warehouse(spark, tables_dir, "feature-versioning")
    run_ts, _ = resolve(wh, run_ts)
    return feature_jobs.publish_versions(wh, _feature_day(wh, as_of), run_ts)


def behaviour_features(spark: SparkSession, tables_dir: str, as_of: dt.date | str = "2024-07-01") -> DataFrame:
    """The day's recent sessions, cart adds and preferred product category of every customer, as a stored table."""
    wh, day = open_warehouse(spark, tables_dir, "behaviour-features"), to_day(as_of)
    rows = customer_behaviour(wh.read("customer_dim"), dedup_events(wh.read("click_facts")), day)
    table = wh.replace_partition("behaviour_features", "feature_date", day.isoformat(), rows)
    return table.where(F.col("feature_date") == F.lit(day))


def clean_event_base(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The stored one-row-per-event-id click table, built from the whole fact."""
    wh = open_warehouse(spark, tables_dir, "clean-event-base")
    return load.refresh_clean_events(wh)
