"""Daily load: landed files to the star schema, with quality checks and audit.

Steps, in order, each auditing itself in ``run_log``:

1. ``load_csv``: parse landed customer CSV into ``raw_customers``; invalid
   records go to ``customer_rejects``.
2. ``load_json``: parse landed clickstream JSON into ``raw_clickstream``;
   invalid lines go to ``clickstream_rejects``.
3. Quality checks on ``raw_customers``, appended to ``dq_log``. A FAILED check
   does not stop the load; an error while checking does.
4. ``load_dim_customer``: type-1 merge into ``customer_dim``.
5. ``load_fact_click_events``: insert-only merge into ``click_facts``.

Every table write is atomic (see :mod:`tidemark.sources.warehouse`), and a rerun
with the same ``run_ts`` after a stop at any point ends with the same raw
tables, dimension and fact as one clean run: the raw tables are replaced, the
dimension merge starts from the version before the stopped attempt, and
the fact merge skips ids that are already stored.
"""

from __future__ import annotations

import datetime as dt
import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tidemark.operators import ingest, merge, quality
from tidemark.operators.events import dedup_events
from tidemark.plans.clock import to_instant
from tidemark.schemas import RUN_LOG
from tidemark.sources.landing import read_lines
from tidemark.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

LOAD_CSV, LOAD_JSON = "load_csv", "load_json"
LOAD_DIM, LOAD_FACT = "load_dim_customer", "load_fact_click_events"
STEPS = [LOAD_CSV, LOAD_JSON, "dq_checks", LOAD_DIM, LOAD_FACT]


class StopRequested(RuntimeError):
    """Raised by a load asked to stop before a step, to rehearse restarts."""


class Audit:
    """Step events for ``run_log``, numbered after the stored maximum.

    Rows are appended after every step and when the run ends, also when it fails (use as a
    context manager), so a killed run leaves its finished steps in the log. A log that can't be
    read or written never fails the load; the rows then go to Python's logging.
    """

    def __init__(self, wh: Warehouse):
        self.wh = wh
        self.next_id: int | None = None
        self.rows: list[tuple] = []
        self.pending: list[tuple] = []

    def __enter__(self) -> "Audit":
        return self

    def __exit__(self, *exc) -> None:
        self.flush()

    def log(self, level: str, step: str, message: str, records: int | None = None,
            error: str | None = None) -> None:
        if self.next_id is None:
            try:
                top = self.wh.read("run_log").agg(F.max("log_id").alias("m")).first()["m"]
            except Exception:
                logger.warning("run_log can't be read; numbering starts at 1", exc_info=True)
                top = None
            self.next_id = (top or 0) + 1
        row = (self.next_id, dt.datetime.now(dt.timezone.utc), level, step, message,
               records, error)
        self.next_id += 1
        self.rows.append(row)
        self.pending.append(row)

    def flush(self) -> None:
        if self.pending:
            try:
                self.wh.append("run_log", self.wh.spark.createDataFrame(self.pending, RUN_LOG))
            except Exception:
                logger.warning("run_log can't be written; lost rows: %s", self.pending, exc_info=True)
            self.pending = []

    def frame(self, spark: SparkSession) -> DataFrame:
        return (spark.createDataFrame(self.rows, RUN_LOG)
                .select("log_id", "log_level", "step_name", "message", "records_loaded",
                        "error_details"))


def _counted_replace(wh: Warehouse, name: str, df: DataFrame) -> int:
    """Replace a table and return the number of rows written (read from the new files)."""
    return wh.replace(name, df).count()


def load_customers(wh: Warehouse, audit: Audit, folder: str | None = None) -> int:
    """Parse all landed customer CSV into ``raw_customers``; returns its row count.

    Reads the files under ``folder``, or the line table ``signup_csv`` without one.
    """
    audit.log("INFO", LOAD_CSV, "Starting CSV data load")
    try:
        wh.create_if_absent("raw_customers")
        valid, rejects = ingest.parse_customer_csv(
            read_lines(wh.spark, folder, "*.csv") if folder else wh.read("signup_csv"))
        wh.replace("customer_rejects", rejects)
        rows = _counted_replace(wh, "raw_customers", valid)
    except Exception as exc:
        audit.log("ERROR", LOAD_CSV, f"Failed to load CSV data: {exc}", error=str(exc))
        raise
    audit.log("INFO", LOAD_CSV, f"CSV file loaded successfully with {rows} rows.", rows)
    return rows


def load_clickstream(wh: Warehouse, audit: Audit, folder: str | None = None) -> int:
    """Parse all landed clickstream JSON into ``raw_clickstream``; returns its row count.

    Reads the files under ``folder``, or the line table ``click_json`` without one.
    """
    audit.log("INFO", LOAD_JSON, "Starting JSON data load")
    try:
        wh.create_if_absent("raw_clickstream")
        checked = ingest.check_click_json(read_lines(wh.spark, folder) if folder else wh.read("click_json"))
        # Parse once; both outputs read the written check result.
        staged = wh.replace("_checked_clickstream", checked)
        wh.replace("clickstream_rejects", ingest.rejected_click_records(staged))
        rows = _counted_replace(wh, "raw_clickstream", ingest.valid_click_records(staged))
    except Exception as exc:
        audit.log("ERROR", LOAD_JSON, f"Failed to load JSON data: {exc}", error=str(exc))
        raise
    audit.log("INFO", LOAD_JSON, f"JSON file loaded successfully with {rows} rows.", rows)
    return rows


def check_customers(wh: Warehouse, run_ts: dt.datetime,
                    raw_customers: DataFrame | None = None) -> DataFrame:
    """Run the three customer checks and append them to ``dq_log`` with one run time.

    Checks ``raw_customers`` when given, else the stored raw customer table.
    """
    spark = wh.spark
    try:
        raw = raw_customers if raw_customers is not None else wh.read("raw_customers")
        # Three report rows reach the driver, never the data.
        rows = quality.customer_key_checks(raw).collect()
    except Exception as exc:
        wh.append("dq_log", quality.error_report(spark, exc).withColumn("run_time", F.lit(run_ts)))
        raise
    result = spark.createDataFrame(rows, "check_name string, status string, result_value bigint, message string")
    wh.append("dq_log", result.withColumn("run_time", F.lit(run_ts)))
    return result


def merge_dimension(wh: Warehouse, audit: Audit, run_ts: dt.datetime, attempt: str | None = None) -> DataFrame:
    """Type-1 merge of ``raw_customers`` into ``customer_dim``; returns the new dimension.

    ``attempt`` names a load that may still stop. Merging again under the same name starts from the dimension
    before the first attempt.
    """
    try:
        wh.create_if_absent("customer_dim")
        source = merge.customer_source(wh.read("raw_customers"))
        merged = merge.upsert_dimension(wh.read("customer_dim", unless=attempt), source, F.lit(run_ts))
        result = wh.replace("customer_dim", merged, note=attempt)
    except Exception as exc:
        audit.log("ERROR", LOAD_DIM, "Failed to load dim_customer", error=str(exc))
        raise
    audit.log("INFO", LOAD_DIM, "dim_customer loaded successfully.")
    return result


def insert_facts(wh: Warehouse, audit: Audit, run_ts: dt.datetime) -> int:
    """Append raw events with new ids to ``click_facts`` as one step; returns the inserted count."""
    try:
        wh.create_if_absent("click_facts")
        new_rows = merge.new_fact_rows(wh.read("raw_clickstream"), wh.read("click_facts"),
                                       F.lit(run_ts))
        staged = wh.replace("_new_click_facts", new_rows)
        inserted = staged.count()
        wh.append("click_facts", staged)
    except Exception as exc:
        audit.log("ERROR", LOAD_FACT, "Failed to load fact_click_events", error=str(exc))
        raise
    audit.log("INFO", LOAD_FACT, "fact_click_events loaded successfully.", inserted)
    return inserted


def star_schema_load(wh: Warehouse, run_ts: dt.datetime | str,
                     stop_before: str | None = None, customer_files: str | None = None,
                     click_files: str | None = None) -> DataFrame:
    """Run the whole daily load; returns the audit rows it appended.

    ``customer_files`` and ``click_files`` are the folders of landed CSV and JSON Lines files;
    without them the lines come from the tables ``signup_csv`` and ``click_json``.
    ``stop_before`` names a step at which to stop with :class:`StopRequested`,
    to rehearse a restart.
    """
    run_ts = to_instant(run_ts)
    attempt = f"unfinished load of {run_ts.isoformat()}"
    with Audit(wh) as audit:
        steps = [
            (LOAD_CSV, lambda: load_customers(wh, audit, customer_files)),
            (LOAD_JSON, lambda: load_clickstream(wh, audit, click_files)),
            ("dq_checks", lambda: check_customers(wh, run_ts)),
            (LOAD_DIM, lambda: merge_dimension(wh, audit, run_ts, attempt)),
            (LOAD_FACT, lambda: insert_facts(wh, audit, run_ts)),
        ]
        for name, step in steps:
            if name == stop_before:
                raise StopRequested(f"stopped before {name}")
            try:
                step()
            except Exception as exc:
                if name == "dq_checks":
                    audit.log("ERROR", name, "Failed to check raw customers", error=str(exc))
                raise
            audit.flush()
        wh.settle("customer_dim", attempt)
    return audit.frame(wh.spark)


def refresh_clean_events(wh: Warehouse) -> DataFrame:
    """Store ``clean_click_events``: the click fact with one row per event id.

    Always from the whole fact, because a late row of an old load can replace a
    stored copy as well as add an id.
    """
    return wh.replace("clean_click_events", dedup_events(wh.read("click_facts")))
