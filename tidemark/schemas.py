"""Typed schemas of the stored tables and of the landed line tables."""

from pyspark.sql.types import (BooleanType, DateType, IntegerType, LongType, StringType, StructField,
                               StructType, TimestampType)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


# One row per physical line of a landed file.
LANDED_LINES = _schema(("file_path", StringType()), ("line_no", LongType()),
                       ("line", StringType()))

RAW_CUSTOMERS = _schema(
    ("customer_id", LongType()), ("first_name", StringType()), ("last_name", StringType()),
    ("email", StringType()), ("region", StringType()), ("signup_date", DateType()))

RAW_CLICKSTREAM = _schema(
    ("event_id", StringType()), ("timestamp", TimestampType()), ("user_id", LongType()),
    ("event_type", StringType()), ("page_url", StringType()), ("duration_ms", LongType()))

REJECTS = _schema(("file_path", StringType()), ("line_no", LongType()),
                  ("line", StringType()), ("reason", StringType()))

CUSTOMER_DIM = _schema(
    ("customer_id", StringType()), ("first_name", StringType()), ("email", StringType()),
    ("signup_date", DateType()), ("region", StringType()), ("is_active", BooleanType()),
    ("created_at", TimestampType()))

CLICK_FACTS = _schema(
    ("event_id", StringType()), ("user_id", LongType()), ("event_type", StringType()),
    ("page_url", StringType()), ("duration_ms", LongType()), ("event_time", TimestampType()),
    ("created_at", TimestampType()))

FEATURE_SNAPSHOTS = _schema(
    ("customer_id", StringType()), ("feature_id", LongType()), ("feature_name", StringType()),
    ("feature_value", LongType()), ("feature_date", DateType()), ("created_at", TimestampType()))

FEATURE_REGISTRY = _schema(
    ("feature_id", LongType()), ("feature_name", StringType()), ("description", StringType()),
    ("data_type", StringType()), ("source_table", StringType()),
    ("transformation_summary", StringType()), ("update_frequency", StringType()),
    ("quality_metrics", StringType()), ("created_at", TimestampType()),
    ("last_updated_at", TimestampType()))

FEATURE_SNAPSHOTS_VERSIONED = _schema(
    ("customer_id", StringType()), ("feature_id", LongType()), ("feature_name", StringType()),
    ("version", IntegerType()), ("feature_value", LongType()), ("feature_date", DateType()),
    ("created_at", TimestampType()))

FEATURE_VERSIONS = _schema(
    ("feature_name", StringType()), ("version", IntegerType()), ("description", StringType()),
    ("transformation_summary", StringType()), ("registered_at", TimestampType()))

BEHAVIOUR_FEATURES = _schema(
    ("customer_id", StringType()), ("feature_date", DateType()), ("sessions_last_30d", LongType()),
    ("cart_adds_90d", LongType()), ("preferred_category", StringType()))

RUN_LOG = _schema(
    ("log_id", LongType()), ("log_timestamp", TimestampType()), ("log_level", StringType()),
    ("step_name", StringType()), ("message", StringType()), ("records_loaded", LongType()),
    ("error_details", StringType()))

DQ_LOG = _schema(
    ("check_name", StringType()), ("status", StringType()), ("result_value", LongType()),
    ("message", StringType()), ("run_time", TimestampType()))

# Stored tables by name, with the schema a job creates them with when absent.
TABLES = {
    "raw_customers": RAW_CUSTOMERS,
    "raw_clickstream": RAW_CLICKSTREAM,
    "customer_rejects": REJECTS,
    "clickstream_rejects": REJECTS,
    "customer_dim": CUSTOMER_DIM,
    "click_facts": CLICK_FACTS,
    "clean_click_events": CLICK_FACTS,
    "feature_snapshots": FEATURE_SNAPSHOTS,
    "feature_registry": FEATURE_REGISTRY,
    "feature_snapshots_versioned": FEATURE_SNAPSHOTS_VERSIONED,
    "feature_versions": FEATURE_VERSIONS,
    "behaviour_features": BEHAVIOUR_FEATURES,
    "run_log": RUN_LOG,
    "dq_log": DQ_LOG,
    "signup_csv": LANDED_LINES,
    "click_json": LANDED_LINES,
}
