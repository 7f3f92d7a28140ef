"""The feature catalog: definitions, upsert by name, and id lookup."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

DEFINITION_FIELDS = ["feature_name", "description", "data_type", "source_table",
                     "transformation_summary", "update_frequency", "quality_metrics"]
CATALOG_COLUMNS = ["feature_id", *DEFINITION_FIELDS, "created_at", "last_updated_at"]

# The published definitions of the two daily customer features, in the field
# order above: name, description, data type, source table, transformation
# summary, update frequency and declared quality expectation.
FEATURE_DEFINITIONS = [
    ("days_since_signup", "Number of days since customer signed up", "INTEGER",
     "dim_customer", "DATEDIFF(current_date, signup_date)", "daily",
     "null_pct = 0, value_range: 0+"),
    ("days_since_last_activity", "Days since last recorded click event", "INTEGER",
     "fact_click_events", "DATEDIFF(current_date, MAX(event_time)) grouped by customer_id",
     "daily", "null_pct < 5%"),
]


def definitions(spark: SparkSession, rows: list[tuple] | None = None) -> DataFrame:
    schema = ", ".join(f"{name} string" for name in DEFINITION_FIELDS)
    return spark.createDataFrame(rows or FEATURE_DEFINITIONS, schema)


def feature_id(name: Column) -> Column:
    """Stable id of a feature name: the first 15 hex digits of its MD5, as an integer."""
    return F.conv(F.substring(F.md5(F.encode(name, "UTF-8")), 1, 15), 16, 10).cast("bigint")


def upsert_catalog(catalog: DataFrame, new_definitions: DataFrame, run_ts: Column) -> DataFrame:
    """Merge definitions into the catalog by exact name.

    A stored name takes the six definition fields and last_updated_at =
    ``run_ts``, keeping its id and created_at. A new name is inserted with
    created_at = ``run_ts``, no last_updated_at and the id from :func:`feature_id`.
    Other rows stay as they are.
    """
    ts = run_ts.cast("timestamp")
    incoming = new_definitions.select(
        "feature_name", *[F.col(c).alias(f"__new_{c}") for c in DEFINITION_FIELDS[1:]],
        F.lit(True).alias("__matched"))
    matched = F.col("__matched").isNotNull()
    updated = catalog.join(incoming, "feature_name", "left").select(
        "feature_id", "feature_name",
        *[F.when(matched, F.col(f"__new_{c}")).otherwise(F.col(c)).alias(c)
          for c in DEFINITION_FIELDS[1:]],
        "created_at",
        F.when(matched, ts).otherwise(F.col("last_updated_at")).alias("last_updated_at"))
    inserted = (new_definitions.join(catalog.select("feature_name"), "feature_name", "left_anti")
                .select(feature_id(F.col("feature_name")).alias("feature_id"), *DEFINITION_FIELDS,
                        ts.alias("created_at"), F.lit(None).cast("timestamp").alias("last_updated_at")))
    return updated.unionByName(inserted).select(*CATALOG_COLUMNS)


def attach_feature_ids(rows: DataFrame, catalog: DataFrame) -> DataFrame:
    """Fill ``feature_id`` from the catalog row with exactly the same name.

    Rows that already carry an id keep it; unknown names stay NULL.
    """
    ids = (catalog.where(F.col("feature_id").isNotNull())
           .groupBy("feature_name").agg(F.min("feature_id").alias("__catalog_id")))
    joined = rows.join(ids, "feature_name", "left")
    existing = F.col("feature_id") if "feature_id" in rows.columns else F.lit(None).cast("bigint")
    return joined.withColumn("feature_id", F.coalesce(existing, F.col("__catalog_id"))) \
        .drop("__catalog_id")
