"""Data-quality checks as one scan and one global aggregate per table.

Each check yields ``(check_name, status, result_value, message)``. A FAILED check
does not stop a job; callers gate on the returned report.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PASSED, FAILED, ERROR = "PASSED", "FAILED", "ERROR"
EXCEPTION_CHECK = "DQ Check Exception"


def _check(name: str, failed: Column, failed_value: Column, failed_message: Column,
           passed_value: Column, passed_message: str) -> Column:
    return F.struct(
        F.lit(name).alias("check_name"),
        F.when(failed, F.lit(FAILED)).otherwise(F.lit(PASSED)).alias("status"),
        F.when(failed, failed_value).otherwise(passed_value).cast("bigint").alias("result_value"),
        F.when(failed, failed_message).otherwise(F.lit(passed_message)).alias("message"))


def _report(metrics: DataFrame, checks: list[Column]) -> DataFrame:
    return metrics.select(F.inline(F.array(*checks)))


def customer_key_checks(raw_customers: DataFrame, table_label: str = "raw_customer_demographics",
                        key: str = "customer_id") -> DataFrame:
    """NULL keys, duplicate keys and row count of the loaded customer table.

    Duplicates are ``total - distinct``, so every NULL key also counts as a
    duplicate; an empty table passes the first two checks and fails the third.
    """
    metrics = raw_customers.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col(key).isNull()).alias("nulls"),
        F.count_distinct(F.col(key)).alias("distinct"))
    total, nulls, distinct = F.col("total"), F.col("nulls"), F.col("distinct")
    dupes = total - distinct
    return _report(metrics, [
        _check("Null customer_id check", nulls > 0, nulls,
               F.format_string("%d NULL customer_id(s) found", nulls), F.lit(0), "No NULLs found"),
        _check("Unique customer_id check", distinct != total, dupes,
               F.format_string("%d duplicate customer_id(s) found", dupes), distinct,
               "All values unique"),
        _check("Row count check", total == 0, F.lit(0), F.lit(f"No rows found in {table_label}"),
               total, "Rows exist"),
    ])


def click_fact_checks(facts: DataFrame, customers: DataFrame,
                      table_label: str = "fact_click_events") -> DataFrame:
    """NULL ids, repeated ids, NULL users, unknown users and row count of the fact.

    Unknown users are rows whose user_id, as decimal text, is no customer id.
    Rows are counted per user before the customer keys are joined, so the join
    sees one row per user however active the user is.
    """
    zero = F.lit(0).cast("bigint")
    row_metrics = facts.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("event_id").isNull()).alias("n1"),
        (F.count(F.lit(1)) - F.count_distinct("event_id")).alias("n2"),
        F.count_if(F.col("user_id").isNull()).alias("n3"),
        zero.alias("n4"))
    # Rows per user first (partial aggregation absorbs hot users), then one row
    # per user meets the distinct customer keys.
    per_user = (facts.where(F.col("user_id").isNotNull())
                .groupBy(F.col("user_id").cast("string").alias("__uid"))
                .agg(F.count(F.lit(1)).alias("rows")))
    keys = customers.select(F.col("customer_id").alias("__uid")).distinct()
    orphan_metrics = (per_user.join(keys, "__uid", "left_anti")
                      .agg(zero.alias("total"), zero.alias("n1"), zero.alias("n2"),
                           zero.alias("n3"), F.coalesce(F.sum("rows"), zero).alias("n4")))
    metrics = row_metrics.unionByName(orphan_metrics).agg(
        *[F.sum(c).cast("bigint").alias(c) for c in ("total", "n1", "n2", "n3", "n4")])

    def counted(name: str, n: str) -> Column:
        c = F.col(n)
        return _check(name, c > 0, c, F.format_string("%d rows failed", c), F.lit(0),
                      "No failures")

    total = F.col("total")
    return _report(metrics, [
        counted("Null event_id check", "n1"),
        counted("Unique event_id check", "n2"),
        counted("Null user_id check", "n3"),
        counted("Orphan user_id check", "n4"),
        _check("Row count check", total == 0, F.lit(0), F.lit(f"No rows found in {table_label}"),
               total, "Rows exist"),
    ])


def customer_dim_checks(customers: DataFrame, as_of, table_label: str = "dim_customer") -> DataFrame:
    """Attribute checks of the customer dimension, in the customer-check format.

    Counts rows with no e-mail, rows whose e-mail is not already trimmed and
    lower-case or lacks an '@', rows whose normalised e-mail is shared with
    another customer id, rows signed up after ``as_of`` and rows whose region
    is not one of the four sales regions as stored.
    """
    email_key = F.lower(F.trim("email"))
    shared = (customers.where(F.col("email").isNotNull())
              .groupBy(email_key.alias("__email"))
              .agg(F.count_distinct("customer_id").alias("__ids"))
              .where(F.col("__ids") > 1).select("__email", F.lit(True).alias("__shared")))
    tagged = (customers.withColumn("__email", email_key)
              .join(shared, "__email", "left"))
    metrics = tagged.agg(
        F.count(F.lit(1)).alias("total"),
        F.count_if(F.col("email").isNull()).alias("n1"),
        F.count_if(F.col("email").isNotNull()
                   & ((F.col("email") != email_key) | ~F.col("email").contains("@"))).alias("n2"),
        F.count_if(F.col("__shared").isNotNull()).alias("n3"),
        F.count_if(F.col("signup_date") > F.lit(as_of)).alias("n4"),
        F.count_if(~F.coalesce(F.col("region").isin("East", "West", "North", "South"),
                               F.lit(False))).alias("n5"))

    def counted(name: str, n: str) -> Column:
        c = F.col(n)
        return _check(name, c > 0, c, F.format_string("%d rows failed", c), F.lit(0),
                      "No failures")

    total = F.col("total")
    return _report(metrics, [
        counted("Null email check", "n1"),
        counted("Email format check", "n2"),
        counted("Shared email check", "n3"),
        counted("Future signup_date check", "n4"),
        counted("Region value check", "n5"),
        _check("Row count check", total == 0, F.lit(0), F.lit(f"No rows found in {table_label}"),
               total, "Rows exist"),
    ])


def error_report(spark, error: BaseException) -> DataFrame:
    """The single row recorded when a check run raises."""
    return spark.createDataFrame([(EXCEPTION_CHECK, ERROR, 0, str(error))],
                                 "check_name string, status string, result_value bigint, message string")
