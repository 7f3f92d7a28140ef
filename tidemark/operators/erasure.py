"""Find what belongs to one person, in stored tables and in landed lines.

A person is everyone with one e-mail address. Nothing here collects ids: an address that many customers share, such
as a placeholder, may hold a large part of them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ingest import csv_fields, json_objects, located_customers


def clean_email(c: Column | str = "email") -> Column:
    return F.lower(F.trim(c))


def most_shared_email(customers: DataFrame) -> str | None:
    """The address held by most distinct customer ids; ties go to the smallest."""
    held = (customers.select(clean_email().alias("email"), "customer_id").where(F.col("email").isNotNull())
            .groupBy("email").agg(F.count_distinct("customer_id").alias("ids")))
    row = held.orderBy(F.desc("ids"), "email").first()
    return row and row.email


def ids_of_person(customers: DataFrame, customer_lines: DataFrame, email: str) -> DataFrame:
    """Distinct ``id``, as text, of stored customers and valid landed records with the address."""
    own = clean_email() == clean_email(F.lit(email))
    stored = customers.where(own).select(F.col("customer_id").alias("id"))
    landed = located_customers(customer_lines).where(own).select(F.col("customer_id").cast("string").alias("id"))
    return stored.union(landed).where(F.col("id").isNotNull()).distinct()


def _spellings(text: Column) -> Column:
    """A written id as it stands, and as the number that a load makes of it (007 is customer 7)."""
    return F.array_compact(F.array(text, F.when(text.rlike("^[+-]?[0-9]+$"), text.try_cast("bigint")).cast("string")))


def customer_lines_of(lines: DataFrame, ids: DataFrame, email: str) -> DataFrame:
    """Distinct landed CSV lines with one of the ids in the first field or the address in the fourth.

    Also lines that no load accepts, in files of any name.
    """
    fields = csv_fields(lines.select("line").distinct(), 4)
    by_id = fields.select("line", F.explode(_spellings(F.trim("field_1"))).alias("id")).join(ids, "id", "left_semi")
    by_email = fields.where(clean_email("field_4") == clean_email(F.lit(email)))
    return by_id.select("line").union(by_email.select("line")).distinct()


def click_lines_of(lines: DataFrame, ids: DataFrame) -> DataFrame:
    """Distinct landed lines that are one JSON object with one of the ids as ``user_id``, in any case, number or text."""
    entries = json_objects(lines.select("line").where(F.lower("line").contains("user_id") | F.col("line").contains("\\u"))
                           .distinct()).select("line", F.explode(F.map_entries("__values")).alias("entry"))
    users = entries.where(F.lower("entry.key") == "user_id").select(
        "line", F.trim(F.try_variant_get("entry.value", F.lit("$"), "string")).alias("user"))
    return (users.select("line", F.explode(_spellings(F.col("user"))).alias("id")).join(ids, "id", "left_semi")
            .select("line").distinct())
