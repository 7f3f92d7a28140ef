"""Comparison of the keys and types in landed JSON records with the expected ones."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.operators.ingest import CLICK_JSON_FIELDS, json_objects

CLICK_TYPES = {name: "integer" if name in ("user_id", "duration_ms") else "string" for name in CLICK_JSON_FIELDS}


def key_types(lines: DataFrame, expected: dict[str, str]) -> DataFrame:
    """Every key (in lower case) and JSON type that occur, with the lines and files that have them.

    ``status`` is 'extra' for keys that aren't expected, 'ok' for the expected type or null, 'missing' for lines without
    an expected key and 'retyped' for any other type. Lines that aren't one JSON object don't count.
    """
    records = json_objects(lines.select("file_path", "line")).where(F.col("__values").isNotNull())
    def json_type(value):
        name = F.schema_of_variant(value)
        # Whole numbers beyond 64 bits are decimals without a fraction.
        return (F.when(name == "STRING", "string").when((name == "BIGINT") | name.rlike(r"^DECIMAL\((19|[23]\d),0\)$"), "integer")
                .when(name == "BOOLEAN", "boolean").when(name == "VOID", "null")
                .when(name.startswith("OBJECT"), "object").when(name.startswith("ARRAY"), "array").otherwise("decimal"))

    # Keys that differ in case alone can give a line the same pair twice; it counts once.
    pairs = F.array_distinct(F.transform(F.map_entries("__values"), lambda e: F.struct(
        F.lower(e.key).alias("key_name"), json_type(e.value).alias("json_type"))))
    found = records.select("file_path", F.inline(pairs))
    absent = F.array_except(F.array(*map(F.lit, expected)), F.transform("__keys", F.lower))
    missing = records.select("file_path", F.explode(absent).alias("key_name"), F.lit("missing").alias("json_type"))
    by_file = found.unionByName(missing).groupBy("key_name", "json_type", "file_path").agg(F.count(F.lit(1)).alias("n"))
    of = F.element_at(F.create_map(*[F.lit(x) for pair in expected.items() for x in pair]), F.col("key_name"))
    status = (F.when(of.isNull(), "extra").when((F.col("json_type") == "null") | (F.col("json_type") == of), "ok")
              .when(F.col("json_type") == "missing", "missing").otherwise("retyped"))
    return (by_file.groupBy("key_name", "json_type")
            .agg(F.sum("n").alias("line_count"), F.count(F.lit(1)).alias("file_count"), F.min("file_path").alias("first_file"))
            .withColumn("status", status))
