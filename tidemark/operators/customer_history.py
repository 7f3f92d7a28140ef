"""Versions of customer attributes with the dates between which they held."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.operators.merge import DIM_ATTRIBUTES


def customer_versions(dimension: DataFrame, records: DataFrame) -> DataFrame:
    """One row for each version of a customer: the id, four attributes, ``valid_from`` and ``valid_to``.

    ``records`` are landed customer rows with ``file_path, line_no``; the folder ``dt=<date>`` in the path dates
    them, and rows without such a folder can't be placed and are left out. The last record of a day counts. The
    dimension row comes first, without a start; of several the latest ``created_at`` counts, then the smallest
    e-mail, region, first name and signup date. A record that equals the version before it changes nothing.
    """
    attributes = F.struct(*DIM_ATTRIBUTES).alias("a")
    order = ["email", "region", "first_name", "signup_date"]
    stored = (dimension.groupBy("customer_id")
              .agg(F.min(F.struct((-F.unix_micros("created_at")).alias("age"), *order)).alias("r"))
              .select("customer_id", F.lit(None).cast("date").alias("day"),
                      F.struct(*[F.col(f"r.{c}") for c in DIM_ATTRIBUTES]).alias("a")))
    day = F.to_date(F.nullif(F.regexp_extract("file_path", r"(?:^|/)dt=(\d{4}-\d{2}-\d{2})/", 1), F.lit("")))
    landed = (records.where(F.col("customer_id").isNotNull())
              .select(F.col("customer_id").cast("string").alias("customer_id"), day.alias("day"), "file_path", "line_no", attributes)
              .where(F.col("day").isNotNull()).groupBy("customer_id", "day")
              .agg(F.max(F.struct("file_path", "line_no", "a")).a.alias("a")))
    by_day = Window.partitionBy("customer_id").orderBy(F.col("day").asc_nulls_first())
    # A struct is never NULL here, so a missing predecessor differs from every version.
    return (stored.unionByName(landed).withColumn("before", F.lag("a").over(by_day))
            .where(~F.col("a").eqNullSafe(F.col("before")))
            .select("customer_id", "a.*", F.col("day").alias("valid_from"), F.lead("day").over(by_day).alias("valid_to")))
