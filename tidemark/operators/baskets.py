"""Products that users view together."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.text import clean_event_type, url_path

PRODUCT_PATH = r"^/p/([^/]+)/([^/]+)$"


def daily_baskets(deduped: DataFrame, left_out: DataFrame) -> DataFrame:
    """Each product (as category/product) that a user viewed on a UTC date, once; ``left_out`` has users to skip."""
    path = url_path("page_url")
    views = deduped.where((clean_event_type(F.col("event_type")) == "page_view") & path.rlike(PRODUCT_PATH)
                          & F.col("user_id").isNotNull() & F.col("event_time").isNotNull())
    return (views.join(left_out.select("user_id"), "user_id", "left_anti")
            .select("user_id", F.to_date("event_time").alias("day"), F.substring(path, 4, 2**30).alias("product")).distinct())


def viewed_together(baskets: DataFrame, top: int = 10, chunk: int = 200) -> DataFrame:
    """For each product the ``top`` others that most baskets hold with it.

    A basket of more than ``chunk`` products is cut into chunks, and every two chunks meet under a key of their
    own, so no task pairs a whole large basket. Each pair is counted once and then read both ways.
    """
    sizes = baskets.groupBy("user_id", "day").agg(F.ceil(F.count(F.lit(1)) / chunk).cast("int").alias("chunks"))
    dealt = baskets.join(sizes, ["user_id", "day"]).withColumn("own", F.pmod(F.xxhash64("product"), "chunks").cast("int"))
    others = F.explode(F.sequence(F.lit(0), F.col("chunks") - 1))
    left = dealt.select("user_id", "day", F.col("product").alias("a"), F.col("own").alias("i"), others.alias("j"))
    right = dealt.select("user_id", "day", F.col("product").alias("b"), F.col("own").alias("j"), others.alias("i"))
    pairs = (left.join(right, ["user_id", "day", "i", "j"]).where(F.col("a") < F.col("b"))
             .groupBy("a", "b").agg(F.count(F.lit(1)).alias("baskets_together")))
    both = pairs.select(F.inline(F.array(
        F.struct(F.col("a").alias("product"), F.col("b").alias("related_product"), "baskets_together"),
        F.struct(F.col("b").alias("product"), F.col("a").alias("related_product"), "baskets_together"))))
    order = Window.partitionBy("product").orderBy(F.desc("baskets_together"), "related_product")
    ranked = both.withColumn("related_rank", F.row_number().over(order)).where(F.col("related_rank") <= top)
    holding = baskets.groupBy("product").agg(F.count(F.lit(1)).alias("baskets"))
    return ranked.join(holding, "product").select(
        "product", "related_rank", "related_product", "baskets_together",
        (F.col("baskets_together") / F.col("baskets")).alias("share"))
