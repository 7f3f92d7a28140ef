"""Mixing of sources to target weights by weighted fair queueing.

Every document gets a virtual finish time: the words its source has sent up to and including
it, in shuffled order, divided by the source's target. Taken in order of finish time, all
sources progress towards their targets together, and the mix can stop at any budget.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored, words


def source_targets(sources: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """Words each source should give: the budget by weight, no source above ``most`` times its size.

    What a source at its limit can't give goes to the others by weight. With the sources in order
    of limit per weight, the first one that stays below its limit fixes the level for
    all after it. ``sources`` has one row per source: ``source, source_size``.
    """
    by_name = Window.orderBy(F.col("source").asc_nulls_last())
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]),
                          ((F.row_number().over(by_name) - 1) % len(weights) + 1).cast("int"))
    limit = F.col("source_size") * float(most)
    ranked = sources.select("source", "source_size", weight.alias("weight"), limit.alias("limit"))
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source").asc_nulls_last())
    every = Window.partitionBy()
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    level = ((F.sum("source_size").over(every) * float(share) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
             / F.sum("weight").over(after))
    ranked = ranked.select("*", level.alias("level"), F.row_number().over(order).alias("place"))
    below = F.min_by("level", F.when(F.col("level") * F.col("weight") <= F.col("limit"), F.col("place"))).over(every)
    return ranked.withColumn("below", below).select(
        "source", "source_size",
        F.coalesce(F.least("limit", F.col("below") * F.col("weight")), "limit").alias("target"))


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (5, 2, 1), share: float = 1.5,
                repeats: int = 2, seed: int = 5) -> DataFrame:
    """Decide how often the mix takes each document.

    ``docs`` needs ``doc_id, text, source``. A document's size is its number of words. Sources,
    in order of name and NULL last, weigh ``weights`` in turn; the mix holds ``share`` times the words
    of all documents, and no document more than ``repeats`` times. A source's documents are shuffled
    by a hash of their id, so reruns agree. Running sums are taken within about sqrt(rows) slices
    of that order and joined by the slices' totals: a source with most rows is spread out.

    NULL and empty texts have size 0 and are never taken; an empty table gives an empty result.
    Returns one row per input row: ``doc_id, size, source_size, target, copies, taken``.
    """
    size = F.size(words(F.col("text"))).cast("long")
    sized = stored(docs.select("doc_id", "source", size.alias("size")), "document-sizes")
    slices = max(1, int(sized.count() ** 0.5))
    totals = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = stored(source_targets(totals, weights, share, repeats), "source-targets")

    place = F.xxhash64(F.lit(seed), "doc_id")
    sized = sized.select("*", place.alias("place"), F.pmod(F.shiftright(place, 20), F.lit(slices)).alias("slice"))
    by_slice = sized.groupBy("source", "slice").agg(F.sum("size").alias("n"))
    earlier = Window.partitionBy("source").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = by_slice.select(F.col("source").alias("s"), F.col("slice").alias("k"),
                              F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("offset"))
    within = Window.partitionBy("source", "slice").orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    sent = (sized.withColumn("sent", F.sum("size").over(within))
            .join(offsets, F.col("source").eqNullSafe(F.col("s")) & (F.col("slice") == F.col("k")))
            .drop("s", "k")
            .join(targets.withColumnRenamed("source", "s"), F.col("source").eqNullSafe(F.col("s"))))
    finish = F.transform(F.sequence(F.lit(0), F.lit(repeats - 1)), lambda k: F.try_divide(
        k * F.col("source_size") + F.col("offset") + F.col("sent"), F.col("target")))
    queued = stored(sent.select("doc_id", "size", "source_size", "target", finish.alias("finish")), "finish-times")
    last = _last_finish(queued.where(F.col("size") > 0), share, slices)
    copies = F.size(F.filter("finish", lambda t: t <= last)).cast("long")
    return queued.select("doc_id", "size", "source_size", "target",
                         F.when(F.col("size") > 0, copies).otherwise(0).alias("copies")).withColumn(
        "taken", F.col("copies") * F.col("size"))


def _last_finish(queued: DataFrame, share: float, cells: int) -> float:
    """Latest finish time at which the documents finished so far still fit the budget.

    Totals of ``cells`` equal spans of time show in which span the budget runs out; only that
    span is sorted.
    """
    copies = queued.select("size", F.posexplode("finish").alias("copy", "time")).where(F.col("time").isNotNull())
    copies = copies.withColumn("cell", F.least(F.floor(F.col("time") * cells), F.lit(2 * cells)))
    budget = queued.agg(F.sum("size")).first()[0]
    if budget is None:
        return 0.0
    budget = int(budget * share)
    running = F.sum("n").over(Window.orderBy("cell"))
    spans = copies.groupBy("cell").agg(F.sum("size").alias("n"), F.max("time").alias("latest")).select(
        "cell", "latest", "n", running.alias("total"))
    full = spans.where(F.col("total") <= budget).agg(F.max("latest")).first()[0]
    cut = spans.where(F.col("total") > budget).orderBy("cell").first()
    if cut is None:
        return full
    before = cut["total"] - cut["n"]
    so_far = before + F.sum("size").over(Window.orderBy("time"))  # documents that finish together count together
    found = copies.where(F.col("cell") == cut["cell"]).select("time", so_far.alias("total")).where(
        F.col("total") <= budget).agg(F.max("time")).first()[0]
    return next((t for t in (found, full) if t is not None), -1.0)
