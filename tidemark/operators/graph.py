"""Graph jobs: identity groups, page importance and look-alike users.

Each iteration is a DataFrame plan; the per-iteration state (labels, ranks) is
stored in the session's shared checkpoint folder, which cuts its lineage, so long loops neither grow plans nor lose work when an
executor goes away.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.functions.text import page_path
from tidemark.session import stored


# -- connected components ---------------------------------------------------

def connected_components(links: DataFrame) -> DataFrame:
    """Smallest node reachable from every linked node.

    ``links`` has two columns of one comparable type; direction, repeats and loops don't matter.
    Each round hangs the larger neighbours of every node, then the node itself, under its
    smallest neighbour, until only stars are left. That takes a number of rounds that grows with
    the logarithm of the graph, also for long chains; a node with many neighbours is an
    aggregate and a splittable join, never a list.

    Returns ``node, component`` for every node of a link between two different nodes.
    """
    first, second = links.columns
    links = (links.select(F.greatest(first, second).alias("u"), F.least(first, second).alias("v"))
             .where(F.col("u") != F.col("v")).distinct())
    links, before = stored(links, "component-links"), None
    while True:
        state = links.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if state == before:
            return (links.select(F.col("u").alias("node"), F.col("v").alias("component"))
                    .union(links.select("v", "v").distinct()))
        before = state
        both = links.union(links.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
        links = (both.join(lowest, "u").where(F.col("v") > F.col("u"))
                 .select(F.col("v").alias("u"), F.col("m").alias("v")).distinct())
        lowest = links.groupBy("u").agg(F.min("v").alias("m"))
        links = (links.join(lowest, "u")
                 .select(F.explode(F.array(F.struct("u", F.col("m").alias("v")),
                                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")))).alias("x"))
                 .select("x.u", "x.v").where(F.col("u") != F.col("v")).distinct())
        links = stored(links, "component-links")


# -- identity resolution ----------------------------------------------------

def resolve_identities(customers: DataFrame) -> DataFrame:
    """Group customer ids linked by a shared e-mail (transitively).

    E-mails are trimmed and lower-cased. Every id of an e-mail is linked to the smallest one, so
    an e-mail shared by many ids adds one link per id, never a list of pairs.

    Returns ``customer_id, person_id`` (smallest id of the group, compared as
    integers) ``, group_size``.
    """
    me = F.struct(F.expr("try_cast(customer_id AS bigint)").alias("n"), F.col("customer_id").alias("text"))
    used = (customers.where(F.col("email").isNotNull())
            .select(me.alias("me"), F.lower(F.trim("email")).alias("email_key")))
    first = used.groupBy("email_key").agg(F.min("me").alias("first"))
    groups = connected_components(used.join(first, "email_key").select("me", "first"))
    labels = (customers.select("customer_id").distinct()
              .join(groups.select(F.col("node.text").alias("customer_id"), F.col("component.text").alias("person_id")),
                    "customer_id", "left")
              .select("customer_id", F.coalesce("person_id", "customer_id").alias("person_id")))
    sizes = labels.groupBy("person_id").agg(F.count(F.lit(1)).alias("group_size"))
    return labels.join(sizes, "person_id").select("customer_id", "person_id", "group_size")


# -- page rank --------------------------------------------------------------

def page_rank(transitions: DataFrame, damping: float = 0.85, tolerance: float = 1e-10,
              max_iterations: int = 500) -> DataFrame:
    """PageRank over weighted page transitions, dangling mass spread evenly.

    ``transitions`` has ``from_page, to_page, transitions``. Iterates
    r(p) = (1 - d)/N + d * (sum over q->p of r(q) w(q,p)/W(q) + D/N) until the
    total absolute change is below ``tolerance``. Scores sum to 1.
    """
    edges = stored(transitions.select(F.col("from_page").alias("src"), F.col("to_page").alias("dst"),
                                      F.col("transitions").cast("double").alias("w")), "page-moves")
    out_weight = edges.groupBy("src").agg(F.sum("w").alias("__out"))
    pages = edges.select(F.col("src").alias("page")).union(edges.select(F.col("dst").alias("page"))).distinct()
    # Rounds join on numbers, which are shorter than page names.
    nodes = stored(pages.join(out_weight.withColumnRenamed("src", "page"), "page", "left")
                   .select(F.monotonically_increasing_id().alias("id"), "page", "__out"), "page-nodes")
    n = nodes.count()
    if n == 0:
        return nodes.select("page", F.lit(0.0).alias("score"))
    norm = stored(edges.join(nodes.select(F.col("page").alias("src"), F.col("id").alias("src_id"), "__out"), "src")
                  .join(nodes.select(F.col("page").alias("dst"), F.col("id").alias("dst_id")), "dst")
                  .select("src_id", "dst_id", (F.col("w") / F.col("__out")).alias("share")), "page-shares")
    ranks = nodes.select("id", F.col("__out").isNotNull().alias("has_out"), F.lit(1.0 / n).alias("score"))
    dangling = ranks.where(~F.col("has_out")).agg(F.sum("score")).first()[0] or 0.0
    for _ in range(max_iterations):
        contrib = (norm.join(ranks.select(F.col("id").alias("src_id"), "score"), "src_id")
                   .groupBy(F.col("dst_id").alias("id"))
                   .agg(F.sum(F.col("score") * F.col("share")).alias("__in")))
        base = (1.0 - damping) / n + damping * dangling / n
        score = F.lit(base) + F.lit(damping) * F.coalesce("__in", F.lit(0.0))
        new = stored(ranks.join(contrib, "id", "left")
                     .select("id", "has_out", score.alias("score"), F.abs(score - F.col("score")).alias("__delta")),
                     "page-ranks")
        stats = new.agg(F.sum("__delta").alias("delta"),
                        F.sum(F.when(~F.col("has_out"), F.col("score"))).alias("dangling")).first()
        ranks = new.drop("__delta")
        dangling = stats["dangling"] or 0.0
        if stats["delta"] < tolerance:
            return ranks.join(nodes, "id").select("page", "score")
    raise RuntimeError(f"page ranks still move by {stats['delta']} after {max_iterations} rounds")


# -- look-alike users -------------------------------------------------------

def user_page_sets(deduped: DataFrame, min_pages: int = 10) -> DataFrame:
    """Distinct (user_id, page) of users with at least ``min_pages`` pages."""
    pages = (deduped.where(F.col("user_id").isNotNull() & F.col("page_url").isNotNull())
             .select("user_id", page_path("page_url").alias("page")).distinct())
    sizes = pages.groupBy("user_id").agg(F.count(F.lit(1)).alias("pages"))
    return pages.join(sizes.where(F.col("pages") >= min_pages), "user_id")


def similar_user_pairs(page_sets: DataFrame, threshold: float = 0.6, bands: int = 25,
                       rows_per_band: int = 4, seed: int = 17) -> DataFrame:
    """Pairs of users whose page sets have Jaccard index at least ``threshold``.

    MinHash signatures (``bands * rows_per_band`` hash functions, one partial
    aggregate of minima per user) are cut into bands; users sharing a band are
    candidates. With 25 bands of 4 rows a pair with Jaccard 0.6 becomes a
    candidate with probability about 0.97, one with 0.2 about 0.04. Candidates whose
    signatures agree far too rarely for ``threshold`` are dropped while users meet, so few
    unlike pairs are ever written. The Jaccard index of the others is then computed exactly
    from the page sets.

    ``page_sets`` has ``user_id, page, pages`` (see :func:`user_page_sets`).
    Returns ``user_a < user_b, jaccard``.
    """
    k = bands * rows_per_band
    page_sets = stored(page_sets.select("user_id", "page", "pages"), "page-sets")
    hashed = page_sets.select("user_id", *[F.xxhash64(F.lit(seed + i), "page").alias(f"h{i}")
                                           for i in range(k)])
    signature = hashed.groupBy("user_id").agg(*[F.min(f"h{i}").alias(f"h{i}") for i in range(k)])
    # Two bits of every minimum, 32 minima to a number: equal for equal minima, else in one of four cases.
    words = [reduce(Column.bitwiseOR, [F.shiftleft(F.col(f"h{i}").bitwiseAND(F.lit(3)), 2 * (i - at))
                                       for i in range(at, min(at + 32, k))]) for at in range(0, k, 32)]
    sketch = [f"s{i}" for i in range(len(words))]
    buckets = F.explode(F.array(*[
        F.xxhash64(F.lit(b), *[F.col(f"h{b * rows_per_band + r}") for r in range(rows_per_band)])
        for b in range(bands)]))
    banded = signature.select("user_id", *[w.alias(c) for w, c in zip(words, sketch)], buckets.alias("bucket"))
    differ = [F.col(f"a.{c}").bitwiseXOR(F.col(f"b.{c}")) for c in sketch]
    unequal = sum(F.bit_count(x.bitwiseOR(F.shiftrightunsigned(x, 1)).bitwiseAND(F.lit(0x5555555555555555)))
                  for x in differ)
    # Of pairs at the threshold, fewer than one in 1000 lies 3.5 standard deviations off.
    share = 0.75 * (1 - threshold)
    most = k * share + 3.5 * (k * share * (1 - share)) ** 0.5
    candidates = (banded.alias("a").join(banded.alias("b"), (F.col("a.bucket") == F.col("b.bucket"))
                                         & (F.col("a.user_id") < F.col("b.user_id")) & (unequal <= most))
                  .select(F.col("a.user_id").alias("user_a"), F.col("b.user_id").alias("user_b")).distinct())
    candidates = stored(candidates, "similar-candidates")
    sizes = page_sets.select("user_id", "pages").distinct()
    a_pages = page_sets.select(F.col("user_id").alias("user_a"), "page")
    b_pages = page_sets.select(F.col("user_id").alias("user_b"), "page")
    common = (candidates.join(a_pages, "user_a").join(b_pages, ["user_b", "page"])
              .groupBy("user_a", "user_b").agg(F.count(F.lit(1)).alias("__common")))
    scored = (common
              .join(sizes.select(F.col("user_id").alias("user_a"), F.col("pages").alias("__na")), "user_a")
              .join(sizes.select(F.col("user_id").alias("user_b"), F.col("pages").alias("__nb")), "user_b")
              .select("user_a", "user_b",
                      (F.col("__common") / (F.col("__na") + F.col("__nb") - F.col("__common")))
                      .alias("jaccard")))
    return scored.where(F.col("jaccard") >= threshold)
