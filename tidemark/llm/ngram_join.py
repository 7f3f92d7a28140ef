"""Similarity join of documents on the Jaccard index of their word n-gram sets.

The overlaps of all documents are the product of the document by n-gram incidence matrix
with its transpose. Sizes bound which products can matter: two sets of similar size that overlap
enough differ in few n-grams, so if the hash space is dealt into more parts than that, they agree on
a whole part. Documents that agree on a part form a block, and only blocks are multiplied.
Nothing else can reach the threshold, so no link is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.operators.graph import connected_components

BLOCK_DOCS = 2_000


def _mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


class Shingler:
    """Sets of hashed word n-grams: sorted distinct 64-bit integers.

    Words are what stands between ASCII white space, with A-Z in lower case. A text with fewer
    than ``n`` words has its whole word sequence as one n-gram; without words the set is empty.
    """

    def __init__(self, n: int):
        self.n = n
        self.factors = _mix(np.arange(1, n + 1, dtype=np.uint64)) | np.uint64(1)

    def __call__(self, text: str | None) -> np.ndarray:
        words = (text or "").encode().lower().split()
        if not words:
            return np.empty(0, np.uint64)
        codes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
        n = min(self.n, len(words))
        sums = np.full(len(words) - n + 1, n, np.uint64)
        for k in range(n):
            sums += codes[k:len(words) - n + 1 + k] * self.factors[k]
        grams = np.sort(_mix(sums))  # cheaper than np.unique, which hashes before it sorts
        return grams[np.r_[True, grams[1:] != grams[:-1]]]


def set_key(grams: np.ndarray) -> int:
    """One 64-bit integer for a whole set, equal for equal sets."""
    return int(_mix(np.array([_mix(grams + np.uint64(len(grams))).sum()], np.uint64)).view(np.int64)[0])


def _linked(common: np.ndarray, size: int, sizes: np.ndarray, percent: int) -> np.ndarray:
    return 100 * common >= percent * (size + sizes - common)


def part_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Keys such that any two sets with a Jaccard index of ``percent`` or more share one.

    Sizes are grouped in steps of a quarter. For a pair whose larger set has at most ``top``
    n-grams, the sets differ in at most ``apart``; with ``apart + spare`` parts at least ``spare``
    parts agree. ``spare`` is so far above the usual number of empty parts that one of these holds
    n-grams, unless both sets have ``spare`` empty parts in common. The few sets with that many get a
    key for every choice of ``together`` of them. Sets use the parts of each group in which a partner may lie.
    """
    size, keys, top, floor = len(grams), [], 4, 0
    mixed = _mix(grams + np.uint64(7))
    while size and 100 * size >= percent * (floor + 1):
        if size <= top:
            apart = 2 * top * (100 - percent) // (100 + percent)
            together, smallest = 2 if apart < 10 else 3, percent * (floor + 1) / 100
            spare = together + int(3 * (apart + 1) * np.exp(-smallest / (apart + 1)))
            parts = apart + spare
            part = (grams % np.uint64(parts)).astype(np.int64)
            sums = np.zeros(parts, np.uint64)
            np.add.at(sums, part, mixed)
            filled = np.flatnonzero(np.bincount(part))
            keys.append(_mix(sums[filled] + _mix((filled + (top << 24)).astype(np.uint64))))
            if parts - len(filled) >= spare:
                empty = np.setdiff1d(np.arange(parts), filled)
                chosen = np.array(list(combinations(empty.tolist(), together)), np.uint64)
                keys.append(_mix(_mix(chosen + np.uint64(top << 24)) @ _mix(np.arange(1, together + 1, dtype=np.uint64))))
        floor, top = top, top + max(1, top // 4)
    return np.concatenate(keys) if keys else np.empty(0, np.uint64)


def _multiply(keys: np.ndarray, sets: list[np.ndarray], percent: int) -> list[tuple[int, int]]:
    """Links that connect one block as all its links would.

    Rows of the block's product are computed from the first document outwards, each against
    the documents not reached yet, and only where sizes allow a link: those of the whole sets, and
    those of 64 slices of them, whose differences add up to no more than the sets differ in.
    """
    sizes, links = np.array([len(s) for s in sets]), []
    slices = np.stack([np.bincount((s >> np.uint64(58)).astype(np.int64), minlength=64) for s in sets]).astype(np.int32)
    waiting = np.arange(len(sets))
    while len(waiting) > 1:
        reached, waiting = [waiting[0]], waiting[1:]
        while reached and len(waiting):
            at = reached.pop()
            low, high = np.minimum(sizes[at], sizes[waiting]), np.maximum(sizes[at], sizes[waiting])
            near = waiting[100 * low >= percent * high]
            apart = np.abs(slices[near] - slices[at]).sum(axis=1)
            near = near[(100 + percent) * apart <= (100 - percent) * (sizes[near] + sizes[at])]
            if not len(near):
                continue
            column = np.concatenate([sets[i] for i in near])
            row = sets[at]
            hit = row[np.minimum(np.searchsorted(row, column), len(row) - 1)] == column
            common = np.add.reduceat(hit, np.cumsum(sizes[near]) - sizes[near], dtype=np.int64)
            found = near[_linked(common, sizes[at], sizes[near], percent)]
            links += [(int(keys[at]), int(keys[i])) for i in found]
            reached += found.tolist()
            waiting = np.setdiff1d(waiting, found, assume_unique=True)
    return links


def _blocks(docs: DataFrame, n: int, percent: int) -> DataFrame:
    """``centre, member``: sets that agree on a part, each under the smallest of them."""
    buckets = 4 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(n)
        for batch in batches:
            seen, parts, owners = set(), [], []
            for text in batch["text"]:
                grams = shingler(text.as_py())
                owner = set_key(grams) if len(grams) else None
                if owner is not None and owner not in seen:  # copies have the same keys
                    seen.add(owner)
                    parts.append(part_keys(grams, percent))
                    owners.append(np.full(len(parts[-1]), owner, np.int64))
            if not parts:
                continue
            keys, owner = np.concatenate(parts), np.concatenate(owners)
            bucket = (keys % np.uint64(buckets)).astype(np.int32)
            order = np.argsort(bucket, kind="stable")
            keys, owner = keys[order], owner[order]
            ends = np.searchsorted(bucket[order], np.arange(buckets + 1))
            cuts = [(b, x, y) for b, (x, y) in enumerate(zip(ends, ends[1:], strict=False)) if y > x]
            yield pa.RecordBatch.from_arrays(
                [pa.array([b for b, _, _ in cuts], pa.int32()), pa.array([keys[x:y].tobytes() for _, x, y in cuts]),
                 pa.array([owner[x:y].tobytes() for _, x, y in cuts])], ["bucket", "keys", "owners"])

    def meet(table: pa.Table) -> pa.Table:
        keys = np.frombuffer(b"".join(table["keys"].to_pylist()), np.uint64)
        owners = np.frombuffer(b"".join(table["owners"].to_pylist()), np.int64)
        order = np.argsort(keys, kind="stable")
        keys, owners = keys[order], owners[order]
        starts = np.flatnonzero(np.r_[True, keys[1:] != keys[:-1]])
        centre = np.repeat(np.minimum.reduceat(owners, starts), np.diff(np.r_[starts, len(keys)]))
        pairs = np.unique(np.stack([centre, owners])[:, centre != owners], axis=1)
        return pa.table({"centre": pairs[0], "member": pairs[1]})

    dealt = docs.select("text").mapInArrow(deal, "bucket int, keys binary, owners binary")
    return dealt.groupBy("bucket").applyInArrow(meet, "centre long, member long").distinct()


def _links(blocks: DataFrame, texts: DataFrame, n: int, percent: int) -> DataFrame:
    """Multiply every ``centre, chunk`` of ``blocks`` (which has ``member`` too); ``texts``: one per set."""
    tasks = 4 * int(blocks.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def multiply(table: pa.Table) -> pa.Table:
        shingler, links = Shingler(n), []
        order = table.select(["centre", "chunk", "member"]).to_pandas().sort_values(["centre", "chunk", "member"])
        for _, rows in order.groupby(["centre", "chunk"], sort=False):
            sets = [shingler(table["text"][i].as_py()) for i in rows.index]
            links += _multiply(rows["member"].to_numpy(), sets, percent)
        a, b = zip(*links, strict=True) if links else ((), ())
        return pa.table({"a": pa.array(a, pa.int64()), "b": pa.array(b, pa.int64())})

    rows = blocks.join(texts, F.col("member") == F.col("set_key")).select(
        "centre", "chunk", "member", "text", F.pmod(F.xxhash64("centre", "chunk"), F.lit(tasks)).alias("task"))
    return rows.groupBy("task").applyInArrow(multiply, "a long, b long")


def similar_groups(docs: DataFrame, n: int = 5, percent: int = 80) -> DataFrame:
    """Connected groups of documents whose n-gram sets have a Jaccard index of ``percent``/100 or more.

    ``docs`` needs ``doc_id, text``. Documents with equal sets are one row of the matrix. Every
    set is first multiplied in one of its blocks; only blocks that this leaves in several groups are
    multiplied whole. A block beyond BLOCK_DOCS documents is dealt into chunks, and documents outside
    its main group are in every chunk, so a group of any size neither meets in one task nor loses a link.

    NULL and empty texts have no n-grams and stay alone; repeated rows fall into one group.
    Returns one row per input row: ``doc_id, n_shingles`` (set size) ``, component_id``
    (smallest ``doc_id`` of the group).
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shingler = Shingler(n)
        for batch in batches:
            sets = [shingler(text.as_py()) for text in batch["text"]]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([len(s) for s in sets], pa.int64()),
                 pa.array([set_key(s) if len(s) else None for s in sets], pa.int64())],
                ["doc_id", "n_shingles", "set_key"])

    sets = stored(docs.mapInArrow(measure, "doc_id long, n_shingles long, set_key long"), "ngram-sets")
    first = sets.where(F.col("set_key").isNotNull()).groupBy("set_key").agg(F.min("doc_id").alias("doc_id"))

    blocks = stored(_blocks(docs, n, percent), "ngram-blocks")
    needed = blocks.select(F.explode(F.array("centre", "member")).alias("set_key")).distinct()
    texts = stored(docs.join(first.join(needed, "set_key"), "doc_id").select("set_key", "text"), "ngram-texts")

    # Most sets agree with the same few neighbours on many parts: one block each settles nearly all.
    own = blocks.groupBy("member").agg(F.min("centre").alias("centre")).select("centre", "member")
    links = stored(_links(_chunked(own), texts, n, percent), "ngram-links")
    groups = stored(connected_components(links), "ngram-groups")
    open_blocks = stored(_unsettled(blocks, groups), "ngram-blocks")
    if not open_blocks.isEmpty():
        links = links.union(_links(_chunked(open_blocks), texts, n, percent))
        groups = stored(connected_components(links), "ngram-groups")

    keys = first.join(groups, F.col("set_key") == F.col("node"), "left").select(
        "set_key", "doc_id", F.coalesce("component", "set_key").alias("component"))
    smallest = keys.groupBy("component").agg(F.min("doc_id").alias("component_id"))
    keys = keys.join(smallest, "component").select("set_key", "component_id")
    return sets.join(keys, "set_key", "left").select(
        "doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))


def _chunked(blocks: DataFrame) -> DataFrame:
    """Blocks in chunks of about BLOCK_DOCS: ``centre, chunk, member``.

    The centre and the members marked ``stray`` are in every chunk of their block.
    """
    if "stray" not in blocks.columns:
        blocks = blocks.withColumn("stray", F.lit(False))
    sizes = blocks.groupBy("centre").agg(F.ceil(F.count(F.lit(1)) / BLOCK_DOCS).cast("int").alias("chunks"))
    every = F.sequence(F.lit(0), F.col("chunks") - 1)
    centres = sizes.select("centre", F.explode(every).alias("chunk"), F.col("centre").alias("member"))
    one = F.array(F.pmod(F.xxhash64("member"), F.col("chunks")).cast("int"))
    return blocks.join(sizes, "centre").select(
        "centre", F.explode(F.when(F.col("stray"), every).otherwise(one)).alias("chunk"), "member").union(centres)


def _unsettled(blocks: DataFrame, groups: DataFrame) -> DataFrame:
    """Blocks with a ``stray``, a member that is not in the group of the block's centre.

    All other pairs of such a block are in one group already; a stray has to meet every member.
    """
    group = groups.select(F.col("node").alias("member"), F.col("component").alias("own"))
    centre = groups.select(F.col("node").alias("centre"), F.col("component").alias("centres"))
    marked = (blocks.join(group, "member", "left").join(centre, "centre", "left")
              .select("centre", "member",
                      (F.coalesce("own", "member") != F.coalesce("centres", "centre")).alias("stray")))
    return marked.join(marked.where("stray").select("centre").distinct(), "centre", "left_semi")
