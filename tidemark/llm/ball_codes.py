"""Compression of vectors to one byte a part, with codebooks fitted by exact k-means.

Each part of the vectors has its own codebook. The rows of a block are arranged once in
a metric tree by the anchors hierarchy: anchors own the points nearest to them, and their balls are
merged from the middle outwards and split further inwards. Every ball caches the sum and count of its
points. In each round a ball inherits its parent's list of candidate entries and strikes out those that are
nearest to none of its points; a ball with one candidate left is assigned as a whole, from its cached sum.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tidemark.llm.common import stored

BLOCK_ROWS = 4096
LEAF_ROWS = 32
LARGEST = 2.0**50  # sums over a block stay exact


class Ball(NamedTuple):
    """Points around a centre, and the two balls that they are divided into, if any."""

    members: np.ndarray
    centre: np.ndarray
    radius: float
    parts: tuple[Ball, ...]


def _ball(points: np.ndarray, members: np.ndarray, parts: tuple[Ball, ...] = ()) -> Ball:
    centre = points[members].mean(axis=0)
    return Ball(members, centre, float(np.sqrt(((points[members] - centre) ** 2).sum(axis=1).max())), parts)


def _owners(points: np.ndarray) -> np.ndarray:
    """The anchor of each point. Each new anchor is the point farthest from its own so far."""
    distance, owner = np.full(len(points), np.inf), np.zeros(len(points), np.int64)
    anchors = [0]
    while len(anchors) <= len(points) ** 0.5:
        new = points[anchors[-1]]
        # A point nearer to its anchor than half the way to the new one can't change sides.
        half = np.sqrt(((points[anchors] - new) ** 2).sum(axis=1)) / 2
        near = np.flatnonzero(distance >= half[owner]) if len(anchors) > 1 else np.arange(len(points))
        d = np.sqrt(((points[near] - new) ** 2).sum(axis=1))
        closer = d < distance[near]
        distance[near[closer]], owner[near[closer]] = d[closer], len(anchors) - 1
        if distance.max() == 0:
            break
        anchors.append(int(distance.argmax()))
    return owner


def anchors_hierarchy(points: np.ndarray, members: np.ndarray) -> Ball:
    """A tree of balls over ``members``; balls of few or only equal points are not divided."""
    owner = _owners(points[members]) if len(members) > LEAF_ROWS else np.zeros(1)
    if not owner.any():
        return _ball(points, members)
    balls = [anchors_hierarchy(points, members[owner == k]) for k in np.unique(owner)]
    centre, radius = np.array([b.centre for b in balls]), np.array([b.radius for b in balls])
    # Merge the two balls that fit into the smallest one, until one is left.
    size = np.sqrt(((centre[:, None] - centre) ** 2).sum(axis=2)) + radius[:, None] + radius
    np.fill_diagonal(size, np.inf)
    for _ in range(len(balls) - 1):
        a, b = divmod(int(size.argmin()), len(balls))
        balls[a] = _ball(points, np.concatenate([balls[a].members, balls[b].members]), (balls[a], balls[b]))
        centre[a], radius[a] = balls[a].centre, balls[a].radius
        gone = np.isinf(size[a])
        gone[[a, b]] = True
        size[a] = size[:, a] = np.where(gone, np.inf, np.sqrt(((centre - centre[a]) ** 2).sum(axis=1)) + radius + radius[a])
        size[b] = size[:, b] = np.inf
    return balls[a]


def ball_type(width: int) -> np.dtype:
    """A ball of a stored tree: its range in the order of the tree, its first part (0: none), and what it caches."""
    return np.dtype([("first", "i8"), ("count", "i8"), ("parts", "i8"), ("radius", "f8"),
                     ("centre", "f8", width), ("sum", "i8", width)])


def flatten(root: Ball, points: np.ndarray) -> np.ndarray:
    """The balls of a tree in an array, each next to the other part of the same ball."""
    queue, rows = [(root, 0)], []
    for ball, first in queue:
        rows.append((first, len(ball.members), len(queue) if ball.parts else 0, ball.radius, ball.centre,
                     points[ball.members].sum(axis=0)))
        for part in ball.parts:
            queue.append((part, first))
            first += len(part.members)
    return np.array(rows, ball_type(points.shape[1]))


def squared_distances(points: np.ndarray, entries: np.ndarray) -> np.ndarray:
    """Exact squared distances of integer points to all entries."""
    largest = max(np.abs(points).max(initial=0), np.abs(entries).max(initial=0))
    if 4 * points.shape[1] * int(largest) ** 2 < 2**53:
        p, e = points.astype(float), entries.astype(float)
        return ((p**2).sum(axis=1)[:, None] - 2 * p @ e.T + (e**2).sum(axis=1)).astype(np.int64)
    return ((points.astype(object)[:, None] - entries.astype(object)) ** 2).sum(axis=2)


def assign(points: np.ndarray, order: np.ndarray, balls: np.ndarray, entries: np.ndarray,
           sums: np.ndarray | None = None, counts: np.ndarray | None = None) -> np.ndarray:
    """The nearest entry of every point, ties to the first; adds to the sums and counts of the entries."""
    code = np.zeros(len(points), np.int64)
    e = entries.astype(float)
    between = np.sqrt(((e[:, None] - e) ** 2).sum(axis=2))
    level, candidate = np.array([0]), np.ones((1, len(e)), bool)
    while len(level):
        ball = balls[level]
        distance = ((ball["centre"][:, None] - e) ** 2).sum(axis=2)
        best = np.where(candidate, distance, np.inf).argmin(axis=1)
        nearest = distance[np.arange(len(level)), best][:, None]
        # From the centre to any point of the ball, the lead over another entry shrinks by 2 * radius * between at most.
        slack = 2 * ball["radius"][:, None] * between[best] + 1e-9 * (1 + nearest + distance)
        candidate &= distance - nearest <= slack
        owned = candidate.sum(axis=1) == 1
        for b, k in zip(ball[owned], best[owned]):
            code[order[b["first"]:b["first"] + b["count"]]] = k
        if sums is not None:
            np.add.at(sums, best[owned], ball["sum"][owned])
            np.add.at(counts, best[owned], ball["count"][owned])
        for b, left in zip(ball[~owned & (ball["parts"] == 0)], candidate[~owned & (ball["parts"] == 0)]):
            at, kept = order[b["first"]:b["first"] + b["count"]], np.flatnonzero(left)
            code[at] = kept[squared_distances(points[at], entries[kept]).argmin(axis=1)]
            if sums is not None:
                np.add.at(sums, code[at], points[at])
                np.add.at(counts, code[at], 1)
        inner = ~owned & (ball["parts"] > 0)
        level = (ball["parts"][inner][:, None] + [0, 1]).ravel()
        candidate = candidate[inner].repeat(2, axis=0)
    return code


def _blocks(rows: DataFrame, width: int, parts: int) -> DataFrame:
    """Blocks of rows with their vectors and, for each part of the vectors, a tree."""
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for whole in batches:
            for start in range(0, whole.num_rows, BLOCK_ROWS):
                batch = whole.slice(start, BLOCK_ROWS)
                n = batch.num_rows
                vectors = np.array(batch["v"].flatten()).reshape(n, width)
                orders, trees = [], []
                for points in np.split(vectors, parts, axis=1):
                    root = anchors_hierarchy(points.astype(float), np.arange(n))
                    orders.append(root.members.astype(np.int64).tobytes())
                    trees.append(flatten(root, points).tobytes())
                yield pa.RecordBatch.from_arrays(
                    [pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.concat_arrays([batch["carried"]])),
                     pa.array([vectors.tobytes()]), pa.array([orders]), pa.array([trees])],
                    ["carried", "vectors", "orders", "trees"])

    schema = T.StructType([T.StructField("carried", T.ArrayType(rows.schema["carried"].dataType)),
                           *T.StructType.fromDDL("vectors binary, orders array<binary>, trees array<binary>")])
    return rows.mapInArrow(build, schema)


def compress_vectors(vectors: DataFrame, carry: tuple[str, ...] = (), parts: int = 4, entries: int = 256,
                     rounds: int = 4, scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Fit a codebook for each part of the vectors and give every vector its code.

    ``vectors`` has ``vec_id, embedding`` and the columns named in ``carry``, which stay with their rows. Components
    count as floor(scale * x). A codebook starts as the parts of the ``entries`` smallest ids; each round assigns
    every part to its nearest entry (ties: the first) and moves the entry to the floor of the mean; entries
    without parts stay. Vectors that are NULL or hold NULL or non-finite components are left out; shorter
    ones, and lengths that ``parts`` doesn't divide, are filled up with zeros. Every repeated row counts; of
    those with one id the first in order of components can start an entry, rows without an id can't, and if no
    row has one, none gets a code. Components too large for exact sums are an error.

    Returns ``vec_id``, the carried columns, ``codes array<int>`` and ``error`` (squared distance to the entries),
    and the codebooks as an array of parts, entries and positions.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    kept = vectors.where(F.coalesce(sound, F.lit(False)))
    longest = kept.agg(F.max(F.size("embedding"))).first()[0] or 0
    width = -(-max(longest, 1) // parts) * parts
    whole = lambda x: F.floor(F.lit(float(scale)) * x.cast("double"))
    too_large = F.exists("embedding", lambda x: F.abs(x.cast("double")) * scale > LARGEST)
    filled = F.concat(F.transform("embedding", whole), F.array_repeat(F.lit(0).cast("long"), width - F.size("embedding")))
    rows = kept.select(
        F.struct("vec_id", *carry).alias("carried"),
        F.when(too_large, F.raise_error(F.lit("A component is too large for exact sums"))).otherwise(filled).alias("v"))
    blocks = stored(_blocks(rows, width, parts), "vector-blocks")

    ids = kept.select("vec_id").dropna().distinct().orderBy("vec_id").limit(entries).agg(F.max("vec_id")).first()[0]
    first = (rows.where(F.col("carried.vec_id") <= F.lit(ids)).groupBy("carried.vec_id").agg(F.min("v").alias("v"))
             .orderBy("vec_id").collect())  # one row an entry
    books = np.array([r["v"] for r in first], np.int64).reshape(len(first), parts, width // parts).transpose(1, 0, 2)

    def walk(batch: pa.RecordBatch) -> Iterator[tuple]:
        for carried, vectors_, orders, trees in zip(*batch.columns):
            points = np.frombuffer(vectors_.as_buffer(), np.int64).reshape(-1, width)
            yield carried.values, [
                (part, np.frombuffer(o.as_buffer(), np.int64), np.frombuffer(t.as_buffer(), ball_type(width // parts)))
                for part, o, t in zip(np.split(points, parts, axis=1), orders, trees)]

    def totals_of(books: np.ndarray):
        def totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums, counts = np.zeros_like(books), np.zeros(books.shape[:2], np.int64)
            for batch in batches:
                for _, trees in walk(batch):
                    for k, tree in enumerate(trees):
                        assign(*tree, books[k], sums[k], counts[k])
            cells = np.concatenate([sums, counts[:, :, None]], axis=2).ravel()
            yield pa.RecordBatch.from_arrays([np.flatnonzero(cells), cells[cells != 0]], ["cell", "total"])
        return totals

    for _ in range(rounds if len(first) else 0):
        # One row for each number in the codebooks, whatever the size of the table.
        found = blocks.mapInArrow(totals_of(books), "cell long, total long").groupBy("cell").agg(F.sum("total")).toPandas()
        cells = np.zeros(books.size + books.shape[0] * books.shape[1], np.int64)
        cells[found.iloc[:, 0]] = found.iloc[:, 1]
        sums, counts = np.split(cells.reshape(*books.shape[:2], -1), [books.shape[2]], axis=2)
        books = np.where(counts > 0, sums // np.maximum(counts, 1), books)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for carried, trees in walk(batch):
                codes = np.array([assign(*tree, book) for tree, book in zip(trees, books)])
                error = sum(((points.astype(object if np.abs(points).max() > 2**28 else np.int64) - book[code]) ** 2).sum(axis=1)
                            for (points, _, _), book, code in zip(trees, books, codes))
                yield pa.RecordBatch.from_arrays(
                    [carried, pa.array(list(codes.T.astype(np.int32)), pa.list_(pa.int32())), pa.array(error, pa.int64())],
                    ["carried", "codes", "error"])

    if not len(first):
        blocks = blocks.limit(0)
    schema = T.StructType([rows.schema["carried"], *T.StructType.fromDDL("codes array<int>, error long")])
    return blocks.mapInArrow(encode, schema).select("carried.*", "codes", "error"), books
