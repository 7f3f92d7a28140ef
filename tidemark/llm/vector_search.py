"""Exact top-k search by inner product with a bit-sliced index.

Slice b of a dimension is a bitmap over vectors that holds bit b of their quantised component.
A query's scores are sums of such slices, added for all vectors of a block at once with bitmap
arithmetic. The best vectors are then read off the summed slices, most significant first.
"""

from __future__ import annotations

from collections.abc import Iterator
from operator import mul

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored

BLOCK_ROWS = 32_768
QUERY_ROWS = 128
LARGEST = 2**61  # quantised components are within this range, so that differences of two fit 64 bits


def build_slices(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lowest value of each column, and bitmaps ``[dimension, bit, word]`` of what lies above it."""
    low = values.min(axis=0)
    above = (values - low).T
    bits = max(1, int(above.max()).bit_length())
    width = -(-values.shape[0] // 64) * 64
    maps = np.zeros((above.shape[0], bits, width), np.uint8)
    for b in range(bits):
        maps[:, b, :values.shape[0]] = (above >> b) & 1
    return low, np.packbits(maps, axis=2, bitorder="little").view(np.uint64)


def add_slices(slices: np.ndarray, query: np.ndarray) -> tuple[list[np.ndarray], int]:
    """Bitmaps of the sums of |query| times the slices, least significant first, and their offset.

    A negative weight uses the complement of its slices. Three bitmaps of one significance become
    their sum and a carry, all triples of a significance at once.
    """
    bits = slices.shape[1]
    waiting: dict[int, list[np.ndarray]] = {}
    size = np.abs(query)
    for a in range(int(size.max()).bit_length()):
        for rows, flip in (((size >> a & 1 == 1) & (query > 0), False), ((size >> a & 1 == 1) & (query < 0), True)):
            if rows.any():
                chosen = slices[rows]
                for b in range(bits):
                    waiting.setdefault(a + b, []).append(~chosen[:, b] if flip else chosen[:, b])
    total, weight = [], 0
    while waiting:
        maps = np.concatenate(waiting.pop(weight, [np.zeros((1, slices.shape[2]), np.uint64)]))
        while len(maps) > 1:
            third = max(1, len(maps) // 3)
            x, y = maps[:third], maps[third:2 * third]
            odd = x ^ y
            if len(maps) == 2:
                carry, maps = x & y, odd
            else:
                z = maps[2 * third:3 * third]
                carry, maps = (x & y) | (z & odd), np.concatenate([odd ^ z, maps[3 * third:]])
            waiting.setdefault(weight + 1, []).append(carry)
        total.append(maps[0])
        weight += 1
    return total, -sum(map(int, size[query < 0])) * (2**bits - 1)


def top_rows(total: list[np.ndarray], allowed: np.ndarray, k: int) -> np.ndarray:
    """Rows with the ``k`` highest sums; of equal sums at the boundary, the first rows."""
    sure, maybe, n_sure = np.zeros_like(allowed), allowed, 0
    for bits in reversed(total):
        high = maybe & bits
        n = n_sure + int(np.bitwise_count(high).sum())
        if n > k:
            maybe = high
        else:
            sure, n_sure, maybe = sure | high, n, maybe & ~bits
    rows = [np.flatnonzero(np.unpackbits(x.view(np.uint8), bitorder="little")) for x in (sure, maybe)]
    return np.concatenate([rows[0], rows[1][:k - n_sure]])


def nearest_vectors(vectors: DataFrame, is_query, k: int = 20, scale: int = 64) -> DataFrame:
    """For each query vector, the ``k`` other vectors with the highest inner product.

    ``vectors`` has ``vec_id, embedding``; ``is_query`` is a condition on its columns. Components count as
    floor(scale * x). Equal scores go to smaller ids. Vectors that are NULL, empty or hold NULL or
    non-finite components take no part; where lengths differ, missing components count as zero.
    Repeated rows of one id are one vector; if they differ, the first in order of components counts.
    Sums are exact at any size; a component beyond LARGEST / scale, or a score among the best that doesn't fit a long,
    is an error. All vectors are indexed in blocks of about
    BLOCK_ROWS, and every block meets every batch of queries.

    Returns ``query_id, rank, vec_id, score``.
    """
    sound = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    beyond = F.raise_error(F.concat(F.lit(f"A component is beyond {LARGEST / scale} in vector "), F.col("vec_id").cast("string")))
    quantised = F.transform("embedding", lambda x: F.when(F.abs(x.cast("double")) > LARGEST / scale, beyond.cast("long"))
                            .otherwise(F.floor(F.lit(float(scale)) * x.cast("double"))))
    rows = (vectors.where(F.col("vec_id").isNotNull() & (F.size("embedding") > 0) & F.coalesce(sound, F.lit(False)))
            .select(F.col("vec_id").cast("long").alias("vec_id"), quantised.alias("v"), is_query.alias("q")))
    rows = stored(rows.groupBy("vec_id").agg(F.min("v").alias("v"), F.bool_or("q").alias("q")), "vectors")
    counts = rows.agg(F.count(F.lit(1)).alias("n"), F.count_if("q").alias("q")).first()
    blocks, batches = -(-counts["n"] // BLOCK_ROWS) or 1, -(-counts["q"] // QUERY_ROWS) or 1

    def matrix(column: pa.ChunkedArray, width: int = 0) -> np.ndarray:
        lists = column.to_pylist()
        out = np.zeros((len(lists), max(width, *map(len, lists))), np.int64)
        for i, x in enumerate(lists):
            out[i, :len(x)] = x
        return out

    def index(table: pa.Table) -> pa.Table:
        found = table.to_pandas()["vec_id"].sort_values()
        table = table.take(pa.array(found.index))
        low, slices = build_slices(matrix(table["v"]))
        return pa.table({"block": table["block"][:1], "ids": [found.to_numpy().tobytes()], "low": [low.tobytes()],
                         "bits": pa.array([slices.shape[1]], pa.int32()), "slices": [slices.tobytes()]})

    indexed = (rows.select("vec_id", "v", F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int").alias("block"))
               .groupBy("block").applyInArrow(index, "block int, ids binary, low binary, bits int, slices binary"))
    queries = (rows.where("q").groupBy(F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(batches)).alias("batch"))
               .agg(F.collect_list(F.struct("vec_id", "v")).alias("queries"))  # about QUERY_ROWS
               .select("batch", "queries", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block")))

    def search(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples():
                ids, low = np.frombuffer(row.ids, np.int64), np.frombuffer(row.low, np.int64)
                slices = np.frombuffer(row.slices, np.uint64).reshape(len(low), row.bits, -1)
                every = np.zeros(slices.shape[2] * 64, np.uint8)
                every[:len(ids)] = 1
                found = []
                for query in row.queries:
                    weights = np.zeros(len(low), np.int64)
                    given = np.array(query["v"], np.int64)[:len(low)]
                    weights[:len(given)] = given
                    total, offset = add_slices(slices, weights)
                    allowed = every.copy()
                    allowed[:len(ids)][ids == query["vec_id"]] = 0
                    at = top_rows(total, np.packbits(allowed, bitorder="little").view(np.uint64), k)
                    offset += sum(map(mul, weights.tolist(), low.tolist()))
                    ones = np.stack([bits[at // 64] >> (at % 64).astype(np.uint64) & np.uint64(1) for bits in total], 1)
                    score = np.array([offset + sum(1 << b for b in np.flatnonzero(x).tolist()) for x in ones], np.int64)
                    found.append(pd.DataFrame({"query_id": query["vec_id"], "vec_id": ids[at], "score": score}))
                yield pd.concat(found)

    tasks = int(vectors.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    found = (queries.join(indexed, "block").repartition(tasks, "block", "batch")
             .mapInPandas(search, "query_id long, vec_id long, score long"))
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
