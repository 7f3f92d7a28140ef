"""Packing of documents into training sequences of a fixed number of tokens.

Only the histogram of piece lengths decides how to pack: a pattern is a multiset of
lengths that fits one sequence, and a plan says how often to use each pattern. The plan
comes from the configuration linear program, solved by multiplicative weights, and Spark
then gives every piece its place.
"""

from __future__ import annotations

import zlib
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.llm.common import stored
from tidemark.llm.tokens import text_encoder

Pattern = tuple[int, dict[int, int]]  # number of sequences, copies of each length in one


def best_fillings(lengths: np.ndarray, prices: np.ndarray, capacity: int) -> np.ndarray:
    """Which length to put first into each room from 0 to ``capacity`` (0: leave one token empty).

    Following these choices gives the dearest multiset of ``lengths``, which ascend, for every
    room: a knapsack by dynamic programming.
    """
    value, choice = np.zeros(capacity + 1), np.zeros(capacity + 1, np.int64)
    fitting = np.searchsorted(lengths, np.arange(capacity + 1), side="right")
    for room in range(int(lengths[0]), capacity + 1):
        k = fitting[room]
        options = prices[:k] + value[room - lengths[:k]]
        at = options.argmax()
        if options[at] > value[room - 1]:
            value[room], choice[room] = options[at], lengths[at]
        else:
            value[room] = value[room - 1]
    return choice


def cover_lengths(histogram: dict[int, int], capacity: int) -> dict[tuple[tuple[int, int], ...], float]:
    """Fractions of patterns that cover every length exactly: the configuration linear program.

    Multiplicative weights solve "cover all pieces with the fewest patterns". The price of a length is at first a
    little above its share of a sequence, so that long pieces go first, and falls exponentially as the length gets
    covered. Each round prices patterns by one knapsack and takes, for every length still open, the
    dearest pattern that holds it as often as its scarcest length allows. That closes a length each time, so
    there are at most as many patterns as lengths.
    """
    lengths = np.array(sorted(histogram), np.int64)
    demand = np.zeros(capacity + 1)
    demand[lengths] = [histogram[n] for n in lengths.tolist()]
    left, found = demand.copy(), Counter()
    while len(lengths):
        covered = 1 - left[lengths] / demand[lengths]
        choice = best_fillings(lengths, lengths**1.1 * np.exp(-covered), capacity)
        for length in lengths[::-1].tolist():
            pattern, room = Counter([length]), capacity - length
            while room > 0:
                pattern[int(choice[room])] += 1
                room -= int(choice[room]) or 1
            del pattern[0]
            amount, scarcest = min((left[n] / k, n) for n, k in pattern.items())
            if amount > 0:
                found[tuple(sorted(pattern.items()))] += amount
                for n, k in pattern.items():
                    left[n] -= amount * k
                left[scarcest] = 0
        left[left < 1e-9 * demand] = 0
        lengths = lengths[left[lengths] > 0]
    return found


def plan_patterns(histogram: dict[int, int], capacity: int) -> list[Pattern]:
    """Patterns that pack every piece of the histogram into nearly the fewest sequences.

    The solution of the linear program is rounded down; best fit places the pieces that this leaves, less than
    one pattern's for each length. Work and memory depend on ``capacity``, not on the number of pieces.
    """
    left = {n: k for n, k in histogram.items() if k > 0}
    # A whole number may come out a little too small.
    plan = [(int(amount + 1e-6), dict(pattern)) for pattern, amount in cover_lengths(left, capacity).items()]
    plan = [(times, pattern) for times, pattern in plan if times]
    for times, pattern in plan:
        for n, k in pattern.items():
            left[n] -= times * k
    return plan + _best_fit({n: k for n, k in left.items() if k}, capacity)


def _best_fit(left: dict[int, int], capacity: int) -> list[Pattern]:
    """Longest first, each into the fullest sequence that has room; equal ones in one step."""
    open_by_room: dict[int, Counter] = {}
    for length in sorted(left, reverse=True):
        todo = left[length]
        while todo:
            room = next((r for r in range(length, capacity + 1) if open_by_room.get(r)), None)
            if room is None:
                each = min(capacity // length, todo)
                contents, times = ((length, each),), todo // each
                placed, rest = times * each, capacity - length * each
            else:
                old, have = next(iter(open_by_room[room].items()))
                each = min(room // length, todo)
                times = min(have, todo // each)
                open_by_room[room][old] -= times
                open_by_room[room] += Counter()
                contents, placed, rest = (*old, (length, each)), times * each, room - length * each
            open_by_room.setdefault(rest, Counter())[contents] += times
            todo -= placed
    return [(times, dict(contents)) for kept in open_by_room.values() for contents, times in kept.items()]


def cut_documents(docs: DataFrame, tokenizer: str, capacity: int, end_id: int = 0) -> DataFrame:
    """Encode every text, end it with ``end_id`` and cut what is longer than ``capacity``.

    Of a longer document only the first piece may be shorter than ``capacity``. Returns
    ``doc_id, piece, start, length, ids_crc32`` (of the ids as little-endian 32-bit integers).
    """
    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch["doc_id"].to_pylist(), batch["text"], strict=True):
                ids = np.append(encode(text.as_py() or ""), end_id).astype("<u4")
                total = len(ids)
                cuts = [0, *range(total % capacity or capacity, total, capacity), total]
                rows += [(doc_id, k, a, b - a, zlib.crc32(ids[a:b])) for k, (a, b) in enumerate(pairwise(cuts))]
            columns = list(zip(*rows, strict=True)) or [[]] * 5
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(columns, [pa.int64(), pa.int32(), *[pa.int64()] * 3], strict=True)],
                ["doc_id", "piece", "start", "length", "ids_crc32"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return rows.mapInArrow(pieces, "doc_id long, piece int, start long, length long, ids_crc32 long")


def pack_documents(docs: DataFrame, tokenizer: str, capacity: int = 2048, slices: int = 64) -> DataFrame:
    """Give every document, cut where necessary, a place in a sequence of ``capacity`` tokens.

    ``docs`` needs ``doc_id, text``; a NULL or empty text is one piece that holds the end id
    alone, and repeated rows are packed once each. Full pieces fill a sequence by themselves.
    The others are numbered within their length, each length in ``slices`` parts so that a common
    length never meets in one task; the plan maps length and number to sequence and offset.

    Returns the columns of :func:`cut_documents` with ``sequence_id, offset``.
    """
    pieces = stored(cut_documents(docs, tokenizer, capacity), "pieces")
    full = pieces.where(F.col("length") == capacity).withColumns({
        "sequence_id": -1 - F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})
    short = pieces.where(F.col("length") < capacity).withColumn(
        "__slice", F.pmod(F.xxhash64("doc_id", "piece"), F.lit(slices)).cast("int"))

    sizes = short.groupBy("length", "__slice").agg(F.count(F.lit(1)).alias("__n"))
    # At most capacity * slices rows, whatever the size of the corpus.
    sizes = sizes.toPandas().sort_values(["length", "__slice"])
    sizes["before"] = sizes.groupby("length")["__n"].cumsum() - sizes["__n"]
    before = {(n, s): k for n, s, k in sizes[["length", "__slice", "before"]].itertuples(index=False)}
    plan = plan_patterns({int(n): int(k) for n, k in sizes.groupby("length")["__n"].sum().items()}, capacity)
    places, columns = _places(plan), pieces.columns

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch["length"].to_pylist(), batch["__slice"].to_pylist(), strict=True)
            found = np.zeros((2, batch.num_rows), np.int64)
            number = batch["__number"].to_numpy() - 1 + np.array([before[k] for k in keys], np.int64)
            lengths = batch["length"].to_numpy()
            for n in np.unique(lengths):
                rows, (first, sequence, offset) = lengths == n, places[int(n)]
                at = np.searchsorted(first, number[rows], side="right") - 1
                found[0, rows] = sequence[at] + number[rows] - first[at]
                found[1, rows] = offset[at]
            yield pa.RecordBatch.from_arrays(
                [*(batch[c] for c in columns), *map(pa.array, found)], [*columns, "sequence_id", "offset"])

    order = Window.partitionBy("length", "__slice").orderBy("doc_id", "piece")
    placed = short.withColumn("__number", F.row_number().over(order)).mapInArrow(place, full.schema)
    return full.unionByName(placed)


def _places(plan: list[Pattern]) -> dict[int, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length: first piece number, first sequence and offset of each run of places."""
    runs: dict[int, list[tuple[int, int, int]]] = {}
    given: Counter = Counter()
    sequence = 0
    for times, pattern in plan:
        offset = 0
        for length, copies in pattern.items():
            for _ in range(copies):
                runs.setdefault(length, []).append((given[length], sequence, offset))
                given[length] += times
                offset += length
        sequence += times
    return {n: tuple(np.array(x, np.int64).T) for n, x in runs.items()}
