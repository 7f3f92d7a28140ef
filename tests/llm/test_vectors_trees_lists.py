"""Vector search, reply trees and URL lists over small made-up tables."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.reply_trees import conversation_digests, format_reply_trees, read_turns
from tidemark.llm.url_lists import filter_captures
from tidemark.llm.vector_search import nearest_vectors


def test_search_finds_the_exact_neighbours(spark):
    draw = np.random.default_rng(5)
    vectors = [*draw.normal(0, 0.3, (150, 7)).tolist(), [0.1] * 7, [0.1] * 7, [0.0] * 7, [5000.0] * 7]
    odd = [None, [], [None] * 7, [float("nan")] * 7, [float("inf")] + [0.0] * 6]
    table = spark.createDataFrame(list(enumerate(vectors + odd)), "vec_id long, embedding array<float>")
    values = np.floor(64 * np.array(vectors, np.float32).astype(float)).astype(int)
    found = {}
    for r in nearest_vectors(table, F.col("vec_id") % 10 == 0, k=6).collect():
        found.setdefault(r["query_id"], {})[r["rank"]] = (r["vec_id"], r["score"])
    assert set(found) == {i for i in range(len(vectors)) if i % 10 == 0}
    for query, rows in found.items():
        scores = values @ values[query]
        best = sorted((i for i in range(len(vectors)) if i != query), key=lambda i: (-scores[i], i))[:6]
        assert [rows[k] for k in range(1, 7)] == [(i, scores[i]) for i in best]
    assert nearest_vectors(table.limit(0), F.col("vec_id") % 10 == 0).count() == 0


def test_repeated_vectors_take_one_place(spark):
    rows = [(i, [float(i), 1.0]) for i in range(12)]
    schema = "vec_id long, embedding array<float>"
    once, twice = (sorted(nearest_vectors(spark.createDataFrame(r, schema), F.col("vec_id") < 3, k=6).collect())
                   for r in (rows, [*rows, *rows, (1, [9.0, 9.0])]))
    assert len(once) == 18 and once == twice


def test_large_components_have_exact_scores(spark):
    schema = "vec_id long, embedding array<double>"
    vectors = {1: [1e6, -2.5], 2: [3e7, 1.0], 3: [-3e8 - 1 / 64, 7.0], 4: [0.0, 2.0**40]}
    whole = {i: [int(64 * x // 1) for x in v] for i, v in vectors.items()}
    rows = nearest_vectors(spark.createDataFrame(list(vectors.items()), schema), F.col("vec_id") == 1, k=3).collect()
    assert {r["vec_id"]: r["score"] for r in rows} == {
        i: sum(x * y for x, y in zip(v, whole[1], strict=True)) for i, v in whole.items() if i != 1}


def test_scores_beyond_a_long_are_refused(spark):
    table = spark.createDataFrame([(1, [1e9]), (2, [1e9])], "vec_id long, embedding array<double>")
    with pytest.raises(Exception, match="too large"):
        nearest_vectors(table, F.lit(True)).collect()
    with pytest.raises(Exception, match="in vector 3"):
        nearest_vectors(spark.createDataFrame([(3, [1e300])], table.schema), F.lit(True)).collect()


def test_many_blocks_and_batches_give_the_same_neighbours(spark, monkeypatch):
    draw = np.random.default_rng(6)
    rows = [(i, v, "x", "x", "x") for i, v in enumerate(draw.normal(0, 1, (200, 5)).tolist())]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, block string, v string, queries string")
    once = sorted(nearest_vectors(table, F.col("vec_id") % 3 == 0, k=4).collect())
    monkeypatch.setattr("tidemark.llm.vector_search.BLOCK_ROWS", 30)
    monkeypatch.setattr("tidemark.llm.vector_search.QUERY_ROWS", 8)
    assert len(once) == 67 * 4 and once == sorted(nearest_vectors(table, F.col("vec_id") % 3 == 0, k=4).collect())


def test_the_best_branch_of_a_tree_becomes_a_conversation(spark):
    # A made-up tree: 1 -> 2 -> 4 and 1 -> 3; messages 8 and 9 answer each other.
    rows = [(1, 1, None, "user", "a <turn> & </turn>\n", 1.0), (1, 2, 1, "assistant", "b &lt;", 0.0), (1, 3, 1, None, None, 5.0),
            (1, 4, 2, "user", "c", 0.0), (1, 8, 9, "user", "x", 9.0), (1, 9, 8, "user", "y", 9.0)]
    table = spark.createDataFrame(rows, "tree_id long, message_id long, parent_id long, role string, text string, score double")
    made = format_reply_trees(table, branches=5).withColumn("turns", read_turns(F.col("formatted"))).orderBy("branch").collect()
    assert [[tuple(t) for t in r["turns"]] for r in made] == [
        [("user", "a <turn> & </turn>\n"), ("", "")],
        [("user", "a <turn> & </turn>\n"), ("assistant", "b &lt;"), ("user", "c")]]
    (span,) = made[1]["loss_spans"]
    assert made[1]["formatted"][span["start"]:span["start"] + span["length"]] == "b &amp;lt;"
    assert format_reply_trees(table.limit(0)).count() == 0


def test_long_threads_keep_every_turn(spark):
    rows = [(5, i, "assistant" if i % 2 else "user", f"text {i}") for i in range(100)] + [(6, None, None, None)]
    found = {r["conv_id"]: r for r in conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert (found[5]["n_turns"], found[5]["loss_chars"]) == (100, sum(len(f"text {i}") for i in range(1, 100, 2)))
    assert (found[6]["n_turns"], found[6]["loss_chars"]) == (1, 0)


def test_rows_without_a_conversation_id_are_one_conversation(spark):
    # Turns made up for the test.
    rows = [(None, 0, "user", "a"), (None, 1, "assistant", "bc"), (None, 2, "user", "d"), (1, 0, "user", "e")]
    found = {r["conv_id"]: (r["n_turns"], r["loss_chars"]) for r in conversation_digests(
        spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {None: (3, 2), 1: (1, 0)}


def test_captures_meet_the_entries_of_their_time(spark):
    day = lambda m, d: dt.datetime(2024, m, d)
    changes = spark.createDataFrame([
        ("ads", "Bad.example", "add", day(1, 10)), ("ads", "bad.example", "remove", day(3, 1)),
        ("spam", "bad.example", "add", day(2, 1)), ("spam", None, "add", day(1, 1))],
        "list_name string, domain string, action string, changed_at timestamp")
    captures = spark.createDataFrame([
        (1, "https://www.BAD.example:80/x", day(1, 9)), (2, "http://u@bad.example./", day(1, 10)), (3, "http://a.b.bad.example", day(2, 5)),
        (4, "http://bad.example/", day(3, 1)), (5, "http://notbad.example/", day(2, 5)), (6, None, day(2, 5)),
        (7, "http://bad.example/", None)], "page_id long, url string, fetched_at timestamp")
    found = {r["page_id"]: r["list_names"] for r in filter_captures(captures, changes).collect()}
    assert found == {1: [], 2: ["ads"], 3: ["ads", "spam"], 4: ["spam"], 5: [], 6: [], 7: []}
    assert filter_captures(captures, changes.limit(0)).where("blocked").count() == 0
    assert filter_captures(captures.limit(0), changes).count() == 0
