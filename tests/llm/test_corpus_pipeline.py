"""Stages of the corpus pipeline on repeated rows and rows without an id."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from corpus_pipeline import STAGES, apply_quality_rules, apply_source_mix, drop_near_duplicates

DRAW = np.random.default_rng(8)
# Texts made up for the test. Row 1 is stored twice, two different rows have no id, and one is too short.
TEXTS = [" ".join(DRAW.choice([f"word{i}" for i in range(500)], 120)) for _ in range(6)]
ROWS = [(1, TEXTS[0], "en", "a"), (1, TEXTS[0], "en", "a"), (2, TEXTS[1], "en", "a"), (3, TEXTS[2], "en", "b"),
        (None, TEXTS[3], "en", "b"), (None, TEXTS[4], "en", "a"), (None, "short", "en", "a"), (9, TEXTS[2], "en", "b")]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, "doc_id long, text string, lang string, source string")


def test_quality_rules_keep_clean_rows_without_an_id(spark, docs):
    rows = apply_quality_rules(spark, docs, "").collect()
    assert Counter(r["text"] for r in rows) == Counter(t for _, t, _, _ in ROWS if t != "short")
    assert len({r["doc_id"] for r in rows}) == 6 and None not in {r["doc_id"] for r in rows}


def test_one_row_of_each_group_stays(spark, docs):
    rows = drop_near_duplicates(spark, docs, "").collect()
    assert Counter((r["doc_id"], r["text"]) for r in rows) == Counter({(i, t) for i, t, _, _ in ROWS if i != 9})


def test_the_mix_takes_no_row_more_than_twice(spark, docs):
    stored = Counter((i, t) for i, t, _, _ in ROWS)
    taken = Counter((r["doc_id"], r["text"]) for r in apply_source_mix(spark, docs, "").collect())
    assert all(n <= 2 * stored[row] for row, n in taken.items())
    words = sum(n * len(t.split()) for (_, t), n in taken.items())
    assert abs(words - 1.5 * sum(len(t.split()) for _, t, _, _ in ROWS)) <= 240


def test_stages_leave_columns_of_any_name_alone_and_take_empty_tables(spark, docs, scratch):
    # Columns named like those that the stages use, and labels made up for the test.
    names = ["row_key", "times", "quality_score", "kept", "copies", "component_id", "size", "length"]
    wide = docs.select("*", *[F.concat(F.lit(f"{n} "), F.length("text")).alias(n) for n in names])
    docs.write.parquet(f"{scratch}/documents.parquet")
    spark.createDataFrame([(1, 1), (2, 1), (3, 0)], "doc_id long, quality int").write.parquet(f"{scratch}/labels.parquet")
    for name, stage in STAGES:
        if name != "packing":
            rows = stage(spark, wide, scratch)
            assert rows.columns == wide.columns, name
            assert all(r[n] == f"{n} {len(r['text'])}" for r in rows.collect() for n in names), name
        else:
            assert stage(spark, wide, scratch).count() == len(ROWS)
        assert stage(spark, wide.limit(0), scratch).count() == 0, name
