"""Vector codes, rearranged texts and token round trips against plain Python over small tables."""

from __future__ import annotations

import hashlib
import os
import re

import numpy as np
import pytest

from tidemark.llm.ball_codes import compress_vectors
from tidemark.llm.bpe_codec import encode_and_decode
from tidemark.llm.fill_in_middle import fill_in_middle, restore
from pyspark.sql import functions as F

DRAW = np.random.default_rng(11)
SCHEMA = "doc_id long, text string, n string, form string, ids string"
# Texts made up for the test, with marks, special strings, odd white space and a very long word.
TEXTS = [None, "", " ", "\n \t", "one", " one ", "two words", "a b c\x1cd", "has a <P> mark in it", "émile  ünd 日本語🙂\r\n x",
         "<|endoftext|>,x<|startoftext|>", "don't 'Ll ''s x's,'s e≠ 12a3", "x" * 3000 + "é!?" * 500, " ".join("word" * 2000),
         *(" ".join(DRAW.choice(["the", "of\n", " and", "x,", "<S", "P>", "ÀB"], int(k))) for k in DRAW.integers(1, 60, 80))]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "clash", "clash", "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[6], rows[6], (None, "no id", None, None, None)], SCHEMA).repartition(3)


def test_texts_are_rearranged_as_drawn_and_can_be_restored(docs):
    made = fill_in_middle(docs).withColumn("restored", restore(F.col("output"), F.col("form")))
    rows = made.collect()
    assert len(rows) == len(TEXTS) + 3 and {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        text = "no id" if r["doc_id"] is None else TEXTS[r["doc_id"]] or ""
        units = re.findall(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+", text)
        digest = hashlib.sha256(f"42:{'' if r['doc_id'] is None else r['doc_id']}".encode()).hexdigest()
        h = [int(digest[8 * k:8 * k + 8], 16) for k in range(4)]
        a, b = sorted(x % (len(units) + 1) for x in h[:2])
        prefix, middle, suffix = ("".join(x) for x in (units[:a], units[a:b], units[b:]))
        plain = not text or any(m in text for m in ("<P>", "<S>", "<M>")) or h[2] % 100 >= 50
        form = "plain" if plain else "spm" if h[3] % 100 < 80 else "psm"
        output = {"plain": text, "psm": f"<P>{prefix}<S>{suffix}<M>{middle}", "spm": f"<S>{suffix}<P>{prefix}<M>{middle}"}[form]
        chars = (None, None) if plain else (len(prefix), len(middle))
        assert (r["n"], r["form"], r["output"], r["restored"]) == (len(units), form, output, text)
        assert (r["prefix_chars"], r["middle_chars"]) == chars
    assert fill_in_middle(docs.limit(0)).count() == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
def test_ids_and_decoded_texts_are_those_of_the_library(docs, name):
    from tokenizers import Tokenizer
    path = f"{os.environ['TOKENIZER_DIR']}/{name}"
    library = Tokenizer.from_file(path)
    rows = encode_and_decode(docs, path).collect()
    assert len(rows) == len(TEXTS) + 3
    for r in rows:
        ids = library.encode("no id" if r["doc_id"] is None else TEXTS[r["doc_id"]] or "", add_special_tokens=False).ids
        assert (r["ids"], r["decoded"]) == (ids, library.decode(ids, skip_special_tokens=False))
    assert encode_and_decode(docs.limit(0), path).count() == 0


def plain_kmeans(points, entries, rounds):
    """Codebook and codes by comparing all integer points with all entries."""
    book = points[:entries].copy()
    for last in range(rounds + 1):
        code = ((points[:, None] - book) ** 2).sum(axis=2).argmin(axis=1)
        for k in np.unique(code) if last < rounds else []:
            book[k] = points[code == k].sum(axis=0) // (code == k).sum()
    return book, code


@pytest.mark.parametrize("scale", [1.0, 300_000.0])
def test_vector_codes_are_those_of_plain_kmeans(spark, scale):
    centres = DRAW.normal(0, 0.5, (40, 10))
    vectors = (centres[DRAW.integers(0, 40, 1500)] + DRAW.normal(0, 0.05, (1500, 10))) * scale
    vectors = [*vectors.tolist(), *[vectors[7].tolist()] * 300, *[[0.25 * scale] * 10] * 20]
    odd = [None, [None] * 10, [float("nan")] * 10, [float("inf")] + [0.0] * 9]
    rows = [(i, v, "clash") for i, v in enumerate([*odd, *vectors])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, codes string").repartition(5)
    found, books = compress_vectors(table, parts=4, entries=32, rounds=3)
    found = {r["vec_id"]: r for r in found.collect()}
    assert set(found) == {i for i, _, _ in rows[4:]}
    whole = np.pad(np.floor(1024 * np.array(vectors)).astype(np.int64), ((0, 0), (0, 2)))
    expected = [plain_kmeans(p, 32, 3) for p in np.split(whole, 4, axis=1)]
    assert (books == np.array([b for b, _ in expected])).all()
    assert [found[i + 4]["codes"] for i in range(len(vectors))] == np.array([c for _, c in expected]).T.tolist()
    errors = sum(((p - b[c]) ** 2).sum(axis=1) for p, (b, c) in zip(np.split(whole, 4, axis=1), expected, strict=True))
    assert [found[i + 4]["error"] for i in range(len(vectors))] == errors.tolist()


def test_vector_codes_of_few_and_of_no_vectors(spark):
    schema = "vec_id long, embedding array<float>"
    found, books = compress_vectors(spark.createDataFrame([(1, [1.0, 2.0]), (1, [1.0, 2.0]), (None, [1.0]), (3, [])], schema))
    assert sorted((r["vec_id"] or 0, r["error"]) for r in found.collect()) == [(0, 0), (1, 0), (1, 0), (3, 0)]
    assert books.shape == (4, 2, 1)
    found, books = compress_vectors(spark.createDataFrame([], schema))
    assert found.count() == 0 and books.size == 0
