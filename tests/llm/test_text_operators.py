"""Operators on whole texts against plain Python over small and odd documents."""

from __future__ import annotations

import os
import re
import textwrap
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tidemark.llm.license_notices import common_notices
from tidemark.llm.license_scan import NoticeMatcher, scan_licenses
from tidemark.llm.mixing import mix_sources
from tidemark.llm.ngram_join import Shingler, part_keys, similar_groups
from tidemark.llm.packing import cover_lengths, pack_documents, plan_patterns
from tidemark.llm.preference_ranking import fit_preferences, score_documents, text_measures
from tidemark.llm.quality_rules import judge_documents, repeated_window_words
from tidemark.llm.tokens import WordTokenizer, count_tokens, text_encoder

SCHEMA = "doc_id long, text string, lang string, source string, size string, copies string"
DRAW = np.random.default_rng(3)
VOCABULARY = ["the", "of", "and", "to", "in", "a", "is", *(f"word{i}" for i in range(400))]


def prose(n: int) -> str:
    return " ".join(DRAW.choice(VOCABULARY, n))


BASE = prose(300)
# Made up for the test: odd texts, copies, near copies and one very long document.
TEXTS = [None, "", " \n\t ", "one", "a a a a a a a a", "three spaces   here \n \n x ", BASE, BASE, BASE + " end of it",
         BASE.replace("word7", "other", 1), prose(30_000), "émile  <|endoftext|> ▁ </s>  ünd", "x" * 5000,
         "same line\nsame line\n\nother\nsame line", *(prose(int(n)) for n in DRAW.integers(40, 900, 40))]
ROWS = [(i, t, [None, "en", "xx"][i % 3], [None, "s1", "s2", "s3"][min(i % 7, 3)], "clash", "clash")
        for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(ROWS, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_quality_rules_count_like_plain_python(docs, nothing):
    found = {r["doc_id"]: r for r in judge_documents(docs).collect()}
    assert len(found) == len(TEXTS)
    for i, text in enumerate(TEXTS):
        w, r = words(text), found[i]
        windows = Counter(zip(w, w[1:], w[2:]))
        covered = {k + j for k in range(len(w) - 2) if windows[tuple(w[k:k + 3])] > 1 for j in range(3)}
        lines = [x for x in (text or "").split("\n") if words(x)]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == (
            len(w), sum(map(len, w)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        assert r["base_failed"] == (len(w) < 50 or 2 * len(covered) > len(w))
        assert not (r["base_failed"] and r["kept"])
    assert judge_documents(nothing).count() == 0


def test_noise_is_rejected_in_every_language(spark):
    # Made up for the test: prose and symbol noise with a listed, another, a rare and no language.
    noise = [" ".join(w + "$%&" for w in prose(150).split()) for _ in range(4)]
    rows = [(i, prose(150), lang) for i, lang in enumerate(["en", "nl"] * 30 + ["xx", None])]
    rows += [(100 + i, text, lang) for i, (text, lang) in enumerate(zip(noise, ["en", "nl", "xx", None], strict=True))]
    found = judge_documents(spark.createDataFrame(rows, "doc_id long, text string, lang string"), max_common_distance=1.0)
    assert {r["doc_id"]: r["kept"] for r in found.collect()} == {i: i < 100 for i, _, _ in rows}


@pytest.mark.parametrize(("n", "percent"), [(4, 85), (5, 80)])
def test_near_duplicate_groups_match_all_pairs(docs, n, percent):
    def grams(text):
        w = (text or "").encode().lower().split()
        return {tuple(w[k:k + n]) for k in range(max(1, len(w) - n + 1))} if w else set()
    sets, group = [grams(t) for t in TEXTS], list(range(len(TEXTS)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"]) for r in similar_groups(docs, n, percent).collect()}
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group, strict=True))}


def test_ngram_sets_are_sorted_and_leave_nothing_in_memory():
    shingler = Shingler(2)
    held = dict(vars(shingler))
    sets = [shingler(t) for t in TEXTS]
    assert vars(shingler) == held  # no words are kept, so memory doesn't grow with the vocabulary
    for text, grams in zip(TEXTS, sets, strict=True):
        words = (text or "").encode().lower().split()
        assert len(grams) == len(set(zip(words, words[1:], strict=False)) or words[:1])
        assert (grams[1:] > grams[:-1]).all()
    assert shingler("b a b a").tolist() == shingler("A b  a b").tolist()


def test_similar_ngram_sets_share_a_part():
    for size in (1, 2, 7, 30, 400, 5000):
        grams = np.unique(DRAW.integers(0, 2**63, size).astype(np.uint64))
        # Left out of one set at random: as many n-grams as 80% allow.
        part = np.sort(DRAW.permutation(grams)[:-(-80 * len(grams) // 100)])
        assert np.intersect1d(part_keys(grams, 80), part_keys(part, 80)).size
    assert part_keys(grams[:0], 80).size == 0


def test_near_duplicate_groups_of_nothing(nothing):
    assert similar_groups(nothing).count() == 0


def test_token_counts_are_those_of_the_libraries(docs):
    import sentencepiece
    from tokenizers import Tokenizer
    folder = os.environ["TOKENIZER_DIR"]
    model = sentencepiece.SentencePieceProcessor(model_file=f"{folder}/piece_bpe_32k.model")
    table = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    for name, count in (("piece_bpe_32k.model", lambda t: len(model.encode(t))),
                        ("byte_bpe_50k.json", lambda t: len(table.encode(t, add_special_tokens=False).ids))):
        found = {r["doc_id"]: (r["n_bytes"], r["n_tokens"]) for r in count_tokens(docs, f"{folder}/{name}").collect()}
        assert found == {i: (len((t or "").encode()), count(t or "")) for i, t in enumerate(TEXTS)}


def test_words_get_the_ids_of_the_library():
    from tokenizers import Tokenizer
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    table = Tokenizer.from_file(path)
    # Every token that is a text by itself, alone and joined to another, and made-up odd strings.
    tokens = [t for t in (table.decode([i]) for i in range(table.get_vocab_size())) if "\ufffd" not in t]
    texts = [*tokens, *(a + b for a, b in zip(tokens, DRAW.permutation(tokens).tolist())),
             "", "a<|endoftext|>b", "x" * 3000, "don't\u00a0\u2003stop", "\n\n \t", "日本語🙂"]
    ids = [e.ids for e in table.encode_batch(texts, add_special_tokens=False)]
    assert WordTokenizer(path, list).encode(texts) == ids
    assert [text_encoder(path)(t).tolist() for t in texts] == ids


def test_packing_is_a_round_trip_without_gaps(docs, nothing):
    from tokenizers import Tokenizer
    path = os.environ["TOKENIZER_DIR"] + "/byte_bpe_50k.json"
    table = Tokenizer.from_file(path)
    rows = pack_documents(docs, path).toPandas()
    for i, pieces in rows.sort_values("piece").groupby("doc_id"):
        ids = np.array([*table.encode(TEXTS[i] or "", add_special_tokens=False).ids, 0], "<u4")
        assert pieces["length"].sum() == len(ids) and (pieces["length"][1:] == 2048).all()
        assert all(zlib.crc32(ids[p.start:p.start + p.length].tobytes()) == p.ids_crc32 for p in pieces.itertuples())
    rows = rows.sort_values(["sequence_id", "offset"])
    assert (rows.groupby("sequence_id")["length"].cumsum() - rows["length"] == rows["offset"]).all()
    assert rows.groupby("sequence_id")["length"].sum().max() <= 2048 and rows["doc_id"].nunique() == len(TEXTS)
    assert pack_documents(nothing, path).count() == 0


def test_plans_come_close_to_the_fewest_sequences():
    pieces = Counter(DRAW.integers(1, 256, 20_000).tolist())
    plan = plan_patterns(pieces, 256)
    placed = Counter()
    for times, pattern in plan:
        assert sum(n * k for n, k in pattern.items()) <= 256
        placed.update({n: times * k for n, k in pattern.items()})
    assert placed == pieces
    assert sum(times for times, _ in plan) <= 1.01 * sum(n * k for n, k in pieces.items()) / 256 + 1


def test_nearly_all_pieces_of_a_large_corpus_are_placed_by_the_linear_program():
    lengths = np.minimum(DRAW.lognormal(5, 1, 8000).astype(int) + 1, 511)
    pieces = Counter({n: 100 * k for n, k in Counter(lengths.tolist()).items()})
    by_program = Counter()
    for pattern, amount in cover_lengths(pieces, 512).items():
        assert sum(n * k for n, k in pattern) <= 512
        by_program.update({n: int(amount + 1e-6) * k for n, k in pattern})
    assert all(k <= pieces[n] for n, k in by_program.items())
    assert by_program.total() >= 0.95 * pieces.total()
    assert sum(times for times, _ in plan_patterns(pieces, 512)) <= 1.01 * sum(n * k for n, k in pieces.items()) / 512 + 1


def test_the_mix_meets_its_targets(docs, nothing):
    rows = mix_sources(docs).toPandas().merge(docs.select("doc_id", F.col("source").alias("of")).toPandas(), on="doc_id")
    assert (rows["size"] == [len(words(TEXTS[i])) for i in rows["doc_id"]]).all()
    assert (rows["taken"] <= 2 * rows["size"]).all()
    sources = rows.groupby("of", dropna=False).agg(size=("size", "sum"), target=("target", "first"),
                                                   taken=("taken", "sum"), largest=("size", "max"))
    assert abs(sources["target"].sum() - 1.5 * sources["size"].sum()) < 1
    assert (sources["target"] <= 2 * sources["size"] + 1e-6).all()
    assert ((sources["taken"] - sources["target"]).abs() <= sources["largest"]).all()
    assert mix_sources(nothing).count() == 0


def test_ranking_learns_to_tell_noise_from_prose(spark, docs):
    rows = [(i, prose(100) if i % 2 else " ".join(w + "%%%" for w in prose(100).split()), i % 2) for i in range(200)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    model = fit_preferences(table.drop("quality"), table.where("doc_id < 100").drop("text"))
    scored = score_documents(table, model).where("doc_id >= 100").collect()
    assert all((r["quality_score"] >= model.cut) == bool(r["quality"]) for r in scored)
    assert all(0 <= r["quality_score"] <= 1 for r in score_documents(docs, model).collect())
    empty = fit_preferences(table.drop("quality"), table.where("false").drop("text"))
    assert {r["quality_score"] for r in score_documents(docs, empty).collect()} == {empty.cut}


def test_ranking_weighs_every_pair_of_documents(spark):
    # Made-up texts: both labels hold commas and capitals, in different shares.
    rows = [(i, " ".join(w + "," if DRAW.random() < 0.1 + 0.1 * (i % 3 == 0) else w.title() if DRAW.random() < 0.2 else w
                         for w in prose(40).split()), int(i % 3 == 0)) for i in range(300)]
    table = spark.createDataFrame(rows, "doc_id long, text string, quality int")
    weights = fit_preferences(table.drop("quality"), table.drop("text")).weights
    good, bad = (np.array([text_measures(text) for _, text, label in rows if label == q]) for q in (1, 0))
    gaps = (good[:, None] - bad).reshape(-1, len(weights))
    slope = 1e-4 * weights - (gaps / (1 + np.exp(gaps @ weights))[:, None]).mean(axis=0)
    assert np.abs(slope).max() < 2e-5


def test_repeated_windows_are_equal_in_words_not_in_hashes(spark):
    texts = [["a", "b", "c"], ["a", "b", "c", "x", "a", "b", "c"], list("aaaa"), [], ["a"], prose(60).split() * 2,
             *(DRAW.choice(VOCABULARY[:n], 80).tolist() for n in (3, 5, 8, 12, 400))]

    def expected(words: list[str]) -> int:
        windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
        return len({j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 3)})

    rows = spark.createDataFrame([(i, w) for i, w in enumerate(texts)], "i int, w array<string>")
    for bits in (64, 9):  # few bits make many different windows meet
        found = rows.selectExpr("i", f"{repeated_window_words('w', bits)} AS n").collect()
        assert {r.i: r.n for r in found} == {i: expected(w) for i, w in enumerate(texts)}


def test_license_notices_need_the_exact_name(spark):
    # Sentences made up for the test.
    texts = [None, "", "Intro. Released under the MIT license. More", "Licensed under the Apache License, Version 3.0.",
             "This file is licensed under the GNU General Public License, version 2.", "A licence to print money."]
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {(r["doc_id"], r["license_id"], r["start"]) for r in rows} == {(2, "MIT", 7), (4, "GPL-2.0-only", 0)}


def test_notices_in_odd_rows(spark):
    # Sentences made up for the test.
    text = "Released under the ISC License."
    schema = "doc_id long, text string, license_id string, block string"
    rows = [(None, text, "x", "x"), (2**60 + 1, text, "x", "x"), (2**60 + 1, text, "x", "x"), (3, "", None, None)]
    found = [(r["doc_id"], r["license_id"], r["block"]) for r in scan_licenses(spark.createDataFrame(rows, schema)).collect()]
    assert sorted(found, key=str) == sorted([(None, "ISC", text), *[(2**60 + 1, "ISC", text)] * 2], key=str)
    assert scan_licenses(spark.createDataFrame([], schema)).count() == 0


def test_most_similar_notice_that_fits_wins():
    # The short notice fits as well, but the header saves more of the passage.
    header = next(x for x in common_notices()["Apache-2.0"] if x.startswith("Licensed") and len(x) > 100).replace("{}", "some page.")
    (name, _, block, saved, _), = NoticeMatcher(common_notices()).find(header)
    assert (name, block) == ("Apache-2.0", header) and saved > 200


def test_a_notice_is_found_behind_the_opening_of_others(spark):
    # Sentences made up for the test; they share more characters with other notices than with their own.
    texts = {"This work is licensed under CC BY 4.0.": "CC-BY-4.0", "This code is licensed under the MIT license.": "MIT"}
    rows = scan_licenses(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["license_id"] for r in rows} == dict(enumerate(texts.values()))


def test_wrapped_notices_headers_and_full_texts_are_found(spark):
    # Made up for the test: notices within other text, with a name in every field and as a wrapped comment.
    known = [(name, notice.replace("{}", "Some Name")) for name, notices in common_notices().items() for notice in notices]
    texts = [(name, f"Before.\n\n{notice}\n\nAfter.") for name, notice in known]
    texts += [(name, "# " + "\n# ".join(textwrap.wrap(notice, 40, break_on_hyphens=False))) for name, notice in known if len(notice) < 2000]
    rows = scan_licenses(spark.createDataFrame([(i, t) for i, (_, t) in enumerate(texts)], "doc_id long, text string")).collect()
    assert sorted((r["doc_id"], r["license_id"]) for r in rows) == [(i, name) for i, (name, _) in enumerate(texts)]
    assert all(texts[r["doc_id"]][1][r["start"]:].startswith(r["block"]) for r in rows)
