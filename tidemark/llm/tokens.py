"""Tokenizer files, and exact encoding of long texts word by word.

Text tokenizers merge characters within words only. A text cut before the single
space between two words therefore has the same tokens as the whole, and a word that
was encoded once need not be encoded again.
"""

from __future__ import annotations

import json
import os
import re
from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Words kept per Python worker; reaching it empties the store, which changes speed only.
MAX_KEPT_WORDS = 400_000


# How byte-level tokenizers split a text before they merge bytes.
BYTE_LEVEL_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
LONGEST_SHORT_TEXT = 400
LONGEST_RANKED_WORD = 2000


def _ranked_encoding(parts: dict, special: dict[str, int]):
    """A faster encoder with the same ids, or None.

    If a vocabulary numbers its tokens in the order of their merges, the ids alone say what to merge next.
    """
    model, added = parts["model"], [t["content"] for t in parts["added_tokens"]]
    vocabulary = {token: i for token, i in model["vocab"].items() if token not in added}
    merged = [vocabulary.get("".join(pair)) for pair in model.get("merges", [])]
    if (model["type"] != "BPE" or merged != list(range(256, 256 + len(merged))) or len(vocabulary) != 256 + len(merged)
            or any(model.get(x) for x in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges"))):
        return None
    import tiktoken

    # Byte-level vocabularies write unprintable bytes as the characters from U+0100 on.
    shown = [b for b in range(256) if 33 <= b <= 126 or 161 <= b <= 172 or b >= 174]
    byte_of = {chr(b): b for b in shown} | {
        chr(256 + k): b for k, b in enumerate(b for b in range(256) if b not in shown)}
    ranks = {bytes(map(byte_of.__getitem__, token)): i for token, i in vocabulary.items()}
    return tiktoken.Encoding("ranked", pat_str=BYTE_LEVEL_PATTERN, mergeable_ranks=ranks, special_tokens=special)


def _short_text_encoder(parts: dict, encode: Callable[[list[str]], list]) -> Callable[[list[str]], list]:
    """An encoder with the same ids as ``encode`` that takes a third of its time for single words.

    Vocabularies that aren't numbered by merges, long texts and texts with special strings are left to ``encode``.
    """
    short, added = _ranked_encoding(parts, {}), [t["content"] for t in parts["added_tokens"]]
    if short is None:
        return encode

    def encode_short(texts: list[str]) -> list:
        return [encode([t])[0] if len(t) > LONGEST_SHORT_TEXT or any(a in t for a in added) else short.encode_ordinary(t)
                for t in texts]
    return encode_short


def _is_byte_level(parts: dict) -> bool:
    """Whether words are split by BYTE_LEVEL_PATTERN and added tokens leave their neighbours alone."""
    before = parts["pre_tokenizer"] or {}
    return (parts["normalizer"] is None and before.get("type") == "ByteLevel"
            and before.get("use_regex") and not before.get("add_prefix_space")
            and not any(" " in t["content"] or t["lstrip"] or t["rstrip"] for t in parts["added_tokens"]))


@cache
def text_encoder(path: str) -> Callable[[str], np.ndarray]:
    """An encoder of whole texts with the ids of a ``.json`` file of the ``tokenizers`` library.

    No special tokens are added and nothing is truncated or padded. Texts with a word beyond
    LONGEST_RANKED_WORD are left to the library, whose time doesn't grow with the square of a word.
    """
    # A task has one core; threads of the library would only compete for it.
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    from tokenizers import Tokenizer

    library = Tokenizer.from_file(path)
    library.no_truncation()
    library.no_padding()
    parts = json.loads(library.to_str())
    ranked = _ranked_encoding(parts, {t["content"]: t["id"] for t in parts["added_tokens"]}) if _is_byte_level(parts) else None
    long_word = re.compile(r"\S{%d}|\s{%d}" % ((LONGEST_RANKED_WORD,) * 2))

    def encode(text: str) -> np.ndarray:
        if ranked is None or len(text) > LONGEST_RANKED_WORD and long_word.search(text):
            return np.array(library.encode(text, add_special_tokens=False).ids, np.uint32)
        return ranked.encode_to_numpy(text, allowed_special="all")
    return encode


class WordTokenizer:
    """Encodes with a ``.json`` file of the ``tokenizers`` library or a sentencepiece ``.model``.

    No begin, end or other special tokens are added, nothing is truncated or padded, and
    special strings inside texts are handled as the library does by default.
    ``keep`` turns the ids of a word into what is stored for it.
    """

    def __init__(self, path: str, keep: Callable[[list[int]], object]):
        self.keep = keep
        self.first: dict[str, object] = {}
        if path.endswith(".model"):
            import sentencepiece

            model = sentencepiece.SentencePieceProcessor(model_file=path)
            self.encode = lambda texts: model.encode(texts, num_threads=1)
            # Spaces become U+2581, which opens words; the library itself puts one before a text.
            self.joint, self.after = "", self.first
            odd, cut = re.compile("^ | $|  |▁"), "(?<=[^ ▁]) (?=[^ ▁])"
            inner = any("▁" in model.id_to_piece(i).lstrip("▁") for i in range(len(model)))
            divisible = not inner and model.encode("a b", out_type=str) == [
                *model.encode("a", out_type=str), *model.encode("b", out_type=str)]
        else:
            # A task has one core; threads of the library would only compete for it.
            os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
            from tokenizers import Tokenizer

            tokenizer = Tokenizer.from_file(path)
            encode = lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]
            self.joint, self.after = " ", {}
            # A space after white space and before more of it belongs to that run, not to a word.
            odd, cut = re.compile(r"\s (?!\S)|^ (?!\S)"), r"(?<=\S) (?=\S)"
            parts = json.loads(tokenizer.to_str())
            divisible = _is_byte_level(parts)
            self.encode = _short_text_encoder(parts, encode) if divisible else encode
        cut_at = re.compile(cut)
        self.split = ((lambda text: cut_at.split(text) if odd.search(text) else text.split(" "))
                      if divisible else (lambda text: [text]))

    def kept(self, texts: list[str]) -> Iterator[Iterator[object]]:
        """For each text, what is stored for its words, in order."""
        split = [self.split(text) for text in texts]
        if len(self.first) + len(self.after) > MAX_KEPT_WORDS:
            self.first.clear()
            self.after.clear()
        self._learn(self.first, {words[0] for words in split}, "")
        self._learn(self.after, set().union(*(words[1:] for words in split)), self.joint)
        for words in split:
            head = self.first[words[0]]
            rest = map(self.after.__getitem__, words[1:])
            yield (x for part in ((head,), rest) for x in part)

    def _learn(self, known: dict, words: set[str], prefix: str) -> None:
        new = [w for w in words if w not in known]
        if new:
            known.update(zip(new, map(self.keep, self.encode([prefix + w for w in new])), strict=True))


@cache
def word_tokenizer(path: str, keep: Callable[[list[int]], object]) -> WordTokenizer:
    """One tokenizer for all tasks that a Python worker runs, with the words they have met."""
    return WordTokenizer(path, keep)


def by_bytes(texts: pa.Array, most: int = 4_000_000) -> Iterator[list[str]]:
    """The texts of an Arrow column in lists of about ``most`` bytes (NULL as empty)."""
    batch, size = [], 0
    for text in texts:
        value = text.as_py() or ""
        batch.append(value)
        size += len(value)
        if size >= most:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def count_tokens(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Number of tokens of every whole text, from Arrow functions that return lengths only.

    ``docs`` needs ``doc_id, text``; ``tokenizer`` is a file on every executor. A NULL text
    counts as empty; a text of any length is encoded whole, word by word. One row
    per input row: ``doc_id, n_bytes`` (UTF-8) ``, n_tokens``.
    """
    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = word_tokenizer(tokenizer, len)
        for batch in batches:
            counts = [sum(n) for texts in by_bytes(batch["text"]) for n in model.kept(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], batch["n_bytes"], pa.array(counts, pa.int64())], ["doc_id", "n_bytes", "n_tokens"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.withColumn("n_bytes", F.octet_length("text").cast("long")).mapInArrow(
        lengths, "doc_id long, n_bytes long, n_tokens long")
