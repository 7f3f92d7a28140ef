"""Byte-pair encoding and decoding of whole texts, cut at forced boundaries.

A merge can only join two bytes that stand side by side inside some token of the vocabulary.
Every other pair of neighbours is a certain cut: what lies on its two sides is encoded
independently and concatenated. Texts fall into short fragments that way, most of which
a worker has met before.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterator
from functools import cache
from itertools import chain, pairwise, product
from string import ascii_letters, punctuation

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import GAP_CHARS

SLICE_BYTES = 2_000_000
MAX_KEPT_FRAGMENTS = 400_000  # per Python worker; reaching it empties the store, which changes speed only
LONG_FRAGMENT = 100


class ForcedBoundaryCodec:
    """Ids and texts as a ``.json`` file of the ``tokenizers`` library gives them.

    No special tokens are added and nothing is truncated or padded; special strings inside texts
    become their tokens. Fails for files whose added tokens take in neighbouring characters.
    """

    def __init__(self, path: str):
        # A task has one core; threads of the library would only compete for it.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.library = Tokenizer.from_file(path)
        self.library.no_truncation()
        self.library.no_padding()
        parts = json.loads(self.library.to_str())
        if parts["model"]["type"] != "BPE" or any(
                t["normalized"] or t["lstrip"] or t["rstrip"] or t["single_word"] for t in parts["added_tokens"]):
            raise ValueError(f"{path} isn't a byte-pair vocabulary with plain added tokens")
        self.added = {t["content"].encode(): _as_bytes([t["id"]]) for t in parts["added_tokens"]}
        self.added_at = re.compile(b"(%s)" % b"|".join(map(re.escape, sorted(self.added, key=len, reverse=True))))
        end = parts["model"]["end_of_word_suffix"] or ""
        self.joined = {pair for token in parts["model"]["vocab"] if token.encode() not in self.added
                       for pair in pairwise(token.removesuffix(end))}
        # The same merges for fragments that end a word and for those that another one follows.
        bare = parts | {"added_tokens": [], "normalizer": None, "pre_tokenizer": None, "post_processor": None}
        self.last = Tokenizer.from_str(json.dumps(bare))
        self.inner = Tokenizer.from_str(json.dumps(bare | {"model": parts["model"] | {"end_of_word_suffix": None}}))
        normalizer = self.library.normalizer
        self.normalise = normalizer.normalize_str if normalizer else str
        self.units = self.library.pre_tokenizer.pre_tokenize_str
        # Cuts that also end a word: white space, if it belongs to no token, and punctuation behind a letter.
        alone = lambda text: self.library.encode(text, add_special_tokens=False).ids
        self.gaps_vanish = alone("a b") == alone("a") + alone("b") and not alone(GAP_CHARS)
        self.ends_word = np.zeros((256, 256), bool)
        for a, b in product(ascii_letters, punctuation):
            self.ends_word[ord(a), ord(b)] = (a, b) not in self.joined and alone(a + b) == alone(a) + alone(b)
        self.known = dict(self.added)

    def encode(self, texts: list[bytes]) -> list[np.ndarray]:
        """Ids of each whole text in UTF-8."""
        if len(self.known) > MAX_KEPT_FRAGMENTS:
            self.known = dict(self.added)
        known = self.known
        split = [self._fragments(text) for text in texts]
        new = set(chain.from_iterable(split)).difference(known)
        long = [f for f in new if len(f) > LONG_FRAGMENT or not self.gaps_vanish]
        short = list(new.difference(long))
        encoded = self.library.encode_batch_fast([f.decode() for f in short], add_special_tokens=False)
        known.update((f, _as_bytes(e.ids)) for f, e in zip(short, encoded, strict=True))
        known.update((f, self._encode_long(f.decode())) for f in long)
        found = [np.frombuffer(b"".join(map(known.__getitem__, row)), np.int32) for row in split]
        for fragment in long:
            del known[fragment]
        return found

    def _fragments(self, text: bytes) -> list[bytes]:
        """A text cut at added tokens, white space and other certain ends of words."""
        if any(token in text for token in self.added):
            parts = self.added_at.split(text)
            return [f for i, part in enumerate(parts) for f in ([part] if i % 2 else self._fragments(part))]
        if not self.gaps_vanish:
            return [text]
        codes = np.frombuffer(text, np.uint8)
        cuts = np.flatnonzero(self.ends_word[codes[:-1], codes[1:]]) + 1
        return np.insert(codes, cuts, ord(" ")).tobytes().split()  # bytes are split at ASCII white space only

    def _encode_long(self, text: str) -> bytes:
        """Ids of a fragment of any length, cut inside its words as well."""
        ids = []
        for unit, _ in self.units(self.normalise(text)):
            cuts = [0, *(i for i, pair in enumerate(pairwise(unit), 1) if pair not in self.joined), len(unit)]
            *inner, last = (unit[a:b] for a, b in pairwise(cuts))
            ids += self.inner.encode_batch_fast(inner, add_special_tokens=False) if inner else []
            ids.append(self.last.encode(last, add_special_tokens=False))
        return b"".join(_as_bytes(e.ids) for e in ids)

    def decode(self, ids: list[np.ndarray]) -> list[str]:
        """The text of each list of ids, special tokens included."""
        return self.library.decode_batch([x.tolist() for x in ids], skip_special_tokens=False)


def _as_bytes(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


def _in_slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """A batch in slices of about SLICE_BYTES of text; a longer text is a slice by itself."""
    sizes = np.cumsum(pc.binary_length(batch["text"]).to_numpy(zero_copy_only=False), dtype=np.int64)
    starts = [0, *(np.flatnonzero(np.diff(sizes // SLICE_BYTES)) + 1).tolist(), batch.num_rows]
    return (batch.slice(a, b - a) for a, b in pairwise(starts))


@cache
def codec(path: str) -> ForcedBoundaryCodec:
    """One codec for all tasks that a Python worker runs, with the fragments they have met."""
    return ForcedBoundaryCodec(path)


def encode_and_decode(docs: DataFrame, tokenizer: str) -> DataFrame:
    """Token ids of every whole text, and the text that these ids stand for.

    ``docs`` needs ``doc_id, text``; ``tokenizer`` is a file on every executor. A NULL text counts as
    empty, which has no ids. One row per input row: ``doc_id, ids, decoded``.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = codec(tokenizer)
        for batch in chain.from_iterable(map(_in_slices, batches)):
            ids = model.encode(batch["text"].cast(pa.binary()).to_pylist())
            starts = np.cumsum([0, *map(len, ids)], dtype=np.int32)
            lists = pa.ListArray.from_arrays(starts, np.concatenate([*ids, np.empty(0, np.int32)]))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], lists, pa.array(model.decode(ids), pa.string())],
                ["doc_id", "ids", "decoded"])

    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    return rows.mapInArrow(run, "doc_id long, ids array<int>, decoded string")
