"""Fill-in-the-middle training texts: the middle of a text moves behind what follows it.

A text is cut into units, each a word with the white space before it. Models that learn from
the rearranged texts can complete a gap from both sides.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tidemark.llm.common import GAP_CHARS

PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
CUT = b"\xff"  # never part of UTF-8
RESULT = "doc_id long, n long, form string, prefix_chars long, middle_chars long, output string"


def split_units(texts: pa.Array) -> pa.ListArray:
    """Each text as a list of units; joined, they are the text again. White space at the end is a unit."""
    for gap in GAP_CHARS.encode():
        texts = pc.replace_substring(texts, bytes([gap]), CUT + bytes([gap]))
    for gap in GAP_CHARS.encode():  # no cut within a run of white space
        texts = pc.replace_substring(texts, bytes([gap]) + CUT, bytes([gap]))
    lists = pc.split_pattern(texts, CUT)
    units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
    some = pc.greater(pc.binary_length(units), 0)  # an empty text, or what stands before a first gap
    return _lists(units.filter(some), parents.filter(some), len(texts))


def _lists(values: pa.Array, parents: pa.Array, n: int) -> pa.ListArray:
    """Lists of the values of each parent from 0 to ``n - 1``; parents ascend."""
    starts = parents.to_numpy().searchsorted(range(n + 1))
    return pa.ListArray.from_arrays(pa.array(starts, pa.int32()), values)


def _remainder(value: pa.Array, by: pa.Array) -> pa.Array:
    return pc.subtract(value, pc.multiply(pc.divide(value, by), by))


def _rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        text = batch["text"].cast(pa.binary())
        lists = split_units(text)
        n = pc.list_value_length(lists).cast(pa.int64())
        cuts = [_remainder(batch[h], pc.add(n, 1)) for h in ("h1", "h2")]
        first, second = pc.min_element_wise(*cuts), pc.max_element_wise(*cuts)
        units, parents = pc.list_flatten(lists), pc.list_parent_indices(lists)
        ordinal = pc.subtract(pa.array(range(len(units)), pa.int64()), lists.offsets.cast(pa.int64()).take(parents))
        in_prefix, before_suffix = pc.less(ordinal, first.take(parents)), pc.less(ordinal, second.take(parents))
        prefix, middle, suffix = (
            pc.binary_join(_lists(units.filter(role), parents.filter(role), len(text)), b"")
            for role in (in_prefix, pc.and_not(before_suffix, in_prefix), pc.invert(before_suffix)))
        marks = [m.encode() for m in (PREFIX, SUFFIX, MIDDLE)]
        psm = pc.binary_join_element_wise(marks[0], prefix, marks[1], suffix, marks[2], middle, b"")
        spm = pc.binary_join_element_wise(marks[1], suffix, marks[0], prefix, marks[2], middle, b"")
        form = batch["form"]
        plain = pc.equal(form, "plain")
        output = pc.if_else(plain, text, pc.if_else(pc.equal(form, "psm"), psm, spm))
        chars = [pc.if_else(plain, pa.scalar(None, pa.int64()), pc.utf8_length(x.cast(pa.string())).cast(pa.int64()))
                 for x in (prefix, middle)]
        yield pa.RecordBatch.from_arrays([batch["doc_id"], n, form, *chars, output.cast(pa.string())],
                                         ["doc_id", "n", "form", "prefix_chars", "middle_chars", "output"])


def fill_in_middle(docs: DataFrame, seed: int = 42, percent: int = 50, spm_percent: int = 80) -> DataFrame:
    """Rearrange ``percent`` of the texts, ``spm_percent`` of these with the suffix in front.

    ``docs`` needs ``doc_id, text``. Both cuts and the form follow from ``seed`` and the id alone, so
    reruns and repeated rows agree; rows without an id share one draw. A NULL text counts as empty. Empty
    texts and texts that hold a mark themselves stay plain.

    One row per input row: ``doc_id, n`` (units) ``, form`` (plain, psm or spm) ``, prefix_chars,
    middle_chars`` (NULL if plain) ``, output``. :func:`restore` turns the output into the text again.
    """
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text"))
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256)
    draw = lambda k: F.conv(F.substring(digest, 8 * k - 7, 8), 16, 10).cast("long")
    marked = F.lit(False)
    for mark in (PREFIX, SUFFIX, MIDDLE):
        marked |= F.contains("text", F.lit(mark))
    form = (F.when((F.col("text") == "") | marked | (draw(3) % 100 >= percent), "plain")
            .when(draw(4) % 100 < spm_percent, "spm").otherwise("psm"))
    return rows.select("doc_id", "text", draw(1).alias("h1"), draw(2).alias("h2"), form.alias("form")).mapInArrow(
        _rearrange, RESULT)


def restore(output: Column, form: Column) -> Column:
    """The text that :func:`fill_in_middle` rearranged."""
    parts = F.split(output, f"{PREFIX}|{SUFFIX}|{MIDDLE}")  # what stands before the first mark is empty
    return (F.when(form == "plain", output).when(form == "psm", F.concat(parts[1], parts[3], parts[2]))
            .otherwise(F.concat(parts[2], parts[3], parts[1])))
