"""Pieces shared by the corpus operators: word rules and stored intermediate tables."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tidemark.session import stored

__all__ = ["GAP_CHARS", "NOT_GAP", "stored", "words"]

# A word is a run of characters other than the space and U+0009 to U+000D.
GAP_CHARS = " \t\n\x0b\f\r"
GAP = "[ \\x09-\\x0D]+"
NOT_GAP = "[^ \\x09-\\x0D]"


def words(text: Column) -> Column:
    """Array of the words of a text; empty for NULL and for texts without a word."""
    trimmed = F.btrim(F.coalesce(text, F.lit("")), F.lit(GAP_CHARS))
    return F.array_remove(F.split(trimmed, GAP), "")
