"""Detection of licence notices by conditional compression.

A candidate block is a passage that opens like some known notice. It is compressed once with each notice as the
dictionary, and the notices are ranked by the bytes that they save. In that order their exact wording is compared with
the block, however its lines are wrapped, until one fits; none is left out.
"""

from __future__ import annotations

import re
from bisect import bisect_left
from collections.abc import Iterator
from difflib import SequenceMatcher
from itertools import accumulate

import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.license_notices import common_notices

# Words that may differ between wordings of one notice; all others name the licence.
FREE_WORDS = frozenset("a an and by is are be the this these that work works file files code software text document "
                       "project content available distributed licensed released published provided made under terms of "
                       "in license licence see for details".split())
CANDIDATE = r"(?i)licen[sc]e|copyright|released\s+under"
PART_END = re.compile(r"(?<=[.!?])\s+|\n\s*")
FIELD = "{}"
BLOCK_CHARS = 2000  # of a passage, compressed to rank notices; wordings are compared beyond it


def wording(text: str) -> list[str]:
    """Words in lower case without the punctuation and comment marks around them."""
    words = (x.strip(".,;:()[]{}<>\"'`*#/-\u201c\u201d\u2018\u2019").lower() for x in text.split())
    return [w.replace("https://", "http://") for w in words if w]


def naming(text: str) -> str:
    """The words that name a licence, each with a space after it."""
    return "".join(w + " " for w in wording(text) if w not in FREE_WORDS)


def differences(notice: str, block: str) -> list[str]:
    """Words removed from (-) and added to (+) the notice."""
    a, b = wording(notice), wording(block)
    return [sign + w for op, i, j, k, m in SequenceMatcher(None, a, b, autojunk=False).get_opcodes() if op != "equal"
            for sign, ws in (("-", a[i:j]), ("+", b[k:m])) for w in ws]


ANY_WORDS = r"(?:\S+ ){0,15}?"  # what a field stands for


class NoticeMatcher:
    """Finds known notices in texts."""

    def __init__(self, notices: dict[str, list[str]]):
        self.plain = zstandard.ZstdCompressor(level=3)
        self.known: list[tuple[re.Pattern, str, str]] = []
        self.given: dict[str, zstandard.ZstdCompressor] = {}
        openings = set()
        for name, wordings in notices.items():
            for notice in wordings:
                fixed = [naming(x) for x in notice.split(FIELD)]
                pattern = re.compile(ANY_WORDS.join(map(re.escape, fixed)))
                self.known.append((pattern, name, notice))
                first = re.escape(" ".join(next(filter(None, fixed)).split()[:2]) + " ")
                openings.add(first if fixed[0] else ANY_WORDS + first)
                data = zstandard.ZstdCompressionDict(notice.encode(), dict_type=zstandard.DICT_TYPE_RAWCONTENT)
                data.precompute_compress(level=3)
                self.given[notice] = zstandard.ZstdCompressor(dict_data=data)
        self.opening = re.compile("|".join(sorted(openings)))

    def saved(self, notice: str, block: str) -> int:
        """Bytes that the notice as dictionary saves when the block is compressed."""
        raw = block.encode()
        return len(self.plain.compress(raw)) - len(self.given[notice].compress(raw))

    def find(self, text: str) -> Iterator[tuple[str, int, str, int, list[str]]]:
        """Licence, start, block, bytes saved and differences of every notice, in order.

        Notices begin and end with a sentence or a line. Lines of free words alone belong to the notice that they
        are wrapped with.
        """
        parts, start = [], 0  # start, end, whether the next part is the rest of a wrapped sentence
        for m in PART_END.finditer(text):
            parts.append((start, m.start(), m[0].count("\n") == 1 and text[m.start() - 1:m.start()] not in (".", "!", "?")))
            start = m.end()
        parts.append((start, len(text), False))
        names = [naming(text[a:b]) for a, b, _ in parts]
        begins = [0, *accumulate(map(len, names))]
        whole, ends = "".join(names), {begins[k + 1]: k for k, part in enumerate(names) if part}
        k = 0
        while k < len(parts):
            if names[k] and self.opening.match(whole, begins[k]):
                passage = text[parts[k][0]:parts[k][0] + BLOCK_CHARS]
                for pattern, name, notice in sorted(self.known, key=lambda x: -self.saved(x[2], passage)):
                    m = pattern.match(whole, begins[k])
                    last = m and (bisect_left(begins, m.end()) - 1 if notice.endswith(FIELD) else ends.get(m.end()))
                    if last is None:
                        continue
                    a, b = k, last
                    while a and parts[a - 1][2] and not names[a - 1] and wording(text[slice(*parts[a - 1][:2])]):
                        a -= 1
                    while parts[b][2] and not names[b + 1] and wording(text[slice(*parts[b + 1][:2])]):
                        b += 1
                    block = text[parts[a][0]:parts[b][1]]
                    if re.search(CANDIDATE, block):
                        yield name, parts[a][0], block, self.saved(notice, block), differences(notice, block)
                        k = b
                        break
            k += 1


def scan_licenses(docs: DataFrame, notices: dict[str, list[str]] | None = None) -> DataFrame:
    """Every licence notice in every document.

    ``docs`` needs ``doc_id, text``; ``notices`` has the wordings of each licence, by default those of
    :func:`common_notices`. A notice counts if it differs from a known wording in free words and fields alone and
    speaks of a licence or copyright. A full text that was changed is found by its title. NULL and
    empty texts have none; repeated rows are scanned one by one, and so are rows without an id.

    Returns one row per notice found: ``doc_id, license_id, start`` (characters before the block) ``, block,
    bytes_saved, differences``.
    """
    notices = notices or common_notices()

    fields = [("doc_id", pa.int64()), ("license_id", pa.string()), ("start", pa.int64()), ("block", pa.string()),
              ("bytes_saved", pa.int64()), ("differences", pa.list_(pa.string()))]

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matcher = NoticeMatcher(notices)
        for batch in batches:
            rows = [(doc_id.as_py(), *found) for doc_id, text in zip(*batch.columns, strict=True)
                    for found in matcher.find(text.as_py())]
            columns = list(zip(*rows)) or [[]] * len(fields)
            yield pa.RecordBatch.from_arrays([pa.array(c, kind) for c, (_, kind) in zip(columns, fields, strict=True)],
                                             names=[name for name, _ in fields])

    return docs.select("doc_id", "text").where(F.col("text").rlike(CANDIDATE)).mapInArrow(
        scan, "doc_id long, license_id string, start long, block string, bytes_saved long, differences array<string>")
