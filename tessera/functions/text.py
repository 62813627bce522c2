"""Line splitting and tokenising as column expressions.

Two tokenisers exist because the batch jobs and the interactive analyses
split text differently:

* ``space_tokens``: split at every single space.  Leading and inner empty
  tokens are kept, trailing ones dropped; a line ``''`` gives ``['']`` and a
  line of only spaces gives ``[]``.
* ``whitespace_tokens``: maximal runs of characters other than space, tab,
  LF, CR and form feed; never an empty token.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A line ends at CRLF, a lone CR or a lone LF.
LINE_END = r"\r\n|\r|\n"
# The UTF-8 byte-order mark, dropped from the start of a file.
BOM = "﻿"
BOM_BYTES = 3
WHITESPACE_TOKEN = r"[^ \t\n\r\f]+"


def without_bom(body: Column) -> Column:
    return F.regexp_replace(body, "^" + BOM, "")


def bom_bytes(body: Column) -> Column:
    """3 when the text starts with a byte-order mark, else 0."""
    return F.when(body.startswith(BOM), F.lit(BOM_BYTES)).otherwise(F.lit(0))


def body_lines(body: Column) -> Column:
    """The lines of a whole file as an array.

    The end marks are not part of the lines, a final end mark adds no empty
    line, and an empty file gives null (so exploding it gives no rows).
    """
    text = without_bom(body)
    trimmed = F.regexp_replace(text, r"(?:\r\n|\r|\n)\z", "")
    return F.when(text != "", F.split(trimmed, LINE_END, -1))


def line_end_marks(body: Column) -> Column:
    """The end marks of a file in order; the k-th one ends line k."""
    return F.regexp_extract_all(without_bom(body), F.lit(f"({LINE_END})"), 1)


def line_byte_sizes(body: Column) -> Column:
    """Bytes each line occupies in the file: its UTF-8 text plus its end mark.

    The byte-order mark, when present, is counted with the first line so that
    running sums of these sizes give byte offsets in the original file.
    """
    bom = bom_bytes(body)
    sizes = F.zip_with(
        body_lines(body), line_end_marks(body),
        lambda line, mark: F.octet_length(line) + F.coalesce(F.octet_length(mark), F.lit(0)))
    return F.transform(sizes, lambda size, i: (size + F.when(i == 0, bom).otherwise(0)).cast("bigint"))


def space_tokens(line: Column) -> Column:
    """Split at every single space, dropping trailing empty tokens."""
    stripped = F.rtrim(line)
    return (F.when((line != "") & (stripped == ""), F.array().cast("array<string>"))
            .otherwise(F.split(stripped, " ", -1)))


def whitespace_tokens(line: Column) -> Column:
    """Maximal runs of characters other than space, tab, LF, CR and form feed."""
    return F.regexp_extract_all(line, F.lit(WHITESPACE_TOKEN), 0)


def file_space_tokens(lines: Column) -> Column:
    """All space tokens of a file's lines, in reading order, as one array."""
    return F.flatten(F.transform(lines, space_tokens))


def initial(word: Column) -> Column:
    """First character (code point) of a token."""
    return F.substring(word, 1, 1)
