"""Text formatting and escaping for output consumed by downstream systems."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

# The warehouse's null marker and default field delimiter.
NULL_CELL = "\\N"
CTRL_A = "\x01"

# Escape sequences for characters that would corrupt a delimited line.
_ESCAPES = {"\t": "\\t", "\n": "\\n", "\r": "\\r", CTRL_A: "\\001"}


def join_cells(cells: Sequence[Column], separator: str) -> Column:
    """Concatenate cells into a delimited line without escaping, writing nulls as ``\\N``."""
    return F.concat_ws(
        separator,
        *(F.coalesce(cell.cast("string"), F.lit(NULL_CELL)) for cell in cells)
    )


def format_array(items: Column) -> Column:
    """Format an array as ``[a, b]``."""
    return F.concat(F.lit("["), F.array_join(items, ", "), F.lit("]"))


def escape_cell(text: Column) -> Column:
    """Backslash-escape tabs, line breaks, Ctrl-A and backslashes."""
    return escape_characters(
        F.replace(text, F.lit("\\"), F.lit("\\\\")), "".join(_ESCAPES)
    )


def escape_characters(text: Column, characters: str) -> Column:
    """Escape only the given ``characters``, ignoring any other than tab, LF, CR and Ctrl-A."""
    for character, escape_sequence in _ESCAPES.items():
        if character in characters:
            text = F.replace(text, F.lit(character), F.lit(escape_sequence))
    return text


def unescape_cell(text: Column) -> Column:
    """Reverse :func:`escape_cell`, leaving unrecognized escape sequences unchanged."""

    def unescape_segment(segment: Column) -> Column:
        for character, escape_sequence in _ESCAPES.items():
            segment = F.replace(segment, F.lit(escape_sequence), F.lit(character))
        return segment

    segments = F.split(text, r"\\\\")
    unescaped = F.array_join(F.transform(segments, unescape_segment), "\\")
    return F.when(text.contains("\\"), unescaped).otherwise(text)
