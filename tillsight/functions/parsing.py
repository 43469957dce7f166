"""Strict parsing of raw text fields.

Spark's casts accept padding, signs and exponents that are not valid in the platform's files,
so fields are validated against a regex before casting.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Eighteen digits always fit in a bigint.
INTEGER_PATTERN = r"-?[0-9]{1,18}"
DECIMAL_PATTERN = INTEGER_PATTERN + r"(?:\.[0-9]+)?"
LINE_BREAK_PATTERN = r"\r\n|\r|\n"


def is_full_match(text: Column, pattern: str) -> Column:
    """Check whether the entire string matches. Unlike ``$``, this rejects a trailing newline."""
    return text.rlike(rf"\A(?:{pattern})\z")


def parse_integer(text: Column) -> Column:
    """Parse an optional minus sign and 1 to 18 ASCII digits as a bigint, or return null."""
    return F.when(is_full_match(text, INTEGER_PATTERN), text.try_cast("bigint"))


def cast_or_fail(text: Column, data_type: str, field_name: str) -> Column:
    """Cast a field, failing the job on a malformed value regardless of ANSI mode."""
    message = F.concat(
        F.lit(f"Malformed {data_type} in {field_name}: '"), text, F.lit("'")
    )
    return F.when(
        text.isNotNull(), F.coalesce(text.try_cast(data_type), F.raise_error(message))
    )


def parse_integer_fields(fields: Column) -> Column:
    """Parse array elements as bigints, dropping invalid ones and keeping order and duplicates."""
    return F.filter(
        F.transform(fields, parse_integer), lambda number: number.isNotNull()
    )


def split_fields(line: Column, separator: str) -> Column:
    """Split a line on a single-character separator, dropping trailing empty fields.

    Leading and interior empty fields are preserved. A line containing only separators yields no
    fields, while an empty line yields one empty field.
    """
    trimmed = F.rtrim(line, F.lit(separator))
    has_only_separators = (line != "") & (trimmed == "")
    return F.when(has_only_separators, F.array().cast("array<string>")).otherwise(
        F.split(trimmed, re.escape(separator))
    )


def split_lines(text: Column) -> Column:
    """Split text on LF, CR or CRLF, ignoring one trailing line break as a file reader would."""
    trimmed = F.regexp_replace(text, rf"(?:{LINE_BREAK_PATTERN})\z", "")
    return F.when(text == "", F.array().cast("array<string>")).otherwise(
        F.split(trimmed, LINE_BREAK_PATTERN)
    )
