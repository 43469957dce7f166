"""Validate and parse the comma-separated lines of wide feature files.

A ``training`` line contains a label (0 or 1), one ignored field, and the features. A
``scoring`` line contains an integer uid and the features. A feature is a plain decimal or a
double-quoted integer, which is a category code. Trailing commas are ignored.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.functions.parsing import (
    DECIMAL_PATTERN,
    INTEGER_PATTERN,
    is_full_match,
    split_fields,
)

TRAINING_SOURCE = "training"
SCORING_SOURCE = "scoring"
FEATURE_COUNT = 48

_FEATURE_PATTERN = rf'(?:{DECIMAL_PATTERN}|"{INTEGER_PATTERN}")'


def is_well_formed(feature_count: int = FEATURE_COUNT) -> Column:
    """Check whether ``raw_line`` is valid for its ``source_file``, using a single regex match."""
    features_pattern = rf"(?:,{_FEATURE_PATTERN}){{{feature_count}}}+,*"
    line = F.col("raw_line")
    matches_format = F.when(
        _is_training(), is_full_match(line, f"[01],[^,]*{features_pattern}")
    ).when(
        F.col("source_file") == SCORING_SOURCE,
        is_full_match(line, INTEGER_PATTERN + features_pattern),
    )
    return F.coalesce(matches_format, F.lit(False))


def parse_lines(lines_df: DataFrame, feature_count: int = FEATURE_COUNT) -> DataFrame:
    """Validate and parse lines in one pass, for :func:`get_valid_lines` and :func:`get_rejected_lines`.

    Well-formed lines get ``uid``, ``label`` and ``cells``, their feature values as strings. Only
    malformed lines keep their ``raw_line``.
    """
    first_field = F.get("_fields", 0)
    fields = F.when(is_well_formed(feature_count), split_fields(F.col("raw_line"), ","))
    parsed_cols = {
        "raw_line": F.when(F.isnull("_fields"), F.col("raw_line")),
        "uid": F.when(~_is_training(), first_field.try_cast("bigint")),
        "label": F.when(_is_training(), first_field.try_cast("int")),
        "cells": F.slice("_fields", -feature_count, feature_count),
    }
    return (
        lines_df.withColumn("_fields", fields).withColumns(parsed_cols).drop("_fields")
    )


def get_valid_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the well-formed lines from the output of :func:`parse_lines`."""
    return parsed_df.filter(F.isnotnull("cells")).drop("raw_line")


def get_rejected_lines(
    parsed_df: DataFrame, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Return the malformed lines with their original text and validation status."""
    return with_validation_status(
        parsed_df.filter(F.isnull("cells")).drop("uid", "label", "cells"), feature_count
    )


def with_validation_status(
    lines_df: DataFrame, feature_count: int = FEATURE_COUNT
) -> DataFrame:
    """Add a ``verdict`` column and ``bad_feature``, the zero-based index of the first invalid feature.

    ``verdict`` is the first failed check among ``empty``, ``field_count``, ``label``, ``uid`` and
    ``feature``, or ``ok``. Only lines that fail :func:`is_well_formed` are split into fields.
    """
    fields = F.col("_fields")
    first_field = F.get(fields, 0)
    expected_field_count = feature_count + F.when(_is_training(), 2).otherwise(1)
    status = (
        F.when(fields.isNull(), "ok")
        .when(fields == F.array(F.lit("")), "empty")
        .when(F.size(fields) != expected_field_count, "field_count")
        .when(_is_training() & ~first_field.isin("0", "1"), "label")
        .when(~_is_training() & ~is_full_match(first_field, INTEGER_PATTERN), "uid")
        .otherwise("feature")
    )
    valid_mask = F.transform(
        F.slice(fields, -feature_count, feature_count),
        lambda cell: is_full_match(cell, _FEATURE_PATTERN),
    )
    first_invalid_index = (F.array_position(valid_mask, False) - 1).cast("int")
    trimmed_line = F.rtrim(F.coalesce("raw_line", F.lit("")), F.lit(","))
    return (
        lines_df.withColumn(
            "_fields",
            F.when(~is_well_formed(feature_count), F.split(trimmed_line, ",")),
        )
        .withColumn("verdict", status)
        .withColumn(
            "bad_feature", F.when(F.col("verdict") == "feature", first_invalid_index)
        )
        .drop("_fields")
    )


def _is_training() -> Column:
    return F.col("source_file") == TRAINING_SOURCE
