"""Detect categorical features and encode the string array ``cells`` as numbers."""

from collections.abc import Mapping
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import from_rows

# Only this exact unquoted string marks a missing value; -1.0 and a quoted -1 are regular values.
MISSING_CODE = "-1"

RANGE_SCHEMA = "feature int, min_code bigint, max_code bigint, arity bigint"


@dataclass(frozen=True)
class CategoryProfile:
    """The minimum and maximum code of each feature that has a quoted cell in the training data."""

    feature_count: int
    ranges: Mapping[int, tuple[int, int]]

    @classmethod
    def learn(cls, df: DataFrame, feature_count: int) -> Self:
        """Fit a profile to training data in a single pass, collecting at most one row per feature."""
        ranges = (
            _extract_category_codes(df)
            .groupBy("feature")
            .agg(F.min("code").alias("min_code"), F.max("code").alias("max_code"))
        )
        return cls.from_table(ranges, feature_count)

    @classmethod
    def from_table(cls, table: DataFrame, feature_count: int) -> Self:
        """Load a profile from a table in the format returned by :meth:`as_table`."""
        rows = table.select("feature", "min_code", "max_code").collect()
        return cls(
            feature_count, {feature: (low, high) for feature, low, high in sorted(rows)}
        )

    def as_table(self, spark: SparkSession) -> DataFrame:
        """Serialize the profile as one row per categorical feature, with its code range and ``arity``."""
        arities = self.arities
        rows = [
            (feature, *code_range, arities[feature])
            for feature, code_range in self.ranges.items()
        ]
        return from_rows(spark, rows, RANGE_SCHEMA)

    @property
    def arities(self) -> dict[int, int]:
        """The size of each categorical feature's zero-based range of encoded values."""
        return {
            feature: high + self._shift(feature) + 1
            for feature, (_, high) in self.ranges.items()
        }

    def encode(self, df: DataFrame) -> DataFrame:
        """Add the ``features`` array, imputing missing values as 0 and shifting codes to start at >= 0."""
        shifts = F.lit([self._shift(feature) for feature in range(self.feature_count)])

        def encode_cell(cell: Column, shift: Column) -> Column:
            return (
                F.when(cell == MISSING_CODE, 0.0)
                .when(
                    _is_quoted(cell),
                    (_parse_category_code(cell) + shift).cast("double"),
                )
                .otherwise(cell.try_cast("double"))
            )

        return df.withColumn("features", F.zip_with("cells", shifts, encode_cell))

    def uncovered(self, df: DataFrame) -> DataFrame:
        """Return quoted cells not covered by the profile, with ``feature``, ``code`` and ``problem``.

        ``problem`` is ``no_profile`` for an unprofiled feature, or ``below`` or ``above`` for an
        out-of-range code.
        """
        problem = (
            F.when(F.col("min_code").isNull(), "no_profile")
            .when(F.col("code") < F.col("min_code"), "below")
            .when(F.col("code") > F.col("max_code"), "above")
        )
        codes = _extract_category_codes(df)
        feature_ranges = F.broadcast(self.as_table(df.sparkSession))
        return (
            codes.join(feature_ranges, "feature", "left")
            .select(*codes.columns, problem.alias("problem"))
            .filter(F.col("problem").isNotNull())
        )

    def _shift(self, feature: int) -> int:
        min_code, _ = self.ranges.get(feature, (0, 0))
        return max(0, -min_code)


def _extract_category_codes(df: DataFrame) -> DataFrame:
    cells = df.select("*", F.posexplode_outer("cells").alias("feature", "cell"))
    quoted_cells = cells.filter(_is_quoted(F.col("cell")))
    return quoted_cells.withColumn("code", _parse_category_code(F.col("cell"))).drop(
        "cells", "cell"
    )


def _is_quoted(cell: Column) -> Column:
    return cell.startswith('"')


def _parse_category_code(cell: Column) -> Column:
    return F.trim(cell, F.lit('"')).try_cast("bigint")
