"""Validation, profiling and feature encoding for wide-format loan applicant files."""

from collections.abc import Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import from_rows
from tillsight.operators.categories import MISSING_CODE, CategoryProfile
from tillsight.operators.correlation import pearson
from tillsight.operators.metrics import roc_area
from tillsight.operators.supervised import required_bins
from tillsight.operators.wide_lines import (
    FEATURE_COUNT,
    SCORING_SOURCE,
    TRAINING_SOURCE,
    parse_lines,
    get_rejected_lines,
    get_valid_lines,
)
from tillsight.plans.lineage import materialize
from tillsight.plans.parallelism import repartition_if_small
from tillsight.sources.outputs import JobRun
from tillsight.sources.quarantine import quarantine_rows
from tillsight.sources.tables import read_table
from tillsight.sources.text import read_named_files

__all__ = [
    "loan_category_profile",
    "loan_encoded_features",
    "loan_feature_ranking",
    "loan_line_validation",
    "loan_unseen_categories",
]


@dataclass(frozen=True)
class LoanDataset:
    """Parsed, materialized training and scoring lines with their expected feature count."""

    lines: DataFrame
    feature_count: int

    @classmethod
    def read(
        cls,
        spark: SparkSession,
        data_dir: str | None,
        training_file: str | None = None,
        scoring_file: str | None = None,
        feature_count: int = FEATURE_COUNT,
        sources: Sequence[str] = (TRAINING_SOURCE, SCORING_SOURCE),
    ) -> Self:
        """Read the given text files, falling back to ``loan_lines`` filtered by ``sources``."""
        if training_file or scoring_file:
            lines = read_named_files(
                spark, {TRAINING_SOURCE: training_file, SCORING_SOURCE: scoring_file}
            )
        else:
            table = read_table(spark, data_dir, "loan_lines")
            lines = repartition_if_small(
                table.filter(F.col("source_file").isin(*sources))
            )
        return cls(materialize(parse_lines(lines, feature_count)), feature_count)

    @classmethod
    def training(
        cls,
        spark: SparkSession,
        data_dir: str | None,
        file: str | None,
        feature_count: int,
    ) -> Self:
        """Read only the training lines."""
        return cls.read(spark, data_dir, file, None, feature_count, [TRAINING_SOURCE])

    def only(self, source_file: str) -> Self:
        """Filter the dataset to one source, either training or scoring."""
        return type(self)(
            self.lines.filter(F.col("source_file") == source_file), self.feature_count
        )

    def parsed(self) -> DataFrame:
        """Return the valid lines, split into ``cells``."""
        return get_valid_lines(self.lines)

    def malformed(self) -> DataFrame:
        """Return the malformed lines with their rejection reasons."""
        return get_rejected_lines(self.lines, self.feature_count)

    def profile(self) -> CategoryProfile:
        """Fit a category profile on the valid training lines."""
        return CategoryProfile.learn(
            self.only(TRAINING_SOURCE).parsed(), self.feature_count
        )

    def set_aside_malformed(self, run: JobRun, *, strict: bool = False) -> None:
        """Quarantine malformed lines with their rejection reasons and report the count."""
        quarantine_rows(run, "malformed_lines", self.malformed(), strict=strict)

    def list_unseen(
        self, run: JobRun, profile: CategoryProfile, *, strict: bool = False
    ) -> DataFrame:
        """Quarantine category codes in the scoring data that ``profile`` does not cover.

        Reports the count and returns the quarantined rows.
        """
        unseen = profile.uncovered(self.only(SCORING_SOURCE).parsed())
        unseen_cells = unseen.select("line_id", "feature", "uid", "code", "problem")
        return quarantine_rows(run, "unseen_categories", unseen_cells, strict=strict)


def loan_line_validation(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    scoring_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """Validate each line and set its ``verdict`` to ``ok`` or the rejection reason.

    Rejected lines are quarantined in ``malformed_lines``; in strict mode they fail the job.
    """
    loans = LoanDataset.read(
        spark, data_dir, training_file, scoring_file, feature_count
    )
    with JobRun(spark, "loan_line_validation", output) as run:
        loans.set_aside_malformed(run, strict=strict)
    valid_lines = loans.parsed().select(
        "line_id", "source_file", F.lit("ok").alias("verdict")
    )
    return valid_lines.unionByName(
        loans.malformed().drop("raw_line"), allowMissingColumns=True
    )


def loan_category_profile(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
) -> DataFrame:
    """Return the categorical features, their code ranges and the bin count a tree model needs."""
    profile = LoanDataset.training(
        spark, data_dir, training_file, feature_count
    ).profile()
    num_bins = F.lit(required_bins(profile.arities)).cast("bigint")
    return profile.as_table(spark).withColumn("required_bins", num_bins)


def loan_encoded_features(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    scoring_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
) -> DataFrame:
    """Encode training and scoring lines as numeric features using the training category profile."""
    loans = LoanDataset.read(
        spark, data_dir, training_file, scoring_file, feature_count
    )
    return loans.profile().encode(loans.parsed()).drop("cells")


def loan_unseen_categories(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    scoring_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
    strict: bool = False,
    output: str | None = None,
) -> DataFrame:
    """List category codes in the scoring data that the training profile does not cover.

    Run this before scoring. In strict mode, any unseen category fails the job with an error that
    names the feature and code.
    """
    loans = LoanDataset.read(
        spark, data_dir, training_file, scoring_file, feature_count
    )
    with JobRun(spark, "loan_unseen_categories", output) as run:
        return loans.list_unseen(run, loans.profile(), strict=strict)


def loan_feature_ranking(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
) -> DataFrame:
    """Compute each feature's missing count, correlation with the label and univariate ROC AUC."""
    loans = LoanDataset.training(spark, data_dir, training_file, feature_count)
    feature_values = (
        loans.profile()
        .encode(loans.parsed())
        .select(
            "label", "cells", F.posexplode_outer("features").alias("feature", "value")
        )
    )
    feature_stats = feature_values.groupBy("feature").agg(
        F.count_if(F.col("cells")[F.col("feature")] == MISSING_CODE).alias(
            "missing_count"
        ),
        pearson(F.col("value"), F.col("label")).alias("pearson"),
    )
    feature_auc = roc_area(feature_values, "value", keys=["feature"]).select(
        "feature", "roc_area"
    )
    features = from_rows(
        spark, [(feature,) for feature in range(feature_count)], "feature int"
    )
    feature_metrics = features.join(
        feature_stats.join(feature_auc, "feature"), "feature", "left"
    )
    return feature_metrics.fillna({"missing_count": 0})
