"""Training, comparison and batch scoring of loan repayment models.

All jobs read the ``loan_lines`` table unless given text files, and quarantine invalid lines in
``malformed_lines``. The holdout jobs share a deterministic train/test split based only on line
IDs, so their ROC AUC values are comparable.
"""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import union_all, with_metric
from tillsight.functions.sampling import is_held_out
from tillsight.jobs.loan_data import LoanDataset
from tillsight.operators import supervised
from tillsight.operators.metrics import (
    classification_error_metrics,
    roc_auc_from_predictions,
    roc_area,
)
from tillsight.operators.wide_lines import (
    FEATURE_COUNT,
    SCORING_SOURCE,
    TRAINING_SOURCE,
)
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize
from tillsight.plans.parallelism import map_concurrently
from tillsight.sources.delimited import write_delimited
from tillsight.sources.outputs import JobRun

__all__ = [
    "loan_boosted_classifier_holdout",
    "loan_boosted_regressor_holdout",
    "loan_boosted_scores",
    "loan_forest_classes",
    "loan_forest_classifier_holdout",
    "loan_forest_regressor_holdout",
    "loan_forest_scores",
    "loan_model_comparison",
    "loan_short_boosting_holdout",
    "loan_svm_holdout",
]


def loan_forest_classifier_holdout(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
    trees: int = 30,
    depth: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Train a random forest classifier and evaluate its holdout probabilities and predictions."""
    loans = LoanDataset.training(spark, data_dir, training_file, feature_count)
    learner = supervised.forest_classifier(trees, depth)
    with JobRun(spark, "loan_forest_classifier_holdout", output) as run:
        return _evaluate_holdout(run, loans, learner)


def loan_forest_regressor_holdout(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
    trees: int = 50,
    depth: int = 8,
    output: str | None = None,
) -> DataFrame:
    """Train a random forest regressor and evaluate its holdout ROC AUC."""
    loans = LoanDataset.training(spark, data_dir, training_file, feature_count)
    learner = supervised.forest_regressor(trees, depth)
    with JobRun(spark, "loan_forest_regressor_holdout", output) as run:
        return _evaluate_holdout(run, loans, learner).drop("prediction")


def loan_boosted_regressor_holdout(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
    trees: int = 30,
    depth: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Train a gradient-boosted tree (GBT) regressor and evaluate its holdout ROC AUC."""
    loans = LoanDataset.training(spark, data_dir, training_file, feature_count)
    learner = supervised.boosted_regressor(trees, depth)
    with JobRun(spark, "loan_boosted_regressor_holdout", output) as run:
        return _evaluate_holdout(run, loans, learner).drop("prediction")


def loan_short_boosting_holdout(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
    trees: int = 10,
    depth: int = 5,
    bins: int = 36,
    output: str | None = None,
) -> DataFrame:
    """Train a small GBT regressor and evaluate its holdout ROC AUC.

    Category codes are treated as continuous features.
    """
    loans = LoanDataset.training(spark, data_dir, training_file, feature_count)
    learner = supervised.boosted_regressor(trees, depth, bins)
    with JobRun(spark, "loan_short_boosting_holdout", output) as run:
        return _evaluate_holdout(run, loans, learner).drop("prediction")


def loan_boosted_classifier_holdout(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
    trees: int = 3,
    depth: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Train a small GBT classifier and evaluate its holdout ROC AUC."""
    loans = LoanDataset.training(spark, data_dir, training_file, feature_count)
    learner = supervised.boosted_classifier(trees, depth)
    with JobRun(spark, "loan_boosted_classifier_holdout", output) as run:
        return _evaluate_holdout(run, loans, learner).drop("prediction")


def loan_svm_holdout(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
    iterations: int = 100,
    output: str | None = None,
) -> DataFrame:
    """Train a linear SVM and evaluate its holdout ROC AUC, using margins as scores."""
    loans = LoanDataset.training(spark, data_dir, training_file, feature_count)
    learner = supervised.linear_svm(iterations)
    with JobRun(spark, "loan_svm_holdout", output) as run:
        return _evaluate_holdout(run, loans, learner).drop("prediction")


def loan_model_comparison(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
    output: str | None = None,
) -> DataFrame:
    """Train random forest, GBT and SVM models concurrently and report the best by ROC AUC."""
    learners = {
        "forest": supervised.forest_regressor(),
        "boosting": supervised.boosted_regressor(),
        "svm": supervised.linear_svm(),
    }
    loans = LoanDataset.training(spark, data_dir, training_file, feature_count)
    with JobRun(spark, "loan_model_comparison", output) as run:
        encoded, arities = _split(run, loans)

        def fit_and_score(model_name: str) -> DataFrame:
            scorer = learners[model_name].fit(
                encoded.filter(~F.col("held_out")), "line_id", arities
            )
            scored = scorer.score(encoded.filter("held_out"))
            return scored.select(
                F.lit(model_name).alias("model"), "line_id", "label", "score"
            )

        scores = materialize(
            union_all(map_concurrently(spark, fit_and_score, list(learners)))
        )
        auc_df = materialize(
            roc_area(scores, keys=["model"]).select("model", "roc_area")
        )
        model_aucs = dict(sorted(auc_df.dropna().collect()))
        run.report(
            roc_areas=model_aucs,
            best_model=max(model_aucs, key=model_aucs.get, default=None),
        )
    return lookup_join(scores, auc_df, ["model"])


def loan_forest_scores(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    scoring_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
    trees: int = 50,
    depth: int = 8,
    output: str | None = None,
) -> DataFrame:
    """Train a random forest regressor on all labelled applicants and score the unlabelled ones."""
    loans = LoanDataset.read(
        spark, data_dir, training_file, scoring_file, feature_count
    )
    learner = supervised.forest_regressor(trees, depth)
    with JobRun(spark, "loan_forest_scores", output) as run:
        return _score_all(run, loans, learner, "score")


def loan_boosted_scores(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    scoring_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
    trees: int = 30,
    depth: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Train a GBT regressor on all labelled applicants and score the unlabelled ones."""
    loans = LoanDataset.read(
        spark, data_dir, training_file, scoring_file, feature_count
    )
    learner = supervised.boosted_regressor(trees, depth)
    with JobRun(spark, "loan_boosted_scores", output) as run:
        return _score_all(run, loans, learner, "score")


def loan_forest_classes(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    training_file: str | None = None,
    scoring_file: str | None = None,
    feature_count: int = FEATURE_COUNT,
    trees: int = 30,
    depth: int = 5,
    output: str | None = None,
) -> DataFrame:
    """Train a random forest on all labelled applicants and classify the unlabelled ones."""
    loans = LoanDataset.read(
        spark, data_dir, training_file, scoring_file, feature_count
    )
    learner = supervised.forest_classifier(trees, depth)
    with JobRun(spark, "loan_forest_classes", output) as run:
        return _score_all(run, loans, learner, "prediction")


def _split(run: JobRun, loans: LoanDataset) -> tuple[DataFrame, Mapping[int, int]]:
    """Return the encoded training lines with a ``held_out`` flag, and their category arities."""
    loans.set_aside_malformed(run)
    profile = loans.profile()
    held_out = is_held_out("line_id").alias("held_out")
    encoded = profile.encode(loans.parsed()).select(
        "line_id", "label", held_out, "features"
    )
    return materialize(encoded), profile.arities


def _evaluate_holdout(
    run: JobRun, loans: LoanDataset, learner: supervised.Learner
) -> DataFrame:
    """Fit on the training split, score all labelled lines and report holdout metrics."""
    encoded, arities = _split(run, loans)
    scorer = learner.fit(encoded.filter(~F.col("held_out")), "line_id", arities)
    scored = materialize(scorer.score(encoded))
    auc = _report_metrics(run, scored.filter("held_out"), "held_out")
    return with_metric(scored, "roc_area", auc)


def _score_all(
    run: JobRun, loans: LoanDataset, learner: supervised.Learner, result_column: str
) -> DataFrame:
    """Fit on all training lines and score both the training and scoring data.

    Writes ``uid`` and ``result_column`` as comma-separated lines for the scoring data only.
    """
    loans.set_aside_malformed(run)
    profile = loans.profile()
    loans.list_unseen(run, profile)
    encoded = materialize(profile.encode(loans.parsed()).drop("cells"))
    is_training = F.col("source_file") == TRAINING_SOURCE
    scorer = learner.fit(encoded.filter(is_training), "line_id", profile.arities)
    scored = materialize(scorer.score(encoded))
    applicants = scored.filter(F.col("source_file") == SCORING_SOURCE).select(
        "uid", result_column
    )
    write_delimited(applicants, run.path("results"), ",")
    _report_metrics(run, scored.filter(is_training), "training")
    return scored.select("line_id", "source_file", "uid", "label", result_column)


def _report_metrics(run: JobRun, scored: DataFrame, measured_on: str) -> float | None:
    """Report metrics for the scores and binary predictions, and return the scores' ROC AUC."""
    label = F.col("label")
    prediction = F.col("prediction")
    prediction_metrics = scored.agg(
        *classification_error_metrics(label, prediction),
        roc_auc_from_predictions(label, prediction).alias("prediction_roc_area"),
    ).first()
    auc = roc_area(scored).first().roc_area
    run.report(measured_on=measured_on, roc_area=auc, **prediction_metrics.asDict())
    return auc
