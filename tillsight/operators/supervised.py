"""Training and scoring of random forests, boosted trees and linear models on binary labels.

Input rows have a 0/1 ``label`` and a ``features`` array of doubles.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field
from typing import Any, Self

from pyspark.ml import PipelineModel, PredictionModel, Predictor
from pyspark.ml.classification import (
    ClassificationModel,
    Classifier,
    GBTClassifier,
    LinearSVC,
    ProbabilisticClassificationModel,
    RandomForestClassifier,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.regression import GBTRegressor, RandomForestRegressor
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import from_rows
from tillsight.functions.vectors import double_array
from tillsight.plans.lineage import materialize
from tillsight.plans.parallelism import compute_fixed_task_count

MODEL_SEED = 12345
MIN_BINS = 32

# Tree learners keep statistics for every category and every bin at every node.
MAX_CATEGORIES = 10_000
MAX_BINS = 200_000

_BINARY_LABEL_METADATA = {"ml_attr": {"type": "nominal", "num_vals": 2}}
_CATEGORY_SCHEMA = "feature int, values array<double>"


@dataclass(frozen=True)
class Scorer:
    """A fitted model. If the training set was empty, ``model`` is None and scores are null.

    ``categories`` lists the values seen in training for each categorical feature. Each value is
    encoded as its index in that list, so large and fractional values are supported.
    """

    model: PredictionModel | None
    categories: Mapping[int, Sequence[float]] = field(default_factory=dict)

    def score(self, df: DataFrame) -> DataFrame:
        """Replace ``features`` with ``score`` and a 0/1 ``prediction``.

        The score is a classifier's positive-class probability, a linear SVM's margin, or a
        regressor's unclipped output. Unseen categories follow a fixed branch at each split.
        """
        passthrough_cols = [name for name in df.columns if name != "features"]
        score, threshold = F.col("prediction"), 0.5
        if self.model is None:
            scored_df = df.withColumn("prediction", F.lit(None).cast("double"))
        else:
            scored_df = self.model.transform(
                df.withColumn("features", _encode_feature_vector(self.categories))
            )
        if isinstance(self.model, ProbabilisticClassificationModel):
            score = vector_to_array("probability")[1]
        elif isinstance(self.model, ClassificationModel):
            score = vector_to_array("rawPrediction")[1]
            threshold = 0.0
        return scored_df.select(*passthrough_cols, score.alias("score")).withColumn(
            "prediction", (F.col("score") > threshold).cast("int")
        )

    def save(self, path: str) -> None:
        """Save the model to ``path``, overwriting any existing model."""
        PipelineModel([self.model] if self.model else []).write().overwrite().save(path)
        categories_df = from_rows(
            SparkSession.active(), self.categories.items(), _CATEGORY_SCHEMA
        )
        categories_df.coalesce(1).write.parquet(f"{path}/categories")

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a model written by :meth:`save`."""
        categories_df = (
            SparkSession.active()
            .read.schema(_CATEGORY_SCHEMA)
            .parquet(f"{path}/categories")
        )
        return cls(
            next(iter(PipelineModel.load(path).stages), None),
            dict(categories_df.collect()),
        )


@dataclass(frozen=True)
class Learner:
    """An estimator class and its hyperparameters.

    Category codes are treated as continuous values unless ``uses_categories`` is set.
    """

    algorithm: type[Predictor]
    settings: Mapping[str, Any] = field(default_factory=dict)
    uses_categories: bool = False

    def fit(
        self, df: DataFrame, id_col: str, arities: Mapping[int, int] | None = None
    ) -> Scorer:
        """Train on all rows of ``df``. ``arities`` gives each categorical feature's code range.

        Categorical features are treated as unordered regardless of arity. Raises ``ValueError`` if
        one has more than ``MAX_CATEGORIES`` distinct values or needs more than ``MAX_BINS`` bins.
        """
        row_count, feature_count = df.agg(
            F.count("*"), F.max(F.size("features"))
        ).first()
        if not row_count:
            return Scorer(None)
        params = dict(self.settings)
        arities = (arities or {}) if self.uses_categories else {}
        categories = _collect_distinct_values(df, list(arities))
        if self.uses_categories:
            params["maxBins"] = _compute_max_bins(arities, categories, row_count)
        label_metadata = (
            _BINARY_LABEL_METADATA if issubclass(self.algorithm, Classifier) else {}
        )

        # A random forest trains all its trees in each pass, so it needs less data per task.
        num_tasks = compute_fixed_task_count(
            row_count * feature_count,
            min_per_task=2_000_000 // params.get("numTrees", 1),
            max_per_task=20_000_000,
        )
        # Bagging samples per partition and row, so a seed is only reproducible with deterministic
        # partitioning and row order.
        train_df = materialize(
            df.repartition(num_tasks, id_col)
            .sortWithinPartitions(id_col)
            .select(
                F.col("label").cast("double").alias("label", metadata=label_metadata),
                _encode_feature_vector(categories).alias(
                    "features",
                    metadata=_build_feature_metadata(feature_count, categories),
                ),
            )
        )
        return Scorer(self.algorithm(**params).fit(train_df), categories)


def forest_classifier(
    trees: int = 30, depth: int = 5, seed: int = MODEL_SEED
) -> Learner:
    """Create a random forest classifier with Gini impurity."""
    params = {"numTrees": trees, "maxDepth": depth, "impurity": "gini", "seed": seed}
    return Learner(RandomForestClassifier, params, uses_categories=True)


def forest_regressor(
    trees: int = 50,
    depth: int = 8,
    feature_subset_strategy: str = "onethird",
    seed: int = MODEL_SEED,
) -> Learner:
    """Create a random forest regressor. With 0/1 labels, its output is between 0 and 1."""
    params = {
        "numTrees": trees,
        "maxDepth": depth,
        "featureSubsetStrategy": feature_subset_strategy,
        "seed": seed,
    }
    return Learner(RandomForestRegressor, params, uses_categories=True)


def boosted_regressor(
    trees: int = 30, depth: int = 5, max_bins: int | None = None, seed: int = MODEL_SEED
) -> Learner:
    """Create a squared-loss GBT regressor. If ``max_bins`` is set, all features are continuous."""
    params = {
        "maxIter": trees,
        "maxDepth": depth,
        "maxBins": max_bins or MIN_BINS,
        "lossType": "squared",
        "stepSize": 0.1,
        "seed": seed,
    }
    return Learner(GBTRegressor, params, uses_categories=max_bins is None)


def boosted_classifier(
    trees: int = 3, depth: int = 5, seed: int = MODEL_SEED
) -> Learner:
    """Create a log-loss GBT classifier that treats all features as continuous."""
    return Learner(GBTClassifier, {"maxIter": trees, "maxDepth": depth, "seed": seed})


def linear_svm(iterations: int = 100, regularization: float = 0.01) -> Learner:
    """Create a linear SVM with no feature standardization and no intercept."""
    params = {
        "maxIter": iterations,
        "regParam": regularization,
        "fitIntercept": False,
        "standardization": False,
        # Spark's tighter default tolerance takes many more iterations without changing the ranking.
        "tol": 1e-4,
    }
    return Learner(LinearSVC, params)


def required_bins(arities: Mapping[int, int]) -> int:
    """Return the bins a tree needs: one per code of the highest-arity feature, or ``MIN_BINS``."""
    return max([MIN_BINS, *arities.values()])


def _collect_distinct_values(
    df: DataFrame, feature_indices: list[int]
) -> dict[int, list[float]]:
    """Collect the distinct values of each given feature, in ascending order."""
    if not feature_indices:
        return {}
    exploded_df = df.select(
        "features", F.explode(F.lit(feature_indices)).alias("feature")
    )
    distinct_df = exploded_df.select("feature", F.get("features", "feature")).distinct()
    values: dict[int, list[float]] = {feature: [] for feature in feature_indices}
    for feature, value in sorted(
        distinct_df.limit(len(feature_indices) * MAX_CATEGORIES + 1).collect()
    ):
        values[feature].append(value)
        if len(values[feature]) > MAX_CATEGORIES:
            raise ValueError(
                f"Feature {feature} has over {MAX_CATEGORIES} distinct categories"
            )
    return values


def _compute_max_bins(
    arities: Mapping[int, int], categories: Mapping[int, list[float]], row_count: int
) -> int:
    """Compute ``maxBins`` from the feature arities. Spark never uses more bins than rows."""
    num_bins = max(
        [
            MIN_BINS,
            min(required_bins(arities), row_count),
            *map(len, categories.values()),
        ]
    )
    if num_bins > MAX_BINS:
        max_arity_feature = max(arities, key=arities.get)
        raise ValueError(
            f"The codes of feature {max_arity_feature} span more than {MAX_BINS} bins"
        )
    return num_bins


def _encode_feature_vector(categories: Mapping[int, Sequence[float]]) -> Column:
    """Encode features for both training and scoring: each category as its index, -1 if unseen."""
    if not categories:
        return array_to_vector("features")

    def encode_value(value: Column, known_values: Column) -> Column:
        index = F.array_position(known_values, value) - 1
        return F.when(F.size(known_values) > 0, index.cast("double")).otherwise(value)

    category_arrays = (
        double_array(categories.get(feature, ()))
        for feature in range(max(categories) + 1)
    )
    return array_to_vector(
        F.zip_with("features", F.array(*category_arrays), encode_value)
    )


def _build_feature_metadata(
    feature_count: int, categories: Mapping[int, Sequence[float]]
) -> dict:
    """Build the ML column metadata that marks categorical features as nominal."""
    attributes = {
        "nominal": [
            {"idx": index, "num_vals": len(values)}
            for index, values in categories.items()
        ],
        "numeric": [
            {"idx": index} for index in range(feature_count) if index not in categories
        ],
    }
    non_empty_attributes = {
        attr_type: entries for attr_type, entries in attributes.items() if entries
    }
    return {"ml_attr": {"num_attrs": feature_count, "attrs": non_empty_attributes}}
