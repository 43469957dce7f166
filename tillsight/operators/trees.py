"""Inspect the splits and leaves of fitted random forests and gradient-boosted trees."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import from_rows
from tillsight.functions.vectors import double_array
from tillsight.operators.supervised import Scorer
from tillsight.plans.lineage import new_scratch_path

NODE_SCHEMA = """
    tree_no int, node_id int, depth int, feature string, threshold double,
    left_categories array<double>, left_id int, right_id int, prediction double"""

_NODE_DEPTHS_SQL = """
    WITH RECURSIVE levels (tree_no, node, depth) AS (
        SELECT treeID, nodeData, 0 FROM {stored} WHERE nodeData.id = 0
        UNION ALL
        SELECT child.treeID, child.nodeData, parent.depth + 1
        FROM (
            SELECT tree_no, depth, explode(array(node.leftChild, node.rightChild)) AS child_id
            FROM levels
        ) parent
        JOIN {stored} child ON child.treeID = parent.tree_no AND child.nodeData.id = parent.child_id
    )
    SELECT tree_no, depth, node.* FROM levels
"""


def describe_trees(scorer: Scorer) -> str:
    """Return the trees as human-readable, indented if-else text."""
    return (
        scorer.model.toDebugString
        if scorer.model
        else "No trees: there were no training rows\n"
    )


def extract_tree_nodes(
    spark: SparkSession, scorer: Scorer, feature_names: Sequence[str]
) -> DataFrame:
    """Return one row per tree node by saving the model and reading back its node data.

    An internal node routes values at or below its ``threshold``, or in its ``left_categories``, to
    ``left_id`` and all others to ``right_id``. Only leaf nodes have a ``prediction``.
    """
    if scorer.model is None:
        return from_rows(spark, [], NODE_SCHEMA)
    model_path = new_scratch_path(spark, "trees")
    scorer.model.save(model_path)
    nodes_df = spark.sql(
        _NODE_DEPTHS_SQL, stored=spark.read.parquet(f"{model_path}/data")
    )

    is_internal = F.col("leftChild") >= 0
    is_categorical = F.col("split.numCategories") >= 0
    split_values = F.col("split.leftCategoriesOrThreshold")
    feature_categories = F.array(
        *(double_array(scorer.categories.get(i, ())) for i in range(len(feature_names)))
    )
    left_categories = F.transform(
        F.sort_array(split_values),
        lambda index: feature_categories[F.col("split.featureIndex")][
            index.cast("int")
        ],
    )
    return nodes_df.select(
        "tree_no",
        F.col("id").alias("node_id"),
        "depth",
        F.get(F.lit(list(feature_names)), "split.featureIndex").alias("feature"),
        F.when(is_internal & ~is_categorical, split_values[0]).alias("threshold"),
        F.when(is_internal & is_categorical, left_categories).alias("left_categories"),
        F.when(is_internal, F.col("leftChild")).alias("left_id"),
        F.when(is_internal, F.col("rightChild")).alias("right_id"),
        F.when(~is_internal, F.col("prediction")).alias("prediction"),
    )
