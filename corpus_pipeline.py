"""Five-stage pipeline from raw documents to packed training sequences, persisting each stage.

Each stage processes the full output of the previous one. All but the last take and return the
``documents`` schema; extra columns are dropped, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.frames import conform_to_schema
from tillsight.llm.chosen_path import drop_near_duplicates, find_near_duplicates
from tillsight.llm.columns import WORD_PATTERN, document_key, words
from tillsight.llm.language_id import UNDETERMINED
from tillsight.llm.line_dedup import dedup_lines
from tillsight.llm.mixing import repeat_rows
from tillsight.llm.packing import pack_pieces
from tillsight.llm.queries import (
    MAX_SEQUENCE_LENGTH,
    mix_sources_by_word_count,
    build_training_chunks,
    with_predicted_language,
)
from tillsight.llm.tables import DOCUMENTS_SCHEMA, read_documents
from tillsight.plans.lineage import new_scratch_path
from tillsight.plans.parallelism import repartition_if_small

MIN_LANGUAGE_SCORE = 0.5


def filter_by_language_score(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose text is null, has no letters, or scores below ``MIN_LANGUAGE_SCORE``.

    The declared ``lang`` is only a training label; rows where it is null are scored like any other.
    """
    scored_df = with_predicted_language(conform_to_schema(docs, DOCUMENTS_SCHEMA))
    is_confident = (F.col("lang_pred") != UNDETERMINED) & (
        F.col("score") >= MIN_LANGUAGE_SCORE
    )
    return conform_to_schema(scored_df.filter(is_confident), DOCUMENTS_SCHEMA)


def remove_repeated_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove long lines shared by five or more documents; drop documents that lose all words."""
    cleaned_df = dedup_lines(conform_to_schema(docs, DOCUMENTS_SCHEMA))
    has_content = (F.size("dropped_lines") == 0) | F.col("text").rlike(WORD_PATTERN)
    return conform_to_schema(
        cleaned_df.filter(has_content).withColumn("n_chars", F.length("text")),
        DOCUMENTS_SCHEMA,
    )


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate at 80% five-word shingle similarity, keeping the lowest-id row of each cluster.

    Documents without words are not clustered and are kept, one row per id.
    """
    docs = conform_to_schema(docs, DOCUMENTS_SCHEMA)
    return drop_near_duplicates(
        docs, find_near_duplicates(docs, width=5, threshold=0.8)
    )


def resample_by_source_weight(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Sample each document up to three times so per-source word counts follow the source weights.

    A null source is treated as a separate source, null text counts as zero words, and duplicate
    rows are sampled together.
    """
    mixed_df = mix_sources_by_word_count(
        conform_to_schema(docs, DOCUMENTS_SCHEMA), F.size(words("text")), document_key()
    )
    return conform_to_schema(repeat_rows(mixed_df), DOCUMENTS_SCHEMA)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's token ``ids`` and its position in a sequence of at most 2,048 tokens.

    Each copy of a document is packed independently. Null or empty text yields only an end token.
    """
    return pack_pieces(
        build_training_chunks(conform_to_schema(docs, DOCUMENTS_SCHEMA)),
        MAX_SEQUENCE_LENGTH,
    )


STAGES = [
    ("language_id", filter_by_language_score),
    ("line_dedup", remove_repeated_lines),
    ("near_dedup", remove_near_duplicates),
    ("source_mix", resample_by_source_weight),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the packed chunks.

    Each stage writes a new Parquet directory named after it, which the next stage reads. These are
    created under ``output``, which defaults to a path in the application's shared scratch directory.
    """
    output = output or new_scratch_path(spark, "corpus")
    df = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        stage(spark, repartition_if_small(df), sf_dir).write.parquet(f"{output}/{name}")
        df = spark.read.parquet(f"{output}/{name}")
    return df
