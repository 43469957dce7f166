"""Queries that run each corpus operator on its full table with production settings.

The results are audit tables: one narrow row per input, with digests in place of long outputs.
"""

from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.chosen_path import find_near_duplicates
from tillsight.llm.columns import document_key, utf8_bytes, words
from tillsight.llm.embedding_dedup import link_embeddings
from tillsight.llm.kneser_ney import fit_kneser_ney, score_texts
from tillsight.llm.language_id import fit_language_identifier, identify_languages
from tillsight.llm.line_dedup import dedup_lines
from tillsight.llm.mixing import Source, mix_sources
from tillsight.llm.packing import pack_pieces
from tillsight.llm.quality import score_document_quality
from tillsight.llm.sharding import assign_shards, with_shard_positions
from tillsight.llm.style_tree import extract_main_text
from tillsight.llm.tables import read_documents, read_embeddings, read_pages
from tillsight.llm.tokens import tokenize_and_chunk, resolve_tokenizer_path
from tillsight.plans.lineage import materialize
from tillsight.plans.parallelism import repartition_if_small

NUM_SHARDS = 8
MAX_SEQUENCE_LENGTH = 2048
VOCABULARY_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 0
LANGUAGE_FOLDS = 4
HELD_OUT_FOLD = 2


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document a slot in one of eight byte-balanced shards, co-locating duplicates."""
    manifest_df = read_documents(spark, data_dir).select(
        "doc_id",
        (F.length(utf8_bytes("text")).cast("long") + 1).alias("size"),
        F.crc32(utf8_bytes("text")).alias("text_crc32"),
        F.unhex(F.md5("text")).alias("digest"),
    )
    sharded_df = assign_shards(
        materialize(manifest_df), NUM_SHARDS, size=F.col("size"), group=F.col("digest")
    )
    return with_shard_positions(sharded_df, F.struct("digest", "doc_id")).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("bytes").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each vector's link count and connected component at cosine similarity >= 0.95."""
    return link_embeddings(read_embeddings(spark, data_dir), threshold=0.95)


def repeated_line_removal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate long lines that occur in five or more documents and summarise each document."""
    return dedup_lines(repartition_if_small(read_documents(spark, data_dir))).select(
        "doc_id",
        "n_lines",
        F.size("dropped_lines").cast("long").alias("n_dropped"),
        F.sha2(utf8_bytes("text"), 256).alias("kept_sha256"),
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a trigram model trained on six sevenths of the corpus."""
    docs_df = repartition_if_small(read_documents(spark, data_dir)).withColumn(
        "held_out", is_held_out(folds=7)
    )
    model = fit_kneser_ney(docs_df.filter(~F.col("held_out")))
    return score_texts(docs_df, model).select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score and filter result from the weighted rule votes."""
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    scores_df = score_document_quality(read_documents(spark, data_dir))
    return scores_df.select("doc_id", *metric_cols, "base_failed", "kept", "quality")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words each document contributes to a mix the size of the corpus."""
    word_counts_df = read_documents(spark, data_dir).select(
        "doc_id",
        "source",
        F.size(words("text")).cast("long").alias("size"),
        document_key().alias("key"),
    )
    mixed_df = mix_sources_by_word_count(
        materialize(word_counts_df), F.col("size"), F.col("key")
    )
    sampled_words = (F.col("copies") * F.col("size")).alias("taken")
    return mixed_df.select(
        "doc_id", "size", "source_size", "target", sampled_words, "source", "copies"
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document chunk's position in packed sequences of at most 2,048 tokens."""
    chunks_df = build_training_chunks(
        repartition_if_small(read_documents(spark, data_dir))
    )
    return pack_pieces(chunks_df.drop("ids"), MAX_SEQUENCE_LENGTH)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a model trained on three quarters of the corpus."""
    predictions_df = with_predicted_language(
        repartition_if_small(read_documents(spark, data_dir))
    )
    held_out = is_held_out(LANGUAGE_FOLDS).alias("held_out")
    return predictions_df.select("doc_id", held_out, "lang_pred", "score")


def document_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at Jaccard similarity >= 0.85 on three-word shingles."""
    docs_df = repartition_if_small(read_documents(spark, data_dir))
    return find_near_duplicates(docs_df, width=3, threshold=0.85).drop("key")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, removing site boilerplate."""
    return extract_main_text(repartition_if_small(read_pages(spark, data_dir)))


def is_held_out(folds: int) -> Column:
    """Flag one in ``folds`` documents, using CRC32 so that other systems can reproduce the split."""
    return (F.crc32(F.col("doc_id").cast("string")) % folds).eqNullSafe(HELD_OUT_FOLD)


def with_predicted_language(docs_df: DataFrame) -> DataFrame:
    """Train on the documents that are not held out, then predict the language of all documents."""
    model = fit_language_identifier(docs_df.filter(~is_held_out(LANGUAGE_FOLDS)))
    return identify_languages(docs_df, model)


def mix_sources_by_word_count(
    docs_df: DataFrame, size: Column, identity: Column
) -> DataFrame:
    """Mix sources with cyclic weights 1, 2, 3, 1, ..., slightly favouring longer documents."""

    def assign_weights(sources: list[Source]) -> dict[Source, int]:
        return dict(zip(sources, cycle((1, 2, 3))))

    return mix_sources(
        docs_df,
        assign_weights,
        size=size,
        identity=identity,
        preference=F.log2(size + 2),
    )


def build_training_chunks(docs_df: DataFrame) -> DataFrame:
    """Tokenize documents into chunks that fit a sequence, each with a checksum of its token ids."""
    tokenizer_path = resolve_tokenizer_path(VOCABULARY_FILE)
    chunks_df = tokenize_and_chunk(
        docs_df,
        tokenizer_path,
        capacity=MAX_SEQUENCE_LENGTH,
        end_id=EOS_TOKEN_ID,
        by_word=True,
    )
    return chunks_df.withColumn("ids_crc32", F.crc32("ids"))
