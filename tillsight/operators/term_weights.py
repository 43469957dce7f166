"""Word counts, term frequencies and TF-IDF.

Weights are stored as rows keyed by term rather than as vectors, so the vocabulary is never
collected to the driver and has no size limit.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.functions.parsing import split_fields
from tillsight.functions.sampling import hash_bucket
from tillsight.functions.vectors import sparse_vector
from tillsight.operators.ranking import with_row_index
from tillsight.operators.segmentation import Segmenter
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize

NUM_HASH_BUCKETS = 2**20


def count_words(lines: DataFrame) -> DataFrame:
    """Count the words in the ``line`` column, splitting on single spaces without normalization."""
    words = lines.select(F.explode(split_fields(F.col("line"), " ")).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def compute_term_frequencies(tokenized: DataFrame) -> DataFrame:
    """Return one row per distinct ``term`` in each row's ``tokens``, with its count ``tf``.

    Counts are run lengths in the sorted token array, so no shuffle is needed.
    """
    passthrough_cols = [name for name in tokenized.columns if name != "tokens"]

    def is_run_end(index: Column) -> Column:
        return ~F.get("tokens", index).eqNullSafe(F.get("tokens", index + 1))

    previous_end = F.coalesce(F.get("run_ends", F.col("run") - 1), F.lit(-1))
    return (
        tokenized.withColumn("tokens", F.sort_array("tokens"))
        .withColumn(
            "run_ends", F.filter(F.sequence(F.lit(0), F.size("tokens")), is_run_end)
        )
        .select("*", F.posexplode_outer("run_ends").alias("run", "end"))
        .filter(F.col("end").isNotNull())
        .select(
            *passthrough_cols,
            F.get("tokens", "end").alias("term"),
            (F.col("end") - previous_end).cast("bigint").alias("tf"),
        )
    )


def document_count_subquery(documents: DataFrame) -> Column:
    """Return the document count as a scalar subquery, evaluated with the enclosing query."""
    return documents.agg(F.count("*")).scalar()


def idf(document_count: Column, doc_freq: Column, min_df: int = 0) -> Column:
    """Return the smoothed IDF, ``ln((N + 1) / (doc_freq + 1))``, or 0 if ``doc_freq < min_df``."""
    return F.when(
        doc_freq >= min_df, F.log((document_count + 1) / (doc_freq + 1))
    ).otherwise(0.0)


def compute_term_statistics(tokenized: DataFrame) -> DataFrame:
    """Compute total ``occurrences`` and document frequency ``df`` per ``term`` in ``tokens``."""
    # Append each row's distinct tokens to its tokens, so one aggregation yields both counts.
    exploded = F.posexplode(F.concat("tokens", F.array_distinct("tokens"))).alias(
        "position", "term"
    )
    is_occurrence = F.col("position") < F.col("token_count")
    return (
        tokenized.select(F.size("tokens").alias("token_count"), exploded)
        .groupBy("term")
        .agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("df"),
        )
    )


def compute_document_frequencies(term_frequencies: DataFrame) -> DataFrame:
    """Compute each ``term``'s document frequency ``df``, given one row per document and term."""
    return term_frequencies.groupBy("term").agg(F.count("*").alias("df"))


def with_term_index(terms: DataFrame) -> DataFrame:
    """Add a 0-based ``term_index`` to distinct terms, in code point order."""
    return with_row_index(terms, ["term"], "term_index")


def with_tf_idf(term_frequencies: DataFrame, document_count: Column) -> DataFrame:
    """Add the unnormalized ``tf * idf`` as ``weight``, given one row per document and term."""
    term_frequencies = materialize(term_frequencies)
    idf_by_term = compute_document_frequencies(term_frequencies).select(
        "term", idf(document_count, F.col("df")).alias("idf")
    )
    weight = (F.col("tf") * F.col("idf")).alias("weight")
    return lookup_join(term_frequencies, idf_by_term, ["term"]).select(
        *term_frequencies.columns, weight
    )


def hashed_tf_idf(
    term_frequencies: DataFrame, document_count: Column, buckets: int = NUM_HASH_BUCKETS
) -> DataFrame:
    """Compute TF-IDF with feature hashing, adding ``bucket``, ``bucket_tf`` and ``weight``.

    Terms that collide in a bucket within one ``doc_id`` are counted together and share a weight.
    """
    bucket_window = Window.partitionBy("doc_id", "bucket")
    hashed_terms = materialize(
        term_frequencies.withColumn(
            "bucket", hash_bucket("term", parts=buckets)
        ).withColumns(
            {
                "bucket_tf": F.sum("tf").over(bucket_window),
                "leads_bucket": F.col("term") == F.min("term").over(bucket_window),
            }
        )
    )
    idf_by_bucket = (
        hashed_terms.groupBy("bucket")
        .agg(F.count_if("leads_bucket").alias("df"))
        .select("bucket", idf(document_count, F.col("df")).alias("idf"))
    )
    weight = (F.col("bucket_tf") * F.col("idf")).alias("weight")
    return lookup_join(hashed_terms, idf_by_bucket, ["bucket"]).select(
        *term_frequencies.columns, "bucket", "bucket_tf", weight
    )


def build_document_vectors(weights: DataFrame, index_col: str, size: int) -> DataFrame:
    """Assemble each ``doc_id``'s non-zero weights into a sparse ``features`` vector."""
    entry = F.when(
        F.col("weight") != 0, F.struct(F.col(index_col).alias("index"), "weight")
    )
    entries_by_doc = weights.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(entry)).alias("entries")
    )
    vector = sparse_vector(size, F.col("entries.index"), F.col("entries.weight"))
    return entries_by_doc.select("doc_id", vector.alias("features"))


def compute_term_frequency_histogram(
    documents: DataFrame, text_col: str, segmenter: Segmenter
) -> DataFrame:
    """Count the ``documents`` in which each ``term`` occurs exactly ``tf`` times.

    Intended for short, heavily duplicated texts such as item names: each distinct text is
    tokenized only once.
    """
    text_counts = documents.groupBy(text_col).agg(F.count("*").alias("copies"))
    term_frequencies = compute_term_frequencies(
        segmenter.with_tokens(text_counts, text_col)
    )
    return term_frequencies.groupBy("term", "tf").agg(
        F.sum("copies").alias("documents")
    )


def compute_distinct_term_weights(
    corpus: DataFrame, text_col: str, segmenter: Segmenter
) -> DataFrame:
    """Return the distinct ``(term, tf, weight)`` rows with non-zero weight, ignoring null texts."""
    documents = corpus.filter(F.col(text_col).isNotNull())
    # Each term has one row per distinct tf, so the window partitions stay small.
    doc_freq = F.sum("documents").over(Window.partitionBy("term"))
    weight = F.col("tf") * idf(document_count_subquery(documents), F.col("df"))
    return (
        compute_term_frequency_histogram(documents, text_col, segmenter)
        .withColumn("df", doc_freq)
        .select("term", "tf", weight.alias("weight"))
        .filter(F.col("weight") != 0)
    )
