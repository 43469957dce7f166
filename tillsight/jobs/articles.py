"""Article tokenization, term frequency and TF-IDF jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.parsing import split_lines
from tillsight.operators import term_weights
from tillsight.operators.ranking import with_row_index
from tillsight.operators.segmentation import Segmenter, explode_tokens
from tillsight.plans.lineage import materialize
from tillsight.plans.parallelism import repartition_if_small
from tillsight.sources.outputs import JobRun
from tillsight.sources.tables import read_table
from tillsight.sources.text import read_lines

__all__ = [
    "article_index",
    "article_term_frequencies",
    "article_tokens",
    "hashed_tf_idf",
    "noun_dictionary",
    "noun_tf_idf",
    "term_idf",
    "word_count",
]


class Corpus:
    """A text corpus of articles with a non-null body, or of a file with one document per line."""

    def __init__(
        self, spark: SparkSession, data_dir: str, documents_file: str | None = None
    ):
        if documents_file:
            lines = read_lines(spark, documents_file, "doc_id")
            self.documents = materialize(lines.withColumnRenamed("line", "body"))
        else:
            self.documents = read_table(spark, data_dir, "articles").filter(
                F.isnotnull("body")
            )
        self.segmenter = read_segmenter(spark, data_dir)

    def tokenized(self) -> DataFrame:
        """Return ``doc_id`` and the ``tokens`` array for each document."""
        return self.segmenter.with_tokens(repartition_if_small(self.documents), "body")

    def frequencies(self) -> DataFrame:
        """Return term frequencies as ``doc_id``, ``term`` and ``tf``."""
        return term_weights.compute_term_frequencies(self.tokenized())

    def noun_frequencies(self) -> DataFrame:
        """Return ``doc_id``, ``term`` and ``tf`` for nouns only."""
        return self.segmenter.keep_tagged(self.frequencies())

    def nouns(self) -> DataFrame:
        """Return ``doc_id``, ``token_no`` and ``term`` for each noun occurrence."""
        return self.segmenter.keep_tagged(explode_tokens(self.tokenized()))


def read_segmenter(spark: SparkSession, data_dir: str) -> Segmenter:
    """Build a segmenter from the ``lexicon`` table."""
    return Segmenter(read_table(spark, data_dir, "lexicon"))


def word_count(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    text_path: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Count space-delimited words in the ``documents`` table, or in a text file or directory."""
    if text_path:
        lines = read_lines(spark, text_path)
    else:
        texts = repartition_if_small(
            read_table(spark, data_dir, "documents").select("text")
        )
        lines = texts.select(F.explode(split_lines(F.col("text"))).alias("line"))
    with JobRun(spark, "word_count", output) as run:
        counts = run.write_table("word_counts", term_weights.count_words(lines))
        run.report(distinct_words=counts.count())
    return counts


def article_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each article a zero-based index, ordered by ``doc_id``."""
    doc_ids = read_table(spark, data_dir, "articles").select("doc_id")
    return with_row_index(doc_ids, ["doc_id"], "doc_index")


def article_tokens(
    spark: SparkSession, data_dir: str, *, documents_file: str | None = None
) -> DataFrame:
    """Tokenize each article and return every token with its position and part-of-speech tag."""
    corpus = Corpus(spark, data_dir, documents_file)
    return corpus.segmenter.with_tags(explode_tokens(corpus.tokenized()))


def article_term_frequencies(
    spark: SparkSession,
    data_dir: str,
    *,
    documents_file: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write each article's ``tokens`` and term frequencies."""
    with JobRun(spark, "article_term_frequencies", output) as run:
        tokenized = run.write_table(
            "tokens", Corpus(spark, data_dir, documents_file).tokenized()
        )
        return run.write_table(
            "term_frequencies", term_weights.compute_term_frequencies(tokenized)
        )


def noun_dictionary(
    spark: SparkSession,
    data_dir: str,
    *,
    documents_file: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Write an indexed vocabulary of all nouns in the corpus."""
    corpus = Corpus(spark, data_dir, documents_file)
    nouns = corpus.segmenter.keep_tagged(
        term_weights.compute_term_statistics(corpus.tokenized())
    )
    with JobRun(spark, "noun_dictionary", output) as run:
        vocabulary = term_weights.with_term_index(nouns)
        return run.write_table(
            "nouns", vocabulary.select("term", "term_index", "occurrences")
        )


def term_idf(
    spark: SparkSession,
    data_dir: str,
    *,
    documents_file: str | None = None,
    min_df: int = 2,
) -> DataFrame:
    """Compute each term's IDF, using 0 for terms with a document frequency below ``min_df``."""
    corpus = Corpus(spark, data_dir, documents_file)
    idf = term_weights.idf(
        term_weights.document_count_subquery(corpus.documents), F.col("df"), min_df
    )
    return term_weights.compute_term_statistics(corpus.tokenized()).select(
        "term", "df", idf.alias("idf")
    )


def noun_tf_idf(
    spark: SparkSession, data_dir: str, *, documents_file: str | None = None
) -> DataFrame:
    """Compute TF-IDF weights for the nouns in each article."""
    corpus = Corpus(spark, data_dir, documents_file)
    return term_weights.with_tf_idf(
        corpus.noun_frequencies(),
        term_weights.document_count_subquery(corpus.documents),
    )


def hashed_tf_idf(
    spark: SparkSession,
    data_dir: str,
    *,
    documents_file: str | None = None,
    buckets: int = term_weights.NUM_HASH_BUCKETS,
    output: str | None = None,
) -> DataFrame:
    """Compute TF-IDF with feature hashing and map the bucket weights back to their terms.

    Writes one sparse vector per article to ``vectors`` and the bucket-to-term mapping to
    ``bucket_terms``.
    """
    corpus = Corpus(spark, data_dir, documents_file)
    document_count = F.lit(corpus.documents.count())
    with JobRun(spark, "hashed_tf_idf", output) as run:
        weights = term_weights.hashed_tf_idf(
            corpus.frequencies(), document_count, buckets
        )
        # Include every doc_id so that articles with no tokens still get an empty vector.
        entries = weights.unionByName(
            corpus.documents.select("doc_id"), allowMissingColumns=True
        )
        run.write_table(
            "vectors", term_weights.build_document_vectors(entries, "bucket", buckets)
        )
        run.write_table("bucket_terms", weights.select("bucket", "term").distinct())
    return weights
