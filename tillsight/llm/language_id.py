"""Language identification by sparse logistic regression on TF-IDF character n-grams.

Document frequencies are computed over all labelled documents. The classifier is fitted on a
bounded stratified sample that favours rare languages, and a held-out split of that sample is used
to calibrate the probabilities by temperature scaling (Guo et al., 2017). The sample stays on the
executors, and only the weights are collected. Prediction needs no shuffle.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import uniform, utf8_bytes, with_struct_fields
from tillsight.llm.hashing import find_equal_runs, chunk_texts
from tillsight.llm.logistic import fit_ftrl, fit_temperature, softmax

UNDETERMINED = "und"
MAX_LANGUAGES = 250

_BUCKET_BITS = 18
_NUM_BUCKETS = 2**_BUCKET_BITS
_MAX_NGRAM_LENGTH = 4
_CALIBRATE_EVERY = 5
_CHUNK_BYTES = 2**16
# The two multipliers of MurmurHash3's 32-bit finalizer.
_FIRST_FACTOR = 0x85EBCA6B
_SECOND_FACTOR = 0xC2B2AE35


@dataclass(frozen=True)
class LanguageIdentifier:
    """A fitted model. ``weights`` has one row per n-gram bucket not zeroed by the L1 penalty."""

    languages: list[str]
    idf: np.ndarray
    buckets: np.ndarray
    weights: np.ndarray
    temperature: float


def fit_language_identifier(
    labelled_docs: DataFrame,
    *,
    sample_size: int = 4_000,
    l1: float = 0.01,
    l2: float = 0.01,
) -> LanguageIdentifier:
    """Fit a classifier that predicts ``lang`` from ``text``, on at most ``sample_size`` full texts.

    Rows with a null ``lang`` or no letters are ignored, and the sample is deduplicated. With no
    valid rows, the model always predicts ``UNDETERMINED``. Raises ``ValueError`` if there are more
    than ``MAX_LANGUAGES`` languages.
    """
    valid_docs = labelled_docs.select("lang", "text").filter(
        F.col("lang").isNotNull() & _has_letter()
    )
    language_counts = valid_docs.groupBy("lang").agg(
        F.count("*"), F.approx_count_distinct("text")
    )
    count_rows = sorted(language_counts.limit(MAX_LANGUAGES + 1).collect())
    if len(count_rows) > MAX_LANGUAGES:
        raise ValueError(f"At most {MAX_LANGUAGES} languages can be learned")
    if not count_rows:
        return LanguageIdentifier(
            [], np.ones(_NUM_BUCKETS), np.zeros(0, int), np.zeros((0, 0)), 1.0
        )
    languages = [language for language, _, _ in count_rows]
    num_docs = sum(count for _, count, _ in count_rows)
    idf = (np.log((1 + num_docs) / (1 + _document_frequencies(valid_docs))) + 1).astype(
        np.float32
    )

    sample = _stratified_sample(
        valid_docs,
        {language: num_distinct for language, _, num_distinct in count_rows},
        sample_size,
    )
    weights, temperature = _fit_classifier(sample, languages, idf, l1, l2)
    nonzero_buckets = np.flatnonzero(weights.any(axis=1))
    return LanguageIdentifier(
        languages, idf, nonzero_buckets, weights[nonzero_buckets], temperature
    )


def identify_languages(docs: DataFrame, model: LanguageIdentifier) -> DataFrame:
    """Add ``lang_pred`` and its calibrated probability ``score``, using only the full ``text``.

    Text that is null or has no letters gets ``und`` and a score of 0. Ties go to the language that
    sorts first. Rows are classified independently, so duplicates get the same result and empty
    input gives empty output. Other columns are preserved unless an output column has the same name.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    @F.arrow_udf("lang_pred string, score double")
    def predict(texts: pa.Array, has_letter: pa.Array) -> pa.Array:
        languages = np.array(broadcast_model.value.languages, object)
        predictions = np.full(len(texts), UNDETERMINED, object)
        scores = np.zeros(len(texts))
        is_valid = has_letter.to_numpy(zero_copy_only=False)
        if len(languages) and is_valid.any():
            probs = np.concatenate(
                list(_predict_probabilities(texts, broadcast_model.value))
            )[is_valid]
            predictions[is_valid], scores[is_valid] = languages[
                probs.argmax(axis=1)
            ], probs.max(axis=1)
        return pa.StructArray.from_arrays([predictions, scores], ["lang_pred", "score"])

    return with_struct_fields(docs, predict(utf8_bytes("text"), _has_letter()))


def _has_letter() -> Column:
    return F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False))


def _predict_probabilities(
    texts: pa.Array, model: LanguageIdentifier
) -> Iterator[np.ndarray]:
    dense_weights = np.zeros((len(model.languages), _NUM_BUCKETS), np.float32)
    dense_weights[:, model.buckets] = model.weights.T
    for row_offsets, buckets, counts in _ngram_counts(texts):
        values = _tf_idf(buckets, counts, model.idf)
        norms = np.sqrt(np.add.reduceat(values * values, row_offsets))
        margins = [
            np.add.reduceat(values * weights[buckets], row_offsets)
            for weights in dense_weights
        ]
        yield softmax(np.array(margins, float).T / norms[:, None] / model.temperature)


def _tf_idf(buckets: np.ndarray, counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    return (1 + np.log(counts.astype(np.float32))) * idf[buckets]


def _ngram_counts(
    texts: pa.Array,
) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Yield hashed n-gram counts in small batches of sparse rows: (row offsets, buckets, counts)."""
    for chunk in chunk_texts(texts, _CHUNK_BYTES):
        for text_batch in batched(chunk.to_pylist(), 2 ** (32 - _BUCKET_BITS)):
            padded = [
                f" {text.decode(errors='replace').lower()} " for text in text_batch
            ]
            code_points = np.frombuffer("".join(padded).encode("utf-32-le"), np.uint32)
            row_prefixes = np.arange(len(padded), dtype=np.uint32) << _BUCKET_BITS
            char_rows = np.repeat(row_prefixes, [len(text) for text in padded])
            hashes = np.zeros(len(code_points) + 1, np.uint32)
            key_arrays = []
            for offset in range(min(_MAX_NGRAM_LENGTH, len(code_points))):
                hashes = (hashes[:-1] + code_points[offset:]) * _FIRST_FACTOR
                hashes ^= hashes >> 13
                packed_keys = char_rows[offset:] | (hashes * _SECOND_FACTOR) >> (
                    32 - _BUCKET_BITS
                )
                key_arrays.append(
                    packed_keys[char_rows[: len(hashes)] == char_rows[offset:]]
                )
            sorted_keys = np.sort(np.concatenate(key_arrays))
            run_starts, counts = find_equal_runs(sorted_keys)
            unique_keys = sorted_keys[run_starts]
            yield np.searchsorted(unique_keys, row_prefixes), (
                unique_keys % _NUM_BUCKETS
            ).astype(np.intp), counts


def _document_frequencies(docs: DataFrame) -> np.ndarray:
    """Return each bucket's document frequency, pre-aggregating per partition before the shuffle."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        frequencies = np.zeros(_NUM_BUCKETS, np.int64)
        for batch in batches:
            for _, buckets, _ in _ngram_counts(batch[0]):
                np.add.at(frequencies, buckets, 1)
        nonzero_buckets = np.flatnonzero(frequencies)
        yield pa.record_batch(
            {"bucket": nonzero_buckets, "documents": frequencies[nonzero_buckets]}
        )

    partial_counts = docs.select(utf8_bytes("text")).mapInArrow(
        count_partition, "bucket long, documents long"
    )
    buckets, counts = (
        partial_counts.groupBy("bucket").sum("documents").toArrow().columns
    )
    return np.bincount(buckets.to_numpy(), counts.to_numpy(), _NUM_BUCKETS)


def _stratified_sample(
    docs: DataFrame, distinct_counts: dict[str, int], sample_size: int
) -> DataFrame:
    """Sample up to ``sample_size`` distinct rows into one partition, in reproducible random order.

    Every language has the same quota; a language with fewer texts is included in full.
    """
    text_counts = F.create_map(
        *(F.lit(value) for entry in distinct_counts.items() for value in entry)
    )
    approx_rank = uniform("text") * text_counts[F.col("lang")]
    sampled = docs.filter(approx_rank <= sample_size / len(distinct_counts)).distinct()
    return sampled.orderBy(F.xxhash64("lang", "text")).limit(sample_size).coalesce(1)


def _fit_classifier(
    sample: DataFrame, languages: list[str], idf: np.ndarray, l1: float, l2: float
) -> tuple[np.ndarray, float]:
    """Fit and return the weights, indexed by bucket and language, and the temperature.

    Fitting runs on an executor because the n-gram features need far more memory than the texts.
    """

    def fit_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        training_set = []
        calibration_set = []
        label_counts = [0] * len(languages)
        for batch in batches:
            labels = map(languages.index, batch[0].to_pylist())
            for label, vector in zip(
                labels, _normalized_tf_idf_vectors(batch[1], idf), strict=True
            ):
                label_counts[label] += 1
                split = (
                    training_set
                    if label_counts[label] % _CALIBRATE_EVERY
                    else calibration_set
                )
                split.append((*vector, label))
        weights = fit_ftrl(training_set, _NUM_BUCKETS, len(languages), l1=l1, l2=l2)
        temperature = fit_temperature(weights, calibration_set)
        for label, column in enumerate(weights.T):
            yield pa.record_batch(
                {
                    "label": [label],
                    "weights": [column.tobytes()],
                    "temperature": [temperature],
                }
            )

    schema = "label long, weights binary, temperature double"
    weights, temperature = np.zeros((_NUM_BUCKETS, len(languages)), np.float32), 1.0
    for row in (
        sample.select("lang", utf8_bytes("text"))
        .mapInArrow(fit_partition, schema)
        .collect()
    ):
        weights[:, row.label], temperature = (
            np.frombuffer(row.weights, np.float32),
            row.temperature,
        )
    return weights, temperature


def _normalized_tf_idf_vectors(
    texts: pa.Array, idf: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each text's buckets and their L2-normalized TF-IDF values."""
    for row_offsets, *columns in _ngram_counts(texts):
        split_columns = (np.split(column, row_offsets[1:]) for column in columns)
        for buckets, counts in zip(*split_columns, strict=True):
            values = _tf_idf(buckets, counts, idf)
            yield buckets.astype(np.int32), values / np.linalg.norm(values)
