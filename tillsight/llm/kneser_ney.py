"""An unpruned, interpolated modified Kneser-Ney language model (Chen and Goodman, 1998).

A text is tokenized into ASCII-lowercased words followed by an end token. Counting takes one
shuffle for the vocabulary and one per order, from highest to lowest: each distinct n-gram
increments the continuation count of its suffix and adds its count to the context statistics of its
prefix. Each order is stored as sorted hash arrays. Scoring memory-maps them, so it needs no
shuffle, and all workers on a machine share one copy in the page cache.

The model is about as large as its training text, and every worker reads it with random access.
If the corpus far exceeds one machine's memory, train on a reference corpus and score the rest.
"""

import math
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.llm.columns import utf8_bytes, with_struct_fields
from tillsight.llm.gram_counts import BLOCK_SCHEMA, NgramCounts
from tillsight.llm.hash_arrays import ShardedHashTable
from tillsight.llm.hashing import hash_rows, downcast_unsigned, chunk_texts, word_hashes
from tillsight.plans.lineage import new_scratch_path

type Batches = Iterator[pa.RecordBatch]
type Reader = Callable[[np.ndarray], np.ndarray]

FALLBACK_DISCOUNTS = (0.5, 1.0, 1.5)

_END_TOKEN_HASH = 0
# ID 0 is reserved: vocabulary lookups return it for out-of-vocabulary words.
_START_ID, _FIRST_WORD_ID = 1, 2
# The n-gram's count, then its context statistics: the total count of its continuations and the
# number of continuations with a count of 1, 2 and 3+.
_NUM_COLUMNS = 5
_TEXT_BYTES_PER_VOCABULARY_SHARD = 2**25
_COUNT_CHUNK_BYTES = 2**24
_SCORE_CHUNK_BYTES = 2**21


@dataclass(frozen=True)
class KneserNeyModel:
    """A fitted model.

    Lists have one entry per order, starting at 1. ``root`` holds the empty context's statistics.
    """

    vocabulary: ShardedHashTable
    tokens: int
    distinct_tokens: int
    tables: list[ShardedHashTable]
    discounts: list[tuple[float, float, float]]
    root: tuple[int, int, int, int]


def fit_kneser_ney(
    docs: DataFrame, *, order: int = 3, tokens_per_shard: int = 2_000_000
) -> KneserNeyModel:
    """Fit a model on the ``text`` column, writing its n-gram tables to shared scratch storage.

    Null text is treated as empty and yields only an end token. Duplicate rows are all counted.
    Empty input produces a model that assigns probability 1 to everything.
    """
    if order < 1:
        raise ValueError("The order must be at least 1")
    spark = docs.sparkSession
    texts = docs.select(utf8_bytes("text").alias("text"))
    vocabulary = _count_vocabulary(texts)
    num_tokens, vocabulary_size, *_ = _collect_count_statistics(spark, [vocabulary])[0]

    shards = max(1, math.ceil(num_tokens / tokens_per_shard))
    tables = [
        ShardedHashTable(new_scratch_path(spark, "grams"), shards, _NUM_COLUMNS)
        for _ in range(order)
    ]
    blocks = texts.mapInArrow(
        partial(_count_highest_order_ngrams, vocabulary, order, shards), BLOCK_SCHEMA
    )
    for length in range(order, 0, -1):
        blocks = _reduce_by_shard(
            blocks, shards, partial(_write_ngram_shard, tables[length - 1], length)
        )
    blocks.count()

    count_stats = _collect_count_statistics(spark, tables)
    total, num_unigrams, singletons, doubletons, *_ = count_stats[0]
    root = (total, singletons, doubletons, num_unigrams - singletons - doubletons)
    discounts = [estimate_discounts(stats[2:]) for stats in count_stats]
    return KneserNeyModel(
        vocabulary, num_tokens, vocabulary_size, tables, discounts, root
    )


def score_texts(docs: DataFrame, model: KneserNeyModel) -> DataFrame:
    """Add ``score`` (log10 probability), ``perplexity`` and ``n_tokens`` for each full ``text``.

    ``n_known`` counts in-vocabulary tokens; all others share one unknown-token entry in the uniform
    distribution that the unigrams are interpolated with. ``base_score`` is the score under a
    unigram model with add-one smoothing. Null text is treated as empty and has one token.

    Rows are scored independently, so duplicates get the same result and empty input gives empty
    output. Other columns are preserved unless an output column has the same name.
    """
    field_names = ["n_tokens", "n_known", "base_score", "score"]

    @F.arrow_udf("n_tokens long, n_known long, base_score double, score double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        readers = [table.reader() for table in (model.vocabulary, *model.tables)]
        for texts in batches:
            chunk_scores = [
                _score_chunk(chunk, model, *readers)
                for chunk in chunk_texts(texts, _SCORE_CHUNK_BYTES)
            ]
            columns = [
                np.concatenate(column) for column in zip(*chunk_scores, strict=True)
            ]
            yield pa.StructArray.from_arrays(columns, field_names)

    scored = with_struct_fields(docs, score(utf8_bytes("text")))
    return scored.withColumn(
        "perplexity", F.pow(10.0, -F.col("score") / F.col("n_tokens"))
    )


def estimate_discounts(count_of_counts: Sequence[int]) -> tuple[float, float, float]:
    """Estimate the discounts for counts 1, 2 and 3+ from the number of n-grams with counts 1 to 4."""
    if not all(count_of_counts):
        return FALLBACK_DISCOUNTS
    scale = count_of_counts[0] / (count_of_counts[0] + 2 * count_of_counts[1])
    discounts = tuple(
        k - (k + 1) * scale * count_of_counts[k] / count_of_counts[k - 1]
        for k in (1, 2, 3)
    )
    return discounts if min(discounts) > 0 else FALLBACK_DISCOUNTS


def _reduce_by_shard(
    blocks: DataFrame, shards: int, reducer: Callable[[Batches], Batches]
) -> DataFrame:
    """Run ``reducer`` on every shard, including empty ones, with partition ID equal to shard ID."""
    all_shards = blocks.sparkSession.range(shards).select(
        F.col("id").cast("int").alias("shard")
    )
    padded_blocks = blocks.unionByName(all_shards, allowMissingColumns=True)
    return padded_blocks.repartitionById(shards, "shard").mapInArrow(
        reducer, BLOCK_SCHEMA
    )


def _count_vocabulary(texts: DataFrame) -> ShardedHashTable:
    """Build a table of token counts and IDs. Frequent tokens get small IDs, which compress well."""
    total_bytes = texts.agg(F.sum(F.length("text"))).first()[0] or 1
    shards = math.ceil(total_bytes / _TEXT_BYTES_PER_VOCABULARY_SHARD)
    table = ShardedHashTable(
        new_scratch_path(texts.sparkSession, "words"), shards, 2, exact=True
    )

    def count_tokens(batches: Batches) -> Batches:
        for chunk in (
            chunk
            for batch in batches
            for chunk in chunk_texts(batch["text"], _COUNT_CHUNK_BYTES)
        ):
            yield NgramCounts.of_occurrences([_hash_tokens(chunk)[0]]).blocks(shards)

    def write_shard(batches: Batches) -> Batches:
        shard_id = TaskContext.get().partitionId()
        tokens = NgramCounts.of_blocks(batches, 1, 1)
        (counts,) = tokens.counts
        ids = np.empty(len(counts), np.uint64)
        by_count_desc = np.argsort(counts, kind="stable")[::-1]
        ids[by_count_desc] = np.arange(len(counts)) * shards + shard_id + _FIRST_WORD_ID
        table.write(shard_id, hash_rows(tokens.words), [counts, ids])
        return iter(())

    _reduce_by_shard(
        texts.mapInArrow(count_tokens, BLOCK_SCHEMA), shards, write_shard
    ).count()
    return table


def _count_highest_order_ngrams(
    vocabulary: ShardedHashTable, order: int, shards: int, batches: Batches
) -> Batches:
    lookup = vocabulary.reader()
    for chunk in (
        chunk
        for batch in batches
        for chunk in chunk_texts(batch["text"], _COUNT_CHUNK_BYTES)
    ):
        hashes, lengths = _hash_tokens(chunk)
        ids, positions = _pad_with_start_tokens(
            lookup(hash_rows([hashes]))[1], lengths, order
        )
        ngrams = NgramCounts.of_occurrences(
            [ids[positions - lag] for lag in reversed(range(order))]
        )
        yield ngrams.padded(0, _NUM_COLUMNS - 1).blocks(shards)


def _write_ngram_shard(
    table: ShardedHashTable, length: int, batches: Batches
) -> Batches:
    """Write one shard of n-grams, and yield continuation and context counts for the order below."""
    ngrams = NgramCounts.of_blocks(batches, length, _NUM_COLUMNS)
    table.write(TaskContext.get().partitionId(), hash_rows(ngrams.words), ngrams.counts)
    if length > 1:
        count = ngrams.counts[0]
        suffixes = NgramCounts.of_occurrences(
            [column[count > 0] for column in ngrams.words[1:]]
        )
        yield suffixes.padded(0, _NUM_COLUMNS - 1).blocks(table.shards)
        contexts = NgramCounts(
            ngrams.words[:-1], [count, count == 1, count == 2, count > 2]
        )
        yield contexts.summed().padded(1, 0).blocks(table.shards)


def _collect_count_statistics(
    spark: SparkSession, tables: list[ShardedHashTable]
) -> list[tuple[int, ...]]:
    """Return each table's total count and its number of entries with counts > 0, 1, 2, 3 and 4."""
    count, entries = F.col("count"), F.col("entries")
    conditions = [count > 0, *(count == value for value in (1, 2, 3, 4))]
    aggregates = [
        F.sum(count * entries),
        *(F.sum(F.when(condition, entries)) for condition in conditions),
    ]
    count_stats = []
    for table in tables:
        table.distribute(spark)
        row = table.histogram(spark).agg(*aggregates).first()
        count_stats.append(tuple(value or 0 for value in row))
    return count_stats


def _hash_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    hashes, word_counts = word_hashes(texts)
    return np.insert(hashes, np.cumsum(word_counts), _END_TOKEN_HASH), word_counts + 1


def _pad_with_start_tokens(
    ids: np.ndarray, lengths: np.ndarray, order: int
) -> tuple[np.ndarray, np.ndarray]:
    """Prepend ``order - 1`` start tokens to each text; return the padded IDs and token positions."""
    positions = np.arange(len(ids)) + np.repeat(
        np.arange(1, len(lengths) + 1) * (order - 1), lengths
    )
    ids = downcast_unsigned(ids)
    padded = np.full(positions[-1] + 1, _START_ID, ids.dtype)
    padded[positions] = ids
    return padded, positions


def _score_chunk(
    texts: pa.Array, model: KneserNeyModel, vocabulary: Reader, *ngram_readers: Reader
) -> tuple[np.ndarray, ...]:
    hashes, lengths = _hash_tokens(texts)
    token_counts, token_ids = vocabulary(hash_rows([hashes]))
    ids, positions = _pad_with_start_tokens(token_ids, lengths, len(ngram_readers))

    probs = np.full(len(positions), 1 / (model.distinct_tokens + 1))
    context_stats = np.array(model.root, float)[:, None]
    for length, (lookup, discounts) in enumerate(
        zip(ngram_readers, model.discounts, strict=True), start=1
    ):
        ngram_stats = lookup(
            hash_rows(np.roll(ids, lag) for lag in reversed(range(length)))
        )
        count = ngram_stats[0, positions]
        discounted_count = (
            count - np.array([0, *discounts])[np.minimum(count, 3).astype(np.intp)]
        )
        backoff_mass = np.array(discounts) @ context_stats[1:]
        np.divide(
            discounted_count + backoff_mass * probs,
            context_stats[0],
            out=probs,
            where=context_stats[0] > 0,
        )
        context_stats = ngram_stats[1:, positions - 1]

    add_one_probs = (token_counts + 1) / (model.tokens + model.distinct_tokens + 1)
    token_metrics = (
        (token_counts > 0).astype(np.int64),
        np.log10(add_one_probs),
        np.log10(probs),
    )
    return lengths, *(
        np.add.reduceat(values, np.cumsum(lengths) - lengths)
        for values in token_metrics
    )
