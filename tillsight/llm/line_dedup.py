"""Incremental line deduplication across documents, backed by sorted runs of line hashes.

Texts are split on ``\\n``. Each line is normalized by stripping leading and trailing ASCII
whitespace and lowercasing A-Z. A long line that occurs in enough documents is removed from all of
them except its ``keeper``: the document with the largest ID in the first batch that contained it.
Only 128-bit hashes and line numbers are shuffled, never the lines themselves.
"""

from hashlib import blake2b

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillsight.llm.columns import (
    join_lookup_columns,
    document_key,
    bind_once,
    utf8_bytes,
)
from tillsight.llm.line_runs import LineHashIndex
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize, new_scratch_path

MIN_LENGTH = 40
MIN_DOCUMENTS = 5


def dedup_lines(
    docs: DataFrame,
    *,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
    batches: int = 4,
    runs: LineHashIndex | None = None,
) -> DataFrame:
    """Deduplicate lines that occur in at least ``min_documents`` documents.

    Only lines with at least ``min_length`` code points after normalization are considered.
    ``text`` is replaced with the remaining lines, ``n_lines`` is the original line count, and
    ``dropped_lines`` lists the zero-based numbers of the removed lines.

    The corpus is indexed in ``batches`` ranges of ``doc_id``, highest first, before any line is
    removed. The document with the largest ID therefore keeps a line, regardless of the number of
    batches. Pass ``runs`` to retain the index for ``dedup_new_batch``.

    Null or empty text counts as one empty line and is left unchanged. Null IDs sort lowest. Rows
    with the same ID and text count as one document and get the same result; different texts with
    the same ID are separate documents. Empty input gives empty output. Other columns are preserved
    unless an output column has the same name.
    """
    spark = docs.sparkSession
    runs = runs or LineHashIndex(spark, new_scratch_path(spark, "line-runs"))
    hashed_docs = _hash_long_lines(docs, min_length)
    quantiles = [batch / batches for batch in range(1, batches)]
    boundaries = (
        hashed_docs.select("key.doc_id").approxQuantile("doc_id", quantiles, 0.01)
        if quantiles
        else []
    )
    above_boundary_flags = (
        F.when(F.col("key.doc_id") > boundary, 1).otherwise(0)
        for boundary in boundaries
    )
    id_range = sum(above_boundary_flags, F.lit(0))
    for range_index in reversed(range(len(boundaries) + 1)):
        runs.add(_explode_line_hashes(hashed_docs.filter(id_range == range_index)))
    return _drop_lines(docs, hashed_docs, runs, min_documents)


def dedup_new_batch(
    docs: DataFrame,
    runs: LineHashIndex,
    *,
    min_length: int = MIN_LENGTH,
    min_documents: int = MIN_DOCUMENTS,
) -> DataFrame:
    """Add a batch to ``runs`` and deduplicate it like ``dedup_lines``, counting earlier batches."""
    return dedup_lines(
        docs, min_length=min_length, min_documents=min_documents, batches=1, runs=runs
    )


def _typed_document_key() -> Column:
    return document_key().cast("struct<doc_id: long, text_hash: long>")


def _hash_long_lines(docs: DataFrame, min_length: int) -> DataFrame:
    """Return, per document, the hash and line numbers of each distinct normalized long line."""

    def index_long_lines(text: bytes) -> list[tuple[bytes, list[int]]]:
        line_numbers_by_hash: dict[bytes, list[int]] = {}
        for line_number, line in enumerate(text.lower().split(b"\n")):
            normalized = line.strip()
            if len(normalized.decode(errors="replace")) >= min_length:
                line_numbers_by_hash.setdefault(
                    blake2b(normalized, digest_size=16).digest(), []
                ).append(line_number)
        return list(line_numbers_by_hash.items())

    @F.arrow_udf("array<struct<line: binary, numbers: array<int>>>")
    def hash_lines(texts: pa.Array) -> pa.Array:
        entry_type = pa.struct({"line": pa.binary(), "numbers": pa.list_(pa.int32())})
        return pa.array(
            [index_long_lines(text.as_py()) for text in texts], pa.list_(entry_type)
        )

    hashed_docs = docs.select(
        _typed_document_key().alias("key"),
        hash_lines(utf8_bytes("text")).alias("lines"),
    )
    return materialize(hashed_docs.distinct())


def _explode_line_hashes(hashed_docs: DataFrame) -> DataFrame:
    return hashed_docs.select("key", F.inline("lines"))


def _drop_lines(
    docs: DataFrame, hashed_docs: DataFrame, runs: LineHashIndex, min_documents: int
) -> DataFrame:
    frequent_lines = (
        runs.entries()
        .filter(F.col("documents") >= min_documents)
        .select("line", "keeper")
    )
    lines_to_drop = (
        lookup_join(_explode_line_hashes(hashed_docs), frequent_lines, ["line"])
        .filter(F.col("key") != F.col("keeper"))
        .groupBy("key")
        .agg(F.sort_array(F.flatten(F.collect_list("numbers"))).alias("numbers"))
    )

    def build_output_columns(dropped: Column) -> dict[str, Column]:
        def join_remaining_lines(lines: Column) -> Column:
            retained_indices = F.array_except(
                F.sequence(F.lit(0), F.size(lines) - 1), dropped["numbers"]
            )
            return F.array_join(
                F.transform(retained_indices, lambda index: lines[index]), "\n"
            )

        lines = F.split(F.coalesce("text", F.lit("")), "\n")
        return {
            "text": F.when(dropped.isNull(), F.col("text")).otherwise(
                bind_once(lines, join_remaining_lines)
            ),
            "n_lines": F.size(lines).cast("long"),
            "dropped_lines": F.coalesce(
                dropped["numbers"], F.array().cast("array<int>")
            ),
        }

    return join_lookup_columns(
        docs, _typed_document_key(), lines_to_drop, build_output_columns
    )
