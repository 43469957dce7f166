"""Tokenize documents and split the token ids into chunks that fit a training sequence."""

import os
from collections.abc import Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path
from struct import pack

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tillsight.llm.hashing import positions_in_runs, chunk_texts

TOKEN_ID_BYTES = 4

_SLICE_BYTES = 2**21
_MAX_CACHED_WORDS = 500_000
_MAX_CACHED_WORD_LENGTH = 40
_WHITESPACE_TEST_TEXT = " It's  a\ttest,\n\nof 12 spaced\r\nwords. "


def resolve_tokenizer_path(name: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a tokenizer file in ``tokenizer_dir``, which defaults to $TOKENIZER_DIR."""
    tokenizer_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not tokenizer_dir:
        raise ValueError(f"Name the folder that holds {name}, or set TOKENIZER_DIR")
    return os.path.join(tokenizer_dir, name)


def tokenize_and_chunk(
    docs: DataFrame,
    tokenizer_path: str,
    *,
    capacity: int,
    end_id: int,
    by_word: bool = False,
) -> DataFrame:
    """Tokenize each ``text``, append ``end_id``, and split into chunks of up to ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (the zero-based chunk index), ``start``, ``length`` and ``ids``,
    packed as little-endian uint32. ``tokenizer_path`` is a ``tokenizers`` JSON file that only needs
    to exist on the driver. Use ``by_word`` with tokenizers that discard whitespace: each worker
    then encodes a word once and caches the result, which is several times faster.

    A null or empty text gives one chunk containing only ``end_id``. Null document ids stay null,
    and duplicate rows give duplicate chunks. Empty input gives empty output. Other columns are
    ignored.
    """
    definition = Path(tokenizer_path).read_text(encoding="utf-8")
    if by_word and not _supports_word_level_encoding(definition):
        raise ValueError(
            f"{tokenizer_path} encodes white space, so it cannot be applied word by word"
        )
    broadcast_definition = docs.sparkSession.sparkContext.broadcast(definition)

    def tokenize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        encoder = _get_worker_encoder(broadcast_definition.value)
        encode = encoder.encode_by_word if by_word else encoder.encode_whole
        for batch in batches:
            offset = 0
            for texts in chunk_texts(batch["text"], _SLICE_BYTES):
                encoded = [ids + pack("<I", end_id) for ids in encode(texts)]
                yield _pieces(
                    batch["doc_id"].slice(offset, len(texts)), encoded, capacity
                )
                offset += len(texts)
            pa.default_memory_pool().release_unused()

    text = F.make_valid_utf8(F.coalesce("text", F.lit("")))
    id_type = docs.select("doc_id").dtypes[0][1]
    schema = f"doc_id {id_type}, piece int, start long, length long, ids binary"
    return docs.select("doc_id", text.alias("text")).mapInArrow(
        tokenize_partition, schema
    )


def _pieces(doc_ids: pa.Array, encoded: list[bytes], capacity: int) -> pa.RecordBatch:
    chunk_bytes = capacity * TOKEN_ID_BYTES
    chunk_counts = np.array([-(-len(ids) // chunk_bytes) for ids in encoded])
    chunks = [
        ids[start : start + chunk_bytes]
        for ids in encoded
        for start in range(0, len(ids), chunk_bytes)
    ]
    chunk_indices = positions_in_runs(chunk_counts)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(np.repeat(np.arange(len(encoded)), chunk_counts)),
            "piece": chunk_indices.astype(np.int32),
            "start": chunk_indices * capacity,
            "length": [len(chunk) // TOKEN_ID_BYTES for chunk in chunks],
            "ids": pa.array(chunks, pa.binary()),
        }
    )


def _supports_word_level_encoding(definition: str) -> bool:
    encoder = _CachingEncoder(definition)
    sample = pa.array([_WHITESPACE_TEST_TEXT])
    return encoder.encode_by_word(sample) == encoder.encode_whole(sample)


class _CachingEncoder:
    """A lazily loaded tokenizer with a bounded cache of encoded words."""

    def __init__(self, definition: str) -> None:
        self._definition = definition
        self._tokenizer: Tokenizer | None = None
        self._known: dict[str, bytes] = {}

    def encode_whole(self, texts: pa.Array) -> list[bytes]:
        return self._encode(texts.to_pylist(), at_once=16)

    def encode_by_word(self, texts: pa.Array) -> list[bytes]:
        word_lists = pc.ascii_split_whitespace(texts)
        dict_encoded = word_lists.values.dictionary_encode()
        distinct_words = dict_encoded.dictionary.to_numpy(zero_copy_only=False)
        ids = list(map(self._known.get, distinct_words))
        cache_misses = [index for index, word_ids in enumerate(ids) if word_ids is None]
        new_words = distinct_words[cache_misses].tolist()
        for index, word, word_ids in zip(
            cache_misses, new_words, self._encode(new_words), strict=True
        ):
            ids[index] = word_ids
            if (
                len(self._known) < _MAX_CACHED_WORDS
                and len(word) <= _MAX_CACHED_WORD_LENGTH
            ):
                self._known[word] = word_ids
        ordered_ids = pa.array(ids, pa.binary()).take(dict_encoded.indices)
        return pc.binary_join(
            pa.ListArray.from_arrays(word_lists.offsets, ordered_ids), b""
        ).to_pylist()

    def _encode(self, texts: list[str], at_once: int = 256) -> list[bytes]:
        if self._tokenizer is None:
            self._tokenizer = Tokenizer.from_str(self._definition)
            self._tokenizer.no_truncation()
            self._tokenizer.no_padding()
        return [
            pack(f"<{len(encoding)}I", *encoding.ids)
            for batch in batched(texts, at_once)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


@lru_cache(maxsize=1)
def _get_worker_encoder(definition: str) -> _CachingEncoder:
    """Cache a single encoder per process so that worker memory does not grow with each job."""
    return _CachingEncoder(definition)
