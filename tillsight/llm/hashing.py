"""Vectorized kernels that run within tasks to chunk batches, hash words and sort hashes."""

import math
from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN = 0x9E3779B97F4A7C15
_FIRST_FACTOR = 0xBF58476D1CE4E5B9
_SECOND_FACTOR = 0x94D049BB133111EB
_LOW_BYTE_MASKS = np.array(
    [2 ** (8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_HASH_CHUNK_BYTES = 2**18


def chunk_texts(texts: pa.Array, chunk_bytes: int) -> Iterator[pa.Array]:
    """Slice non-null texts into even chunks of up to about ``chunk_bytes``; no text is split."""
    end_offsets = np.cumsum(pc.binary_length(texts).to_numpy().astype(np.int64) + 1)
    total_bytes = int(end_offsets[-1]) if len(end_offsets) else 0
    boundaries = np.searchsorted(
        end_offsets,
        np.linspace(0, total_bytes, math.ceil(total_bytes / chunk_bytes) + 1),
        "right",
    )
    return (texts[start:stop] for start, stop in pairwise(boundaries) if stop > start)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers to 64 bits with the bijective SplitMix64 mixing function."""
    mixed = values.astype(np.uint64)
    mixed += _GOLDEN
    mixed ^= mixed >> 30
    mixed *= _FIRST_FACTOR
    mixed ^= mixed >> 27
    mixed *= _SECOND_FACTOR
    mixed ^= mixed >> 31
    return mixed


def hash_rows(columns: Iterable[np.ndarray]) -> np.ndarray:
    """Return a 64-bit hash for each row of the unsigned columns. Column order matters."""
    hashes = np.uint64(0)
    for column in columns:
        hashes = mix64(hashes ^ column)
    return hashes


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the 64-bit hash of every ASCII-lowercased word in order, and each text's word count."""
    chunk_results = [
        _hash_words(chunk.to_pylist())
        for chunk in chunk_texts(texts, _HASH_CHUNK_BYTES)
    ]
    hashes, word_counts = zip(*chunk_results, strict=True)
    return np.concatenate(hashes), np.concatenate(word_counts)


def _hash_words(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hash each word by summing the hashes of its 8-byte blocks, salted with the bytes remaining."""
    data = np.frombuffer(b" ".join([b"", *texts, b" " * 8]).lower(), np.uint8)
    is_whitespace = (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))
    boundaries = np.flatnonzero(is_whitespace[1:] != is_whitespace[:-1]) + 1
    starts, ends = boundaries[::2], boundaries[1::2]
    block_counts = (ends - starts + 7) >> 3
    offsets = np.repeat(starts, block_counts) + 8 * positions_in_runs(block_counts)
    remaining_bytes = np.repeat(ends, block_counts) - offsets
    uint64_windows = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    blocks = uint64_windows[offsets] & _LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
    text_ends = np.cumsum([len(text) + 1 for text in texts])
    word_counts = np.diff(np.searchsorted(starts, text_ends), prepend=0)
    return run_sums(mix64(blocks ^ mix64(remaining_bytes)), block_counts), word_counts


def positions_in_runs(lengths: np.ndarray) -> np.ndarray:
    """Return each element's zero-based position within consecutive runs of the given lengths."""
    return np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)


def run_sums(values: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Sum unsigned values, modulo 2**64, over consecutive runs; a run may be empty."""
    prefix_sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values, dtype=np.uint64, out=prefix_sums[1:])
    return np.diff(prefix_sums[np.cumsum(lengths)], prepend=prefix_sums[:1])


def group_hashes(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sort order of 64-bit hashes, and one index and the frequency of each distinct hash.

    Sorting values is several times faster than ``argsort``, so each index is packed into the low
    bits of its hash. A second sort corrects the few hashes that differ only in those bits.
    """
    index_mask = np.uint64(2 ** len(hashes).bit_length() - 1)
    packed = hashes & ~index_mask
    packed |= np.arange(len(hashes), dtype=np.uint64)
    packed.sort()
    packed &= index_mask
    sort_order = packed.view(np.int64)
    sorted_hashes = hashes[sort_order]
    if (sorted_hashes[1:] < sorted_hashes[:-1]).any():
        sort_order = sort_order[np.argsort(sorted_hashes, kind="stable")]
        sorted_hashes = hashes[sort_order]
    starts, lengths = find_equal_runs(sorted_hashes)
    return sort_order, sort_order[starts], lengths


def find_equal_runs(sorted_values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal values."""
    is_start = np.ones(len(sorted_values), bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_start[1:])
    starts = np.flatnonzero(is_start)
    return starts, np.diff(starts, append=len(sorted_values))


def downcast_unsigned(values: np.ndarray) -> np.ndarray:
    """Cast non-negative integers to the smallest unsigned dtype that fits them all."""
    return values.astype(np.min_scalar_type(int(values.max(initial=0))), copy=False)
