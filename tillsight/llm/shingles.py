"""Task-local word shingling, MinHash signatures and exact Jaccard similarity."""

from collections.abc import Iterator
from fractions import Fraction
from hashlib import blake2b

import numpy as np
import pyarrow as pa

from tillsight.llm.hashing import (
    find_equal_runs,
    group_hashes,
    hash_rows,
    mix64,
    chunk_texts,
    word_hashes,
)

NUM_MINHASHES = 128
MINHASH_BYTES = 2

_SLICE_BYTES = 2**18
_SHINGLE_BATCH_SIZE = 1024
_MAX_MATRIX_CELLS = 2**22


def compute_shingle_sets(texts: pa.Array, width: int) -> Iterator[np.ndarray]:
    """Yield each text's distinct shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words gives a single shingle, or none if it has no words.
    """
    for chunk in chunk_texts(texts, _SLICE_BYTES):
        hashes, word_counts = word_hashes(chunk)
        shingle_hashes = hash_rows(np.roll(hashes, -offset) for offset in range(width))
        for stop, count in zip(
            np.cumsum(word_counts).tolist(), word_counts.tolist(), strict=True
        ):
            if count >= width:
                sorted_hashes = np.sort(shingle_hashes[stop - count : stop - width + 1])
                yield sorted_hashes[
                    np.append(True, sorted_hashes[1:] != sorted_hashes[:-1])
                ]
            else:
                yield (
                    hash_rows(hashes[stop - count : stop, None])
                    if count
                    else hashes[:0]
                )


def compute_minhash_signatures(
    texts: pa.Array, width: int, seed: int
) -> pa.StructArray:
    """Return the size, 128-bit digest and MinHash signature of each text's shingle set.

    The digest and signature are null for an empty set.
    """
    multipliers = (
        mix64(np.arange(NUM_MINHASHES) + seed * NUM_MINHASHES).astype(np.uint32) | 1
    )[:, None]

    def compute_signature(shingles: np.ndarray) -> bytes:
        hashes32 = shingles.astype(np.uint32)
        starts = range(0, len(hashes32), _SHINGLE_BATCH_SIZE)
        batch_mins = [
            (multipliers * hashes32[i : i + _SHINGLE_BATCH_SIZE]).min(axis=1)
            for i in starts
        ]
        return mix64(np.min(batch_mins, axis=0)).astype(np.uint16).tobytes()

    rows = [
        (
            (
                len(shingles),
                blake2b(shingles, digest_size=16).digest(),
                compute_signature(shingles),
            )
            if len(shingles)
            else (0, None, None)
        )
        for shingles in compute_shingle_sets(texts, width)
    ]
    fields = {"n_shingles": pa.int64(), "digest": pa.binary(), "signature": pa.binary()}
    return pa.array(rows, pa.struct(fields))


def compare_signatures(signatures: list[bytes], least: int) -> np.ndarray:
    """Return a pairwise mask of signatures that match in ``least`` or more MinHash positions."""
    minhashes = np.frombuffer(b"".join(signatures), np.uint16).reshape(
        len(signatures), NUM_MINHASHES
    )
    match_blocks = (
        minhashes[start : start + 32, None] == minhashes
        for start in range(0, len(minhashes), 32)
    )
    return (
        np.concatenate(
            [block.view(np.uint8).sum(axis=2, dtype=np.uint8) for block in match_blocks]
        )
        >= least
    )


def meets_jaccard_threshold(
    texts: list[bytes], width: int, threshold: Fraction
) -> np.ndarray:
    """Return a pairwise mask of texts whose exact Jaccard similarity is at least ``threshold``."""
    shingle_sets = list(compute_shingle_sets(pa.array(texts, pa.large_binary()), width))
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    order, _, doc_freqs = group_hashes(np.concatenate(shingle_sets))
    shared_freqs = doc_freqs[doc_freqs > 1]
    rows = np.repeat(np.arange(len(shingle_sets)), sizes)[
        order[np.repeat(doc_freqs > 1, doc_freqs)]
    ]
    columns = np.repeat(np.arange(len(shared_freqs)), shared_freqs)

    intersection = np.zeros((len(shingle_sets), len(shingle_sets)), np.int64)
    block_width = max(1, min(len(shared_freqs), _MAX_MATRIX_CELLS // len(shingle_sets)))
    for start, length in zip(*find_equal_runs(columns // block_width), strict=True):
        incidence = np.zeros((len(shingle_sets), block_width), np.float32)
        incidence[
            rows[start : start + length], columns[start : start + length] % block_width
        ] = 1
        intersection += (incidence @ incidence.T).astype(np.int64)
    union = sizes[:, None] + sizes - intersection
    return intersection * threshold.denominator >= union * threshold.numerator
