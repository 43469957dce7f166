"""Deterministic hash-based sampling and bucketing.

These functions hash each row's key instead of using a random number generator, so results are
independent of row order and partitioning, and stable across task retries.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

HOLDOUT_FRACTION = 0.3
SPLIT_SEED = 111


def is_sampled(*key_cols: Column | str, share: float, seed: int) -> Column:
    """Return true for a sample of keys, with ``share`` as the approximate sampling fraction."""
    top_53_bits = F.shiftrightunsigned(F.xxhash64(F.lit(seed), *key_cols), 11)
    return top_53_bits < share * 2**53


def is_held_out(
    *key_cols: Column | str, share: float = HOLDOUT_FRACTION, seed: int = SPLIT_SEED
) -> Column:
    """Return true for holdout rows, which are reserved for evaluation and must not be trained on."""
    return is_sampled(*key_cols, share=share, seed=seed)


def hash_bucket(*key_cols: Column | str, parts: Column | int) -> Column:
    """Hash keys uniformly into buckets numbered 0 to ``parts - 1``."""
    return F.pmod(F.xxhash64(*key_cols), F.lit(parts)).cast("int")
