"""Execution planning utilities: checkpointing, parallelism and skew-resistant joins."""
