"""Reusable, storage-agnostic algorithms that take and return DataFrames."""
