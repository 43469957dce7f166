"""Numeric and array expressions, including conversion to and from ``pyspark.ml`` vectors."""

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.stat import Summarizer
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType


def is_finite(*numbers: Column | str) -> Column:
    """Return true if no value is NaN or infinite. In a filter, null counts as not finite."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return reduce(operator.and_, (F.abs(number) < float("inf") for number in numbers))


def is_finite_vector(vector: Column | str, dimensions: int) -> Column:
    """Return true if an array has exactly ``dimensions`` values, all finite; else false or null."""
    # array_contains returns null, not false, if the value is absent and the array contains a null.
    has_no_nulls = ~F.array_contains(vector, float("inf"))
    min_max = F.array_min(vector), F.array_max(vector)
    return (F.size(vector) == dimensions) & is_finite(*min_max) & has_no_nulls


def double_array(numbers: Iterable[float]) -> Column:
    """Build an array literal of finite doubles in a single JVM call, regardless of length."""
    elements = ", ".join(f"{float(number)!r}D" for number in numbers)
    return F.expr(f"CAST(array({elements}) AS array<double>)")


def dot_product(left: Column, right: Column) -> Column:
    """Compute the dot product of two arrays of doubles, or null if either is null."""
    products = F.zip_with(left, right, lambda a, b: a * b)
    return F.aggregate(products, F.lit(0.0), lambda acc, product: acc + product)


def squared_distance(left: Column, right: Column) -> Column:
    """Compute the squared Euclidean distance between two arrays of doubles."""
    diffs = F.zip_with(left, right, lambda a, b: a - b)
    return F.aggregate(diffs, F.lit(0.0), lambda acc, diff: acc + diff * diff)


def mean_vector(vectors: Column | str) -> Column:
    """Aggregate numeric arrays into their element-wise mean, using map-side partial aggregation."""
    return vector_to_array(Summarizer.mean(array_to_vector(vectors)))


def sparse_vector(size: int, indices: Column, values: Column) -> Column:
    """Build a sparse ML vector from ascending indices and their values.

    Spark cannot cast a struct to a vector, but ``from_json`` can build one, which avoids a
    Python UDF.
    """
    vector_struct = F.struct(
        F.lit(0).alias("type"),
        F.lit(size).alias("size"),
        indices.alias("indices"),
        values.alias("values"),
    )
    wrapper_schema = StructType([StructField("vector", VectorUDT())])
    return F.from_json(
        F.to_json(F.struct(vector_struct.alias("vector"))), wrapper_schema
    )["vector"]


def vector_entries(vector: Column | str) -> Column:
    """Return the non-zero ``(index, value)`` entries of an ML vector without densifying it."""
    vector_struct = F.unwrap_udt(vector)
    entries = F.transform(
        vector_struct["values"],
        lambda value, position: F.struct(
            F.coalesce(F.get(vector_struct["indices"], position), position).alias(
                "index"
            ),
            value.alias("value"),
        ),
    )
    return F.filter(entries, lambda entry: entry["value"] != 0)
