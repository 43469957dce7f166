"""Ranking and running-total operators that avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize
from tillsight.plans.parallelism import get_partition_count


def top_k(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the first ``k`` rows of each group, with their 1-based row number in ``place``.

    Spark applies the limit both before and after the shuffle, so a skewed group shuffles at most
    ``k`` rows per task. This holds up to ``spark.sql.optimizer.windowGroupLimitThreshold``.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(F.col("place") <= k)


def get_latest_records(
    rows: DataFrame, keys: Sequence[str], version_col: str
) -> DataFrame:
    """Deduplicate by ``keys``, keeping the row with the highest ``version_col``."""
    return top_k(rows, keys, [F.desc(version_col)], 1).drop("place")


def filter_first_n_groups(rows: DataFrame, key: str, n: int) -> DataFrame:
    """Keep the rows whose ``key`` is among the ``n`` smallest distinct non-null values."""
    selected_keys = rows.select(key).dropna().distinct().orderBy(key).limit(n)
    return lookup_join(rows, selected_keys, [key], "left_semi").select(rows.columns)


def with_running_total(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: Column
) -> DataFrame:
    """Add each group's exclusive running total ``weight_before`` and its sum ``weight_total``.

    Keys must not be null, and ``order_by`` must be unique within a group.
    """
    partitioned = _RangePartitionedRows(rows, [*keys, *order_by], weight)
    totals_df = partitioned.with_sums(
        partitioned.rows, keys, "weight_before", "weight_total"
    )
    return totals_df.select(*rows.columns, "weight_before", "weight_total")


def with_centred_rank(
    rows: DataFrame,
    keys: Sequence[str],
    value_col: str,
    salt_col: str,
    weight: Column,
    output_col: str,
) -> DataFrame:
    """Add the rank of ``value_col`` in its group minus the group's mean rank, averaging ties.

    Each row represents ``weight`` rows. ``salt_col`` does not affect ranks, but distributes the
    rows of a skewed value across tasks. None of the columns may be null.
    """
    partitioned = _RangePartitionedRows(rows, [*keys, value_col, salt_col], weight)
    group_totals_df = partitioned.with_sums(
        partitioned.rows, keys, "_earlier", "_in_group"
    )
    tie_totals_df = partitioned.with_sums(
        group_totals_df, [*keys, value_col], "_earlier_tied", "_tied"
    )
    weight_below = F.col("_earlier") - F.col("_earlier_tied")
    rank = weight_below + (F.col("_tied") - F.col("_in_group")) / 2
    return tie_totals_df.select(*rows.columns, rank.alias(output_col))


def with_row_index(
    rows: DataFrame, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a consecutive 0-based row index, ordered by the unique key ``order_by``."""
    indexed_df = with_running_total(rows, [], order_by, F.lit(1))
    return indexed_df.select(*rows.columns, F.col("weight_before").alias(output_col))


def with_duplicate_index(
    rows: DataFrame, output_col: str, batch_size: int = 10_000
) -> DataFrame:
    """Add a 0-based index within each set of duplicate rows, making every row unique.

    Duplicates are counted and then regenerated in batches, so a row with billions of duplicates is
    distributed across many tasks.
    """
    max_index = F.col("_copies") - 1
    batches_df = (
        rows.groupBy(*rows.columns)
        .agg(F.count("*").alias("_copies"))
        .withColumn(
            "_first", F.explode(F.sequence(F.lit(0), max_index, F.lit(batch_size)))
        )
        .repartition(*rows.columns, "_first")
    )
    indices = F.sequence(
        "_first", F.least(F.col("_first") + (batch_size - 1), max_index)
    )
    return batches_df.select(*rows.columns, F.explode(indices).alias(output_col))


class _RangePartitionedRows:
    """Rows split into evenly sized range partitions by a sort order, one partition per task.

    Running totals are computed within each partition and offset by the totals of the preceding
    partitions, so a group can span any number of tasks.
    """

    def __init__(
        self, rows: DataFrame, sort_order: Sequence[str], weight: Column
    ) -> None:
        partitioned_df = rows.repartitionByRange(*sort_order).withColumns(
            {"_all": F.lit(0), "_range": F.spark_partition_id(), "_weight": weight}
        )
        # Range boundaries are sampled, so materialize to keep them stable across later reads.
        self._stored = materialize(partitioned_df)
        self._range_count = get_partition_count(self._stored)
        self._sort_order = sort_order
        self.rows = self._stored.repartitionById(max(1, self._range_count), "_range")

    def with_sums(
        self, rows: DataFrame, keys: Sequence[str], running_col: str, total_col: str
    ) -> DataFrame:
        """Add the exclusive running total and total of the ``self.rows`` weights per ``keys``.

        ``keys`` must be a prefix of the sort order.
        """
        group_keys = list(keys) or ["_all"]
        partition_keys = ["_range", *group_keys]
        local_totals_df = rows.withColumns(
            _running_total_columns(
                partition_keys, self._sort_order[len(keys) :], running_col, total_col
            )
        )
        if self._range_count <= 1:
            return local_totals_df

        # Only a partition's first and last groups can cross its boundaries, so this has at most
        # two rows per partition.
        offsets_df = (
            self._stored.groupBy(*partition_keys)
            .agg(F.sum("_weight").alias("_weight"))
            .withColumns(
                _running_total_columns(group_keys, ["_range"], "_carry", "_whole")
            )
            .withColumn("_pieces", F.count("*").over(Window.partitionBy(*group_keys)))
            .filter(F.col("_pieces") > 1)
            .select(*partition_keys, "_carry", "_whole")
        )
        global_totals = {
            running_col: F.col(running_col) + F.coalesce("_carry", F.lit(0)),
            total_col: F.coalesce("_whole", total_col),
        }
        joined_df = local_totals_df.join(
            F.broadcast(offsets_df), partition_keys, "left"
        )
        return joined_df.withColumns(global_totals).drop("_carry", "_whole")


def _running_total_columns(
    keys: Sequence[str], order_by: Sequence[str], running_col: str, total_col: str
) -> dict[str, Column]:
    window = Window.partitionBy(*keys).orderBy(*order_by)
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    weight_sum = F.sum("_weight")
    return {
        running_col: weight_sum.over(running_window) - F.col("_weight"),
        total_col: weight_sum.over(full_window),
    }
