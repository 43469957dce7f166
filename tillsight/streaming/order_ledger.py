"""Stored current orders and their daily report, kept in step as loads of versions arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.operators.orders import (
    REPORT_KEYS,
    REPORT_SCHEMA,
    DailyReport,
    current_orders,
)
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize
from tillsight.sources.merged_table import (
    MergeOnReadTable,
    merge_latest_by,
    merge_sum_by,
)
from tillsight.sources.tables import SCHEMAS


def current_orders_table(spark: SparkSession, path: str) -> MergeOnReadTable:
    """Return a table that keeps the latest version of each order, regardless of arrival order."""
    return MergeOnReadTable(
        spark,
        path,
        SCHEMAS["trade_orders"],
        merge_latest_by(["order_id"], "updated_at"),
    )


class IncrementalOrderAggregator:
    """Count each order once, using its latest version, without reaggregating historical data."""

    def __init__(self, spark: SparkSession, folder: str, rules: DailyReport) -> None:
        self._rules = rules
        self._orders = current_orders_table(spark, f"{folder}/current_orders")
        self._counts = MergeOnReadTable(
            spark,
            f"{folder}/daily_order_counts",
            REPORT_SCHEMA,
            merge_sum_by(REPORT_KEYS),
        )

    def merge(self, batch_df: DataFrame) -> None:
        """Upsert a batch by ``order_id`` and update the report for the affected days.

        Count deltas are written first, but become visible only once the orders from the same batch
        are committed. An interrupted merge therefore has no effect and can be retried, and merging
        the same batch twice is idempotent.
        """
        batch_id = self._orders.last_batch() + 1
        incoming_df = materialize(current_orders(batch_df))
        existing_df = lookup_join(
            self.orders(), incoming_df.select("order_id"), ["order_id"], "left_semi"
        )
        previous_df = existing_df.select(
            "order_id", F.struct(*existing_df.columns).alias("previous")
        )
        is_new_version = F.isnull("previous") | (
            F.col("updated_at") > F.col("previous.updated_at")
        )
        changed_df = materialize(
            incoming_df.join(previous_df, "order_id", "left").filter(is_new_version)
        )
        upserts_df = changed_df.drop("previous")
        superseded_df = changed_df.filter(F.isnotnull("previous")).select("previous.*")

        changelog_df = upserts_df.withColumn("change", F.lit(1)).unionByName(
            superseded_df.withColumn("change", F.lit(-1))
        )
        count_deltas_df = (
            self._rules.covered(changelog_df)
            .groupBy(*REPORT_KEYS)
            .agg(F.sum("change").alias("order_count"))
            .filter(F.col("order_count") != 0)
        )
        self._counts.upsert(count_deltas_df, batch_id)
        self._orders.upsert(upserts_df, batch_id)

    def orders(self) -> DataFrame:
        """Return the latest version of each order."""
        return self._orders.read()

    def report(self) -> DataFrame:
        """Return daily order counts, excluding groups whose count has dropped to zero."""
        counts_df = self._counts.read(up_to=self._orders.last_batch())
        return counts_df.filter(F.col("order_count") != 0)
