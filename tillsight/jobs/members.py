"""Member card scans and purchase count snapshots used by the recommender."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.parsing import parse_integer
from tillsight.operators.orders import paid_lines
from tillsight.operators.ratings import MIN_MAX_NUM, purchase_rating, rate_purchases
from tillsight.plans.joins import lookup_join
from tillsight.plans.lineage import materialize
from tillsight.sources.cells import scan_cells
from tillsight.sources.delimited import (
    day_partition_path,
    read_day_partition,
    write_delimited,
    write_partitioned,
)
from tillsight.sources.outputs import JobRun
from tillsight.sources.tables import read_table, schema_without

__all__ = [
    "member_key_range_scan",
    "member_purchase_rollup",
    "purchase_day_files",
    "purchase_ratings",
]

SNAPSHOT_DAY = "20151218"


def member_key_range_scan(
    spark: SparkSession,
    data_dir: str,
    *,
    start_key: str | None = "700001-2000000000",
    stop_key: str | None = "700001-9000000000",
    family: str = "profile",
    qualifier: str | None = "id",
) -> DataFrame:
    """Scan member cards by row key range and parse the member ID from the latest cell version.

    The ID is null if the cell value is not a valid integer. If ``qualifier`` is None, the whole
    column family is scanned and the result includes each ``qualifier`` and raw ``cell_value``.
    """
    cells = scan_cells(
        read_table(spark, data_dir, "member_cells"),
        family,
        qualifier,
        start_key,
        stop_key,
    )
    extra_columns = ["qualifier", "cell_value"] if qualifier is None else []
    member_id = parse_integer(F.col("cell_value").cast("string")).alias("member_id")
    return cells.select("row_key", *extra_columns, "written_at", member_id)


def member_purchase_rollup(
    spark: SparkSession,
    data_dir: str,
    *,
    day: str = SNAPSHOT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Count purchases per member and item from the line items of currently paid orders.

    The counts are written as a TSV snapshot to ``member_purchases/dt=<day>``. Other partitions
    are left unchanged.
    """
    order_items = read_table(spark, data_dir, "order_items").select(
        "line_id", "order_id", "item_id"
    )
    paid_items = paid_lines(
        order_items.dropna(), read_table(spark, data_dir, "trade_orders")
    )
    counts = materialize(
        paid_items.filter(F.col("member_id").isNotNull())
        .groupBy("member_id", "item_id")
        .agg(F.count("*").alias("num"))
    )
    max_counts = counts.groupBy("member_id").agg(F.max("num").alias("max_num"))
    snapshot = lookup_join(counts, max_counts, ["member_id"])
    with JobRun(spark, "member_purchase_rollup", output) as run:
        write_delimited(snapshot, day_partition_path(run.path("member_purchases"), day))
    return snapshot.withColumn("rating", purchase_rating())


def purchase_day_files(
    spark: SparkSession,
    data_dir: str,
    *,
    day: str = SNAPSHOT_DAY,
    output: str | None = None,
) -> DataFrame:
    """Export all purchase snapshots as daily TSV partitions and read one back with its schema."""
    with JobRun(spark, "purchase_day_files", output) as run:
        export_dir = run.path("member_purchases")
        write_partitioned(read_table(spark, data_dir, "member_purchases"), export_dir)
    return read_snapshot(spark, None, day, export_dir)


def purchase_ratings(
    spark: SparkSession,
    data_dir: str,
    *,
    min_max_num: int = MIN_MAX_NUM,
    output: str | None = None,
) -> DataFrame:
    """Convert frequent buyers' purchase counts to ratings, as a percentage of each member's max."""
    purchases = read_table(spark, data_dir, "member_purchases")
    ratings = rate_purchases(purchases, min_max_num)
    with JobRun(spark, "purchase_ratings", output) as run:
        run.report(
            rows_before_filter=purchases.count(), rows_after_filter=ratings.count()
        )
    return ratings.select("dt", "member_id", "item_id", "rating")


def read_snapshot(
    spark: SparkSession,
    data_dir: str | None,
    day: str,
    purchases_dir: str | None = None,
) -> DataFrame:
    """Read one day's purchase counts from the TSV partitions if given, otherwise from the table."""
    if purchases_dir:
        return read_day_partition(
            spark, purchases_dir, day, schema_without("member_purchases", "dt")
        )
    return read_table(spark, data_dir, "member_purchases").filter(F.col("dt") == day)
