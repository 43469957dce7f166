"""Basket extraction, parsing and item weighting jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillsight.functions.parsing import cast_or_fail
from tillsight.operators.baskets import compute_item_weights, parse_item_lists
from tillsight.operators.ranking import filter_first_n_groups
from tillsight.plans.parallelism import repartition_if_small
from tillsight.sources.delimited import (
    mark_escaped,
    read_delimited,
    write_delimited,
    write_partitioned,
)
from tillsight.sources.outputs import JobRun
from tillsight.sources.rcfile import read_rcfile_cells, write_rcfile_cells
from tillsight.sources.tables import read_table, register_table
from tillsight.sources.text import read_lines

__all__ = [
    "basket_folder_union",
    "basket_item_weights",
    "basket_line_parsing",
    "first_merchant_baskets",
    "merchant_basket_extract",
    "rcfile_basket_import",
]

# Schema of the tab-separated basket archive files.
ARCHIVE_SCHEMA = "business_id bigint, item_list string"

# Baskets with more item fields than this are stored separately to limit padding in typical rows.
_MAX_NARROW_FIELDS = 8

_BUSIEST_MERCHANT_SQL = """
    SELECT business_id FROM IDENTIFIER(:table) WHERE business_id IS NOT NULL
    GROUP BY business_id ORDER BY count(*) DESC, business_id LIMIT 1
"""
_MERCHANT_BASKETS_SQL = """
    SELECT basket_id, business_id, item_list, dt FROM IDENTIFIER(:table)
    WHERE business_id = :business_id
"""


def basket_line_parsing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each basket's item list into fields and extract the valid item IDs."""
    parsed = parse_item_lists(read_table(spark, data_dir, "sold_baskets"))
    return parsed.select("basket_id", "pieces", "item_ids", "rejected_count")


def merchant_basket_extract(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    table: str | None = None,
    business_id: int | None = None,
    output: str | None = None,
) -> DataFrame:
    """Extract one merchant's baskets from a catalog table and report the row count.

    Defaults to the merchant with the most baskets.
    """
    table = table or register_table(spark, data_dir, "sold_baskets")
    if business_id is None:
        top_merchant = spark.sql(_BUSIEST_MERCHANT_SQL, {"table": table}).first()
        business_id = top_merchant.business_id if top_merchant else None
    baskets = spark.sql(
        _MERCHANT_BASKETS_SQL, {"table": table, "business_id": business_id}
    )
    with JobRun(spark, "merchant_basket_extract", output) as run:
        run.report(business_id=business_id, rows=baskets.count())
    return baskets


def first_merchant_baskets(
    spark: SparkSession, data_dir: str, *, merchants: int = 49
) -> DataFrame:
    """Return all baskets of the merchants with the lowest IDs, as a subset for trial runs."""
    baskets = read_table(spark, data_dir, "sold_baskets").drop("dt")
    return filter_first_n_groups(baskets, "business_id", merchants)


def basket_folder_union(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Read an archive recursively and count baskets and distinct item lists per merchant.

    If ``archive_dir`` is omitted, ``sold_baskets`` is archived first, with the most recent day in
    ``latest`` and earlier days partitioned under ``history/year=.../month=...``.
    """
    if archive_dir is None:
        with JobRun(spark, "basket_folder_union", output) as run:
            archive_dir = run.path("archive")
            _write_archive(read_table(spark, data_dir, "sold_baskets"), archive_dir)
    baskets = read_delimited(spark, archive_dir, ARCHIVE_SCHEMA)
    return baskets.groupBy("business_id").agg(
        F.count("*").alias("basket_count"),
        F.count_distinct("item_list").alias("distinct_lists"),
    )


def rcfile_basket_import(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    archive_dir: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Import baskets recursively from a directory of RCFiles whose column counts may differ.

    The first cell of each row is the merchant ID; each remaining non-empty cell is read verbatim
    as an item. If ``archive_dir`` is omitted, ``sold_baskets`` is archived in that format first.
    """
    with JobRun(spark, "rcfile_basket_import", output) as run:
        if archive_dir is None:
            archive_dir = run.path("archive")
            _write_rcfile_archive(
                read_table(spark, data_dir, "sold_baskets"), archive_dir
            )
        baskets = cells_to_baskets(read_rcfile_cells(spark, archive_dir, null_cell=""))
        imported = run.write_table(
            "baskets", baskets.withColumn("item_count", F.size("items"))
        )
        run.report(rows=imported.count())
    return imported


def basket_item_weights(
    spark: SparkSession,
    data_dir: str | None = None,
    *,
    baskets_file: str | None = None,
    output: str | None = None,
) -> DataFrame:
    """Compute each item's weight as its total sales count times its IDF across baskets."""
    baskets = repartition_if_small(read_baskets(spark, data_dir, baskets_file))
    with JobRun(spark, "basket_item_weights", output) as run:
        weights = run.write_table("item_weights", compute_item_weights(baskets))
        run.write_table("item_counts", weights.select("item_id", "total_count"))
        rejected_count = (
            parse_item_lists(baskets).agg(F.sum("rejected_count")).first()[0]
        )
        run.report(non_integer_pieces=rejected_count or 0)
    return weights


def read_baskets(
    spark: SparkSession, data_dir: str | None, baskets_file: str | None
) -> DataFrame:
    """Read ``item_list`` from a file with one comma-separated basket per line, or the table."""
    if baskets_file:
        return read_lines(spark, baskets_file).toDF("item_list")
    return read_table(spark, data_dir, "sold_baskets").select("item_list")


def cells_to_baskets(rows: DataFrame) -> DataFrame:
    """Split ``cells`` into ``business_id`` (first cell) and ``items`` (other non-null cells)."""
    return rows.select(
        cast_or_fail(F.col("cells")[0], "bigint", "business_id").alias("business_id"),
        F.array_compact(F.slice("cells", 2, F.size("cells"))).alias("items"),
    )


def _write_rcfile_archive(baskets: DataFrame, archive_dir: str) -> None:
    cells = F.array_prepend(
        F.split("item_list", ","), F.col("business_id").cast("string")
    )
    rows = baskets.dropna(subset=["business_id", "item_list"]).select(
        cells.alias("cells")
    )
    narrow_width = _MAX_NARROW_FIELDS + 1
    max_width = rows.agg(F.max(F.size("cells"))).first()[0] or 1
    write_rcfile_cells(
        rows.filter(F.size("cells") <= narrow_width),
        f"{archive_dir}/narrow",
        narrow_width,
    )
    write_rcfile_cells(
        rows.filter(F.size("cells") > narrow_width),
        f"{archive_dir}/overflow/wide",
        max_width,
    )


def _write_archive(baskets: DataFrame, archive_dir: str) -> None:
    is_latest = F.col("dt") == F.lit(baskets.agg(F.max("dt")).first()[0])
    data_cols = ["business_id", "item_list"]
    write_delimited(
        baskets.filter(is_latest).select(data_cols), f"{archive_dir}/latest"
    )
    partition_cols = {"year": F.substring("dt", 1, 4), "month": F.substring("dt", 5, 2)}
    history = (
        baskets.filter(~is_latest)
        .withColumns(partition_cols)
        .select(*data_cols, *partition_cols)
    )
    write_partitioned(
        history,
        f"{archive_dir}/history",
        list(partition_cols),
        keep_other_folders=False,
    )
    mark_escaped(baskets.sparkSession, archive_dir)
