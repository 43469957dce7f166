"""Schemas and I/O for the platform's Parquet tables, stored as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

SCHEMAS = {
    "trade_orders": """
        order_id bigint, system_id bigint, business_id bigint, business_type string,
        shop_id bigint, member_id bigint, trade_time timestamp_ntz, order_status string,
        updated_at timestamp_ntz""",
    "order_items": """
        line_id bigint, order_id bigint, business_id bigint, shop_id bigint, item_id bigint,
        item_name string, qty int, price_cents bigint, remark string, dt string""",
    "sold_baskets": "basket_id bigint, business_id bigint, item_list string, dt string",
    "shop_totals": "shop_id string, item_name string, qty double",
    "goods": "item_id bigint, item_name string",
    "member_purchases": "member_id bigint, item_id bigint, num int, max_num int, dt string",
    "rating_lines": "line_id bigint, source_file string, raw_line string",
    "member_cells": """
        row_key string, col_family string, qualifier string, cell_value binary,
        written_at timestamp_ntz""",
    "articles": "doc_id bigint, body string",
    "lexicon": "term string, pos_tag string",
    "weather_readings": """
        reading_id bigint, station_id bigint, observed_at timestamp_ntz, temperature double,
        humidity double, pressure double, wind_speed double, season string, sky string,
        wind_dir string, visibility string, haze string, rain_chance double, rained int""",
    "loan_lines": "line_id bigint, source_file string, raw_line string",
    "documents": "doc_id bigint, text string",
    "embeddings": "vec_id bigint, embedding array<float>, label int",
}


def schema_without(table_name: str, column: str) -> str:
    """Return a table's DDL schema without the given column, such as its partition column."""
    fields = [
        field
        for field in StructType.fromDDL(SCHEMAS[table_name])
        if field.name != column
    ]
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in fields
    )


def table_path(data_dir: str | None, table_name: str) -> str:
    """Return the path to a table's Parquet file or directory."""
    if data_dir is None:
        raise ValueError(
            f"This job needs data_dir, the folder that holds {table_name}.parquet"
        )
    return f"{data_dir}/{table_name}.parquet"


def read_table(spark: SparkSession, data_dir: str | None, table_name: str) -> DataFrame:
    """Read a table with its declared schema."""
    return spark.read.schema(SCHEMAS[table_name]).parquet(
        table_path(data_dir, table_name)
    )


def write_parquet(df: DataFrame, path: str) -> None:
    """Overwrite a Parquet dataset and write a ``_SUCCESS`` marker on completion."""
    writer = df.write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", True)
    writer.mode("overwrite").parquet(path)


def register_table(spark: SparkSession, data_dir: str | None, table_name: str) -> str:
    """Register a table as a temporary view and return the view name.

    The name is prefixed to avoid shadowing a warehouse table.
    """
    view_name = f"tillsight_{table_name}"
    read_table(spark, data_dir, table_name).createOrReplaceTempView(view_name)
    return view_name
