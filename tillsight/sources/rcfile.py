"""Read and write RCFile tables with UTF-8 text cells using Spark's Hive support.

Spark supports this format only through catalog tables. The tables are defined in a private
in-memory catalog, separate from the caller's session, so that session needs no Hive support, no
server is required and the warehouse metastore is not modified.
"""

import re
import uuid
from functools import cache

from pyspark import SparkContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tillsight.frames import from_rows
from tillsight.functions.formatting import NULL_CELL
from tillsight.plans.lineage import new_scratch_path
from tillsight.sources import files
from tillsight.sources.delimited import day_partition_path
from tillsight.sources.jdbc import embedded_url

# Set the SerDe explicitly because STORED AS RCFILE defaults to binary serialization.
_COLUMNAR_SERDE = "org.apache.hadoop.hive.serde2.columnar.ColumnarSerDe"

# Matches the column count entry in the file header: the key, a length byte, then the digits.
_COLUMN_COUNT_PATTERN = re.compile(
    rb"hive\.io\.rcfile\.column\.number([\x01-\x09])([0-9]+)"
)
_HEADER_BYTES = 2**16


def write_rcfile_day_partitions(df: DataFrame, root: str) -> None:
    """Write daily ``dt=YYYYMMDD`` partitions, overwriting only those present in ``df``."""
    catalog = _get_catalog_session(df.sparkSession.sparkContext)
    data_schema = df.drop("dt").schema
    table = _define_table(catalog, root, data_schema, "PARTITIONED BY (dt string)")
    output_df = _rebind_to_session(df.select(*data_schema.names, "dt"), catalog)
    output_df.hint("rebalance", "dt").write.insertInto(table, overwrite=True)


def read_rcfile(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Recursively read the files under ``path``. Missing cells are read as null."""
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    catalog = _get_catalog_session(spark.sparkContext)
    table = _define_table(catalog, path, StructType.fromDDL(schema))
    return _rebind_to_session(catalog.table(table), spark)


def write_rcfile_cells(df: DataFrame, path: str, width: int) -> None:
    """Write the ``cells`` arrays, padded to ``width`` with empty strings. Fail on longer rows."""
    catalog = _get_catalog_session(df.sparkSession.sparkContext)
    schema = _build_string_schema(width)
    width_error = F.raise_error(F.lit(f"A row has more than {width} cells"))
    validated_cells = F.when(F.size("cells") > width, width_error).otherwise(
        F.col("cells")
    )
    padded_df = df.select(validated_cells.alias("cells")).selectExpr(
        *(
            f"coalesce(get(cells, {index}), '') AS {name}"
            for index, name in enumerate(schema.names)
        )
    )
    _rebind_to_session(padded_df, catalog).write.insertInto(
        _define_table(catalog, path, schema), overwrite=True
    )


def read_rcfile_cells(
    spark: SparkSession, path: str, null_cell: str = NULL_CELL
) -> DataFrame:
    """Read each row under ``path`` into the string array column ``cells``.

    The array length is the largest column count in the file headers. Missing cells and cells
    equal to ``null_cell`` are read as null.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(path)
    widths = (
        _parse_column_count(*entry)
        for entry in files.read_file_headers(spark, path, _HEADER_BYTES)
    )
    catalog = _get_catalog_session(spark.sparkContext)
    table = _define_table(
        catalog, path, _build_string_schema(max(widths, default=1)), null_cell=null_cell
    )
    return _rebind_to_session(
        catalog.table(table).selectExpr("array(*) AS cells"), spark
    )


def read_rcfile_day_partition(
    spark: SparkSession, root: str, day: str, schema: str
) -> DataFrame:
    """Read a single daily partition. Return an empty DataFrame if the partition is missing."""
    partition_path = day_partition_path(root, day)
    if files.exists(spark, root) and not files.exists(spark, partition_path):
        return from_rows(spark, [], schema)
    return read_rcfile(spark, partition_path, schema)


def _parse_column_count(file_name: str, header: bytes) -> int:
    match = _COLUMN_COUNT_PATTERN.search(header)
    if match is None:
        raise ValueError(f"{file_name} has no RCFile header")
    return int(match[2][: ord(match[1])])


def _build_string_schema(width: int) -> StructType:
    return StructType(
        [StructField(f"cell_{index}", StringType()) for index in range(width)]
    )


def _quote_sql_string(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _define_table(
    catalog: SparkSession,
    path: str,
    schema: StructType,
    partition_clause: str = "",
    null_cell: str = NULL_CELL,
) -> str:
    table = f"rcfile_{uuid.uuid4().hex}"
    columns = ", ".join(
        f"`{field.name}` {field.dataType.simpleString()}" for field in schema
    )
    catalog.sql(
        f"CREATE EXTERNAL TABLE {table} ({columns}) {partition_clause} "
        f"ROW FORMAT SERDE '{_COLUMNAR_SERDE}' "
        f"WITH SERDEPROPERTIES ('serialization.null.format' = {_quote_sql_string(null_cell)}) "
        f"STORED AS RCFILE LOCATION {_quote_sql_string(files.qualify_path(catalog, path))}"
    )
    return table


def _rebind_to_session(df: DataFrame, session: SparkSession) -> DataFrame:
    """Lazily rebind ``df`` to another session of the same application, keeping data in the JVM."""
    jdf = session._jsparkSession.createDataFrame(df._jdf.rdd(), df._jdf.schema())
    return DataFrame(jdf, session)


@cache
def _get_catalog_session(context: SparkContext) -> SparkSession:
    spark = SparkSession.active()
    scratch_dir = new_scratch_path(spark, "rcfile-catalog")
    settings = {
        "spark.sql.catalogImplementation": "hive",
        "spark.sql.warehouse.dir": f"{scratch_dir}/warehouse",
        # Prevent a single task from writing many small daily partitions sequentially.
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "javax.jdo.option.ConnectionURL": f"{embedded_url(spark)};create=true",
        "javax.jdo.option.ConnectionDriverName": "org.apache.derby.jdbc.EmbeddedDriver",
        "hive.metastore.uris": "",
        "hive.exec.scratchdir": f"{scratch_dir}/hive",
        "hive.exec.dynamic.partition.mode": "nonstrict",
        "hive.exec.max.dynamic.partitions": "1000000",
        "mapreduce.input.fileinputformat.input.dir.recursive": "true",
    }
    builder = spark._jvm.org.apache.spark.sql.classic.SparkSession.builder()
    for name, value in settings.items():
        builder = builder.config(name, value)
    return SparkSession(context, builder.create())
