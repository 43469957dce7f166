"""List directories and manage small marker files on any Hadoop-compatible file system."""

from collections.abc import Iterator
from contextlib import closing

from pyspark.sql import SparkSession


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def is_folder(spark: SparkSession, path: str) -> bool:
    """Return whether ``path``, which must exist, is a directory."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.getFileStatus(hadoop_path).isDirectory()


def is_write_complete(spark: SparkSession, path: str) -> bool:
    """Return whether a Spark write to ``path`` completed, based on its ``_SUCCESS`` marker."""
    return exists(spark, f"{path}/_SUCCESS")


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``, including the file system scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the paths that match a Hadoop glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or []]


def read_file_headers(
    spark: SparkSession, path: str, num_bytes: int
) -> Iterator[tuple[str, bytes]]:
    """Yield the path and first ``num_bytes`` bytes of each non-empty, non-hidden file under ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    for status in fs.listStatus(hadoop_path):
        entry_path = status.getPath()
        if entry_path.getName().startswith(("_", ".")):
            continue
        if status.isDirectory():
            yield from read_file_headers(spark, entry_path.toString(), num_bytes)
        elif status.getLen():
            with closing(fs.open(entry_path)) as stream:
                yield entry_path.toString(), bytes(stream.readNBytes(num_bytes))


def write_small_file(spark: SparkSession, path: str, text: str) -> None:
    """Create or overwrite a single UTF-8 file without triggering a Spark job."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, True)
    try:
        stream.write(bytearray(text, "utf-8"))
    finally:
        stream.close()


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path
