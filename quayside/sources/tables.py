"""Named Parquet tables in a folder, read as batch or as a stream.

A folder holds one ``NAME.parquet`` per table, either a single file or a folder of parts.
Streams read the same files through the file source, so a table stands in for a topic and
files added later are picked up by the next trigger.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def is_directory(spark: SparkSession, path: str) -> bool:
    """True when ``path`` is a folder on the session's file system (a metadata call only)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(hpath) and fs.getFileStatus(hpath).isDirectory()


def qualified_path(spark: SparkSession, path: str) -> str:
    """``path`` as a fully qualified URI string, the form file metadata columns use."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.makeQualified(hpath).toString()


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch read of table ``name``; filters and projections push into the Parquet scan."""
    return spark.read.parquet(table_path(folder, name))


def stream_table(spark: SparkSession, folder: str, name: str,
                 max_files_per_trigger: int | None = None) -> DataFrame:
    """Streaming read of table ``name``.

    A folder table streams its part files; a single-file table streams ``NAME*.parquet``
    from its parent folder, so files dropped beside it later join the stream.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}*.parquet").parquet(folder)
