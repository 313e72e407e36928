"""Text files as line tables (one row per line, with file and 1-based line number).

Line numbers are exact without funnelling a file through one task: each file split is
read in parallel, its rows are numbered by their position in the split, and every split
is shifted by the number of lines in the earlier splits of its file. The per-split counts
form a table of one row per split, which is tiny next to the data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.sources.tables import qualified_path

LINE_COLUMNS = ["file_name", "line_no", "value"]


def _strip_cr(col):
    """Drop one trailing carriage return, so CRLF and LF endings read alike."""
    return F.regexp_replace(col, r"\r\z", "")


def _relative_name(file_path_col, root_uri: str):
    prefix = root_uri.rstrip("/") + "/"
    return F.when(file_path_col.startswith(prefix),
                  F.substring(file_path_col, len(prefix) + 1, 1 << 30)).otherwise(file_path_col)


def read_lines(spark: SparkSession, path: str, streaming: bool = False,
               max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every text file under ``path`` as ``file_name, line_no, value``.

    ``file_name`` is the path relative to ``path``; ``value`` is the line without ``\\n`` or
    ``\\r\\n``. Empty lines are kept; a last line without a newline still counts. With
    ``streaming=True`` new files are read as they land, each file whole within one batch
    (so a streamed file must fit in one task; batch reads split large files).
    """
    root_uri = qualified_path(spark, path)
    if streaming:
        reader = (spark.readStream.format("binaryFile").option("recursiveFileLookup", "true")
                  .schema("path string, modificationTime timestamp, length long, content binary"))
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
        files = reader.load(path).select(
            _relative_name(F.col("path"), root_uri).alias("file_name"),
            F.split(F.decode(F.col("content"), "UTF-8"), "\n", -1).alias("parts"))
        # A file ending in a newline leaves one empty element after it, which is no line.
        files = files.select("file_name", F.when(
            (F.size("parts") > 0) & (F.element_at("parts", -1) == ""),
            F.slice("parts", 1, F.size("parts") - 1)).otherwise(F.col("parts")).alias("parts"))
        return files.select("file_name", F.posexplode("parts").alias("pos", "value")).select(
            "file_name", (F.col("pos") + 1).cast("bigint").alias("line_no"),
            _strip_cr(F.col("value")).alias("value"))

    raw = (spark.read.option("lineSep", "\n").option("recursiveFileLookup", "true").text(path)
           .select(F.col("_metadata.file_path").alias("file_path"),
                   F.col("_metadata.file_block_start").alias("block_start"),
                   F.monotonically_increasing_id().alias("row_id"),
                   "value"))
    splits = (raw.groupBy("file_path", "block_start")
              .agg(F.count(F.lit(1)).alias("n"), F.min("row_id").alias("first_row_id")))
    before = Window.partitionBy("file_path").orderBy("block_start").rowsBetween(
        Window.unboundedPreceding, -1)
    splits = splits.withColumn("offset", F.coalesce(F.sum("n").over(before), F.lit(0)))
    return (raw.join(splits, ["file_path", "block_start"])
            .select(_relative_name(F.col("file_path"), root_uri).alias("file_name"),
                    (F.col("offset") + F.col("row_id") - F.col("first_row_id") + 1)
                    .cast("bigint").alias("line_no"),
                    _strip_cr(F.col("value")).alias("value")))


def line_table_as_lines(lines: DataFrame) -> DataFrame:
    """A line table (``file_name, line_no, line``) in the reader's shape, keeping ``line_id``."""
    cols = [c for c in ("line_id",) if c in lines.columns]
    return lines.select(*cols, "file_name", "line_no", F.col("line").alias("value"))


def with_line_ids(lines: DataFrame) -> DataFrame:
    """Add a ``line_id`` (64-bit hash of file name and line number) and name the text ``line``."""
    return lines.select(F.xxhash64("file_name", "line_no").alias("line_id"), "file_name", "line_no",
                        F.col("value").alias("line"))
