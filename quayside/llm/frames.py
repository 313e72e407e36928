"""Small DataFrame helpers the corpus operators share."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from quayside.session import run_folder


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def saved_at(df: DataFrame) -> tuple[DataFrame, str]:
    """Write ``df`` as a table in the shared checkpoint folder; go on from there, and name its folder.

    Tables of numbers take a fraction of the room that serialised rows take.
    """
    table = run_folder(df.sparkSession, "saved")
    df.write.parquet(table)
    return df.sparkSession.read.schema(df.schema).parquet(table), table


def saved(df: DataFrame) -> DataFrame:
    return saved_at(df)[0]


def remove(spark: SparkSession, table: str) -> None:
    """Remove a table that ``saved_at`` wrote in this run and that nothing reads any more."""
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(table)
    path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(path, True)


def spread(df: DataFrame) -> DataFrame:
    """Deal an aggregated table out again before it is joined.

    A join then shuffles both of its sides itself, which lets adaptive execution split a key
    that holds a large share of the other side's rows.
    """
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")))


def quoted(name: str) -> Column:
    """A column by its exact name, dots included."""
    return F.col("`" + name.replace("`", "``") + "`")


def row_key(text: str = "text", doc_id: str = "doc_id") -> Column:
    """Tells rows apart that repeat an id with another text."""
    return F.xxhash64(F.col(doc_id), F.col(text))


def extended(df: DataFrame, fields: str) -> StructType:
    """Schema of ``df`` followed by the fields of a DDL string."""
    return StructType([*df.schema.fields, *StructType.fromDDL(fields).fields])
