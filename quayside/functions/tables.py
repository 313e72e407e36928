"""Intermediate tables in the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from quayside.session import run_folder


def saved(df: DataFrame, name: str = "saved") -> DataFrame:
    """Write ``df`` as a table of its own and go on from there.

    What follows neither derives the rows again nor loses them with an executor.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
