"""Evaluate expensive column expressions once per row.

The optimizer substitutes a projected column into every later reference, so a parsed
JSON struct or an array fold referenced by ten output columns is computed ten times,
and filters pushed below the projection compute it again. Producing the values from a
generator (``inline`` of a one-element array of structs) evaluates them exactly once per
row; later projections and filters read the generated columns.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def with_columns_once(df: DataFrame, columns: dict[str, Column], keep: Sequence[str] | None = None) -> DataFrame:
    """``df`` with ``columns`` added, each computed once per row (``keep``: columns kept)."""
    keep = list(df.columns if keep is None else keep)
    fields = F.struct(*[expr.alias(name) for name, expr in columns.items()])
    return df.select(*keep, F.inline(F.array(fields)))
