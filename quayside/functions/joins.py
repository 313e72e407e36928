"""Join helpers: broadcast a side only when its measured size allows it, or never."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest lookup side, in rows, that is shipped whole to every task.
BROADCAST_MAX_ROWS = 2_000_000


def broadcast_if_small(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS) -> DataFrame:
    """Hint a broadcast join for ``df`` when it holds at most ``max_rows`` rows.

    The row count is measured (one small job over a lookup table); above the bound the
    side is returned unhinted, so the planner falls back to a shuffle join and adaptive
    execution can still split skewed partitions.
    """
    if df.isStreaming:
        return df
    if df.limit(max_rows + 1).count() <= max_rows:
        return F.broadcast(df)
    return df


def shuffled(df: DataFrame) -> DataFrame:
    """``df`` as the side of a join that grows with the other side.

    Left to itself, Spark judges a saved table by its compressed size and sends it through the driver
    to all tasks.
    """
    return df.hint("merge")
