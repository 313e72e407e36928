"""Streaming sinks that survive retries, stops and restarts.

* ``append_to_table``: the file sink with a checkpoint; each micro-batch is committed once.
* ``changelog``: update-mode output written by ``foreachBatch`` into ``batch_id=N`` folders
  with dynamic partition overwrite, so a retried batch replaces its own rows only.
  ``current_rows`` folds the changelog to the current rows, starting from the last snapshot
  if the changelog is compacted; ``latest_state`` does so for the last value of each key.
* ``write_branches``: one read, several outputs per micro-batch (persisted once).

Every sink needs a checkpoint folder; a restart with the same folder resumes where the
previous run stopped, a new folder starts a fresh run.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _trigger(writer, available_now: bool, processing_time: str | None):
    if processing_time:
        return writer.trigger(processingTime=processing_time)
    if available_now:
        return writer.trigger(availableNow=True)
    return writer


def finish(query: StreamingQuery, wait: bool) -> StreamingQuery:
    if wait:
        query.awaitTermination()
        if query.exception() is not None:
            raise query.exception()
    return query


def append_to_table(df: DataFrame, path: str, checkpoint: str, fmt: str = "parquet",
                    partition_by: Sequence[str] = (), available_now: bool = True,
                    processing_time: str | None = None, wait: bool = True) -> StreamingQuery:
    """Append-mode stream into a file table (exactly once through the sink's log)."""
    w = (df.writeStream.format(fmt).outputMode("append").option("checkpointLocation", checkpoint)
         .option("path", path))
    if partition_by:
        w = w.partitionBy(*partition_by)
    return finish(_trigger(w, available_now, processing_time).start(), wait)


def write_batch(batch: DataFrame, path: str, batch_id: int, fmt: str = "parquet") -> None:
    """Write one micro-batch under ``path/batch_id=N``, replacing only that folder.

    An empty batch leaves an empty table with its columns. Batch 0 begins a fresh run and
    replaces what ``path`` held before.
    """
    if batch_id == 0:
        (batch.limit(0).withColumn("batch_id", F.lit(0)).write.mode("overwrite")
         .option("partitionOverwriteMode", "static").partitionBy("batch_id").format(fmt).save(path))
    batch.write.mode("overwrite").format(fmt).save(f"{path}/batch_id={batch_id}")


#: Merges rows of a changelog into current ones. Applied to its own result and further rows, it
#: must give what it gives for all rows at once.
Fold = Callable[[DataFrame], DataFrame]


def latest_by_batch(keys: Sequence[str]) -> Fold:
    """Keep the row of each key from the last batch that has one."""
    def fold(rows: DataFrame) -> DataFrame:
        values = [c for c in rows.columns if c not in keys]
        return rows.groupBy(*keys).agg(F.max_by(F.struct(*values), "batch_id").alias("_last")).select(*keys, "_last.*")
    return fold


def changelog(df: DataFrame, path: str, checkpoint: str, output_mode: str = "update",
              available_now: bool = True, processing_time: str | None = None, wait: bool = True,
              prepare: Fold | None = None, fold: Fold | None = None, compact_every: int = 100) -> StreamingQuery:
    """Write each trigger's changed rows (update mode) or whole result (complete mode).

    ``prepare`` is applied to each micro-batch first. With a ``fold``, every ``compact_every``
    batches the current rows are also saved as a snapshot; pass the same one to ``current_rows``.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        write_batch(prepare(batch) if prepare else batch, path, batch_id)
        if fold and (batch_id + 1) % compact_every == 0:
            current_rows(df.sparkSession, path, fold, batch_id).write.mode("overwrite").parquet(_snapshot(path, batch_id))
    w = (df.writeStream.outputMode(output_mode).option("checkpointLocation", checkpoint)
         .foreachBatch(sink))
    return finish(_trigger(w, available_now, processing_time).start(), wait)


def read_changelog(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


def _snapshot(path: str, batch_id: int) -> str:
    return f"{path}-snapshots/{batch_id}"


def complete_snapshots(spark: SparkSession, path: str) -> list[int]:
    """Batches up to which a snapshot exists; one that was interrupted has no success mark."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}-snapshots/*/_SUCCESS")
    found = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).globStatus(folder) or []
    return sorted(int(status.getPath().getParent().getName()) for status in found)


def current_rows(spark: SparkSession, path: str, fold: Fold, through: int | None = None) -> DataFrame:
    """Current rows, with a ``batch_id``: the last snapshot merged with the batches after it.

    ``through`` leaves out later batches, and snapshots that hold them or that batch itself, which
    may be the remains of an attempt that failed.
    """
    rows = read_changelog(spark, path)
    if through is not None:
        rows = rows.where(F.col("batch_id") <= through)
    usable = [n for n in complete_snapshots(spark, path) if through is None or n < through]
    if usable:
        rows = spark.read.parquet(_snapshot(path, usable[-1])).unionByName(rows.where(F.col("batch_id") > usable[-1]))
    return fold(rows)


def latest_state(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """Current value per key: the row from the highest ``batch_id`` that changed it."""
    return current_rows(spark, path, latest_by_batch(keys)).drop("batch_id")


def last_snapshot(spark: SparkSession, path: str) -> DataFrame:
    """Rows of the last batch of a complete-mode changelog (the whole current result)."""
    changes = read_changelog(spark, path)
    last = changes.agg(F.max("batch_id").alias("m"))
    return changes.join(F.broadcast(last), changes["batch_id"] == last["m"]).drop("m", "batch_id")


def write_branches(df: DataFrame, branches: dict[str, Callable[[DataFrame], DataFrame]], root: str,
                   checkpoint: str, text_branches: Sequence[str] = (), available_now: bool = True,
                   processing_time: str | None = None, wait: bool = True) -> StreamingQuery:
    """Land one stream as several outputs, each in ``root/<branch>``.

    Each micro-batch is persisted once and every branch function runs on it; writes go to
    ``batch_id=N`` folders so a retried batch overwrites, never duplicates, its rows. Branches
    are Parquet tables, but for ``text_branches``, whose one column becomes lines of text.
    """
    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for name, fn in branches.items():
                write_batch(fn(batch), f"{root}/{name}", batch_id, "text" if name in text_branches else "parquet")
        finally:
            batch.unpersist()
    w = df.writeStream.option("checkpointLocation", checkpoint).foreachBatch(sink)
    return finish(_trigger(w, available_now, processing_time).start(), wait)
