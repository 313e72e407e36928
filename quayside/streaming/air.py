"""Streaming air quality: per-reading verdicts, running means as keyed state, summaries.

* ``reading_classification_job``: stateless; a stream-static join to the thresholds.
* ``running_air_quality_job`` and ``air_quality_monitor_job``: each trigger numbers and adds up
  its readings in blocks, as the batch job does, and continues from a small table of counts
  and sums per pollutant that the trigger before left. No task holds a whole pollutant.
  Batches must arrive in order (files of a feed in name order, lines within a file by number).
* ``pollutant_summary_job``: count and mean per pollutant with partial aggregation,
  emitted in update mode for the pollutants a trigger changed.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import air
from quayside.streaming import sinks

CARRIED = "pollutant string, carried_n bigint, carried_sum double"


def reading_classification_job(spark: SparkSession, readings: DataFrame, thresholds: DataFrame,
                               out: str) -> DataFrame:
    verdicts = air.classify_readings(readings, thresholds).select(
        "line_id", "pollutant", "value", "threshold", "verdict")
    sinks.append_to_table(verdicts, f"{out}/verdicts", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/verdicts")


def _continue_means(spark: SparkSession, readings: DataFrame, thresholds: DataFrame, out: str,
                    branches: dict[str, Callable[[DataFrame], DataFrame]]) -> None:
    """Write ``branches`` of each trigger's readings with their ``n`` and ``running_mean``.

    ``out/carried`` holds the counts and sums after each batch. A batch that is tried again starts
    from those of the batch before it, so it writes the same rows again.
    """
    judged = air.with_threshold(readings, thresholds).select(
        "line_id", "file_name", "line_no", "pollutant", "value", "threshold")

    def sink(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        carried = spark.read.parquet(f"{out}/carried/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], CARRIED)
        added = batch.groupBy("pollutant").agg(F.count("*").alias("carried_n"), F.sum("value").alias("carried_sum"))
        after = carried.unionByName(added).groupBy("pollutant").agg(
            F.sum("carried_n").alias("carried_n"), F.sum("carried_sum").alias("carried_sum"))
        sinks.write_batch(after, f"{out}/carried", batch_id)

        n = F.col("n") + F.coalesce("carried_n", F.lit(0))
        total = F.col("running_sum") + F.coalesce("carried_sum", F.lit(0.0))
        running = air.running_stats(batch).join(carried, "pollutant", "left").select(
            "line_id", "pollutant", "value", "threshold", n.alias("n"), (total / n).alias("running_mean"))
        for name, branch in branches.items():
            sinks.write_batch(branch(running), f"{out}/{name}", batch_id)
        batch.unpersist()
    sinks.finish(judged.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(sink).trigger(
        availableNow=True).start(), True)


def running_air_quality_job(spark: SparkSession, readings: DataFrame, thresholds: DataFrame, out: str,
                            min_count: int = air.MIN_COUNT) -> DataFrame:
    """Per-reading expanding-mean verdicts that continue across triggers and restarts."""
    verdict = air.running_verdict(F.col("running_mean"), F.col("threshold")).alias("verdict")
    _continue_means(spark, readings, thresholds, out, {
        "verdicts": lambda rows: rows.where(F.col("n") >= min_count).select("line_id", "pollutant", "n", "running_mean", verdict)})
    return spark.read.parquet(f"{out}/verdicts").drop("batch_id")


def pollutant_summary_job(spark: SparkSession, readings: DataFrame, thresholds: DataFrame, out: str,
                          min_count: int = air.MIN_COUNT) -> DataFrame:
    """Count, mean and verdict per pollutant; the current value per pollutant is returned."""
    summary = (air.with_threshold(readings, thresholds)
               .groupBy("pollutant", "threshold")
               .agg(F.count(F.lit(1)).alias("n"), F.sum("value").alias("total")))
    sinks.changelog(summary, f"{out}/changes", f"{out}/checkpoint", fold=sinks.latest_by_batch(["pollutant"]))
    current = sinks.latest_state(spark, f"{out}/changes", ["pollutant"])
    mean = F.col("total") / F.col("n")
    warm = F.col("n") >= min_count
    return current.select(
        "pollutant", F.col("n").cast("bigint").alias("n"), mean.alias("mean"),
        F.when(warm & (mean >= F.col("threshold")), F.lit("Bad"))
        .when(warm, F.lit("Good")).alias("verdict"))


def air_quality_monitor_job(spark: SparkSession, readings: DataFrame, thresholds: DataFrame, out: str,
                            min_count: int = air.MIN_COUNT) -> DataFrame:
    """Per-reading verdicts and running verdicts from one stream, continued across restarts.

    Writes ``report``, one row for each reading with both verdicts, and ``running_verdicts``, the
    running ones from the warm-up on. Returns the report.
    """
    warm = F.col("n") >= min_count
    verdict = air.reading_verdict(F.col("value"), F.col("threshold"))
    running_verdict = air.running_verdict(F.col("running_mean"), F.col("threshold"))
    _continue_means(spark, readings, thresholds, out, {
        "report": lambda rows: rows.select(
            "line_id", "pollutant", "value", verdict.alias("verdict"), "n", F.when(warm, F.col("running_mean")).alias("running_mean"),
            F.when(warm, running_verdict).alias("running_verdict")),
        "running_verdicts": lambda rows: rows.where(warm).select(
            "line_id", "pollutant", "n", "running_mean", running_verdict.alias("running_verdict"))})
    return spark.read.parquet(f"{out}/report").drop("batch_id")
