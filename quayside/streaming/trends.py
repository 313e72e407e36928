"""Words on the rise in a stream of sentences."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.operators import text
from quayside.streaming import sinks

WINDOW = "5 minutes"
BEST = 10


def rising_words(counts: DataFrame, duration: str = WINDOW, best: int = BEST) -> DataFrame:
    """The words whose count grew most from one window to the next, ranked from 1.

    Takes ``window_start, word, n``; rows of the same word and window add up. Each count also enters
    the next window as a loss, so no window is joined with the one before it.
    """
    after = F.col("window_start") + F.expr(f"interval {duration}")
    changes = counts.select("window_start", "word", "n", F.col("n").alias("rise")).unionByName(
        counts.select(after.alias("window_start"), "word", F.lit(0).cast("bigint").alias("n"), (-F.col("n")).alias("rise")))
    totals = changes.groupBy("window_start", "word").agg(F.sum("n").alias("n"), F.sum("rise").alias("rise")).where("rise > 0")
    rank = F.row_number().over(Window.partitionBy("window_start").orderBy(F.desc("rise"), "word"))
    return totals.select("window_start", rank.alias("rank"), "word", "n", "rise").where(F.col("rank") <= best)


def trending_words_job(spark: SparkSession, records: DataFrame, out: str, duration: str = WINDOW, best: int = BEST,
                       interval: str | None = None) -> DataFrame:
    """Rank each window's words in every trigger that changes it, and return the last rankings.

    ``out/counts`` holds the words that each trigger added. The rankings in ``out/rankings`` come with a
    row of rank 0 for each window, so that one whose words no longer rise replaces the earlier ranking.
    Late records correct the window they belong to and the next one. The job stops at the end of the
    input, or goes on for ever if given an ``interval``.
    """
    tokens = text.tokenize_words(text.distinct_records(records.select("msg_id", "recv_ts", "value")), id_col="recv_ts")
    step = F.expr(f"interval {duration}")

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(text.windowed_word_counts(batch, "recv_ts", duration).drop("window_end"), f"{out}/counts", batch_id)
        counts = spark.read.parquet(f"{out}/counts")
        added = counts.where(F.col("batch_id") == batch_id).select("window_start").distinct()
        filled = counts.select("window_start").distinct()
        changed = added.unionByName(added.select((F.col("window_start") + step).alias("window_start")).join(filled, "window_start", "left_semi")).distinct()
        near = changed.unionByName(changed.select((F.col("window_start") - step).alias("window_start"))).distinct()
        ranked = rising_words(counts.join(near, "window_start", "left_semi"), duration, best).join(changed, "window_start", "left_semi")
        marks = changed.select("window_start", F.lit(0).alias("rank"))
        sinks.write_batch(ranked.unionByName(marks, allowMissingColumns=True), f"{out}/rankings", batch_id)

    writer = tokens.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(sink)
    sinks.finish((writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start(), True)
    rankings = spark.read.parquet(f"{out}/rankings")
    last = rankings.where("rank = 0").groupBy("window_start").agg(F.max("batch_id").alias("batch_id"))
    return rankings.where("rank > 0").join(last, ["window_start", "batch_id"], "left_semi").drop("batch_id")
