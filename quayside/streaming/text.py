"""Streaming word counts: running (never expiring), windowed, and topic publishing."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import text
from quayside.sources.topic import topic_messages
from quayside.streaming import sinks


def running_word_counts(records: DataFrame) -> DataFrame:
    """Count so far per lower-cased word over de-duplicated records (update mode)."""
    return text.word_counts(text.tokenize_words(text.distinct_records(records)))


def running_word_count_job(spark: SparkSession, records: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Run the running count to the end of the available input.

    Writes the changelog (one row per changed word per trigger) under ``out/changes`` and
    returns ``(updates, final counts)``; the final counts fold the changelog per word.
    """
    sinks.changelog(running_word_counts(records), f"{out}/changes", f"{out}/checkpoint", fold=sinks.latest_by_batch(["word"]))
    return (sinks.read_changelog(spark, f"{out}/changes"),
            sinks.latest_state(spark, f"{out}/changes", ["word"]))


def windowed_counts_job(spark: SparkSession, tokens: DataFrame, time_col: str, duration: str,
                        out: str) -> DataFrame:
    """Per-window token counts that late records still correct.

    Update mode with an idempotent changelog emits every window, including the last
    ones of a finite input that append mode would hold back; the result is the latest
    count per window and token.
    """
    counts = text.windowed_word_counts(tokens, time_col, duration)
    keys = ["window_start", "window_end", "word"]
    sinks.changelog(counts, f"{out}/changes", f"{out}/checkpoint", fold=sinks.latest_by_batch(keys))
    return sinks.latest_state(spark, f"{out}/changes", keys).select(*keys, "n")


def windowed_word_count_job(spark: SparkSession, records: DataFrame, out: str,
                            duration: str = "1 second") -> DataFrame:
    """Space-separated tokens per tumbling window of arrival time."""
    recs = text.distinct_records(records).select("msg_id", "recv_ts", "value")
    tokens = text.tokenize_spaces(recs, id_col="recv_ts")
    return windowed_counts_job(spark, tokens, "recv_ts", duration, out)


def topic_word_count_job(spark: SparkSession, records: DataFrame, out: str,
                         duration: str = "10 milliseconds") -> DataFrame:
    """Label every message, then count space-separated tokens per 10 ms window of arrival time."""
    recs = text.prefix_messages(
        text.distinct_records(records).select("msg_id", "recv_ts", "value"))
    tokens = text.tokenize_spaces(recs, id_col="recv_ts")
    return windowed_counts_job(spark, tokens, "recv_ts", duration, out)


def late_data_word_count_job(spark: SparkSession, records: DataFrame, out: str,
                             duration: str = "1 second", watermark: str = "30 seconds") -> DataFrame:
    """Per-second word counts by producer time ``sent_ts``.

    One watermark, ``watermark`` behind the newest producer time seen, serves both the
    de-duplication (copies share ``sent_ts``) and the windows: records older than it are
    dropped, and each window is written once, when the watermark passes its end. Windows
    still open when the input stops are written by a later trigger that moves the
    watermark past them.
    """
    recs = text.distinct_records(records, time_col="sent_ts", watermark=watermark).select(
        "msg_id", "sent_ts", "value")
    tokens = text.tokenize_words(recs, id_col="sent_ts")
    counts = text.windowed_word_counts(tokens, "sent_ts", duration)
    sinks.append_to_table(counts, f"{out}/windows", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/windows")


def topic_publisher_job(spark: SparkSession, records: DataFrame, out: str, topic: str = "topic") -> DataFrame:
    """Publish every record's sentence to ``topic``; the messages land in ``out/messages``.

    With a broker, pass the same messages to ``quayside.sources.topic.write_topic``.
    """
    messages = topic_messages(text.distinct_records(records), topic)
    sinks.append_to_table(messages, f"{out}/messages", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/messages")
