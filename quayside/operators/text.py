"""Word frequency: record de-duplication, tokenizers, labels and counts.

Topic records may be delivered more than once (same ``msg_id``, identical row). Batch
input drops the copies with one aggregate on ``msg_id`` (partial aggregation first);
streams remember the keys seen, so a record that arrives late still counts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.functions.tokens import space_tokens, word_tokens

#: The fixed label prepended to every topic message before it is tokenized.
TOPIC_LABEL = "Kafka and Flink says: "


def distinct_records(records: DataFrame, key: str = "msg_id", time_col: str = "recv_ts",
                     watermark: str | None = None) -> DataFrame:
    """One row per record: copies share ``key`` and every other column.

    A stream keeps every key in its state store. ``watermark`` bounds that state, but also
    drops records that are later than it, copies or not.
    """
    if records.isStreaming and watermark:
        return records.withWatermark(time_col, watermark).dropDuplicates([key, time_col])
    return records.dropDuplicates([key])


def _explode_tokens(records: DataFrame, tokens, id_col: str) -> DataFrame:
    keep = [c for c in (id_col,) if c in records.columns]
    return (records.filter(F.col("value").isNotNull())
            .select(*keep, F.posexplode(tokens).alias("pos", "word"))
            .withColumn("pos", F.col("pos").cast("int")))


def tokenize_words(records: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """One row per lower-cased word token: ``msg_id, pos, word`` (``pos`` 0-based)."""
    return _explode_tokens(records, word_tokens(F.col("value")), id_col)


def tokenize_spaces(records: DataFrame, id_col: str = "msg_id") -> DataFrame:
    """One row per raw space-separated token: ``msg_id, pos, word``."""
    return _explode_tokens(records, space_tokens(F.col("value")), id_col)


def prefix_messages(records: DataFrame, prefix: str = TOPIC_LABEL) -> DataFrame:
    """Prepend ``prefix`` to every non-null message; other columns are kept."""
    return (records.filter(F.col("value").isNotNull())
            .withColumn("value", F.concat(F.lit(prefix), F.col("value"))))


def word_counts(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct token (exact comparison), ``word, n``."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def windowed_word_counts(tokens: DataFrame, time_col: str, duration: str,
                         watermark: str | None = None) -> DataFrame:
    """Occurrences per tumbling window of ``time_col`` and token.

    Windows are aligned to the epoch, start inclusive, end exclusive. With ``watermark``
    (for example ``"30 seconds"``) records later than the watermark are dropped and each
    window is final once the watermark passes its end.
    """
    if watermark:
        tokens = tokens.withWatermark(time_col, watermark)
    return (tokens.groupBy(F.window(time_col, duration).alias("w"), "word")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                    "word", "n"))
