"""Word-count jobs over ``sentence_feed`` (text topic records in arrival order)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from quayside.operators import text
from quayside.session import run_folder
from quayside.sources.tables import read_table


def _records(spark: SparkSession, folder: str) -> DataFrame:
    return text.distinct_records(read_table(spark, folder, "sentence_feed"))


def tokenize_words(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize_words(_records(spark, folder).select("msg_id", "value"))


def tokenize_spaces(spark: SparkSession, folder: str) -> DataFrame:
    return text.tokenize_spaces(_records(spark, folder).select("msg_id", "value"))


def prefix_messages(spark: SparkSession, folder: str) -> DataFrame:
    return text.prefix_messages(_records(spark, folder).select("msg_id", "value"))


def space_token_counts(spark: SparkSession, folder: str) -> DataFrame:
    return text.word_counts(text.tokenize_spaces(_records(spark, folder).select("msg_id", "value")))


def batch_word_count(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of lower-cased words, written as a table and read back."""
    counts = text.word_counts(text.tokenize_words(_records(spark, folder).select("msg_id", "value")))
    out = run_folder(spark, "batch_word_count")
    counts.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


# Reference SQL (DuckDB, over the tables as views) stating what the word queries return.
# DuckDB lower-cases with the simple mapping; the full mapping differs only for U+0130
# (capital I with dot above -> i + combining dot), which is spelled out before lower().
_RECORDS_SQL = """
WITH records AS (SELECT DISTINCT msg_id, value FROM sentence_feed)
"""

TOKENIZE_WORDS_SQL = _RECORDS_SQL + r"""
, toks AS (
  SELECT msg_id, list_filter(regexp_split_to_array(lower(replace(value, 'İ', 'i' || chr(775))), '[^A-Za-z0-9_]+'), lambda t: t <> '') AS t
  FROM records WHERE value IS NOT NULL
)
SELECT msg_id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word FROM toks
"""

_SPACE_TOKENS_SQL = _RECORDS_SQL + r"""
, toks AS (
  SELECT msg_id, CASE WHEN regexp_full_match(value, ' +') THEN []::VARCHAR[]
                      ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS t
  FROM records WHERE value IS NOT NULL
), exploded AS (
  SELECT msg_id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word FROM toks
)
"""

TOKENIZE_SPACES_SQL = _SPACE_TOKENS_SQL + """
SELECT msg_id, pos, word FROM exploded
"""

SPACE_TOKEN_COUNTS_SQL = _SPACE_TOKENS_SQL + """
SELECT word, count(*) AS n FROM exploded GROUP BY word
"""

BATCH_WORD_COUNT_SQL = TOKENIZE_WORDS_SQL.replace(
    "SELECT msg_id, CAST(unnest(range(len(t))) AS INTEGER) AS pos, unnest(t) AS word FROM toks",
    "SELECT word, count(*) AS n FROM (SELECT unnest(t) AS word FROM toks) GROUP BY word")

PREFIX_MESSAGES_SQL = _RECORDS_SQL + """
SELECT msg_id, 'Kafka and Flink says: ' || value AS value FROM records WHERE value IS NOT NULL
"""

_WINDOW_RECORDS_SQL = "WITH records AS (SELECT DISTINCT msg_id, recv_ts, value FROM sentence_feed)"

WINDOWED_WORD_COUNT_SQL = _WINDOW_RECORDS_SQL + r"""
, toks AS (
  SELECT recv_ts, CASE WHEN regexp_full_match(value, ' +') THEN []::VARCHAR[]
                       ELSE string_split(regexp_replace(value, ' +$', ''), ' ') END AS t
  FROM records WHERE value IS NOT NULL
), exploded AS (SELECT recv_ts, unnest(t) AS word FROM toks)
SELECT time_bucket(INTERVAL 1 SECOND, recv_ts) AS window_start,
       time_bucket(INTERVAL 1 SECOND, recv_ts) + INTERVAL 1 SECOND AS window_end, word, count(*) AS n
FROM exploded GROUP BY ALL
"""

TOPIC_WORD_COUNT_SQL = _WINDOW_RECORDS_SQL + r"""
, toks AS (
  SELECT recv_ts, string_split(regexp_replace('Kafka and Flink says: ' || value, ' +$', ''), ' ') AS t
  FROM records WHERE value IS NOT NULL
), exploded AS (SELECT recv_ts, unnest(t) AS word FROM toks)
SELECT make_timestamp(CAST(floor(epoch_us(recv_ts) / 10000) AS BIGINT) * 10000) AS window_start,
       make_timestamp(CAST(floor(epoch_us(recv_ts) / 10000) AS BIGINT) * 10000 + 10000) AS window_end,
       word, count(*) AS n
FROM exploded GROUP BY ALL
"""

TOPIC_PUBLISHER_SQL = """
SELECT 'topic' AS topic, CAST(NULL AS VARCHAR) AS key, value
FROM (SELECT DISTINCT msg_id, value FROM sentence_feed) WHERE value IS NOT NULL
"""
