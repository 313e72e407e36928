"""Message topics (Kafka) as streams of strings, and publishing rows to topics.

The Kafka connector must be on the classpath (``spark-sql-kafka``). Offsets are kept in
the query's checkpoint, which replaces consumer-group offsets: a restart with the same
checkpoint resumes after the last committed record.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def topic_reader_options(servers: str, topic: str, starting_offsets: str = "earliest") -> dict[str, str]:
    return {"kafka.bootstrap.servers": servers, "subscribe": topic,
            "startingOffsets": starting_offsets, "failOnDataLoss": "true"}


def read_topic(spark: SparkSession, servers: str, topic: str, starting_offsets: str = "earliest") -> DataFrame:
    """Records of ``topic`` as ``msg_id``, ``recv_ts`` (broker time), ``value`` string.

    Offsets repeat in every partition, so ``msg_id`` holds the partition above 48 bits of offset.
    """
    raw = spark.readStream.format("kafka").options(**topic_reader_options(servers, topic, starting_offsets)).load()
    return records_of(raw)


def records_of(raw: DataFrame) -> DataFrame:
    """The columns of a topic's rows that the jobs use."""
    msg_id = F.shiftleft(F.col("partition").cast("bigint"), 48).bitwiseOR(F.col("offset"))
    return raw.select(msg_id.alias("msg_id"), F.col("timestamp").alias("recv_ts"),
                      F.col("value").cast("string").alias("value"),
                      F.col("partition").alias("topic_partition"))


def topic_messages(df: DataFrame, topic: str | None = None, key_col: str | None = None,
                   value_col: str = "value") -> DataFrame:
    """Shape rows as topic messages: ``topic, key, value`` strings.

    With ``topic=None`` the rows must carry their own ``topic`` column (per-record routing).
    Rows with a null value are not messages.
    """
    topic_c = F.lit(topic) if topic is not None else F.col("topic")
    key_c = F.col(key_col).cast("string") if key_col else F.lit(None).cast("string")
    return df.filter(F.col(value_col).isNotNull()).select(
        topic_c.alias("topic"), key_c.alias("key"), F.col(value_col).cast("string").alias("value"))


def write_topic(messages: DataFrame, servers: str, checkpoint: str | None = None,
                available_now: bool = True) -> StreamingQuery | None:
    """Publish ``topic, key, value`` rows: a stream through the Kafka sink, or a batch write.

    Spark's Kafka sink takes no record timestamp; time belongs in the payload.
    """
    if messages.isStreaming:
        w = (messages.writeStream.format("kafka").option("kafka.bootstrap.servers", servers)
             .option("checkpointLocation", checkpoint))
        if available_now:
            w = w.trigger(availableNow=True)
        return w.start()
    messages.write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    return None
