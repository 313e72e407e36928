import datetime as dt

from pyspark.sql import functions as F

from quayside.operators import text
from quayside.plans import text as plans


def records(spark, values):
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = [(i, base + dt.timedelta(seconds=i), base + dt.timedelta(seconds=i), v) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, "msg_id long, sent_ts timestamp, recv_ts timestamp, value string")


def tokens(df):
    return [(r.msg_id, r.pos, r.word) for r in df.orderBy("msg_id", "pos").collect()]


def test_word_tokens(spark):
    out = tokens(text.tokenize_words(records(spark, ["Café it_s don’t", "İstanbul ΑΒΓ", None, "  "])))
    assert out == [(0, 0, "caf"), (0, 1, "it_s"), (0, 2, "don"), (0, 3, "t"), (1, 0, "i"), (1, 1, "stanbul")]


def test_space_tokens(spark):
    out = tokens(text.tokenize_spaces(records(spark, [" a  b  ", "", "  ", "x\ty", None])))
    assert out == [(0, 0, ""), (0, 1, "a"), (0, 2, ""), (0, 3, "b"), (1, 0, ""), (3, 0, "x\ty")]


def test_prefix_counts_label_once_per_message(spark):
    df = text.prefix_messages(records(spark, ["hi", "", None]))
    assert [r.value for r in df.orderBy("msg_id").collect()] == ["Kafka and Flink says: hi", "Kafka and Flink says: "]
    counts = {r.word: r.n for r in text.word_counts(text.tokenize_spaces(df)).collect()}
    assert counts["Kafka"] == 2 and counts["says:"] == 2 and counts["hi"] == 1


def test_copies_count_once(spark):
    df = records(spark, ["a b", "a"])
    doubled = df.unionByName(df.filter("msg_id = 0"))
    counts = {r.word: r.n for r in text.word_counts(text.tokenize_words(text.distinct_records(doubled))).collect()}
    assert counts == {"a": 2, "b": 1}


def test_batch_counts_cover_every_token(spark, tables):
    counts = plans.batch_word_count(spark, tables)
    toks = plans.tokenize_words(spark, tables)
    assert counts.agg(F.sum("n")).first()[0] == toks.count()
    assert counts.filter(F.col("word").rlike("[^a-z0-9_]")).count() == 0
