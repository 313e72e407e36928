"""Single values that are easy to get wrong. All inputs are made up."""

import pytest
from pyspark.sql import functions as F

from quayside.functions.text import decimal_text
from quayside.functions.tokens import space_tokens
from quayside.operators.air import merge_feeds
from quayside.operators.vessels import parse_vessel_json
from quayside.sources.topic import records_of, topic_messages


def test_numbers_print_all_their_digits(spark):
    expected = {8.333333333333334e-06: "0.000008333333333333334", 1e-20: "0." + "0" * 19 + "1", 1.5: "1.5", 0.0: "0.0",
                -2.5e-7: "-0.00000025", 1e7: "10000000.0", 1.2345678912e8: "123456789.12", 1e22: "1" + "0" * 22 + ".0", -100.0: "-100.0"}
    rows = spark.createDataFrame([(x,) for x in expected], "x double").select("x", decimal_text(F.col("x")).alias("t"))
    assert {r.x: r.t for r in rows.collect()} == expected


def test_only_top_level_keys_of_a_message_count(spark):
    values = ['{"prev":{"mmsi":9,"sog":3.10,"x":1,"y":2},"_ais_type":"dynamic","x":5.0,"y":6.0,"mmsi":7}',
              '{"_ais_type":"dynamic","mmsi":8,"x":5,"y":6,"sog":1.20,"relay":{"a":{"mmsi":1},"mmsi":2}}']
    rows = parse_vessel_json(spark.createDataFrame([(v,) for v in values], "value string")).collect()
    assert [(r.mmsi, r.sog_text, r.lat) for r in rows] == [("7", "", 5.0), ("8", "1.20", 5.0)]


def test_space_tokens_before_a_final_newline(spark):
    rows = spark.createDataFrame([("a  \n",), ("a  ",), ("  ",), (" \n",)], "v string").select(space_tokens(F.col("v")).alias("t"))
    assert [r.t for r in rows.collect()] == [["a", "", "\n"], ["a"], [], ["", "\n"]]


def test_topic_records_differ_between_partitions(spark):
    raw = spark.createDataFrame([(0, 5, "a"), (1, 5, "b")], "partition int, offset long, v string").selectExpr(
        "partition", "offset", "cast(v as binary) value", "current_timestamp() timestamp")
    records = records_of(raw).collect()
    assert len({r.msg_id for r in records}) == 2 and {r.value for r in records} == {"a", "b"}


def test_topic_messages_have_the_sink_columns(spark):
    rows = spark.createDataFrame([(1, "a"), (2, None)], "id int, value string")
    assert [tuple(r) for r in topic_messages(rows, "news", "id").collect()] == [("news", "1", "a")]


def test_feeds_merge_by_name_and_must_agree(spark):
    a, b = spark.createDataFrame([(1, "x")], "n int, t string"), spark.createDataFrame([("y", 2)], "t string, n int")
    assert sorted(map(tuple, merge_feeds(a, b).collect())) == [(1, "x"), (2, "y")]
    with pytest.raises(Exception, match="n"):
        merge_feeds(a, b.withColumnRenamed("n", "m")).collect()
