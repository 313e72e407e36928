import json
import math

import pytest

from quayside.operators import vessels as vs


# Vessel messages here are made up for the test, including deliberately broken JSON.


def feed(spark, values):
    return spark.createDataFrame(list(enumerate(values)), "msg_id long, value string")


def test_quoted_and_unquoted_numbers_mean_the_same(spark):
    rows = vs.parse_vessel_json(feed(spark, [
        '{"_ais_type": "dynamic", "mmsi": 201000001, "x": 5.5, "y": 55.25, "sog": 10.0, "tagblock_timestamp": 1772409660}',
        '{"_ais_type": "dynamic", "mmsi": "201000001", "x": "5.5", "y": "55.25", "sog": "10.0", "tagblock_timestamp": "1772409660"}',
        '{bad', '', None, "keepalive 3", '{"_ais_type": "dynamic", "mmsi": 1, "x": "N/A", "y": 3}',
        '{"_ais_type": "static", "x": 1}'])).orderBy("msg_id").collect()
    assert [(r.mmsi, r.lat, r.lon, r.sog, r.sog_text, r.time_text) for r in rows[:2]] == \
        [("201000001", 5.5, 55.25, 10.0, "10.0", "1772409660")] * 2
    assert [r.malformed for r in rows] == [False, False, True, True, True, True, True, True]
    assert all(r.error for r in rows[2:]) and rows[0].error is None
    assert str(rows[0].ts) == "2026-03-02 00:01:00"


def test_type_selection_is_exact(spark):
    parsed = vs.parse_vessel_json(feed(spark, [
        '{"_ais_type": "dynamic", "mmsi": 1, "x": 1, "y": 1}', '{"_ais_type": "static", "mmsi": 2}',
        '{"_ais_type": "Dynamic", "mmsi": 3, "x": 1, "y": 1}', '{"mmsi": 4}']))
    assert [r.msg_id for r in vs.of_type(parsed, "dynamic").collect()] == [0]
    assert [r.msg_id for r in vs.of_type(parsed, "static").collect()] == [1]


def test_box_edges_in_float(spark):
    parsed = vs.parse_vessel_json(feed(spark, [
        f'{{"_ais_type": "dynamic", "mmsi": {i}, "x": {x}, "y": {y}}}'
        for i, (x, y) in enumerate([(0, 0), (50, 100), (50, 100.000001), (-0.5, 50), (0.5, 100.0001)])]))
    alerts = vs.intrusion_messages(vs.box_intrusions(vs.positions(parsed)))
    got = {r.msg_id: r.message for r in alerts.collect()}
    assert sorted(got) == [0, 1, 2]
    assert got[0] == "Boat 0 entered the zone with position 0.0, 0.0 at time  with speed over ground "
    assert got[2].startswith("Boat 2 entered the zone with position 50.0, 100.0 ")


def test_copies_give_one_row(spark, tables):
    from quayside.plans import vessels as plans
    df = plans.parse_vessel_json(spark, tables)
    assert df.count() == df.select("msg_id").distinct().count()


def plain_verdict(value):
    """What is wrong with a message, by the standard library's JSON parser."""
    def refuse(name):
        raise ValueError(name)

    def number(x):
        try:
            return not isinstance(x, bool) and math.isfinite(float(x))
        except (TypeError, ValueError):
            return False

    if not value:
        return "no value"
    try:
        message = json.loads(value, parse_constant=refuse)
    except ValueError:
        message = None
    if not isinstance(message, dict):
        return "not a JSON object"
    if message.get("mmsi") is None:
        return "no mmsi"
    if message.get("_ais_type") == "dynamic" and not (number(message.get("x")) and number(message.get("y"))):
        return "no position"
    return None


@pytest.mark.parametrize("table", ["relay_feed", "vessel_feed"])
def test_agrees_with_a_plain_json_parser(spark, tables, odd_tables, table):
    for folder in (tables, odd_tables):
        rows = vs.parse_vessel_json(spark.read.parquet(f"{folder}/{table}.parquet")).collect()
        assert [r.error for r in rows] == [plain_verdict(r.value) for r in rows]
        for r in (r for r in rows if not r.malformed):
            sent = json.loads(r.value, parse_float=str, parse_int=str)
            assert (r.mmsi, r.sog_text) == (sent["mmsi"], sent.get("sog") or "")


def test_values_that_only_begin_or_look_like_an_object(spark):
    values = ['{"mmsi":1} trailing', '{"mmsi":1}{"mmsi":2}', '{"mmsi":1},{"mmsi":2}', '{"mmsi":1}] [{"mmsi":2}', '{"mmsi":1}]',
              '{"mmsi":1}}', "{'mmsi':1}", '{"mmsi":1,"sog":NaN}', '[{"mmsi":1}]', "[]", "null", "5", '"a"', " ", '{"mmsi":1']
    assert {r.error for r in vs.parse_vessel_json(feed(spark, values)).collect()} == {"not a JSON object"}
    fine = [' {"mmsi":1}\n', '{"a":"]","mmsi":1}', '{"a":[{"mmsi":2}],"mmsi":1}', '{"prev":{"mmsi":9,"a":{"b":{"c":"}"}}},"mmsi":1}']
    assert [(r.error, r.mmsi) for r in vs.parse_vessel_json(feed(spark, fine)).collect()] == [(None, "1")] * 4


def test_numbers_must_be_finite_and_decimal(spark):
    values = [json.dumps({"_ais_type": "dynamic", "mmsi": 1, "x": x, "y": 2}) for x in
              ("NaN", "Infinity", "1e999", "5.5d", "0x1p3", "", " ", None, True, [1], {"x": 1}, "5.5", 5.5, " 5.5", "5.5e0")]
    rows = vs.parse_vessel_json(feed(spark, values)).orderBy("msg_id").collect()
    assert [r.error for r in rows] == ["no position"] * 11 + [None] * 4
    assert {r.lat for r in rows[11:]} == {5.5}
