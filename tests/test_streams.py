import datetime as dt
import json

from pyspark.sql import functions as F

from quayside.operators import air as air_ops
from quayside.operators import text as text_ops
from quayside.sources.tables import stream_table
from quayside.streaming import air, text, vessels


def test_running_word_count_survives_restart(spark, tables, tmp_path):
    src = f"{tables}/sentence_feed.parquet"
    feed_dir = tmp_path / "feed"
    df = spark.read.parquet(src)
    mid = df.agg(F.percentile_approx("msg_id", 0.5)).first()[0]
    df.filter(F.col("msg_id") <= mid).coalesce(1).write.mode("append").parquet(str(feed_dir / "sentence_feed.parquet"))
    out = str(tmp_path / "run")
    text.running_word_count_job(spark, stream_table(spark, str(feed_dir), "sentence_feed"), out)
    df.filter(F.col("msg_id") > mid).coalesce(1).write.mode("append").parquet(str(feed_dir / "sentence_feed.parquet"))
    updates, final = text.running_word_count_job(spark, stream_table(spark, str(feed_dir), "sentence_feed"), out)
    assert updates.select("batch_id").distinct().count() == 2
    batch = text_ops.word_counts(text_ops.tokenize_words(text_ops.distinct_records(df)))
    assert sorted(final.select("word", "n").collect()) == sorted(batch.collect())


def test_one_second_windows(spark, tmp_path):
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    rows = [(i, base, base + dt.timedelta(milliseconds=ms), "w") for i, ms in enumerate([0, 999, 1000])]
    folder = tmp_path / "t"
    spark.createDataFrame(rows, "msg_id long, sent_ts timestamp, recv_ts timestamp, value string") \
        .coalesce(1).write.parquet(str(folder / "sentence_feed.parquet"))
    out = text.windowed_word_count_job(spark, stream_table(spark, str(folder), "sentence_feed"),
                                       str(tmp_path / "run"))
    assert sorted(r.n for r in out.collect()) == [1, 2]


def test_running_air_quality_state_survives_restart(spark, tables, tmp_path):
    lines = spark.read.parquet(f"{tables}/sensor_lines.parquet")
    th = spark.read.parquet(f"{tables}/pollutant_thresholds.parquet")
    folder = tmp_path / "sensors"
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    first, second = files[: len(files) // 2], files[len(files) // 2:]
    lines.filter(F.col("file_name").isin(first)).coalesce(1).write.mode("append").parquet(str(folder / "sensor_lines.parquet"))
    out = str(tmp_path / "run")
    air.running_air_quality_job(spark, air_ops.parse_readings(stream_table(spark, str(folder), "sensor_lines")),
                                th, out, min_count=20)
    lines.filter(F.col("file_name").isin(second)).coalesce(1).write.mode("append").parquet(str(folder / "sensor_lines.parquet"))
    got = air.running_air_quality_job(
        spark, air_ops.parse_readings(stream_table(spark, str(folder), "sensor_lines")), th, out, min_count=20)
    expected = air_ops.running_air_quality(air_ops.parse_readings(lines), th, min_count=20)
    a = sorted((r.line_id, r.n, round(r.running_mean, 9), r.verdict) for r in got.collect())
    b = sorted((r.line_id, r.n, round(r.running_mean, 9), r.verdict) for r in expected.collect())
    assert a == b and len(a) > 0


def test_air_quality_monitor_stream_equals_batch(spark, tables, tmp_path):
    from quayside.operators import air as ops
    lines = spark.read.parquet(f"{tables}/sensor_lines.parquet")
    th = spark.read.parquet(f"{tables}/pollutant_thresholds.parquet")
    folder = tmp_path / "sensors"
    files = sorted(r.file_name for r in lines.select("file_name").distinct().collect())
    lines.filter(F.col("file_name").isin(files[:3])).coalesce(1).write.mode("append").parquet(
        str(folder / "sensor_lines.parquet"))
    out = str(tmp_path / "run")
    air.air_quality_monitor_job(spark, ops.parse_readings(stream_table(spark, str(folder), "sensor_lines")),
                                th, out, min_count=30)
    lines.filter(~F.col("file_name").isin(files[:3])).coalesce(1).write.mode("append").parquet(
        str(folder / "sensor_lines.parquet"))
    got = air.air_quality_monitor_job(
        spark, ops.parse_readings(stream_table(spark, str(folder), "sensor_lines")), th, out, min_count=30)
    expected = ops.air_quality_report(ops.parse_readings(lines), th, min_count=30)

    def rows(df):
        return sorted((r.line_id, r.verdict, r.n, None if r.running_mean is None else round(r.running_mean, 9),
                       r.running_verdict) for r in df.collect())
    assert rows(got) == rows(expected)


def test_late_records_count_after_a_restart(spark, tmp_path):
    base = dt.datetime(2026, 3, 2, 12, 0, 0)
    schema = "msg_id long, source string, recv_ts timestamp, value string"
    # Made-up records; the second delivery brings one that is two hours late, and a copy.
    deliveries = [[(1, "s", base, "b a"), (2, "s", base + dt.timedelta(hours=3), "a")],
                  [(3, "s", base + dt.timedelta(hours=1), "a"), (1, "s", base, "b a")],
                  [(4, "s", base + dt.timedelta(hours=4), "c")]]
    folder, jobs = tmp_path / "t", {
        "counts": lambda feed, out: text.running_word_count_job(spark, feed, out)[1].select("word", "n"),
        "windows": lambda feed, out: text.windowed_word_count_job(spark, feed, out).groupBy("word").agg(F.sum("n")),
        "records": lambda feed, out: vessels.raw_records_job(spark, feed, out).groupBy("msg_id").count()}
    for rows in deliveries:
        spark.createDataFrame(rows, schema).coalesce(1).write.mode("append").parquet(str(folder / "feed.parquet"))
        results = {name: sorted(map(tuple, job(stream_table(spark, str(folder), "feed"), str(tmp_path / name)).collect()))
                   for name, job in jobs.items()}
    assert results["counts"] == results["windows"] == [("a", 3), ("b", 1), ("c", 1)]
    assert results["records"] == [(1, 1), (2, 1), (3, 1), (4, 1)]


def vessel_record(msg_id, kind, mmsi, time, **fields):
    return (msg_id, dt.datetime(2026, 3, 2), json.dumps({"_ais_type": kind, "mmsi": mmsi, "tagblock_timestamp": time, **fields}))


def test_register_keeps_the_latest_facts_whatever_the_order(spark, tmp_path):
    # Made-up messages: late ones, copies, equal times, and ones that can't be used.
    ship, other = 200000001, 200000002
    deliveries = [
        [vessel_record(1, "dynamic", ship, 100, x=1, y=1, sog=5), vessel_record(2, "static", ship, 90, name="OLD@@", destination="ROME")],
        [vessel_record(3, "static", str(ship), "200", name=" New  Name @ @", callsign="@@@"), vessel_record(4, "dynamic", ship, 50, x=9, y=9),
         vessel_record(5, "static", other, 10, name="B")],
        [vessel_record(1, "dynamic", ship, 100, x=1, y=1, sog=5), vessel_record(6, "dynamic", ship, 100, x=2, y=2), vessel_record(7, "static", ship, 150, name="LATE"),
         vessel_record(8, "Dynamic", ship, 900, x=3, y=3), vessel_record(9, "dynamic", ship, 901, x=91, y=3), vessel_record(10, "dynamic", 5, 902, x=1, y=3)]]
    for number, rows in enumerate(deliveries):
        spark.createDataFrame(rows, "msg_id long, recv_ts timestamp, value string").coalesce(1).write.mode("append").parquet(
            str(tmp_path / "feed.parquet"))
        register = vessels.fleet_register_job(spark, stream_table(spark, str(tmp_path), "feed"), str(tmp_path / "out"), compact_every=2)
        assert register.count() == min(number + 1, 2)
    time = lambda seconds: dt.datetime(1970, 1, 1) + dt.timedelta(seconds=seconds)
    assert sorted(map(tuple, register.collect())) == [
        (ship, time(100), 2.0, 2.0, None, time(200), " New  Name", None, None), (other, None, None, None, None, time(10), "B", None, None)]


def test_both_topics_land_with_their_malformed_records(spark, tmp_path):
    rows = [vessel_record(1, "dynamic", 1, 1, x=1, y=1), (2, dt.datetime(2026, 3, 2), "{bad")]
    feed = spark.createDataFrame(rows * 2, "msg_id long, recv_ts timestamp, value string")
    for name in ("a", "b"):
        feed.withColumn("feed", F.lit(name)).coalesce(1).write.mode("append").parquet(str(tmp_path / "feeds.parquet"))
    positions, quarantine = vessels.positions_table_job(spark, stream_table(spark, str(tmp_path), "feeds"), str(tmp_path / "out"))
    assert sorted((r.feed, r.msg_id) for r in positions.collect()) == [("a", 1), ("b", 1)]
    assert sorted((r.feed, r.msg_id, r.error) for r in quarantine.collect()) == [("a", 2, "not a JSON object"), ("b", 2, "not a JSON object")]


def test_monitor_writes_alert_lines_in_each_trigger(spark, tmp_path):
    for msg_id in (1, 2):
        spark.createDataFrame([vessel_record(msg_id, "dynamic", msg_id, 1, x=1, y=1)], "msg_id long, recv_ts timestamp, value string").coalesce(
            1).write.mode("append").parquet(str(tmp_path / "feed.parquet"))
        alerts = vessels.box_surveillance_job(spark, stream_table(spark, str(tmp_path), "feed"), str(tmp_path / "out"))
        lines = spark.read.text(str(tmp_path / "out/branches/alert_lines")).where("value <> ''")
        assert sorted(r.value for r in lines.collect()) == sorted(r.message for r in alerts.collect())
        assert alerts.count() == lines.select("batch_id").distinct().count() == msg_id
