from pyspark.sql import Window
from pyspark.sql import functions as F

from quayside.operators import air
from quayside.plans import air as plans


# Sensor lines here are made up for the test, including deliberately malformed ones.


def sensor_lines(spark, rows):
    return spark.createDataFrame(
        [(i, f, n, line) for i, (f, n, line) in enumerate(rows)],
        "line_id long, file_name string, line_no long, line string")


def thresholds(spark, value=0.4):
    return spark.createDataFrame([(p, value, "u") for p in ("CO", "NO2", "O3", "PM10")],
                                 "pollutant string, threshold double, unit string")


def test_parse_fixes_no2_label_and_drops_short_lines(spark):
    rows = [("s/NO2", 1, "n1,NO2 Concentration,ugm -3,2026-03-02 00:00:00,13.7\r"),
            ("s/NO2", 2, "n1,NO2 Concentration,ugm -3,2026-03-02 00:00:00,13.7\r"),
            ("s/CO", 1, "c1,CO,ppm,2026-03-02 00:00:00"),
            ("s/CO", 2, "c1,CO,ppm,2026-03-02 00:00:00,NaN"),
            ("s/CO", 3, "c1,CO,ppm,bad time,-0.01"),
            ("s/CO", 4, "")]
    r = air.parse_readings(sensor_lines(spark, rows)).orderBy("line_id").collect()
    assert [x.pollutant for x in r] == ["NO2", "NO2", "CO"]
    assert r[2].value == -0.01 and r[2].ts is None
    assert str(r[0].ts) == "2026-03-02 00:00:00"


def test_equality_is_good_per_reading(spark):
    rows = [("s/CO", 1, "c,CO,ppm,2026-03-02 00:00:00,0.4"),
            ("s/CO", 2, "c,CO,ppm,2026-03-02 00:00:01,0.41"),
            ("s/SO2", 1, "c,SO2,ppm,2026-03-02 00:00:01,1.0"),
            ("s/CO", 3, "c,CO ,ppm,2026-03-02 00:00:01,0.1")]
    out = air.classify_readings(air.parse_readings(sensor_lines(spark, rows)), thresholds(spark))
    assert [r.verdict for r in out.orderBy("line_id").collect()] == ["Good", "Bad"]


def test_running_mean_warm_up_and_equality_is_bad(spark):
    rows = [("s/CO", i + 1, f"c,CO,ppm,2026-03-02 00:00:00,{v}") for i, v in enumerate([0.25, 0.75, 0.125])]
    out = air.running_air_quality(air.parse_readings(sensor_lines(spark, rows)), thresholds(spark, 0.5),
                                  min_count=2).orderBy("n").collect()
    assert [(r.n, r.running_mean, r.verdict) for r in out] == [(2, 0.5, "Bad"), (3, 0.375, "Good")]


def test_block_prefix_sums_equal_a_plain_window(spark, tables):
    readings = air.with_threshold(plans._readings(spark, tables), plans._thresholds(spark, tables))
    blocked = air.running_stats(readings, block_lines=7).select("line_id", "n", "running_sum")
    w = Window.partitionBy("pollutant").orderBy("file_name", "line_no").rowsBetween(
        Window.unboundedPreceding, 0)
    plain = readings.select("line_id", F.count(F.lit(1)).over(w).alias("plain_n"),
                            F.sum("value").over(w).alias("s"))
    joined = blocked.join(plain, "line_id")
    assert joined.count() == readings.count()
    bad = joined.filter((F.col("n") != F.col("plain_n")) | (F.abs(F.col("running_sum") - F.col("s")) > 1e-9))
    assert bad.count() == 0


def test_monitor_rows_per_reading(spark, tables):
    out = plans.air_quality_monitor(spark, tables, min_count=50)
    classified = plans.classify_readings(spark, tables)
    assert out.count() == classified.count()
    assert out.filter("n < 50 AND running_verdict IS NOT NULL").count() == 0
    assert out.filter("n >= 50 AND running_verdict IS NULL").count() == 0
