"""Air-quality jobs over ``sensor_lines`` (sensor CSV files by line) and ``pollutant_thresholds``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import air, sensors
from quayside.session import run_folder
from quayside.sources.tables import read_table


def _readings(spark: SparkSession, folder: str) -> DataFrame:
    return air.parse_readings(read_table(spark, folder, "sensor_lines"))


def _thresholds(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "pollutant_thresholds")


def parse_readings(spark: SparkSession, folder: str) -> DataFrame:
    return _readings(spark, folder).select("line_id", "sensor_id", "pollutant", "unit", "ts", "value")


def hourly_air_quality(spark: SparkSession, folder: str) -> DataFrame:
    return air.hourly_air_quality(_readings(spark, folder), _thresholds(spark, folder))


def sensor_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Signs of faulty sensors, for each sensor and pollutant."""
    return sensors.sensor_audit(read_table(spark, folder, "sensor_lines"))


def merge_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """All feeds as one reading stream; the feed is the file's last path part."""
    lines = read_table(spark, folder, "sensor_lines")
    feeds = lines.withColumn("feed", air.feed_of(F.col("file_name")))
    return air.merge_feeds(air.parse_readings(feeds)).select("line_id", "feed", "pollutant", "value")


def classify_readings(spark: SparkSession, folder: str) -> DataFrame:
    return air.classify_readings(_readings(spark, folder), _thresholds(spark, folder)).select(
        "line_id", "pollutant", "value", "threshold", "verdict")


def running_air_quality(spark: SparkSession, folder: str, min_count: int = air.MIN_COUNT) -> DataFrame:
    return air.running_air_quality(_readings(spark, folder), _thresholds(spark, folder), min_count)


def air_quality_monitor_job(spark: SparkSession, readings: DataFrame, thresholds: DataFrame,
                            out: str, min_count: int = air.MIN_COUNT) -> DataFrame:
    """Write per-reading verdicts and running verdicts under ``out``; return the joined report."""
    report = air.air_quality_report(readings, thresholds, min_count)
    report.write.mode("overwrite").parquet(f"{out}/report")
    written = spark.read.parquet(f"{out}/report")
    written.select("line_id", "pollutant", "value", "verdict").write.mode("overwrite").parquet(
        f"{out}/verdicts")
    written.filter(F.col("running_verdict").isNotNull()).select(
        "line_id", "pollutant", "n", "running_mean", "running_verdict").write.mode("overwrite").parquet(
        f"{out}/running_verdicts")
    return written


def air_quality_monitor(spark: SparkSession, folder: str, min_count: int = air.MIN_COUNT) -> DataFrame:
    return air_quality_monitor_job(spark, _readings(spark, folder), _thresholds(spark, folder),
                                   run_folder(spark, "air_quality_monitor"), min_count)


# Reference SQL (DuckDB, over the tables as views) stating what the air-quality queries return.
_READINGS_SQL = r"""
WITH split_lines AS (
  SELECT line_id, file_name, line_no, string_split(regexp_replace(line, '\r$', ''), ',') AS f
  FROM sensor_lines
), readings AS (
  SELECT line_id, file_name, line_no, f[1] AS sensor_id,
         CASE WHEN file_name LIKE '%/NO2' THEN 'NO2' ELSE f[2] END AS pollutant, f[3] AS unit,
         TRY_STRPTIME(f[4], '%Y-%m-%d %H:%M:%S') AS ts, TRY_CAST(trim(f[5]) AS DOUBLE) AS value
  FROM split_lines WHERE len(f) >= 5
), good AS (
  SELECT * FROM readings WHERE value IS NOT NULL AND isfinite(value)
), judged AS (
  SELECT g.*, t.threshold FROM good g JOIN pollutant_thresholds t ON g.pollutant = t.pollutant
)
"""

PARSE_READINGS_SQL = _READINGS_SQL + """
SELECT line_id, sensor_id, pollutant, unit, ts, value FROM good
"""

MERGE_FEEDS_SQL = _READINGS_SQL + """
SELECT line_id, regexp_extract(file_name, '([^/]*)$', 1) AS feed, pollutant, value FROM good
"""

CLASSIFY_READINGS_SQL = _READINGS_SQL + """
SELECT line_id, pollutant, value, threshold,
       CASE WHEN value <= threshold THEN 'Good' ELSE 'Bad' END AS verdict
FROM judged
"""

RUNNING_AIR_QUALITY_SQL = _READINGS_SQL + """
, running AS (
  SELECT line_id, pollutant, threshold,
         count(*) OVER w AS n, sum(value) OVER w / count(*) OVER w AS running_mean
  FROM judged
  WINDOW w AS (PARTITION BY pollutant ORDER BY file_name, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT line_id, pollutant, n, running_mean,
       CASE WHEN running_mean >= threshold THEN 'Bad' ELSE 'Good' END AS verdict
FROM running WHERE n >= 10000
"""

AIR_QUALITY_MONITOR_SQL = _READINGS_SQL + """
, running AS (
  SELECT line_id, pollutant, value, threshold,
         count(*) OVER w AS n, sum(value) OVER w / count(*) OVER w AS mean_so_far
  FROM judged
  WINDOW w AS (PARTITION BY pollutant ORDER BY file_name, line_no
               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
)
SELECT line_id, pollutant, value,
       CASE WHEN value <= threshold THEN 'Good' ELSE 'Bad' END AS verdict,
       n, CASE WHEN n >= 10000 THEN mean_so_far END AS running_mean,
       CASE WHEN n >= 10000 THEN CASE WHEN mean_so_far >= threshold THEN 'Bad' ELSE 'Good' END END
         AS running_verdict
FROM running
"""

POLLUTANT_RUNNING_SUMMARY_SQL = _READINGS_SQL + """
SELECT pollutant, count(*) AS n, avg(value) AS mean,
       CASE WHEN count(*) >= 10000 THEN CASE WHEN avg(value) >= any_value(threshold) THEN 'Bad' ELSE 'Good' END END
         AS verdict
FROM judged GROUP BY pollutant
"""


def air_quality_monitor_from_files(spark: SparkSession, feeds_path: str, thresholds: DataFrame, out: str,
                                   min_count: int = air.MIN_COUNT, streaming: bool = True) -> DataFrame:
    """The monitor over a folder of sensor feed files (one file per feed and part).

    With ``streaming=True`` new feed files are picked up as they land and the running state
    survives restarts of the same ``out`` folder.
    """
    from quayside.sources.lines import read_lines, with_line_ids
    lines = with_line_ids(read_lines(spark, feeds_path, streaming=streaming))
    readings = air.parse_readings(lines)
    if streaming:
        from quayside.streaming.air import air_quality_monitor_job as stream_job
        return stream_job(spark, readings, thresholds, out, min_count)
    return air_quality_monitor_job(spark, readings, thresholds, out, min_count)
