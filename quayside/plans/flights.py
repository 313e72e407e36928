"""Flight delay jobs over the ``flight_lines`` table (on-time CSV files, one row per line)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import connections, forecast
from quayside.operators import flights as fl
from quayside.session import run_folder
from quayside.sources.tables import read_table

DAY_CARRIER = ("day_of_week", "carrier")


def _flights(spark: SparkSession, folder: str) -> DataFrame:
    return fl.parse_flights(read_table(spark, folder, "flight_lines").select("line_id", "line"))


def parse_flights(spark: SparkSession, folder: str) -> DataFrame:
    """Every non-header flight line parsed, malformed lines flagged."""
    return _flights(spark, folder)


def carrier_delay_totals(spark: SparkSession, folder: str) -> DataFrame:
    return fl.delay_totals(_flights(spark, folder), ["carrier"])


def carrier_mean_delays(spark: SparkSession, folder: str) -> DataFrame:
    return fl.mean_delays(_flights(spark, folder), ["carrier"])


def day_carrier_delay_totals(spark: SparkSession, folder: str) -> DataFrame:
    return fl.delay_totals(_flights(spark, folder), DAY_CARRIER)


def day_carrier_mean_delays(spark: SparkSession, folder: str) -> DataFrame:
    return fl.mean_delays(_flights(spark, folder), DAY_CARRIER)


def route_punctuality(spark: SparkSession, folder: str) -> DataFrame:
    return fl.route_punctuality(read_table(spark, folder, "flight_lines").select("line"))


def missed_connections(spark: SparkSession, folder: str) -> DataFrame:
    """Connections that each carrier's timetable offers at an airport, and those that fail."""
    return connections.missed_connections(connections.timetable(read_table(spark, folder, "flight_lines").select("line")))


def arrival_forecast(spark: SparkSession, folder: str, cutoff: str = "2026-03-25") -> DataFrame:
    """Chance of a late arrival for each flight from ``cutoff`` on."""
    lines = read_table(spark, folder, "flight_lines").select("line_id", "line")
    return forecast.arrival_forecast(forecast.departed_flights(lines), cutoff)


def report_from_flights(spark: SparkSession, flights: DataFrame) -> DataFrame:
    """The per-kind report; carrier figures are rolled up from the day-carrier totals."""
    day_totals = fl.delay_totals(flights, DAY_CARRIER)
    carrier_means = fl.totals_to_means(fl.roll_up_totals(day_totals, ["carrier"]))
    day_means = fl.totals_to_means(day_totals)
    return fl.delay_report(carrier_means, day_means, fl.kinds_frame(spark))


def delay_report_maps(spark: SparkSession, folder: str) -> DataFrame:
    return report_from_flights(spark, _flights(spark, folder))


def flight_delay_report_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """The batch report job: parse lines, quarantine malformed ones, write every result.

    ``lines`` has ``line_id`` (optional) and ``line``. Writes ``quarantine``,
    ``carrier_means``, ``day_carrier_means`` and ``report`` under ``out`` and returns the
    report as written. The parsed flights are written once and re-read, so the three
    aggregates do not re-parse the text.
    """
    parsed = fl.parse_flights(lines)
    parsed.write.mode("overwrite").parquet(f"{out}/flights")
    flights = spark.read.parquet(f"{out}/flights")
    flights.filter("malformed").select("line_id").write.mode("overwrite").parquet(f"{out}/quarantine")
    day_totals = fl.delay_totals(flights, DAY_CARRIER)
    day_totals.write.mode("overwrite").parquet(f"{out}/day_carrier_totals")
    day_totals = spark.read.parquet(f"{out}/day_carrier_totals")
    carrier_means = fl.totals_to_means(fl.roll_up_totals(day_totals, ["carrier"]))
    day_means = fl.totals_to_means(day_totals)
    carrier_means.write.mode("overwrite").parquet(f"{out}/carrier_means")
    day_means.write.mode("overwrite").parquet(f"{out}/day_carrier_means")
    report = fl.delay_report(spark.read.parquet(f"{out}/carrier_means"),
                             spark.read.parquet(f"{out}/day_carrier_means"), fl.kinds_frame(spark))
    report.write.mode("overwrite").parquet(f"{out}/report")
    return spark.read.parquet(f"{out}/report")


def flight_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    lines = read_table(spark, folder, "flight_lines").select("line_id", "line")
    return flight_delay_report_job(spark, lines, run_folder(spark, "flight_delay_report"))


# Reference SQL (DuckDB, over the tables as views) stating what the flight queries return.
_FLIGHT_ROWS_SQL = r"""
WITH split_lines AS (
  SELECT line_id, string_split(regexp_replace(line, '\s+$', ''), ',') AS f
  FROM flight_lines WHERE NOT contains(line, 'ArrDelay')
), flights AS (
  SELECT line_id, f[9] AS carrier, CAST(f[4] AS INTEGER) AS day_of_week,
         CASE WHEN regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END AS arrival,
         CASE WHEN regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER) END AS departure,
         CASE WHEN regexp_full_match(f[25], '[+-]?[0-9]+') THEN TRY_CAST(f[25] AS INTEGER) END AS carrier_d,
         CASE WHEN regexp_full_match(f[26], '[+-]?[0-9]+') THEN TRY_CAST(f[26] AS INTEGER) END AS weather,
         CASE WHEN regexp_full_match(f[27], '[+-]?[0-9]+') THEN TRY_CAST(f[27] AS INTEGER) END AS nas,
         CASE WHEN regexp_full_match(f[28], '[+-]?[0-9]+') THEN TRY_CAST(f[28] AS INTEGER) END AS security,
         CASE WHEN regexp_full_match(f[29], '[+-]?[0-9]+') THEN TRY_CAST(f[29] AS INTEGER) END AS late_aircraft
  FROM split_lines
  WHERE len(f) >= 29 AND regexp_full_match(f[4], '[+-]?[0-9]+') AND TRY_CAST(f[4] AS INTEGER) IS NOT NULL
), long_form AS (
  SELECT day_of_week, carrier, 'arrival' AS kind, arrival AS d FROM flights
  UNION ALL SELECT day_of_week, carrier, 'departure', departure FROM flights
  UNION ALL SELECT day_of_week, carrier, 'carrier', carrier_d FROM flights
  UNION ALL SELECT day_of_week, carrier, 'weather', weather FROM flights
  UNION ALL SELECT day_of_week, carrier, 'nas', nas FROM flights
  UNION ALL SELECT day_of_week, carrier, 'security', security FROM flights
  UNION ALL SELECT day_of_week, carrier, 'late_aircraft', late_aircraft FROM flights
)
"""

CARRIER_DELAY_TOTALS_SQL = _FLIGHT_ROWS_SQL + """
SELECT carrier, kind, CAST(count(*) FILTER (WHERE d > 0) AS BIGINT) AS n,
       CAST(coalesce(sum(d) FILTER (WHERE d > 0), 0) AS BIGINT) AS total
FROM long_form GROUP BY carrier, kind
"""

DAY_CARRIER_DELAY_TOTALS_SQL = _FLIGHT_ROWS_SQL + """
SELECT day_of_week, carrier, kind, CAST(count(*) FILTER (WHERE d > 0) AS BIGINT) AS n,
       CAST(coalesce(sum(d) FILTER (WHERE d > 0), 0) AS BIGINT) AS total
FROM long_form GROUP BY day_of_week, carrier, kind
"""

CARRIER_MEAN_DELAYS_SQL = _FLIGHT_ROWS_SQL + """
SELECT carrier, kind, avg(d) AS mean_delay
FROM long_form WHERE d > 0 GROUP BY carrier, kind
"""

DAY_CARRIER_MEAN_DELAYS_SQL = _FLIGHT_ROWS_SQL + """
SELECT day_of_week, carrier, kind, avg(d) AS mean_delay
FROM long_form WHERE d > 0 GROUP BY day_of_week, carrier, kind
"""

PARSE_FLIGHTS_SQL = r"""
WITH split_lines AS (
  SELECT line_id, string_split(regexp_replace(line, '\s+$', ''), ',') AS f
  FROM flight_lines WHERE NOT contains(line, 'ArrDelay')
), marked AS (
  SELECT line_id, f, len(f) < 29 OR NOT regexp_full_match(coalesce(f[4], ''), '[+-]?[0-9]+')
         OR TRY_CAST(f[4] AS INTEGER) IS NULL AS malformed
  FROM split_lines
)
SELECT line_id,
  CASE WHEN NOT malformed THEN f[9] END AS carrier,
  CASE WHEN NOT malformed THEN TRY_CAST(f[4] AS INTEGER) END AS day_of_week,
  CASE WHEN NOT malformed AND regexp_full_match(f[15], '[+-]?[0-9]+') THEN TRY_CAST(f[15] AS INTEGER) END AS arr_delay,
  CASE WHEN NOT malformed AND regexp_full_match(f[16], '[+-]?[0-9]+') THEN TRY_CAST(f[16] AS INTEGER) END AS dep_delay,
  CASE WHEN NOT malformed AND regexp_full_match(f[25], '[+-]?[0-9]+') THEN TRY_CAST(f[25] AS INTEGER) END AS carrier_delay,
  CASE WHEN NOT malformed AND regexp_full_match(f[26], '[+-]?[0-9]+') THEN TRY_CAST(f[26] AS INTEGER) END AS weather_delay,
  CASE WHEN NOT malformed AND regexp_full_match(f[27], '[+-]?[0-9]+') THEN TRY_CAST(f[27] AS INTEGER) END AS nas_delay,
  CASE WHEN NOT malformed AND regexp_full_match(f[28], '[+-]?[0-9]+') THEN TRY_CAST(f[28] AS INTEGER) END AS security_delay,
  CASE WHEN NOT malformed AND regexp_full_match(f[29], '[+-]?[0-9]+') THEN TRY_CAST(f[29] AS INTEGER) END AS late_aircraft_delay,
  malformed
FROM marked
"""

STREAMING_CARRIER_MEAN_DELAYS_SQL = _FLIGHT_ROWS_SQL + """
SELECT carrier, kind, count(*) AS n, avg(d) AS mean_delay
FROM long_form WHERE d > 0 GROUP BY carrier, kind
"""

STREAMING_DAY_CARRIER_MEAN_DELAYS_SQL = _FLIGHT_ROWS_SQL + """
SELECT day_of_week, carrier, kind, count(*) AS n, avg(d) AS mean_delay
FROM long_form WHERE d > 0 GROUP BY day_of_week, carrier, kind
"""


def flight_delay_report_from_files(spark: SparkSession, csv_path: str, out: str) -> DataFrame:
    """The report job over a folder of on-time CSV files read as text lines."""
    from quayside.sources.lines import read_lines, with_line_ids
    return flight_delay_report_job(spark, with_line_ids(read_lines(spark, csv_path)), out)
