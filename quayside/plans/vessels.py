"""Vessel feed jobs over ``vessel_feed`` (JSON vessel messages in arrival order)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import vessels as vs
from quayside.sources.tables import read_table


def parsed_feed(spark: SparkSession, folder: str) -> DataFrame:
    return vs.parse_vessel_json(read_table(spark, folder, "vessel_feed"))


def parse_vessel_json(spark: SparkSession, folder: str) -> DataFrame:
    return vs.distinct_messages(parsed_feed(spark, folder).select(
        "msg_id", "mmsi", "ais_type", "lat", "lon", "sog", "ts", "sog_text", "time_text",
        "malformed", "error"))


def positions_table(spark: SparkSession, folder: str) -> DataFrame:
    return vs.distinct_messages(vs.positions(parsed_feed(spark, folder)).select(
        "msg_id", "mmsi", "lat", "lon", "sog", "ts", "recv_ts"))


def dynamic_messages(spark: SparkSession, folder: str) -> DataFrame:
    return vs.distinct_messages(vs.of_type(parsed_feed(spark, folder), "dynamic").select("msg_id", "value"))


def static_messages(spark: SparkSession, folder: str) -> DataFrame:
    return vs.distinct_messages(vs.of_type(parsed_feed(spark, folder), "static").select("msg_id", "value"))


def box_intrusions(spark: SparkSession, folder: str, lat_min: float = vs.BOX[0],
                   lat_max: float = vs.BOX[1], lon_min: float = vs.BOX[2],
                   lon_max: float = vs.BOX[3]) -> DataFrame:
    alerts = vs.box_intrusions(vs.positions(parsed_feed(spark, folder)), lat_min, lat_max, lon_min, lon_max)
    return vs.distinct_messages(alerts.select(
        "msg_id", "mmsi", F.col("lat_f").alias("lat"), F.col("lon_f").alias("lon")))


def intrusion_messages(spark: SparkSession, folder: str) -> DataFrame:
    alerts = vs.intrusion_messages(vs.box_intrusions(vs.positions(parsed_feed(spark, folder))))
    return vs.distinct_messages(alerts.select("msg_id", "message"))


# Reference SQL (DuckDB, over the tables as views) stating what the vessel queries return.


def float_text_sql(expr: str) -> str:
    """DuckDB expression: shortest decimal text that reads back as the same 32-bit float."""
    cases = " ".join(
        f"WHEN NOT contains(printf('%.{p}g', {expr}), 'e') AND CAST(printf('%.{p}g', {expr}) AS FLOAT) = {expr} "
        f"THEN printf('%.{p}g', {expr})" for p in range(1, 10))
    text = f"(CASE {cases} ELSE CAST({expr} AS VARCHAR) END)"
    return f"(CASE WHEN contains({text}, '.') THEN {text} ELSE {text} || '.0' END)"


_MESSAGES_SQL = r"""
WITH records AS (SELECT DISTINCT msg_id, recv_ts, value FROM vessel_feed),
objects AS (
  SELECT msg_id, recv_ts, value,
         coalesce(CASE WHEN json_valid(value) THEN json_type(value) END = 'OBJECT', false) AS is_object
  FROM records
), json_objects AS (
  SELECT msg_id, recv_ts, value, is_object, CAST(CASE WHEN is_object THEN value END AS JSON) AS j
  FROM objects
), fields AS (
  SELECT msg_id, recv_ts, value, is_object,
         CASE WHEN is_object THEN j->>'$._ais_type' END AS ais_type,
         CASE WHEN is_object THEN j->>'$.mmsi' END AS mmsi,
         CASE WHEN is_object THEN TRY_CAST(j->>'$.x' AS DOUBLE) END AS lat,
         CASE WHEN is_object THEN TRY_CAST(j->>'$.y' AS DOUBLE) END AS lon,
         CASE WHEN is_object THEN TRY_CAST(j->>'$.sog' AS DOUBLE) END AS sog,
         CASE WHEN is_object THEN j->>'$.sog' END AS sog_text,
         CASE WHEN is_object THEN j->>'$.tagblock_timestamp' END AS time_text
  FROM json_objects
), positions AS (
  SELECT * FROM fields
  WHERE ais_type = 'dynamic' AND mmsi IS NOT NULL AND lat IS NOT NULL AND lon IS NOT NULL
)
"""

DYNAMIC_MESSAGES_SQL = _MESSAGES_SQL + """
SELECT msg_id, value FROM fields WHERE ais_type = 'dynamic'
"""

STATIC_MESSAGES_SQL = _MESSAGES_SQL + """
SELECT msg_id, value FROM fields WHERE ais_type = 'static'
"""

POSITIONS_TABLE_SQL = _MESSAGES_SQL + """
SELECT msg_id, mmsi, lat, lon, sog,
       make_timestamp(CAST(TRY_CAST(time_text AS DOUBLE) * 1000000 AS BIGINT)) AS ts, recv_ts
FROM positions
"""

BOX_INTRUSIONS_SQL = _MESSAGES_SQL + """
SELECT msg_id, mmsi, CAST(lat AS FLOAT) AS lat, CAST(lon AS FLOAT) AS lon
FROM positions
WHERE CAST(lat AS FLOAT) BETWEEN CAST(0 AS FLOAT) AND CAST(100 AS FLOAT)
  AND CAST(lon AS FLOAT) BETWEEN CAST(0 AS FLOAT) AND CAST(100 AS FLOAT)
"""

INTRUSION_MESSAGES_SQL = _MESSAGES_SQL + """
SELECT msg_id,
       'Boat ' || mmsi || ' entered the zone with position ' || """ + float_text_sql("CAST(lat AS FLOAT)") + """
       || ', ' || """ + float_text_sql("CAST(lon AS FLOAT)") + """ || ' at time ' || coalesce(time_text, '')
       || ' with speed over ground ' || coalesce(sog_text, '') AS message
FROM positions
WHERE CAST(lat AS FLOAT) BETWEEN CAST(0 AS FLOAT) AND CAST(100 AS FLOAT)
  AND CAST(lon AS FLOAT) BETWEEN CAST(0 AS FLOAT) AND CAST(100 AS FLOAT)
"""

READ_TOPIC_SQL = """
SELECT DISTINCT msg_id, recv_ts, value FROM vessel_feed
"""

TOPIC_ARCHIVE_SQL = """
SELECT value AS line FROM (SELECT DISTINCT msg_id, value FROM vessel_feed) WHERE value IS NOT NULL
"""

_ALERT_LINE_SQL = ("'Boat ' || mmsi || ' entered the zone with position ' || "
                   + float_text_sql("CAST(lat AS FLOAT)") + " || ', ' || "
                   + float_text_sql("CAST(lon AS FLOAT)")
                   + " || ' at time ' || coalesce(time_text, '') || ' with speed over ground ' "
                   + "|| coalesce(sog_text, '')")

_IN_BOX_SQL = """
  CAST(lat AS FLOAT) BETWEEN CAST(0 AS FLOAT) AND CAST(100 AS FLOAT)
  AND CAST(lon AS FLOAT) BETWEEN CAST(0 AS FLOAT) AND CAST(100 AS FLOAT)
"""

FEED_BRANCHES_SQL = _MESSAGES_SQL + f"""
SELECT 'raw' AS branch, msg_id, value AS line FROM fields WHERE value IS NOT NULL
UNION ALL SELECT 'dynamic', msg_id, value FROM fields WHERE ais_type = 'dynamic'
UNION ALL SELECT 'static', msg_id, value FROM fields WHERE ais_type = 'static'
UNION ALL SELECT 'alert', msg_id, {_ALERT_LINE_SQL} FROM positions WHERE {_IN_BOX_SQL}
"""

BOX_SURVEILLANCE_SQL = _MESSAGES_SQL + f"""
SELECT msg_id, mmsi, CAST(lat AS FLOAT) AS lat, CAST(lon AS FLOAT) AS lon,
       coalesce(time_text, '') AS time_text, coalesce(sog_text, '') AS sog_text,
       {_ALERT_LINE_SQL} AS message
FROM positions WHERE {_IN_BOX_SQL}
"""

PARSE_VESSEL_JSON_SQL = _MESSAGES_SQL + """
, judged AS (
  SELECT *, CASE WHEN coalesce(value, '') = '' THEN 'no value'
                 WHEN NOT is_object THEN 'not a JSON object'
                 WHEN mmsi IS NULL THEN 'no mmsi'
                 WHEN ais_type = 'dynamic' AND (lat IS NULL OR lon IS NULL) THEN 'no position' END AS error
  FROM fields
)
SELECT msg_id,
       CASE WHEN error IS NULL THEN mmsi END AS mmsi,
       CASE WHEN error IS NULL THEN ais_type END AS ais_type,
       CASE WHEN error IS NULL THEN lat END AS lat,
       CASE WHEN error IS NULL THEN lon END AS lon,
       CASE WHEN error IS NULL THEN sog END AS sog,
       CASE WHEN error IS NULL THEN make_timestamp(CAST(TRY_CAST(time_text AS DOUBLE) * 1000000 AS BIGINT)) END AS ts,
       CASE WHEN error IS NULL THEN coalesce(sog_text, '') END AS sog_text,
       CASE WHEN error IS NULL THEN coalesce(time_text, '') END AS time_text,
       error IS NOT NULL AS malformed, error
FROM judged
"""
