"""Zone jobs over ``zone_boundaries`` (boundary files by line) and ``vessel_feed``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import vessels as vs
from quayside.operators import zones as zn
from quayside.plans.vessels import parsed_feed
from quayside.session import checkpoint_root
from quayside.sources.tables import read_table, table_path


class ZoneTables:
    """Vertices, polygons, segments and the two join indexes, derived once per job.

    The zone tables are small and fixed; each is checkpointed to the shared checkpoint
    folder, so later joins read a short plan (array folds over a ring never re-derive the
    ring per element) and a lost executor does not replay the derivation.
    """

    def __init__(self, boundaries: DataFrame, radius_km: float = zn.RADIUS_KM,
                 slack_km: float = zn.SLACK_KM, segment_km: float = zn.SEGMENT_KM):
        checkpoint_root(boundaries.sparkSession)
        self.vertices = zn.parse_zone_vertices(boundaries).checkpoint()
        self.zones = zn.build_zones(self.vertices).checkpoint()
        self.segments = zn.segment_boundaries(self.zones, segment_km).checkpoint()
        self.bands = zn.band_index(self.zones).checkpoint()
        self.circles = zn.zone_circles(self.vertices).checkpoint()
        self.radius_km = radius_km
        self.slack_km = slack_km
        self._vertex_index = None
        self._segment_index = None

    def vertex_index(self) -> DataFrame:
        if self._vertex_index is None:
            self._vertex_index = zn.with_circles(
                zn.vertex_cell_index(self.vertices, self.radius_km), self.circles).checkpoint()
        return self._vertex_index

    def segment_index(self) -> DataFrame:
        if self._segment_index is None:
            self._segment_index = zn.with_circles(
                zn.segment_cell_index(self.vertices, self.segments, self.radius_km, self.slack_km),
                self.circles).checkpoint()
        return self._segment_index


_PREPARED: dict[tuple, ZoneTables] = {}


def _file_signature(spark: SparkSession, path: str) -> tuple:
    """Modification time and length of a file or folder, so changed boundaries rebuild."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    summary = fs.getContentSummary(hpath)
    return fs.getFileStatus(hpath).getModificationTime(), summary.getLength(), summary.getFileCount()


def zone_tables(spark: SparkSession, folder: str) -> ZoneTables:
    """Zone tables for the boundaries in ``folder``, prepared once per session and file state."""
    path = table_path(folder, "zone_boundaries")
    key = (spark.sparkContext.applicationId, path, _file_signature(spark, path))
    if key not in _PREPARED:
        _PREPARED[key] = ZoneTables(read_table(spark, folder, "zone_boundaries"))
    return _PREPARED[key]


def _positions(spark: SparkSession, folder: str) -> DataFrame:
    return vs.valid_positions(parsed_feed(spark, folder)).select(
        "msg_id", "mmsi", "lat", "lon", "sog", "sog_text", "time_text")


def parse_zone_vertices(spark: SparkSession, folder: str) -> DataFrame:
    return zone_tables(spark, folder).vertices


def build_zones(spark: SparkSession, folder: str) -> DataFrame:
    return zone_tables(spark, folder).zones


def segment_boundaries(spark: SparkSession, folder: str) -> DataFrame:
    return zone_tables(spark, folder).segments


def outside_zones(spark: SparkSession, folder: str) -> DataFrame:
    pos = _positions(spark, folder).select("msg_id", "mmsi", "lat", "lon")
    return vs.distinct_messages(zn.outside_zones(pos, zone_tables(spark, folder).bands))


def positions_in_zones(spark: SparkSession, folder: str) -> DataFrame:
    pos = _positions(spark, folder).select("msg_id", "mmsi", "lat", "lon")
    pairs = zn.contained_in(pos, zone_tables(spark, folder).bands)
    return pairs.select("msg_id", "zone_id", "mmsi").dropDuplicates(["msg_id", "zone_id"])


def zone_proximity_first_vertex(spark: SparkSession, folder: str) -> DataFrame:
    z = zone_tables(spark, folder)
    pos = zn.slow_positions(_positions(spark, folder)).select("msg_id", "mmsi", "lat", "lon")
    hits = zn.zone_proximity_first_vertex(pos, z.vertex_index(), z.bands, z.radius_km)
    return hits.select("msg_id", "zone_id", "mmsi", "vertex_idx", "distance_km").dropDuplicates(
        ["msg_id", "zone_id"])


def nearest_zone_vertex(spark: SparkSession, folder: str) -> DataFrame:
    z = zone_tables(spark, folder)
    pos = zn.slow_positions(_positions(spark, folder)).select("msg_id", "mmsi", "lat", "lon")
    hits = zn.nearest_zone_vertex(pos, z.vertex_index(), z.bands, z.radius_km)
    return hits.select("msg_id", "zone_id", "mmsi", "vertex_idx", "distance_km").dropDuplicates(
        ["msg_id", "zone_id"])


def segmented_alerts(positions_df: DataFrame, z: ZoneTables) -> DataFrame:
    pos = zn.slow_positions(positions_df)
    return zn.zone_proximity_segmented(pos, z.segment_index(), z.bands, z.radius_km, z.slack_km)


def zone_proximity_segmented(spark: SparkSession, folder: str) -> DataFrame:
    hits = segmented_alerts(_positions(spark, folder), zone_tables(spark, folder))
    return hits.select("msg_id", "zone_id", "mmsi", "vertex_idx", "distance_km").dropDuplicates(
        ["msg_id", "zone_id"])


def zone_positions_nearest_band(spark: SparkSession, folder: str) -> DataFrame:
    """Proximity alerts with the boundary segment behind them.

    ``refined`` tells alerts whose segment lies just past the radius, where single vertices decide.
    """
    hits = segmented_alerts(_positions(spark, folder), zone_tables(spark, folder))
    return hits.select("msg_id", "zone_id", "mmsi", "segment_idx", "refined", "rep_km", "vertex_idx", "distance_km").dropDuplicates(
        ["msg_id", "zone_id"])


def proximity_messages(spark: SparkSession, folder: str) -> DataFrame:
    hits = segmented_alerts(_positions(spark, folder), zone_tables(spark, folder))
    return zn.proximity_messages(hits).select("msg_id", "zone_id", "distance_km", "message").dropDuplicates(
        ["msg_id", "zone_id"])


# Reference SQL (DuckDB, over the tables as views): brute-force spatial joins over every
# position, edge and vertex, stating what the grid-indexed joins must return.
_ZONES_SQL = r"""
, zone_lines AS (SELECT DISTINCT zone_file, line_no, line FROM zone_boundaries),
trimmed AS (
  SELECT regexp_extract(zone_file, '([^/]*?)(\.txt)?$', 1) AS zone_id, line_no,
         regexp_replace(line, '^\s+|\s+$', '', 'g') AS t
  FROM zone_lines
), vertices AS (
  SELECT zone_id, CAST(row_number() OVER (PARTITION BY zone_id ORDER BY line_no) - 1 AS BIGINT) AS vertex_idx,
         CAST(trim(split_part(t, ',', 1)) AS DOUBLE) AS lat, CAST(trim(split_part(t, ',', 2)) AS DOUBLE) AS lon
  FROM trimmed WHERE t <> ''
), zone_sizes AS (SELECT zone_id, count(*) AS n FROM vertices GROUP BY zone_id),
edges AS (
  SELECT a.zone_id, a.lat AS lat1, a.lon AS lon1, b.lat AS lat2, b.lon AS lon2
  FROM vertices a JOIN zone_sizes s ON a.zone_id = s.zone_id
  JOIN vertices b ON b.zone_id = a.zone_id AND b.vertex_idx = (a.vertex_idx + 1) % s.n
), real_positions AS (
  SELECT msg_id, mmsi, lat, lon, sog FROM positions WHERE abs(lat) <= 90 AND abs(lon) <= 180
), inside AS (
  SELECT p.msg_id, e.zone_id
  FROM real_positions p JOIN edges e
    ON ((e.lat1 > p.lat) <> (e.lat2 > p.lat))
   AND p.lon < (e.lon2 - e.lon1) * (p.lat - e.lat1) / (e.lat2 - e.lat1) + e.lon1
  GROUP BY p.msg_id, e.zone_id HAVING count(*) % 2 = 1
), slow AS (
  SELECT * FROM real_positions WHERE sog IS NOT NULL AND CAST(sog AS FLOAT) <= CAST(10 AS FLOAT)
), distances AS (
  SELECT p.msg_id, p.mmsi, v.zone_id, v.vertex_idx,
         2 * 6372.8 * asin(sqrt(least(1.0,
           pow(sin(radians(v.lat - p.lat) / 2), 2)
           + cos(radians(p.lat)) * cos(radians(v.lat)) * pow(sin(radians(v.lon - p.lon) / 2), 2))))
           AS distance_km
  FROM slow p CROSS JOIN vertices v
), near AS (
  SELECT d.* FROM distances d
  WHERE d.distance_km < 100
    AND NOT EXISTS (SELECT 1 FROM inside i WHERE i.msg_id = d.msg_id AND i.zone_id = d.zone_id)
)
"""


def _with_positions(sql: str) -> str:
    from quayside.plans.vessels import _MESSAGES_SQL
    return _MESSAGES_SQL + _ZONES_SQL + sql


PARSE_ZONE_VERTICES_SQL = _with_positions("SELECT zone_id, vertex_idx, lat, lon FROM vertices")

OUTSIDE_ZONES_SQL = _with_positions("""
SELECT msg_id, mmsi, lat, lon FROM real_positions p
WHERE NOT EXISTS (SELECT 1 FROM inside i WHERE i.msg_id = p.msg_id)
""")

POSITIONS_IN_ZONES_SQL = _with_positions("""
SELECT i.msg_id, i.zone_id, p.mmsi FROM inside i JOIN real_positions p ON p.msg_id = i.msg_id
""")

ZONE_PROXIMITY_FIRST_VERTEX_SQL = _with_positions("""
SELECT msg_id, zone_id, mmsi, arg_min(vertex_idx, vertex_idx) AS vertex_idx,
       arg_min(distance_km, vertex_idx) AS distance_km
FROM near GROUP BY msg_id, zone_id, mmsi
""")

NEAREST_ZONE_VERTEX_SQL = _with_positions("""
SELECT msg_id, zone_id, mmsi, arg_min(vertex_idx, (distance_km, vertex_idx)) AS vertex_idx,
       min(distance_km) AS distance_km
FROM near GROUP BY msg_id, zone_id, mmsi
""")
