"""Zones: boundary files to polygons and segments; spatial joins against vessel positions.

Spark has no spatial join, and a distance condition alone plans as a nested-loop join.
Every join here is instead an equi-join on a grid key against a small, pre-aggregated
zone index that is broadcast after its size is measured:

* containment: each boundary edge is listed under every latitude band it spans; a point
  joins the bands of its own latitude and counts ray crossings (even-odd rule);
* proximity: each vertex (or segment representative) is listed under every grid cell
  within reach of the radius; a point joins its one cell and scans that cell's ordered
  array, so "first in boundary order" needs no sort, state or shuffle.

Positions are never shuffled, so streams can use the same joins in append mode, and a
vessel that sends a large share of all reports costs no more than any other.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.once import with_columns_once
from quayside.functions.geo import crosses_east_ray, haversine_km, lat_reach_deg, lon_reach_deg

RADIUS_KM = 100.0
SLACK_KM = 2.0
SEGMENT_KM = 1.0
MAX_SOG = 10.0
#: Latitude band height (degrees) of the containment index.
BAND_DEG = 0.01
#: Grid cell size (degrees) of the proximity index; 360 must be a multiple of it.
CELL_DEG = 1.0
#: Largest index, in array elements, that is broadcast; beyond it the join shuffles.
INDEX_BROADCAST_MAX_ELEMENTS = 4_000_000


def zone_id_of(zone_file: Column) -> Column:
    """``zones/NAME.txt`` -> ``NAME``."""
    return F.regexp_extract(zone_file, r"([^/]*?)(\.txt)?$", 1)


def parse_zone_vertices(boundaries: DataFrame) -> DataFrame:
    """Boundary lines (``zone_file, line_no, line``) to ``zone_id, vertex_idx, lat, lon``.

    Lines are trimmed (also of ``\\r``); blank lines are skipped; ``vertex_idx`` counts the
    rest from 0 in line order. A repeated closing vertex stays a vertex. The table is
    small and fixed, so numbering each zone in one window is cheap.
    """
    text = F.regexp_replace(F.col("line"), r"^\s+|\s+$", "")
    lines = (boundaries.dropDuplicates(["zone_file", "line_no"])
             .select(zone_id_of(F.col("zone_file")).alias("zone_id"), "line_no", text.alias("t"))
             .filter(F.col("t") != ""))
    parts = F.split(F.col("t"), r"\s*,\s*", -1)
    order = Window.partitionBy("zone_id").orderBy("line_no")
    return lines.select(
        "zone_id",
        (F.row_number().over(order) - 1).cast("bigint").alias("vertex_idx"),
        F.trim(F.get(parts, 0)).try_cast("double").alias("lat"),
        F.trim(F.get(parts, 1)).try_cast("double").alias("lon"))


def build_zones(vertices: DataFrame) -> DataFrame:
    """One row per zone: the ordered ``ring`` of ``(lat, lon)``, its size and bounds."""
    ordered = F.sort_array(F.collect_list(F.struct("vertex_idx", "lat", "lon")))
    return (vertices.groupBy("zone_id")
            .agg(ordered.alias("_v"),
                 F.min("lat").alias("lat_min"), F.max("lat").alias("lat_max"),
                 F.min("lon").alias("lon_min"), F.max("lon").alias("lon_max"))
            .select("zone_id",
                    F.transform("_v", lambda v: F.struct(v["lat"].alias("lat"), v["lon"].alias("lon")))
                    .alias("ring"),
                    F.size("_v").cast("int").alias("n_vertices"),
                    "lat_min", "lat_max", "lon_min", "lon_max"))


def segment_boundaries(zones: DataFrame, max_km: float = SEGMENT_KM) -> DataFrame:
    """Cut each boundary into runs shorter than ``max_km``, with a middle representative.

    Walk the vertices in order summing edge lengths; when the edge into vertex ``i`` would
    bring the total to ``max_km`` or more, close ``[start, i-1]`` and restart at ``i`` with
    total 0 (that edge belongs to no segment). The closing edge of the ring is not walked.
    The walk is a sequential fold, done with ``aggregate`` over the ring in the JVM.
    """
    ring = F.col("ring")

    def edge_km(i):
        a = F.get(ring, i - 1)
        b = F.get(ring, i)
        return haversine_km(a["lat"], a["lon"], b["lat"], b["lon"])

    init = F.struct(F.lit(0.0).alias("total"), F.array(F.lit(0)).alias("starts"))

    def step(acc, i):
        total = acc["total"] + edge_km(i)
        return F.when(total >= F.lit(max_km),
                      F.struct(F.lit(0.0).alias("total"), F.array_append(acc["starts"], i).alias("starts"))
                      ).otherwise(F.struct(total.alias("total"), acc["starts"].alias("starts")))

    steps = F.when(F.col("n_vertices") >= 2, F.sequence(F.lit(1), F.col("n_vertices") - 1)).otherwise(
        F.array().cast("array<int>"))
    starts = F.aggregate(steps, init, step)["starts"]
    seg = (zones.select("zone_id", "n_vertices", starts.alias("starts"))
           .select("zone_id", "n_vertices", "starts",
                   F.posexplode("starts").alias("segment_idx", "start_idx")))
    end = F.coalesce(F.get(F.col("starts"), F.col("segment_idx") + 1) - 1, F.col("n_vertices") - 1)
    return seg.select(
        "zone_id", F.col("segment_idx").cast("int").alias("segment_idx"),
        F.col("start_idx").cast("bigint").alias("start_idx"),
        end.cast("bigint").alias("end_idx"),
        (F.col("start_idx") + F.floor((end - F.col("start_idx")) / 2)).cast("bigint").alias("rep_idx"))


# ---------------------------------------------------------------------------------------
# Containment (even-odd rule on the lat-lon plane)


def band_index(zones: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """Per zone and latitude band, the boundary edges (closing edge included) spanning it.

    Columns ``zone_id, band, lon_min, lon_max, edges``. A horizontal ray at latitude ``y``
    can only cross edges whose latitude range holds ``y``, so a point needs only its band.
    """
    n = F.col("n_vertices")
    edges = F.transform(F.sequence(F.lit(0), n - 1), lambda i: F.struct(
        F.get(F.col("ring"), i)["lat"].alias("lat1"), F.get(F.col("ring"), i)["lon"].alias("lon1"),
        F.get(F.col("ring"), F.pmod(i + 1, n))["lat"].alias("lat2"),
        F.get(F.col("ring"), F.pmod(i + 1, n))["lon"].alias("lon2")))
    e = (zones.select("zone_id", "lon_min", "lon_max", F.explode(edges).alias("e"))
         .select("zone_id", "lon_min", "lon_max", "e",
                 F.floor(F.least("e.lat1", "e.lat2") / band_deg).alias("b0"),
                 F.floor(F.greatest("e.lat1", "e.lat2") / band_deg).alias("b1")))
    return (e.select("zone_id", "lon_min", "lon_max", "e", F.explode(F.sequence("b0", "b1")).alias("band"))
            .groupBy("zone_id", "band", "lon_min", "lon_max")
            .agg(F.collect_list("e").alias("edges")))


def inside_ring(lat: Column, lon: Column, edges: Column) -> Column:
    """Odd number of crossings of the eastward ray from the point over ``edges``."""
    crossings = F.aggregate(edges, F.lit(0), lambda acc, e: acc + F.when(
        crosses_east_ray(lat, lon, e["lat1"], e["lon1"], e["lat2"], e["lon2"]), 1).otherwise(0))
    return (crossings % 2) == 1


def _broadcast_index(index: DataFrame, size: Column, max_elements: int) -> DataFrame:
    total = index.agg(F.coalesce(F.sum(size), F.lit(0)).alias("s")).first()["s"]
    return F.broadcast(index) if total <= max_elements else index


def contained_in(positions: DataFrame, bands: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """Pairs of position and zone whose polygon contains the position.

    ``positions`` needs ``lat`` and ``lon``. Adds ``zone_id``.
    """
    idx = _broadcast_index(bands, F.size("edges"), INDEX_BROADCAST_MAX_ELEMENTS)
    pts = positions.withColumn("_band", F.floor(F.col("lat") / band_deg))
    joined = pts.join(idx, [pts["_band"] == idx["band"], pts["lon"] >= idx["lon_min"], pts["lon"] <= idx["lon_max"]])
    out = joined.filter(inside_ring(F.col("lat"), F.col("lon"), F.col("edges")))
    return out.drop("_band", "band", "lon_min", "lon_max", "edges")


def outside_zones(positions: DataFrame, bands: DataFrame, key: str = "msg_id") -> DataFrame:
    """Spatial anti join: positions inside none of the zones (keyed by ``key``)."""
    inside = contained_in(positions.select(key, "lat", "lon"), bands).select(key).distinct()
    return positions.join(inside, key, "left_anti")


def not_inside_pair(candidates: DataFrame, bands: DataFrame, band_deg: float = BAND_DEG) -> DataFrame:
    """Drop (position, zone) rows whose position lies inside that zone.

    Each row meets the one index row of its zone and band, so ``candidates`` are derived once.
    """
    idx = _broadcast_index(bands, F.size("edges"), INDEX_BROADCAST_MAX_ELEMENTS).select(
        F.col("zone_id").alias("_zone"), F.col("band").alias("_band"), "edges")
    joined = candidates.join(idx, (F.col("zone_id") == F.col("_zone")) & (F.floor(F.col("lat") / band_deg) == F.col("_band")), "left")
    return joined.filter(F.col("edges").isNull() | ~inside_ring(F.col("lat"), F.col("lon"), F.col("edges"))).select(candidates.columns)


# ---------------------------------------------------------------------------------------
# Proximity (haversine to boundary vertices)


def _cell_of(lat: Column, lon: Column, cell_deg: float):
    ncols = int(round(360.0 / cell_deg))
    return (F.floor(lat / cell_deg).cast("int"),
            F.pmod(F.floor((lon + F.lit(180.0)) / cell_deg), F.lit(ncols)).cast("int"))


def _cover_cells(lat: Column, lon: Column, reach_km: float, cell_deg: float) -> Column:
    """Array of ``(cell_lat, cell_lon)`` structs of every cell within ``reach_km`` of a point."""
    ncols = int(round(360.0 / cell_deg))
    dlat = lat_reach_deg(reach_km)
    dlon = lon_reach_deg(lat, reach_km)
    r0 = F.floor(F.greatest(lat - dlat, F.lit(-90.0)) / cell_deg).cast("int")
    r1 = F.floor(F.least(lat + dlat, F.lit(90.0)) / cell_deg).cast("int")
    c0 = F.floor((lon - dlon + F.lit(180.0)) / cell_deg).cast("int")
    c1 = F.floor((lon + dlon + F.lit(180.0)) / cell_deg).cast("int")
    cols = F.when((dlon >= F.lit(180.0)) | (c1 - c0 + 1 >= F.lit(ncols)),
                  F.sequence(F.lit(0), F.lit(ncols - 1))).otherwise(
        F.array_distinct(F.transform(F.sequence(c0, c1), lambda c: F.pmod(c, F.lit(ncols)))))
    return F.flatten(F.transform(F.sequence(r0, r1), lambda r: F.transform(
        cols, lambda c: F.struct(r.alias("cell_lat"), c.alias("cell_lon")))))


#: Vertices per chunk of a cell's ordered vertex list; each chunk carries a bounding circle.
CHUNK_VERTICES = 64


def chunk_vertices(vertices: Column, chunk: int = CHUNK_VERTICES) -> Column:
    """Split an ordered vertex array into chunks, each with a centre and a radius (km).

    The centre is the chunk's middle vertex and the radius its largest distance to any
    vertex of the chunk, so a point farther than ``radius + r`` from the centre has no
    vertex of the chunk within ``r``.
    """
    n = F.size(vertices)
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(n / F.lit(chunk)).cast("int") - 1, F.lit(0)))

    def one(c):
        part = F.slice(vertices, c * chunk + 1, F.lit(chunk))
        mid = F.get(part, F.floor(F.size(part) / 2).cast("int"))
        radius = F.aggregate(part, F.lit(0.0), lambda acc, v: F.greatest(
            acc, haversine_km(mid["lat"], mid["lon"], v["lat"], v["lon"])))
        return F.struct(mid["lat"].alias("c_lat"), mid["lon"].alias("c_lon"), radius.alias("r_km"),
                        part.alias("vertices"))
    return F.transform(starts, one)


def vertex_cell_index(vertices: DataFrame, radius_km: float = RADIUS_KM,
                      cell_deg: float = CELL_DEG) -> DataFrame:
    """Per zone and grid cell, the vertices within ``radius_km`` reach, in boundary order.

    Columns ``zone_id, cell_lat, cell_lon, vertices, chunks``: ``vertices`` is the ordered
    array of ``vertex_idx, lat, lon``; ``chunks`` holds the same vertices in ordered runs
    with bounding circles, so a scan can skip far runs. Any vertex closer than
    ``radius_km`` to a point is listed in the point's cell.
    """
    cover = _cover_cells(F.col("lat"), F.col("lon"), radius_km, cell_deg)
    cells = (vertices.select("zone_id", F.struct("vertex_idx", "lat", "lon").alias("v"),
                             F.explode(cover).alias("cell"))
             .groupBy("zone_id", F.col("cell.cell_lat").alias("cell_lat"),
                      F.col("cell.cell_lon").alias("cell_lon"))
             .agg(F.sort_array(F.collect_list("v")).alias("vertices")))
    return cells.withColumn("chunks", chunk_vertices(F.col("vertices")))


def segment_cell_index(vertices: DataFrame, segments: DataFrame, radius_km: float = RADIUS_KM,
                       slack_km: float = SLACK_KM, cell_deg: float = CELL_DEG) -> DataFrame:
    """Per zone and grid cell, the segments whose representative is within reach, in order.

    A segment can only match a point whose distance to its representative is at most
    ``radius_km + slack_km``, so cells are covered with that reach. Each element carries
    the representative and the segment's vertices in order.
    """
    seg_vertices = (segments.withColumn("vertex_idx", F.explode(F.sequence("start_idx", "end_idx")))
                    .join(vertices, ["zone_id", "vertex_idx"])
                    .groupBy("zone_id", "segment_idx", "rep_idx")
                    .agg(F.sort_array(F.collect_list(F.struct("vertex_idx", "lat", "lon"))).alias("vertices")))
    reps = vertices.select("zone_id", F.col("vertex_idx").alias("rep_idx"),
                           F.col("lat").alias("rep_lat"), F.col("lon").alias("rep_lon"))
    segs = seg_vertices.join(reps, ["zone_id", "rep_idx"])
    cover = _cover_cells(F.col("rep_lat"), F.col("rep_lon"), radius_km + slack_km, cell_deg)
    cells = (segs.select("zone_id", F.struct("segment_idx", "rep_idx", "rep_lat", "rep_lon", "vertices")
                         .alias("s"), F.explode(cover).alias("cell"))
             .groupBy("zone_id", F.col("cell.cell_lat").alias("cell_lat"),
                      F.col("cell.cell_lon").alias("cell_lon"))
             .agg(F.sort_array(F.collect_list("s")).alias("segments")))
    return cells.withColumn("chunks", chunk_segments(F.col("segments")))


def chunk_segments(segments: Column, chunk: int = CHUNK_VERTICES) -> Column:
    """Split ordered segments into runs with a circle around their representatives."""
    n = F.size(segments)
    starts = F.sequence(F.lit(0), F.greatest(F.ceil(n / F.lit(chunk)).cast("int") - 1, F.lit(0)))

    def one(c):
        part = F.slice(segments, c * chunk + 1, F.lit(chunk))
        mid = F.get(part, F.floor(F.size(part) / 2).cast("int"))
        radius = F.aggregate(part, F.lit(0.0), lambda acc, sg: F.greatest(
            acc, haversine_km(mid["rep_lat"], mid["rep_lon"], sg["rep_lat"], sg["rep_lon"])))
        return F.struct(mid["rep_lat"].alias("c_lat"), mid["rep_lon"].alias("c_lon"),
                        radius.alias("r_km"), part.alias("segments"))
    return F.transform(starts, one)


def zone_circles(vertices: DataFrame) -> DataFrame:
    """Per zone a bounding circle: the mean vertex and the largest distance to any vertex.

    By the triangle inequality no vertex is closer to a point than its distance to the
    centre less ``spread_km``, so one distance rules out a whole zone for far points.
    """
    centres = vertices.groupBy("zone_id").agg(F.avg("lat").alias("c_lat"), F.avg("lon").alias("c_lon"))
    spread = (vertices.join(centres, "zone_id")
              .groupBy("zone_id", "c_lat", "c_lon")
              .agg(F.max(haversine_km(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon")))
                   .alias("spread_km")))
    return spread


def with_circles(index: DataFrame, circles: DataFrame) -> DataFrame:
    """Attach each zone's bounding circle to its index rows."""
    return index.join(circles, "zone_id")


def _join_cells(positions: DataFrame, index: DataFrame, array_col: str, cell_deg: float,
                reach_km: float | None = None) -> DataFrame:
    if array_col == "chunks":
        inner = "vertices" if "vertices" in index.schema["chunks"].dataType.elementType.fieldNames() else "segments"
        size = F.aggregate(F.col("chunks"), F.lit(0), lambda acc, c: acc + F.size(c[inner]))
    else:
        size = F.size(array_col)
    idx = _broadcast_index(index, size, INDEX_BROADCAST_MAX_ELEMENTS)
    cell_lat, cell_lon = _cell_of(F.col("lat"), F.col("lon"), cell_deg)
    pts = positions.withColumn("cell_lat", cell_lat).withColumn("cell_lon", cell_lon)
    joined = pts.join(idx, ["cell_lat", "cell_lon"]).drop("cell_lat", "cell_lon")
    if reach_km is not None and "spread_km" in index.columns:
        centre_km = haversine_km(F.col("lat"), F.col("lon"), F.col("c_lat"), F.col("c_lon"))
        joined = joined.filter(centre_km - F.col("spread_km") < F.lit(reach_km + 1e-6))
        joined = joined.drop("c_lat", "c_lon", "spread_km")
    return joined


def _no_match():
    return F.struct(F.lit(None).cast("bigint").alias("vertex_idx"),
                    F.lit(None).cast("double").alias("distance_km"))


def _segment_match(segment_idx=None, refined=None, rep_km=None, vertex_idx=None, distance_km=None) -> Column:
    fields = {"segment_idx": (segment_idx, "int"), "refined": (refined, "boolean"), "rep_km": (rep_km, "double"),
              "vertex_idx": (vertex_idx, "bigint"), "distance_km": (distance_km, "double")}
    return F.struct(*[(F.lit(None) if value is None else value).cast(kind).alias(name) for name, (value, kind) in fields.items()])


def _matches(joined: DataFrame, match: Column, array_col: str, found: tuple[str, ...] = ("vertex_idx", "distance_km")) -> DataFrame:
    """Rows whose fold found a vertex, with the fields ``found`` of the match (fold run once)."""
    keep = [c for c in joined.columns if c != array_col]
    once = with_columns_once(joined, {"_m": match}, keep=keep)
    return (once.filter(F.col("_m.vertex_idx").isNotNull())
            .select(*keep, *[F.col(f"_m.{name}").alias(name) for name in found]))


def first_vertex_within(lat: Column, lon: Column, vertices: Column, radius_km: float,
                        inclusive: bool = False) -> Column:
    """First vertex (in array order) under ``radius_km`` (or at most, when ``inclusive``).

    A fold that stops computing distances once a match is found.
    """
    def step(acc, v):
        d = haversine_km(lat, lon, v["lat"], v["lon"])
        hit = d <= F.lit(radius_km) if inclusive else d < F.lit(radius_km)
        return F.when(acc["vertex_idx"].isNull() & hit,
                      F.struct(v["vertex_idx"].alias("vertex_idx"), d.alias("distance_km"))
                      ).otherwise(acc)
    return F.aggregate(vertices, _no_match(), step)


def first_vertex_in_chunks(lat: Column, lon: Column, chunks: Column, radius_km: float) -> Column:
    """``first_vertex_within`` over chunked vertices: chunks whose circle is out of reach,
    and every chunk after the match, are passed over without computing vertex distances."""
    def step(acc, ch):
        reach = haversine_km(lat, lon, ch["c_lat"], ch["c_lon"]) - ch["r_km"] < F.lit(radius_km)
        return F.when(acc["vertex_idx"].isNull() & reach,
                      first_vertex_within(lat, lon, ch["vertices"], radius_km)).otherwise(acc)
    return F.aggregate(chunks, _no_match(), step)


def nearest_centre_km(lat: Column, lon: Column, chunks: Column) -> Column:
    """Distance to the nearest centre of a chunk. Centres are vertices, so the nearest vertex is no farther."""
    return F.array_min(F.transform(chunks, lambda ch: haversine_km(lat, lon, ch["c_lat"], ch["c_lon"])))


def nearest_vertex_in_chunks(lat: Column, lon: Column, chunks: Column, most_km: Column) -> Column:
    """Nearest vertex at most ``most_km`` away; the lowest ``vertex_idx`` wins ties.

    Chunks whose circle is farther away are passed over without computing vertex distances.
    """
    near = F.filter(chunks, lambda ch: haversine_km(lat, lon, ch["c_lat"], ch["c_lon"]) - ch["r_km"] <= most_km + 1e-6)
    return F.array_min(F.transform(near, lambda ch: nearest_vertex(lat, lon, ch["vertices"])))


def nearest_vertex(lat: Column, lon: Column, vertices: Column) -> Column:
    """``distance_km`` and ``vertex_idx`` of the nearest vertex; the lowest index wins ties."""
    return F.array_min(F.transform(vertices, lambda v: F.struct(
        haversine_km(lat, lon, v["lat"], v["lon"]).alias("distance_km"), v["vertex_idx"].alias("vertex_idx"))))


def first_segment_match(lat: Column, lon: Column, segments: Column, radius_km: float,
                        slack_km: float) -> Column:
    """The first segment whose representative is under the radius (report it), or within
    the slack band past it with a vertex at most ``radius_km`` away (report that vertex)."""
    def step(acc, s):
        dr = haversine_km(lat, lon, s["rep_lat"], s["rep_lon"])
        near = _segment_match(s["segment_idx"], F.lit(False), dr, s["rep_idx"], dr)
        vertex = first_vertex_within(lat, lon, s["vertices"], radius_km, inclusive=True)
        refined = _segment_match(s["segment_idx"], F.lit(True), dr, vertex["vertex_idx"], vertex["distance_km"])
        found = (F.when(dr < F.lit(radius_km), near)
                 .when(dr <= F.lit(radius_km + slack_km), refined)
                 .otherwise(_segment_match()))
        return F.when(acc["vertex_idx"].isNull(), found).otherwise(acc)
    return F.aggregate(segments, _segment_match(), step)


def first_segment_in_chunks(lat: Column, lon: Column, chunks: Column, radius_km: float,
                            slack_km: float) -> Column:
    """``first_segment_match`` over chunked segments: a run whose representatives are all
    beyond ``radius_km + slack_km``, and every run after the match, is passed over."""
    def step(acc, ch):
        reach = haversine_km(lat, lon, ch["c_lat"], ch["c_lon"]) - ch["r_km"] <= F.lit(radius_km + slack_km)
        return F.when(acc["vertex_idx"].isNull() & reach,
                      first_segment_match(lat, lon, ch["segments"], radius_km, slack_km)).otherwise(acc)
    return F.aggregate(chunks, _segment_match(), step)


def slow_positions(positions_df: DataFrame, max_sog: float = MAX_SOG) -> DataFrame:
    """Reports with a known speed of at most ``max_sog`` knots (compared as 32-bit floats)."""
    return positions_df.filter(F.col("sog").isNotNull()
                               & (F.col("sog").cast("float") <= F.lit(float(max_sog)).cast("float")))


def zone_proximity_first_vertex(positions_df: DataFrame, vertex_index: DataFrame, bands: DataFrame,
                                radius_km: float = RADIUS_KM, cell_deg: float = CELL_DEG,
                                band_deg: float = BAND_DEG) -> DataFrame:
    """Per position and zone: the first vertex in boundary order under ``radius_km``.

    Only positions outside the zone alert. Adds ``zone_id, vertex_idx, distance_km``.
    """
    joined = _join_cells(positions_df, vertex_index.drop("vertices"), "chunks", cell_deg, radius_km)
    m = first_vertex_in_chunks(F.col("lat"), F.col("lon"), F.col("chunks"), radius_km)
    hits = _matches(joined, m, "chunks")
    return not_inside_pair(hits, bands, band_deg)


def nearest_zone_vertex(positions_df: DataFrame, vertex_index: DataFrame, bands: DataFrame,
                        radius_km: float = RADIUS_KM, cell_deg: float = CELL_DEG,
                        band_deg: float = BAND_DEG) -> DataFrame:
    """Per position and zone: the nearest vertex under ``radius_km`` (outside the zone only)."""
    joined = _join_cells(positions_df, vertex_index.drop("vertices"), "chunks", cell_deg, radius_km)
    nearest_km = nearest_centre_km(F.col("lat"), F.col("lon"), F.col("chunks"))
    joined = with_columns_once(joined, {"_most_km": F.least(nearest_km, F.lit(radius_km))})
    m = nearest_vertex_in_chunks(F.col("lat"), F.col("lon"), F.col("chunks"), F.col("_most_km"))
    hits = _matches(joined, m, "chunks").drop("_most_km").filter(F.col("distance_km") < F.lit(radius_km))
    return not_inside_pair(hits, bands, band_deg)


def zone_proximity_segmented(positions_df: DataFrame, segment_index: DataFrame, bands: DataFrame,
                             radius_km: float = RADIUS_KM, slack_km: float = SLACK_KM,
                             cell_deg: float = CELL_DEG, band_deg: float = BAND_DEG) -> DataFrame:
    """Filter-and-refine proximity: representatives first, single vertices only in the band
    from ``radius_km`` to ``radius_km + slack_km``. Outside positions only.

    Adds ``zone_id``, the ``segment_idx`` that matched, ``rep_km`` to its representative, whether
    it was ``refined``, and the ``vertex_idx`` and ``distance_km`` to report.
    """
    joined = _join_cells(positions_df, segment_index.drop("segments"), "chunks", cell_deg,
                         radius_km + slack_km)
    m = first_segment_in_chunks(F.col("lat"), F.col("lon"), F.col("chunks"), radius_km, slack_km)
    hits = _matches(joined, m, "chunks", ("segment_idx", "refined", "rep_km", "vertex_idx", "distance_km"))
    return not_inside_pair(hits, bands, band_deg)


def proximity_message(mmsi: Column, zone_id: Column, time_text: Column, sog_text: Column,
                      distance_km: Column) -> Column:
    """``Boat: {mmsi}  is close to zone {zone} at {time} with sog {sog} at a proximity of {km} km.``"""
    from quayside.functions.text import decimal_text
    return F.concat(F.lit("Boat: "), F.coalesce(mmsi, F.lit("")), F.lit("  is close to zone "),
                    F.coalesce(zone_id, F.lit("")), F.lit(" at "), F.coalesce(time_text, F.lit("")),
                    F.lit(" with sog "), F.coalesce(sog_text, F.lit("")),
                    F.lit(" at a proximity of "), F.coalesce(decimal_text(distance_km), F.lit("")),
                    F.lit(" km."))


def proximity_messages(alerts: DataFrame) -> DataFrame:
    """Add the fixed proximity alert sentence as ``message``."""
    return alerts.withColumn("message", proximity_message(
        F.col("mmsi"), F.col("zone_id"), F.col("time_text"), F.col("sog_text"), F.col("distance_km")))
