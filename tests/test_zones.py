import math

from pyspark.sql import functions as F

from quayside.functions.geo import EARTH_RADIUS_KM
from quayside.operators import zones as zn
from quayside.plans import zones as plans


def haversine(lat1, lon1, lat2, lon2):
    p1, p2 = math.radians(lat1), math.radians(lat2)
    h = math.sin(math.radians(lat2 - lat1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(
        math.radians(lon2 - lon1) / 2) ** 2
    return 2 * EARTH_RADIUS_KM * math.asin(math.sqrt(min(1.0, h)))


def boundary(spark, name, points, extra=()):
    rows = [(f"zones/{name}.txt", i + 1, f"{lat},{lon}") for i, (lat, lon) in enumerate(points)]
    rows += [(f"zones/{name}.txt", len(rows) + 1 + i, t) for i, t in enumerate(extra)]
    return spark.createDataFrame(rows, "zone_file string, line_no int, line string")


def walk_segments(points, max_km=1.0):
    starts, total = [0], 0.0
    for i in range(1, len(points)):
        d = haversine(*points[i - 1], *points[i])
        if total + d >= max_km:
            starts.append(i)
            total = 0.0
        else:
            total += d
    ends = [s - 1 for s in starts[1:]] + [len(points) - 1]
    return [(s, e, s + (e - s) // 2) for s, e in zip(starts, ends)]


def test_segments_on_the_equator(spark):
    pts = [(0.0, 0.004 * i) for i in range(8)]
    z = plans.ZoneTables(boundary(spark, "eq", pts, extra=["", "  "]))
    segs = [(r.start_idx, r.end_idx, r.rep_idx) for r in z.segments.orderBy("segment_idx").collect()]
    assert segs == [(0, 2, 1), (3, 5, 4), (6, 7, 6)] == walk_segments(pts)


def test_short_boundary_is_one_segment(spark):
    z = plans.ZoneTables(boundary(spark, "tiny", [(0, 0), (0, 0.001), (0.001, 0.001)]))
    assert [(r.start_idx, r.end_idx, r.rep_idx) for r in z.segments.collect()] == [(0, 2, 1)]


def test_segments_match_a_plain_walk_and_cover_each_vertex_once(spark, tables):
    z = plans.zone_tables(spark, tables)
    verts = {}
    for r in z.vertices.collect():
        verts.setdefault(r.zone_id, {})[r.vertex_idx] = (r.lat, r.lon)
    got = {}
    for r in z.segments.orderBy("zone_id", "segment_idx").collect():
        got.setdefault(r.zone_id, []).append((r.start_idx, r.end_idx, r.rep_idx))
    for zone, vs_ in verts.items():
        pts = [vs_[i] for i in range(len(vs_))]
        assert got[zone] == walk_segments(pts)
        covered = [i for s, e, _ in got[zone] for i in range(s, e + 1)]
        assert covered == list(range(len(pts)))


def square(spark):
    return plans.ZoneTables(boundary(spark, "sq", [(0, 0), (0, 1), (1, 1), (1, 0)]))


def positions(spark, rows):
    return spark.createDataFrame(rows, "msg_id long, mmsi string, lat double, lon double, sog double")


def test_first_vertex_not_nearest(spark):
    z = square(spark)
    pos = positions(spark, [(1, "a", -0.5, 0.6, 10.0), (2, "b", -0.5, 0.6, 10.1), (3, "c", -0.5, 0.6, None),
                            (4, "d", 0.5, 0.5, 1.0), (5, "e", -1.0, 0.0, 1.0)])
    hits = zn.zone_proximity_first_vertex(zn.slow_positions(pos), z.vertex_index(), z.bands).collect()
    assert [(h.msg_id, h.vertex_idx) for h in hits] == [(1, 0)]
    assert abs(hits[0].distance_km - 86.87) < 0.01
    near = zn.nearest_zone_vertex(zn.slow_positions(pos), z.vertex_index(), z.bands).collect()
    assert [(h.msg_id, h.vertex_idx) for h in near] == [(1, 1)]


def test_containment_even_odd(spark):
    z = square(spark)
    pos = positions(spark, [(1, "a", 0.5, 0.5, 0.0), (2, "b", 1.5, 0.5, 0.0), (3, "c", 0.5, -0.1, 0.0)])
    assert [r.msg_id for r in zn.contained_in(pos, z.bands).collect()] == [1]
    assert sorted(r.msg_id for r in zn.outside_zones(pos, z.bands).collect()) == [2, 3]


def test_segmented_alerts_on_the_same_positions_as_first_vertex(spark, tables):
    first = plans.zone_proximity_first_vertex(spark, tables).select("msg_id", "zone_id")
    seg = plans.zone_proximity_segmented(spark, tables).select("msg_id", "zone_id")
    assert sorted(first.collect()) == sorted(seg.collect())


def test_segmented_matches_a_plain_scan(spark, tables):
    z = plans.zone_tables(spark, tables)
    verts = {}
    for r in z.vertices.collect():
        verts.setdefault(r.zone_id, {})[r.vertex_idx] = (r.lat, r.lon)
    segs = {}
    for r in z.segments.orderBy("segment_idx").collect():
        segs.setdefault(r.zone_id, []).append((r.start_idx, r.end_idx, r.rep_idx))
    got = {(r.msg_id, r.zone_id): (r.segment_idx, r.refined, r.vertex_idx, r.rep_km, r.distance_km)
           for r in plans.zone_positions_nearest_band(spark, tables).collect()}
    pos = plans._positions(spark, tables)
    pos = zn.slow_positions(pos).select("msg_id", "lat", "lon").dropDuplicates(["msg_id"])
    inside = {(r.msg_id, r.zone_id) for r in zn.contained_in(pos, z.bands).collect()}
    expected = {}
    for p in pos.collect():
        for zone, seg_list in segs.items():
            if (p.msg_id, zone) in inside:
                continue
            for n, (s, e, rep) in enumerate(seg_list):
                dr = haversine(p.lat, p.lon, *verts[zone][rep])
                if dr < 100:
                    expected[(p.msg_id, zone)] = (n, False, rep, dr, dr)
                    break
                if dr <= 102:
                    hit = next(((i, d) for i in range(s, e + 1)
                                for d in [haversine(p.lat, p.lon, *verts[zone][i])] if d <= 100), None)
                    if hit:
                        expected[(p.msg_id, zone)] = (n, True, hit[0], dr, hit[1])
                        break
    assert set(got) == set(expected)
    for k, match in expected.items():
        assert got[k][:3] == match[:3]
        assert max(abs(a - b) for a, b in zip(got[k][3:], match[3:])) < 1e-6


def test_cells_cover_the_antimeridian(spark):
    z = plans.ZoneTables(boundary(spark, "dateline", [(-17.0, 179.9), (-17.1, 179.9), (-17.1, 179.95)]))
    pos = positions(spark, [(1, "a", -17.0, -179.9, 1.0)])
    hits = zn.zone_proximity_first_vertex(pos, z.vertex_index(), z.bands).collect()
    assert [(h.msg_id, h.vertex_idx) for h in hits] == [(1, 0)]
    assert abs(hits[0].distance_km - haversine(-17.0, -179.9, -17.0, 179.9)) < 1e-9


def test_proximity_plans_have_no_nested_loop_join(spark, tables):
    for fn in (plans.zone_proximity_first_vertex, plans.zone_proximity_segmented, plans.outside_zones):
        plan = fn(spark, tables)._jdf.queryExecution().executedPlan().toString()
        assert "NestedLoop" not in plan and "Cartesian" not in plan
        assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_odd_zone_lines(spark, odd_tables):
    z = plans.zone_tables(spark, odd_tables)
    assert z.vertices.filter(F.col("lat").isNull() | F.col("lon").isNull()).count() == 0


def test_nearest_vertex_equals_a_plain_search_and_derives_positions_once(spark, counted):
    ring = [(round(math.sin(i * math.tau / 300), 6), round(math.cos(i * math.tau / 300), 6)) for i in range(300)]
    z = plans.ZoneTables(boundary(spark, "ring", [*ring, ring[0]]))
    places = [(1.2, 0.0), (0.0, 1.9), (-1.5, -0.7), (0.9, 0.9), (0.0, 0.0), (5.0, 5.0), (0.0, -1.3)]
    pos, seen = counted(positions(spark, [(i, "a", *place, 1.0) for i, place in enumerate(places)]))
    got = {r.msg_id: (r.vertex_idx, round(r.distance_km, 6)) for r in zn.nearest_zone_vertex(pos, z.vertex_index(), z.bands).collect()}
    best = {i: min((haversine(*place, *v), n) for n, v in enumerate(ring)) for i, place in enumerate(places) if math.hypot(*place) > 1}
    assert got == {i: (n, round(d, 6)) for i, (d, n) in best.items() if d < 100} and len(got) > 3
    assert seen.value == len(places)
