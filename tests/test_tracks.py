"""Tracks, zone visits and encounters against plain versions. All positions are made up."""

import datetime
import math
import random
from itertools import combinations

import pytest
from pyspark.sql import functions as F

from quayside.operators import tracks, zones
from quayside.operators.encounters import vessel_encounters

SCHEMA = "mmsi long, ts timestamp, lat double, lon double"
START = datetime.datetime(2026, 3, 2)


def km(a, b):
    p, q = math.radians(a[2]), math.radians(b[2])
    h = math.sin((q - p) / 2) ** 2 + math.cos(p) * math.cos(q) * math.sin(math.radians(b[3] - a[3]) / 2) ** 2
    return 2 * 6372.8 * math.asin(math.sqrt(min(h, 1)))


def made_up_positions(seed, n, place, hours=48):
    rng = random.Random(seed)
    rows = []
    for _ in range(n):
        mmsi = rng.choice((200000001,) * 4 + tuple(range(200000002, 200000009)))
        rows.append((mmsi, START + datetime.timedelta(minutes=rng.randrange(hours * 60)), *place(rng)))
    rows += rng.sample(rows, n // 10)                      # received twice
    rows += [(m, t, lat + 0.01, lon) for m, t, lat, lon in rng.sample(rows, n // 10)]    # equal times
    return rows


def by_vessel(rows):
    vessels = {}
    for row in sorted(set(rows)):
        vessels.setdefault(row[0], []).append(row)
    return vessels


def rounded(rows):
    return sorted(tuple(round(x, 6) if isinstance(x, float) else x for x in row) for row in rows)


@pytest.mark.parametrize("gap_hours", [1.5, 6, 30])
def test_tracks_end_at_silences(spark, gap_hours):
    rows = made_up_positions(1, 150, lambda rng: (rng.uniform(-80, 80), rng.uniform(-180, 180)), hours=200)
    expected = []
    for mmsi, seen in by_vessel(rows).items():
        track = [seen[0]]
        for row in [*seen[1:], None]:
            if row is None or row[1] - track[-1][1] > datetime.timedelta(hours=gap_hours):
                expected.append((mmsi, track[0][1], track[-1][1], len(track), sum(map(km, track, track[1:]))))
                track = []
            track.append(row)
    got = tracks.vessel_tracks(spark.createDataFrame(rows, SCHEMA), gap_hours)
    assert got.columns == ["mmsi", "start_ts", "end_ts", "n_positions", "length_km"]
    assert rounded(got.collect()) == rounded(expected)


@pytest.mark.parametrize("block_hours", [0.5, 6])
def test_visits_are_runs_of_successive_positions(spark, block_hours):
    squares = {"east": (0, 10), "west": (5, 15)}           # they overlap, so a position may be in both
    lines = [(f"zones/{zone}.txt", i, f"{lat},{lon}") for zone, (low, high) in squares.items()
             for i, (lat, lon) in enumerate([(0, low), (0, high), (10, high), (10, low)], 1)]
    boundaries = spark.createDataFrame(lines, "zone_file string, line_no int, line string")
    bands = zones.band_index(zones.build_zones(zones.parse_zone_vertices(boundaries)))
    rows = made_up_positions(2, 400, lambda rng: (rng.choice((2.5, 7.5, 7.5, 20.5)), rng.choice((2.5, 7.5, 12.5))))
    expected = []
    for mmsi, seen in by_vessel(rows).items():
        for zone, (low, high) in squares.items():
            visit, number = [], 0
            for row in [*seen, None]:
                if row and 0 < row[2] < 10 and low < row[3] < high:
                    visit.append(row)
                elif visit:
                    number += 1
                    expected.append((mmsi, zone, number, visit[0][1], visit[-1][1], row and row[1], len(visit)))
                    visit = []
    got = tracks.zone_visits(spark.createDataFrame(rows, SCHEMA), bands, block_hours).select(
        "mmsi", "zone_id", "visit_no", "enter_ts", "last_ts", "left_ts", "n_positions")
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("place,radius_km,crowded", [
    (lambda rng: (rng.uniform(-1, 1), rng.choice((-1, 1)) * rng.uniform(179, 180)), 20, 5),
    (lambda rng: (rng.uniform(88, 90) * rng.choice((-1, 1)), rng.uniform(-180, 180)), 60, 2000),
    (lambda rng: (rng.uniform(59, 60), rng.uniform(10, 11)), 20, 2000),
    (lambda rng: (rng.choice((0.0, 45.0, 90.0)), rng.choice((-180.0, 0.0, 180.0))), 20, 3)])
def test_encounters_equal_comparison_of_all_pairs(spark, place, radius_km, crowded):
    rows = made_up_positions(3, 300, place, hours=12)
    pairs = {}
    for a, b in combinations(sorted(set(rows)), 2):
        if a[0] != b[0] and abs(a[1] - b[1]) <= datetime.timedelta(minutes=30) and km(a, b) < radius_km:
            pairs.setdefault((a[0], b[0]), []).append((min(a[1], b[1]), max(a[1], b[1]), km(a, b)))
    expected = [(*pair, len(met), min(m[0] for m in met), max(m[1] for m in met), min(m[2] for m in met))
                for pair, met in pairs.items()]
    got = vessel_encounters(spark.createDataFrame(rows, SCHEMA), radius_km, 30, crowded)
    assert got.columns == ["mmsi_a", "mmsi_b", "n_meetings", "first_ts", "last_ts", "min_km"]
    assert expected and rounded(got.collect()) == rounded(expected)


def test_usable_positions(spark):
    reports = spark.createDataFrame(
        [(m, START, lat, lon) for m, lat, lon in [("200000001", 90.0, -180.0), ("99999999", 0.0, 0.0), ("N/A", 0.0, 0.0), (None, 0.0, 0.0),
                                                  ("200000001", 91.0, 0.0), ("200000001", 0.0, 181.0), ("200000001.5", 0.0, 0.0)]]
        + [("200000002", None, 0.0, 0.0)], "mmsi string, ts timestamp, lat double, lon double")
    assert [tuple(r) for r in tracks.usable_positions(reports).select("mmsi", "lat", "lon").collect()] == [(200000001, 90.0, -180.0)]
    assert tracks.vessel_tracks(tracks.usable_positions(reports).where(F.lit(False))).count() == 0
