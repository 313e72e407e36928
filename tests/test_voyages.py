"""Traffic density and voyages against plain versions. All reports are made up."""

import datetime
import json
import math
import random

import pytest

from quayside.operators import density, voyages
from quayside.operators.vessels import parse_vessel_json
from tests.test_tracks import SCHEMA, START, by_vessel, km, made_up_positions, rounded

DECLARATIONS = "mmsi long, ts timestamp, msg_id long, destination string"


def test_density_counts_each_position_once_at_every_size(spark):
    rows = made_up_positions(5, 400, lambda rng: (rng.choice((-0.1, 0.0, 89.99, 51.3)), rng.choice((-180.0, 180.0, -0.25, 3.9))))
    west = {(m, t, lat, -180.0 if lon == 180 else lon) for m, t, lat, lon in rows}
    expected = []
    for size in (4.0, 1.0, 0.25):
        cells = {}
        for row in west:
            cells.setdefault((size, math.floor(row[2] / size) * size, math.floor(row[3] / size) * size), []).append(row)
        expected += [(*cell, len(held), len({r[0] for r in held}), len({(r[0], r[1].replace(minute=0)) for r in held}))
                     for cell, held in cells.items()]
    got = density.traffic_density(spark.createDataFrame(rows, SCHEMA))
    assert got.columns == ["cell_deg", "lat_min", "lon_min", "n_positions", "n_vessels", "vessel_hours"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


@pytest.mark.parametrize("block_hours", [0.5, 6])
def test_positions_belong_to_the_last_voyage_begun(spark, block_hours):
    rng = random.Random(6)
    rows = made_up_positions(6, 300, lambda rng: (rng.uniform(-80, 80), rng.uniform(-180, 180)))
    told = sorted({(rng.choice((200000001, 200000002, 299999999)), START + datetime.timedelta(minutes=10 * rng.randrange(60, 280)), i,
                    rng.choice(("OSLO", "OSLO", "BERGEN"))) for i in range(120)})
    expected = []
    for mmsi in {row[0] for row in told}:
        begun = []
        for row in (row for row in told if row[0] == mmsi):
            if not begun or begun[-1][3] != row[3]:
                begun.append(row)
        sailed = [[] for _ in begun]
        for row in by_vessel(rows).get(mmsi, []):
            number = sum(start[1] <= row[1] for start in begun)
            if number:
                sailed[number - 1].append(row)
        expected += [(mmsi, i + 1, start[3], start[1], begun[i + 1][1] if i + 1 < len(begun) else None, len(sailed[i]),
                      float(sum(map(km, sailed[i], sailed[i][1:])))) for i, start in enumerate(begun)]
    begun = voyages.voyages(spark.createDataFrame(told + told[::3], DECLARATIONS), block_hours)
    got = voyages.voyage_log(begun, spark.createDataFrame(rows, SCHEMA), block_hours)
    assert got.columns == ["mmsi", "voyage_no", "destination", "start_ts", "end_ts", "n_positions", "length_km"]
    assert rounded((*r[:4], r[4] or START, *r[5:]) for r in got.collect()) == rounded((*r[:4], r[4] or START, *r[5:]) for r in expected)


def test_declared_destinations(spark):
    texts = ["  Oslo @@@", "@@@@", "", None, "straße", "A@B"]
    values = [json.dumps({"_ais_type": "static", "mmsi": "200000001", "tagblock_timestamp": 1772409600, "destination": text}) for text in texts]
    values += [values[0].replace("static", "dynamic"), values[0].replace("200000001", "1"), "no message", None]
    feed = spark.createDataFrame(list(enumerate(values)), "msg_id long, value string")
    got = voyages.declared_destinations(parse_vessel_json(feed)).collect()
    assert sorted((r.msg_id, r.destination) for r in got) == [(0, "OSLO"), (4, "STRAßE"), (5, "A@B")]
