"""Anchorages against a comparison of all pairs. All positions are made up."""

import datetime
import random

import pytest

from quayside.functions.graph import connected
from quayside.operators.anchorages import Cells, anchorages, dense_positions
from tests.test_tracks import START, km, rounded


def plain_anchorages(rows, radius_km, min_positions):
    first = {}
    for msg_id, *position in sorted(rows):
        first.setdefault(tuple(position), msg_id)
    near = {p: [q for q in first if km(p, q) <= radius_km] for p in first}
    dense = {p for p in first if len(near[p]) >= min_positions}
    found, left = [], set(dense)
    while left:
        group, todo = set(), [left.pop()]
        while todo:
            place = todo.pop()
            group.add(place)
            new = [q for q in near[place] if q in left]
            left.difference_update(new)
            todo += new
        head = min(group, key=first.get)
        found.append((first[head], head[2], head[3], len(group), len({p[0] for p in group})))
    return found


@pytest.mark.parametrize("seed,lat,lon,spread", [(1, 0.0, 180.0, 0.25), (2, 60.0, 10.0, 0.4), (3, -89.9, 0.0, 0.1), (4, 35.0, -180.0, 0.12)])
def test_anchorages_equal_comparison_of_all_pairs(spark, seed, lat, lon, spread):
    rng = random.Random(seed)
    rows = []
    for i in range(500):
        wide = 180 if lat < -80 else 2 * spread
        crowd = rng.random() < 0.3                         # many positions at almost the same place
        y = lat + (0.01 * rng.random() if crowd else rng.uniform(-spread, spread))
        x = lon + (0.01 * rng.random() if crowd else rng.uniform(-wide, wide))
        rows.append((i, 200000001 + rng.randrange(5), START + datetime.timedelta(hours=rng.randrange(9)), y, (x + 180) % 360 - 180))
    rows += [(1000 + i, *row[1:]) for i, row in enumerate(rows[:50])]
    rng.shuffle(rows)
    expected = plain_anchorages(rows, 5, 5)
    got = anchorages(spark.createDataFrame(rows, "msg_id long, mmsi long, ts timestamp, lat double, lon double"), 5, 5)
    assert got.columns == ["anchorage_id", "lat", "lon", "n_positions", "n_vessels"]
    assert expected and rounded(got.collect()) == rounded(expected)


def test_connected_parts(spark):
    chain = [(i, i + 1) for i in range(1, 40)] + [(60, 50), (50, 55)]
    parts = connected(spark.range(1, 62).toDF("node"), spark.createDataFrame(chain, "a long, b long"))
    assert {r.node: r.part for r in parts.collect()} == {
        i: 1 if i <= 40 else 50 if i in (50, 55, 60) else i for i in range(1, 62)}


def test_no_join_sends_positions_to_all_tasks(spark, capsys):
    cells = Cells(5)
    placed = cells.home(spark.createDataFrame([(i, 0.0, 0.001 * i) for i in range(9)], "msg_id long, lat double, lon double"))
    dense = dense_positions(placed, cells, 5, 5)
    assert dense.count() == 9
    dense.explain()
    assert "Broadcast" not in capsys.readouterr().out
