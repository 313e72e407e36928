"""Lost contact, rising words and late arrivals against plain versions. All records are made up."""

import datetime as dt
import json
import random
from collections import Counter

import pytest

from quayside.operators.forecast import arrival_forecast, departed_flights
from quayside.sources.tables import stream_table
from quayside.streaming.contact import lost_contact_job
from quayside.streaming.trends import trending_words_job
from tests.test_connections import flight_line

SCHEMA = "msg_id long, recv_ts timestamp, value string"
START = dt.datetime(2026, 3, 2)


def deliver(spark, folder, rows, parts, job):
    """Results of a job that is stopped and taken up again after each part of the feed."""
    for part in range(parts):
        some = rows[part * len(rows) // parts:(part + 1) * len(rows) // parts]
        spark.createDataFrame(some, SCHEMA).coalesce(1).write.mode("append").parquet(str(folder / "feed.parquet"))
        result = job(spark, stream_table(spark, str(folder), "feed"), str(folder / "out"))
    return result


@pytest.mark.parametrize("parts", [1, 4])
def test_one_alert_for_each_silence(spark, tmp_path, parts):
    rng = random.Random(1)
    rows, now = [], START
    for i in range(160):
        now += dt.timedelta(hours=rng.choice((0, 0.5, 1, 3)))
        mmsi = rng.choice((200000001, "200000002", 200000003, 200000004, 7)) if i < 120 else 200000001
        value = {"mmsi": mmsi, "_ais_type": rng.choice(("dynamic", "static", "Dynamic")), "x": rng.choice((1.5, "2.5", 91, "N/A")), "y": i / 10}
        rows.append((i, now, rng.choice((json.dumps(value),) * 9 + (None, "{"))))
    heard = {}
    for i, ts, value in rows:
        if value and value != "{" and int(json.loads(value)["mmsi"]) != 7:
            heard.setdefault(int(json.loads(value)["mmsi"]), []).append((ts, i, json.loads(value)))
    expected, day = [], dt.timedelta(hours=24)
    for mmsi, seen in heard.items():
        place = (None, None)
        for (ts, _, said), following in zip(seen, [*(s[0] for s in seen[1:]), now]):
            if said["_ais_type"] == "dynamic" and said["x"] in (1.5, "2.5"):
                place = (float(said["x"]), said["y"])
            if following - ts > day:
                expected.append((mmsi, ts, ts + day, *place))
    got = deliver(spark, tmp_path, rows + rows[-3:], parts, lost_contact_job)
    assert got.columns == ["mmsi", "last_heard_ts", "alert_ts", "lat", "lon"]
    assert len(expected) > 3 and sorted(map(tuple, got.collect()), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("parts", [1, 3])
def test_rankings_follow_the_counts(spark, tmp_path, parts):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(14)]
    rows = [(i, START + dt.timedelta(seconds=20 * i + rng.randrange(200) + 900 * (i > 60)), " ".join(rng.choices(words, k=4)).upper())
            for i in range(100)] + [(200, START, None)]
    counts = {}
    for _, ts, value in rows:
        window = START + (ts - START) // dt.timedelta(minutes=5) * dt.timedelta(minutes=5)
        counts.setdefault(window, Counter()).update((value or "").lower().split())
    expected = []
    for window, held in counts.items():
        before = counts.get(window - dt.timedelta(minutes=5), {})
        rising = sorted((before.get(word, 0) - n, word, n) for word, n in held.items() if n > before.get(word, 0))
        expected += [(window, rank, word, n, -loss) for rank, (loss, word, n) in enumerate(rising[:10], 1)]
    got = deliver(spark, tmp_path, rows + rows[-9:], parts, trending_words_job)
    assert got.columns == ["window_start", "rank", "word", "n", "rise"]
    assert sorted(map(tuple, got.collect())) == sorted(expected)


def test_forecast_beats_the_share_of_late_flights(spark):
    rng = random.Random(3)
    flights = []
    for day in (1, 2, 3):
        for _ in range(400):
            dep = rng.choice((-5, 0, 3, 10, 20, 30, 60, 500))
            flights.append((day, 900, 1000, "X", "AAA", "BBB", rng.choice((dep + rng.randrange(-9, 10),) * 9 + ("NA",)), dep))
    flights += [(3, 900, 1000, "X", "AAA", "BBB", 0, "NA"), (3, 900, 1000, "X", "AAA", "BBB", 0, 0, 1)]
    lines = spark.createDataFrame([(i, flight_line(*flight)) for i, flight in enumerate(flights)], "line_id long, line string")
    rows = arrival_forecast(departed_flights(lines), "2026-03-03").collect()
    assert sorted(r.line_id for r in rows) == list(range(800, 1200))
    assert {r.line_id: r.late for r in rows} == {i: None if flights[i][6] == "NA" else flights[i][6] >= 15 for i in range(800, 1200)}
    known = [r for r in rows if r.late is not None]
    usual = sum(f[6] != "NA" and f[6] >= 15 for f in flights[:800]) / sum(f[6] != "NA" for f in flights[:800])
    assert 2 * sum((r.late_probability - r.late) ** 2 for r in known) < sum((usual - r.late) ** 2 for r in known)
    untaught = arrival_forecast(departed_flights(lines), "2026-03-01").collect()
    assert {r.late_probability for r in untaught} == {0.5}
