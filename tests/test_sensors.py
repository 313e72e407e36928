"""Signs of faulty sensors against a plain version. All readings are made up."""

import datetime
import random

from quayside.operators.sensors import medians, sensor_audit


def lower_median(values):
    return sorted(values)[(len(values) - 1) // 2]


def test_audit_equals_plain_version(spark):
    rng = random.Random(2)
    lines = []
    for _ in range(500):
        ts = datetime.datetime(2026, 3, 2) + datetime.timedelta(minutes=7 * rng.randrange(400))
        value = rng.choice(("0.5", "0.25", "-1.0", "7.0", "NaN", ""))
        lines.append((rng.choice(("s/CO", "s/NO2")), f"{rng.choice('aab')},{rng.choice((' CO', 'O3 '))},ppm,{ts},{value}\r"))
    lines += [("s/CO", "c,CO,ppm,soon,1.0"), ("s/CO", "c,CO"), ("s/CO", "c"), ("s/CO", None), ("s/CO", "d,CO,ppm,2026-03-01 00:00:00,1.0")]
    lines += lines[:50]
    sensors = {}
    for file, line in lines:
        f = (line or "").strip("\r").split(",")
        if len(f) < 2:
            continue
        good, bad = sensors.setdefault((f[0], "NO2" if file == "s/NO2" else f[1].strip()), ([], []))
        usable = len(f) == 5 and f[3] != "soon" and f[4] not in ("NaN", "")
        (good if usable else bad).append((datetime.datetime.fromisoformat(f[3]), float(f[4])) if usable else line)
    hours = {}
    for (_, pollutant), (good, _) in sensors.items():
        for ts, value in set(good):
            hours.setdefault((pollutant, ts.replace(minute=0)), []).append(value)
    expected = set()
    for (sensor, pollutant), (good, bad) in sensors.items():
        readings = sorted(set(good))
        gaps = [int((b[0] - a[0]).total_seconds()) for a, b in zip(readings, readings[1:])]
        offsets = [value - lower_median(hours[pollutant, ts.replace(minute=0)]) for ts, value in readings]
        expected.add((sensor, pollutant, len(readings), len(good) - len(readings), len(bad), max(gaps, default=None),
                      lower_median(offsets) if offsets else None))
    got = sensor_audit(spark.createDataFrame(lines, "file_name string, line string"))
    assert got.columns == ["sensor_id", "pollutant", "n_readings", "n_repeats", "n_unusable", "longest_gap_s", "median_offset"]
    assert set(map(tuple, got.collect())) == expected


def test_medians_of_large_groups(spark):
    rng = random.Random(3)
    groups = {"even": [rng.gauss(0, 1) for _ in range(30_000)], "steps": [rng.choice((1.0, 2.0)) for _ in range(20_001)],
              "two": [2.0, 1.0], "one": [5.0], "odd": [rng.random() for _ in range(12_345)]}
    rows = spark.createDataFrame([(name, value) for name, values in groups.items() for value in values], "name string, value double")
    assert {r["name"]: r["median"] for r in medians(rows, ["name"], "value").collect()} == {
        name: lower_median(values) for name, values in groups.items()}
