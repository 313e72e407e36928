"""Route and hour reports against plain versions over the sample tables."""

import datetime
import math
import re

from quayside.plans import air, flights


def whole(text):
    return int(text) if re.fullmatch(r"[+-]?[0-9]+", text) else None


def test_route_punctuality(spark, tables):
    routes = {}
    for row in spark.read.parquet(f"{tables}/flight_lines.parquet").collect():
        f = row.line.rstrip().split(",")
        if "ArrDelay" not in row.line and len(f) >= 29 and whole(f[3]) is not None:
            routes.setdefault((f[16], f[17]), []).append((whole(f[14]), whole(f[21]) == 1, whole(f[23]) == 1))
    expected = []
    for route, seen in routes.items():
        delays = sorted(d for d, _, _ in seen if d is not None)
        least = lambda percent: delays[-(-percent * len(delays) // 100) - 1] if delays else None
        expected.append((*route, len(seen), sum(c for _, c, _ in seen), sum(d for _, _, d in seen),
                         sum(d < 15 for d in delays) / len(delays) if delays else None, least(50), least(90)))
    got = flights.route_punctuality(spark, tables)
    assert got.columns == ["origin", "dest", "n_flights", "n_cancelled", "n_diverted", "on_time", "median_delay", "p90_delay"]
    assert sorted(map(tuple, got.collect())) == sorted(expected) and any(row[5] is None for row in expected)


def test_hourly_air_quality(spark, tables):
    thresholds = {r.pollutant: r.threshold for r in spark.read.parquet(f"{tables}/pollutant_thresholds.parquet").collect()}
    hours = {}
    for row in spark.read.parquet(f"{tables}/sensor_lines.parquet").collect():
        f = row.line.removesuffix("\r").split(",")
        try:
            time, value = datetime.datetime.strptime(f[3], "%Y-%m-%d %H:%M:%S"), float(f[4])
        except (IndexError, ValueError):
            continue
        pollutant = "NO2" if row.file_name.endswith("/NO2") else f[1]
        if pollutant in thresholds and math.isfinite(value):
            hours.setdefault((pollutant, time.replace(minute=0, second=0)), []).append(value)
    got = {(r.pollutant, r.hour_start): r for r in air.hourly_air_quality(spark, tables).collect()}
    assert got.keys() == hours.keys()
    for (pollutant, hour), values in hours.items():
        row, threshold = got[pollutant, hour], thresholds[pollutant]
        assert (row.n, row.n_bad, row.max_value) == (len(values), sum(v > threshold for v in values), max(values))
        assert math.isclose(row.mean_value, math.fsum(values) / len(values), abs_tol=1e-12)
        assert row.verdict == ("Bad" if row.mean_value >= threshold else "Good")
