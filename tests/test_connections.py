"""Flight connections against a comparison of all pairs. All flights are made up."""

import random

from quayside.operators.connections import missed_connections, timetable


def flight_line(day, out, into, carrier, origin, dest, arr, dep, cancelled=0):
    fields = ["0"] * 29
    fields[:4], fields[5], fields[7], fields[8] = ["2026", "3", str(day), "1"], str(out), str(into), carrier
    fields[14], fields[15], fields[16], fields[17], fields[21] = str(arr), str(dep), origin, dest, str(cancelled)
    return ",".join(fields)


def test_connections_equal_comparison_of_all_pairs(spark):
    rng = random.Random(1)
    clock = lambda: 100 * rng.randrange(24) + rng.choice((0, 5, 15, 40, 59))
    flights = [(rng.randrange(1, 4), clock(), clock(), rng.choice("XXY"), *rng.choices(("AAA", "BBB", "CCC"), k=2),
                rng.choice(("NA", -10, 0, 15, 90)), rng.choice(("NA", 0, 15, 120)), rng.choice((0, 0, 0, 1))) for _ in range(400)]
    flights += flights[:40]
    minutes = lambda day, hhmm: day * 1440 + hhmm // 100 * 60 + hhmm % 100
    expected = {}
    for day, out, into, carrier, origin, dest, arr, _, _ in flights:
        due_in = minutes(day + (into < out), into)
        for day2, out2, _, carrier2, origin2, dest2, _, dep, cancelled in flights:
            wait = minutes(day2, out2) - due_in
            if carrier2 == carrier and origin2 == dest and dest2 != origin and 45 <= wait <= 180:
                made = "NA" not in (arr, dep) and not cancelled and wait + dep - arr >= 30
                n, missed = expected.get((carrier, dest), (0, 0))
                expected[carrier, dest] = n + 1, missed + (not made)
    lines = [flight_line(*flight) for flight in flights]
    lines += ["Year,Month,ArrDelay", "1,2,3", flight_line(1, "NA", 5, "X", "AAA", "BBB", 0, 0), flight_line(32, 5, 5, "X", "AAA", "BBB", 0, 0), None]
    got = missed_connections(timetable(spark.createDataFrame([(line,) for line in lines], "line string")))
    assert got.columns == ["carrier", "airport", "n_connections", "n_missed"]
    assert {(r.carrier, r.airport): (r.n_connections, r.n_missed) for r in got.collect()} == expected


def test_flights_back_to_the_origin_are_no_connection(spark):
    lines = [flight_line(1, 2200, 30, "X", "AAA", "BBB", 0, 0), flight_line(2, 200, 300, "X", "BBB", "AAA", 0, 0)]
    flights = timetable(spark.createDataFrame([(line,) for line in lines], "line string"))
    assert [r.due_in - r.due_out for r in flights.collect()] == [150, 60]
    assert missed_connections(flights).count() == 0
