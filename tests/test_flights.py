from pyspark.sql import functions as F

from quayside.operators import flights as fl
from quayside.plans import flights as plans
from quayside.sources.tables import stream_table
from quayside.streaming.flights import mean_delays_job

HEADER = ("Year,Month,DayofMonth,DayOfWeek,DepTime,CRSDepTime,ArrTime,CRSArrTime,UniqueCarrier,FlightNum,"
          "TailNum,ActualElapsedTime,CRSElapsedTime,AirTime,ArrDelay,DepDelay,Origin,Dest,Distance,TaxiIn,"
          "TaxiOut,Cancelled,CancellationCode,Diverted,CarrierDelay,WeatherDelay,NASDelay,SecurityDelay,"
          "LateAircraftDelay")


# Flight lines here are made up for the test, including a deliberately short line.


def flight(day, carrier, arr, dep, causes=("NA",) * 5):
    f = [""] * 29
    f[3], f[8], f[14], f[15] = str(day), carrier, str(arr), str(dep)
    f[24:29] = list(causes)
    return ",".join(f)


def lines_df(spark, lines):
    return spark.createDataFrame(list(enumerate(lines)), "line_id long, line string")


def test_positive_delays_only(spark):
    lines = [HEADER, flight(1, "AA", 10, 0, ("1", "2", "3", "4", "5")) + "\r",
             flight(1, "AA", 30, "NA"), flight(2, "AA", -5, "NA"), "2026,3,1,x,short"]
    flights = fl.parse_flights(lines_df(spark, lines))
    assert flights.count() == 4
    assert flights.filter("malformed").count() == 1
    totals = {(r.kind): (r.n, r.total) for r in fl.delay_totals(flights).collect()}
    assert totals["arrival"] == (2, 40)
    assert totals["departure"] == (0, 0)
    assert totals["security"] == (1, 4)
    means = {r.kind: r.mean_delay for r in fl.mean_delays(flights).collect()}
    assert means["arrival"] == 20.0 and means["security"] == 4.0
    assert "departure" not in means


def test_repeated_lines_count_each_time(spark):
    line = flight(3, "ZZ", 7, 9)
    means = fl.delay_totals(fl.parse_flights(lines_df(spark, [line, line])), ["carrier"])
    row = means.filter("kind = 'arrival'").first()
    assert (row.n, row.total) == (2, 14)


def test_day_totals_sum_to_carrier_totals(spark, tables):
    by_day = plans.day_carrier_delay_totals(spark, tables)
    rolled = by_day.groupBy("carrier", "kind").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))
    direct = plans.carrier_delay_totals(spark, tables)
    assert sorted(rolled.collect()) == sorted(direct.select("carrier", "kind", "n", "total").collect())


def test_report_has_all_kinds_and_matches_means(spark, tables):
    report = {r.kind: r for r in plans.delay_report_maps(spark, tables).collect()}
    assert set(report) == set(fl.KINDS)
    means = plans.carrier_mean_delays(spark, tables).collect()
    for m in means:
        assert abs(report[m.kind].by_carrier[m.carrier] - m.mean_delay) < 1e-9
    day_means = plans.day_carrier_mean_delays(spark, tables).collect()
    for m in day_means:
        assert abs(report[m.kind].by_day[m.day_of_week][m.carrier] - m.mean_delay) < 1e-9


def test_results_do_not_depend_on_partitioning(spark, tables):
    lines = spark.read.parquet(f"{tables}/flight_lines.parquet").select("line_id", "line")
    a = fl.mean_delays(fl.parse_flights(lines)).collect()
    b = fl.mean_delays(fl.parse_flights(lines.repartition(7))).collect()
    assert sorted(a) == sorted(b)


def test_odd_rows_parse(spark, odd_tables):
    flights = plans.parse_flights(spark, odd_tables)
    assert flights.filter("malformed AND carrier IS NOT NULL").count() == 0
    assert plans.delay_report_maps(spark, odd_tables).count() == 7


def test_scan_reads_only_the_line_and_pushes_the_header_filter(spark, tables):
    plan = plans.carrier_mean_delays(spark, tables)._jdf.queryExecution().executedPlan().toString()
    assert "ReadSchema: struct<line:string>" in plan or "struct<line:string>" in plan
    assert "ArrDelay" in plan and "PushedFilters" in plan
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_stream_writes_changed_means_for_each_trigger(spark, tmp_path):
    out, table = str(tmp_path / "run"), tmp_path / "flight_lines.parquet"
    for lines in ([flight(1, "AA", 10, "NA"), flight(1, "BB", 5, "NA")], [flight(2, "AA", 30, "NA")]):
        lines_df(spark, lines).coalesce(1).write.mode("append").parquet(str(table))
        current = mean_delays_job(spark, stream_table(spark, str(tmp_path), "flight_lines"), ["carrier"], out)
    changes = spark.read.parquet(f"{out}/changes").select("batch_id", "carrier", "n", "mean_delay")
    assert sorted(map(tuple, changes.collect())) == [(0, "AA", 1, 10.0), (0, "BB", 1, 5.0), (1, "AA", 2, 20.0)]
    assert sorted((r.carrier, r.n, r.mean_delay) for r in current.collect()) == [("AA", 2, 20.0), ("BB", 1, 5.0)]
