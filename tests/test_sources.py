import os

from quayside.sources.lines import read_lines


def test_lines_with_crlf_blank_and_unterminated_last_line(spark, tmp_path):
    root = tmp_path / "in"
    (root / "d").mkdir(parents=True)
    (root / "d" / "CO").write_bytes(b"a,1\r\nb,2\r\n\r\nc,3")
    (root / "x.csv").write_bytes("hé\n\n".encode("utf-8"))
    rows = sorted(tuple(r) for r in read_lines(spark, str(root)).collect())
    assert rows == [("d/CO", 1, "a,1"), ("d/CO", 2, "b,2"), ("d/CO", 3, ""), ("d/CO", 4, "c,3"),
                    ("x.csv", 1, "hé"), ("x.csv", 2, "")]


def test_line_numbers_across_many_splits(spark, tmp_path):
    root = tmp_path / "big"
    root.mkdir()
    lines = [f"line {i} " + "x" * (i % 37) for i in range(20000)]
    (root / "f.txt").write_text("\n".join(lines) + "\n")
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16384")
    try:
        df = read_lines(spark, str(root))
        assert df.rdd.getNumPartitions() > 1 or os.path.getsize(root / "f.txt") < 16384
        got = {r.line_no: r.value for r in df.collect()}
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    assert got == {i + 1: v for i, v in enumerate(lines)}


def test_streaming_read_of_new_files(spark, tmp_path):
    root = tmp_path / "s"
    root.mkdir()
    (root / "a.txt").write_text("x\r\ny\n")
    df = read_lines(spark, str(root), streaming=True)
    q = df.writeStream.format("memory").queryName("lines_probe").trigger(availableNow=True).start()
    q.awaitTermination()
    assert sorted(tuple(r) for r in spark.sql("SELECT * FROM lines_probe").collect()) == [
        ("a.txt", 1, "x"), ("a.txt", 2, "y")]


def test_reports_from_raw_files(spark, tmp_path):
    from quayside.plans import air, flights
    csv = tmp_path / "ontime"
    csv.mkdir()
    # Made-up on-time lines for the test.
    header = ",".join(f"c{i}" for i in range(14)) + ",ArrDelay," + ",".join(f"c{i}" for i in range(15, 29))
    row = ["2026", "3", "1", "2"] + [""] * 4 + ["AA"] + [""] * 5 + ["30", "5"] + [""] * 8 + ["NA"] * 5
    (csv / "a.csv").write_text(header + "\n" + ",".join(row) + "\r\n")
    report = {r.kind: r for r in flights.flight_delay_report_from_files(spark, str(csv), str(tmp_path / "o")).collect()}
    assert report["arrival"].by_carrier == {"AA": 30.0}
    feeds = tmp_path / "sensors" / "p0"
    feeds.mkdir(parents=True)
    # Made-up sensor lines for the test.
    (feeds / "NO2").write_text("n1,NO2 Concentration,u,2026-03-02 00:00:00,0.5\r\nn1,NO2 Concentration,u,2026-03-02 00:00:01,0.4\r\n")
    th = spark.createDataFrame([("NO2", 0.4, "u")], "pollutant string, threshold double, unit string")
    out = air.air_quality_monitor_from_files(spark, str(tmp_path / "sensors"), th, str(tmp_path / "m"), min_count=2)
    got = sorted((r.n, r.verdict, r.running_verdict) for r in out.collect())
    assert got == [(1, "Bad", None), (2, "Good", "Bad")]
