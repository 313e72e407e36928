from quayside.streaming import sinks


def test_retried_batch_replaces_its_rows(spark, tmp_path):
    path = str(tmp_path / "changes")
    first = spark.createDataFrame([("a", 1), ("b", 1)], "word string, n long")
    sinks.write_batch(first, path, 0)
    sinks.write_batch(first, path, 0)
    sinks.write_batch(spark.createDataFrame([("a", 3)], "word string, n long"), path, 1)
    assert spark.read.parquet(path).count() == 3
    latest = {r.word: r.n for r in sinks.latest_state(spark, path, ["word"]).collect()}
    assert latest == {"a": 3, "b": 1}


def test_last_snapshot_is_the_newest_batch(spark, tmp_path):
    path = str(tmp_path / "reports")
    sinks.write_batch(spark.createDataFrame([("x", 1), ("y", 1)], "k string, v long"), path, 0)
    sinks.write_batch(spark.createDataFrame([("x", 2)], "k string, v long"), path, 1)
    assert [tuple(r) for r in sinks.last_snapshot(spark, path).collect()] == [("x", 2)]


def test_empty_branch_reads_back_and_fresh_run_replaces(spark, tmp_path):
    path = str(tmp_path / "branch")
    rows = spark.createDataFrame([("a", 1), ("b", 1)], "word string, n long")
    sinks.write_batch(rows, path, 0)
    sinks.write_batch(rows, path, 1)
    sinks.write_batch(rows.limit(0), path, 0)
    back = spark.read.parquet(path)
    assert back.columns[:2] == ["word", "n"] and back.count() == 0


def test_snapshots_stand_in_for_the_batches_they_hold(spark, tmp_path):
    path, fold = str(tmp_path / "changes"), sinks.latest_by_batch(["word"])
    source = str(tmp_path / "source")
    for n, rows in enumerate([[("a", 1), ("b", 1)], [("a", 2)], [("c", 3)], [("b", 4)], [("a", 5)]]):
        spark.createDataFrame(rows, "word string, n long").coalesce(1).write.mode("append").parquet(source)
        stream = spark.readStream.schema("word string, n long").parquet(source)
        sinks.changelog(stream, path, str(tmp_path / "checkpoint"), "append", fold=fold, compact_every=2)
    assert sinks.complete_snapshots(spark, path) == [1, 3]

    def current(through=None):
        return {r.word: (r.n, r.batch_id) for r in sinks.current_rows(spark, path, fold, through).collect()}
    assert current() == {"a": (5, 4), "b": (4, 3), "c": (3, 2)}
    assert current(through=3) == {"a": (2, 1), "b": (4, 3), "c": (3, 2)}
    # A snapshot whose writing was interrupted has no success mark and isn't read.
    spark.createDataFrame([("a", 0, 9)], "word string, n long, batch_id int").write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{path}-snapshots/4")
    assert current() == {"a": (5, 4), "b": (4, 3), "c": (3, 2)}
    # Earlier batches are not read again: without the first one the current rows stay the same.
    sinks.write_batch(spark.createDataFrame([("z", 9)], "word string, n long"), path, 1)
    assert current() == {"a": (5, 4), "b": (4, 3), "c": (3, 2)}
