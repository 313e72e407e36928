"""Alerts for vessels that have fallen silent, with the place where each was last heard."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quayside.functions.text import finite_double
from quayside.operators.tracks import valid_mmsi
from quayside.operators.vessels import with_json_object
from quayside.streaming import sinks

SILENT_HOURS = 24.0
MICROS_PER_HOUR = 3_600_000_000
#: What is carried from one trigger to the next: a row for each vessel, and one without a number
#: for the other records.
HEARD = "mmsi bigint, first bigint, last bigint, place struct<recv_ts:timestamp,msg_id:bigint,lat:double,lon:double>, told boolean"


def heard_periods(records: DataFrame, silence_us: int) -> DataFrame:
    """When each vessel was first and last heard in each block of time, and its last position there.

    A block is no longer than a silence, so none can lie within a block and no vessel's records
    need to be put in order.
    """
    said = with_json_object(records, F.col("value"), "mmsi string, _ais_type string, x string, y string", "said")
    lat, lon = finite_double(F.col("said.x")), finite_double(F.col("said.y"))
    placed = (F.col("said._ais_type") == "dynamic") & (F.abs(lat) <= 90) & (F.abs(lon) <= 180)
    us = F.unix_micros("recv_ts")
    return said.select(
        valid_mmsi(F.col("said.mmsi")).alias("mmsi"), us.alias("us"), F.floor(us / silence_us).alias("block"),
        F.when(placed, F.struct("recv_ts", "msg_id", lat.alias("lat"), lon.alias("lon"))).alias("place")).groupBy("mmsi", "block").agg(
        F.min("us").alias("first"), F.max("us").alias("last"), F.max("place").alias("place")).select(
        "mmsi", "first", "last", "place", F.lit(False).alias("told"))


def lost_contact_job(spark: SparkSession, feed: DataFrame, out: str, silent_hours: float = SILENT_HOURS,
                     interval: str | None = None) -> DataFrame:
    """Write one alert for each silence, in the trigger that finds it.

    A silence begins when a vessel isn't heard again within ``silent_hours`` while the feed goes on
    for longer. Records are taken to arrive in order of ``recv_ts``, at least from one trigger to the
    next; copies change nothing. Each trigger continues from ``out/heard``, a row for each vessel,
    so one that is tried again writes the same alerts. The job stops at the end of the input, or goes on
    for ever if given an ``interval``.
    """
    silence_us = int(silent_hours * MICROS_PER_HOUR)

    def sink(batch: DataFrame, batch_id: int) -> None:
        carried = spark.read.schema(HEARD).parquet(f"{out}/heard/batch_id={batch_id - 1}") if batch_id else spark.createDataFrame([], HEARD)
        periods = carried.unionByName(heard_periods(batch, silence_us)).persist()
        now = periods.agg(F.max("last")).first()[0]

        vessel = Window.partitionBy("mmsi").orderBy("first", "last")
        following = F.lead("first").over(vessel)
        silent = F.coalesce(following, F.lit(now).cast("bigint")) - F.col("last") > silence_us
        judged = periods.select("mmsi", "last", F.max("place").over(vessel).alias("place"), "told", silent.alias("silent"), following.alias("following"))
        alerts = judged.where("mmsi is not null and silent and not told").select(
            "mmsi", F.timestamp_micros("last").alias("last_heard_ts"), F.timestamp_micros(F.col("last") + silence_us).alias("alert_ts"),
            "place.lat", "place.lon")
        sinks.write_batch(alerts, f"{out}/alerts", batch_id)
        sinks.write_batch(judged.where("following is null").select(
            "mmsi", F.col("last").alias("first"), "last", "place", (F.col("told") | F.col("silent")).alias("told")), f"{out}/heard", batch_id)
        periods.unpersist()

    writer = feed.select("msg_id", "recv_ts", "value").writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(sink)
    sinks.finish((writer.trigger(processingTime=interval) if interval else writer.trigger(availableNow=True)).start(), True)
    return spark.read.parquet(f"{out}/alerts").drop("batch_id")
