"""Voyages between declared destinations, with the distance sailed on each.

A vessel's declarations and positions are needed in their full order. As for tracks, blocks of
time are put in order by themselves. A block yields one piece for each voyage in it; positions
before its first new voyage belong to the one that an earlier block left under way.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.geo import haversine_km
from quayside.operators import vessels as vs
from quayside.operators.tracks import BLOCK_HOURS, valid_mmsi

MICROS_PER_HOUR = 3_600_000_000


def declared_destinations(parsed: DataFrame) -> DataFrame:
    """``mmsi, ts, msg_id, destination`` of static reports that name one.

    Leading spaces and the padding after a name go; letters become capitals.
    """
    static = vs.of_type(parsed, "static").withColumn("mmsi", valid_mmsi(F.col("mmsi"))).where("mmsi is not null and ts is not null")
    told = vs.with_json_object(static, F.col("value"), "destination string", "told")
    name = F.translate(F.regexp_replace("told.destination", r"\A +|[@ ]+\z", ""), string.ascii_lowercase, string.ascii_uppercase)
    return told.select("mmsi", "ts", "msg_id", name.alias("destination")).where("destination <> ''")


def voyages(declarations: DataFrame, block_hours: float = BLOCK_HOURS) -> DataFrame:
    """``mmsi, voyage_no, destination, start_ts, end_ts`` for each run of equal destinations.

    Order is by time, then ``msg_id``. Only changes within a block, and the first declaration of
    each, are compared across the whole vessel.
    """
    us = F.unix_micros("ts")
    rows = declarations.withColumn("block", F.floor(us / int(block_hours * MICROS_PER_HOUR)))
    changed = ~F.col("destination").eqNullSafe(F.col("before"))
    for keys in (["mmsi", "block"], ["mmsi"]):
        order = Window.partitionBy(*keys).orderBy("ts", "msg_id")
        rows = rows.withColumn("before", F.lag("destination").over(order)).where(changed)
    return rows.select("mmsi", F.row_number().over(order).cast("bigint").alias("voyage_no"), "destination",
                       F.col("ts").alias("start_ts"), F.lead("ts").over(order).alias("end_ts"))


def voyage_log(begun: DataFrame, positions: DataFrame, block_hours: float = BLOCK_HOURS) -> DataFrame:
    """Add ``n_positions`` and ``length_km`` to ``voyages``.

    ``positions`` has ``mmsi, ts, lat, lon``; equal rows count once. Each belongs to the last voyage
    that began at or before its time, and to none before the first.
    """
    place = F.struct("ts", "lat", "lon")
    no_place = F.lit(None).cast("struct<ts:timestamp,lat:double,lon:double>")
    events = begun.select("mmsi", F.col("start_ts").alias("ts"), "voyage_no", no_place.alias("at")).unionByName(
        positions.select("mmsi", "ts", F.lit(None).cast("bigint").alias("voyage_no"), place.alias("at")))
    blocks = events.withColumn("block", F.floor(F.unix_micros("ts") / int(block_hours * MICROS_PER_HOUR))).repartition(
        "mmsi", "block").dropDuplicates(["mmsi", "block", "ts", "voyage_no", "at"])

    def km(a: Column, b: Column) -> Column:
        return F.when(a.isNull() | b.isNull(), 0.0).otherwise(haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]))

    # A voyage that begins at the time of a position comes before it; of several, the last one counts.
    so_far = Window.partitionBy("mmsi", "block").orderBy("ts", F.asc_nulls_last("voyage_no"), "at").rowsBetween(Window.unboundedPreceding, 0)
    piece = ["mmsi", "block", "voyage_no"]
    pieces = blocks.withColumn("voyage_no", F.last("voyage_no", ignorenulls=True).over(so_far)).withColumn(
        "before", F.lag("at").over(Window.partitionBy(*piece).orderBy("at"))).groupBy(*piece).agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("at").alias("n"), F.sum(km(F.col("before"), F.col("at"))).alias("km"))

    order = Window.partitionBy("mmsi").orderBy("block", F.asc_nulls_first("voyage_no")).rowsBetween(Window.unboundedPreceding, 0)
    earlier = Window.partitionBy("mmsi", "voyage_no").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    sailed = pieces.withColumn("voyage_no", F.last("voyage_no", ignorenulls=True).over(order)).where("voyage_no is not null").withColumn(
        "before", F.last("last", ignorenulls=True).over(earlier)).groupBy("mmsi", "voyage_no").agg(
        F.sum("n").alias("n_positions"), F.sum(F.col("km") + km(F.col("before"), F.col("first"))).alias("length_km"))
    return begun.join(sailed, ["mmsi", "voyage_no"])
