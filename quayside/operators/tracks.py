"""Vessel positions in order of time: tracks between long silences, and visits to zones.

Both jobs need each vessel's positions in their full order, but a single vessel may send a
large share of them all. So the positions of a vessel are cut into blocks of time, each block
is put in order by itself, and what a block holds is reduced to a few *pieces*. Only pieces,
whose number depends on the time covered and not on the positions, are then joined up for the
whole vessel.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.geo import haversine_km
from quayside.functions.tables import saved
from quayside.functions.text import finite_double
from quayside.operators import vessels as vs
from quayside.operators import zones as zn

GAP_HOURS = 6.0
#: Longest block of time that is put in order at once.
BLOCK_HOURS = 6.0
POSITION_COLUMNS = ["mmsi", "ts", "lat", "lon"]


def valid_mmsi(mmsi: Column) -> Column:
    """The vessel's number as ``bigint``; null when it isn't one of nine digits."""
    number = finite_double(mmsi.cast("string"))
    return F.when(number.between(*vs.MMSI_RANGE) & (number == F.floor(number)), number.cast("bigint"))


def usable_positions(reports: DataFrame, *more: str) -> DataFrame:
    """``mmsi, ts, lat, lon`` and ``more`` of reports with a real vessel number, time and place."""
    return reports.select(*more, valid_mmsi(F.col("mmsi")).alias("mmsi"), "ts", "lat", "lon").where(
        F.col("mmsi").isNotNull() & F.col("ts").isNotNull() & (F.abs("lat") <= 90) & (F.abs("lon") <= 180))


def in_blocks(positions: DataFrame, hours: float) -> DataFrame:
    """Distinct positions with their ``block`` of time, all rows of a block side by side.

    Rows are dealt out by vessel and block before copies are dropped, so that this one shuffle
    also serves whatever is computed for each block.
    """
    block = F.floor(F.unix_micros("ts") / F.lit(int(hours * 3_600_000_000))).alias("block")
    return positions.select(*POSITION_COLUMNS, block).repartition("mmsi", "block").dropDuplicates(
        ["mmsi", "block", "ts", "lat", "lon"])


def _km(a: Column, b: Column) -> Column:
    return F.when(a.isNull(), 0.0).otherwise(haversine_km(a["lat"], a["lon"], b["lat"], b["lon"]))


def vessel_tracks(positions: DataFrame, gap_hours: float = GAP_HOURS) -> DataFrame:
    """Each vessel's positions, cut where the next one is more than ``gap_hours`` later.

    Takes ``mmsi, ts, lat, lon``; equal rows count once. Gives ``mmsi, start_ts, end_ts,
    n_positions, length_km`` for each track. A block is never longer than the gap, so all
    positions of a block belong to one track.
    """
    block = Window.partitionBy("mmsi", "block").orderBy("ts", "lat", "lon")
    place = F.struct("ts", "lat", "lon")
    pieces = in_blocks(positions, min(gap_hours, BLOCK_HOURS)).select(
        "mmsi", "block", place.alias("at"), _km(F.lag(place).over(block), place).alias("km")).groupBy("mmsi", "block").agg(
        F.min("at").alias("first"), F.max("at").alias("last"), F.count("*").alias("n"), F.sum("km").alias("km"))

    vessel = Window.partitionBy("mmsi").orderBy("block")
    before = F.lag("last").over(vessel)
    silence = F.unix_micros("first.ts") - F.unix_micros("before.ts")
    joined = pieces.withColumn("before", before).withColumn(
        "cut", F.coalesce(silence > int(gap_hours * 3_600_000_000), F.lit(True))).withColumn(
        "track", F.sum(F.col("cut").cast("int")).over(vessel)).withColumn(
        "km", F.col("km") + F.when(F.col("cut"), 0.0).otherwise(_km(F.col("before"), F.col("first"))))
    return joined.groupBy("mmsi", "track").agg(
        F.min("first.ts").alias("start_ts"), F.max("last.ts").alias("end_ts"), F.sum("n").alias("n_positions"),
        F.sum("km").alias("length_km")).drop("track")


def zone_visits(positions: DataFrame, bands: DataFrame, block_hours: float = BLOCK_HOURS) -> DataFrame:
    """Runs of successive positions of a vessel inside a zone.

    Takes ``mmsi, ts, lat, lon`` and the zones' ``band_index``. Gives ``mmsi, zone_id, visit_no,
    enter_ts, last_ts, left_ts, n_positions``. Silence doesn't end a visit; a position outside the
    zone does, and ``left_ts`` is its time (null while none follows).
    """
    order = Window.partitionBy("mmsi", "block").orderBy("ts", "lat", "lon")
    placed = saved(in_blocks(positions, block_hours).select(
        "*", F.row_number().over(order).alias("place"), F.lead("ts").over(order).alias("next_ts")), "positions")

    vessel = Window.partitionBy("mmsi").orderBy("block")
    blocks = placed.groupBy("mmsi", "block").agg(F.min("ts").alias("first_ts")).select(
        "mmsi", "block", F.lag("block").over(vessel).alias("previous_block"), F.lead("first_ts").over(vessel).alias("next_first_ts"))

    inside = zn.contained_in(placed, bands)
    run = Window.partitionBy("mmsi", "block", "zone_id").orderBy("place")
    pieces = inside.withColumn("run", F.col("place") - F.row_number().over(run)).groupBy("mmsi", "block", "zone_id", "run").agg(
        F.min("place").alias("place"), F.min("ts").alias("enter_ts"), F.max("ts").alias("last_ts"), F.count("*").alias("n"),
        F.max_by("next_ts", "place").alias("next_ts"))

    visits = Window.partitionBy("mmsi", "zone_id").orderBy("block", "place")
    # The piece before ends with its block, and this one begins the vessel's next block.
    goes_on = (F.col("place") == 1) & F.lag(F.col("next_ts").isNull()).over(visits) & (
        F.lag("block").over(visits) == F.col("previous_block"))
    numbered = pieces.join(blocks, ["mmsi", "block"]).withColumn("begins", F.when(goes_on, 0).otherwise(1)).withColumn(
        "visit_no", F.sum("begins").over(visits))
    return numbered.groupBy("mmsi", "zone_id", "visit_no").agg(
        F.min("enter_ts").alias("enter_ts"), F.max("last_ts").alias("last_ts"),
        F.max_by(F.coalesce("next_ts", "next_first_ts"), F.struct("block", "place")).alias("left_ts"), F.sum("n").alias("n_positions"))
