"""Pairs of vessels that were near each other at about the same time.

A distance in space and time is no join key. Positions are therefore put into cells of a grid
over latitude, longitude and time. One side of the join stays in its own cell; the other is
listed in every cell within reach. So each pair of positions meets in exactly one cell, also
over longitude 180 and near the poles, where cells span more degrees of longitude.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.geo import haversine_km, lat_reach_deg, lon_reach_deg
from quayside.functions.joins import broadcast_if_small
from quayside.functions.once import with_columns_once
from quayside.functions.tables import saved

RADIUS_KM = 20.0
MAX_MINUTES = 30.0
#: Positions of one cell that a task compares with all in reach; fuller cells are dealt out.
CROWDED = 2000
POSITION = ["mmsi", "us", "lat", "lon"]
CELL = ["row", "column", "slot"]


class Grid:
    """Cells about twice as large as the reach, so that few positions lie in reach of several."""

    def __init__(self, radius_km: float, max_minutes: float):
        self.radius_km, self.reach_us = radius_km, int(max_minutes * 60_000_000)
        self.reach_deg = lat_reach_deg(radius_km)
        self.height, self.slot_us = 2 * self.reach_deg, max(2 * self.reach_us, 1)

    def _row(self, lat: Column) -> Column:
        return F.floor(lat / self.height)

    def _columns(self, row: Column) -> Column:
        """Columns of a row, each at least twice as wide as the reach at its end nearer to a pole."""
        far = F.least(F.greatest(F.abs(row * self.height), F.abs((row + 1) * self.height)), F.lit(90.0))
        return F.greatest(F.floor(180 / lon_reach_deg(far, self.radius_km)), F.lit(1))

    def home(self, rows: DataFrame) -> DataFrame:
        """Each position in its own cell."""
        rows = with_columns_once(rows, {"row": self._row(F.col("lat"))})
        rows = with_columns_once(rows, {"columns": self._columns(F.col("row"))})
        column = F.pmod(F.floor((F.col("lon") + 180) * F.col("columns") / 360), "columns")
        return rows.select(*POSITION, "row", column.alias("column"), F.floor(F.col("us") / self.slot_us).alias("slot"))

    def in_reach(self, rows: DataFrame) -> DataFrame:
        """Each position in every cell that may hold another one in reach."""
        lat, lon, us = F.col("lat"), F.col("lon"), F.col("us")
        rows = rows.select(*POSITION, F.explode(F.sequence(self._row(lat - self.reach_deg), self._row(lat + self.reach_deg))).alias("row"))
        rows = with_columns_once(rows, {"columns": self._columns(F.col("row")), "reach": lon_reach_deg(lat, self.radius_km)})
        rows = with_columns_once(rows, {
            name: F.floor((lon + side * F.col("reach") + 180) * F.col("columns") / 360) for name, side in (("first", -1), ("last", 1))})
        # A reach that goes around the pole takes in each column once.
        last = F.least("last", F.col("first") + F.col("columns") - 1)
        rows = rows.select(*POSITION, "row", "columns", F.explode(F.sequence("first", last)).alias("column"))
        slots = F.sequence(F.floor((us - self.reach_us) / self.slot_us), F.floor((us + self.reach_us) / self.slot_us))
        return rows.select(*POSITION, "row", F.pmod("column", "columns").alias("column"), F.explode(slots).alias("slot"))


def vessel_encounters(positions: DataFrame, radius_km: float = RADIUS_KM, max_minutes: float = MAX_MINUTES,
                      crowded: int = CROWDED) -> DataFrame:
    """One row for each pair of vessels with positions in reach of each other.

    Takes ``mmsi, ts, lat, lon``; equal rows count once. Two positions meet when their times
    differ by at most ``max_minutes`` and their distance is under ``radius_km``. Gives ``mmsi_a,
    mmsi_b`` (the smaller number first), ``n_meetings`` (pairs of positions that meet), the
    ``first_ts`` and ``last_ts`` of any position in them, and ``min_km``.

    Positions of a crowded cell, such as a port, are dealt out over several tasks, and those in
    reach of it are sent to each. Meetings are added up before they are shuffled.
    """
    grid = Grid(radius_km, max_minutes)
    rows = saved(positions.select("mmsi", F.unix_micros("ts").alias("us"), "lat", "lon").distinct(), "positions")
    homes, others = grid.home(rows), grid.in_reach(rows)

    full = broadcast_if_small(saved(homes.groupBy(*CELL).agg(F.ceil(F.count("*") / crowded).cast("int").alias("shares")).where(
        "shares > 1"), "crowded"))
    shares = F.coalesce("shares", F.lit(1))
    homes = homes.join(full, CELL, "left").withColumn(
        "share", F.pmod(F.xxhash64(*POSITION), shares).cast("int")).drop("shares")
    others = others.join(full, CELL, "left").withColumn("share", F.explode(F.sequence(F.lit(0), shares - 1))).drop("shares")

    a, b = homes.alias("a"), others.alias("b")
    same_cell = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in (*CELL, "share")]
    km = haversine_km(F.col("a.lat"), F.col("a.lon"), F.col("b.lat"), F.col("b.lon"))
    near = (F.col("a.mmsi") < F.col("b.mmsi")) & (F.abs(F.col("a.us") - F.col("b.us")) <= grid.reach_us) & (
        F.abs(F.col("a.lat") - F.col("b.lat")) <= grid.reach_deg) & (km < radius_km)
    meetings = a.join(b, [*same_cell, near]).select(
        F.col("a.mmsi").alias("mmsi_a"), F.col("b.mmsi").alias("mmsi_b"), F.least("a.us", "b.us").alias("first"),
        F.greatest("a.us", "b.us").alias("last"), km.alias("km"))
    return meetings.groupBy("mmsi_a", "mmsi_b").agg(
        F.count("*").alias("n_meetings"), F.timestamp_micros(F.min("first")).alias("first_ts"),
        F.timestamp_micros(F.max("last")).alias("last_ts"), F.min("km").alias("min_km"))
