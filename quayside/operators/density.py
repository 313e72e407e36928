"""How busy each part of the sea is, at several zoom levels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quayside.operators.tracks import in_blocks

CELL_DEGREES = (4.0, 1.0, 0.25)


def traffic_density(positions: DataFrame, cell_degrees: Sequence[float] = CELL_DEGREES) -> DataFrame:
    """Positions, vessels and vessel hours of each map cell with a position.

    Takes ``mmsi, ts, lat, lon``; equal rows count once, and longitude 180 is -180. Gives ``cell_deg,
    lat_min, lon_min, n_positions, n_vessels, vessel_hours``, the last being the distinct pairs of
    vessel and UTC hour.

    A vessel's hour lies in one task, so its cells are counted there before anything else is
    shuffled. What is then added up for a cell has no repeats left, so no set of distinct vessels is
    ever held, however crowded the cell.
    """
    west = positions.withColumn("lon", F.when(F.col("lon") == 180, -180.0).otherwise(F.col("lon")))
    cells = F.array(*(F.struct(
        F.lit(float(size)).alias("cell_deg"), (F.floor(F.col("lat") / size) * float(size)).alias("lat_min"),
        (F.floor(F.col("lon") / size) * float(size)).alias("lon_min")) for size in cell_degrees))
    cell = ["cell_deg", "lat_min", "lon_min"]
    hours = in_blocks(west, hours=1).select("mmsi", "block", F.inline(cells)).groupBy("mmsi", "block", *cell).agg(F.count("*").alias("n"))
    vessels = hours.groupBy("mmsi", *cell).agg(F.sum("n").alias("n"), F.count("*").alias("hours"))
    return vessels.groupBy(*cell).agg(
        F.sum("n").alias("n_positions"), F.count("*").alias("n_vessels"), F.sum("hours").alias("vessel_hours"))
