"""Places where vessels lie still, found from the positions alone.

Positions with enough others near them are *dense*, and chains of dense positions form an
anchorage. Positions are never compared in pairs throughout. They are put into cells so small
that all positions of a cell are near each other:

* a cell with enough positions is dense as a whole, and only positions of emptier cells are compared
  with those around them;
* a cell belongs to one anchorage as a whole, so only cells need to be linked. A few positions
  spread over each cell settle most links; the rest are looked at where two cells almost touch.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.geo import haversine_km, lat_reach_deg, lon_reach_deg
from quayside.functions.graph import connected
from quayside.functions.joins import shuffled
from quayside.functions.once import with_columns_once
from quayside.functions.tables import saved

RADIUS_KM, MIN_POSITIONS, MAX_SOG = 5.0, 5, 0.5
#: Parts of a cell in each direction; one position of each part stands for it at first.
PARTS = 16


class Cells:
    """Cells whose diagonal is just under ``radius_km``; ``cell`` numbers them by row and column."""

    def __init__(self, radius_km: float):
        self.height = lat_reach_deg(radius_km) / math.sqrt(2) * 0.999

    def _columns(self, row: Column) -> Column:
        """Columns of a row, narrow enough at its end nearer to the equator."""
        near = F.when(row >= 0, row * self.height).otherwise(-(row + 1) * self.height)
        return F.greatest(F.ceil(F.cos(F.radians(F.least(near, F.lit(90.0)))) * 360 / self.height), F.lit(1))

    @staticmethod
    def _number(row: Column, column: Column) -> Column:
        return row * (1 << 32) + column

    def home(self, rows: DataFrame) -> DataFrame:
        """Add each position's ``cell``, and its ``part`` of the cell."""
        kept = rows.columns
        rows = with_columns_once(rows, {"row": F.floor(F.col("lat") / self.height)})
        rows = with_columns_once(rows, {"columns": self._columns(F.col("row"))})
        across = (F.col("lon") + 180) * F.col("columns") / 360
        part = F.pmod(F.floor(F.col("lat") * PARTS / self.height), F.lit(PARTS)) * PARTS + F.pmod(F.floor(across * PARTS), F.lit(PARTS))
        return rows.select(*kept, self._number(F.col("row"), F.pmod(F.floor(across), "columns")).alias("cell"), part.alias("part"))

    def in_reach(self, rows: DataFrame, km: float) -> DataFrame:
        """Each position once for every cell that may hold another within ``km``, as ``to_cell``."""
        kept, lat, reach = rows.columns, F.col("lat"), lat_reach_deg(km)
        rows = rows.select("*", F.explode(F.sequence(
            F.floor((lat - reach) / self.height), F.floor((lat + reach) / self.height))).alias("row"))
        rows = with_columns_once(rows, {"columns": self._columns(F.col("row")), "reach": lon_reach_deg(lat, km)})
        rows = with_columns_once(rows, {name: F.floor((F.col("lon") + side * F.col("reach") + 180) * F.col("columns") / 360)
                                        for name, side in (("first", -1), ("last", 1))})
        last = F.least("last", F.col("first") + F.col("columns") - 1)
        rows = rows.select(*kept, "row", "columns", F.explode(F.sequence("first", last)).alias("column"))
        return rows.select(*kept, self._number(F.col("row"), F.pmod("column", "columns")).alias("to_cell"))


def _km(a: str, b: str) -> Column:
    return haversine_km(F.col(f"{a}.lat"), F.col(f"{a}.lon"), F.col(f"{b}.lat"), F.col(f"{b}.lon"))


def dense_positions(placed: DataFrame, cells: Cells, radius_km: float, min_positions: int) -> DataFrame:
    """Positions with at least ``min_positions`` within ``radius_km``, themselves included."""
    full = placed.groupBy("cell").agg(F.count("*").alias("held")).where(F.col("held") >= min_positions).select("cell")
    full = shuffled(full)
    few = placed.join(full, "cell", "left_anti")
    near = cells.in_reach(few.select("msg_id", "lat", "lon"), radius_km).alias("a").join(
        shuffled(placed).alias("b"), (F.col("a.to_cell") == F.col("b.cell")) & (_km("a", "b") <= radius_km))
    enough = near.groupBy("a.msg_id").agg(F.count("*").alias("near")).where(F.col("near") >= min_positions).select("msg_id")
    return placed.join(full, "cell", "left_semi").unionByName(few.join(shuffled(enough), "msg_id", "left_semi").select(placed.columns))


def linked_cells(dense: DataFrame, cells: Cells, radius_km: float) -> DataFrame:
    """Pairs of cells ``a, b`` that hold dense positions near each other."""
    some = saved(dense.groupBy("cell", "part").agg(F.min(F.struct("lat", "lon")).alias("at")).select("cell", "part", "at.*"), "parts_of_cells")
    # Any two positions are at most this much nearer to each other than those that stand for their parts.
    reach = radius_km * (1 + 2 / PARTS)
    pairs = cells.in_reach(some, reach).alias("a").join(shuffled(some).alias("b"), (F.col("a.to_cell") == F.col("b.cell")) & (
        F.col("a.cell") < F.col("b.cell")) & (_km("a", "b") <= reach))
    nearest = saved(pairs.groupBy(F.col("a.cell").alias("a"), F.col("b.cell").alias("b")).agg(F.min(_km("a", "b")).alias("km")), "near_cells")

    unsure = nearest.where(F.col("km") > radius_km).select(F.col("a").alias("cell_a"), F.col("b").alias("cell_b"))
    parts = unsure.join(shuffled(some).alias("a"), F.col("cell_a") == F.col("a.cell")).join(
        shuffled(some).alias("b"), (F.col("cell_b") == F.col("b.cell")) & (_km("a", "b") <= reach)).select(
        "cell_a", "cell_b", F.col("a.part").alias("part_a"), F.col("b.part").alias("part_b"))
    places = dense.select("cell", "part", "lat", "lon").distinct()
    touching = parts.join(shuffled(places).alias("a"), (F.col("cell_a") == F.col("a.cell")) & (F.col("part_a") == F.col("a.part"))).join(
        shuffled(places).alias("b"), (F.col("cell_b") == F.col("b.cell")) & (F.col("part_b") == F.col("b.part")) & (_km("a", "b") <= radius_km))
    return nearest.where(F.col("km") <= radius_km).select("a", "b").unionByName(
        touching.select(F.col("cell_a").alias("a"), F.col("cell_b").alias("b")).distinct())


def anchorages(positions: DataFrame, radius_km: float = RADIUS_KM, min_positions: int = MIN_POSITIONS) -> DataFrame:
    """One row for each anchorage in the positions of vessels that lie still.

    Takes ``msg_id, mmsi, ts, lat, lon``; rows that differ in ``msg_id`` only count once. Gives
    ``anchorage_id``, the smallest ``msg_id`` in it, with that record's ``lat`` and ``lon``,
    ``n_positions`` and ``n_vessels``.
    """
    cells = Cells(radius_km)
    placed = saved(cells.home(positions.groupBy("mmsi", "ts", "lat", "lon").agg(F.min("msg_id").alias("msg_id"))), "still")
    dense = saved(dense_positions(placed, cells, radius_km, min_positions), "dense")
    parts = connected(dense.select(F.col("cell").alias("node")).distinct(), linked_cells(dense, cells, radius_km))
    vessels = dense.join(shuffled(parts.select(F.col("node").alias("cell"), F.col("part").alias("anchorage"))), "cell").groupBy("anchorage", "mmsi").agg(
        F.min(F.struct("msg_id", "lat", "lon")).alias("first"), F.count("*").alias("n"))
    return vessels.groupBy("anchorage").agg(
        F.min("first").alias("first"), F.sum("n").alias("n_positions"), F.count("*").alias("n_vessels")).select(
        F.col("first.msg_id").alias("anchorage_id"), "first.lat", "first.lon", "n_positions", "n_vessels")
