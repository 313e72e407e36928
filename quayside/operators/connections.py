"""Connections between flights of one carrier, and how many of them delays break."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.once import with_columns_once
from quayside.functions.text import field, strict_int
from quayside.operators.flights import HEADER_MARK, MIN_FIELDS

#: Minutes between the scheduled arrival and departure of a connection.
LAYOVER = (45, 180)
#: Minutes that must remain after delays to change flights.
LEAST_CHANGE = 30


def timetable(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """``carrier, origin, dest``, minutes ``due_out`` and ``due_in`` since 1970, delays and ``cancelled``.

    Headers and lines without a date or scheduled times give no row. A flight due in at an earlier
    time of day than it is due out arrives the next day.
    """
    f = lines.where(~F.col(line_col).contains(HEADER_MARK)).select(F.split(line_col, ",", -1).alias("f")).where(F.size("f") >= MIN_FIELDS)

    def number(i: int) -> Column:
        return strict_int(field(F.col("f"), i))

    def minutes(hhmm: Column) -> Column:
        return F.floor(hhmm / 100) * 60 + hhmm % 100

    midnight = F.try_make_timestamp_ntz(number(0), number(1), number(2), F.lit(0), F.lit(0), F.lit(0))
    day = F.unix_date(midnight.cast("date")).cast("bigint") * 1440
    late = F.when(number(7) < number(5), 1440).otherwise(0)
    return with_columns_once(f.where(number(3).isNotNull()), {
        "carrier": field(F.col("f"), 8), "origin": field(F.col("f"), 16), "dest": field(F.col("f"), 17),
        "due_out": day + minutes(number(5)), "due_in": day + minutes(number(7)) + late, "arr_delay": number(14),
        "dep_delay": number(15), "cancelled": F.coalesce(number(21) == 1, F.lit(False))}, keep=[]).where(
        "due_out is not null and due_in is not null")


def missed_connections(flights: DataFrame, layover: tuple[int, int] = LAYOVER, least_change: int = LEAST_CHANGE) -> DataFrame:
    """``n_connections`` and ``n_missed`` for each ``carrier`` and ``airport`` with a connection.

    A connection is any pair of a carrier's flights, one into and one out of an airport, with a
    ``layover`` in the timetable and not back to where the first came from. It is kept only if both
    flew and ``least_change`` minutes remained.

    Pairs of single flights are never formed. Flights are first counted by scheduled minute and
    delay; pairs of such counts give all connections, and the same counts by the airport at the
    other end give those back to the origin, which are taken off. So the work at a hub grows with
    the minutes in a day and not with the square of its flights.
    """
    def counted(airport: str, other: str, due: str, actual: Column) -> DataFrame:
        ends = F.explode(F.array(F.lit(None).cast("string"), F.col(other)))
        return flights.select("carrier", F.col(airport).alias("airport"), ends.alias("other"), F.col(due).alias("due"),
                              actual.alias("actual")).groupBy("carrier", "airport", "other", "due", "actual").agg(F.count("*").alias("n"))

    slot = layover[1]
    into = counted("dest", "origin", "due_in", F.col("due_in") + F.col("arr_delay")).withColumn("slot", F.explode(F.sequence(
        F.floor((F.col("due") + layover[0]) / slot), F.floor((F.col("due") + layover[1]) / slot)))).alias("a")
    out = counted("origin", "dest", "due_out", F.when(~F.col("cancelled"), F.col("due_out") + F.col("dep_delay"))).withColumn(
        "slot", F.floor(F.col("due") / slot)).alias("b")
    same = [F.col(f"a.{name}") == F.col(f"b.{name}") for name in ("carrier", "airport", "slot")]
    wait = F.col("b.due") - F.col("a.due")
    pairs = into.join(out, [*same, F.col("a.other").eqNullSafe(F.col("b.other")), wait.between(*layover)])
    n = F.col("a.n") * F.col("b.n") * F.when(F.col("a.other").isNull(), 1).otherwise(-1)
    made = F.coalesce(F.col("b.actual") - F.col("a.actual") >= least_change, F.lit(False))
    return pairs.groupBy("a.carrier", "a.airport").agg(
        F.sum(n).alias("n_connections"), F.sum(F.when(made, 0).otherwise(n)).alias("n_missed")).where("n_connections > 0")
