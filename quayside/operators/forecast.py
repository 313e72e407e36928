"""Chances of a late arrival, known at take-off and learned from earlier flights."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.once import with_columns_once
from quayside.functions.text import field, strict_int
from quayside.operators.flights import HEADER_MARK, MIN_FIELDS, ON_TIME_MINUTES

#: Departure delays beyond these minutes count as these.
DELAYS = (-30, 180)
#: How far a flight's outcome also speaks for neighbouring delays; its weight halves with each minute.
NEIGHBOURS = 5


def departed_flights(lines: DataFrame) -> DataFrame:
    """``line_id, day, dep_delay, late`` of each flight that took off; ``late`` is null if unknown."""
    f = F.col("f")
    text = F.regexp_replace("line", r"\s+\z", "")
    split = lines.where(~F.col("line").contains(HEADER_MARK)).select("line_id", F.split(text, ",", -1).alias("f")).where(
        (F.size("f") >= MIN_FIELDS) & strict_int(field(f, 3)).isNotNull())
    year, month, day = (strict_int(field(f, i)) for i in range(3))
    return with_columns_once(split, {
        "day": F.try_make_timestamp_ntz(year, month, day, F.lit(0), F.lit(0), F.lit(0)).cast("date"),
        "dep_delay": strict_int(field(f, 15)), "late": strict_int(field(f, 14)) >= ON_TIME_MINUTES,
        "cancelled": F.coalesce(strict_int(field(f, 21)) == 1, F.lit(False))}, keep=["line_id"]).where(
        "day is not null and dep_delay is not null and not cancelled").drop("cancelled")


def _minute(delay: Column) -> Column:
    return F.greatest(F.least(delay, F.lit(DELAYS[1])), F.lit(DELAYS[0]))


def late_shares(flights: DataFrame) -> DataFrame:
    """``minute, late_probability`` for every departure delay within ``DELAYS``.

    Flights are first counted by delay. Without any flight near a delay, the chance is one half.
    """
    counts = flights.where("late is not null").groupBy(_minute(F.col("dep_delay")).alias("delay")).agg(
        F.count("*").alias("n"), F.count_if("late").alias("n_late"))
    weight = F.pow(F.lit(0.5), F.abs(F.col("minute") - F.col("delay")))
    around = F.sequence(F.col("delay") - NEIGHBOURS, F.col("delay") + NEIGHBOURS)
    learned = counts.select("*", F.explode(around).alias("minute")).groupBy("minute").agg(
        F.sum(weight * F.col("n")).alias("n"), F.sum(weight * F.col("n_late")).alias("n_late"))
    minutes = flights.sparkSession.range(DELAYS[0], DELAYS[1] + 1).select(F.col("id").cast("int").alias("minute"))
    share = (F.coalesce("n_late", F.lit(0.0)) + 0.05) / (F.coalesce("n", F.lit(0.0)) + 0.1)
    return minutes.join(learned, "minute", "left").select("minute", share.alias("late_probability"))


def arrival_forecast(flights: DataFrame, cutoff: str) -> DataFrame:
    """``line_id, late_probability, late`` for flights from the day ``cutoff`` on, learned from those before.

    The departure delay says nearly all that is known at take-off. The table of shares has one row
    for each minute within ``DELAYS``, so it can always be sent to every task.
    """
    first = F.lit(cutoff).cast("date")
    shares = late_shares(flights.where(F.col("day") < first))
    return flights.where(F.col("day") >= first).withColumn("minute", _minute(F.col("dep_delay"))).join(
        F.broadcast(shares), "minute").select("line_id", "late_probability", "late")
