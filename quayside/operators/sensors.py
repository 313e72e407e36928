"""Signs of faulty air sensors: unusable and repeated lines, silences, values apart from the rest."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.joins import broadcast_if_small
from quayside.functions.tables import saved
from quayside.functions.text import field, finite_double
from quayside.operators.air import NO2_FEED

SENSOR = ["sensor_id", "pollutant"]


def medians(rows: DataFrame, keys: Sequence[str], value: str) -> DataFrame:
    """The smallest ``value`` of each group that at least half its values don't exceed.

    An estimate with a known error first gives bounds for it. Values beyond a bound are then counted as
    if they lay on it, which changes no rank in between, so only about one in a hundred values of a
    large group is put in order.
    """
    near = F.percentile_approx(value, [0.495, 0.505], 10_000)
    bounds = broadcast_if_small(saved(rows.groupBy(*keys).agg(near.alias("near"), F.count("*").alias("all")), "bounds"))
    clamped = F.greatest(F.least(F.col(value), F.col("near")[1]), F.col("near")[0]).alias("median")
    counts = rows.join(bounds, list(keys)).groupBy(*keys, "all", clamped).agg(F.count("*").alias("n"))
    up_to = F.sum("n").over(Window.partitionBy(*keys).orderBy("median"))
    return counts.withColumn("up_to", up_to).where(2 * F.col("up_to") >= F.col("all")).groupBy(*keys).agg(F.min("median").alias("median"))


def longest_gaps(readings: DataFrame) -> DataFrame:
    """Most seconds between successive readings of a sensor; null for a single one.

    Each hour is put in order by itself, and only its ends are compared across the whole sensor.
    """
    seconds = F.unix_seconds("ts")
    hour = Window.partitionBy(*SENSOR, "hour").orderBy("ts")
    hours = readings.select(*SENSOR, "hour", seconds.alias("at"), (seconds - F.lag(seconds).over(hour)).alias("gap")).groupBy(
        *SENSOR, "hour").agg(F.min("at").alias("first"), F.max("at").alias("last"), F.max("gap").alias("gap"))
    before = F.lag("last").over(Window.partitionBy(*SENSOR).orderBy("hour"))
    return hours.withColumn("gap", F.greatest("gap", F.col("first") - before)).groupBy(*SENSOR).agg(F.max("gap").alias("longest_gap_s"))


def sensor_audit(lines: DataFrame) -> DataFrame:
    """One row for each sensor and pollutant named in ``lines`` (``file_name, line``).

    Lines without a time or a finite value are unusable; usable lines that agree in both are one
    reading. ``median_offset`` is the median distance of a sensor's readings from the median of all
    readings of the pollutant in the same UTC hour. Lines with fewer than two fields are left out.
    """
    f = F.col("f")
    named = F.when(F.col("file_name").endswith("/" + NO2_FEED), NO2_FEED).otherwise(F.trim(field(f, 1)))
    ts = F.try_to_timestamp(F.concat(field(f, 3), F.lit(" +0000")), F.lit("yyyy-MM-dd HH:mm:ss Z"))
    parsed = lines.select("file_name", F.split(F.regexp_replace("line", r"\r\z", ""), ",", -1).alias("f")).where(F.size("f") >= 2).select(
        field(f, 0).alias("sensor_id"), named.alias("pollutant"), ts.alias("ts"), finite_double(field(f, 4)).alias("value"))
    usable = F.col("ts").isNotNull() & F.col("value").isNotNull()
    counted = saved(parsed.select(*SENSOR, *(F.when(usable, F.col(name)).alias(name) for name in ("ts", "value"))).groupBy(
        *SENSOR, "ts", "value").agg(F.count("*").alias("n")), "readings")

    readings = counted.where(usable).withColumn("hour", F.floor(F.unix_seconds("ts") / 3600))
    usual = broadcast_if_small(medians(readings, ["pollutant", "hour"], "value"))
    offsets = readings.join(usual, ["pollutant", "hour"]).select(*SENSOR, (F.col("value") - F.col("median")).alias("offset"))
    totals = counted.groupBy(*SENSOR).agg(
        F.count_if(usable).alias("n_readings"), F.coalesce(F.sum(F.when(usable, F.col("n") - 1)), F.lit(0)).alias("n_repeats"),
        F.coalesce(F.sum(F.when(~usable, F.col("n"))), F.lit(0)).alias("n_unusable"))
    return totals.join(longest_gaps(readings), SENSOR, "left").join(
        medians(offsets, SENSOR, "offset").withColumnRenamed("median", "median_offset"), SENSOR, "left")
