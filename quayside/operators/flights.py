"""Flight delay statistics: parse on-time CSV lines, total and average positive delays.

Seven kinds of delay are kept per flight. A delay counts only when it is strictly positive;
``NA``, empty, zero and negative values count nowhere. Totals aggregate once per key with
map-side partial aggregation, then unpivot to one row per key and kind; the per-carrier
figures are rolled up from the per-day figures so both reports share one scan.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.text import field, strict_int

#: Delay kinds in report order, with the 0-based CSV field each is read from.
DELAY_FIELDS = [
    ("arrival", "arr_delay", 14),
    ("departure", "dep_delay", 15),
    ("carrier", "carrier_delay", 24),
    ("weather", "weather_delay", 25),
    ("nas", "nas_delay", 26),
    ("security", "security_delay", 27),
    ("late_aircraft", "late_aircraft_delay", 28),
]
KINDS = [k for k, _, _ in DELAY_FIELDS]
DELAY_COLUMNS = [c for _, c, _ in DELAY_FIELDS]
MIN_FIELDS = 29
HEADER_MARK = "ArrDelay"


def parse_flights(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """CSV lines to ``line_id, carrier, day_of_week, <seven delays>, malformed``.

    Header lines (any line containing ``ArrDelay``) give no row. A line with fewer than 29
    fields or a non-integer day is ``malformed`` and keeps only its id, so callers can
    quarantine it. Works on streams as well as batches (a narrow, stateless projection).
    """
    text = F.rtrim(F.col(line_col), F.lit(" \t\r\n\f\u000b"))
    parsed = lines.filter(~F.col(line_col).contains(HEADER_MARK)).select(
        *[c for c in ("line_id",) if c in lines.columns],
        F.split(text, ",", -1).alias("f"))
    day = strict_int(field(F.col("f"), 3))
    malformed = (F.size("f") < MIN_FIELDS) | day.isNull()
    ok = ~malformed
    cols = [F.when(ok, field(F.col("f"), 8)).alias("carrier"),
            F.when(ok, day).alias("day_of_week")]
    cols += [F.when(ok, strict_int(field(F.col("f"), i))).alias(name) for _, name, i in DELAY_FIELDS]
    keep = [c for c in ("line_id",) if c in lines.columns]
    return parsed.select(*keep, *cols, malformed.alias("malformed"))


def well_formed(flights: DataFrame) -> DataFrame:
    return flights.filter(~F.col("malformed"))


def _positive_aggs():
    aggs = []
    for kind, name, _ in DELAY_FIELDS:
        d = F.col(name)
        aggs.append(F.count_if(d > 0).alias(f"n_{kind}"))
        aggs.append(F.coalesce(F.sum(F.when(d > 0, d.cast("bigint"))), F.lit(0).cast("bigint"))
                    .alias(f"t_{kind}"))
    return aggs


def _unpivot(wide: DataFrame, keys: Sequence[str]) -> DataFrame:
    stack_args = ", ".join(f"'{k}', n_{k}, t_{k}" for k in KINDS)
    return wide.selectExpr(*keys, f"stack({len(KINDS)}, {stack_args}) as (kind, n, total)")


def delay_totals(flights: DataFrame, by: Sequence[str] = ("carrier",)) -> DataFrame:
    """Count ``n`` and sum ``total`` of strictly positive delays per key and kind.

    Every key seen in a well-formed flight gets all seven kinds, zeros included.
    """
    by = list(by)
    wide = well_formed(flights).groupBy(*by).agg(*_positive_aggs())
    return _unpivot(wide, by)


def totals_to_means(totals: DataFrame, keep_n: bool = False) -> DataFrame:
    """Mean positive delay per key and kind; pairs without a positive delay are left out."""
    keys = [c for c in totals.columns if c not in ("n", "total")]
    extra = [F.col("n")] if keep_n else []
    return totals.filter(F.col("n") > 0).select(
        *keys, *extra, (F.col("total").cast("double") / F.col("n")).alias("mean_delay"))


def mean_delays(flights: DataFrame, by: Sequence[str] = ("carrier",)) -> DataFrame:
    """Mean of strictly positive delays per key and kind (nothing is ranked or sorted)."""
    return totals_to_means(delay_totals(flights, by))


def roll_up_totals(totals: DataFrame, by: Sequence[str]) -> DataFrame:
    """Sum finer totals (for example per day and carrier) to the coarser key ``by``."""
    return totals.groupBy(*by, "kind").agg(F.sum("n").alias("n"), F.sum("total").alias("total"))


def delay_report(carrier_means: DataFrame, day_means: DataFrame, kinds_df: DataFrame) -> DataFrame:
    """Per kind: ``by_carrier`` map carrier -> mean and ``by_day`` map day -> carrier -> mean.

    ``kinds_df`` lists the kinds to report (one ``kind`` column), so kinds without any
    positive delay still get a row with empty maps. Maps are small: they are keyed by the
    carriers and days of an already aggregated table.
    """
    by_carrier = carrier_means.groupBy("kind").agg(F.map_from_entries(F.sort_array(
        F.collect_list(F.struct("carrier", "mean_delay")))).alias("by_carrier"))
    per_day = day_means.groupBy("kind", "day_of_week").agg(F.map_from_entries(F.sort_array(
        F.collect_list(F.struct("carrier", "mean_delay")))).alias("carriers"))
    by_day = per_day.groupBy("kind").agg(F.map_from_entries(
        F.collect_list(F.struct("day_of_week", "carriers"))).alias("by_day"))
    empty_carrier = F.create_map().cast("map<string,double>")
    empty_day = F.create_map().cast("map<int,map<string,double>>")
    return (kinds_df.join(by_carrier, "kind", "left")
            .join(by_day, "kind", "left")
            .select("kind", F.coalesce("by_carrier", empty_carrier).alias("by_carrier"),
                    F.coalesce("by_day", empty_day).alias("by_day")))


def kinds_frame(spark) -> DataFrame:
    """The seven delay kinds as a one-column frame (the report's row set)."""
    return spark.createDataFrame([(k,) for k in KINDS], "kind string")


#: A flight that arrives fewer minutes late than this is on time.
ON_TIME_MINUTES = 15


def route_punctuality(lines: DataFrame, line_col: str = "line") -> DataFrame:
    """One row for each ``origin`` and ``dest``: flights, cancellations, diversions and delays.

    ``on_time`` is the share of arrival delays under 15 minutes. ``median_delay`` and ``p90_delay``
    are the smallest delays that at least 50 and 90 percent of the route's don't exceed. They come
    from counts for each minute of delay, so a busy route is never collected in one place.
    """
    text = F.regexp_replace(F.col(line_col), r"\s+\z", "")
    f = F.split(text, ",", -1)
    flights = lines.where(~F.col(line_col).contains(HEADER_MARK)).select(f.alias("f")).where(
        (F.size("f") >= MIN_FIELDS) & strict_int(F.get("f", F.lit(3))).isNotNull())
    number = lambda i: F.when(strict_int(F.get("f", F.lit(i))) == 1, 1).otherwise(0)
    counts = flights.groupBy(F.get("f", F.lit(16)).alias("origin"), F.get("f", F.lit(17)).alias("dest"),
                             strict_int(F.get("f", F.lit(14))).alias("delay")).agg(
        F.count("*").alias("n"), F.sum(number(21)).alias("cancelled"), F.sum(number(23)).alias("diverted"))
    route = Window.partitionBy("origin", "dest")
    known = F.when(F.col("delay").isNotNull(), F.col("n"))
    ranked = counts.withColumn("known", F.sum(known).over(route)).withColumn(
        "up_to", F.sum(known).over(route.orderBy(F.asc_nulls_last("delay"))))

    def percentile(percent: int) -> Column:
        return F.min(F.when(100 * F.col("up_to") >= percent * F.col("known"), F.col("delay")))
    return ranked.groupBy("origin", "dest").agg(
        F.sum("n").alias("n_flights"), F.sum("cancelled").alias("n_cancelled"), F.sum("diverted").alias("n_diverted"),
        (F.sum(F.when(F.col("delay") < ON_TIME_MINUTES, F.col("n")).otherwise(F.when(F.col("delay").isNotNull(), 0))) / F.max("known")).alias("on_time"),
        percentile(50).alias("median_delay"), percentile(90).alias("p90_delay"))
