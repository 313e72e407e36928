"""Air-quality monitoring: sensor CSV lines to readings, threshold verdicts, running means.

Two rules judge a pollutant (kept exactly as specified, even though they differ):

* per reading (``classify_readings``): ``Good`` when ``value <= threshold``, else ``Bad``;
* running mean (``running_air_quality``): from the ``min_count``-th reading of a pollutant
  on, ``Bad`` when the mean of all readings so far is ``>= threshold``, else ``Good``.

Readings whose pollutant has no threshold row (exact text) are dropped by an inner join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quayside.functions.joins import broadcast_if_small
from quayside.functions.text import field, finite_double

MIN_COUNT = 10_000
#: Lines per block in the running mean's prefix sums; each block is numbered in one task.
RUNNING_BLOCK_LINES = 1 << 16
NO2_FEED = "NO2"


def feed_of(file_name: Column) -> Column:
    """The feed a sensor file carries: the last part of its path (CO, NO2, O3, PM10, SO2)."""
    return F.regexp_extract(file_name, r"([^/]*)$", 1)


def parse_readings(lines: DataFrame, line_col: str = "line", pollutant: str | None = None) -> DataFrame:
    """Headerless ``sensor_id,pollutant,unit,yyyy-MM-dd HH:mm:ss,value`` lines to readings.

    Lines with fewer than five fields or a non-finite value give no reading. The NO2 feed
    labels its pollutant ``NO2 Concentration``; every line of a file whose name ends in
    ``/NO2`` reads as ``NO2``. ``pollutant`` overrides the label for all lines. Extra input
    columns (``line_id``, ``file_name``, ``line_no``) are kept.
    """
    text = F.regexp_replace(F.col(line_col), r"\r\z", "")
    keep = [c for c in lines.columns if c != line_col]
    f = F.split(text, ",", -1)
    staged = lines.select(*keep, f.alias("_f"))
    value = finite_double(field(F.col("_f"), 4))
    label = field(F.col("_f"), 1)
    if pollutant is not None:
        label = F.lit(pollutant)
    elif "file_name" in lines.columns:
        label = F.when(F.col("file_name").endswith("/" + NO2_FEED) | (F.col("file_name") == NO2_FEED),
                       F.lit(NO2_FEED)).otherwise(label)
    ts = F.try_to_timestamp(F.concat(field(F.col("_f"), 3), F.lit(" +0000")),
                            F.lit("yyyy-MM-dd HH:mm:ss Z"))
    return (staged.filter((F.size("_f") >= 5) & value.isNotNull())
            .select(*keep,
                    field(F.col("_f"), 0).alias("sensor_id"),
                    label.alias("pollutant"),
                    field(F.col("_f"), 2).alias("unit"),
                    ts.alias("ts"),
                    value.alias("value")))


def merge_feeds(*feeds: DataFrame) -> DataFrame:
    """Union of reading feeds by column name; duplicate readings all stay."""
    merged = feeds[0]
    for other in feeds[1:]:
        merged = merged.unionByName(other)
    return merged


def with_threshold(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Inner join to the threshold of the reading's exact pollutant text."""
    lookup = thresholds.select("pollutant", F.col("threshold").cast("double").alias("threshold"))
    return readings.join(broadcast_if_small(lookup), "pollutant")


def reading_verdict(value: Column, threshold: Column) -> Column:
    return F.when(value <= threshold, F.lit("Good")).otherwise(F.lit("Bad"))


def running_verdict(mean: Column, threshold: Column) -> Column:
    return F.when(mean >= threshold, F.lit("Bad")).otherwise(F.lit("Good"))


def classify_readings(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Each reading with its threshold and ``verdict`` (equality is ``Good``)."""
    joined = with_threshold(readings, thresholds)
    return joined.withColumn("verdict", reading_verdict(F.col("value"), F.col("threshold")))


def running_stats(readings: DataFrame, order_cols=("file_name", "line_no"),
                  block_lines: int = RUNNING_BLOCK_LINES) -> DataFrame:
    """Add ``n`` (1-based position within the pollutant) and ``running_sum`` in order.

    A window over the whole pollutant would put every reading of a pollutant in one task.
    Instead readings are cut into blocks of ``block_lines`` consecutive line numbers of a
    file; each block's count and sum are prefix-summed over the (small) block table, and the
    offsets are joined back to a window that runs within each block only. ``order_cols``
    must end in the integer line number and be a total order within a pollutant.
    """
    *outer, line_col = list(order_cols)
    blocked = readings.withColumn("_block", F.floor(F.col(line_col) / F.lit(block_lines)))
    part = ["pollutant", *outer, "_block"]
    blocks = blocked.groupBy(*part).agg(F.count(F.lit(1)).alias("_bn"), F.sum("value").alias("_bs"))
    earlier = (Window.partitionBy("pollutant").orderBy(*outer, "_block")
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = blocks.select(*part,
                            F.coalesce(F.sum("_bn").over(earlier), F.lit(0)).alias("_n0"),
                            F.coalesce(F.sum("_bs").over(earlier), F.lit(0.0)).alias("_s0"))
    within = (Window.partitionBy(*part).orderBy(line_col)
              .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return (blocked.join(offsets, part)
            .withColumn("n", (F.col("_n0") + F.count(F.lit(1)).over(within)).cast("bigint"))
            .withColumn("running_sum", F.col("_s0") + F.sum("value").over(within))
            .drop("_block", "_n0", "_s0"))


def running_air_quality(readings: DataFrame, thresholds: DataFrame, min_count: int = MIN_COUNT,
                        order_cols=("file_name", "line_no")) -> DataFrame:
    """Expanding mean per pollutant with a warm-up: one verdict per reading from ``min_count`` on."""
    stats = running_stats(with_threshold(readings, thresholds), order_cols)
    mean = F.col("running_sum") / F.col("n")
    return (stats.filter(F.col("n") >= min_count)
            .select("line_id", "pollutant", "n", mean.alias("running_mean"),
                    running_verdict(mean, F.col("threshold")).alias("verdict")))


def air_quality_report(readings: DataFrame, thresholds: DataFrame, min_count: int = MIN_COUNT,
                       order_cols=("file_name", "line_no")) -> DataFrame:
    """Per reading: its own verdict, its position ``n``, and after the warm-up the running verdict."""
    stats = running_stats(with_threshold(readings, thresholds), order_cols)
    warm = F.col("n") >= min_count
    mean = F.when(warm, F.col("running_sum") / F.col("n"))
    return stats.select(
        "line_id", "pollutant", "value",
        reading_verdict(F.col("value"), F.col("threshold")).alias("verdict"),
        "n", mean.alias("running_mean"),
        F.when(warm, running_verdict(mean, F.col("threshold"))).alias("running_verdict"))


def hourly_air_quality(readings: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Mean and highest reading of each pollutant and UTC hour, judged against the threshold.

    ``n_bad`` counts readings above the threshold. The hour is ``Bad`` if its mean reaches it.
    Readings without a time or a threshold don't count.
    """
    hour = F.timestamp_seconds(F.floor(F.unix_micros("ts") / 3_600_000_000) * 3600)
    hours = with_threshold(readings.where("ts is not null"), thresholds).groupBy("pollutant", "threshold", hour.alias("hour_start")).agg(
        F.count("*").alias("n"), F.sum((F.col("value") > F.col("threshold")).cast("bigint")).alias("n_bad"),
        F.avg("value").alias("mean_value"), F.max("value").alias("max_value"))
    return hours.select("pollutant", "hour_start", "n", "n_bad", "mean_value", "max_value",
                        running_verdict(F.col("mean_value"), F.col("threshold")).alias("verdict"))
