"""Streaming flight delay statistics: per-key totals as never-expiring state.

The stream keeps, per key, the count and sum of positive delays of each kind (fourteen
numbers per key, however many flights). Update mode writes only the keys a trigger
changed; the report is rebuilt from the complete day-carrier totals, which are small
(days times carriers), after every trigger.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import flights as fl
from quayside.streaming import sinks


def streaming_totals(flights: DataFrame, by: Sequence[str]) -> DataFrame:
    """Wide per-key totals (``n_<kind>``, ``t_<kind>``) for a stream of parsed flights."""
    return fl.well_formed(flights).groupBy(*by).agg(*fl._positive_aggs())


def wide_to_means(wide: DataFrame, by: Sequence[str]) -> DataFrame:
    """Long-form ``n`` and ``mean_delay`` per key and kind, kinds without a positive delay left out."""
    return fl.totals_to_means(fl._unpivot(wide, list(by)), keep_n=True)


def mean_delays_job(spark: SparkSession, lines: DataFrame, by: Sequence[str], out: str) -> DataFrame:
    """Write the means of the keys that each trigger changed; return the current means.

    ``out/changes`` has one ``batch_id`` for each trigger.
    """
    changed = wide_to_means(streaming_totals(fl.parse_flights(lines), by), by)
    sinks.changelog(changed, f"{out}/changes", f"{out}/checkpoint", fold=sinks.latest_by_batch([*by, "kind"]))
    return sinks.latest_state(spark, f"{out}/changes", [*by, "kind"])


def delay_report_job(spark: SparkSession, lines: DataFrame, out: str) -> DataFrame:
    """Rewrite the per-kind report after every trigger from the complete day-carrier totals."""
    by = ["day_of_week", "carrier"]
    wide = streaming_totals(fl.parse_flights(lines), by)
    kinds = fl.kinds_frame(spark)

    def sink(batch: DataFrame, batch_id: int) -> None:
        day_totals = fl._unpivot(batch, by)
        carrier_means = fl.totals_to_means(fl.roll_up_totals(day_totals, ["carrier"]))
        report = fl.delay_report(carrier_means, fl.totals_to_means(day_totals), kinds)
        sinks.write_batch(report, f"{out}/reports", batch_id)

    q = (wide.writeStream.outputMode("complete").option("checkpointLocation", f"{out}/checkpoint")
         .foreachBatch(sink).trigger(availableNow=True).start())
    sinks.finish(q, True)
    return sinks.last_snapshot(spark, f"{out}/reports")
