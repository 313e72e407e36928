"""Streaming vessel monitors over a topic of JSON messages.

One read of the feed lands several outputs per micro-batch (raw, dynamic, static,
alerts, quarantine). Copies of a record are dropped at the source by its key. Zone tables are built once, before
the stream starts, and joined by broadcast, so positions are never shuffled.

Monitors write their alerts, also as lines of text, in the trigger that finds them. They stop at
the end of the input, or go on for ever if given an ``interval`` such as ``"30 seconds"``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import text
from quayside.operators import vessels as vs
from quayside.operators import zones as zn
from quayside.operators.tracks import valid_mmsi
from quayside.streaming import sinks

FEED_COLUMNS = ["msg_id", "recv_ts", "value"]


def distinct_feed(feed: DataFrame) -> DataFrame:
    return text.distinct_records(feed.select(*FEED_COLUMNS))


def raw_records_job(spark: SparkSession, feed: DataFrame, out: str) -> DataFrame:
    """The topic from its earliest record, as written by an exactly-once file sink."""
    sinks.append_to_table(distinct_feed(feed), f"{out}/records", f"{out}/checkpoint")
    return spark.read.parquet(f"{out}/records")


def topic_archive_job(spark: SparkSession, feed: DataFrame, out: str) -> DataFrame:
    """Every non-null record value as one text line under ``out/lines``.

    A fresh run (no checkpoint yet, batch 0) replaces whatever the folder held; later
    batches replace only their own ``batch_id`` folder, so retries never duplicate lines.
    """
    lines = distinct_feed(feed).filter(F.col("value").isNotNull()).select("value")

    def sink(batch: DataFrame, batch_id: int) -> None:
        sinks.write_batch(batch, f"{out}/lines", batch_id, fmt="text")

    q = (lines.writeStream.option("checkpointLocation", f"{out}/checkpoint").foreachBatch(sink)
         .trigger(availableNow=True).start())
    sinks.finish(q, True)
    return spark.read.option("lineSep", "\n").text(f"{out}/lines").select(F.col("value").alias("line"))


def feed_branch_functions(box=vs.BOX) -> dict:
    """Branch name -> ``(msg_id, line)`` rows of one parsed micro-batch."""
    def raw(b):
        return b.filter(F.col("value").isNotNull()).select("msg_id", F.col("value").alias("line"))

    def dynamic(b):
        return vs.of_type(b, "dynamic").select("msg_id", F.col("value").alias("line"))

    def static(b):
        return vs.of_type(b, "static").select("msg_id", F.col("value").alias("line"))

    def alert(b):
        alerts = vs.intrusion_messages(vs.box_intrusions(vs.positions(b), *box))
        return alerts.select("msg_id", F.col("message").alias("line"))

    def quarantine(b):
        return b.filter("malformed").select("msg_id", F.col("error").alias("line"))

    return {"raw": raw, "dynamic": dynamic, "static": static, "alert": alert, "quarantine": quarantine}


def feed_branches_job(spark: SparkSession, feed: DataFrame, out: str, box=vs.BOX) -> DataFrame:
    """Raw, dynamic, static and alert outputs (and quarantine) from one read of the feed."""
    parsed = vs.parse_vessel_json(distinct_feed(feed))
    branches = feed_branch_functions(box)
    sinks.write_branches(parsed, branches, f"{out}/branches", f"{out}/checkpoint")
    outputs = [spark.read.parquet(f"{out}/branches/{name}").select(
        F.lit(name).alias("branch"), "msg_id", "line") for name in ("raw", "dynamic", "static", "alert")]
    result = outputs[0]
    for o in outputs[1:]:
        result = result.unionByName(o)
    return result


def box_surveillance_job(spark: SparkSession, feed: DataFrame, out: str, box=vs.BOX, interval: str | None = None) -> DataFrame:
    """Branches plus typed alerts (``out/branches/alerts``) and alert text lines (``alert_lines``)."""
    parsed = vs.parse_vessel_json(distinct_feed(feed))
    branches = {k: v for k, v in feed_branch_functions(box).items() if k != "alert"}

    def typed_alerts(b):
        alerts = vs.intrusion_messages(vs.box_intrusions(vs.positions(b), *box))
        return alerts.select("msg_id", "mmsi", F.col("lat_f").alias("lat"), F.col("lon_f").alias("lon"),
                             "time_text", "sog_text", "message")

    branches |= {"alerts": typed_alerts, "alert_lines": lambda b: typed_alerts(b).select("message")}
    sinks.write_branches(parsed, branches, f"{out}/branches", f"{out}/checkpoint", text_branches=["alert_lines"],
                         processing_time=interval)
    return spark.read.parquet(f"{out}/branches/alerts").drop("batch_id")


def zone_proximity_monitor_job(spark: SparkSession, feed: DataFrame, zones, out: str, interval: str | None = None) -> DataFrame:
    """Raw and dynamic branches, quarantine, and segmented proximity alerts per trigger.

    ``zones`` carries the prepared zone tables (``segment_index()``, ``bands``, radius and
    slack), built once before the stream starts.
    """
    parsed = vs.parse_vessel_json(distinct_feed(feed))
    seg_index = zones.segment_index().checkpoint()
    bands = zones.bands

    def alerts(b):
        pos = zn.slow_positions(vs.valid_positions(b)).select(
            "msg_id", "mmsi", "lat", "lon", "sog", "sog_text", "time_text")
        hits = zn.zone_proximity_segmented(pos, seg_index, bands, zones.radius_km, zones.slack_km)
        return zn.proximity_messages(hits).select(
            "msg_id", "mmsi", "zone_id", "vertex_idx", "distance_km", "message")

    branches = feed_branch_functions()
    branches = {"raw": branches["raw"], "dynamic": branches["dynamic"],
                "quarantine": branches["quarantine"], "alerts": alerts,
                "alert_lines": lambda b: alerts(b).select("message")}
    sinks.write_branches(parsed, branches, f"{out}/branches", f"{out}/checkpoint", text_branches=["alert_lines"],
                         processing_time=interval)
    return spark.read.parquet(f"{out}/branches/alerts").select(
        "msg_id", "mmsi", "zone_id", "vertex_idx", "distance_km")


def positions_table_job(spark: SparkSession, feed: DataFrame, out: str) -> tuple[DataFrame, DataFrame]:
    """Land typed dynamic positions and, beside them, the records that cannot be used.

    Returns both tables. ``feed`` may hold several topics, told apart by a column ``feed``; equal
    ``msg_id`` values of different topics are different records.
    """
    names = [c for c in ("feed",) if c in feed.columns]
    distinct = feed.select(*names, *FEED_COLUMNS).dropDuplicates([*names, "msg_id"])
    branches = {
        "positions": lambda b: vs.positions(b).select(*names, "msg_id", "mmsi", "lat", "lon", "sog", "ts", "recv_ts"),
        "quarantine": lambda b: b.filter("malformed").select(*names, "msg_id", "recv_ts", "value", "error"),
    }
    sinks.write_branches(vs.parse_vessel_json(distinct), branches, f"{out}/branches", f"{out}/checkpoint")
    positions, quarantine = (spark.read.parquet(f"{out}/branches/{name}").drop("batch_id") for name in branches)
    return positions, quarantine


REGISTER_TEXTS = ["name", "callsign", "destination"]


def register_facts(records: DataFrame) -> DataFrame:
    """``mmsi`` with the latest ``position`` and ``static`` record among ``records``.

    Both are structs that begin with the record's time and ``msg_id``, so the larger one is later.
    """
    parsed = vs.parse_vessel_json(records).withColumn("mmsi", valid_mmsi(F.col("mmsi"))).where(
        "mmsi is not null and ts is not null and ais_type in ('dynamic', 'static')")
    static = F.when(F.col("ais_type") == "static", F.col("value"))
    rows = vs.with_json_object(parsed, static, ", ".join(f"{x} string" for x in REGISTER_TEXTS), "texts")
    real = (F.col("ais_type") == "dynamic") & (F.abs("lat") <= 90) & (F.abs("lon") <= 180)
    clean = [F.nullif(F.regexp_replace(F.col(f"texts.{x}"), r"[@ ]+\z", ""), F.lit("")).alias(x) for x in REGISTER_TEXTS]
    return rows.select(
        "mmsi", F.when(real, F.struct("ts", "msg_id", "lat", "lon", "sog")).alias("position"),
        F.when(F.col("ais_type") == "static", F.struct("ts", "msg_id", *clean)).alias("static")).where(
        "position is not null or static is not null").groupBy("mmsi").agg(
        F.max("position").alias("position"), F.max("static").alias("static"))


def newest_facts(rows: DataFrame) -> DataFrame:
    """Merge facts of each vessel; their order and repeats don't matter."""
    return rows.groupBy("mmsi").agg(F.max("position").alias("position"), F.max("static").alias("static"), F.max("batch_id").alias("batch_id"))


def read_register(spark: SparkSession, out: str) -> DataFrame:
    """One current row for each vessel of a register, also while it is being kept up to date."""
    return sinks.current_rows(spark, f"{out}/register", newest_facts).select(
        "mmsi", F.col("position.ts").alias("position_ts"), "position.lat", "position.lon", "position.sog",
        F.col("static.ts").alias("static_ts"), *[f"static.{x}" for x in REGISTER_TEXTS])


def fleet_register_job(spark: SparkSession, feed: DataFrame, out: str, interval: str | None = None,
                       compact_every: int = 100) -> DataFrame:
    """Keep each vessel's latest position beside its latest name, call sign and destination.

    Every trigger adds the latest facts among its records. As merging takes the later one, records
    that arrive late or again change nothing, and no keys of past records are kept.
    """
    sinks.changelog(feed.select(*FEED_COLUMNS), f"{out}/register", f"{out}/checkpoint", "append", processing_time=interval,
                    prepare=register_facts, fold=newest_facts, compact_every=compact_every)
    return read_register(spark, out)
