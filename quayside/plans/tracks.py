"""What vessels did: tracks, voyages, visits to zones, encounters and the traffic they add up to."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.functions.tables import saved
from quayside.operators import anchorages as places
from quayside.operators import density, encounters, nmea, tracks, voyages
from quayside.operators import vessels as vs
from quayside.plans.nmea import decode_ais_archive
from quayside.plans.vessels import parsed_feed
from quayside.plans.zones import zone_tables


def feed_positions(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.usable_positions(vs.positions(parsed_feed(spark, folder)))


def archive_positions(spark: SparkSession, folder: str) -> DataFrame:
    return tracks.usable_positions(decode_ais_archive(spark, folder).where(F.col("msg_type").isin(*nmea.POSITION_TYPES)))


def vessel_tracks(spark: SparkSession, folder: str, gap_hours: float = tracks.GAP_HOURS) -> DataFrame:
    """Tracks from the live feed and the radio archive together."""
    positions = feed_positions(spark, folder).unionByName(archive_positions(spark, folder))
    return saved(tracks.vessel_tracks(positions, gap_hours), "vessel_tracks")


def zone_visits(spark: SparkSession, folder: str) -> DataFrame:
    """When each vessel entered and left each zone."""
    visits = tracks.zone_visits(feed_positions(spark, folder), zone_tables(spark, folder).bands)
    return saved(visits.select("mmsi", "zone_id", "visit_no", "enter_ts", "last_ts", "left_ts", "n_positions"), "zone_visits")


def vessel_encounters(spark: SparkSession, folder: str, radius_km: float = encounters.RADIUS_KM,
                      max_minutes: float = encounters.MAX_MINUTES) -> DataFrame:
    """Pairs of vessels that came near each other."""
    return encounters.vessel_encounters(feed_positions(spark, folder), radius_km, max_minutes)


def traffic_density(spark: SparkSession, folder: str) -> DataFrame:
    """Vessels and vessel hours of each map cell, at three zoom levels."""
    return density.traffic_density(feed_positions(spark, folder))


def voyage_log(spark: SparkSession, folder: str) -> DataFrame:
    """Each vessel's voyages by declared destination, with the distance sailed."""
    parsed = parsed_feed(spark, folder)
    begun = saved(voyages.voyages(voyages.declared_destinations(parsed)), "voyages")
    return saved(voyages.voyage_log(begun, tracks.usable_positions(vs.positions(parsed))), "voyage_log")


def anchorages(spark: SparkSession, folder: str, radius_km: float = places.RADIUS_KM, min_positions: int = places.MIN_POSITIONS,
               max_sog: float = places.MAX_SOG) -> DataFrame:
    """Places where vessels lie still."""
    still = vs.positions(parsed_feed(spark, folder)).where(F.col("sog").between(0, max_sog))
    return places.anchorages(tracks.usable_positions(still, "msg_id"), radius_km, min_positions)
