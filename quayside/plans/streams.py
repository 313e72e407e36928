"""Streaming jobs over a folder of tables, each table read as a stream from its first record.

Each call takes a new run folder under the shared checkpoint directory (checkpoint and
output together), runs to the end of the available input, and returns what it wrote.
Re-running a job with the same folder resumes after the last committed batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quayside.operators import air as air_ops
from quayside.plans.zones import zone_tables
from quayside.session import run_folder
from quayside.sources.tables import read_table, stream_table
from quayside.streaming import air, contact, flights, text, trends, vessels


def _feed(spark, folder):
    return stream_table(spark, folder, "vessel_feed")


def _sentences(spark, folder):
    return stream_table(spark, folder, "sentence_feed")


def _flight_lines(spark, folder):
    return stream_table(spark, folder, "flight_lines").select("line_id", "line")


def _readings(spark, folder):
    return air_ops.parse_readings(stream_table(spark, folder, "sensor_lines"))


def _thresholds(spark, folder):
    return read_table(spark, folder, "pollutant_thresholds")


def read_topic(spark: SparkSession, folder: str) -> DataFrame:
    return vessels.raw_records_job(spark, _feed(spark, folder), run_folder(spark, "read_topic")).select(
        "msg_id", "recv_ts", "value")


def topic_archive(spark: SparkSession, folder: str) -> DataFrame:
    return vessels.topic_archive_job(spark, _feed(spark, folder), run_folder(spark, "topic_archive"))


def feed_branches(spark: SparkSession, folder: str) -> DataFrame:
    return vessels.feed_branches_job(spark, _feed(spark, folder), run_folder(spark, "feed_branches"))


def box_surveillance(spark: SparkSession, folder: str) -> DataFrame:
    return vessels.box_surveillance_job(spark, _feed(spark, folder), run_folder(spark, "box_surveillance"))


def positions_table(spark: SparkSession, folder: str) -> DataFrame:
    return vessels.positions_table_job(spark, _feed(spark, folder), run_folder(spark, "positions_table"))[0]


def parse_vessel_json_quarantine(spark: SparkSession, folder: str) -> DataFrame:
    """Land the positions of both vessel topics; return the records set aside."""
    first, second = (stream_table(spark, folder, name).withColumn("feed", F.lit(name)) for name in ("vessel_feed", "relay_feed"))
    out = run_folder(spark, "vessel_positions")
    return vessels.positions_table_job(spark, first.unionByName(second), out)[1].select("feed", "msg_id", "recv_ts", "error")


def fleet_register(spark: SparkSession, folder: str) -> DataFrame:
    return vessels.fleet_register_job(spark, _feed(spark, folder), run_folder(spark, "fleet_register"))


def lost_contact_alerts(spark: SparkSession, folder: str) -> DataFrame:
    return contact.lost_contact_job(spark, _feed(spark, folder), run_folder(spark, "lost_contact"))


def trending_words(spark: SparkSession, folder: str) -> DataFrame:
    return trends.trending_words_job(spark, _sentences(spark, folder), run_folder(spark, "trending_words"))


def zone_proximity_monitor(spark: SparkSession, folder: str) -> DataFrame:
    return vessels.zone_proximity_monitor_job(spark, _feed(spark, folder), zone_tables(spark, folder),
                                              run_folder(spark, "zone_proximity_monitor"))


def running_word_count(spark: SparkSession, folder: str) -> DataFrame:
    _, final = text.running_word_count_job(spark, _sentences(spark, folder),
                                           run_folder(spark, "running_word_count"))
    return final.select("word", "n")


def running_word_count_updates(spark: SparkSession, folder: str) -> DataFrame:
    updates, _ = text.running_word_count_job(spark, _sentences(spark, folder),
                                             run_folder(spark, "running_word_count_updates"))
    return updates.select("batch_id", "word", "n")


def windowed_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.windowed_word_count_job(spark, _sentences(spark, folder),
                                        run_folder(spark, "windowed_word_count"))


def topic_word_count(spark: SparkSession, folder: str) -> DataFrame:
    return text.topic_word_count_job(spark, _sentences(spark, folder), run_folder(spark, "topic_word_count"))


def windowed_word_counts_late_data(spark: SparkSession, folder: str) -> DataFrame:
    return text.late_data_word_count_job(spark, _sentences(spark, folder),
                                         run_folder(spark, "windowed_word_counts_late_data"))


def topic_publisher(spark: SparkSession, folder: str) -> DataFrame:
    return text.topic_publisher_job(spark, _sentences(spark, folder), run_folder(spark, "topic_publisher"))


def streaming_carrier_mean_delays(spark: SparkSession, folder: str) -> DataFrame:
    return flights.mean_delays_job(spark, _flight_lines(spark, folder), ["carrier"],
                                   run_folder(spark, "streaming_carrier_mean_delays")).select(
        "carrier", "kind", "n", "mean_delay")


def streaming_day_carrier_mean_delays(spark: SparkSession, folder: str) -> DataFrame:
    return flights.mean_delays_job(spark, _flight_lines(spark, folder), ["day_of_week", "carrier"],
                                   run_folder(spark, "streaming_day_carrier_mean_delays")).select(
        "day_of_week", "carrier", "kind", "n", "mean_delay")


def streaming_delay_report(spark: SparkSession, folder: str) -> DataFrame:
    return flights.delay_report_job(spark, _flight_lines(spark, folder),
                                    run_folder(spark, "streaming_delay_report")).select(
        "kind", "by_carrier", "by_day")


def reading_classification(spark: SparkSession, folder: str) -> DataFrame:
    return air.reading_classification_job(spark, _readings(spark, folder), _thresholds(spark, folder),
                                          run_folder(spark, "reading_classification"))


def running_air_quality_stream(spark: SparkSession, folder: str, min_count: int = air_ops.MIN_COUNT) -> DataFrame:
    return air.running_air_quality_job(spark, _readings(spark, folder), _thresholds(spark, folder),
                                       run_folder(spark, "running_air_quality_stream"), min_count)


def pollutant_running_summary_stream(spark: SparkSession, folder: str,
                                     min_count: int = air_ops.MIN_COUNT) -> DataFrame:
    return air.pollutant_summary_job(spark, _readings(spark, folder), _thresholds(spark, folder),
                                     run_folder(spark, "pollutant_running_summary_stream"), min_count)


def air_quality_monitor(spark: SparkSession, folder: str, min_count: int = air_ops.MIN_COUNT) -> DataFrame:
    return air.air_quality_monitor_job(spark, _readings(spark, folder), _thresholds(spark, folder),
                                       run_folder(spark, "air_quality_monitor"), min_count).select(
        "line_id", "pollutant", "value", "verdict", "n", "running_mean", "running_verdict")
