"""Vessel messages (JSON text from a topic): parse once, select by type, box alerts.

Messages are parsed into typed columns in one pass. Numbers may arrive quoted or not; both
mean the same. Where the text of a number is reported (speed, time) it is the text as
sent, without quotes. Records that cannot be used get ``malformed`` and an ``error``
reason so callers can write them to a quarantine table instead of failing the job.

Copies of a record (same ``msg_id``, identical row) are removed after the row-wise
filters, so only the selected rows are shuffled for de-duplication.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.once import with_columns_once
from quayside.functions.text import decimal_text, epoch_time, finite_double

#: Keys read from a vessel message; all as text, typed afterwards.
MESSAGE_FIELDS = "_ais_type string, mmsi string, x string, y string, sog string, tagblock_timestamp string"
#: Plain JSON only; the reader would otherwise also take single quotes and a bare ``NaN``.
STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
NO_VALUE, NOT_AN_OBJECT, NO_MMSI, NO_POSITION = "no value", "not a JSON object", "no mmsi", "no position"
MMSI_RANGE = (100_000_000, 999_999_999)
#: Default surveillance box (latitude and longitude bounds, degrees).
BOX = (0.0, 100.0, 0.0, 100.0)
INTRUSION_TEMPLATE = "Boat {mmsi} entered the zone with position {lat}, {lon} at time {time} with speed over ground {sog}"


def with_json_object(df: DataFrame, value: Column, fields: str, name: str) -> DataFrame:
    """Add ``fields`` of a text that is one whole JSON object as a struct, else null.

    The JSON reader stops after the first value and ignores what follows. In square brackets
    a second value or other text makes the parse fail or the array longer. Only a text with a
    closing bracket of its own could end the array early; a parse in braces, where such a
    bracket is an error, tells those apart.
    """
    listed = F.from_json(F.concat(F.lit("["), value, F.lit("]")), f"array<struct<{fields}>>", STRICT_JSON)
    in_braces = F.from_json(F.concat(F.lit('{"v":'), value, F.lit("}")), "v map<string,string>", STRICT_JSON)
    whole = ~F.contains(value, F.lit("]")) | in_braces["v"].isNotNull()
    return with_columns_once(with_columns_once(df, {name: listed}), {
        name: F.when((F.size(name) == 1) & whole, F.get(name, F.lit(0)))}, keep=df.columns)


def _number_text(value: Column, key: str, parsed: Column) -> Column:
    """Text of ``key`` as sent, without quotes.

    The JSON reader rewrites unquoted fractions (``10.00`` becomes ``10.0``). The text is then
    looked up among all numbers under ``key``, also those of inner objects, by its value.
    """
    sent = F.regexp_extract_all(value, F.lit(rf'"{key}"\s*:\s*"?(-?[0-9][0-9.eE+-]*)'), F.lit(1))
    same = F.get(F.filter(sent, lambda text: text.try_cast("double") == parsed.try_cast("double")), 0)
    rewritten = F.contains(parsed, F.lit(".")) & ~F.coalesce(F.array_contains(sent, parsed), F.lit(False))
    return F.when(rewritten, F.coalesce(same, parsed)).otherwise(parsed)


def parse_vessel_json(feed: DataFrame, value_col: str = "value") -> DataFrame:
    """Typed columns for every record; ``malformed``/``error`` flag what cannot be used.

    Output adds ``mmsi, ais_type, lat, lon, sog, ts, sog_text, time_text, is_object,
    malformed, error`` to the input columns. ``lat``/``lon`` come from ``x``/``y`` (``x`` is
    latitude). Not-available codes (91, 181, 102.3) stay as values. Only the message's own keys
    count, never those of objects inside it.
    """
    v = F.col(value_col)
    parsed = with_json_object(feed, v, MESSAGE_FIELDS, "_j")
    texts = with_columns_once(parsed, {
        "_is_object": F.col("_j").isNotNull(), "_type": F.col("_j._ais_type"),
        "_mmsi": _number_text(v, "mmsi", F.col("_j.mmsi")),
        "_lat": finite_double(F.col("_j.x")), "_lon": finite_double(F.col("_j.y")),
        "_sog_text": _number_text(v, "sog", F.col("_j.sog")),
        "_time_text": _number_text(v, "tagblock_timestamp", F.col("_j.tagblock_timestamp"))}, keep=feed.columns)
    error = (F.when(F.coalesce(v, F.lit("")) == "", F.lit(NO_VALUE))
             .when(~F.col("_is_object"), F.lit(NOT_AN_OBJECT))
             .when(F.col("_mmsi").isNull(), F.lit(NO_MMSI))
             .when((F.col("_type") == "dynamic") & (F.col("_lat").isNull() | F.col("_lon").isNull()), F.lit(NO_POSITION)))
    ok = error.isNull()
    return texts.select(
        *feed.columns,
        F.when(ok, F.col("_mmsi")).alias("mmsi"),
        F.when(ok, F.col("_type")).alias("ais_type"),
        F.when(ok, F.col("_lat")).alias("lat"),
        F.when(ok, F.col("_lon")).alias("lon"),
        F.when(ok, finite_double(F.col("_sog_text"))).alias("sog"),
        F.when(ok, epoch_time(F.col("_time_text"))).alias("ts"),
        F.when(ok, F.coalesce(F.col("_sog_text"), F.lit(""))).alias("sog_text"),
        F.when(ok, F.coalesce(F.col("_time_text"), F.lit(""))).alias("time_text"),
        F.col("_is_object").alias("is_object"),
        (~ok).alias("malformed"),
        error.alias("error"),
        F.when(F.col("_is_object"), F.col("_type")).alias("_type_of_object"))


def of_type(parsed: DataFrame, ais_type: str) -> DataFrame:
    """Records that are JSON objects whose ``_ais_type`` is exactly ``ais_type``."""
    return parsed.filter(F.col("_type_of_object") == ais_type)


def positions(parsed: DataFrame) -> DataFrame:
    """Usable dynamic reports: type exactly ``dynamic``, an ``mmsi`` and numeric x and y."""
    return parsed.filter(~F.col("malformed") & (F.col("ais_type") == "dynamic"))


def valid_positions(parsed: DataFrame) -> DataFrame:
    """Dynamic reports with a real position (latitude within 90, longitude within 180)."""
    return positions(parsed).filter((F.abs("lat") <= 90) & (F.abs("lon") <= 180))


def box_intrusions(positions_df: DataFrame, lat_min: float = BOX[0], lat_max: float = BOX[1],
                   lon_min: float = BOX[2], lon_max: float = BOX[3]) -> DataFrame:
    """Every report inside the box, edges included, compared in 32-bit floats.

    Values and bounds are both rounded to ``float`` first (100.000001 is inside a box
    ending at 100). Adds ``lat_f`` and ``lon_f``, the float coordinates.
    """
    lat_f = F.col("lat").cast("float")
    lon_f = F.col("lon").cast("float")

    def bound(x):
        return F.lit(float(x)).cast("float")

    return (positions_df.withColumn("lat_f", lat_f).withColumn("lon_f", lon_f)
            .filter(F.col("lat_f").between(bound(lat_min), bound(lat_max))
                    & F.col("lon_f").between(bound(lon_min), bound(lon_max))))


def intrusion_message(mmsi: Column, lat_f: Column, lon_f: Column, time_text: Column,
                      sog_text: Column) -> Column:
    """``Boat {mmsi} entered the zone ...``; floats print as their shortest read-back text."""
    return F.concat(F.lit("Boat "), F.coalesce(mmsi, F.lit("")),
                    F.lit(" entered the zone with position "), F.coalesce(decimal_text(lat_f), F.lit("")),
                    F.lit(", "), F.coalesce(decimal_text(lon_f), F.lit("")),
                    F.lit(" at time "), F.coalesce(time_text, F.lit("")),
                    F.lit(" with speed over ground "), F.coalesce(sog_text, F.lit("")))


def intrusion_messages(alerts: DataFrame) -> DataFrame:
    """Add the fixed alert sentence as ``message``."""
    return alerts.withColumn("message", intrusion_message(
        F.col("mmsi"), F.col("lat_f"), F.col("lon_f"), F.col("time_text"), F.col("sog_text")))


def distinct_messages(df: DataFrame, key: str = "msg_id") -> DataFrame:
    """Drop copies of a record (batch); streams de-duplicate at the source instead."""
    if df.isStreaming:
        return df
    return df.dropDuplicates([key])
