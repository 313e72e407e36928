"""Text column expressions: splitting, integer fields, number text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

INTEGER_PATTERN = r"^[+-]?[0-9]+$"
#: Decimal numbers. A cast alone also takes Java forms such as ``5.5d`` and ``0x1p3``.
NUMBER_PATTERN = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: First second of the year 10000, the end of Spark's timestamps.
END_OF_TIME = 253_402_300_800


def field(parts: Column, i: int) -> Column:
    """0-based field ``i`` of a split array, null when the array is shorter."""
    return F.get(parts, i)


def strict_int(text: Column) -> Column:
    """The text as an ``int`` when it is a plain integer (``NA``, empty, ``1.5`` give null)."""
    return F.when(text.rlike(INTEGER_PATTERN), text.try_cast("int"))


def finite_double(text: Column) -> Column:
    """The text as a ``double`` when it is a finite number, else null (empty, ``NaN``, words)."""
    text = F.trim(text)
    value = F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))
    return F.when(F.abs(value) < float("inf"), value)


def epoch_time(text: Column) -> Column:
    """Text of epoch seconds as a timestamp; null when it isn't a number or out of range."""
    seconds = finite_double(text)
    return F.when(F.abs(seconds) < END_OF_TIME, F.timestamp_seconds(seconds))


def decimal_text(number: Column) -> Column:
    """Plain decimal text with at least one fractional digit: ``0.0``, ``100.0``, ``0.0005``.

    The digits are those of the value's shortest read-back text (Java's ``toString``);
    only the exponent form is unfolded, so ``1.0E-4`` prints as ``0.0001``.
    """
    as_text = number.cast("string")
    sign, whole, fraction, power = (F.regexp_extract(as_text, r"^(-?)([0-9])\.([0-9]+)E(-?[0-9]+)$", i) for i in range(1, 5))
    power = power.try_cast("int")
    digits = F.concat(whole, F.when(fraction == "0", "").otherwise(fraction))
    small = F.concat(F.lit("0."), F.repeat(F.lit("0"), -power - 1), digits)
    padded = F.rpad(digits, F.greatest(power + 1, F.length(digits)), F.lit("0"))
    rest = F.substring(padded, power + 2, F.length(padded))
    large = F.concat(F.substring(padded, F.lit(1), power + 1), F.lit("."), F.when(rest == "", "0").otherwise(rest))
    return F.when(as_text.contains("E"), F.concat(sign, F.when(power < 0, small).otherwise(large))).otherwise(as_text)
