"""Lenient parsing of landed text into typed values."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Characters of a plain decimal number: digits, signs, the point and the exponent mark.
_NUMBER_CHARACTERS = "0123456789+-.eE"


# White space removed around text values: space, tab, newline, carriage return,
# form feed and vertical tab.
_WHITE_SPACE = " \t\n\r\f\u000b"


def strip_space(col: Column) -> Column:
    """Remove leading and trailing white space (tabs and newlines included)."""
    return F.btrim(col, F.lit(_WHITE_SPACE))


def parse_number(col: Column) -> Column:
    """Text to double; anything that is not a finite decimal number is NULL.

    ``' 42'`` gives 42.0; ``N/A``, ``NaN``, ``inf``, ``4x7``, ``1d``, ``0x1p3`` and
    empty text give NULL. Text made only of digits, signs, points and exponent
    marks that the cast accepts is exactly a plain decimal number; such a
    number can overflow to infinity but never yields NaN, and overflow is NULL.
    """
    text = strip_space(col)
    plain = F.translate(text, _NUMBER_CHARACTERS, "") == F.lit("")
    value = F.when(plain, text).try_cast("double")
    return F.when(F.abs(value) <= F.lit(1.7976931348623157e308), value)


def nan_to_null(col: Column) -> Column:
    """Replace NaN by NULL."""
    return F.when(~F.isnan(col), col)


def file_day(path: Column) -> Column:
    """The ``YYYYMMDD`` directory holding a landed file, as a date; NULL if absent."""
    digits = F.regexp_extract(path, r"(?:^|/)([0-9]{8})/[^/]*$", 1)
    return F.try_to_date(digits, "yyyyMMdd")


def fire_date_text(col: Column) -> Column:
    """Perimeter date text: ``yyyyMMddHHmmss``, else ``yyyyMMdd``, else ``yyyy-MM-dd``.

    Each value is parsed on its own; text matching none (``00000000``) is NULL.
    """
    return F.coalesce(
        F.to_date(F.try_to_timestamp(col, F.lit("yyyyMMddHHmmss"))),
        F.try_to_date(col, "yyyyMMdd"),
        F.try_to_date(col, "yyyy-MM-dd"),
    )


# Epoch-millisecond bounds of a nanosecond timestamp, beyond which a value is invalid.
_MAX_EPOCH_MS = 9_223_372_036_854


def epoch_ms_to_date(ms: Column) -> Column:
    """UTC calendar date of milliseconds since 1970-01-01; NULL, 0 and out-of-range give NULL."""
    valid = ms.isNotNull() & (ms != 0) & ms.between(-_MAX_EPOCH_MS, _MAX_EPOCH_MS)
    return F.when(valid, F.date_from_unix_date(F.floor(ms / F.lit(86_400_000)).cast("int")))


def utc_date(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def utc_time(ts: Column) -> Column:
    """UTC wall-clock time of a timestamp, whatever the session time zone."""
    seconds = (F.unix_micros(ts) / F.lit(1_000_000)).cast("decimal(18,6)")
    zero = F.lit(0)
    return F.lit("1970-01-01").cast("timestamp_ntz") + F.make_dt_interval(zero, zero, zero, seconds)


def iso_date(col: Column) -> Column:
    """``yyyy-MM-dd`` text, surrounding white space removed; NULL if it does not parse."""
    return F.try_to_date(strip_space(col), "yyyy-MM-dd")


def is_one_json_value(text: Column) -> Column:
    """Whether ``text`` is exactly one valid JSON value, white space around it aside.

    Spark's JSON functions ignore what follows a complete value. Put into an array, a
    text that ends too early or goes on too long changes that array's length or breaks it.
    """
    alone = F.json_array_length(F.concat(F.lit("["), text, F.lit("]"))) == 1
    followed = F.json_array_length(F.concat(F.lit("["), text, F.lit(",0]"))) == 2
    return F.coalesce(alone & followed & F.try_parse_json(text).isNotNull(), F.lit(False))
