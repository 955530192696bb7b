"""Column expressions that turn raw trade text into typed values.

Every function here returns a plain Spark ``Column`` built from built-in
functions, so parsing stays inside whole-stage code generation and never
leaves the JVM. Invalid input gives ``null`` instead of an error, which lets
the loaders attach a reject reason rather than fail the job (Spark runs with
ANSI mode on, where a bad ``cast`` throws).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day-first date of the trade files: day/month/year with one- or two-digit
# day and month, or year/month/day when the first part has four digits.
DAY_FIRST_DATE = r"^(\d{1,2})/(\d{1,2})/(\d{4})\z"
YEAR_FIRST_DATE = r"^(\d{4})/(\d{1,2})/(\d{1,2})\z"
# Time of the trade files: hours:minutes:seconds, one or two digits each.
LOOSE_TIME = r"^(\d{1,2}):(\d{1,2}):(\d{1,2})\z"
# Timestamp of stream payloads: yyyy-MM-dd or yyyy/MM/dd, a space,
# HH:mm:ss with an optional fraction of a second.
ISO_TIMESTAMP = r"^(\d{4})([-/])(\d{2})\2(\d{2}) (\d{2}):(\d{2}):(\d{2})(\.\d+)?\z"
# Timestamp of the staged table: as above, but a 'T' may separate date and time.
ISO_TIMESTAMP_T = r"^(\d{4})([-/])(\d{2})\2(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(\.\d+)?\z"
# A plain decimal number: optional sign, digits with an optional point.
DECIMAL_TEXT = r"^[+-]?(\d+\.?\d*|\.\d+)\z"
# A whole number: optional sign and digits.
INTEGER_TEXT = r"^[+-]?\d+\z"
# An escape inside a JSON string, and what must not be left once all escapes are gone. Two searches without a
# repeated group need no stack, however long the string.
JSON_ESCAPE = r'\\(?:["\\/bfnrt]|u[0-9a-fA-F]{4})'
JSON_STRAY = r'["\\\x00-\x1f]'
# White space trimmed from staged timestamps.
EDGE_SPACE = r"^[ \t\n\r\f\x0B]+|[ \t\n\r\f\x0B]+$"

_INF = float("inf")


def strip_one_cr(text: Column) -> Column:
    """Drop a single trailing carriage return, as left by CRLF files."""
    return F.when(text.endswith("\r"), F.regexp_replace(text, r"\r\z", "")).otherwise(text)


def split_fields(text: Column) -> Column:
    """Split comma-separated text, keeping empty trailing fields."""
    return F.split(text, ",", -1)


def field(fields: Column, i: int) -> Column:
    """Zero-based field of a split line, null when out of range."""
    return F.get(fields, i)


def _utc_time(date: Column, time: Column) -> Column:
    """UTC timestamp of a ``year-month-day`` date and a time, null if there is no such time.

    One cast of the whole text costs a quarter of what cutting it into numbers and putting these together does.
    """
    return F.concat(date, F.lit(" "), time, F.lit("Z")).try_cast("timestamp")


def day_first_timestamp(date_text: Column, time_text: Column) -> Column:
    """UTC timestamp from a day-first date and a loose time, null if not a real time.

    Accepts ``d/M/yyyy`` (one or two digits for day and month) or
    ``yyyy/M/d`` and ``H:m:s``. Impossible dates such as 30 February or a
    sixtieth second give null rather than rolling over.
    """
    d = F.split(date_text, "/", -1)
    day_first = F.concat_ws("-", F.get(d, 2), F.get(d, 1), F.get(d, 0))
    date = F.when(date_text.rlike(DAY_FIRST_DATE), day_first).when(date_text.rlike(YEAR_FIRST_DATE), F.translate(date_text, "/", "-"))
    return F.when(time_text.rlike(LOOSE_TIME), _utc_time(date, time_text))


def iso_timestamp(text: Column, allow_t: bool = False) -> Column:
    """UTC timestamp from ``yyyy-MM-dd HH:mm:ss[.f]`` or the same with slashes.

    With ``allow_t`` a ``T`` may stand between date and time. Fractions keep
    microsecond precision (further digits are cut). Null if not a real time.
    """
    pattern = ISO_TIMESTAMP_T if allow_t else ISO_TIMESTAMP
    date = F.translate(F.substring(text, 1, 10), "/", "-")
    return F.when(text.rlike(pattern), _utc_time(date, F.substring(text, 12, 15)))


def finite_decimal(text: Column) -> Column:
    """Double value of plain decimal text; null for anything else or non-finite."""
    value = text.try_cast("double")
    return F.when(text.rlike(DECIMAL_TEXT) & (F.abs(value) < F.lit(_INF)), value)


def int_value(text: Column) -> Column:
    """INT value of whole-number text in INT range; null otherwise."""
    return F.when(text.rlike(INTEGER_TEXT), text.try_cast("int"))


def utf8_text(data: Column) -> Column:
    """Binary payload as text, null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))


def is_quoted(text: Column) -> Column:
    """True for text of two or more characters between double quotes."""
    return (F.length(text) >= 2) & text.startswith('"') & text.endswith('"')


def json_string_value(text: Column) -> Column:
    """Content of a complete JSON string literal, null if the literal is malformed."""
    inside = F.substr(text, F.lit(2), F.length(text) - 2)
    return F.when(
        is_quoted(text) & ~F.regexp_replace(inside, JSON_ESCAPE, "").rlike(JSON_STRAY),
        F.try_variant_get(F.try_parse_json(text), "$", "string"),
    )


def trim_space(text: Column) -> Column:
    """Text without white space at either end."""
    return F.regexp_replace(text, EDGE_SPACE, "")
