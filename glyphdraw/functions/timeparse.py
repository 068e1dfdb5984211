"""Strict parsing of request times written ``dd/MM/yyyy HH:mm:ss``."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

REQUEST_FORMAT = "dd/MM/yyyy HH:mm:ss"
RESPONSE_FORMAT = "yyyy-MM-dd HH:mm:ss"
# The exact shape: two-digit day, month, hour, minute and second, four-digit
# year, single separators, nothing before or after.
REQUEST_SHAPE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4} [0-9]{2}:[0-9]{2}:[0-9]{2}$"


def parse_request_time(text: Column) -> Column:
    """UTC timestamp of an exact ``dd/MM/yyyy HH:mm:ss`` text naming a real time, else null.

    The shape check rejects unpadded fields, padding and trailing junk that a
    lenient parser would accept; ``try_to_timestamp`` then rejects impossible
    dates (31/04, 29/02 outside leap years) and hour 24.
    """
    return F.when(text.rlike(REQUEST_SHAPE), F.try_to_timestamp(text, F.lit(REQUEST_FORMAT)))


def response_key(ts: Column) -> Column:
    """Render a timestamp as ``yyyy-MM-dd HH:mm:ss`` in the session zone (UTC)."""
    return F.date_format(ts, RESPONSE_FORMAT)


def utf8_or_null(data: Column) -> Column:
    """Decode bytes as UTF-8; null for null or invalid UTF-8."""
    return F.try_validate_utf8(data.cast("string"))
