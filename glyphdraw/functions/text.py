"""Code-point level text expressions.

A character is one Unicode code point: Spark strings are UTF-8, ``split`` on
the empty pattern never cuts a surrogate pair, and ``char_length`` counts code
points, so a character outside the Basic Multilingual Plane is one character
and a combining mark is its own character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def counted(text: Column) -> Column:
    """True for text that contributes characters: non-null and non-empty."""
    return text.isNotNull() & (F.char_length(text) > 0)


def split_chars(text: Column) -> Column:
    """Array of the code points of ``text``; ``[]`` for an empty string, null for null."""
    return F.when(F.char_length(text) == 0, F.array().cast("array<string>")).otherwise(F.split(text, ""))


def code_points(text: Column) -> Column:
    """Length in code points (not bytes, not UTF-16 units)."""
    return F.char_length(text)


def is_astral(ch: Column) -> Column:
    """True for a single character above U+FFFF (four UTF-8 bytes)."""
    return F.octet_length(ch) == 4


def utf8_line(text: Column) -> Column:
    """UTF-8 bytes of ``text`` followed by one newline byte."""
    return F.concat(F.encode(text, "UTF-8"), F.unhex(F.lit("0A")))
