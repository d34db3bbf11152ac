"""Strict parsing of raw text fields into numbers and timestamps."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A decimal number with optional sign and exponent; no hex, no suffixes,
# no digit separators.
NUMBER_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)([eE][+-]?\d+)?\z"
# The only accepted timestamp layout: yyyy-MM-dd HH:mm:ss.
TIMESTAMP_PATTERN = r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}\z"


def is_numeric(field: Column) -> Column:
    """True when the field, without surrounding spaces, is a decimal number.
    False (never null) for null or missing fields."""
    return F.coalesce(F.trim(field).rlike(NUMBER_PATTERN), F.lit(False))


def numeric_value(field: Column) -> Column:
    """The field's number as a double, or null when it is not numeric."""
    return F.when(is_numeric(field), F.trim(field).try_cast("double"))


def strict_timestamp(field: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; null for any other layout
    and for impossible dates or times."""
    return F.when(field.rlike(TIMESTAMP_PATTERN), field.try_cast("timestamp_ntz"))


def seconds_of_day(ts: Column) -> Column:
    return F.hour(ts) * 3600 + F.minute(ts) * 60 + F.second(ts)
