"""Trip report lines: headerless, unquoted, comma-separated, 17 fields."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.parsing import is_numeric, numeric_value, strict_timestamp

# The 17 fields of a trip report line, in order, with how each is typed.
TRIP_FIELDS = [
    ("medallion", "string"),
    ("hack_license", "string"),
    ("pickup_datetime", "timestamp"),
    ("dropoff_datetime", "timestamp"),
    ("trip_time_in_secs", "number"),
    ("trip_distance", "number"),
    ("pickup_longitude", "number"),
    ("pickup_latitude", "number"),
    ("dropoff_longitude", "number"),
    ("dropoff_latitude", "number"),
    ("payment_type", "string"),
    ("fare_amount", "number"),
    ("surcharge", "number"),
    ("mta_tax", "number"),
    ("tip_amount", "number"),
    ("tolls_amount", "number"),
    ("total_amount", "number"),
]
FIELD_COUNT = len(TRIP_FIELDS)
FIELD_INDEX = {name: i for i, (name, _) in enumerate(TRIP_FIELDS)}


def split_fields(value: Column) -> Column:
    """Split on every comma, keeping empty fields (no quoting rules)."""
    return F.split(value, ",", -1)


def field(fields: Column, name: str) -> Column:
    """Raw string of a named field; null when the line is too short."""
    return F.get(fields, FIELD_INDEX[name])


def typed_field(fields: Column, name: str) -> Column:
    kind = TRIP_FIELDS[FIELD_INDEX[name]][1]
    raw = field(fields, name)
    if kind == "number":
        return numeric_value(raw)
    if kind == "timestamp":
        return strict_timestamp(raw)
    return raw


def is_clean(fields: Column) -> Column:
    """Exactly 17 fields, numeric distance and fare, and distance not 0.
    Zero fares and negative distances are kept."""
    distance = field(fields, "trip_distance")
    return (
        (F.size(fields) == FIELD_COUNT)
        & is_numeric(distance)
        & is_numeric(field(fields, "fare_amount"))
        & F.coalesce(numeric_value(distance) != 0, F.lit(False))
    )


def reject_reason(fields: Column) -> Column:
    """The first cleaning rule a line breaks, or 'kept'."""
    distance = field(fields, "trip_distance")
    return (
        F.when(F.size(fields) != FIELD_COUNT, F.lit("field_count"))
        .when(~is_numeric(distance), F.lit("distance_not_numeric"))
        .when(~is_numeric(field(fields, "fare_amount")), F.lit("fare_not_numeric"))
        .when(numeric_value(distance) == 0, F.lit("zero_distance"))
        .otherwise(F.lit("kept"))
    )


def typed_trips(lines: DataFrame, keep: tuple[str, ...] = ("line_id",)) -> DataFrame:
    """Clean trip lines as a typed table: ``keep`` columns, then the 17 fields.

    Catalyst prunes the fields a caller does not use, so a job that reads two
    fields only parses two fields. Each line is exploded into its one list of
    fields: otherwise Spark moves the filter below the split and splits the line
    again for every field that the filter looks at.
    """
    fields = split_fields(F.col("value"))
    return (
        lines.select(*keep, F.explode(F.array(fields)).alias("_f"))
        .filter(is_clean(F.col("_f")))
        .select(*keep, *[typed_field(F.col("_f"), name).alias(name) for name, _ in TRIP_FIELDS])
    )
