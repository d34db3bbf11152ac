"""Trip jobs: cleaning, taxi and driver rankings, validity and delivery reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import overlaps, shifts
from tallyho.operators import trips as T
from tallyho.session import output_dir
from tallyho.sources.sinks import materialize, write_text_pairs
from tallyho.sources.tables import Tables, read_path, read_table
from tallyho.sources.trips import is_clean, split_fields, typed_field, typed_trips

TRIPS = "trip_lines"


def _trips(spark: SparkSession, tables: Tables) -> DataFrame:
    return T.clean_trips(read_table(spark, tables, TRIPS))


def clean_trips(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Keep the well-formed trip lines and write them as a typed Parquet table."""
    path = output_dir(spark, "clean_trips", out) + "/trips"
    return materialize(spark, _trips(spark, tables), path)


def clean_trips_from_path(spark: SparkSession, source: str, out: str) -> DataFrame:
    """``clean_trips`` over one input path (Parquet lines, or text / bzip2 files)."""
    return materialize(spark, T.clean_trips(read_path(spark, source)), out.rstrip("/") + "/trips")


def trip_field_validity(spark: SparkSession, tables: Tables) -> DataFrame:
    return T.field_validity(read_table(spark, tables, TRIPS))


def trip_reject_report(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Lines kept and rejected per delivery file by first broken rule; the
    rejected lines and their reason go to ``<out>/quarantine``."""
    folder = output_dir(spark, "trip_reject_report", out)
    lines = read_table(spark, tables, TRIPS)
    rejected = T.with_reject_reason(lines).filter(F.col("reason") != "kept")
    rejected.select("line_id", "file", "value", "reason").write.mode("overwrite").parquet(folder + "/quarantine")
    return T.reject_report(lines)


def repeated_trip_lines(spark: SparkSession, tables: Tables) -> DataFrame:
    return T.repeated_lines(read_table(spark, tables, TRIPS))


def rides_per_taxi(spark: SparkSession, tables: Tables) -> DataFrame:
    return T.rides_per_taxi(_trips(spark, tables))


def distinct_taxi_drivers(spark: SparkSession, tables: Tables) -> DataFrame:
    return T.distinct_taxi_drivers(_trips(spark, tables))


def drivers_per_taxi(spark: SparkSession, tables: Tables) -> DataFrame:
    return T.drivers_per_taxi(_trips(spark, tables))


def approx_drivers_per_taxi(spark: SparkSession, tables: Tables) -> DataFrame:
    return T.approx_drivers_per_taxi(_trips(spark, tables))


def driver_total_minutes(spark: SparkSession, tables: Tables) -> DataFrame:
    return T.driver_total_minutes(_trips(spark, tables))


def driver_total_paid(spark: SparkSession, tables: Tables) -> DataFrame:
    return T.driver_total_paid(_trips(spark, tables))


def driver_earnings_per_minute(spark: SparkSession, tables: Tables) -> DataFrame:
    return T.driver_earnings(_trips(spark, tables))


def top_earning_drivers(spark: SparkSession, tables: Tables, out: str | None = None, k: int = 10) -> DataFrame:
    """Drivers by money per minute: the full table is saved as ``('key', value)``
    text lines in ``<out>/per_minute``; the top ``k`` are returned."""
    folder = output_dir(spark, "top_earning_drivers", out)
    earnings = materialize(spark, T.driver_earnings(_trips(spark, tables)), folder + "/earnings")
    write_text_pairs(earnings, "hack_license", "per_minute", folder + "/per_minute")
    return T.top_earning_drivers(earnings, k)


def top_active_taxis(spark: SparkSession, tables: Tables, out: str | None = None, k: int = 10) -> DataFrame:
    """Taxis by distinct drivers: the full count table is saved as text lines
    in ``<out>/drivers``; the top ``k`` are returned."""
    folder = output_dir(spark, "top_active_taxis", out)
    drivers = materialize(spark, T.drivers_per_taxi(_trips(spark, tables)), folder + "/drivers_table")
    write_text_pairs(drivers, "medallion", "drivers", folder + "/drivers")
    return T.top_active_taxis(drivers, k)


def highest_medallion_rides(spark: SparkSession, tables: Tables, k: int = 10) -> DataFrame:
    return T.highest_medallion_rides(T.rides_per_taxi(_trips(spark, tables)), k)


def highest_license_minutes(spark: SparkSession, tables: Tables, k: int = 10) -> DataFrame:
    return T.highest_licenses(T.driver_total_minutes(_trips(spark, tables)), k)


def highest_license_paid(spark: SparkSession, tables: Tables, k: int = 10) -> DataFrame:
    return T.highest_licenses(T.driver_total_paid(_trips(spark, tables)), k)


def top_clean_rows(spark: SparkSession, tables: Tables, k: int = 10) -> DataFrame:
    return T.top_clean_rows(read_table(spark, tables, TRIPS), k)


def regression_trips(spark: SparkSession, tables: Tables) -> DataFrame:
    return T.regression_trips(_trips(spark, tables)).select(
        "line_id", "trip_distance", "fare_amount", "total_amount"
    )


def trip_time_features(spark: SparkSession, tables: Tables) -> DataFrame:
    return T.trip_time_features(_trips(spark, tables))


def driver_day_features(spark: SparkSession, tables: Tables) -> DataFrame:
    return T.driver_day_features(_trips(spark, tables))



def driver_shifts(spark: SparkSession, tables: Tables) -> DataFrame:
    """Every driver's work shifts (a break of over 8 hours ends one), with earnings per hour on shift."""
    return shifts.driver_shifts(_trips(spark, tables))


def overlapping_trips(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Trips that cannot all be true: their taxi or their driver was on another one at the same time.

    A line delivered again is the same trip, known by its first ``line_id``."""
    folder = output_dir(spark, "overlapping_trips", out)
    trips = typed_trips(read_table(spark, tables, TRIPS), keep=("line_id", "value")).filter("dropoff_datetime > pickup_datetime")
    once = trips.groupBy("value", "medallion", "hack_license", "pickup_datetime", "dropoff_datetime").agg(F.min("line_id").alias("line_id"))
    named = once.select("line_id", "medallion", "hack_license", F.col("pickup_datetime").alias("start"), F.col("dropoff_datetime").alias("end"))
    owners = {"taxi_overlaps": "medallion", "driver_overlaps": "hack_license"}
    return overlaps.overlapping_trips(materialize(spark, named, folder + "/trips"), owners)


def pickup_hot_spots(spark: SparkSession, tables: Tables) -> DataFrame:
    """Where to wait for passengers: the five busiest map cells of every hour of the week."""
    return shifts.pickup_hot_spots(read_table(spark, tables, TRIPS))


def next_passenger_wait(spark: SparkSession, tables: Tables) -> DataFrame:
    """After which drop-off cells and hours the next passenger comes soonest and pays best for the time."""
    fields = F.col("f")
    lines = read_table(spark, tables, TRIPS).withColumn("f", split_fields(F.col("value"))).filter(is_clean(fields))
    first = lines.groupBy("value").agg(F.min("line_id").alias("line_id")).withColumn("f", split_fields(F.col("value")))
    trips = first.select(
        "line_id", typed_field(fields, "hack_license").alias("hack_license"),
        typed_field(fields, "pickup_datetime").alias("pickup"), typed_field(fields, "dropoff_datetime").alias("dropoff"),
        typed_field(fields, "total_amount").alias("total"),
        shifts.coordinate("dropoff_longitude").alias("lon"), shifts.coordinate("dropoff_latitude").alias("lat"),
    )
    return shifts.next_passenger_wait(trips.filter("dropoff > pickup AND total IS NOT NULL"))


LINE_TABLES = ["trip_lines", "page_lines", "category_lines", "train_lines", "test_lines"]


def input_line_counts(spark: SparkSession, tables: Tables, names: list[str] | None = None) -> DataFrame:
    """Raw line count of every input table, empty and junk lines included."""
    counts = None
    for name in names or LINE_TABLES:
        one = read_table(spark, tables, name).agg(F.count(F.lit(1)).alias("lines"))
        one = one.select(F.lit(name).alias("table_name"), "lines")
        counts = one if counts is None else counts.unionByName(one)
    return counts
