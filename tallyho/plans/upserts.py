"""Incremental trip tables maintained as delivery files arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import trips as T
from tallyho.operators import upsert as U
from tallyho.session import output_dir
from tallyho.sources.tables import Tables, read_table

TRIP_KEY = ["medallion", "hack_license", "pickup_datetime"]
TRIP_VALUES = ["trip_distance", "fare_amount", "trip_time_in_secs", "tolls_amount", "total_amount"]
DAY_KEY = ["hack_license", "day"]
DAY_SUMS = ["seconds", "miles", "rides", "tolls", "night_rides", "total"]


def _clean_rows(lines: DataFrame) -> DataFrame:
    trips = T.clean_trips(lines).filter(F.col("pickup_datetime").isNotNull())
    return trips.select(*TRIP_KEY, "line_id", *TRIP_VALUES, F.to_date("pickup_datetime").alias("day"))


def upsert_clean_trips(spark: SparkSession, tables: Tables, out: str | None = None, batches: int = 4) -> DataFrame:
    """Clean trips keyed by (medallion, hack_license, pickup_datetime): files
    are merged in delivery order in ``batches`` merges, and a re-sent line
    (larger line_id) replaces the trip it repeats. The table lives in
    ``<out>/table``; running again resumes after the last merged file."""
    lines = read_table(spark, tables, "trip_lines")
    table = U.MonthlyTable(spark, output_dir(spark, "upsert_clean_trips", out) + "/table")
    files = U.delivery_files(lines)
    merged = U.merge_deliveries(table, lines, U.split_batches(files, batches), _clean_rows,
                                U.keep_latest(TRIP_KEY, "line_id"))
    return merged.select(*TRIP_KEY, "line_id", *TRIP_VALUES)


def upsert_driver_day_features(spark: SparkSession, tables: Tables, out: str | None = None,
                               batches: int = 4) -> DataFrame:
    """Driver-day sums kept current as files arrive: each merge sums the new
    files' partial driver-day totals into the days they touch (late trips
    included) and leaves months without new trips as they are."""
    lines = read_table(spark, tables, "trip_lines")
    table = U.MonthlyTable(spark, output_dir(spark, "upsert_driver_day_features", out) + "/table")
    files = U.delivery_files(lines)
    merged = U.merge_deliveries(
        table, lines, U.split_batches(files, batches),
        lambda part: T.driver_day_sums(T.clean_trips(part)),
        U.add_sums(DAY_KEY, DAY_SUMS),
    )
    return T.finish_driver_days(merged)
