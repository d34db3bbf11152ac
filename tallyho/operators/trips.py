"""Trip cleaning, per-taxi and per-driver aggregates, time features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.functions.parsing import is_numeric, seconds_of_day, strict_timestamp
from tallyho.operators.ranking import top_k
from tallyho.sources.trips import field, is_clean, reject_reason, split_fields, typed_trips

NIGHT_START = 1 * 3600  # 01:00:00, included
NIGHT_END = 6 * 3600    # 06:00:00, included


def clean_trips(lines: DataFrame) -> DataFrame:
    """Typed clean trips keyed by ``line_id`` (every delivered line counts)."""
    return typed_trips(lines, keep=("line_id",))


def field_validity(lines: DataFrame) -> DataFrame:
    """Per line: field count and, for each field the jobs read, whether it parses."""
    f = split_fields(F.col("value"))
    return lines.select("line_id", f.alias("_f")).select(
        "line_id",
        F.size("_f").alias("n_fields"),
        strict_timestamp(field(F.col("_f"), "pickup_datetime")).isNotNull().alias("pickup_ok"),
        is_numeric(field(F.col("_f"), "trip_time_in_secs")).alias("trip_time_ok"),
        is_numeric(field(F.col("_f"), "trip_distance")).alias("distance_ok"),
        is_numeric(field(F.col("_f"), "fare_amount")).alias("fare_ok"),
        is_numeric(field(F.col("_f"), "tolls_amount")).alias("tolls_ok"),
        is_numeric(field(F.col("_f"), "total_amount")).alias("total_ok"),
        is_clean(F.col("_f")).alias("is_valid"),
    )


def with_reject_reason(lines: DataFrame) -> DataFrame:
    return lines.withColumn("reason", reject_reason(split_fields(F.col("value"))))


def reject_report(lines: DataFrame) -> DataFrame:
    """Lines per delivery file and first broken rule ('kept' for clean lines)."""
    return with_reject_reason(lines).groupBy("file", "reason").agg(F.count(F.lit(1)).alias("lines"))


def repeated_lines(lines: DataFrame) -> DataFrame:
    """Values delivered on two or more rows, with how often and in how many files.

    The distinct-file count is planned as a first aggregation on
    (value, file), so one hot value is spread over its files before the
    final per-value step."""
    return (
        lines.groupBy("value")
        .agg(
            F.count(F.lit(1)).alias("times"),
            F.count_distinct("file").alias("files"),
            F.min("line_id").alias("first_line_id"),
            F.max("line_id").alias("last_line_id"),
        )
        .filter(F.col("times") >= 2)
    )


def rides_per_taxi(trips: DataFrame) -> DataFrame:
    return trips.groupBy("medallion").agg(F.count(F.lit(1)).alias("rides"))


def distinct_taxi_drivers(trips: DataFrame) -> DataFrame:
    return trips.select("medallion", "hack_license").distinct()


def drivers_per_taxi(trips: DataFrame) -> DataFrame:
    """Exact distinct drivers per taxi. Planned as a (medallion, driver)
    de-duplication followed by a partial count, so a taxi carrying a large
    share of all trips is split by driver before it is counted."""
    return trips.groupBy("medallion").agg(F.count_distinct("hack_license").alias("drivers"))


def approx_drivers_per_taxi(trips: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct drivers per taxi from a mergeable HLL sketch of ``2^lg_k``
    buckets (relative standard error about 1.04 / 2^(lg_k/2), 0.8% at 14).
    Small counts are held exactly as hash coupons, so they come out exact."""
    return trips.groupBy("medallion").agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("hack_license", lg_k)).alias("drivers_estimate")
    )


def driver_total_minutes(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(F.col("trip_time_in_secs").isNotNull())
        .groupBy("hack_license")
        .agg((F.sum("trip_time_in_secs") / 60.0).alias("minutes"))
    )


def driver_total_paid(trips: DataFrame) -> DataFrame:
    return (
        trips.filter(F.col("total_amount").isNotNull())
        .groupBy("hack_license")
        .agg(F.sum("total_amount").alias("paid"))
    )


def driver_earnings(trips: DataFrame) -> DataFrame:
    """Money per minute of carrying passengers, as a ratio of sums, in one
    aggregation. Drivers whose minutes sum to 0 are dropped."""
    return (
        trips.filter(F.col("trip_time_in_secs").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("hack_license")
        .agg(
            (F.sum("trip_time_in_secs") / 60.0).alias("minutes"),
            F.sum("total_amount").alias("paid"),
        )
        .filter(F.col("minutes") != 0)
        .withColumn("per_minute", F.try_divide("paid", "minutes"))
    )


def top_earning_drivers(earnings: DataFrame, k: int = 10) -> DataFrame:
    best = top_k(earnings, k, [F.desc("per_minute"), F.asc("hack_license")])
    return best.select("rank", "hack_license", "per_minute")


def top_active_taxis(drivers: DataFrame, k: int = 10) -> DataFrame:
    best = top_k(drivers, k, [F.desc("drivers"), F.asc("medallion")])
    return best.select("rank", "medallion", "drivers")


def highest_medallion_rides(rides: DataFrame, k: int = 10) -> DataFrame:
    """Rides of the taxis whose medallion strings sort last (by key, not count)."""
    best = top_k(rides, k, [F.desc("medallion")])
    return best.select("rank", "medallion", "rides")


def highest_licenses(totals: DataFrame, k: int = 10) -> DataFrame:
    """The drivers whose licence strings sort last, with their totals (by key, not amount)."""
    best = top_k(totals, k, [F.desc("hack_license")])
    return best.select("rank", *totals.columns)


def top_clean_rows(lines: DataFrame, k: int = 10) -> DataFrame:
    """The greatest clean lines comparing their raw field strings in order."""
    f = split_fields(F.col("value"))
    clean = lines.select("value", f.alias("_f")).filter(is_clean(F.col("_f")))
    best = top_k(clean, k, [F.desc("_f")])
    return best.select("rank", "value")


def in_total_range(total: Column, lo: float = 1.0, hi: float = 600.0) -> Column:
    """Strictly between ``lo`` and ``hi``: both bounds are excluded."""
    return total.isNotNull() & (total > lo) & (total < hi)


def regression_trips(trips: DataFrame, lo: float = 1.0, hi: float = 600.0) -> DataFrame:
    return trips.filter(in_total_range(F.col("total_amount"), lo, hi))


def is_night(ts: Column) -> Column:
    """1 when the time of day lies in [01:00:00, 06:00:00], else 0."""
    return seconds_of_day(ts).between(NIGHT_START, NIGHT_END).cast("int")


def trip_time_features(trips: DataFrame) -> DataFrame:
    """Pickup day, minutes, hours and night flag; a trip belongs to its pickup day."""
    t = F.col("trip_time_in_secs")
    return trips.filter(F.col("pickup_datetime").isNotNull() & t.isNotNull()).select(
        "line_id",
        "hack_license",
        F.to_date("pickup_datetime").alias("day"),
        (t / 60.0).alias("minutes"),
        (t / 3600.0).alias("hours"),
        is_night(F.col("pickup_datetime")).alias("is_night"),
    )


DAY_MEASURES = ["hours", "miles", "rides", "tolls", "night_rides", "total"]


def driver_day_rows(trips: DataFrame) -> DataFrame:
    """Regression trips that carry everything a driver-day needs."""
    return regression_trips(trips).filter(
        F.col("pickup_datetime").isNotNull()
        & F.col("trip_time_in_secs").isNotNull()
        & F.col("tolls_amount").isNotNull()
    )


def driver_day_sums(trips: DataFrame) -> DataFrame:
    """Additive per driver-day sums; hours are kept as seconds so that partial
    sums from different deliveries add up exactly as one pass would."""
    return (
        driver_day_rows(trips)
        .groupBy("hack_license", F.to_date("pickup_datetime").alias("day"))
        .agg(
            F.sum("trip_time_in_secs").alias("seconds"),
            F.sum("trip_distance").alias("miles"),
            F.count(F.lit(1)).alias("rides"),
            F.sum("tolls_amount").alias("tolls"),
            F.sum(is_night(F.col("pickup_datetime"))).cast("bigint").alias("night_rides"),
            F.sum("total_amount").alias("total"),
        )
    )


def finish_driver_days(sums: DataFrame) -> DataFrame:
    return sums.select(
        "hack_license",
        "day",
        (F.col("seconds") / 3600.0).alias("hours"),
        "miles",
        "rides",
        "tolls",
        "night_rides",
        "total",
    )


def driver_day_features(trips: DataFrame) -> DataFrame:
    """Six daily measures per (driver, pickup day) over the regression trips."""
    return finish_driver_days(driver_day_sums(trips))
