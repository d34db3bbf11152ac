"""Work shifts of drivers, and where passengers wait."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.functions.parsing import is_numeric, seconds_of_day, strict_timestamp
from tallyho.operators.ranking import top_k_per_group
from tallyho.sources.trips import field, is_clean, split_fields

BREAK_HOURS = 8
MEASURES = ["trips", "seconds", "paid"]
COORDINATE = "decimal(38,30)"


def seconds_since_1970(ts: Column) -> Column:
    """Seconds of a timestamp without time zone, as written."""
    return F.unix_date(F.to_date(ts)).cast("bigint") * 86400 + seconds_of_day(ts)


def join_close(spans: DataFrame, keys: list[str], hours: int) -> DataFrame:
    """Joins spans (``start``, ``end`` and the MEASURES) of equal ``keys`` unless
    over ``hours`` lie between a start and the latest end before it."""
    in_order = Window.partitionBy(*keys).orderBy("start", "end")
    earlier = in_order.rowsBetween(Window.unboundedPreceding, -1)
    limit = F.max("end").over(earlier) + F.make_dt_interval(hours=F.lit(hours))
    opens = F.coalesce((F.col("start") > limit).cast("int"), F.lit(1))
    numbered = spans.withColumn("opens", opens).withColumn("nth", F.sum("opens").over(in_order))
    return numbered.groupBy(*keys, "nth").agg(
        F.min("start").alias("start"), F.max("end").alias("end"), *(F.sum(m).alias(m) for m in MEASURES)
    )


def timed_trips(trips: DataFrame) -> DataFrame:
    """The trips that shifts are made of: those with both times and a total."""
    return trips.dropna(subset=["pickup_datetime", "dropoff_datetime", "total_amount"])


def shift_spans(trips: DataFrame, hours: int = BREAK_HOURS) -> DataFrame:
    """Each driver's trips joined into ``hack_license, start, end`` and the MEASURES.

    Trips are first pooled by driver and pickup second, then joined within each
    day, and at last across days: a driver with a large share of all trips is a
    few rows per day in the last step, and at most 86,400 per day before it.
    """
    start, end = F.col("pickup_datetime"), F.greatest("pickup_datetime", "dropoff_datetime")
    pickups = timed_trips(trips).groupBy("hack_license", start.alias("start")).agg(
        F.max(end).alias("end"),
        F.count("*").alias("trips"),
        F.sum(seconds_since_1970(end) - seconds_since_1970(start)).alias("seconds"),
        F.sum("total_amount").alias("paid"),
    )
    by_day = join_close(pickups.withColumn("day", F.to_date("start")), ["hack_license", "day"], hours)
    return join_close(by_day.drop("day", "nth"), ["hack_license"], hours).drop("nth")


def per_hour_on_shift() -> Column:
    on_shift = (seconds_since_1970(F.col("end")) - seconds_since_1970(F.col("start"))) / 3600.0
    return F.try_divide("paid", on_shift).alias("per_hour")


def driver_shifts(trips: DataFrame, hours: int = BREAK_HOURS) -> DataFrame:
    """Each driver's trips joined into shifts, with the money per hour on shift."""
    return shift_spans(trips, hours).select(
        "hack_license",
        F.col("start").alias("shift_start"),
        F.col("end").alias("shift_end"),
        "trips",
        (F.col("seconds") / 60.0).alias("ride_minutes"),
        "paid",
        per_hour_on_shift(),
    )


def coordinate(name: str) -> Column:
    """A coordinate of the split line ``f``, as a decimal; null if it is no number."""
    raw = field(F.col("f"), name)
    return F.when(is_numeric(raw), F.trim(raw).try_cast(COORDINATE))


def pickup_hot_spots(lines: DataFrame, k: int = 5) -> DataFrame:
    """The ``k`` cells of a hundredth degree with the most pickups, for each hour of the week.

    Coordinates are read as decimals, so that a cell's edge belongs to it exactly.
    """
    fields = lines.select(split_fields(F.col("value")).alias("f")).filter(is_clean(F.col("f")))
    places = fields.select(
        strict_timestamp(field(F.col("f"), "pickup_datetime")).alias("pickup"),
        coordinate("pickup_longitude").alias("lon"),
        coordinate("pickup_latitude").alias("lat"),
    ).filter("pickup IS NOT NULL AND lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND (lon <> 0 OR lat <> 0)")
    cells = places.groupBy(
        (F.weekday("pickup") + 1).alias("weekday"),
        F.hour("pickup").alias("hour"),
        F.floor(F.col("lon") * 100).cast("int").alias("cell_lon"),
        F.floor(F.col("lat") * 100).cast("int").alias("cell_lat"),
    ).agg(F.count("*").alias("pickups"))
    best = top_k_per_group(cells, k, ["weekday", "hour"], [F.desc("pickups"), F.asc("cell_lon"), F.asc("cell_lat")])
    return best.select("weekday", "hour", "rank", "cell_lon", "cell_lat", "pickups")


def next_passenger_wait(trips: DataFrame) -> DataFrame:
    """How soon the next passenger comes after a drop-off, and what the time then earns, per map cell and hour.

    ``trips`` has ``line_id, hack_license, pickup, dropoff, total, lon, lat``. Waits
    above BREAK_HOURS do not count, so a drop-off meets only the pickups of its own
    stretch of that length and of the next: a busy driver's trips are spread by time.
    """
    start, end = seconds_since_1970(F.col("pickup")), seconds_since_1970(F.col("dropoff"))
    span = BREAK_HOURS * 3600
    stretch = F.floor(start / span)
    pickups = trips.select(
        "hack_license", "line_id", start.alias("second"), F.explode(F.array(stretch, stretch - 1)).alias("stretch"),
        F.struct(start.alias("start"), end.alias("end"), "total").alias("trip"),
    )
    place = F.struct("lon", "lat", F.hour("dropoff").alias("hour"))
    dropoffs = trips.filter("lon BETWEEN -180 AND 180 AND lat BETWEEN -90 AND 90 AND (lon <> 0 OR lat <> 0)").select(
        "hack_license", "line_id", end.alias("second"), F.floor(end / span).alias("stretch"), place.alias("place")
    )
    # Backwards in time, the pickup seen last is the next one after a drop-off.
    backwards = Window.partitionBy("hack_license", "stretch").orderBy(F.desc("second"), F.col("place").isNotNull(), F.desc("line_id"))
    following = F.last("trip", ignorenulls=True).over(backwards.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    waits = pickups.unionByName(dropoffs, allowMissingColumns=True).withColumn("next", following)
    waits = waits.filter(F.col("place").isNotNull() & (F.col("next.start") - F.col("second") <= span))
    return waits.groupBy(
        F.floor(F.col("place.lon") * 100).cast("int").alias("cell_lon"),
        F.floor(F.col("place.lat") * 100).cast("int").alias("cell_lat"),
        F.col("place.hour").alias("hour"),
    ).agg(
        F.count("*").alias("waits"),
        (F.median(F.col("next.start") - F.col("second")) / 60).alias("median_wait"),  # at most 28,801 different values
        (F.sum("next.total") / (F.sum(F.col("next.end") - F.col("second")) / 60)).alias("per_minute"),
    )
