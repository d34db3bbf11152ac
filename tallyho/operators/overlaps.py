"""Trips that were under way at the same time."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyho.operators.shifts import seconds_since_1970


def overlapping_trips(trips: DataFrame, owners: dict[str, str]) -> DataFrame:
    """How many other trips of the same owner overlap each trip.

    ``trips`` has ``line_id``, ``start`` and a later ``end`` (timestamps in whole
    seconds); ``owners`` maps a result column to the column that names the owner.
    Returns the trips for which a count is above 0.

    No pairs are formed. The trips that overlap one are those that start before
    it ends, less those that end by its start, less itself. Both numbers are
    running counts over the owner's starts and ends in order of time. They run
    within an hour first and then over the hours, so an owner of a large share of
    all trips is spread over many tasks, however long the trips are.
    """
    second = {"start": seconds_since_1970(F.col("start")), "end": seconds_since_1970(F.col("end"))}
    moments = F.explode(
        F.array(
            *(
                F.struct(F.lit(name).alias("counted"), F.col(owner).alias("owner"), second[edge].alias("second"), F.lit(edge == "end").alias("is_end"))
                for name, owner in owners.items()
                for edge in second
            )
        )
    )
    hour = F.floor(F.col("second") / 3600).alias("hour")
    events = trips.select("line_id", moments.alias("m")).select("line_id", "m.*").select("*", hour)
    starts, ends = F.count_if(~F.col("is_end")), F.count_if(F.col("is_end"))

    in_hour = Window.partitionBy("counted", "owner", "hour").orderBy("second")
    started = starts.over(in_hour.rangeBetween(Window.unboundedPreceding, -1))
    ended = ends.over(in_hour.rangeBetween(Window.unboundedPreceding, Window.currentRow))
    running = events.withColumn("n", F.when(F.col("is_end"), F.coalesce(started, F.lit(0))).otherwise(-ended))

    hours_before = Window.partitionBy("counted", "owner").orderBy("hour").rowsBetween(Window.unboundedPreceding, -1)
    totals = events.groupBy("counted", "owner", "hour").agg(starts.alias("starts"), ends.alias("ends"))
    earlier = totals.select(
        "counted", "owner", "hour", *(F.coalesce(F.sum(c).over(hours_before), F.lit(0)).alias(c) for c in ("starts", "ends"))
    )
    whole = F.col("n") + F.when(F.col("is_end"), F.col("starts")).otherwise(-F.col("ends"))
    counts = (
        running.join(earlier, ["counted", "owner", "hour"])
        .groupBy("line_id")
        .agg(*((F.sum(F.when(F.col("counted") == name, whole)) - 1).alias(name) for name in owners))
        .filter(F.greatest(*owners) > 0)
    )
    return trips.join(counts, "line_id").select("line_id", *owners.values(), *owners)
