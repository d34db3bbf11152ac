"""Regression jobs over clean trips: fare on distance, daily total on
driver-day features."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.operators import linear as L
from tallyho.operators import robust
from tallyho.operators import trips as T
from tallyho.session import output_dir
from tallyho.sources.sinks import materialize
from tallyho.sources.tables import Tables, read_table

DAY_FEATURES = ["hours", "miles", "rides", "tolls", "night_rides"]
WEIGHT_COLUMNS = ", ".join(f"w_{c} double" for c in DAY_FEATURES)


def _points(spark: SparkSession, tables: Tables) -> DataFrame:
    trips = T.clean_trips(read_table(spark, tables, "trip_lines"))
    return T.regression_trips(trips).select("trip_distance", "fare_amount")


def _driver_days(spark: SparkSession, tables: Tables) -> DataFrame:
    days = T.driver_day_features(T.clean_trips(read_table(spark, tables, "trip_lines")))
    return days.select(*DAY_FEATURES, "total").selectExpr(
        *[f"cast({c} as double) as {c}" for c in DAY_FEATURES], "total"
    )


def regression_moments(spark: SparkSession, tables: Tables) -> DataFrame:
    return L.regression_moments(_points(spark, tables), "trip_distance", "fare_amount")


def fit_fare_distance_ols(spark: SparkSession, tables: Tables) -> DataFrame:
    return L.simple_ols(_points(spark, tables), "trip_distance", "fare_amount")


def fit_fare_distance_robust(spark: SparkSession, tables: Tables, out: str | None = None, odd: float = 6.0) -> DataFrame:
    """The usual fare for a distance, not bent by mistyped and odd fares.

    Trips whose fare is more than ``odd`` scales off the line go to
    ``<out>/odd_trips`` with the fare that the line expects."""
    folder = output_dir(spark, "fit_fare_distance_robust", out)
    trips = T.regression_trips(T.clean_trips(read_table(spark, tables, "trip_lines")))
    pooled = trips.groupBy(F.col("trip_distance").alias("x"), F.col("fare_amount").alias("y")).agg(F.count("*").alias("n"))
    points = materialize(spark, pooled, folder + "/points").persist()
    fit = robust.fit_robust_line(points)
    points.unpersist()
    expected = F.lit(fit.intercept) + F.lit(fit.slope) * F.col("trip_distance")
    # Rounding alone takes a fare off a line that fits exactly by some 1e-15 of it.
    far = F.abs(F.col("fare_amount") - expected) > odd * F.lit(fit.scale) + 1e-9 * F.abs("fare_amount")
    trips.withColumn("expected_fare", expected.cast("double")).filter(far).write.mode("overwrite").parquet(folder + "/odd_trips")
    return spark.createDataFrame([(fit.n, fit.slope, fit.intercept, fit.scale)], "n long, slope double, intercept double, scale double")


def fit_fare_distance_gd(
    spark: SparkSession, tables: Tables, rate: float = 1.2e-8, max_iter: int = 100, tol: float = 0.01
) -> DataFrame:
    m = L.moments(_points(spark, tables), "fare_amount", ["trip_distance"])
    rows = L.descend_after_step(m, start=0.1, rate=rate, max_iter=max_iter, tol=tol)
    return spark.createDataFrame(rows, "iteration int, cost double, beta double")


def fit_daily_total_gd(
    spark: SparkSession, tables: Tables, rate: float = 1.2e-9, max_iter: int = 400, tol: float = 0.01
) -> DataFrame:
    m = L.moments(_driver_days(spark, tables), "total", DAY_FEATURES)
    rows = L.descend_before_step(m, start=0.1, rate=rate, max_iter=max_iter, tol=tol)
    rows = [(r[0], r[1], *r[3:]) for r in rows]
    return spark.createDataFrame(rows, f"iteration int, cost double, {WEIGHT_COLUMNS}")


def fit_daily_total_bold_driver(
    spark: SparkSession, tables: Tables, rate: float = 1e-4, max_iter: int = 100, tol: float = 0.01,
    grow: float = 1.05, shrink: float = 0.5,
) -> DataFrame:
    m = L.moments(_driver_days(spark, tables), "total", DAY_FEATURES)
    rows = L.descend_before_step(m, start=0.1, rate=rate, max_iter=max_iter, tol=tol, bold_driver=(grow, shrink))
    return spark.createDataFrame(rows, f"iteration int, cost double, learning_rate double, {WEIGHT_COLUMNS}")


def fit_daily_total_least_squares(spark: SparkSession, tables: Tables) -> DataFrame:
    days = _driver_days(spark, tables).persist()
    m = L.moments(days, "total", DAY_FEATURES)
    w, cost = L.least_squares(m)
    if w is not None:
        cost = L.residual_cost(days, "total", DAY_FEATURES, w)
    days.unpersist()
    weights = [None] * len(DAY_FEATURES) if w is None else [float(v) for v in w]
    return spark.createDataFrame([(m.n, *weights, cost)], f"n bigint, {WEIGHT_COLUMNS}, cost double")


def backtest_daily_total(spark: SparkSession, tables: Tables) -> DataFrame:
    """Errors of the daily-total regressions on the last fifth of the days, after
    training on all earlier days, beside those of always predicting the mean."""
    days = T.driver_day_features(T.clean_trips(read_table(spark, tables, "trip_lines")))
    days = materialize(spark, days, output_dir(spark, "backtest_daily_total"))
    dates = [r.day for r in days.select("day").distinct().orderBy("day").collect()]  # calendar days: few
    is_test = F.col("day").isin(dates[len(dates) - len(dates) // 5 :])
    train = days.filter(~is_test)
    m = L.moments(train, "total", DAY_FEATURES)
    descent = L.descend_before_step(m, start=0.1, rate=1.2e-9, max_iter=400, tol=0.01)[-1][3:] if m.n else None
    mean = train.agg(F.avg("total")).first()[0]

    def linear(weights) -> Column:
        if weights is None:
            return F.lit(None).cast("double")
        return sum(F.col(c) * F.lit(float(w)) for c, w in zip(DAY_FEATURES, weights, strict=True))

    guesses = {"least_squares": linear(L.least_squares(m)[0]), "descent": linear(descent), "mean": F.lit(mean).cast("double")}
    misses = {name: F.col("total") - guess for name, guess in guesses.items()}
    errors = days.filter(is_test).agg(
        F.count("*").alias("n_test"),
        *(F.sqrt(F.avg(miss * miss)).alias(f"{name}_rmse") for name, miss in misses.items()),
        *(F.avg(F.abs(miss)).alias(f"{name}_mae") for name, miss in misses.items()),
    )
    rows = F.array(*(F.struct(F.lit(n).alias("model"), F.col(f"{n}_rmse").alias("rmse"), F.col(f"{n}_mae").alias("mae")) for n in misses))
    return errors.select("n_test", F.inline(rows)).select("model", F.lit(m.n).cast("bigint").alias("n_train"), "n_test", "rmse", "mae")
