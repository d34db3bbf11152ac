"""Streaming versions of the incremental jobs.

Each reads its input table as a file stream, keeps offsets and state in
``<out>/checkpoint`` and writes through a restart-safe sink; once the input
available now is drained, the function returns the sink's contents. Calling
it again with the same ``out`` resumes from the checkpoint.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.functions.parsing import seconds_of_day
from tallyho.operators import neighbors as N
from tallyho.operators import shifts as S
from tallyho.operators import text as X
from tallyho.operators import trips as T
from tallyho.plans.classifier import train_l2
from tallyho.plans.text import fit_page_index
from tallyho.session import output_dir
from tallyho.sources.links import parse_links
from tallyho.sources.sinks import is_written, materialize
from tallyho.sources.tables import Tables, read_table
from tallyho.sources.tagged import parse_tagged_lines
from tallyho.sources.trips import typed_trips
from tallyho.streaming.io import (
    appended_batches,
    few_state_partitions,
    latest_snapshot,
    run_until_drained,
    snapshot_writer,
    stream_table,
)

STREAM_TRIP_COLUMNS = [
    "line_id", "medallion", "hack_license", "pickup_datetime", "trip_time_in_secs",
    "trip_distance", "fare_amount", "tolls_amount", "total_amount",
]


def _complete(spark: SparkSession, result: DataFrame, folder: str, finish=None) -> DataFrame:
    writer = result.writeStream.outputMode("complete").foreachBatch(snapshot_writer(folder + "/snapshots", finish))
    run_until_drained(writer, folder + "/checkpoint")
    return latest_snapshot(spark, folder + "/snapshots")


def stream_clean_trips(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Append each clean trip, typed, to the Parquet table ``<out>/trips``; the
    file sink's commit log makes every line land exactly once."""
    folder = output_dir(spark, "stream_clean_trips", out)
    trips = T.clean_trips(stream_table(spark, tables, "trip_lines")).select(*STREAM_TRIP_COLUMNS)
    writer = trips.writeStream.outputMode("append").format("parquet").option("path", folder + "/trips")
    run_until_drained(writer, folder + "/checkpoint")
    return spark.read.parquet(folder + "/trips")


def stream_driver_earnings(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    folder = output_dir(spark, "stream_driver_earnings", out)
    trips = T.clean_trips(stream_table(spark, tables, "trip_lines"))
    sums = (
        trips.filter(F.col("trip_time_in_secs").isNotNull() & F.col("total_amount").isNotNull())
        .groupBy("hack_license")
        .agg(F.sum("trip_time_in_secs").alias("seconds"), F.sum("total_amount").alias("paid"))
    )

    def finish(batch: DataFrame) -> DataFrame:
        minutes = F.col("seconds") / 60.0
        return batch.filter(minutes != 0).select(
            "hack_license", minutes.alias("minutes"), "paid", F.try_divide(F.col("paid"), minutes).alias("per_minute")
        )

    return _complete(spark, sums, folder, finish)


def stream_drivers_per_taxi(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Distinct drivers per taxi: (taxi, driver) pairs are de-duplicated in
    state, so a driver seen again later is not counted twice."""
    folder = output_dir(spark, "stream_drivers_per_taxi", out)
    pairs = T.clean_trips(stream_table(spark, tables, "trip_lines")).select("medallion", "hack_license")
    counts = pairs.dropDuplicates(["medallion", "hack_license"]).groupBy("medallion").agg(
        F.count(F.lit(1)).alias("drivers")
    )
    return _complete(spark, counts, folder)


def stream_driver_day_late(spark: SparkSession, tables: Tables, out: str | None = None,
                           lateness: str = "2 days") -> DataFrame:
    """Driver-day features by event time: a watermark trails the latest pickup
    by ``lateness``; each driver-day is emitted once, when the watermark passes
    its end, and trips arriving after that are dropped. Days still open when
    the input runs out are not emitted yet. The watermark moves only between
    micro-batches, so each file is one: a batch of several would let in trips
    that come too late. The lines of a file are dealt to all cores."""
    folder = output_dir(spark, "stream_driver_day_late", out)
    lines = stream_table(spark, tables, "trip_lines", files_per_trigger=1)
    rows = T.driver_day_rows(T.clean_trips(lines.repartition(spark.sparkContext.defaultParallelism)))
    # The pickup as if it were UTC, so that days do not depend on the session's time zone.
    days_before = F.unix_date(F.to_date("pickup_datetime")) * 86400
    rows = rows.withColumn("_pickup", F.timestamp_seconds(days_before + seconds_of_day(F.col("pickup_datetime"))))
    days = (
        rows.withWatermark("_pickup", lateness)
        .groupBy("hack_license", F.window("_pickup", "1 day").alias("_day"))
        .agg(
            (F.sum("trip_time_in_secs") / 3600.0).alias("hours"),
            F.sum("trip_distance").alias("miles"),
            F.count(F.lit(1)).alias("rides"),
            F.sum("tolls_amount").alias("tolls"),
            F.sum(T.is_night(F.col("pickup_datetime"))).cast("bigint").alias("night_rides"),
            F.sum("total_amount").alias("total"),
        )
        .select("hack_license", F.date_from_unix_date((F.unix_seconds("_day.start") / 86400).cast("int")).alias("day"),
                "hours", "miles", "rides", "tolls", "night_rides", "total")
    )
    writer = days.writeStream.outputMode("append").format("parquet").option("path", folder + "/days")
    with few_state_partitions(spark):
        run_until_drained(writer, folder + "/checkpoint")
    return spark.read.parquet(folder + "/days")


def stream_driver_shifts(spark: SparkSession, tables: Tables, out: str | None = None, late_days: int = 7,
                         files_per_batch: int | None = None) -> DataFrame:
    """Work shifts that stay current while trip lines arrive in order of ``received_at``.

    A trip received more than ``late_days`` after its pickup joins no shift and
    goes to ``<out>/late``. Any other may extend a shift or join two. A shift is
    closed, and moves to ``<out>/closed``, as soon as no trip that is still in
    time could reach it; only the open ones (``<out>/open``) are read again with
    the next batch, so a batch costs no more as the history grows.

    Each batch reads what the one before it left and writes folders of its own,
    so one that was cut off is repeated without losing or doubling a trip.
    Pieces of a shift are joined once more when the result is read: files that
    arrive out of order change nothing either.
    """
    folder = output_dir(spark, "stream_driver_shifts", out)
    spans = "hack_license string, start timestamp_ntz, end timestamp_ntz, trips bigint, seconds bigint, paid double"
    reach = F.make_dt_interval(days=F.lit(late_days), hours=F.lit(S.BREAK_HOURS))

    def read(table: str, batch: int) -> DataFrame:
        return spark.read.schema(spans).parquet(f"{folder}/{table}/batch={batch}")

    def follow(batch: DataFrame, number: int) -> None:
        place = f"batch={number}"
        clock = batch.agg(F.max(F.col("received_at").cast("timestamp_ntz")).alias("latest"))
        if number:
            clock = clock.unionByName(spark.read.parquet(f"{folder}/clock/batch={number - 1}")).agg(F.max("latest").alias("latest"))
        clock = materialize(spark, clock, f"{folder}/clock/{place}")
        trips = S.timed_trips(typed_trips(batch, keep=("line_id", "received_at")))
        behind = F.col("received_at") > F.col("pickup_datetime") + F.make_dt_interval(days=F.lit(late_days))
        late = F.coalesce(behind, F.lit(False))
        trips.filter(late).write.mode("overwrite").parquet(f"{folder}/late/{place}")
        pieces = S.shift_spans(trips.filter(~late))
        if number:
            pieces = pieces.unionByName(read("open", number - 1))
        joined = S.join_close(pieces, ["hack_license"], S.BREAK_HOURS).drop("nth").crossJoin(F.broadcast(clock))  # one row
        joined = joined.withColumn("closed", F.coalesce(F.col("latest") > F.col("end") + reach, F.lit(False))).drop("latest")
        saved = materialize(spark, joined, f"{folder}/joined/{place}")
        saved.filter("closed").drop("closed").write.mode("overwrite").parquet(f"{folder}/closed/{place}")
        saved.filter("NOT closed").drop("closed").write.mode("overwrite").parquet(f"{folder}/open/{place}")

    lines = stream_table(spark, tables, "trip_lines", files_per_batch)
    run_until_drained(lines.writeStream.foreachBatch(follow), folder + "/checkpoint")
    clocks = spark.read.schema("latest timestamp_ntz, batch int").parquet(folder + "/clock")
    last = clocks.agg(F.max("batch").alias("batch"), F.max("latest").alias("latest"))
    number = last.first()["batch"]
    pieces = spark.read.schema(spans).parquet(folder + "/closed").select("hack_license", "start", "end", *S.MEASURES)
    shifts = S.join_close(pieces.unionByName(read("open", number)), ["hack_license"], S.BREAK_HOURS)
    return shifts.crossJoin(F.broadcast(last)).select(
        "hack_license", F.col("start").alias("shift_start"), F.col("end").alias("shift_end"), "trips", "paid",
        S.per_hour_on_shift(), (F.col("latest") > F.col("end") + reach).alias("closed"),
    )


def stream_category_counts(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    folder = output_dir(spark, "stream_category_counts", out)
    links = parse_links(stream_table(spark, tables, "category_lines"))
    counts = links.groupBy("category").agg(F.count(F.lit(1)).alias("n"))
    return _complete(spark, counts, folder)


def stream_word_counts(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    folder = output_dir(spark, "stream_word_counts", out)
    occ = X.occurrences(parse_tagged_lines(stream_table(spark, tables, "page_lines")))
    counts = occ.groupBy("word").agg(F.count(F.lit(1)).alias("count"))
    return _complete(spark, counts, folder)


def stream_knn_queries(spark: SparkSession, tables: Tables, out: str | None = None, k: int = 10) -> DataFrame:
    """The index (vectors and links) is fitted and written once, and read again
    when the stream is restarted with the same ``out``; each
    micro-batch of queries is answered against it and written to its own
    batch folder, so a replayed batch answers its queries only once."""
    folder = output_dir(spark, "stream_knn_queries", out)
    if not is_written(spark, folder + "/index/links"):  # the last table of the index
        fit_page_index(spark, tables, folder + "/index")
        links = parse_links(read_table(spark, tables, "category_lines")).select("doc_id", "category")
        links.write.mode("overwrite").parquet(folder + "/index/links")
    index = X.read_index(spark, folder + "/index")
    links = spark.read.parquet(folder + "/index/links")

    def answer(batch: DataFrame, batch_id: int) -> None:
        qv = materialize(spark, X.query_vectors(batch, index), f"{folder}/queries/batch={batch_id}")
        votes = N.knn_votes(N.knn_neighbors(index.vectors, links, qv, k))
        votes.write.mode("overwrite").parquet(f"{folder}/answers/batch={batch_id}")

    queries = stream_table(spark, tables, "search_queries").select("query_id", "text")
    run_until_drained(queries.writeStream.foreachBatch(answer), folder + "/checkpoint")
    return appended_batches(spark, folder + "/answers")


def stream_classify_documents(spark: SparkSession, tables: Tables, out: str | None = None) -> DataFrame:
    """Test lines are scored as they stream in by the L2 model trained once
    beforehand; a restart with the same ``out`` goes on with that model. State per document holds the sum of its tokens' weights and
    its in-vocabulary token count, so a later line with the same id updates
    the document exactly as pooling it in batch would."""
    folder = output_dir(spark, "stream_classify_documents", out)
    saved = folder + "/weights"
    if not is_written(spark, saved):
        train_l2(spark, tables, "stream_classify_documents", folder + "/model").model.write.mode("overwrite").parquet(saved)
    weights = F.broadcast(spark.read.parquet(saved).select("word", "coef"))  # one row per vocabulary word
    docs = parse_tagged_lines(stream_table(spark, tables, "test_lines"))
    occ = X.occurrences(docs).join(weights, "word")
    sums = occ.groupBy("doc_id").agg(F.sum("coef").alias("_s"), F.count(F.lit(1)).alias("_m"))

    def finish(batch: DataFrame) -> DataFrame:
        score = F.col("_s") / F.col("_m")
        return batch.select(
            "doc_id", score.alias("score"), (score > 0).cast("int").alias("prediction"),
            F.col("doc_id").startswith("AU").cast("int").alias("label"),
        )

    return _complete(spark, sums, folder, finish)
