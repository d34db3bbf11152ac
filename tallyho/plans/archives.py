"""Loading compressed trip report files as they land in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.sources.trips import TRIP_FIELDS, is_clean, split_fields, typed_field
from tallyho.streaming.io import run_until_drained

LEDGER = "file string, lines bigint, clean bigint, rejected bigint, first_pickup timestamp_ntz, last_pickup timestamp_ntz, paid double"
COMPRESSED = r"\.(bz2|gz)$"


def split_batch(lines: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Clean trips, typed and with their pickup day, and all other lines; both with their ``file``."""
    fields = F.col("fields")
    lines = lines.select("file", "value", split_fields(F.col("value")).alias("fields"))
    trips = lines.filter(is_clean(fields)).select("file", *(typed_field(fields, name).alias(name) for name, _ in TRIP_FIELDS))
    return trips.withColumn("pickup_day", F.to_date("pickup_datetime")), lines.filter(~is_clean(fields)).select("file", "value")


def file_ledger(trips: DataFrame, rejected: DataFrame) -> DataFrame:
    """One row per file: its lines, what became of them, the pickups they span and the money paid."""
    kept = trips.groupBy("file").agg(
        F.count("*").alias("clean"), F.lit(0).cast("long").alias("rejected"),
        F.min("pickup_datetime").alias("first_pickup"), F.max("pickup_datetime").alias("last_pickup"),
        F.sum("total_amount").alias("paid"),
    )
    both = kept.unionByName(rejected.groupBy("file").agg(F.count("*").alias("rejected")), allowMissingColumns=True)
    sums = both.groupBy("file").agg(
        F.coalesce(F.sum("clean"), F.lit(0)).alias("clean"), F.sum("rejected").alias("rejected"),
        *(F.max(c).alias(c) for c in ("first_pickup", "last_pickup", "paid")),
    )
    return sums.select("file", (F.col("clean") + F.col("rejected")).alias("lines"), "clean", "rejected", "first_pickup", "last_pickup", "paid")


def load_trip_archives(spark: SparkSession, source: str, out: str, files_per_batch: int = 100) -> DataFrame:
    """Loads all new text files (plain, bzip2 or gzip) of the folder ``source`` and returns the ledger.

    Clean trips go to ``<out>/trips``, partitioned by batch and ``pickup_day``
    (trips without a valid pickup have a null day), other lines with their file
    name to ``<out>/quarantine``, and one row per file to ``<out>/ledger``.

    Progress is kept in ``<out>/checkpoint``: calling the job again loads only
    files that landed since. A file is always read whole within one batch, and
    each batch writes folders of its own, so a batch that was cut off anywhere
    is written again in full and nothing is lost or doubled.
    """
    out = out.rstrip("/")

    def load(batch: DataFrame, number: int) -> None:
        place = f"batch={number}"
        trips, rejected = split_batch(batch)
        by_day = trips.hint("rebalance", "pickup_day")  # few files a day; a day that is large gets several
        by_day.write.mode("overwrite").partitionBy("pickup_day").parquet(f"{out}/trips/{place}")
        rejected.write.mode("overwrite").parquet(f"{out}/quarantine/{place}")
        written = spark.read.schema(trips.schema).parquet(f"{out}/trips/{place}")
        ledger = file_ledger(written, spark.read.schema(rejected.schema).parquet(f"{out}/quarantine/{place}"))
        ledger.coalesce(1).write.mode("overwrite").parquet(f"{out}/ledger/{place}")  # one row a file

    spark.createDataFrame([], LEDGER).write.mode("overwrite").parquet(f"{out}/ledger/batch=-1")  # before any file lands
    lines = spark.readStream.option("maxFilesPerTrigger", files_per_batch).text(source)
    name = F.url_decode(F.replace("_metadata.file_name", F.lit("+"), F.lit("%2B")))  # given as part of a URL
    named = lines.select(F.regexp_replace(name, COMPRESSED, "").alias("file"), "value")
    run_until_drained(named.writeStream.foreachBatch(load), out + "/checkpoint")
    return spark.read.schema(LEDGER).parquet(f"{out}/ledger").drop("batch")
