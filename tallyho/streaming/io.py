"""Streaming sources over line tables and exactly-once sinks.

Every query keeps its progress (source offsets and aggregation state) in a
checkpoint folder, so stopping it at any point and starting it again with the
same folders resumes without losing or repeating input. Sinks are
idempotent per micro-batch: a batch replayed after a failure rewrites the
same output folder instead of adding to it.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from tallyho.sources.tables import Tables, table_path

BATCHES = 8  # micro-batches that the files waiting in a folder are read in, at most


def is_folder(spark: SparkSession, path: str) -> bool:
    """Whether a path of any file system that Spark reads is a folder."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory()


def files_per_batch(spark: SparkSession, path: str) -> int:
    """How many files a micro-batch takes so that a folder is read in at most ``BATCHES`` of them.

    Every batch commits all state partitions and writes the sink anew, whatever it
    holds. One file a batch would make that cost grow with the number of files."""
    place = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = place.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(place).getFileCount()
    return max(1, -(-files // BATCHES))


def stream_table(spark: SparkSession, tables: Tables, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """A line table (a folder of files, or one file) as a file stream.

    A micro-batch takes ``files_per_trigger`` files; by default as many as ``files_per_batch`` says.

    New files dropped into the folder are picked up as they arrive. A path not
    ending in ``.parquet`` is read as text, like in batch jobs, unless it is a
    folder of Parquet files; text lines have a null ``line_id``."""
    path = table_path(tables, name).rstrip("/")
    folder = is_folder(spark, path)
    parts = spark.read.format("binaryFile").option("pathGlobFilter", "*.parquet").load(path).select("path") if folder else None
    parquet = path.endswith(".parquet") or (folder and bool(parts.take(1)))
    reader = spark.readStream.option("maxFilesPerTrigger", files_per_trigger or files_per_batch(spark, path))
    if not folder:  # a file stream watches folders
        path, _, leaf = path.rpartition("/")
        reader = reader.option("pathGlobFilter", leaf)
    if parquet:
        return reader.schema(spark.read.parquet(table_path(tables, name)).schema).parquet(path)
    lines = reader.text(path)
    return lines.select(F.lit(None).cast("long").alias("line_id"), F.input_file_name().alias("file"), "value")


def run_until_drained(writer: DataStreamWriter, checkpoint: str) -> None:
    """Process everything available now, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()


@contextmanager
def few_state_partitions(spark: SparkSession) -> Iterator[None]:
    """A stream started in here keeps its state in at most one partition per core.

    For streams of many small micro-batches: each commits every partition, also
    those without new rows. A restarted stream keeps the number it began with."""
    name = "spark.sql.shuffle.partitions"
    usual = spark.conf.get(name)
    spark.conf.set(name, str(min(int(usual), spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(name, usual)


def snapshot_writer(folder: str, finish: Callable[[DataFrame], DataFrame] | None = None):
    """foreachBatch function writing a complete-mode result to
    ``<folder>/batch=<id>``; replaying a batch overwrites its own folder."""

    def write(batch: DataFrame, batch_id: int) -> None:
        out = finish(batch) if finish else batch
        out.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")

    return write


def latest_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """The newest committed snapshot (partition pruning on ``batch``)."""
    snaps = spark.read.parquet(folder)
    last = snaps.agg(F.max("batch")).first()[0]
    return snaps.filter(F.col("batch") == last).drop("batch")


def appended_batches(spark: SparkSession, folder: str) -> DataFrame:
    """All per-batch outputs written by an append-style foreachBatch sink."""
    return spark.read.parquet(folder).drop("batch")
