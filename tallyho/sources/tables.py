"""Locating and reading the raw input tables.

Every job takes ``tables``: either a folder holding ``<name>.parquet`` tables,
or a mapping from table name to path. A path ending in ``.parquet`` is read as
Parquet; any other path is read as text (plain or compressed, e.g. bzip2),
one row per line.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

Tables = str | Mapping[str, str]

PIECE_BYTES = 16 << 20  # text that one task takes apart


def table_path(tables: Tables, name: str) -> str:
    if isinstance(tables, Mapping):
        return tables[name]
    return f"{str(tables).rstrip('/')}/{name}.parquet"


def read_text_lines(spark: SparkSession, path: str) -> DataFrame:
    """Text files as ``line_id, file, value``; bzip2 and gzip are decoded by Spark.

    ``line_id`` is unique but, across several files, not delivery order.
    """
    return (
        spark.read.text(path)
        .select(
            F.monotonically_increasing_id().alias("line_id"),
            F.input_file_name().alias("file"),
            F.col("value"),
        )
    )


def read_path(spark: SparkSession, path: str) -> DataFrame:
    if path.rstrip("/").endswith(".parquet"):
        return spark.read.parquet(path)
    return read_text_lines(spark, path)


def read_table(spark: SparkSession, tables: Tables, name: str) -> DataFrame:
    return read_path(spark, table_path(tables, name))


def spread(lines: DataFrame, spark: SparkSession, piece: int = PIECE_BYTES) -> DataFrame:
    """Line rows in partitions of about ``piece`` bytes of text, and at least one
    per core. A task that counts the words of documents holds all of them at
    once; without this its memory would grow with the files' row groups. Inputs
    already split that finely are left as they are."""
    size = lines.agg(F.sum(F.octet_length("value"))).first()[0] or 0
    pieces = max(spark.sparkContext.defaultParallelism, -(-size // piece))
    if lines.rdd.getNumPartitions() < pieces:
        return lines.repartition(pieces, "line_id")
    return lines
