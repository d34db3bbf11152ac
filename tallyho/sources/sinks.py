"""Result sinks."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def pair_line(key: Column, value: Column) -> Column:
    """``('key', value)``, the text form of a key/value pair."""
    return F.concat(F.lit("('"), key, F.lit("', "), value.cast("string"), F.lit(")"))


def write_text_pairs(df: DataFrame, key: str, value: str, path: str) -> None:
    """Write a whole keyed result as ``('key', value)`` text lines in part files."""
    df.select(pair_line(F.col(key), F.col(value)).alias("value")).write.mode("overwrite").text(path)


def is_written(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` holds a table whose write was completed."""
    marker = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/_SUCCESS")
    return marker.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(marker)


def materialize(spark: SparkSession, df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet and read it back: the result is computed once,
    survives the loss of executors, and later steps do not recompute it."""
    df.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)
