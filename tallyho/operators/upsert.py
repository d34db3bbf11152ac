"""Tables partitioned by month, merged delivery file by delivery file.

Each merge rewrites only the months that its files touch, as a new version of
those months (``<table>/data/v=N/month=...``), and then notes the files it merged
(``<table>/files/v=N``). A version counts only once its file list is complete
(each row says how long the list is), so a merge interrupted at any point is
simply redone on restart: nothing is lost, and no file is merged twice.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Callable
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.sources.sinks import materialize

FILES = "file string, files long, months array<date>"


class MonthlyTable:
    """A table with a date column ``day``; every month has a latest version."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def state(self) -> tuple[int, set[str], dict[date, int]]:
        """Latest committed version, every file merged up to it, and each month's version."""
        try:
            rows = self.spark.read.schema(f"{FILES}, v int").parquet(f"{self.path}/files").collect()
        except AnalysisException:
            return 0, set(), {}
        found = Counter(r.v for r in rows)
        whole = sorted((r for r in rows if found[r.v] == r.files), key=lambda r: r.v)
        return max((r.v for r in whole), default=0), {r.file for r in whole}, {m: r.v for r in whole for m in r.months}

    def read(self, versions: dict[date, int], schema) -> DataFrame:
        """The rows of the given months; other months' files are not opened."""
        folders = [f"{self.path}/data/v={v}/month={month}" for month, v in sorted(versions.items())]
        if not folders:
            return self.spark.createDataFrame([], schema)
        rows = self.spark.read.schema(schema).option("basePath", f"{self.path}/data").parquet(*folders)
        return rows.select(*schema.names)

    def commit(self, version: int, rows: DataFrame, files: list[str], months: list[date]) -> None:
        # One file a month, unless adaptive execution splits a large one.
        by_month = rows.withColumn("month", F.trunc("day", "month")).hint("rebalance", "month")
        by_month.write.mode("overwrite").partitionBy("month").parquet(f"{self.path}/data/v={version}")
        names = self.spark.createDataFrame([(f, len(files), months) for f in files], FILES)
        names.coalesce(1).write.mode("overwrite").parquet(f"{self.path}/files/v={version}")


def delivery_files(lines: DataFrame) -> list[str]:
    """Delivery file names in the order their lines arrived (by first line_id).
    One name per delivery, so the list is short."""
    rows = lines.groupBy("file").agg(F.min("line_id").alias("_first")).orderBy("_first", "file").collect()
    return [r.file for r in rows]


def merge_deliveries(
    table: MonthlyTable,
    lines: DataFrame,
    batches: list[list[str]],
    rows_of: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Merge delivery files batch by batch into ``table`` and return the final
    table. ``rows_of`` turns raw lines into rows with a ``day``; ``merge``
    combines the rows that share a key. Files already merged are skipped, so
    rerunning after a stop resumes where it ended."""
    version, done, months = table.state()
    schema = rows_of(lines).schema
    for batch in batches:
        todo = [f for f in batch if f not in done]
        if not todo:
            continue
        version += 1
        new_rows = materialize(table.spark, rows_of(lines.filter(F.col("file").isin(todo))), f"{table.path}/new/v={version}")
        touched = [r.month for r in new_rows.select(F.trunc("day", "month").alias("month")).distinct().collect()]
        current = table.read({m: months[m] for m in touched if m in months}, schema)
        table.commit(version, merge(current.unionByName(new_rows)), todo, touched)
        months.update(dict.fromkeys(touched, version))
        done.update(todo)
    return table.read(months, schema)


def split_batches(files: list[str], batches: int) -> list[list[str]]:
    size = max(1, -(-len(files) // max(1, batches)))
    return [files[i : i + size] for i in range(0, len(files), size)]


def keep_latest(key: list[str], order: str) -> Callable[[DataFrame], DataFrame]:
    """Merge rule: one row per key, the one with the largest ``order``.
    ``max`` over a struct led by ``order`` is a partial aggregate, so a hot
    key is reduced on the map side."""

    def merge(rows: DataFrame) -> DataFrame:
        value_cols = [c for c in rows.columns if c not in key and c != order]
        best = rows.groupBy(*key).agg(F.max(F.struct(order, *value_cols)).alias("_best"))
        return best.select(*key, *[F.col(f"_best.{c}").alias(c) for c in [order, *value_cols]])

    return merge


def add_sums(key: list[str], measures: list[str]) -> Callable[[DataFrame], DataFrame]:
    """Merge rule for additive measures: rows with the same key are summed."""
    return lambda rows: rows.groupBy(*key).agg(*[F.sum(m).alias(m) for m in measures])
