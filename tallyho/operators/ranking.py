"""Top-k helpers with a total order, so results never depend on input order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order: list[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows under ``order`` with a 1-based ``rank``.

    Plans as ``TakeOrderedAndProject``: each partition keeps its own k best
    and only those are merged, so no full sort or single-task shuffle.
    """
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)))


def top_k_per_group(
    df: DataFrame, k: int, group: list[str], order: list[Column], rank: str = "rank"
) -> DataFrame:
    """The first ``k`` rows of every group. Spark inserts a partial
    ``WindowGroupLimit`` before the shuffle, so a hot group ships at most k
    rows per map task."""
    w = Window.partitionBy(*group).orderBy(*order)
    return df.withColumn(rank, F.row_number().over(w)).filter(F.col(rank) <= k)
