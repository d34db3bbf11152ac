"""How central the nodes of a two-sided link table are."""

from __future__ import annotations

from math import sqrt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyho.sources.sinks import materialize

FOLLOW = 0.85  # share of a score that comes through links
OVERSHOOT = 2 / (1 + sqrt(1 - FOLLOW**2))  # the best over-relaxation for two-sided links
TOLERANCE = 0.0005  # largest relative error of a score


def numbered(spark: SparkSession, links: DataFrame, side: str, path: str) -> DataFrame:
    """The nodes of one side: ``name``, ``links`` and a number, written once so that it never changes."""
    nodes = links.groupBy(F.col(side).alias("name")).agg(F.count("*").alias("links"))
    return materialize(spark, nodes.withColumn(side, F.monotonically_increasing_id()), path)


def link_importance(spark: SparkSession, links: DataFrame, folder: str) -> DataFrame:
    """Scores of both sides of the distinct rows ``page, category``: ``kind, name, score``.

    A node's score is 0.15 / nodes + 0.85 * the sum of its neighbours' scores,
    each divided by the neighbour's number of links. The work is done on score /
    links, for which the equations take plain averages over neighbours: an
    error then shrinks to 0.85 of its size at every step, so the last change
    proves how far the result can be off.

    Links join one side with the other only, so each step renews one side from
    the other and goes a little beyond the new value, which needs about a
    quarter of the steps. Every step is written under ``folder``.
    """
    sides = {s: numbered(spark, links, s, f"{folder}/{s}") for s in ("page", "category")}
    total = sum(nodes.count() for nodes in sides.values())
    named = links
    for side, nodes in sides.items():
        named = named.withColumnRenamed(side, "name").join(nodes.select("name", side), "name").drop("name")
    edges = materialize(spark, named, f"{folder}/links")

    base = (1 - FOLLOW) / max(total, 1)
    value = {s: nodes.select(s, "links", (F.lit(1.0) / max(total, 1)).alias("value")) for s, nodes in sides.items()}
    step, left = 0, {"page": float("inf"), "category": float("inf")}
    lowest = {"page": 0.0, "category": 0.0}
    while total and max(left.values()) > TOLERANCE * (1 - FOLLOW) * min(lowest.values()):
        side, other = ("page", "category") if step % 2 == 0 else ("category", "page")
        means = edges.join(value[other].select(other, "value"), other).groupBy(side).agg(F.avg("value").alias("mean"))
        missing = base / F.col("links") + FOLLOW * F.col("mean") - F.col("value")
        renewed = value[side].join(means, side).select(
            side, "links", (F.col("value") + OVERSHOOT * missing).alias("value"), F.abs(missing).alias("missing")
        )
        saved = materialize(spark, renewed, f"{folder}/steps/{step}")
        change = saved.agg(F.max("missing").alias("most"), F.min("value").alias("lowest")).first()
        value[side], lowest[side] = saved.drop("missing"), change["lowest"]
        # This side is off by what it went too far, the other by that and by what this one moved.
        left = {
            side: (OVERSHOOT - 1) * change["most"],
            other: left[other] + FOLLOW * OVERSHOOT * change["most"],
        }
        step += 1
    scored = [
        value[s].join(nodes.select(s, "name"), s).select(F.lit(s).alias("kind"), "name", (F.col("value") * F.col("links")).alias("score"))
        for s, nodes in sides.items()
    ]
    return scored[0].unionByName(scored[1])
