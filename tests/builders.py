"""Small input tables written by the tests themselves."""

from __future__ import annotations

from pyspark.sql import SparkSession

BASE_TRIP = [
    "M1", "D1", "2013-01-05 10:00:00", "2013-01-05 10:10:00", "600", "2.50",
    "-73.98", "40.75", "-73.95", "40.78", "CRD", "10.00", "0.50", "0.50", "1.00", "0.00", "12.00",
]
FIELD = {"medallion": 0, "hack_license": 1, "pickup": 2, "secs": 4, "distance": 5, "fare": 11, "tolls": 15, "total": 16}


def trip_line(**changes) -> str:
    fields = list(BASE_TRIP)
    for name, value in changes.items():
        fields[FIELD[name]] = value
    return ",".join(fields)


def write_lines(spark: SparkSession, folder: str, name: str, values: list[str], files: list[str] | None = None):
    rows = [(i, (files[i] if files else "f0.csv"), values[i]) for i in range(len(values))]
    df = spark.createDataFrame(rows, "line_id long, file string, value string")
    if name == "trip_lines":
        from pyspark.sql import functions as F

        df = df.withColumn("received_at", F.lit("2013-01-06 00:00:00").cast("timestamp_ntz"))
    else:
        df = df.drop("file")
    df.coalesce(1).write.mode("overwrite").parquet(f"{folder}/{name}.parquet")


def write_queries(spark: SparkSession, folder: str, queries: list[tuple[int, str | None]]):
    spark.createDataFrame(queries, "query_id long, text string").coalesce(1).write.mode("overwrite").parquet(
        f"{folder}/search_queries.parquet"
    )


def tagged(doc_id: str, text: str) -> str:
    return f'<doc id="{doc_id}" url="https://example.org/{doc_id}" title="T">{text}</doc>'


# The four-document corpus with one junk line (N = 5 lines).
CORPUS = [
    tagged("AU1", "Court court law."),
    tagged("2", "law game"),
    tagged("3", "Game, goal! GAME"),
    tagged("4", "123"),
    "junk line without tags",
]
LINKS = ['"AU1","legal"', '"2","legal"', '"2","sport"', '"3","sport"', '"4","misc"']
