"""Page-to-category link lines: ``"ID","Category_Name"``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LINK_SCHEMA = "doc_id string, category string"
# Quote-aware CSV: quotes delimit fields, a doubled quote stands for one, and
# nothing is trimmed or turned into null.
CSV_OPTIONS = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "\u0000",
    "emptyValue": "",
    "mode": "PERMISSIVE",
}

SECOND_FIELD = r'^(?:"(?:[^"]|"")*+"[^,]*|[^",][^,]*|),'  # a comma after the first field


def parse_links(lines: DataFrame) -> DataFrame:
    """Naive parse: the first two comma fields, every double quote deleted,
    nothing trimmed. Lines without a comma are dropped, so a category that
    holds a comma is cut at it."""
    fields = F.split(F.col("value"), ",", -1)
    return (
        lines.select("line_id", fields.alias("_f"))
        .filter(F.size("_f") >= 2)
        .select(
            "line_id",
            F.translate(F.get("_f", 0), '"', "").alias("doc_id"),
            F.translate(F.get("_f", 1), '"', "").alias("category"),
        )
    )


def parse_links_csv(lines: DataFrame) -> DataFrame:
    """Quote-aware parse of each non-empty line as one CSV record, so that
    quoted categories holding commas stay whole. An empty field is an empty
    string; a category is null only if the line has no second field."""
    rec = F.from_csv(F.col("value"), LINK_SCHEMA, CSV_OPTIONS)
    return (
        lines.filter(F.length("value") >= 1)
        .select("line_id", "value", rec.alias("_r"))
        .select(
            "line_id",
            F.coalesce("_r.doc_id", F.lit("")).alias("doc_id"),
            F.coalesce("_r.category", F.when(F.col("value").rlike(SECOND_FIELD), "")).alias("category"),
        )
    )


def read_links_csv_files(spark: SparkSession, path: str) -> DataFrame:
    """Link files read directly by Spark's CSV reader (headerless)."""
    return spark.read.options(**CSV_OPTIONS).schema(LINK_SCHEMA).csv(path)
