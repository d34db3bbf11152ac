"""One-document-per-line tagged corpora:
``<doc id="ID" url="URL" title="TITLE">TEXT</doc>``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ID_MARK = 'id="'
URL_MARK = '" url='
TEXT_MARK = '">'
CLOSING_LENGTH = len("</doc>")


def is_tagged(value: Column) -> Column:
    return (F.instr(value, ID_MARK) > 0) & (F.instr(value, URL_MARK) > 0) & (F.instr(value, TEXT_MARK) > 0)


def tagged_id(value: Column) -> Column:
    """Text between the first ``id="`` and the first ``" url=``."""
    start = F.instr(value, ID_MARK) + len(ID_MARK)
    return value.substr(start, F.greatest(F.instr(value, URL_MARK) - start, F.lit(0)))


def tagged_text(value: Column) -> Column:
    """Everything after the first ``">``, less the last six characters (the
    closing tag), whatever those characters are."""
    start = F.instr(value, TEXT_MARK) + len(TEXT_MARK)
    return value.substr(start, F.greatest(F.length(value) - CLOSING_LENGTH - start + 1, F.lit(0)))


def parse_tagged_lines(lines: DataFrame) -> DataFrame:
    """``line_id, doc_id, text`` for every line holding all three markers."""
    v = F.col("value")
    return lines.filter(is_tagged(v)).select("line_id", tagged_id(v).alias("doc_id"), tagged_text(v).alias("text"))


def dropped_tagged_lines(lines: DataFrame) -> DataFrame:
    return lines.filter(~is_tagged(F.col("value")))
