"""Helpers shared by the text jobs."""

from __future__ import annotations

import sys
import types

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.session import output_dir


def saved(df: DataFrame, job: str) -> DataFrame:
    """``df`` written to a fresh folder of the shared storage and read back.

    Cuts the lineage: later steps that read the result twice do not repeat the
    work, and a lost executor costs no more than reading the files again.
    """
    path = output_dir(df.sparkSession, job)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def id_remainder(doc_id: Column, divisor: int) -> Column:
    """CRC-32 of the id written as text, modulo ``divisor``; 0 for a null id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % divisor, F.lit(0))


def lower_ascii(text: Column) -> Column:
    """A-Z in lower case, every other character untouched."""
    upper = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.when(F.octet_length(text) == F.char_length(text), F.lower(text)).otherwise(
        F.translate(text, upper, upper.lower())
    )


def worker_state(name: str, make):
    """An object that lives as long as the Python worker, made on first use.

    Tasks get their functions by value, with fresh module globals each time;
    costly state (tokenizers, word caches) is kept in an own module instead.
    """
    store = sys.modules.setdefault("_tallyho_worker_state", types.ModuleType("_tallyho_worker_state"))
    if not hasattr(store, name):
        setattr(store, name, make())
    return getattr(store, name)

