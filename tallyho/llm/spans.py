"""Finding where patterns match, with built-in column functions only."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

BLOCK = 256


def _appended_sums(values: Column, start: Column) -> Column:
    """``start`` and the running totals after each value."""
    return F.aggregate(values, F.array(start), lambda sums, x: F.concat(sums, F.array(F.element_at(sums, -1) + x)))


def sums_before(values: Column) -> Column:
    """For each of an array's longs, the sum of those before it.

    Works in blocks, as appending to one long array would copy it every time.
    """
    zero = F.lit(0).cast("long")
    blocks = F.transform(
        F.sequence(F.lit(0), F.floor((F.size(values) - 1) / BLOCK).cast("int")),
        lambda b: F.slice(values, b * BLOCK + 1, BLOCK),
    )
    totals = F.transform(blocks, lambda block: F.aggregate(block, zero, lambda a, x: a + x))
    starts = F.slice(_appended_sums(totals, zero), 1, F.size(blocks))
    return F.flatten(
        F.zip_with(blocks, starts, lambda block, start: F.slice(_appended_sums(block, start), 1, F.size(block)))
    )


def with_matches(
    df: DataFrame, text: str, patterns: dict[str, str], before: int = 40, wanted: dict[str, Column] | None = None
) -> DataFrame:
    """Adds, per named pattern, an array of its leftmost non-overlapping matches.

    Each match has ``start, end`` (characters, end exclusive), ``match`` and
    ``before``, the last characters in front of it that the previous match did
    not take. A text is split at the matches for their positions, and only if
    it has any. Each step is a projection of its own, so nothing is evaluated
    twice. ``wanted`` may hold a condition per pattern; rows that fail it are
    not searched for it.
    """
    found = df.withColumns(
        {
            f"{name}_found": F.when((wanted or {}).get(name, F.lit(True)), F.regexp_extract_all(text, F.lit(p), F.lit(0)))
            for name, p in patterns.items()
        }
    )
    gaps = {}
    for name, pattern in patterns.items():
        matches = F.col(f"{name}_found")
        gaps[f"{name}_parts"] = F.when(
            F.size(matches) > 0,
            F.zip_with(
                F.slice(F.split(text, pattern, -1), 1, F.size(matches)),
                matches,
                lambda gap, match: F.struct(
                    F.char_length(gap).cast("long").alias("gap"),
                    F.char_length(match).cast("long").alias("size"),
                    match.alias("match"),
                    F.right(gap, F.lit(before)).alias("before"),
                ),
            ),
        )
    parts = found.withColumns(gaps).drop(*(f"{name}_found" for name in patterns))
    placed = {}
    for name in patterns:
        column = F.col(f"{name}_parts")
        placed[name] = F.when(
            column.isNotNull(),
            F.zip_with(
                column,
                sums_before(F.transform(column, lambda p: p["gap"] + p["size"])),
                lambda p, base: F.struct(
                    (base + p["gap"]).alias("start"),
                    (base + p["gap"] + p["size"]).alias("end"),
                    p["match"].alias("match"),
                    p["before"].alias("before"),
                ),
            ),
        ).otherwise(F.array().cast("array<struct<start:bigint,end:bigint,match:string,before:string>>"))
    return parts.withColumns(placed).drop(*(f"{name}_parts" for name in patterns))


def kept(matches: Column, kind: int, test) -> Column:
    """The matches that pass ``test`` as ``start, kind, end``."""
    return F.transform(
        F.filter(matches, test), lambda m: F.struct(m["start"].alias("start"), F.lit(kind).alias("kind"), m["end"].alias("end"))
    )


def count_kind(spans: Column, kind: int) -> Column:
    return F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")


def listed(spans: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of spans (``start, kind, end``; kind is a number), in order, comma-joined."""
    names = F.array(*map(F.lit, kinds))
    return F.array_join(
        F.transform(
            F.array_sort(spans),
            lambda s: F.concat_ws(":", F.element_at(names, s["kind"] + 1), s["start"].cast("string"), s["end"].cast("string")),
        ),
        ",",
    )
