"""Secrets in texts, each distinct text scanned once per rule version.

The scanner keeps a ledger in shared storage. Every version of every document
is addressed by its content (SHA-256). A run looks up which pairs of content and
rule version the ledger lacks, scans only those, adds what it found (also that
nothing was found), and joins the findings back to all documents that hold or
once held the content. Copies, unchanged documents and old rules cost a lookup.
Only column functions, joins and aggregations are used.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.spans import count_kind, listed, with_matches


@dataclass(frozen=True)
class Rule:
    """A kind of secret. Raise ``version`` with every change, so that known texts are scanned again."""

    kind: str
    version: int
    pattern: str
    least_value: int = 0  # characters that the pattern's first group must have

    @property
    def name(self) -> str:
        return f"{self.kind}:{self.version}"

    def accepts(self, match: Column) -> Column:
        if not self.least_value:
            return F.lit(True)
        return F.length(F.regexp_extract(match, f"^{self.pattern}$", 1)) >= self.least_value


ASSIGNED = r"""(?i:password|passwd|secret|token|api_?key)["']?+ *+[:=] *+["']?+([A-Za-z0-9+/_.=-]++)"""
RULES = [
    Rule("assign", 1, ASSIGNED, least_value=6),
    Rule("access", 1, r"AKIA[A-Z0-9]{16,}+"),
    Rule("hex", 1, r"(?<![0-9a-f])[0-9a-f]{24,}+"),
    Rule("private_key", 1, r"-----BEGIN [A-Z ]{0,30}PRIVATE KEY-----"),
    Rule("web_token", 1, r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}+\.eyJ[A-Za-z0-9_-]{10,}+\.[A-Za-z0-9_-]++"),
]
LEDGER = "blob string, rules array<string>, spans array<struct<start:bigint,rule:string,end:bigint>>"


def addressed(docs: DataFrame, text: str, *columns: str) -> DataFrame:
    """``columns``, the text (null: empty) and its content address."""
    whole = F.coalesce(F.col(text), F.lit(""))
    return docs.select(*columns, whole.alias("text"), F.sha2(whole.cast("binary"), 256).alias("blob"))


def update_ledger(docs: DataFrame, ledger: str, rules: list[Rule] = RULES, text: str = "text") -> None:
    """Scans every text of ``docs`` for the rule versions that it was not scanned for yet.

    Copies of a text are dropped within each task before the shuffle, so a text
    that a third of all rows share is still one row per task. Rows are appended
    to the ledger; a run that stops midway leaves valid rows, and the next run
    scans what is missing.
    """
    spark, names = docs.sparkSession, [rule.name for rule in rules]
    spark.createDataFrame([], LEDGER).coalesce(1).write.mode("append").parquet(ledger)
    known = spark.read.schema(LEDGER).parquet(ledger).select("blob", F.explode("rules").alias("rule"))
    done = known.filter(F.col("rule").isin(names)).groupBy("blob").agg(F.collect_set("rule").alias("done"))
    texts = addressed(docs, text).groupBy("blob").agg(F.first("text").alias("text"))
    every = F.array(*map(F.lit, names))
    missing = F.coalesce(F.array_except(every, "done"), every)
    unseen = texts.join(done, "blob", "left").withColumn("missing", missing).filter(F.size("missing") > 0).drop("done")
    found = with_matches(
        unseen,
        "text",
        {rule.kind: rule.pattern for rule in rules},
        wanted={rule.kind: F.array_contains("missing", rule.name) for rule in rules},
    )

    def spans(rule: Rule) -> Column:
        return F.transform(
            F.filter(rule.kind, lambda m: rule.accepts(m["match"])),
            lambda m: F.struct(m["start"].alias("start"), F.lit(rule.name).alias("rule"), m["end"].alias("end")),
        )

    rows = found.select("blob", F.col("missing").alias("rules"), F.concat(*map(spans, rules)).alias("spans"))
    rows.write.mode("append").parquet(ledger)


def find_secrets(
    docs: DataFrame, ledger: str, rules: list[Rule] = RULES, key: str = "doc_id", text: str = "text"
) -> DataFrame:
    """The secrets in every row's text: ``key, blob, spans``.

    ``spans`` is an array of ``start, kind, end`` (characters, end exclusive;
    kind is a place in ``rules``), sorted. ``ledger`` is a folder in shared
    storage; with the same folder, a later call scans only new texts and rules.
    Null texts count as empty. Several rows with one key (versions of a
    document) each get their own findings.
    """
    update_ledger(docs, ledger, rules, text)
    names = F.array(*(F.lit(rule.name) for rule in rules))
    found = (
        docs.sparkSession.read.schema(LEDGER)
        .parquet(ledger)
        .filter(F.size("spans") > 0)
        .select("blob", F.inline("spans"))
        .withColumn("kind", (F.array_position(names, F.col("rule")) - 1).cast("int"))
        .filter("kind >= 0")
        .groupBy("blob")
        .agg(F.array_sort(F.collect_set(F.struct("start", "kind", "end"))).alias("spans"))
    )
    nothing = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return (
        addressed(docs, text, key)
        .drop("text")
        .join(found, "blob", "left")
        .select(key, "blob", F.coalesce("spans", nothing).alias("spans"))
    )


def counted(found: DataFrame, base: int = 3, rules: list[Rule] = RULES, key: str = "doc_id") -> DataFrame:
    """One row per text with the number of matches of the first ``base`` rules, their digest, and all spans as text."""
    kinds = [rule.kind for rule in rules]
    return found.select(
        key,
        *(
            count_kind(F.col("spans"), i).alias(f"n_{kind}")
            for i, kind in enumerate(kinds[:base])
        ),
        F.sha2(listed(F.filter("spans", lambda s: s["kind"] < base), kinds), 256).alias("base_sha256"),
        listed(F.col("spans"), kinds).alias("spans"),
    )
