"""Personal data in texts: well-formed identifiers, and others in the same contexts.

First, strict patterns find e-mail addresses and network, card and phone
numbers. These are the seeds of a contextual search: the words in front of a
seed ("phone number is ...") are a lexical pattern. A bipartite graph links
patterns with the identifiers seen after them. Spark scores it in rounds: a
pattern is as good as the share of its identifiers that are known to be of one
kind, an identifier is as good as its best pattern. Good patterns then extract
identifiers that no strict pattern accepts, such as a phone number without its
country code. Only column functions, joins and aggregations are used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyho.llm.common import saved
from tallyho.llm.spans import count_kind, kept, listed, with_matches

KINDS = ["email", "ip", "card", "phone"]

# Loops never give back what they matched, and a match starts where a run of its
# characters starts: the same matches as with plain loops, in linear time.
PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[ -]?[0-9])++",
    "phone": r"\+[0-9][ ().0-9-]+[0-9]",
}
# A word with a digit or an at sign. Groups of digits with only blanks, brackets,
# dots or hyphens between them are one identifier; a full stop ends it.
IDENTIFIER = r"(?<!\S)[^\s0-9@]*+(?:[0-9]++(?:(?:(?!\. )[ ().-])++[0-9]++)*+|@)\S*+"
BYTE = "0*([0-9]{1,2}|1[0-9][0-9]|2[0-4][0-9]|25[0-5])"


def digits(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    backwards = F.reverse(number)

    def value(i: Column) -> Column:
        digit = F.substring(backwards, i, F.lit(1)).cast("int")
        return F.when(i % 2 == 1, digit).when(digit > 4, 2 * digit - 9).otherwise(2 * digit)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), lambda total, i: total + value(i)) % 10 == 0


def is_card(match: Column) -> Column:
    number = digits(match)
    return F.when(F.length(number).between(12, 19), passes_luhn(number)).otherwise(False)


TESTS = {
    "email": lambda m: F.lit(True),
    "ip": lambda m: m["match"].rlike(rf"^{BYTE}(\.{BYTE}){{3}}$"),
    "card": lambda m: is_card(m["match"]),
    "phone": lambda m: F.length(digits(m["match"])).between(9, 15),
}


def context(before: Column) -> Column:
    """The last one or two words of ``before``, in lower case; empty if there are none."""
    return F.lower(F.trim(F.regexp_replace(F.regexp_extract(before, r"(?:\S+\s+)?\S+\s*$", 0), r"[\s\d]+", " ")))


def strict_spans(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``row, key, base`` (spans by kind) and ``mentions``: identifiers with their
    contexts, of a known kind or (kind null) outside all strict matches."""
    texts = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("text"))
    found = with_matches(texts, "text", PATTERNS | {"word": IDENTIFIER}).drop("text")
    spans = found.withColumns({f"{kind}_spans": kept(F.col(kind), i, TESTS[kind]) for i, kind in enumerate(KINDS)})
    spans = spans.withColumn("base", F.array_sort(F.concat(*(f"{kind}_spans" for kind in KINDS))))

    def mention(m: Column, kind: Column) -> Column:
        return F.struct(
            m["start"].alias("start"),
            m["end"].alias("end"),
            kind.cast("int").alias("kind"),
            F.lower(m["match"]).alias("value"),
            context(m["before"]).alias("context"),
        )

    def seeds(i: int, kind: str) -> Column:
        accepted = F.filter(kind, lambda m: F.exists(f"{kind}_spans", lambda s: s["start"] == m["start"]))
        return F.transform(accepted, lambda m: mention(m, F.lit(i)))

    def meets(m: Column) -> Column:
        return F.exists("base", lambda s: (s["start"] < m["end"]) & (m["start"] < s["end"]))

    def starts_free(m: Column) -> Column:
        return m["match"].contains(" ") & ~F.exists("base", lambda s: (s["start"] <= m["start"]) & (m["start"] < s["end"]))

    def groups_in_front(m: Column) -> Column:
        """The groups of an identifier before the first strict match in it."""
        first = F.array_min(F.transform(F.filter("base", lambda s: s["start"] > m["start"]), lambda s: s["start"]))
        free = F.regexp_extract(F.left(m["match"], (first - m["start"]).cast("int")), r"^(.*\S)\s+\S*$", 1)
        return F.struct(m["start"].alias("start"), (m["start"] + F.char_length(free)).alias("end"), free.alias("match"), m["before"].alias("before"))

    spans = spans.withColumn("cut", F.filter("word", lambda m: meets(m) & starts_free(m)))
    in_front = F.when(F.size("cut") > 0, F.filter(F.transform("cut", groups_in_front), lambda m: m["match"] != "")).otherwise(F.col("cut"))
    outside = F.concat(F.filter("word", lambda m: ~meets(m)), in_front)
    others = F.transform(outside, lambda m: mention(m, F.lit(None)))
    mentions = F.filter(F.concat(*(seeds(i, kind) for i, kind in enumerate(KINDS)), others), lambda m: m["context"] != "")
    return saved(
        spans.select(F.monotonically_increasing_id().alias("row"), key, "base", mentions.alias("mentions")), "strict-spans"
    )


def scored_patterns(mentions: DataFrame, rounds: int, least_seen: int, least_score: float) -> DataFrame:
    """Trusted patterns and their kinds: ``context, kind, score``.

    A pattern's score for a kind is the summed confidence of its distinct
    identifiers over their number plus one. It is trusted from ``least_score``
    on if its identifiers weigh at least ``least_seen``. Identifiers that a
    trusted pattern extracts take over its score and count in the next round.
    """
    graph = mentions.groupBy("context", "value").agg(F.min("kind").alias("kind")).checkpoint()
    sizes = graph.groupBy("context").agg(F.count("*").alias("size"))
    known = graph.filter("kind IS NOT NULL").select("value", "kind").distinct().withColumn("confidence", F.lit(1.0))
    trusted = None
    for _ in range(rounds):
        trusted = (
            graph.select("context", "value")
            .join(known, "value")
            .groupBy("context", "kind")
            .agg(F.sum("confidence").alias("weight"))
            .filter(F.col("weight") >= least_seen)
            .join(sizes, "context")
            .select("context", "kind", (F.col("weight") / (F.col("size") + 1)).alias("score"))
            .filter(F.col("score") >= least_score)
        )
        extracted = graph.join(trusted.withColumnRenamed("kind", "as"), "context").select("value", F.col("as").alias("kind"), F.col("score").alias("confidence"))
        known = known.union(extracted).groupBy("value", "kind").agg(F.max("confidence").alias("confidence")).checkpoint()
    return trusted


def find_personal_data(
    docs: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    rounds: int = 2,
    least_seen: int = 4,
    least_score: float = 0.75,
) -> DataFrame:
    """All spans of personal data in every row's text: ``key, base, spans``.

    Both are arrays of ``start, kind, end`` (characters, end exclusive; kind is
    a place in KINDS), sorted. ``base`` has what the strict patterns accept;
    ``spans`` adds identifiers (four or more digits, or an at sign) that follow
    a trusted pattern. Null texts count as empty. Rows with repeated or null
    keys each get their own result.
    """
    found = strict_spans(docs, key, text)
    mentions = found.select("row", F.explode("mentions").alias("m")).select("row", "m.*")
    trusted = scored_patterns(mentions, rounds, least_seen, least_score)
    unseen = mentions.filter(
        F.col("kind").isNull() & ((F.length(digits(F.col("value"))) >= 4) | F.col("value").contains("@"))
    ).drop("kind")
    best = Window.partitionBy("context").orderBy(F.desc("score"), "kind")
    chosen = trusted.withColumn("place", F.row_number().over(best)).filter("place = 1").select("context", "kind")
    more = (
        unseen.join(chosen, "context").groupBy("row").agg(F.collect_list(F.struct("start", "kind", "end")).alias("more"))
    )
    nothing = F.array().cast("array<struct<start:bigint,kind:int,end:bigint>>")
    return found.join(more, "row", "left").select(
        key, "base", F.array_sort(F.concat("base", F.coalesce("more", nothing))).alias("spans")
    )


def counted(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """One row per text with the strict matches per kind, their digest, and all spans as text."""
    return found.select(
        key,
        *(
            count_kind(F.col("base"), i).alias(f"n_{kind}")
            for i, kind in enumerate(KINDS)
        ),
        F.sha2(listed(F.col("base"), KINDS), 256).alias("base_sha256"),
        listed(F.col("spans"), KINDS).alias("spans"),
    )
