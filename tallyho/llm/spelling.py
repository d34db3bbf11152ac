"""Spelling variants: words that differ by one letter, found by walking a trie.

The trie is a table of edges, built level by level; an edge leads from a node,
over a letter and the letters that all words below share, to the next node.
Beside it moves a frontier of states (word, position, node, edits), also a
table. At each level the states are joined with the edges of their nodes: a
state goes on along its own next letter, or spends its one edit on another
letter. States that reach the end of another word with one edit are neighbours.

Words are walked forwards and backwards. An edit lies in one half of a word, so
in one of the two directions the first half is the same in both words, and
edits are tried only below it, where few branches are left.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyho.llm.common import lower_ascii, saved

RUN = r"[A-Za-zÀ-ÿ]+"


def letters(word: Column, start: Column, count: Column | None = None) -> Column:
    """``count`` letters (default: the rest) of ``word`` after its first ``start``."""
    return F.substr(word, start + 1, F.greatest(count, F.lit(0)) if count is not None else None)


def shared_length(a: Column, b: Column) -> Column:
    """How many letters two different words have in common at their start."""
    each = [F.regexp_extract_all(w, F.lit("(?s)."), 0) for w in (a, b)]
    same = F.zip_with(*each, lambda x, y: F.coalesce(x == y, F.lit(False)))
    return (F.array_position(same, False) - 1).cast("int")


def trie_edges(states: DataFrame) -> DataFrame:
    """The edges below the nodes at which words (states without edits) stand:
    ``at, letter, to, first, words``.

    ``at`` is the node, ``letter`` is empty where a word ends. ``first`` is the first of the words
    below, and ``to`` the number of letters up to the next node, or to the end
    of the only word.
    """
    own = letters(F.col("word"), F.col("depth"), F.lit(1))
    below = states.filter("edits = 0").groupBy("node", own.alias("letter"))
    groups = below.agg(F.min("word").alias("first"), F.max("word").alias("last"), F.count("*").alias("words"))
    to = F.when(F.col("words") == 1, F.length("first")).otherwise(shared_length(F.col("first"), F.col("last")))
    return groups.select(F.col("node").alias("at"), "letter", to.alias("to"), "first", "words")


def next_states(states: DataFrame, edges: DataFrame) -> DataFrame:
    """All states one edge further. ``skipped`` counts letters of the word that the trie path lacks."""
    word, depth, letter = F.col("word"), F.col("depth"), F.col("letter")
    place = depth + F.col("skipped")
    own, following = letters(word, place, F.lit(1)), letters(word, place + 1, F.lit(1))
    may_edit = (F.col("edits") == 0) & (depth >= F.col("fixed")) & (own != "") & (letter != own)
    # Each pair with a replaced letter is found once, from the word whose letter comes first.
    replaced, deleted = may_edit & (letter > own), may_edit & (letter == following)
    rest = F.col("to") - depth - 1

    def fits(skipped: Column) -> Column:
        return letters(word, depth + skipped + 1, rest) == letters(F.col("first"), depth + 1, rest)

    way = F.array_compact(
        F.array(
            F.when((letter == own) & fits(F.col("skipped")), F.struct(F.col("skipped").alias("skipped"), F.col("edits").alias("edits"))),
            F.when(replaced & fits(F.lit(0)), F.struct(F.lit(0).alias("skipped"), F.lit(1).alias("edits"))),
            F.when(deleted & fits(F.lit(1)), F.struct(F.lit(1).alias("skipped"), F.lit(1).alias("edits"))),
        )
    )
    return (
        states.join(edges, (F.col("node") == F.col("at")) & ((letter == own) | replaced | deleted))
        .select("backwards", "word", "fixed", "node", "letter", "to", "first", "words", F.inline(way))
        .select(
            "backwards", "word", "fixed", F.xxhash64("node", "letter").alias("node"), F.col("to").alias("depth"),
            "skipped", "edits", F.when(F.col("words") == 1, F.col("first")).alias("end"),
        )
        .filter(F.col("end").isNull() | ((F.col("edits") == 1) & (F.length("word") - F.col("skipped") == F.length("end"))))
    )


def near_words(words: DataFrame) -> DataFrame:
    """``word, other`` for all pairs (in both orders) that differ by exactly one
    inserted, deleted or replaced letter.

    ``words`` has one column of distinct words. The number of levels is the
    number of branches on the longest path.
    """
    word = words.select(F.col(words.columns[0]).alias("word"))
    half = F.floor(F.length("word") / 2).cast("int")
    both = word.select(F.lit(False).alias("backwards"), "word", half.alias("fixed")).union(
        word.select(F.lit(True), F.reverse("word"), F.length("word") - half)
    )
    shortest = word.agg(F.min(F.length("word"))).first()[0] or 0
    start = F.lit(shortest // 2)  # so many first letters are never edited: they name the first nodes
    states = both.select(
        "*", F.xxhash64("backwards", F.substr("word", F.lit(1), start)).alias("node"), start.alias("depth"),
        F.lit(0).alias("skipped"), F.lit(0).alias("edits"), F.lit(None).cast("string").alias("end"),
    )
    states, ends = saved(states, "trie-frontier"), []
    while not states.isEmpty():
        reached = saved(next_states(states, trie_edges(states)), "trie-frontier")
        ends.append(reached.filter("end is not null").select("backwards", "word", "end"))
        states = reached.filter("end is null")
    if not ends:
        return word.select("word", F.col("word").alias("other")).limit(0)
    found = ends[0]
    for more in ends[1:]:
        found = found.union(more)
    a, b = (F.when(F.col("backwards"), F.reverse(c)).otherwise(F.col(c)) for c in ("word", "end"))
    pairs = found.select(a.alias("word"), b.alias("other")).distinct()
    return pairs.union(pairs.select("other", "word"))


def word_counts(docs: DataFrame, key: str = "doc_id", text: str = "text", misspell: int | None = None) -> DataFrame:
    """``word, n``: the words (runs of Latin letters, A-Z in lower case) of all whole texts.

    With ``misspell``, about one of so many words of a document loses a letter,
    always the same one: this gives known variants to measure the search with.
    Null texts have no words.
    """
    runs = docs.select(F.col(key).cast("string").alias("key"), F.explode(F.regexp_extract_all(lower_ascii(F.col(text)), F.lit(RUN), 0)).alias("word"))
    if misspell:
        h = F.crc32(F.concat(F.coalesce("key", F.lit("")), F.lit(":"), "word").cast("binary"))
        at = (h % F.length("word")).cast("int")
        shorter = F.concat(F.substr("word", F.lit(1), at), F.substr("word", at + 2))
        runs = runs.withColumn("word", F.when(h % misspell == 0, shorter).otherwise(F.col("word")))
    return runs.groupBy("word").agg(F.count("*").alias("n"))


def last_forms(forms: DataFrame) -> DataFrame:
    """``word, root`` for the rows ``word, form``: the form's form and so on, to the last.

    Counts at least double from form to form, so no path is longer than 63
    steps; every round doubles the steps taken.
    """
    jumps = forms.select("word", F.col("form").alias("root"))
    while True:
        further = jumps.select(F.col("word").alias("root"), F.col("root").alias("next"))
        longer = saved(jumps.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "last-forms")
        jumps = longer.select("word", "root")
        if longer.filter("moved").isEmpty():
            return jumps


def spelling_variants(counts: DataFrame, times: int = 2) -> DataFrame:
    """Each word's usual form: ``word, form, root, n, n_near, form_n``.

    ``counts`` has distinct words and their counts ``n``. ``form`` is the most
    frequent word one letter away (ties: first in code-point order) if it is at
    least ``times`` as frequent, else null; ``root`` is the last of the forms
    that follow from the word (the word itself if it has none). An empty table
    gives an empty result; null words are left out.
    """
    counts = saved(counts.filter("word is not null").select("word", "n"), "spelling-words")
    other = counts.select(F.col("word").alias("other"), F.col("n").alias("other_n"))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), F.col("other"))).alias("best")
    near = near_words(counts.select("word")).join(other, "other").groupBy("word").agg(F.count("*").alias("n_near"), best)
    usual = -F.col("best.rank") >= times * F.col("n")
    judged = saved(
        counts.join(near, "word", "left").select(
            "word", F.when(usual, F.col("best.other")).alias("form"), "n",
            F.coalesce("n_near", F.lit(0)).alias("n_near"), F.when(usual, -F.col("best.rank")).alias("form_n"),
        ),
        "spelling-forms",
    )
    roots = last_forms(judged.filter("form is not null"))
    return judged.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
