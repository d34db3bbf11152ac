"""Tokenising and stemming as Column expressions (JVM-side, no Python UDFs)."""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F


def tokens(text: Column) -> Column:
    """Lower-case ASCII word tokens in text order.

    Every character other than ASCII a-z / A-Z becomes a space *before*
    lower-casing, so 'Café' gives 'caf' and letters that lower-case into
    ASCII (the Kelvin sign, dotted capital I) are still dropped.
    Null text gives null; text without letters gives an empty array.
    """
    ascii_only = F.lower(F.regexp_replace(text, r"[^A-Za-z]+", " "))
    return F.regexp_extract_all(ascii_only, F.lit("[a-z]+"), 0)


# Porter (1980), steps 1a, 1b and 1c, for lower-case ASCII words.
#
# A vowel is a, e, i, o, u, or a y after a consonant; every other letter is a
# consonant. "+" marks the place of a removed -ed or -ing until it is tidied up.
VOWEL = "(?:[aeiou]|(?<=[b-df-hj-np-tv-xz])y)"
CONSONANT = "(?:[b-df-hj-np-tv-xz]|(?<![b-df-hj-np-tv-xz])y)"
PORTER_STEP1 = [
    # 1a: plurals
    ("(ss|i)es$", "$1"),
    ("(?<=[a-rt-z])s$", ""),
    # 1b: -eed after a vowel and a consonant; -ed and -ing after a vowel
    (f"^({CONSONANT}*{VOWEL}+{CONSONANT}.*ee)d$", "$1"),
    (f"^(?!.*eed$)({CONSONANT}*{VOWEL}.*)(?:ed|ing)$", "$1+"),
    (r"(at|bl|iz)\+$", "$1e"),
    (r"([b-df-hjkmnp-rtvwx])\1\+$", "$1"),
    (rf"^({CONSONANT}+{VOWEL}(?![wxy]){CONSONANT})\+$", "$1e"),
    (r"\+$", ""),
    # 1c: a final y after a vowel
    (f"^({CONSONANT}*{VOWEL}.*)y$", "$1i"),
]
STEP1_ENDINGS = "s", "ed", "ing", "y"  # step 1 leaves all other words as they are


def porter_step1(word: Column) -> Column:
    """Porter steps 1a, 1b and 1c: game, gaming, gamed and games all give game.
    The word ``s``, which would vanish, stays."""
    stemmed = word
    for ending, stem in PORTER_STEP1:
        stemmed = F.regexp_replace(stemmed, ending, stem)
    has_ending = reduce(or_, [word.endswith(ending) for ending in STEP1_ENDINGS])
    return F.when(has_ending, stemmed).otherwise(word)
