"""Words one letter apart against a comparison of all pairs; all words are made up for the tests."""

import random
import zlib
from collections import Counter
from re import findall

import pytest

from tallyho.llm import jobs, spelling


def one_edit(a: str, b: str) -> bool:
    if len(a) < len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    return len(a) == len(b) + 1 and any(a[:i] + a[i + 1 :] == b for i in range(len(a)))


def usual_forms(counts: dict[str, int], times: int = 2) -> dict[str, tuple]:
    near = {w: [x for x in counts if one_edit(w, x)] for w in counts}
    best = {w: min(near[w], key=lambda x: (-counts[x], x)) for w in counts if near[w]}
    form = {w: f for w, f in best.items() if counts[f] >= times * counts[w]}

    def root(w: str) -> str:
        return root(form[w]) if w in form else w

    return {w: (form.get(w), root(w), n, len(near[w]), counts[form[w]] if w in form else None) for w, n in counts.items()}


def found_forms(spark, counts) -> dict[str, tuple]:
    table = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {r[0]: tuple(r)[1:] for r in spelling.spelling_variants(table).collect()}


@pytest.mark.parametrize("alphabet", ["ab", "abcdeé𝒳"])
def test_forms_equal_a_comparison_of_all_pairs(spark, alphabet):
    pick = random.Random(len(alphabet))
    words = {"".join(pick.choices(alphabet, k=pick.randint(2, 8))) for _ in range(150)}
    words |= {w[:-1] for w in words if len(w) > 2}
    counts = {w: pick.choice([1, 1, 2, 3, 4, 8, 20]) for w in sorted(words)}
    assert found_forms(spark, counts) == usual_forms(counts)


def test_very_long_words_and_chains_of_forms(spark):
    long = "ab" * 20_000
    counts = {"hause": 1, "haus": 2, "haut": 4, "hat": 8, long: 9, long[:-1]: 3, long[:7000] + "x" + long[7001:]: 2}
    found = found_forms(spark, counts)
    assert found == usual_forms({w: n for w, n in counts.items() if len(w) < 9}) | {
        long: (None, long, 9, 2, None),
        long[:-1]: (long, long, 3, 1, 9),
        long[:7000] + "x" + long[7001:]: (long, long, 2, 1, 9),
    }


def test_no_words(spark):
    assert found_forms(spark, {}) == {}
    assert found_forms(spark, {"lonely": 3}) == {"lonely": (None, "lonely", 3, 0, None)}


def test_the_job_misspells_and_counts_whole_texts(spark, tmp_path):
    pick = random.Random(5)
    names = ["".join(pick.choices("aeinrstÉÀ", k=6)) for _ in range(30)]
    texts = [" ".join(pick.choices(names, k=60)) + ". Ärger-ÄRGER, naïve÷2" for _ in range(60)] + [None, "", "  "]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    docs.write.parquet(str(tmp_path / "documents.parquet"))
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    counts: Counter = Counter()
    for i, text in enumerate(texts):
        for run in findall("[A-Za-zÀ-ÿ]+", (text or "").translate(lower)):
            h = zlib.crc32(f"{i}:{run}".encode())
            counts[run if h % 97 else run[: h % len(run)] + run[h % len(run) + 1 :]] += 1
    kept = {w: n for w, n in counts.items() if len(w) >= 5 and n >= 3}
    expected = sorted(((w, *rest) for w, rest in usual_forms(kept).items()), key=lambda r: r[0])
    got = jobs.spelling_forms(spark, str(tmp_path))
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == expected
    assert any(row[1] for row in expected)
