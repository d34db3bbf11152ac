"""Related categories with crowded pages against a comparison of all pairs."""

import random

import pytest

from tallyho.operators.related import related_sets


def all_pairs(links: set[tuple[str, str]], k: int) -> set[tuple]:
    pages: dict[str, set[str]] = {}
    for page, category in links:
        pages.setdefault(category, set()).add(page)
    rows = set()
    for a in pages:
        near = [(-len(pages[a] & pages[b]) / len(pages[a] | pages[b]), b) for b in pages if b != a and pages[a] & pages[b]]
        rows |= {(a, i + 1, b, len(pages[a] & pages[b]), -j) for i, (j, b) in enumerate(sorted(near)[:k])}
    return rows


@pytest.mark.parametrize("crowded", [0, 3, 1000])
def test_crowded_pages_lose_no_related_category(spark, tmp_path, crowded):
    pick = random.Random(crowded)
    links = {(f"p{int(pick.random() ** 3 * 25)}", f"c{int(pick.random() ** 2 * 40):02}") for _ in range(260)}
    links |= {("everything", f"c{i:02}") for i in range(45)} | {("alone", "only here")}
    table = spark.createDataFrame(sorted(links) * 2, "doc_id string, category string")
    found = related_sets(spark, table, str(tmp_path), 5, crowded)
    assert set(map(tuple, found.collect())) == all_pairs(links, 5)
