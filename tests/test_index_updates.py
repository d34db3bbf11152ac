"""Changes to a saved search index: replaced, removed and returning pages, and restarts."""

import math

import pytest

from tallyho.operators.index_updates import IndexHistory


def test_index_follows_changes_and_restarts(spark, tmp_path):
    def pages(*rows):
        return spark.createDataFrame(rows, "line_id long, doc_id string, text string")

    def weights(number):
        return {(r.doc_id, r.word): r.weight for r in history.weights(number).collect()}

    history = IndexHistory(spark, str(tmp_path))
    history.apply(0, pages=pages((1, "a", "old old"), (2, "b", "tree house"), (3, "a", "tree tree sun"), (4, "c", "")))
    # "a" has the text of its last line only; the empty page counts as a page.
    third = {("a", "tree"): 2 / 3 * math.log(3 / 2), ("a", "sun"): math.log(3) / 3}
    assert weights(0) == pytest.approx(third | {("b", "tree"): math.log(3 / 2) / 2, ("b", "house"): math.log(3) / 2})

    history.apply(1, pages=pages((5, "b", "sun")))
    history.apply(2, removed=spark.createDataFrame([("a",), ("unknown",)], "doc_id string"))
    assert weights(2) == pytest.approx({("b", "sun"): math.log(2)})

    # A change set that was cut off before its summary is applied again as a whole.
    back = pages((6, "a", "sun moon"))
    history.apply(3, pages=back)
    want = weights(3)
    for part in (tmp_path / "summary" / "change=3").iterdir():
        part.unlink()
    assert not history.applied(3)
    history.apply(3, pages=back)
    assert weights(3) == want == pytest.approx({("a", "sun"): math.log(3 / 2) / 2, ("a", "moon"): math.log(3) / 2, ("b", "sun"): math.log(3 / 2)})
    history.apply(3, pages=pages((7, "d", "never read")))  # applied before
    assert weights(3) == want
