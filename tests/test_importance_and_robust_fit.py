"""Importance of linked nodes, and the line that odd fares do not bend, against plain NumPy."""

import numpy as np
import pytest

from tallyho.operators.robust import fit_robust_line
from tallyho.plans import categories, regression

from .builders import trip_line, write_lines


def solved_importance(links: set[tuple[str, str]]) -> dict[tuple[str, str], float]:
    nodes = sorted({("page", p) for p, _ in links} | {("category", c) for _, c in links})
    place = {node: i for i, node in enumerate(nodes)}
    joined = np.zeros((len(nodes), len(nodes)))
    for page, category in links:
        a, b = place["page", page], place["category", category]
        joined[a, b] = joined[b, a] = 1
    spread = joined / joined.sum(axis=0)
    scores = np.linalg.solve(np.eye(len(nodes)) - 0.85 * spread, np.full(len(nodes), 0.15 / len(nodes)))
    return dict(zip(nodes, scores, strict=True))


@pytest.mark.parametrize("tables", ["odd", "sf0.001"])
def test_importance_solves_its_equations(spark, odd, tables):
    folder = odd.replace("/odd", f"/{tables}")
    links = {(r.doc_id, r.category) for r in categories.parse_category_links(spark, folder).collect() if r.category}
    want = solved_importance(links)
    got = {(r.kind, r.name): r.score for r in categories.page_category_importance(spark, folder).collect()}
    assert got.keys() == want.keys() and len(got) > 10
    assert max(abs(got[k] / want[k] - 1) for k in want) < 0.001


def test_importance_of_small_link_tables(spark, tmp_path):
    write_lines(spark, str(tmp_path), "category_lines", ['"a","a"', '"a","a"', '"b",""', "no comma"])
    got = {(r.kind, r.name): r.score for r in categories.page_category_importance(spark, str(tmp_path)).collect()}
    assert got == {("page", "a"): pytest.approx(0.5, rel=1e-3), ("category", "a"): pytest.approx(0.5, rel=1e-3)}
    write_lines(spark, str(tmp_path / "none"), "category_lines", ["no comma"])
    assert categories.page_category_importance(spark, str(tmp_path / "none")).collect() == []


def settled_line(x: np.ndarray, y: np.ndarray) -> tuple[float, float, float]:
    """Scale and line renewed in turn, the line each time to the end."""
    slope, intercept = np.polyfit(x, y, 1)
    for _ in range(60):
        scale = np.median(np.abs(y - slope * x - intercept)) / 0.6745
        for _ in range(60):
            off = np.abs(y - slope * x - intercept) / scale
            weight = np.sqrt(np.minimum(1, 1.345 / np.maximum(off, 1e-300)))
            slope, intercept = np.polyfit(x, y, 1, w=weight)
    return slope, intercept, scale


def test_line_and_scale_fit_each_other(spark, tmp_path, odd):
    got = regression.fit_fare_distance_robust(spark, odd, out=str(tmp_path)).first()
    trips = regression._points(spark, odd).toPandas().to_numpy(float)
    want = settled_line(trips[:, 0], trips[:, 1])
    assert got.n == len(trips)
    assert (got.slope, got.intercept, got.scale) == pytest.approx(want, rel=1e-6)
    far = np.abs(trips[:, 1] - want[0] * trips[:, 0] - want[1]) > 6 * want[2]
    assert spark.read.parquet(str(tmp_path / "odd_trips")).count() == far.sum()


def test_a_line_that_most_trips_lie_on_wins(spark, tmp_path):
    points = [(i / 10, 2.5 + i / 4, 1) for i in range(1, 52)] + [(90.0 + i, 3.0 * i, 1) for i in range(49)]
    fit = fit_robust_line(spark.createDataFrame(points, "x double, y double, n long"))
    assert (fit.n, fit.scale) == (100, 0.0) and (fit.slope, fit.intercept) == pytest.approx((2.5, 2.5))
    # Nothing to fit: no trips, or one distance only.
    for lines in (["junk"], [trip_line(fare="5.00"), trip_line(fare="9.00")]):
        folder = str(tmp_path / str(len(lines)))
        write_lines(spark, folder, "trip_lines", lines)
        got = regression.fit_fare_distance_robust(spark, folder).first()
        assert tuple(got) == (len(lines) if len(lines) > 1 else 0, None, None, None)
