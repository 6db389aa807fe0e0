"""Page scores against the solution of their equations. All steps but those of the test tables are made up."""

import numpy as np
import pytest

from quarry.plans import pages, visitors
from tests.compare import data_dir

SCHEMA = "from_page string, to_page string, transitions bigint, sessions bigint"


def solved(steps, follow):
    names = sorted({page for s in steps for page in s[:2] if page is not None})
    place, size = {page: i for i, page in enumerate(names)}, len(names)
    moves = np.zeros((size, size))
    for source, target, n in (s[:3] for s in steps):
        if source is not None and target is not None:
            moves[place[target], place[source]] += n
    sums = moves.sum(axis=0)
    moves = np.where(sums > 0, moves / np.where(sums > 0, sums, 1), 1 / size)
    return dict(zip(names, np.linalg.solve(np.eye(size) - follow * moves, np.full(size, (1 - follow) / size))))


def check(found, steps, follow=pages.FOLLOW):
    scores = {r.page: r.score for r in found.collect()}
    assert scores == pytest.approx(solved(steps, follow), rel=0.001)
    assert sum(scores.values()) == pytest.approx(1, rel=0.001) and min(scores.values()) > 0


@pytest.mark.parametrize("steps", [
    [(None, "/only", 3, 3), ("/only", None, 3, 3)],
    [(None, "/a", 5, 5), ("/a", "/a", 4, 1), ("/a", "/b", 1, 1), ("/b", None, 1, 1), (None, "/alone", 2, 2), ("/alone", None, 2, 2)],
    # visitors go back and forth between one page and all others, so the scores swing for many rounds
    [s for i in range(30) for s in (("/", f"/{i}", i + 1, 1), (f"/{i}", "/", 7, 1))],
    [(f"/{i}", f"/{i + 1}", 1, 1) for i in range(40)] + [("", "/0", 1, 1)],
], ids=["one page", "reloads and a page without steps", "star", "chain"])
def test_scores_solve_their_equations(spark, steps):
    check(pages.page_importance_of(spark.createDataFrame(steps, SCHEMA)), steps)


def test_share_that_follows_steps(spark):
    steps = [("/a", "/b", 2, 1), ("/a", "/c", 1, 1), ("/c", "/a", 1, 1)]
    for follow in (0.0, 0.5):
        check(pages.page_importance_of(spark.createDataFrame(steps, SCHEMA), follow), steps, follow)


def test_no_steps(spark):
    assert pages.page_importance_of(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_scores_of_the_log(spark, scale):
    steps = [tuple(r) for r in visitors.page_transitions(spark, data_dir(scale)).collect()]
    check(pages.page_importance(spark, data_dir(scale)), steps)
