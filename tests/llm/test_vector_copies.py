"""Near copies of vectors against comparing all pairs."""

import numpy as np
import pytest

from ledgerline.llm import vector_copies
from ledgerline.llm.vector_copies import similar_vectors

SCHEMA = "id long, v array<double>"


def expected(rows, least=0.9):
    good = [(i, np.array(v)) for i, v in rows if v and None not in v and np.isfinite(v).all() and any(v)]
    x = np.array([v / np.linalg.norm(v) for _, v in good])
    links = x @ x.T >= least
    np.fill_diagonal(links, False)
    names = [i for i, _ in good]
    first = np.array(names)
    for _ in good:
        first = np.array([min([first[k], *first[links[k]]]) for k in range(len(good))])
    out = {i: (0, i) for i, _ in rows}
    return out | {i: (int(n), int(f)) for i, n, f in zip(names, links.sum(1), first)}


def clusters(rng, sizes, noise, width=24):
    parts = [rng.normal(size=(1, width)) + spread * rng.normal(size=(n, width)) for n, spread in sizes]
    return np.vstack([*parts, rng.normal(size=(noise, width))])


@pytest.mark.parametrize("block", [1024, 64])
def test_equals_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(vector_copies, "BLOCK", block)
    rng = np.random.default_rng(2)
    # Groups of two to 150 near copies, some so loose that not all of their members link, and equal vectors.
    x = clusters(rng, [(2, 0.1)] * 20 + [(30, 0.15), (150, 0.2), (90, 0.35), (40, 0.3)], 800)
    x = np.vstack([x, x[:60], 3 * x[60:90]])
    rows = [(int(i), v.tolist()) for i, v in zip(rng.permutation(len(x)), x)]
    found = {r.id: (r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA), recall=0.999).collect()}
    wanted = expected(rows)
    assert sum(found[i] == w for i, w in wanted.items()) >= 0.995 * len(rows)
    assert all(found[i][0] <= w[0] for i, w in wanted.items())


def test_lists_full_of_links_reach_further(spark):
    """Two tight groups touch at their rims only, while each member's nearest others are all in its own group."""
    rng = np.random.default_rng(5)
    axis = np.zeros((2, 16))
    axis[:, 0], axis[:, 1] = 1, (-0.2, 0.2)
    x = np.vstack([axis[0] + 0.02 * rng.normal(size=(40, 16)), axis[1] + 0.02 * rng.normal(size=(40, 16))])
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    found = {r.id: (r.n_links, r.component_id) for r in similar_vectors(spark.createDataFrame(rows, SCHEMA)).collect()}
    assert found == expected(rows)


def test_odd_vectors(spark):
    assert similar_vectors(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None), (2, []), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (6, [float("inf"), 0.0]), (7, [1.0, 0.0]), (8, [2e300, 0.0]), (9, [0.0, 5e-300]), (9, [0.0, 5e-300])]
    found = sorted(tuple(r) for r in similar_vectors(spark.createDataFrame([(*r, 0) for r in rows], SCHEMA + ", label int")).collect())
    assert found == [*((i, 0, i) for i in range(1, 7)), (7, 1, 7), (8, 1, 7), (9, 1, 9), (9, 1, 9)]
