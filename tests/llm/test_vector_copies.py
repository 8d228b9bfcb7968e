"""Near-duplicate vectors against a comparison of all pairs."""

import numpy as np
import pytest

from tablewright.llm import vector_copies

SCHEMA = "vec_id long, embedding array<float>, label string"


def expected(rows, threshold=0.9):
    """Links and components by comparing every pair in double precision."""
    fit = [(i, np.array(v, np.float32).astype(float)) for i, v, _ in rows if i is not None and v and None not in v and len(v) == 16]
    fit = [(i, v / np.linalg.norm(v)) for i, v in fit if np.isfinite(v).all() and v.any()]
    ids, matrix = np.array([i for i, _ in fit]), np.stack([v for _, v in fit])
    linked = matrix @ matrix.T >= threshold
    component, before = ids.copy(), None
    while before is None or (component != before).any():
        before, component = component, np.array([component[row].min() for row in linked])
    alone = [(i, 0, i, i is not None) for i, *_ in rows if i not in set(ids.tolist())]
    return sorted([*zip(ids.tolist(), (linked.sum(1) - 1).tolist(), component.tolist(), (ids == component).tolist()), *alone], key=str)


@pytest.fixture(scope="module")
def rows():
    """Made-up vectors: chains of near copies around the threshold, many equal ones, and odd rows."""
    rng = np.random.default_rng(3)
    rows = [rng.standard_normal(16) for _ in range(120)]
    for spread in (0.02, 0.08, 0.12, 0.2):
        base = rng.standard_normal(16)
        rows += [base + spread * np.sqrt(2) * rng.standard_normal(16) for _ in range(60)]
    rows += [rows[0]] * 50 + [rows[1] * 7]
    order = rng.permutation(len(rows)).tolist()
    rows = [(i, rows[k].tolist(), "x") for i, k in enumerate(order)]
    inf, nan = float("inf"), float("nan")
    odd = [None, [], [0.0] * 16, [nan] + [1.0] * 15, [inf] * 16, [None] + [1.0] * 15, [1.0] * 3, [1e-30] * 16, [1e30] * 16]
    return rows + [(1000 + i, v, None) for i, v in enumerate(odd)] + [(None, [1.0] * 16, "x")]


@pytest.mark.parametrize("tile, strip", [(8192, 256), (50, 7)])
def test_equals_comparing_all_pairs(spark, rows, monkeypatch, tile, strip):
    monkeypatch.setattr(vector_copies, "TILE", tile)
    monkeypatch.setattr(vector_copies, "STRIP", strip)
    found = vector_copies.vector_copies(spark.createDataFrame(rows, SCHEMA).repartition(3)).collect()
    assert sorted(map(tuple, found), key=str) == expected(rows)


def test_empty_table_and_far_tiles(spark, monkeypatch):
    assert vector_copies.vector_copies(spark.createDataFrame([], SCHEMA)).count() == 0
    monkeypatch.setattr(vector_copies, "TILE", 20)
    rng = np.random.default_rng(1)
    rows = [(i, (np.eye(16)[i % 4] + 0.01 * rng.standard_normal(16)).tolist(), "x") for i in range(100)]
    found = vector_copies.vector_copies(spark.createDataFrame(rows, SCHEMA)).collect()
    assert {(r.vec_id % 4, r.component_id, r.n_links) for r in found} == {(k, k, 24) for k in range(4)}


def test_rounding_errors_bound_the_products():
    rng = np.random.default_rng(5)
    rows = vector_copies.unit(rng.standard_normal((300, 64)) * rng.gamma(0.2, 1, (300, 64)))
    codes, step, error = vector_copies.quantise(rows)
    rounded = codes * step[:, None].astype(float)
    bound = error[:, None] + error + error[:, None] * error
    assert (np.abs(rounded @ rounded.T - rows @ rows.T) <= bound + 1e-12).all()
