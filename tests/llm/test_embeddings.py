"""Embedding operators against brute force, on small vectors made up here."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from touchline.llm import balltree, negatives, vectors, whitening
from touchline.sources.tables import ship_package

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, part int, low string"


def made_up_rows(n: int = 900, dim: int = 8) -> list[tuple]:
    """Clustered vectors with many copies, a null vector, bad entries, null labels and a repeated row."""
    draw = np.random.default_rng(5)
    middles = draw.normal(size=(12, dim))
    rows = middles[draw.integers(0, 12, n)] + 0.4 * draw.normal(size=(n, dim))
    rows[draw.random(n) < 0.3] = rows[0]
    rows[:5] = 0
    out = [(i, [float(np.float32(c)) for c in r], int(draw.integers(3)), "x", 1, "y") for i, r in enumerate(rows)]
    bad = [None, [], [None] * dim, [float("nan")] * dim, [float("inf")] + [0.0] * (dim - 1)]
    out += [(n + i, v, 1, None, None, None) for i, v in enumerate(bad)]
    return [*out, (n + 9, out[7][1], None, "x", 1, "y"), out[20], (None, out[7][1], 1, "x", 1, "y")]


@pytest.fixture(scope="module")
def table(spark):
    ship_package(spark)
    return spark.createDataFrame(made_up_rows(), SCHEMA).repartition(5)


@pytest.fixture
def small_tiles(monkeypatch):
    """Several shards, parts, leaves and clusters even for the small table."""
    for module, name, size in [(vectors, "PART_ROWS", 40), (balltree, "SHARD_ROWS", 90), (negatives, "SHARD_ROWS", 90)]:
        monkeypatch.setattr(module, name, size)


def whole(scale: int, labelled: bool = False) -> dict:
    """Usable rows as whole numbers, by id."""
    found = {}
    for i, v, label, *_ in made_up_rows():
        if i is not None and v and None not in v and np.isfinite(v).all() and not (labelled and label is None):
            found[i] = (np.floor(np.array(v) * scale).astype(int), label)
    return found


def ranked(found: dict, query: int, allowed) -> list[tuple[int, int]]:
    scored = [(-int(found[query][0] @ v), i) for i, (v, label) in found.items() if i != query and allowed(label)]
    return [(i, -s) for s, i in sorted(scored)]


def test_most_similar_equals_brute_force(table, small_tiles):
    found = whole(1024)
    want = {(q, n + 1, i, s) for q in found if q % 10 == 0 for n, (i, s) in enumerate(ranked(found, q, lambda _: True)[:10])}
    got = balltree.most_similar(table, F.col("vec_id") % 10 == 0)
    assert got.columns == ["query_id", "rank", "vec_id", "score"]
    rows = [tuple(r) for r in got.collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_tree_leaves_hold_all_rows_within_their_balls(monkeypatch):
    monkeypatch.setattr(balltree, "LEAF_ROWS", 10)
    points = np.random.default_rng(2).integers(-1000, 1000, (333, 5))
    order, centres, radii = balltree.grow_tree(points)
    assert sorted(order) == list(range(333))
    levels = balltree._levels(333)
    for level in range(levels + 1):
        edges = balltree._edges(333, level)
        for node, (a, b) in enumerate(zip(edges, edges[1:]), 2**level - 1):
            assert np.sqrt(((points[order[a:b]] - centres[node]) ** 2).sum(axis=1)).max() <= radii[node] + 1e-9
    asked = np.random.default_rng(3).normal(size=(7, 5))
    bounds = balltree._leaf_bounds(asked, 333, centres, radii)
    for leaf, (a, b) in enumerate(zip(edges, edges[1:])):
        assert ((asked @ points[order[a:b]].T).max(axis=1) <= bounds[:, leaf]).all()


def test_tree_search_skips_leaves_that_cannot_win(monkeypatch):
    import pandas as pd

    monkeypatch.setattr(balltree, "LEAF_ROWS", 10)
    seen = []
    monkeypatch.setattr(balltree, "products", lambda a, b: seen.append(len(b)) or vectors.products(a, b))
    draw = np.random.default_rng(4)
    points = np.repeat(draw.integers(-1000, 1000, (8, 8)), 40, axis=0) + draw.integers(-9, 9, (320, 8))
    tree = balltree._tree_of_shard(pd.DataFrame({"shard": 0, "vec_id": np.arange(320), "vec": list(points)})).iloc[0]
    best = vectors.Best(np.array([balltree.LEAST]), np.array([balltree.MOST]), 3)
    balltree.search_tree(tree, pd.DataFrame({"vec": [points[0]]}), best)
    assert sum(seen) < 100
    assert list(best.row) == sorted(range(320), key=lambda i: (-int(points[i] @ points[0]), i))[:3]


def test_hard_negatives_equal_brute_force(table, small_tiles, monkeypatch):
    monkeypatch.setattr(negatives, "CLUSTER_ROWS", 5)
    monkeypatch.setattr(negatives, "STRIDE", 16)
    found, want = whole(256, labelled=True), set()
    for q in (i for i in found if i % 10 == 0):
        own = found[q][1]
        others = ranked(found, q, lambda label: label != own)
        for positive, p in ranked(found, q, lambda label: label == own)[:5]:
            near = [(i, s) for i, s in others if 80 * p <= 100 * s <= 100 * p][:5]
            want |= {(q, positive, n + 1, i, p, s) for n, (i, s) in enumerate(near)}
    got = negatives.hard_negatives(table, F.col("vec_id") % 10 == 0, F.col("label"))
    rows = [tuple(r) for r in got.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score").collect()]
    assert len(rows) == len(want) and set(rows) == want


def test_candidate_bounds_hold_for_every_member():
    draw = np.random.default_rng(6)
    members, rows = draw.normal(size=(30, 6)) + 2, draw.normal(size=(200, 6)) * 50
    rows[0] = 0
    directions, _ = negatives._directions(members)
    bounds = negatives.score_bounds(directions, *negatives._directions(rows))
    assert ((directions @ rows.T).max(axis=0) <= bounds + 1e-9).all()


def test_products_are_exact_for_large_numbers():
    a = np.array([[2**40 + 1, 3]])
    assert vectors.products(a, np.array([[2**20 + 1, 5]]))[0, 0] == (2**40 + 1) * (2**20 + 1) + 15


@pytest.mark.parametrize("dim", [1, 2, 7, 30])
def test_rank_one_changes_give_the_spectrum(dim):
    rows = np.floor(np.random.default_rng(dim).normal(size=(80, dim)) * 9)
    rows[10:30] = rows[0]
    rows[:, -1] = 4
    parts = []
    with np.errstate(all="ignore"):
        for some in (rows[:33], rows[33:]):
            parts.append(whitening.Spectrum(0, some[0], np.zeros(dim), np.eye(dim)))
            for row in some:
                parts[-1].add(1, row)
        parts[0].combine(parts[1])
    whole_, off = parts[0], rows - rows.mean(axis=0)
    assert np.allclose(whole_.vectors.T @ whole_.vectors, np.eye(dim), atol=1e-12)
    assert np.allclose(whole_.vectors @ np.diag(whole_.values) @ whole_.vectors.T, off.T @ off, atol=1e-8)


def test_a_change_leaves_its_input_alone():
    values, vectors_ = np.array([1.0, 1.0, 3.0]), np.eye(3)
    values.flags.writeable = vectors_.flags.writeable = False
    found, turned = whitening.rank_one_change(values, vectors_, np.array([1.0, 2.0, 0.0]))
    assert np.allclose(turned @ np.diag(found) @ turned.T, np.diag([1.0, 1.0, 3.0]) + np.outer([1, 2, 0], [1, 2, 0]))


def test_whitening_equals_direct_decomposition(table):
    rows = [(i, tuple(int(np.floor(c * 64)) + 1_000_000 for c in v)) for i, v, *_ in made_up_rows()
            if v and None not in v and np.isfinite(v).all()]
    distinct = np.array(sorted({x for _, x in rows}))
    n, sums = len(distinct), distinct.sum(axis=0)
    off = distinct - distinct.mean(axis=0)
    variance, axes = np.linalg.eigh(off.T @ off / n)
    variance, axes = variance[::-1], axes[:, ::-1]
    got = whitening.whiten(table, n_components=6).collect()
    assert len(got) == 6 * len(rows)
    by_id = dict(rows)
    signs = {}
    for r in sorted(got, key=lambda r: -abs(r.whitened)):
        if r.vec_id is None:
            continue
        x, c = np.array(by_id[r.vec_id]), r.component - 1
        assert r.n == n and r.deviation == int(((n * x - sums) ** 2).sum())
        want = (x - sums / n) @ axes[:, c] / np.sqrt(variance[c])
        assert r.whitened * signs.setdefault(c, np.sign(want * r.whitened)) == pytest.approx(want, abs=1e-7)
        assert r.explained == pytest.approx(variance[c] / variance.sum(), rel=1e-9)
        assert r.identity_error < 1e-9


def test_empty_and_equal_vectors(spark, table):
    none = table.where("false")
    every = F.col("vec_id") >= 0
    assert balltree.most_similar(none, every).collect() == []
    assert negatives.hard_negatives(none, every, F.col("label")).collect() == []
    assert whitening.whiten(none).collect() == []
    same = spark.createDataFrame([(i, [1.0, 2.0], 0, None, None, None) for i in range(4)], SCHEMA)
    assert whitening.whiten(same).collect() == []
    assert [r.vec_id for r in balltree.most_similar(same, F.col("vec_id") == 1).orderBy("rank").collect()] == [0, 2, 3]
