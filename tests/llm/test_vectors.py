"""Clustering and hard negatives against plain loops over all pairs, on small vectors built here."""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pytest

from hearthmeter.llm import hard_negatives, vector_clusters

DIMS = 6
SCHEMA = "vec_id long, label int, embedding array<float>, cluster string, id string, anchor string"


@pytest.fixture(scope="module")
def vectors() -> list[tuple[int | None, int | None, list[float | None] | None]]:
    """Loose groups, many copies of one vector, and rows that can't take part."""
    rng = np.random.default_rng(3)
    centers = rng.normal(size=(5, DIMS))
    rows = [(i, int(k := rng.integers(5)), (centers[k] + 0.4 * rng.normal(size=DIMS)).tolist()) for i in range(400)]
    rows += [(i, i % 3, centers[0].tolist()) for i in range(400, 600)]
    nan, inf = float("nan"), float("inf")
    rows += [(700, 1, None), (701, 1, []), (702, 1, [1.0] * (DIMS - 1)), (703, 1, [None] + [1.0] * (DIMS - 1)),
             (704, 1, [nan] * DIMS), (705, 1, [inf] * DIMS), (710, None, [0.5] * DIMS), (720, 2, [0.0] * DIMS)]
    return rows


def usable(vectors):
    """(id, label, whole numbers) of the complete vectors."""
    full = [(i, k, v) for i, k, v in vectors if v and len(v) == DIMS and None not in v and np.isfinite(v).all()]
    return [(i, k, np.floor(256 * np.array(v, np.float32).astype(float)).astype(int)) for i, k, v in full]


def table(spark, vectors):
    return spark.createDataFrame([(*row, "a", "b", "c") for row in vectors], SCHEMA).repartition(3)


@pytest.mark.parametrize("pivots", [1, 4, 64])
def test_clusters_match_a_plain_loop(spark, vectors, pivots):
    found = vector_clusters.cluster_vectors(table(spark, vectors), clusters=7, rounds=3, dims=DIMS, seed="s", pivots=pivots)
    kept = usable(vectors)
    x = np.array([v for _, _, v in kept])
    start = sorted(range(len(kept)), key=lambda r: sha256(f"s:{kept[r][0]}".encode()).hexdigest())[:7]
    centroids = x[start]
    for _ in range(3):
        label = ((x[:, None] - centroids) ** 2).sum(2).argmin(1)
        centroids = np.array([x[label == k].sum(0) // (label == k).sum() if (label == k).any() else c for k, c in enumerate(centroids)])
    far = ((x[:, None] - centroids) ** 2).sum(2)
    assert found.centroids.tolist() == centroids.tolist()
    assert {tuple(r) for r in found.members.collect()} == {(i, int(d.argmin()), int(d.min())) for (i, _, _), d in zip(kept, far, strict=True)}


def test_clusters_of_few_equal_and_no_vectors(spark):
    same = [(1, 0, [0.5] * DIMS), (1, 0, [0.5] * DIMS), (None, 0, [0.5] * DIMS)]
    found = vector_clusters.cluster_vectors(table(spark, same), clusters=4, dims=DIMS)
    assert len(found.centroids) == 2
    assert sorted(found.members.collect(), key=str) == sorted([(1, 0, 0), (1, 0, 0), (None, 0, 0)], key=str)
    empty = vector_clusters.cluster_vectors(table(spark, [(1, 0, None)]), dims=DIMS)
    assert empty.members.collect() == [] and len(empty.centroids) == 0


def test_bounds_hold_and_rule_centroids_out():
    rng = np.random.default_rng(8)
    x, c = rng.integers(-200, 200, (300, 16)), rng.integers(-200, 200, (20, 16))
    true = vector_clusters.squared_distances(x, c)
    assert (true == ((x[:, None] - c) ** 2).sum(2)).all()
    # One pivot more than dimensions: the projection loses nothing.
    for size in (1, 3, 17):
        simplex = vector_clusters.Simplex(x[:40], size)
        a, b = simplex.apexes(x), simplex.apexes(c)
        mirrored = b * np.append(np.ones(b.shape[1] - 1), -1)
        assert (((a[:, None] - b) ** 2).sum(2) <= true + 1e-3).all()
        assert (((a[:, None] - mirrored) ** 2).sum(2) >= true - 1e-3).all()
        left = vector_clusters.may_be_nearest(a, b)
        assert left[np.arange(300), true.argmin(1)].all()
    assert left.mean() < 0.1


@pytest.mark.parametrize(("block", "dense"), [(1 << 14, 1 / 16), (5, 0.0), (5, 1.0)])
def test_hard_negatives_match_a_plain_loop(spark, vectors, block, dense, monkeypatch):
    monkeypatch.setattr(hard_negatives, "DENSE", dense)
    found = hard_negatives.mine_negatives(table(spark, vectors), "vec_id % 40 = 0", dims=DIMS, block=block)
    kept = [(i, k, v) for i, k, v in usable(vectors) if k is not None]
    expected = []
    for anchor, label, v in kept:
        if anchor % 40:
            continue
        ranked = sorted((-int(v @ w), i, k) for i, k, w in kept if i != anchor)
        for minus, positive, _ in [r for r in ranked if r[2] == label][:5]:
            near = [(i, -s) for s, i, k in ranked if k != label and 50 * -minus <= 100 * -s <= 95 * -minus][:3]
            expected += [(anchor, positive, n + 1, i, -minus, s) for n, (i, s) in enumerate(near)]
    assert len(expected) > 100
    assert sorted(map(tuple, found.collect())) == sorted(expected)


def test_hard_negatives_without_partners(spark):
    lonely = [(0, 1, [1.0] * DIMS), (1, 2, [0.9] * DIMS), (40, None, [1.0] * DIMS)]
    assert hard_negatives.mine_negatives(table(spark, lonely), "vec_id % 40 = 0", dims=DIMS).collect() == []
    assert hard_negatives.mine_negatives(table(spark, lonely), "vec_id < 0", dims=DIMS).collect() == []
    assert hard_negatives.mine_negatives(table(spark, []), "true", dims=DIMS).collect() == []


def test_segment_bounds_enclose_products():
    rng = np.random.default_rng(4)
    x = (rng.normal(size=(200, 12)) * np.geomspace(200, 1, 12)).astype(int)
    rotation = hard_negatives.fit_rotation(x)
    assert np.allclose(rotation @ rotation.T, np.eye(12))
    summary, true, spread = hard_negatives.Summary.of(x, rotation), x @ x.T, []
    for m, d in zip(summary.means, summary.deviations, strict=True):
        assert (np.abs(true - m @ m.T) <= d @ d.T + 1e-6).all()
        spread.append((d @ d.T).mean())
    # Long segments hold the widest directions, so the bounds are tight from the first level on.
    assert spread[1] < spread[0] < np.abs(true).mean() / 5
