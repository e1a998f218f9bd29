"""Groups of load shapes keep their laws: whole, none empty, centres are means, and every home is with its nearest centre."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from hearthmeter.operators.load_shapes import group_load_shapes, home_shapes

SHAPES = "home_id long, shape array<double>"


def check_laws(rows, given, k):
    assert sorted(r.home_id for r in rows) == sorted(given)
    groups = {}
    for r in rows:
        groups.setdefault(r.group_no, []).append(r)
    assert sorted(groups) == list(range(1, k + 1))
    centres = {g: np.mean([given[r.home_id] for r in members], 0) for g, members in groups.items()}
    for r in rows:
        far = {g: np.linalg.norm(np.array(given[r.home_id]) - c) for g, c in centres.items()}
        assert r.n_homes == len(groups[r.group_no]) and np.allclose(r.centre, centres[r.group_no], atol=1e-9)
        assert abs(r.distance - far[r.group_no]) < 1e-9 and far[r.group_no] <= min(far.values()) + 0.001


@pytest.mark.parametrize("k", [1, 5])
def test_groups_of_many_shapes(spark, k):
    draw = np.random.default_rng(1)
    given = {i: draw.dirichlet(np.ones(24) * (0.2 + i % 3)).tolist() for i in range(200)}
    check_laws(group_load_shapes(spark.createDataFrame(list(given.items()), SHAPES), k).collect(), given, k)


def test_fewer_shapes_than_groups(spark):
    given = {i: np.eye(24)[i % 3].tolist() for i in range(40)}
    check_laws(group_load_shapes(spark.createDataFrame(list(given.items()), SHAPES), 8).collect(), given, 3)
    assert group_load_shapes(spark.createDataFrame([], SHAPES)).count() == 0


def test_shape_is_the_share_of_each_hour(spark):
    at = lambda h: datetime(2024, 12, 1, h, 30)
    rows = [(1, at(0), 1.0), (1, at(23), 2.0), (1, at(23), 1.0), (1, at(5), -4.0), (1, at(6), None), (1, None, 9.0), (2, at(1), 0.0)]
    found = home_shapes(spark.createDataFrame(rows, "home_id long, ts timestamp_ntz, kwh double")).collect()
    assert [(r.home_id, r.shape) for r in found] == [(1, [0.25, *[0.0] * 22, 0.75])]
