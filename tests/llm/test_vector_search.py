"""Nearest neighbours by posting lists against brute force."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from crease.llm.vector_search import (
    Centres, Model, _comparing, balanced_centres, nearest_neighbours)

SCHEMA = "vec_id long, embedding array<float>, list string, part int"


def brute_force(rows: list[tuple], asks, count: int = 10) -> dict[int, list[tuple]]:
    """(vec_id, distance) of each query's nearest rows, nearest first."""
    sound = {(i, tuple(v)) for i, v in rows if i is not None and v
             and all(x is not None and np.isfinite(x) for x in v) and any(v)}
    out = {}
    for query, own in sound:
        if asks(query):
            apart = sorted((float(np.linalg.norm(np.subtract(own, v))), i) for i, v in sound
                           if i != query and len(v) == len(own))
            out[query] = [(i, d) for d, i in apart[:count]]
    return out


def found(spark, rows: list[tuple], every: int) -> dict[int, list[tuple]]:
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    out = {}
    for query, rank, other, score in nearest_neighbours(
            table, F.col("vec_id") % every == 0).orderBy("query_id", "rank").collect():
        assert rank == len(out.setdefault(query, [])) + 1
        out[query].append((other, score))
    return out


def test_odd_rows_and_ties(spark):
    rows = [(i, [float(i % 4), 1.0]) for i in range(60)]  # many equal vectors: smallest ids first
    rows += [(100, None), (105, []), (110, [0.0, 0.0]), (115, [1.0, None]), (None, [1.0, 1.0]),
             (120, [float("nan"), 1.0]), (125, [float("inf"), 1.0]), (130, [-0.0, 1.0]),
             (135, [1.0, 2.0, 3.0]), (140, [1.0, 2.0, 4.0]), (5, [1.0, 1.0]), (145, [3e38, 1.0])]
    expected = brute_force(rows, lambda i: i % 5 == 0)
    got = found(spark, rows, 5)
    assert got.keys() == {q for q, near in expected.items() if near}
    for query, near in got.items():
        assert [i for i, _ in near] == [i for i, _ in expected[query]]
        assert [d for _, d in near] == pytest.approx([d for _, d in expected[query]])


def test_empty_table(spark):
    assert found(spark, [], 5) == {}


def test_recall_over_many_lists(spark):
    rng = np.random.default_rng(3)
    groups = rng.normal(size=(40, 16))
    vectors = (groups[rng.integers(0, 40, 4000)] + rng.normal(size=(4000, 16)) / 2).astype("f4")
    rows = list(enumerate(vectors.astype(float).tolist()))
    expected, got = brute_force(rows, lambda i: i % 80 == 0), found(spark, rows, 80)
    hits = [len({i for i, _ in got[q]} & {i for i, _ in near}) for q, near in expected.items()]
    assert all(len(near) == 10 for near in got.values())
    assert sum(hits) >= 9 * len(hits)


def test_centres_are_balanced_and_found():
    points = np.random.default_rng(5).normal(size=(5000, 8))
    centres = Centres.of(balanced_centres(points, 300))
    near, _ = centres.nearest(points[:500], 5)
    apart = np.linalg.norm(points[:500, None] - centres.points, axis=2)
    assert (near[:, 0] == apart.argmin(axis=1)).mean() > 0.97


def test_a_task_returns_the_nearest_of_all_its_lists_once():
    rng = np.random.default_rng(6)
    points = rng.normal(size=(400, 4))
    centres = balanced_centres(points, 20)
    lists = np.linalg.norm(points[:, None] - centres, axis=2).argmin(axis=1)
    order = np.argsort(lists, kind="stable")
    asked = points[:5] + 0.01
    batch = pa.RecordBatch.from_pydict({
        "task": pa.array([0] * 405, pa.int32()),
        "list": pa.array([-4] * 5 + lists[order].tolist(), pa.int32()),
        "vec_id": pa.array([*range(1000, 1005), *order.tolist()], pa.int64()),
        "vector": pa.array([*asked.tolist(), *points[order].tolist()], pa.list_(pa.float64())),
        "radius": pa.array([100.0] * 5 + [None] * 400)})
    parts = [batch.slice(at, 50) for at in range(0, 405, 50)]
    rows = [r for b in _comparing(Model(1.0, {4: Centres.of(centres)}, {4: 0}), 3)(iter(parts))
            for r in b.to_pylist()]
    assert len(rows) == 15
    for n, point in enumerate(asked):
        apart = np.linalg.norm(points - point, axis=1)
        got = sorted((r["score"], r["vec_id"]) for r in rows if r["asked"] == 1000 + n)
        assert [i for _, i in got] == apart.argsort()[:3].tolist()
