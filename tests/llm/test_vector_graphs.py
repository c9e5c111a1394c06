"""Near-duplicate vectors in several shards, also where a graph has lost some of its vectors."""

from __future__ import annotations

import numpy as np
import plain
import pyarrow as pa

from crease.llm import vector_graphs
from crease.llm.vector_graphs import Graph, near_duplicate_vectors


def test_several_shards(spark, monkeypatch):
    monkeypatch.setattr(vector_graphs, "SHARD_ROWS", 40)
    rng = np.random.default_rng(4)
    centres = rng.normal(size=(12, 8))
    vectors = centres[rng.integers(0, 12, 200)] + rng.normal(size=(200, 8)) / 12
    rows = [(i, v, i % 2) for i, v in enumerate(vectors.tolist())]
    found = near_duplicate_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int"))
    assert sorted(map(tuple, found.collect())) == sorted(plain.near_vectors(rows))


def test_cut_off_vectors_are_compared_without_the_graph():
    vectors = np.eye(3)[[0, 1, 0, 2]]
    lost = Graph(vectors, [{0: np.array([1]), 1: np.array([0]), 2: np.array([0]), 3: np.array([1])}])
    packed = vector_graphs.pickle.dumps((np.arange(4), np.ones(4, dtype=int), (lost.vectors, lost.levels, 0)))
    batch = pa.RecordBatch.from_pydict({"asking": [packed], "asked": [packed]})
    out = next(vector_graphs._search(iter([batch])))
    assert out.column(0).to_pylist() == [[{"id": 0, "n": 1}, {"id": 2, "n": 1}]]


def test_every_two_shards_meet_once_and_a_round_moves_each_only_once(spark):
    shards = spark.createDataFrame(
        [(label, 2, count, n, bytearray([label, n])) for label, count in ((1, 5), (2, 4), (3, 1))
         for n in range(count)], "label int, size int, shards long, shard long, graph binary")
    met = []
    for step in range(3):
        pairs = [(bytes(r[0]), bytes(r[1])) for r in vector_graphs._meetings(shards, step).collect()]
        assert len({a for a, _ in pairs}) == len({b for _, b in pairs}) == len(pairs)
        met += [tuple(sorted(pair)) for pair in pairs]
    assert sorted(met) == sorted({(bytes([label, a]), bytes([label, b])) for label, count in (
        (1, 5), (2, 4), (3, 1)) for a in range(count) for b in range(a, count)})
