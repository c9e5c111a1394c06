"""Near-duplicate embeddings, found with navigable small-world graphs.

Vectors with the same label are dealt into shards.  Each shard gets a hierarchical graph:
every vector is tied to near and diverse neighbours, and a few of them also to others far
away on upper levels.  For every two shards of a label, the vectors of one search the graph of
the other: each walks down the levels towards itself and, on the lowest, goes on as long as it
meets vectors that are similar enough.  An exact count follows every search, and vectors that
the walk has missed are added.

Shards meet in rounds: in round k every shard searches the one k places further on.  A round
moves each shard once, and its files go before the next begins, so disk use grows with the
vectors and not with the pairs of shards.

Every link is confirmed by its cosine in double precision.  Equal vectors are one vector
with a count throughout, and a search returns counts and a spanning forest instead of
pairs, so groups of many copies stay small.
"""

from __future__ import annotations

import heapq
import pickle
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.components import connected_components
from crease.sources.workspace import Workspace

SIMILARITY = 0.98
SHARD_ROWS = 2_000
NEIGHBOURS = 12
BEAM = 48
_SLACK = 0.01  # how far below the threshold a walk still goes on


class Graph:
    """A hierarchical navigable small-world graph over unit vectors."""

    def __init__(self, vectors: np.ndarray, levels: list[dict[int, np.ndarray]], top: int = 0):
        self.vectors, self.levels, self.top = vectors, levels, top

    @classmethod
    def build(cls, vectors: np.ndarray, seed: int = 0) -> Graph:
        heights = np.minimum(np.random.default_rng(seed).geometric(
            1 - 1 / NEIGHBOURS, len(vectors)), 6)
        graph = cls(vectors, [{} for _ in range(heights.max(initial=1))])
        for node, height in enumerate(heights.tolist()):
            graph._add(node, height)
        return graph

    def _add(self, node: int, height: int) -> None:
        start, own = self.top, self.vectors[node]
        for level in range(len(self.levels) - 1, -1, -1):
            ties = self.levels[level]
            if ties:
                start = start if start in ties else next(iter(ties))
                near = self.walk(own, start, BEAM if level < height else 1, level)
                start = near[0][1]
            else:
                near = []
            if level < height:
                ties[node] = self._diverse(own, np.array([n for _, n in near], dtype=np.int64))
                for other in ties[node].tolist():
                    more = np.append(ties[other], node)
                    limit = NEIGHBOURS * (2 if level == 0 else 1)
                    ties[other] = more if len(more) <= limit else self._diverse(
                        self.vectors[other], more)
        if height == len(self.levels):
            self.top = node

    def _diverse(self, own: np.ndarray, nodes: np.ndarray) -> np.ndarray:
        """Near nodes that are not nearer to one chosen before, filled up with the nearest."""
        nodes = nodes[np.argsort(-(self.vectors[nodes] @ own), kind="stable")]
        near, between = self.vectors[nodes] @ own, self.vectors[nodes] @ self.vectors[nodes].T
        chosen = []
        for k in range(len(nodes)):
            if len(chosen) < NEIGHBOURS and (not chosen or between[k, chosen].max() < near[k]):
                chosen.append(k)
        rest = [k for k in range(len(nodes)) if k not in chosen][:max(0, NEIGHBOURS // 2 - len(chosen))]
        return nodes[chosen + rest]

    def walk(self, own: np.ndarray, start: int, beam: int, level: int, floor: float = 2.0
             ) -> list[tuple[float, int]]:
        """The nearest nodes of a level, nearest first: ``beam`` of them, and all that are at
        least ``floor`` similar and can be reached through such nodes."""
        ties, first = self.levels[level], float(self.vectors[start] @ own)
        seen, ahead, best, close = {start}, [(-first, start)], [(first, start)], []
        while ahead:
            similarity, node = heapq.heappop(ahead)
            if -similarity < best[0][0] and len(best) >= beam and -similarity < floor:
                break
            close.append((-similarity, node))
            new = [n for n in ties[node].tolist() if n not in seen]
            if not new:
                continue
            seen.update(new)
            for s, n in zip((self.vectors[new] @ own).tolist(), new):
                if len(best) < beam or s > best[0][0] or s >= floor:
                    heapq.heappush(ahead, (-s, n))
                    heapq.heappush(best, (s, n))
                    if len(best) > beam:
                        heapq.heappop(best)
        return sorted({*best, *close}, reverse=True)

    def near(self, own: np.ndarray, beam: int) -> np.ndarray:
        """Nodes with at least the wanted similarity."""
        start = self.top
        for level in range(len(self.levels) - 1, 0, -1):
            if start in self.levels[level]:
                start = self.walk(own, start, 1, level)[0][1]
        found = self.walk(own, start, beam, 0, SIMILARITY - _SLACK)
        nodes = np.array([n for _, n in found])
        return nodes[self.vectors[nodes] @ own >= SIMILARITY]


def _units(vectors: np.ndarray) -> np.ndarray:
    vectors = vectors.astype(np.float64)
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)  # squares of very large values overflow
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build(rows: pd.DataFrame) -> pd.DataFrame:
    vectors = np.stack(rows["embedding"].to_numpy())
    graph = Graph.build(_units(vectors))
    levels = [{node: ties.astype(np.int32) for node, ties in level.items()} for level in graph.levels]
    packed = pickle.dumps((rows["id"].to_numpy(), rows["copies"].to_numpy(),
                           (vectors, levels, graph.top)))
    return rows[["label", "size", "shards", "shard"]].iloc[:1].assign(graph=[packed])


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Searches one shard's graph for another's vectors, or for its own: link counts of both,
    and edges that join whatever the links join."""
    for batch in batches:
        for asking, asked in zip(batch.column(0), batch.column(1)):
            ids, own_copies, (own, _, _) = pickle.loads(asking.as_py())
            others, copies, (vectors, levels, top) = pickle.loads(asked.as_py())
            own, graph = _units(own), Graph(_units(vectors), levels, top)
            itself = np.array_equal(ids, others)
            counts, back = np.zeros(len(ids), dtype=int), np.zeros(len(others), dtype=int)
            leader, edges = {}, []

            def lead(node: int) -> int:
                while leader.setdefault(node, node) != node:
                    leader[node] = node = leader[leader[node]]
                return node

            for n, i in enumerate(ids.tolist()):
                if n % 500 == 0:
                    similar = own[n:n + 500] @ graph.vectors.T >= SIMILARITY
                found, close = graph.near(own[n], BEAM), np.flatnonzero(similar[n % 500])
                if len(found) < len(close):
                    found = np.union1d(found, close)
                found = found[others[found] != i]
                counts[n] = copies[found].sum()
                if not itself:
                    back[found] += own_copies[n]
                for other in others[found].tolist():
                    if (a := lead(i)) != (b := lead(other)):
                        leader[a] = b
                        edges.append({"a": i, "b": other})
            links = [*zip(ids.tolist(), counts.tolist()), *zip(others.tolist(), back.tolist())]
            yield pa.RecordBatch.from_arrays([
                pa.array([[{"id": i, "n": c} for i, c in links if c]],
                         pa.list_(pa.struct([("id", pa.int64()), ("n", pa.int64())]))),
                pa.array([edges], pa.list_(pa.struct([("a", pa.int64()), ("b", pa.int64())])))],
                names=["counts", "edges"])


def _meetings(graphs: DataFrame, step: int) -> DataFrame:
    """(asking, asked): each shard with the one ``step`` places further on in its label, so that
    every two shards meet in one direction and one step only."""
    if not step:
        return graphs.select("graph").repartition(
            graphs.sparkSession.sparkContext.defaultParallelism * 2).select(
            F.col("graph").alias("asking"), F.col("graph").alias("asked"))
    half = F.lit(2 * step)
    asking = graphs.where((half < F.col("shards")) | (half == F.col("shards")) & (
        F.col("shard") < step)).select("label", "size", F.pmod(
            F.col("shard") + step, "shards").alias("shard"), F.col("graph").alias("asking"))
    return asking.join(graphs.select("label", "size", "shard", F.col("graph").alias("asked")),
                       ["label", "size", "shard"]).select("asking", "asked")


def near_duplicate_vectors(vectors: DataFrame) -> DataFrame:
    """Returns (vec_id, n_links, component_id, kept) for every row of ``vectors``
    (vec_id, embedding, label).

    Vectors are linked if their labels are equal and their cosine is at least 0.98.  Those
    without a label, and null or zero vectors or ones with null or non-finite components,
    are linked with nothing.  ``component_id`` is the least vec_id that links reach, the
    vector itself included, and ``kept`` marks the vector with that id.
    """
    work = Workspace(vectors.sparkSession, "vector-graphs")
    held = vectors.schema["embedding"].dataType.elementType.typeName()
    number = "float" if held == "float" else "double"
    value = F.transform("embedding", lambda x: x.cast(number))
    sound = F.forall(value, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        value, lambda x: x != 0)
    # Negative zeros equal zeros, but not as grouping keys of an array.
    rows = vectors.select("vec_id", "label", F.when(F.col("label").isNotNull() & sound, F.transform(
        value, lambda x: x + F.lit(0.0).cast(number))).alias("embedding"))
    distinct = work.write("distinct", rows.where(F.col("embedding").isNotNull()).groupBy(
        "label", "embedding").agg(F.min("vec_id").alias("id"), F.count(F.lit(1)).alias("copies")
                                  ).withColumn("size", F.size("embedding")))
    sizes = distinct.groupBy("label", "size").agg(
        F.ceil(F.count(F.lit(1)) / SHARD_ROWS).alias("shards"))
    sharded = distinct.join(F.broadcast(sizes), ["label", "size"]).withColumn(
        "shard", F.pmod(F.xxhash64("id"), "shards"))
    kind = dict(vectors.dtypes)["label"]
    graphs = work.write("graphs", sharded.groupBy("label", "size", "shards", "shard").applyInPandas(
        _build, f"label {kind}, size int, shards long, shard long, graph binary"))
    most = graphs.agg(F.max("shards")).first()[0] or 0
    steps = [f"found{step}" for step in range(most // 2 + 1)]
    for step, name in enumerate(steps):
        work.write(name, _meetings(graphs, step).mapInArrow(
            _search, "counts array<struct<id:long,n:long>>, edges array<struct<a:long,b:long>>"))
    work.remove("graphs")
    found = work.read(*steps)
    links = found.select(F.explode("counts").alias("c")).groupBy(F.col("c.id").alias("id")).agg(
        F.sum("c.n").alias("links"))
    groups = connected_components(found.select(F.explode("edges").alias("e")).select("e.*"))
    known = distinct.join(links, "id", "left").join(groups, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("links"),
        F.coalesce("component", "id").alias("component"))
    component = F.coalesce("component", "vec_id")
    return rows.join(known, ["label", "embedding"], "left").select(
        "vec_id", F.coalesce("links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), (F.col("vec_id") == component).alias("kept"))
