"""Approximate nearest neighbours by balanced posting lists.

1. A bounded sample of the vectors is halved again and again into equally large parts.  The
   mean of each part is the centre of one posting list.
2. Every vector goes to the list of its nearest centre.  Vectors near a boundary also go to
   further lists whose centres are hardly farther away.
3. The centres are few enough for memory, where a graph of near centres finds the ones
   nearest to any vector without comparing all.
4. A query reads the lists whose centres are at most so many times as far away as its nearest
   one: few in the middle of a list, more between lists.  That ratio is learnt: some queries
   are first compared with all vectors, and it is set so that it would have found
   :data:`RECALL` of their neighbours.  All vectors of the lists are compared exactly.

The lists are dealt to a fixed number of tasks, and long ones to several.  A task holds a block
of queries and takes in its lists one by one, so a query is sent once to each task and not once
to each list it reads, and each task returns only the nearest of all its lists.  Of equal
vectors only those with the smallest ids can be among the nearest, so no more of them are
indexed, and equal queries are searched once.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.sources.workspace import Workspace

RECALL = 0.98
AUDITED = 100  # queries that are compared with all vectors
LIST_ROWS = 100  # vectors of a list, without those from beyond its boundary
SAMPLE_BYTES = 32 << 20  # of the sample that centres are taken from
SAMPLED = 8  # sampled vectors per centre, at least
COPIES, COPY_REACH = 4, 1.02  # lists of one vector, and how much farther their centres may be
QUERY_BYTES = 64 << 20  # of the queries that one task holds
_PART_ROWS = 4_000  # vectors of a list that go to the same task
_ROUNDING = 1e-12  # more than the relative error of squared distances from products
_TIES = 16


@dataclass
class Centres:
    """Centres of lists with a graph that leads to the ones nearest to a point."""

    points: np.ndarray
    ties: np.ndarray  # of each centre: the nearest others and some far away
    doors: np.ndarray  # centres at which searches start

    @classmethod
    def of(cls, points: np.ndarray) -> Centres:
        count, near = len(points), []
        ranks = np.arange(min(_TIES, count - 1)) + 1
        if count > 4 * _TIES:
            ranks[-2:] = count // 4, count // 2
        for at in range(0, count, 1_000):
            apart = _squares(points[at:at + 1_000], points)
            apart[np.arange(len(apart)), np.arange(at, at + len(apart))] = -1
            near.append(np.argsort(apart, axis=1)[:, ranks])
        return cls(points, np.concatenate(near), np.arange(0, count, max(1, int(count ** 0.5))))

    def nearest(self, points: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centres found and their distances, nearest first, one row per point.

        All points walk at the same time.  Each takes the nearest centre that it knows and
        has not asked yet, and learns of its ties, until the best it knows are all asked.
        Rows are filled up with infinite distances.
        """
        rows, beam = np.arange(len(points)), 2 * count
        seen = np.zeros((len(points), len(self.points)), dtype=bool)
        seen[:, self.doors] = True
        known = np.broadcast_to(self.doors, (len(points), len(self.doors)))
        apart = _squares(points, self.points[self.doors])
        fresh = np.ones(apart.shape, dtype=bool)
        while True:
            order = np.argsort(apart, axis=1, kind="stable")[:, :beam]
            known, apart, fresh = (np.take_along_axis(x, order, 1) for x in (known, apart, fresh))
            ahead = np.where(fresh, apart, np.inf)
            at = ahead.argmin(axis=1)
            walking = np.flatnonzero(np.isfinite(ahead[rows, at]))
            if not len(walking):
                return known[:, :count], np.sqrt(apart[:, :count])
            fresh[rows, at] = False
            new = self.ties[known[rows, at]]
            far = np.full(new.shape, np.inf)
            far[walking] = np.square(
                self.points[new[walking]] - points[walking, None]).sum(axis=2)
            far[seen[rows[:, None], new]] = np.inf
            seen[walking[:, None], new[walking]] = True
            known, apart = np.hstack([known, new]), np.hstack([apart, far])
            fresh = np.hstack([fresh, np.isfinite(far)])


def _squares(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Squared distances of all rows of ``a`` from all rows of ``b``."""
    return np.maximum(np.square(a).sum(axis=1)[:, None] - 2 * a @ b.T + np.square(b).sum(axis=1), 0)


def balanced_centres(points: np.ndarray, lists: int) -> np.ndarray:
    """Means of ``lists`` parts of the points, which are equally large within one point."""
    if lists < 2:
        return points.mean(axis=0, keepdims=True)
    left, mean = lists // 2, points.mean(axis=0)
    one = points[np.square(points - mean).sum(axis=1).argmax()]
    other = points[np.square(points - one).sum(axis=1).argmax()]
    cut = len(points) * left // lists
    for _ in range(5):
        order = np.argsort(points @ (other - one), kind="stable")
        one, other = points[order[:cut]].mean(axis=0), points[order[cut:]].mean(axis=0)
    return np.concatenate([balanced_centres(points[order[:cut]], left),
                           balanced_centres(points[order[cut:]], lists - left)])


def _matrix(vectors: pa.Array, size: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, size)


@dataclass
class Model:
    """Centres for each length of vectors; their lists are numbered on from ``first``."""

    scale: float  # squares of very large values overflow, so centres are found on this scale
    centres: dict[int, Centres]
    first: dict[int, int]

    def lists(self, sizes: np.ndarray, vectors: pa.Array, count: int, own: np.ndarray | None = None,
              least: int = 0) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """(rows, lists, distances) for each length: the nearest lists of each vector, ``count``
        of them or as many more as it takes to hold ``least`` vectors, if ``own`` counts those
        of each list.  Rows are filled up with infinite distances."""
        for size in np.unique(sizes).tolist():
            rows, centres = np.flatnonzero(sizes == size), self.centres[size]
            points = _matrix(vectors.take(pa.array(rows)), size) / self.scale
            near, far = centres.nearest(points, wanted := count)
            while least and wanted < len(centres.points) and (np.where(
                    np.isfinite(far), own[near + self.first[size]], 0).sum(axis=1) < least).any():
                near, far = centres.nearest(points, wanted := 2 * wanted)
            yield rows, near + self.first[size], far


def _sound(vector: Column) -> Column:
    return F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))) & F.exists(
        vector, lambda x: x != 0)


def _fit(rows: DataFrame) -> Model:
    found = rows.groupBy("size").agg(F.count(F.lit(1)).alias("n"), F.max(F.array_max(
        F.transform("vector", F.abs))).alias("most")).collect()
    model = Model(max((r["most"] for r in found), default=1.0), {}, {})
    for size, n, _ in sorted(found):
        wanted = min(n, SAMPLE_BYTES // (8 * size))
        part = F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(1 << 30)) < int((1 << 30) * wanted / n)
        sample = rows.where((F.col("size") == size) & part).select("vector").limit(
            2 * wanted).toArrow().column(0).combine_chunks()
        points = _matrix(sample, size) / model.scale
        if not len(points):  # so few vectors that the sample missed them all
            points = np.zeros((1, size))
        lists = max(1, min(-(-n // LIST_ROWS), len(points) // SAMPLED))
        model.first[size] = sum(len(c.points) for c in model.centres.values())
        model.centres[size] = Centres.of(np.unique(balanced_centres(points, lists), axis=0))
    return model


def nearest_neighbours(vectors: DataFrame, queries: Column, neighbours: int = 10) -> DataFrame:
    """Returns (query_id, rank, vec_id, score): for each row of ``vectors`` (vec_id, embedding)
    that meets the condition ``queries``, the nearest other rows found.

    ``score`` is the Euclidean distance in double precision; at equal distances the smaller
    vec_id comes first.  There are fewer rows than ``neighbours`` only if there are no more
    candidates.  Vectors without an id, null or zero ones, and those with null or non-finite
    components take no part; vectors of different lengths are never compared; repeated rows
    count once.
    """
    work = Workspace(vectors.sparkSession, "vector-search")
    held = vectors.schema["embedding"].dataType.elementType.typeName()
    number = "float" if held == "float" else "double"
    # Negative zeros equal zeros, but not as grouping keys of an array.
    rows = vectors.select("vec_id", F.transform(
        "embedding", lambda x: x.cast(number) + F.lit(0.0).cast(number)).alias("vector"),
        queries.alias("asks")).where(F.col("vec_id").isNotNull() & _sound(F.col("vector"))).select(
        "vec_id", F.size("vector").alias("size"), "vector", "asks")
    copies = Window.partitionBy("vector").orderBy("vec_id")
    candidates = rows.drop("asks").distinct().withColumn("copy", F.row_number().over(copies)).where(
        F.col("copy") <= neighbours + 1).drop("copy")
    candidates = work.write("candidates", candidates)
    model = _fit(candidates)
    lists = work.write("lists", _listed(candidates, model))
    work.remove("candidates")
    sizes = lists.groupBy("list").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("nearest").alias("own"))
    parts = sizes.select("list", F.ceil(F.col("n") / _PART_ROWS).cast("int").alias("parts"))
    own = np.zeros(sum(len(c.points) for c in model.centres.values()), dtype=np.int64)
    for at, count in sizes.select("list", "own").collect():
        own[at] = count

    asking = rows.where("asks").select("vec_id", "size", "vector")
    distinct = asking.groupBy("size", "vector").agg(F.min("vec_id").alias("vec_id")).select(
        F.col("vec_id").cast("long"), "size", "vector")
    reach = _reach(distinct, lists, model, neighbours)
    tasks = 2 * vectors.sparkSession.sparkContext.defaultParallelism
    room = distinct.agg(F.sum(F.col("size") * 8)).first()[0] or 0
    blocks = -(-room // QUERY_BYTES) or 1
    columns = ["task", "list", "vec_id", "vector", "radius"]

    def to_tasks(df: DataFrame, block: Column, task: Column) -> DataFrame:
        return df.withColumn("block", F.explode(block)).withColumn("task", F.explode(task)).withColumn(
            "task", (F.col("block") * tasks + F.col("task")).cast("int")).select(columns)

    held = to_tasks(
        lists.join(F.broadcast(parts), "list").withColumn("radius", F.lit(None).cast("double")),
        F.sequence(F.lit(0), F.lit(blocks - 1)), F.array(F.pmod(
            F.col("list") + F.pmod(F.xxhash64("vec_id"), "parts"), F.lit(tasks))))
    asked = to_tasks(
        _radii(distinct, model, reach, own, neighbours + 1),
        F.array(F.pmod(F.xxhash64("vec_id"), F.lit(blocks))), F.sequence(F.lit(0), F.lit(tasks - 1)))
    found = asked.union(held).repartitionById(blocks * tasks, "task").sortWithinPartitions(
        "task", "list").mapInArrow(
        _comparing(model, neighbours + 1), "asked long, vec_id long, score double").distinct()

    def first(key: str, count: int, df: DataFrame) -> DataFrame:
        order = Window.partitionBy(key).orderBy("score", "vec_id")
        return df.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)

    best = first("asked", neighbours + 1, found).drop("rank")
    same = asking.join(distinct.withColumnRenamed("vec_id", "asked"), ["size", "vector"]).select(
        F.col("vec_id").alias("query_id"), "asked").distinct()
    answers = same.join(best, "asked").where(F.col("query_id") != F.col("vec_id"))
    return first("query_id", neighbours, answers).select("query_id", "rank", "vec_id", "score")


def _listed(rows: DataFrame, model: Model) -> DataFrame:
    """(list, nearest, vec_id, vector): every vector in its own list and those next to it."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 500):
                part = batch.slice(at, 500)
                for rows, lists, far in model.lists(
                        part.column(1).to_numpy(), part.column(2), COPIES):
                    row, place = np.nonzero(np.isfinite(far) & (far <= COPY_REACH * far[:, :1]))
                    taken = part.take(pa.array(rows[row]))
                    yield pa.RecordBatch.from_pydict({
                        "list": pa.array(lists[row, place], pa.int32()), "nearest": pa.array(place == 0),
                        "vec_id": taken.column(0), "vector": taken.column(2)})

    return rows.select(F.col("vec_id").cast("long"), "size", "vector").mapInArrow(
        run, f"list int, nearest boolean, vec_id long, vector {dict(rows.dtypes)['vector']}")


def _reach(queries: DataFrame, lists: DataFrame, model: Model, neighbours: int) -> float:
    """The ratio that finds enough of the neighbours of some queries, which are compared with
    every vector."""
    asked = queries.orderBy(F.xxhash64("vec_id")).limit(AUDITED).toArrow().combine_chunks()
    if not asked.num_rows:
        return 1.0
    ids, sizes = asked.column(0).to_numpy(), asked.column(1).to_numpy()
    points = [v.values.to_numpy().astype(np.float64) for v in asked.column(2)]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lengths = batch.column(2).value_lengths().to_numpy()
            for size in np.unique(lengths).tolist():
                part = batch.filter(pa.array(lengths == size))
                others, rows = part.column(1).to_numpy(), _matrix(part.column(2), size)
                for n in np.flatnonzero(sizes == size).tolist():
                    apart = np.where(others == ids[n], np.inf, distances(rows, points[n]))
                    near = np.argsort(apart, kind="stable")[:neighbours * COPIES]
                    yield pa.RecordBatch.from_pydict({
                        "asked": pa.array(np.full(len(near), n)), "list": part.column(0).take(
                            pa.array(near)), "vec_id": others[near], "score": apart[near]})

    order = Window.partitionBy("asked").orderBy("score", "vec_id")
    found = lists.select("list", "vec_id", "vector").mapInArrow(
        run, "asked long, list int, vec_id long, score double").groupBy("asked", "vec_id", "score").agg(
        F.collect_set("list").alias("lists")).withColumn("rank", F.row_number().over(order)).where(
        (F.col("rank") <= neighbours) & (F.col("score") < float("inf"))).collect()
    ratios = []
    for row in found:
        size = int(sizes[row["asked"]])
        centres, point = model.centres[size], points[row["asked"]][None] / model.scale
        own = centres.points[np.array(row["lists"]) - model.first[size]]
        nearest = centres.nearest(point, 1)[1][0, 0]
        ratios.append(distances(own, point).min() / nearest if nearest else 1.0)
    return float(np.quantile(ratios, RECALL, method="higher")) if ratios else 1.0


def _radii(queries: DataFrame, model: Model, reach: float, own: np.ndarray, least: int) -> DataFrame:
    """(list, vec_id, vector, radius): each query reads the lists with centres within ``radius``.

    They hold at least ``least`` vectors together, if there are so many: ``own`` counts the
    vectors of each list that are nearest to its centre, and so no vector twice.  ``list`` is
    the negative length of the query, which puts queries before all lists.
    """
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 200):
                part = batch.slice(at, 200)
                sizes = part.column(1).to_numpy()
                for rows, lists, far in model.lists(sizes, part.column(2), 8, own, least):
                    held = np.cumsum(np.where(np.isfinite(far), own[lists], 0), axis=1)
                    needed = np.take_along_axis(far, (held < least).sum(axis=1, keepdims=True).clip(
                        max=far.shape[1] - 1), 1)[:, 0]
                    needed[held[:, -1] < least] = np.inf
                    taken = part.take(pa.array(rows))
                    yield pa.RecordBatch.from_pydict({
                        "list": pa.array(-sizes[rows], pa.int32()), "vec_id": taken.column(0),
                        "vector": taken.column(2), "radius": np.maximum(reach * far[:, 0], needed)})

    return queries.mapInArrow(
        run, f"list int, vec_id long, vector {dict(queries.dtypes)['vector']}, radius double")


def distances(rows: np.ndarray, point: np.ndarray) -> np.ndarray:
    """Euclidean distances, also where the squares of differences overflow or vanish."""
    apart = np.abs(rows - point)
    most = apart.max(axis=1, keepdims=True)
    if ((most > 1e150) | ((most > 0) & (most < 1e-150))).any():
        scale = np.where(most > 0, most, 1)
        return np.sqrt(np.square(apart / scale).sum(axis=1)) * scale[:, 0]
    return np.sqrt(np.square(apart).sum(axis=1))


class _Nearest:
    """The nearest vectors that each of some queries of one length has met."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, radii: np.ndarray, scale: float, count: int):
        self.ids, self.points, self.scale, self.count = ids, points, scale, count
        self.scaled = points / scale
        self.squares = np.square(self.scaled).sum(axis=1)
        self.radii = np.square(radii)
        self.near = np.zeros((len(ids), count), dtype=np.int64)
        self.far = np.full((len(ids), count), np.inf)

    def readers(self, centre: np.ndarray) -> np.ndarray:
        """Queries that read the list with this centre."""
        own = np.square(centre).sum()
        apart = self.squares - 2 * self.scaled @ centre + own
        return np.flatnonzero(apart <= self.radii + _ROUNDING * (self.squares + own + self.radii))

    def meet(self, readers: np.ndarray, ids: np.ndarray, vectors: np.ndarray) -> None:
        """Compares some queries with some vectors.

        Products of matrices tell which vectors may be near enough; their distances are then
        worked out one by one."""
        scaled = vectors / self.scale
        squares = np.square(scaled).sum(axis=1)
        least = (1 - _ROUNDING) * (self.squares[readers, None] + squares) - 2 * (
            self.scaled[readers] @ scaled.T)
        limit = np.square(self.far[readers, -1] / self.scale) * (1 + _ROUNDING)
        fresh = np.flatnonzero(np.isinf(limit))
        if len(fresh) and len(ids) > self.count:
            limit[fresh] = np.partition(least[fresh], self.count - 1, axis=1)[:, self.count - 1] + (
                4 * _ROUNDING * (self.squares[readers[fresh]] + squares.max()))
        row, column = np.nonzero(least <= limit[:, None])
        if not len(row):
            return
        apart = distances(vectors[column], self.points[readers[row]])
        changed = np.unique(readers[row])
        old, place = np.nonzero(np.isfinite(self.far[changed]))
        query = np.concatenate([changed[old], readers[row]])
        near = np.concatenate([self.near[changed[old], place], ids[column]])
        far = np.concatenate([self.far[changed[old], place], apart])
        order = np.lexsort([near, far, query])
        query, near, far = query[order], near[order], far[order]
        new = np.ones(len(query), dtype=bool)
        new[1:] = (query[1:] != query[:-1]) | (near[1:] != near[:-1]) | (far[1:] != far[:-1])
        query, near, far = query[new], near[new], far[new]
        rank = np.arange(len(query)) - np.searchsorted(query, query)
        kept = rank < self.count
        self.near[query[kept], rank[kept]] = near[kept]
        self.far[query[kept], rank[kept]] = far[kept]

    def found(self) -> pa.RecordBatch:
        row, place = np.nonzero(np.isfinite(self.far))
        return pa.RecordBatch.from_pydict({
            "asked": self.ids[row], "vec_id": self.near[row, place], "score": self.far[row, place]})


def _comparing(model: Model, count: int):
    """Holds the queries of a task and compares them with the lists after them."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, asked, queries = None, {}, {}
        for batch in batches:
            keys = np.stack([batch.column(k).to_numpy() for k in (0, 1)], axis=1)
            edges = np.flatnonzero((keys[1:] != keys[:-1]).any(axis=1)) + 1
            for a, b in zip([0, *edges], [*edges, batch.num_rows]):
                if keys[a, 0] != task:
                    yield from (near.found() for near in queries.values())
                    task, asked, queries = keys[a, 0], {}, {}
                number, part = int(keys[a, 1]), batch.slice(a, b - a)
                ids, vectors = part.column(2).to_numpy(), part.column(3)
                if number < 0:
                    asked.setdefault(-number, []).append(
                        (ids, _matrix(vectors, -number), part.column(4).to_numpy()))
                    continue
                for size, held in asked.items():
                    queries[size] = _Nearest(*map(np.concatenate, zip(*held)), model.scale, count)
                asked, size = {}, len(vectors[0])
                if size in queries:
                    matrix = _matrix(vectors, size)
                    readers = queries[size].readers(
                        model.centres[size].points[number - model.first[size]])
                    for at in range(0, len(readers), 1_000):
                        for start in range(0, len(ids), 1_000):
                            queries[size].meet(readers[at:at + 1_000], ids[start:start + 1_000],
                                               matrix[start:start + 1_000])
        yield from (near.found() for near in queries.values())

    return run
