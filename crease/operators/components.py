"""Connected components of an edge list of any size.

The edge list is rewritten until it is a forest of stars whose centres are the
least vertex of each component.  Each round does two rewrites: every vertex
first ties its larger neighbours, then its smaller ones, to the least vertex it
knows.  The number of edges never grows, so a vertex with very many neighbours
costs no more than its edges, and the number of rounds grows with the logarithm
of the vertex count rather than with the longest path.

Each round is written below the shared checkpoint folder and read back, which
keeps plans short and limits what a lost executor costs; the round before it is then
removed.  Its tasks are as many as
the edges need, so that a small graph doesn't leave thousands of tiny shuffle files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from crease.sources.workspace import Workspace


TASK_EDGES = 500_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Returns (id, component) for every vertex of ``edges``, an undirected (a, b) list.

    ``component`` is the least vertex that links reach, the vertex itself
    included.  Edges with a null end are ignored; a vertex linked only with
    itself is its own component.
    """
    rounds = Workspace(edges.sparkSession, "components")
    known = edges.where(F.col("a").isNotNull() & F.col("b").isNotNull())
    pairs = known.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v")).distinct()
    step, before = 0, None
    while True:
        seen = Observation(f"components{step}")
        mark = F.xxhash64("u", "v")
        stars = rounds.write(str(step), pairs.observe(
            seen, F.count(F.lit(1)).alias("n"), F.bit_xor(mark).alias("x"),
            F.sum(F.shiftrightunsigned(mark, 32)).alias("s")))
        if step:
            rounds.remove(str(step - 1))
        if before == (before := seen.get):
            break
        pairs, step = _rewrite(stars, before["n"] // TASK_EDGES + 1), step + 1
    # A vertex may have a loop besides its edge to the centre.
    return stars.select(F.col("u").alias("id"), F.col("v").alias("component")).union(
        stars.select("v", "v")).groupBy("id").agg(F.min("component").alias("component"))


def _rewrite(pairs: DataFrame, tasks: int) -> DataFrame:
    """One round over (u, v) with u >= v."""
    pairs = pairs.coalesce(tasks)
    links = pairs.where("u > v")
    both = links.union(links.select("v", "u"))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select(
        "u", F.least("u", "m").alias("m"))
    larger = both.join(least, "u").where("v > u").select(
        F.col("v").alias("u"), F.col("m").alias("v")).coalesce(tasks)
    lowest = larger.groupBy("u").agg(F.min("v").alias("m"))
    smaller = larger.join(lowest, "u").where("v > m").select(
        F.col("v").alias("u"), F.col("m").alias("v"))
    loops = pairs.where("u = v")
    return smaller.union(lowest).union(loops).coalesce(tasks).distinct().coalesce(tasks)
