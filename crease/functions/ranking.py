"""Leaderboard positions.

Every sorted report carries ``pos``: a dense 1..n row number within its group
(a season, or the whole report) on the report's metric and then fixed
tie-breakers, so the order is fully determined and survives storage.

A window partitioned by season would put a whole season's rows in one task,
which does not survive a season holding a large share of the data.  Instead
rows are range-partitioned on (group, order) -- the range partitioner samples
the keys, so a large season is split across many partitions -- and sorted
within each partition.  A row's position is then the number of rows of its
group in earlier partitions (from a small count table with one row per
partition and group) plus its place inside its own partition.

Both need the same partitions.  The sorted rows are therefore written below the
shared checkpoint folder once and read from there, so a report stays complete
when it is read late, when caches are cleared or when executors are lost.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expressions import col
from crease.sources.workspace import run_folder


def _sort_orders(group: Sequence[str], order: Sequence[Column | str]) -> list[Column]:
    return [F.col(g).asc_nulls_first() for g in group] + [col(o) for o in order]


def add_pos(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
            name: str = "pos") -> DataFrame:
    """Adds ``name``: 1..n within ``group`` in ``order`` (ascending nulls first by default).

    ``order`` should determine the order completely; rows equal in every sort
    key are interchangeable.  The partition count is the session's shuffle
    partition count, which adaptive execution may coalesce.
    """
    keys = _sort_orders(group, order)
    path = run_folder(df.sparkSession, "positions")
    (df.repartitionByRange(*keys).sortWithinPartitions(*keys)
     .withColumn("_part", F.spark_partition_id())
     .withColumn("_row", F.monotonically_increasing_id()).write.parquet(path))
    ranged = df.sparkSession.read.parquet(path)
    renamed = [F.col(g).alias(f"_g{i}") for i, g in enumerate(group)]
    counts = ranged.groupBy(F.col("_part").alias("_cpart"), *renamed).agg(
        F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    gcols = [f"_g{i}" for i in range(len(group))]
    before = (Window.partitionBy(*gcols) if gcols else Window.partitionBy()).orderBy(
        "_cpart").rowsBetween(Window.unboundedPreceding, -1)
    counts = counts.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0)))
    cond = F.col("_part") == F.col("_cpart")
    for i, g in enumerate(group):
        cond = cond & F.col(g).eqNullSafe(F.col(f"_g{i}"))
    joined = ranged.join(counts, cond, "inner")
    pos = F.col("_before") + (F.col("_row") - F.col("_first")) + 1
    return joined.select(*df.columns, pos.cast("long").alias(name))


def add_pos_window(df: DataFrame, group: Sequence[str], order: Sequence[Column | str],
                   name: str = "pos") -> DataFrame:
    """The same numbering with one window per group, for small inputs."""
    w = (Window.partitionBy(*[F.col(g) for g in group]) if group else Window.partitionBy()
         ).orderBy(*[col(o) for o in order])
    return df.withColumn(name, F.row_number().over(w).cast("long"))


def add_pos_by_value(df: DataFrame, group: Sequence[str], metric: str, descending: bool,
                     tie_breakers: Sequence[Column | str], name: str = "pos") -> DataFrame:
    """Same result as :func:`add_pos` with ``metric`` first."""
    m = F.col(metric)
    first = m.desc_nulls_last() if descending else m.asc_nulls_first()
    return add_pos(df, group, [first, *tie_breakers], name)
