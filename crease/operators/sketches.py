"""Approximate answers with bounded memory: distinct counts, quantiles, heavy hitters, samples.

* Distinct batters per season use Spark's HyperLogLog++ aggregate, whose
  registers are a fixed few kilobytes per group whatever the data size.
* Score quantiles use Spark's Greenwald-Khanna style ``percentile_approx``
  with a fixed accuracy, so every group keeps a bounded summary.
* Heavy hitters use Misra-Gries summaries: each partition keeps at most ``k``
  counters (pruned by subtracting the (k+1)-th largest), and the partitions'
  summaries are merged by adding counters, so every estimate undercounts by at
  most N / (k + 1) and the merged summary holds at most k counters per partition.
* Sampled run rates keep each delivery independently with a fixed probability.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.functions.expressions import legal_ball, zero_if_null
from crease.operators.scorecards import distinct_deliveries


def approx_distinct_batters(balls: DataFrame, relative_error: float = 0.01) -> DataFrame:
    """Estimated distinct non-null strikers per season (null season is its own row)."""
    agg = balls.groupBy("season").agg(
        F.approx_count_distinct("striker", rsd=relative_error).alias("distinct_batters"))
    return agg.select(F.col("season").cast("long").alias("season"),
                      F.col("distinct_batters").cast("double").alias("distinct_batters"))


QUANTILES = (0.5, 0.9, 0.99)


def approx_innings_score_quantiles(balls: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate quantiles of individual innings scores per season.

    With ``accuracy`` A, the returned score's rank is within n / A of the
    requested rank; 1000 keeps it well inside one percent.
    """
    d = distinct_deliveries(balls).where(F.col("season").isNotNull()
                                         & F.col("striker").isNotNull())
    innings = d.groupBy("season", "match_id", "striker").agg(
        F.sum(zero_if_null("runs_scored")).alias("score"))
    q = innings.groupBy("season").agg(
        F.percentile_approx("score", list(QUANTILES), accuracy).alias("values"))
    return q.select(F.col("season").cast("long").alias("season"), F.posexplode("values")).select(
        "season", F.element_at(F.array(*[F.lit(x) for x in QUANTILES]), F.col("pos") + 1)
        .cast("double").alias("q"), F.col("col").cast("long").alias("value"))


def _misra_gries(counts: dict, k: int) -> dict:
    """Keeps the k largest counters after subtracting the (k+1)-th largest from all."""
    if len(counts) <= k:
        return counts
    cut = sorted(counts.values(), reverse=True)[k]
    return {key: c - cut for key, c in counts.items() if c > cut}


def _partition_summary(k: int):
    def summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        counts: dict = {}
        for pdf in batches:
            vc = pdf.groupby(["striker", "bowler"]).size()
            for key, c in vc.items():
                counts[key] = counts.get(key, 0) + int(c)
            counts = _misra_gries(counts, k)
        yield pd.DataFrame([(s, b, c) for (s, b), c in counts.items()],
                           columns=["striker", "bowler", "balls"])
    return summarise


def heavy_hitter_pairs(balls: DataFrame, top: int = 20, counters: int = 2000) -> DataFrame:
    """The ``top`` (striker, bowler) pairs by deliveries, from merged Misra-Gries summaries.

    Every row counts.  With ``counters`` k each estimate is at most N / (k + 1)
    below the exact count, N being the number of rows with both ids present.
    """
    pairs = balls.where(F.col("striker").isNotNull() & F.col("bowler").isNotNull()).select(
        F.col("striker").cast("long").alias("striker"),
        F.col("bowler").cast("long").alias("bowler"))
    summaries = pairs.mapInPandas(_partition_summary(counters),
                                  "striker long, bowler long, balls long")
    # Adding the partitions' counters merges the summaries; each partition's
    # undercount is at most its rows / (k + 1), so the sum stays within N / (k + 1).
    merged = summaries.groupBy("striker", "bowler").agg(F.sum("balls").alias("balls"))
    return (merged.orderBy(F.desc("balls"), "striker", "bowler").limit(top)
            .select("striker", "bowler", F.col("balls").cast("long").alias("balls")))


def sampled_run_rate(balls: DataFrame, fraction: float = 0.01, seed: int = 7) -> DataFrame:
    """Run rate per season estimated from a Bernoulli sample of deliveries."""
    sample = balls.sample(withReplacement=False, fraction=fraction, seed=seed)
    agg = sample.where(F.col("season").isNotNull()).groupBy("season").agg(
        F.count(F.lit(1)).alias("sampled_rows"),
        F.sum(zero_if_null("runs_scored") + zero_if_null("extra_runs")).alias("runs"),
        F.count(F.when(legal_ball(), 1)).alias("legal"))
    return agg.select(F.col("season").cast("long").alias("season"),
                      F.col("sampled_rows").cast("long").alias("sampled_rows"),
                      F.when(F.col("legal") > 0, 6.0 * F.col("runs") / F.col("legal"))
                      .alias("run_rate"))
