"""Innings scorecards: totals, partnerships, fall of wickets, over-by-over, phases.

The raw feed repeats about one delivery in three hundred verbatim.  These
reports count each distinct delivery row once (:func:`distinct_deliveries`).
The de-duplication shuffles by ``match_id``; the per-innings aggregates and
windows that follow group by keys that contain ``match_id``, so Spark reuses
that partitioning instead of shuffling again.

Runs for a team are ``runs_scored + extra_runs`` with nulls as 0; a legal ball
is neither a wide nor a no-ball (null counts as 0); a wicket is a row naming a
``player_out``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expressions import (
    count_if, half_up, is_batter_dismissal, legal_ball, overs_text, zero_if_null)
from crease.functions.ranking import add_pos_window

INNINGS = ["match_id", "innings_no"]


def row_fingerprint(columns: list[str]) -> list[Column]:
    """Two 64-bit hashes that tell rows apart by all ``columns``, nulls equal to nulls.

    A hash passes over nulls, so the places of the nulls are hashed as well.
    """
    values = [F.col(f"`{c}`") for c in columns]
    values += [c.isNull() for c in values]
    return [F.xxhash64(F.lit(seed), *values) for seed in (1, 2)]


def distinct_deliveries(balls: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """Each distinct delivery row once, hash-partitioned by ``match_id``.

    Repeats are found by innings and a fingerprint of the whole row, so only the columns that a
    report goes on to use are shuffled and held.  Conditions on the innings reach the scan.
    Within one innings, 64 bits are enough.  If ``columns`` names all that is needed besides the
    innings, a row takes half the memory while repeats are looked for.
    """
    marked = balls.withColumn("_print", row_fingerprint(balls.columns)[0])
    if columns is not None:
        return marked.select(*INNINGS, *columns, "_print").repartition(
            "match_id").distinct().drop("_print")
    return marked.repartition("match_id").dropDuplicates([*INNINGS, "_print"]).drop("_print")


def team_runs() -> Column:
    return zero_if_null("runs_scored") + zero_if_null("extra_runs")


def match_innings_totals(balls: DataFrame) -> DataFrame:
    """Per (match_id, innings_no): batting side, runs, extras, wickets, legal balls, overs."""
    d = distinct_deliveries(balls)
    agg = d.groupBy(*INNINGS).agg(
        F.min("battingteam_sk").alias("batting_team_sk"),
        F.sum(team_runs()).alias("runs"),
        F.sum(zero_if_null("extra_runs")).alias("extras"),
        count_if(is_batter_dismissal()).alias("wickets"),
        count_if(legal_ball()).alias("legal_balls"))
    return agg.select(
        *[F.col(c).cast("long").alias(c) for c in
          ["match_id", "innings_no", "batting_team_sk", "runs", "extras", "wickets",
           "legal_balls"]],
        overs_text("legal_balls").alias("overs"))


def _ball_steps(d: DataFrame) -> DataFrame:
    """Per (match_id, innings_no, over_id, ball_id): runs, legal balls, wickets, batters."""
    return d.groupBy(*INNINGS, "over_id", "ball_id").agg(
        F.sum(team_runs()).alias("runs"),
        count_if(legal_ball()).alias("balls"),
        count_if(F.col("player_out").isNotNull()).alias("wickets"),
        F.min(F.least("striker", "non_striker")).alias("lo"),
        F.max(F.greatest("striker", "non_striker")).alias("hi"))


def partnerships(balls: DataFrame) -> DataFrame:
    """Runs and legal balls of each partnership; the dismissal ball ends its partnership.

    ``partnership_no`` is one more than the dismissals on strictly earlier
    (over_id, ball_id) positions of the innings.
    """
    steps = _ball_steps(distinct_deliveries(balls))
    w = Window.partitionBy(*INNINGS).orderBy("over_id", "ball_id").rowsBetween(
        Window.unboundedPreceding, -1)
    steps = steps.withColumn("partnership_no",
                             F.coalesce(F.sum("wickets").over(w), F.lit(0)) + 1)
    out = steps.groupBy(*INNINGS, "partnership_no").agg(
        F.sum("runs").alias("runs"), F.sum("balls").alias("balls"),
        F.min("lo").alias("batter_1"), F.max("hi").alias("batter_2"))
    return out.select(*[F.col(c).cast("long").alias(c) for c in
                        ["match_id", "innings_no", "partnership_no", "runs", "balls",
                         "batter_1", "batter_2"]])


def fall_of_wickets(balls: DataFrame) -> DataFrame:
    """Team score at each dismissal, numbered in over/ball order within the innings."""
    d = distinct_deliveries(balls)
    upto = Window.partitionBy(*INNINGS).orderBy("over_id", "ball_id")  # peers share a score
    scored = d.select(*INNINGS, "over_id", "ball_id", "player_out",
                      F.sum(team_runs()).over(upto).alias("score"))
    falls = scored.where(F.col("player_out").isNotNull())
    order = Window.partitionBy(*INNINGS).orderBy("over_id", "ball_id", "player_out")
    falls = falls.withColumn("wicket_no", F.row_number().over(order))
    return falls.select(*[F.col(c).cast("long").alias(c) for c in
                          ["match_id", "innings_no", "wicket_no", "player_out", "over_id",
                           "ball_id", "score"]])


def over_by_over(balls: DataFrame) -> DataFrame:
    """Runs and wickets per over with the running innings total."""
    d = distinct_deliveries(balls)
    overs = d.groupBy(*INNINGS, "over_id").agg(
        F.sum(team_runs()).alias("runs"),
        count_if(F.col("player_out").isNotNull()).alias("wickets"))
    w = Window.partitionBy(*INNINGS).orderBy("over_id").rowsBetween(
        Window.unboundedPreceding, Window.currentRow)
    known = F.sum(F.when(F.col("over_id").isNotNull(), F.col("runs"))).over(w)
    overs = overs.withColumn("cumulative_runs", F.when(F.col("over_id").isNull(), F.col("runs"))
                             .otherwise(known))
    return overs.select(*[F.col(c).cast("long").alias(c) for c in
                          ["match_id", "innings_no", "over_id", "runs", "wickets",
                           "cumulative_runs"]])


def phase_of_over(over: Column) -> Column:
    """Powerplay overs 1-6, middle 7-15, death 16-20; other overs have no phase."""
    return (F.when(over.between(1, 6), "powerplay").when(over.between(7, 15), "middle")
            .when(over.between(16, 20), "death"))


def phase_run_rates(balls: DataFrame) -> DataFrame:
    """Runs, legal balls, wickets and run rate per season, batting side and phase."""
    d = distinct_deliveries(balls).where(F.col("innings_no").isin(1, 2))
    d = d.withColumn("phase", phase_of_over(F.col("over_id"))).where(F.col("phase").isNotNull())
    agg = d.groupBy("season", "battingteam_sk", "phase").agg(
        F.sum(team_runs()).alias("runs"),
        count_if(legal_ball()).alias("legal_balls"),
        count_if(F.col("player_out").isNotNull()).alias("wickets"))
    return agg.select(
        F.col("season").cast("long").alias("season"),
        F.col("battingteam_sk").cast("long").alias("battingteam_sk"), "phase",
        F.col("runs").cast("long").alias("runs"),
        F.col("legal_balls").cast("long").alias("legal_balls"),
        F.col("wickets").cast("long").alias("wickets"),
        half_up("runs", "legal_balls", scale=6).alias("run_rate"))


def highest_team_totals(balls: DataFrame, top: int = 5) -> DataFrame:
    """The ``top`` highest innings totals (innings 1 and 2) of each season."""
    d = distinct_deliveries(balls)
    inn = d.where(F.col("innings_no").isin(1, 2)).groupBy(*INNINGS).agg(
        F.min("season").alias("season"),
        F.min("battingteam_sk").alias("batting_team_sk"),
        F.sum(team_runs()).alias("runs"),
        count_if(is_batter_dismissal()).alias("wickets"))
    # A row-number window followed by a rank filter lets Spark keep only the top
    # rows of each season on every partition before shuffling (group limit).
    ranked = add_pos_window(inn, ["season"], [F.col("runs").desc(), "match_id", "innings_no"],
                            "rank")
    return ranked.where(F.col("rank") <= top).select(
        *[F.col(c).cast("long").alias(c) for c in
          ["season", "rank", "match_id", "innings_no", "batting_team_sk", "runs", "wickets"]])


def extras_by_bowling_team(balls: DataFrame) -> DataFrame:
    """Extras conceded per season and bowling side, by kind."""
    kinds = ["wides", "noballs", "byes", "legbyes", "penalty"]
    agg = distinct_deliveries(balls).groupBy("season", "bowlingteam_sk").agg(
        *[F.sum(zero_if_null(k)).alias(k) for k in kinds])
    return agg.select(*[F.col(c).cast("long").alias(c) for c in
                        ["season", "bowlingteam_sk", *kinds]])


def dismissal_breakdown(balls: DataFrame) -> DataFrame:
    """Dismissals per season and kind (out_type trimmed and lowercased)."""
    d = distinct_deliveries(balls).where(F.col("player_out").isNotNull())
    agg = d.groupBy("season", F.lower(F.trim("out_type")).alias("how")).agg(
        F.count(F.lit(1)).alias("dismissals"))
    return agg.select(F.col("season").cast("long").alias("season"), "how",
                      F.col("dismissals").cast("long").alias("dismissals"))


def partnership_records(balls: DataFrame, players: DataFrame) -> DataFrame:
    """The best partnerships for each wicket of each season, all that tie, with names."""
    seasons = balls.groupBy(*(F.col(c).cast("long").alias(f"_{c}") for c in INNINGS)).agg(
        F.min("season").cast("long").alias("season"))
    stands = partnerships(balls).withColumnRenamed("partnership_no", "wicket_no").join(
        seasons, (F.col("match_id") == F.col("_match_id"))
        & F.col("innings_no").eqNullSafe(F.col("_innings_no")))
    best = Window.partitionBy("season", "wicket_no").orderBy(F.col("runs").desc())
    records = stands.withColumn("place", F.rank().over(best)).where("place = 1")
    for side in ("batter_1", "batter_2"):
        names = players.select(F.col("player_id").alias(f"_{side}"),
                               F.col("player_name").alias(f"{side}_name"))
        records = records.join(names, F.col(side) == F.col(f"_{side}"), "left")
    return records.select("season", "wicket_no", "match_id", "innings_no", "batter_1",
                          "batter_1_name", "batter_2", "batter_2_name", "runs", "balls")
