"""Team records from match results: points table, toss, head-to-head, venues.

Team names are compared exactly as stored, so names that differ only by case or
a trailing space are different teams.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.expressions import count_if, half_up
from crease.functions.ranking import add_pos_window
from crease.operators.scorecards import distinct_deliveries, team_runs


def season_points_table(matches: DataFrame) -> DataFrame:
    """Played, won, lost, no result and points (2 a win, 1 a no result) per season."""
    sides = matches.select(
        "season_year", "match_winner",
        F.explode(F.array("team1", "team2")).alias("team")).where(F.col("team").isNotNull())
    agg = sides.groupBy("season_year", "team").agg(
        F.count(F.lit(1)).alias("played"),
        count_if(F.col("match_winner") == F.col("team")).alias("won"),
        count_if(F.col("match_winner").isNull()).alias("no_result"))
    agg = (agg.withColumn("lost", F.col("played") - F.col("won") - F.col("no_result"))
           .withColumn("points", 2 * F.col("won") + F.col("no_result")))
    ranked = add_pos_window(agg, ["season_year"],
                            [F.col("points").desc(), F.col("won").desc(), "team"])
    return ranked.select(
        F.col("season_year").cast("long").alias("season"), "team",
        *[F.col(c).cast("long").alias(c) for c in
          ["played", "won", "lost", "no_result", "points", "pos"]])


def toss_decision_outcomes(matches: DataFrame) -> DataFrame:
    """How often the toss winner also won, by season and decision."""
    m = matches.where(F.col("toss_name").isNotNull() & F.col("match_winner").isNotNull())
    agg = m.groupBy("season_year", "toss_name").agg(
        F.count(F.lit(1)).alias("matches"),
        count_if(F.col("toss_winner") == F.col("match_winner")).alias("toss_winner_won"))
    return agg.select(
        F.col("season_year").cast("long").alias("season"), "toss_name",
        F.col("matches").cast("long").alias("matches"),
        F.col("toss_winner_won").cast("long").alias("toss_winner_won"),
        half_up("toss_winner_won", "matches", scale=100).alias("win_pct"))


def team_head_to_head(matches: DataFrame) -> DataFrame:
    """Results of every unordered pair of teams; team_a is the lesser name."""
    m = matches.where(F.col("team1").isNotNull() & F.col("team2").isNotNull()).select(
        F.least("team1", "team2").alias("team_a"), F.greatest("team1", "team2").alias("team_b"),
        "match_winner")
    agg = m.groupBy("team_a", "team_b").agg(
        F.count(F.lit(1)).alias("matches"),
        count_if(F.col("match_winner") == F.col("team_a")).alias("team_a_wins"),
        count_if(F.col("match_winner") == F.col("team_b")).alias("team_b_wins"),
        count_if(F.col("match_winner").isNull()).alias("no_result"))
    return agg.select("team_a", "team_b", *[F.col(c).cast("long").alias(c) for c in
                                            ["matches", "team_a_wins", "team_b_wins",
                                             "no_result"]])


def venue_key() -> Column:
    """Venue name trimmed and lowercased, without a trailing ', <city>'."""
    v = F.lower(F.trim("venue_name"))
    suffix = F.concat(F.lit(", "), F.lower(F.col("city_name")))
    strip = F.col("city_name").isNotNull() & v.endswith(suffix)
    return F.when(strip, F.expr("substring(lower(trim(venue_name)), 1, "
                                "length(lower(trim(venue_name))) - length(lower(city_name)) - 2)")
                  ).otherwise(v)


def venue_summary(balls: DataFrame, matches: DataFrame) -> DataFrame:
    """Matches, mean first-innings score and wins batting first or chasing per venue."""
    first = (distinct_deliveries(balls).where(F.col("innings_no") == 1)
             .groupBy("match_id").agg(F.sum(team_runs()).alias("first_runs")))
    m = matches.where(F.col("venue_name").isNotNull()).select(
        "match_id", "win_type", venue_key().alias("venue"))
    j = m.join(first, "match_id", "left")
    agg = j.groupBy("venue").agg(
        F.count(F.lit(1)).alias("matches"),
        F.avg("first_runs").alias("first_innings_avg"),
        count_if(F.col("win_type") == "runs").alias("defended"),
        count_if(F.col("win_type") == "wickets").alias("chased"))
    return agg.select("venue", F.col("matches").cast("long").alias("matches"),
                      F.col("first_innings_avg").cast("double").alias("first_innings_avg"),
                      F.col("defended").cast("long").alias("defended"),
                      F.col("chased").cast("long").alias("chased"))


def match_result_reconciliation(matches: DataFrame, balls: DataFrame, teams: DataFrame) -> DataFrame:
    """Each match's result worked out from its deliveries, beside the recorded one.

    The higher total of innings 1 and 2 wins: batting first by runs, batting second by the
    wickets left.  At equal totals the match is a tie, which innings 3 and 4 (a super over) may
    have decided.  ``status`` is ``no deliveries`` if one of the first two innings is missing,
    else ``agrees`` or ``differs``; nulls equal nulls and text is compared exactly.
    """
    names = teams.select(F.col("team_sk").alias("sk"), "team_name")
    innings = distinct_deliveries(balls).where(F.col("innings_no").between(1, 4)).groupBy(
        "match_id", "innings_no").agg(
        F.sum(team_runs()).alias("runs"), F.min("battingteam_sk").alias("sk"),
        count_if(F.col("player_out").isNotNull()).alias("outs")).join(names, "sk", "left")
    side = F.struct("runs", "outs", F.col("team_name").alias("team"))
    played = innings.groupBy(F.col("match_id").alias("played")).agg(
        *(F.max(F.when(F.col("innings_no") == n, side)).alias(f"i{n}") for n in range(1, 5)))

    def higher(a: str, b: str) -> Column:
        return F.when(F.col(f"{a}.runs") > F.col(f"{b}.runs"), F.col(f"{a}.team")).when(
            F.col(f"{a}.runs") < F.col(f"{b}.runs"), F.col(f"{b}.team"))

    known = F.col("i1").isNotNull() & F.col("i2").isNotNull()
    lead = F.col("i1.runs") - F.col("i2.runs")
    results = matches.join(played, F.col("match_id") == F.col("played"), "left").select(
        F.col("match_id").cast("long").alias("match_id"), "match_winner", "win_type", "win_margin",
        known.alias("known"),
        F.when(known, F.when(lead == 0, higher("i3", "i4")).otherwise(higher("i1", "i2"))).alias(
            "computed_winner"),
        F.when(known, F.when(lead > 0, "runs").when(lead < 0, "wickets").otherwise("Tie")).alias(
            "computed_type"),
        F.when(known, F.when(lead > 0, lead).when(lead < 0, 10 - F.col("i2.outs"))).cast("long").alias(
            "computed_margin"))
    agrees = (F.col("computed_winner").eqNullSafe(F.col("match_winner"))
              & F.col("computed_type").eqNullSafe(F.col("win_type"))
              & F.col("computed_margin").eqNullSafe(F.col("win_margin")))
    return results.select(
        "match_id", "computed_winner", "computed_type", "computed_margin",
        F.when(~F.col("known"), "no deliveries").when(agrees, "agrees").otherwise("differs").alias("status"))
