"""Batting reports: season cards, single-match cards and fastest milestones.

Every function takes DataFrames and returns a DataFrame; nothing is collected.
Deliveries are always aggregated before they meet a dimension or the roster,
so joins see one row per batter and match at most.

Semantics kept on purpose (they define the league's published numbers):

* A season's balls faced count no-balls; a single-match card's balls faced do
  not (see :data:`~crease.functions.expressions.SEASON_BALL_TYPES`).
* Season average is ``runs / (innings - not_outs)`` and 0 whenever runs,
  innings, not-outs or that difference is 0, so a batter dismissed in every
  innings averages 0.
* Season totals join the roster by season and player only, so a player who
  turned out for two teams in a season shows the full totals on both rows.
* Balls to a milestone count only balls faced under the single-match rule, so
  runs off no-balls never bring a milestone nearer, while the final score
  includes them.  Strike rate to a milestone is final runs over balls to the
  milestone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expressions import (
    INNINGS_BALL_TYPES, SEASON_BALL_TYPES, count_if, half_up, ratio_or_zero, zero_if_null)
from crease.functions.ranking import add_pos, add_pos_window

SEASON_CARD_COLUMNS = [
    "season", "player_id", "player_name", "team", "matches", "innings", "not_outs", "runs",
    "high_score", "average", "balls_faced", "strike_rate", "hundreds", "fifties", "fours",
    "sixes"]

INNINGS_CARD_COLUMNS = [
    "season", "match_id", "player_id", "player_name", "team", "runs", "balls_faced",
    "strike_rate", "fours", "sixes", "opponent", "venue", "match_date"]

MILESTONE_COLUMNS = [
    "season", "match_id", "player_id", "player_name", "team", "runs", "balls_faced",
    "strike_rate", "opponent", "venue", "match_date"]


def batter_match_totals(balls: DataFrame) -> DataFrame:
    """Per (season, match_id, striker): runs, season-rule balls faced, fours, sixes."""
    return balls.groupBy("season", "match_id", "striker").agg(
        F.sum("runs_scored").alias("runs"),
        count_if(F.col("extra_type").isin(*SEASON_BALL_TYPES)).alias("balls_faced"),
        count_if(F.col("runs_scored") == 4).alias("fours"),
        count_if(F.col("runs_scored") == 6).alias("sixes"))


def season_batting(balls: DataFrame) -> DataFrame:
    """Per (season, striker): runs, balls, boundaries, high score, fifties, hundreds."""
    per_match = batter_match_totals(balls)
    return per_match.groupBy("season", "striker").agg(
        F.sum("runs").alias("runs"),
        F.sum("balls_faced").alias("balls_faced"),
        F.sum("fours").alias("fours"),
        F.sum("sixes").alias("sixes"),
        F.max("runs").alias("high_score"),
        count_if((F.col("runs") >= 50) & (F.col("runs") < 100)).alias("fifties"),
        count_if(F.col("runs") >= 100).alias("hundreds"))


def player_match_roles(balls: DataFrame) -> DataFrame:
    """Per (match_id, season, player): what the deliveries say about the player.

    One scan: each delivery is expanded into its striker, non-striker and
    dismissed player, and one aggregation (combined map-side before the
    shuffle) gives whether the player appeared at either end, whether they were
    out, and their batting totals as striker (runs null when they never faced).
    """
    role = F.explode(F.array(
        F.struct(F.col("striker").alias("player"), F.lit(True).alias("bat"),
                 F.lit(False).alias("out")),
        F.struct(F.col("non_striker").alias("player"), F.lit(False).alias("bat"),
                 F.lit(False).alias("out")),
        F.struct(F.col("player_out").alias("player"), F.lit(False).alias("bat"),
                 F.lit(True).alias("out")))).alias("r")
    rows = balls.select("match_id", "season", "runs_scored", "extra_type", role).where(
        F.col("r.player").isNotNull())
    bat = F.col("r.bat")
    return rows.groupBy("match_id", "season", F.col("r.player").alias("player")).agg(
        F.max((~F.col("r.out")).cast("int")).alias("appeared"),
        F.max(F.col("r.out").cast("int")).alias("dismissed"),
        F.sum(F.when(bat, F.col("runs_scored"))).alias("runs"),
        count_if(bat & F.col("extra_type").isin(*SEASON_BALL_TYPES)).alias("balls_faced"),
        count_if(bat & (F.col("runs_scored") == 4)).alias("fours"),
        count_if(bat & (F.col("runs_scored") == 6)).alias("sixes"))


def season_batting_from_roles(roles: DataFrame) -> DataFrame:
    """Per (season, striker): runs, balls, boundaries, high score, fifties, hundreds."""
    return roles.groupBy("season", F.col("player").alias("striker")).agg(
        F.sum("runs").alias("runs"),
        F.sum("balls_faced").alias("balls_faced"),
        F.sum("fours").alias("fours"),
        F.sum("sixes").alias("sixes"),
        F.max("runs").alias("high_score"),
        count_if((F.col("runs") >= 50) & (F.col("runs") < 100)).alias("fifties"),
        count_if(F.col("runs") >= 100).alias("hundreds"))


def batter_participation(roster: DataFrame, roles: DataFrame) -> DataFrame:
    """Per roster (season_year, player_id, player_team): matches, innings, not_outs.

    ``innings`` counts roster matches where the player was at either end on a
    delivery of the same season; ``not_outs`` is innings minus the roster matches
    in which any delivery (of any season) names the player as out.
    """
    picks = roster.select("season_year", "player_id", "player_team", "match_id").distinct()
    r = picks.alias("p")
    x = roles.select("match_id", "season", "player", "appeared", "dismissed").alias("x")
    j = r.join(x, (F.col("p.match_id") == F.col("x.match_id"))
               & (F.col("p.player_id") == F.col("x.player")), "left")
    per_pick = j.groupBy("p.season_year", "p.player_id", "p.player_team", "p.match_id").agg(
        F.coalesce(F.max(F.when(F.col("x.season") == F.col("p.season_year"),
                                F.col("x.appeared"))), F.lit(0)).alias("inn"),
        F.coalesce(F.max("x.dismissed"), F.lit(0)).alias("out"))
    return (per_pick.groupBy("season_year", "player_id", "player_team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("inn").alias("innings"),
        F.sum("out").alias("outs"))
        .withColumn("not_outs", F.col("innings") - F.col("outs")))


def season_cards(balls: DataFrame, roster: DataFrame, players: DataFrame) -> DataFrame:
    """Season batting card of every rostered (season, player, team), zero rows included."""
    roles = player_match_roles(balls)
    part = batter_participation(roster, roles).alias("p")
    season = season_batting_from_roles(roles).alias("s")
    names = players.select("player_id", "player_name").alias("n")
    j = (part.join(season, (F.col("p.season_year") == F.col("s.season"))
                   & (F.col("p.player_id") == F.col("s.striker")), "left")
         .join(names, F.col("p.player_id") == F.col("n.player_id"), "left"))
    runs = zero_if_null("s.runs")
    innings, not_outs = F.col("p.innings"), F.col("p.not_outs")
    average = F.when((runs != 0) & (innings != 0) & (not_outs != 0) & (innings != not_outs),
                     half_up(runs, innings - not_outs)).otherwise(F.lit(0.0))
    return j.select(
        F.col("p.season_year").cast("long").alias("season"),
        F.col("p.player_id").cast("long").alias("player_id"),
        F.col("n.player_name").alias("player_name"),
        F.col("p.player_team").alias("team"),
        F.col("p.matches").cast("long").alias("matches"),
        innings.cast("long").alias("innings"),
        not_outs.cast("long").alias("not_outs"),
        runs.cast("long").alias("runs"),
        zero_if_null("s.high_score").cast("long").alias("high_score"),
        average.alias("average"),
        zero_if_null("s.balls_faced").cast("long").alias("balls_faced"),
        ratio_or_zero(runs, zero_if_null("s.balls_faced"), scale=100).alias("strike_rate"),
        zero_if_null("s.hundreds").cast("long").alias("hundreds"),
        zero_if_null("s.fifties").cast("long").alias("fifties"),
        zero_if_null("s.fours").cast("long").alias("fours"),
        zero_if_null("s.sixes").cast("long").alias("sixes"))


def rank_season_cards(cards: DataFrame, metric: str) -> DataFrame:
    """Season cards with ``pos`` by ``metric`` descending, then player_id, team.

    One row per rostered player and season, so a season's window is bounded by
    the players it fielded.
    """
    return add_pos_window(cards, ["season"], [F.col(metric).desc(), "player_id", "team"])


def team_names(teams: DataFrame, prefix: str) -> DataFrame:
    return teams.select(F.col("team_sk").alias(f"{prefix}_sk"),
                        F.col("team_name").alias(prefix))


def innings_cards(balls: DataFrame, teams: DataFrame, matches: DataFrame,
                  players: DataFrame) -> DataFrame:
    """One card per (match, season, striker, team name, opponent name), unsorted.

    Team names are looked up on the deliveries before grouping (a map-side
    broadcast of the team dimension), so the single aggregation groups by name.
    """
    named = (balls.select("match_id", "season", "striker", "battingteam_sk", "bowlingteam_sk",
                          "runs_scored", "extra_type")
             .join(team_names(teams, "team"), F.col("battingteam_sk") == F.col("team_sk"), "left")
             .join(team_names(teams, "opponent"),
                   F.col("bowlingteam_sk") == F.col("opponent_sk"), "left"))
    agg = named.groupBy("match_id", "season", "striker", "team", "opponent").agg(
        F.sum("runs_scored").alias("runs"),
        count_if(F.col("extra_type").isin(*INNINGS_BALL_TYPES)).alias("balls_faced"),
        count_if(F.col("runs_scored") == 4).alias("fours"),
        count_if(F.col("runs_scored") == 6).alias("sixes"))
    m = matches.select(F.col("match_id").alias("m_match_id"), "venue_name",
                       F.col("match_date").alias("m_match_date"))
    p = players.select(F.col("player_id").alias("p_player_id"), "player_name")
    j = (agg.join(m, agg["match_id"] == m["m_match_id"], "left")
         .join(p, agg["striker"] == p["p_player_id"], "left"))
    return j.select(
        F.col("season").cast("long").alias("season"),
        F.col("match_id").cast("long").alias("match_id"),
        F.col("striker").cast("long").alias("player_id"),
        "player_name", "team",
        F.col("runs").cast("long").alias("runs"),
        F.col("balls_faced").cast("long").alias("balls_faced"),
        ratio_or_zero("runs", "balls_faced", scale=100).alias("strike_rate"),
        F.col("fours").cast("long").alias("fours"),
        F.col("sixes").cast("long").alias("sixes"),
        "opponent",
        F.col("venue_name").alias("venue"),
        F.col("m_match_date").alias("match_date"))


def rank_innings_cards(cards: DataFrame, metric: str) -> DataFrame:
    return add_pos(cards, ["season"], [F.col(metric).desc(), "match_id", "player_id", "team",
                                       "opponent"])


#: Milestones and the running scores that count as reaching them.
MILESTONES = {"fifty": (50, 59), "hundred": (100, None)}


def balls_to_milestones(balls: DataFrame) -> DataFrame:
    """Per (match_id, season, striker): the ball that reached each of :data:`MILESTONES`, if any.

    That is the least ball number with a running score in the milestone's range.

    Balls are those faced under the single-match rule, numbered by over_id,
    ball_id, innings_no; the running score at a ball sums runs of all counted
    balls with (over_id, ball_id) up to its own, so rows sharing an (over_id,
    ball_id) share the score and the first of them gives the ball number.
    """
    counted = balls.where(F.col("extra_type").isin(*INNINGS_BALL_TYPES))
    steps = counted.groupBy("match_id", "season", "striker", "over_id", "ball_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("runs_scored").alias("runs"))
    w = Window.partitionBy("match_id", "season", "striker").orderBy("over_id", "ball_id")
    steps = (steps
             .withColumn("score", F.sum("runs").over(
                 w.rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("first_ball", F.coalesce(F.sum("n").over(
                 w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)) + 1))
    lowest = min(low for low, _ in MILESTONES.values())
    return steps.where(F.col("score") >= lowest).groupBy("match_id", "season", "striker").agg(*[
        F.min(F.when((F.col("score") >= low) & (F.col("score") <= high if high else F.lit(True)),
                     F.col("first_ball"))).alias(name)
        for name, (low, high) in MILESTONES.items()])


def batter_team_totals(balls: DataFrame) -> DataFrame:
    """Per (match_id, season, striker, battingteam_sk, bowlingteam_sk): all runs off the bat."""
    return balls.groupBy("match_id", "season", "striker", "battingteam_sk",
                         "bowlingteam_sk").agg(F.sum("runs_scored").alias("runs"))


def milestones(balls: DataFrame) -> DataFrame:
    """Balls to each milestone and the final score, for both milestone reports at once."""
    fast = balls_to_milestones(balls).alias("f")
    totals = batter_team_totals(balls).alias("t")
    j = fast.join(totals, (F.col("f.match_id") == F.col("t.match_id"))
                  & (F.col("f.season") == F.col("t.season"))
                  & (F.col("f.striker") == F.col("t.striker")), "left")
    return j.select("f.*", F.col("t.match_id").alias("total_match_id"), "t.battingteam_sk",
                    "t.bowlingteam_sk", "t.runs")


def milestone_cards(reached: DataFrame, teams: DataFrame, matches: DataFrame,
                    players: DataFrame, milestone: str) -> DataFrame:
    """Fastest-milestone cards (unsorted) from :func:`milestones`."""
    j = (reached.where(F.col(milestone).isNotNull())
         .join(team_names(teams, "team"), F.col("battingteam_sk") == F.col("team_sk"), "left")
         .join(team_names(teams, "opponent"), F.col("bowlingteam_sk") == F.col("opponent_sk"), "left"))
    m = matches.select(F.col("match_id").alias("m_match_id"), "venue_name",
                       F.col("match_date").alias("m_match_date"))
    p = players.select(F.col("player_id").alias("p_player_id"), "player_name")
    # Venue and date come with the final-score side, as the two are one lookup.
    j = (j.join(m, F.col("total_match_id") == F.col("m_match_id"), "left")
         .join(p, F.col("striker") == F.col("p_player_id"), "left"))
    return j.select(
        F.col("season").cast("long").alias("season"),
        F.col("match_id").cast("long").alias("match_id"),
        F.col("striker").cast("long").alias("player_id"),
        "player_name", "team",
        F.col("runs").cast("long").alias("runs"),
        F.col(milestone).cast("long").alias("balls_faced"),
        half_up(F.col("runs"), F.col(milestone), scale=100).alias("strike_rate"),
        "opponent",
        F.col("venue_name").alias("venue"),
        F.col("m_match_date").alias("match_date"))


def rank_milestone_cards(cards: DataFrame) -> DataFrame:
    return add_pos(cards, ["season"], [F.col("balls_faced").asc(), "match_id", "player_id",
                                       "team", "opponent"])
