"""Scorecard, team, player and data-quality reports as jobs of ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from crease.operators import (
    expectation, graphs, hat_tricks, models, players, quality, scorecards, sketches, teams)
from crease.sources.tables import Tables, read_table
from crease.sources.workspace import run_folder


def match_innings_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs, extras, wickets, legal balls and overs of every innings."""
    return scorecards.match_innings_totals(Tables.load(spark, data_dir).balls)


def partnerships(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and balls of every batting partnership."""
    return scorecards.partnerships(Tables.load(spark, data_dir).balls)


def fall_of_wickets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Team score at each dismissal."""
    return scorecards.fall_of_wickets(Tables.load(spark, data_dir).balls)


def over_by_over(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs and wickets per over with the running total."""
    return scorecards.over_by_over(Tables.load(spark, data_dir).balls)


def phase_run_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run rates in powerplay, middle and death overs per batting side and season."""
    return scorecards.phase_run_rates(Tables.load(spark, data_dir).balls)


def highest_team_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five highest team innings of each season."""
    return scorecards.highest_team_totals(Tables.load(spark, data_dir).balls)


def extras_by_bowling_team(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extras conceded by kind per bowling side and season."""
    return scorecards.extras_by_bowling_team(Tables.load(spark, data_dir).balls)


def dismissal_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dismissals by kind per season."""
    return scorecards.dismissal_breakdown(Tables.load(spark, data_dir).balls)


def season_points_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """League table per season."""
    return teams.season_points_table(Tables.load(spark, data_dir).matches)


def toss_decision_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toss winner's success by season and decision."""
    return teams.toss_decision_outcomes(Tables.load(spark, data_dir).matches)


def team_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Results between every pair of teams."""
    return teams.team_head_to_head(Tables.load(spark, data_dir).matches)


def venue_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Matches, first-innings average and results per venue."""
    t = Tables.load(spark, data_dir)
    return teams.venue_summary(t.balls, t.matches)


def batter_vs_bowler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every batter against every bowler."""
    return players.batter_vs_bowler(Tables.load(spark, data_dir).balls)


def career_batting_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career batting records."""
    t = Tables.load(spark, data_dir)
    return players.career_batting_totals(t.balls, t.players)


def career_bowling_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Career bowling records."""
    t = Tables.load(spark, data_dir)
    return players.career_bowling_totals(t.balls, t.players)


def player_of_match_awards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Player-of-the-match awards per season."""
    return players.player_of_match_awards(Tables.load(spark, data_dir).roster)


def fielding_dismissals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Catches, stumpings and run-outs per fielder and season."""
    return players.fielding_dismissals(Tables.load(spark, data_dir).balls)


def ducks_per_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ducks per batter and season."""
    return players.ducks_per_season(Tables.load(spark, data_dir).balls)


def captain_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Captains' matches and wins per season."""
    return players.captain_records(Tables.load(spark, data_dir).roster)


def batting_position_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring by batting position per season."""
    return players.batting_position_stats(Tables.load(spark, data_dir).balls)


def batting_hand_splits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scoring of left- and right-handers per season."""
    t = Tables.load(spark, data_dir)
    return players.batting_hand_splits(t.balls, t.players)


def bowling_skill_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Economy and wickets by bowling style per season."""
    t = Tables.load(spark, data_dir)
    return players.bowling_skill_economy(t.balls, t.players)


def longest_scoring_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Longest run of 30-plus innings per batter."""
    t = Tables.load(spark, data_dir)
    return players.longest_scoring_streaks(t.balls, t.matches)


def player_name_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roster names that differ from the player register."""
    t = Tables.load(spark, data_dir)
    return players.player_name_mismatches(t.roster, t.players)


def conventional_hat_tricks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Streaks of three or more wicket-taking legal deliveries by one bowler in a match."""
    balls = Tables.load(spark, data_dir).balls
    return hat_tricks.wicket_streaks(scorecards.distinct_deliveries(balls))


def deliveries_dedupe(spark: SparkSession, data_dir: str) -> DataFrame:
    """Writes the delivery table without exact repeats and returns what was written."""
    path = run_folder(spark, "distinct-deliveries")
    quality.deliveries_dedupe(Tables.load(spark, data_dir).balls).write.parquet(path)
    return spark.read.parquet(path)


PROFILED_TABLES = ("ball_by_ball_info", "player_match_info", "matches_info", "player_info",
                   "teams_info", "landing_lines")


def data_quality_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, nulls, distinct values and repeated rows of every column of the six tables."""
    return quality.data_quality_profile(
        {name: read_table(spark, data_dir, name) for name in PROFILED_TABLES})


def referential_integrity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Violations of the links between the five base tables."""
    t = Tables.load(spark, data_dir)
    return quality.referential_integrity(t.balls, t.roster, t.matches, t.players, t.teams)


def approx_distinct_batters_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct batters per season (HyperLogLog++)."""
    return sketches.approx_distinct_batters(Tables.load(spark, data_dir).balls)


def approx_innings_score_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile innings scores per season."""
    return sketches.approx_innings_score_quantiles(Tables.load(spark, data_dir).balls)


def top_matchups_heavy_hitters(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty batter-bowler pairs with the most deliveries (Misra-Gries summaries)."""
    return sketches.heavy_hitter_pairs(Tables.load(spark, data_dir).balls)


def sampled_run_rate_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Season run rates estimated from a 1% Bernoulli sample of deliveries."""
    return sketches.sampled_run_rate(Tables.load(spark, data_dir).balls)


def dismissal_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """PageRank of players over the who-dismissed-whom graph."""
    return graphs.dismissal_pagerank(Tables.load(spark, data_dir).balls)


def teammate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Communities of players linked by playing in the same team in a match."""
    return graphs.teammate_components(Tables.load(spark, data_dir).roster)


def opponent_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Batting and bowling ratings adjusted for the strength of the opposition."""
    return graphs.opponent_adjusted_ratings(Tables.load(spark, data_dir).balls)


def win_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chasing side's win probability per second-innings delivery of held-out seasons."""
    t = Tables.load(spark, data_dir)
    return models.win_probability(t.balls, t.matches, t.teams)


def first_innings_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Projected first-innings totals of held-out seasons from the six-over state."""
    return models.first_innings_projection(Tables.load(spark, data_dir).balls)


def wicket_probability_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Chance of a wicket on each legal delivery of held-out seasons."""
    t = Tables.load(spark, data_dir)
    return models.wicket_probability(t.balls, t.players)


def player_role_clustering(spark: SparkSession, data_dir: str) -> DataFrame:
    """Players clustered into roles from their career profiles."""
    t = Tables.load(spark, data_dir)
    return models.player_roles(t.balls, t.players)


def bowling_phase_economy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each bowler's economy, dots and wickets in powerplay, middle and death overs."""
    return players.bowling_phase_economy(Tables.load(spark, data_dir).balls)


def match_result_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match results worked out from deliveries, compared with the recorded ones."""
    t = Tables.load(spark, data_dir)
    return teams.match_result_reconciliation(t.matches, t.balls, t.teams)


def batting_partnership_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Best partnership for each wicket in each season."""
    t = Tables.load(spark, data_dir)
    return scorecards.partnership_records(t.balls, t.players)


def player_runs_against_expectation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs of each batter's side and off each bowler against what the match state promised."""
    return expectation.runs_against_expectation(Tables.load(spark, data_dir).balls)
