"""Each DataFrame job agrees with its plain-SQL statement or with row-by-row Python, on clean
and on odd data."""

import pyarrow.parquet as pq
import pytest

import bowling_plain
from conftest import assert_same_as_sql, duck_over, normalise
from crease.plans import analytics, analytics_sql, reports

PLAIN_REPORTS = ["bowling_most_wickets", "bowling_most_maidens", "bowling_most_dots",
                 "bowling_best_average", "bowling_best_economy", "bowling_best_strike_rate",
                 "bowling_hat_tricks"]
REPORTS = [r for r in reports.BATTING_REPORTS + reports.BOWLING_REPORTS if r not in PLAIN_REPORTS]
ANALYTICS = ["match_innings_totals", "partnerships", "fall_of_wickets", "over_by_over",
             "phase_run_rates", "highest_team_totals", "extras_by_bowling_team",
             "dismissal_breakdown", "season_points_table", "toss_decision_outcomes",
             "team_head_to_head", "venue_summary", "batter_vs_bowler", "career_batting_totals",
             "career_bowling_totals", "player_of_match_awards", "fielding_dismissals",
             "ducks_per_season", "captain_records", "batting_position_stats",
             "batting_hand_splits", "bowling_skill_economy", "longest_scoring_streaks",
             "conventional_hat_tricks", "deliveries_dedupe", "referential_integrity",
             "data_quality_profile", "bowling_phase_economy"]


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request, data_root):
    return f"{data_root}/{request.param}"


@pytest.fixture(scope="module")
def con(folder):
    return duck_over(folder)


@pytest.mark.parametrize("name", PLAIN_REPORTS)
def test_report_matches_plain_python(spark, folder, name):
    tables = [pq.read_table(f"{folder}/{t}.parquet").to_pylist()
              for t in ("ball_by_ball_info", "player_match_info", "player_info")]
    found = getattr(reports, name)(spark, folder).collect()
    assert found and normalise(found) == normalise(bowling_plain.report(name, *tables))


@pytest.mark.parametrize("name", ANALYTICS)
def test_analytics_match_sql(spark, folder, con, name):
    assert_same_as_sql(getattr(analytics, name)(spark, folder), con,
                       getattr(analytics_sql, name.upper()))
