"""Plain-SQL statements of the scorecard, team, player and quality reports.

DuckDB queries over views named after the base tables, written from the report
definitions and used to check the DataFrame plans.  ``D`` is the distinct
delivery rows that these reports count once.
"""

from __future__ import annotations

_D = "(SELECT DISTINCT * FROM ball_by_ball_info)"
_TEAM_RUNS = "(COALESCE(runs_scored, 0) + COALESCE(extra_runs, 0))"
_LEGAL = "(COALESCE(wides, 0) = 0 AND COALESCE(noballs, 0) = 0)"
_OUT = "(player_out IS NOT NULL AND lower(trim(out_type)) <> 'retired hurt')"


def _half_up(num: str, den: str, scale: int = 1) -> str:
    """``scale * num / den`` half-up to 2 places; null when den is 0 (non-negative operands)."""
    return (f"(CASE WHEN {den} <> 0 THEN CAST((2 * {100 * scale} * CAST({num} AS BIGINT) "
            f"+ CAST({den} AS BIGINT)) // (2 * CAST({den} AS BIGINT)) AS DOUBLE) / 100 END)")


MATCH_INNINGS_TOTALS = f"""
SELECT CAST(match_id AS BIGINT) AS match_id, CAST(innings_no AS BIGINT) AS innings_no,
       CAST(MIN(battingteam_sk) AS BIGINT) AS batting_team_sk,
       CAST(SUM({_TEAM_RUNS}) AS BIGINT) AS runs,
       CAST(SUM(COALESCE(extra_runs, 0)) AS BIGINT) AS extras,
       CAST(COUNT(*) FILTER (WHERE {_OUT}) AS BIGINT) AS wickets,
       CAST(COUNT(*) FILTER (WHERE {_LEGAL}) AS BIGINT) AS legal_balls,
       CASE WHEN COUNT(*) FILTER (WHERE {_LEGAL}) % 6 = 0
            THEN CAST(COUNT(*) FILTER (WHERE {_LEGAL}) // 6 AS VARCHAR)
            ELSE CAST(COUNT(*) FILTER (WHERE {_LEGAL}) // 6 AS VARCHAR) || '.' ||
                 CAST(COUNT(*) FILTER (WHERE {_LEGAL}) % 6 AS VARCHAR) END AS overs
FROM {_D} d GROUP BY match_id, innings_no"""

PARTNERSHIPS = f"""
WITH d AS {_D}, steps AS (
  SELECT match_id, innings_no, over_id, ball_id,
         COUNT(*) FILTER (WHERE player_out IS NOT NULL) AS w
  FROM d GROUP BY match_id, innings_no, over_id, ball_id
), numbered AS (
  SELECT *, 1 + COALESCE(SUM(w) OVER (PARTITION BY match_id, innings_no
                                      ORDER BY over_id NULLS FIRST, ball_id NULLS FIRST
                                      ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0)
           AS partnership_no
  FROM steps
)
SELECT CAST(d.match_id AS BIGINT) AS match_id, CAST(d.innings_no AS BIGINT) AS innings_no,
       CAST(n.partnership_no AS BIGINT) AS partnership_no,
       CAST(SUM({_TEAM_RUNS}) AS BIGINT) AS runs,
       CAST(COUNT(*) FILTER (WHERE {_LEGAL}) AS BIGINT) AS balls,
       CAST(LEAST(MIN(striker), MIN(non_striker)) AS BIGINT) AS batter_1,
       CAST(GREATEST(MAX(striker), MAX(non_striker)) AS BIGINT) AS batter_2
FROM d JOIN numbered n ON n.match_id = d.match_id
 AND n.innings_no IS NOT DISTINCT FROM d.innings_no AND n.over_id IS NOT DISTINCT FROM d.over_id
 AND n.ball_id IS NOT DISTINCT FROM d.ball_id
GROUP BY d.match_id, d.innings_no, n.partnership_no"""

FALL_OF_WICKETS = f"""
WITH d AS (
  SELECT *, SUM({_TEAM_RUNS}) OVER (PARTITION BY match_id, innings_no
                                   ORDER BY over_id NULLS FIRST, ball_id NULLS FIRST
                                   RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS score
  FROM {_D} x
)
SELECT CAST(match_id AS BIGINT) AS match_id, CAST(innings_no AS BIGINT) AS innings_no,
       CAST(ROW_NUMBER() OVER (PARTITION BY match_id, innings_no
                               ORDER BY over_id NULLS FIRST, ball_id NULLS FIRST,
                                        player_out NULLS FIRST) AS BIGINT) AS wicket_no,
       CAST(player_out AS BIGINT) AS player_out, CAST(over_id AS BIGINT) AS over_id,
       CAST(ball_id AS BIGINT) AS ball_id, CAST(score AS BIGINT) AS score
FROM d WHERE player_out IS NOT NULL"""

OVER_BY_OVER = f"""
WITH d AS {_D}, o AS (
  SELECT match_id, innings_no, over_id, SUM({_TEAM_RUNS}) AS runs,
         COUNT(*) FILTER (WHERE player_out IS NOT NULL) AS wickets
  FROM d GROUP BY match_id, innings_no, over_id
)
SELECT CAST(a.match_id AS BIGINT) AS match_id, CAST(a.innings_no AS BIGINT) AS innings_no,
       CAST(a.over_id AS BIGINT) AS over_id, CAST(a.runs AS BIGINT) AS runs,
       CAST(a.wickets AS BIGINT) AS wickets,
       CAST(CASE WHEN a.over_id IS NULL THEN a.runs ELSE
            (SELECT SUM(b.runs) FROM o b WHERE b.match_id = a.match_id
              AND b.innings_no IS NOT DISTINCT FROM a.innings_no AND b.over_id <= a.over_id) END
            AS BIGINT) AS cumulative_runs
FROM o a"""

PHASE_RUN_RATES = f"""
WITH p AS (
  SELECT *, CASE WHEN over_id BETWEEN 1 AND 6 THEN 'powerplay'
                 WHEN over_id BETWEEN 7 AND 15 THEN 'middle'
                 WHEN over_id BETWEEN 16 AND 20 THEN 'death' END AS phase
  FROM {_D} d WHERE innings_no IN (1, 2)
), g AS (
  SELECT season, battingteam_sk, phase, SUM({_TEAM_RUNS}) AS runs,
         COUNT(*) FILTER (WHERE {_LEGAL}) AS legal_balls,
         COUNT(*) FILTER (WHERE player_out IS NOT NULL) AS wickets
  FROM p WHERE phase IS NOT NULL GROUP BY season, battingteam_sk, phase
)
SELECT CAST(season AS BIGINT) AS season, CAST(battingteam_sk AS BIGINT) AS battingteam_sk,
       phase, CAST(runs AS BIGINT) AS runs, CAST(legal_balls AS BIGINT) AS legal_balls,
       CAST(wickets AS BIGINT) AS wickets, {_half_up('runs', 'legal_balls', 6)} AS run_rate
FROM g"""

HIGHEST_TEAM_TOTALS = f"""
WITH i AS (
  SELECT match_id, innings_no, MIN(season) AS season, MIN(battingteam_sk) AS batting_team_sk,
         SUM({_TEAM_RUNS}) AS runs, COUNT(*) FILTER (WHERE {_OUT}) AS wickets
  FROM {_D} d WHERE innings_no IN (1, 2) GROUP BY match_id, innings_no
), r AS (
  SELECT *, ROW_NUMBER() OVER (PARTITION BY season ORDER BY runs DESC, match_id, innings_no) AS rk
  FROM i
)
SELECT CAST(season AS BIGINT) AS season, CAST(rk AS BIGINT) AS rank,
       CAST(match_id AS BIGINT) AS match_id, CAST(innings_no AS BIGINT) AS innings_no,
       CAST(batting_team_sk AS BIGINT) AS batting_team_sk, CAST(runs AS BIGINT) AS runs,
       CAST(wickets AS BIGINT) AS wickets
FROM r WHERE rk <= 5"""

EXTRAS_BY_BOWLING_TEAM = f"""
SELECT CAST(season AS BIGINT) AS season, CAST(bowlingteam_sk AS BIGINT) AS bowlingteam_sk,
       CAST(SUM(COALESCE(wides, 0)) AS BIGINT) AS wides,
       CAST(SUM(COALESCE(noballs, 0)) AS BIGINT) AS noballs,
       CAST(SUM(COALESCE(byes, 0)) AS BIGINT) AS byes,
       CAST(SUM(COALESCE(legbyes, 0)) AS BIGINT) AS legbyes,
       CAST(SUM(COALESCE(penalty, 0)) AS BIGINT) AS penalty
FROM {_D} d GROUP BY season, bowlingteam_sk"""

DISMISSAL_BREAKDOWN = f"""
SELECT CAST(season AS BIGINT) AS season, lower(trim(out_type)) AS how,
       CAST(COUNT(*) AS BIGINT) AS dismissals
FROM {_D} d WHERE player_out IS NOT NULL GROUP BY season, lower(trim(out_type))"""

SEASON_POINTS_TABLE = """
WITH s AS (
  SELECT season_year, team1 AS team, match_winner FROM matches_info WHERE team1 IS NOT NULL
  UNION ALL
  SELECT season_year, team2, match_winner FROM matches_info WHERE team2 IS NOT NULL
), g AS (
  SELECT season_year, team, COUNT(*) AS played,
         COUNT(*) FILTER (WHERE match_winner = team) AS won,
         COUNT(*) FILTER (WHERE match_winner IS NULL) AS no_result
  FROM s GROUP BY season_year, team
)
SELECT CAST(season_year AS BIGINT) AS season, team, CAST(played AS BIGINT) AS played,
       CAST(won AS BIGINT) AS won, CAST(played - won - no_result AS BIGINT) AS lost,
       CAST(no_result AS BIGINT) AS no_result, CAST(2 * won + no_result AS BIGINT) AS points,
       CAST(ROW_NUMBER() OVER (PARTITION BY season_year ORDER BY 2 * won + no_result DESC,
            won DESC, team COLLATE "C" ASC) AS BIGINT) AS pos
FROM g"""

TOSS_DECISION_OUTCOMES = f"""
SELECT CAST(season_year AS BIGINT) AS season, toss_name, CAST(COUNT(*) AS BIGINT) AS matches,
       CAST(COUNT(*) FILTER (WHERE toss_winner = match_winner) AS BIGINT) AS toss_winner_won,
       {_half_up('COUNT(*) FILTER (WHERE toss_winner = match_winner)', 'COUNT(*)', 100)}
         AS win_pct
FROM matches_info WHERE toss_name IS NOT NULL AND match_winner IS NOT NULL
GROUP BY season_year, toss_name"""

TEAM_HEAD_TO_HEAD = """
WITH p AS (
  SELECT CASE WHEN team1 < team2 THEN team1 ELSE team2 END AS team_a,
         CASE WHEN team1 < team2 THEN team2 ELSE team1 END AS team_b, match_winner
  FROM matches_info WHERE team1 IS NOT NULL AND team2 IS NOT NULL
)
SELECT team_a, team_b, CAST(COUNT(*) AS BIGINT) AS matches,
       CAST(COUNT(*) FILTER (WHERE match_winner = team_a) AS BIGINT) AS team_a_wins,
       CAST(COUNT(*) FILTER (WHERE match_winner = team_b) AS BIGINT) AS team_b_wins,
       CAST(COUNT(*) FILTER (WHERE match_winner IS NULL) AS BIGINT) AS no_result
FROM p GROUP BY team_a, team_b"""

VENUE_SUMMARY = f"""
WITH first AS (
  SELECT match_id, SUM({_TEAM_RUNS}) AS runs FROM {_D} d WHERE innings_no = 1 GROUP BY match_id
), m AS (
  SELECT match_id, win_type,
         CASE WHEN city_name IS NOT NULL
                   AND suffix(lower(trim(venue_name)), ', ' || lower(city_name))
              THEN left(lower(trim(venue_name)),
                        length(lower(trim(venue_name))) - length(lower(city_name)) - 2)
              ELSE lower(trim(venue_name)) END AS venue
  FROM matches_info WHERE venue_name IS NOT NULL
)
SELECT venue, CAST(COUNT(*) AS BIGINT) AS matches, AVG(first.runs) AS first_innings_avg,
       CAST(COUNT(*) FILTER (WHERE win_type = 'runs') AS BIGINT) AS defended,
       CAST(COUNT(*) FILTER (WHERE win_type = 'wickets') AS BIGINT) AS chased
FROM m LEFT JOIN first ON first.match_id = m.match_id GROUP BY venue"""

BATTER_VS_BOWLER = f"""
WITH g AS (
  SELECT striker, bowler, COUNT(*) FILTER (WHERE COALESCE(wides, 0) = 0) AS balls,
         SUM(COALESCE(runs_scored, 0)) AS runs,
         COUNT(*) FILTER (WHERE player_out = striker AND bowler_wicket = 1) AS dismissals,
         COUNT(*) FILTER (WHERE runs_scored = 4) AS fours,
         COUNT(*) FILTER (WHERE runs_scored = 6) AS sixes
  FROM {_D} d WHERE striker IS NOT NULL AND bowler IS NOT NULL GROUP BY striker, bowler
)
SELECT CAST(striker AS BIGINT) AS striker, CAST(bowler AS BIGINT) AS bowler,
       CAST(balls AS BIGINT) AS balls, CAST(runs AS BIGINT) AS runs,
       CAST(dismissals AS BIGINT) AS dismissals, CAST(fours AS BIGINT) AS fours,
       CAST(sixes AS BIGINT) AS sixes, {_half_up('runs', 'balls', 100)} AS strike_rate
FROM g"""

CAREER_BATTING_TOTALS = f"""
WITH d AS {_D}, ids AS (
  SELECT striker AS player_id, match_id FROM d WHERE striker IS NOT NULL
  UNION
  SELECT non_striker, match_id FROM d WHERE non_striker IS NOT NULL
), inns AS (
  SELECT player_id, COUNT(DISTINCT match_id) AS innings FROM ids GROUP BY player_id
), bat AS (
  SELECT striker AS player_id, SUM(COALESCE(runs_scored, 0)) AS runs,
         COUNT(*) FILTER (WHERE COALESCE(wides, 0) = 0) AS balls
  FROM d WHERE striker IS NOT NULL GROUP BY striker
), pm AS (
  SELECT striker AS player_id, match_id, SUM(COALESCE(runs_scored, 0)) AS r
  FROM d WHERE striker IS NOT NULL GROUP BY striker, match_id
), marks AS (
  SELECT player_id, MAX(r) AS highest, COUNT(*) FILTER (WHERE r >= 50 AND r < 100) AS fifties,
         COUNT(*) FILTER (WHERE r >= 100) AS hundreds
  FROM pm GROUP BY player_id
), outs AS (
  SELECT player_out AS player_id, COUNT(*) AS dismissals FROM d WHERE {_OUT} GROUP BY player_out
), j AS (
  SELECT inns.player_id, p.player_name, inns.innings, COALESCE(bat.runs, 0) AS runs,
         COALESCE(bat.balls, 0) AS balls, COALESCE(outs.dismissals, 0) AS dismissals,
         marks.highest, COALESCE(marks.fifties, 0) AS fifties,
         COALESCE(marks.hundreds, 0) AS hundreds
  FROM inns LEFT JOIN bat USING (player_id) LEFT JOIN marks USING (player_id)
  LEFT JOIN outs USING (player_id) LEFT JOIN player_info p ON p.player_id = inns.player_id
)
SELECT CAST(player_id AS BIGINT) AS player_id, player_name, CAST(innings AS BIGINT) AS innings,
       CAST(runs AS BIGINT) AS runs, CAST(balls AS BIGINT) AS balls,
       CAST(dismissals AS BIGINT) AS dismissals, {_half_up('runs', 'dismissals')} AS average,
       {_half_up('runs', 'balls', 100)} AS strike_rate, CAST(highest AS BIGINT) AS highest,
       CAST(fifties AS BIGINT) AS fifties, CAST(hundreds AS BIGINT) AS hundreds
FROM j"""

CAREER_BOWLING_TOTALS = f"""
WITH d AS (SELECT * FROM {_D} x WHERE bowler IS NOT NULL), pm AS (
  SELECT bowler, match_id, COUNT(*) FILTER (WHERE bowler_wicket = 1) AS w,
         SUM(COALESCE(runs_scored, 0) + COALESCE(bowler_extras, 0)) AS r
  FROM d GROUP BY bowler, match_id
), best AS (
  SELECT bowler, w, r FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY bowler ORDER BY w DESC, r ASC) AS rn FROM pm)
  WHERE rn = 1
), g AS (
  SELECT bowler, COUNT(DISTINCT match_id) AS matches,
         COUNT(*) FILTER (WHERE {_LEGAL}) AS legal_balls,
         SUM(COALESCE(runs_scored, 0) + COALESCE(bowler_extras, 0)) AS runs,
         COUNT(*) FILTER (WHERE bowler_wicket = 1) AS wickets
  FROM d GROUP BY bowler
)
SELECT CAST(g.bowler AS BIGINT) AS bowler, p.player_name, CAST(matches AS BIGINT) AS matches,
       CAST(legal_balls AS BIGINT) AS legal_balls, CAST(runs AS BIGINT) AS runs,
       CAST(wickets AS BIGINT) AS wickets, {_half_up('runs', 'legal_balls', 6)} AS economy,
       {_half_up('runs', 'wickets')} AS average, {_half_up('legal_balls', 'wickets')} AS strike_rate,
       CAST(best.w AS BIGINT) AS best_wickets, CAST(best.r AS BIGINT) AS best_runs
FROM g JOIN best ON best.bowler = g.bowler LEFT JOIN player_info p ON p.player_id = g.bowler"""

PLAYER_OF_MATCH_AWARDS = """
SELECT CAST(season_year AS BIGINT) AS season, CAST(player_id AS BIGINT) AS player_id,
       CAST(COUNT(DISTINCT match_id) AS BIGINT) AS awards
FROM player_match_info WHERE is_manofthematch = 1 GROUP BY season_year, player_id"""

FIELDING_DISMISSALS = f"""
SELECT CAST(season AS BIGINT) AS season, CAST(fielders AS BIGINT) AS player_id,
       CAST(COUNT(*) FILTER (WHERE caught = 1 OR caught_and_bowled = 1) AS BIGINT) AS catches,
       CAST(COUNT(*) FILTER (WHERE keeper_catch = 1) AS BIGINT) AS keeper_catches,
       CAST(COUNT(*) FILTER (WHERE stumped = 1) AS BIGINT) AS stumpings,
       CAST(COUNT(*) FILTER (WHERE run_out = 1) AS BIGINT) AS run_outs
FROM {_D} d WHERE fielders IS NOT NULL GROUP BY season, fielders"""

DUCKS_PER_SEASON = f"""
WITH d AS {_D}, inn AS (
  SELECT season, match_id, striker, SUM(COALESCE(runs_scored, 0)) AS runs
  FROM d WHERE striker IS NOT NULL GROUP BY season, match_id, striker
)
SELECT CAST(season AS BIGINT) AS season, CAST(striker AS BIGINT) AS player_id,
       CAST(COUNT(*) AS BIGINT) AS ducks
FROM inn WHERE runs = 0 AND EXISTS (
  SELECT 1 FROM d WHERE d.match_id = inn.match_id AND d.player_out = inn.striker AND {_OUT})
GROUP BY season, striker"""

CAPTAIN_RECORDS = """
SELECT CAST(season_year AS BIGINT) AS season, CAST(player_id AS BIGINT) AS player_id,
       player_team AS team, CAST(COUNT(DISTINCT match_id) AS BIGINT) AS matches,
       CAST(COUNT(DISTINCT match_id) FILTER (WHERE isplayers_team_won = 1) AS BIGINT) AS wins,
       CAST(COUNT(DISTINCT match_id) FILTER (WHERE isplayers_team_won IS NULL) AS BIGINT)
         AS no_result
FROM player_match_info WHERE role_desc IN ('Captain', 'CaptainKeeper')
GROUP BY season_year, player_id, player_team"""

BATTING_POSITION_STATS = f"""
WITH g AS (
  SELECT season, striker_batting_position AS position, SUM(runs_scored) AS runs,
         COUNT(*) FILTER (WHERE COALESCE(wides, 0) = 0) AS balls,
         COUNT(*) FILTER (WHERE player_out = striker) AS dismissals
  FROM {_D} d GROUP BY season, striker_batting_position
)
SELECT CAST(season AS BIGINT) AS season, CAST(position AS BIGINT) AS position,
       CAST(runs AS BIGINT) AS runs, CAST(balls AS BIGINT) AS balls,
       CAST(dismissals AS BIGINT) AS dismissals, {_half_up('runs', 'dismissals')} AS average
FROM g"""

BATTING_HAND_SPLITS = f"""
WITH g AS (
  SELECT d.season, p.batting_hand, SUM(d.runs_scored) AS runs,
         COUNT(*) FILTER (WHERE COALESCE(d.wides, 0) = 0) AS balls
  FROM {_D} d LEFT JOIN player_info p ON p.player_id = d.striker
  GROUP BY d.season, p.batting_hand
)
SELECT CAST(season AS BIGINT) AS season, batting_hand, CAST(runs AS BIGINT) AS runs,
       CAST(balls AS BIGINT) AS balls, {_half_up('runs', 'balls', 100)} AS strike_rate
FROM g"""

BOWLING_SKILL_ECONOMY = f"""
WITH g AS (
  SELECT d.season, p.bowling_skill,
         COUNT(*) FILTER (WHERE COALESCE(d.wides, 0) = 0 AND COALESCE(d.noballs, 0) = 0)
           AS legal_balls,
         SUM(COALESCE(d.runs_scored, 0) + COALESCE(d.bowler_extras, 0)) AS runs,
         COUNT(*) FILTER (WHERE d.bowler_wicket = 1) AS wickets
  FROM {_D} d LEFT JOIN player_info p ON p.player_id = d.bowler
  GROUP BY d.season, p.bowling_skill
)
SELECT CAST(season AS BIGINT) AS season, bowling_skill, CAST(legal_balls AS BIGINT) AS legal_balls,
       CAST(runs AS BIGINT) AS runs, CAST(wickets AS BIGINT) AS wickets,
       {_half_up('runs', 'legal_balls', 6)} AS economy
FROM g"""

LONGEST_SCORING_STREAKS = f"""
WITH inn AS (
  SELECT d.match_id, d.striker, SUM(COALESCE(d.runs_scored, 0)) AS runs
  FROM {_D} d WHERE d.striker IS NOT NULL GROUP BY d.match_id, d.striker
), o AS (
  SELECT inn.*, ROW_NUMBER() OVER (PARTITION BY inn.striker
                                   ORDER BY m.match_date NULLS LAST, inn.match_id) AS i
  FROM inn LEFT JOIN matches_info m ON m.match_id = inn.match_id
), g AS (
  SELECT striker, i - ROW_NUMBER() OVER (PARTITION BY striker ORDER BY i) AS island
  FROM o WHERE runs >= 30
), s AS (
  SELECT striker, MAX(n) AS longest FROM (
    SELECT striker, island, COUNT(*) AS n FROM g GROUP BY striker, island) GROUP BY striker
)
SELECT CAST(b.striker AS BIGINT) AS player_id, CAST(COALESCE(s.longest, 0) AS BIGINT) AS longest
FROM (SELECT DISTINCT striker FROM inn) b LEFT JOIN s ON s.striker = b.striker"""

CONVENTIONAL_HAT_TRICKS = f"""
WITH l AS (
  SELECT match_id, bowler, innings_no, over_id, ball_id, COALESCE(bowler_wicket = 1, false) AS w,
         ROW_NUMBER() OVER (PARTITION BY match_id, bowler
                            ORDER BY innings_no NULLS FIRST, over_id NULLS FIRST,
                                     ball_id NULLS FIRST, COALESCE(bowler_wicket = 1, false))
           AS i
  FROM {_D} d WHERE {_LEGAL} AND bowler IS NOT NULL
), k AS (
  SELECT *, i - ROW_NUMBER() OVER (PARTITION BY match_id, bowler ORDER BY i) AS island
  FROM l WHERE w
)
SELECT CAST(match_id AS BIGINT) AS match_id, CAST(bowler AS BIGINT) AS bowler,
       CAST(arg_min(innings_no, i) AS BIGINT) AS innings_no,
       CAST(arg_min(over_id, i) AS BIGINT) AS over_id,
       CAST(arg_min(ball_id, i) AS BIGINT) AS ball_id, CAST(COUNT(*) AS BIGINT) AS length
FROM k GROUP BY match_id, bowler, island HAVING COUNT(*) >= 3"""

DELIVERIES_DEDUPE = "SELECT DISTINCT * FROM ball_by_ball_info"

REFERENTIAL_INTEGRITY = """
WITH b AS (SELECT * FROM ball_by_ball_info)
SELECT 'delivery_player_unknown' AS "check", CAST(COUNT(*) AS BIGINT) AS violations FROM b
WHERE (striker IS NOT NULL AND striker NOT IN (SELECT player_id FROM player_info))
   OR (non_striker IS NOT NULL AND non_striker NOT IN (SELECT player_id FROM player_info))
   OR (bowler IS NOT NULL AND bowler NOT IN (SELECT player_id FROM player_info))
UNION ALL
SELECT 'delivery_player_not_in_roster', CAST(COUNT(*) AS BIGINT) FROM b
WHERE (striker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM player_match_info r
        WHERE r.match_id = b.match_id AND r.player_id = b.striker))
   OR (non_striker IS NOT NULL AND NOT EXISTS (SELECT 1 FROM player_match_info r
        WHERE r.match_id = b.match_id AND r.player_id = b.non_striker))
   OR (bowler IS NOT NULL AND NOT EXISTS (SELECT 1 FROM player_match_info r
        WHERE r.match_id = b.match_id AND r.player_id = b.bowler))
UNION ALL
SELECT 'delivery_match_unknown', CAST(COUNT(*) AS BIGINT) FROM b
WHERE match_id NOT IN (SELECT match_id FROM matches_info)
UNION ALL
SELECT 'delivery_team_unknown', CAST(COUNT(*) AS BIGINT) FROM b
WHERE (battingteam_sk IS NOT NULL AND battingteam_sk NOT IN (SELECT team_sk FROM teams_info))
   OR (bowlingteam_sk IS NOT NULL AND bowlingteam_sk NOT IN (SELECT team_sk FROM teams_info))
UNION ALL
SELECT 'roster_match_unknown', CAST(COUNT(*) AS BIGINT) FROM player_match_info
WHERE match_id NOT IN (SELECT match_id FROM matches_info)
UNION ALL
SELECT 'roster_repeated_player',
       CAST(COUNT(*) - (SELECT COUNT(*) FROM (SELECT DISTINCT match_id, player_id
                                             FROM player_match_info)) AS BIGINT)
FROM player_match_info
UNION ALL
SELECT 'match_without_deliveries', CAST(COUNT(*) AS BIGINT) FROM matches_info
WHERE match_id NOT IN (SELECT match_id FROM b)"""

SEASON_RUN_LEADERS = """
WITH g AS (
  SELECT season, striker, SUM(runs_scored) AS runs,
         COUNT(*) FILTER (WHERE extra_type IN ('No Extras','Byes','byes','Legbyes','legbyes',
                                               'Noballs','noballs')) AS balls_faced
  FROM ball_by_ball_info WHERE season IS NOT NULL AND striker IS NOT NULL
  GROUP BY season, striker
)
SELECT CAST(season AS BIGINT) AS season, CAST(striker AS BIGINT) AS player_id,
       CAST(runs AS BIGINT) AS runs, CAST(balls_faced AS BIGINT) AS balls_faced,
       CAST(ROW_NUMBER() OVER (PARTITION BY season ORDER BY runs DESC NULLS LAST, striker)
            AS BIGINT) AS pos
FROM g"""

MILESTONE_ALERTS = f"""
WITH d AS (SELECT * FROM {_D} x WHERE striker IS NOT NULL), r AS (
  SELECT match_id, striker, innings_no, over_id, ball_id,
         SUM(COALESCE(runs_scored, 0)) OVER (
           PARTITION BY match_id, striker
           ORDER BY innings_no NULLS FIRST, over_id NULLS FIRST, ball_id NULLS FIRST,
                    runs_scored NULLS FIRST
           ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS score,
         ROW_NUMBER() OVER (
           PARTITION BY match_id, striker
           ORDER BY innings_no NULLS FIRST, over_id NULLS FIRST, ball_id NULLS FIRST,
                    runs_scored NULLS FIRST) AS k
  FROM d
), m AS (SELECT * FROM (VALUES (50), (100)) t(milestone)), hit AS (
  SELECT r.*, m.milestone, ROW_NUMBER() OVER (PARTITION BY r.match_id, r.striker, m.milestone
                                              ORDER BY r.k) AS first
  FROM r JOIN m ON r.score >= m.milestone
)
SELECT CAST(match_id AS BIGINT) AS match_id, CAST(striker AS BIGINT) AS player_id,
       CAST(milestone AS BIGINT) AS milestone, CAST(innings_no AS BIGINT) AS innings_no,
       CAST(over_id AS BIGINT) AS over_id, CAST(ball_id AS BIGINT) AS ball_id,
       CAST(score AS BIGINT) AS score
FROM hit WHERE first = 1"""

LOAD_BASE_TABLES = """
SELECT 'ball_by_ball_info' AS table_name, CAST(COUNT(*) AS BIGINT) AS row_count
FROM ball_by_ball_info
UNION ALL SELECT 'player_match_info', CAST(COUNT(*) AS BIGINT) FROM player_match_info
UNION ALL SELECT 'matches_info', CAST(COUNT(*) AS BIGINT) FROM matches_info
UNION ALL SELECT 'player_info', CAST(COUNT(*) AS BIGINT) FROM player_info
UNION ALL SELECT 'teams_info', CAST(COUNT(*) AS BIGINT) FROM teams_info"""

DELIVERIES_EXPORT_BY_SEASON = """
SELECT CAST(season AS BIGINT) AS season, CAST(COUNT(*) AS BIGINT) AS rows
FROM ball_by_ball_info GROUP BY season"""


def _profile_sql() -> str:
    """One SELECT per (table, column): rows, nulls, exact distinct values, repeated rows."""
    from crease.sources.schemas import DECLARED
    tables = {name: [c for c, _ in cols] for name, cols in DECLARED.items()}
    tables["landing_lines"] = ["batch_id", "file_name", "line_no", "line", "received_at"]
    parts = []
    for table, cols in tables.items():
        repeated = (f"(SELECT COUNT(*) FROM {table}) - "
                    f"(SELECT COUNT(*) FROM (SELECT DISTINCT * FROM {table}))")
        for c in cols:
            parts.append(
                f"SELECT '{table}' AS table_name, '{c}' AS column_name, "
                f"CAST(COUNT(*) AS BIGINT) AS rows, CAST(COUNT(*) - COUNT(\"{c}\") AS BIGINT) "
                f"AS null_count, CAST(COUNT(DISTINCT \"{c}\") AS BIGINT) AS distinct_count, "
                f"CAST(({repeated}) AS BIGINT) AS repeated_rows FROM {table}")
    return "\nUNION ALL\n".join(parts)


DATA_QUALITY_PROFILE = _profile_sql()

BOWLING_PHASE_ECONOMY = f"""
WITH p AS (
  SELECT *, CASE WHEN over_id BETWEEN 1 AND 6 THEN 'powerplay'
                 WHEN over_id BETWEEN 7 AND 15 THEN 'middle'
                 WHEN over_id BETWEEN 16 AND 20 THEN 'death' END AS phase,
         COALESCE(runs_scored, 0) + COALESCE(bowler_extras, 0) AS conceded
  FROM {_D} d WHERE innings_no IN (1, 2) AND bowler IS NOT NULL
), g AS (
  SELECT season, bowler, phase, COUNT(*) FILTER (WHERE {_LEGAL}) AS legal_balls,
         SUM(conceded) AS runs,
         COUNT(*) FILTER (WHERE {_LEGAL} AND conceded = 0 AND COALESCE(extra_runs, 0) = 0)
           AS dots,
         COUNT(*) FILTER (WHERE bowler_wicket = 1) AS wickets
  FROM p WHERE phase IS NOT NULL GROUP BY season, bowler, phase
)
SELECT CAST(season AS BIGINT) AS season, CAST(bowler AS BIGINT) AS player_id, phase,
       CAST(legal_balls AS BIGINT) AS legal_balls, CAST(runs AS BIGINT) AS runs,
       CAST(dots AS BIGINT) AS dots, CAST(wickets AS BIGINT) AS wickets,
       {_half_up('runs', 'legal_balls', 6)} AS economy,
       {_half_up('dots', 'legal_balls', 100)} AS dot_pct
FROM g"""
