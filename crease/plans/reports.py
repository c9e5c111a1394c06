"""The 25 league leaderboards as jobs of ``(spark, data_dir)``.

Each job reads the base tables stored under ``data_dir`` and returns one report
as a lazy DataFrame.  :class:`LeagueReports` builds the shared frames once so a
refresh can publish all reports from one set of intermediates; the module-level
functions are thin wrappers for running a single report.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.operators import batting, bowling, hat_tricks
from crease.sources.tables import Tables

BATTING_SEASON_METRICS = {
    "batting_most_runs": "runs",
    "batting_most_fours": "fours",
    "batting_most_sixes": "sixes",
    "batting_most_fifties": "fifties",
    "batting_most_hundreds": "hundreds",
    "batting_highest_scores": "high_score",
    "batting_best_strike_rate": "strike_rate",
    "batting_best_average": "average",
}

BATTING_REPORTS = [
    *BATTING_SEASON_METRICS, "batting_innings_cards", "batting_innings_fours",
    "batting_innings_sixes", "batting_fastest_fifties", "batting_fastest_hundreds"]

BOWLING_REPORTS = [
    "bowling_most_wickets", "bowling_most_maidens", "bowling_most_dots",
    "bowling_best_average", "bowling_best_economy", "bowling_best_strike_rate",
    "bowling_innings_figures", "bowling_innings_dots", "bowling_innings_economy",
    "bowling_innings_strike_rate", "bowling_innings_runs_conceded", "bowling_hat_tricks"]


class LeagueReports:
    """All batting and bowling reports over one set of base tables.

    Shared intermediates (season batting cards, single-match cards, bowler overs
    and spells, season bowling cards, spell figures) are properties computed
    once per instance; :meth:`stage` lets a caller replace them with stored or
    checkpointed copies before the reports are built.
    """

    def __init__(self, tables: Tables):
        self.t = tables
        self._staged: dict[str, DataFrame] = {}

    def stage(self, name: str, df: DataFrame) -> None:
        self._staged[name] = df
        self.__dict__.pop(name, None)

    def _get(self, name: str, build) -> DataFrame:
        return self._staged.get(name) if name in self._staged else build()

    # Shared frames ---------------------------------------------------------
    @cached_property
    def batting_season_cards(self) -> DataFrame:
        return self._get("batting_season_cards", lambda: batting.season_cards(
            self.t.balls, self.t.roster, self.t.players))

    @cached_property
    def batting_innings(self) -> DataFrame:
        return self._get("batting_innings", lambda: batting.innings_cards(
            self.t.balls, self.t.teams, self.t.matches, self.t.players))

    @cached_property
    def batting_milestones(self) -> DataFrame:
        return self._get("batting_milestones", lambda: batting.milestones(self.t.balls))

    @cached_property
    def bowler_overs(self) -> DataFrame:
        return self._get("bowler_overs", lambda: bowling.bowler_overs(self.t.balls))

    @cached_property
    def bowler_spells(self) -> DataFrame:
        return self._get("bowler_spells", lambda: bowling.bowler_spells(self.bowler_overs))

    @cached_property
    def bowling_season_cards(self) -> DataFrame:
        return self._get("bowling_season_cards", lambda: bowling.season_cards(
            self.t.roster, self.bowler_spells))

    @cached_property
    def bowling_season_figures(self) -> DataFrame:
        return self._get("bowling_season_figures", lambda: bowling.season_cards_with_figures(
            self.bowling_season_cards, self.bowler_spells))

    @cached_property
    def spell_figures(self) -> DataFrame:
        return self._get("spell_figures", lambda: bowling.innings_figures(
            self.bowler_spells, self.t.roster, self.t.matches))

    @cached_property
    def spell_dots(self) -> DataFrame:
        return self._get("spell_dots", lambda: bowling.innings_dots(
            self.bowler_spells, self.t.players, self.spell_figures))

    # Reports ---------------------------------------------------------------
    def report(self, name: str) -> DataFrame:
        if name in BATTING_SEASON_METRICS:
            return batting.rank_season_cards(self.batting_season_cards,
                                             BATTING_SEASON_METRICS[name])
        return getattr(self, name)()

    def batting_innings_cards(self) -> DataFrame:
        return self.batting_innings

    def batting_innings_fours(self) -> DataFrame:
        return batting.rank_innings_cards(self.batting_innings, "fours")

    def batting_innings_sixes(self) -> DataFrame:
        return batting.rank_innings_cards(self.batting_innings, "sixes")

    def batting_fastest_fifties(self) -> DataFrame:
        return batting.rank_milestone_cards(batting.milestone_cards(
            self.batting_milestones, self.t.teams, self.t.matches, self.t.players, "fifty"))

    def batting_fastest_hundreds(self) -> DataFrame:
        return batting.rank_milestone_cards(batting.milestone_cards(
            self.batting_milestones, self.t.teams, self.t.matches, self.t.players, "hundred"))

    def bowling_most_wickets(self) -> DataFrame:
        return bowling.rank_season_cards(self.bowling_season_figures, "wickets", True)

    def bowling_best_average(self) -> DataFrame:
        return bowling.rank_season_cards(self.bowling_season_figures, "average", False)

    def bowling_best_economy(self) -> DataFrame:
        return bowling.rank_season_cards(self.bowling_season_figures, "economy", False)

    def bowling_best_strike_rate(self) -> DataFrame:
        return bowling.rank_season_cards(self.bowling_season_figures, "strike_rate", False)

    def bowling_most_maidens(self) -> DataFrame:
        return bowling.most_maidens(self.bowling_season_cards, self.bowler_overs, self.t.players)

    def bowling_most_dots(self) -> DataFrame:
        return bowling.most_dots(self.bowling_season_cards, self.bowler_spells, self.t.players)

    def bowling_innings_figures(self) -> DataFrame:
        return bowling.rank_spells(self.spell_figures, F.col("wickets").desc())

    def bowling_innings_dots(self) -> DataFrame:
        return bowling.rank_spells(self.spell_dots, F.col("dots").desc())

    def bowling_innings_economy(self) -> DataFrame:
        return bowling.rank_spells(bowling.innings_economy(self.spell_dots),
                                   F.col("economy").asc())

    def bowling_innings_strike_rate(self) -> DataFrame:
        spells = self.spell_figures.where(F.col("wickets") >= 2).select(*bowling.SPELL_COLUMNS)
        return bowling.rank_spells(spells, F.col("strike_rate").asc())

    def bowling_innings_runs_conceded(self) -> DataFrame:
        return bowling.rank_spells(self.spell_figures.select(*bowling.SPELL_COLUMNS),
                                   F.col("runs").desc_nulls_last())

    def bowling_hat_tricks(self) -> DataFrame:
        return hat_tricks.hat_trick_report(self.bowling_season_cards, self.bowler_overs,
                                           self.t.balls, self.t.players)


def _report(name: str):
    def job(spark: SparkSession, data_dir: str) -> DataFrame:
        return LeagueReports(Tables.load(spark, data_dir)).report(name)
    job.__name__ = name
    job.__doc__ = f"The ``{name}`` leaderboard over the base tables under ``data_dir``."
    return job


batting_most_runs = _report("batting_most_runs")
batting_most_fours = _report("batting_most_fours")
batting_most_sixes = _report("batting_most_sixes")
batting_most_fifties = _report("batting_most_fifties")
batting_most_hundreds = _report("batting_most_hundreds")
batting_highest_scores = _report("batting_highest_scores")
batting_best_strike_rate = _report("batting_best_strike_rate")
batting_best_average = _report("batting_best_average")
batting_innings_cards = _report("batting_innings_cards")
batting_innings_fours = _report("batting_innings_fours")
batting_innings_sixes = _report("batting_innings_sixes")
batting_fastest_fifties = _report("batting_fastest_fifties")
batting_fastest_hundreds = _report("batting_fastest_hundreds")
bowling_most_wickets = _report("bowling_most_wickets")
bowling_most_maidens = _report("bowling_most_maidens")
bowling_most_dots = _report("bowling_most_dots")
bowling_best_average = _report("bowling_best_average")
bowling_best_economy = _report("bowling_best_economy")
bowling_best_strike_rate = _report("bowling_best_strike_rate")
bowling_innings_figures = _report("bowling_innings_figures")
bowling_innings_dots = _report("bowling_innings_dots")
bowling_innings_economy = _report("bowling_innings_economy")
bowling_innings_strike_rate = _report("bowling_innings_strike_rate")
bowling_innings_runs_conceded = _report("bowling_innings_runs_conceded")
bowling_hat_tricks = _report("bowling_hat_tricks")
