"""Bowling reports: season cards, single-match figures, maidens, dots, economy.

Two shared frames carry all of them:

* :func:`bowler_overs` -- one row per (season, match_id, bowler, over_id) with
  deliveries, legal balls, wickets, runs conceded and dot balls.  Innings are
  merged, so a super over joins the over of the same number.
* :func:`bowler_spells` -- the same rolled up to (season, match_id, bowler).

Runs conceded are ``runs_scored + bowler_extras`` per delivery, a delivery with
either term null adding nothing.  A legal ball has ``bowler_extras = 0``.

Semantics kept on purpose:

* Season overs count distinct over numbers, so a part over counts as whole, and
  season strike rate is ``6 * overs / wickets``; a spell's strike rate uses
  legal balls.
* Career-best figures are chosen over all seasons and shown on every season row.
* Only bowlers with a wicket in the season have season rows, so the maiden and
  dot leaderboards hold wicket-takers only.
* A spell with several part overs yields one figures row per part over, each
  carrying the spell totals; undefined ratios are 0.
* Maidens, dot balls and hat-tricks count only bowlers known to the player
  register.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crease.functions.expressions import count_if, figures, ratio_or_zero
from crease.functions.ranking import add_pos, add_pos_by_value, add_pos_window

SEASON_CARD_COLUMNS = [
    "season", "player_id", "player_name", "team", "matches", "innings", "overs", "runs",
    "wickets", "average", "economy", "strike_rate", "four_wickets", "five_wickets"]

SPELL_TIE_BREAKERS = ["match_id", "player_id", "overs", "player_name", "team", "opponent"]


def runs_conceded() -> Column:
    return F.col("runs_scored") + F.col("bowler_extras")


def is_dot() -> Column:
    """No run of any kind off the delivery; a null term means not a dot."""
    return (F.col("runs_scored") + F.col("extra_runs") + F.col("bowler_extras")
            + F.col("extra_runs")) == 0


def bowler_overs(balls: DataFrame) -> DataFrame:
    """Per (season, match_id, bowler, over_id): the over's counts and runs."""
    return balls.groupBy("season", "match_id", "bowler", "over_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.count("ball_id").alias("ball_ids"),
        count_if(F.col("bowler_extras") == 0).alias("legal"),
        count_if(F.col("bowler_wicket") == 1).alias("wickets"),
        F.sum("bowler_wicket").alias("wicket_sum"),
        F.sum(runs_conceded()).alias("runs"),
        count_if(is_dot()).alias("dots"))


def bowler_spells(overs: DataFrame) -> DataFrame:
    """Per (season, match_id, bowler): totals of the spell and its part overs.

    ``short_overs`` lists the legal-ball counts of overs with fewer than six; it
    is bounded by the overs one bowler bowls in one match.
    """
    return overs.groupBy("season", "match_id", "bowler").agg(
        F.count("over_id").alias("overs"),
        F.sum("runs").alias("runs"),
        F.sum("wickets").alias("wickets"),
        F.sum("wicket_sum").alias("wicket_sum"),
        F.sum("legal").alias("legal"),
        F.sum("dots").alias("dots"),
        count_if(F.col("legal") >= 6).alias("full_overs"),
        F.collect_list(F.when(F.col("legal") < 6, F.col("legal"))).alias("short_overs"))


def career_best(spells: DataFrame) -> DataFrame:
    """Per bowler: best match over all seasons -- most wickets, then fewest runs.

    Matches whose wicket or run total is null are not candidates.
    """
    best = (spells.where(F.col("wicket_sum").isNotNull() & F.col("runs").isNotNull())
            .groupBy("bowler")
            .agg(F.min(F.struct((-F.col("wicket_sum")).alias("neg_w"),
                                F.col("runs").alias("r"))).alias("b")))
    return best.select("bowler", (-F.col("b.neg_w")).alias("best_wickets"),
                       F.col("b.r").alias("best_runs"))


def season_cards(roster: DataFrame, spells: DataFrame) -> DataFrame:
    """Season bowling cards of wicket-taking rostered players, with career-best figures.

    Each roster row is matched with the spell of its match, season and player;
    identical roster rows each bring the spell again, which the multiplicity
    ``k`` reproduces without joining deliveries.
    """
    picks = (roster.groupBy("season_year", "match_id", "player_id", "player_name", "player_team")
             .agg(F.count(F.lit(1)).alias("k")).alias("r"))
    s = spells.alias("s")
    j = picks.join(s, (F.col("r.match_id") == F.col("s.match_id"))
                   & (F.col("r.season_year") == F.col("s.season"))
                   & (F.col("r.player_id") == F.col("s.bowler")), "left")
    k = F.col("r.k")
    per_match = j.select(
        "r.season_year", "r.match_id", "r.player_id", "r.player_name", "r.player_team",
        F.when(F.col("s.bowler").isNotNull(), 1).otherwise(0).alias("bowled"),
        F.coalesce(F.col("s.overs"), F.lit(0)).alias("overs"),
        (F.col("s.runs") * k).alias("runs"),
        F.coalesce(F.col("s.wickets") * k, F.lit(0)).alias("wickets"),
        F.when(F.col("s.wicket_sum") * k == 4, 1).otherwise(0).alias("four"),
        F.when(F.col("s.wicket_sum") * k >= 5, 1).otherwise(0).alias("five"))
    season = (per_match.groupBy("season_year", "player_id", "player_name", "player_team").agg(
        F.count(F.lit(1)).alias("matches"),
        F.sum("bowled").alias("innings"),
        F.sum("overs").alias("overs"),
        F.sum("runs").alias("runs"),
        F.sum("wickets").alias("wickets"),
        F.sum("four").alias("four_wickets"),
        F.sum("five").alias("five_wickets"))
        .where(F.col("wickets") > 0))
    runs = F.coalesce(F.col("runs"), F.lit(0))
    return season.select(
        F.col("season_year").cast("long").alias("season"),
        F.col("player_id").cast("long").alias("player_id"),
        "player_name",
        F.col("player_team").alias("team"),
        F.col("matches").cast("long").alias("matches"),
        F.col("innings").cast("long").alias("innings"),
        F.col("overs").cast("long").alias("overs"),
        runs.cast("long").alias("runs"),
        F.col("wickets").cast("long").alias("wickets"),
        ratio_or_zero(runs, "wickets").alias("average"),
        ratio_or_zero(runs, "overs").alias("economy"),
        ratio_or_zero("overs", "wickets", scale=6).alias("strike_rate"),
        F.col("four_wickets").cast("long").alias("four_wickets"),
        F.col("five_wickets").cast("long").alias("five_wickets"))


def season_cards_with_figures(cards: DataFrame, spells: DataFrame) -> DataFrame:
    """Season cards plus ``figures``: the bowler's career-best match as ``w/r``."""
    best = career_best(spells)
    j = cards.join(best, cards["player_id"] == best["bowler"], "left")
    cols = SEASON_CARD_COLUMNS
    return j.select(*[cards[c] for c in cols[:9]],
                    figures("best_wickets", "best_runs").alias("figures"),
                    *[cards[c] for c in cols[9:]])


def rank_season_cards(cards: DataFrame, metric: str, descending: bool) -> DataFrame:
    """Season cards ranked within the season; a season's window holds its bowlers."""
    m = F.col(metric).desc() if descending else F.col(metric).asc()
    return add_pos_window(cards, ["season"], [m, "player_id", "team", "player_name"])


def known_bowlers(df: DataFrame, players: DataFrame, col: str = "bowler") -> DataFrame:
    """Keeps rows whose bowler is in the player register (a left-semi join)."""
    ids = players.select(F.col("player_id").alias("_known_id"))
    return df.join(ids, df[col] == ids["_known_id"], "left_semi")


def season_maidens(overs: DataFrame, players: DataFrame) -> DataFrame:
    """Per (season, bowler): maiden overs -- nothing conceded, six or more balls."""
    maidens = overs.where((F.col("runs") == 0) & (F.col("ball_ids") >= 6))
    maidens = known_bowlers(maidens, players)
    return maidens.groupBy("season", "bowler").agg(F.count(F.lit(1)).alias("maidens"))


def spell_dots(spells: DataFrame, players: DataFrame) -> DataFrame:
    """Per (season, match_id, bowler) with at least one dot ball: dots."""
    return known_bowlers(spells.where(F.col("dots") > 0), players).select(
        "season", "match_id", "bowler", "dots")


def season_cards_with(cards: DataFrame, extra: DataFrame, name: str) -> DataFrame:
    """Season cards (no figures) of bowlers with a count ``name`` in ``extra``."""
    j = cards.join(extra, (cards["season"] == extra["season"])
                   & (cards["player_id"] == extra["bowler"]), "inner")
    cols = SEASON_CARD_COLUMNS
    return j.select(*[cards[c] for c in cols[:9]], extra[name].cast("long").alias(name),
                    *[cards[c] for c in cols[9:]])


def most_maidens(cards: DataFrame, overs: DataFrame, players: DataFrame) -> DataFrame:
    out = season_cards_with(cards, season_maidens(overs, players), "maidens")
    return add_pos_window(out, ["season"], [F.col("maidens").desc(), "player_id", "team",
                                            "player_name"])


def most_dots(cards: DataFrame, spells: DataFrame, players: DataFrame) -> DataFrame:
    """Season cards of bowlers with dots, ranked over all seasons together.

    The global rank is computed per dots value with histogram offsets, so no
    single task has to sort the whole report.
    """
    dots = spell_dots(spells, players).groupBy("season", "bowler").agg(
        F.sum("dots").alias("dots"))
    out = season_cards_with(cards, dots, "dots")
    return add_pos_by_value(out, [], "dots", True, ["season", "player_id", "team", "player_name"])


def innings_figures(spells: DataFrame, roster: DataFrame, matches: DataFrame) -> DataFrame:
    """Every spell's figures with opponent and venue (unsorted).

    ``overs`` is the count of full overs, or ``full.b`` once per part over of
    ``b`` legal balls.
    """
    sp = spells.select(
        "season", "match_id", "bowler", "runs", "wickets", "legal", "full_overs",
        F.explode_outer(F.when(F.size("short_overs") > 0, F.col("short_overs")))
        .alias("part"))
    sp = sp.withColumn("overs", F.when(F.col("part").isNull(),
                                       F.col("full_overs").cast("string"))
                       .otherwise(F.concat(F.col("full_overs").cast("string"), F.lit("."),
                                           F.col("part").cast("string"))))
    r = roster.select(F.col("match_id").alias("r_match_id"), "season_year",
                      F.col("player_id").alias("r_player_id"), "player_name",
                      F.col("player_team").alias("team"),
                      F.col("opposit_team").alias("opponent"))
    m = matches.select(F.col("match_id").alias("m_match_id"),
                       F.col("season_year").alias("m_season"), "venue_name",
                       F.col("match_date").alias("m_match_date"))
    j = (sp.join(r, (sp["match_id"] == r["r_match_id"]) & (sp["season"] == r["season_year"])
                 & (sp["bowler"] == r["r_player_id"]), "left")
         .join(m, (sp["match_id"] == m["m_match_id"]) & (sp["season"] == m["m_season"]), "left"))
    return j.select(
        F.col("season").cast("long").alias("season"),
        F.col("match_id").cast("long").alias("match_id"),
        F.col("bowler").cast("long").alias("player_id"),
        "player_name", "team",
        figures("wickets", "runs").alias("figures"),
        "overs",
        F.col("runs").cast("long").alias("runs"),
        F.col("wickets").cast("long").alias("wickets"),
        ratio_or_zero("legal", "wickets").alias("strike_rate"),
        "opponent",
        F.col("venue_name").alias("venue"),
        F.col("m_match_date").alias("match_date"))


SPELL_COLUMNS = ["season", "match_id", "player_id", "player_name", "team", "overs", "runs",
                 "wickets", "strike_rate", "opponent", "venue", "match_date"]


def rank_spells(df: DataFrame, metric: Column) -> DataFrame:
    return add_pos(df, ["season"], [metric, *SPELL_TIE_BREAKERS])


def innings_dots(spells: DataFrame, players: DataFrame, figs: DataFrame) -> DataFrame:
    """Spells with dot balls joined to their figures rows (unsorted)."""
    d = spell_dots(spells, players).alias("d")
    f = figs.alias("f")
    j = d.join(f, (F.col("d.match_id") == F.col("f.match_id"))
               & (F.col("d.season") == F.col("f.season"))
               & (F.col("d.bowler") == F.col("f.player_id")), "left")
    return j.select(
        F.col("d.season").cast("long").alias("season"),
        F.col("d.match_id").cast("long").alias("match_id"),
        F.col("d.bowler").cast("long").alias("player_id"),
        "f.player_name", "f.team", "f.overs", "f.runs", "f.wickets",
        F.col("d.dots").cast("long").alias("dots"),
        "f.strike_rate", "f.opponent", "f.venue", "f.match_date")


def overs_tenths(overs: Column) -> Column:
    """Overs text read as a number with one decimal, in tenths: '3.4' -> 34."""
    whole = F.split(overs, r"\.").getItem(0).cast("long")
    part = F.coalesce(F.get(F.split(overs, r"\."), 1).cast("long"), F.lit(0))
    return whole * 10 + part


def innings_economy(dots: DataFrame) -> DataFrame:
    """Spells with dots and more than one over (as a decimal), with economy (unsorted)."""
    tenths = overs_tenths(F.col("overs"))
    out = dots.where(tenths > 10).withColumn(
        "economy", ratio_or_zero("runs", tenths, scale=10))
    return out
