"""Hat-tricks under the league's over-pair rule, and conventional wicket streaks.

The league rule works on pairs of a bowler's consecutive overs in one match
(overs numbered by ``over_id`` with innings merged):

1. keep pairs whose two overs hold three or more wicket balls, bowler known to
   the player register;
2. list each kept pair's wicket balls, first over's then second's, a wicketless
   over giving one entry with no ball; an over in two kept pairs is listed twice;
3. number the list by over, then ball (no ball first);
4. a hat-trick is three consecutive entries that are three consecutive balls of
   one over, or balls 5-6 or 6-7 of one over followed by ball 1, or ball 6 or 7
   followed by balls 1-2 of one over.

The rule misses three wickets in a middle over and one-over spells, and counts
four in four as two; those are the league's published numbers.  Successors are
``lead`` over small per-spell windows, never self-joins.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expressions import legal_ball
from crease.functions.ranking import add_pos_window
from crease.operators.bowling import known_bowlers

SPELL = ["season", "match_id", "bowler"]


def over_pairs(overs: DataFrame, players: DataFrame) -> DataFrame:
    """Consecutive over pairs of one spell holding 3+ wicket balls between them."""
    w = Window.partitionBy(*SPELL).orderBy("over_id")
    seq = overs.select(*SPELL, "over_id", "wickets").withColumn(
        "next_over", F.lead("over_id").over(w)).withColumn(
        "next_wickets", F.lead("wickets").over(w)).withColumn(
        "has_next", F.lead(F.lit(1)).over(w))
    pairs = seq.where(F.col("has_next").isNotNull()
                      & (F.col("wickets") + F.col("next_wickets") >= 3))
    return known_bowlers(pairs, players).select(*SPELL, "over_id", "next_over")


def pair_wicket_list(pairs: DataFrame, balls: DataFrame) -> DataFrame:
    """Wicket balls of both overs of each pair; a wicketless over gives a null ball."""
    members = pairs.select(*SPELL, F.explode(F.array("over_id", "next_over")).alias("over_id"))
    wickets = balls.where(F.col("bowler_wicket") == 1).select(*SPELL, "over_id", "ball_id")
    m, wk = members.alias("m"), wickets.alias("w")
    cond = [F.col(f"m.{c}") == F.col(f"w.{c}") for c in [*SPELL, "over_id"]]
    return m.join(wk, cond, "left").select(*[F.col(f"m.{c}") for c in SPELL],
                                           F.col("m.over_id"), F.col("w.ball_id"))


def league_hat_tricks(overs: DataFrame, balls: DataFrame, players: DataFrame) -> DataFrame:
    """Per (season, bowler): hat-tricks under the over-pair rule."""
    entries = pair_wicket_list(over_pairs(overs, players), balls)
    w = Window.partitionBy(*SPELL).orderBy(F.col("over_id").asc_nulls_first(),
                                           F.col("ball_id").asc_nulls_first())
    t = (entries
         .withColumn("o2", F.lead("over_id", 1).over(w))
         .withColumn("b2", F.lead("ball_id", 1).over(w))
         .withColumn("o3", F.lead("over_id", 2).over(w))
         .withColumn("b3", F.lead("ball_id", 2).over(w))
         .withColumn("has3", F.lead(F.lit(1), 2).over(w)))
    o1, b1, o2, b2, o3, b3 = (F.col(c) for c in ("over_id", "ball_id", "o2", "b2", "o3", "b3"))
    same_over_run = (o1 == o2) & (o2 == o3) & (b1 + 1 == b2) & (b2 + 1 == b3)
    end_then_one = (o1 == o2) & (((b1 == 5) & (b2 == 6)) | ((b1 == 6) & (b2 == 7))) & (b3 == 1)
    end_then_two = (b1.isin(6, 7)) & (b2 == 1) & (b3 == 2) & (o2 == o3)
    hits = t.where(F.col("has3").isNotNull()
                   & F.coalesce(same_over_run | end_then_one | end_then_two, F.lit(False)))
    return hits.groupBy("season", "bowler").agg(F.count(F.lit(1)).alias("hat_tricks"))


HAT_TRICK_COLUMNS = ["season", "player_id", "player_name", "team", "hat_tricks", "matches",
                     "innings", "overs", "runs", "wickets", "average", "strike_rate",
                     "four_wickets", "five_wickets"]


def hat_trick_report(cards: DataFrame, overs: DataFrame, balls: DataFrame,
                     players: DataFrame) -> DataFrame:
    """Season bowling cards of bowlers with league-rule hat-tricks."""
    counts = league_hat_tricks(overs, balls, players)
    j = cards.join(counts, (cards["season"] == counts["season"])
                   & (cards["player_id"] == counts["bowler"]), "inner")
    out = j.select(*[(counts["hat_tricks"].cast("long").alias(c) if c == "hat_tricks"
                      else cards[c]) for c in HAT_TRICK_COLUMNS])
    return add_pos_window(out, ["season"], ["player_id", "team", "player_name"])


def wicket_streaks(balls: DataFrame, min_length: int = 3) -> DataFrame:
    """Runs of consecutive wicket-taking legal deliveries by one bowler in a match.

    Legal deliveries of each (match_id, bowler) are ordered by innings, over and
    ball; other bowlers' balls and illegal balls do not break a run.  A run is
    identified by the gaps-and-islands difference between the position and the
    running count of wickets.
    """
    legal = balls.where(legal_ball() & F.col("bowler").isNotNull()).select(
        "match_id", "bowler", "innings_no", "over_id", "ball_id",
        F.coalesce(F.col("bowler_wicket") == 1, F.lit(False)).alias("w"))
    # Deliveries sharing a position are ordered non-wicket first, so the result
    # does not depend on the input order.
    w = Window.partitionBy("match_id", "bowler").orderBy("innings_no", "over_id", "ball_id", "w")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    seq = (legal.withColumn("i", F.row_number().over(w))
           .withColumn("wickets_so_far", F.sum(F.col("w").cast("long")).over(upto)))
    # Consecutive wicket deliveries share i - wickets_so_far, computed in one pass.
    wk = seq.where(F.col("w")).withColumn("island", F.col("i") - F.col("wickets_so_far"))
    runs = wk.groupBy("match_id", "bowler", "island").agg(
        F.count(F.lit(1)).alias("length"),
        F.min(F.struct("i", "innings_no", "over_id", "ball_id")).alias("first"))
    return runs.where(F.col("length") >= min_length).select(
        F.col("match_id").cast("long").alias("match_id"),
        F.col("bowler").cast("long").alias("bowler"),
        F.col("first.innings_no").cast("long").alias("innings_no"),
        F.col("first.over_id").cast("long").alias("over_id"),
        F.col("first.ball_id").cast("long").alias("ball_id"),
        F.col("length").cast("long").alias("length"))
