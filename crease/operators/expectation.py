"""Runs scored and conceded against what innings in the same state usually bring.

The state of an innings is its number, the legal balls bowled and the wickets fallen.  A state
is worth the mean of the runs that innings still made from it.  What a delivery was expected to
bring is the worth of its state less that of the state it led to, so good and bad situations
count for neither side.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from crease.functions.expressions import count_if, legal_ball
from crease.operators.scorecards import INNINGS, distinct_deliveries, team_runs
from crease.sources.workspace import Workspace


def runs_against_expectation(balls: DataFrame) -> DataFrame:
    """Per season, role (batting or bowling) and player: deliveries, runs and expected runs.

    Deliveries that share a place (over and ball of an innings) share its state and its
    expectation.  Nothing is expected after an innings' last place.  The states are written once,
    each with the one that follows it, and looked up in the small table of what states are worth.
    """
    places = distinct_deliveries(balls).groupBy(*INNINGS, "over_id", "ball_id").agg(
        F.sum(team_runs()).alias("runs"), count_if(legal_ball()).alias("legal"),
        count_if(F.col("player_out").isNotNull()).alias("outs"),
        F.collect_list(F.struct("season", "striker", "bowler", team_runs().alias("runs"))).alias("balls"))
    order = Window.partitionBy(*INNINGS).orderBy("over_id", "ball_id")
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    legal = F.coalesce(F.sum("legal").over(before), F.lit(0))
    wickets = F.coalesce(F.sum("outs").over(before), F.lit(0))
    upto = order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    last = F.lead(F.lit(1)).over(order).isNull()
    states = Workspace(balls.sparkSession, "innings-states").write("states", places.select(
        *INNINGS, "over_id", "ball_id", "balls",
        legal.alias("legal_balls"), wickets.alias("wickets"), F.sum("runs").over(onward).alias("to_come"),
        F.when(~last, F.sum("legal").over(upto)).alias("next_legal_balls"),
        F.when(~last, F.sum("outs").over(upto)).alias("next_wickets")))
    worth = states.groupBy(F.col("innings_no").alias("innings"), F.col("legal_balls").alias("l"),
                           F.col("wickets").alias("w")).agg(F.avg("to_come").alias("worth"))
    after = worth.select(*(F.col(c).alias(f"next_{c}") for c in worth.columns))
    valued = states.join(worth, F.col("innings_no").eqNullSafe(F.col("innings"))
                         & (F.col("l") == F.col("legal_balls")) & (F.col("w") == F.col("wickets"))).join(
        after, F.col("innings_no").eqNullSafe(F.col("next_innings"))
        & (F.col("next_l") == F.col("next_legal_balls")) & (F.col("next_w") == F.col("next_wickets")), "left")
    expected = F.col("worth") - F.coalesce("next_worth", F.lit(0.0))
    sides = F.array(F.struct(F.lit("batting").alias("role"), F.col("b.striker").alias("player_id")),
                    F.struct(F.lit("bowling").alias("role"), F.col("b.bowler").alias("player_id")))
    each = valued.select("balls", expected.alias("expected")).select(
        F.explode("balls").alias("b"), "expected").select("b", "expected", F.explode(sides).alias("s"))
    return each.where(F.col("s.player_id").isNotNull()).groupBy(
        F.col("b.season").cast("long").alias("season"), F.col("s.role").alias("role"),
        F.col("s.player_id").cast("long").alias("player_id")).agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("b.runs").cast("long").alias("runs"),
        F.sum("expected").alias("expected_runs"))
