"""Data quality: exact de-duplication, column profiles and referential checks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crease.operators.scorecards import row_fingerprint


def deliveries_dedupe(balls: DataFrame) -> DataFrame:
    """One copy of each exactly repeated delivery row (all columns, nulls equal)."""
    return balls.repartition("match_id").dropDuplicates()


def profile_table(name: str, df: DataFrame) -> DataFrame:
    """Rows, nulls, exact distinct non-null values and repeated rows of every column.

    Distinct values are counted from (column, value) pairs -- the table is
    unpivoted to text, which is injective for integer, date, timestamp and string
    columns -- so one shuffle serves all columns instead of one distinct
    aggregate per column.  Repeated rows are told by their fingerprints.
    """
    cols = df.columns
    totals = df.agg(F.count(F.lit(1)).alias("rows"),
                    *[F.count(F.col(c)).alias(f"n{i}") for i, c in enumerate(cols)])
    nulls = totals.select("rows", F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), (F.col("rows") - F.col(f"n{i}")).alias("nulls"))
        for i, c in enumerate(cols)])).alias("x")).select(
        "rows", "x.column_name", F.col("x.nulls").alias("null_count"))
    pairs = df.select(F.explode(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("string").alias("v"))
        for c in cols])).alias("x")).select("x.column_name", "x.v").where(F.col("v").isNotNull())
    distinct = pairs.distinct().groupBy("column_name").agg(
        F.count(F.lit(1)).alias("distinct_count"))
    repeated = df.groupBy(*row_fingerprint(cols)).agg(F.count(F.lit(1)).alias("k")).agg(
        F.sum(F.col("k") - 1).alias("repeated_rows")).withColumn("table_name", F.lit(name))
    out = (nulls.withColumn("table_name", F.lit(name))
           .join(distinct, "column_name", "left").join(repeated, "table_name", "left"))
    return out.select("table_name", "column_name",
                      F.col("rows").cast("long").alias("rows"),
                      F.col("null_count").cast("long").alias("null_count"),
                      F.coalesce(F.col("distinct_count"), F.lit(0)).cast("long")
                      .alias("distinct_count"),
                      F.coalesce(F.col("repeated_rows"), F.lit(0)).cast("long")
                      .alias("repeated_rows"))


def data_quality_profile(tables: dict[str, DataFrame]) -> DataFrame:
    """Column profiles of several tables, one row per (table, column)."""
    return reduce(DataFrame.unionByName,
                  [profile_table(name, df) for name, df in tables.items()])


def _count(df: DataFrame, check: str) -> DataFrame:
    return df.agg(F.coalesce(F.sum("n"), F.lit(0)).cast("long").alias("violations")).select(
        F.lit(check).alias("check"), "violations")


def referential_integrity(balls: DataFrame, roster: DataFrame, matches: DataFrame,
                          players: DataFrame, teams: DataFrame) -> DataFrame:
    """Rows breaking the links between deliveries, rosters, matches, players and teams.

    Deliveries are first collapsed to their distinct key combinations with a
    row count, so each join sees far fewer rows than the fact table holds.
    """
    people = balls.groupBy("match_id", "striker", "non_striker", "bowler").agg(
        F.count(F.lit(1)).alias("n"))
    ids = players.select("player_id").distinct()

    def known(df: DataFrame, col: str, flag: str) -> DataFrame:
        k = ids.select(F.col("player_id").alias(f"_{flag}"))
        return df.join(k, df[col] == k[f"_{flag}"], "left")

    p = known(known(known(people, "striker", "s"), "non_striker", "ns"), "bowler", "b")
    unknown = ((F.col("striker").isNotNull() & F.col("_s").isNull())
               | (F.col("non_striker").isNotNull() & F.col("_ns").isNull())
               | (F.col("bowler").isNotNull() & F.col("_b").isNull()))
    player_unknown = _count(p.where(unknown), "delivery_player_unknown")

    picks = roster.select("match_id", "player_id").distinct()

    # Picks grow with the matches.  Judged by its file a large roster looks small enough to
    # broadcast, three times over, but not once it is in memory.
    def picked(df: DataFrame, col: str, flag: str) -> DataFrame:
        k = picks.select(F.col("match_id").alias(f"_m{flag}"), F.col("player_id").alias(
            f"_{flag}")).hint("merge")
        return df.join(k, (df["match_id"] == k[f"_m{flag}"]) & (df[col] == k[f"_{flag}"]), "left")

    r = picked(picked(picked(people, "striker", "s"), "non_striker", "ns"), "bowler", "b")
    not_in_roster = _count(r.where(unknown), "delivery_player_not_in_roster")

    per_match = balls.groupBy("match_id").agg(F.count(F.lit(1)).alias("n"))
    match_ids = matches.select("match_id").distinct()
    match_unknown = _count(per_match.join(match_ids, "match_id", "left_anti"),
                           "delivery_match_unknown")

    sides = balls.groupBy("battingteam_sk", "bowlingteam_sk").agg(F.count(F.lit(1)).alias("n"))
    sks = teams.select("team_sk").distinct()
    t = (sides.join(sks.select(F.col("team_sk").alias("_bat")),
                    F.col("battingteam_sk") == F.col("_bat"), "left")
         .join(sks.select(F.col("team_sk").alias("_bowl")),
               F.col("bowlingteam_sk") == F.col("_bowl"), "left"))
    team_unknown = _count(t.where((F.col("battingteam_sk").isNotNull() & F.col("_bat").isNull())
                                  | (F.col("bowlingteam_sk").isNotNull()
                                     & F.col("_bowl").isNull())), "delivery_team_unknown")

    roster_per_match = roster.groupBy("match_id").agg(F.count(F.lit(1)).alias("n"))
    roster_unknown = _count(roster_per_match.join(match_ids, "match_id", "left_anti"),
                            "roster_match_unknown")

    repeated = roster.groupBy("match_id", "player_id").agg((F.count(F.lit(1)) - 1).alias("n"))
    roster_repeated = _count(repeated, "roster_repeated_player")

    played = balls.select("match_id").distinct()
    idle = matches.groupBy("match_id").agg(F.count(F.lit(1)).alias("n")).join(
        played, "match_id", "left_anti")
    no_deliveries = _count(idle, "match_without_deliveries")

    return reduce(DataFrame.unionByName, [
        player_unknown, not_in_roster, match_unknown, team_unknown, roster_unknown,
        roster_repeated, no_deliveries])
