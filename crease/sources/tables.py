"""Reading the stored base tables.

Tables live as ``<root>/<name>.parquet`` (a file or a directory of parts).  The
reads are lazy: each report selects only the columns it needs, so the Parquet
scan prunes columns and receives pushed-down filters.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads one stored table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_wide(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Reads a stored table with its 32-bit integers as 64-bit ones.

    The scan widens whole columns.  A cast for each of many columns makes more code than the JVM
    compiles, which slows down every row.
    """
    stored = read_table(spark, root, name).schema
    wide = T.StructType([T.StructField(f.name, T.LongType() if f.dataType == T.IntegerType()
                                       else f.dataType) for f in stored])
    return spark.read.schema(wide).parquet(f"{root.rstrip('/')}/{name}.parquet")


@dataclass(frozen=True)
class Tables:
    """The five base tables of one league dataset."""

    balls: DataFrame
    roster: DataFrame
    matches: DataFrame
    players: DataFrame
    teams: DataFrame

    @classmethod
    def load(cls, spark: SparkSession, root: str, read=read_table) -> "Tables":
        return cls(
            balls=read(spark, root, "ball_by_ball_info"),
            roster=read(spark, root, "player_match_info"),
            matches=read(spark, root, "matches_info"),
            players=read(spark, root, "player_info"),
            teams=read(spark, root, "teams_info"),
        )

    @classmethod
    def from_catalog(cls, spark: SparkSession, database: str) -> "Tables":
        """The base tables as published in a catalog database."""
        def table(name: str) -> DataFrame:
            return spark.table(f"{database}.{name}")

        return cls(table("ball_by_ball_info"), table("player_match_info"),
                   table("matches_info"), table("player_info"), table("teams_info"))
