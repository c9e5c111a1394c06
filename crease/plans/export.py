"""Season-partitioned export of the delivery table for downstream readers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from crease.sources.tables import read_table
from crease.sources.workspace import run_folder


def export_by_season(balls: DataFrame, target: str) -> DataFrame:
    """Writes ``balls`` unchanged under ``target/season=...``; rows per written season.

    Only the seasons present in ``balls`` are replaced (dynamic partition
    overwrite), so a rerun gives identical output and other seasons are kept.
    The rows are rebalanced by season before writing: adaptive execution splits
    a season that holds a large share of the rows over several tasks and files
    instead of one.  A null season is its own partition.
    """
    (balls.hint("rebalance", "season").write.mode("overwrite")
     .option("partitionOverwriteMode", "dynamic").partitionBy("season").parquet(target))
    written = balls.sparkSession.read.parquet(target)
    seasons = balls.select("season").distinct()
    counts = written.groupBy("season").agg(F.count(F.lit(1)).alias("rows"))
    present = counts.join(seasons, counts["season"].eqNullSafe(seasons["season"]), "left_semi")
    return present.select(F.col("season").cast("long").alias("season"),
                          F.col("rows").cast("long").alias("rows"))


def deliveries_export_by_season(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exports the delivery table under ``data_dir`` by season into a fresh folder."""
    return export_by_season(read_table(spark, data_dir, "ball_by_ball_info"),
                            f"{run_folder(spark, 'season-export')}/ball_by_ball_info")
