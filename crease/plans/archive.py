"""An archive of frozen report editions.

An edition is one report's rows of one season.  It is published once: later runs leave it as it
is, even if the tables behind it have changed.  A run first writes the rows of all editions that
the archive lacks, then one small record of them.  Rows without a record don't count, so after a
stop the next run publishes what is missing.  If two runs publish an edition at the same time,
the one recorded first stays.
"""

from __future__ import annotations

import uuid
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from crease.plans.parallel import run_concurrently
from crease.plans.refresh import BATTING_STAGES, BOWLING_STAGES
from crease.plans.reports import BATTING_REPORTS, BOWLING_REPORTS, LeagueReports
from crease.sources.releases import read_if_there
from crease.sources.tables import Tables
from crease.sources.workspace import run_folder

_RECORD = "season long, report_name string, row_count long, run string, recorded timestamp"


def editions(spark: SparkSession, archive: str) -> DataFrame:
    """(season, report_name, row_count, run) of every published edition."""
    first = Window.partitionBy("season", "report_name").orderBy("recorded", "run")
    return read_if_there(spark, f"{archive}/records/*", _RECORD).withColumn(
        "place", F.row_number().over(first)).where("place = 1").drop("place", "recorded")


def read_edition(spark: SparkSession, archive: str, report: str, season: int | None) -> DataFrame:
    """The frozen rows of one report and season."""
    wanted = F.col("season").eqNullSafe(F.lit(season))
    found = editions(spark, archive).where(wanted & (F.col("report_name") == report)).first()
    if found is None:
        raise ValueError(f"{archive} holds no edition of {report} for season {season}")
    return spark.read.parquet(f"{archive}/rows/{found['run']}/{report}").where(wanted)


def publish_editions(spark: SparkSession, reports: dict[str, DataFrame], archive: str) -> DataFrame:
    """Publishes every edition of ``reports`` that the archive lacks.

    Returns (season, report_name, row_count, status) of all editions of the reports: the rows
    stored, and ``refused`` for those that the archive held already, else ``published``.
    """
    run = uuid.uuid4().hex[:12]
    editions(spark, archive).write.parquet(f"{archive}/known/{run}")
    known = spark.read.parquet(f"{archive}/known/{run}")

    def write(name: str) -> None:
        held = known.where(F.col("report_name") == name).select(F.col("season").alias("held"))
        reports[name].join(held, F.col("season").eqNullSafe(F.col("held")), "left_anti").write.parquet(
            f"{archive}/rows/{run}/{name}")

    run_concurrently(write, list(reports))
    counts = reduce(DataFrame.unionByName, [
        spark.read.parquet(f"{archive}/rows/{run}/{name}").groupBy("season").agg(
            F.count(F.lit(1)).alias("row_count")).select(
            F.col("season").cast("long"), F.lit(name).alias("report_name"), "row_count")
        for name in reports])
    counts.select("*", F.lit(run).alias("run"), F.current_timestamp().alias("recorded")).coalesce(
        1).write.parquet(f"{archive}/records/{run}")
    return editions(spark, archive).where(F.col("report_name").isin(*reports)).select(
        "season", "report_name", "row_count",
        F.when(F.col("run") == run, "published").otherwise("refused").alias("status"))


def archive_reports(spark: SparkSession, tables: Tables, archive: str) -> DataFrame:
    """Publishes the missing editions of all 25 reports over ``tables``."""
    reports, staging = LeagueReports(tables), run_folder(spark, "editions")
    for name in BOWLING_STAGES + BATTING_STAGES:
        getattr(reports, name).write.parquet(f"{staging}/{name}")
        reports.stage(name, spark.read.parquet(f"{staging}/{name}"))
    return publish_editions(spark, {name: reports.report(name)
                                    for name in BOWLING_REPORTS + BATTING_REPORTS}, archive)


def season_report_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishes each season's reports over the tables under ``data_dir`` into a new archive."""
    published = archive_reports(spark, Tables.load(spark, data_dir), run_folder(spark, "archive"))
    return published.select("season", "report_name", "row_count")
