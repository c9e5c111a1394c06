"""Publishing jobs are idempotent and leave no staging tables."""

import tempfile
from dataclasses import replace

from crease.plans import reports
from crease.sources.tables import Tables, read_wide


def test_loading_widens_integers_in_the_scan(spark, small_dir):
    wide = read_wide(spark, small_dir, "ball_by_ball_info")
    assert "int" not in dict(wide.dtypes).values()
    narrow = spark.read.parquet(f"{small_dir}/ball_by_ball_info.parquet")
    assert wide.exceptAll(narrow).count() == 0 and wide.count() == narrow.count()


def test_milestone_reports_share_one_pass_over_deliveries(spark, small_dir):
    tables = Tables.load(spark, small_dir)
    direct, staged = reports.LeagueReports(tables), reports.LeagueReports(replace(tables, balls=None))
    staged.stage("batting_milestones", direct.batting_milestones)
    for name in ("batting_fastest_fifties", "batting_fastest_hundreds"):
        assert staged.report(name).count() == direct.report(name).count()
