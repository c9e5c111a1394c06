"""Plan shapes: built-in expressions only, no Cartesian products, pruned scans."""

import pytest
from crease.operators.scorecards import distinct_deliveries
from crease.plans import analytics, reports


def executed(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", reports.BATTING_REPORTS + reports.BOWLING_REPORTS)
def test_reports_use_no_python_and_no_cartesian_product(spark, small_dir, name):
    plan = executed(getattr(reports, name)(spark, small_dir))
    for bad in ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython",
                "ArrowEvalPython"):
        assert bad not in plan, bad


def test_delivery_scan_reads_only_needed_columns(spark, small_dir):
    plan = executed(reports.batting_most_runs(spark, small_dir))
    scans = [line for line in plan.splitlines() if "ball_by_ball_info" in line]
    assert scans and all("out_type" not in s and "fielders" not in s for s in scans)


def test_per_innings_work_reuses_the_dedupe_partitioning(spark, small_dir):
    plan = executed(analytics.match_innings_totals(spark, small_dir))
    assert plan.count("Exchange hashpartitioning") == 1


def test_dedupe_shuffles_only_columns_in_use(spark, small_dir):
    plan = executed(analytics.venue_summary(spark, small_dir))
    shuffled = plan.split("REPARTITION_BY_COL")[1].splitlines()[1].split("xxhash64")[0]
    assert "runs_scored" in shuffled and "fielders" not in shuffled


def test_rosters_are_not_broadcast(spark, small_dir):
    assert executed(analytics.referential_integrity(spark, small_dir)).count("SortMergeJoin") == 3
