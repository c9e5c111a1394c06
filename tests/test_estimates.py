"""Sketch bounds against exact answers; graph jobs against brute force."""

import bisect
import collections

import numpy as np
import pytest

from conftest import duck_over
from crease.operators import sketches
from crease.sources.tables import Tables


@pytest.fixture(scope="module")
def medium(spark, medium_dir):
    return Tables.load(spark, medium_dir), duck_over(medium_dir)


def test_distinct_batters_within_five_percent(medium):
    t, con = medium
    est = {r.season: r.distinct_batters for r in sketches.approx_distinct_batters(t.balls).collect()}
    exact = dict(con.execute("SELECT season, COUNT(DISTINCT striker) FROM ball_by_ball_info "
                             "GROUP BY season").fetchall())
    assert set(est) == set(exact)
    for season, n in exact.items():
        assert abs(est[season] - n) <= 0.05 * max(n, 1)


def test_quantiles_within_rank_bounds(medium):
    t, con = medium
    rows = sketches.approx_innings_score_quantiles(t.balls).collect()
    scores = collections.defaultdict(list)
    for season, s in con.execute(
            "SELECT season, SUM(COALESCE(runs_scored, 0)) FROM (SELECT DISTINCT * FROM "
            "ball_by_ball_info) WHERE season IS NOT NULL AND striker IS NOT NULL "
            "GROUP BY season, match_id, striker").fetchall():
        scores[season].append(s)
    assert len(rows) == 3 * len(scores)
    for r in rows:
        xs = sorted(scores[r.season])
        n = len(xs)
        assert bisect.bisect_left(xs, r.value) <= (r.q + 0.01) * n
        assert bisect.bisect_right(xs, r.value) >= (r.q - 0.01) * n


def test_heavy_hitters_within_bounds(medium):
    t, con = medium
    got = sketches.heavy_hitter_pairs(t.balls).collect()
    exact = {(s, b): c for s, b, c in con.execute(
        "SELECT striker, bowler, COUNT(*) FROM ball_by_ball_info WHERE striker IS NOT NULL "
        "AND bowler IS NOT NULL GROUP BY 1, 2").fetchall()}
    n = sum(exact.values())
    assert len(got) == 20 and len({(r.striker, r.bowler) for r in got}) == 20
    for r in got:
        assert abs(exact[(r.striker, r.bowler)] - r.balls) <= 0.001 * n
    twentieth = sorted(exact.values(), reverse=True)[19]
    chosen = {(r.striker, r.bowler) for r in got}
    assert all(k in chosen for k, c in exact.items() if c > twentieth + 0.002 * n)


def test_sample_keeps_about_one_percent(medium):
    t, con = medium
    rows = sketches.sampled_run_rate(t.balls).collect()
    per_season = dict(con.execute("SELECT season, COUNT(*) FROM ball_by_ball_info "
                                  "WHERE season IS NOT NULL GROUP BY 1").fetchall())
    kept, total = sum(r.sampled_rows for r in rows), sum(per_season.values())
    assert abs(kept - 0.01 * total) <= 5 * (0.01 * total) ** 0.5
