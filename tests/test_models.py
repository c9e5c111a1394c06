"""Models scored on held-out seasons."""

import bisect
import math

import pytest
from crease.operators import models
from crease.sources.tables import Tables


@pytest.fixture(scope="module")
def league(spark, medium_dir):
    return Tables.load(spark, medium_dir)


def test_win_probability_ranks_and_calibrates(league):
    scored = models.win_probability(league.balls, league.matches, league.teams)
    labels = models.chase_states(league.balls, league.matches, league.teams).where(
        "match_season > 2022").select("match_id", "over_id", "ball_id", "label")
    rows = scored.join(labels, ["match_id", "over_id", "ball_id"]).collect()
    assert len(rows) == scored.count() > 0
    pos = [r.win_prob for r in rows if r.label == 1]
    neg = sorted(r.win_prob for r in rows if r.label == 0)
    auc = sum(bisect.bisect_left(neg, p) + 0.5 * (bisect.bisect_right(neg, p)
                                                  - bisect.bisect_left(neg, p))
              for p in pos) / (len(pos) * len(neg))
    loss = -sum(math.log(max(r.win_prob if r.label else 1 - r.win_prob, 1e-15))
                for r in rows) / len(rows)
    assert auc >= 0.75 and loss <= 0.55
    assert all(0.0 <= r.win_prob <= 1.0 for r in rows)


def test_projection_beats_the_six_over_run_rate(league):
    got = models.first_innings_projection(league.balls)
    truth = models.powerplay_states(league.balls).where("match_season > 2022")
    rows = got.join(truth, "match_id").collect()
    assert rows
    mae = sum(abs(r.projected_total - r.final_runs) for r in rows) / len(rows)
    naive = sum(abs(r.runs_at_mark * 20 / 6 - r.final_runs) for r in rows) / len(rows)
    assert mae <= naive


def test_roles_cover_every_player(league):
    roles = models.player_roles(league.balls, league.players).collect()
    assert len({r.player_id for r in roles}) == len(roles) > 0
    assert all(r.role for r in roles)


def test_fits_read_features_that_were_written_once(league):
    read = models.wicket_probability(league.balls, league.players).inputFiles()
    assert read and all("/features/" in path for path in read)
