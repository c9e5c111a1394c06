"""Small hand-built league tables for semantic tests (all rows are made up)."""

from __future__ import annotations

import datetime as dt

DELIVERY_DEFAULTS = {
    "match_id": 1, "over_id": 1, "ball_id": 1, "innings_no": 1, "extra_type": "No Extras",
    "runs_scored": 0, "extra_runs": 0, "wides": 0, "legbyes": 0, "byes": 0, "noballs": 0,
    "penalty": 0, "bowler_extras": 0, "out_type": "Not Applicable", "bowler_wicket": 0,
    "season": 2008, "striker": 10, "non_striker": 11, "bowler": 20,
    "battingteam_sk": 0, "bowlingteam_sk": 1, "match_date": dt.date(2008, 4, 1),
}


def over(bowler: int, over_id: int, runs: list[int], wickets: tuple = (), **extra) -> list[dict]:
    """Six legal balls of one over; ``wickets`` are the ball ids taking a wicket."""
    out = []
    for i, r in enumerate(runs, start=1):
        row = {"bowler": bowler, "over_id": over_id, "ball_id": i, "runs_scored": r, **extra}
        if i in wickets:
            row.update(bowler_wicket=1, player_out=row.get("striker", 10), out_type="bowled")
        out.append(row)
    return out
