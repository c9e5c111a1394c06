"""The season bowling reports, worked out row by row in plain Python for small tables.

Deliveries, roster rows and players are dicts; each function returns a report's rows as
tuples in the order of its columns.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from decimal import ROUND_HALF_UP, Decimal


def ratio(above: int, below: int) -> float:
    if not above or not below:
        return 0.0
    return float((Decimal(above) / below).quantize(Decimal("0.01"), ROUND_HALF_UP))


def conceded(balls: list[dict]) -> int | None:
    """Runs charged to the bowler; deliveries with an unknown part don't count."""
    runs = [b["runs_scored"] + b["bowler_extras"] for b in balls
            if b["runs_scored"] is not None and b["bowler_extras"] is not None]
    return sum(runs) if runs else None


def wickets(balls: list[dict]) -> int:
    return sum(b["bowler_wicket"] == 1 for b in balls)


def grouped(rows: list[dict], *keys: str) -> dict[tuple, list[dict]]:
    out = defaultdict(list)
    for row in rows:
        out[tuple(row[k] for k in keys)].append(row)
    return out


def season_cards(balls: list[dict], roster: list[dict]) -> list[dict]:
    """One card per season, player, name and team with at least one wicket."""
    spells, best = grouped(balls, "match_id", "season", "bowler"), {}
    for (_, _, bowler), own in spells.items():
        if conceded(own) is not None:
            best[bowler] = min(best.get(bowler, (1, 0)), (-wickets(own), conceded(own)))
    cards = []
    for (season, player, name, team), rows in grouped(
            roster, "season_year", "player_id", "player_name", "player_team").items():
        matches = Counter(r["match_id"] for r in rows)
        bowled = {m: spells[m, season, player] for m in matches
                  if None not in (season, player) and (m, season, player) in spells}
        took = {m: times * wickets(bowled[m]) for m, times in matches.items() if m in bowled}
        if not sum(took.values()):
            continue
        # A repeated roster row repeats its match's runs and wickets, but not its distinct overs.
        overs = sum(len({b["over_id"] for b in own} - {None}) for own in bowled.values())
        runs, most = sum(matches[m] * (conceded(own) or 0) for m, own in bowled.items()), sum(took.values())
        cards.append({
            "season": season, "player_id": player, "player_name": name, "team": team,
            "matches": len(matches), "innings": len(bowled), "overs": overs, "runs": runs,
            "wickets": most, "figures": "{}/{}".format(-best[player][0], best[player][1]),
            "average": ratio(runs, most), "economy": ratio(runs, overs),
            "strike_rate": ratio(6 * overs, most), "four_wickets": sum(w == 4 for w in took.values()),
            "five_wickets": sum(w >= 5 for w in took.values())})
    return cards


def ranked(cards: list[dict], columns: str, order, everywhere: bool = False) -> list[tuple]:
    def text(card: dict) -> tuple:
        return tuple((card[k] is not None, card[k] or "") for k in ("team", "player_name"))

    out, places = [], Counter()
    for card in sorted(cards, key=lambda c: (
            () if everywhere else c["season"], order(c), c["season"], c["player_id"], text(c))):
        places[None if everywhere else card["season"]] += 1
        out.append((*(card[c] for c in columns.split()), places[None if everywhere else card["season"]]))
    return out


_CARD = ("season player_id player_name team {}matches innings overs runs wickets {}average "
         "economy strike_rate four_wickets five_wickets")


def with_count(cards: list[dict], name: str, counts: Counter) -> list[dict]:
    return [c | {name: counts[c["season"], c["player_id"]]} for c in cards
            if counts[c["season"], c["player_id"]]]


def maidens(balls: list[dict], known: set) -> Counter:
    return Counter((season, bowler) for (season, _, bowler, _), own in grouped(
        balls, "season", "match_id", "bowler", "over_id").items()
        if conceded(own) == 0 and sum(b["ball_id"] is not None for b in own) >= 6 and bowler in known)


def dots(balls: list[dict], known: set) -> Counter:
    return Counter((b["season"], b["bowler"]) for b in balls if b["bowler"] in known and
                   None not in (parts := [b["runs_scored"], b["extra_runs"], b["bowler_extras"]])
                   and parts[0] + 2 * parts[1] + parts[2] == 0)


def league_hat_tricks(balls: list[dict], known: set) -> Counter:
    found: Counter = Counter()
    for (season, _, bowler), own in grouped(balls, "season", "match_id", "bowler").items():
        overs = sorted(grouped(own, "over_id").items(), key=lambda o: (o[0][0] is not None, o[0][0] or 0))
        listed = []
        for (_, one), (_, two) in zip(overs, overs[1:]) if bowler in known else ():
            if wickets(one) + wickets(two) >= 3:
                for over in (one, two):
                    taken = [b["ball_id"] for b in over if b["bowler_wicket"] == 1]
                    listed += [(over[0]["over_id"], ball) for ball in taken or [None]]
        listed.sort(key=lambda x: tuple((v is not None, v or 0) for v in x))
        for (o1, a), (o2, b), (o3, c) in zip(listed, listed[1:], listed[2:]):
            if None in (a, b, c):
                continue
            if o1 == o2 == o3:
                found[season, bowler] += (b - a, c - b) == (1, 1)
            elif o1 == o2:
                found[season, bowler] += (a, b, c) in ((5, 6, 1), (6, 7, 1))
            elif o2 == o3:
                found[season, bowler] += (a, b, c) in ((6, 1, 2), (7, 1, 2))
    return found


def report(name: str, balls: list[dict], roster: list[dict], players: list[dict]) -> list[tuple]:
    cards, known = season_cards(balls, roster), {p["player_id"] for p in players}
    if name == "bowling_most_maidens":
        return ranked(with_count(cards, "maidens", maidens(balls, known)),
                      _CARD.format("", "maidens "), lambda c: -c["maidens"])
    if name == "bowling_most_dots":
        return ranked(with_count(cards, "dots", dots(balls, known)), _CARD.format("", "dots "),
                      lambda c: -c["dots"], everywhere=True)
    if name == "bowling_hat_tricks":
        return ranked(with_count(cards, "hat_tricks", league_hat_tricks(balls, known)),
                      _CARD.format("hat_tricks ", "").replace("economy ", ""), lambda c: 0)
    order = {"bowling_most_wickets": lambda c: -c["wickets"], "bowling_best_average": lambda c: c["average"],
             "bowling_best_economy": lambda c: c["economy"],
             "bowling_best_strike_rate": lambda c: c["strike_rate"]}[name]
    return ranked(cards, _CARD.format("", "figures "), order)
