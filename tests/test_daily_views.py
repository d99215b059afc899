"""Standings, court time, stream reconciliation and the daily dashboard against plain Python versions."""

import collections
import datetime as dt
import json
import os
import re

import pytest

import brute
from courtside.functions.time import REGULATION_PERIOD_SECONDS
from courtside.operators import standings, timeline
from courtside.operators.court_time import court_time
from courtside.sources import tables
from courtside.streaming import followers
from frame_rows import rows_of

DAY = dt.datetime(2025, 1, 1)


def latest_actions(docs):
    """{game: its parsed actions, in order of number and place}"""
    rows = [r.asDict() for r in docs.collect()]
    return {game: actions for game, (_, actions) in brute.latest_usable(rows).items()}


def clock_left(action):
    match = re.match(r"PT(\d+)M(\d+\.?\d*)S", str(brute.ci(action, "clock") or ""))
    return int(match[1]) * 60 + float(match[2]) if match else 0.0


def low(action, name):
    return str(brute.ci(action, name.lower()) or "").lower()


def plain_court_time(games):
    seconds, plus_minus = collections.Counter(), collections.Counter()
    for game, actions in games.items():
        ordered = sorted(enumerate(actions), key=lambda x: (brute.as_long(brute.ci(x[1], "actionnumber")) or 0, x[0]))
        periods = collections.defaultdict(list)
        for _, a in ordered:
            period = brute.as_long(brute.ci(a, "period"))
            periods[1 if period is None else period].append(a)
        for period, acts in periods.items():
            on, since, length = set(), {}, 300 if period > 4 else REGULATION_PERIOD_SECONDS
            seen = set()
            who = [(game, brute.as_long(brute.ci(a, "personid")), brute.ci(a, "teamtricode")) for a in acts]
            for a, p in zip(acts, who):
                if p[1] and p[2] and p not in seen:
                    seen.add(p)
                    seconds[p] += 0
                    plus_minus[p] += 0
                    if not (low(a, "actionType") == "substitution" and low(a, "subType") == "in"):
                        on.add(p)
                        since[p] = length
            for a, p in zip(acts, who):
                if p in seen and low(a, "actionType") == "substitution":
                    if low(a, "subType") == "in" and p not in on:
                        on.add(p)
                        since[p] = clock_left(a)
                    elif low(a, "subType") == "out" and p in on:
                        on.remove(p)
                        seconds[p] += since[p] - clock_left(a)
                kind, made = low(a, "actionType"), low(a, "shotResult") == "made"
                points = (3 if "3pt" in kind else 2 if "2pt" in kind else 1 if "free" in kind else 0) if made else 0
                if p[1] and p[2]:
                    for player in on:
                        plus_minus[player] += points if player[2] == p[2] else -points
            for p in on:
                seconds[p] += since[p]
    return {p: (round(seconds[p], 6), plus_minus[p]) for p in seconds}


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_court_time(spark, data_dir, folder):
    docs = tables.pbp_docs(spark, os.path.join(data_dir, folder))
    found = {(r["game_id"], r["player_id"], r["team"]): (round(r["seconds"], 6), r["plus_minus"])
             for r in rows_of(court_time(docs))}
    assert len(found) > 100 and found == plain_court_time(latest_actions(docs))


def plain_standings(docs):
    latest = {}
    for d in sorted(docs, key=lambda d: (d["ingested_at"], d["raw_content"])):
        found = json.loads(d["raw_content"])["resultSets"][0]
        at = {h.lower(): i for i, h in enumerate(found["headers"])}
        for row in found["rowSet"]:
            if row[at["wl"]] in ("W", "L"):
                latest[d["league_id"], d["season"], row[at["game_id"]], int(row[at["team_id"]])] = (
                    row[at["game_date"]], row[at["wl"]])
    out = {}
    for league in {k[:2] for k in latest}:
        games = sorted((day, k[2], k[3], wl) for k, (day, wl) in latest.items() if k[:2] == league)
        for day in {g[0] for g in games}:
            state = {}
            for _, _, team, wl in (g for g in games if g[0] <= day):
                wins, losses, streak = state.get(team, (0, 0, 0))
                won = wl == "W"
                streak = (max(streak, 0) + 1) if won else (min(streak, 0) - 1)
                state[team] = (wins + won, losses + (not won), streak)
            share = {t: w / (w + n) for t, (w, n, _) in state.items()}
            most = max(w - n for w, n, _ in state.values())
            for t, (w, n, streak) in state.items():
                rank = 1 + sum(s > share[t] for s in share.values())
                out[(*league, dt.date.fromisoformat(day), t)] = (w, n, share[t], rank, (most - w + n) / 2, streak)
    return out


def test_standings_of_every_day(spark, data_dir):
    logs = tables.game_logs(spark, os.path.join(data_dir, "sf0.1"))
    season = [["g%02d" % g, 1 + (g + side) % 4, "2024-01-%02d" % (1 + g // 3), "WL"[(g * g // 3 + side) % 2]]
              for g in range(40) for side in range(2)]
    made = [{"league_id": "x", "season": "s", "ingested_at": DAY + dt.timedelta(days=n), "raw_content": json.dumps(
        {"resultSets": [{"headers": ["GAME_ID", "team_id", "GAME_DATE", "WL"], "rowSet": rows}]})}
        for n, rows in enumerate([season[:50], season[30:] + [["g01", 2, "2024-01-01", "W"], ["g99", 2, "2024-01-09", None]]])]
    rows = [r.asDict() for r in logs.collect()] + made
    frame = logs.unionByName(spark.createDataFrame(made, logs.schema))
    found = {(r["league_id"], r["season"], r["game_date"], r["teamid"]): tuple(r.values())[4:]
             for r in rows_of(standings.daily_standings(frame))}
    assert found == plain_standings(rows)


def test_stream_and_document_are_reconciled(spark):
    def action(number, **changes):
        return {"actionNumber": number, "actionType": "2pt", "personId": 7, "teamTricode": "AAA", **changes}

    listed = [action(1), action(2), action(3, shotResult="Made"), action(4), action(4, personId=8), action(None), action(6)]
    docs = spark.createDataFrame([("g", None, json.dumps({"game": {"actions": listed}}), DAY)],
                                 "game_id string, season string, raw_content string, ingested_at timestamp_ntz")
    sent = [action(1, personId="7", actionType="2PT"), action(3, shotResult="Missed"), action(4), action(4, personId=8),
            action(5), action(6, teamTricode="aaa"), action(1, personId="7")]
    raw = spark.createDataFrame(
        [(b"g", json.dumps(a).encode(), "t", 0, i, DAY + dt.timedelta(seconds=i)) for i, a in enumerate(sent)]
        + [(b"only live", json.dumps(action(1)).encode(), "t", 0, 99, DAY)],
        "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    found = sorted(rows_of(followers.reconcile(followers.live_actions(raw), docs)), key=lambda r: r["game_id"])
    assert [tuple(r.values()) for r in found] == [("g", 5, 5, [2], [5], [3, 6]), ("only live", 0, 1, [], [1], [])]


def test_a_null_clock_stands_at_the_end_of_a_period_and_a_missing_one_at_its_start(spark):
    actions = [{"actionNumber": 1, "clock": None}, {"actionNumber": 2, "clock": "PT05M00.00S"}, {"actionNumber": 3},
               {"actionNumber": 4, "Clock": ""}]
    docs = spark.createDataFrame([("g", None, json.dumps({"game": {"actions": actions}}), DAY)],
                                 "game_id string, season string, raw_content string, ingested_at timestamp_ntz")
    rows = sorted(rows_of(timeline.game_timeline(docs)), key=lambda r: r["seq"])
    assert [r["actionnumber"] for r in rows] == [3, 2, 1, 4]
