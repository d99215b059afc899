"""Game flow, player history and what readers of the live topic follow, on made-up rows."""

import datetime as dt
import json

from courtside.operators import dimensions, timeline
from courtside.streaming import followers
from frame_rows import rows_of

DAY = dt.datetime(2025, 1, 1)


def test_game_flow_counts_leads_ties_and_runs(spark):
    scores = [(2, 0), (2, 2), (2, 5), (4, 5), (7, 5), (7, 5), (6, 5), (8, 7), (10, 7), ("x", 9)]
    actions = [{"actionNumber": i, "scoreHome": str(h), "scoreAway": str(a)} for i, (h, a) in enumerate(scores)]
    docs = spark.createDataFrame([("g", None, json.dumps({"game": {"actions": actions[::-1]}}), DAY)],
                                 "game_id string, season string, raw_content string, ingested_at timestamp_ntz")
    # Away leads after home and home after away; level once; away's 2 and 3 and home's 2 and 3 are runs of 5.
    assert rows_of(timeline.game_flow(docs)) == [{
        "game_id": "g", "lead_changes": 2, "ties": 1, "home_lead": 3, "away_lead": 3, "run_points": 5, "run_side": "away"}]


def test_player_history_ignores_late_backfills_and_absences(spark):
    def doc(week, season, *players):
        body = {"resultSets": [{"headers": ["TEAM_ID", "PLAYER_ID", "PLAYER_NAME"], "rowSet": players}]}
        return ("00", season, json.dumps(body), DAY + dt.timedelta(weeks=week))

    docs = [doc(0, "2023-24", [1, 7, "Ames"], [2, 8, None]), doc(1, "2024-25", [1, 7, "Ames"], [None, None, "Nobody"]),
            doc(2, "2023-24", [9, 7, "Ames"]), doc(3, "2024-25", [5, 7, "Ames"], [2, 7, "Ames"], [2, 8, None]),
            doc(4, "2024-25", [1, 7, "Ames"])]
    frame = spark.createDataFrame(docs + docs[:2], "league_id string, season string, raw_content string, "
                                                   "ingested_at timestamp_ntz")
    got = {(r["player_id"], r["version"]): (r["team_id"], r["valid_from"], r["valid_to"])
           for r in rows_of(dimensions.player_history(frame))}
    week = [DAY + dt.timedelta(weeks=n) for n in range(5)]
    assert got == {(7, 1): (1, week[0], week[3]), (7, 2): (2, week[3], week[4]), (7, 3): (1, week[4], None),
                   (8, 1): (2, week[0], None)}


def test_a_game_is_followed_by_the_name_seen_first(spark):
    rows = [("t", 0, n, DAY + dt.timedelta(seconds=s), game, name, "", "", 1, "")
            for n, s, game, name in [(0, 3, "b", "A vs B"), (1, 1, "a", "A vs B"), (2, 2, "c", "C vs D"),
                                     (3, 4, "a", "renamed"), (4, 5, "c", "A vs B"), (5, 0, "d", "a vs b")]]
    events = spark.createDataFrame(rows, "topic string, partition int, offset bigint, timestamp timestamp, game_id string, "
                                         "game_name string, score_display string, clock string, period bigint, description string")
    assert [(r["seq"], r["offset"]) for r in sorted(rows_of(followers.follow_game(events, "A vs B")), key=lambda r: r["seq"])] \
        == [(1, 1), (2, 3)]
    assert rows_of(followers.follow_game(events, "nobody")) == []


def test_live_box_score_counts_replays_once_and_takes_corrections(spark):
    def message(offset, number, result, key=b"g"):
        action = {"actionNumber": number, "actionType": "2pt", "shotResult": result, "personId": 7, "playerName": "Ames",
                  "teamTricode": "AAA"}
        return (key, json.dumps(action).encode(), "t", 0, offset, DAY + dt.timedelta(seconds=offset))

    raw = spark.createDataFrame([message(0, 1, "Made"), message(1, 2, "Made"), message(2, 1, "Made"), message(3, 2, "Missed"),
                                 message(4, None, "Made"), message(5, 3, "Made", None)],
                                "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    row, = rows_of(followers.live_box_score(followers.live_actions(raw)))
    assert (row["game_id"], row["pts"], row["fga"], row["fgm"]) == ("g", 2, 2, 1)
