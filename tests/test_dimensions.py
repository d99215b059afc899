"""Header/row-set documents, schedules, catalog and the quality gate."""

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from courtside.operators import dimensions

from frame_rows import rows_of


def _docs(spark, rows):
    return spark.createDataFrame(rows, "league_id string, season string, raw_content string, "
                                       "ingested_at string").withColumn(
        "ingested_at", F.col("ingested_at").cast("timestamp_ntz"))


def _result(headers, rows):
    return json.dumps({"resultSets": [{"name": "x", "headers": headers, "rowSet": rows}]})


# Made up for the test: two seasons with headers in different orders, a
# repeated row, text numbers, 'None' and 'Undrafted' texts and an older fetch.
PLAYERS = [
    ("00", "2023-24", _result(["PLAYER_ID", "PLAYER_NAME", "AGE", "COLLEGE", "DRAFT_NUMBER", "GP"],
                              [[1, "Ames ", "25.0", "None", "Undrafted", 10],
                               [1, "Ames ", "25.0", "None", "Undrafted", 10],
                               [2, "Bell", "n/a", "State", "12", "7"]]), "2024-02-01 00:00:00"),
    ("00", "2024-25", _result(["GP", "AGE", "PLAYER_NAME", "PLAYER_ID"],
                              [[3, 30.5, "Cole", 3]]), "2025-02-01 00:00:00"),
    ("00", "2024-25", _result(["PLAYER_ID"], [[99]]), "2025-01-01 00:00:00"),
]


def test_players_follow_their_own_headers(spark):
    out = rows_of(dimensions.clean_players(_docs(spark, PLAYERS), dt.date(2025, 4, 20)))
    by_id = {r["player_id"]: r for r in out}
    assert sorted(by_id) == [1, 2, 3] and len(out) == 3
    assert by_id[1]["player_name"] == "Ames " and by_id[1]["college"] == "None"
    assert by_id[1]["draft_number"] == "Undrafted" and by_id[1]["age"] == 25.0
    assert by_id[2]["age"] is None and by_id[2]["gp"] == 7
    assert by_id[3]["age"] == 30.5 and by_id[3]["gp"] == 3 and by_id[3]["season"] == "2024-25"
    assert all(r["ingested_date"] == dt.date(2025, 4, 20) for r in out)
    assert by_id[3]["country"] is None


def test_document_schema_report(spark):
    docs = _docs(spark, PLAYERS + [("00", "2022-23", "{broken", "2023-01-01 00:00:00")])
    out = rows_of(dimensions.document_schema_report(docs))
    by_doc = {}
    for r in out:
        by_doc.setdefault(r["season"], set()).add(r["missing_column"])
    assert "player_id" not in by_doc["2023-24"] and "team_id" in by_doc["2023-24"]
    assert len(by_doc["2022-23"]) == len(dimensions.PLAYER_COLUMNS)


def test_teams_abbreviation_fallback(spark):
    with_header = _result(["TeamID", "TeamCity", "TeamName", "TeamSlug", "TeamAbbreviation",
                           "ClinchedPlayoffBirth", "WINS"],
                          [[10, "Gorvi", "Comets", "comets", None, "1", "52"]])
    without = _result(["TeamID", "TeamCity", "TeamName", "TeamSlug"], [[11, "Peis", "Miners", "miners"]])
    docs = _docs(spark, [("00", "2023-24", with_header, "2024-01-01 00:00:00"),
                         ("00", "2024-25", without, "2025-01-01 00:00:00")])
    out = {r["teamid"]: r for r in rows_of(dimensions.clean_teams(docs))}
    assert out[10]["abbreviation"] is None and out[11]["abbreviation"] == "miners"
    assert out[10]["clinchedplayoffbirth"] == 1 and out[10]["wins"] == 52
    assert out[10]["full_name"] == "Gorvi Comets" and out[10]["logo_url"].endswith("/10/global/L/logo.svg")
    assert out[11]["ingested_date"] == dt.date(2025, 1, 1)


def test_game_catalog_keeps_smallest_date(spark):
    logs = _docs(spark, [
        ("00", "2023-24", _result(["GAME_ID", "GAME_DATE", "TEAM_ID"],
                                  [["001", "2024-01-05", 1], ["001", "2024-01-05", 2],
                                   ["002", None, 1], [None, "2024-01-01", 3]]), "2024-02-01 00:00:00"),
        ("00", "2023-24", _result(["TEAM_ID", "GAME_DATE", "GAME_ID"],
                                  [[1, "2024-01-04", "001"], [2, "2024-01-09", "002"]]), "2024-02-08 00:00:00"),
        ("00", "2022-23", _result(["GAME_ID", "GAME_DATE"], [["003", "2023-01-01"]]), "2023-02-01 00:00:00"),
    ])
    out = {r["game_id"]: (r["game_date"], r["season"]) for r in rows_of(
        dimensions.game_catalog(logs, ["2023-24"]))}
    assert out == {"001": (dt.date(2024, 1, 4), "2023-24"), "002": (dt.date(2024, 1, 9), "2023-24")}


def _schedule(fetched, games):
    dates = {}
    for gid, day, status in games:
        dates.setdefault(day, []).append({"gameId": gid, "gameStatus": status, "gameCode": "c",
                                          "seriesText": None,
                                          "homeTeam": {"teamId": 1, "teamTricode": "AAA", "score": 3}})
    doc = {"leagueSchedule": {"seasonYear": "2023-24", "leagueId": "00", "gameDates": [
        {"gameDate": f"{d} 00:00:00", "games": g} for d, g in dates.items()] + [
        {"gameDate": "03/01/2024 00:00:00", "games": []}]}}
    return ("00", fetched, json.dumps(doc))


def test_schedule_and_recent_final_games(spark):
    old = _schedule("2024-02-01 09:00:00", [("g0", "02/02/2024", 3)])
    new = _schedule("2024-02-05 09:00:00", [
        ("g1", "02/01/2024", 3), ("g2", "02/02/2024", 3), ("g3", "02/03/2024", 3),
        ("g4", "02/04/2024", 3), ("g5", "02/05/2024", 3), ("g6", "02/03/2024", 1)])
    docs = spark.createDataFrame([old, new], "league_id string, ingested_at string, raw_content string") \
        .withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz"))
    flat = dimensions.flatten_schedule(docs)
    assert flat.count() == 7
    row = rows_of(flat.where("gameid = 'g1'"))[0]
    assert row["gamestatus"] == 3 and row["hometeam"]["teamTricode"] == "AAA"
    assert row["seriestext"] is None
    picked = {r["game_id"]: r["game_date"] for r in rows_of(
        dimensions.recent_final_games(docs, dt.date(2024, 2, 5)))}
    assert picked == {"g2": dt.date(2024, 2, 2), "g3": dt.date(2024, 2, 3), "g4": dt.date(2024, 2, 4)}
