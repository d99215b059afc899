"""A hand-worked game checked cell by cell, plus document-level edge cases."""

import json

from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators.box_score import box_score
from courtside.operators.pbp import clean_pbp, new_fields, open_silver

from frame_rows import rows_of

GAME = "0022300001"


def _action(n, minute, second, kind, result=None, person=0, name=None, team=None, **extra):
    a = {"actionNumber": n, "timeActual": f"2024-02-02T{minute}:{second}Z", "period": 1,
         "actionType": kind, "personId": person}
    if result:
        a["shotResult"] = result
    if name:
        a["playerName"] = name
    if team:
        a["teamTricode"] = team
    a.update(extra)
    return a


ACTIONS = [
    _action(1, "04", "50", "period"),
    _action(2, "04", "51", "3pt", "Made", 1, "Ames", "AAA", assistPersonId=2),
    _action(3, "04", "52", "2pt", "Missed", 1, "Ames", "AAA", blockPersonId=3),
    _action(4, "04", "53", "rebound", None, 3, "Cole", "BBB"),
    _action(5, "04", "54", "2pt", "Made", 3, "Cole", "BBB", assistPersonId=4),
    _action(6, "04", "55", "freethrow", "Made", 3, "Cole", "BBB"),
    _action(7, "04", "56", "freethrow", "Missed", 3, "Cole", "BBB"),
    _action(8, "04", "57", "turnover", None, 1, "Ames", "AAA", turnoverTotal=1, stealPersonId=3),
    _action(9, "05", "01", "turnover", None, 1, "Ames", "AAA", turnoverTotal=2),
    _action(10, "05", "02", "rebound", None, 2, "Bell", "AAA"),
    _action(11, "05", "03", "rebound", None, 0, None, "BBB"),
]

# Made up for the test: one fetch of the game above plus unusable fetches.
DOCS = [
    (GAME, "2023-24", json.dumps({"game": {"gameId": GAME, "actions": ACTIONS}}), "2024-02-03 10:00:00"),
    (GAME, "2023-24", "{bad", "2024-02-04 10:00:00"),
    (GAME, "2023-24", None, "2024-02-05 10:00:00"),
    ("0022300002", "2023-24", "{}", "2024-02-03 10:00:00"),
    ("0022300003", "2023-24", json.dumps({"game": {"actions": []}}), "2024-02-03 10:00:00"),
    ("0022300004", "2023-24", json.dumps([1, 2]), "2024-02-03 10:00:00"),
]

EXPECTED = {
    # player: team, opponent, pts, reb, ast, stl, blk, tov, fga, fgm, 3pa, 3pm, fta, ftm, pct_fg, pct_3, pct_ft
    1: ("AAA", "BBB", 3, 0, 0, 1, 1, 3, 2, 1, 1, 1, 0, 0, 0.5, 1.0, 0.0),
    2: ("AAA", "BBB", 0, 1, 1, 0, 0, 0, 0, 0, 0, 0, 0, 0, 0.0, 0.0, 0.0),
    3: ("BBB", "AAA", 3, 1, 0, 0, 0, 0, 1, 1, 0, 0, 2, 1, 1.0, 0.0, 0.5),
}
COLS = ["team", "opponent", "pts", "reb", "ast", "stl", "blk", "tov", "fga", "fgm", "3pa", "3pm",
        "fta", "ftm", "pct_fg", "pct_3", "pct_ft"]


def _docs(spark):
    return spark.createDataFrame(
        [(g, s, r, t) for g, s, r, t in DOCS],
        "game_id string, season string, raw_content string, ingested_at string",
    ).withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz"))


def test_golden_box_score(spark):
    rows = {r["player_id"]: r for r in rows_of(box_score(_docs(spark)))}
    assert set(rows) == {1, 2, 3}
    for pid, want in EXPECTED.items():
        got = rows[pid]
        assert tuple(got[c] for c in COLS) == want, pid
        assert str(got["game_date"]) == "2024-02-01"
        assert got["season"] == "2023-24" and got["plus_minus"] == 0


def test_golden_corrected(spark):
    rows = {r["player_id"]: r for r in rows_of(box_score(_docs(spark), corrected=True))}
    assert rows[1]["tov"] == 2
    assert (rows[1]["stl"], rows[1]["blk"]) == (0, 0)
    assert (rows[3]["stl"], rows[3]["blk"]) == (1, 1)


def test_silver_dates_cross_midnight(spark):
    silver = clean_pbp(_docs(spark))
    assert silver.columns == [f.name for f in schemas.SILVER_PBP.fields]
    days = {r["actionnumber"]: (r["year"], r["month"], r["day"]) for r in rows_of(silver)}
    assert all(days[n] == (2024, 2, 1) for n in range(1, 9))
    assert all(days[n] == (2024, 2, 2) for n in range(9, 12))


def test_unusable_documents_give_no_rows(spark):
    silver = clean_pbp(_docs(spark))
    assert {r["game_id"] for r in rows_of(silver.select("game_id"))} == {GAME}


def test_one_tricode_gives_unknown_and_none_gives_nothing(spark):
    one = [_action(1, "01", "00", "2pt", "Made", 7, "Solo", "AAA")]
    none = [_action(1, "01", "00", "2pt", "Made", 8, "Nobody")]
    docs = spark.createDataFrame(
        [("g1", "s", json.dumps({"game": {"actions": one}}), "2024-01-01 00:00:00"),
         ("g2", "s", json.dumps({"game": {"actions": none}}), "2024-01-01 00:00:00")],
        "game_id string, season string, raw_content string, ingested_at string",
    ).withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz"))
    rows = rows_of(box_score(docs))
    assert [(r["game_id"], r["opponent"]) for r in rows] == [("g1", "Unknown")]


def test_key_case_and_text_numbers(spark):
    # Made up for the test: keys spelt in another case, numbers as text and booleans.
    acts = [
        {"ActionNumber": "1", "TimeActual": "2024-02-02T00:40:11.5Z", "period": 1, "ActionType": "2pt",
         "shotResult": "Made", "personID": "5", "playerName": "Case", "teamTricode": "AAA",
         "turnoverTotal": 2.0},
        {"actionNumber": 2, "timeActual": "x", "period": True, "actionType": "freethrow",
         "shotResult": "MADE", "personId": 6, "playerName": "Other", "teamTricode": "BBB",
         "turnoverTotal": "abc"},
    ]
    docs = spark.createDataFrame(
        [("g", "s", json.dumps({"Game": {"Actions": acts}}), "2024-01-01 00:00:00")],
        "game_id string, season string, raw_content string, ingested_at string",
    ).withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz"))
    silver = {r["actionnumber"]: r for r in rows_of(clean_pbp(docs))}
    assert silver[1]["personid"] == 5 and silver[1]["turnovertotal"] == 2
    assert silver[2]["period"] == 1 and silver[2]["turnovertotal"] is None
    assert silver[2]["action_timestamp"] is None and silver[2]["day"] is None
    assert (silver[1]["year"], silver[1]["month"], silver[1]["day"]) == (2024, 2, 1)
    box = {r["player_id"]: r for r in rows_of(box_score(docs))}
    assert box[5]["pts"] == 2 and box[6]["pts"] == 1 and box[5]["tov"] == 2


def test_fields_without_a_column_stay_with_their_action(spark):
    # Made up for the test: fields that the feed doesn't send yet, and an entry that is no action.
    acts = [{"actionNumber": 1, "PersonID": 5, "shotSpeed": 7.5, "Tags": ["a", "b"]}, {"actionNumber": 2},
            {"actionNumber": 3, "shotSpeed": None}]
    docs = spark.createDataFrame(
        [("g", "s", json.dumps({"game": {"actions": acts}}), "2024-01-01 00:00:00"),
         ("h", "s", json.dumps({"game": {"actions": ["no action", *acts[1:], {"actionNumber": 4, "shotSpeed": 9}]}}),
          "2024-01-01 00:00:00"), ("i", "s", None, None)],
        "game_id string, season string, raw_content string, ingested_at string",
    ).withColumn("ingested_at", F.col("ingested_at").cast("timestamp_ntz"))
    silver = open_silver(docs)
    rows = {(r["game_id"], r["actionnumber"]): r for r in rows_of(silver)}
    assert {k: r["other_fields"] for k, r in rows.items()} == {
        ("g", 1): {"shotSpeed": "7.5", "Tags": '["a","b"]'}, ("g", 2): None, ("g", 3): {"shotSpeed": None},
        ("h", 2): None, ("h", 3): {"shotSpeed": None}, ("h", 4): {"shotSpeed": "9"}}
    assert rows["g", 1]["personid"] == 5
    assert {tuple(r) for r in new_fields(silver).collect()} == {("shotSpeed", 4, 2, "7.5"), ("Tags", 1, 1, '["a","b"]')}
    assert rows_of(silver.drop("other_fields")) == rows_of(clean_pbp(docs))
