"""Odd documents and values that the jobs must take without losing games or failing."""

import datetime as dt
import json

from pyspark.sql import functions as F

from courtside.functions.json import lenient_double, lenient_long
from courtside.operators import dimensions, live
from courtside.plans import runs
from courtside.sinks import lake as lk
from courtside.sources import bronze
from frame_rows import rows_of

DOCS = "game_id string, season string, raw_content string, ingested_at timestamp_ntz"
NOON = dt.datetime(2025, 1, 5, 12)


def _doc(points, *more, person=7):
    action = {"actionNumber": 1, "period": 1, "actionType": "2pt", "shotResult": "Made", "personId": person,
              "playerName": "Ames", "teamTricode": "AAA", "clock": "PT10M00.00S", "timeActual": "2025-01-05T01:00:00Z"}
    actions = [dict(action, actionNumber=i + 1) for i in range(points // 2)]
    return json.dumps({"game": {"actions": [*actions, *more]}})


def test_an_entry_that_is_no_object_costs_no_game(spark):
    docs = spark.createDataFrame([("g1", "2024-25", _doc(4, 5), NOON)], DOCS)
    assert rows_of(bronze.latest_game_documents(docs))[0]["actions"] == 3
    row = rows_of(runs._box_score(docs))[0]
    assert (row["player_id"], row["pts"]) == (7, 4)


def test_text_after_the_document_makes_it_unusable(spark):
    docs = spark.createDataFrame([("g1", "2024-25", _doc(4) + " more", NOON)], DOCS)
    assert rows_of(bronze.latest_game_documents(docs))[0]["unusable"] == 1
    raw = spark.createDataFrame([(b"g", b'{"a": 1} more', "t", 0, 0, NOON)],
                                "key binary, value binary, topic string, partition int, offset bigint, timestamp timestamp")
    assert rows_of(live.decode_live(raw))[0]["action"] is None


def test_season_does_not_depend_on_row_order(spark):
    rows = [("g1", s, _doc(2), NOON) for s in ("2023-24", "2024-25", None)]
    for order in (rows, rows[::-1]):
        assert rows_of(bronze.latest_usable_fetch(spark.createDataFrame(order, DOCS)))[0]["season"] == "2024-25"


def test_only_numbers_become_numbers(spark):
    df = spark.createDataFrame([("7f",), ("25D",), (" 4 ",), ("1e3",), ("2.5",), ("true",)], "t string")
    got = df.select(lenient_long(F.col("t")), lenient_double(F.col("t")), dimensions.numeric_long(F.col("t"))).collect()
    assert [r[0] for r in got] == [None, None, 4, 1000, 2, 1]
    assert [r[1] for r in got] == [None, None, 4.0, 1000.0, 2.5, 1.0]
    assert [r[2] for r in got] == [None, None, 4, 1000, 2, None]


def test_a_bad_date_leaves_the_catalog_whole(spark):
    raw = json.dumps({"resultSets": [{"headers": ["GAME_ID", "GAME_DATE"],
                                      "rowSet": [["g1", "n/a"], ["g2", "2025-01-05"]]}]})
    logs = spark.createDataFrame([("00", "2024-25", raw, NOON)],
                                 "league_id string, season string, raw_content string, ingested_at timestamp_ntz")
    got = {r["game_id"]: r["game_date"] for r in rows_of(dimensions.game_catalog(logs, ["2024-25"]))}
    assert got == {"g1": None, "g2": dt.date(2025, 1, 5)}


def test_a_leaderboard_sees_games_that_land_later(spark, tmp_path):
    path = str(tmp_path / "pbp_docs.parquet")
    for game, points in (("g1", 4), ("g2", 6)):
        spark.createDataFrame([(game, "2024-25", _doc(points), NOON)], DOCS).write.mode("append").parquet(path)
        board = rows_of(runs.season_leaderboard(spark, str(tmp_path)))
        assert board[0]["game_id"] == game
    assert len(board) == 2
    assert spark.sparkContext._jsc.getPersistentRDDs().isEmpty()


def test_filter_over_thousands_of_partitions(spark):
    days = [(dt.date(2000, 1, 1) + dt.timedelta(days=i), "a'b" if i else None) for i in range(5000)]
    df = spark.createDataFrame([*days, (dt.date(1999, 1, 1), "a'b")], "day date, name string")
    assert df.where(lk._partition_filter(["day", "name"], days)).count() == 5000
