"""Keyed replaces on the Parquet lake and the batch jobs built on them."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators.box_score import box_score
from courtside.sinks import lake as lk
from courtside.sources import tables


def _act(n, t, kind, person, name, team, result=None):
    a = {"actionNumber": n, "timeActual": t, "period": 1, "actionType": kind, "personId": person,
         "playerName": name, "teamTricode": team}
    if result:
        a["shotResult"] = result
    return a


def _doc(game, day, extra_points=0):
    # Made up for the test: a two-team game on the given UTC day.
    acts = [_act(1, f"{day}T20:00:00Z", "2pt", 1, "Ames", "AAA", "Made"),
            _act(2, f"{day}T20:01:00Z", "3pt", 2, "Bell", "BBB", "Made")]
    for i in range(extra_points):
        acts.append(_act(3 + i, f"{day}T20:02:00Z", "freethrow", 1, "Ames", "AAA", "Made"))
    return json.dumps({"game": {"gameId": game, "actions": acts}})


def _fetches(spark, rows):
    return spark.createDataFrame(rows, "game_id string, season string, raw_content string, "
                                       "ingested_at string").withColumn(
        "ingested_at", F.col("ingested_at").cast("timestamp_ntz"))


def _snapshot(spark, lake, table):
    return sorted(tuple(r) for r in lk.read_lake_table(spark, lake, table).collect())


def test_empty_input_writes_nothing(spark, tmp_path):
    lake = str(tmp_path / "lake")
    empty = spark.createDataFrame([], schemas.GOLD_BOX_SCORE)
    assert lk.replace_keyed(lake, lk.GOLD_BOX_SCORE, empty) == 0
    assert not os.path.exists(os.path.join(lake, lk.GOLD_BOX_SCORE))


def test_box_score_survives_repartitioning(spark, data_dir):
    docs = tables.pbp_docs(spark, os.path.join(data_dir, "sf0.01"))
    a = sorted(tuple(r) for r in box_score(docs).collect())
    b = sorted(tuple(r) for r in box_score(docs.repartition(7).orderBy(F.rand(3))).collect())
    assert a == b
