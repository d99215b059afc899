"""Dashboard queries over a small gold table built in the test."""

import datetime as dt
import random

from courtside import schemas
from courtside.operators.ranking import with_position

from frame_rows import rows_of

D1, D2 = dt.date(2025, 1, 10), dt.date(2025, 1, 12)


def _gold_row(game, pid, name, team, opp, date, season, pts, reb=0, ast=0, stl=0, blk=0,
              fga=0, fgm=0):
    pct = fgm / fga if fga else 0.0
    return (game, pid, name, team, date, season, opp, pts, reb, ast, stl, blk, 0, fga, fgm, 0, 0,
            0, 0, pct, 0.0, 0.0, 0)


def _gold(spark):
    # Made up for the test, including a null name, a null season and tied points.
    rows = [
        _gold_row("g1", 1, "Kaiser", "BBB", "AAA", D1, "2024-25", 30, 5, 3, 1, 1, 10, 6),
        _gold_row("g1", 2, "Akande", "AAA", "BBB", D1, "2024-25", 30, 2, 7, 0, 0, 8, 4),
        _gold_row("g1", 3, None, "AAA", "BBB", D1, "2024-25", 4),
        _gold_row("g2", 4, "Kato", "CCC", "DDD", D2, "2024-25", 50, 3, 6, 2, 1, 20, 10),
        _gold_row("g2", 5, "Dee", "DDD", "CCC", D2, "2024-25", 12),
        _gold_row("g3", 6, "Old", "EEE", "FFF", D1, "2023-24", 60),
        _gold_row("g4", 7, "Ghost", "GGG", "HHH", D1, None, 1),
    ]
    return spark.createDataFrame(rows, schemas.GOLD_BOX_SCORE)


def test_with_position_matches_a_plain_sort(spark):
    rnd = random.Random(7)
    rows = [(i, rnd.randint(0, 5), rnd.choice(["a", "b", None])) for i in range(500)]
    df = spark.createDataFrame(rows, "id int, pts int, name string")
    from pyspark.sql import functions as F
    got = rows_of(with_position(df, [F.col("pts").desc(), F.col("name").asc_nulls_first(),
                                     F.col("id")], ranges=7))
    want = sorted(rows, key=lambda r: (-r[1], r[2] is not None, r[2] or "", r[0]))
    assert [(r["position"], r["id"]) for r in sorted(got, key=lambda r: r["position"])] == \
        [(i + 1, r[0]) for i, r in enumerate(want)]
