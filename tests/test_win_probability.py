"""The home side's chance to win, learned from made-up games."""

import datetime as dt
import json

from courtside.operators.win_probability import scored_actions, win_probability
from frame_rows import rows_of

SINCE = dt.date(2025, 1, 1)
SCHEMA = "game_id string, season string, raw_content string, ingested_at timestamp_ntz"


def game(name, day, leads, last_clock="PT00M00.00S"):
    """A made-up game with one action a period and the given leads of the home side."""
    actions = [{"actionNumber": 10 * i + 10, "period": i + 1, "clock": "PT06M00.00S" if i < len(leads) - 1 else last_clock,
                "timeActual": f"{day}T20:00:00Z", "scoreHome": str(50 + lead), "scoreAway": "50"}
               for i, lead in enumerate(leads)]
    actions.insert(1, {"actionNumber": 15, "period": 1, "scoreHome": "", "scoreAway": None})  # no score: doesn't count
    return (name, "2024-25", json.dumps({"game": {"actions": actions[::-1]}}), dt.datetime(2025, 2, 1))


PAST = [game(f"p{i}", "2024-11-05", [s * 2, s * 5, s * 6, s * 9]) for i, s in enumerate([1, -1, 1, -1, 1, -1])]


def chances(spark, docs):
    rows = rows_of(win_probability(scored_actions(spark.createDataFrame(docs, SCHEMA)).cache(), SINCE))
    return {(r["game_id"], r["seq"]): r for r in rows}


def test_a_lead_is_worth_more_the_later_it_is(spark):
    got = chances(spark, PAST + [game("n", "2025-01-10", [8, 8, 8, 8]), game("m", "2025-01-10", [8, 8, -3, -8])])
    assert set(got) == {(g, i) for g in "nm" for i in (1, 2, 3, 4)}
    assert [got["n", i]["actionnumber"] for i in (1, 2, 3, 4)] == [10, 20, 30, 40]
    rising = [got["n", i]["home_win"] for i in (1, 2, 3, 4)]
    assert 0.5 < rising[0] < rising[1] < rising[2] < rising[3] <= 1
    # What comes later in a game changes nothing before it.
    assert [got["m", i]["home_win"] for i in (1, 2)] == rising[:2]
    assert got["m", 4]["home_win"] < got["m", 3]["home_win"] < 0.5


def test_chances_are_even_without_past_games(spark):
    level = game("level", "2024-11-05", [4, 2, 1, 0])
    undated = game("undated", "never", [3, 3, 3, 3])
    for docs in ([], [level, undated]):
        got = chances(spark, docs + [game("n", "2025-01-10", [8, 1, -8, 30])])
        assert {k[0] for k in got} == {"n"} and all(abs(r["home_win"] - 0.5) < 1e-9 for r in got.values())
    assert chances(spark, PAST) == {}
