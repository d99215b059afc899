import math
import os

import pytest

from courtside.operators.box_score import box_score
from courtside.sources import tables
from courtside.sources.bronze import latest_game_documents

import brute
from frame_rows import rows_of

KEY = ("game_id", "player_id", "player_name", "team")


def _bronze(spark, root):
    docs = tables.pbp_docs(spark, root)
    return docs, rows_of(docs)


def _same(a, b):
    if isinstance(a, float) or isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-12, abs_tol=1e-12)
    return a == b


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("corrected", [False, True])
def test_box_score_matches_row_by_row_rules(spark, data_dir, folder, corrected):
    root = os.path.join(data_dir, folder)
    docs, raw = _bronze(spark, root)
    got = {tuple(r[k] for k in KEY): r for r in rows_of(box_score(docs, corrected=corrected))}
    want = {tuple(r[k] for k in KEY): r for r in brute.box_score(brute.latest_usable(raw), corrected)}
    assert got.keys() == want.keys()
    for key, w in want.items():
        g = got[key]
        for col, v in w.items():
            assert _same(g[col], v), (key, col, g[col], v)


def test_latest_game_documents_counts(spark, data_dir):
    root = os.path.join(data_dir, "odd")
    docs, raw = _bronze(spark, root)
    got = {r["game_id"]: r for r in rows_of(latest_game_documents(docs))}
    best = brute.latest_usable(raw)
    games = {r["game_id"] for r in raw}
    assert set(got) == games
    for g in games:
        rows = [r for r in raw if r["game_id"] == g]
        assert got[g]["fetches"] == len(rows)
        assert got[g]["unusable"] == sum(brute.parse_actions(r["raw_content"]) is None for r in rows)
        if g in best:
            d, acts = best[g]
            assert got[g]["latest_ingested_at"] == d["ingested_at"]
            assert got[g]["actions"] == len(acts)
            assert got[g]["season"] == d["season"]
        else:
            assert got[g]["latest_ingested_at"] is None and got[g]["actions"] is None
