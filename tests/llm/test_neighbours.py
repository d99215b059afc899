"""Neighbours along space-filling curves against a comparison with every vector."""

import numpy as np
from pyspark.sql import functions as F

from courtside.llm import neighbours


def true_neighbours(rows, k):
    """The k nearest ids of each tenth id, with distances."""
    ids, vectors = np.array([i for i, _ in rows]), np.array([v for _, v in rows])
    out = {}
    for i, v in rows:
        if i % 10 == 0:
            apart = np.sqrt(((vectors - v) ** 2).sum(1))
            order = [j for j in np.lexsort((ids, apart)) if ids[j] != i][:k]
            out[i] = [(int(ids[j]), float(apart[j])) for j in order]
    return out


def search(spark, rows, k=4, **options):
    table = spark.createDataFrame([(i, v, 1) for i, v in rows], "vec_id long, embedding array<double>, id int")
    found = {}
    for r in neighbours.nearest(table, F.col("vec_id") % 10 == 0, k, **options).orderBy("query", "rank").collect():
        found.setdefault(r.query, []).append((r.id, r.distance))
        assert r.rank == len(found[r.query])
    return found


def test_curve_visits_every_cell_and_moves_one_step_at_a_time():
    cells = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    places = neighbours.hilbert(cells, 3)
    assert sorted(places) == list(range(512))
    assert (np.abs(np.diff(cells[np.argsort(places)], axis=0)).sum(1) == 1).all()


def test_small_tables_are_searched_exactly(spark):
    rng = np.random.default_rng(3)
    rows = [(i, v) for i, v in enumerate(rng.standard_normal((300, 8)).round(1).tolist())]
    rows += [(i, rows[5][1]) for i in range(300, 500)]  # more equal vectors than anyone asks for
    odd = [(600, None), (610, [0.0] * 8), (620, [None] + [1.0] * 7), (630, [float("inf")] * 8), (None, [1.0] * 8)]
    assert search(spark, rows + odd) == true_neighbours(rows, 4)
    assert search(spark, rows[:3]) == true_neighbours(rows[:3], 4)
    assert search(spark, rows[:1]) == {} and search(spark, odd) == {} and search(spark, rows[1:9]) == {}


def test_windows_hold_most_neighbours(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "LEAST_WINDOW", 50)
    monkeypatch.setattr(neighbours, "TILE", 100)  # several parts of a window
    rng = np.random.default_rng(4)
    middles = rng.standard_normal((40, 16)) * 4
    rows = [(i, v) for i, v in enumerate((middles[rng.integers(0, 40, 3000)] + rng.standard_normal((3000, 16))).tolist())]
    true, found = true_neighbours(rows, 4), search(spark, rows)
    assert true.keys() == found.keys()
    assert sum(len(set(true[q]) & set(found[q])) for q in true) >= 0.9 * 4 * len(true)
