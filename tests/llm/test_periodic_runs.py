"""Periodic runs against a search of every period at every place, on made-up words."""

import random

import pytest

from courtside.llm import periodic_runs


def plain_runs(words, repeats=4, least=6):
    found = []
    for period in range(1, len(words) // repeats + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            stretch = words[start:end + period]
            if len(stretch) >= max(least, repeats * period) and not any(
                    all(a == b for a, b in zip(stretch, stretch[p:])) for p in range(1, period)):
                found.append((start, len(stretch), period))
            start = max(end, start + 1)
    return sorted(found, key=lambda r: (r[0], r[2]))


def texts():
    rng = random.Random(5)
    loops = []
    for n in range(60):  # loops inside of other words, and loops of loops
        inner = [rng.choice("ab") for _ in range(rng.randrange(1, 7))]
        loop = (inner * rng.randrange(1, 6) + [rng.choice("abc")]) * rng.randrange(1, 7)
        loops.append(" ".join([rng.choice("abc") for _ in range(n % 9)] + loop + ["a"] * (n % 8)))
    return [None, "", " \t\n", "once", "a a a a a", "a a a a a a", "\x0ba a  a\fa\n", "é ß " * 9, *loops,
            " ".join(f"w{i % 70}" for i in range(350)), "z " * 30000]


def test_runs_and_what_is_left(spark):
    rows = [(i, t, "own", "own") for i, t in enumerate(texts())]
    docs = spark.createDataFrame(rows * 2, "doc_id long, text string, RUNS string, extra string")
    found = periodic_runs.collapse_runs(docs).collect()
    assert len(found) == 2 * len(rows) and "RUNS" not in found[0]
    for row in found:
        words = [w for w in (row.text or "").translate({ord(c): " " for c in "\t\n\x0b\x0c\r"}).split(" ") if w]
        runs = [(0, 30000, 1)] if len(words) == 30000 else plain_runs(words)
        assert [tuple(r) for r in row.runs] == runs and row.n_words == len(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert row.collapsed_text == " ".join(w for i, w in enumerate(words) if i not in dropped)


def test_summary(spark):
    docs = spark.createDataFrame([(1, "x a b a b a b a b c c c c c c c c"), (2, None)], "doc_id long, text string")
    one, two = periodic_runs.summarise_runs(docs).orderBy("doc_id").collect()
    assert (one.n_runs, one.start, one.length, one.period, one.exponent_milli) == (2, 9, 8, 1, 8000)
    assert (two.n_runs, two.start, two.length, two.period, two.exponent_milli) == (0, None, None, None, None)
    assert two.runs_sha256 == two.collapsed_sha256  # both of nothing
    assert periodic_runs.summarise_runs(docs.limit(0)).count() == 0


def test_few_repeats_are_refused():
    with pytest.raises(ValueError):
        periodic_runs.find_runs(*periodic_runs.np.zeros((2, 9), int), repeats=2)
