"""Fetching documents through an injected transport, with retries."""

import json

from courtside.sources import fetch

from frame_rows import rows_of


def flaky_transport(folder):
    """A transport class built inside a function, so Spark ships it to the
    Python workers by value rather than by module name."""

    class FlakyTransport:
        """Made up for the test: answers 503 twice for 'g1', 404 for 'g3',
        a permanent 500 for 'g4' and 200 otherwise. Counts calls per game in a
        folder so the count survives pickling to the Python workers."""

        def __init__(self, folder):
            self.folder = folder

        def _calls(self, game_id):
            path = f"{self.folder}/{game_id}.calls"
            try:
                with open(path) as fh:
                    n = int(fh.read())
            except FileNotFoundError:
                n = 0
            with open(path, "w") as fh:
                fh.write(str(n + 1))
            return n + 1

        def __call__(self, game_id):
            n = self._calls(game_id)
            if game_id == "g1" and n <= 2:
                return 503, None
            if game_id == "g3":
                return 404, None
            if game_id == "g4":
                return 500, None
            return 200, json.dumps({"game": {"gameId": game_id, "actions": [{"actionNumber": 1}]}})

    return FlakyTransport(folder)


def test_fetch_one_retries_then_succeeds(tmp_path):
    transport = flaky_transport(str(tmp_path))
    status, body = fetch.fetch_one(transport, "g1", attempts=4, backoff_s=0, sleep=lambda s: None)
    assert status == 200 and json.loads(body)["game"]["gameId"] == "g1"
    status, _ = fetch.fetch_one(transport, "g4", attempts=3, backoff_s=0, sleep=lambda s: None)
    assert status == 500


def test_fetch_game_documents_keeps_successes(spark, tmp_path):
    games = spark.createDataFrame([("g1", "2024-25"), ("g2", "2024-25"), ("g3", None),
                                   ("g4", "2024-25"), ("g2", "2024-25")],
                                  "game_id string, season string")
    out = rows_of(fetch.fetch_game_documents(games, flaky_transport(str(tmp_path)), partitions=3,
                                             attempts=4, backoff_s=0))
    assert sorted(r["game_id"] for r in out) == ["g1", "g2"]
    assert all(r["season"] == "2024-25" and r["ingested_at"] is not None for r in out)
    assert (tmp_path / "g4.calls").read_text() == "4"


def test_fetched_documents_are_handed_on_before_they_fill_the_memory(spark, tmp_path):
    folder = str(tmp_path)

    def transport(game_id):
        """Made up for the test: a document of 1 MB, and a file for each call."""
        open(f"{folder}/{game_id}.call", "w").close()
        return 200, game_id * (1 << 18)

    games = spark.range(60).selectExpr("lpad(string(id), 4, '0') AS game_id")
    fetched = fetch.fetch_game_documents(games, transport, partitions=1)
    assert len(fetched.limit(1).select("game_id").collect()) == 1
    assert 0 < len(list(tmp_path.glob("*.call"))) < 60
