"""Fetching play-by-play documents into bronze through a pluggable transport.

The caller supplies a transport: a picklable callable ``transport(game_id)``
returning ``(status, body)``. Games are hash-partitioned so the number of
partitions bounds how many fetches run at once, and each task fetches its
games one by one, retrying statuses that mean "try again later" with
exponential backoff. Only status 200 becomes a bronze row. This is the one
place where per-row Python is the work itself (network calls).

Task retries can repeat a fetch; land the result (write it) before it is
read twice.
"""

from __future__ import annotations

import datetime as dt
import glob
import os
import time
import urllib.error
import urllib.request
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from courtside import schemas

# Statuses retried with backoff, and the attempts made in all.
RETRY_STATUSES = (429, 500, 502, 503, 504)
DEFAULT_ATTEMPTS = 4
# Characters of fetched documents that a task holds before it hands them on.
HELD_CHARS = 4 << 20
# Play-by-play document location, filled with the game id.
PBP_URL = "https://cdn.nba.com/static/json/liveData/playbyplay/playbyplay_{game_id}.json"

Transport = Callable[[str], "tuple[int, str | None]"]


class HttpTransport:
    """GET ``url_template.format(game_id=...)``; network errors count as 503."""

    def __init__(self, url_template: str = PBP_URL, timeout_s: float = 10.0,
                 headers: dict | None = None):
        self.url_template = url_template
        self.timeout_s = timeout_s
        self.headers = headers or {"User-Agent": "Mozilla/5.0"}

    def __call__(self, game_id: str):
        req = urllib.request.Request(self.url_template.format(game_id=game_id), headers=self.headers)
        try:
            with urllib.request.urlopen(req, timeout=self.timeout_s) as resp:
                return resp.status, resp.read().decode("utf-8")
        except urllib.error.HTTPError as e:
            return e.code, None
        except (urllib.error.URLError, TimeoutError, OSError):
            return 503, None


class FolderTransport:
    """Serve documents from a shared folder laid out as ``game_id=<id>/*.txt``
    (a landed mirror of the feed); a missing game is a 404."""

    def __init__(self, root: str):
        self.root = root

    def __call__(self, game_id: str):
        files = sorted(glob.glob(os.path.join(self.root, f"game_id={game_id}", "*.txt")))
        if not files:
            return 404, None
        with open(files[0], encoding="utf-8") as fh:
            return 200, fh.read().rstrip("\n")


def fetch_one(transport: Transport, game_id: str, attempts: int = DEFAULT_ATTEMPTS,
              backoff_s: float = 0.5, sleep=time.sleep):
    """(status, body) after retrying retryable statuses with backoff."""
    status, body = 0, None
    for attempt in range(max(1, attempts)):
        try:
            status, body = transport(game_id)
        except Exception:
            status, body = 503, None
        if status not in RETRY_STATUSES:
            break
        if attempt + 1 < attempts:
            sleep(backoff_s * (2 ** attempt))
    return status, body


def fetch_game_documents(games: DataFrame, transport: Transport, partitions: int | None = None,
                         attempts: int = DEFAULT_ATTEMPTS, backoff_s: float = 0.5) -> DataFrame:
    """Bronze rows (game_id, season, raw_content, ingested_at) for the games
    whose fetch answered 200; failures are dropped.

    ``games`` needs ``game_id`` and may carry ``season`` (else null).
    ``partitions`` bounds the number of concurrent fetches.
    """
    n = partitions or int(games.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cols = ["game_id"] + (["season"] if "season" in games.columns else [])
    todo = games.select(*cols).dropDuplicates(["game_id"]).repartition(n, "game_id")

    def frame(rows: list[tuple]) -> pd.DataFrame:
        return pd.DataFrame(rows, columns=["game_id", "season", "raw_content", "ingested_at"])

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        out, held = [], 0
        for pdf in batches:
            for row in pdf.itertuples(index=False):
                status, body = fetch_one(transport, row.game_id, attempts, backoff_s)
                if status == 200 and body is not None:
                    out.append((row.game_id, getattr(row, "season", None), body,
                                dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
                    held += len(body)
                if held >= HELD_CHARS:
                    yield frame(out)
                    out, held = [], 0
        yield frame(out)

    return todo.mapInPandas(run, schemas.PBP_DOCS)
