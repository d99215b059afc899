"""Live commentary per game: batches of events, and their narration.

:func:`commentary_batches` and :func:`narrations` run over the enriched event
stream, keyed by ``game_id``, with ``applyInPandasWithState``: each tick, each
game's new events (already bounded by the source's per-trigger limit) are
ordered by arrival, joined into one text and drained. The narration state keeps
only the last six narrations and a batch counter per game, so state size is
bounded by the number of live games; an optional idle timeout drops finished
games.

Arrival order is (broker timestamp, partition, offset).
"""

from __future__ import annotations

import datetime as _dt
import json
import re
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from courtside import schemas
from courtside.functions.text import ACTION_LINE, PLAYER_LINE

# Separator between the fact sheets of one commentary batch.
BATCH_SEPARATOR = "\n---\n"
# Narrations kept per game as context for the next call.
HISTORY_SIZE = 6
# Commentary entries shown per game in the feed.
FEED_SIZE = 12
# Shown when a game has no event yet.
EMPTY_SCORE = "0-0"

# Callers with a style of their own pass their own prompt.
SYSTEM_PROMPT = "Resume estas jugadas de baloncesto en español."
FALLBACK_LINE = "Sin conexión con el comentarista; seguimos atentos al partido."

BATCH_SCHEMA = schemas._ddl("game_id string, batch_id bigint, events bigint, text string")
NARRATION_SCHEMA = schemas._ddl(
    "game_id string, batch_id bigint, events bigint, narration string, failed boolean, "
    "narrated_at timestamp, period_clock string, score string, context_json string"
)


def _arrival_sorted(pdf: pd.DataFrame) -> pd.DataFrame:
    return pdf.sort_values(["timestamp", "partition", "offset"], kind="mergesort")


def _batch_state_fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState):
    (game_id,) = key
    if state.hasTimedOut:
        state.remove()
        return
    batches = state.get[0] if state.exists else 0
    frames = [p for p in pdfs if len(p)]
    if not frames:
        return
    rows = _arrival_sorted(pd.concat(frames, ignore_index=True))
    batches += 1
    state.update((batches,))
    yield pd.DataFrame({
        "game_id": [game_id], "batch_id": [batches], "events": [len(rows)],
        "text": [BATCH_SEPARATOR.join(rows["ai_input"].fillna("").tolist())],
    })


def commentary_batches(enriched: DataFrame, idle_timeout: str | None = None) -> DataFrame:
    """One row per game and tick with new events: the tick's fact sheets in
    arrival order, joined for the narrator. ``batch_id`` counts a game's
    batches from 1 across restarts (kept in state)."""
    timeout = GroupStateTimeout.ProcessingTimeTimeout if idle_timeout else GroupStateTimeout.NoTimeout
    fn = _batch_state_fn if not idle_timeout else _with_timeout(_batch_state_fn, idle_timeout)
    return (enriched.select("game_id", "timestamp", "partition", "offset", "ai_input")
            .groupBy("game_id")
            .applyInPandasWithState(fn, BATCH_SCHEMA, "batches bigint", "append", timeout))


def _with_timeout(fn, idle_timeout: str):
    seconds = _duration_ms(idle_timeout)

    def wrapped(key, pdfs, state):
        yield from fn(key, pdfs, state)
        if not state.hasTimedOut and state.exists:
            state.setTimeoutDuration(seconds)
    return wrapped


def _duration_ms(text: str) -> int:
    value, unit = text.split()
    scale = {"second": 1000, "seconds": 1000, "minute": 60000, "minutes": 60000,
             "hour": 3600000, "hours": 3600000}[unit]
    return int(float(value) * scale)


def context_messages(history: list[str], batch_text: str,
                     system_prompt: str = SYSTEM_PROMPT) -> list[dict]:
    """Messages for one narration call: the system prompt, the game's last
    narrations as assistant turns, the batch as the user turn."""
    return ([{"role": "system", "content": system_prompt}]
            + [{"role": "assistant", "content": h} for h in history[-HISTORY_SIZE:]]
            + [{"role": "user", "content": batch_text}])


def template_narrator(messages: list[dict]) -> str:
    """A local, deterministic narrator: one sentence per action type seen in
    the batch, in order. Stands in where no text generator is supplied."""
    text = messages[-1]["content"]
    kinds, players = [], []
    for sheet in text.split(BATCH_SEPARATOR):
        for line in sheet.splitlines():
            if line.startswith(ACTION_LINE):
                kinds.append(re.split(r"[,(]", line[len(ACTION_LINE):])[0].strip())
            if line.startswith(PLAYER_LINE):
                players.append(line[len(PLAYER_LINE):].rsplit(", ", 1)[0])
    if not kinds:
        return "Sigue el partido."
    seen = ", ".join(dict.fromkeys(kinds))
    lead = players[-1] if players else "el equipo"
    return f"{len(kinds)} acciones ({seen}); la última, de {lead}."


def _narration_fn(narrator: Callable[[list[dict]], str], system_prompt: str):
    def fn(key, pdfs: Iterator[pd.DataFrame], state: GroupState):
        (game_id,) = key
        if state.hasTimedOut:
            state.remove()
            return
        if state.exists:
            batches, history_json = state.get
            history = json.loads(history_json)
        else:
            batches, history = 0, []
        frames = [p for p in pdfs if len(p)]
        if not frames:
            return
        rows = _arrival_sorted(pd.concat(frames, ignore_index=True))
        text = BATCH_SEPARATOR.join(rows["ai_input"].fillna("").tolist())
        messages = context_messages(history, text, system_prompt)
        try:
            narration = narrator(messages)
            if not isinstance(narration, str) or not narration:
                raise ValueError("empty narration")
            failed = False
        except Exception:
            narration, failed = FALLBACK_LINE, True
        batches += 1
        history = (history + [narration])[-HISTORY_SIZE:]
        state.update((batches, json.dumps(history, ensure_ascii=False)))
        last = rows.iloc[-1]
        yield pd.DataFrame({
            "game_id": [game_id], "batch_id": [batches], "events": [len(rows)],
            "narration": [narration], "failed": [failed],
            "narrated_at": [pd.Timestamp(_dt.datetime.now(_dt.timezone.utc))],
            "period_clock": [f"Q{last['period']} - {last['clock']}"],
            "score": [last["score_display"] if last["score_display"] is not None else EMPTY_SCORE],
            "context_json": [json.dumps(messages, ensure_ascii=False)],
        })
    return fn


def narrations(enriched: DataFrame, narrator: Callable[[list[dict]], str] = template_narrator,
               system_prompt: str = SYSTEM_PROMPT) -> DataFrame:
    """One narration per game and tick, from a caller-supplied text generator.

    ``narrator(messages) -> str`` gets the context of :func:`context_messages`;
    any exception (or an empty answer) yields :data:`FALLBACK_LINE`, which
    also enters the history like a normal narration.
    """
    cols = ["game_id", "timestamp", "partition", "offset", "ai_input", "period", "clock",
            "score_display"]
    return (enriched.select(*cols).groupBy("game_id")
            .applyInPandasWithState(_narration_fn(narrator, system_prompt), NARRATION_SCHEMA,
                                    "batches bigint, history string", "append",
                                    GroupStateTimeout.NoTimeout))


CONTEXT_MESSAGE = "array<struct<role:string,content:string>>"


def commentary_context(narrated: DataFrame) -> DataFrame:
    """The message list sent for each narration call."""
    return narrated.select("game_id", "batch_id",
                           F.from_json("context_json", CONTEXT_MESSAGE).alias("messages"))


def commentary_feed(narrated: DataFrame, size: int = FEED_SIZE) -> DataFrame:
    """The newest ``size`` entries per game, newest first."""
    newest = Window.partitionBy("game_id").orderBy(F.col("batch_id").desc())
    return (narrated.select("game_id", "batch_id", "narrated_at", "period_clock", "score",
                            "narration", F.row_number().over(newest).alias("rank"))
            .where(F.col("rank") <= size))
