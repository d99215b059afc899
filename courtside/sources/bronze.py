"""Bronze play-by-play documents: usability and the latest usable fetch.

A game can be fetched many times (an early fetch during play, late
re-fetches, the same fetch landed twice) and some fetches are unusable
(null bodies, truncated JSON, ``{}``, empty action lists, JSON that is not
an object). Every downstream job reads one fetch per game: the latest
usable one by ``ingested_at``, ties taking the larger ``raw_content``.

The choice is one ``groupBy(game_id)`` whose partial aggregation runs before
the shuffle, so a game fetched very often (a hot key) is reduced inside each
map task and never lands whole on one reducer. The aggregate's output is
hash-partitioned by ``game_id``; every per-game step after it (explode,
box-score aggregates, per-game joins) reuses that partitioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from courtside.functions.json import action_count, action_structs


def with_usability(docs: DataFrame) -> DataFrame:
    """Add ``n_actions`` (null when unusable) and ``usable`` to bronze rows."""
    n = action_count(F.col("raw_content"))
    return docs.withColumn("n_actions", F.when(n > 0, n)).withColumn(
        "usable", F.col("n_actions").isNotNull()
    )


def latest_game_documents(docs: DataFrame) -> DataFrame:
    """One row per game: its latest usable fetch and fetch counts.

    Columns: game_id, fetches, unusable, latest_ingested_at, actions, season.
    """
    rated = with_usability(docs.select("game_id", "season", "raw_content", "ingested_at"))
    order = F.struct("ingested_at", "raw_content", "season")
    best = F.max_by(
        F.struct("ingested_at", "n_actions", "season"),
        F.when(F.col("usable"), order),
    )
    out = rated.groupBy("game_id").agg(
        F.count(F.lit(1)).alias("fetches"),
        F.count_if(~F.col("usable")).alias("unusable"),
        best.alias("best"),
    )
    return out.select(
        "game_id",
        "fetches",
        "unusable",
        F.col("best.ingested_at").alias("latest_ingested_at"),
        F.col("best.n_actions").cast("bigint").alias("actions"),
        F.col("best.season").alias("season"),
    )


def latest_usable_fetch(docs: DataFrame) -> DataFrame:
    """The latest usable fetch of every game, with its parsed action list.

    Columns: game_id, season, ingested_at, raw_content, actions (one struct
    of JSON texts per action). Games without a usable fetch are absent.
    """
    rated = with_usability(
        docs.select("game_id", "season", "raw_content", "ingested_at")).where("usable")
    best = F.max(F.struct("ingested_at", "raw_content", "season"))
    chosen = rated.groupBy("game_id").agg(best.alias("best"))
    return chosen.select(
        "game_id",
        F.col("best.season").alias("season"),
        F.col("best.ingested_at").alias("ingested_at"),
        F.col("best.raw_content").alias("raw_content"),
    ).withColumn("actions", action_structs(F.col("raw_content")))


def usable_fetches(docs: DataFrame) -> DataFrame:
    """Every usable fetch (repeats included): game_id, season, raw_content,
    ingested_at. Usability uses the light parse; callers parse actions once."""
    return with_usability(docs.select("game_id", "season", "raw_content", "ingested_at")) \
        .where("usable").drop("usable", "n_actions")
