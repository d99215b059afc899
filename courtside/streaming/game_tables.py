"""Tables with one row per live game, kept current by a stream.

Each tick writes the rows of the games that it changed to a folder of its own,
``tick=N``; a game's row is that of its latest tick. So readers find a whole
table at any time, and finished games cost nothing: the stream itself holds no
state. A tick that runs again after a crash starts from the ticks before it and
replaces its own folder, so no event counts twice. Every :data:`WHOLE_TICKS`
ticks, all games are written, and readers skip what is older.

A table and the stream's checkpoint belong together: start both anew, or none.
"""

from __future__ import annotations

import os
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.sinks.lake import exists

WHOLE_TICKS = 100


class GameTable(NamedTuple):
    """The columns of events that the table needs, and SQL expressions: which
    events count, the row that one event makes, how a game's rows merge into
    one, and the columns that readers see."""

    needs: list[str]
    counted: str
    event: list[str]
    merged: list[str]
    shown: list[str]


#: First name seen and number of events of each game.
REGISTRY = GameTable(
    needs=["game_id", "timestamp", "partition", "offset", "game_name"],
    counted="game_id != ''",
    event=["game_id", "struct(timestamp, partition, offset, game_name) AS first", "1L AS events"],
    merged=["min(first) AS first", "sum(events) AS events"],
    shown=["game_id", "first.game_name AS game_name", "events"])

#: Score and period clock of each game's latest event.
SCOREBOARD = GameTable(
    needs=["game_id", "timestamp", "partition", "offset", "score_display", "period", "clock"],
    counted="true",
    event=["game_id", "struct(timestamp, partition, offset, score_display, period, clock) AS last"],
    merged=["max(last) AS last"],
    shown=["game_id", "coalesce(last.score_display, '0-0') AS score",
           "concat('Q', string(last.period), ' - ', last.clock) AS status", "last.timestamp AS updated_at"])


def _latest(stored: DataFrame) -> DataFrame:
    """Each game's row of its latest tick."""
    whole = stored.where(F.col("tick") % WHOLE_TICKS == 0).agg(F.max("tick")).first()[0] or 0
    columns = [c for c in stored.columns if c not in ("game_id", "tick")]
    row = F.max_by(F.struct(*columns), "tick").alias("row")
    return stored.where(F.col("tick") >= whole).groupBy("game_id").agg(row).select("game_id", "row.*")


def add_tick(table: GameTable, path: str, events: DataFrame, tick: int) -> None:
    """Merge the events of one tick into the table at ``path``."""
    spark = events.sparkSession
    rows = events.where(table.counted).selectExpr(*table.event, "true AS changed")
    if exists(spark, path):
        stored = spark.read.schema(rows.drop("changed").withColumn("tick", F.lit(0)).schema).parquet(path)
        rows = rows.unionByName(_latest(stored.where(F.col("tick") < tick)).withColumn("changed", F.lit(False)))
    merged = rows.groupBy("game_id").agg(*map(F.expr, table.merged), F.max("changed").alias("changed"))
    if tick % WHOLE_TICKS:
        merged = merged.where("changed")
    merged.drop("changed").write.mode("overwrite").parquet(os.path.join(path, f"tick={tick}"))


def keep_current(table: GameTable, events: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Start the stream that merges ``events`` into the table at ``path``.

    Spark works out every column of what a stream hands to a function, so the
    others, such as the fact sheets, are left out ahead of it."""
    return (events.select(table.needs).writeStream.foreachBatch(lambda batch, tick: add_tick(table, path, batch, tick))
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


def read_game_table(spark: SparkSession, table: GameTable, path: str) -> DataFrame:
    """The table at ``path`` as of its latest tick: one row per game."""
    return _latest(spark.read.parquet(path)).selectExpr(*table.shown)
