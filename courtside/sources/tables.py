"""Readers for the landed bronze tables.

Every reader takes the folder that holds the tables and applies an explicit
schema, so partition inference never turns text ids into numbers and every
job sees the same types whatever the files carry.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from courtside import schemas
from courtside.operators.sizing import spread

_SCHEMAS = {
    "pbp_docs": schemas.PBP_DOCS,
    "boxscore_docs": schemas.BOXSCORE_DOCS,
    "schedule_docs": schemas.SCHEDULE_DOCS,
    "player_docs": schemas.SNAPSHOT_DOCS,
    "team_docs": schemas.SNAPSHOT_DOCS,
    "game_logs": schemas.SNAPSHOT_DOCS,
    "live_messages": schemas.LIVE_MESSAGES,
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one landed table; known tables get their declared schema."""
    reader = spark.read
    schema = _SCHEMAS.get(name)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table_path(root, name))


def pbp_docs(spark: SparkSession, root: str) -> DataFrame:
    """Play-by-play fetches, spread over the cores when the files are few
    (each row is a whole game document, so parsing dominates)."""
    return spread(read_table(spark, root, "pbp_docs"))


def boxscore_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "boxscore_docs")


def schedule_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "schedule_docs")


def player_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "player_docs")


def team_docs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "team_docs")


def game_logs(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "game_logs")


def live_messages(spark: SparkSession, root: str) -> DataFrame:
    """The live topic as a table, spread over the cores when the files are few."""
    return spread(read_table(spark, root, "live_messages"))
