"""Parquet lake tables with keyed, partition-scoped replaces.

Layout (under a lake root):

=========================  ==============================  ==========================
table                      partitioned by                  replace key
=========================  ==============================  ==========================
``bronze/pbp``             ``ingest_date``                 ``ingest_date, game_id``
``bronze/snapshots``       ``entity, ingest_date, season``  ``entity, league_id, ingest_date, season``
``silver/pbp``             ``year, month, day``            ``game_id``
``silver/players``         ``season``                      ``league_id, season``
``silver/teams``           ``season``                      ``league_id, season``
``gold/box_score``         ``season, game_date``           ``game_id``
=========================  ==============================  ==========================

A keyed replace must remove *every* stored row of the incoming keys, even
rows sitting in partitions the new rows do not touch (a corrected game whose
date moved), while leaving other keys in the same partitions alone. A plain
dynamic partition overwrite cannot do that, so :func:`replace_keyed`:

1. finds the touched partitions: those of the incoming rows plus those that
   hold stored rows of the incoming keys. Where the key doesn't name its
   partition, an index tells: a small table under ``_places`` with each key and
   the partitions it was ever stored in. The stored rows are not searched, and
   only partition values, bounded by the number of dates, reach the driver;
2. reads only those partitions (partition pruning), drops the stored rows of
   the incoming keys with an anti join and adds the incoming rows;
3. writes the result to a staging folder of this run, then overwrites the
   touched partitions from staging with dynamic partition overwrite;
   partitions left with no rows are overwritten with an empty file.

Rows are clustered by partition with a ``rebalance`` hint rather than a hash
repartition: adaptive execution splits a partition value that holds a large
share of the rows (a busy date, a big season) over several tasks and merges
small ones, so no single task writes a hot partition alone.

Staging cuts the lineage between the read and the overwrite of the same
table. Parquet offers no transaction: a replace is single-writer and not
atomic across partitions; callers run one writer per table.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from courtside import schemas

BRONZE_PBP = "bronze/pbp"
BRONZE_SNAPSHOTS = "bronze/snapshots"
SILVER_PBP = "silver/pbp"
SILVER_PLAYERS = "silver/players"
SILVER_TEAMS = "silver/teams"
GOLD_BOX_SCORE = "gold/box_score"

BRONZE_PBP_SCHEMA = StructType(
    [StructField("ingest_date", schemas._type("date"))] + list(schemas.PBP_DOCS.fields)
)
BRONZE_SNAPSHOT_SCHEMA = StructType(
    [StructField("entity", schemas._type("string")), StructField("ingest_date", schemas._type("date"))]
    + list(schemas.SNAPSHOT_DOCS.fields)
)
PLAYERS_TABLE_SCHEMA = StructType(
    list(schemas.SILVER_PLAYERS.fields) + [StructField("league_id", schemas._type("string"))]
)
TEAMS_TABLE_SCHEMA = StructType(
    list(schemas.SILVER_TEAMS.fields) + [StructField("league_id", schemas._type("string"))]
)

TABLES = {
    BRONZE_PBP: (BRONZE_PBP_SCHEMA, ["ingest_date"], ["ingest_date", "game_id"]),
    BRONZE_SNAPSHOTS: (BRONZE_SNAPSHOT_SCHEMA, ["entity", "ingest_date", "season"],
                       ["entity", "league_id", "ingest_date", "season"]),
    SILVER_PBP: (schemas.SILVER_PBP, ["year", "month", "day"], ["game_id"]),
    SILVER_PLAYERS: (PLAYERS_TABLE_SCHEMA, ["season"], ["league_id", "season"]),
    SILVER_TEAMS: (TEAMS_TABLE_SCHEMA, ["season"], ["league_id", "season"]),
    GOLD_BOX_SCORE: (schemas.GOLD_BOX_SCORE, ["season", "game_date"], ["game_id"]),
}


# --- file-system helpers (Hadoop API, so they work on any cluster store) ---

def _fs_path(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs, p


def exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs_path(spark, path)
    return bool(fs.exists(p))


def _remove_own(spark: SparkSession, path: str) -> None:
    """Remove a staging folder this module created in the same run."""
    fs, p = _fs_path(spark, path)
    if fs.exists(p):
        fs.delete(p, True)


def table_path(lake: str, table: str) -> str:
    return os.path.join(lake, table)


def _added_columns_path(lake: str, table: str) -> str:
    return os.path.join(lake, "_columns", table)


def table_schema(spark: SparkSession, lake: str, table: str) -> StructType:
    """The declared schema, then the columns that loads have added since, by name."""
    declared, path = TABLES[table][0], _added_columns_path(lake, table)
    if not exists(spark, path):
        return declared
    added = spark.read.schema("field string").json(path).distinct().orderBy("field").collect()  # a row per column
    return StructType(declared.fields + [StructField.fromJson(json.loads(r["field"])) for r in added])


def _widen(incoming: DataFrame, lake: str, table: str, schema: StructType) -> StructType:
    """``schema`` with the columns that only ``incoming`` has, which join the table.

    They are noted ahead of the data: after a crash between the two, the
    table has an empty column more.
    """
    known = {f.name.lower() for f in schema.fields}
    new = [StructField(f.name, f.dataType) for f in incoming.schema.fields if f.name.lower() not in known]
    if new:
        notes = incoming.sparkSession.createDataFrame([(f.json(),) for f in new], "field string")
        notes.coalesce(1).write.mode("append").json(_added_columns_path(lake, table))
    return StructType(schema.fields + sorted(new, key=lambda f: f.name))


def read_lake_table(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """Read a lake table with its schema (partition values typed). Rows stored
    before a column was added have nulls there."""
    schema = table_schema(spark, lake, table)
    path = table_path(lake, table)
    if not exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def conform(df: DataFrame, schema: StructType) -> DataFrame:
    """Project to ``schema``: cast present columns, add missing as nulls."""
    have = set(df.columns)
    return df.select(*[
        (F.col(f"`{f.name}`") if f.name in have else F.lit(None)).cast(f.dataType).alias(f.name)
        for f in schema.fields
    ])


def _staging_dir(lake: str) -> str:
    return os.path.join(lake, "_staging", uuid.uuid4().hex)


def stage(df: DataFrame, folder: str) -> DataFrame:
    """Write ``df`` to ``folder`` and read it back: a durable lineage cut."""
    df.write.mode("overwrite").parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def _partition_filter(partition_cols: list[str], values: list[tuple]) -> Column:
    """Rows of these partitions. Spark balances a long OR when it parses one
    text, so thousands of partitions make no deep tree."""
    def literal(v) -> str:
        if v is None:
            return "NULL"
        text = str(v).replace("\\", "\\\\").replace("'", "\\'")
        return f"DATE'{text}'" if isinstance(v, dt.date) else str(v) if isinstance(v, int) else f"'{text}'"

    return F.expr(" OR ".join(
        "(" + " AND ".join(f"`{c}` <=> {literal(v)}" for c, v in zip(partition_cols, vals)) + ")" for vals in values))


def _partition_dir(root: str, partition_cols: list[str], vals: tuple) -> str:
    parts = []
    for c, v in zip(partition_cols, vals):
        text = "__HIVE_DEFAULT_PARTITION__" if v is None else str(v)
        parts.append(f"{c}={text}")
    return os.path.join(root, *parts)


def _places_path(lake: str, table: str) -> str:
    return os.path.join(lake, "_places", table)


def _places(spark: SparkSession, lake: str, table: str) -> DataFrame:
    """The index of a table: its keys and the partitions that may hold their rows.

    A table stored without an index gets one here, from its rows.
    """
    schema, partition_cols, key_cols = TABLES[table]
    columns = [*key_cols, *(c for c in partition_cols if c not in key_cols)]
    path = _places_path(lake, table)
    if not exists(spark, path):
        read_lake_table(spark, lake, table).select(columns).distinct().write.parquet(path)
    return spark.read.schema(StructType([schema[c] for c in columns])).parquet(path)


def _touched_partitions(lake: str, table: str, new_rows: DataFrame) -> list[tuple]:
    """Partitions of ``new_rows`` and of stored rows with the same keys.

    New places join the index ahead of the data. After a crash between the
    two, the index names a partition too many, which does no harm.
    """
    _, partition_cols, key_cols = TABLES[table]
    touched = new_rows.select(partition_cols)
    if not set(partition_cols) <= set(key_cols):
        places = _places(new_rows.sparkSession, lake, table)
        now = new_rows.select(places.columns).distinct()
        more = now.subtract(places)
        touched = touched.union(places.join(now, key_cols, "left_semi").select(partition_cols))
        rows = touched.distinct().collect()
        if not more.isEmpty():
            more.coalesce(1).write.mode("append").parquet(_places_path(lake, table))
    else:
        rows = touched.distinct().collect()
    return [tuple(r) for r in rows]


def replace_keyed(lake: str, table: str, incoming: DataFrame, combine=None,
                  staged: bool = False, rows: int | None = None) -> int:
    """Replace every stored row of ``incoming``'s keys with ``incoming``'s rows.

    ``combine(old_rows, new_rows)`` may override how the touched partitions'
    stored rows (already stripped of nothing) and the new rows merge; by
    default stored rows of the incoming keys are dropped and new rows added.
    Columns that the table lacks are added to it; no column is dropped.
    Returns the number of touched partitions (0 when ``incoming`` is empty,
    which writes nothing). Pass ``staged=True`` when ``incoming`` already
    reads a durable copy (a staged Parquet folder), to skip staging it again,
    and ``rows`` when its row count is already known.
    """
    spark = incoming.sparkSession
    _, partition_cols, key_cols = TABLES[table]
    path = table_path(lake, table)
    staging = _staging_dir(lake)
    try:
        if not staged:
            incoming = stage(incoming, os.path.join(staging, "incoming"))
        if (rows == 0) if rows is not None else incoming.isEmpty():
            return 0
        schema = _widen(incoming, lake, table, table_schema(spark, lake, table))
        new_rows = conform(incoming, schema)
        if not exists(spark, path):
            (new_rows.hint("rebalance", *partition_cols).write.mode("overwrite")
             .partitionBy(*partition_cols).parquet(path))
            return new_rows.select(*partition_cols).distinct().count()

        stored = read_lake_table(spark, lake, table)
        keys = new_rows.select(*key_cols).distinct()
        touched = _touched_partitions(lake, table, new_rows)
        old = stored.where(_partition_filter(partition_cols, touched))
        if combine is None:
            merged = old.join(keys, key_cols, "left_anti").unionByName(new_rows)
        else:
            merged = combine(old, new_rows)
        merged = stage(conform(merged, schema).hint("rebalance", *partition_cols),
                       os.path.join(staging, "merged"))
        filled = {tuple(r[c] for c in partition_cols)
                  for r in merged.select(*partition_cols).distinct().collect()}
        (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
         .partitionBy(*partition_cols).parquet(path))
        data_schema = StructType([f for f in schema.fields if f.name not in partition_cols])
        for vals in sorted(set(touched) - filled, key=str):
            spark.createDataFrame([], data_schema).write.mode("overwrite").parquet(
                _partition_dir(path, partition_cols, vals))
        return len(touched)
    finally:
        _remove_own(spark, staging)


def keep_latest(key_cols: list[str]):
    """A ``combine`` that keeps, per key, the row with the largest
    (ingested_at, raw_content) among stored and incoming rows."""
    def combine(old: DataFrame, new: DataFrame) -> DataFrame:
        both = old.unionByName(new)
        best = F.max_by(F.struct(*[c for c in both.columns if c not in key_cols]),
                        F.struct("ingested_at", "raw_content"))
        return both.groupBy(*key_cols).agg(best.alias("_b")).select(*key_cols, "_b.*")
    return combine
