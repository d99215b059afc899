"""Starting, draining and storing the live streaming queries.

Every query writes through a checkpointed sink:

* append outputs (enriched events, commentary batches, narrations) go to a
  Parquet file sink, which commits exactly once per micro-batch;
* per-game tables (registry, scoreboard) get the rows of the games that each
  micro-batch changed; see :mod:`courtside.streaming.game_tables`.
"""

from __future__ import annotations

import os
import time
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from courtside.streaming import commentary, game_tables
from courtside.streaming.live import LiveSource, enriched_stream, materialised_lookup, read_live


def drain(*queries: StreamingQuery, timeout_s: float | None = None) -> None:
    """Wait until each query stops (``availableNow`` runs stop when drained);
    re-raise a query's failure."""
    for q in queries:
        q.awaitTermination(timeout_s)
        if q.exception() is not None:
            raise RuntimeError(f"streaming query {q.name or q.id} failed: {q.exception()}")


def to_files(df: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (df.writeStream.format("parquet").option("path", path)
            .option("checkpointLocation", checkpoint).trigger(**trigger).start())


@contextmanager
def a_store_per_core(spark: SparkSession) -> Iterator[None]:
    """Queries that start in here keep their state in one store per core, or in
    fewer if the session has fewer shuffle partitions.

    Each micro-batch opens and commits every store, also those without new
    events: with the usual 200 that takes longer than the events. The number
    stays with the checkpoint; a restart takes it from there.
    """
    setting = "spark.sql.shuffle.partitions"
    before = spark.conf.get(setting)
    spark.conf.set(setting, min(int(before), spark.sparkContext.defaultParallelism))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def live_enriched(spark: SparkSession, source: LiveSource, lookup: DataFrame) -> DataFrame:
    return enriched_stream(read_live(spark, source), materialised_lookup(lookup))


def run_enrichment(spark: SparkSession, source: LiveSource, lookup: DataFrame, out: str,
                   trigger: dict | None = None) -> StreamingQuery:
    """Enriched events (position, broker time, 8 fields) to ``out/events``."""
    trig = trigger or {"availableNow": True}
    return to_files(live_enriched(spark, source, lookup), os.path.join(out, "events"),
                    os.path.join(out, "_checkpoints", "events"), trig)


def run_state_tables(spark: SparkSession, source: LiveSource, lookup: DataFrame, out: str,
                     trigger: dict | None = None) -> list[StreamingQuery]:
    """Registry and scoreboard of the live games under ``out``."""
    trig = trigger or {"availableNow": True}
    enriched = live_enriched(spark, source, lookup)
    tables = {"registry": game_tables.REGISTRY, "scoreboard": game_tables.SCOREBOARD}
    return [game_tables.keep_current(table, enriched, os.path.join(out, name),
                                     os.path.join(out, "_checkpoints", name), trig)
            for name, table in tables.items()]


def run_commentary(spark: SparkSession, source: LiveSource, lookup: DataFrame, out: str,
                   narrator=commentary.template_narrator, trigger: dict | None = None
                   ) -> list[StreamingQuery]:
    """Commentary batches and narrations under ``out``."""
    trig = trigger or {"availableNow": True}
    enriched = live_enriched(spark, source, lookup)
    with a_store_per_core(spark):
        return [
            to_files(commentary.commentary_batches(enriched), os.path.join(out, "batches"),
                     os.path.join(out, "_checkpoints", "batches"), trig),
            to_files(commentary.narrations(enriched, narrator), os.path.join(out, "narrations"),
                     os.path.join(out, "_checkpoints", "narrations"), trig),
        ]


def stop_after_batches(query: StreamingQuery, batches: int = 1, timeout_s: float = 600) -> int:
    """Stop ``query`` once it has completed at least ``batches`` micro-batches
    that read data; returns how many it completed."""
    deadline = time.time() + timeout_s
    while time.time() < deadline:
        done = [p for p in query.recentProgress if p.get("numInputRows", 0) > 0]
        if len(done) >= batches or not query.isActive:
            query.stop()
            return len(done)
        time.sleep(0.2)
    query.stop()
    raise TimeoutError("query did not complete a micro-batch in time")


def read_parquet_output(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
