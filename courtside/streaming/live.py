"""Structured Streaming jobs for the live action topic.

The live job (:func:`run_live`) reads the topic once per query and runs two
streaming queries, each with its own checkpoint:

* the raw archive: every broker record as a JSON line under
  ``year=/month=/day=`` of the micro-batch's processing date;
* the enriched feed: decode, drop undescribed actions, join the per-game
  team names, build display fields and the fact sheet, and publish one JSON
  message per event keyed by ``game_id`` (nulls written out).

File sinks commit through their metadata log, so a stop and a restart from
the checkpoints neither lose nor repeat a record. With a Kafka sink the
publish side is at-least-once, as Kafka producers are.

Sources: :class:`LiveSource` describes either a Kafka topic or a folder of
Parquet files with the Kafka record columns (``key, value, topic, partition,
offset, timestamp, timestampType``); both are rate-limited per micro-batch.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside import schemas
from courtside.operators import live
from courtside.operators.sizing import bounded_broadcast
from courtside.session import work_root

RAW_ARCHIVE_SCHEMA = schemas._ddl(
    "key string, value string, topic string, partition int, offset bigint, timestamp timestamp, "
    "year int, month int, day int"
)
PUBLISHED_SCHEMA = schemas._ddl(
    "key string, value string, src_topic string, src_partition int, src_offset bigint, "
    "src_timestamp timestamp"
)
# Microsecond timestamps in JSON lines, so broker times round-trip exactly.
JSON_TS_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


@dataclass
class LiveSource:
    """Where live records come from.

    ``kind='kafka'`` reads ``options`` (bootstrap servers, ``subscribe``...)
    with ``maxOffsetsPerTrigger`` as the rate limit; ``kind='files'`` reads
    Parquet files under ``path`` with ``maxFilesPerTrigger``. Without a limit
    a micro-batch takes 100,000 messages or one file.
    """

    kind: str = "files"
    path: str | None = None
    options: dict = field(default_factory=dict)
    max_per_trigger: int | None = None
    starting_offsets: str = "earliest"


def read_live(spark: SparkSession, source: LiveSource) -> DataFrame:
    """The topic as a streaming DataFrame of Kafka record columns."""
    if source.kind == "kafka":
        reader = (spark.readStream.format("kafka").options(**source.options)
                  .option("startingOffsets", source.starting_offsets)
                  .option("maxOffsetsPerTrigger", source.max_per_trigger or 100_000))
        return reader.load().select(*[f.name for f in schemas.LIVE_MESSAGES.fields])
    return (spark.readStream.schema(schemas.LIVE_MESSAGES)
            .option("maxFilesPerTrigger", source.max_per_trigger or 1)
            .parquet(source.path))


def materialised_lookup(lookup: DataFrame) -> DataFrame:
    """Checkpoint the team lookup (so every micro-batch reads the same rows
    without recomputing it) and broadcast it when its measured size allows.
    The checkpoint goes to the session's shared checkpoint folder."""
    work_root(lookup.sparkSession)
    return bounded_broadcast(lookup.checkpoint(eager=True))


def enriched_stream(raw: DataFrame, lookup: DataFrame,
                    default_game_id: str = live.DEFAULT_GAME_ID) -> DataFrame:
    """Enriched events with their source position and broker time."""
    return live.enrich_live(live.decode_live(raw), lookup, default_game_id, keep=["timestamp"])


def archive_records(raw: DataFrame) -> DataFrame:
    """Raw records as text with the processing date of their micro-batch."""
    now = F.current_timestamp()
    return raw.select(
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
        "topic", "partition", "offset", "timestamp",
        F.year(now).alias("year"), F.month(now).alias("month"), F.dayofmonth(now).alias("day"),
    )


def published_messages(enriched: DataFrame) -> DataFrame:
    """One message per enriched event: key ``game_id``, value the 8 fields as
    JSON with nulls written, plus the source position."""
    value = F.to_json(F.struct(*live.ENRICHED_COLUMNS), {"ignoreNullFields": "false"})
    return enriched.select(
        F.col("game_id").alias("key"),
        value.alias("value"),
        F.col("topic").alias("src_topic"),
        F.col("partition").alias("src_partition"),
        F.col("offset").alias("src_offset"),
        F.col("timestamp").alias("src_timestamp"),
    )


def start_archive(raw: DataFrame, out_dir: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    return (archive_records(raw).writeStream.format("json")
            .option("timestampFormat", JSON_TS_FORMAT)
            .option("path", out_dir).option("checkpointLocation", checkpoint)
            .partitionBy("year", "month", "day").trigger(**trigger).start())


def start_publish(enriched: DataFrame, sink: dict, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Publish to Kafka (``sink={'kind': 'kafka', 'topic': ..., 'options': {...}}``)
    or to JSON-line files (``sink={'kind': 'files', 'path': ...}``)."""
    msgs = published_messages(enriched)
    if sink.get("kind") == "kafka":
        writer = (msgs.select("key", "value").writeStream.format("kafka")
                  .options(**sink.get("options", {})).option("topic", sink["topic"]))
    else:
        writer = (msgs.writeStream.format("json").option("timestampFormat", JSON_TS_FORMAT)
                  .option("path", sink["path"]))
    return writer.option("checkpointLocation", checkpoint).trigger(**trigger).start()


def start_naming(raw: DataFrame, boxscores: Callable[[], DataFrame], sink: dict, checkpoint: str,
                 trigger: dict) -> StreamingQuery:
    """Publish enriched events, and learn team names while doing so.

    A table joined to a stream stays as it was when the stream started. Here
    each micro-batch calls ``boxscores`` for the documents that have landed by
    then, so games that start later get their names without a restart. Sinks
    are those of :func:`start_publish`, or Parquet files with all columns
    (``{'kind': 'events', 'path': ...}``). Files go to a folder per
    micro-batch, which a batch that runs again after a crash replaces.
    """
    def write(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read once for its games and once for its events
        events = live.enrich_as_landed(live.decode_live(batch), boxscores())
        if sink["kind"] == "kafka":
            (published_messages(events).select("key", "value").write.format("kafka")
             .options(**sink.get("options", {})).option("topic", sink["topic"]).save())
        else:
            path = os.path.join(sink["path"], f"batch_id={batch_id}")
            if sink["kind"] == "events":
                events.write.mode("overwrite").parquet(path)
            else:
                published_messages(events).write.mode("overwrite").option("timestampFormat", JSON_TS_FORMAT).json(path)
        batch.unpersist()

    return raw.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint).trigger(**trigger).start()


def run_live(spark: SparkSession, source: LiveSource, lookup: DataFrame | Callable[[], DataFrame], out_root: str,
             trigger: dict | None = None, publish_sink: dict | None = None) -> dict:
    """Start the archive and the enrich-and-publish queries.

    ``lookup`` is the table of team names, which then stays as it is, or a
    function that reads the landed boxscores, which a long-running job needs
    to name games that start later (see :func:`start_naming`).

    ``out_root`` receives ``archive/``, ``published/`` (file sink) and one
    checkpoint per query under ``_checkpoints/``. ``trigger`` defaults to
    ``availableNow`` (drain what is there, then stop); pass
    ``{'processingTime': '5 seconds'}`` for a long-running job.
    """
    trig = trigger or {"availableNow": True}
    raw = read_live(spark, source)
    sink = publish_sink or {"kind": "files", "path": os.path.join(out_root, "published")}
    archive = start_archive(raw, os.path.join(out_root, "archive"),
                            os.path.join(out_root, "_checkpoints", "archive"), trig)
    checkpoint = os.path.join(out_root, "_checkpoints", "publish")
    if callable(lookup):
        publish = start_naming(raw, lookup, sink, checkpoint, trig)
    else:
        publish = start_publish(enriched_stream(raw, materialised_lookup(lookup)), sink, checkpoint, trig)
    return {"archive": archive, "publish": publish}


def read_archive(spark: SparkSession, out_root: str) -> DataFrame:
    return (spark.read.schema(RAW_ARCHIVE_SCHEMA).option("timestampFormat", JSON_TS_FORMAT)
            .json(os.path.join(out_root, "archive"))
            .select(*[f.name for f in RAW_ARCHIVE_SCHEMA.fields]))


def read_published(spark: SparkSession, path: str) -> DataFrame:
    return (spark.read.schema(PUBLISHED_SCHEMA).option("timestampFormat", JSON_TS_FORMAT)
            .json(path))


def decode_published(messages: DataFrame) -> DataFrame:
    """Published messages back to position plus the 8 enriched fields."""
    return messages.select(
        F.col("src_topic").alias("topic"), F.col("src_partition").alias("partition"),
        F.col("src_offset").alias("offset"),
        F.from_json("value", schemas.ENRICHED_EVENT).alias("e"),
    ).select("topic", "partition", "offset", *[F.col(f"e.{c}").alias(c) for c in live.ENRICHED_COLUMNS])


def read_enriched(spark: SparkSession, source: dict) -> DataFrame:
    """The published enriched topic as a stream of decoded events.

    ``source={'kind': 'kafka', 'options': {...}}`` starts at the latest
    offset (only events published from now on), as a live consumer does;
    ``{'kind': 'files', 'path': ...}`` reads a published folder.
    """
    if source.get("kind") == "kafka":
        raw = (spark.readStream.format("kafka").options(**source.get("options", {}))
               .option("startingOffsets", source.get("starting_offsets", "latest")).load())
        msgs = raw.select(
            F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value"),
            F.col("topic").alias("src_topic"), F.col("partition").alias("src_partition"),
            F.col("offset").alias("src_offset"), F.col("timestamp").alias("src_timestamp"))
    else:
        msgs = (spark.readStream.schema(PUBLISHED_SCHEMA).option("timestampFormat", JSON_TS_FORMAT)
                .option("maxFilesPerTrigger", source.get("max_per_trigger", 1)).json(source["path"]))
    return decode_published(msgs)
