"""What readers of the live topic ask for: one game by name, a running box
score, how far enrichment lags behind, and what the stream got wrong.

The streams only write events once, through checkpointed sinks, so a stop or a
restart neither loses nor repeats any. Games, scores and names are worked out
from the written events, whatever micro-batches they came in.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from courtside.functions.json import ACTION_STRUCT, TEXT_MAP, lenient_long, listed, number_text, only_value
from courtside.functions.text import first_given
from courtside.operators import live
from courtside.operators.box_score import box_score_from_silver
from courtside.operators.pbp import actions_to_silver, explode_actions, field
from courtside.operators.ranking import with_position
from courtside.sources.bronze import latest_usable_fetch

#: A message that arrives within this time counts as on time.
ON_TIME_MS = 1000


def follow_game(events: DataFrame, name: str) -> DataFrame:
    """All events of the live game called ``name``, numbered as they arrived.

    A game is called what its first event says. If several share a name, the
    one that was seen first is followed.
    """
    arrival = F.struct("timestamp", "partition", "offset", "topic")
    games = events.groupBy("game_id").agg(
        F.min_by("game_name", arrival).alias("called"), F.min(arrival).alias("first"))
    chosen = games.where(F.col("called") == name).orderBy("first").limit(1).select("game_id")  # one row
    order = [F.col(c) for c in ("timestamp", "partition", "offset", "topic")]
    return with_position(events.join(F.broadcast(chosen), "game_id", "left_semi"), order, "seq").select(
        *live.POSITION, "seq", "game_id", "game_name", "score_display", "clock", "period", "description")


def live_actions(raw: DataFrame) -> DataFrame:
    """Typed actions of the topic with their place in it, for :func:`live_box_score`.

    Messages without a game or without a whole action number are left out.
    """
    text = F.col("value").cast("string")
    # As in decode_live, so that filters don't parse the text again.
    parsed = F.explode(F.array(F.struct(listed(text, TEXT_MAP).alias("ids"), listed(text, ACTION_STRUCT).alias("a"))))
    found = raw.select("timestamp", "partition", "offset", F.col("key").cast("string").alias("key"),
                       parsed.alias("parsed")).select(
        "timestamp", "partition", "offset", "key", only_value(F.col("parsed.ids")).alias("ids"),
        only_value(F.col("parsed.a")).alias("a"))
    game = first_given(F.col("ids")["gameId"], F.col("ids")["game_id"], F.col("key"))
    whole = number_text(F.col("ids")["actionNumber"]).try_cast("bigint")
    kept = found.where(F.col("ids").isNotNull() & game.isNotNull() & whole.isNotNull())
    place = ["timestamp", "partition", "offset"]
    return actions_to_silver(kept.select(*place, "a", game.alias("game_id"), F.lit(None).cast("string").alias("season")),
                             keep=place)


def live_box_score(actions: DataFrame) -> DataFrame:
    """The box score so far. Of the messages with the same game and action
    number the last one counts: replays change nothing, corrections replace."""
    columns = [c for c in actions.columns if c not in ("game_id", "actionnumber")]
    latest = F.max_by(F.struct(*columns), F.struct("timestamp", "partition", "offset"))
    once = actions.groupBy("game_id", "actionnumber").agg(latest.alias("last")).select("game_id", "actionnumber", "last.*")
    return box_score_from_silver(once).drop("game_date", "season", "plus_minus")


def reconcile(live: DataFrame, docs: DataFrame) -> DataFrame:
    """Which actions of each game the live stream lost, added or altered.

    ``live`` holds the actions of :func:`live_actions`, of which the last with
    a number counts, and ``docs`` the landed play-by-play. Per game: how many
    actions either side has, and the numbers that only the document has
    (``missing``), that only the stream has (``extra``), and on which they
    differ in type, shot result, player or team (``changed``).
    """
    def facts(kind: Column, result: Column, person: Column, team: Column) -> Column:
        return F.struct(F.lower(kind).alias("kind"), F.lower(result).alias("result"), person.alias("person"),
                        team.alias("team"))

    number = number_text(field("actionnumber")).try_cast("bigint")
    official = explode_actions(latest_usable_fetch(docs)).where(number.isNotNull()).groupBy(
        "game_id", number.alias("number")).agg(F.max_by(facts(
            field("actiontype"), field("shotresult"), lenient_long(field("personid")), field("teamtricode")),
            "pos").alias("official"))
    streamed = live.groupBy("game_id", F.col("actionnumber").alias("number")).agg(F.max_by(facts(
        *map(F.col, ("actiontype", "shotresult", "personid", "teamtricode"))),
        F.struct("timestamp", "partition", "offset")).alias("live"))
    both = official.join(streamed, ["game_id", "number"], "full_outer")

    def numbers(condition: Column) -> Column:
        return F.sort_array(F.collect_list(F.when(condition, F.col("number"))))

    has_official, has_live = F.col("official").isNotNull(), F.col("live").isNotNull()
    return both.groupBy("game_id").agg(
        F.count("official").alias("official"), F.count("live").alias("live"),
        numbers(~has_live).alias("missing"), numbers(~has_official).alias("extra"),
        numbers(has_official & has_live & ~F.col("official").eqNullSafe(F.col("live"))).alias("changed"))


def record_latency(enriched: DataFrame, path: str, checkpoint: str, trigger: dict) -> StreamingQuery:
    """Writes, for each micro-batch with events, how long they took from the
    broker to here. A batch that runs again replaces its own row."""
    def write(batch: DataFrame, batch_id: int) -> None:
        latency(batch).where("events > 0").write.mode("overwrite").parquet(os.path.join(path, f"batch_id={batch_id}"))

    return (enriched.select("timestamp").writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
            .trigger(**trigger).start())


def latency(events: DataFrame) -> DataFrame:
    """One row on the lag between broker time and now, in milliseconds."""
    lag = (F.unix_micros(F.col("now")) - F.unix_micros(F.col("timestamp"))) / 1000
    return events.select("timestamp", F.current_timestamp().alias("now")).withColumn("lag", lag).agg(
        F.count("*").alias("events"), F.min("timestamp").alias("first_broker_time"),
        F.max("timestamp").alias("last_broker_time"), F.max("now").alias("enriched_at"),
        F.min("lag").alias("min_lag_ms"), F.avg("lag").alias("avg_lag_ms"), F.max("lag").alias("max_lag_ms"),
        F.count_if(F.col("lag") < ON_TIME_MS).alias("on_time"))
