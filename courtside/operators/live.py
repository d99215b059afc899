"""Live action enrichment: one stateless plan used by batch and streaming runs.

``decode_live`` turns broker records into key text and an action map,
``team_lookup`` builds the per-game team-name dimension from boxscore
documents and ``enrich_live`` adds the display fields and the fact sheet.
Because enrichment is a pure projection plus a lookup join, a streaming run
over the topic gives the same rows as a batch run, whatever the micro-batch
boundaries.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from courtside.functions.json import TEXT_MAP, listed, only_value
from courtside.functions.text import fact_sheet, strip_ws, truthy
from courtside.functions.time import clock_display, utc_instant

# Game assigned to actions that carry no game id at all.
DEFAULT_GAME_ID = "0022300650"
# Team names used when the lookup has nothing for a game (home, away), and
# when a boxscore document leaves a name blank.
UNKNOWN_HOME, UNKNOWN_AWAY = "Equipo Local", "Equipo Visitante"
BLANK_HOME, BLANK_AWAY = "Local", "Visitante"
DEFAULT_HOME_TRICODE, DEFAULT_AWAY_TRICODE = "HOME", "AWAY"
# Description shown when an action has none.
DEFAULT_DESCRIPTION = "Acción de juego"

POSITION = ["topic", "partition", "offset"]
ENRICHED_COLUMNS = ["game_id", "game_name", "score_display", "clock", "period", "description",
                    "ai_input", "ingestion_time"]


def decode_live(raw: DataFrame) -> DataFrame:
    """Key as UTF-8 text and the value as a ``map<string,string>`` (null when
    the value is not a JSON object); position and broker time are kept."""
    place = ["topic", "partition", "offset", "timestamp"]
    # Filters on a plain column would parse the text again, for each time they name it.
    parsed = F.explode(F.array(listed(F.col("value").cast("string"), TEXT_MAP)))
    return raw.select(*place, F.col("key").cast("string").alias("key_text"), parsed.alias("parsed")).select(
        *place, "key_text", only_value(F.col("parsed")).alias("action"))


def team_lookup(boxscore_docs: DataFrame) -> DataFrame:
    """Home and away names and tricodes per game, from each game's earliest
    boxscore fetch that is a JSON object (ties: smaller raw_content), and
    landed_at, when that fetch landed."""
    docs = boxscore_docs.select("game_id", "raw_content", "ingested_at").where(
        F.from_json("raw_content", TEXT_MAP).isNotNull()
    )
    first = docs.groupBy("game_id").agg(
        F.min(F.struct("ingested_at", "raw_content")).alias("first")
    ).select("game_id", "first.*")
    team = "struct<teamCity:string,teamName:string,teamTricode:string>"
    parsed = first.select(
        "game_id", "ingested_at",
        F.from_json("raw_content", f"struct<game:struct<homeTeam:{team},awayTeam:{team}>>")
        .getField("game").alias("g"),
    )

    def name(side: str, blank: str) -> Column:
        t = F.col(f"g.{side}")
        full = strip_ws(F.concat(F.coalesce(t.getField("teamCity"), F.lit("")), F.lit(" "),
                                 F.coalesce(t.getField("teamName"), F.lit(""))))
        return F.when(full == "", F.lit(blank)).otherwise(full)

    return parsed.select(
        "game_id",
        name("homeTeam", BLANK_HOME).alias("home_name"),
        name("awayTeam", BLANK_AWAY).alias("away_name"),
        F.coalesce(F.col("g.homeTeam.teamTricode"), F.lit(DEFAULT_HOME_TRICODE)).alias("home_tricode"),
        F.coalesce(F.col("g.awayTeam.teamTricode"), F.lit(DEFAULT_AWAY_TRICODE)).alias("away_tricode"),
        utc_instant(F.col("ingested_at").cast("string")).alias("landed_at"),
    )


def _get(name: str | Column) -> Column:
    return F.col("action")[name]


def _has(name: str) -> Column:
    return F.map_contains_key(F.col("action"), name)


def resolve_game_id(default_game_id: str = DEFAULT_GAME_ID) -> Column:
    return F.coalesce(
        *[F.when(truthy(c), c) for c in (_get("gameId"), _get("game_id"), F.col("key_text"))],
        F.lit(default_game_id),
    )


def keep_described(decoded: DataFrame) -> DataFrame:
    """Drop non-object values and actions whose description is given but
    empty or null; a missing description is kept."""
    return decoded.where(
        F.col("action").isNotNull()
        & ~(_has("description") & F.coalesce(_get("description") == "", F.lit(True)))
    )


def with_game_id(decoded: DataFrame, default_game_id: str = DEFAULT_GAME_ID) -> DataFrame:
    return decoded.withColumn("game_id", resolve_game_id(default_game_id))


def enrich_columns(ingestion_time: Column | None = None) -> list[Column]:
    """Enriched fields from a row holding ``action``, ``game_id`` and the
    lookup's ``home_name`` / ``away_name`` (null when the game is unknown)."""
    home = F.coalesce(F.col("home_name"), F.lit(UNKNOWN_HOME))
    away = F.coalesce(F.col("away_name"), F.lit(UNKNOWN_AWAY))
    period = F.when(~_has("period"), F.lit(0).cast("bigint")).otherwise(
        F.coalesce(_get("period").try_cast("bigint"),
                   _get("period").try_cast("double").try_cast("bigint"))
    )
    ts = ingestion_time if ingestion_time is not None else F.current_timestamp()
    return [
        F.col("game_id"),
        F.concat(home, F.lit(" vs "), away).alias("game_name"),
        F.concat(home, F.lit(" "), F.coalesce(_get("scoreHome"), F.lit("0")), F.lit(" - "),
                 F.coalesce(_get("scoreAway"), F.lit("0")), F.lit(" "), away).alias("score_display"),
        clock_display(_get("clock")).alias("clock"),
        period.alias("period"),
        F.coalesce(_get("description"), F.lit(DEFAULT_DESCRIPTION)).alias("description"),
        fact_sheet(_get).alias("ai_input"),
        F.date_format(ts, "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").alias("ingestion_time"),
    ]


def enrich_live(decoded: DataFrame, lookup: DataFrame,
                default_game_id: str = DEFAULT_GAME_ID, keep: list[str] | None = None) -> DataFrame:
    """Enriched events: position columns, ``keep`` columns and the 8 fields.

    ``lookup`` is joined on ``game_id`` with a left join; the caller decides
    whether it is broadcast (see :func:`courtside.operators.sizing.bounded_broadcast`).
    """
    rows = with_game_id(keep_described(decoded), default_game_id)
    names = lookup.select("game_id", "home_name", "away_name")
    joined = rows.join(names, "game_id", "left")
    extra = keep or []
    return joined.select(*POSITION, *extra, *enrich_columns())


def enrich_as_landed(decoded: DataFrame, boxscores: DataFrame,
                     default_game_id: str = DEFAULT_GAME_ID) -> DataFrame:
    """Enriched events with the team names that had landed when each event came.

    Broker time decides, not the time of this run, so an event gets the same
    names however often and in whatever batches it is read. ``named`` tells
    whether a boxscore gave them. Only the boxscores of these events' games
    are parsed.
    """
    rows = with_game_id(keep_described(decoded), default_game_id)
    names = team_lookup(boxscores.join(rows.select("game_id").distinct(), "game_id", "left_semi"))
    in_time = F.coalesce(F.col("landed_at") <= F.col("timestamp"), F.lit(False))
    joined = rows.join(names, "game_id", "left").withColumn("named", in_time)
    joined = joined.withColumns({c: F.when(F.col("named"), F.col(c)) for c in ("home_name", "away_name")})
    return joined.select(*POSITION, "timestamp", *enrich_columns(), "named")
