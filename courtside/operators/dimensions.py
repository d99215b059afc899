"""Season snapshots, game catalog and schedule: header/row-set documents.

Stats documents carry ``resultSets[0]`` with a ``headers`` list and
positional ``rowSet`` rows. Header order drifts between documents and some
documents lack or add a header, so each row is named by its own document's
headers (lower-cased): a value is ``row[position of name in headers]``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, LongType, StringType

from courtside import schemas
from courtside.functions.json import TEXT_MAP, lenient_double, lenient_long, number_text, result_set
from courtside.sources.bronze import latest_usable_fetch

# Team logo location, filled with the team id.
LOGO_URL = "https://cdn.nba.com/logos/nba/{teamid}/global/L/logo.svg"

PLAYER_COLUMNS = [f.name for f in schemas.SILVER_PLAYERS.fields
                  if f.name not in ("season", "ingested_date")]


def latest_per(docs: DataFrame, keys: list[str]) -> DataFrame:
    """The latest fetch for each key by ingested_at, ties to the larger raw_content."""
    best = F.max_by(F.struct(*[c for c in docs.columns if c not in keys]),
                    F.struct("ingested_at", "raw_content"))
    return docs.groupBy(*keys).agg(best.alias("_b")).select(*keys, "_b.*")


def explode_result_rows(docs: DataFrame, keep: list[str]) -> DataFrame:
    """One row per ``rowSet`` entry with ``headers`` (lower-cased), ``row`` and
    its ``place`` in the document."""
    rs = docs.select(*keep, result_set(F.col("raw_content")).alias("rs"))
    return rs.select(*keep, F.col("rs.headers").alias("headers"),
                     F.posexplode("rs.rows").alias("place", "row"))


def cell(name: str) -> Column:
    """Text of the named column in the current row (null when the header is absent)."""
    return F.get(F.col("row"), F.array_position(F.col("headers"), name.lower()) - 1)


def has_header(name: str) -> Column:
    return F.array_contains(F.col("headers"), name.lower())


def numeric_long(text: Column) -> Column:
    t = number_text(text)
    return F.coalesce(t.try_cast("bigint"), t.try_cast("double").try_cast("bigint"))


def numeric_double(text: Column) -> Column:
    return number_text(text).try_cast("double")


def _strict(name: str, dtype) -> Column:
    if isinstance(dtype, LongType):
        return numeric_long(cell(name))
    if isinstance(dtype, DoubleType):
        return numeric_double(cell(name))
    return cell(name)


def clean_players(player_docs: DataFrame, as_of: dt.date,
                  seasons: list[str] | None = None, keep_league: bool = False) -> DataFrame:
    """Silver players (25 columns) from each (league, season)'s latest snapshot.

    Numbers and numeric text become numbers, anything else null; text keeps
    the document's text. Repeated rows appear once.
    """
    docs = player_docs
    if seasons is not None:
        docs = docs.where(F.col("season").isin(list(seasons)))
    latest = latest_per(docs, ["league_id", "season"])
    rows = explode_result_rows(latest, ["league_id", "season"])
    cols = []
    for f in schemas.SILVER_PLAYERS.fields:
        if f.name == "season":
            c = F.col("season")
        elif f.name == "ingested_date":
            c = F.lit(as_of).cast(DateType())
        else:
            c = _strict(f.name, f.dataType)
        cols.append(c.cast(f.dataType).alias(f.name))
    if keep_league:
        cols.append(F.col("league_id"))
    return rows.select(*cols).distinct()


def players_from_rows(rows: DataFrame, ingested_date: Column) -> list[Column]:
    cols = []
    for f in schemas.SILVER_PLAYERS.fields:
        if f.name == "season":
            c = F.col("season")
        elif f.name == "ingested_date":
            c = ingested_date
        else:
            c = _strict(f.name, f.dataType)
        cols.append(c.cast(f.dataType).alias(f.name))
    return cols


def in_season_order(player_docs: DataFrame) -> DataFrame:
    """Snapshots without late backfills: those of a season older than one that
    was fetched before them.

    The earliest fetch of each season decides, so only a row per league and
    season is ever sorted.
    """
    firsts = player_docs.groupBy("league_id", "season").agg(F.min("ingested_at").alias("first"))
    newer = Window.partitionBy("league_id").orderBy(F.desc("season")).rowsBetween(
        Window.unboundedPreceding, -1)
    cutoff = firsts.select("league_id", "season", F.min("first").over(newer).alias("newer_since"))
    return player_docs.join(cutoff, ["league_id", "season"]).where(
        F.col("newer_since").isNull() | (F.col("ingested_at") <= F.col("newer_since"))).drop("newer_since")


def player_history(player_docs: DataFrame) -> DataFrame:
    """Which name and team each player had, and from when until when.

    A version lasts while a player's snapshots agree in name and team;
    snapshots without the player don't end it. The last version has no end.
    """
    # Snapshots fetched at one time are told apart by their text.
    twins = Window.partitionBy("league_id", "season", "ingested_at").orderBy("raw_content")
    docs = in_season_order(player_docs.select("league_id", "season", "ingested_at", "raw_content"))
    docs = docs.withColumn("twin", F.dense_rank().over(twins))
    order = ["ingested_at", "season", "twin"]
    facts = F.struct(cell("player_name").alias("player_name"), numeric_long(cell("team_id")).alias("team_id"),
                     cell("team_abbreviation").alias("team_abbreviation"))
    listed = explode_result_rows(docs, ["league_id", *order]).select(
        "league_id", *order, "place", numeric_long(cell("player_id")).alias("player_id"), facts.alias("facts"))
    seen = (listed.where(F.col("player_id").isNotNull()).groupBy("league_id", "player_id", *order)
            .agg(F.max_by("facts", "place").alias("facts")))
    player = Window.partitionBy("league_id", "player_id").orderBy(*order)
    starts = seen.withColumn("before", F.lag("facts").over(player)).where(
        F.col("before").isNull() | ~F.col("facts").eqNullSafe(F.col("before")))
    return starts.select(
        "league_id", "player_id", F.row_number().over(player).cast("bigint").alias("version"), "facts.*",
        F.col("ingested_at").alias("valid_from"), F.lead("ingested_at").over(player).alias("valid_to"))


def clean_teams(team_docs: DataFrame, seasons: list[str] | None = None,
                keep_league: bool = False) -> DataFrame:
    """Silver teams (95 columns) from each (league, season)'s latest standings.

    Adds ``full_name`` (city and name), ``logo_url`` and ``ingested_date``
    (date of the fetch). ``abbreviation`` is the document's team
    abbreviation when it has that header (even if null), else the slug.
    Numbers arriving as text or booleans are read leniently.
    """
    docs = team_docs
    if seasons is not None:
        docs = docs.where(F.col("season").isin(list(seasons)))
    latest = latest_per(docs, ["league_id", "season"])
    rows = explode_result_rows(latest, ["league_id", "season", "ingested_at"])
    head, _, tail = LOGO_URL.partition("{teamid}")
    abbr_header = has_header("teamabbreviation") | has_header("abbreviation")
    abbr_value = F.coalesce(cell("teamabbreviation"), cell("abbreviation"))
    cols = []
    for f in schemas.SILVER_TEAMS.fields:
        if f.name == "season":
            c = F.col("season")
        elif f.name == "ingested_date":
            c = F.to_date("ingested_at")
        elif f.name == "full_name":
            c = F.concat_ws(" ", cell("teamcity"), cell("teamname"))
        elif f.name == "logo_url":
            c = F.concat(F.lit(head), numeric_long(cell("teamid")).cast("string"), F.lit(tail))
        elif f.name == "abbreviation":
            c = F.when(abbr_header, abbr_value).otherwise(cell("teamslug"))
        elif isinstance(f.dataType, LongType):
            c = lenient_long(cell(f.name))
        elif isinstance(f.dataType, DoubleType):
            c = lenient_double(cell(f.name))
        elif isinstance(f.dataType, StringType):
            c = cell(f.name)
        else:
            c = cell(f.name)
        cols.append(c.cast(f.dataType).alias(f.name))
    if keep_league:
        cols.append(F.col("league_id"))
    return rows.select(*cols).distinct()


def document_schema_report(player_docs: DataFrame) -> DataFrame:
    """Expected player columns missing from each snapshot's headers."""
    expected = F.array(*[F.lit(c) for c in PLAYER_COLUMNS])
    headers = result_set(F.col("raw_content")).getField("headers")
    missing = F.array_except(expected, F.coalesce(headers, F.array().cast("array<string>")))
    return (
        player_docs.select("league_id", "season", "ingested_at",
                           F.explode(missing).alias("missing_column"))
        .distinct()
    )


def game_catalog(game_logs: DataFrame, seasons: list[str]) -> DataFrame:
    """One row per game id of the listed seasons' game logs, with the
    smallest (game date, season), nulls last."""
    docs = game_logs.where(F.col("season").isin(list(seasons)))
    rows = explode_result_rows(docs, ["season"]).select(
        cell("game_id").alias("game_id"),
        F.try_to_timestamp(cell("game_date"), F.lit("yyyy-MM-dd")).cast("date").alias("game_date"),
        "season",
    ).where(F.col("game_id").isNotNull())
    order = F.struct(F.col("game_date").isNull(), "game_date", F.col("season").isNull(), "season")
    return rows.groupBy("game_id").agg(
        F.min_by(F.struct("game_date", "season"), order).alias("m")
    ).select("game_id", "m.game_date", "m.season")


# --- schedules -----------------------------------------------------------

_TEAM = "struct<teamId:bigint,teamName:string,teamCity:string,teamTricode:string,score:bigint>"
_SCHEDULE = ("struct<leagueSchedule:struct<seasonYear:string,leagueId:string,"
             "gameDates:array<struct<gameDate:string,games:array<map<string,string>>>>>>")

SCHEDULE_TEXT_COLUMNS = ["gamecode", "gamestatustext", "gamedatetimeutc", "arenaname",
                         "postponedstatus", "seriestext", "ifnecessary"]


def flatten_schedule(schedule_docs: DataFrame, loaded_at: Column | None = None) -> DataFrame:
    """One row per game entry of every parsable schedule fetch."""
    parsed = schedule_docs.select(
        "league_id", F.col("ingested_at").alias("fetched_at"),
        F.from_json("raw_content", _SCHEDULE).getField("leagueSchedule").alias("ls"),
    )
    dates = parsed.select("league_id", "fetched_at", F.explode("ls.gameDates").alias("d"))
    games = dates.select("league_id", "fetched_at", F.col("d.gameDate").alias("gamedate"),
                         F.explode("d.games").alias("g"))

    def g(name: str) -> Column:
        return F.col("g").getItem(name)

    stamp = loaded_at if loaded_at is not None else F.localtimestamp()
    return games.select(
        "league_id", "fetched_at", "gamedate",
        g("gameId").alias("gameid"),
        g("gameCode").alias("gamecode"),
        numeric_long(g("gameStatus")).cast("int").alias("gamestatus"),
        g("gameStatusText").alias("gamestatustext"),
        numeric_long(g("gameSequence")).cast("int").alias("gamesequence"),
        g("gameDateTimeUTC").alias("gamedatetimeutc"),
        g("arenaName").alias("arenaname"),
        g("postponedStatus").alias("postponedstatus"),
        g("seriesText").alias("seriestext"),
        g("ifNecessary").alias("ifnecessary"),
        F.from_json(g("homeTeam"), _TEAM).alias("hometeam"),
        F.from_json(g("awayTeam"), _TEAM).alias("awayteam"),
        stamp.cast("timestamp_ntz").alias("loaded_at"),
    )


def latest_schedules(schedule_docs: DataFrame) -> DataFrame:
    """Each league's latest fetch per season year (ties: larger raw_content)."""
    year = F.get_json_object("raw_content", "$.leagueSchedule.seasonYear")
    keyed = schedule_docs.withColumn("_season_year", year)
    return latest_per(keyed.select("league_id", "_season_year", "ingested_at", "raw_content"),
                      ["league_id", "_season_year"]).drop("_season_year")


def recent_final_games(schedule_docs: DataFrame, as_of: dt.date, days: int = 3) -> DataFrame:
    """Games final 1..``days`` days before ``as_of`` in the latest schedules."""
    flat = flatten_schedule(latest_schedules(schedule_docs))
    day = F.to_date(F.try_to_timestamp(F.col("gamedate"), F.lit("MM/dd/yyyy HH:mm:ss")))
    lo, hi = as_of - dt.timedelta(days=days), as_of - dt.timedelta(days=1)
    return (
        flat.where(F.col("gamestatus") == 3)
        .select(F.col("gameid").alias("game_id"), day.alias("game_date"))
        .where(F.col("game_date").between(F.lit(lo), F.lit(hi)) & F.col("game_id").isNotNull())
        .distinct()
    )


def finished_games(schedule_docs: DataFrame, game_logs: DataFrame) -> DataFrame:
    """(game_id, game_date) of every game that the latest schedules call final
    or that a game log lists, with its earliest valid date."""
    flat = flatten_schedule(latest_schedules(schedule_docs)).where(F.col("gamestatus") == 3)
    played = flat.select(F.col("gameid").alias("game_id"), F.try_to_timestamp(
        F.col("gamedate"), F.lit("MM/dd/yyyy HH:mm:ss")).cast("date").alias("game_date"))
    logged = explode_result_rows(game_logs, []).select(cell("game_id").alias("game_id"), F.try_to_timestamp(
        cell("game_date"), F.lit("yyyy-MM-dd")).cast("date").alias("game_date"))
    return (played.unionByName(logged).where(F.col("game_id") != "")
            .groupBy("game_id").agg(F.min("game_date").alias("game_date")))


def game_coverage(schedule_docs: DataFrame, game_logs: DataFrame, pbp_docs: DataFrame) -> DataFrame:
    """Whether the play-by-play of every finished game landed whole.

    state is ``absent`` without a fetch, ``broken`` without a usable one,
    ``partial`` when the latest usable fetch lacks the feed's closing action,
    else ``complete``.
    """
    fetched = pbp_docs.groupBy("game_id").agg(F.count("*").alias("fetches"), F.max("ingested_at").alias("last_fetch"))
    closing = F.exists("actions", lambda a: F.coalesce(F.lower(a["actionType"]) == "game", F.lit(False)))
    usable = latest_usable_fetch(pbp_docs).select("game_id", closing.alias("closed"))
    state = (F.when(F.col("fetches").isNull(), "absent").when(F.col("closed").isNull(), "broken")
             .when(F.col("closed"), "complete").otherwise("partial"))
    return (finished_games(schedule_docs, game_logs).join(fetched, "game_id", "left").join(usable, "game_id", "left")
            .select("game_id", "game_date", F.coalesce("fetches", F.lit(0)).alias("fetches"), "last_fetch",
                    state.alias("state")))


def is_json_object(raw: Column) -> Column:
    return F.from_json(raw, TEXT_MAP).isNotNull()
