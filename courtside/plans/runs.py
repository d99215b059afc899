"""Ready-to-run jobs over a folder of landed tables.

Every function here takes a SparkSession and the folder holding the landed
bronze tables (``pbp_docs.parquet``, ``live_messages.parquet``, ...) and
returns the job's result as a DataFrame. Selections a user would make in the
dashboard (season, day, game, name pattern) default to the newest data:
the newest season, its latest game day and the first game of that list.
Jobs that write a lake write it under a fresh folder of the session's work
root (``spark.checkpoint.dir``).
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from courtside import schemas
from courtside.functions.text import fact_sheet
from courtside.operators import dimensions, live, quality, serving, standings, timeline
from courtside.operators.box_score import box_score as _box_score
from courtside.operators.court_time import court_time as players_on_court
from courtside.operators.pbp import clean_pbp, new_fields, open_silver
from courtside.operators.win_probability import scored_actions, win_probability as rate_actions
from courtside.plans import jobs
from courtside.session import new_run_dir
from courtside.sinks import lake as lk
from courtside.sources import bronze, tables
from courtside.streaming import followers

# --- gold and the dashboard -------------------------------------------------


def gold(spark: SparkSession, root: str, corrected: bool = False) -> DataFrame:
    return _box_score(tables.pbp_docs(spark, root), corrected=corrected)


def stored_gold(spark: SparkSession, root: str) -> DataFrame:
    """Gold, worked out once and stored in the work folder: the reads of a dashboard query parse no documents."""
    return lk.stage(gold(spark, root), new_run_dir(spark, "gold"))


def newest_season(g: DataFrame) -> str | None:
    return g.where(F.col("season").isNotNull()).agg(F.max("season")).first()[0]


def latest_day(g: DataFrame, season: str) -> dt.date | None:
    return g.where(F.col("season") == season).agg(F.max("game_date")).first()[0]


def silver_actions(spark: SparkSession, root: str) -> DataFrame:
    """Typed actions of every game, with the fields that have no column yet."""
    return open_silver(tables.pbp_docs(spark, root))


def new_action_fields(spark: SparkSession, root: str) -> DataFrame:
    """Fields that the feed sends and silver has no column for."""
    return new_fields(open_silver(tables.pbp_docs(spark, root)))


def box_score(spark: SparkSession, root: str) -> DataFrame:
    return gold(spark, root)


def box_score_corrected(spark: SparkSession, root: str) -> DataFrame:
    return gold(spark, root, corrected=True)


def latest_game_documents(spark: SparkSession, root: str) -> DataFrame:
    return bronze.latest_game_documents(tables.pbp_docs(spark, root))


def score_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    return timeline.score_reconciliation(tables.pbp_docs(spark, root))


def game_timeline(spark: SparkSession, root: str) -> DataFrame:
    return timeline.game_timeline(tables.pbp_docs(spark, root))


def game_flow(spark: SparkSession, root: str) -> DataFrame:
    return timeline.game_flow(tables.pbp_docs(spark, root))


def win_probability(spark: SparkSession, root: str, since: dt.date = dt.date(2025, 1, 1)) -> DataFrame:
    """The home side's chance to win at every action of the games from `since` on, learned from those before."""
    return rate_actions(lk.stage(scored_actions(tables.pbp_docs(spark, root)), new_run_dir(spark, "actions")), since)


def court_time(spark: SparkSession, root: str) -> DataFrame:
    return players_on_court(tables.pbp_docs(spark, root))


def season_averages(spark: SparkSession, root: str) -> DataFrame:
    return serving.season_averages(gold(spark, root))


def read_box_scores(spark: SparkSession, root: str) -> DataFrame:
    return serving.read_box_scores(gold(spark, root))


def season_list(spark: SparkSession, root: str) -> DataFrame:
    return serving.season_list(gold(spark, root))


def selection_summary(spark: SparkSession, root: str, season: str | None = None,
                      day: dt.date | None = None) -> DataFrame:
    g = stored_gold(spark, root)
    return serving.selection_summary(g, season or newest_season(g), day)


def game_list(spark: SparkSession, root: str, season: str | None = None,
              day: dt.date | None = None) -> DataFrame:
    g = stored_gold(spark, root)
    return serving.game_list(g, season or newest_season(g), day)


def season_leaderboard(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    g = stored_gold(spark, root)
    return serving.season_leaderboard(g, season or newest_season(g))


def day_leaderboard(spark: SparkSession, root: str, season: str | None = None,
                    day: dt.date | None = None) -> DataFrame:
    g = stored_gold(spark, root)
    s = season or newest_season(g)
    return serving.day_leaderboard(g, s, day or latest_day(g, s))


def game_leaderboard(spark: SparkSession, root: str, season: str | None = None,
                     game_id: str | None = None) -> DataFrame:
    g = stored_gold(spark, root)
    s = season or newest_season(g)
    if game_id is None:
        first = serving.game_list(g, s).where("position = 1").first()
        game_id = first["game_id"] if first else ""
    return serving.game_leaderboard(g, s, game_id)


def top_scorer_against(spark: SparkSession, root: str, season: str | None = None) -> DataFrame:
    g = stored_gold(spark, root)
    return serving.top_scorer_against(g, season or newest_season(g))


def search_players(spark: SparkSession, root: str, season: str | None = None,
                   pattern: str = "an") -> DataFrame:
    g = stored_gold(spark, root)
    return serving.search_players(g, season or newest_season(g), pattern)


def radar_profile(spark: SparkSession, root: str) -> DataFrame:
    return serving.radar_profile(gold(spark, root))


def player_cards(spark: SparkSession, root: str) -> DataFrame:
    return serving.player_cards(gold(spark, root))


def compare_players(spark: SparkSession, root: str, season: str | None = None,
                    picks: list[int] | None = None) -> DataFrame:
    g = stored_gold(spark, root)
    return serving.compare_players(g, season or newest_season(g),
                                   picks if picks is not None else [1, 3, 2, 5, 8])


def dashboard_selection(spark: SparkSession, root: str, season: str | None = None,
                        day: dt.date | None = None, game_id: str | None = None,
                        pattern: str = "") -> DataFrame:
    g = stored_gold(spark, root)
    return serving.dashboard_selection(g, season or newest_season(g), day, game_id, pattern)


# --- live (batch forms) -----------------------------------------------------

def team_lookup(spark: SparkSession, root: str) -> DataFrame:
    return live.team_lookup(tables.boxscore_docs(spark, root)).drop("landed_at")


def decode_live(spark: SparkSession, root: str) -> DataFrame:
    return live.decode_live(tables.live_messages(spark, root))


def enrich_live_batch(spark: SparkSession, root: str) -> DataFrame:
    decoded = live.decode_live(tables.live_messages(spark, root))
    return live.enrich_live(decoded, live.team_lookup(tables.boxscore_docs(spark, root)))


def live_fact_sheets(spark: SparkSession, root: str) -> DataFrame:
    """Fact sheet per live action, with its position and the action's type."""
    decoded = live.with_game_id(live.decode_live(tables.live_messages(spark, root)).where(
        F.col("action").isNotNull()))
    return decoded.select(
        "topic", "partition", "offset", "game_id",
        F.lower(F.col("action").getItem("actionType")).alias("action_type"),
        fact_sheet(lambda n: F.col("action")[n]).alias("fact_sheet"),
    )


def reconcile_live(spark: SparkSession, root: str) -> DataFrame:
    return followers.reconcile(followers.live_actions(tables.live_messages(spark, root)), tables.pbp_docs(spark, root))


# --- schedules, catalog, snapshots, quality ---------------------------------

def flatten_schedule(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.flatten_schedule(tables.schedule_docs(spark, root))


def default_as_of(spark: SparkSession, root: str) -> dt.date:
    """The day after the newest final game in the latest schedules."""
    flat = dimensions.flatten_schedule(dimensions.latest_schedules(tables.schedule_docs(spark, root)))
    day = F.to_date(F.try_to_timestamp(F.col("gamedate"), F.lit("MM/dd/yyyy HH:mm:ss")))
    last = flat.where(F.col("gamestatus") == 3).agg(F.max(day)).first()[0]
    return (last or dt.date.today()) + dt.timedelta(days=1)


def recent_final_games(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or default_as_of(spark, root)
    return dimensions.recent_final_games(tables.schedule_docs(spark, root), as_of)


def _seasons_of(df: DataFrame) -> list[str]:
    return [r[0] for r in df.select("season").where(F.col("season").isNotNull())
            .distinct().orderBy("season").collect()]


def game_catalog(spark: SparkSession, root: str, seasons: list[str] | None = None) -> DataFrame:
    logs = tables.game_logs(spark, root)
    return dimensions.game_catalog(logs, seasons if seasons is not None else _seasons_of(logs))


def daily_standings(spark: SparkSession, root: str) -> DataFrame:
    return standings.daily_standings(tables.game_logs(spark, root))


def game_coverage(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.game_coverage(tables.schedule_docs(spark, root), tables.game_logs(spark, root),
                                    tables.pbp_docs(spark, root))


def player_history(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.player_history(tables.player_docs(spark, root))


def document_schema_report(spark: SparkSession, root: str) -> DataFrame:
    return dimensions.document_schema_report(tables.player_docs(spark, root))


# Snapshot date used when checking the player and team outputs.
CHECK_AS_OF = dt.date(2025, 4, 20)


def _checked_outputs(spark: SparkSession, root: str) -> dict:
    docs = tables.pbp_docs(spark, root)
    players = tables.player_docs(spark, root)
    teams = tables.team_docs(spark, root)
    return {
        "silver": (clean_pbp(docs), schemas.SILVER_PBP, schemas.SILVER_PBP_CRITICAL),
        "players": (dimensions.clean_players(players, CHECK_AS_OF), schemas.SILVER_PLAYERS,
                    schemas.SILVER_PLAYERS_CRITICAL),
        "teams": (dimensions.clean_teams(teams), schemas.SILVER_TEAMS, schemas.SILVER_TEAMS_CRITICAL),
        "gold": (_box_score(docs), schemas.GOLD_BOX_SCORE, schemas.GOLD_BOX_SCORE_CRITICAL),
    }


def null_report(spark: SparkSession, root: str) -> DataFrame:
    parts = [quality.null_report(df, critical, name)
             for name, (df, _, critical) in _checked_outputs(spark, root).items()]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def validate_gate(spark: SparkSession, root: str, enforce: bool = False) -> DataFrame:
    """What stands in the way of writing each output. With ``enforce``, any finding stops the load with one error."""
    rows = quality.gate_report(_checked_outputs(spark, root), enforce)
    return spark.createDataFrame(
        rows, "output string, missing array<string>, mismatched array<string>, "
              "null_columns map<string,bigint>, passed boolean")


# --- lake jobs --------------------------------------------------------------

def daily_games(spark: SparkSession, root: str, as_of: dt.date | None = None) -> DataFrame:
    as_of = as_of or default_as_of(spark, root)
    lake = new_run_dir(spark, "lake")
    return jobs.daily_games(spark, lake, tables.pbp_docs(spark, root),
                            tables.schedule_docs(spark, root), as_of)


def backfill_games(spark: SparkSession, root: str, seasons: list[str] | None = None) -> DataFrame:
    logs = tables.game_logs(spark, root)
    lake = new_run_dir(spark, "lake")
    return jobs.backfill_games(spark, lake, tables.pbp_docs(spark, root), logs,
                               seasons if seasons is not None else _seasons_of(logs))


def refresh_players(spark: SparkSession, root: str, seasons: list[str] | None = None,
                    as_of: dt.date | None = None) -> DataFrame:
    docs = tables.player_docs(spark, root)
    lake = new_run_dir(spark, "lake")
    return jobs.refresh_players(spark, lake, docs,
                                seasons if seasons is not None else _seasons_of(docs),
                                as_of or CHECK_AS_OF)


def refresh_teams(spark: SparkSession, root: str, seasons: list[str] | None = None) -> DataFrame:
    docs = tables.team_docs(spark, root)
    lake = new_run_dir(spark, "lake")
    return jobs.refresh_teams(spark, lake, docs, seasons if seasons is not None else _seasons_of(docs))


def refresh_current_season(spark: SparkSession, root: str, as_of: dt.date = CHECK_AS_OF) -> DataFrame:
    lake = new_run_dir(spark, "lake")
    return jobs.refresh_current_season(spark, lake, tables.player_docs(spark, root),
                                       tables.team_docs(spark, root), as_of)


def write_bronze_games(spark: SparkSession, root: str) -> DataFrame:
    lake = new_run_dir(spark, "lake")
    jobs.archive_games(lake, tables.pbp_docs(spark, root))
    return lk.read_lake_table(spark, lake, lk.BRONZE_PBP).select(
        "ingest_date", "game_id", "season", "raw_content", "ingested_at")


def write_bronze_snapshots(spark: SparkSession, root: str) -> DataFrame:
    lake = new_run_dir(spark, "lake")
    jobs.archive_snapshots(lake, tables.player_docs(spark, root), "players")
    jobs.archive_snapshots(lake, tables.team_docs(spark, root), "teams")
    return lk.read_lake_table(spark, lake, lk.BRONZE_SNAPSHOTS).select(
        "entity", "league_id", "ingest_date", "season", "raw_content", "ingested_at")


def replace_seasons(spark: SparkSession, root: str) -> DataFrame:
    lake = new_run_dir(spark, "lake")
    jobs.replace_seasons(jobs.player_batches_final(tables.player_docs(spark, root)), lake)
    return lk.read_lake_table(spark, lake, lk.SILVER_PLAYERS)


def upsert_box_scores(spark: SparkSession, root: str) -> DataFrame:
    lake = new_run_dir(spark, "lake")
    jobs.upsert_box_scores(jobs.box_score_batches_final(tables.pbp_docs(spark, root)), lake)
    return lk.read_lake_table(spark, lake, lk.GOLD_BOX_SCORE).distinct()


def serve_dashboard(spark: SparkSession, root: str) -> DataFrame:
    """What the dashboard shows after each day's load."""
    return jobs.serve_dashboard(spark, new_run_dir(spark, "lake"), tables.pbp_docs(spark, root))


def widen_gold(spark: SparkSession, root: str, since: dt.date = dt.date(2024, 10, 1)) -> DataFrame:
    """Gold that gains a count of fouls with the loads from ``since`` on."""
    lake = new_run_dir(spark, "lake")
    return jobs.widen_gold(spark, lake, tables.pbp_docs(spark, root), since, {"fouls": "foul"}).distinct()
