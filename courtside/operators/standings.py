"""League standings of every match day, from results in game logs.

The league publishes standings as snapshots, weeks apart. Results land daily,
so the table of each day between two snapshots can be worked out from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.operators.dimensions import cell, explode_result_rows, numeric_long

_LEAGUE = ["league_id", "season"]


def results(game_logs: DataFrame) -> DataFrame:
    """One row per game and team with its date and whether it won.

    Fetches overlap; the latest one that has a result decides. Entries without
    a game, team, valid date or result are passed over.
    """
    fetch_order = Window.partitionBy(*_LEAGUE).orderBy("ingested_at", "raw_content")
    docs = game_logs.withColumn("fetch", F.row_number().over(fetch_order))
    rows = explode_result_rows(docs, [*_LEAGUE, "fetch"]).select(
        *_LEAGUE, "fetch", "place", cell("game_id").alias("game_id"), numeric_long(cell("team_id")).alias("teamid"),
        F.try_to_timestamp(cell("game_date"), F.lit("yyyy-MM-dd")).cast("date").alias("game_date"), cell("wl").alias("wl"))
    known = rows.where(F.col("wl").isin("W", "L") & F.col("game_id").isNotNull() & F.col("teamid").isNotNull()
                       & F.col("game_date").isNotNull())
    latest = F.max_by(F.struct("game_date", (F.col("wl") == "W").alias("won")), F.struct("fetch", "place"))
    return known.groupBy(*_LEAGUE, "game_id", "teamid").agg(latest.alias("r")).select(
        *_LEAGUE, "game_id", "teamid", "r.*")


def daily_standings(game_logs: DataFrame) -> DataFrame:
    """The table of each league and season after every day with a result.

    A team is in it from its first result on. Teams with the same share of
    wins have the same rank. A streak of losses is negative.
    """
    team = [*_LEAGUE, "teamid"]
    in_order = Window.partitionBy(*team).orderBy("game_date", "game_id")
    games = results(game_logs).select(
        "*", F.count_if("won").over(in_order).alias("wins"), F.count_if(~F.col("won")).over(in_order).alias("losses"))
    # The other tally stands still during a streak.
    streak = F.row_number().over(Window.partitionBy(*team, "won", F.when(F.col("won"), F.col("losses")).otherwise(
        F.col("wins"))).orderBy("game_date", "game_id"))
    games = games.withColumn("streak", F.when(F.col("won"), streak).otherwise(-streak).cast("bigint"))
    days = games.groupBy(*team, "game_date").agg(F.max(F.struct("game_id", "wins", "losses", "streak")).alias("state"))
    # Every team on every match day of its league: as many rows as the result has.
    calendar = days.select(*team).distinct().join(days.select(*_LEAGUE, "game_date").distinct(), _LEAGUE)
    so_far = Window.partitionBy(*team).orderBy("game_date")
    table = calendar.join(days, [*team, "game_date"], "left").select(
        *team, "game_date", F.last("state", ignorenulls=True).over(so_far).alias("state")).where("state is not null")
    table = table.select(*team, "game_date", "state.wins", "state.losses", "state.streak").withColumn(
        "winpct", F.col("wins") / (F.col("wins") + F.col("losses")))
    day = Window.partitionBy(*_LEAGUE, "game_date")
    ahead = F.col("wins") - F.col("losses")
    return table.select(
        *_LEAGUE, "game_date", "teamid", "wins", "losses", "winpct",
        F.rank().over(day.orderBy(F.desc("winpct"))).cast("bigint").alias("leaguerank"),
        ((F.max(ahead).over(day) - ahead) / 2).alias("leaguegamesback"), F.col("streak").alias("currentstreak"))
