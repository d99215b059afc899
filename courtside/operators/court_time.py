"""Time on court and plus-minus per player, from substitutions.

The box score counts what players did. How long they played, and how the score
moved meanwhile, follows from who was on court: each period is worked out by
itself, as substitutions between periods are not announced.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.json import lenient_long
from courtside.functions.time import clock_seconds, period_seconds
from courtside.operators.box_score import points_value
from courtside.operators.pbp import explode_actions, field
from courtside.sources.bronze import latest_usable_fetch


def court_time(docs: DataFrame) -> DataFrame:
    """(game_id, player_id, team, seconds, plus_minus) for every player of a team.

    A player who does nothing in a period is off court. Others start it on
    court, unless the first thing they do is come in.
    """
    text = {name: F.coalesce(F.lower(field(name)), F.lit("")) for name in ("actiontype", "subtype", "shotresult")}
    person, team = lenient_long(field("personid")), F.coalesce(field("teamtricode"), F.lit(""))
    credited = F.coalesce(person != 0, F.lit(False))
    points = F.when(credited & (team != ""), points_value(text["actiontype"], text["shotresult"] == "made")).otherwise(0)
    period = F.coalesce(lenient_long(field("period")), F.lit(1).cast("bigint"))
    actions = explode_actions(latest_usable_fetch(docs)).select(
        "game_id", F.coalesce(lenient_long(field("actionnumber")), F.lit(0)).alias("number"), "pos", period.alias("period"),
        clock_seconds(field("clock")).alias("left"), period_seconds(period).cast("double").alias("length"),
        person.alias("player_id"), team.alias("team"), points.alias("points"),
        F.when(text["actiontype"] == "substitution", F.when(text["subtype"] == "in", True).when(
            text["subtype"] == "out", False)).alias("comes_in"))

    # The lead of the action's team within the period: at this action, and in the end.
    whole, own = Window.partitionBy("game_id", "period"), Window.partitionBy("game_id", "period", "team")
    order = ["number", "pos"]
    actions = actions.withColumns({
        "lead": 2 * F.sum("points").over(own.orderBy(*order)) - F.sum("points").over(whole.orderBy(*order)),
        "last_lead": 2 * F.sum("points").over(own) - F.sum("points").over(whole)})

    place = F.struct(*order)
    periods = actions.where((F.col("player_id") != 0) & (F.col("team") != "")).groupBy(
        "game_id", "player_id", "team", "period").agg(
        F.min_by(F.coalesce("comes_in", F.lit(False)), place).alias("from_bench"),
        F.first("length").alias("length"), F.first("last_lead").alias("last_lead"),
        F.sort_array(F.collect_list(F.when(F.col("comes_in").isNotNull(), F.struct(
            *order, "comes_in", "left", "lead")))).alias("changes"))

    def state(on, seconds, plus_minus):
        return F.struct(on.alias("on"), seconds.cast("double").alias("seconds"), plus_minus.cast("bigint").alias("plus_minus"))

    def change(s, c):
        # A stay counts from the clock and lead at its start to those at its end.
        sign = F.when(s["on"] == c["comes_in"], 0).when(c["comes_in"], 1).otherwise(-1)
        return state(c["comes_in"], s["seconds"] + sign * c["left"], s["plus_minus"] - sign * c["lead"])

    start = state(~F.col("from_bench"), F.when(F.col("from_bench"), 0).otherwise(F.col("length")), F.lit(0))
    played = F.reduce("changes", start, change)
    periods = periods.withColumn("played", played)
    return periods.groupBy("game_id", "player_id", "team").agg(
        F.sum("played.seconds").alias("seconds"),
        F.sum(F.col("played.plus_minus") + F.when(F.col("played.on"), F.col("last_lead")).otherwise(0)).alias("plus_minus"))
