"""How likely the home side is to win, at every action of a game.

A logistic model learns from past games. What counts is the lead against the
time left to overturn it: scores drift apart with the square root of time, so
ten points mean little in the first period and nearly everything in the last
minute. Training is one distributed fit, of which only three numbers come back;
rating is a plain column expression.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.json import lenient_long
from courtside.functions.time import (LEAGUE_TZ, REGULATION_PERIOD_SECONDS, clock_seconds, local_wall_clock,
                                      utc_wall_clock)
from courtside.operators.pbp import explode_actions, field
from courtside.sources.bronze import latest_usable_fetch

REGULATION_PERIODS = 4
#: Seconds added to the time left: a possession can still turn a game at the buzzer.
LAST_POSSESSION = 20


def scored_actions(docs: DataFrame, tz: str = LEAGUE_TZ) -> DataFrame:
    """Actions with two whole scores, in game order.

    Columns: game_id, game_date, seq, actionnumber, lead (home minus away),
    seconds_left of regulation or of the overtime, final_lead, actions (how
    many the game has). An action without a clock takes the one before it.
    """
    number = lenient_long(field("actionnumber"))
    acts = explode_actions(latest_usable_fetch(docs)).select(
        "game_id", "pos", number.alias("actionnumber"),
        F.to_date(local_wall_clock(utc_wall_clock(field("timeactual")), tz)).alias("day"),
        F.coalesce(lenient_long(field("period")), F.lit(1)).alias("period"),
        F.when(field("clock").isNotNull(), clock_seconds(field("clock"))).alias("clock"),
        F.trim(field("scorehome")).try_cast("bigint").alias("home"),
        F.trim(field("scoreaway")).try_cast("bigint").alias("away"))
    game = Window.partitionBy("game_id")
    # The lowest action number dates a game, whether that action has a score or not.
    first = F.min(F.when(F.col("actionnumber").isNotNull(), F.struct("actionnumber", "day"))).over(game)
    acts = acts.withColumn("game_date", first["day"]).where(F.col("home").isNotNull() & F.col("away").isNotNull())
    order = game.orderBy(F.coalesce("actionnumber", F.lit(0)), "pos")
    whole = order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    in_period = F.coalesce(F.last("clock", ignorenulls=True).over(order), F.lit(float(REGULATION_PERIOD_SECONDS)))
    later_periods = F.greatest(F.lit(REGULATION_PERIODS) - F.col("period"), F.lit(0)) * REGULATION_PERIOD_SECONDS
    lead = F.col("home") - F.col("away")
    return acts.select(
        "game_id", "game_date", F.row_number().over(order).cast("bigint").alias("seq"), "actionnumber",
        lead.alias("lead"), (in_period + later_periods).alias("seconds_left"),
        F.last(lead).over(whole).alias("final_lead"), F.count(F.lit(1)).over(whole).alias("actions"))


def _signals() -> dict[str, Column]:
    """What the model sees: the lead for the time left, and the time that the home side's advantage has left to tell."""
    spread = F.sqrt(F.col("seconds_left") + LAST_POSSESSION)
    return {"edge": F.col("lead") / spread, "room": spread}


def learn(past: DataFrame) -> list[float]:
    """Intercept and one weight per signal, from the scored actions of past games.

    Every game counts the same, however many actions it has. Games that end
    level are left out. A made-up win and loss from a level start, and a pull
    of the weights towards zero that fades with the number of games, keep few
    games from giving certainty. Without any game, all chances are even.
    """
    games = past.where("final_lead != 0").select(
        "lead", "seconds_left", (F.col("final_lead") > 0).cast("double").alias("won"), (1 / F.col("actions")).alias("weight"))
    start = float(REGULATION_PERIODS * REGULATION_PERIOD_SECONDS)
    even = past.sparkSession.range(2).select(
        F.lit(0).cast("bigint").alias("lead"), F.lit(start).alias("seconds_left"), F.col("id").cast("double").alias("won"),
        F.lit(1.0).alias("weight"))
    signals = _signals()
    rows = VectorAssembler(inputCols=list(signals), outputCol="signals").transform(
        games.unionByName(even).select("won", "weight", *(c.alias(n) for n, c in signals.items())))
    pull = 1 / rows.agg(F.sum("weight")).first()[0]
    model = LogisticRegression(featuresCol="signals", labelCol="won", weightCol="weight", regParam=pull).fit(rows)
    return [float(model.intercept), *map(float, model.coefficients)]


def win_probability(actions: DataFrame, since: dt.date) -> DataFrame:
    """home_win, from 0 to 1, for every action of the games from `since` on.

    `actions` are those of :func:`scored_actions`, stored, as they are read
    for learning and for rating. Only games before `since` are learned from,
    and later actions of a game never change earlier rows. Games without a
    date take no part.
    """
    intercept, *weights = learn(actions.where(F.col("game_date") < F.lit(since)))
    score = F.lit(intercept)
    for weight, signal in zip(weights, _signals().values()):
        score = score + weight * signal
    return actions.where(F.col("game_date") >= F.lit(since)).select(
        "game_id", "seq", "actionnumber", "lead", (1 / (1 + F.exp(-score))).alias("home_win"))
