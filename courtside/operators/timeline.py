"""Per-game action timeline and score reconciliation.

Both work per game on the actions of each game's latest usable fetch. Those
rows arrive hash-partitioned by ``game_id`` (see
:mod:`courtside.sources.bronze`), so the per-game window and aggregate below
add no shuffle, and a game is one document, so no group is unbounded.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from courtside.functions.json import game_actions, lenient_long, lower_keys
from courtside.functions.time import REGULATION_PERIOD_SECONDS, clock_seconds, period_seconds
from courtside.operators.box_score import points_value
from courtside.operators.pbp import explode_actions, field
from courtside.sources.bronze import latest_usable_fetch


def game_timeline(docs: DataFrame) -> DataFrame:
    """Actions in game order with seconds left and elapsed in the period.

    Order: period ascending (missing is 1), seconds left descending (an
    action without a clock counts as at the start of a full period, one whose
    clock is null as at the end), action number ascending (missing is 0), then
    position in the document.
    """
    fetches = latest_usable_fetch(docs)
    # Parsed actions don't tell a null clock from none; the documents that have either are looked at again.
    unclear = F.exists("actions", lambda a: a["clock"].isNull())
    given = F.transform(game_actions(F.col("raw_content")), lambda m: F.array_contains(lower_keys(m), "clock"))
    acts = explode_actions(fetches.withColumn("clock_given", F.when(unclear, given)), ["clock_given"])
    clock = field("clock")
    clock_present = clock.isNotNull() | F.coalesce(F.get("clock_given", F.col("pos")), F.lit(False))
    left = clock_seconds(clock)
    period = F.coalesce(lenient_long(field("period")), F.lit(1).cast("bigint"))
    number = lenient_long(field("actionnumber"))
    rows = acts.select(
        "game_id",
        "pos",
        number.alias("actionnumber"),
        period.alias("period"),
        left.alias("clock_left"),
        F.when(clock_present, left).otherwise(F.lit(float(REGULATION_PERIOD_SECONDS))).alias("_sort_left"),
        period_seconds(period).alias("period_length"),
    )
    order = Window.partitionBy("game_id").orderBy(
        F.col("period"), F.col("_sort_left").desc(), F.coalesce("actionnumber", F.lit(0)), F.col("pos")
    )
    return rows.select(
        "game_id",
        F.row_number().over(order).cast("bigint").alias("seq"),
        "actionnumber",
        "period",
        "clock_left",
        F.col("period_length").cast("int").alias("period_length"),
        (F.col("period_length") - F.col("clock_left")).alias("elapsed"),
    )


def score_reconciliation(docs: DataFrame) -> DataFrame:
    """Box-score points against the feed's own final score, per game.

    ``box_points`` is what the box score credits (made shots of actions with
    a non-zero person in games that have team codes); ``feed_points`` is
    scoreHome + scoreAway of the highest-numbered action whose two scores are
    whole numbers.
    """
    acts = explode_actions(latest_usable_fetch(docs))
    t = F.coalesce(F.lower(field("actiontype")), F.lit(""))
    made = F.coalesce(F.lower(field("shotresult")), F.lit("")) == "made"
    person = lenient_long(field("personid"))
    tricode = field("teamtricode")
    home = F.trim(field("scorehome")).try_cast("bigint")
    away = F.trim(field("scoreaway")).try_cast("bigint")
    number = lenient_long(field("actionnumber"))
    credited = person.isNotNull() & (person != 0)
    per_game = acts.groupBy("game_id").agg(
        F.sum(F.when(credited, points_value(t, made)).otherwise(0)).alias("box_points"),
        F.count_if(credited).alias("credited_actions"),
        F.count_if(tricode.isNotNull() & (tricode != "")).alias("coded_actions"),
        F.max_by(home + away, F.when(home.isNotNull() & away.isNotNull() & number.isNotNull(),
                                     F.struct(number, F.col("pos")))).alias("feed_points"),
    )
    return per_game.where((F.col("credited_actions") > 0) & (F.col("coded_actions") > 0)).select(
        "game_id",
        F.col("box_points").cast("bigint").alias("box_points"),
        F.col("feed_points").cast("bigint").alias("feed_points"),
        F.when(F.col("feed_points").isNotNull(), F.col("box_points") == F.col("feed_points"))
        .alias("match"),
    )


def game_flow(docs: DataFrame) -> DataFrame:
    """How each game's lead developed: lead changes, ties, largest leads and
    the longest run, which is what one side scores until the other does.

    Only actions with two whole scores count, in order of action number. A
    falling score is a correction, not a gain; an action on which both sides
    gain ends a run and starts none.
    """
    rows = explode_actions(latest_usable_fetch(docs)).select(
        "game_id", "pos", F.coalesce(lenient_long(field("actionnumber")), F.lit(0)).alias("number"),
        F.trim(field("scorehome")).try_cast("bigint").alias("home"),
        F.trim(field("scoreaway")).try_cast("bigint").alias("away"),
    ).where(F.col("home").isNotNull() & F.col("away").isNotNull())
    order = Window.partitionBy("game_id").orderBy("number", "pos")
    before = order.rowsBetween(Window.unboundedPreceding, -1)

    ahead = F.when(F.col("home") > F.col("away"), "home").when(F.col("home") < F.col("away"), "away")
    gain = {side: F.greatest(F.col(side) - F.lag(side, 1, 0).over(order), F.lit(0)) for side in ("home", "away")}
    rows = rows.select("*", ahead.alias("ahead"), gain["home"].alias("home_gain"), gain["away"].alias("away_gain"))
    scorer = (F.when((F.col("home_gain") > 0) & (F.col("away_gain") > 0), "both")
              .when(F.col("home_gain") > 0, "home").when(F.col("away_gain") > 0, "away"))
    rows = rows.withColumn("scorer", scorer).select(
        "*", F.last("ahead", ignorenulls=True).over(before).alias("led"), F.lag("ahead").over(order).alias("ahead_before"),
        F.last("scorer", ignorenulls=True).over(before).alias("scored"))
    new_run = F.col("scorer").isNotNull() & ~F.col("scorer").eqNullSafe(F.col("scored"))
    rows = rows.withColumn("run", F.sum(new_run.cast("int")).over(order))

    points = F.when(F.col("scorer") != "both", F.col("home_gain") + F.col("away_gain"))
    runs = rows.groupBy("game_id", "run").agg(
        F.count_if(F.col("ahead") != F.col("led")).alias("lead_changes"),
        F.count_if(F.col("ahead").isNull() & F.col("ahead_before").isNotNull()).alias("ties"),
        F.max(F.col("home") - F.col("away")).alias("home_lead"),
        F.max(F.col("away") - F.col("home")).alias("away_lead"),
        F.sum(points).alias("points"), F.max("scorer").alias("side"))
    longest = F.max_by("side", F.when(F.col("points") > 0, F.struct("points", -F.col("run"))))
    return runs.groupBy("game_id").agg(
        F.sum("lead_changes").alias("lead_changes"), F.sum("ties").alias("ties"),
        F.greatest(F.max("home_lead"), F.lit(0)).alias("home_lead"),
        F.greatest(F.max("away_lead"), F.lit(0)).alias("away_lead"),
        F.coalesce(F.max("points"), F.lit(0)).alias("run_points"), longest.alias("run_side"))
