"""Gold box score: one row per (game, player id, player name, team).

Plan shape. The measures need three different groupings of the same actions:
by player (shooting, rebounds, turnovers), by credited player (assists and,
in the corrected form, steals and blocks) and by game (season, date and the
game's team codes). Instead of three aggregates over the action rows, which
would re-run the JSON parse once per branch, every action is tagged with the
groupings it feeds (a small explode of at most five entries) and a single
aggregate computes all groups in one pass. Credits and game facts are then
attached to the player rows with window functions partitioned by game.

Every grouping key starts with ``game_id``. When the actions come straight
from :func:`courtside.sources.bronze.latest_usable_fetch` they are already
hash-partitioned by ``game_id``, so the aggregate and both windows run
without another shuffle: the whole box score costs one exchange.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators.pbp import clean_pbp

_PLAYER, _ASSIST, _STEAL, _BLOCK, _GAME = "P", "A", "S", "B", "G"


def points_value(t: Column, made: Column) -> Column:
    """Points of one action: made 3pt 3, made 2pt 2, made free throw 1."""
    return (
        F.when(made & t.contains("3pt"), 3)
        .when(made & t.contains("2pt"), 2)
        .when(made & t.contains("free"), 1)
        .otherwise(0)
    )


def _entry(kind: str, key: Column, name: Column | None = None, team: Column | None = None) -> Column:
    return F.struct(
        F.lit(kind).alias("kind"),
        key.cast("bigint").alias("k"),
        (name if name is not None else F.lit(None).cast("string")).alias("name"),
        (team if team is not None else F.lit(None).cast("string")).alias("team"),
    )


def box_score_from_silver(silver: DataFrame, corrected: bool = False,
                          by: list[str] | None = None, counts: dict[str, str] | None = None) -> DataFrame:
    """Box score rows from silver-shaped action rows.

    Reference semantics by default: ``tov`` sums the running
    ``turnovertotal`` field and steals and blocks count the row player's own
    actions that name a stealer or blocker. ``corrected=True`` counts
    turnover actions and credits steals and blocks to the defender.
    ``by`` adds grouping columns in front of the game (for example a load
    batch), so several independent box scores are computed in one pass.
    ``counts`` adds columns at the end: how many actions of the player have a
    type that contains the given text, as in ``{"fouls": "foul"}``.
    """
    by, counts = list(by or []), counts or {}
    t = F.coalesce(F.lower("actiontype"), F.lit(""))
    made = F.coalesce(F.lower("shotresult"), F.lit("")) == "made"
    assister = F.coalesce(F.col("assistpersonid"), F.lit(0))
    ev = silver.select(
        *by,
        "game_id",
        "season",
        "actionnumber",
        "personid",
        "playername",
        "teamtricode",
        t.alias("t"),
        made.alias("made"),
        "turnovertotal",
        "stealpersonid",
        "blockpersonid",
        assister.alias("assister"),
        F.make_date("year", "month", "day").alias("game_date"),
    )

    entries = [
        F.when(F.col("personid") != 0, _entry(_PLAYER, F.col("personid"), F.col("playername"),
                                              F.col("teamtricode"))),
        F.when(F.col("assister") != 0, _entry(_ASSIST, F.col("assister"))),
        _entry(_GAME, F.lit(None)),
    ]
    if corrected:
        entries += [
            F.when(F.col("stealpersonid").isNotNull(), _entry(_STEAL, F.col("stealpersonid"))),
            F.when(F.col("blockpersonid").isNotNull(), _entry(_BLOCK, F.col("blockpersonid"))),
        ]
    tagged = ev.select("*", F.explode(F.array(*entries)).alias("g")).where(F.col("g").isNotNull())

    kind = F.col("g.kind")
    is_player = kind == _PLAYER
    an = F.col("actionnumber")
    tt = F.col("t")
    mk = F.col("made")

    def cnt(cond: Column) -> Column:
        return F.count(F.when(is_player & cond, an))

    tricode = F.col("teamtricode")
    agg = tagged.groupBy(*by, "game_id", "g.kind", "g.k", "g.name", "g.team").agg(
        F.sum(F.when(is_player, points_value(tt, mk))).alias("pts"),
        cnt(tt.contains("rebound")).alias("reb"),
        cnt(tt.contains("pt")).alias("fga"),
        cnt(tt.contains("pt") & mk).alias("fgm"),
        cnt(tt.contains("3pt")).alias("3pa"),
        cnt(tt.contains("3pt") & mk).alias("3pm"),
        cnt(tt.contains("free")).alias("fta"),
        cnt(tt.contains("free") & mk).alias("ftm"),
        F.sum(F.when(is_player, F.col("turnovertotal"))).alias("tov_total"),
        cnt(tt.contains("turnover")).alias("tov_actions"),
        cnt(F.col("stealpersonid").isNotNull()).alias("own_stl"),
        cnt(F.col("blockpersonid").isNotNull()).alias("own_blk"),
        F.count(F.when(kind == _ASSIST, F.lit(1))).alias("assists"),
        F.count(F.when(kind.isin(_STEAL, _BLOCK), an)).alias("credits"),
        F.min_by(
            F.struct(F.col("season").alias("season"), F.col("game_date").alias("game_date")),
            F.when((kind == _GAME) & an.isNotNull(), F.struct(an, F.col("game_date"), F.col("season"))),
        ).alias("first_action"),
        F.collect_set(
            F.when((kind == _GAME) & tricode.isNotNull() & (tricode != ""), tricode)
        ).alias("teams"),
        *(cnt(tt.contains(text)).alias(name) for name, text in counts.items()),
    )

    by_person = Window.partitionBy(*by, "game_id", "k")
    by_game = Window.partitionBy(*by, "game_id")

    def credit(k: str) -> Column:
        return F.coalesce(F.max(F.when(F.col("kind") == k, F.col("credits"))).over(by_person), F.lit(0))

    ast = F.coalesce(
        F.max(F.when(F.col("kind") == _ASSIST, F.col("assists"))).over(by_person), F.lit(0)
    )
    game_first = F.max(F.when(F.col("kind") == _GAME, F.col("first_action"))).over(by_game)
    teams = F.max(F.when(F.col("kind") == _GAME, F.array_sort("teams"))).over(by_game)

    if corrected:
        stl, blk, tov = credit(_STEAL), credit(_BLOCK), F.col("tov_actions")
    else:
        stl, blk = F.col("own_stl"), F.col("own_blk")
        tov = F.coalesce(F.col("tov_total"), F.lit(0))

    attached = agg.select(
        "*",
        ast.alias("ast"),
        stl.alias("stl"),
        blk.alias("blk"),
        tov.alias("tov"),
        game_first.alias("gf"),
        teams.alias("game_teams"),
    ).where((F.col("kind") == _PLAYER) & (F.size("game_teams") > 0))

    team = F.col("team")
    others = F.filter("game_teams", lambda x: ~x.eqNullSafe(team))
    opponent = F.when(F.size("game_teams") < 2, F.lit("Unknown")).otherwise(F.get(others, 0))

    def pct(m: str, a: str) -> Column:
        return F.coalesce(F.try_divide(F.col(m), F.col(a)).cast("double"), F.lit(0.0))

    out = attached.select(
        *by,
        "game_id",
        F.col("k").alias("player_id"),
        F.col("name").alias("player_name"),
        team.alias("team"),
        F.col("gf.game_date").alias("game_date"),
        F.col("gf.season").alias("season"),
        opponent.alias("opponent"),
        F.coalesce(F.col("pts"), F.lit(0)).alias("pts"),
        "reb", "ast", "stl", "blk", "tov",
        "fga", "fgm", "3pa", "3pm", "fta", "ftm",
        pct("fgm", "fga").alias("pct_fg"),
        pct("3pm", "3pa").alias("pct_3"),
        pct("ftm", "fta").alias("pct_ft"),
        F.lit(0).alias("plus_minus"),
        *counts,
    )
    return conform_gold(out, keep=by, more=list(counts))


def conform_gold(df: DataFrame, keep: list[str] | None = None, more: list[str] | None = None) -> DataFrame:
    return df.select(*(keep or []), *[F.col(f"`{f.name}`").cast(f.dataType).alias(f.name)
                                      for f in schemas.GOLD_BOX_SCORE.fields], *(more or []))


def box_score(docs: DataFrame, corrected: bool = False) -> DataFrame:
    """Box score of each game's latest usable fetch in bronze ``docs``."""
    return box_score_from_silver(clean_pbp(docs), corrected=corrected)
