"""Silver play-by-play: one typed row per action.

``explode_actions`` turns each chosen document into one row per action and
``clean_pbp`` projects the 62 declared silver columns from the action's
key/value text, matching keys without regard to case and casting numbers
leniently (``"4"``, ``4``, ``4.0`` and ``true`` all count as numbers).
Columns absent from a document are typed nulls, so the output always has
the declared schema, even for an empty input.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StringType

from courtside import schemas
from courtside.functions.json import ACTION_KEYS, action_structs, lenient_double, lenient_long, other_fields
from courtside.functions.time import LEAGUE_TZ, local_wall_clock, utc_instant, utc_wall_clock
from courtside.sources.bronze import latest_usable_fetch

_CANONICAL = {k.lower(): k for k in ACTION_KEYS}


def explode_actions(fetches: DataFrame, extra: list[str] | None = None) -> DataFrame:
    """One row per action of each fetch, keeping ``pos`` (list position).

    ``fetches.actions`` is the struct array of
    :func:`courtside.functions.json.action_structs`. Output: game_id,
    season, pos, ``a`` (the action struct) and any ``extra`` columns.
    """
    keep = ["game_id", "season"] + (extra or [])
    return fetches.select(*keep, F.posexplode("actions").alias("pos", "a"))


def field(name: str) -> Column:
    """JSON text of one action field of an exploded row (key case ignored)."""
    return F.col("a").getField(_CANONICAL[name.lower()])


def typed_field(name: str, dtype) -> Column:
    text = field(name)
    if isinstance(dtype, LongType):
        return lenient_long(text)
    if isinstance(dtype, DoubleType):
        return lenient_double(text)
    if isinstance(dtype, ArrayType):
        element = "bigint" if isinstance(dtype.elementType, LongType) else "string"
        parsed = F.from_json(text, "array<string>")
        if element == "bigint":
            return F.transform(parsed, lambda x: lenient_long(x))
        return parsed
    if isinstance(dtype, StringType):
        return text
    return text.try_cast(dtype)


def action_columns(tz: str = LEAGUE_TZ) -> list[Column]:
    """The 62 silver columns, in declared order, from an exploded action row."""
    wall = utc_wall_clock(field("timeactual"))
    local = local_wall_clock(wall, tz)
    out = []
    for f in schemas.SILVER_PBP.fields:
        if f.name == "game_id":
            col = F.col("game_id")
        elif f.name == "season":
            col = F.col("season")
        elif f.name == "action_timestamp":
            col = F.when(wall.isNotNull(), utc_instant(field("timeactual")))
        elif f.name == "year":
            col = F.year(local)
        elif f.name == "month":
            col = F.month(local)
        elif f.name == "day":
            col = F.dayofmonth(local)
        else:
            col = typed_field(f.name, f.dataType)
        out.append(col.cast(f.dataType).alias(f.name))
    return out


def clean_pbp(docs: DataFrame, tz: str = LEAGUE_TZ) -> DataFrame:
    """Silver rows of each game's latest usable fetch (62 typed columns)."""
    return actions_to_silver(explode_actions(latest_usable_fetch(docs)), tz)


def open_silver(docs: DataFrame, tz: str = LEAGUE_TZ) -> DataFrame:
    """Silver rows with ``other_fields``, what the feed sends beyond the declared
    columns: JSON texts by key, null for actions without any."""
    fetches = latest_usable_fetch(docs).withColumn("others", other_fields(F.col("raw_content"), F.col("actions")))
    rows = fetches.select("game_id", "season", F.inline(F.arrays_zip("actions", "others")).alias("a", "other_fields"))
    return actions_to_silver(rows, tz, ["other_fields"]).select(*schemas.SILVER_PBP.names, "other_fields")


def new_fields(silver: DataFrame) -> DataFrame:
    """The fields in ``other_fields`` of :func:`open_silver`: in how many actions and
    games each one stands, and its least value as an example."""
    fields = silver.select("game_id", F.explode("other_fields").alias("field", "value"))
    return fields.groupBy("field").agg(F.count("*").alias("actions"), F.countDistinct("game_id").alias("games"),
                                       F.min("value").alias("example"))


def actions_to_silver(exploded: DataFrame, tz: str = LEAGUE_TZ,
                      keep: list[str] | None = None) -> DataFrame:
    return exploded.select(*(keep or []), *action_columns(tz))


def silver_from_fetches(fetches: DataFrame, tz: str = LEAGUE_TZ,
                        keep: list[str] | None = None) -> DataFrame:
    """Silver rows of every given bronze fetch (game_id, season, raw_content).

    Used when the fetches are already chosen (a daily or backfill load) or
    when every fetch of a batch counts.
    """
    with_actions = fetches.withColumn("actions", action_structs(F.col("raw_content")))
    return actions_to_silver(explode_actions(with_actions, keep), tz, keep)
