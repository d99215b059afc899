"""JSON helpers that stay inside the JVM.

Feed documents are parsed with ``from_json`` into ``map<string,string>``
values so that every scalar arrives as its JSON text (numbers, booleans and
strings alike) and nested lists or objects arrive as compact JSON. Field
lookup then ignores key case, because some documents spell ``personID`` or
``TimeActual`` where others spell ``personId`` or ``timeActual``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

TEXT_MAP = "map<string,string>"
TEXT_MAP_LIST = "array<map<string,string>>"


def lower_keys(m: Column) -> Column:
    """Array of the map's keys, lower-cased, in the map's own order."""
    return F.transform(F.map_keys(m), lambda k: F.lower(k))


def get_ci(values: Column, lowered_keys: Column, name: str) -> Column:
    """Value for ``name`` (already lower-case) from parallel key/value arrays.

    ``array_position`` is 1-based and 0 when absent; ``get`` turns index -1
    into null instead of raising, so a missing key is simply null.
    """
    return F.get(values, F.array_position(lowered_keys, name) - 1)


def map_get_ci(m: Column, name: str) -> Column:
    """Case-insensitive lookup of one key in a ``map<string,string>``.

    The map is referenced once, so this never makes an expensive map
    expression a common subexpression that Spark would evaluate eagerly.
    """
    target = name.lower()
    hits = F.filter(F.map_entries(m), lambda e: F.lower(e.getField("key")) == target)
    return F.get(hits, 0).getField("value")


def number_text(text: Column) -> Column:
    """Trimmed text of a decimal number, else null: a cast alone also takes ``7f`` and ``25D``."""
    t = F.trim(text)
    return F.when(t.rlike(r"^[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?$"), t)


def lenient_long(text: Column) -> Column:
    """Integer from JSON text: ``"4"`` and ``4`` give 4, ``25.0`` gives 25,
    ``true``/``false`` give 1/0, anything else gives null."""
    t, number = F.trim(text), number_text(text)
    return F.coalesce(
        number.try_cast("bigint"),
        number.try_cast("double").try_cast("bigint"),
        F.when(F.lower(t) == "true", F.lit(1).cast("bigint")).when(
            F.lower(t) == "false", F.lit(0).cast("bigint")
        ),
    )


def lenient_double(text: Column) -> Column:
    """Floating value from JSON text; booleans give 1.0/0.0, junk gives null."""
    t = F.trim(text)
    return F.coalesce(
        number_text(text).try_cast("double"),
        F.when(F.lower(t) == "true", F.lit(1.0)).when(F.lower(t) == "false", F.lit(0.0)),
    )


def lenient_int(text: Column) -> Column:
    return lenient_long(text).try_cast("int")


def game_actions(raw: Column) -> Column:
    """``game.actions`` of a play-by-play document as ``array<map<string,string>>``.

    Null when the payload is not a JSON object, is truncated, or has no
    actions list. The exact-case parse is tried first; only documents that
    spell ``game`` or ``actions`` differently take the slower map route.
    """
    fast = F.from_json(raw, "struct<game:struct<actions:array<map<string,string>>>>").getField(
        "game"
    ).getField("actions")
    top = F.from_json(raw, TEXT_MAP)
    game = F.from_json(map_get_ci(top, "game"), TEXT_MAP)
    slow = F.from_json(map_get_ci(game, "actions"), TEXT_MAP_LIST)
    return F.coalesce(fast, slow)


# Action keys as the feed spells them (camelCase), in silver column order;
# silver column names are these lower-cased.
ACTION_KEYS = [
    "actionNumber", "orderNumber", "clock", "timeActual", "period", "periodType", "actionType",
    "subType", "description", "qualifiers", "descriptor", "edited", "isFieldGoal",
    "isTargetScoreLastPeriod", "x", "y", "xLegacy", "yLegacy", "area", "areaDetail", "side",
    "shotDistance", "shotResult", "teamId", "teamTricode", "possession", "scoreHome", "scoreAway",
    "personId", "playerName", "playerNameI", "personIdsFilter", "jumpBallRecoveredName",
    "jumpBallRecoverdPersonId", "jumpBallWonPlayerName", "jumpBallWonPersonId",
    "jumpBallLostPlayerName", "jumpBallLostPersonId", "shotActionNumber", "reboundTotal",
    "reboundDefensiveTotal", "reboundOffensiveTotal", "pointsTotal", "assistPersonId",
    "assistPlayerNameInitial", "assistTotal", "officialId", "foulPersonalTotal",
    "foulTechnicalTotal", "foulDrawnPersonId", "foulDrawnPlayerName", "turnoverTotal",
    "stealPersonId", "stealPlayerName", "blockPersonId", "blockPlayerName",
]
ACTION_STRUCT = "struct<" + ",".join(f"`{k}`:string" for k in ACTION_KEYS) + ">"



def has_variant_keys(actions: Column) -> Column:
    """True when some action key equals an action key of :data:`ACTION_KEYS`
    ignoring case but is spelt differently (``personID``, ``TimeActual``)."""
    keys = F.array_distinct(F.flatten(F.transform(actions, lambda m: F.map_keys(m))))
    others = F.array_except(keys, F.array(*[F.lit(k) for k in ACTION_KEYS]))
    # null when ``actions`` is null
    return F.size(F.array_intersect(F.transform(others, lambda k: F.lower(k)),
                                    F.array(*[F.lit(k.lower()) for k in ACTION_KEYS]))) > 0


def action_structs(raw: Column) -> Column:
    """``game.actions`` as ``array<struct<...>>`` of JSON texts, one field
    per action key (:data:`ACTION_KEYS`), matching keys without regard to case.

    Documents whose action keys are all spelt as the feed spells them are
    parsed straight into the struct (Jackson matches fields by name and
    skips extra keys). A document with a differently-cased action key, or a
    differently-cased ``game``/``actions``, is read through the
    case-insensitive map route instead. Null when the document is unusable.
    """
    exact = F.from_json(raw, f"struct<game:struct<actions:array<{ACTION_STRUCT}>>>").getField(
        "game").getField("actions")
    plain = F.from_json(raw, "struct<game:struct<actions:array<map<string,string>>>>").getField(
        "game").getField("actions")
    spelt_as_feed = F.coalesce(~has_variant_keys(plain), F.lit(False))

    # Lower-case each action's keys once, then look every field up by position.
    pairs = F.transform(game_actions(raw), lambda m: F.struct(
        lower_keys(m).alias("k"), F.map_values(m).alias("v")))

    def by_name(p: Column) -> Column:
        keys, vals = p.getField("k"), p.getField("v")
        return F.struct(*[get_ci(vals, keys, k.lower()).alias(k) for k in ACTION_KEYS])

    # One entry that is no object voids the parses above: then the entries are read one by one.
    objects = F.filter(action_texts(raw), lambda a: a.startswith("{"))
    single = F.transform(F.transform(objects, lambda a: F.from_json(a, TEXT_MAP)), lambda m: F.struct(
        lower_keys(m).alias("k"), F.map_values(m).alias("v")))
    return F.when(spelt_as_feed, exact).otherwise(
        F.coalesce(F.transform(pairs, by_name), F.transform(single, by_name)))


def listed(raw: Column, kind: str) -> Column:
    """A JSON text parsed as the first entry of a list, for :func:`only_value`."""
    # Text that closes the list early cuts off the null behind it.
    return F.from_json(F.concat(F.lit("["), raw, F.lit(",null]")), f"array<{kind}>")


def only_value(parsed: Column) -> Column:
    """The value of a text that :func:`listed` parsed, null if anything stood after it."""
    return F.when((F.size(parsed) == 2) & F.get(parsed, 1).isNull(), F.get(parsed, 0))


def one_value(raw: Column, kind: str) -> Column:
    """The JSON value of a text as ``kind``, null if anything stands after it."""
    return only_value(listed(raw, kind))


def action_texts(raw: Column) -> Column:
    """JSON text of each entry of ``game.actions``, whatever the entry is."""
    fast = one_value(raw, "struct<game:struct<actions:array<string>>>").getField("game").getField("actions")
    game = F.from_json(map_get_ci(one_value(raw, TEXT_MAP), "game"), TEXT_MAP)
    return F.coalesce(fast, F.from_json(map_get_ci(game, "actions"), "array<string>"))


def other_fields(raw: Column, actions: Column) -> Column:
    """For each entry of ``actions`` (see :func:`action_structs`), the fields that
    are no action key in any spelling: JSON texts by key, null if there are none."""
    texts = action_texts(raw)
    # Entries that are no object are missing in ``actions``.
    texts = F.when(F.size(texts) == F.size(actions), texts).otherwise(F.filter(texts, lambda a: a.startswith("{")))
    known = F.array(*[F.lit(k.lower()) for k in ACTION_KEYS])
    others = F.transform(texts, lambda a: F.map_filter(
        F.from_json(a, TEXT_MAP), lambda key, _: ~F.array_contains(known, F.lower(key))))
    return F.transform(others, lambda m: F.when(F.size(m) > 0, m))


def action_count(raw: Column) -> Column:
    """Number of entries in ``game.actions``, without building the actions.

    Null when the document is not a JSON object with an actions list, or when
    text follows the object.
    """
    return F.size(action_texts(raw))


def result_set(raw: Column) -> Column:
    """``resultSets[0]`` of a stats document as ``struct<headers, rowSet>``.

    Header names are lower-cased here; each row stays a list of JSON texts.
    """
    top = F.from_json(raw, TEXT_MAP)
    sets = F.from_json(map_get_ci(top, "resultsets"), TEXT_MAP_LIST)
    first = F.get(sets, 0)
    headers = F.from_json(map_get_ci(first, "headers"), "array<string>")
    rows = F.from_json(map_get_ci(first, "rowset"), "array<array<string>>")
    return F.struct(
        F.transform(headers, lambda h: F.lower(h)).alias("headers"),
        rows.alias("rows"),
    )
