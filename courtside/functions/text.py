"""Text expressions: white-space trimming and the live action fact sheet."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space plus the ASCII separators that Python's str.strip() removes.
_WS = r"[\s\x1c-\x1f]"


def strip_ws(c: Column) -> Column:
    """Trim leading and trailing white space of any kind (not just blanks)."""
    return F.regexp_replace(c, rf"(?U)^{_WS}+|{_WS}+$", "")


def truthy(c: Column) -> Column:
    """A text value counts as given when it is neither null nor empty."""
    return c.isNotNull() & (c != "")


def lower(c: Column) -> Column:
    """``c`` in lower case. Spark's own function first works out Unicode's case tables, which
    takes 3 to 19 seconds in a new executor; here only texts beyond ASCII need them."""
    plain = F.translate(c, ascii_uppercase, ascii_lowercase)
    return F.when(c.rlike(r"[^\x00-\x7F]"), F.lower(c)).otherwise(plain)


def first_given(*cols: Column) -> Column:
    return F.coalesce(*[F.when(truthy(c), c) for c in cols])


# Kinds of action that fact sheets treat alike.
SHOTS, FREE_THROWS = ("2pt", "3pt", "shot"), ("freethrow",)
# What a fact sheet adds for each kind of action: a Spanish name and the action's field.
FACTS = {
    SHOTS: {"Puntos del jugador": "pointsTotal", "Pies hasta el aro": "shotDistance",
            "Asiste": "assistPlayerNameInitial", "Asistencias del pasador": "assistTotal"},
    FREE_THROWS: {"Puntos del jugador": "pointsTotal"},
    ("rebound",): {"Rebotes del jugador": "reboundTotal"},
    ("jumpball",): {"Gana el salto": "jumpBallWonPlayerName", "Pierde el salto": "jumpBallLostPlayerName",
                    "Se queda el balón": "jumpBallRecoveredName"},
    ("block",): {"Tapona": "blockPlayerName"},
    ("steal",): {"Roba": "stealPlayerName"},
    ("foul",): {"Faltas del jugador": "foulPersonalTotal", "Sufre la falta": "foulDrawnPlayerName"},
    ("turnover",): {"Pérdidas del jugador": "turnoverTotal"},
}
# Beginnings of the lines that name the kind of action and who acted.
ACTION_LINE, PLAYER_LINE = "Jugada: ", "Jugador: "


def fact_sheet(get) -> Column:
    """Spanish facts about one action, a line each, for a text generator.

    ``get(name)`` returns the action's JSON text for ``name``, a text or a
    column (null when absent or JSON null). The first lines tell when it happened, the score,
    the kind of action and the player with the team; :data:`FACTS` names what
    follows. Facts that the action doesn't carry are left out, and so are
    zero distances.
    """
    def line(label: str, *values: Column) -> Column:
        return F.concat(F.lit(label), *values)

    def given(name: str) -> Column:
        return F.when(truthy(get(name)), get(name))

    kind = lower(F.coalesce(get("actionType"), F.lit("")))
    home = F.coalesce(first_given(get("scoreHome"), get("homeScore")), F.lit("0"))
    away = F.coalesce(first_given(get("scoreAway"), get("awayScore")), F.lit("0"))
    outcome = F.when(lower(given("shotResult")) == "made", " (dentro)").when(given("shotResult").isNotNull(), " (fuera)")
    lines = [
        line("Periodo ", F.coalesce(given("period"), F.lit("1")), F.coalesce(F.concat(F.lit(", quedan "), given("clock")), F.lit(""))),
        line("Local ", home, F.lit(", visitante "), away),
        line(ACTION_LINE, F.concat_ws(", ", kind, lower(given("subType"))), F.coalesce(outcome, F.lit(""))),
        line(PLAYER_LINE, given("playerName"), F.coalesce(F.concat(F.lit(", "), given("teamTricode")), F.lit(""))),
    ]
    # Each kind's facts as data, not an expression for each fact: Java leaves very long code uncompiled, which is slow.
    told = F
    for kinds, facts in FACTS.items():
        told = told.when(kind.isin(*kinds), F.array(*[
            F.struct(F.lit(f"{label}: ").alias("label"), F.lit(name).alias("name")) for label, name in facts.items()]))

    def fact(one: Column) -> Column:
        value = get(one["name"])
        no_distance = (one["name"] == "shotDistance") & F.coalesce(value.try_cast("double") == 0, F.lit(False))
        return F.when(truthy(value) & ~no_distance, F.concat(one["label"], value))

    return F.concat_ws("\n", *lines, F.transform(told, fact))
