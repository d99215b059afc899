"""Date, season and game-clock expressions.

All of them are native Column expressions. Local dates are derived with
``convert_timezone`` on ``timestamp_ntz`` values, so results never depend on
the session time zone.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import Column
from pyspark.sql import functions as F

LEAGUE_TZ = "America/New_York"

# Season turnover months: player and team snapshots roll over in October,
# the daily play-by-play load in July.
SNAPSHOT_SEASON_START_MONTH = 10
DAILY_SEASON_START_MONTH = 7

# Regulation period and overtime length in seconds.
REGULATION_PERIOD_SECONDS = 720
OVERTIME_PERIOD_SECONDS = 300


def utc_wall_clock(iso_text: Column) -> Column:
    """ISO text such as ``2024-02-02T00:40:11.5Z`` as a UTC ``timestamp_ntz``.

    A trailing ``Z`` is dropped; anything unparsable gives null.
    """
    return F.regexp_replace(F.trim(iso_text), "Z$", "").try_cast("timestamp_ntz")


def utc_instant(iso_text: Column) -> Column:
    """The same text as an absolute ``timestamp`` (read as UTC)."""
    return F.concat(F.regexp_replace(F.trim(iso_text), "Z$", ""), F.lit("Z")).try_cast(
        "timestamp"
    )


def local_wall_clock(utc_ntz: Column, tz: str = LEAGUE_TZ) -> Column:
    return F.convert_timezone(F.lit("UTC"), F.lit(tz), utc_ntz)


def local_date(iso_text: Column, tz: str = LEAGUE_TZ) -> Column:
    """Calendar date in ``tz`` of an ISO UTC timestamp text."""
    return F.to_date(local_wall_clock(utc_wall_clock(iso_text), tz))


def season_label_for(year: Column, month: Column, start_month: int) -> Column:
    """``YYYY-YY`` label of the season containing (year, month)."""
    y = year - F.when(month < F.lit(start_month), 1).otherwise(0)
    return F.format_string("%d-%02d", y, (y + 1) % 100)


def season_label(day: Column, start_month: int) -> Column:
    return season_label_for(F.year(day), F.month(day), start_month)


def season_label_py(day: _dt.date, start_month: int) -> str:
    """Driver-side twin of :func:`season_label` for job parameters."""
    y = day.year - (1 if day.month < start_month else 0)
    return f"{y}-{(y + 1) % 100:02d}"


def clock_seconds(clock: Column) -> Column:
    """Seconds left from ``PT<m>M<s>S``; missing, empty or unmatched give 0.0."""
    pattern = r"PT(\d+)M(\d+\.?\d*)S"
    matched = F.regexp_extract(clock, pattern, 0) != ""
    minutes = F.regexp_extract(clock, pattern, 1).try_cast("double")
    seconds = F.regexp_extract(clock, pattern, 2).try_cast("double")
    return F.when(clock.isNotNull() & matched, minutes * 60 + seconds).otherwise(F.lit(0.0))


def period_seconds(period: Column) -> Column:
    """Length of a period: regulation, or overtime after the fourth."""
    return F.when(period > 4, F.lit(OVERTIME_PERIOD_SECONDS)).otherwise(
        F.lit(REGULATION_PERIOD_SECONDS)
    )


def clock_display(clock: Column) -> Column:
    """Game clock for display: ``PT11M58.50S`` becomes ``11:58``.

    Text containing ``PT`` loses ``PT`` and ``S`` and turns ``M`` into ``:``;
    the part before the first colon is zero-padded to two characters and two
    characters of the part after it are kept. Without a colon the stripped
    text stays. A missing clock shows ``00:00``.
    """
    stripped = F.replace(F.replace(F.replace(clock, F.lit("PT"), F.lit("")), F.lit("S"), F.lit("")),
                         F.lit("M"), F.lit(":"))
    parts = F.split(stripped, ":", -1)
    head = F.get(parts, 0)
    tail = F.get(parts, 1)
    padded = F.when(F.length(head) < 2, F.lpad(head, 2, "0")).otherwise(head)
    shown = F.when(F.size(parts) > 1, F.concat(padded, F.lit(":"), F.substring(tail, 1, 2))).otherwise(
        stripped
    )
    return (
        F.when(clock.isNull(), F.lit("00:00"))
        .when(clock.contains("PT"), shown)
        .otherwise(clock)
    )
