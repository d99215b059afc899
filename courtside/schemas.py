"""Declared schemas of the lake's tables and their critical columns.

These are the contracts every writer is checked against before it writes
(see :mod:`courtside.operators.quality`).
"""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    ByteType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_SIMPLE = {
    "string": StringType(), "bigint": LongType(), "int": IntegerType(), "tinyint": ByteType(),
    "double": DoubleType(), "date": DateType(), "timestamp": TimestampType(),
    "timestamp_ntz": TimestampNTZType(), "binary": BinaryType(), "boolean": BooleanType(),
}


def _type(text: str) -> DataType:
    if text.startswith("array<") and text.endswith(">"):
        return ArrayType(_type(text[6:-1]))
    return _SIMPLE[text]


def _ddl(text: str) -> StructType:
    """Schema from ``name type, ...`` text (the flat types used in this module)."""
    fields = []
    for part in " ".join(text.split()).split(", "):
        name, dtype = part.strip().rsplit(" ", 1)
        fields.append(StructField(name.strip("`"), _type(dtype), True))
    return StructType(fields)


# Silver play-by-play: one row per action, 62 columns.
SILVER_PBP = _ddl(
    """
game_id string, season string, actionnumber bigint, ordernumber bigint, action_timestamp timestamp,
year int, month tinyint, day tinyint, clock string, timeactual string, period bigint,
periodtype string, actiontype string, subtype string, description string, qualifiers array<string>,
descriptor string, edited string, isfieldgoal bigint, istargetscorelastperiod bigint, x double,
y double, xlegacy bigint, ylegacy bigint, area string, areadetail string, side string,
shotdistance double, shotresult string, teamid bigint, teamtricode string, possession bigint,
scorehome string, scoreaway string, personid bigint, playername string, playernamei string,
personidsfilter array<bigint>, jumpballrecoveredname string, jumpballrecoverdpersonid bigint,
jumpballwonplayername string, jumpballwonpersonid bigint, jumpballlostplayername string,
jumpballlostpersonid bigint, shotactionnumber bigint, reboundtotal bigint,
rebounddefensivetotal bigint, reboundoffensivetotal bigint, pointstotal bigint,
assistpersonid bigint, assistplayernameinitial string, assisttotal bigint, officialid bigint,
foulpersonaltotal bigint, foultechnicaltotal bigint, fouldrawnpersonid bigint,
fouldrawnplayername string, turnovertotal bigint, stealpersonid bigint, stealplayername string,
blockpersonid bigint, blockplayername string
"""
)
SILVER_PBP_CRITICAL = ["game_id", "actionnumber", "period"]

# Silver players: one row per player and season snapshot, 25 columns.
SILVER_PLAYERS = _ddl(
    """
season string, player_id bigint, player_name string, team_id bigint, team_abbreviation string,
age double, player_height string, player_height_inches double, player_weight string, college string,
country string, draft_year string, draft_round string, draft_number string, gp bigint, pts double,
reb double, ast double, net_rating double, oreb_pct double, dreb_pct double, usg_pct double,
ts_pct double, ast_pct double, ingested_date date
"""
)
SILVER_PLAYERS_CRITICAL = ["player_id", "season"]

# Silver teams: one row per team and season standings snapshot, 95 columns.
SILVER_TEAMS = _ddl(
    """
teamid bigint, teamcity string, teamname string, full_name string, abbreviation string,
teamslug string, logo_url string, season string, ingested_date date, leagueid string,
conference string, division string, leaguerank bigint, playoffrank bigint, playoffseeding string,
clinchindicator string, clinchedconferencetitle bigint, clincheddivisiontitle bigint,
clinchedplayoffbirth bigint, clinchedplayin bigint, clinchedpostseason bigint,
eliminatedconference bigint, eliminateddivision bigint, wins bigint, losses bigint, winpct double,
record string, conferencerecord string, divisionrecord string, conferencegamesback double,
divisiongamesback double, leaguegamesback double, home string, road string, l10 string,
last10home string, last10road string, ot string, threeptsorless string, tenptsormore string,
longhomestreak bigint, strlonghomestreak string, longroadstreak bigint, strlongroadstreak string,
longwinstreak bigint, longlossstreak bigint, currenthomestreak bigint, strcurrenthomestreak string,
currentroadstreak bigint, strcurrentroadstreak string, currentstreak bigint,
strcurrentstreak string, aheadathalf string, behindathalf string, tiedathalf string,
aheadatthird string, behindatthird string, tiedatthird string, score100pts string,
oppscore100pts string, oppover500 string, leadinfgpct string, leadinreb string,
fewerturnovers string, neutral string, jan string, feb string, mar string, apr string, may string,
jun string, jul string, aug string, sep string, oct string, nov string, dec string, pointspg double,
opppointspg double, diffpointspg double, totalpoints bigint, opptotalpoints bigint,
difftotalpoints bigint, score_80_plus string, opp_score_80_plus string, score_below_80 string,
opp_score_below_80 string, vseast string, vsatlantic string, vscentral string, vssoutheast string,
vswest string, vsnorthwest string, vspacific string, vssouthwest string
"""
)
SILVER_TEAMS_CRITICAL = ["teamid", "season"]

# Gold box score: one row per game, player, name spelling and team, 23 columns.
GOLD_BOX_SCORE = _ddl(
    """
game_id string, player_id bigint, player_name string, team string, game_date date, season string,
opponent string, pts bigint, reb bigint, ast bigint, stl bigint, blk bigint, tov bigint, fga bigint,
fgm bigint, `3pa` bigint, `3pm` bigint, fta bigint, ftm bigint, pct_fg double, pct_3 double,
pct_ft double, plus_minus int
"""
)
GOLD_BOX_SCORE_CRITICAL = ["game_id", "player_id", "pts", "season"]

# Enriched live event as published for the commentary side.
ENRICHED_EVENT = _ddl(
    """
game_id string, game_name string, score_display string, clock string, period bigint,
description string, ai_input string, ingestion_time string
"""
)

# Bronze inputs as they land.
PBP_DOCS = _ddl("game_id string, season string, raw_content string, ingested_at timestamp_ntz")
BOXSCORE_DOCS = _ddl("game_id string, raw_content string, ingested_at timestamp_ntz")
SCHEDULE_DOCS = _ddl("league_id string, ingested_at timestamp_ntz, raw_content string")
SNAPSHOT_DOCS = _ddl(
    "league_id string, season string, raw_content string, ingested_at timestamp_ntz"
)
LIVE_MESSAGES = _ddl(
    "key binary, value binary, topic string, partition int, offset bigint, "
    "timestamp timestamp, timestampType int"
)

OUTPUTS = {
    "silver": (SILVER_PBP, SILVER_PBP_CRITICAL),
    "players": (SILVER_PLAYERS, SILVER_PLAYERS_CRITICAL),
    "teams": (SILVER_TEAMS, SILVER_TEAMS_CRITICAL),
    "gold": (GOLD_BOX_SCORE, GOLD_BOX_SCORE_CRITICAL),
}
