"""Plain-Python versions of the box-score rules, used only as test oracles.

They follow the written rules row by row with ``json`` and dictionaries, so
they share no code with the Spark jobs they check.
"""

from __future__ import annotations

import datetime as dt
import json
from collections import defaultdict
from zoneinfo import ZoneInfo

NY = ZoneInfo("America/New_York")


def parse_actions(raw):
    if raw is None:
        return None
    try:
        doc = json.loads(raw)
    except (ValueError, TypeError):
        return None
    if not isinstance(doc, dict):
        return None
    game = next((v for k, v in doc.items() if k.lower() == "game"), None)
    if not isinstance(game, dict):
        return None
    acts = next((v for k, v in game.items() if k.lower() == "actions"), None)
    if not isinstance(acts, list) or not acts:
        return None
    return acts


def latest_usable(docs):
    """docs: iterable of dicts with game_id, season, raw_content, ingested_at."""
    best = {}
    for d in docs:
        acts = parse_actions(d["raw_content"])
        if acts is None:
            continue
        key = (d["ingested_at"], d["raw_content"])
        cur = best.get(d["game_id"])
        if cur is None or key > cur[0]:
            best[d["game_id"]] = (key, d, acts)
    return {g: (d, acts) for g, (_, d, acts) in best.items()}


def ci(action, name):
    for k, v in action.items():
        if k.lower() == name:
            return v
    return None


def as_long(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return int(v)
    if isinstance(v, int):
        return v
    if isinstance(v, float):
        return int(v)
    s = str(v).strip()
    if s.lower() in ("true", "false"):
        return 1 if s.lower() == "true" else 0
    try:
        return int(s)
    except ValueError:
        try:
            return int(float(s))
        except ValueError:
            return None


def ny_date(text):
    if not isinstance(text, str):
        return None
    s = text.strip()
    if s.endswith("Z"):
        s = s[:-1]
    try:
        t = dt.datetime.fromisoformat(s)
    except ValueError:
        return None
    return t.replace(tzinfo=dt.timezone.utc).astimezone(NY).date()


def box_score(games, corrected=False):
    """games: {game_id: (bronze_row, actions)} -> list of gold dicts."""
    out = []
    for gid, (row, acts) in games.items():
        acts = [a for a in acts if isinstance(a, dict)]
        teams = sorted({ci(a, "teamtricode") for a in acts
                        if isinstance(ci(a, "teamtricode"), str) and ci(a, "teamtricode") != ""})
        if not teams:
            continue
        numbered = [(as_long(ci(a, "actionnumber")), a) for a in acts]
        numbered = [(n, a) for n, a in numbered if n is not None]
        first = min(numbered, key=lambda x: (x[0], ny_date(ci(x[1], "timeactual")) or dt.date.min))[1] \
            if numbered else None
        game_date = ny_date(ci(first, "timeactual")) if first else None
        groups = defaultdict(list)
        assists = defaultdict(int)
        steals = defaultdict(int)
        blocks = defaultdict(int)
        for a in acts:
            pid = as_long(ci(a, "personid"))
            if pid is not None and pid != 0:
                groups[(pid, ci(a, "playername"), ci(a, "teamtricode"))].append(a)
            ap = as_long(ci(a, "assistpersonid"))
            if ap is not None and ap != 0:
                assists[ap] += 1
            an = as_long(ci(a, "actionnumber"))
            sp = as_long(ci(a, "stealpersonid"))
            if sp is not None and an is not None:
                steals[sp] += 1
            bp = as_long(ci(a, "blockpersonid"))
            if bp is not None and an is not None:
                blocks[bp] += 1
        for (pid, name, team), rows in groups.items():
            m = defaultdict(int)
            tov_total = None
            for a in rows:
                t = str(ci(a, "actiontype") or "").lower()
                made = str(ci(a, "shotresult") or "").lower() == "made"
                has_an = as_long(ci(a, "actionnumber")) is not None
                if made and "3pt" in t:
                    m["pts"] += 3
                elif made and "2pt" in t:
                    m["pts"] += 2
                elif made and "free" in t:
                    m["pts"] += 1
                if has_an:
                    m["reb"] += "rebound" in t
                    m["fga"] += "pt" in t
                    m["fgm"] += "pt" in t and made
                    m["3pa"] += "3pt" in t
                    m["3pm"] += "3pt" in t and made
                    m["fta"] += "free" in t
                    m["ftm"] += "free" in t and made
                    m["tov_actions"] += "turnover" in t
                    m["own_stl"] += as_long(ci(a, "stealpersonid")) is not None
                    m["own_blk"] += as_long(ci(a, "blockpersonid")) is not None
                tt = as_long(ci(a, "turnovertotal"))
                if tt is not None:
                    tov_total = (tov_total or 0) + tt
            others = [x for x in teams if x != team]
            rec = {
                "game_id": gid, "player_id": pid, "player_name": name, "team": team,
                "game_date": game_date, "season": row["season"],
                "opponent": others[0] if len(teams) >= 2 else "Unknown",
                "pts": m["pts"], "reb": m["reb"], "ast": assists.get(pid, 0),
                "stl": steals.get(pid, 0) if corrected else m["own_stl"],
                "blk": blocks.get(pid, 0) if corrected else m["own_blk"],
                "tov": m["tov_actions"] if corrected else (tov_total or 0),
                "fga": m["fga"], "fgm": m["fgm"], "3pa": m["3pa"], "3pm": m["3pm"],
                "fta": m["fta"], "ftm": m["ftm"],
                "pct_fg": m["fgm"] / m["fga"] if m["fga"] else 0.0,
                "pct_3": m["3pm"] / m["3pa"] if m["3pa"] else 0.0,
                "pct_ft": m["ftm"] / m["fta"] if m["fta"] else 0.0,
                "plus_minus": 0,
            }
            out.append(rec)
    return out
