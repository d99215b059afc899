"""Live enrichment, streaming runs and per-game commentary state."""

import datetime as dt
import json
import os

from pyspark.sql import functions as F

from courtside import schemas
from courtside.operators import live
from courtside.streaming import commentary as cm
from courtside.streaming import followers
from courtside.streaming import game_tables as gt
from courtside.streaming import jobs as sj
from courtside.streaming import live as sl

from frame_rows import rows_of

T0 = dt.datetime(2024, 11, 20, 2, 0, 0, tzinfo=dt.timezone.utc)


def _msg(offset, key, action, part=0, seconds=None):
    value = action if isinstance(action, str) else json.dumps(action)
    ts = T0 + dt.timedelta(seconds=offset if seconds is None else seconds, microseconds=123456)
    return (None if key is None else key.encode(), value.encode(), "pbp_live", part, offset, ts, 0)


# Made up for the test: live actions with missing, null and empty fields.
MESSAGES = [
    _msg(0, "g1", {"actionNumber": 1, "clock": "PT11M58.50S", "period": 1, "actionType": "3pt",
                   "shotResult": "Made", "playerName": "Ames", "teamTricode": "AAA",
                   "scoreHome": "3", "scoreAway": "0", "description": "Ames 3PT",
                   "pointsTotal": 3, "shotDistance": 25.0, "assistPlayerNameInitial": "B. Bell",
                   "assistTotal": 1}),
    _msg(1, "g1", {"actionNumber": 2, "clock": "PT5M3.2S", "period": 2, "actionType": "rebound",
                   "subType": "defensive", "description": ""}),
    _msg(2, "", {"actionNumber": 3, "actionType": "foul", "gameId": "g2", "homeScore": "4",
                 "awayScore": "6", "description": None}),
    _msg(3, None, {"actionNumber": 4, "actionType": "turnover", "subType": "bad pass"}),
    _msg(4, "g9", "[1, 2]"),
    _msg(5, "g1", {"actionNumber": 5, "clock": "PT45S", "period": 3, "actionType": "steal",
                   "stealPlayerName": "Cole", "playerName": "Ames", "scoreHome": None}),
    _msg(6, "g2", {"actionNumber": 6, "actionType": "block", "period": 1}, part=1, seconds=1),
]

BOXSCORES = [
    ("g1", json.dumps({"game": {"homeTeam": {"teamCity": "Gorvi", "teamName": "Comets",
                                             "teamTricode": "GOR"},
                                "awayTeam": {"teamCity": "  ", "teamName": None}}}),
     dt.datetime(2024, 11, 19, 23, 0)),
    ("g1", json.dumps({"game": {"homeTeam": {"teamCity": "Late", "teamName": "Name"}}}),
     dt.datetime(2024, 11, 20, 9, 0)),
    ("g3", "{broken", dt.datetime(2024, 11, 19, 23, 0)),
]


def _raw(spark):
    return spark.createDataFrame(MESSAGES, schemas.LIVE_MESSAGES)


def _lookup(spark):
    return live.team_lookup(spark.createDataFrame(BOXSCORES, schemas.BOXSCORE_DOCS))


def test_team_lookup_defaults(spark):
    rows = {r["game_id"]: r for r in rows_of(_lookup(spark))}
    assert set(rows) == {"g1"}
    g1 = rows["g1"]
    assert (g1["home_name"], g1["away_name"], g1["home_tricode"], g1["away_tricode"]) == (
        "Gorvi Comets", "Visitante", "GOR", "AWAY")


def test_decode_keeps_every_record(spark):
    rows = {r["offset"]: r for r in rows_of(live.decode_live(_raw(spark)))}
    assert len(rows) == len(MESSAGES)
    assert rows[2]["key_text"] == "" and rows[3]["key_text"] is None
    assert rows[4]["action"] is None
    assert rows[0]["action"]["pointsTotal"] == "3" and rows[0]["action"]["shotDistance"] == "25.0"


def test_enrichment_rules(spark):
    out = {r["offset"]: r for r in rows_of(live.enrich_live(live.decode_live(_raw(spark)), _lookup(spark)))}
    assert set(out) == {0, 3, 5, 6}
    a = out[0]
    assert (a["game_id"], a["game_name"], a["clock"], a["period"]) == (
        "g1", "Gorvi Comets vs Visitante", "11:58", 1)
    assert a["score_display"] == "Gorvi Comets 3 - 0 Visitante"
    assert a["ai_input"].split("\n") == [
        "Periodo 1, quedan PT11M58.50S", "Local 3, visitante 0", "Jugada: 3pt (dentro)",
        "Jugador: Ames, AAA", "Puntos del jugador: 3", "Pies hasta el aro: 25.0",
        "Asiste: B. Bell", "Asistencias del pasador: 1"]
    b = out[3]
    assert b["game_id"] == live.DEFAULT_GAME_ID and b["period"] == 0 and b["clock"] == "00:00"
    assert b["description"] == live.DEFAULT_DESCRIPTION
    assert b["game_name"] == "Equipo Local vs Equipo Visitante"
    assert "Jugada: turnover, bad pass" in b["ai_input"] and "Pérdidas" not in b["ai_input"]
    c = out[5]
    assert c["clock"] == "45" and c["score_display"] == "Gorvi Comets 0 - 0 Visitante"
    assert "Jugador: Ames" in c["ai_input"] and ": Cole" in c["ai_input"]


def _topic(spark, tmp_path):
    """Lay the messages out as three files, one micro-batch each."""
    folder = str(tmp_path / "topic")
    raw = _raw(spark)
    for lo, hi in [(0, 2), (2, 5), (5, 7)]:
        raw.where((F.col("offset") >= lo) & (F.col("offset") < hi)).coalesce(1).write.mode(
            "append").parquet(folder)
    return sl.LiveSource(kind="files", path=folder, max_per_trigger=1)


FIXED = ["topic", "partition", "offset", "game_id", "game_name", "score_display", "clock",
         "period", "description", "ai_input"]


def test_stream_equals_batch_and_survives_restart(spark, tmp_path):
    source = _topic(spark, tmp_path)
    out = str(tmp_path / "out")
    first = sj.run_enrichment(spark, source, _lookup(spark), out, trigger={"processingTime": "0 seconds"})
    sj.stop_after_batches(first, 1)
    sj.drain(sj.run_enrichment(spark, source, _lookup(spark), out))
    streamed = sorted(tuple(r) for r in sj.read_parquet_output(spark, os.path.join(out, "events"))
                      .select(*FIXED).collect())
    batch = sorted(tuple(r) for r in live.enrich_live(live.decode_live(_raw(spark)), _lookup(spark))
                   .select(*FIXED).collect())
    assert streamed == batch


def test_archive_and_publish_round_trip(spark, tmp_path):
    source = _topic(spark, tmp_path)
    out = str(tmp_path / "live")
    sj.drain(*sl.run_live(spark, source, _lookup(spark), out).values())
    archived = rows_of(sl.read_archive(spark, out))
    assert sorted(r["offset"] for r in archived) == list(range(len(MESSAGES)))
    by_offset = {r["offset"]: r for r in archived}
    assert by_offset[3]["key"] is None
    assert by_offset[0]["timestamp"] == MESSAGES[0][5].replace(tzinfo=None)
    published = rows_of(sl.read_published(spark, os.path.join(out, "published")))
    assert sorted(r["src_offset"] for r in published) == [0, 3, 5, 6]
    for r in published:
        value = json.loads(r["value"])
        assert list(value) == live.ENRICHED_COLUMNS and value["game_id"] == r["key"]


def test_registry_scoreboard_and_batches(spark, tmp_path):
    source = _topic(spark, tmp_path)
    out = str(tmp_path / "state")
    sj.drain(*sj.run_state_tables(spark, source, _lookup(spark), out))
    reg = {r["game_id"]: r for r in rows_of(gt.read_game_table(spark, gt.REGISTRY, os.path.join(out, "registry")))}
    assert reg["g1"]["events"] == 2 and reg["g1"]["game_name"] == "Gorvi Comets vs Visitante"
    board = {r["game_id"]: r for r in rows_of(gt.read_game_table(spark, gt.SCOREBOARD, os.path.join(out, "scoreboard")))}
    assert board["g1"]["status"] == "Q3 - 45"

    sj.drain(*sj.run_commentary(spark, source, _lookup(spark), out))
    batches = rows_of(spark.read.parquet(os.path.join(out, "batches")))
    g1 = sorted((r for r in batches if r["game_id"] == "g1"), key=lambda r: r["batch_id"])
    assert [r["batch_id"] for r in g1] == [1, 2]
    enriched = {r["offset"]: r["ai_input"] for r in rows_of(
        live.enrich_live(live.decode_live(_raw(spark)), _lookup(spark)))}
    assert cm.BATCH_SEPARATOR.join(r["text"] for r in g1) == cm.BATCH_SEPARATOR.join(
        [enriched[0], enriched[5]])


def test_commentary_keeps_no_more_stores_than_cores(spark, tmp_path):
    setting = "spark.sql.shuffle.partitions"
    before, cores, out = spark.conf.get(setting), spark.sparkContext.defaultParallelism, str(tmp_path / "talk")
    spark.conf.set(setting, 3 * cores)
    try:
        sj.drain(*sj.run_commentary(spark, _topic(spark, tmp_path), _lookup(spark), out))
        assert spark.conf.get(setting) == str(3 * cores)
    finally:
        spark.conf.set(setting, before)
    for name in ("batches", "narrations"):
        stores = os.listdir(os.path.join(out, "_checkpoints", name, "state", "0"))
        assert len([s for s in stores if s.isdigit()]) == cores


def test_game_tables_and_latency_work_out_no_column_they_do_not_need(spark, tmp_path):
    events = sj.live_enriched(spark, _topic(spark, tmp_path), _lookup(spark)).withColumn(
        "ai_input", F.raise_error(F.lit("not needed")))
    for name, table in {"registry": gt.REGISTRY, "board": gt.SCOREBOARD}.items():
        path = str(tmp_path / name)
        sj.drain(gt.keep_current(table, events, path, f"{path}-checkpoint", {"availableNow": True}))
        assert gt.read_game_table(spark, table, path).count() == 3
    path = str(tmp_path / "latency")
    sj.drain(followers.record_latency(events, path, f"{path}-checkpoint", {"availableNow": True}))
    assert spark.read.parquet(path).agg(F.sum("events")).first()[0] == 4


def test_game_tables_take_each_tick_once_and_write_changed_games_only(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(gt, "WHOLE_TICKS", 3)
    schema = ("game_id string, timestamp timestamp, partition int, offset long, game_name string, "
              "score_display string, period int, clock string")

    def events(*rows):
        return spark.createDataFrame([(g, T0 + dt.timedelta(seconds=s), 0, s, f"{g} at {s}", score, 1, "9:00")
                                      for g, s, score in rows], schema)

    ticks = [events(("a", 5, "5-0"), ("b", 6, None)), events(("a", 2, "2-0"), ("", 3, "1-1")),
             events(("a", 9, "9-0"), ("c", 8, "0-8")), events(("c", 7, "0-7")), events(("b", 10, "3-3"))]
    registry, board = str(tmp_path / "registry"), str(tmp_path / "board")
    for n, batch in enumerate(ticks):
        for _ in range(2):  # as after a crash before the tick was committed
            gt.add_tick(gt.REGISTRY, registry, batch, n)
            gt.add_tick(gt.SCOREBOARD, board, batch, n)
    assert {tuple(r) for r in gt.read_game_table(spark, gt.REGISTRY, registry).collect()} == {
        ("a", "a at 2", 3), ("b", "b at 6", 2), ("c", "c at 7", 2)}
    assert {tuple(r)[:2] for r in gt.read_game_table(spark, gt.SCOREBOARD, board).collect()} == {
        ("a", "9-0"), ("b", "3-3"), ("c", "0-8"), ("", "1-1")}
    written = [{r.game_id for r in spark.read.parquet(f"{registry}/tick={n}").collect()} for n in range(5)]
    assert written == [{"a", "b"}, {"a"}, {"a", "c"}, {"a", "b", "c"}, {"b"}]


def _failing_narrator(messages):
    raise RuntimeError("generator unavailable")


def test_narration_fallback_and_history(spark):
    history = [f"n{i}" for i in range(9)]
    msgs = cm.context_messages(history, "batch")
    assert [m["role"] for m in msgs] == ["system"] + ["assistant"] * 6 + ["user"]
    assert [m["content"] for m in msgs[1:7]] == history[-6:]
    rows = [("g1", T0, 0, i, f"sheet {i}", 1, "12:00", "A 0 - 0 B") for i in range(3)]
    df = spark.createDataFrame(rows, "game_id string, timestamp timestamp, partition int, "
                                     "offset bigint, ai_input string, period bigint, clock string, "
                                     "score_display string")
    fn = cm._narration_fn(_failing_narrator, cm.SYSTEM_PROMPT)

    class State:
        exists, hasTimedOut = False, False

        def update(self, v):
            self.v = v

    st = State()
    out = list(fn(("g1",), iter([df.toPandas()]), st))[0]
    assert out["narration"][0] == cm.FALLBACK_LINE and bool(out["failed"][0])
    assert json.loads(st.v[1]) == [cm.FALLBACK_LINE]


def test_games_are_named_once_their_boxscore_lands(spark, tmp_path):
    topic, landed, out = str(tmp_path / "topic"), str(tmp_path / "boxscores"), str(tmp_path / "events")
    doc = json.dumps({"game": {"homeTeam": {"teamCity": "Gorvi", "teamName": "Comets"}, "awayTeam": {"teamName": "Owls"}}})

    def land(offset, game, seconds):
        message = _msg(offset, game, {"actionNumber": offset}, seconds=seconds)
        spark.createDataFrame([message], schemas.LIVE_MESSAGES).write.mode("append").parquet(topic)

    def boxscore(game, seconds):
        at = (T0 + dt.timedelta(seconds=seconds)).replace(tzinfo=None)
        spark.createDataFrame([(game, doc, at)], schemas.BOXSCORE_DOCS).write.mode("append").parquet(landed)

    boxscore("g1", -60)
    land(1, "g1", 10)
    land(2, "g3", 20)
    query = sl.start_naming(sl.read_live(spark, sl.LiveSource(path=topic)),
                            lambda: spark.read.schema(schemas.BOXSCORE_DOCS).parquet(landed),
                            {"kind": "events", "path": out}, str(tmp_path / "checkpoint"), {"processingTime": "0 seconds"})
    query.processAllAvailable()
    boxscore("g3", 30)
    land(3, "g3", 40)
    land(4, "g3", 25)  # older than the boxscore, but delivered late
    query.processAllAvailable()
    query.stop()
    found = {r.offset: (r.game_name, r.named) for r in spark.read.parquet(out).collect()}
    named, unnamed = ("Gorvi Comets vs Owls", True), ("Equipo Local vs Equipo Visitante", False)
    assert found == {1: named, 2: unnamed, 3: named, 4: unnamed}


def test_each_message_is_parsed_once(spark):
    described = live.keep_described(live.decode_live(_raw(spark)))
    plan = described._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json(") == 1
