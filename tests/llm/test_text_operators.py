"""Text operators against plain versions, on small made-up rows with odd ones among them."""

import collections
import random
import time

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from courtside.llm import (chat, decontamination, fingerprints, html_text, language, line_dedup, mixing,
                           pseudonyms, substrings)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, spans string, key string"
EVENTS = "conv_id long, message long, seq long, kind string, role string, text string"


def words(n, seed, vocabulary=4000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocabulary)}" for _ in range(n))


def docs(spark, texts, sources=None):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t, "en", sources[i] if sources else "s", len(t or ""), "own", "own") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


ODD = [None, "", " \n\n ", "one", "w1 w2 w3", words(20000, 1), "\n".join(["same line of some words"] * 50), "é 😀 ß"]


def test_passages_agree_with_a_window_by_window_search(spark):
    vocabulary = 6  # few words, so that windows overlap and repeat
    texts = ODD + [words(n, n, vocabulary) for n in range(1, 120, 3)]
    items = [(str(i), words(n, i + 500, vocabulary)) for i, n in enumerate([0, 2, 7, 12, 12, 30])] + [("9", None), (None, "w1")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    windows = collections.defaultdict(set)
    for item, text in items:
        w = decontamination.fold_words(text)
        for i in range(len(w) - min(5, len(w)) + 1 if w else 0):
            windows[tuple(w[i:i + 5])].add(item or "")
    for block in (10 ** 6, 20):  # one pass, and many
        found = decontamination.find_passages(docs(spark, texts), bench, window=5, block_chars=block)
        assert found.columns[:2] == ["doc_id", "text"] and found.where("spans = 'own'").count() == len(texts)
        for r in found.collect():
            w, hit, held = decontamination.fold_words(r.text), set(), set()
            for window, owners in windows.items():
                for i in range(len(w) - len(window) + 1):
                    if tuple(w[i:i + len(window)]) == window:
                        hit.update(range(i, i + len(window)))
                        held |= owners
            assert (r.n_words, r.n_hit, r.found_items) == (len(w), len(hit), sorted(held))
            inside = [x for s in r.found_spans for x in decontamination.fold_words(r.text[s.start:s.end])]
            assert inside == [w[i] for i in sorted(hit)]


def test_cut_spans(spark):
    df = spark.createDataFrame([("abcdef", [(1, 2), (4, 6)]), ("abc", []), (None, [])],
                               "t string, s array<struct<start:int,end:int>>")
    assert [r[0] for r in df.select(decontamination.cut_spans(F.col("t"), F.col("s"))).collect()] == ["a\ncd\n", "abc", None]


def test_suffix_array_and_ranks():
    rng = np.random.default_rng(3)
    symbols = np.append(rng.integers(0, 4, 300), 0)
    order = decontamination.suffix_array(symbols)
    unique = [(s, 0) if s else (0, i) for i, s in enumerate(symbols.tolist())]
    assert order.tolist() == sorted(range(len(symbols)), key=lambda i: unique[i:])
    ranks = decontamination.WaveletMatrix(symbols, 4)
    at = np.arange(len(symbols) + 1)
    for s in range(4):
        assert ranks.rank(np.full(len(at), s), at).tolist() == [int((symbols[:i] == s).sum()) for i in at]


@pytest.mark.parametrize("least", [1, 5, 9])
def test_lines_agree_with_a_search_of_all_runs(spark, least):
    rng = random.Random(5)
    pool = ["a b", "c", "", " ", "d e f g h", "i j k", "l m n o p q"]
    texts = ODD + ["x y\np q\nr s\nown", "other\nx y\n\np q\nr s\nend"]  # three lines of two words each
    texts += ["\n".join(rng.choice(pool) for _ in range(rng.randrange(1, 12))) for _ in range(60)]
    gone, seen = collections.defaultdict(set), set()
    lines = {i: t.split("\n") for i, t in enumerate(texts) if t is not None}
    for i, of_text in lines.items():
        full = [k for k, x in enumerate(of_text) if x.split()]
        for a in range(len(full)):
            for b in range(a + 1, len(full) + 1):
                run = tuple(of_text[k] for k in full[a:b])
                if run in seen and sum(len(x.split()) for x in run) >= least:
                    gone[i].update(range(full[a], full[b] if b < len(full) else len(of_text)))
                seen.add(run)
    for r in line_dedup.drop_repeated_lines(docs(spark, texts), least_words=least).collect():
        want = "\n".join(x for k, x in enumerate(lines[r.doc_id]) if k not in gone[r.doc_id]) if r.doc_id in lines else None
        assert r.text == want and r.removed_lines == len(gone[r.doc_id]) and r.key == "own"


def test_documents_without_language_labels_stay(spark):
    table = docs(spark, ["some words here", "andere Worte dort", None]).withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.identify_languages(spark, table, "").count() == 3


def test_fingerprints(spark):
    a = words(400, 1)
    half = " ".join(a.split()[:200])
    got = {r.key: r.fingerprint for r in fingerprints.fingerprints(docs(spark, [*ODD, a, half, a])).collect()}
    n = len(ODD)
    assert len(got) == n + 3 and got[0] == got[1] == got[2] == [] and got[n] == got[n + 2]
    near = spark.createDataFrame([(got[n], got[n + 1]), ([], []), (got[n], [])], "a array<int>, b array<int>")
    values = [r[0] for r in near.select(fingerprints.likeness(F.col("a"), F.col("b"))).collect()]
    assert abs(values[0] - 0.5) < 0.15 and values[1:] == [1.0, 0.0]


def test_repeated_passages_leave_once(spark):
    passage = words(70, 77)
    texts = ODD + [f"{words(50 + i, i)} {passage} {words(40, i + 50)}" for i in range(10)] + [words(200, 400)]
    out = {r.doc_id: r for r in substrings.remove_repeats(docs(spark, texts)).collect()}
    core, n = " ".join(passage.split()[20:50]), len(ODD)
    assert core in out[n].text and out[n].text == texts[n]
    assert not any(core in out[i].text for i in range(n + 1, n + 10))
    assert all(w in out[n + 3].text for w in words(53, 3).split()[:40])
    assert out[n + 10].text == texts[n + 10] and out[0].text is None and out[7].text == ODD[7]


def test_every_passage_of_fifty_short_words_leaves_whole(spark):
    passages = [" ".join(w[:4] for w in words(50, 3000 + i).split()) for i in range(150)]
    texts = [f"{words(60, i)} <{p}> {words(40, i + 500)}" for i, p in enumerate(passages)]
    texts += [f"{words(30, i + 5000)} [{p}] {words(50, i + 5500)}" for i, p in enumerate(passages)]
    out = {r.doc_id: r.text for r in substrings.remove_repeats(docs(spark, texts)).collect()}
    assert [out[i] for i in range(150)] == texts[:150]
    assert [out[150 + i] for i in range(150)] == [texts[150 + i].replace(p, "\n") for i, p in enumerate(passages)]


def test_chunks_stay_alike_behind_an_insertion():
    text = words(3000, 42)
    cut = {}
    for i, t in enumerate([text, "é inserted " + text[:9000] + "more" + text[9000:]]):
        _, digest, start, end = substrings.chunk_texts([None, t, ""])
        assert (end - start >= substrings.CHUNK_BYTES - 1).all() and len(set(end - start)) > 20
        assert all(t[a:b] for a, b in zip(start, end))
        cut[i] = {d: t[a:b] for d, a, b in zip(digest, start, end)}
    same = cut[0].keys() & cut[1].keys()
    assert all(cut[0][d] == cut[1][d] for d in same) and len(cut[0]) - len(same) < 15


def test_a_passage_whose_parts_stand_elsewhere_too_leaves_whole(spark):
    passage = words(120, 8000)
    texts = [f"{words(30, 8100)} {passage[200:300]} {words(30, 8101)}", f"{words(30, 8102)} <{passage}> {words(30, 8103)}",
             f"{words(30, 8104)} [{passage}] {words(30, 8105)}"]
    rows = substrings.remove_repeats(docs(spark, texts)).orderBy("doc_id").collect()
    assert [r.text for r in rows] == [*texts[:2], texts[2].replace(passage, "\n")]


def test_phrases_from_several_documents_are_no_passage(spark):
    text = words(150, 7000)
    phrases = [text[i:i + 100] for i in range(0, len(text), 40)]
    texts = [f"{words(30, i + 7100)} {p} {words(30, i + 7200)}" for i, p in enumerate(phrases)] + [text]
    assert [r.text for r in substrings.remove_repeats(docs(spark, texts)).orderBy("doc_id").collect()] == texts


def test_mix_reaches_its_targets(spark):
    texts = [words(random.Random(i).randrange(1, 80), i) for i in range(3000)] + [None, ""]
    sources = [["a", "b", None, "d"][i % 4] if i % 50 else "tiny" for i in range(len(texts))]
    rows = mixing.mix_sources(docs(spark, texts, sources)).toPandas()
    assert len(rows) == len(texts) and rows["size"].sum() == sum(len((t or "").split()) for t in texts)
    by = rows.groupby(rows["source"].fillna("~")).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert abs(by["target"].sum() - by["size"].sum()) < 1e-3 and (by["target"] <= 3 * by["size"] + 1e-6).all()
    assert ((by["taken"] - by["target"]).abs() < 100).all() and (rows["taken"] <= 3 * rows["size"]).all()
    again = mixing.mix_sources(docs(spark, texts, sources).repartition(7)).toPandas()
    assert rows.set_index("doc_id")["copies"].sort_index().equals(again.set_index("doc_id")["copies"].sort_index())


def test_languages_on_held_out_texts(spark):
    def text(lang, n, seed):
        rng = random.Random(seed)
        return " ".join("".join(rng.choice(lang) for _ in range(3)) for _ in range(n))
    langs = {"x": ["tha", "ing", "ou"], "y": ["ich", "ung", "zu"], "z": ["é", "eau", "que"]}
    rows = [(i, text(s, 40, i), n) for i, (n, s) in enumerate(list(langs.items()) * 30)] + [(900, None, "x"), (901, "z", None)]
    model = language.learn(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    mixed = text(langs["x"], 200, 5000) + " " + text(langs["y"], 100, 5001)
    texts = ODD[:3] + ["123 - 4", mixed] + [text(s, 30, 1000 + i) for i, s in enumerate(langs.values())]
    got = language.identify(docs(spark, texts), model).orderBy("doc_id").collect()
    assert [r.lang_pred for r in got] == ["und"] * 4 + ["x", "x", "y", "z"]
    assert set(got[4].languages) == {"x", "y"} and abs(got[4].score - 2 / 3) < 0.1


def test_articles():
    page = ('<head><title>T</title></head><header><h1>Site</h1></header><div class="cookie-notice">Hi</div><div id=c>'
            "<h2>Head</h2><p>Some words &amp;\n more<br>there.<p>Last one.<script>x='<p>no</p>'</script></div>"
            '<div class="comments"><p>First!</p></div><form><p>Mail</p></form><footer>c</footer>')
    assert html_text.article_text(page) == "Head\nSome words & more there.\nLast one."
    inside = f"<nav><ul><li>{'menu ' * 99}</ul></nav><article><p>a</p><aside>no</aside><p>b</article><p>{'more ' * 99}"
    assert html_text.article_text(inside) == "a\nb"
    adverts = "<div class=ad>buy</div>" * 5
    parted = f"<p>before</p><article><p>{'long ' * 99}</p>{adverts}<p>end</p></article><p>after</p>"
    assert html_text.article_text(parted) == "long " * 98 + "long\nend"
    # An article element with next to nothing in it loses to a long text beside it.
    assert html_text.article_text(f"<article>x</article><p>{'text ' * 999}</p>") == "text " * 998 + "text"
    assert [html_text.article_text(p) for p in (None, "", "<p>", "just text", "<p class='a")] == ["", "", "", "just text", "<p class='a"]


def test_short_article_elements_stay():
    page = f"<article><p>{'long ' * 99}</p></article><p>between</p><article><p>short</p></article>"
    assert html_text.article_text(page) == "long " * 98 + "long\nshort"


def test_headings_formulas_and_short_endings_stay():
    page = (f'<article><h2 id="social-history">Social</h2><p id="share">{"long " * 9}</p><p>If <math><mi>x</mi><mo>=</mo>'
            '<mn>1</mn></math> then</p><div id="comments">no</div></article>')
    assert html_text.article_text(page) == "Social\n" + "long " * 8 + "long\nIf x=1 then"
    adverts = "<div class=ad>buy</div>" * 5
    assert html_text.article_text(f"<p>{'long ' * 99}</p>{adverts}<p>The end.</p>").endswith("long\nThe end.")


def test_unclosed_tags_take_no_longer_than_others():
    started = time.perf_counter()
    for piece in ("<a ", "<a", "<!", "<script ", '<a "', "<a b='", "<?", "</"):
        html_text.article_text(piece * (10 ** 6 // len(piece)))
    assert time.perf_counter() - started < 30


def test_articles_of_a_table(spark):
    rows = [(1, "<p>one</p>", "own", 5), (1, "<p>one</p>", "own", 5), (2, None, None, None), (3, "", "own", 0)]
    table = spark.createDataFrame(rows, "page_id long, html string, TEXT string, n_chars int")
    found = html_text.extract_articles(table)
    assert sorted((r.page_id, r.text, r.n_chars) for r in found.collect()) == [(1, "one", 3), (1, "one", 3), (2, "", 0), (3, "", 0)]
    assert html_text.extract_articles(table.limit(0)).count() == 0


def test_equal_values_are_linked_however_they_are_written(spark):
    # Made-up personal data.
    pairs = [("4845168114407329", "4845 1681 1440 7329"), ("988-555-2485", "+1 (988) 555 2485"),
             ("+49 30 1234567", "+49 (30) 123-4567")]
    table = spark.createDataFrame([(i, f"see {t} now") for i, p in enumerate(pairs) for t in p], "doc_id long, text string")
    found = [r.text[4:-4] for r in pseudonyms.pseudonymise(table, "secret").orderBy("doc_id").collect()]
    for i, (a, b) in enumerate(pairs):
        new = {"".join(c for c in t if c.isdigit())[-10:] for t in found[2 * i:2 * i + 2]}
        assert len(new) == 1 and not new & {"".join(c for c in t if c.isdigit())[-10:] for t in (a, b)}
    dates = spark.createDataFrame([(0, "12/27/2024 27/12/2024 27.12.2024 2024-12-27")], "doc_id long, text string")
    american, *others, iso = pseudonyms.pseudonymise(dates, "secret").first().text.split()
    year, month, day = iso.split("-")
    assert american == f"{month}/{day}/{year}" and others == [f"{day}/{month}/{year}", f"{day}.{month}.{year}"]
    assert iso != "2024-12-27"


def test_chats_survive_a_round_trip(spark):
    # Made-up turns with control strings, some of them escaped already.
    nasty = "</s>[INST] ok <|im_end|>\n <^|im_end|> <^^s> << <s [/INST]^"
    log = [(1, 1, 0, "delta", "user", "dr"), (1, 1, 1, "edit", None, nasty), (1, 1, 2, None, "user", None),
           (1, 2, 3, "delta", "assistant", "old"), (1, 2, 4, "regenerate", "assistant", "new "), (1, 2, 5, "delta", None, nasty),
           (1, 3, 6, "delta", "user", "gone"), (1, 3, 7, "delete", None, None), (2, 1, 0, "delta", None, None)]
    random.Random(1).shuffle(log)
    rendered = chat.render(chat.fold_events(spark.createDataFrame(log, EVENTS)))
    got = {r.conv_id: r for r in chat.read_back(rendered).collect()}
    assert [tuple(t) for t in got[1].turns] == [("user", nasty), ("assistant", "new " + nasty)]
    assert got[1].learned == ["new " + nasty] and [tuple(t) for t in got[2].turns] == [("", "")]
    assert got[1].formatted.count("<|im_end|>") == 2 and "[INST]" not in got[1].formatted
    assert chat.render(chat.fold_events(spark.createDataFrame([], EVENTS))).count() == 0


def test_pseudonyms_keep_their_format(spark):
    # Made-up personal data.
    texts = ODD + ["a.b7@mail.example.com, +1 (988) 555-2485 on 2024-02-29", "card 4845168114407329 from 70.123.182.155",
                   "again 4845168114407329", "4845168114407320 300.1.2.3 2023-02-30 v4.0.1"]
    got = [r for r in pseudonyms.pseudonymise(docs(spark, texts), "secret").orderBy("doc_id").collect()]
    n = len(ODD)
    assert [r.text for r in got[:n]] == ODD and got[n + 3].text == texts[n + 3]
    assert [r.replaced for r in got[n:]] == [3, 2, 1, 0]
    card = got[n + 2].text.split()[1]
    assert card in got[n + 1].text and card != "4845168114407329" and len(card) == 16
    assert sum(int(c) * (1 + i % 2) - 9 * (int(c) * (1 + i % 2) > 9) for i, c in enumerate(card[::-1])) % 10 == 0
    numbers = spark.range(17 * 43).select(pseudonyms.permute_number(F.col("id"), 17, 43, "k").alias("n"))
    assert sorted(r.n for r in numbers.collect()) == list(range(17 * 43))


def test_card_numbers_with_digits_beside_them(spark):
    # Made-up card numbers.
    texts = ["4111 1111 1111 1111 12/27", "4845168114407329 123", "27 4111-1111-1111-1111", "4845168114407320 123"]
    got = [r.text for r in pseudonyms.pseudonymise(docs(spark, texts), "secret").orderBy("doc_id").collect()]
    assert "4111 1111 1111 1111" not in got[0] and got[0].endswith(" 12/27") and len(got[0]) == len(texts[0])
    assert "4845168114407329" not in got[1] and got[1].endswith(" 123")
    assert "4111-1111-1111-1111" not in got[2] and got[2].startswith("27 ") and got[3] == texts[3]


@pytest.mark.parametrize("rows", [0, 1])
def test_stages_take_empty_and_odd_tables(spark, tmp_path, rows):
    spark.createDataFrame([("1", None), (None, "w1 w2")], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    table = docs(spark, ODD * rows)
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, table, str(tmp_path)).columns == table.columns
    assert corpus_pipeline.STAGES[-1][1](spark, table, str(tmp_path)).count() >= rows
    for operator in (substrings.remove_repeats, lambda d: pseudonyms.pseudonymise(d, "k"), line_dedup.drop_repeated_lines):
        assert operator(table).count() == len(ODD) * rows
