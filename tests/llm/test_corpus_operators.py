"""The corpus operators against plain versions, on rows built for the test."""

from __future__ import annotations

import os
import random
import sys

import numpy as np
import pytest
from pyspark.sql import functions as F

sys.path.insert(0, os.path.dirname(__file__))
import brute_force

from callscope.llm import decontaminate, language, main_text, mixing, near_duplicates, neighbours, personal_data, repeated_lines, repeated_text, shards
from callscope.llm.tables import connected_components

DRAW = random.Random(5)
VOCABULARY = ["".join(DRAW.choices("abcdefgh", k=DRAW.randint(2, 7))) for _ in range(300)]


def words(n):
    return [DRAW.choice(VOCABULARY) for _ in range(n)]


def corpus():
    """Texts with copies, edited copies and a shared passage, and odd rows."""
    base, shared = words(120), words(60)
    texts = [" ".join(base), " ".join(base), " ".join(base[:118] + words(2)), None, "", " \t\n", "one", "éü " * 90, "aaaa" * 120]
    texts += [" ".join(words(30) + shared + words(DRAW.randint(0, 40))) for _ in range(5)]
    return {i: t for i, t in enumerate(texts)}


@pytest.fixture(scope="module")
def texts():
    return corpus()


def frame(spark, texts):
    """The texts with a column that clashes with result columns."""
    return spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, kept string")


def test_repeated_text_goes_to_the_byte(spark, texts, monkeypatch):
    wanted = brute_force.without_repeats(texts, 200)
    for crowd in (20_000, 2):  # 2: anchors are resolved window by window
        monkeypatch.setattr(repeated_text, "CROWD", crowd)
        got = repeated_text.remove_repeats(frame(spark, texts)).collect()
        assert {r["doc_id"]: (r["n_bytes"], [tuple(s) for s in r["spans"]], bytes(r["kept"])) for r in got} == wanted


def test_near_duplicates(spark, texts):
    got = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_force.near_duplicate_groups(texts)
    assert all(r["n_shingles"] == len(brute_force.shingles(texts[r["doc_id"]])) for r in got)


def test_near_duplicates_in_crowded_regions(spark, monkeypatch):
    """Groups larger than a task lose no link, whatever lies outside their core."""
    monkeypatch.setattr(near_duplicates, "REGION", 12)
    monkeypatch.setattr(near_duplicates, "BLOCK", 5)
    base, texts = words(100), {}
    for i in range(40):  # a crowd of near copies, and a chain that leads away from it
        texts[i] = " ".join([*base[:99], f"end{i}"])
    for i in range(40, 60):
        base = [*base[5:], *words(5)]
        texts[i] = " ".join(base)
    texts |= {i: " ".join(words(40)) for i in range(60, 70)}
    got = near_duplicates.near_duplicates(frame(spark, texts)).collect()
    assert {r["doc_id"]: r["component_id"] for r in got} == brute_force.near_duplicate_groups(texts)


def test_blocks_connect_what_one_task_would(spark):
    """Rows are linked when their numbers differ by one at most."""
    draw = random.Random(8)
    numbers = [*[50] * 60, *range(10, 30), 51, 52, 53, 90, 92]
    draw.shuffle(numbers)
    rows = spark.createDataFrame([(1, i, bytes([n])) for i, n in enumerate(numbers)] + [(2, 500, b"a"), (2, 501, b"a"), (3, 502, b"a")], "group long, id long, data binary")

    def labels(data):
        values = np.array([v[0] for v in data.to_pylist()])
        order = np.argsort(values, kind="stable")
        found = np.empty(len(values), dtype=int)
        found[order] = np.cumsum(np.diff(values[order], prepend=values[order][0]) > 1)
        return found

    for block in (7, 1000):
        found = connected_components(near_duplicates.linked_within(rows, labels, block)).distinct().collect()
        groups = {}
        for r in found:
            groups.setdefault(r["component"], set()).add(numbers[r["id"]] if r["id"] < 500 else r["id"])
        assert sorted(map(sorted, groups.values())) == [list(range(10, 30)), [50, 51, 52, 53], [500, 501]]


def test_likely_groups_follow_chains_and_crowds():
    draw = np.random.default_rng(4)
    chain, crowd = [draw.integers(0, 256, 96, dtype=np.uint8)], draw.integers(0, 256, 96, dtype=np.uint8)
    for _ in range(40):  # each row shares some 70 % with the one before
        row = chain[-1].copy()
        row[draw.choice(96, 28, replace=False)] = draw.integers(0, 256, 28)
        chain.append(row)
    rows = np.array([*chain, *[crowd] * 5_000, *draw.integers(0, 256, (50, 96), dtype=np.uint8)])
    order = draw.permutation(len(rows))
    labels = np.empty(len(rows), dtype=int)
    labels[order] = near_duplicates.likely_groups(rows[order])
    assert len(set(labels[:41])) == len(set(labels[41:5041])) == 1 and len(set(labels)) == 52


def test_personal_data_spans():
    # addresses and numbers made up for the test
    parts = ["a@b.c@d.ef", "x@y", "1.2.3.4.5.6.7.8", "999.1.1.1", "4111 1111 1111 1111", "+1 (555) 010-9999", "+12", "12-34 5", "-", " ", "é", ".", "@", "a..b@c-d.e"]
    for _ in range(400):
        text = "".join(DRAW.choice(parts) for _ in range(6))
        found = [(k, a, b) for a, b, k in personal_data.find_spans(text) if k in brute_force.BASE_PATTERNS]
        assert found == brute_force.base_spans(text), text
    assert personal_data.find_spans(None) == []
    assert personal_data.find_spans("IBAN: GB82 WEST 1234 5698 7654 32 NOW")[0][2] == "account"


def test_leaks_survive_a_changed_word(spark):
    item = words(24)
    changed = [*item[:9], "changed", *item[10:]]
    docs = {1: " ".join(words(30) + changed + words(5)), 2: " ".join(words(60)), 3: None, 4: "", 5: " ".join(item[:8])}
    benchmark = spark.createDataFrame([(7, " ".join(item)), (8, None), (9, "short")], "item_id long, text string")
    got = decontaminate.find_leaks(frame(spark, docs), benchmark).collect()
    assert [(r["doc_id"], r["item_id"], r["start"], r["n_equal"]) for r in got] == [(1, 7, 30, 23)]


def test_leaks_in_parts_and_with_words_added(spark):
    item = words(40)
    docs = {1: words(9) + item[:20] + words(30), 2: words(9) + item[:19] + ["added"] + item[19:], 3: item[:20] + item[21:], 4: words(9) + item[:8] + words(30)}
    benchmark = spark.createDataFrame([(7, " ".join(item))], "item_id long, text string")
    got = decontaminate.find_leaks(frame(spark, {i: " ".join(text) for i, text in docs.items()}), benchmark).collect()
    found = {r["doc_id"]: (r["start"], r["n_equal"]) for r in got}
    assert found.keys() == {1, 2, 3} and found[1][0] == 9 and found[1][1] >= 20 and found[2] == (10, 40) and found[3] == (0, 39)


def test_leaks_of_short_passages_and_scripts_without_spaces(spark):
    short, changed, chinese = words(6), words(16), "水是由哪两种元素组成的"
    edited = [w if i % 4 < 3 else "changed" for i, w in enumerate(changed)]
    passages = {1: " ".join(short), 2: " ".join(changed), 3: f"{chinese}？", 4: "Who, then?", 5: "?!"}
    docs = {1: words(9) + short + words(9), 2: words(9) + edited + words(9), 3: [f"请问{chinese}呢"], 4: ["so", "who", "then", "came"], 5: ["zz"] * 30, 6: words(9) + short[:3] + ["added"] + short[3:]}
    benchmark = spark.createDataFrame(list(passages.items()), "item_id long, text string")
    got = decontaminate.find_leaks(frame(spark, {i: " ".join(text) for i, text in docs.items()}), benchmark).collect()
    assert {(r["doc_id"], r["item_id"], r["start"], r["n_equal"]) for r in got} == {(1, 1, 9, 6), (2, 2, 9, 12), (3, 3, 2, 11), (4, 4, 1, 2), (6, 1, 9, 6)}


def test_neighbours_recall_and_odd_vectors(spark):
    vectors = np.random.default_rng(3).normal(size=(600, 16))
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(1000, None), (1020, [0.0] * 16), (1040, [float("nan")] * 16)]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<double>"), F.col("vec_id") % 20 == 0).collect()
    found = {}
    for r in got:
        found.setdefault(r["query_id"], set()).add(r["vec_id"])
    assert set(found) == set(range(0, 600, 20))
    shares = []
    for q, ids in found.items():
        score = vectors @ vectors[q]
        score[q] = -np.inf
        shares.append(len(ids & set(np.argsort(-score)[:20].tolist())) / 20)
    assert np.mean(shares) >= 0.9


def test_flow_and_fill():
    edges = [("s", "a", 5, 1), ("s", "b", 5, 2), ("a", "x", 9, 0), ("b", "x", 9, 0), ("b", "y", 9, 0), ("x", "t", 6, 0), ("y", "t", 2, 0)]
    flow = mixing.min_cost_flow(edges, "s", "t")
    assert flow["s", "a", 1] == 5 and flow["s", "b", 2] == 3
    assert mixing.fill([(0.1, 7), (0.2, 5), (0.3, 4)], 9) == [0.3, 0.2]
    assert mixing.capped_targets({"a": 10, "b": 100}, {"a": 5, "b": 1}, 3) == {"a": 30.0, "b": 80.0}


def test_shards_hold_every_row_once(spark, texts, tmp_path):
    got = shards.shuffle_into_shards(frame(spark, texts), str(tmp_path / "s"), shards=3, bucket_bytes=1000).collect()
    assert {r["doc_id"]: r["text"] for r in got} == texts and len(got) == len(texts)
    assert sorted((r["shard"], r["slot"]) for r in got) == [(s, i) for s, n in enumerate((4, 5, 5)) for i in range(n)]


def test_repeated_lines_stay_where_they_are_first(spark):
    lines = [" ".join(words(6)) for _ in range(40)]
    docs = {1: "\n".join(lines), 2: "\n".join(["new", *lines]), 3: None, 4: "", 5: "\n".join(words(9))}
    got = {r["doc_id"]: r for r in repeated_lines.remove_repeated_lines(frame(spark, docs)).collect()}
    assert got[1]["kept_text"] == docs[1] and got[5]["kept_text"] == docs[5]
    assert got[2]["n_removed"] >= 15 and got[3]["kept_text"] is None and got[4]["kept_text"] == ""


def test_short_runs_of_lines_go_whole(spark):
    line = lambda: " ".join(words(8))
    runs = [[line() for _ in range(n)] for n in (2, 3, 4, 6, 20) for _ in range(6)]
    docs = {0: "\n".join(x for run in runs for x in [line(), *run]), 1: f"{line()}\n\nOnce\n\n{line()}", 2: f"{line()}\n\nOnce\n\n{line()}"}
    around = {n: (line(), line()) for n in range(3, 3 + len(runs))}
    docs |= {n: "\n".join([around[n][0], *run, around[n][1]]) for n, run in enumerate(runs, 3)}
    docs |= {98: f"\n{line()}\n\n{line()}\n"}
    docs |= {99: docs[98]}
    got = {r["doc_id"]: r["kept_text"] for r in repeated_lines.remove_repeated_lines(frame(spark, docs)).collect()}
    assert got == docs | {n: "\n".join(ends) for n, ends in around.items()} | {99: ""}


def test_languages_of_held_out_texts(spark):
    alphabets = {"aa": "abcde", "bb": "vwxyz"}
    text = lambda letters: " ".join("".join(DRAW.choices(letters, k=5)) for _ in range(20))
    rows = [(i, text(alphabets[lang]), lang) for i, lang in enumerate(["aa", "bb"] * 15)]
    model = language.fit_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    found, _, accepted = language.classify(model, [text("abcde"), text("vwxyz"), None, "12 !", "жзийк"])
    assert found[:4] == ["aa", "bb", "und", "und"] and accepted.tolist() == [True, True, False, False, False]


def test_main_text_within_a_form_around_the_page(spark):
    model = main_text.train_node_model(spark)
    story = [" ".join(words(40)) + ", " + " ".join(words(20)) + "." for _ in range(4)]
    article = f"<div class='content'>{''.join(f'<p>{p}</p>' for p in story)}</div>"
    search = "<form action='/find'><label>Find pages</label><input name='q'><button>Go</button></form>"
    menu = "<div class='menu'><ul><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul></div>"
    pages = [(1, "u", f"<body><form method='post' id='form1'><input type='hidden'>{menu}{article}</form></body>"), (2, "u", f"<body>{menu}{search}{article}</body>")]
    got = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()
    assert {r["page_id"]: r["text"] for r in got} == {1: "\n\n".join(story), 2: "\n\n".join(story)}


def test_main_text_of_unseen_layouts(spark):
    model = main_text.train_node_model(spark)
    rows, labels = main_text.labelled_nodes(range(10_000, 10_100))
    assert ((main_text.log_odds(model, rows) > 0) == (labels > 0)).mean() > 0.9
    pages = [(1, "u", None), (2, "u", ""), (3, "u", "<nav><a>m</a></nav><article><p>A &amp;  b,<br>c. Some more words.<p>D</article><footer>f</footer>")]
    got = main_text.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string"), model).collect()
    assert {r["page_id"]: r["text"] for r in got} == {1: "", 2: "", 3: "A & b, c. Some more words.\n\nD"}
