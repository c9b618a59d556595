"""Corpus operators on rows with nulls, ties, repeats and clashing names."""

from __future__ import annotations

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from callscope.llm import decontaminate, main_text, mixing, neighbours, repeated_text, shards

VECTORS = "vec_id long, embedding array<double>, rank string"


def nearest(spark, rows):
    frame = spark.createDataFrame([(*row, "x") for row in rows], VECTORS)
    return sorted(tuple(r) for r in neighbours.nearest_neighbours(frame, F.col("vec_id") % 20 == 0).collect())


def test_neighbours_in_order_with_ties(spark):
    """So few rows that all are compared: rank, score and ties are exact."""
    draw = np.random.default_rng(9)
    vectors = {i: v for i, v in enumerate(draw.integers(-3, 4, (150, 4)).astype(float)) if v.any()}
    vectors |= {i: v for i, v in enumerate(draw.normal(size=(12, 7)), 200)}  # of another length
    wanted = []
    for q, v in vectors.items():
        if q % 20 == 0:
            found = sorted((-float((w * v).sum()), i) for i, w in vectors.items() if i != q and len(w) == len(v))
            wanted += [(q, rank, i, -score) for rank, (score, i) in enumerate(found[:20], 1)]
    got = nearest(spark, [(i, v.tolist()) for i, v in vectors.items()])
    assert [r[:3] for r in got] == [r[:3] for r in sorted(wanted)]
    assert np.allclose([r[3] for r in got], [r[3] for r in sorted(wanted)])


def test_no_vectors_and_one(spark):
    assert nearest(spark, []) == nearest(spark, [(20, [1.0])]) == nearest(spark, [(20, None), (40, [])]) == []


DOCS = "doc_id long, text string, source string, _group string, bucket string, start int, draw int"


def documents(count, seed=4):
    draw = random.Random(seed)
    ids = lambda i: draw.choice([None, 1, i, i])  # null and repeated ids
    sources = ["a"] * 12 + ["b"] * 5 + ["c", None]
    return [(ids(i), " ".join(f"w{i}" for _ in range(draw.randint(1, 30))), draw.choice(sources), "x", "y", 1, 2) for i in range(count)] + [(None, None, "a", "x", "y", 1, 2), (7, "", "d", "x", "y", 1, 2)]


def test_mix_comes_near_its_targets(spark):
    rows = documents(3_000)
    mix = mixing.mix_sources(spark.createDataFrame(rows, DOCS), F.array("source"))
    sizes = Counter()
    for row in rows:
        sizes[row[2]] += len((row[1] or "").split())
    assert mix.sizes == sizes
    weights = {"a": 5, "b": 2, "c": 1, "d": 5, None: 2}
    assert mix.targets == pytest.approx(mixing.capped_targets(dict(sizes), weights, 3))
    taken, found = Counter(), mix.docs.collect()
    assert len(found) == len(rows) and mix.docs.columns == [c.split()[0] for c in DOCS.split(", ")] + ["copies"]
    for r in found:
        assert 0 <= r["copies"] <= 3
        taken[r["source"]] += r["copies"] * len((r["text"] or "").split())
    assert all(abs(taken[s] - mix.targets[s]) <= 30 for s in sizes)
    assert sorted(map(str, found)) == sorted(map(str, mixing.mix_sources(spark.createDataFrame(rows[::-1], DOCS), F.array("source")).docs.collect()))
    assert mixing.repeat_rows(mix.docs).count() == sum(r["copies"] for r in found)


def test_nothing_to_mix(spark):
    assert mixing.mix_sources(spark.createDataFrame([], DOCS), F.array("source")).docs.isEmpty()


def test_shards_keep_all_columns_and_rows(spark, tmp_path):
    rows = documents(500)
    got = shards.shuffle_into_shards(spark.createDataFrame(rows, DOCS), str(tmp_path / "s"), shards=3, bucket_bytes=2_000).collect()
    assert sorted(map(str, (tuple(r)[:7] for r in got))) == sorted(map(str, rows))
    assert Counter(r["shard"] for r in got) == {0: 167, 1: 167, 2: 168}
    assert len({(r["shard"], r["slot"]) for r in got}) == len(rows)
    assert shards.shuffle_into_shards(spark.createDataFrame([], DOCS), str(tmp_path / "none"), shards=3).isEmpty()


def test_the_two_hashes_of_a_string_are_independent():
    data = np.frombuffer(bytes(range(256)) * 2, dtype=np.uint8)
    one, two = (repeated_text._hashes(data, 200, which) for which in (0, 1))
    assert len(set((one ^ two).tolist())) == 256 and len(set((two - one).tolist())) == 256


def test_main_text_of_pages_without_a_closed_head(spark):
    story = (
        "<p>First words of the story, with several more of them.</p><p>The value <math><mi>x</mi><mo>=</mo><mn>2</mn></math> is known, as was said.</p>"
        "<figure><img src=a><figcaption>A caption of the picture, taken in May.</figcaption></figure><p>Then <svg><g><path/></g></svg>it goes on a while, and ends.</p>"
        "<h2>Sources</h2><ul><li><a href=/1>A first report on the matter</a></li><li><a href=/2>A second report, with figures</a></li></ul>"
    )
    text = [
        "First words of the story, with several more of them.", "The value x=2 is known, as was said.", "A caption of the picture, taken in May.",
        "Then it goes on a while, and ends.", "Sources", "A first report on the matter", "A second report, with figures",
    ]
    menu = "<nav><ul><li><a href='/'>Home</a></li><li><a href='/a'>About</a></li></ul></nav>"
    starts = ["<html><head><title>T</title><meta charset=utf-8><body>", "<head><title>T</title>", "<head><script>var a = '<p>'</script></head><body>", ""]
    pages = spark.createDataFrame([(i, "u", f"{start}{menu}<article>{story}</article>") for i, start in enumerate(starts)], "page_id long, url string, html string")
    got = main_text.extract_main_text(pages, main_text.train_node_model(spark)).collect()
    assert {r["page_id"]: r["text"].split("\n\n") for r in got} == {i: text for i in range(len(starts))}


def leaked(texts, items, share=0.75, run=13, run_share=0.75):
    """Pairs of document and passage, found by laying each passage over every
    place of each document.  Of its words, ``share`` are equal there, or ``run``
    that are ``run_share`` of those between them."""
    found = set()
    for d, text in texts.items():
        for i, item in items.items():
            for start in range(-len(item), len(text)):
                same = [n for n in range(len(item)) if 0 <= start + n < len(text) and text[start + n] == item[n]]
                runs = any(run_share * (b - a + 1) <= run for a, b in zip(same, same[run - 1 :]))
                if len(same) >= share * len(item) or runs:
                    found.add((d, i))
    return found


def test_leaks_as_found_at_every_place(spark):
    draw = random.Random(12)
    words = lambda n: ["".join(draw.choices("abcdefghij", k=6)) for _ in range(n)]
    items = {i: words(draw.choice([4, 9, 16, 30, 60])) for i in range(12)}
    texts = {}
    for d in range(150):
        part = list(draw.choice(list(items.values())))
        for n in draw.sample(range(len(part)), len(part) * draw.choice([0, 0, 10, 22, 45]) // 100):
            part[n] = "changed"
        texts[d] = words(draw.randint(0, 9)) + part[draw.choice([0, 0, 0, len(part) // 2]) :] + words(draw.randint(0, 9))
    docs = spark.createDataFrame([(d, '"' + ", ".join(text)) for d, text in texts.items()], "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(item)) for i, item in items.items()], "item_id long, text string")
    got = {(r["doc_id"], r["item_id"]): r["start"] for r in decontaminate.find_leaks(docs, benchmark).collect()}
    # a part with changed words is found where a seed falls between them
    wanted, possible = leaked(texts, items, run_share=1), leaked(texts, items)
    assert wanted <= got.keys() <= possible and len(possible - got.keys()) <= 2
    whole = [(d, i) for d, i in wanted if any(texts[d][n : n + len(items[i])] == items[i] for n in range(9))]
    assert whole and all(texts[d][got[d, i] :][: len(items[i])] == items[i] for d, i in whole)


def test_short_passages_do_not_cost_a_document(spark):
    docs = spark.createDataFrame([(1, "so yes it is"), (2, "what is the capital of this country then"), (None, "yes")], "doc_id long, text string")
    benchmark = spark.createDataFrame([(1, "Yes"), (2, "What is the capital of this country?")], "item_id long, text string")
    assert {r["item_id"] for r in decontaminate.find_leaks(docs, benchmark).collect()} == {1, 2}
    assert {r["doc_id"] for r in decontaminate.drop_leaks(docs, benchmark).collect()} == {1, None}
