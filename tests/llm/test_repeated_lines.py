"""Repeated runs of lines against a comparison of all runs."""

from __future__ import annotations

import os
import random
import sys

sys.path.insert(0, os.path.dirname(__file__))
import brute_force

from callscope.llm import repeated_lines

SCHEMA = "doc_id long, text string, version string, hash string"


def kept(spark, texts):
    rows = spark.createDataFrame([(i, t, "x", "y") for i, t in texts.items()], SCHEMA).repartition(3)
    found = repeated_lines.remove_repeated_lines(rows).collect()
    assert len(found) == len(texts)
    return {r["doc_id"]: r["kept_text"] for r in found}


def drawn(seed):
    """Documents made of common passages, single lines and empty ones."""
    draw = random.Random(seed)
    line = lambda: "".join(draw.choices("abcdef ", k=6))
    passages = [[line() for _ in range(draw.randint(1, 12))] for _ in range(12)]
    parts = [*passages, [""], ["", " "], ["a"]]
    texts = {i: "\n".join(x for _ in range(draw.randint(1, 7)) for x in draw.choice([*parts, [line()]])) for i in range(120)}
    return texts | {200: None, 201: "", 202: "\n\n", 203: "\r"}


def test_equal_to_comparing_all_runs(spark, monkeypatch):
    texts = drawn(1)
    wanted = brute_force.without_repeated_lines(texts)
    assert wanted != texts
    assert kept(spark, texts) == wanted
    monkeypatch.setattr(repeated_lines, "COPIES", 3)  # copies meet in several tasks
    assert kept(spark, texts) == wanted


def test_equal_hashes_of_different_lines_remove_nothing(spark, monkeypatch):
    texts = {i: "\n".join(f"{i} {n}" for n in range(12)) for i in range(20)}
    monkeypatch.setattr(repeated_lines, "_hash", lambda text: len(text) % 3)
    assert kept(spark, texts) == texts


def test_copied_passages_are_cut_alike():
    passage = [f"line {n * n}" for n in range(200)]
    inside = [repeated_lines.line_chunks(["other"] * shift + passage + ["end"])[0] for shift in (1, 6)]
    moved = [{(a - shift, b - shift) for a, b in chunks} for shift, chunks in zip((1, 6), inside)]
    assert len(moved[0] & moved[1]) > 20 and len(moved[0] ^ moved[1]) <= 4


def test_repeated_rows_null_ids_and_long_texts(spark):
    long = "\n".join(f"line {n}" for n in range(60_000))
    rows = [(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "a\nb\nd"), (2, "x\na\nb"), (None, "a\nb"), (None, None), (3, long), (4, long + "\nend"), (5, "w" * 3_000_000)]
    found = repeated_lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    got = sorted(((r["doc_id"], r["kept_text"]) for r in found), key=str)
    assert got == sorted([(1, "a\nb\nc"), (1, "a\nb\nc"), (2, "d"), (2, "x"), (None, "a\nb"), (None, None), (3, long), (4, "end"), (5, "w" * 3_000_000)], key=str)
    assert repeated_lines.remove_repeated_lines(spark.createDataFrame([], "doc_id long, text string")).isEmpty()
