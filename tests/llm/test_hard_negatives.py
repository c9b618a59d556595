"""Hard negatives against a plain version that scores every pair."""

from __future__ import annotations

import math

import numpy as np
from pyspark.sql import functions as F

from callscope.llm.hard_negatives import SortedLists, hard_negatives

SCHEMA = "vec_id long, embedding array<double>, label int, score string"


def all_pairs(rows, *, positives=5, k=10, low=30, high=90):
    """The same rows by comparing everything with each anchor."""
    usable = {i: ([math.floor(256 * x) for x in v], label) for i, v, label in rows if v is not None and label is not None and all(x is not None and math.isfinite(x) for x in v)}
    found = []
    for anchor, (own, label) in usable.items():
        if anchor % 100:
            continue
        scores = sorted((-sum(a * b for a, b in zip(own, v)), i, other == label) for i, (v, other) in usable.items() if i != anchor and len(v) == len(own))
        for p, positive in [(-s, i) for s, i, same in scores if same][:positives]:
            inside = [(-s, i) for s, i, same in scores if not same and low * p <= -100 * s <= high * p]
            found += [(anchor, positive, rank, i, p, s) for rank, (s, i) in enumerate(inside[:k], 1)]
    return sorted(found)


def mined(spark, rows, **options):
    frame = spark.createDataFrame([(*row, "x") for row in rows], SCHEMA)
    return sorted(tuple(r) for r in hard_negatives(frame, F.col("vec_id") % 100 == 0, **options).collect())


def test_equal_to_scoring_all_pairs(spark):
    draw = np.random.default_rng(2)
    centres = draw.normal(size=(3, 8)) / 3
    rows = [(i, (centres[i % 3] + draw.normal(size=8) / 5).tolist(), int(draw.integers(0, 3))) for i in range(900)]
    assert mined(spark, rows, block_rows=200, block_anchors=4) == all_pairs(rows)


def test_crowds_ties_and_small_groups(spark):
    """Equal vectors, a label with fewer rows than positives, and labels of one row."""
    same = [0.5, 0.25, 0.0]
    rows = [(i, same, i % 2) for i in range(0, 60, 2)] + [(i, [0.3, 0.1, 0.1], 5) for i in range(1, 60, 2)]
    rows += [(100, same, 7), (101, [0.4, 0.4, 0.4], 7), (200, [0.1, 0.1, 0.1], 8), (300, [0.0, 0.0, 0.0], 0), (400, [-0.5, -0.25, 0.0], 0)]
    for blocks in (7, 1000):
        assert mined(spark, rows, block_rows=blocks) == all_pairs(rows)


def test_odd_vectors_take_no_part(spark):
    odd = [(500, None, 1), (501, [1.0, None], 1), (502, [float("nan"), 1.0], 2), (503, [float("inf"), 1.0], 1), (504, [1.0, 0.5], None), (505, [0.5], 1), (506, [], 1)]
    rows = [(i, [0.5 + i / 1000, 0.5 - i / 900], i % 3) for i in range(120)] + odd
    assert mined(spark, rows) == all_pairs(rows)
    assert mined(spark, rows + rows) == all_pairs(rows)
    assert mined(spark, []) == mined(spark, odd) == []


def test_an_anchor_stops_before_the_lists_end():
    draw = np.random.default_rng(1)
    vectors = np.floor(draw.exponential(size=(5_000, 3)) * 100)
    lists = SortedLists(np.arange(5_000), np.zeros(5_000, dtype=int), vectors)
    anchor = np.array([3.0, 1.0, 2.0])
    rows, scores = lists.best(anchor, np.ones(5_000, dtype=bool), np.array([(0, 2**53)]), 4)
    assert len(rows) < 2_500
    assert sorted(scores)[-4:] == sorted(vectors @ anchor)[-4:]
