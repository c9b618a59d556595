"""Mixing overlapping sources to target weights.

Documents are added up by the set of sources that they belong to.  A min-cost
flow then routes their words to the quotas of the sources; every further copy
of a text costs more than the one before, so repetition is spread as evenly as
the quotas allow.  Seeded choices of whole documents realise the flow.
"""

from __future__ import annotations

import json
import math
from collections import defaultdict, deque
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.tables import stored, unused

#: Documents among which the last words of a quota are sought.
LAST_GROUP = 64
#: Most hash ranges that one pass counts for a set of sources.
RANGES = 4096


def word_count(text: Column) -> Column:
    """Words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def cycle_weights(sources: list[str | None], weights: tuple[float, ...] = (5, 2, 1)) -> dict[str | None, float]:
    """Weights dealt out in turn to the sources by code point, null last."""
    ordered = sorted(sources, key=lambda s: (s is None, s or ""))
    return {s: weights[i % len(weights)] for i, s in enumerate(ordered)}


def capped_targets(sizes: dict, weights: dict, most: int) -> dict:
    """The total of ``sizes`` shared by weight.  No target passes ``most`` times
    its size; what would is shared again among the others."""
    targets, open_, rest = {}, set(sizes), float(sum(sizes.values()))
    while open_:
        total = sum(weights[s] for s in open_)
        share = {s: rest * weights[s] / total if total else 0.0 for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        if not full:
            return targets | share
        targets |= {s: float(most * sizes[s]) for s in full}
        rest -= sum(targets[s] for s in full)
        open_ -= full
    return targets


def min_cost_flow(edges: list[tuple], source, sink) -> dict:
    """Flow by edge ``(from, to, cost)`` of a largest flow with the least cost,
    from edges ``(from, to, capacity, cost)``."""
    ends, room, price = [], [], []
    leaving = defaultdict(list)
    for a, b, capacity, cost in edges:
        for end, amount, each in ((b, capacity, cost), (a, 0, -cost)):
            leaving[a if end == b else b].append(len(ends))
            ends.append(end)
            room.append(amount)
            price.append(each)
    while True:
        reached, came, queue = {source: 0}, {}, deque([source])
        while queue:
            node = queue.popleft()
            for e in leaving[node]:
                cost = reached[node] + price[e]
                if room[e] > 0 and cost < reached.get(ends[e], math.inf):
                    reached[ends[e]], came[ends[e]] = cost, e
                    queue.append(ends[e])
        if sink not in reached:
            break
        path, node = [], sink
        while node != source:
            path.append(came[node])
            node = ends[came[node] ^ 1]
        amount = min(room[e] for e in path)
        for e in path:
            room[e] -= amount
            room[e ^ 1] += amount
    return {(a, b, cost): room[2 * i + 1] for i, (a, b, _, cost) in enumerate(edges)}


def fill(documents: list[tuple[float, int]], words: int) -> list[float]:
    """The draws of documents ``(draw, words)`` that together come nearest to
    ``words`` from below, early ones first."""
    sums = [1]  # bit n: some of the documents so far have n words together
    for _, size in documents:
        sums.append((sums[-1] | sums[-1] << size) & ((2 << words) - 1))
    rest, chosen = sums[-1].bit_length() - 1, []
    for (draw, size), before in zip(reversed(documents), reversed(sums[:-1])):
        if not before >> rest & 1:
            chosen.append(draw)
            rest -= size
    return chosen


@dataclass(frozen=True)
class Mix:
    """``docs`` with ``copies``, and each source's size and target in words."""

    docs: DataFrame
    sizes: dict
    targets: dict


def mix_sources(
    docs: DataFrame,
    sources: Column,
    *,
    weigh: Callable[[list], dict] = cycle_weights,
    most: int = 3,
    seed: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> Mix:
    """Decide how many copies of each document a mix takes: a new column
    ``copies``, from 0 to ``most``, in place of any of that name.

    ``sources`` is an array of the sources that a document belongs to; null is a
    source too.  The mix is as large as the corpus; each source gets the share
    that ``weigh`` gives it, up to ``most`` times its own size.  Whole documents
    are taken, so a source misses its quota by less than a small document.  One
    row per set of sources reaches Spark's driver, with counts of some hash
    ranges; ids, texts and seed decide the choice.  Rows that agree in id and
    text are taken together.  Empty texts get the copies of their group but count
    for nothing; an empty table stays empty.
    """
    columns = [c for c in docs.columns if c.lower() != "copies"]
    group_col, draw_col, plan_col = (unused(docs, name) for name in ("group", "draw", "plan"))
    keyed = docs.select(
        *columns,
        F.to_json(F.array_sort(F.array_distinct(sources))).alias(group_col),
        (F.shiftrightunsigned(F.xxhash64(F.lit(seed), F.lit("mix"), F.col(id_col), F.col(text_col)), 11) / F.lit(float(2**53))).alias(draw_col),
    )
    sized = stored(keyed.select(F.col(group_col).alias("_group"), F.col(draw_col).alias("_draw"), word_count(F.col(text_col)).alias("words")).where("words > 0"), "sizes")
    groups = {r[0]: (r[1], r[2]) for r in sized.groupBy("_group").agg(F.sum("words"), F.count(F.lit(1))).collect()}

    members = {g: json.loads(g) for g in groups}
    sizes: dict = defaultdict(int)
    for group, (words, _) in groups.items():
        for source in members[group]:
            sizes[source] += words
    seen = {s for r in keyed.select(group_col).distinct().collect() for s in json.loads(r[0])}
    sizes |= {s: 0 for s in seen - set(sizes)}
    targets = capped_targets(dict(sizes), weigh(list(sizes)), most)
    scale = sum(w for w, _ in groups.values()) / max(1, sum(sizes.values()))  # texts of several sources count once
    edges = [("start", ("group", g), groups[g][0], copy * copy) for g in groups for copy in range(1, most + 1)]
    edges += [(("group", g), ("source", s), most * groups[g][0], 0) for g in groups for s in members[g]]
    edges += [(("source", s), "end", round(targets[s] * scale), 0) for s in targets]
    flow = min_cost_flow(edges, "start", "end")
    taken = {g: sum(flow["start", ("group", g), copy * copy] for copy in range(1, most + 1)) for g in groups}

    # All documents of a group get the whole copies; those with the smallest
    # draws get one more, up to the words that are left.
    plan = {g: {"base": taken[g] // groups[g][0], "below": 0.0, "also": []} for g in groups}
    left = {g: taken[g] % groups[g][0] for g in groups}
    spans = {g: (0.0, 1.0, groups[g][1]) for g in groups}
    spark = docs.sparkSession
    for _ in range(2):
        parts = {g: min(RANGES, -(-n // LAST_GROUP)) for g, (_, _, n) in spans.items()}
        rows = [(g, a, b, parts[g]) for g, (a, b, _) in spans.items()]
        ranges = spark.createDataFrame(rows, "_group string, a double, b double, parts int")
        within = sized.join(F.broadcast(ranges), "_group").where("_draw >= a and _draw < b")
        part = F.least(F.floor((F.col("_draw") - F.col("a")) / (F.col("b") - F.col("a")) * F.col("parts")), F.col("parts") - 1)
        counted = defaultdict(dict)
        for group, p, words, n in within.groupBy("_group", part.alias("p")).agg(F.sum("words"), F.count(F.lit(1))).collect():
            counted[group][p] = words, n
        for g, (a, b, _) in list(spans.items()):
            for p in range(parts[g]):
                words, n = counted[g].get(p, (0, 0))
                if words > left[g] or p == parts[g] - 1:
                    spans[g] = a + (b - a) * p / parts[g], a + (b - a) * (p + 1) / parts[g], n
                    break
                left[g] -= words
    last = spark.createDataFrame([(g, a, b) for g, (a, b, _) in spans.items()], "_group string, a double, b double")
    rest = defaultdict(list)
    for group, draw, words in sized.join(F.broadcast(last), "_group").where("_draw >= a and _draw < b").select("_group", "_draw", "words").collect():
        rest[group].append((draw, words))
    for g, (a, _, _) in spans.items():
        plan[g]["below"] = a
        plan[g]["also"] = fill(sorted(rest[g]), left[g])
    rows = [(g, (p["base"], p["below"], p["also"])) for g, p in plan.items()]
    # one row per set of sources
    planned = spark.createDataFrame(rows, f"{group_col} string, {plan_col} struct<base:int,below:double,also:array<double>>")
    held, draw = F.col(plan_col), F.col(draw_col)
    copies = F.coalesce(held["base"] + F.when((draw < held["below"]) | F.array_contains(held["also"], draw), 1).otherwise(0), F.lit(0))
    mixed = keyed.join(F.broadcast(planned), group_col, "left").select(*columns, F.least(copies, F.lit(most)).alias("copies"))
    return Mix(mixed, dict(sizes), targets)


def repeat_rows(docs: DataFrame, copies: str = "copies") -> DataFrame:
    """Each row as often as its column ``copies`` says, without that column."""
    return docs.where(F.col(copies) > 0).withColumn(copies, F.explode(F.sequence(F.lit(1), F.col(copies)))).drop(copies)
