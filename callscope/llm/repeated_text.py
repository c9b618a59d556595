"""Removing text that occurs more than once, to the byte.

Repeats of a minimum length are found by backward extension over suffixes.
Local anchors, chosen by content alone, lie in every string of that length, and
equal strings have the same anchor at the same place; so only suffixes that
begin at one anchor need to be sorted together, and a hash deals the anchors
out to tasks.  There the sorted suffixes are one interval.  Going through the
preceding bytes (their Burrows-Wheeler transform), breadth first, each
interval is split by its byte, until the extension and the common prefix with
the next suffix together reach the minimum length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.llm.batches import binary_rows, matrix, mix64, slices, utf8
from callscope.llm.tables import stored

#: Bytes of an anchor; a power of two.
ANCHOR = 64
#: An anchor with more occurrences than this is resolved window by window.
CROWD = 20_000

#: For each of two hashes, a number per byte and the factors that join strings.
_SEEDS = np.random.default_rng(11).integers(1, 2**63, (2, 256 + 16), dtype=np.uint64) * np.uint64(2) + np.uint64(1)


def _hashes(data: np.ndarray, length: int, which: int = 0) -> np.ndarray:
    """One of two independent hashes of each string of ``length`` bytes, by where
    it starts."""
    if len(data) < length:
        return np.zeros(0, dtype=np.uint64)
    out, covered, size = None, 0, 1
    seeds = _SEEDS[which]
    level = seeds[data.astype(np.int64)]
    while True:
        if length & size:  # put together from powers of two
            part = level[covered : covered + len(data) - length + 1]
            out = part if out is None else out * seeds[-1] + part
            covered += size
        if covered == length:
            return mix64(out)
        level = level[:-size] * seeds[256 + size.bit_length()] + level[size:]
        size *= 2


def anchors(data: np.ndarray, ends: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Where anchors begin, ascending, and their hashes.

    Each string of ``length`` bytes within a text has the anchor whose hash is
    the least of all that it holds, the first of equal ones.
    """
    hashes = _hashes(data, ANCHOR)
    width = length - ANCHOR + 1
    if len(hashes) < width:
        return np.zeros(0, dtype=np.int64), hashes[:0]
    least, size = hashes, 1
    while size < width:
        step = min(size, width - size)
        least = np.minimum(least[: len(least) - step], least[step:])
        size += step
    # The least anchor of a window is another one than that of the window
    # before only if the minimum has changed or was its first.
    fresh = np.ones(len(least), dtype=bool)
    fresh[1:] = (least[1:] != least[:-1]) | (hashes[: len(least) - 1] == least[:-1])
    inside = np.zeros(len(least), dtype=bool)
    for a, b in zip(ends[:-1], ends[1:]):
        if b - a >= length:
            inside[a : b - length + 1] = True
            fresh[a] = True
    windows = np.flatnonzero(fresh & inside)
    views = np.lib.stride_tricks.sliding_window_view(hashes, width)
    found = [windows[i : i + 50_000] + views[windows[i : i + 50_000]].argmin(axis=1) for i in range(0, len(windows), 50_000)]
    at = np.unique(np.concatenate(found)) if found else np.zeros(0, dtype=np.int64)
    return at, hashes[at]


def repeated_offsets(groups: np.ndarray, context: np.ndarray, before: np.ndarray, after: np.ndarray, length: int) -> np.ndarray:
    """For each occurrence of an anchor, whether the string of ``length`` bytes
    that begins 0, 1, 2, ... bytes before it occurs elsewhere in its group.

    A row of ``context`` holds the bytes around an anchor, which starts in column
    ``length - ANCHOR``; ``before`` and ``after`` say how many of them, on either
    side of that start, belong to the text.
    """
    if not len(groups):
        return np.zeros((0, length - ANCHOR + 1), dtype=bool)
    own = np.fromiter(map(xxhash.xxh3_64_intdigest, np.ascontiguousarray(context)), dtype=np.uint64, count=len(context))
    own = mix64(own + mix64(groups.astype(np.uint64)) + (before * (2 * length) + after).astype(np.uint64))
    # Equal surroundings repeat as a whole and need to be extended only once.
    _, one, back, times = np.unique(own, return_index=True, return_inverse=True, return_counts=True)
    found = _extend(groups[one], context[one], before[one], after[one], length)
    offsets = np.arange(length - ANCHOR + 1)
    full = (offsets <= before[one, None]) & (offsets >= length - after[one, None])
    return (found | full & (times > 1)[:, None])[back]


def _extend(groups: np.ndarray, context: np.ndarray, before: np.ndarray, after: np.ndarray, length: int) -> np.ndarray:
    """``repeated_offsets`` of occurrences whose surroundings all differ."""
    reach = length - ANCHOR
    found = np.zeros((len(groups), reach + 1), dtype=bool)
    right = context[:, reach : reach + length]
    keys = np.ascontiguousarray(right).view(f"S{length}").ravel()
    # Sorted by group and suffix; S strings ignore zero bytes at their end.
    order = np.lexsort((np.argsort(np.argsort(keys, kind="stable"), kind="stable"), groups))
    interval = groups[order].astype(np.int64)

    def common(rows: np.ndarray) -> np.ndarray:
        """Common prefix of each suffix with the one before it."""
        differ = right[rows[1:]] != right[rows[:-1]]
        same = np.where(differ.any(axis=1), differ.argmax(axis=1), length)
        return np.concatenate([[0], np.minimum(same, np.minimum(after[rows[1:]], after[rows[:-1]]))])

    prefix = common(order) if len(order) else np.zeros(0, dtype=int)
    left = np.ascontiguousarray(context[:, :reach].T)
    for offset in range(reach + 1):
        begins = np.concatenate([[True], interval[1:] != interval[:-1]]) if len(interval) else np.zeros(0, dtype=bool)
        alone = begins & np.append(begins[1:], True)[: len(begins)]
        if alone.any():
            order, interval, prefix, begins = order[~alone], interval[~alone], prefix[~alone], begins[~alone]
        if not len(order):
            break
        meets = ~begins & (prefix >= length - offset)
        found[order[meets | np.append(meets[1:], False)], offset] = True
        if offset == reach:
            break
        byte = np.where(before[order] > offset, left[reach - 1 - offset][order].astype(np.int64), -1)
        if (byte < 0).any():  # the text begins here
            kept = byte >= 0
            # a neighbour over a gap has the least prefix on the way to it
            order, interval, byte = order[kept], interval[kept], byte[kept]
            prefix = common(order)
            if not len(order):
                break
        splits = np.zeros(len(order), dtype=bool)
        splits[1:] = (interval[1:] == interval[:-1]) & (byte[1:] != byte[:-1])
        if splits.any():
            number = np.cumsum(np.concatenate([[True], interval[1:] != interval[:-1]])) - 1
            torn = np.zeros(number[-1] + 1, dtype=bool)
            torn[number[splits]] = True
            rows = np.flatnonzero(torn[number])
            moved = rows[np.lexsort((byte[rows], number[rows]))]
            order[rows] = order[moved]
            label = number * 256
            label[rows] += byte[moved]
            interval = label
            prefix[rows] = common(order[rows])
    return found


def _runs(found: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Row, first and last column of each run of true cells."""
    edges = np.diff(np.pad(found.astype(np.int8), ((0, 0), (1, 1))), axis=1)
    row, first = np.nonzero(edges == 1)
    _, last = np.nonzero(edges == -1)
    return row, first, last - 1


def union_spans(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    """The spans as maximal runs, in order."""
    out: list[tuple[int, int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1] = (out[-1][0], max(b, out[-1][1]))
        else:
            out.append((a, b))
    return out


def remove_repeats(docs: DataFrame, *, length: int = 200, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_bytes``, ``spans`` (start and end of
    each removed run, in bytes) and ``kept`` (the remaining bytes).

    A byte goes when a string of ``length`` bytes that covers it also starts
    anywhere else, in this document or another; all strings are judged on the
    texts as given.  Texts are UTF-8; null is an empty one.  Ids are unique
    integers; a row with a null id is returned whole and compared with nothing.
    """
    if length < 2 * ANCHOR:
        raise ValueError(f"length must be {2 * ANCHOR} at least")
    reach = length - ANCHOR
    every = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body"))
    texts = every.where("id is not null")

    def find_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pa.compute.fill_null(pa.compute.binary_length(batch["body"]), 0).to_pylist()
            for a, b in slices(sizes):
                data, ends = utf8(batch["body"].slice(a, b - a))
                at, hashes = anchors(data, ends, length)
                doc = np.searchsorted(ends, at, side="right") - 1
                ids = batch["id"].slice(a, b - a).take(pa.array(doc))
                yield pa.RecordBatch.from_arrays([ids, pa.array((at - ends[doc]).astype(np.int32)), pa.array(hashes.view(np.int64))], ["id", "at", "anchor"])

    found = stored(texts.mapInArrow(find_anchors, "id long, at int, anchor long"), "anchors")
    counts = found.groupBy("anchor").count().where("count > 1")
    repeated = stored(counts, "repeated")
    total = repeated.agg(F.sum("count")).first()[0] or 0
    tasks = max(1, total // CROWD)
    # All joins with the texts share one shuffle; no other side is bounded.
    whole = texts.hint("merge")

    def around(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """The bytes around each repeated anchor."""
        for batch in batches:
            for i, text in enumerate(batch["body"]):
                held = batch["anchors"][i].values
                data = np.frombuffer(text.as_buffer(), dtype=np.uint8)
                padded = np.concatenate([np.zeros(reach, np.uint8), data, np.zeros(length, np.uint8)])
                views = np.lib.stride_tricks.sliding_window_view(padded, reach + length)
                at = held.field("at").to_numpy()
                for a in range(0, len(at), 20_000):
                    part = at[a : a + 20_000]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(np.full(len(part), batch["id"][i].as_py())),
                            pa.array(part),
                            held.field("anchor").slice(a, len(part)),
                            pa.array(np.minimum(len(data) - part, length).astype(np.int32)),
                            binary_rows(views[part]),
                        ],
                        ["id", "at", "anchor", "after", "context"],
                    )

    def contexts(of: DataFrame) -> DataFrame:
        marked = found.join(of.select("anchor"), "anchor")
        by_doc = marked.groupBy("id").agg(F.collect_list(F.struct("at", "anchor")).alias("anchors"))
        return whole.join(by_doc, "id").mapInArrow(around, "id long, at int, anchor long, after int, context binary")

    def extend(table: pa.Table) -> pa.Table:
        at, after = table["at"].to_numpy(), table["after"].to_numpy()
        offsets = repeated_offsets(table["anchor"].to_numpy(), matrix(table["context"], reach + length), np.minimum(at, reach), after, length)
        row, first, last = _runs(offsets)
        return pa.table({"id": table["id"].to_numpy()[row], "start": at[row] - last, "end": at[row] - first + length}).cast(pa.schema([("id", pa.int64()), ("start", pa.int32()), ("end", pa.int32())]))

    spread = contexts(repeated.where(F.col("count") <= CROWD)).groupBy(F.pmod("anchor", F.lit(tasks)).alias("task"))
    extended = spread.applyInArrow(extend, "id long, start int, end int")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Each string of full length that holds the anchor, as two hashes."""
        for batch in batches:
            rows = matrix(batch["context"], reach + length)
            for i in range(len(rows)):
                at, after = batch["at"][i].as_py(), batch["after"][i].as_py()
                starts = np.arange(max(0, reach - at), min(reach, reach + after - length) + 1)
                two = [_hashes(rows[i], length, which)[starts].view(np.int64) for which in (0, 1)]
                ids = pa.array(np.full(len(starts), batch["id"][i].as_py()))
                yield pa.RecordBatch.from_arrays([ids, pa.array((starts - reach + at).astype(np.int32)), *map(pa.array, two)], ["id", "start", "one", "two"])

    # An anchor that very many texts share would fill a task; its strings are
    # counted instead, which adds up before anything is shuffled.
    strings = contexts(repeated.where(F.col("count") > CROWD)).mapInArrow(windows, "id long, start int, one long, two long").distinct()
    often = strings.groupBy("one", "two").count().where("count > 1").select("one", "two")
    counted = strings.join(often, ["one", "two"]).select("id", "start", (F.col("start") + length).alias("end"))

    removed = extended.unionByName(counted).groupBy("id").agg(F.collect_list(F.struct("start", "end")).alias("found"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        spans_type = pa.list_(pa.struct([("start", pa.int32()), ("end", pa.int32())]))
        for batch in batches:
            sizes, spans, kept = [], [], []
            for text, found in zip(batch["body"], batch["found"]):
                data = text.as_buffer().to_pybytes() if text.is_valid else b""
                runs = union_spans([(s["start"], s["end"]) for s in found.as_py() or []])
                edges = [0, *(x for run in runs for x in run), len(data)]
                sizes.append(len(data))
                spans.append([{"start": a, "end": b} for a, b in runs])
                kept.append(b"".join(data[a:b] for a, b in zip(edges[::2], edges[1::2])))
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(sizes, pa.int64()), pa.array(spans, spans_type), pa.array(kept, pa.binary())], ["id", "n_bytes", "spans", "kept"])

    schema = "id long, n_bytes long, spans array<struct<start:int,end:int>>, kept binary"
    unnamed = every.where("id is null").withColumn("found", F.lit(None).cast("array<struct<start:int,end:int>>"))
    return whole.join(removed, "id", "left").unionByName(unnamed).mapInArrow(cut, schema).withColumnRenamed("id", id_col)

