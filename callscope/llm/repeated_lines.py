"""Removing runs of lines that documents repeat, by content-defined chunks.

A rolling hash over the hashes of neighbouring lines chooses where a chunk ends.
It sees no other lines, so a copied passage is cut at the same places wherever it
stands.  Chunks share the line at which they meet.  Beside them, every two lines
with text are posted as the shortest chunk there is; that finds runs of a few
lines, and the ends of longer ones.  Chunks whose hash occurs more than once are
compared byte by byte before anything is removed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from callscope.llm.batches import slices
from callscope.llm.tables import stored

#: One in so many places between lines ends a chunk.
CHUNK = 4
#: Copies of a chunk that are compared in one task.
COPIES = 20_000

_ROLL = 0x9E3779B97F4A7C15
_WORD = 2**64 - 1


def _hash(text: str) -> int:
    return xxh3_64_intdigest(text.encode())


def line_chunks(lines: list[str]) -> tuple[list[tuple[int, int]], list[tuple[int, int]]]:
    """Ranges ``[start, stop)`` of lines: chunks, and all that hold two lines
    with text.

    Empty lines between these two belong to them.  Those after them, and those
    that begin the text, make a second, longer range, as a copy may lack them.
    """
    filled = [i for i, line in enumerate(lines) if line and not line.isspace()]
    hashes = [_hash(lines[i]) for i in filled]
    rolling = [(a * _ROLL + b) * _ROLL & _WORD for a, b in zip(hashes, hashes[1:])]
    ends = [0, *(i for i in range(1, len(rolling)) if (rolling[i] >> 32) % CHUNK == 0), len(filled) - 1]
    chunks = [(filled[a], filled[b] + 1) for a, b in zip(ends, ends[1:]) if b > a + 1]
    pairs = []
    for a, b, after in zip(filled, filled[1:], [*filled[2:], len(lines)]):
        pairs.append((a, b + 1))
        if after > b + 1:
            pairs.append((a, after))
        if a == filled[0] > 0:
            pairs.append((0, b + 1))
    return chunks, pairs


def _by_text(rows: Callable[[dict], Iterator[tuple]], names: list[str], schema: pa.Schema):
    """A task that makes rows from each text, some million characters at once."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            given = {name: batch[name].to_pylist() for name in names}
            for first, last in slices([len(text or "") for text in given["body"]]):
                made = [row for i in range(first, last) for row in rows({name: given[name][i] for name in names})]
                yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*made) if made else [[]] * len(schema), schema)], schema=schema)

    return task


def remove_repeated_lines(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``n_lines``, ``n_removed`` (lines) and
    ``kept_text``.

    Two or more successive lines with text that also occur at an earlier place,
    by id and then by line, are removed; a single repeated line stays, and so
    does every line where it occurs first.  Lines end at a line feed.  A null
    text has no lines and stays null; an empty one has one line.  Ids are
    integers.  A repeated row is the same document and repeats its result; texts
    that differ are documents of their own, also with one id.  A row with a null
    id is returned whole.

    Two chunks with one hash count as equal only if their bytes are.
    """
    every = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("body")).withColumn("version", F.xxhash64("body"))
    texts = every.where("id is not null")
    place = [pa.field("id", pa.int64()), pa.field("version", pa.int64()), pa.field("start", pa.int32()), pa.field("stop", pa.int32())]
    columns = "id long, version long, start int, stop int"

    def post(row: dict) -> Iterator[tuple]:
        lines = (row["body"] or "").split("\n")
        for long, ranges in zip((True, False), line_chunks(lines)):
            for a, b in ranges:
                yield row["id"], row["version"], a, b, _hash("\n".join(lines[a:b])) - 2**63, long

    posted = texts.mapInArrow(_by_text(post, ["id", "version", "body"], pa.schema([*place, ("hash", pa.int64()), ("long", pa.bool_())])), f"{columns}, hash long, long boolean")
    found = stored(posted, "chunks")
    first = F.min(F.struct("id", "version", "start"))
    repeated = stored(found.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), first.alias("first")).where("n > 1"), "repeated")

    own = F.struct("id", "version", "start")
    chunk = F.struct("start", "stop", "hash", F.ceil(F.col("n") / COPIES).cast("int").alias("parts"), (F.col("long") & (own != F.col("first"))).alias("whole"))
    marked = found.join(repeated, "hash").groupBy("id", "version").agg(F.collect_set(chunk).alias("chunks"))

    def read(row: dict) -> Iterator[tuple]:
        """The bytes of the chunks to compare."""
        lines, done = (row["body"] or "").split("\n"), -1
        for c in sorted(row["chunks"], key=lambda c: (c["start"], not c["whole"], -c["stop"])):
            # What lies within a longer repeated chunk goes with it.
            if c["stop"] > done:
                yield row["id"], row["version"], c["start"], c["stop"], c["hash"], c["parts"], "\n".join(lines[c["start"] : c["stop"]])
            if c["whole"]:
                done = max(done, c["stop"])

    # The texts are shuffled once for all three joins; no other side is bounded.
    whole = texts.hint("merge")
    schema = pa.schema([*place, ("hash", pa.int64()), ("parts", pa.int32()), ("bytes", pa.string())])
    bodies = whole.join(marked, ["id", "version"]).mapInArrow(_by_text(read, ["id", "version", "body", "chunks"], schema), f"{columns}, hash long, parts int, bytes string")
    # Copies of one chunk are dealt out to several tasks, and so is where it is first.
    firsts = bodies.groupBy("hash", "bytes", "parts").agg(first.alias("first")).withColumn("part", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
    copies = bodies.withColumn("part", F.pmod(F.xxhash64("id", "start"), "parts").cast("int"))
    again = copies.hint("merge").join(firsts.drop("parts"), ["hash", "bytes", "part"]).where(own != F.col("first"))
    removed = again.groupBy("id", "version").agg(F.collect_set(F.struct("start", "stop")).alias("removed"))

    def cut(row: dict) -> Iterator[tuple]:
        lines = row["body"].split("\n") if row["body"] is not None else []
        gone = {i for s in row["removed"] or [] for i in range(s["start"], s["stop"])}
        kept = None if row["body"] is None else "\n".join(x for i, x in enumerate(lines) if i not in gone)
        yield row["id"], len(lines), len(gone), kept

    unnamed = every.where("id is null").withColumn("removed", F.lit(None).cast("array<struct<start:int,stop:int>>"))
    result = pa.schema([("id", pa.int64()), ("n_lines", pa.int64()), ("n_removed", pa.int64()), ("kept_text", pa.string())])
    joined = whole.join(removed, ["id", "version"], "left").unionByName(unnamed)
    return joined.mapInArrow(_by_text(cut, ["id", "body", "removed"], result), "id long, n_lines long, n_removed long, kept_text string").withColumnRenamed("id", id_col)
