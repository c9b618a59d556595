"""The trie of all beginnings that conversations share.

Turns become ids, and every conversation is cut into blocks of columns, one id
in each.  A ROLLUP over these columns aggregates the prefixes of all lengths
together.  A longer conversation goes on in further blocks, whose group is the
node at which the block before ends, so one ROLLUP covers every depth.

What a node's subtree holds adds up over the conversations in it, because each
node belongs to the first of its conversations: the trie is never walked.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.mixing import word_count
from callscope.llm.tables import stored

#: Turns of a block, each in a column of its own.
BLOCK = 8
COLUMNS = [f"c{i + 1}" for i in range(BLOCK)]
#: A node: its depth and a hash of 128 bits of the turns that lead to it.
NODE = ["depth", "key_a", "key_b"]
#: Ids that are put together before they are shuffled for a digest.
LISTED = 10_000


@dataclass
class PrefixTrie:
    """``nodes`` has one row per node, ``ends`` the node at which each
    conversation ends.  Both name a node by the columns ``NODE``."""

    nodes: DataFrame
    ends: DataFrame


def _steps(at: Column, a: Column, b: Column) -> tuple[Column, Column]:
    """What a turn at this place adds to the two halves of a node's hash."""
    return F.xxhash64(at.cast("int"), a, b), F.xxhash64(b, a, at.cast("int"))


def _turn_blocks(turns: DataFrame) -> DataFrame:
    """A row for every ``BLOCK`` turns of a conversation: its ``id``, the number
    of the ``block``, its ``base`` (the node before it and the words up to
    there), the turns ``c1``, ``c2``, ..., and the ``turns`` and ``words`` of the
    whole conversation."""
    ordered = Window.partitionBy("id").orderBy(F.asc_nulls_first("turn"), "role", "a", "b")
    placed = turns.withColumn("at", F.row_number().over(ordered) - 1)
    step_a, step_b = _steps(F.col("at"), F.col("a"), F.col("b"))
    placed = placed.select("id", "at", F.struct("a", "b", "words").alias("c"), step_a.alias("step_a"), step_b.alias("step_b"))
    so_far = Window.partitionBy("id").orderBy("at").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = Window.partitionBy("id")
    # the hash of a node is that of its parent with one more step
    before = F.struct(
        F.bit_xor("step_a").over(so_far).bitwiseXOR(F.col("step_a")).alias("key_a"),
        F.bit_xor("step_b").over(so_far).bitwiseXOR(F.col("step_b")).alias("key_b"),
        (F.sum("c.words").over(so_far) - F.col("c.words")).alias("words"),
    )
    summed = placed.select("id", "at", "c", before.alias("before"), F.count(F.lit(1)).over(whole).alias("turns"), F.sum("c.words").over(whole).alias("words"))
    columns = [F.max(F.when(F.col("at") % BLOCK == i, F.col("c"))).alias(name) for i, name in enumerate(COLUMNS)]
    base = F.max(F.when(F.col("at") % BLOCK == 0, F.col("before"))).alias("base")
    return summed.groupBy("id", F.floor(F.col("at") / BLOCK).alias("block")).agg(base, *columns, F.max("turns").alias("turns"), F.max("words").alias("words"))


def _node(path: Column, count: Column) -> list[Column]:
    """The node after ``count`` turns of the block's ``path``, as the two halves
    of its hash."""

    def key(half: int) -> Column:
        steps = F.transform(F.slice(path, 1, count), lambda c, i: _steps(F.col("block") * BLOCK + i, c["a"], c["b"])[half])
        return F.aggregate(steps, F.col("base")[NODE[1 + half]], lambda x, y: x.bitwiseXOR(y))

    return [key(0), key(1)]


def _path() -> Column:
    """The block's turns as an array."""
    return F.filter(F.array(*COLUMNS), lambda c: c.isNotNull())


def _prefixes(blocks: DataFrame, aggregates: str) -> DataFrame:
    """One row per node: ``NODE``, the hash of its parent (``up_a``, ``up_b``),
    the ``words`` of its last turn, those ``before`` it, and ``aggregates`` over
    its conversations."""
    listed = ", ".join(COLUMNS)
    grouped = blocks.sparkSession.sql(
        f"SELECT block, base, {listed}, {BLOCK} - bit_count(grouping_id()) AS held, {aggregates} FROM {{blocks}} GROUP BY block, base, ROLLUP ({listed})",
        blocks=blocks,
    )
    # A group whose last turn is null holds conversations that ended before it.
    # Without turns, a later block's group is the last node of the block before.
    nodes = grouped.withColumn("path", _path()).where((F.size("path") == F.col("held")) & ((F.col("held") > 0) | (F.col("block") == 0)))
    own = F.coalesce(F.get("path", F.col("held") - 1)["words"], F.lit(0))
    upto = F.aggregate("path", F.col("base.words"), lambda n, c: n + c["words"])
    keys = [*_node(F.col("path"), F.col("held")), *_node(F.col("path"), F.greatest(F.col("held") - 1, F.lit(0)))]
    named = [key.alias(name) for key, name in zip(keys, ("key_a", "key_b", "up_a", "up_b"))]
    kept = [c for c in grouped.columns if c not in ("block", "base", "held", *COLUMNS)]
    return nodes.select((F.col("block") * BLOCK + F.col("held")).alias("depth"), *named, own.alias("words"), (upto - own).alias("before"), *kept)


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    *,
    id_col: str = "conv_id",
    order_col: str = "turn",
    role_col: str = "role",
    text_col: str = "text",
) -> PrefixTrie:
    """The trie of the turns (role and text) of all conversations.

    A node stands for the conversations that begin with the same turns; the root
    holds all.  ``nodes`` has, beside ``NODE``: ``conv_id`` (the smallest in it),
    ``parent_conv_id`` (the same of its parent, null for the root), ``n_convs``,
    ``n_children``, ``n_leaves`` (nodes without children in its subtree, itself
    included) and ``saved_tokens``, the words that need not be processed again
    when each turn of the subtree is processed once.  ``ends`` has a row
    ``conv_id`` per conversation.

    Turns are ordered by ``order_col``, null first; those that tie stand in an
    order of their own that reruns repeat.  A null role or text is an empty one.
    Ids are integers; rows with a null id belong to no conversation.
    ``conversations`` may name further ids, which have no turns and end at the
    root.  Repeated rows are turns like any other.  Without conversations there
    are no nodes.  Turns are told apart by hashes of 128 bits.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).cast("long").alias("id"), F.col(order_col).alias("turn"), role.alias("role"), F.xxhash64(role, text).alias("a"), F.xxhash64(text, role).alias("b"), word_count(text).alias("words"))
    blocks = stored(_turn_blocks(rows.where("id is not null")), "turn_blocks")
    if conversations is not None:
        ids = conversations.select(F.col(id_col).cast("long").alias("id")).where("id is not null").distinct()
        silent = ids.join(blocks.where("block = 0").select("id"), "id", "left_anti")
        zero = F.lit(0).cast("long")
        root = {"block": zero, "base": F.struct(zero.alias("key_a"), zero.alias("key_b"), zero.alias("words")), "turns": zero, "words": zero}
        blocks = blocks.unionByName(stored(silent.withColumns(root), "silent"), allowMissingColumns=True)

    nodes = stored(_prefixes(blocks, "count(*) AS n_convs, min(id) AS owner"), "nodes")
    below = nodes.where("depth > 0").groupBy((F.col("depth") - 1).alias("depth"), F.col("up_a").alias("key_a"), F.col("up_b").alias("key_b"))
    children = stored(below.agg(F.count(F.lit(1)).alias("n_children")), "children")
    # Each node belongs to its smallest conversation, so a conversation owns the
    # end of its path, and lies with all it owns in the subtrees above.
    leaf = F.count_if(F.col("n_children").isNull())
    owned = nodes.join(children, NODE, "left").groupBy(F.col("owner").alias("id")).agg(F.sum("words").alias("own_words"), leaf.alias("own_leaves"))
    held = blocks.join(stored(owned, "owned"), "id", "left").fillna(0, ["own_words", "own_leaves"])

    sums = "min(struct(id, words, own_words)) AS first, count(*) AS n_convs, sum(own_leaves) AS n_leaves, sum(words) AS all_words, sum(own_words) AS all_own"
    totals = stored(_prefixes(held, sums), "totals")
    repeated = F.col("all_words") - F.col("n_convs") * F.col("before")
    once = F.col("all_own") - F.col("first.own_words") + F.col("first.words") - F.col("before")
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("key_a").alias("up_a"), F.col("key_b").alias("up_b"), F.col("owner").alias("parent_conv_id"))
    full = totals.join(children, NODE, "left").join(parents, ["depth", "up_a", "up_b"], "left")
    result = full.select(*NODE, F.col("first.id").alias("conv_id"), "parent_conv_id", "n_convs", F.coalesce("n_children", F.lit(0)).alias("n_children"), "n_leaves", (repeated - once).alias("saved_tokens"))

    at_end = blocks.where(F.col("block") == F.greatest(F.ceil(F.col("turns") / BLOCK), F.lit(1)) - 1).withColumn("path", _path())
    key_a, key_b = _node(F.col("path"), F.size("path"))
    return PrefixTrie(result, at_end.select(F.col("turns").alias("depth"), key_a.alias("key_a"), key_b.alias("key_b"), F.col("id").alias("conv_id")))


def ending_digests(ends: DataFrame) -> DataFrame:
    """``NODE`` and ``sha256``: the digest of the ids of the conversations that
    end at a node, ascending and joined by commas.

    Ids are sorted over all tasks and put together in pieces there; then the
    pieces of a node run through one digest, one at a time.
    """

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes = list(zip(*(batch[c].to_pylist() for c in NODE)))
            ids = batch["conv_id"].to_pylist()
            cuts = [0, *(i for i in range(1, len(ids)) if nodes[i] != nodes[i - 1]), len(ids)]
            parts = [(a, min(a + LISTED, z)) for start, z in zip(cuts, cuts[1:]) for a in range(start, z, LISTED)]
            rows = [(*nodes[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in parts]
            if rows:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*rows)], [*NODE, "least", "listed"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, digest = None, None
        for batch in batches:
            done = []
            for *at, listed in zip(*(batch[c].to_pylist() for c in (*NODE, "listed"))):
                if at != node:
                    if node:
                        done.append((*node, digest.hexdigest()))
                    node, digest = at, hashlib.sha256(listed.encode())
                else:
                    digest.update(f",{listed}".encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done)], [*NODE, "sha256"])
        if node:
            yield pa.RecordBatch.from_arrays([pa.array([x]) for x in (*node, digest.hexdigest())], [*NODE, "sha256"])

    key = "depth long, key_a long, key_b long"
    listed = ends.repartitionByRange(*NODE, "conv_id").sortWithinPartitions(*NODE, "conv_id").mapInArrow(pieces, f"{key}, least long, listed string")
    return listed.repartition(*NODE).sortWithinPartitions(*NODE, "least").mapInArrow(digests, f"{key}, sha256 string")


def described_nodes(trie: PrefixTrie) -> DataFrame:
    """The nodes of a trie with ``ends_sha256``, the digest of the conversations
    that end there; that of an empty text if none does."""
    found = trie.nodes.join(ending_digests(trie.ends), NODE, "left")
    digest = F.coalesce("sha256", F.lit(hashlib.sha256(b"").hexdigest()))
    return found.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", digest.alias("ends_sha256"))
