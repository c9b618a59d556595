"""Near-duplicate documents with an LSH forest over MinHash signatures.

Every tree of the forest sorts the documents by their signature, each from
another component on.  Neighbours in such an order have the longest common
prefixes; a stretch of documents that agree in the first components is a region,
and those in it are candidates.  Where a region is crowded, its depth adapts: it
is cut where neighbours have least in common.  What these cuts keep apart, and no
other tree brings together, then meets over the whole region.  Candidates are
compared on their full sets of word shingles.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.batches import binary_rows, matrix, mix64, slices, utf8
from callscope.llm.tables import connected_components, stored

WORDS = 5
TREES = 12
#: Components of a signature; every tree begins with its own eight of them.
COMPONENTS = 8 * TREES
#: Candidates agree on this share of their signatures.  At a similarity of 0.75
#: a pair falls short of it once in some hundred thousand cases.
LIKELY = 0.56
#: Documents of a region that are compared at once.
REGION = 20_000
#: Documents of a candidate cluster whose full sets meet in one task.
BLOCK = 4_000
#: About as many rows of a large group are in all of its blocks.
SHARED = 32

_SEEDS = np.random.default_rng(7).integers(1, 2**63, 256 + COMPONENTS + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOWER = np.arange(256, dtype=np.uint8) + np.uint8(32) * ((np.arange(256) >= 65) & (np.arange(256) <= 90)).astype(np.uint8)
_SPACE = np.isin(np.arange(256), [32, 9, 10, 11, 12, 13])


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct hashes of each text's shingles of five words, ascending.

    A to Z are lower-cased.  A text of fewer words has one shingle, all of its
    words; one without words has none.
    """
    data, ends = utf8(texts)
    space = _SPACE[data]
    first = ~space
    first[1:] &= space[:-1] | np.isin(np.arange(1, len(data)), ends)
    starts = np.flatnonzero(first)
    if not len(starts):
        return [np.zeros(0, dtype=np.uint64)] * len(texts)
    word_of = np.cumsum(first) - 1
    place = np.arange(len(data)) - starts[np.maximum(word_of, 0)]
    powers = np.cumprod(np.full(max(1, place.max() + 1), _SEEDS[-1]))
    letters = np.where(space, np.uint64(0), _SEEDS[_LOWER[data]] * powers[np.maximum(place, 0)])
    words = mix64(np.add.reduceat(letters, starts))
    bounds = np.searchsorted(starts, ends)
    sets = []
    whole = np.zeros(max(0, len(words) - WORDS + 1), dtype=np.uint64)
    for i in range(WORDS):
        whole = whole * _SEEDS[-2] + words[i : i + len(whole)]
    whole = mix64(whole)
    for a, b in zip(bounds[:-1], bounds[1:]):
        if b - a >= WORDS:
            sets.append(np.unique(whole[a : b - WORDS + 1]))
        else:
            few = np.uint64(b - a)
            for w in words[a:b]:
                few = mix64(np.array([few]) * _SEEDS[-2] + w)[0]
            sets.append(np.array([few][: b - a], dtype=np.uint64))
    return sets


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """The MinHash signature of each set, one row per set; none may be empty."""
    starts = np.cumsum([0, *(len(s) for s in sets[:-1])])
    joined = np.concatenate(sets)
    return np.stack([np.minimum.reduceat(joined * seed, starts) for seed in _SEEDS[256 : 256 + COMPONENTS]], axis=1)


def _merge(labels: np.ndarray, near: np.ndarray) -> None:
    """Give all rows connected with the rows ``near`` one label, the smallest."""
    met = np.unique(labels[near])
    if len(met) > 1:
        labels[np.isin(labels, met)] = met[0]


def likely_groups(sigs: np.ndarray) -> np.ndarray:
    """A label for each row of a region; rows that are likely to be similar, or
    connected by such rows, share it.

    Each group grows from its first row over the rows that have no group yet, so
    a crowd of copies is gone after a few steps.
    """
    labels, least = np.arange(len(sigs)), LIKELY * sigs.shape[1]
    rows, columns = labels.copy(), np.ascontiguousarray(sigs.T)
    while len(rows):
        group, waiting = rows[0], [rows[0]]
        rows, columns = rows[1:], columns[:, 1:]
        while waiting:
            row = waiting.pop()
            labels[row] = group
            alike = (columns == sigs[row][:, None]).view(np.uint8).sum(axis=0, dtype=np.uint8) >= least
            if alike.any():
                waiting += rows[alike].tolist()
                rows, columns = rows[~alike], columns[:, ~alike]
    return labels


def similar_groups(sets: list[np.ndarray], percent: int) -> np.ndarray:
    """A label for each set; sets whose intersection holds at least ``percent``
    of their union, or that such pairs connect, share it."""
    sizes = np.array([len(s) for s in sets])
    labels = np.arange(len(sets))
    owner = np.repeat(labels, sizes)
    _, shingle = np.unique(np.concatenate(sets), return_inverse=True)
    order = np.argsort(shingle, kind="stable")
    holders = owner[order]
    begin = np.concatenate([[0], np.cumsum(np.bincount(shingle))])
    ends = np.cumsum(sizes)
    for i in range(len(sets) - 1):
        own = shingle[ends[i] - sizes[i] : ends[i]]
        counts = begin[own + 1] - begin[own]
        at = np.repeat(begin[own] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(counts.sum())
        common = np.bincount(holders[at], minlength=len(sets))
        near = np.flatnonzero(100 * common >= percent * (sizes + sizes[i] - common))
        _merge(labels, near)
    return labels


def _star(ids: np.ndarray, labels: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links from the first row of each label to its other rows."""
    _, first, back = np.unique(labels, return_index=True, return_inverse=True)
    centre = first[back]
    rest = centre != np.arange(len(ids))
    return ids[centre[rest]], ids[rest]


def _groups(keys: np.ndarray) -> Iterator[tuple[int, int]]:
    """Ranges of equal neighbours in an ascending array, at least two long."""
    cuts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1], [True]]))
    for a, b in zip(cuts[:-1], cuts[1:]):
        if b - a > 1:
            yield a, b


def _piece(orders: np.ndarray) -> int:
    """Where to cut a crowded region: in the second half of what can be compared
    at once, the place at which two neighbours have least in common."""
    half = REGION // 2
    differ = orders[half : REGION + 1] != orders[half - 1 : REGION]
    common = np.where(differ.any(axis=1), differ.argmax(axis=1), orders.shape[1])
    return half + int(common.argmin())


def link_neighbours(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Links ``a``, ``b`` between likely neighbours in a part of a tree's order.

    The first eight bytes of an order name the region, the others are the
    signature.  Regions that are cut here, for their size or because the part
    begins or ends in them, are also returned row by row, with their ``group``
    and signature as ``data``.
    """
    ids, orders = np.zeros(0, dtype=np.int64), np.zeros((0, 8 + COMPONENTS), dtype=np.uint8)
    cut = None  # the region that is not whole here
    found: list[tuple] = []

    def take(a: int, b: int, whole: bool) -> None:
        rows, signature = ids[a:b], orders[a:b, 8:]
        if b - a > 1:
            one, other = _star(rows, likely_groups(signature))
            found.append((one, other, None, None))
        if not whole:
            found.append((rows, None, orders[a:b, :8].copy().view(">i8").ravel().astype(np.int64), signature))

    def made() -> Iterator[pa.RecordBatch]:
        for one, other, group, signature in found:
            none = lambda kind: pa.nulls(len(one), kind)
            columns = [pa.array(one), none(pa.int64()) if other is None else pa.array(other), none(pa.int64()) if group is None else pa.array(group)]
            yield pa.RecordBatch.from_arrays([*columns, none(pa.binary()) if signature is None else binary_rows(signature)], ["a", "b", "group", "data"])
        found.clear()

    for batch in batches:
        ids = np.concatenate([ids, batch["id"].to_numpy()])
        orders = np.concatenate([orders, matrix(batch["order"], 8 + COMPONENTS)])
        if cut is None and len(orders):
            cut = orders[0, :8].tobytes()
        starts = np.flatnonzero((orders[1:, :8] != orders[:-1, :8]).any(axis=1)) + 1
        done = 0
        for start in starts:
            whole = orders[done, :8].tobytes() != cut
            if start - done > 1 or not whole:
                take(done, start, whole)
            done = start
        while len(orders) - done > REGION:
            cut = orders[done, :8].tobytes()
            piece = _piece(orders[done:])
            take(done, done + piece, False)
            done += piece
        ids, orders = ids[done:], orders[done:]
        yield from made()
    if len(ids):
        take(0, len(ids), False)
        yield from made()


def near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", text_col: str = "text", percent: int = 75) -> DataFrame:
    """One row per document: its id, ``n_shingles`` (distinct shingles of five
    words), ``component_id`` and ``kept``.

    Two documents are linked when their common shingles are at least
    ``percent`` of all that either has, which is checked on the full sets.
    ``component_id`` is the smallest id that links lead to, its own included;
    ``kept`` holds for that document alone.  A null, empty or blank text is
    linked with nothing.  Ids are integers; a repeated row repeats its result,
    and a row with a null id is a document of its own.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0).to_pylist()):
                sets = shingle_sets(batch["text"].slice(a, b - a))
                full = [s if len(s) else np.zeros(1, dtype=np.uint64) for s in sets]
                sigs = signatures(full)
                own = sigs.reshape(len(sigs), TREES, 8)
                keys = mix64(own[:, :, 0] * _SEEDS[-1] + own[:, :, 1] + np.arange(TREES, dtype=np.uint64)).view(np.int64)
                yield pa.RecordBatch.from_arrays(
                    [
                        batch["id"].slice(a, b - a),
                        pa.array([len(s) for s in sets], pa.int64()),
                        pa.array([int(s.sum().view(np.int64)) for s in full]),
                        pa.array([int(mix64(s).sum().view(np.int64)) for s in full]),
                        pa.FixedSizeListArray.from_arrays(pa.array(keys.ravel()), TREES).cast(pa.list_(pa.int64())),
                        binary_rows((sigs >> np.uint64(24)).astype(np.uint8)),
                    ],
                    ["id", "n_shingles", "set_a", "set_b", "keys", "sig"],
                )

    same_set = ["n_shingles", "set_a", "set_b"]
    sketches = stored(texts.mapInArrow(sketch, "id long, n_shingles long, set_a long, set_b long, keys array<long>, sig binary"), "sketches")
    # Texts with one set of shingles are one document from here on.
    filled = sketches.where((F.col("n_shingles") > 0) & F.col("id").isNotNull())
    alike = stored(filled.groupBy(*same_set).agg(F.min("id").alias("first")), "sets")
    one_each = filled.join(alike.select(F.col("first").alias("id")), "id", "left_semi").dropDuplicates(["id"])
    distinct = stored(one_each.select("id", "sig", "keys"), "distinct")

    start = F.col("tree") * 8 + 1
    own_order = F.concat(F.unhex(F.lpad(F.hex("group"), F.lit(16), F.lit("0"))), F.substring("sig", start, F.lit(COMPONENTS)), F.substring("sig", F.lit(1), start - 1))
    in_trees = distinct.select("id", "sig", F.posexplode("keys").alias("tree", "group")).select("id", own_order.alias("order"))
    ordered = in_trees.repartitionByRange("order", "id").sortWithinPartitions("order", "id")
    met = stored(ordered.mapInArrow(link_neighbours, "a long, b long, group long, data binary"), "neighbours")
    near, apart = met.where("group is null").select("a", "b"), met.where("group is not null").select(F.col("a").alias("id"), "group", "data")

    def likely(rows: pa.Array) -> np.ndarray:
        return likely_groups(matrix(rows, COMPONENTS))

    def similar(rows: pa.Array) -> np.ndarray:
        return similar_groups([np.frombuffer(s, dtype=np.uint64) for s in rows.to_pylist()], percent)

    clusters = stored(connected_components(linked_within(apart, likely, REGION, known=near)), "candidates")
    members = clusters.select("id", F.col("component").alias("group"))
    links = linked_within(members.dropDuplicates(["id"]), similar, BLOCK, lambda rows: _with_sets(texts, rows))

    component = connected_components(links).select(F.col("id").alias("first"), "component")
    by_set = alike.join(component, "first", "left").select(*same_set, F.coalesce("component", "first").alias("component_id"))
    result = sketches.select("id", *same_set).join(by_set, same_set, "left")
    own = F.coalesce(F.when(F.col("id").isNotNull(), F.col("component_id")), F.col("id"))
    return result.select(F.col("id").alias(id_col), "n_shingles", own.alias("component_id"), F.coalesce(F.col("id") == own, F.lit(True)).alias("kept"))


def _with_sets(texts: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with the shingles of their texts as ``data``."""

    columns = rows.columns

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for a, b in slices(pa.compute.fill_null(pa.compute.binary_length(batch["text"]), 0).to_pylist()):
                part = batch.slice(a, b - a)
                held = pa.array([s.tobytes() for s in shingle_sets(part["text"])], pa.binary())
                yield part.select(columns).append_column("data", held)

    # The candidates grow with the corpus, so they are never broadcast.
    return texts.hint("merge").join(rows, "id").mapInArrow(sets, rows.withColumn("data", F.lit(b"")).schema)


def linked_within(
    members: DataFrame,
    labels_of: Callable[[pa.Array], np.ndarray],
    block: int,
    with_data: Callable[[DataFrame], DataFrame] = lambda rows: rows,
    known: DataFrame | None = None,
) -> DataFrame:
    """Links ``a``, ``b`` that connect what is similar within each ``group`` of
    the rows ``id``, which ``with_data`` gives the column ``data``.

    ``labels_of`` gives similar rows, and those that they connect, one label.
    A group of more than ``block`` rows is cut into blocks, with some of its
    rows in all of them.  That connects a crowd of copies, whatever its size.
    Only the rows outside the largest connected part then meet all others.
    Links that are ``known`` already take the place of these blocks, and are
    returned with the rest.
    """
    buckets = max(1, members.count() // block)

    def links(rows: DataFrame, *task: str) -> DataFrame:
        """Each task returns only as many links as connect its rows."""

        def connect(table: pa.Table) -> pa.Table:
            table = table.sort_by([("task", "ascending"), ("id", "ascending")])
            ids, tasks = table["id"].to_numpy(), table["task"].to_numpy()
            data = table["data"].combine_chunks()
            found = [(ids[:0], ids[:0])]
            for a, b in _groups(tasks):
                found.append(_star(ids[a:b], labels_of(data.slice(a, b - a))))
            return pa.table({"a": np.concatenate([f[0] for f in found]), "b": np.concatenate([f[1] for f in found])})

        tasks = rows.select("id", "data", F.xxhash64(*task).alias("task"))
        return tasks.groupBy(F.pmod("task", F.lit(buckets)).alias("bucket")).applyInArrow(connect, "a long, b long")

    def parts(rows) -> Column:
        return F.ceil(rows / F.lit(block)).cast("int")

    def part(of: str) -> Column:
        return F.pmod(F.xxhash64("id"), F.col(of)).cast("int")

    def every(of: str) -> Column:
        return F.sequence(F.lit(0), F.col(of) - 1)

    large = stored(members.groupBy("group").count().where(F.col("count") > block).select("group", parts(F.col("count")).alias("blocks")), "large")
    if large.isEmpty():
        found = links(with_data(members), "group")
        return found if known is None else known.union(found)

    placed = members.join(large, "group", "left").withColumn("blocks", F.coalesce("blocks", F.lit(1)))
    everywhere = F.pmod(F.xxhash64(F.lit("everywhere"), "id"), F.col("blocks") * max(1, block // SHARED)) == 0
    blocks = F.when(everywhere, every("blocks")).otherwise(F.array(part("blocks")))
    if known is None:
        found = links(with_data(placed).withColumn("block", F.explode(blocks)), "group", "block")
    else:
        found = known.union(links(with_data(members.join(large, "group", "left_anti")), "group"))
    first = stored(found, "links")

    crowd = members.join(large, "group").join(connected_components(first), "id", "left").withColumn("component", F.coalesce("component", "id"))
    sizes = stored(crowd.groupBy("group", "component").count(), "parts")
    core = sizes.groupBy("group").agg(F.max(F.struct("count", "component")).alias("core"), F.sum("count").alias("n"))
    outside = core.where(F.col("n") > F.col("core.count")).select("group", F.col("core.component").alias("core"), parts(F.col("n") - F.col("core.count")).alias("others"))
    rest = crowd.join(stored(outside, "outside"), "group")

    def meeting(block: Column, other: Column) -> Column:
        return F.struct(block.alias("block"), other.alias("other"))

    met = F.transform(every("others"), lambda other: meeting(part("blocks"), other))
    meets = F.transform(every("blocks"), lambda block: meeting(block, part("others")))
    tasks = F.when(F.col("component") == F.col("core"), met).otherwise(F.array_union(met, meets))
    second = with_data(rest).withColumn("at", F.explode(tasks))
    return first.union(links(second, "group", "at.block", "at.other"))


def drop_near_duplicates(docs: DataFrame, *, id_col: str = "doc_id", **options) -> DataFrame:
    """The rows of ``docs`` that are the first of their group, all columns
    unchanged.  Rows with a null id stay."""
    found = near_duplicates(docs, id_col=id_col, **options)
    gone = stored(found.where(~F.col("kept")).select(id_col).distinct(), "dropped")
    return docs.hint("merge").join(gone, id_col, "left_anti").select(docs.columns)
