"""Benchmark decontamination with spaced seeds.

A spaced seed hashes some words of a short window and ignores the others, so a
changed word at an ignored place does not hide a copied passage.  The seeds of
the documents are joined with those of the benchmark; at each hit the two
texts are laid over each other.  Where words were added or dropped, the passage
lies there in pieces at several distances, which are put together again.

Everything here is DataFrame functions.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

#: Masks for passages of so many words or more; a hash takes the words at the
#: ones.  From four words on, a quarter of the words of a passage can be changed,
#: wherever they stand, and a seed is left: always up to 27 words, and in all of
#: 3,000 random cases for each of several lengths beyond.
MASKS = {
    1: ("1",),
    2: ("11",),
    3: ("111",),
    4: ("111", "1011", "1101"),
    8: ("11101", "100111", "1101001"),
    28: ("1101100101", "1110010011", "1011001110"),
}
#: Benchmark seeds up to this number are broadcast (some 60 MB); beyond it the
#: join shuffles.
BROADCAST_SEEDS = 1_000_000
#: Equal words that make a piece, where they stand this close together.
PIECE = 3


NO_WORD = r"[^\p{L}\p{N}]+"
#: Letters of scripts without spaces between words: Thai, Lao, Tibetan, Burmese,
#: Khmer, Japanese and Chinese.  Each is a word of its own.
UNSPACED = r"[\u0E00-\u109F\u1780-\u17FF\u3040-\u30FF\u3400-\u9FFF\uF900-\uFAFF\x{20000}-\x{3FFFF}]"
BETWEEN = rf"{NO_WORD}|(?={UNSPACED})(?<=[\p{{L}}\p{{N}}])|(?<={UNSPACED})(?=[\p{{L}}\p{{N}}])"


def _words(text: Column) -> Column:
    """Hashes of a text's runs of letters and digits, in lower case, and of each
    letter of scripts without spaces; null for a null text.  A text that ends
    otherwise has an empty word there."""
    parts = F.when(text.rlike(UNSPACED), F.split(F.lower(text), BETWEEN)).otherwise(F.split(F.lower(text), NO_WORD))
    return F.transform(parts, lambda w: F.xxhash64(w))


def _seeds(texts: DataFrame, masks: tuple[str, ...]) -> DataFrame:
    """``id``, ``n_words``, ``at`` and ``seed`` for each window of the ``words`` and each mask."""
    last = F.size("words") - min(map(len, masks))
    starts = texts.where(last >= 0).select("id", "words", F.explode(F.sequence(F.lit(0), last)).alias("at"))
    # a window that reaches over the end has no seed
    hashes = [
        F.when(F.col("at") + len(mask) <= F.size("words"), F.xxhash64(F.lit(mask), *[F.get("words", F.col("at") + i) for i, c in enumerate(mask) if c == "1"]))
        for mask in masks
    ]
    return starts.select("id", F.size("words").alias("n_words"), "at", F.explode(F.array(*hashes)).alias("seed"))


def _runs(places: Column, count: int, share: float) -> Column:
    """``a`` and ``b``, the first and last of each ``count`` successive places
    that are at least this share of the places between them."""
    n = F.greatest(F.size(places) - count + 1, F.lit(0))
    ends = F.zip_with(F.slice(places, 1, n), F.slice(places, count, n), lambda a, b: F.struct(a.alias("a"), b.alias("b")))
    return F.filter(ends, lambda run: (run["b"] - run["a"] + 1) * F.lit(share) <= count)


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    min_share: float = 0.75,
    min_run: int = 13,
    min_words: int = 1,
) -> DataFrame:
    """Documents that hold a benchmark passage: ``doc_id``, ``item_id``,
    ``start`` (the first word's place in the document, from 0), ``n_words``
    (of the passage), ``n_equal`` and ``share``.

    A passage counts as leaked where at least ``min_share`` of its words stand
    in the document, at the same distances or in pieces moved by up to a quarter
    of its length.  So does a part of it: ``min_run`` equal words that are at
    least ``min_share`` of the words between the first and the last; where words
    are changed within such a part, a seed has to fall between them.  One row
    per pair, with its best place.  A passage of a word or two counts wherever
    these stand; those of fewer than ``min_words`` are not looked for.  Texts that are null or without words match nothing.  Repeated
    rows change nothing.
    """
    passage = F.regexp_replace(F.col(item_text_col), f"^{NO_WORD}|{NO_WORD}$", "")
    items = benchmark.where(passage != "").select(F.col(item_col).alias("item_id"), _words(passage).alias("item_words")).distinct().withColumn("n_words", F.size("item_words"))
    items = items.where(F.col("n_words") >= min_words)
    level = F.array_max(F.filter(F.array(*map(F.lit, MASKS)), lambda least: least <= F.col("n_words")))
    levels = sorted(row[0] for row in items.select(level).distinct().collect()) or [max(MASKS)]
    chosen = [_seeds(items.where(level == least).select(F.col("item_id").alias("id"), F.col("item_words").alias("words")), MASKS[least]) for least in levels]
    seeds = reduce(DataFrame.unionByName, chosen).toDF("item_id", "n_words", "item_at", "seed")
    masks = tuple(dict.fromkeys(mask for least in levels for mask in MASKS[least]))
    small = seeds.count() <= BROADCAST_SEEDS
    held = F.broadcast if small else (lambda side: side)

    texts = docs.select(F.col(id_col).alias("doc_id"), F.regexp_replace(text_col, f"^{NO_WORD}", "").alias("text"))
    places = _seeds(texts.select(F.col("doc_id").alias("id"), _words(F.col("text")).alias("words")), masks).select(F.col("id").alias("doc_id"), "at", "seed")
    hits = places.join(held(seeds), "seed").select("doc_id", F.struct("item_id", "n_words", (F.col("at") - F.col("item_at")).alias("start")).alias("hit"))

    # The documents hit grow with the corpus, so they are never broadcast.
    met = texts.hint("merge").join(hits.groupBy("doc_id").agg(F.collect_set("hit").alias("hits")), "doc_id")

    def stretch(words: Column, hit: Column) -> Column:
        """What stands in the document where the passage would."""
        start = hit["start"]
        return F.struct(hit.alias("hit"), F.slice(words, F.greatest(start, F.lit(0)) + 1, hit["n_words"] + F.least(start, F.lit(0))).alias("here"))

    # Within the array of one, the words of a text are found once for all its hits.
    laid = F.flatten(F.transform(F.array(_words(F.col("text"))), lambda words: F.transform("hits", lambda hit: stretch(words, hit))))
    laid = met.select("doc_id", F.explode(laid).alias("s")).select("doc_id", "s.hit.*", "s.here").join(held(items), ["item_id", "n_words"])
    before = F.greatest(-F.col("start"), F.lit(0))
    alike = F.zip_with("here", F.slice("item_words", before + 1, F.col("n_words")), lambda a, b: a == b)
    same = F.filter(F.transform(alike, lambda equal, i: F.when(equal, i + before)), lambda place: place.isNotNull())
    scored = laid.select("doc_id", "item_id", "n_words", "start", same.alias("same"))

    pieces = F.flatten(F.transform(_runs(F.col("same"), PIECE, 0.75), lambda run: F.sequence(run["a"], run["b"])))
    piece = F.when(F.col("n_words") < PIECE, F.col("same")).otherwise(F.array_intersect("same", pieces))
    nearby = Window.partitionBy("doc_id", "item_id", "n_words").orderBy(4 * F.col("start") / F.col("n_words")).rangeBetween(-1, 1)
    joined = scored.withColumn("piece", piece).withColumn("pieces", F.collect_list("piece").over(nearby))
    joined = joined.withColumn("found", F.array_sort(F.array_distinct(F.flatten("pieces"))))
    joined = joined.withColumn("n_equal", F.greatest(F.size("same"), F.size("found")))
    leaked = joined.where((F.col("n_equal") >= F.lit(min_share) * F.col("n_words")) | (F.size(_runs(F.col("found"), min_run, min_share)) > 0))
    # of the pieces of a passage, the largest says where it is
    best = leaked.groupBy("doc_id", "item_id").agg(F.max(F.struct("n_equal", F.size("same").alias("own"), (-F.col("start")).alias("early"), "n_words")).alias("b"))
    return best.select(
        F.col("doc_id").alias(id_col),
        F.col("item_id").alias(item_col),
        (-F.col("b.early")).alias("start"),
        "b.n_words",
        "b.n_equal",
        (F.col("b.n_equal") / F.col("b.n_words")).alias("share"),
    )


def drop_leaks(docs: DataFrame, benchmark: DataFrame, *, id_col: str = "doc_id", min_words: int = 5, **options) -> DataFrame:
    """The rows of ``docs`` without a leaked passage, all columns unchanged.

    A passage counts from ``min_words`` words on, as shorter ones, such as a plain
    answer, stand in many clean documents.  Rows with a null id stay.
    """
    leaked = find_leaks(docs, benchmark, id_col=id_col, min_words=min_words, **options).select(id_col).distinct()
    return docs.hint("merge").join(leaked, id_col, "left_anti").select(docs.columns)
