"""Language identification by nearest centroid.

A text becomes a normalised TF-IDF vector of its character 1- to 3-grams.
Every language has several centroids, found by clustering its sample texts, so
that prose, tables or shouted text of one language each have a centre of their
own.  A text takes the language of the centroid with the largest cosine and is
rejected when even that one is too far away.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.llm.batches import mix64, slices

UNDETERMINED = "und"
#: Buckets that the n-grams are hashed to.
DIMENSIONS = 4096


@dataclass(frozen=True)
class LanguageCentroids:
    """The fitted model: a few hundred kilobytes, whatever the corpus size."""

    languages: tuple[str, ...]
    #: Inverse document frequency of each n-gram bucket.
    idf: np.ndarray
    #: Unit vectors, one row per centroid, and the language index of each.
    centroids: np.ndarray
    owner: np.ndarray
    #: Smallest cosine at which each centroid still accepts a text.
    reach: np.ndarray


@lru_cache(maxsize=1)
def _letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), dtype=bool, count=0x110000)


def ngram_counts(texts: list[str | None]) -> np.ndarray:
    """Hashed counts of character 1- to 3-grams, one row per text.

    Case is ignored and each run of other characters than letters counts as
    one space.  A text without letters has a row of zeros.
    """
    lowered = [" " + (t or "").lower() + " " for t in texts]
    codes = np.frombuffer("".join(lowered).encode("utf-32-le", "replace"), dtype=np.uint32)
    doc = np.repeat(np.arange(len(texts), dtype=np.int64), [len(t) for t in lowered])
    letter = _letters()[codes]
    keep = letter.copy()
    keep[1:] |= letter[:-1]
    symbols = np.where(letter, codes, np.uint32(32))[keep].astype(np.uint64)
    doc, letter = doc[keep], letter[keep]
    counts = np.zeros(len(texts) * DIMENSIONS)
    key = np.zeros(len(symbols), dtype=np.uint64)
    for n in range(1, 4):
        size = len(symbols) - n + 1
        if size <= 0:
            break
        key = key[:size] * np.uint64(1_000_003) + symbols[n - 1 :] + np.uint64(n)
        within = doc[:size] == doc[n - 1 :]
        if n == 1:
            within = within & letter
        bucket = (mix64(key[within]) % np.uint64(DIMENSIONS)).astype(np.int64)
        counts += np.bincount(doc[:size][within] * DIMENSIONS + bucket, minlength=len(counts))
    return counts.reshape(len(texts), DIMENSIONS)


def _unit(rows: np.ndarray) -> np.ndarray:
    length = np.linalg.norm(rows, axis=1, keepdims=True)
    return rows / np.where(length > 0, length, 1)


def _cluster(vectors: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Centres of a spherical k-means that starts from mutually distant rows."""
    chosen = [0]
    while len(chosen) < min(k, len(vectors)):
        nearest = (vectors @ vectors[chosen].T).max(axis=1)
        if nearest.min() > 1 - 1e-6:
            break
        chosen.append(int(nearest.argmin()))
    centres = vectors[chosen]
    for _ in range(rounds):
        label = (vectors @ centres.T).argmax(axis=1)
        centres = _unit(np.stack([vectors[label == c].sum(axis=0) if (label == c).any() else centres[c] for c in range(len(centres))]))
    return centres


def fit_languages(
    labelled: DataFrame,
    *,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    sample_per_language: int = 250,
    centroids_per_language: int = 4,
) -> LanguageCentroids:
    """Fit centroids on at most ``sample_per_language`` texts of each language.

    The sample is the rows with the smallest hash of their id, so reruns agree.
    Only the vectors of the sample reach the driver.  Rows without a label or
    text are ignored; without any row left the model knows no language and
    rejects everything.
    """
    rows = labelled.select(F.col(id_col).alias("id"), F.col(lang_col).alias("lang"), F.col(text_col).alias("text"))
    known = rows.where(F.col("lang").isNotNull() & F.col("text").isNotNull())
    order = Window.partitionBy("lang").orderBy(F.xxhash64("id"), "id")
    chosen = known.select("id", "lang").withColumn("n", F.row_number().over(order)).where(F.col("n") <= sample_per_language)
    # bounded by sample_per_language rows for each language
    sample = known.join(F.broadcast(chosen.select("id", "lang").distinct()), ["id", "lang"])

    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch["text"].to_pylist()
            for a, b in slices([len(t) for t in texts]):
                counts = ngram_counts(texts[a:b]).astype(np.float32)
                yield pa.RecordBatch.from_arrays(
                    [batch["id"].slice(a, b - a).cast(pa.string()), batch["lang"].slice(a, b - a), pa.array([c.tobytes() for c in counts], pa.binary())],
                    ["id", "lang", "counts"],
                )

    got = sorted(sample.mapInArrow(vectors, "id string, lang string, counts binary").collect(), key=lambda r: (r.lang, r.id or "", r.counts))
    counts = np.array([np.frombuffer(r.counts, dtype=np.float32) for r in got]).reshape(-1, DIMENSIONS)
    lang = np.array([r.lang for r in got], dtype=object)
    filled = counts.any(axis=1)
    counts, lang = counts[filled], lang[filled]
    languages = tuple(sorted(set(lang)))
    idf = np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1
    unit = _unit(np.log1p(counts) * idf)
    centres, owner, reach = [], [], []
    for i, name in enumerate(languages):
        own = unit[lang == name]
        found = _cluster(own, centroids_per_language)
        # Half the cosine of the farthest sample text, so that short and odd
        # texts of a known language stay and foreign scripts and noise go.
        centres.append(found)
        reach += [float((own @ found.T).max(axis=1).min()) / 2] * len(found)
        owner += [i] * len(found)
    stacked = np.concatenate(centres) if centres else np.zeros((0, DIMENSIONS))
    return LanguageCentroids(languages, idf.astype(np.float32), stacked.astype(np.float32), np.array(owner, dtype=int), np.array(reach))


def classify(model: LanguageCentroids, texts: list[str | None]) -> tuple[list[str], np.ndarray, np.ndarray]:
    """Language, cosine with its nearest centroid, and acceptance of each text."""
    lang: list[str] = []
    score, accepted = np.zeros(len(texts)), np.zeros(len(texts), dtype=bool)
    for a, b in slices([len(t or "") for t in texts]):
        counts = ngram_counts(texts[a:b])
        lettered = counts.any(axis=1)
        if not model.languages:
            lang += [UNDETERMINED] * (b - a)
            continue
        near = _unit(np.log1p(counts).astype(np.float32) * model.idf) @ model.centroids.T
        best = near.argmax(axis=1)
        top = near[np.arange(b - a), best]
        lang += [model.languages[model.owner[c]] if ok else UNDETERMINED for c, ok in zip(best, lettered)]
        score[a:b] = np.where(lettered, np.clip(top, 0, 1), 0)
        accepted[a:b] = lettered & (top >= model.reach[best])
    return lang, score, accepted


def predict_languages(docs: DataFrame, model: LanguageCentroids, *, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: its id, ``lang_pred``, ``score`` and ``accepted``.

    ``lang_pred`` is the language of the nearest centroid, or ``und`` (score 0,
    not accepted) for a text that is null or has no letter.  ``accepted`` is
    false when the text lies beyond the reach of that centroid.  Whole texts
    are read; repeated rows give repeated results.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lang, score, accepted = classify(model, batch["text"].to_pylist())
            yield pa.RecordBatch.from_arrays([batch["id"], pa.array(lang, pa.string()), pa.array(score), pa.array(accepted)], ["id", "lang_pred", "score", "accepted"])

    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    schema = f"id {rows.schema['id'].dataType.simpleString()}, lang_pred string, score double, accepted boolean"
    return rows.mapInArrow(predict, schema).withColumnRenamed("id", id_col)


def keep_known_languages(docs: DataFrame, model: LanguageCentroids, *, text_col: str = "text") -> DataFrame:
    """The rows of ``docs``, all columns unchanged, whose text is accepted."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(classify(model, batch[text_col].to_pylist())[2]))

    return docs.mapInArrow(keep, docs.schema)
