"""Extracting the main text of web pages.

Gradient-boosted trees judge each block element of a page by its text, its
place, its names and what surrounds it.  The judgements are then decoded along
the element tree: main text begins at some element and reaches down from it,
except for clutter within, which is clutter down to its last descendant.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.linalg import Vectors, VectorUDT
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from callscope.llm.page_layouts import labelled_page
from callscope.llm.page_nodes import FEATURES, PageNodes, node_features

#: One tree: feature, threshold, left and right child, and value of its nodes.
Tree = tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray, np.ndarray]
DEPTH = 4


def labelled_nodes(pages: range) -> tuple[np.ndarray, np.ndarray]:
    """Features of the elements with text of the labelled pages, and labels."""
    rows, labels = [], []
    for number in pages:
        page = PageNodes(labelled_page(number))
        features = node_features(page)
        own = np.zeros(len(features))
        for node, attributes in enumerate(page.attributes):
            own[node] = float(attributes["data-main"]) if "data-main" in attributes else own[page.parents[node]] if node else 0
        rows.append(features[features[:, 0] > 0])
        labels.append(own[features[:, 0] > 0])
    return np.concatenate(rows), np.concatenate(labels)


@lru_cache(maxsize=4)
def train_node_model(spark: SparkSession, pages: int = 500, trees: int = 20) -> tuple[Tree, ...]:
    """Boosted trees fitted on so many labelled pages, once per session."""
    rows, labels = labelled_nodes(range(pages))
    schema = StructType([StructField("features", VectorUDT()), StructField("label", DoubleType())])
    examples = spark.createDataFrame([(Vectors.dense(r), float(y)) for r, y in zip(rows, labels)], schema).coalesce(1).cache()
    model = GBTClassifier(maxIter=trees, maxDepth=DEPTH, stepSize=0.3, seed=1).fit(examples)
    examples.unpersist()
    return tuple(_arrays(tree._call_java("rootNode"), weight) for tree, weight in zip(model.trees, model.treeWeights))


def _arrays(root, weight: float) -> Tree:
    """A fitted tree as arrays, so that tasks judge many elements at once."""
    nodes = [root]
    rows: list[list[float]] = []
    while len(rows) < len(nodes):
        node = nodes[len(rows)]
        if node.getClass().getSimpleName() == "InternalNode":
            rows.append([node.split().featureIndex(), node.split().threshold(), len(nodes), len(nodes) + 1, 0])
            nodes += [node.leftChild(), node.rightChild()]
        else:
            rows.append([0, 0, len(rows), len(rows), weight * node.prediction()])
    feature, threshold, left, right, value = np.array(rows).T
    return feature.astype(int), threshold, left.astype(int), right.astype(int), value


def log_odds(model: tuple[Tree, ...], features: np.ndarray) -> np.ndarray:
    """How much speaks for main text, per row."""
    total, row = np.zeros(len(features)), np.arange(len(features))
    for feature, threshold, left, right, value in model:
        node = np.zeros(len(features), dtype=int)
        for _ in range(DEPTH):
            node = np.where(features[row, feature[node]] <= threshold[node], left[node], right[node])
        total += value[node]
    return 2 * total


def main_nodes(parents: list[int], odds: np.ndarray) -> np.ndarray:
    """Which elements are main text, in the likeliest labelling of the tree.

    An element is before, in or after main text.  Children of one before it are
    anything, those of one in it are in or after, and those of one after it are
    after: no element is main text again below clutter in main text.
    """
    count = len(parents)
    inside, before = odds.astype(float), np.zeros(count)
    for node in range(count - 1, 0, -1):
        inside[parents[node]] += max(inside[node], 0)
        before[parents[node]] += max(inside[node], before[node])
    main, closed = np.zeros(count, dtype=bool), np.zeros(count, dtype=bool)
    for node in range(count):
        up = parents[node]
        if node and closed[up]:
            closed[node] = True
        elif node and main[up]:
            main[node] = inside[node] > 0
            closed[node] = not main[node]
        else:
            main[node] = inside[node] > before[node]
    return main


def page_text(page: PageNodes, main: np.ndarray) -> str:
    """The lines of the main elements, white space made single, two line feeds
    between them."""
    lines: dict[int, list[str]] = {}
    for node, line, text, _ in page.pieces:
        if main[node]:
            lines.setdefault(line, []).append(text)
    joined = (" ".join("".join(parts).split()) for parts in lines.values())
    return "\n\n".join(line for line in joined if line)


def extract_main_text(pages: DataFrame, model: tuple[Tree, ...], *, html_col: str = "html", keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """The columns ``keep`` of every page, and its main ``text``.

    Menus, headers, footers, side columns, notices, adverts, forms, scripts and
    reader comments are left out; character references are decoded.  A null or
    empty page, or one without main text, has an empty text.
    """

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts: list[str] = []
            for start in range(0, len(batch), 500):
                parsed = [PageNodes(html or "") for html in batch["html"].slice(start, 500).to_pylist()]
                features = [node_features(page) for page in parsed]
                odds = log_odds(model, np.concatenate(features))
                odds[np.concatenate(features)[:, 0] == 0] = 0
                for page, own in zip(parsed, np.split(odds, np.cumsum([len(f) for f in features])[:-1])):
                    texts.append(page_text(page, main_nodes(page.parents, own)))
            yield pa.RecordBatch.from_arrays([*(batch[c] for c in kept), pa.array(texts, pa.string())], [*kept, "text"])

    kept = [f"kept_{i}" for i in range(len(keep))]
    rows = pages.select(*[F.col(c).alias(k) for c, k in zip(keep, kept)], F.col(html_col).alias("html"))
    schema = ", ".join(f"{k} {rows.schema[k].dataType.simpleString()}" for k in kept) + ", text string"
    return rows.mapInArrow(extract, schema).toDF(*keep, "text")


assert len(FEATURES) == 21
