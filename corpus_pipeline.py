"""From raw documents to shuffled training shards.

``STAGES`` lists the steps in their order.  Each takes ``(spark, docs,
data_dir)`` and returns the documents it keeps; ``run`` writes what a stage
returns and reads it back for the next one, so a lost executor costs no more
than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.llm import decontaminate, language, mixing, near_duplicates, shards
from callscope.llm.tables import stored
from callscope.sources.tables import read_table
from callscope.workspace import run_dir


def known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents in a language that the labels of the corpus teach."""
    return language.keep_known_languages(docs, language.fit_languages(docs))


def first_of_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return near_duplicates.drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without a passage of the benchmark."""
    return decontaminate.drop_leaks(docs, read_table(spark, data_dir, "benchmark"))


def mixed_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents as often as the mix of their sources takes them."""
    return mixing.repeat_rows(mixing.mix_sources(docs, F.array("source")).docs)


def training_shards(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents in random order, with their shard and slot."""
    return shards.shuffle_into_shards(docs, run_dir(spark, "shards"), shards=8)


STAGES = [
    ("language", known_languages),
    ("near_duplicates", first_of_near_copies),
    ("decontamination", without_benchmark),
    ("mixing", mixed_sources),
    ("sharding", training_shards),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """All stages applied to the table ``documents``."""
    docs = read_table(spark, data_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_dir), name)
    return docs
