"""The corpus operators applied to a folder of tables.

Each function takes ``(spark, data_dir)``, where ``data_dir`` holds
``<table>.parquet``, and covers its whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from callscope.llm import decontaminate, language, main_text, mixing, near_duplicates, neighbours, personal_data, repeated_lines, repeated_text, shards, url_filters
from callscope.sources.tables import read_table
from callscope.workspace import run_dir

#: Kinds of personal data that every caller counts on, in their order.
BASE_KINDS = ("email", "ip", "card", "phone")
#: Which pages may be used: host, path and verdict of each rule.
URL_RULES = [("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow")]


def held_out(id_col: str = "doc_id"):
    """Whether a document is kept from learning: a quarter of them, by id."""
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 4 == 2, F.lit(False))


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document, learned from the labels of
    those that are not held out."""
    docs = read_table(spark, data_dir, "documents")
    model = language.fit_languages(docs.where(~held_out()))
    found = language.predict_languages(docs, model)
    return found.select("doc_id", held_out().alias("held_out"), "lang_pred", "score", "accepted")


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a passage of the benchmark, and where."""
    return decontaminate.find_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without strings of 200 bytes that occur
    more than once: sizes and a digest."""
    found = repeated_text.remove_repeats(read_table(spark, data_dir, "documents"))
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest vectors of every vector whose id is divisible by 20."""
    return neighbours.nearest_neighbours(read_table(spark, data_dir, "embeddings"), F.col("vec_id") % 20 == 0)


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words a mix of all sources by weight takes of each document."""
    docs = read_table(spark, data_dir, "documents")
    mix = mixing.mix_sources(docs, F.array("source"))
    # one row per source
    quotas = spark.createDataFrame([(s is None, s or "", mix.sizes[s], mix.targets[s]) for s in mix.targets], "none boolean, name string, source_size long, target double")
    size = mixing.word_count(F.col("text"))
    sized = mix.docs.select("doc_id", size.alias("size"), "copies", F.col("source").isNull().alias("none"), F.coalesce("source", F.lit("")).alias("name"))
    joined = sized.join(F.broadcast(quotas), ["none", "name"])
    return joined.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def repeated_line_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without the runs of lines that an earlier place has."""
    return repeated_lines.remove_repeated_lines(read_table(spark, data_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near copies that each document belongs to."""
    return near_duplicates.near_duplicates(read_table(spark, data_dir, "documents"))


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and places of personal data in each document."""
    found = personal_data.find_personal_data(read_table(spark, data_dir, "documents"))

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind):
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    return found.select("doc_id", *map(of_kind, BASE_KINDS), F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))


def shuffled_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """All documents in random order in eight shards of equal row counts: what
    the written shards hold."""
    written = shards.shuffle_into_shards(read_table(spark, data_dir, "documents"), run_dir(spark, "shards"), shards=8)
    text = F.coalesce("text", F.lit(""))
    return written.select(
        "doc_id",
        (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
    )


def page_main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every page."""
    found = main_text.extract_main_text(read_table(spark, data_dir, "pages"), main_text.train_node_model(spark))
    return found.select("page_id", "url", "text", F.char_length(F.col("text").cast(StringType())).cast("long").alias("n_chars"))


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """The rule and the verdict for the url of every page."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    urls = read_table(spark, data_dir, "pages").select("page_id", "url")
    return url_filters.judge_urls(urls, rules).select("page_id", "host", "path", "rule", "verdict")


# Reference SQL for the verdicts: every rule is tried on every url.
JUDGED_URLS_SQL = r"""
WITH rules(host, path, verdict) AS (VALUES ('net', '/', 'block'), ('example.net', '/en/', 'allow'), ('example.com', '/de/', 'block'), ('org', '/fr/', 'allow')),
split AS (SELECT page_id, lower(coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 1), '')) AS host,
    coalesce(regexp_extract(url, '^.*?://([^/?#]*)([^?#]*)', 2), '') AS path FROM pages),
best AS (SELECT page_id, max_by(r.host || r.path, length(r.host || r.path)) AS rule, max_by(r.verdict, length(r.host || r.path)) AS verdict
    FROM split s JOIN rules r ON (s.host = r.host OR ends_with(s.host, '.' || r.host)) AND starts_with(s.path, r.path) GROUP BY page_id)
SELECT s.page_id, s.host, s.path, b.rule, coalesce(b.verdict, 'allow') AS verdict FROM split s LEFT JOIN best b ON b.page_id = s.page_id
"""
