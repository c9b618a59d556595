"""Judging urls by rules for hosts and paths, with a sort-merge range join.

A host is written from its last label to its first, then comes the path; so all
urls that a rule fits lie in one interval, which begins with the rule's own key.
Intervals are nested or apart.  A sweep over the sorted keys of rules and urls
keeps the rules that are open in a stack, and the one on top is the longest.

As a rule also fits subdomains, a url has one key for its host and one for every
domain above it.
"""

from __future__ import annotations

import string
from bisect import bisect_right
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.llm.tables import stored

#: Stands between host and path in a key, and sorts before all that a url holds.
AFTER_HOST = "\x01"
#: Sorts after everything else.
LAST = "\U0010ffff"
#: Keys that a range of the sweep holds, and keys looked at to choose its limit.
RANGE_KEYS = 2_000_000
LOOKED_AT = 20


def _lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)


def split_url(url: Column) -> tuple[Column, Column]:
    """Host and path of a url.

    The host stands between the first ``://`` and the next slash, question mark
    or hash, with A to Z lower-cased.  The path goes from there to the next
    question mark or hash.  Both are empty for a null url or one without ``://``.
    """
    host, path = (F.coalesce(F.regexp_extract(url, "(?s)^.*?://([^/?#]*)([^?#]*)", part), F.lit("")) for part in (1, 2))
    return _lower(host), path


def _key(labels: Column, count: Column, path: Column) -> Column:
    """The key of the domain that the first ``count`` labels name, last label first."""
    return F.concat(F.array_join(F.slice(labels, 1, count), "."), F.lit(AFTER_HOST), path)


def _labels(host: Column) -> Column:
    return F.reverse(F.split(host, r"\."))


def _sweep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The longest rule that fits each key, from keys in their order; the rules
    open at the start of a range come first in it."""
    current, open_rules = None, []
    for batch in batches:
        fits = []
        for place, key, host, path, rule, verdict in zip(*(batch[c].to_pylist() for c in ("range", "key", "host", "path", "rule", "verdict"))):
            if place != current:
                current, open_rules = place, []
            while open_rules and not key.startswith(open_rules[-1][0]):
                open_rules.pop()
            if rule is not None:
                open_rules.append((key, len(rule), len(host), rule, verdict))
            elif open_rules:
                fits.append((host, path, *open_rules[-1][1:]))
        if fits:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*fits)], ["host", "path", "length", "host_length", "rule", "verdict"])


def longest_rules(urls: DataFrame, rules: DataFrame) -> DataFrame:
    """``host``, ``path``, ``rule`` and ``verdict`` of the rows of ``urls`` (host
    and path, each pair once) that a rule fits."""
    known = rules.select(_lower(F.col("host")).alias("host"), "path", "verdict").dropna().groupBy("host", "path").agg(F.max("verdict").alias("verdict"))
    labels = _labels(F.col("host"))
    known = stored(known.select(_key(labels, F.size(labels), F.col("path")).alias("key"), "host", "path", F.concat("host", "path").alias("rule"), "verdict"), "rules")
    # No rule fits a domain of more labels than the longest rule has.
    most = known.agg(F.max(F.size(_labels(F.col("host"))))).first()[0] or 0
    domains = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most))), lambda n: _key(labels, n, F.col("path")))
    asked = urls.select("host", "path", F.explode(domains if most else F.array().cast("array<string>")).alias("key"))
    # With the host at its end, a key that very many urls share can be cut anywhere.
    asked = stored(asked.withColumn("key", F.concat("key", F.lit("\0"), "host")), "url_keys")

    count = asked.count()
    ranges = max(urls.sparkSession.sparkContext.defaultParallelism, -(-count // RANGE_KEYS))
    seen = asked.where(F.pmod(F.xxhash64("key"), F.lit(max(1, count // (ranges * LOOKED_AT)))) == 0)
    looked_at = sorted(row.key for row in seen.select("key").collect())
    limits = looked_at[LOOKED_AT::LOOKED_AT]

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """A url's key goes to one range, a rule to all that its interval meets."""
        for batch in batches:
            keys, of_rule = batch["key"].to_pylist(), batch["rule"].is_valid().to_pylist()
            first = [bisect_right(limits, key) for key in keys]
            last = [bisect_right(limits, key + LAST) if rule else at for key, rule, at in zip(keys, of_rule, first)]
            rows = pa.array([i for i, (a, b) in enumerate(zip(first, last)) for _ in range(a, b + 1)], pa.int64())
            places = pa.array([at for a, b in zip(first, last) for at in range(a, b + 1)], pa.int32())
            yield pa.RecordBatch.from_arrays([*batch.take(rows).columns, places], [*batch.schema.names, "range"])

    schema = "key string, host string, path string, rule string, verdict string"
    placed = known.unionByName(asked, allowMissingColumns=True).select("key", "host", "path", "rule", "verdict").mapInArrow(place, f"{schema}, range int")
    fits = placed.repartition("range").sortWithinPartitions("range", "key").mapInArrow(_sweep, "host string, path string, length long, host_length long, rule string, verdict string")
    return fits.groupBy("host", "path").agg(F.max(F.struct("length", "host_length", "rule", "verdict")).alias("best")).select("host", "path", "best.rule", "best.verdict")


def judge_urls(pages: DataFrame, rules: DataFrame, *, url_col: str = "url", otherwise: str = "allow") -> DataFrame:
    """``pages`` with ``host`` and ``path`` of their url, the ``rule`` that
    decides on it (host and path in one) and its ``verdict``.

    ``rules`` has the columns ``host``, ``path`` and ``verdict``.  A rule fits its
    host and all subdomains where the url's path starts with its own; the longest
    rule wins, at equal lengths that of the longer host.  Where nothing fits, the
    rule is null and the verdict ``otherwise``.  Of two verdicts for one rule the
    greater text counts, so ``block`` beats ``allow``; rules with a null are left
    out.  The new columns take the place of any of that name.

    Equal urls are judged once.
    """
    host, path = split_url(F.col(url_col))
    new = ("host", "path", "rule", "verdict")
    split = pages.select(*[F.col(f"`{c}`") for c in pages.columns if c.lower() not in new], host.alias("host"), path.alias("path"))
    found = stored(longest_rules(split.select("host", "path").distinct(), rules), "judged")
    return split.join(found, ["host", "path"], "left").select(*split.columns, "rule", F.coalesce("verdict", F.lit(otherwise)).alias("verdict"))
