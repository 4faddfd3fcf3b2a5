"""URL rules tested with cascades of Bloom filters.

A cascade stores a list of keys so that every key occurring in a corpus is
answered exactly and without a join.  The first filter holds the listed keys.
The second holds the corpus keys that the first accepts wrongly, the third the
listed keys that the second accepts wrongly, and so on until none is left.

The first filter's error rate is set to listed / corpus keys.  About as many
false positives as listed keys are expected then, so that the size of the whole
cascade follows the rule list and only the logarithm of the corpus.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.words import mix

#: Rules of one verdict that a cascade may hold: about 9 bytes each are broadcast.
MAX_LISTED = 20_000_000
MAX_LEVELS = 100


def _places(hashes: np.ndarray, level: int, bits: int, probes: int) -> np.ndarray:
    """Bit positions of each key, one row per key; ``hashes`` holds two numbers per key."""
    first, second = mix(hashes[:, 0] + np.uint64(level)), mix(hashes[:, 1] + np.uint64(level))
    steps = np.arange(probes, dtype=np.uint64)
    return (first[:, None] + steps * (second[:, None] | np.uint64(1))) % np.uint64(bits)


@dataclass(frozen=True)
class BloomCascade:
    """Alternating filters: even levels hold listed keys, odd levels false positives."""

    levels: list[tuple[np.ndarray, int, int]]

    def accepts(self, level: int, hashes: np.ndarray) -> np.ndarray:
        """Keys that one level's filter accepts."""
        packed, bits, probes = self.levels[level]
        at = _places(hashes, level, bits, probes)
        return ((packed[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)

    def contains(self, hashes: np.ndarray) -> np.ndarray:
        """Whether each corpus key is listed: decided by the first level that rejects it."""
        listed = np.zeros(len(hashes), bool)
        left = np.arange(len(hashes))
        for level in range(len(self.levels)):
            passed = self.accepts(level, hashes[left])
            listed[left[~passed]] = level % 2 == 1
            left = left[passed]
        listed[left] = len(self.levels) % 2 == 1
        return listed


def _filter(hashes: np.ndarray, level: int, rate: float) -> tuple[np.ndarray, int, int]:
    probes = max(1, round(-np.log2(rate)))
    bits = max(64, int(np.ceil(len(hashes) * probes / np.log(2))))
    packed = np.zeros(bits, bool)
    packed[_places(hashes, level, bits, probes).ravel()] = True
    return np.packbits(packed, bitorder="little"), bits, probes


def _hashes(key: Column) -> Column:
    """Two independent hashes of a key, as an array."""
    return F.array(F.xxhash64(key), F.xxhash64(key, F.lit("second")))


def _collected(keys: DataFrame, most: int) -> np.ndarray:
    rows = keys.select(_hashes(F.col("key")).alias("h")).limit(most + 1).toPandas()["h"]
    if len(rows) > most:
        raise ValueError(f"more than {most} keys; split the rule list")
    return np.array(rows.to_list(), np.int64).reshape(-1, 2).astype(np.uint64)


def build_cascade(listed: DataFrame, corpus: DataFrame, corpus_size: int) -> BloomCascade:
    """Encode the ``key`` column of ``listed`` for exact answers on the keys of ``corpus``.

    ``corpus`` may repeat keys; ``corpus_size`` is at least their number.
    Only keys that the first filter accepts are compared with the list.
    """
    listed = listed.select("key").where(F.col("key").isNotNull()).distinct()
    inside = _collected(listed, MAX_LISTED)
    if not len(inside):
        return BloomCascade([])
    rate = min(0.5, max(2.0**-40, len(inside) / max(1, corpus_size)))
    cascade = BloomCascade([_filter(inside, 0, rate)])

    @F.pandas_udf("boolean")
    def accepted(hashes: pd.Series) -> pd.Series:
        pairs = np.array(hashes.to_list(), np.int64).reshape(-1, 2).astype(np.uint64)
        return pd.Series(cascade.accepts(0, pairs))

    wrong = corpus.where(accepted(_hashes(F.col("key")))).select("key").distinct()
    outside = _collected(wrong.join(listed, "key", "left_anti"), 10 * MAX_LISTED)
    while len(outside):
        level = len(cascade.levels)
        if level == MAX_LEVELS:
            raise ValueError("a listed and an unlisted key have equal hashes")
        cascade.levels.append(_filter(outside, level, 0.5))
        inside, outside = outside, inside[cascade.accepts(level, inside)]
    return cascade


def host_and_path(url: str | Column) -> tuple[Column, Column]:
    """Host (A to Z in lower case) and path of a URL; both empty without ``://``."""
    column = F.coalesce(F.col(url) if isinstance(url, str) else url, F.lit(""))
    host = F.regexp_extract(column, r"://([^/?#]*)", 1)
    path = F.regexp_extract(column, r"://[^/?#]*([^?#]*)", 1)
    return F.translate(host, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"), path


def _candidates(path_lengths: list[int], most_labels: int) -> Column:
    """Rule keys that could fit a (host, path), longest first, given the sizes that rules have."""
    labels = F.split("host", r"\.")
    longest = F.greatest(F.lit(1), F.size(labels) - most_labels + 1)
    ends = F.transform(
        F.sequence(longest, F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    lengths = F.filter(F.array(*map(F.lit, path_lengths)), lambda n: n <= F.length("path"))
    keys = F.flatten(
        F.transform(ends, lambda end: F.transform(lengths, lambda n: F.concat(end, F.substring(F.col("path"), F.lit(1), n))))
    )
    ranked = F.array_sort(F.transform(keys, lambda k: F.struct((-F.length(k)).alias("n"), k.alias("k"))))
    return F.transform(ranked, lambda x: x["k"])


def judge(pages: DataFrame, rules: DataFrame, url_col: str = "url") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to each page.

    ``rules`` has the columns ``host``, ``path`` and ``verdict`` (allow or
    block).  A rule fits its host and every subdomain if the URL's path starts
    with the rule's path.  The longest fitting rule decides (host and path
    together; of equally long ones the alphabetically first, and block if a
    rule has both verdicts).  A page that no rule fits is on neither list and
    is allowed, with a null ``rule``; so are null URLs.
    """
    spark: SparkSession = pages.sparkSession
    rules = rules.select(
        "verdict",
        F.length("path").alias("length"),
        F.size(F.split("host", r"\.")).alias("labels"),
        F.concat("host", "path").alias("key"),
    ).where("key is not null")
    sizes = rules.groupBy("length").agg(F.max("labels").alias("labels")).orderBy("length").collect()
    host, path = host_and_path(url_col)
    pages = pages.withColumns({"host": host, "path": path})
    if not sizes:
        return pages.withColumns({"rule": F.lit(None).cast("string"), "verdict": F.lit("allow")})
    pages = pages.withColumn("_keys", _candidates([r["length"] for r in sizes], max(r["labels"] for r in sizes)))
    size = pages.agg(F.coalesce(F.sum(F.size("_keys")), F.lit(0))).first()[0]
    corpus = pages.select(F.explode("_keys").alias("key"))
    lists = {v: build_cascade(rules.where(F.col("verdict") == v), corpus, size) for v in ("block", "allow")}
    shared = spark.sparkContext.broadcast(lists)

    @F.pandas_udf("place int, verdict string")
    def longest(hashes: pd.Series) -> pd.DataFrame:
        counts = hashes.map(len).to_numpy() // 2
        flat = np.concatenate([np.zeros(0, np.int64), *hashes]).reshape(-1, 2).astype(np.uint64)
        block, allow = (shared.value[v].contains(flat) for v in ("block", "allow"))
        hits = np.flatnonzero(block | allow)
        rows = np.repeat(np.arange(len(counts)), counts)[hits]
        rows, first = np.unique(rows, return_index=True)
        hits = hits[first]
        place, verdict = np.zeros(len(counts), np.int32), np.full(len(counts), "allow", object)
        place[rows] = hits - (np.cumsum(counts) - counts)[rows] + 1
        verdict[rows] = np.where(block[hits], "block", "allow")
        return pd.DataFrame({"place": place, "verdict": verdict})

    found = longest(F.flatten(F.transform("_keys", _hashes)))
    rule = F.when(F.col("_found.place") > 0, F.get("_keys", F.col("_found.place") - 1))
    return (
        pages.withColumn("_found", found)
        .withColumns({"rule": rule, "verdict": F.col("_found.verdict")})
        .drop("_keys", "_found")
    )
