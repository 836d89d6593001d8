"""URL block lists as Bloom filter cascades.

The first filter holds the listed keys. Keys of the corpus that it takes for listed by mistake
go into the second, listed keys that the second takes for mistakes into the third, and so on
until no mistake is left. Over the keys of that corpus the cascade is exact, and pages are
judged without a join.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.llm.wordhash import seeded
from pagetables.sources.storage import checkpointed

BITS_PER_KEY = 8
HASHES = 4


@dataclass
class Level:
    """One Bloom filter; the depth makes its hashes differ from those of the other levels."""

    depth: int
    words: np.ndarray

    def places(self, keys: np.ndarray) -> np.ndarray:
        return np.stack([seeded(keys, self.depth * HASHES + i) % np.uint64(64 * len(self.words)) for i in range(HASHES)])

    def has(self, keys: np.ndarray) -> np.ndarray:
        places = self.places(keys)
        return ((self.words[places >> np.uint64(6)] >> (places & np.uint64(63))) & np.uint64(1)).all(0)


def in_cascade(keys: np.ndarray, levels: list[Level]) -> np.ndarray:
    """Whether keys are listed: the first level that lacks a key decides."""
    listed, open_ = np.zeros(len(keys), bool), np.arange(len(keys))
    for level in levels:
        held = level.has(keys[open_])
        listed[open_[~held]] = level.depth % 2 == 1
        open_ = open_[held]
    listed[open_] = len(levels) % 2 == 1
    return listed


def _fill(keys: DataFrame, depth: int, n_keys: int) -> Level:
    """A filter of all keys (column key): tasks set bits in parts of it, which are then put together."""
    level = Level(depth, np.zeros(n_keys * BITS_PER_KEY // 64 + 1, np.uint64))

    def bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            places = np.unique(level.places(batch.column(0).to_numpy().view(np.uint64)))
            word, start = np.unique(places >> np.uint64(6), return_index=True)
            value = np.bitwise_or.reduceat(np.uint64(1) << (places & np.uint64(63)), start) if len(start) else places
            yield pa.RecordBatch.from_arrays([pa.array(word.view(np.int64)), pa.array(value.view(np.int64))], ["word", "bits"])

    table = keys.select("key").mapInArrow(bits, "word long, bits long").groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    level.words[table["word"].to_numpy()] = table["bits"].to_numpy().view(np.uint64)
    return level


def build_cascade(listed: DataFrame, universe: DataFrame) -> list[Level]:
    """Levels for the listed keys, exact for every key of the universe (both with a long column key).

    Takes about a byte of memory per listed key on the driver and each executor.
    """
    inside = checkpointed(listed.select("key").distinct())
    outside = universe.select("key").distinct().join(inside, "key", "left_anti")
    levels: list[Level] = []
    while n_keys := inside.count():
        levels.append(_fill(inside, len(levels), n_keys))
        latest = levels[-1]

        @F.arrow_udf("boolean")
        def held(key: pa.Array) -> pa.Array:
            return pa.array(latest.has(key.to_numpy().view(np.uint64)))

        inside, outside = checkpointed(outside.filter(held("key"))), inside
    return levels


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host, A-Z lower-cased, and path of a URL; both empty if it is null or has no ://."""
    url = F.coalesce(url, F.lit(""))
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return F.translate(F.regexp_extract(url, "://([^/?#]*)", 1), upper, lower), F.regexp_extract(url, "://[^/?#]*([^?#]*)", 1)


def _keys(host: Column, path: Column, path_lengths: list[int]) -> Column:
    """All rules that could fit: the host and its parent domains, each with the path's beginnings; the longest first."""
    labels = F.split(host, r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    starts = F.array_compact(F.array(*(F.when(F.length(path) >= n, F.substring(path, 1, n)) for n in path_lengths)))
    keys = F.flatten(F.transform(domains, lambda domain: F.transform(starts, lambda start: F.concat(domain, start))))
    longest = F.array_sort(F.transform(keys, lambda key: F.struct((-F.length(key)).alias("size"), key.alias("rule"))))
    return F.transform(longest, lambda key: F.struct(key.rule.alias("rule"), F.xxhash64(key.rule).alias("key")))


def with_verdicts(pages: DataFrame, blocked: list[str], allowed: list[str]) -> DataFrame:
    """pages with host, path, rule and verdict for their url.

    A rule is a domain and the beginning of a path, such as example.com/de/. It fits the domain
    and its subdomains. The longest fitting rule decides; of a rule on both lists the block does.
    Without one, rule is null and the page is allowed. Columns of these names are replaced.
    """
    spark = pages.sparkSession
    lengths = sorted({len(rule) - rule.index("/") for rule in [*blocked, *allowed]})
    host, path = host_and_path(F.col("url"))
    free = "_" * (1 + max(map(len, [*pages.columns, "verdict"])))  # a name that no column has
    tried, found = free + "keys", free + "found"
    parsed = pages.withColumns({"host": host, "path": path}).withColumn(tried, _keys(F.col("host"), F.col("path"), lengths))
    universe = checkpointed(parsed.select(F.explode(f"{tried}.key").alias("key")).distinct())
    lists = []
    for rules in (blocked, allowed):
        listed = spark.createDataFrame([(rule,) for rule in rules], "rule string").select(F.xxhash64("rule").alias("key"))
        lists.append(build_cascade(listed, universe))
    cascades = spark.sparkContext.broadcast(lists)

    @F.arrow_udf("struct<place: int, blocked: boolean>")
    def decide(keys: pa.Array) -> pa.Array:
        flat, sizes = keys.flatten().to_numpy().view(np.uint64), keys.value_lengths().fill_null(0).to_numpy()
        block, allow = (in_cascade(flat, levels) for levels in cascades.value)
        home = np.repeat(np.arange(len(sizes)), sizes)
        found = np.flatnonzero(block | allow)
        row, first = np.unique(home[found], return_index=True)
        place, is_block = np.zeros(len(sizes), np.int32), np.zeros(len(sizes), bool)
        place[row] = found[first] - (np.cumsum(sizes) - sizes)[row] + 1
        is_block[row] = block[found[first]]
        return pa.StructArray.from_arrays([pa.array(place), pa.array(is_block)], ["place", "blocked"])

    rule = F.when(F.col(f"{found}.place") > 0, F.get(F.col(f"{tried}.rule"), F.col(f"{found}.place") - 1))
    decided = parsed.withColumn(found, decide(F.col(f"{tried}.key")))
    return decided.withColumns({"rule": rule, "verdict": F.when(F.col(f"{found}.blocked"), "block").otherwise("allow")}).drop(tried, found)
