"""Benchmark passages in documents: each shard of text gets an FM-index, searched for all test phrases."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pagetables.llm.fmindex import FMIndex
from pagetables.llm.wordhash import hashed_words

#: Text of benchmark items searched for at a time; more items take more passes over the documents.
BLOCK_BYTES = 16 << 20
SPANS = "array<struct<first: int, last: int>>"


@dataclass
class Phrases:
    """Windows of benchmark words as ids; words holds the sorted word hashes, id i + 1 being words[i]."""

    words: np.ndarray
    windows: np.ndarray
    lengths: np.ndarray
    windows_at: np.ndarray
    items: np.ndarray
    names: list[str | None]


def phrases_of(names: list[str | None], texts: pa.Array, window: int) -> Phrases:
    """Distinct windows of consecutive words; a shorter text is one window. items[windows_at[w]:windows_at[w + 1]] have window w."""
    slices = [(first, hashes, at) for first, _, hashes, at in hashed_words(texts)]
    words = np.unique(np.concatenate([np.zeros(0, np.uint64), *(x[1] for x in slices)]))
    rows, items = [np.zeros((0, window), np.int64)], [np.zeros(0, np.int64)]
    for first, hashes, at in slices:
        ids = np.append(np.searchsorted(words, hashes) + 1, np.zeros(window, np.int64))
        count = np.diff(at)
        n = np.where(count > 0, np.maximum(count - window + 1, 1), 0)
        item = np.repeat(np.arange(len(n)), n)
        start = at[item] + np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
        place = start[:, None] + np.arange(window)
        rows.append(np.where(place < at[item + 1][:, None], ids[place], 0))
        items.append(item + first)
    windows, which = np.unique(np.concatenate(rows), axis=0, return_inverse=True)
    order = np.argsort(which, kind="stable")
    return Phrases(words, windows, (windows > 0).sum(1), np.searchsorted(which[order], np.arange(len(windows) + 1)), np.concatenate(items)[order], names)


def _lists(at: np.ndarray, values: pa.Array) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(at, pa.int32()), values)


def find_phrases(texts: pa.Array, phrases: Phrases) -> pa.Array:
    """For each text: n_words, the merged spans of words inside any window's occurrence, and the items found."""
    parts = []
    shortest = int(phrases.lengths.min(initial=1 << 30))
    for _, _, hashes, at in hashed_words(texts):
        n, n_texts = len(hashes), len(at) - 1
        place = np.minimum(np.searchsorted(phrases.words, hashes), max(0, len(phrases.words) - 1))
        known = phrases.words[place] == hashes if len(phrases.words) else np.zeros(n, bool)
        # Runs of words that occur in the benchmark; other words and the ends of texts can't be inside a match.
        opens = known.copy()
        opens[1:] &= ~known[:-1]
        edges = at[(at > 0) & (at < n)]
        opens[edges] = known[edges]
        start = np.flatnonzero(opens)
        closes = np.zeros(n + 1, bool)
        closes[np.flatnonzero(~known)] = True
        closes[at] = True
        ends = np.flatnonzero(closes)
        end = ends[np.searchsorted(ends, start, side="right")]
        long = end - start >= shortest
        start, size = start[long], (end - start)[long]
        offset = np.cumsum(size + 1) - size - 1
        source = np.repeat(start - offset, size + 1) + np.arange((size + 1).sum())
        runs = np.append(place, 0)[source] + 1
        runs[offset + size] = 0
        phrase, found = FMIndex(runs, len(phrases.words) + 1).search(phrases.windows, phrases.lengths)
        first = source[found]
        change = np.zeros(n + 1, np.int64)
        np.add.at(change, first, 1)
        np.add.at(change, first + phrases.lengths[phrase], -1)
        hit = np.cumsum(change[:-1]) > 0
        opens, closes = hit.copy(), hit.copy()
        opens[1:] &= ~hit[:-1]
        closes[:-1] &= ~hit[1:]
        opens[edges], closes[edges - 1] = hit[edges], hit[edges - 1]
        opens, closes = np.flatnonzero(opens), np.flatnonzero(closes)
        text = np.searchsorted(at, opens, side="right") - 1
        spans = pa.StructArray.from_arrays([pa.array(opens - at[text], pa.int32()), pa.array(closes - at[text], pa.int32())], ["first", "last"])
        pair = np.unique(np.stack([np.searchsorted(at, first, side="right") - 1, phrase], 1), axis=0)
        count = np.diff(phrases.windows_at)[pair[:, 1]]
        item = phrases.items[np.repeat(phrases.windows_at[pair[:, 1]] - np.cumsum(count) + count, count) + np.arange(count.sum())]
        pair = np.unique(np.stack([np.repeat(pair[:, 0], count), item], 1), axis=0)
        names = pa.array([phrases.names[i] for i in pair[:, 1]], pa.string())
        texts_at = np.arange(n_texts + 1)
        parts.append(pa.StructArray.from_arrays([pa.array(np.diff(at)), _lists(np.searchsorted(text, texts_at), spans), _lists(np.searchsorted(pair[:, 0], texts_at), names)], ["n_words", "spans", "items"]))
    return pa.concat_arrays(parts) if parts else pa.array([], pa.struct([("n_words", pa.int64()), ("spans", pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), ("items", pa.list_(pa.string()))]))


def _merged(spans: list[dict]) -> list[dict]:
    out: list[dict] = []
    for span in sorted(spans, key=lambda x: x["first"]):
        if out and span["first"] <= out[-1]["last"] + 1:
            out[-1]["last"] = max(out[-1]["last"], span["last"])
        else:
            out.append(dict(span))
    return out


def _finder(phrases: Broadcast):
    @F.arrow_udf(f"n_words: long, spans: {SPANS}, items: array<string>")
    def find(text: pa.Array) -> pa.Array:
        return find_phrases(text, phrases.value)

    return find


def with_benchmark_hits(docs: DataFrame, benchmark: DataFrame, window: int = 13, column: str = "benchmark_hits") -> DataFrame:
    """docs with a struct of n_words, removal_spans (first and last word, from 0) and items (sorted ids, as strings).

    Words are runs of letters, digits and characters beyond ASCII, A-Z lower-cased. A removal span
    merges the occurrences of any window consecutive words of an item (item_id, text); an item of
    fewer words counts whole. Null or empty texts have no words. Items without an id still mark
    spans but aren't listed; ids that repeat are listed once. A column of that name is replaced.
    """
    benchmark = benchmark.filter(F.octet_length("text") > 0)
    total = benchmark.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = total // BLOCK_BYTES + 1
    found = []
    for block in range(blocks):
        own = benchmark.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block)
        items = own.select(F.col("item_id").cast("string").alias("item_id"), "text").toArrow()
        phrases = phrases_of(items["item_id"].to_pylist(), pa.array(items["text"].to_pylist(), pa.string()), window)
        found.append(_finder(docs.sparkSession.sparkContext.broadcast(phrases))("text"))

    @F.udf(SPANS)
    def merged(spans):
        return _merged([span.asDict() for span in spans])

    return docs.withColumn(column, F.array(*found)).withColumn(
        column,
        F.struct(
            F.col(column)[0].n_words.alias("n_words"),
            (F.col(column)[0].spans if blocks == 1 else merged(F.flatten(F.transform(column, lambda x: x.spans)))).alias("removal_spans"),
            F.array_compact(F.array_sort(F.array_distinct(F.flatten(F.transform(column, lambda x: x["items"]))))).alias("items"),
        ),
    )


def n_removed(spans: Column) -> Column:
    """Number of words in removal spans."""
    return F.aggregate(spans, F.lit(0).cast("long"), lambda total, span: total + span["last"] - span["first"] + 1)
