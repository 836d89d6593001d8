"""SimHash near-duplicates, found through one-wildcard variants of fingerprint segments.

64 bits are cut into so few segments that of two fingerprints to be linked, one segment
differs by at most one bit. Such segments agree once that bit is masked, so every
fingerprint is filed once per bit, without that bit, and those filed together are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.operators.components import components
from pagetables.sources.storage import checkpointed, written

SEED = 42
#: Groups of up to so many fingerprints are compared by shifted arrays, larger ones by a search that skips what it has reached.
SMALL_GROUP = 32


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Bit i is set if over half of the shingles' hashes have it; 0 without words.

    A-Z are lower-cased, ASCII white space separates words, repeated shingles count each time.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(word) + 1 for word in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    n = max(1, len(words) - shingle_words + 1)
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], SEED) for a, b in zip(starts[:n].tolist(), ends[-n:].tolist())], ">u8")
    counts = np.zeros(64, np.int64)
    for block in range(0, n, 1 << 16):
        counts += np.unpackbits(hashes[block : block + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int(np.packbits(2 * counts > n).view(">u8")[0])


def with_fingerprints(docs: DataFrame, shingle_words: int, column: str = "fingerprint") -> DataFrame:
    """docs with the fingerprint of each whole text as a signed long; null counts as empty."""

    @F.arrow_udf("long")
    def fingerprints(text: pa.Array) -> pa.Array:
        values = (fingerprint(value.as_buffer().to_pybytes() if value.is_valid else b"", shingle_words) for value in text)
        return pa.array(np.fromiter(values, np.uint64, len(text)).view(np.int64))

    return docs.withColumn(column, fingerprints("text"))


def wildcard_variants(prints: DataFrame, most_bits: int) -> DataFrame:
    """place and fingerprint: where to file each fingerprint, once per bit, with that bit masked."""
    segments = most_bits // 2 + 1  # then one of them has most_bits // segments = 1 differing bit at most
    edges = [round(64 * i / segments) for i in range(segments + 1)]
    variants = [(bit, low, ((1 << high - low) - 1) & ~(1 << bit - low)) for low, high in zip(edges, edges[1:]) for bit in range(low, high)]
    places = F.array(*(F.struct(F.lit(bit).alias("bit"), F.lit(low).alias("low"), F.lit(mask).cast("long").alias("mask")) for bit, low, mask in variants))
    value = F.expr("shiftrightunsigned(fingerprint, variant.low)").bitwiseAND(F.col("variant.mask"))
    return prints.withColumn("variant", F.explode(places)).select("variant.bit", value.alias("value"), "fingerprint")


def _group_links(prints: np.ndarray, starts: np.ndarray, ends: np.ndarray, most_bits: int) -> Iterator[np.ndarray]:
    """Links within groups of distinct fingerprints that connect what all close pairs would connect."""
    sizes = ends - starts
    small = sizes <= SMALL_GROUP
    for step in range(1, int(sizes[small].max(initial=1))):
        wide = small & (sizes > step)
        first = np.repeat(starts[wide], sizes[wide] - step)
        ranks = np.arange(len(first)) - np.repeat(np.cumsum(sizes[wide] - step) - (sizes[wide] - step), sizes[wide] - step)
        a, b = prints[first + ranks], prints[first + ranks + step]
        near = np.bitwise_count(a ^ b) <= most_bits
        yield np.stack([a[near], b[near]], 1)
    for start, end in zip(starts[~small], ends[~small]):
        left = prints[start:end]
        while len(left):
            root, reached, left = left[0], [left[0]], left[1:]
            members = []
            while reached and len(left):
                near = np.bitwise_count(left ^ reached.pop()) <= most_bits
                if near.any():
                    reached.extend(left[near])
                    members.append(left[near])
                    left = left[~near]
            if members:
                members = np.concatenate(members)
                yield np.stack([np.full(len(members), root), members], 1)


def close_links(prints: DataFrame, most_bits: int) -> DataFrame:
    """Links (node, other) that connect all fingerprints differing in at most most_bits bits.

    prints has distinct fingerprints. Within a group filed at one place, links form a tree per
    cluster, so their number grows with the fingerprints, not with their pairs.
    """

    def link(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = np.zeros((3, 0), np.int64)
        for batch in batches:
            rows = np.concatenate([rest, np.stack([batch.column(i).to_numpy().astype(np.int64) for i in range(3)])], axis=1)
            edges = np.flatnonzero((rows[:2, 1:] != rows[:2, :-1]).any(0)) + 1
            cut = int(edges[-1]) if len(edges) else 0  # the last group may go on in the next batch
            yield from links(rows[2, :cut], edges[:-1])
            rest = rows[:, cut:]
        yield from links(rest[2], np.zeros(0, np.int64))

    def links(filed: np.ndarray, edges: np.ndarray) -> Iterator[pa.RecordBatch]:
        if len(filed) > 1:
            found = list(_group_links(filed.view(np.uint64), np.append(0, edges), np.append(edges, len(filed)), most_bits))
            pairs = np.unique(np.concatenate([np.zeros((0, 2), np.uint64), *found]), axis=0).view(np.int64)
            yield pa.RecordBatch.from_arrays([pa.array(pairs[:, 0]), pa.array(pairs[:, 1])], ["node", "other"])

    filed = wildcard_variants(prints, most_bits).repartition("bit", "value").sortWithinPartitions("bit", "value")
    return filed.mapInArrow(link, "node long, other long").distinct()


def near_duplicates(docs: DataFrame, shingle_words: int, most_bits: int) -> DataFrame:
    """doc_id, fingerprint (signed long) and component_id of every row of docs (doc_id, text).

    Documents link if their fingerprints differ in at most most_bits bits; component_id is the
    smallest doc_id that links reach, the document itself included. Repeated rows stay. A null
    doc_id is never the smallest unless its group has no other.
    """
    prints = checkpointed(with_fingerprints(docs.select("doc_id", "text"), shingle_words).select("doc_id", "fingerprint"))
    first = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    groups = components(close_links(first.select("fingerprint"), most_bits))
    # Written tables: Spark knows their sizes, and splits joins where one group or fingerprint has very many rows.
    rooted = written(first.join(groups, first.fingerprint == groups.node, "left").select("fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")))
    smallest = written(rooted.groupBy("root").agg(F.min("first").alias("component_id")))
    named = written(rooted.join(smallest, "root").select("fingerprint", "component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
