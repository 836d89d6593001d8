"""I-Match fingerprints: hashes of a text's terms that are neither common nor rare in the corpus.

The lexicon holds the terms whose inverse document frequency lies in a band. Random subsets of
it, from an eighth of it down to small shares, each give one hash of the text's distinct terms in the subset,
so small edits change few of the hashes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pagetables.llm.wordhash import hashed_words, mix, seeded, text_slices, utf8_buffer

#: Subsets: one of each share (as a power of 1/2) per seed.
SEEDS = 8
HALVINGS = (3, 5, 7, 9)
N_HASHES = SEEDS * len(HALVINGS)
TERM_BITS = np.uint64(48)


def distinct_terms(column: pa.Array) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """For each slice of texts: its range, each text's distinct terms in order, as 48-bit hashes, and the texts' offsets into them."""
    for first, last, hashes, at in hashed_words(column):
        text = np.repeat(np.arange(last - first, dtype=np.uint64), np.diff(at))
        terms = np.sort(text << TERM_BITS | hashes >> np.uint64(16))
        terms = terms[np.diff(terms, prepend=~terms[:1]) != 0]
        yield first, last, terms & np.uint64((1 << 48) - 1), np.searchsorted(terms >> TERM_BITS, np.arange(last - first + 1, dtype=np.uint64))


def lexicon(docs: DataFrame, least_idf: float = 2.0, most_idf: float = 7.0) -> np.ndarray:
    """Sorted hashes of the terms with ln(documents / documents with the term) in the band, over all documents.

    A term within the band is in at least exp(-most_idf) of the documents. So the lexicon has at
    most exp(most_idf), about 1,100, times as many terms as a document has on average, whatever
    the size of the corpus.
    """

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [terms for _, _, terms, _ in distinct_terms(batch.column(0))]
            terms, times = np.unique(np.concatenate([np.zeros(0, np.uint64), *found]), return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(terms.view(np.int64)), pa.array(times)], ["term", "texts"])

    n = max(1, docs.count())
    low, high = n * np.exp(-most_idf), n * np.exp(-least_idf)
    texts = docs.select("text").mapInArrow(counts, "term long, texts long").groupBy("term").agg(F.sum("texts").alias("texts"))
    return np.sort(texts.filter(F.col("texts").between(float(low), float(high))).select("term").toArrow()["term"].to_numpy().view(np.uint64))


def fingerprints(column: pa.Array, terms_kept: np.ndarray, least_terms: int = 4) -> np.ndarray:
    """One row of N_HASHES 32-bit hashes per text; 0 where a subset has none of its terms.

    Texts with fewer than least_terms in the lexicon are hashed by all their terms. If all subsets
    miss a text, each seed's largest one takes all of its terms, so only texts without words have no hash.
    """
    parts = [np.zeros((0, N_HASHES), np.uint32)]
    for first, last, terms, at in distinct_terms(column):
        place = np.minimum(np.searchsorted(terms_kept, terms), max(0, len(terms_kept) - 1))
        kept = terms_kept[place] == terms if len(terms_kept) else np.zeros(len(terms), bool)
        before = np.concatenate([[0], np.cumsum(kept)])
        few = before[at[1:]] - before[at[:-1]] < least_terms
        kept |= np.repeat(few, np.diff(at))
        at = np.concatenate([[0], np.cumsum(kept)])[at]
        terms, out = terms[kept], np.zeros((last - first, N_HASHES), np.uint32)
        for seed in range(SEEDS):
            lots = seeded(terms, seed)
            for i, halvings in enumerate(HALVINGS):
                own = np.flatnonzero(lots >> np.uint64(64 - halvings) == 0)
                sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mix(lots[own]), dtype=np.uint64)])
                ends = np.searchsorted(own, at)
                hashes = (sums[ends[1:]] - sums[ends[:-1]] >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
                out[:, seed * len(HALVINGS) + i] = np.where(ends[1:] > ends[:-1], hashes, 0)
        missed = ~out.any(1) & (at[1:] > at[:-1])
        terms, ends = terms[np.repeat(missed, np.diff(at))], np.cumsum(np.diff(at)[missed])
        for seed in range(SEEDS if missed.any() else 0):
            sums = np.cumsum(mix(seeded(terms, seed)), dtype=np.uint64)[ends - 1]
            out[missed, seed * len(HALVINGS)] = (np.diff(sums, prepend=np.uint64(0)) >> np.uint64(32)).astype(np.uint32) | np.uint32(1)
        parts.append(out)
    return np.concatenate(parts)


def likeness(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal hashes among the subsets in which either text has terms; 1 if neither has any."""
    either = ((a | b) != 0).sum(1)
    return np.where(either > 0, ((a == b) & (a != 0)).sum(1) / np.maximum(either, 1), 1.0)


def _hex(rows: np.ndarray) -> list[str]:
    return [row.tobytes().hex() for row in rows.astype(">u4")]


def _in_order(docs: DataFrame) -> DataFrame:
    """docs in runs of ascending doc_id, each ended by a copy of the next run's first row (carried is true).

    Runs are cut at quantiles of doc_id, so that all are about as long; only those cuts and the
    first id of each run pass through the driver. The last run ends with the very first row.
    """
    docs = docs.withColumn("place", F.coalesce(F.col("doc_id").cast("long"), F.lit(-(1 << 63)).cast("long")))
    n_runs = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cuts = sorted(set(docs.stat.approxQuantile("place", [i / n_runs for i in range(1, n_runs)], 0.2 / n_runs)))
    run = F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= F.col("place"))) if cuts else F.lit(0)
    docs = docs.withColumn("run", run)
    starts = dict(docs.groupBy("run").agg(F.min("place")).collect())
    runs = sorted(starts)
    before = dict(zip(runs, [runs[-1], *runs[:-1]])) if runs else {}
    every = range(len(cuts) + 1)
    first = F.get(F.array(*(F.lit(starts.get(i)).cast("long") for i in every)), F.col("run"))
    previous = F.get(F.array(*(F.lit(before.get(i)).cast("int") for i in every)), F.col("run"))
    own = F.struct(F.col("run"), F.lit(False).alias("carried"))
    copies = F.when(F.col("place") == first, F.array(own, F.struct(previous.alias("run"), F.lit(True).alias("carried")))).otherwise(F.array(own))
    copied = docs.withColumn("copy", F.explode(copies)).select("copy.run", "copy.carried", "place", "doc_id", "text")
    return copied.repartitionById(len(cuts) + 1, F.col("run")).sortWithinPartitions("carried", "place", "text")


def neighbour_fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of all texts (doc_id, text), of edited texts, and how alike they are.

    In the edited text, the last half of the characters gives way to the first as many of the
    next document by doc_id; after the last comes the first. near_edited compares a text with its
    edited form, near_next with the next document. Null texts count as empty. Documents without
    an id come first; those with equal ids follow each other by text.
    """
    terms = docs.sparkSession.sparkContext.broadcast(lexicon(docs))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = None
        for batch in batches:
            texts = batch.column("text")
            for first, last in text_slices(utf8_buffer(texts)[1]):
                part = pa.Table.from_batches([batch.slice(first, last - first)])
                part = (pa.concat_tables([held, part]) if held else part).combine_chunks()
                held = part.slice(len(part) - 1)
                if len(part) > 1:
                    yield from rows(part)

    def rows(part: pa.Table) -> Iterator[pa.RecordBatch]:
        texts = [text or "" for text in part["text"].to_pylist()]
        edited = [text[: len(text) - len(text) // 2] + after[: len(text) // 2] for text, after in zip(texts, texts[1:])]
        prints = fingerprints(pa.array(texts, pa.large_string()), terms.value)
        edited_prints = fingerprints(pa.array(edited, pa.large_string()), terms.value)
        out = pa.RecordBatch.from_arrays(
            [
                part["doc_id"].combine_chunks()[:-1],
                pa.array([len(text) for text in texts[:-1]], pa.int64()),
                pa.array([hashlib.sha256(text.encode()).hexdigest() for text in edited]),
                pa.array(_hex(prints[:-1])),
                pa.array(_hex(edited_prints)),
                pa.array(likeness(prints[:-1], edited_prints)),
                pa.array(likeness(prints[:-1], prints[1:])),
            ],
            ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"],
        )
        yield out.filter(pa.array(~part["carried"].to_numpy()[:-1].astype(bool)))

    schema = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"
    return _in_order(docs.select("doc_id", "text")).mapInArrow(compare, schema)
