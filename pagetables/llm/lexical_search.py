"""Ranked lexical search for a set of item texts, by scanning all documents.

An automaton of all the items' terms, each guarded by word borders, finds and counts them in the
documents' text directly, so no index of the documents is built. One scan counts in how many
documents each term stands; a second one scores the documents and keeps the best ones per item.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from pagetables.llm.wordhash import WORD_BYTES, text_slices, utf8_buffer, word_spans

#: Item text that one automaton takes. More items are searched in blocks, each with two scans.
BLOCK_BYTES = 4 << 20
#: Scores held at a time, for some documents and all items of a block.
CELLS = 1 << 21
#: Groups in which the best rows of the tasks are ranked first.
SALTS = 256


@dataclass(frozen=True)
class Terms:
    """The distinct terms of some items. Those of term i are items[at[i]:at[i + 1]], as places in item_ids."""

    automaton: ahocorasick.Automaton
    item_ids: pa.Array
    at: np.ndarray
    items: np.ndarray


def _words(text: str | None) -> set[bytes]:
    return set((text or "").encode().translate(WORD_BYTES.tobytes()).split(b"\0")) - {b""}


def terms_of(items: pa.Table) -> Terms:
    """Terms of the items; rows with equal item_id are one item, also those without."""
    held: dict = {}
    for item, text in zip(items["item_id"].to_pylist(), items["text"].to_pylist()):
        held.setdefault(item, set()).update(_words(text))
    automaton, number = ahocorasick.Automaton(), {}
    pairs = [(number.setdefault(word, len(number)), i) for i, words in enumerate(held.values()) for word in sorted(words)]
    for word, i in number.items():
        automaton.add_word(f"\0{word.decode('latin-1')}\0", i)
    automaton.make_automaton()
    pairs = np.array(sorted(pairs), np.int64).reshape(-1, 2)
    return Terms(automaton, pa.array(list(held), items["item_id"].type), np.searchsorted(pairs[:, 0], np.arange(len(number) + 1)), pairs[:, 1])


def term_counts(column: pa.Array, automaton: ahocorasick.Automaton) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """For each slice of texts: its first text, their numbers of words, then text, term and times of each term found."""
    data, offsets = utf8_buffer(column)
    for first, last in text_slices(offsets):
        own = offsets[first : last + 1] - offsets[first]
        mapped, _, _, at = word_spans(data[offsets[first] : offsets[last]], own)
        guarded = np.insert(mapped, own, 0).tobytes().decode("latin-1")
        ends, found = np.fromiter(chain.from_iterable(automaton.iter(guarded)) if len(automaton) else (), np.int64).reshape(-1, 2).T
        text = np.searchsorted(own + np.arange(last - first + 1), ends) - 1
        keys, times = np.unique(text * len(automaton) + found, return_counts=True)
        text, term = np.divmod(keys, max(1, len(automaton)))
        yield first, np.diff(at), text, term, times


def corpus_counts(docs: DataFrame, terms) -> tuple[int, int, np.ndarray]:
    """Documents with words, the words of all documents, and how many documents hold each term."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = terms.value.automaton
        total = np.zeros(len(automaton) + 2, np.int64)
        for batch in batches:
            for _, n_words, _, term, _ in term_counts(batch.column(0), automaton):
                total[:-2] += np.bincount(term, minlength=len(automaton))
                total[-2:] += np.count_nonzero(n_words), n_words.sum()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "total"])

    totals = np.zeros(len(terms.value.automaton) + 2, np.int64)
    for term, total in docs.select("text").mapInArrow(count, "term long, total long").groupBy("term").agg(F.sum("total")).collect():
        totals[term] = total
    return int(totals[-2]), int(totals[-1]), totals[:-2]


def _scores(terms: Terms, weights: np.ndarray, scale: np.ndarray, text: np.ndarray, term: np.ndarray, times: np.ndarray) -> np.ndarray:
    """Scores of texts (rows) for all items. scale is each text's measure of length."""
    scores = np.zeros(len(scale) * len(terms.item_ids), np.int64)
    part = weights[term] * (1_000_000_000 * times // (1000 * times + 8 * scale[text]))
    n_items = np.diff(terms.at)[term]
    item = terms.items[np.repeat(terms.at[term] - np.cumsum(n_items) + n_items, n_items) + np.arange(n_items.sum())]
    np.add.at(scores, np.repeat(text * len(terms.item_ids), n_items) + item, np.repeat(part, n_items))
    return scores.reshape(len(scale), -1)


def _best(rows: pa.Table, top: int) -> pa.Table:
    """The first rows of each item: highest score, then least doc_id."""
    rows = rows.take(pc.sort_indices(rows, sort_keys=[("item", "ascending"), ("score", "descending"), ("doc_id", "ascending")]))
    item = rows["item"].to_numpy()
    return rows.filter(pa.array(np.arange(len(item)) - np.searchsorted(item, item) < top))


def _search_block(items: DataFrame, docs: DataFrame, top: int) -> DataFrame:
    terms = docs.sparkSession.sparkContext.broadcast(terms_of(items.toArrow()))
    n_docs, n_words, held = corpus_counts(docs, terms)
    weights = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held + 1))).astype(np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own, best = terms.value, None
        floor = np.ones(len(own.item_ids), np.int64)  # what a score must reach to be among the best so far
        rows = max(1, CELLS // max(1, len(own.item_ids)))
        for batch in batches:
            for first, length, text, term, times in term_counts(batch.column(1), own.automaton):
                scale = 10 + 90 * length * n_docs // max(1, n_words)
                for start in range(0, len(length), rows):
                    part = slice(*np.searchsorted(text, (start, start + rows)))
                    scores = _scores(own, weights, scale[start : start + rows], text[part] - start, term[part], times[part])
                    if len(scores) > top:
                        floor = np.maximum(floor, np.partition(scores, -top, axis=0)[-top])
                    doc, item = np.nonzero(scores >= floor)
                    if len(doc):
                        found = pa.table({"item": item, "score": scores[doc, item], "doc_id": batch.column(0).take(pa.array(first + start + doc))})
                        best = _best(pa.concat_tables([best, found]) if best else found, top)
                        last = np.flatnonzero(np.bincount(best["item"].to_numpy(), minlength=len(floor)) == top)
                        floor[last] = np.maximum(floor[last], best["score"].to_numpy()[np.searchsorted(best["item"].to_numpy(), last, side="right") - 1])
        if best:
            yield from pa.table({"item_id": own.item_ids.take(best["item"].combine_chunks()), "doc_id": best["doc_id"], "score": best["score"]}).combine_chunks().to_batches()

    return docs.select("doc_id", "text").mapInArrow(search, _schema(items, docs))


def _schema(items: DataFrame, docs: DataFrame) -> T.StructType:
    return T.StructType([T.StructField("item_id", items.schema["item_id"].dataType), T.StructField("doc_id", docs.schema["doc_id"].dataType), T.StructField("score", T.LongType())])


def search(items: DataFrame, docs: DataFrame, top: int = 10) -> DataFrame:
    """item_id, rank, doc_id and score of the top documents for each item with a score above 0.

    Terms are runs of letters, digits and characters beyond ASCII, A-Z lower-cased. A term weighs
    more the fewer documents hold it; repeats in a document add less and less, and count for less
    in long documents. Equal scores rank by ascending doc_id, a null last. Null or empty texts have
    no terms: such documents are never found, such items find nothing. Items with equal item_id
    are one item; one item's distinct terms must fit into memory. Other columns are left out.
    """
    items = items.select("item_id", "text").filter(F.octet_length("text") > 0)
    blocks = (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // BLOCK_BYTES + 1
    found = docs.sparkSession.createDataFrame([], _schema(items, docs))
    for block in range(blocks):
        found = found.union(_search_block(items.filter(F.pmod(F.xxhash64("item_id"), F.lit(blocks)) == block), docs, top))
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    salt = F.pmod(F.xxhash64("doc_id"), F.lit(SALTS))
    for groups in (["item_id", salt], ["item_id"]):
        found = found.withColumn("rank", F.row_number().over(Window.partitionBy(*groups).orderBy(*order))).filter(F.col("rank") <= top)
    return found.select("item_id", "rank", "doc_id", "score")
