"""Token pieces against the tokenizers library, and places that fill sequences without gaps."""

import bisect

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagetables.llm import packing
from pagetables.llm.queries import tokenizer_rules

#: Made-up texts with what tokenizers treat specially: end marks, runs of spaces, contractions, long words.
TEXTS = [None, "", "a", "It's 3,141 dogs' <|endoftext|> ünï code  \n\n x", " " * 3000 + "x", "ab" * 4000, "word " * 300_000, "漢字かな交じり文 🙂 " * 200, "one two three"]


@pytest.fixture(scope="module")
def rules():
    return tokenizer_rules(name="byte_bpe_50k.json")


def test_pieces_hold_the_ids_of_the_tokenizers_library(spark, monkeypatch, rules):
    monkeypatch.setattr(packing, "PART", 1000)
    library = Tokenizer.from_str(rules)
    for text in TEXTS:
        assert packing.encode(text or "", rules).tolist() == library.encode(text or "", add_special_tokens=False).ids
    docs = spark.createDataFrame([*enumerate(TEXTS), (None, "no id")], "doc_id int, text string").withColumn("ids", F.lit("x"))
    pieces = {}
    for row in packing.token_pieces(docs, rules, capacity=64).orderBy("doc_id", "piece").collect():
        pieces.setdefault(row.doc_id, []).append(row)
    assert set(pieces) == {None, *range(len(TEXTS))}
    for doc_id, rows in pieces.items():
        wanted = [*library.encode("no id" if doc_id is None else TEXTS[doc_id] or "", add_special_tokens=False).ids, 0]
        assert np.concatenate([np.frombuffer(row.ids, "<u4") for row in rows]).tolist() == wanted
        assert [row.piece for row in rows] == list(range(len(rows))) and all(row.length == 64 for row in rows[1:])
        assert [row.start for row in rows] == np.cumsum([0, *(row.length for row in rows)])[:-1].tolist()


def sequences(placed):
    found = {}
    for row in placed.collect():
        found.setdefault(row.sequence_id, []).append((row.offset, row.length))
    for parts in found.values():
        parts.sort()
        assert [offset for offset, _ in parts] == np.cumsum([0, *(length for _, length in parts)])[:-1].tolist()
    return found


def best_fit(lengths, capacity):
    """Sequences that best fit needs when it places piece by piece, longest first."""
    rooms = []
    for length in sorted(map(int, lengths), reverse=True):
        at = bisect.bisect_left(rooms, length)
        room = rooms.pop(at) if at < len(rooms) else capacity
        bisect.insort(rooms, room - length)
    return len(rooms)


def test_every_piece_gets_a_place_and_sequences_are_nearly_full(spark):
    """A third of all pieces has one length."""
    random = np.random.default_rng(1)
    lengths = np.where(random.random(9000) < 0.33, 100, random.integers(1, 257, 9000))
    rows = spark.createDataFrame([(i % 8000, int(length), "kept", i) for i, length in enumerate(lengths)], "doc_id long, length long, slot string, _start int")
    placed = packing.with_places(rows, 256)
    assert sorted(placed.select("_start", "slot").collect()) == [(i, "kept") for i in range(9000)]
    found = sequences(placed)
    assert max(sum(length for _, length in parts) for parts in found.values()) <= 256
    assert lengths.sum() / 256 <= len(found) <= 1.01 * best_fit(lengths, 256)


def test_patterns_find_fits_that_best_fit_alone_misses():
    """Of such lengths, a sequence takes three or four, and best fit seldom picks ones that fill it."""
    lengths = np.random.default_rng(2).integers(500, 800, 50_000)
    sequences = packing.best_plan(np.bincount(lengths, minlength=2049)).sequences
    assert sequences < 0.98 * best_fit(lengths, 2048)


def test_empty_table_needs_no_sequences(spark, rules):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert packing.with_places(packing.token_pieces(docs, rules)).count() == 0
