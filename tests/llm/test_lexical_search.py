"""Ranked search against scores worked out document by document in plain Python."""

import math
import random
import re
from collections import Counter

import pytest

from pagetables.llm import lexical_search

WORD = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")
DOCS = "doc_id long, text string, item_id string, score long, rank int"


def words(text):
    return WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text or ""))


def plain_search(items, docs, top=10):
    counts = [(doc_id, Counter(words(text))) for doc_id, text in docs]
    n_docs, n_words = sum(1 for _, c in counts if c), sum(c.total() for _, c in counts)
    held = Counter(word for _, c in counts for word in c)
    terms = {}
    for item_id, text in items:
        terms.setdefault(item_id, set()).update(words(text))
    found = []
    for item_id, own in terms.items():
        scores = []
        for doc_id, c in counts:
            scale = 10 + 90 * c.total() * n_docs // max(1, n_words)
            score = sum(math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[w] + 1))) * (10**9 * c[w] // (1000 * c[w] + 8 * scale)) for w in own if c[w])
            scores += [(-score, doc_id is None, doc_id or 0)] * (score > 0)
        found += [(item_id, rank, None if nobody else doc_id, -score) for rank, (score, nobody, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return sorted(found, key=str)


def made_up_tables():
    """Made-up texts: words that touch the border of a text, accents, ties, repeated and null rows, one very long text."""
    choose = random.Random(3)
    vocabulary = ["the", "The", "été", "ab", "abc", "bc", "x1", "Straße", "İ", "a-b", "über", *(f"w{i}" for i in range(60))]
    docs = [(i, " ".join(choose.choices(vocabulary, k=choose.randrange(30)))) for i in range(400)]
    docs += [(1000 + i, "abc the abc") for i in range(50)] + [(1000, "abc the abc"), (2000, None), (2001, ""), (2002, "..."), (None, "abc été"), (2003, "ab " * 300_000 + "w7")]
    items = [(1, "ABC, été!"), (2, "the"), (3, None), (4, "--"), (5, "nowhere"), (None, "w1 w2"), (6, "w3"), (6, "w4 w3"), (7, "x1\0ab straße İ")]
    return items, docs


@pytest.mark.parametrize("block_bytes, cells", [(1 << 22, 1 << 21), (20, 64)])
def test_search_equals_a_plain_one(spark, monkeypatch, block_bytes, cells):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    monkeypatch.setattr(lexical_search, "CELLS", cells)
    items, docs = made_up_tables()
    table = spark.createDataFrame([(*doc, "x", 1, 2) for doc in docs], DOCS).repartition(7)
    got = lexical_search.search(spark.createDataFrame(items, "item_id long, text string"), table)
    assert got.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, got.collect()), key=str) == plain_search(items, docs)


def test_empty_tables_find_nothing(spark):
    items, docs = spark.createDataFrame([(1, "a b")], "item_id long, text string"), spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    assert lexical_search.search(items.limit(0), docs).count() == 0
    assert lexical_search.search(items, docs.limit(0)).count() == 0
