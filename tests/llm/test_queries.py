"""Every corpus query over stored tables: one row per document or page, with its declared columns."""

import hashlib
import re

import pytest

from pagetables.llm import queries as Q

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
WINDOW = 13
QUERIES = {
    Q.text_fingerprints: ("documents", ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]),
    Q.toxicity_scores: ("documents", ["doc_id", "held_out", "score", "predicted"]),
    Q.benchmark_hits: ("documents", ["doc_id", "n_words", "n_hit", "n_items", "items_sha256", "contaminated"]),
    Q.quality_scores: ("documents", ["doc_id", "held_out", "score", "predicted"]),
    Q.license_labels: ("documents", ["doc_id", "n_words", "n_base", "first_word", "last_word", "base_labels", "labels", "score"]),
    Q.simhash_groups: ("documents", ["doc_id", "fingerprint", "component_id"]),
    Q.document_shards: ("documents", ["doc_id", "size", "text_crc32", "law", "shard", "slot", "grown_shard"]),
    Q.archived_pages: ("pages", ["page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"]),
    Q.packed_documents: ("documents", ["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"]),
    Q.url_verdicts: ("pages", ["page_id", "host", "path", "rule", "verdict"]),
}


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_one_row_for_each_row_of_the_table(spark, data_root, query):
    table, columns = QUERIES[query]
    folder = str(data_root / "sf0.001")
    result = query(spark, folder)
    assert result.columns[: len(columns)] == columns
    key = columns[0]
    rows = result.filter("piece = 0") if "piece" in result.columns else result
    assert sorted(r[0] for r in rows.select(key).collect()) == sorted(r[0] for r in Q.read_table(spark, folder, table).select(key).collect())


def words(text):
    return WORDS.findall(re.sub("[A-Z]+", lambda part: part[0].lower(), text or ""))


def test_benchmark_hits_of_stored_documents(spark, data_root):
    folder = str(data_root / "sf0.001")
    windows = {}
    for item, text in Q.read_table(spark, folder, "benchmark").select("item_id", "text").collect():
        own = words(text)
        for i in range(max(1, len(own) - WINDOW + 1) if own else 0):
            windows.setdefault(tuple(own[i : i + WINDOW]), set()).add(str(item))
    lengths = {len(window) for window in windows}
    expected = {}
    for doc_id, text in Q.read_table(spark, folder, "documents").select("doc_id", "text").collect():
        own, hit, items = words(text), set(), set()
        for n in lengths:
            for i in range(len(own) - n + 1):
                if found := windows.get(tuple(own[i : i + n])):
                    hit.update(range(i, i + n))
                    items |= found
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        expected[doc_id] = (len(own), len(hit), len(items), digest, bool(hit) and 20 * len(hit) >= len(own))
    got = {row[0]: tuple(row)[1:] for row in Q.benchmark_hits(spark, folder).collect()}
    assert got == expected
    assert any(row[-1] for row in expected.values())
