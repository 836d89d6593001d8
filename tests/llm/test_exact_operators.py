"""Operators with exact results, against plain Python over small made-up tables with odd rows."""

import hashlib
import json
import os
import random
import re
import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from pagetables.operators.components import components
from pagetables.llm import bpe, decontaminate, license_rules, license_scan, sharding, simhash, url_filter, warc
from pagetables.llm.fmindex import FMIndex

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
SCHEMA = "doc_id long, text string, source string"


def words(text):
    return WORDS.findall(re.sub("[A-Z]+", lambda part: part[0].lower(), text or ""))


@pytest.fixture(scope="module")
def texts():
    """Made-up texts: shared passages, copies, accents, empty, null and one long text."""
    pick = random.Random(5)
    vocabulary = ["the", "of", "Été", "straße", "x1", "data", "mit", "license", "cc", "by", "apache", "gnu", "general", "public"]
    sentence = lambda n: " ".join(pick.choice(vocabulary) + pick.choice(["", "", ",", ".\n"]) for _ in range(n))
    passage = sentence(20)
    some = [sentence(pick.randrange(1, 60)) for _ in range(80)] + [f"{sentence(9)} {passage} {sentence(9)}" for _ in range(9)]
    return [*some, *some[:20], passage, "", None, " \n", "a", sentence(6000), "MIT License", "cc\tBY", "Licensed under the Apache License, Version 2.0."]


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, text, "made up") for i, text in enumerate(texts)], SCHEMA).repartition(4).cache()


def test_index_finds_every_occurrence():
    pick = np.random.default_rng(1)
    runs = np.concatenate([np.append(pick.integers(1, 4, n), 0) for n in (1, 30, 5, 200, 5)])
    phrases = np.array([[a, b, c] for a in (1, 2, 3) for b in (0, 1, 2, 3) for c in ((0, 1, 3) if b else (0,))])
    lengths = (phrases > 0).sum(1)
    found = sorted(zip(*(x.tolist() for x in FMIndex(runs, 4).search(phrases, lengths))))
    assert found == [(i, at) for i, n in enumerate(lengths) for at in range(len(runs) - n + 1) if (runs[at : at + n] == phrases[i, :n]).all()]


@pytest.mark.parametrize("block_bytes", [1 << 20, 200])
def test_benchmark_hits_match_a_plain_search(spark, docs, texts, monkeypatch, block_bytes):
    monkeypatch.setattr(decontaminate, "BLOCK_BYTES", block_bytes)
    items = [(1, texts[-9]), (10, texts[85]), (2, "MIT license"), (3, ""), (4, None), (1, texts[-9]), (None, "x1 of the data"), (5, "nowhere at all")]
    windows = {}
    for item, text in items:
        own = words(text)
        for i in range(max(1, len(own) - 12) if own else 0):
            windows.setdefault(tuple(own[i : i + 13]), set()).add(item)
    found = decontaminate.with_benchmark_hits(docs, spark.createDataFrame(items, "item_id long, text string"))
    assert found.columns == ["doc_id", "text", "source", "benchmark_hits"]
    for row in found.collect():
        own, hit, which = words(row["text"]), set(), set()
        for size in {len(window) for window in windows}:
            for i in range(len(own) - size + 1):
                if tuple(own[i : i + size]) in windows:
                    hit |= set(range(i, i + size))
                    which |= windows[tuple(own[i : i + size])]
        hits = row["benchmark_hits"]
        assert (hits["n_words"], hits["items"]) == (len(own), sorted(str(x) for x in which if x is not None))
        spans = [(span["first"], span["last"]) for span in hits["removal_spans"]]
        assert {i for a, b in spans for i in range(a, b + 1)} == hit and all(b + 1 < c for (_, b), (c, _) in zip(spans, spans[1:]))


@pytest.mark.parametrize("before", [[None], ["", "a passage of words, then more"], [" .\n", "a passage of words", "none here", "a passage of words"]])
def test_hits_at_the_end_of_texts_that_start_with_an_empty_one(spark, before):
    texts = [*before, "here is a passage of words"]
    rows = spark.createDataFrame([*enumerate(texts)], "doc_id long, text string").coalesce(1)
    found = decontaminate.with_benchmark_hits(rows, spark.createDataFrame([(1, "A passage of words")], "item_id long, text string"))
    spans = {row.doc_id: [tuple(span) for span in row.benchmark_hits.removal_spans] for row in found.collect()}
    assert spans == {i: [(own.index("passage") - 1, own.index("passage") + 2)] if "passage" in (own := words(text)) else [] for i, text in enumerate(texts)}


def test_no_benchmark_means_no_hits(spark, docs):
    found = decontaminate.with_benchmark_hits(docs, spark.createDataFrame([], "item_id long, text string"))
    assert found.filter(F.size("benchmark_hits.removal_spans") > 0).count() == 0


def test_near_duplicates_match_all_pairs(spark, docs, texts):
    rows = simhash.near_duplicates(docs, shingle_words=4, most_bits=4).collect()
    prints = {row.doc_id: row.fingerprint & (1 << 64) - 1 for row in rows}
    assert prints == {i: simhash.fingerprint((text or "").encode(), 4) for i, text in enumerate(texts)}
    group = {i: i for i in prints}
    for _ in prints:
        group = {i: min(group[j] for j in prints if (prints[i] ^ prints[j]).bit_count() <= 4) for i in prints}
    assert {row.doc_id: row.component_id for row in rows} == group


def test_close_links_connect_large_groups_without_all_pairs(spark):
    """Fingerprints within a few bits of one another, more than one group is compared pair by pair."""
    pick = random.Random(2)
    centre = pick.getrandbits(63)
    values = sorted({centre ^ sum(1 << bit for bit in pick.sample(range(63), 2)) for _ in range(900)} | {centre ^ (1 << 40) - 1})
    links = simhash.close_links(spark.createDataFrame([(value,) for value in values], "fingerprint long"), 4)
    found = components(links).groupBy("root").count().collect()
    assert [row["count"] for row in found] == [len(values) - 1]
    assert links.count() < 64 * len(values)


def test_fingerprint_is_the_majority_of_seeded_hashes():
    assert simhash.fingerprint(b" \t", 4) == 0
    assert simhash.fingerprint(b"A b\xc3\x89", 4) == simhash.xxhash.xxh64_intdigest("a bÉ".encode(), 42)


def test_components_of_chains_and_stars(spark):
    pick = random.Random(3)
    names = pick.sample(range(10_000), 400)
    links = [*zip(names[:150], names[1:151]), *((names[200], x) for x in names[201:])]
    roots = {row.node: row.root for row in components(spark.createDataFrame(links, "node long, other long")).collect()}
    assert roots == {x: min(names[:151]) for x in names[:151]} | {x: min(names[200:]) for x in names[200:]}


def test_licences_and_base_phrases(docs, texts):
    phrases = {"gnu general public license": "gpl", "apache license": "apache", "cc by": "cc-by", "mit license": "mit"}
    for row in license_scan.with_licenses(docs).select("doc_id", "licenses.*").collect():
        own = words(texts[row.doc_id])
        places = sorted((i, label) for phrase, label in phrases.items() for i in range(len(own)) if own[i : i + len(phrase.split())] == phrase.split())
        labels = {label for _, label in places}
        ends = (places[0][0], places[-1][0]) if places else (None, None)
        assert (row.n_words, row.n_base, row.first_word, row.last_word, row.base_labels) == (len(own), len(places), *ends, ",".join(sorted(labels)))
        assert labels <= {*row.labels.split(",")} and 0 <= row.score <= 1
    assert row.doc_id is not None


@pytest.mark.parametrize(
    ("text", "labels"),
    [
        ("Released under the GNU General Public License, version 3.", "gpl,gpl-3.0"),
        ("It is licensed under the GNU Affero General Public License v3.", "agpl-3.0"),
        ("// SPDX-License-Identifier: MPL-2.0", "mpl-2.0"),
        ("See https://creativecommons.org/licenses/by-sa/4.0/ for terms.", "cc-by-sa-4.0"),
        ("No terms are given.", ""),
        ("All rights\nreserved.", "all-rights-reserved"),
        ("It is released to the public\n  domain.", "public-domain"),
        ("Use is free under Creative\nCommons Attribution 4.0.", "cc-by-4.0"),
        ("Photo: CC  BY-SA 3.0", "cc-by,cc-by-sa-3.0"),
        ("Redistribution and use in source and binary\n# forms, with or without modification, are permitted", "bsd"),
        ("Neither the name of the X Group nor the names of its contributors may be used to endorse or promote products", "bsd-3-clause"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of this software", "mit"),
        ("Permission is hereby granted, free of charge, to any person obtaining a copy of the Font Software", "ofl-1.1"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, provided that", "isc"),
        ("Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted.", "0bsd"),
        ("under the GNU General Public License as published by\n * the Free Software Foundation; either version 2 of the License", "gpl,gpl-2.0"),
        ("// ... and this permission\n// notice shall be included. The above copyright notice and this permission\n// notice shall be included in all copies or substantial portions of the Software.", "mit"),
        ("The code is GPLv3, the library LGPL.", "gpl-3.0,lgpl"),
        ("Apache-2.0 or GPL-2.0-or-later or LGPL 2.1+", "apache-2.0,gpl-2.0,lgpl-2.1"),
        ("A simple example of an apache helicopter; no permission is needed.", ""),
    ],
)
def test_licence_signatures(spark, text, labels):
    found = license_scan.with_licenses(spark.createDataFrame([(text,)], "text string")).first().licenses
    assert found.labels == labels


def test_every_licence_rule_has_its_keyword_and_an_anchor():
    """Plain forms of the patterns: options and choices left out, first choices taken."""
    anchor = re.compile("|".join(license_rules.ANCHORS).replace(" ", license_rules.NOTICE_GAP))
    for label, keyword, pattern in license_rules.SHORT_NAMES + license_rules.NOTICES:
        plain = re.sub(r"\[sc\]|\[sz\]", "s", pattern.replace("~", " ").replace(r"[\s\S]{1,200}?", "us").replace(r"\W{0,3}", "").replace(r"\S+", "x"))
        plain = re.sub(r"\[,;:\]\?|\(\?:[^()]*(?:\([^()]*\)\??[^()]*)*\)\?|\w\?|,\?", "", plain)
        plain = re.sub(r"\(\?:([^()|]*)[^()]*\)", r"\1", plain).split("|")[0].replace("\\", "")
        found = [rule.label for rule in license_rules.rules() if rule.keyword in plain and re.search(rule.pattern, plain)]
        assert label in found and keyword in plain and anchor.search(plain), plain


def test_shards_move_only_into_a_new_one(spark):
    records = spark.range(20_000).withColumnRenamed("id", "key")
    placed = sharding.with_shard(sharding.with_shard(records, "key", [1, 1, 2]), "key", [1, 1, 2, 1], "grown").cache()
    assert placed.filter("grown != shard and grown != 3").count() == 0
    sizes = {row["shard"]: row["count"] for row in placed.groupBy("shard").count().collect()}
    assert sizes[2] == pytest.approx(10_000, rel=0.05) and sizes[0] == pytest.approx(5_000, rel=0.1)
    slots = sharding.with_slots(placed.union(placed.limit(5)), "shard", "key", block_rows=300)
    for row in slots.groupBy("shard").agg(F.count("*").alias("n"), F.countDistinct("slot").alias("slots"), F.max("slot").alias("last")).collect():
        assert row.n == row.slots == row.last + 1


def test_encoding_matches_plain_merging():
    """A small made-up vocabulary in which greedy cuts are often wrong."""
    pieces = ["a", "b", "c"]
    merges = [("a", "b"), ("b", "c</w>"), ("a", "a"), ("ab", "ab"), ("aa", "b"), ("c", "ab"), ("b", "b"), ("ab", "c</w>"), ("aab", "bb")]
    vocabulary = [*pieces, *(x + "</w>" for x in pieces), *(a + b for a, b in merges)]
    rules = {"added_tokens": [{"content": "<|end|>", "id": len(vocabulary)}], "model": {"end_of_word_suffix": "</w>", "vocab": {x: i for i, x in enumerate(vocabulary)}, "merges": merges}}
    encoder, pick = bpe.Encoder(json.dumps(rules)), random.Random(1)
    texts = ["".join(pick.choice("aabbc ") for _ in range(pick.randrange(40))) for _ in range(500)] + ["", "aab" * 200, "a<|end|> b"]
    ids, sizes = encoder.encode(texts)
    ends = np.cumsum(sizes)
    for text, start, end in zip(texts, ends - sizes, ends):
        want = []
        for word in text.replace("<|end|>", " | ").split():
            parts = [*word[:-1], word[-1] + "</w>"] if word != "|" else ["<|end|>"]
            while ranked := [(merges.index(pair), i) for i, pair in enumerate(zip(parts, parts[1:])) if pair in merges]:
                _, i = min(ranked)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            want += parts
        assert encoder.names.take(ids[start:end]).to_pylist() == want


def test_archives_round_trip(spark, tmp_path):
    """Made-up pages; three share a payload, two a short one."""
    long, short = "<p>é</p>" * 40, "<p>"
    rows = [(7, "http://a.test/ x", long), (3, "http://b.test/", long), (9, None, long), (4, "u", short), (5, "v", short), (6, "w", None), (8, "y", "z" * 300_000)]
    archives = warc.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), str(tmp_path), "2026-01-01T00:00:00Z")
    found = {row.page_id: row for row in warc.read_archives(archives).collect()}
    assert {i: (row.record_type, row.refers_to) for i, row in found.items()} == {i: ("revisit", 3) if i in (7, 9) else ("response", None) for i, _, _ in rows}
    for page_id, _, html in rows:
        payload = (html or "").encode()
        row = found[page_id]
        assert (row.payload_bytes, row.payload_digest) == (len(payload), hashlib.sha256(payload).hexdigest())
        assert row.payload == (None if row.refers_to else payload)


def test_damaged_archives_are_errors():
    record = warc.record(1, "u", b"text", hashlib.sha256(b"text").hexdigest(), None, "2026-01-01T00:00:00Z")
    assert warc.parse(record)[2] == b"text"
    with pytest.raises(ValueError, match="length"):
        warc.parse(record[:-5])
    with pytest.raises(ValueError, match="ends within"):
        list(warc.members(memoryview(zlib.compress(record, wbits=31)[:-4])))


def test_longest_url_rule_decides(spark):
    urls = ["http://A.Example.NET/en/1", "http://x.net/", "http://x.net", "https://net/a?b", "http://example.com/de/", "http://example.com/d", "ftp://q.org/fr/#x", "http://fakeexample.com/de/", "no url", None]
    verdicts = ["allow example.net/en/", "block net/", "allow None", "block net/", "block example.com/de/", "allow None", "allow org/fr/", "allow None", "allow None", "allow None"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    found = url_filter.with_verdicts(pages, ["net/", "example.com/de/"], ["example.net/en/", "org/fr/"])
    assert [f"{row.verdict} {row.rule}" for row in found.orderBy("page_id").collect()] == verdicts


def test_cascade_is_exact_over_its_universe(spark):
    universe = spark.range(30_000).select(F.xxhash64("id").alias("key"))
    levels = url_filter.build_cascade(universe.limit(700), universe)
    keys = np.array([row.key for row in universe.collect()]).view(np.uint64)
    assert len(levels) > 1 and url_filter.in_cascade(keys, levels).sum() == 700


def test_stored_texts_are_encoded_and_decoded_as_the_tokenizers_library_does(spark, monkeypatch):
    file = Path(os.environ["TOKENIZER_DIR"]) / "word_bpe_49k.json"
    library = Tokenizer.from_file(str(file))
    texts = ["", "Plain words, again and again. " * 40, "x" * 3000, "Élan <|endoftext|> 12'S\n\tqzxv", " "] * 3
    monkeypatch.setattr(bpe, "SLICE_BYTES", 1000)  # several slices, some of one long text
    rows = spark.createDataFrame([*enumerate(texts), (len(texts), None)], "doc_id long, text string").coalesce(1)
    rules = file.read_text(encoding="utf-8")
    got = {row.doc_id: row for row in bpe.with_decoded_text(bpe.with_token_ids(rows, rules), rules).collect()}
    for i, text in enumerate([*texts, ""]):
        ids = library.encode(text, add_special_tokens=False).ids
        assert got[i].token_ids == ids
        assert got[i].decoded == library.decode(ids, skip_special_tokens=False)
