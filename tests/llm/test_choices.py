"""Shards, url verdicts and licences against plain versions; odd columns and empty tables."""

import math
import random
import re
import struct

import pytest
import xxhash
from pyspark.sql import functions as F

from pagetables.llm import license_scan, sharding, url_filter


def plain_shard(key, weights):
    """The shard with the highest lot, with the hash worked out by another library."""
    lots = []
    for shard, weight in enumerate(weights):
        seed = xxhash.xxh64(struct.pack("<q", key), seed=42).intdigest()
        drawn = xxhash.xxh64(struct.pack("<i", shard), seed=seed).intdigest() >> 11
        lots.append((weight / -math.log((drawn + 0.5) / (1 << 53)), shard))
    return max(lots)[1]


def test_shards_equal_plain_draws_and_fill_by_weight(spark):
    weights = [1.0, 2.0, 0.5]
    rows = {r.key: r.shard for r in sharding.with_shard(spark.range(4000).withColumnRenamed("id", "key"), "key", weights).collect()}
    assert rows == {key: plain_shard(key, weights) for key in range(4000)}
    for shard, weight in enumerate(weights):
        assert abs(sum(x == shard for x in rows.values()) / 4000 - weight / 3.5) < 0.03


def plain_verdict(url, blocked, allowed):
    found = re.fullmatch(r"(?s).*?://([^/?#]*)([^?#]*).*", url or "")
    host, path = (re.sub("[A-Z]+", lambda x: x[0].lower(), found[1]), found[2]) if found else ("", "")
    fits = []
    for rule in [*blocked, *allowed]:
        domain, start = rule.split("/", 1)
        if (host == domain or host.endswith("." + domain)) and path.startswith("/" + start):
            fits.append((len(rule), rule))
    rule = max(fits)[1] if fits else None
    return host, path, rule, "block" if rule in blocked else "allow"


def test_verdicts_equal_plain_ones(spark):
    """Made-up addresses from parts that nearly fit the rules."""
    choose = random.Random(4)
    blocked, allowed = ["net/", "example.com/de/", "b.org/"], ["example.net/en/", "org/fr/", "b.org/x/"]
    hosts = ["net", "a.net", "example.net", "EXAMPLE.net", "xexample.com", "www.example.com", "b.org", "a.b.org", "borg", "", "org."]
    urls = [f"{choose.choice(['http://', 'https://', '//', '://'])}{choose.choice(hosts)}{choose.choice(['/', '', '?', '#'])}{choose.choice(['', 'de/', 'en/', 'fr/x', 'x/', 'de', '/de/'])}{choose.choice(['', '?/en/', '#://'])}" for _ in range(600)]
    urls += [None, "", "net/", "http://example.com/de/" + "x" * 100_000]
    pages = spark.createDataFrame([(i, url, "kept", "kept", 1) for i, url in enumerate(urls)], "page_id long, url string, _keys string, _found string, rule int")
    got = url_filter.with_verdicts(pages, blocked, allowed)
    assert got.where("_keys = 'kept' and _found = 'kept'").count() == len(urls)
    assert {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in got.collect()} == {i: plain_verdict(url, blocked, allowed) for i, url in enumerate(urls)}


def test_a_long_sentence_is_scanned_in_blocks_like_a_short_one(spark, monkeypatch):
    """Made-up notices at every place of a block's border."""
    texts = ["word " * n + "this is free software under the terms of the GNU Lesser General Public License version 3 " + "word " * 900 for n in range(190, 420, 7)]
    docs = spark.createDataFrame([(text, "kept", i) for i, text in enumerate(texts)], "text string, licenses_found string, n int")
    labels = lambda: {r.n: r.licenses.labels for r in license_scan.with_licenses(docs).where("licenses_found = 'kept'").collect()}
    monkeypatch.setattr(license_scan, "BLOCK", 1 << 20)
    whole = labels()
    monkeypatch.undo()
    assert labels() == whole and len(whole) == len(texts) and all(whole.values())


@pytest.mark.parametrize(
    "job",
    [
        lambda docs: license_scan.with_licenses(docs),
        lambda docs: sharding.with_slots(sharding.with_shard(docs, "doc_id", [1.0, 1.0]), "shard", "doc_id"),
        lambda docs: url_filter.with_verdicts(docs.withColumn("url", F.col("text")), ["net/"], []),
    ],
)
def test_empty_tables_stay_empty(spark, job):
    assert job(spark.createDataFrame([], "doc_id long, text string")).count() == 0
