"""Streaming jobs end where the batch jobs over the whole table end."""

import pytest
from pyspark.sql import functions as F

from pagetables.operators import entities as E
from pagetables.operators import extract as X
from pagetables.operators.monitoring import fetch_kinds
from pagetables.plans import attribute_jobs
from pagetables.sources.storage import BucketedTable
from pagetables.sources.tables import CrawlTables
from pagetables.streaming import streams


@pytest.fixture(scope="module")
def odd(data_root):
    return str((data_root / "odd").resolve())


def test_dedup_stream_emits_each_fetch_once(spark, odd):
    got = streams.stream_dedup_fetches(spark, odd)
    detail = CrawlTables(spark, odd).detail_pages
    assert got.count() == detail.select("fetch_id").distinct().count()
    assert got.groupBy("fetch_id").count().where("count > 1").count() == 0
    # A restart with nothing new emits nothing twice.
    assert streams.stream_dedup_fetches(spark, odd).count() == got.count()


def test_attribute_stream_equals_batch_upsert(spark, odd):
    cols = ["slug", "label", "value", "fetch_id"]
    stream = sorted(tuple(r) for r in streams.stream_attribute_latest(spark, odd).select(*cols).collect())
    batch = sorted(tuple(r) for r in attribute_jobs.current_attributes(CrawlTables(spark, odd)).select(*cols).collect())
    assert stream == batch


def test_window_stream_equals_batch_counts(spark, odd):
    t = CrawlTables(spark, odd)
    rows = fetch_rows(t)
    outcome = (F.when(F.col("status").isNull(), "transport_error").when(F.col("status") == 200, "ok")
               .otherwise("http_error"))
    batch = (rows.dropDuplicates(["fetch_id"]).withColumn("outcome", outcome)
             .groupBy(F.window("fetched_at", "1 hour").start.alias("window_start"), "kind", "outcome").count())
    expected = sorted(tuple(r) for r in batch.collect())
    got = sorted(tuple(r) for r in streams.stream_fetch_windows(spark, odd).collect())
    assert got == expected


def fetch_rows(t):
    return fetch_kinds(t.listing_pages, t.detail_pages, ["fetch_id", "run_id", "fetched_at", "status"])


def test_roster_stream_equals_brute_force(spark, odd):
    t = CrawlTables(spark, odd)
    ok = t.listing_pages.where("status = 200")
    parsed = X.parse_listing_pages(ok.select("fetch_id", "run_id", "page_no", "fetched_at", "html"),
                                   keep=["fetch_id", "run_id", "page_no", "fetched_at"])
    cards = X.cards_of_pages(parsed).join(parsed.select("fetch_id", "fetched_at").distinct(), "fetch_id")
    keyed = E.override_keys(cards, t.key_overrides).collect()
    best = {}
    for r in keyed:
        k = (r.fetched_at, r.page_no, r.card_pos)
        if r.slug not in best or k > best[r.slug][0]:
            best[r.slug] = (k, r.name, r.fetch_id)
    got = {r.slug: (r.name, r.fetch_id) for r in streams.stream_roster_upsert(spark, odd).collect()}
    assert got == {s: (v[1], v[2]) for s, v in best.items()}


def test_restarted_streams_neither_lose_nor_repeat_rows(spark, odd):
    jobs = [streams.stream_fetch_windows, streams.stream_attribute_latest, streams.stream_roster_upsert]
    first = [sorted(tuple(r) for r in job(spark, odd).collect()) for job in jobs]
    again = [sorted(tuple(r) for r in job(spark, odd).collect()) for job in jobs]
    assert again == first


def test_streams_read_tables_of_many_late_files(spark, odd, tmp_path):
    """The same rows as 2 listing and 8 detail files in order of arrival, copies and late rows included."""
    for name, parts in (("listing_pages", 2), ("detail_pages", 8)):
        rows = CrawlTables(spark, odd)._get(name).repartitionByRange(parts, "stored_at")
        rows.write.parquet(str(tmp_path / f"{name}.parquet"))
    CrawlTables(spark, odd).key_overrides.write.parquet(str(tmp_path / "key_overrides.parquet"))
    for job in (streams.stream_fetch_windows, streams.stream_attribute_latest, streams.stream_roster_upsert):
        one, many = (sorted(map(str, job(spark, folder).collect())) for folder in (odd, str(tmp_path)))
        assert one == many
    assert streams.stream_dedup_fetches(spark, str(tmp_path)).count() == streams.stream_dedup_fetches(spark, odd).count()


def test_batches_of_files_in_any_order_lose_nothing(spark, odd, tmp_path, monkeypatch):
    """Files whose rows' times are mixed, each a batch of its own; new files after a restart as well."""
    monkeypatch.setattr(streams, "TRIGGER_BYTES", 1)
    folder, t = str(tmp_path), CrawlTables(spark, odd)
    t.key_overrides.write.parquet(f"{folder}/key_overrides.parquet")
    jobs = [streams.stream_fetch_windows, streams.stream_attribute_latest, streams.stream_roster_upsert, streams.stream_dedup_fetches]
    for part in range(2):
        for name in ("listing_pages", "detail_pages"):
            rows = t._get(name).where(F.pmod(F.xxhash64("fetch_id", "stored_at"), F.lit(2)) == part)
            rows.union(rows.limit(3)).repartition(3).write.mode("append").parquet(f"{folder}/{name}.parquet")
        results = [job(spark, folder) for job in jobs]
    for job, result in zip(jobs, results):
        assert sorted(map(str, result.collect())) == sorted(map(str, job(spark, odd).collect()))


def test_a_merge_rewrites_only_the_buckets_it_touches(spark, tmp_path):
    table = BucketedTable(spark, str(tmp_path / "b"), "k", buckets=8)
    rows = lambda pairs: spark.createDataFrame(pairs, "k string, v long")
    newest = lambda both: both.groupBy("k").agg(F.max("v").alias("v"))
    table.merge(rows([(f"k{i}", i) for i in range(100)]), newest)
    before = table.current_buckets()
    got = BucketedTable(spark, str(tmp_path / "b"), "k", buckets=4).merge(rows([("k7", 500), ("k8", 1)]), newest)
    assert {r.k: r.v for r in got.collect()} == {f"k{i}": 500 if i == 7 else i for i in range(100)}
    assert 1 <= sum(before[i] != folder for i, folder in table.current_buckets().items()) <= 2
