"""Fetching with retries through an injected transport, and resumable refreshes."""

import sys

from pyspark import cloudpickle
from pyspark.sql import functions as F

from pagetables.plans import refresh_jobs
from pagetables.plans.crawl_jobs import open_work_of
from pagetables.sources.fetch import fetch_pages
from pagetables.sources.tables import SCHEMAS, CrawlTables


class FlakyTransport:
    """Made-up transport: each url fails once (503, or a transport error), then succeeds."""

    def __init__(self):
        self.seen = {}

    def __call__(self, row):
        n = self.seen.get(row["url"], 0)
        self.seen[row["url"]] = n + 1
        if n == 0:
            return (None, None, "reset by peer") if row["url"].endswith("1") else (503, "busy", None)
        if "missing" in row["url"]:
            return 404, "", None
        return 200, f"<html>{row['url']}</html>", None


# The transport below runs in Python workers, which cannot import test modules.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def test_fetch_retries_each_url_until_done(spark):
    urls = spark.createDataFrame([(f"https://example.test/p{i}",) for i in range(12)] + [("https://example.test/missing",)], "url string")
    got = fetch_pages(urls, FlakyTransport(), max_in_flight=4, threads_per_task=2, backoff_s=0.0).collect()
    by_url = {}
    for r in got:
        by_url.setdefault(r.url, []).append(r)
    assert len(by_url) == 13
    for url, attempts in by_url.items():
        attempts.sort(key=lambda r: r.attempt)
        assert [a.attempt for a in attempts] == [0, 1]
        assert attempts[0].status in (None, 503)
        assert attempts[-1].status == (404 if "missing" in url else 200)
        if attempts[0].status is None:
            assert attempts[0].error and attempts[0].html is None
    assert len({r.fetch_id for r in got}) == len(got)


class SiteInOrder:
    """Made-up transport: every page is there."""

    def __call__(self, row):
        return 200, f"<html><body>{row['url']}</body></html>", None


class NoSite:
    def __call__(self, row):
        raise AssertionError(f"{row['url']} was fetched again")


def test_refresh_adds_fetched_pages_and_never_fetches_them_again(spark, data_root, tmp_path):
    folder = tmp_path / "crawl"
    folder.symlink_to(data_root / "sf0.001")
    before = CrawlTables(spark, str(folder))
    n_pages, n_open = before.detail_pages.count(), open_work_of(before).count()
    report = {r.stage: r.rows for r in refresh_jobs.full_refresh(spark, str(folder), SiteInOrder()).collect()}
    assert n_open > 0 == report["open_work_items"]
    assert CrawlTables(spark, str(folder)).detail_pages.count() > n_pages
    again = refresh_jobs.full_refresh(spark, str(folder), NoSite())
    assert again.where("skipped").count() == 0 and {r.stage: r.rows for r in again.collect()} == report


def test_refresh_skips_finished_stages_on_restart(spark, data_root):
    folder = str(data_root / "sf0.001")
    first = {r.stage: (r.rows, r.skipped) for r in refresh_jobs.full_refresh(spark, folder, refresh_id="t1").collect()}
    assert all(not skipped for _, skipped in first.values())
    assert first["roster"][0] > 0 and first["curated"][0] > 0
    again = {r.stage: r.skipped for r in refresh_jobs.full_refresh(spark, folder, refresh_id="t1").collect()}
    assert again == {"open_work_items": False, "roster": True, "attributes": True, "curated": True}
    assert refresh_jobs.full_refresh(spark, folder, refresh_id="t2").where(F.col("skipped")).count() == 0


def test_a_fetch_that_reads_a_table_is_asked_once_for_all_items(spark, data_root, monkeypatch):
    """Answers are made up. Asked piece by piece, such a fetch would read its whole table for every piece."""
    asked = []

    def fetch(items, kind):
        asked.append((kind, items.count()))
        return spark.createDataFrame([], SCHEMAS[f"{kind}_pages"])

    monkeypatch.setattr(refresh_jobs, "PIECE_URLS", 2)
    folder = str(data_root / "sf0.001")
    open_items = {r["kind"]: r["count"] for r in open_work_of(CrawlTables(spark, folder, "none")).groupBy("kind").count().collect()}
    refresh_jobs.fetch_open_work(spark, folder, fetch, "asked-once", piece_urls=None)
    assert dict(asked) == open_items and len(asked) == len(open_items) and max(open_items.values()) > 2
