"""Crawl reports against brute-force Python over the collected fetch metadata."""

import pytest

from pagetables.plans import attribute_jobs as A
from pagetables.plans import crawl_jobs as C
from pagetables.plans import roster_jobs as R
from pagetables.sources.tables import CrawlTables

HOST = "https://www.fightstats.test"


@pytest.fixture(scope="module")
def odd(spark, data_root):
    folder = str((data_root / "odd").resolve())
    t = CrawlTables(spark, folder)
    meta = ["fetch_id", "run_id", "url", "fetched_at", "status"]
    listing = {r.fetch_id: r for r in t.listing_pages.select(*meta, "page_no").collect()}
    detail = {r.fetch_id: r for r in t.detail_pages.select(*meta).collect()}
    runs = {r.run_id: r for r in t.crawl_runs.collect()}
    roster = {(r.run_id, r.slug) for r in R.build_roster(spark, folder).collect()}
    return folder, listing, detail, runs, roster


def test_run_summary(spark, odd):
    folder, listing, detail, runs, roster = odd
    cards = {}
    for r in R.extract_cards(spark, folder).collect():
        cards[r.run_id] = cards.get(r.run_id, 0) + 1
    got = {r.run_id: r for r in C.crawl_run_summary(spark, folder).collect()}
    assert set(got) == set(runs)
    for run_id, run in runs.items():
        lf = [f for f in listing.values() if f.run_id == run_id]
        df = [f for f in detail.values() if f.run_id == run_id]
        both = lf + df
        g = got[run_id]
        assert (g.listing_fetches, g.detail_fetches) == (len(lf), len(df))
        assert g.listing_ok == len({f.page_no for f in lf if f.status == 200})
        assert g.detail_ok == len({f.url for f in df if f.status == 200})
        assert g.transport_errors == sum(f.status is None for f in both)
        assert g.http_errors == sum(f.status is not None and f.status != 200 for f in both)
        assert g.cards == cards.get(run_id, 0)
        assert g.roster == sum(1 for r, _ in roster if r == run_id)
        if run.finished_at is None:
            assert g.duration_s is None
        else:
            assert g.duration_s == int((run.finished_at - run.started_at).total_seconds())


def test_orphans_lookup_and_open_work(spark, odd):
    folder, listing, detail, runs, roster = odd
    wanted = {(r, HOST + "/athlete/" + s) for r, s in roster}
    requested = {}
    for f in list(listing.values()) + list(detail.values()):
        if f.run_id is not None:
            requested.setdefault((f.run_id, f.url), []).append(f)
    detail_keys = {(f.run_id, f.url) for f in detail.values() if f.run_id is not None}
    orphans = {(r, u, len(fs), any(f.status == 200 for f in fs))
               for (r, u), fs in requested.items() if (r, u) in detail_keys and (r, u) not in wanted}
    assert {(r.run_id, r.url, r.attempts, r.ok) for r in C.orphan_detail_pages(spark, folder).collect()} == orphans

    lookup = {(r.run_id, r.slug): (r.fetch_id, r.attempts) for r in A.lookup_pages(spark, folder).collect()}
    for (run_id, slug) in roster:
        tries = requested.get((run_id, HOST + "/athlete/" + slug), [])
        tries = [f for f in tries if f.fetch_id in detail]
        good = [f for f in tries if f.status == 200]
        best = max(good, key=lambda f: (f.fetched_at, f.fetch_id)).fetch_id if good else None
        assert lookup[(run_id, slug)] == (best, len(tries))

    open_runs = {k for k, v in runs.items() if v.state != "success"}
    frontier = {(r.run_id, r.url) for r in R.paginate_urls(spark, folder).collect() if not r.stored}
    expected = set()
    for (r, u), fs in requested.items():
        if r in open_runs and not any(f.status == 200 for f in fs):
            kind = "listing" if fs[0].fetch_id in listing else "detail"
            expected.add((r, u, kind, "failed", len(fs)))
    expected |= {(r, u, "listing", "not_requested", 0) for r, u in frontier if r in open_runs}
    expected |= {(r, u, "detail", "not_requested", 0) for r, u in wanted if r in open_runs and (r, u) not in requested}
    got = {(r.run_id, r.url, r.kind, r.reason, r.attempts) for r in C.open_work_items(spark, folder).collect()}
    assert got == expected


def test_detail_freshness(spark, odd):
    folder, listing, detail, runs, roster = odd
    latest = max((r.started_at, k) for k, r in runs.items() if r.state == "success")[1]
    got = {r.slug: (r.n_ok, r.last_ok_at) for r in A.detail_freshness(spark, folder).collect()}
    assert set(got) == {s for r, s in roster if r == latest}
    for slug, (n_ok, last) in got.items():
        good = [f for f in detail.values() if f.url == HOST + "/athlete/" + slug and f.status == 200]
        assert n_ok == len(good)
        assert last == (max(f.fetched_at for f in good) if good else None)
