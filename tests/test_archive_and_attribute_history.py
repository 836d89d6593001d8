"""Page archive, attribute versions and extraction yield, against plain Python."""

import hashlib

import pytest

from pagetables.plans import attribute_jobs, crawl_jobs
from pagetables.sources.tables import CrawlTables


@pytest.fixture(scope="module")
def odd(data_root):
    return str((data_root / "odd").resolve())


def test_archive_holds_each_body_once(spark, odd):
    t, bodies = CrawlTables(spark, odd), {}
    for pages in (t.listing_pages, t.detail_pages):
        for row in {r.fetch_id: r for r in pages.collect()}.values():
            if row.html is not None:
                bodies.setdefault(row.html.encode(), []).append((row.url, row.fetched_at))
    expected = {
        (hashlib.sha256(body).hexdigest(), len(body), len(rows), len({u for u, _ in rows}), min(at for _, at in rows), max(at for _, at in rows))
        for body, rows in bodies.items()
    }
    assert {tuple(r) for r in crawl_jobs.archive_pages(spark, odd).collect()} == expected


def test_attribute_versions(spark, odd):
    valid = {r.fetch_id for r in crawl_jobs.validate_detail_pages(spark, odd).where("valid").collect()}
    pages = {}
    for row in attribute_jobs.page_attributes(CrawlTables(spark, odd)).collect():
        if row.fetch_id in valid:
            pages.setdefault(row.slug, []).append((row.fetched_at, row.fetch_id, {a.label: a.value for a in row.attributes}))
    expected = set()
    for slug, fetches in pages.items():
        held, count = {}, {}
        for at, _, values in sorted(fetches, key=lambda x: x[:2]) + [(None, None, {})]:
            for label in [x for x in held if held[x][0] != values.get(x)]:
                value, start = held.pop(label)
                expected.add((slug, label, count[label], value, start, at))
            for label in values.keys() - held.keys():
                held[label], count[label] = (values[label], at), count.get(label, 0) + 1
    assert {tuple(r) for r in attribute_jobs.attribute_history(spark, odd).collect()} == expected


def test_extraction_yield(spark, odd):
    lookup = attribute_jobs.lookup_pages(spark, odd).collect()
    merged = {r.fetch_id for r in attribute_jobs.merge_attributes(spark, odd).select("fetch_id").distinct().collect()}
    rows = attribute_jobs.extraction_yield(spark, odd).collect()
    assert {r.run_id for r in rows} == {r.run_id for r in CrawlTables(spark, odd).crawl_runs.collect()}
    for row in rows:
        own = [r.fetch_id for r in lookup if r.run_id == row.run_id]
        n = (len(own), sum(x is not None for x in own), sum(x in merged for x in own))
        assert (row.n_athletes, row.n_pages, row.n_yielding) == n
        assert row.share == (n[2] / n[0] if n[0] else None) and row.page_share == (n[2] / n[1] if n[1] else None)
