"""Identities, profiles and percentiles against plain Python over collected cards and sections."""

import re
from collections import defaultdict

import pytest

from pagetables.operators.identities import athlete_identities
from pagetables.operators.ranks import percentiles
from pagetables.plans import crawl_jobs, parse_jobs, profile_jobs, roster_jobs
from pagetables.sources.tables import CrawlTables

NUMBER = re.compile(r"[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def linked_by_union_find(cards):
    parent, pictures = {}, defaultdict(lambda: defaultdict(set))

    def find(x):
        while parent[x] != x:
            x = parent[x]
        return x

    for run, slug, img in cards:
        if slug:
            parent.setdefault(slug, slug)
            if img:
                pictures[img][run].add(slug)
    for runs in pictures.values():
        if all(len(slugs) == 1 for slugs in runs.values()):
            slugs = sorted(set().union(*runs.values()))
            for slug in slugs[1:]:
                low, high = sorted((find(slugs[0]), find(slug)))
                parent[high] = low
    groups = defaultdict(list)
    for slug in parent:
        groups[find(slug)].append(slug)
    return sorted((slug, min(group), len(group)) for group in groups.values() for slug in group)


def test_identities_equal_a_plain_union_find(spark):
    """Made-up cards: chains of names over many runs, a placeholder picture, repeated and empty cards."""
    cards = [(run, f"chain-{run // 2 + run % 2:02}", f"picture-{run // 2}") for run in range(60)]
    cards += [(1, f"lonely-{i}", "placeholder") for i in range(30)] + [(2, "lonely-3", "placeholder"), (3, "lonely-4", "placeholder")]
    cards += [(1, "été", "é.png"), (2, "ete", "é.png"), (2, "ete", "é.png"), (3, "Z", "é.png"), (1, "", "x"), (2, "a", ""), (3, "b", ""), (4, None, "y"), (5, "c", None)]
    got = athlete_identities(spark.createDataFrame(cards, "run_id long, slug string, img string"))
    assert sorted(map(tuple, got.collect())) == linked_by_union_find(cards)


@pytest.fixture(scope="module")
def odd(data_root):
    return str((data_root / "odd").resolve())


def test_identities_of_stored_cards(spark, odd):
    cards = [(r.run_id, r.slug, r.img) for r in roster_jobs.keyed_cards(CrawlTables(spark, odd)).collect()]
    assert sorted(map(tuple, profile_jobs.athlete_identities(spark, odd).collect())) == linked_by_union_find(cards)


def attributes_of(sections):
    """Column name to value: percentages read whole, and only containers without labels left out."""
    found = {}
    for container in sections:
        for label, value in zip(container["labels"], container["values"]):
            label, value = label.strip(), value.strip()
            if container["section"] == 2 and "%" in value:
                head = value.split("%")[0].strip()
                value = repr(float(head) / 100) if NUMBER.fullmatch(head) else None
            elif container["section"] == 3:
                value = value.split(" ")[0]
            base = label.lower().replace(" ", "-").replace(".", "").replace("/", "-")
            base = {"sig-str-landed": "sig-str-landed-pm", "sig-str-absorbed": "sig-str-absorbed-pm"}.get(base, base)
            if label:
                found[base.replace("-", "_")] = None if value in ("", "None") else value
    return found


def test_profiles_of_stored_pages(spark, odd):
    t = CrawlTables(spark, odd)
    latest = max((r for r in t.crawl_runs.collect() if r.state == "success"), key=lambda r: r.started_at).run_id
    valid = {r.fetch_id for r in crawl_jobs.validate_detail_pages(spark, odd).where("valid").collect()}
    newest = {}
    for page in sorted(parse_jobs.page_sections(t).collect(), key=lambda r: (r.fetched_at, r.fetch_id)):
        if page.fetch_id in valid:
            newest[page.url] = page
    records = {r.slug: r for r in roster_jobs.split_record(spark, odd).where(f"run_id = {latest}").collect()}
    urls = {r.slug: r.url for r in roster_jobs.detail_urls(spark, odd).where(f"run_id = {latest}").collect()}
    got = profile_jobs.athlete_profiles(spark, odd).collect()
    assert len(got) == len(urls) and {r.slug for r in got} == set(urls)
    assert any(r.ko_tko is not None for r in got) and any(r.fetched_at is None for r in got)
    for row in got:
        page = newest.get(urls[row.slug])
        found = attributes_of(page.sections) if page else {}
        assert (row.wins, row.losses, row.draws) == tuple(records[row.slug])[2:]
        assert row.fetched_at == (page.fetched_at if page else None)
        assert {name: row[name] for name in profile_jobs.TEXTS} == {name: found.get(name) for name in profile_jobs.TEXTS}
        for name in profile_jobs.MEASURES:
            value = found.get(name)
            assert row[name] == (float(value) if value and NUMBER.fullmatch(value) else None)


def test_percentiles_equal_counted_ones(spark):
    """A group with a third of all rows on one value, and one of one row."""
    rows = [("a", float(i % 7 if i % 3 else 2), i) for i in range(300)] + [("b", -1.5, 0)]
    got = percentiles(spark.createDataFrame(rows, "g string, v double, id long"), ["g"], "v")
    expected = [(g, v, i, sum(x[0] == g for x in rows), sum(x[0] == g and x[1] <= v for x in rows) / sum(x[0] == g for x in rows)) for g, v, i in rows]
    assert sorted(map(tuple, got.select("g", "v", "id", "group_size", "percentile").collect())) == sorted(expected)


def test_division_percentiles_cover_every_measure_of_the_profiles(spark, odd):
    profiles = [r for r in profile_jobs.athlete_profiles(spark, odd).collect() if r.weight_class is not None]
    values = {(r.slug, name): (r.weight_class, r[name]) for r in profiles for name in profile_jobs.MEASURES if r[name] is not None}
    got = {(r.slug, r.measure): r for r in profile_jobs.division_percentiles(spark, odd).collect()}
    assert set(got) == set(values)
    for (slug, name), (weight_class, value) in list(values.items())[::50]:
        peers = [r[name] for r in profiles if r.weight_class == weight_class and r[name] is not None]
        assert (got[slug, name].n_class, got[slug, name].percentile) == (len(peers), sum(x <= value for x in peers) / len(peers))
