"""Load report, proposed override rules, name search and checked publishing against plain Python."""

import unicodedata
from collections import defaultdict

from tests import pages as P
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetables.functions.search_terms import terms_of
from pagetables.operators.load import errors_by_load, running_total
from pagetables.operators.namesakes import propose_overrides
from pagetables.plans import profile_jobs, roster_jobs
from pagetables.sources.tables import CrawlTables


def test_load_counts_fetches_in_flight_at_each_start(spark):
    """Made-up fetches: (minutes at the end, milliseconds taken, status), with copies, ties and odd times."""
    minute = 60_000
    given_rows = [(1, minute, 200), (1, minute, 429), (2, minute, None), (2, 0, 404), (2, 0, 503), (1, 0, 200), (3, 3 * minute, 500), (3, None, 500), (3, -5, 429)]
    rows = []
    for i, (end, took, status) in enumerate(given_rows):
        row = list(P.listing_row(i, 1, i, "<html></html>", status=status, minutes=end))
        row[7] = took
        rows += [tuple(row)] * (1 + i % 2)
    details = [P.detail_row(1, None, "x", None, status=404, minutes=2)]  # takes 100 ms
    got = errors_by_load(P.listing_df(spark, rows), P.detail_df(spark, details)).collect()
    spans = [("listing", end * minute - took, end * minute, status) for end, took, status in given_rows if took is not None and took >= 0]
    spans += [("detail", 2 * minute - 100, 2 * minute, 404)]
    expected = defaultdict(lambda: [0, 0, 0])
    for kind, start, end, status in spans:
        load = sum(a <= start < b for _, a, b, _ in spans) + (start == end)
        for i, counts in enumerate((True, status == 429, status is None or status == 429 or status >= 500)):
            expected[kind, load][i] += counts
    assert {(r.kind, r.in_flight): [r.n_fetches, r.n_throttled, r.n_failed] for r in got} == expected


def test_running_total_over_many_ranges(spark):
    rows = [(i * 7 % 500 // 2, i % 5 - 2) for i in range(500)]
    got = running_total(spark.createDataFrame(rows, "at long, n long").repartition(5), "at", "n", "total")
    assert sorted(map(tuple, got.collect())) == sorted((at, n, sum(m for b, m in rows if b <= at)) for at, n in rows)


def proposals(cards, runs):
    """The proposed rules, worked out card by card."""
    groups = defaultdict(dict)
    for run, page, pos, base, slug, img, name, nick in sorted(cards, key=lambda c: c[:3]):
        if slug == base and slug and img and run in runs:
            groups[slug, run].pop(img, None)
            groups[slug, run][img] = (name, nick)
    latest = {}
    for (slug, run), pictures in groups.items():
        if len(pictures) > 1 and (slug not in latest or (runs[run], run) > (runs[latest[slug]], latest[slug])):
            latest[slug] = run
    rows = []
    for slug, run in latest.items():
        *others, (_, (_, kept)) = groups[slug, run].items()
        rows += [(slug, img, name, nick, f"{slug}-{nick}".lower() if nick else None, kept) for img, (name, nick) in others]
    taken = {card[4] for card in cards}
    free = lambda new: new is not None and new not in taken and sum(row[4] == new for row in rows) == 1
    return sorted((*row[:5], free(row[4]) and row[3] != row[5]) for row in rows)


def test_proposed_overrides_equal_plain_ones(spark):
    """Made-up cards: three namesakes, equal and empty nicknames, a slug already taken, a rule at work."""
    cards = [
        (1, 0, 0, "ann", "ann", "a.png", "Ann", "Ace"), (1, 0, 1, "ann", "ann", "b.png", "Ann", "Bee"), (1, 5, 0, "ann", "ann", "a.png", "Ann", "Ant"),
        (2, 0, 0, "ann", "ann", "a.png", "Ann", "Ace"), (2, 0, 1, "ann", "ann", "b.png", "Ann", "Bee"), (2, 0, 2, "ann", "ann", "c.png", "Ann", ""),
        (2, 0, 3, "ann", "ann", "d.png", "Ann", "Dee"), (2, 1, 0, "ann-ace", "ann-ace", "e.png", "Ann-Ace", ""), (9, 0, 0, "ann", "ann", "z.png", "Ann", "Zed"),
        (1, 2, 0, "bo", "bo", "f.png", "Bo", "Same"), (1, 2, 1, "bo", "bo", "g.png", "Bo", "Same"), (1, 2, 2, "bo", "bo", "", "Bo", "None"),
        (1, 3, 0, "cy", "cy-x y", "h.png", "Cy", "X Y"), (1, 3, 1, "cy", "cy", "i.png", "Cy", ""), (1, 4, 0, "", "", "j.png", "", ""), (1, 4, 1, "", "", "k.png", "", ""),
        (1, 6, 0, "di", "di", "l.png", "Di", "Twin"), (1, 6, 1, "di", "di", "m.png", "Di", "twin"), (1, 6, 2, "di", "di", "n.png", "Di", "Last"),
    ]
    schema = "run_id long, page_no long, card_pos int, base_slug string, slug string, img string, name string, nick_name string"
    got = propose_overrides(spark.createDataFrame(cards, schema), P.runs_df(spark, [(1, 2, "success"), (2, 1, "failed")]))
    expected = proposals(cards, {1: 2, 2: 1})
    assert sorted(map(tuple, got.collect())) == expected and len(expected) == 4


def test_proposed_overrides_of_stored_cards(spark, data_root):
    tables = str(data_root / "sf0.1")
    t = CrawlTables(spark, tables)
    names = ["run_id", "page_no", "card_pos", "base_slug", "slug", "img", "name", "nick_name"]
    cards = [tuple(r) for r in roster_jobs.keyed_cards(t).select(*names).collect()]
    runs = {r.run_id: r.started_at for r in t.crawl_runs.collect()}
    assert sorted(map(tuple, roster_jobs.propose_overrides(spark, tables).collect())) == proposals(cards, runs)


def test_terms():
    assert terms_of("José  O’Brien-Łuk, Jr.") == ["jose", "jr", "obrien", "łuk"]
    assert terms_of("STRASSE straße ② ﬁt") == ["2", "fit", "strasse"]
    assert terms_of("") == terms_of(" -'́ ") == []


@settings(max_examples=300, deadline=None)
@given(st.text(st.characters(exclude_characters="ıͅ", exclude_categories=["Cs"])))
def test_terms_ignore_accents(text):
    assert terms_of(unicodedata.normalize("NFD", text)) == terms_of(unicodedata.normalize("NFC", text))


def test_athlete_search_covers_the_latest_roster(spark, data_root):
    tables = str((data_root / "odd").resolve())
    listed = roster_jobs.roster(roster_jobs.latest_listing(CrawlTables(spark, tables))).collect()
    expected = defaultdict(lambda: [False, False])
    for r in listed:
        for i, text in enumerate((r.name, r.nick_name)):
            for term in terms_of(text or ""):
                expected[term, r.slug][i] = True
    got = profile_jobs.athlete_search(spark, tables).collect()
    assert {(r.term, r.slug): [r.in_name, r.in_nick_name] for r in got} == expected and len(got) == len(expected)
    assert all(r.n_athletes == sum(term == r.term for term, _ in expected) for r in got)


def crawl(spark, folder, runs):
    """A made-up crawl: per run, its athletes' (name, record, age); no age means no detail page."""
    listing, detail = [], []
    for run, athletes in runs.items():
        cards = [P.card(name=name, record=record, img=f"{name}.png") for name, record, _ in athletes]
        listing.append(P.listing_row(run, run, 0, P.listing_html(cards), minutes=run))
        for i, (name, _, age) in enumerate(athletes):
            if age is not None:
                detail.append(P.detail_row(1000 * run + i, run, name.lower(), P.detail_html(bio=[(["Age"], [age])]), minutes=run))
    states = [(run, run, "success") for run in runs] + [(99, 99, "success"), (98, 98, "running")]
    return P.write_tables(spark, folder, listing, detail, states)
