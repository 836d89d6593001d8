"""Cards, slugs, overrides and keep-last deduplication on small made-up crawls."""

import pytest

from pagetables.operators import entities as E
from pagetables.operators import extract as X
from pagetables.plans import roster_jobs as R
from tests.pages import card, listing_df, listing_html, listing_row, rules_df, write_tables


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    # Made-up athletes; page 0 is fetched twice (a 503 then a success), and one
    # success row is stored twice as an exact copy.
    page0 = listing_html(
        [
            card(name="\n  Ann O'Day \n", nick='"The Pin"', weight="Lightweight", record="20-3-1 (W-L-D)", img="/a.png"),
            card(name="José  Luz Jr.", nick='" Ace "', weight=" Flyweight ", record="20-3"),
            card(name="Bo Kane", nick='"Rock"', weight="Heavyweight", record="1-2-3-4", img="/b.png", img_attr="data-src"),
            card(),
        ],
        total="23 Athletes",
    )
    page1 = listing_html(
        [
            card(name="Bo Kane", nick='"Stone"', weight="Heavyweight", record="2-2-3 (W-L-D)", img="/b2.png"),
            card(name="Ann O'Day", nick="The Pin", weight="Featherweight", record=" 5-0-0"),
        ],
        total="\n23 Athletes",
    )
    listing = [
        listing_row(1, 10, 0, "<html>busy</html>", status=503, minutes=0),
        listing_row(2, 10, 0, page0, minutes=5),
        listing_row(2, 10, 0, page0, minutes=5),
        listing_row(3, 10, 1, page1, minutes=6),
        listing_row(4, 10, 2, None, status=None, minutes=7),
        listing_row(5, 20, 0, listing_html([card(name="Bo Kane", nick="Rock")], total="1,234 Athletes"), minutes=60),
    ]
    runs = [(10, 0, "success"), (20, 1, "running")]
    rules = [(1, "bo-kane", "Rock"), (2, "bo-kane", "Rock"), (3, "bo-kane", " Rock")]
    folder = tmp_path_factory.mktemp("crawl_roster")
    return write_tables(spark, folder, listing=listing, runs=runs, rules=rules)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_cards_are_cleaned_and_in_page_order(spark, crawl):
    cards = R.extract_cards(spark, crawl).where("run_id = 10").orderBy("page_no", "card_pos").collect()
    assert [(c.page_no, c.card_pos) for c in cards] == [(0, 0), (0, 1), (0, 2), (0, 3), (1, 0), (1, 1)]
    first = cards[0]
    assert (first.name, first.nick_name, first.weight_class, first.img) == ("Ann ODay", "The Pin", "Lightweight", "/a.png")
    assert cards[1].nick_name == " Ace "  # stripping comes before quote removal
    assert cards[2].img == ""  # the image sits under data-src, not src
    assert tuple(cards[3][f] for f in E.CARD_FIELDS) == ("", "", "", "", "")
    assert cards[1].record == "20-3"


def test_copies_and_failed_attempts_do_not_add_cards(spark, crawl):
    assert R.extract_cards(spark, crawl).where("run_id = 10").count() == 6


def test_slugs_overrides_and_keep_last(spark, crawl):
    roster = R.build_roster(spark, crawl)
    got = rows(roster.where("run_id = 10"), "slug", "name", "weight_class")
    assert got == sorted([
        ("", "", ""),
        ("ann-oday", "Ann ODay", "Featherweight"),  # the later card wins whole
        ("bo-kane", "Bo Kane", "Heavyweight"),
        ("bo-kane-rock", "Bo Kane", "Heavyweight"),  # override applied once
        ("josé--luz-jr.", "José  Luz Jr.", "Flyweight"),
    ])
    assert rows(roster.where("run_id = 20"), "slug") == [("bo-kane-rock",)]


def test_rebuild_replaces_and_does_not_append(spark, crawl):
    first = R.build_roster(spark, crawl).count()
    assert R.build_roster(spark, crawl).count() == first


def test_split_record(spark, crawl):
    got = {r.slug: (r.wins, r.losses, r.draws) for r in R.split_record(spark, crawl).where("run_id = 10").collect()}
    assert got["bo-kane-rock"] == (1, 2, 3)
    assert got["josé--luz-jr."] == (20, 3, None)
    assert got["ann-oday"] == (None, None, None)
    assert got[""] == (None, None, None)


def test_page_count_and_totals(spark, crawl):
    counts = {r.run_id: (r.total_text, r.n_pages) for r in R.page_count(spark, crawl).collect()}
    assert counts == {10: ("23", 3), 20: ("1,234", None)}
    totals = {(r.run_id, r.page_no): (r.raw_text, r.total) for r in R.listing_totals(spark, crawl).collect()}
    assert totals[(10, 1)] == ("\n23 Athletes", None)


def test_dedup_losers_and_shift_duplicates(spark, crawl):
    losers = R.dedup_losers(spark, crawl).collect()
    assert [(r.page_no, r.card_pos, r.slug, r.kept_page_no, r.kept_card_pos, r.same_fields) for r in losers] == [
        (0, 0, "ann-oday", 1, 1, False)
    ]
    shifts = R.page_shift_duplicates(spark, crawl).collect()
    assert [(r.slug, list(r.pages), r.kept_page) for r in shifts] == [("ann-oday", [0, 1], 1)]


def test_override_hits_include_dead_rules(spark, crawl):
    got = rows(R.override_hits(spark, crawl), "run_id", "rule_id", "n_cards")
    assert got == [(10, 1, 1), (10, 2, 1), (10, 3, 0), (20, 1, 1), (20, 2, 1), (20, 3, 0)]


def test_renumber_rows_follow_listing_order(spark, crawl):
    got = rows(R.renumber_rows(spark, crawl).where("run_id = 10"), "row_index", "slug")
    assert got == [(0, "josé--luz-jr."), (1, "bo-kane-rock"), (2, ""), (3, "bo-kane"), (4, "ann-oday")]


def test_quarantine_reasons(spark, crawl):
    got = {(r.page_no, r.card_pos): list(r.problems) for r in R.quarantine_cards(spark, crawl).where("run_id = 10").collect()}
    assert got[(0, 3)] == ["no_name", "bad_record", "no_image", "no_weight_class"]
    assert got[(0, 1)] == ["bad_record", "no_image"]


def test_discover_stops_at_first_missing_page(spark, crawl):
    got = rows(R.discover_listing_pages(spark, crawl), "run_id", "page_no", "has_page", "n_cards")
    assert got == [(10, 0, True, 4), (10, 1, True, 2), (10, 2, False, 0), (20, 0, True, 1), (20, 1, False, 0)]


def test_dense_positions_match_a_plain_count(spark):
    df = spark.range(0, 5000).selectExpr("id % 3 AS g", "id AS o", "floor(id / 97) AS b")
    numbered = E.dense_positions(df, "g", ["o"], "b").collect()
    by_group = {}
    for r in sorted(numbered, key=lambda r: r.o):
        by_group.setdefault(r.g, []).append(r.row_index)
    for g, idx in by_group.items():
        assert idx == list(range(len(idx)))


def test_results_do_not_depend_on_partitioning(spark, crawl):
    t = R.CrawlTables(spark, crawl)
    base = rows(E.roster_from_cards(X.extract_cards(t.listing_pages), t.key_overrides), "run_id", "slug", "name")
    shuffled = listing_df(spark, [tuple(r) for r in t.listing_pages.collect()][::-1]).repartition(5)
    again = rows(E.roster_from_cards(X.extract_cards(shuffled), rules_df(spark, [(1, "bo-kane", "Rock")])),
                 "run_id", "slug", "name")
    assert base == again
