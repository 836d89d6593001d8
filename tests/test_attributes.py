"""Sections, pairing, percentage rules, merging, naming and typing on made-up detail pages."""

import pytest

from pagetables.functions.text import percent_two_chars
from pagetables.operators import attributes as A
from pagetables.plans import attribute_jobs as J
from tests.pages import card, detail_html, detail_row, listing_html, listing_row, write_tables


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    # Made-up athletes and pages.
    p1 = detail_html(
        record=[(["Wins by Knockout"], ["5"]), (["Age"], ["0"])],
        accuracy=[(["Sig. Strikes Landed", "Surplus"], ["120"])],
        stats=[
            (["Sig. Str. Landed"], ["4.50"]),
            (["Sig. Str. Defense"], ["55%"]),
            (["Takedown Defense"], ["100%"]),
            (["Half"], ["7.5%"]),
            (["Small"], ["5%"]),
            ([" "], ["2.0"]),
        ],
        wins=[(["KO/TKO"], ["6 (40%)"]), ([], ["3"])],
        bio=[(["Age"], ["31"]), (["Hometown"], ["None"]), (["AGE"], [""])],
    )
    p1_later = detail_html(bio=[(["Age"], ["32"]), (["Reach"], ["70"])])
    p2 = detail_html(stats=[(["D"], ["55%"]), (["D"], ["5%"])], bio=[(["Age"], ["x"]), (["KO TKO"], ["1"])])
    listing = [
        listing_row(1, 10, 0, listing_html([card(name="Ann Lee", record="3-1-0"), card(name="Bo Kane", record="1-0-0"),
                                           card(name="Cy Dee", record="0-0-0")])),
    ]
    detail = [
        detail_row(100, 10, "ann-lee", p1, minutes=10),
        detail_row(100, 10, "ann-lee", p1, minutes=10),
        detail_row(101, 10, "bo-kane", p2, minutes=11),
        detail_row(102, 10, "cy-dee", "<html>gone</html>", status=404, minutes=12),
        detail_row(103, None, "ann-lee", p1_later, minutes=30),
        detail_row(104, None, "ann-lee", p1_later, minutes=40),
    ]
    folder = tmp_path_factory.mktemp("crawl_attrs")
    return write_tables(spark, folder, listing=listing, detail=detail, runs=[(10, 0, "success")],
                        rules=[(1, "nobody", "x")])


def merged(spark, crawl, fetch_id):
    return {r.label: r.value for r in J.merge_attributes(spark, crawl).where(f"fetch_id = {fetch_id}").collect()}


def test_pairs_rules_and_voiding(spark, crawl):
    got = merged(spark, crawl, 100)
    assert got["Wins by Knockout"] == "5"
    assert got["Sig. Strikes Landed"] == "120"
    assert "Surplus" not in got  # a label past the last value
    assert got["Sig. Str. Defense"] == "0.55"
    assert got["Takedown Defense"] == "0.1"  # two-character percentage rule
    assert got["Half"] == "0.07"
    assert "Small" not in got  # '5%' cannot be read and drops the pair
    assert "KO/TKO" not in got  # the wins section holds a label-less container
    assert got["Age"] == "31"  # bio overrides the record section
    assert got["AGE"] == ""  # labels are case-sensitive; empty values are kept
    assert got["Hometown"] == "None"
    assert "" not in got


def test_dropped_pair_does_not_erase_earlier_value(spark, crawl):
    assert merged(spark, crawl, 101)["D"] == "0.55"


def test_copies_collapse(spark, crawl):
    # 2 record, 1 accuracy, 6 stats, 2 wins and 3 bio containers, once each.
    assert J.extract_sections(spark, crawl).where("fetch_id = 100").count() == 14


def test_dropped_pairs_reasons(spark, crawl):
    got = {(r.section, r.container_pos, r.pos, r.reason) for r in J.dropped_pairs(spark, crawl).where("fetch_id = 100").collect()}
    assert (1, 0, 1, "no_value") in got
    assert (2, 4, 0, "bad_percent") in got
    assert (2, 5, 0, "empty_label") in got
    assert (3, 0, 0, "voided_section") in got
    assert (3, 1, 0, "no_label") in got


def test_section_containers(spark, crawl):
    got = {r.section: (r.n_containers, r.n_labels, r.n_values, r.voided)
           for r in J.section_containers(spark, crawl).where("fetch_id = 100").collect()}
    assert got == {0: (2, 2, 2, False), 1: (1, 2, 1, False), 2: (6, 6, 6, False), 3: (2, 1, 2, True), 4: (3, 3, 3, False)}


def test_percent_audit(spark, crawl):
    got = {r.label: (r.rule_value, r.true_value, r.differs) for r in J.percent_audit(spark, crawl).where("fetch_id = 100").collect()}
    assert got["Sig. Str. Defense"] == (0.55, 0.55, False)
    assert got["Takedown Defense"] == (0.1, 1.0, True)
    assert got["Small"] == (None, 0.05, True)


def test_lookup_attempts_and_missing_pages(spark, crawl):
    got = {r.slug: (r.fetch_id, r.attempts) for r in J.lookup_pages(spark, crawl).collect()}
    assert got == {"ann-lee": (100, 1), "bo-kane": (101, 1), "cy-dee": (None, 1)}


def test_column_names_resolve_clashes(spark, crawl):
    got = {r.label: r.column for r in J.normalize_columns(spark, crawl).collect()}
    assert got["AGE"] == "age" and got["Age"] == "age-2"
    assert got["KO TKO"] == "ko-tko"
    assert got["Sig. Str. Landed"] == "sig-str-landed-pm"
    assert A.assign_column_names([("name", "name"), ("A B", "a-b"), ("A/B", "a-b")], ["name"], {}) == {
        "A B": "a-b", "A/B": "a-b-2", "name": "name-2"}


def test_upsert_takes_newest_fetch_whole_and_replay_changes_nothing(spark, crawl):
    first = {(r.slug, r.label): (r.value, r.fetch_id) for r in J.attribute_upsert(spark, crawl).collect()}
    assert first[("ann-lee", "Age")] == ("32", 104)
    assert ("ann-lee", "Hometown") not in first  # replaced whole by the newer page
    again = {(r.slug, r.label): (r.value, r.fetch_id) for r in J.attribute_upsert(spark, crawl).collect()}
    assert again == first


def test_change_log(spark, crawl):
    got = {(r.fetch_id, r.label): (r.prev_fetch_id, r.old_value, r.new_value)
           for r in J.attribute_change_log(spark, crawl).collect()}
    assert got[(103, "Age")] == (100, "31", "32")
    assert got[(103, "Reach")] == (100, None, "70")
    assert got[(103, "Hometown")] == (100, "None", None)
    assert not [k for k in got if k[0] == 104]  # unchanged body, no rows


def test_wide_attributes_keep_athletes_without_a_page(spark, crawl):
    wide = {r.slug: r for r in J.build_attributes(spark, crawl).collect()}
    assert set(wide) == {"ann-lee", "bo-kane", "cy-dee"}
    assert wide["cy-dee"]["age-2"] is None
    assert wide["ann-lee"]["age-2"] == "31"


def test_value_rule_helpers(spark):
    df = spark.createDataFrame([(v,) for v in ["55%", "55 %", "5 %", "100%", "7.5%", "5%", "0%"]], "v string")
    got = [r[0] for r in df.select(percent_two_chars("v")).collect()]
    assert got == [0.55, 0.55, 0.05, 0.1, 0.07, None, None]
