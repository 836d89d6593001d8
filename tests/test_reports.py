"""Reports and stored tables over a small made-up crawl, against values worked out by hand."""

import pytest

from pagetables.plans import attribute_jobs as A
from pagetables.plans import crawl_jobs as C
from pagetables.plans import roster_jobs as R
from tests.pages import card, detail_html, detail_row, listing_html, listing_row, write_tables


def athlete(name, nick, weight, record):
    return card(name=name, nick=nick, weight=weight, record=record, img=f"/{nick}.png")


@pytest.fixture(scope="module")
def crawl(spark, tmp_path_factory):
    # Made-up athletes. The second run is the latest; in the first, two athletes share a name.
    first = [
        athlete("Ann Ode", "Pin", "Fly", "5-1-0 (W-L-D)"),
        athlete("Bo Kane", "Rock", "Fly", "7-2-1 (W-L-D)"),
        athlete("Cy Lo", "Owl", "Heavy", "unknown"),
        athlete("Bo Kane", "Stone", "Heavy", "7-0-0 (W-L-D)"),
    ]
    second = [
        athlete("Ann Ode", "Pin", "Fly", "6-1-0 (W-L-D)"),
        athlete("Bo Kane", "Rock", "Fly", "6-2-1 (W-L-D)"),
        athlete("Cy Lo", "Owl", "Heavy", "3-3-3 (W-L-D)"),
    ]
    detail = [
        detail_row(101, 10, "ann-ode", detail_html(bio=[(["Age"], ["30"]), (["Reach"], ["70.5"])]), minutes=10),
        detail_row(102, 20, "ann-ode", detail_html(bio=[(["Age"], ["31"]), (["Reach"], ["71.5"])]), minutes=1500),
        detail_row(103, 20, "bo-kane", detail_html(bio=[(["Age"], ["29"]), (["Gym"], ["North, upper"])]), minutes=1501),
    ]
    listing = [listing_row(1, 10, 0, listing_html(first)), listing_row(2, 20, 0, listing_html(second), minutes=1440)]
    return write_tables(
        spark, tmp_path_factory.mktemp("crawl_reports"), listing=listing, detail=detail, runs=[(10, 0, "success"), (20, 1, "success")]
    )


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_divisions(spark, crawl):
    assert rows(R.athletes_per_division(spark, crawl)) == [
        (10, "Fly", 1, 5, 1, 0, 0),
        (10, "Heavy", 2, 7, 0, 0, 1),
        (20, "Fly", 2, 12, 3, 1, 0),
        (20, "Heavy", 1, 3, 3, 3, 0),
    ]
    assert rows(R.division_leaders(spark, crawl)) == [
        (20, "Fly", "ann-ode", "Ann Ode", 6, 1),
        (20, "Fly", "bo-kane", "Bo Kane", 6, 1),
        (20, "Heavy", "cy-lo", "Cy Lo", 3, 1),
    ]
    assert rows(R.namesake_collisions(spark, crawl)) == [(10, "bo-kane", 2, 2, ["Bo Kane"])]


def test_roster_joined_with_attributes(spark, crawl):
    joined = A.join_on_key(spark, crawl).select("run_id", "slug", "label", "name", "weight_class", "value")
    assert rows(joined) == [
        (10, "ann-ode", "Age", "Ann Ode", "Fly", "30"),
        (10, "ann-ode", "Reach", "Ann Ode", "Fly", "70.5"),
        (20, "ann-ode", "Age", "Ann Ode", "Fly", "31"),
        (20, "ann-ode", "Reach", "Ann Ode", "Fly", "71.5"),
        (20, "bo-kane", "Age", "Bo Kane", "Fly", "29"),
        (20, "bo-kane", "Gym", "Bo Kane", "Fly", "North, upper"),
    ]


def test_labels_per_run_and_over_time(spark, crawl):
    assert rows(A.label_coverage(spark, crawl)) == [
        (10, "Age", 1, 1 / 3),
        (10, "Reach", 1, 1 / 3),
        (20, "Age", 2, 2 / 3),
        (20, "Gym", 1, 1 / 3),
        (20, "Reach", 1, 1 / 3),
    ]
    assert rows(A.label_drift(spark, crawl)) == [("Age", 10, 20, 2, 3), ("Gym", 20, 20, 1, 1), ("Reach", 10, 20, 2, 2)]
    assert rows(A.top_attribute_values(spark, crawl)) == [
        ("Age", "29", 1, 1),
        ("Age", "31", 1, 1),
        ("Gym", "North, upper", 1, 1),
        ("Reach", "71.5", 1, 1),
    ]


def test_wide_attributes_of_pages(spark, crawl):
    wide = A.pivot_attributes(spark, crawl)
    assert wide.columns == ["fetch_id", "run_id", "slug", "age", "gym", "reach"]
    assert rows(wide) == [
        (101, 10, "ann-ode", "30", None, "70.5"),
        (102, 20, "ann-ode", "31", None, "71.5"),
        (103, 20, "bo-kane", "29", "North, upper", None),
    ]


def test_page_validation(spark, tmp_path):
    # Made-up pages, each broken in one way.
    good = [athlete("Ann Ode", "Pin", "Fly", "5-1-0")]
    listing = [
        listing_row(1, 10, 0, listing_html(good)),
        listing_row(2, 10, 1, "<html></html>", status=503),
        listing_row(3, 10, 2, None, status=None),
        listing_row(4, 10, 3, listing_html(good, total=None)),
        listing_row(5, 10, 4, listing_html(good, total="1,2 Athletes")),
        listing_row(6, 10, 5, listing_html([])),
    ]
    detail = [
        detail_row(7, 10, "ann-ode", detail_html(bio=[(["Age"], ["30"])])),
        detail_row(8, 10, "bo-kane", "<html><body></body></html>"),
    ]
    crawl = write_tables(spark, tmp_path / "crawl", listing=listing, detail=detail, runs=[(10, 0, "success")])
    got = {r.fetch_id: (r.problems, r.valid) for r in C.validate_listing_pages(spark, crawl).collect()}
    assert got == {
        1: ([], True),
        2: (["http_status"], False),
        3: (["transport_error"], False),
        4: (["no_total"], True),
        5: (["bad_total"], True),
        6: (["no_cards"], True),
    }
    got = {r.fetch_id: (r.problems, r.valid) for r in C.validate_detail_pages(spark, crawl).collect()}
    assert got == {7: ([], True), 8: (["no_sections"], False)}
