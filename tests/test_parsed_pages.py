"""The stored parse: the same rows in any instalments, and no page parsed twice."""

from pagetables.plans import parse_jobs
from pagetables.sources.storage import GrowingTable, VersionedTable
from pagetables.sources.tables import CrawlTables
from tests.pages import card, detail_html, detail_row, listing_html, listing_row, write_tables


def made_up_pages():
    """Made-up pages: copies, a later fetch of a page, a page that holds nothing, a failed one."""
    bio = lambda age: detail_html(bio=[(["Age"], [age])])
    listing = [listing_row(i, 10, i % 3, listing_html([card(name=f" A 'B' {i}", record="1-0-0"), card()], total=None if i == 2 else f"{i} Athletes"), minutes=i) for i in range(6)]
    listing += [listing[0], listing_row(7, 10, 1, "gone", status=503, minutes=8)]
    detail = [detail_row(100 + i, None if i % 2 else 10, "a", bio(str(i)), minutes=i) for i in range(6)]
    return listing, detail + [detail[1], detail_row(110, 10, "b", "<html></html>", minutes=30)]


def test_instalments_give_the_rows_of_the_whole(spark, tmp_path):
    listing, detail = made_up_pages()
    whole = write_tables(spark, tmp_path / "whole", listing, detail)
    expected = sorted(map(tuple, parse_jobs.parsed_pages(spark, whole).collect()))
    assert ("listing", 3, 0, "name", "A B 3") in expected and ("listing", 3, 1, "img", "") in expected
    assert ("detail", 105, 0, "Age", "5") in expected and ("listing", 3, 0, "total", "3 Athletes") in expected
    assert len(expected) == 6 * 10 + 5 + 6
    grown = str(tmp_path / "grown")
    for n in (3, 1, 8):  # later, earlier, then all pages
        write_tables(spark, grown, listing[::-1][:n], detail[::-1][:n])
        rows = sorted(map(tuple, parse_jobs.parsed_pages(spark, grown).collect()))
    assert rows == expected


def test_a_rerun_parses_only_new_fetches(spark, tmp_path, monkeypatch):
    listing, _ = made_up_pages()
    store = GrowingTable(spark, str(tmp_path / "store"))
    pages = lambda rows: CrawlTables(spark, write_tables(spark, tmp_path / f"t{len(rows)}", rows)).listing_pages
    assert parse_jobs.parse_new("listing_pages", pages(listing[:2]), store) == 2
    assert parse_jobs.parse_new("listing_pages", pages(listing[:2]), store) == 0
    monkeypatch.setattr(parse_jobs, "PART_PAGES", 2)
    assert parse_jobs.parse_new("listing_pages", pages(listing[:6]), store) == 4
    assert len(store.parts()) > 2
    assert sorted(r.fetch_id for r in store.read(parse_jobs._schema("listing_pages", parse_jobs.ATHLETE_DIRECTORY)).collect()) == list(range(6))


def test_builds_at_the_same_time_get_folders_of_their_own(spark, tmp_path):
    table = VersionedTable(spark, str(tmp_path / "v"))
    first, second = table.begin(), table.begin()
    assert first != second
    for folder, value in ((first, 1), (second, 2)):
        spark.createDataFrame([(value,)], "x long").write.parquet(folder)
        table.complete(folder)
    assert [r.x for r in table.read().collect()] == [2]
