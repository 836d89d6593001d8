"""What page scans hold in memory, how they share pages out, and how often they read a page."""

import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from pagetables.functions import html, pagescan
from pagetables.operators import extract as X
from pagetables.plans import attribute_jobs, parse_jobs
from pagetables.site import ATHLETE_DIRECTORY
from pagetables.sources.tables import read_table
from tests.pages import detail_html, detail_row, write_tables


def test_a_large_batch_is_parsed_a_few_pages_at_a_time():
    batch = pa.RecordBatch.from_pydict({"fetch_id": list(range(1000)), "html": ["<dl class='x'><dt>a</dt><dd>1</dd></dl>"] * 1000})
    sections = ((("dl", "x", False), ("dt", None, False), ("dd", None, False)),)
    found = list(pagescan.scan_detail_batches([batch], ["fetch_id"], sections, False))
    assert max(part.num_rows for part in found) <= 100
    rows = [row for part in found for row in part.to_pylist()]
    assert [row["fetch_id"] for row in rows] == list(range(1000))
    assert all(row["sections"] == [{"section": 0, "container_pos": 0, "labels": ["a"], "values": ["1"]}] for row in rows)


def tree(element):
    return element.tag, element.attrs, element.classes, [child if isinstance(child, str) else tree(child) for child in element.children]


def test_well_formed_pages_are_split_at_their_tags():
    page = """<!DOCTYPE html><html><head><title>a &amp; b</title><script>var x = "</p>";</script></head>
        <body><!-- <p>no</p> --><p class="a  b" TITLE='x &lt; y'>x&nbsp;y<br>z<img src="i.png"/></p> </i><ul><li>1<li>2</ul></body></html>"""
    plain = html._parse_plainly(page, {})
    assert tree(plain) == tree(html._parse_leniently(page))


MARKUP = ["<p>", "</p>", "<P class='a b'>", "<div class=\"x\">", "</div>", "<br>", "<br/>", "<b/>", "<i a=1>", "<i a b='>'>", "</i >", "</>", "<>", "<", ">", "<!--", "-->", "--", "->", "<!x>", "<!doctype a>",
          "<?x>", "<![CDATA[x]]>", "<script>", "</script>", "</SCRIPT>", "</ script>", "<style>", "</style>", "<title>", "</title>", "<iframe>", "</iframe>", "<pre>", "</pre>", "<rt>", "&amp;", "&lt", "&#1;", "&", ";", " ", "\n", "x", "'", '"', "/"]


@settings(max_examples=3000, deadline=None)
@given(st.lists(st.sampled_from(MARKUP), max_size=14))
def test_both_ways_to_parse_give_the_same_tree(parts):
    """Made-up tag soup."""
    page = "".join(parts)
    plain = html._parse_plainly(page, {})
    assert plain is None or tree(plain) == tree(html._parse_leniently(page))


@settings(max_examples=2000, deadline=None)
@given(st.lists(st.sampled_from(MARKUP), max_size=14))
def test_a_tree_of_wanted_elements_gives_the_same_finds(parts):
    """Made-up tag soup."""
    page = "".join(parts)
    selectors = (("p", None), ("div", "x"), ("title", None), ("br", None))
    finds = [html.find_each(root, selectors, {}) for root in (html._parse_leniently(page), html.parse_html(page, {}, html.wanted_by(selectors)))]
    whole, wanted = [[[(el.tag, el.attrs, el.text()) for el in found] for found in each] for each in finds]
    assert wanted == whole


def test_a_tree_holds_only_wanted_elements():
    root = html.parse_html("<ul> <li>a<b>b</b>c</li> <li>d</li></ul>", {}, html.wanted_by([("li", None)]))
    assert tree(root)[3] == [("li", {}, None, ["a", "b", "c"]), ("li", {}, None, ["d"])]


def plan_of(df):
    return df._jdf.queryExecution().optimizedPlan().toString()


def test_yields_are_counted_without_merging_labels_in_a_filter(spark, tmp_path):
    page = detail_html(bio=[(["Age", "Age"], ["30", "31"])])
    tables = write_tables(spark, tmp_path, detail=[detail_row(1, 1, "ann", page), detail_row(2, 1, "bob", detail_html())])
    assert "slice(" not in plan_of(attribute_jobs.extraction_yield(spark, str(tables or tmp_path)))


def test_void_sections_are_found_once_per_page(spark):
    entry = "struct<section:int,container_pos:int,labels:array<string>,values:array<string>>"
    # Made-up sections: the first is void by its second container.
    pages = spark.createDataFrame([(1, [(0, 0, ["a"], ["1"]), (0, 1, [], ["2"]), (4, 0, ["b", " c "], ["3"])])], f"fetch_id long, sections array<{entry}>")
    dropped = X.dropped_pairs(pages)
    assert {tuple(row) for row in dropped.collect()} == {
        (1, 0, 0, 0, "voided_section", "a", "1"), (1, 0, 1, 0, "no_label", None, "2"), (1, 4, 0, 1, "no_value", "c", None)
    }
    assert "exists(" not in plan_of(dropped)


def test_pages_of_one_row_group_are_parsed_by_all_cores(spark, tmp_path):
    cores = spark.sparkContext.defaultParallelism
    spark.range(1000 * cores).selectExpr("id as fetch_id", "sha2(string(id), 512) as html").coalesce(1).write.parquet(f"{tmp_path}/pages")
    small = {"spark.sql.files.maxPartitionBytes": "1000", "spark.sql.files.openCostInBytes": "1"}
    kept = {name: spark.conf.get(name) for name in small}
    try:
        for name, value in small.items():
            spark.conf.set(name, value)
        pages = spark.read.parquet(f"{tmp_path}/pages")
        assert pages.rdd.getNumPartitions() > cores
        rows = X.spread_pages(pages).groupBy(F.spark_partition_id()).count().collect()
    finally:
        for name, value in kept.items():
            spark.conf.set(name, value)
    assert len(rows) >= cores and sum(r["count"] for r in rows) == 1000 * cores
    assert max(r["count"] for r in rows) <= 2000


def test_tags_without_references_are_read_without_the_lenient_parser(monkeypatch):
    tags = ["a", "IMG src='x y.png' ALT=\"it's\" class=\" b  c\"/", "p class hidden", "br\n/", "a id=\"1\" ID='2'"]
    trees = [html._parse_leniently(f"<{tag}>").children[0] for tag in tags]
    monkeypatch.setattr(html, "_parse_leniently", None)
    assert [html._read_tag(tag)[:3] for tag in tags] == [(el.tag, el.attrs, el.classes) for el in trees]


def test_only_copied_fetches_are_shuffled_before_the_parse(spark, tmp_path):
    page = detail_html(bio=[(["Age"], ["30"])])
    rows = [detail_row(1, 1, "ann", page), detail_row(1, 1, "ann", page), detail_row(2, None, "bob", page), detail_row(2, None, "bob", page), detail_row(3, 1, "cyd", page)]
    tables = write_tables(spark, tmp_path, detail=rows)
    parsed = parse_jobs._parse("detail_pages", read_table(spark, str(tables or tmp_path), "detail_pages"), ATHLETE_DIRECTORY)
    assert sorted(row["fetch_id"] for row in parsed.collect()) == [1, 2, 3]
    assert plan_of(parsed).startswith("MapInArrow")


def test_labels_are_merged_without_comparing_all_pairs(spark):
    entry = "struct<section:int,container_pos:int,labels:array<string>,values:array<string>>"
    pages = spark.createDataFrame([(1, [(0, 0, ["a", "b", "a"], ["1", "2", "3"]), (4, 0, ["b", "c"], ["4", "5"])]), (2, [])], f"fetch_id long, sections array<{entry}>")
    merged = X.page_attributes(pages)
    assert {row["fetch_id"]: [tuple(a) for a in row["attributes"]] for row in merged.collect()} == {1: [("a", "3"), ("b", "4"), ("c", "5")], 2: []}
    assert "exists(" not in plan_of(merged)
