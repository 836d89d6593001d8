"""The parser on the shared malformed web pages, against regex oracles."""

import html
import re

import duckdb

from pagetables.functions.html import find_all, find_first, parse_html


def pages(data_root):
    return [r[0] for r in duckdb.sql(
        f"SELECT html FROM read_parquet('{data_root}/sf0.01/pages.parquet') ORDER BY page_id").fetchall()]


def test_element_counts_match_tag_counts(data_root):
    bodies = pages(data_root)
    # Outside scripts, every <li ...> start tag is one li element, and the only
    # class used is "ad" on divs.
    def visible(text):
        return re.sub(r"<script.*?</script>", "", text, flags=re.S | re.I)

    li = sum(len(re.findall(r"<li[\s>]", visible(b), flags=re.I)) for b in bodies)
    ads = sum(len(re.findall(r"<div class=\"ad\"", visible(b))) for b in bodies)
    roots = [parse_html(b) for b in bodies]
    assert sum(len(list(find_all(r, "li", None))) for r in roots) == li
    assert sum(len(list(find_all(r, "div", "ad"))) for r in roots) == ads


def test_heading_text_matches_regex(data_root):
    checked = 0
    for body in pages(data_root):
        m = re.search(r"<h1[^>]*>([^<]*)</h1>", body)
        if not m:
            continue
        el = find_first(parse_html(body), "h1", None)
        assert el is not None and el.text() == html.unescape(m.group(1))
        checked += 1
    assert checked > 0
