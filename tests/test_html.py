"""Tree-building and selection rules of the page parser (pure Python)."""

import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from pagetables.functions.html import class_matches, find_all, find_first, parse_html


def texts(root, tag, cls=None):
    return [el.text() for el in find_all(root, tag, cls)]


def test_void_elements_close_at_once():
    root = parse_html("<div><img src='a'><span>x</span></div>")
    img = find_first(root, "img", None)
    assert img.children == []
    assert texts(root, "span") == ["x"]
    assert find_first(root, "div", None).text() == "x"


def test_unclosed_paragraphs_nest_and_end_tag_closes_back():
    root = parse_html("<div><p>a<p>b</div><span>c</span>")
    # No implied end tags: the second p sits inside the first.
    outer = find_first(root, "p", None)
    assert outer.text() == "ab"
    # </div> closed both open paragraphs, so the span is outside the div.
    assert find_first(root, "div", None).text() == "ab"
    assert texts(root, "span") == ["c"]


def test_stray_end_tag_is_ignored():
    root = parse_html("<div>a</span>b</div>")
    assert texts(root, "div") == ["ab"]


def test_unclosed_elements_close_at_end_of_input():
    root = parse_html("<div class='x'><span>cut off")
    assert texts(root, "div", "x") == ["cut off"]


def test_whitespace_only_text_collapses():
    root = parse_html("<div>\n   <b>x</b>  <i>y</i></div><pre>  </pre>")
    assert texts(root, "div") == ["\nx y"]
    assert texts(root, "pre") == ["  "]


def test_script_style_and_comments_are_not_text():
    html = '<div>a<script>var t="</p>";</script><style>.x{}</style><!-- c -->b</div>'
    assert texts(parse_html(html), "div") == ["ab"]


def test_entities_are_decoded_in_text_and_attributes():
    root = parse_html('<div title="a&amp;b">&copy; 2026 &middot; x&amp;y &quot;q&quot;</div>')
    el = find_first(root, "div", None)
    assert el.text() == '© 2026 · x&y "q"'
    assert el.attrs["title"] == "a&b"


def test_class_rules():
    # One word matches any token; several words must equal the whole list.
    assert class_matches(["b", "a"], "a")
    assert not class_matches(["ab"], "a")
    assert class_matches(["a", "b"], "a b")
    assert not class_matches(["b", "a"], "a b")
    assert not class_matches(["a", "b", "c"], "a b")
    assert class_matches("a  b".split(), "a b")
    # A regex is searched inside tokens.
    assert class_matches(["x-group-1"], re.compile("group"))
    assert not class_matches(None, "a")


def test_selection_is_in_document_order_at_any_depth():
    root = parse_html("<ul><li>1<ul><li>2</li></ul></li><li>3</li></ul>")
    assert texts(root, "li") == ["12", "2", "3"]


def test_first_match_only_and_missing_attribute():
    root = parse_html('<div><img class="t"><img class="t" src="b.png"></div>')
    first = find_first(root, "img", "t")
    assert first.attrs.get("src") is None


def test_last_duplicate_attribute_wins():
    root = parse_html('<a href="1" href="2">x</a>')
    assert find_first(root, "a", None).attrs["href"] == "2"


@pytest.mark.parametrize(
    ("odd", "text"),
    [
        ("<![foo[x]]>", ""),
        ("<![ x]>", ""),
        ("&#" + "9" * 5000 + ";", "\ufffd"),
        ("&#" + "0" * 5000 + "65;", "A"),
        ("&#" + "0" * 5000 + ";", "\ufffd"),
    ],
)
def test_pages_are_parsed_to_the_end_past_odd_markup(odd, text):
    """Made-up broken markup in the middle of a page."""
    root = parse_html(f"<p>a</p><b>{odd}</b><p title='{odd}'>z</p>")
    assert texts(root, "p") == ["a", "z"] and texts(root, "b") == [text]


@settings(max_examples=200, deadline=None)
@given(st.text(alphabet=st.characters(), max_size=300))
def test_parsing_never_raises(text):
    root = parse_html(text)
    assert isinstance(root.text(), str)


@settings(max_examples=100, deadline=None)
@given(st.lists(st.sampled_from(["<div>", "</div>", "<p>", "</p>", "x", "<br>", "<!--", "-->", "&amp;", "<", ">", "<![", "<!", "[", "]", "&#", "9" * 4400]), max_size=60))
def test_tag_soup_never_raises(parts):
    parse_html("".join(parts))


def test_digits_end_where_the_text_ends(spark):
    from pagetables.functions.text import digits_to_long, record_part

    rows = spark.createDataFrame([("23",), ("23\n",), ("20-3-1",), ("20-3-1\n",)], "t string")
    got = rows.select(digits_to_long("t").alias("n"), record_part("t", 3).alias("draws")).collect()
    assert [r.n for r in got] == [23, None, None, None] and [r.draws for r in got] == [None, None, 1, None]
