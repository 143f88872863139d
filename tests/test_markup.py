"""Tests for extracting elements from a single HTML page. The malformed markup is synthetic."""

import time

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from startgate.functions.markup import FieldExtractor, Selector
from tests.plain_pages import parse_html


def read(html: str, selector: Selector):
    return FieldExtractor({"value": selector}).read(html)["value"]


@pytest.mark.parametrize(
    ("html", "expected"),
    [
        ("<p> a <b>b</b>\n c&nbsp;</p>", "a b\n c"),
        ("<P CLASS=x>upper</P>after", "upper"),
        ("<p></p>", ""),
        ("<div>none</div>", None),
        ("", None),
        ("<!-- <p>no</p> --><p>yes</p>", "yes"),
        (
            "<script>'<p>no</p>'</script><style>p>b{}</style><p>a<script>b</script>c</p>",
            "ac",
        ),
        ("<script/><p>yes</p>", "yes"),
        ("<p>a<!-- never closed </p> b", "a"),
        ("<p/>outside", ""),
        ("<p title=a/>inside</p>", "inside"),
        ("<p>a<br>b<img src=x>c</p>d", "abc"),
        ("<div><p>a</div>b", "a"),
        ("<p>a</span>b</p>c", "ab"),
        ("<p>a<p>b</p>c", "abc"),
        ("<p title='a>b' id=\"c>d\">text</p>", "text"),
        ("<p>1 < 2 &lt;b&gt; &#x27;&amp", "1 < 2 <b> '&"),
        ('<p>cut off<a href="x', "cut off"),
        ("<p>&#" + "9" * 5000 + ";</p>", "\N{REPLACEMENT CHARACTER}"),
    ],
    ids=lambda value: repr(value)[:40],
)
def test_extracts_text_of_first_paragraph(html, expected):
    assert read(html, Selector("p")) == expected


def test_multi_class_selector_matches_exactly_and_single_class_matches_any_token():
    html = '<i class="a b c">1</i><i class="b a">2</i><i class="a b">3</i><b class="ab\ta">4</b>'
    assert read(html, Selector("i", "a b", None)) == ["3"]
    assert read(html, Selector(None, "a", None)) == ["1", "2", "3", "4"]


def test_text_modes():
    html = "<p> 1716 \n <small>m</small> </p>"
    assert read(html, Selector("p", text="collapsed")) == "1716 m"
    assert read(html, Selector("p", text="pieces")) == "1716m"


def test_decodes_attribute_entities_without_corrupting_urls():
    html = "<a HREF='?a=1&amp;b=&#50;'></a><a href=\"?x&region=2&copy=3\"></a><a></a><a href></a>"
    assert read(html, Selector("a", match=None, attribute="href")) == [
        "?a=1&b=2",
        "?x&region=2&copy=3",
        None,
        "",
    ]


def test_nested_fields_are_scoped_to_parent_element():
    selector = Selector(
        "li",
        match=None,
        fields={"first": Selector("b"), "second": Selector("b", match=1)},
    )
    assert read(
        "<li><b>1</b></li><b>x</b><li><b>2</b><b>3</b></li><li/>", selector
    ) == [
        {"first": "1", "second": None},
        {"first": "2", "second": "3"},
        {"first": None, "second": None},
    ]


@pytest.mark.parametrize(
    "unit",
    ["<div>", "</div>", "<", "<a b='", "<script>", "<script ", "<!--", "<i></b>", "&"],
)
def test_pathological_html_parses_in_linear_time(unit):
    start_time = time.perf_counter()
    read(unit * 200_000, Selector("div"))
    assert time.perf_counter() - start_time < 10


_HTML_FRAGMENTS = [
    "<div>",
    "</div>",
    "<DIV class='x'>",
    '<div class="x y">',
    "<p>",
    "</p>",
    "<p class=x>",
    "<br>",
    "<div/>",
    "</span>",
    "<!-- <p> -->",
    "<script><p>no</p></script>",
    " a ",
    "b",
    "&amp;",
    "&nbsp;",
    "\n",
]


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.sampled_from(_HTML_FRAGMENTS), max_size=25).map("".join),
    st.builds(
        Selector,
        st.sampled_from(["div", "p"]),
        st.sampled_from([None, "x", "x y"]),
        st.integers(0, 2),
        st.sampled_from(["stripped", "collapsed", "pieces"]),
    ),
)
def test_matches_reference_dom_parser(html, selector):
    assert read(html, selector) == parse_html(html).text(selector, selector.text)
