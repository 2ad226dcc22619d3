"""Test that the page index matches the standard library's HTML parser, including on malformed HTML."""

import time

from hypothesis import given, settings
from hypothesis import strategies as st

from deckmeta.extract.fields import (
    ATTRIBUTES,
    TEXT_NODES,
    TEXT,
    every,
    first,
    parent,
    record,
)
from deckmeta.extract.markup import Page
from tests.plain.dom import parse

# Synthetic HTML fragments, combined at random to generate malformed pages.
FRAGMENTS = [
    *(
        "<div>",
        "<DIV class=a>",
        "<div class='a b' id=\"x>y\">",
        "<div class='ab' CLASS='b'>",
        "<div/>",
    ),
    *(
        "<p hidden>",
        "<p class = a>",
        "<p class='a' />",
        "<a href=/x/>",
        "<a href='?a=1&amp;b=2' title=''>",
    ),
    *("</div>", "</DIV >", "</p>", "</a>"),
    *(
        "<br>",
        "<br/>",
        "</br>",
        "<img src=x alt='<p>'>",
        "<!DOCTYPE html>",
        "<!-- <div class=a> -->",
    ),
    *("<script>if (a < b) '<p></div>'</script>", "<STYLE>p > a {}</style>"),
    *("text", " \r\n", "1 < 2 ", "&amp;", "&nbsp;", "&#x27;", "&eacute;", "é"),
]
EXTRACTION_SPEC = record(
    attrs=ATTRIBUTES, pieces=TEXT_NODES, around=parent(TEXT), paragraph=first("p", TEXT)
)


@given(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25),
    st.sampled_from(["div", "a", "img", ".a", "div.b", ".a.b"]),
)
@settings(max_examples=500, deadline=None, database=None)
def test_extracted_fields_match_reference_dom(fragments, selector):
    html = "".join(fragments)
    tag, *classes = selector.split(".")
    expected = [
        (
            element.attrs,
            element.pieces,
            element.parent.text,
            element.first("p") and element.first("p").text,
        )
        for element in parse(html).all(tag or None, *classes)
    ]
    assert every(selector, EXTRACTION_SPEC).read(Page(html), 0) == expected


def test_truncated_markup_yields_no_elements_or_text():
    spec = first("div", record(text=TEXT, links=every("a", TEXT)))
    for suffix in ("<a href='/x", "<!-- <a>", "<script><a>x</a>"):
        assert spec.read(Page(f"<div>kept{suffix}"), 0) == ("kept", [])


def test_deeply_nested_malformed_pages_parse_in_linear_time():
    start_time = time.monotonic()
    page = Page("<b>" * 50_000 + "</i>" * 50_000 + "<a " * 50_000)
    assert len(page.every(0, "b")) == 50_000
    assert time.monotonic() - start_time < 5
