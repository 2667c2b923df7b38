"""Tests for the executor-side kernels, compared with naive reference implementations."""

import math
from html.parser import HTMLParser

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from featureyard.kernels.cells import KDTree
from featureyard.kernels.edits import word_edit_distance
from featureyard.kernels.markup import Page
from featureyard.kernels.sound import log_mel, mel_filters, resample
from tests import brute_force
from tests.support import read_arrow

WORDS = st.lists(st.sampled_from("abcd"), max_size=90)
MARKUP = st.lists(
    st.sampled_from([*"<>/&#;!-[]='\" x1", "div", "script", "class", "<![", "<!--"]),
    max_size=40,
)
BADLY_NESTED_HTML = st.lists(
    st.sampled_from(
        [
            "<p class=a>",
            "<P id='>' CLASS = 'b a a'>",
            '<p class="a"/>',
            "<a class=hit href=/x/>",
            "<div>",
            "<br>",
            "</p>",
            '<a href="?a=1&amp;b" class="hit">',
            "</DIV >",
            "</a>",
            "<!-- <p class=a> -->",
            "<script>'</p>'</script>",
            "<!DOCTYPE html>",
            "<?x?>",
            "1 < 2",
            "&aring;",
            "&#x41;",
            " & ",
            "text",
        ]
    )
)
# Simple tags, plus variants with one irregularity each. The markup is intentionally malformed.
MOSTLY_SIMPLE_HTML = st.lists(
    st.sampled_from(
        [
            '<p class="a">',
            '<p\n\tclass="b  a" data-x1="<i>">',
            '<p class="">',
            '<p class="b" class="a">',
            "</p>",
            "</P>",
            '<p class="a" CLASS="b">',
            '<p class="a" class>',
            '<p data-class="a">',
            '<p\xa0class="a">',
            '<p class="a"id="">',
            '<a href="/x" class="hit" href="">',
            '<a class="hit" href="/x" href="?a&amp;b">',
            '<a class="hit" hreflang="sv">',
            '<p class="&#97;">',
            '<title class="a">',
            '<style>x</p><p class="a"></style>',
            "</p x>",
            "</a>",
            "</title>",
            "&lt;",
        ]
    )
)


@given(WORDS, WORDS)
@settings(deadline=None, database=None)
def test_word_edit_distance_matches_brute_force(reference, hypothesis):
    assert word_edit_distance(reference, hypothesis) == brute_force.word_edits(
        reference, hypothesis
    )


def test_word_edit_distance_handles_long_texts():
    words = [str(i % 997) for i in range(20_000)]
    assert (
        word_edit_distance(words, words[1:15_000] + ["x"] + words[15_001:] + ["y"]) == 3
    )


def texts(page: Page, selector: str) -> list[str]:
    return list(map(page.text, page.select(selector)))


def assert_matches_stdlib_parser(html: str) -> None:
    page = Page(html)
    expected = brute_force.ElementTextParser(html).found
    for selector in {*expected, "div.sale", "a.hit", "p.a"}:
        actual = [
            {"text": page.text(element), "href": element.href}
            for element in page.select(selector)
        ]
        assert actual == expected[selector]


@pytest.mark.parametrize("table", ["search_pages", "listing_pages"])
def test_stored_pages_match_stdlib_parser(medium_dir, table):
    for html in read_arrow(medium_dir, table)["html"].drop_null().to_pylist():
        assert_matches_stdlib_parser(html)


@given(BADLY_NESTED_HTML)
@settings(deadline=None, database=None, max_examples=500)
def test_badly_nested_html_matches_stdlib_parser(fragments):
    assert_matches_stdlib_parser("".join(fragments))


@given(MOSTLY_SIMPLE_HTML)
@settings(deadline=None, database=None, max_examples=500)
def test_mostly_simple_html_matches_stdlib_parser(fragments):
    assert_matches_stdlib_parser("".join(fragments))


@pytest.mark.parametrize(
    ("step", "tag"), [("parse_starttag", "<B class=b>"), ("parse_endtag", "</B>")]
)
def test_only_irregular_tags_fall_back_to_stdlib_parser(monkeypatch, step, tag):
    original_parse = getattr(HTMLParser, step)
    start_offsets = []

    def spy_parse(parser, start):
        start_offsets.append(start)
        return original_parse(parser, start)

    monkeypatch.setattr(HTMLParser, step, spy_parse)
    html = '<p class="a" id="x"><a href="/x">one</a><B class=b>two</B></p>'
    assert texts(Page(html), "p.a") == ["onetwo"]
    assert start_offsets == [html.index(tag)]


@pytest.mark.parametrize(
    "html", [None, "", "<p", '<p class="a"', '<p class="a>', "</p>"]
)
def test_page_without_complete_start_tag_has_no_elements(html):
    assert Page(html).select("p") == []


def test_class_selector_handles_uppercase_markup_quoting_and_multiple_classes():
    page = Page(
        """<A CLASS=hit>1</A><a class='x hit y'>2</a><a class="hits">no</a><b class="hit">no</b><a class>no"""
    )
    assert texts(page, "a.hit") == ["1", "2"]


def test_comment_and_script_contents_are_ignored():
    page = Page(
        """<p class=a> x<!-- <p class=a>no</p> --><script>'<p class=a>no</p>'</script><b>&aring;&amp;</b> </p>"""
    )
    assert texts(page, "p.a") == [" xå& "]


def test_unclosed_element_closes_at_end_of_parent_or_page():
    page = Page(
        "<div class=a><p class=b>one<br></i>two</div>three<p class=b>cut off</p"
    )
    assert texts(page, "p.b") == ["onetwo", "cut off"]
    assert len(page.select("p.b", inside=page.select("div.a")[0])) == 1


@pytest.mark.parametrize(
    "junk",
    ["<![what]>", "<![ ]>", "&#" + "9" * 5000 + ";", "<i>" * 20_000],
    ids=range(4),
)
def test_parser_recovers_from_malformed_markup(junk):
    # The markup is intentionally malformed.
    assert (
        Page(f"<p class=a title='{junk}'>{junk}after</p>")
        .first_text("p.a")
        .endswith("after")
    )


@given(MARKUP)
@settings(deadline=None, database=None, max_examples=500)
def test_arbitrary_markup_does_not_raise(fragments):
    assert Page("<div>" + "".join(fragments)).first_text("div") is not None


@pytest.mark.parametrize(
    "rate", [8000, 11_025, 32_000, 44_100, 44_101, 48_000, 2**31 - 1]
)
@pytest.mark.parametrize("length", [1, 7, 1500])
def test_resampling_is_close_to_sinc_interpolation(rate, length):
    noise = np.random.default_rng(length).uniform(-1, 1, length)
    expected = brute_force.resample(noise, rate)
    actual = resample(noise, rate)
    assert len(actual) == math.ceil(length * 16_000 / rate)
    assert np.linalg.norm(actual - expected) <= 0.01 * np.linalg.norm(expected)


def test_resampling_removes_tone_above_nyquist_without_aliasing():
    tone = np.sin(np.arange(9600) * math.tau * 11_000 / 48_000) * np.hanning(9600)
    assert np.abs(resample(tone, 48_000)).max() < 1e-4


@pytest.mark.parametrize("length", [1, 150, 3000, 479_300, 479_900, 480_000, 500_000])
def test_skipping_padding_does_not_change_spectrogram(length):
    noise = np.random.default_rng(length).uniform(-1, 1, length)
    np.testing.assert_allclose(
        log_mel(noise, mel_filters()), brute_force.log_mel(noise), atol=1e-6
    )


def test_log_mel_of_silence_is_constant():
    assert np.all(log_mel(np.zeros(500), mel_filters()) == -1.5)


def test_radius_query_returns_cell_of_every_point_in_range():
    points = np.random.default_rng(0).integers(0, 12, (400, 3)).astype(float)
    tree = KDTree.of(points, min_points=4)
    _, cell_ids = tree.within(points, np.full(400, -1.0))
    query_cell_pairs = set(zip(*tree.within(points, np.full(400, 9.0))))
    neighbour_pairs = np.argwhere(((points[:, None] - points) ** 2).sum(axis=2) <= 9)
    assert {
        (query, cell_ids[neighbour]) for query, neighbour in neighbour_pairs
    } <= query_cell_pairs
    assert len(query_cell_pairs) < 400 * len(set(cell_ids)) / 3
