"""Main text of awkward pages, and secrets in long and random texts; all pages and credentials are made up for the test."""

import random
import re
import time

import pytest

from shelfstats.llm.main_text import extract_main_text, main_text
from shelfstats.llm.secret_scan import pattern_spans

LONG = "Some long sentence of the article, with many words and no links at all, as articles have."
MENU = '<nav><a href="/a">Menu</a></nav><div><a href="/b">Home</a> <a href="/c">About</a></div>'


@pytest.mark.parametrize(
    "html, lines",
    [
        (f"<html><head><title>T</title><meta charset=x><body><h1>Title</h1><p>{LONG}</p><p>End.</p>", ["Title", LONG, "End."]),
        (f"<head><title>T</title><h1>Title</h1><p>{LONG}</p>", ["Title", LONG]),
        (
            f'<body>{MENU}<article><h2><a href="/1">Linked title</a></h2><div><p>{LONG}</p><p>{LONG}</p></div><p><a href="/2">Part two</a></p></article>',
            ["Linked title", LONG, LONG, "Part two"],
        ),
        (
            f"<body>{MENU}<div><h1>Title</h1><p>Lead.</p><div><p>{LONG}</p><h2>Sub</h2><p>{LONG}</p></div><p>Ending.</p></div>",
            ["Title", "Lead.", LONG, "Sub", LONG, "Ending."],
        ),
        (f"<body>{MENU}<section><h2>One</h2><p>{LONG}</p></section><section><h2>Two</h2><p>{LONG}</p><p>{LONG}</p></section>", ["One", LONG, "Two", LONG, LONG]),
        (
            f'<body><article><h1>Title</h1><p>{LONG}</p><section class="related-work"><p>Before us.</p></section><section class="search"><p>We searched.</p></section>'
            f'<section id="comments-on-method"><p>A remark.</p></section><div class="comment-list"><p>First!</p></div><div class="ad"><p>Buy.</p></div></article>',
            ["Title", LONG, "Before us.", "We searched.", "A remark."],
        ),
        (f"<body><article><div><p>{LONG}</p><p>{LONG}</p></div><ul><li><a href='/1'>One</a></li><li><a href='/2'>Two</a></li></ul></article>", [LONG, LONG]),
    ],
)
def test_pages_keep_their_whole_article(html, lines):
    assert main_text(html) == "\n".join(lines)


@pytest.mark.parametrize("part", ["<font>x ", "<font><div>x", "<h2>x", "<a href=x>x", "<li>x</b>"])
def test_time_grows_with_the_page(part):
    start = time.perf_counter()
    main_text("<body>" + part * 100_000)
    assert time.perf_counter() - start < 30


def test_no_pages(spark):
    assert extract_main_text(spark.createDataFrame([], "page_id long, url string, html string, text string")).count() == 0


def _plain(text):
    found = []
    patterns = [
        (r"""(?i:password|passwd|secret|token|api_?key)["']?[ ]*[:=][ ]*["']?([A-Za-z0-9+/_.=-]+)""", 6),
        (r"(AKIA[A-Z0-9]+)", 20),
        (r"([0-9a-f]+)", 24),
    ]
    for kind, (pattern, least) in enumerate(patterns):
        found += [(m.start(), kind, m.end(), m[1]) for m in re.finditer(pattern, text, re.ASCII) if len(m[1]) >= least]
    return sorted(found)


def test_patterns_equal_a_plain_search_of_random_texts():
    rng = random.Random(8)
    parts = ["password", "Token", "api_key", "APIKEY", "secret", "=", ":", " ", '"', "'", "\n", "AKIA", "ABCDEFGH1234", "0123456789abcdef", "deadbeef", "é", "x/y", "İ", "ſecret", "--"]
    hits = 0
    for _ in range(20_000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert pattern_spans(text)[0] == _plain(text)
        hits += len(_plain(text))
    assert hits > 2000


def test_many_assignments_in_one_long_text():
    text = "".join(f"token={k:012d}abcdefgh some-other-long-word-{k}\n" for k in range(200_000))
    start = time.perf_counter()
    found, others = pattern_spans(text)
    assert (len(found), len(others)) == (200_000, 200_000)
    assert time.perf_counter() - start < 30
