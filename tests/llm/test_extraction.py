"""Main text of pages made up for the test, and the style tree against a plain one."""

from __future__ import annotations

import math
import time
from collections import Counter, defaultdict

import pytest

from termsmith.llm.extraction import LEAST_IMPORTANCE, REPRINT, _judged_nodes, extract_main_text, page_text, survey

SCHEMA = "page_id long, url string, html string, text string"
REPORT = " ".join(f"The report goes on with sentence {i}." for i in range(20))


def texts_of(spark, pages: list[tuple]) -> dict:
    rows = [(i, url, html, "clash") for i, (url, html) in enumerate(pages)]
    return {r.page_id: r.text for r in extract_main_text(spark.createDataFrame(rows, SCHEMA).repartition(2)).collect()}


def test_names_never_remove_what_holds_the_article(spark):
    pages = [
        ("http://a.b/1", f'<body class="single has-sidebar"><article><h1>One</h1><p>{REPORT}</p></article><div class="sidebar">more</div></body>'),
        ("http://c.d/1", f'<body><div class="search-page">{REPORT}</div><form>name</form></body>'),
        (None, f'<div class="comments">{REPORT}</div><div class="ad">buy</div>'),
    ]
    assert texts_of(spark, pages) == {0: f"One {REPORT}", 1: REPORT, 2: REPORT}


def test_site_text_goes_and_reprinted_reports_stay(spark):
    notice = "<div class='x9'><p>All rights belong to somebody.</p><p>Call us.</p></div>"
    pages = [("http://site.x/" + str(i), f"<body>{notice}<div class='y'><h1>Headline {i}</h1><div class='z'>{REPORT}</div></div></body>") for i in range(12)]
    assert texts_of(spark, pages) == {i: f"Headline {i} {REPORT}" for i in range(12)}


def test_odd_pages(spark):
    pages = [("http://a.b", None), ("http://a.b", ""), ("", "<p>x</p>"), ("http://a.b", "plain &amp; simple"), (None, None)]
    assert texts_of(spark, pages) == {0: "", 1: "", 2: "x", 3: "plain & simple", 4: ""}
    assert extract_main_text(spark.createDataFrame([], SCHEMA)).collect() == []


@pytest.mark.parametrize(
    ("html", "text"),
    [
        ('<p class="a"">one</p><p title=it\'s>two</p>', "one two"),
        ("<p>3 < 4 and a<b></p>", "3 < 4 and a"),
        ("<script>var t = '</p><p>no';</script><p>yes<!-- no --> and<br>more</p>", "yes and more"),
        ("<p>one<p>two<li>three", "one two three"),
        ("<script>never closed <p>x", ""),
        ("a<b>b</b>c <i>d</i>", "abc d"),
        ("<P CLASS=Ad>no</P>yes</div></p>", "yes"),
        ("<title>no</title><textarea><p>no</textarea>yes", "yes"),
    ],
)
def test_markup_is_read_by_its_rules(html, text):
    assert page_text(html) == text


@pytest.mark.parametrize("part", ["<div>", "<a href=\"x", "<p class='x", "</b", "<b><i></p>", "<!--", "<"])
def test_time_grows_with_the_length_alone(part):
    def seconds(size: int) -> float:
        began = time.process_time()
        survey(part * (size // len(part)))
        return time.process_time() - began

    assert seconds(400_000) < 0.2 + 12 * seconds(100_000)


def test_importance_equals_a_plain_tree(spark):
    """Entropies over whole branches, worked out again from what each page says."""
    pages = [("s", f"<div class='m'>{'<p>a</p>' * (i % 3)}<b>{i % 2}</b> x</div><div class='k'><p>same</p></div><div class='w'>{REPORT} {i}</div>") for i in range(9)]
    seen = defaultdict(set)
    for _, html in pages:
        whole, nodes = survey(html)
        for node, _, inside, layout, content, chars, page in nodes:
            seen[node].add((layout, content, chars, page, whole, inside))

    def entropy(values: list[int]) -> float:
        n = len(values)
        return -sum(c / n * math.log(c / n, n) for c in Counter(values).values()) if n > 1 else 1.0

    expected = {
        node
        for node, rows in seen.items()
        if (entropy([r[0] for r in rows]) + entropy([r[1] for r in rows])) / 2 < LEAST_IMPORTANCE and sum(r[2] for r in rows) <= REPRINT * sum(r[4] for r in rows)
    }
    (row,) = _judged_nodes(spark.createDataFrame(pages, "site string, html string")).collect()
    assert set(row.cut) == expected and len(expected) == 2 and row.spared == []
