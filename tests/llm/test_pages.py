"""Main text of web pages.  All pages here are made up for the tests."""

import pytest

from tallyspark.llm.pages import extract, page_texts

STORY = "It was late in the day when the boat came back to the harbour, and all of us were there to see it."
ANSWER = "For a while nobody said a word, but then she told us what they had found at the end of the bay."


def page(body: str) -> str:
    return f"<html><head><title>A title</title><style>p {{}}</style></head><body>{body}</body></html>"


@pytest.mark.parametrize("around", [
    "<nav><ul><li><a href='/'>Home</a></li><li><a href='/news'>News</a></li></ul></nav>",
    "<header><h1>The daily harbour, the paper that has been with you for more than a hundred years</h1></header>",
    f"<aside><p>{ANSWER}</p></aside>", f"<div class='side-bar sidebar'><p>{ANSWER}</p></div>", f"<div id=cookie-notice>{ANSWER}</div>",
    f"<div class='ad'>{ANSWER}</div>", f"<form><p>{ANSWER}</p><select><option>One</select></form>", f"<script>var x = '<p>{ANSWER}</p>';</script>",
    f"<section class=comments><article><p>{ANSWER}</p></article></section>", f"<footer>{ANSWER}</footer>", f"<!-- <p>{ANSWER}</p> -->",
    f"<p><a href='/x'>{ANSWER}</a></p>", "<p>Tel. 12345, fax 12346, building 7, gate 3, yard B, berth 12, dock 44, pier 9, quay 81, unit 5.</p>",
])
def test_parts_around_the_text_are_left_out(around):
    assert extract(page(f"{around}<div><p>{STORY}</p></div>{around}")) == STORY
    if "Tel." not in around:
        assert extract(page(f"{around}<article><p>{STORY}</p><p>Yes.</p></article>{around}")) == f"{STORY}\nYes."


def test_short_blocks_follow_their_neighbours():
    menu = "<ul><li><a href='/a'>Boats</a></li><li>Contact</li><li><a href='/b'>Harbours</a></li></ul>"
    text = f"<h2>The boat</h2><p>{STORY}</p><p>No.</p><p>{ANSWER}</p>"
    assert extract(page(f"{menu}<div>{text}</div>{menu}")) == f"The boat\n{STORY}\nNo.\n{ANSWER}"


def test_markup_inside_a_block():
    assert extract("<p>Fish &amp;\n <b>chips</b>&nbsp;&#8212; 3 &lt; 4<br>to go") == "Fish & chips — 3 < 4 to go"
    assert extract("<article><p title='a > b'>One<p>Two<div>Three</article") == "One\nTwo\nThree"


@pytest.mark.parametrize("part", ["<a", "<a '", "<!--", "</", "<p>x<script>", "<div>", "</x>", "<article>a", "<div class", "&", "<li>x"])
def test_long_broken_markup_takes_linear_time(part):
    extract(part * 50_000)


def test_every_row_stays(spark):
    rows = [(1, "u", f"<p>{STORY}</p>", 7), (1, "u", f"<p>{STORY}</p>", 7), (None, None, None, None), (2, "v", "", 7), (3, "w", "<p>&#x1F600;</p>", 7)]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text int")
    got = sorted(map(tuple, page_texts(pages).collect()), key=str)
    assert got == sorted([(1, "u", STORY, len(STORY))] * 2 + [(None, None, "", 0), (2, "v", "", 0), (3, "w", "\U0001F600", 1)], key=str)
    assert page_texts(pages.limit(0)).count() == 0
