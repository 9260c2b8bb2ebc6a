"""Main text of pages made up for the tests."""

from __future__ import annotations

import time

import pytest

from claimlake.llm.html_text import extract_text, main_text

LONG = "A sentence of the article, with some words in it; and more of them."
MENU = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(12))


def paragraphs(n):
    return [f"{LONG} Number {i}." for i in range(n)]


@pytest.mark.parametrize("count", [1, 2, 8, 60])
@pytest.mark.parametrize(
    "around",
    [
        "<article><h1>Title</h1>{}</article>",
        "<main><h1>Title</h1>{}</main>",
        "<div id='content'><h1>Title</h1>{}</div>",
        "<div class='post has-sidebar'><h1>Title</h1><div>{}</div></div>",
        "<article class='post'><header><h1>Title</h1></header>{}<footer>Filed under things</footer></article>",
    ],
)
def test_keeps_the_article_and_nothing_else(count, around):
    body = "".join(f"<p>{t}</p>" for t in paragraphs(count))
    page = (
        f"<!DOCTYPE html><html><head><title>T</title><style>p{{}}</style><script>var a='</p>';</script></head><body>"
        f"<header class='top'>Site name</header><nav><ul>{MENU}</ul></nav><!-- <p>no</p> --><div class=\"ad\">{LONG} Buy!</div>"
        f"{around.format(body)}<aside>{LONG}</aside><div class='cookie-notice'>{LONG} We use cookies.</div>"
        f"<form>Name <input> {LONG}</form><section id=comments><article><p>{LONG} First!</p></article></section>"
        f"<footer>&copy; someone. {LONG}</footer></body></html>"
    )
    assert main_text(page).split("\n") == ["Title", *paragraphs(count)]


@pytest.mark.parametrize("wrapper", ["class='container right-sidebar'", "id='search-result'", "class='page comments-open'"])
@pytest.mark.parametrize("around", ["<article>{}</article>", "<main>{}</main>", "<div>{}</div>"])
def test_names_of_layouts_do_not_hide_the_article(wrapper, around):
    body = "<h1>Title</h1>" + "".join(f"<p>{t}</p>" for t in paragraphs(5))
    beside = f"<div class='sidebar'><p>{LONG}</p></div><div class='comments'><p>{LONG} First!</p></div>"
    page = f"<body><div {wrapper}>{around.format(body)}{beside}</div></body>"
    assert main_text(page).split("\n") == ["Title", *paragraphs(5)]


def test_leaves_out_adverts_longer_than_the_article():
    assert main_text(f"<div class='ad'>{LONG} Buy!</div><div><h1>Title</h1><p>Short.</p></div>") == "Title\nShort."


@pytest.mark.parametrize("count", [12, 60])
def test_keeps_sections_beside_the_longest(count):
    first, *middle, last = paragraphs(count)
    body = "".join(f"<p>{t}</p>" for t in middle)
    page = (
        f"<body><div class='top'><ul>{MENU}</ul></div><div id='page'><h1>Title</h1><div><p>{first}</p></div>"
        f"<div>{body}</div><div><h2>End</h2><p>{last}</p></div></div></body>"
    )
    assert main_text(page).split("\n") == ["Title", first, *middle, "End", last]


def test_blocks_references_and_open_tags():
    page = "<article><h1>One&amp;two</h1><p><b>a\n  b<br>c<p>d &lt;e&gt;&#233; <i>f</i>g</p><ul><li>x<li>y</ul>tail</article>"
    assert main_text(page) == "One&two\na b c\nd <e>é fg\nx\ny\ntail"


@pytest.mark.parametrize("page", [None, "", "  ", "<", "<p", "<!--", "<script>", "<div></div>", "</p></p>"])
def test_pages_without_text(page):
    assert main_text(page) in ("", "<", "<p")


def test_plain_text_and_long_pages():
    assert main_text("just text &amp; more") == "just text & more"
    many = "<div>" * 2000 + "deep" + "<p>x</p>" * 3000
    assert main_text(many).startswith("deep\nx\nx")


def test_reads_tags_with_odd_quotes():
    page = f"""<!--><article><h1>Title</h1><p title="5" screen">{LONG}</p><p title='don't'>b</p></ p><a href=x?y="z>c</a></article>"""
    assert main_text(page).split("\n") == ["Title", LONG, "b", "c"]


def test_keeps_paragraphs_of_an_article_named_for_their_subject():
    body = f"<p class='search-engine-history'>{LONG}</p><div class='share-buttons'>Share</div><p id='menu_prices'>b</p>"
    assert main_text(f"<article><h1>Title</h1>{body}</article>").split("\n") == ["Title", LONG, "b"]


def test_leaves_menus_out_at_any_depth():
    page = f"<article><p>{LONG}</p>{'<div>' * 1000}<nav>Menu<p>Link</p></nav><p>deep</p></article>"
    assert main_text(page).split("\n") == [LONG, "deep"]


@pytest.mark.parametrize("part", ['<a "', "<a b='", '<a b="c', "<a =", "<!--", "</", "<div>", "<div class=ad>", "<li><b>", "<p>"])
def test_takes_time_in_proportion_to_broken_pages(part):
    start = time.process_time()
    main_text(part * 100_000)
    assert time.process_time() - start < 20  # a second or two; hours if every tag were read to the end


def test_as_a_table(spark):
    rows = [(1, "u", f"<p>{LONG}</p>", "old"), (1, "u", f"<p>{LONG}</p>", "old"), (None, None, None, None)]
    frame = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    got = extract_text(frame).collect()
    assert sorted(r.text for r in got) == ["", LONG, LONG]
    assert extract_text(frame.limit(0)).count() == 0
