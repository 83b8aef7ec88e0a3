"""Main text of small made-up pages."""

from __future__ import annotations

import time

import pytest

from wattaudit.llm.main_text import extract_main_text, main_text, second_pass

LONG = "This is the first paragraph of the story and it has all the words that a text of this kind usually has in it."
PAGE = f"""<!DOCTYPE html><html><head><title>Title</title><style>p{{}}</style><script>var t="</p>";</script></head><body>
<header><h2>Site</h2><p>{LONG}</p></header><nav><ul><li><a href="/a">News</a></li></ul></nav><!-- ad --><div class="ad">{LONG}</div>
<article><header><h1>Head &amp; line</h1></header><p><b>Odd ***
 words</b><br>next&nbsp;line<p>{LONG}</p><div class="cookie-notice">We use cookies.</div><form><p>Name</p><input></form>
<p>Be. It.</p><aside>{LONG}</aside></article><section id="comments"><p>{LONG}</p></section><footer>&copy; site</footer></body></html>"""


def test_keeps_the_article_only():
    assert main_text(PAGE) == f"Head & line\nOdd *** words next line\n{LONG}\nBe. It."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<p>", ""), (f"<div><p>{LONG}</p><p>Short.</p><p><a href='x'>More</a></p></div>", f"{LONG}\nShort."),
    (f"<body><p>{LONG}<p>{LONG}</body><p>", f"{LONG}\n{LONG}"), ("<nav>x", ""), ("<nav>Menu</nav><p>Short.</p><ul><li><a>x</a></li></ul>", ""), ("<nav>Menu</nav><p>Short.</p>", "Short."), ("<article>a<b>b</b>c &#233;&lt;p&gt;</article>", "abc é<p>"),
    ("<article>" + "<p>x</p>" * 5000 + "</article>", "\n".join("x" * 5000)), ("<div>" * 3000 + LONG, LONG),
])
def test_odd_pages(html, text):
    assert main_text(html) == text


@pytest.mark.parametrize("html, text", [
    (f'<div class="content-sidebar-wrap"><main><article><p>{LONG}</p></article></main><p>{LONG}</p></div>', LONG),
    (f'<main><div id="has-sidebar"><article><p>{LONG}</p><div class="related"><article>{LONG}</article></div></article></div></main>', LONG),
    (f'<main><article>{LONG}</article><ol id="comments"><li><article class="comment-body">{LONG}</article></li></ol></main>', LONG),
    (f'<div class="sidebar"><article>{LONG}</div><p>Short.</p>', f"{LONG}\nShort."),
])
def test_names_around_an_article_do_not_rule_it_out(html, text):
    assert main_text(html) == text


def test_linked_blocks_of_an_article_stay():
    story = f'<h2><a href="x">Headline</a></h2><p>{LONG}</p><p>See <a href="y">the study</a>.</p><ol><li><a href="z">Reference</a></li></ol>'
    assert main_text(f'<p><a href="/">Home</a></p><article>{story}</article>') == f"Headline\n{LONG}\nSee the study.\nReference"
    assert main_text(story) == LONG


def test_open_blocks_follow_their_neighbours():
    assert second_pass([None, True, None, False, None, None, True], [False] * 7) == [True, True, True, False, False, True, True]
    assert second_pass([None, False], [True, True]) == [True, False]
    assert second_pass([None, None], [False, False]) == [True, True]


def test_column(spark):
    pages = spark.createDataFrame([(1, "u", PAGE, "clash"), (1, "u", None, "clash")], "page_id long, url string, html string, n_chars string")
    rows = extract_main_text(pages).collect()
    assert [(r.page_id, r.url, r.n_chars) for r in rows] == [(1, "u", len(main_text(PAGE))), (1, "u", 0)] and rows[1].text == ""
    assert extract_main_text(pages.where("false")).count() == 0


@pytest.mark.parametrize(
    "kept",
    [
        '<header class="entry-header"><h1>Made-up headline</h1></header>',
        '<section id="related-work"><h2>Made-up headline</h2></section>',
        '<h2 id="search-methods">Made-up headline</h2>',
        '<p id="social-effects">Made-up headline</p>',
        '<section class="notices"><p>Made-up headline</p></section>',
    ],
)
def test_names_of_headings_and_sections_rule_nothing_out(kept):
    assert main_text(f"<body><article>{kept}<p>Text.</p></article></body>") == "Made-up headline\nText."


@pytest.mark.parametrize(
    "left_out",
    ['<div class="cookie-notice">Made up</div>', '<ul class="share-bar"><li>Made up</ul>', '<section id="comments"><p>Made up</section>', '<div id="respond">Made up</div>', "<aside>Made up</aside>"],
)
def test_boxes_within_an_article_are_left_out_by_class(left_out):
    assert main_text(f"<body><article><p>Text.</p>{left_out}<p>More.</p></article></body>") == "Text.\nMore."


def test_pages_without_an_article_element():
    menu = '<div><a href="/a">一</a> <a href="/b">二</a></div>'
    chinese = "這是為測試而寫的一段很長的文字。" * 8
    assert main_text(f"<body>{menu}<div><p>{chinese}</p></div></body>") == chinese
    english = "This is the text of a post that was made up for the test, and it is long enough to be one of its own."
    assert main_text(f'<body>{menu}<div class="content-sidebar-wrap"><p>{english}</p></div><div class="sidebar">Links</div></body>') == english


def test_a_hundred_thousand_unclosed_paragraphs():
    started = time.monotonic()
    text = main_text("<article>" + "<p>Word <li><b>x" * 100_000)
    assert text.count("\n") == 199_999 and time.monotonic() - started < 30
