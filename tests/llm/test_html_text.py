"""Main text of invented pages."""

from __future__ import annotations

import pytest

from shoptrail.llm.html_text import extract_text, main_text

LONG = "This sentence stands for the long paragraphs that make up the main text of an ordinary article page."


@pytest.mark.parametrize("html, text", [
    (None, ""), ("", ""), ("<!-- only a comment", ""), ("plain &amp; simple", "plain & simple"),
    ("<article><h1>Head</h1><p>a\n  b<br>c<p>&lt;d&gt; x &nbsp; y</article>", "Head\na b c\n<d> x y"),
    ("<nav><a>Home</a></nav><article><p>one</p><div class='ad'>buy</div><p>two</p></article><footer>end</footer>", "one\ntwo"),
    ("<article><header><h1>T</h1></header><ul><li>x<li>y</ul><form>no</form><p class=comments>no<p>z", "T\nx\ny\nz"),
    ("<article><p>1 < 2 and <script>var t='</p>';</script>3</p></article>", "1 < 2 and 3"),
    ("<article><p>cut &am", "cut &am"),
])
def test_pages(html, text):
    assert main_text(html) == text


def test_line_distribution_finds_the_text_without_article_marks():
    menu = "<div><a href=/a>Shoes</a></div>" * 6
    page = f"<body>{menu}<div>Short lead</div><div>{LONG}</div><div>{LONG} {LONG}</div><div>End.</div>{menu}<div>(c) shop</div></body>"
    assert main_text(page) == f"Short lead\n{LONG}\n{LONG} {LONG}\nEnd."


def test_articles_that_hold_only_teasers():
    teasers = "<article><h3><a href=/x>Another story</a></h3><p>Read on.</p></article>" * 4
    body = f"<div><p>Short lead</p><p>{LONG}</p><p>{LONG}</p><p>End.</p></div>"
    text = f"Short lead\n{LONG}\n{LONG}\nEnd."
    assert main_text(f"<body>{body}{teasers}</body>") == text
    assert main_text(f"<body>{teasers}{body}</body>") == text
    assert main_text(f"<body>{body.replace('div', 'article')}<div>Latest news</div></body>") == text


def test_links_inside_an_article_do_not_split_it():
    links = "<p><a href=/x>See also</a></p>" * 5
    assert main_text(f"<article><p>{LONG}</p>{links}<p>End.</p></article>") == "\n".join([LONG, *["See also"] * 5, "End."])


def test_long_page_is_kept_whole():
    page = "<article>" + "".join(f"<p>{i} {LONG}</p>" for i in range(5000)) + "</article>"
    assert main_text(page).count("\n") == 4999


def test_table_with_odd_rows(spark):
    rows = [(1, "u", None, "t"), (None, None, "<p>x</p>", None), (1, "u", None, "t")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, text string")
    found = extract_text(pages).select("row.page_id", "row.text", "text").collect()
    assert sorted(map(str, map(tuple, found))) == sorted(["(1, 't', '')", "(None, None, 'x')", "(1, 't', '')"])
    assert extract_text(pages.limit(0)).count() == 0
