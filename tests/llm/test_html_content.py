"""Main text of made-up pages."""

import pytest

from feedloom.llm.html_content import main_text, page_text

PROSE = "Long sentences of prose follow one another here, with few tags between them and much to read in each. "
PAGES = {
    "article": ("<nav><li>Home<li>News</nav><article><h1>A &amp; B</h1><p><b>First\n line<br>second<p>Tiny.</article>"
                "<footer>&copy; us</footer>", "A & B First line second Tiny."),
    "inline tags join": ("<article><p>foo<b>bar</b><i>baz</i> x</p></article>", "foobarbaz x"),
    "parts of an article stay": (f"<main><p>{PROSE}</p><section><h2>End</h2><div>x</div></section></main>", f"{PROSE}End x"),
    "beside the article": (
        f"<header>Site</header><div class='cookie-notice'>We use cookies</div><article><header><h1>T</h1></header>"
        f"<p>{PROSE}</p><aside>More</aside><form>Name <input></form><div id=comments><p>{PROSE}nice</p></div></article>"
        "<div class='ad'>Buy</div><script>var a='</p>';</script>", f"T {PROSE}".strip()),
    "no semantic elements": (
        "<body><div><a href=1>one</a> <a href=2>two</a><br><a href=3>three</a><ul><li><a>x</a><li><a>y</a></ul></div>"
        f"<div><h1>T</h1><p>{PROSE}</p><p>short</p><p>{PROSE}</p></div><div><a>p</a><a>q</a></div></body>",
        f"T {PROSE}short {PROSE}".strip()),
    "layout named on a wrapper": (
        f"<div class='content has-sidebar'><p>{PROSE}</p><div class=sidebar>More</div></div>", PROSE.strip()),
    "article in a wrapper named beside": (
        f"<div class=sidebar-right><article><p>{PROSE}</p></article><div class=sidebar>More</div></div>", PROSE.strip()),
    "most text in a wrapper named beside": (
        f"<nav>Site</nav><article><div class='social news'><p>{PROSE}</p></div></article>", PROSE.strip()),
    "page in a form": (f"<form id=page><div><p>{PROSE}</p></div><form>Name <input></form></form>", PROSE.strip()),
    "comments longer than the text": (
        f"<div><h1>T</h1><p>{PROSE}</p></div><div id=comments>{f'<p>{PROSE}</p>' * 5}</div>", f"T {PROSE}".strip()),
    "related articles": (
        f"<article><p>{PROSE}</p></article><div class=related>{'<article><p>A teaser.</p></article>' * 20}</div>",
        PROSE.strip()),
    "head without an end tag": (f"<html><head><title>T</title><body><p>{PROSE}</p></body></html>", PROSE.strip()),
    "neither head's end nor body": (f"<head><title>T</title><meta name=a><p>{PROSE}</p>", PROSE.strip()),
    "text after the head": (f"<head><title>T</title>{PROSE}", PROSE.strip()),
    "plain text": ("just text", "just text"),
    "broken": ("</p></div><p>a <b>b<p>c</b> &lt; &#x41;<", "a b c < A<"),
    "empty": ("", ""), "null": (None, ""), "nothing but menus": ("<nav>x</nav>", ""),
}


@pytest.mark.parametrize("name", PAGES)
def test_main_text(name):
    html, text = PAGES[name]
    assert main_text(html) == text


def test_very_long_page():
    assert main_text("<article>" + f"<p>{PROSE}</p>" * 20000 + "</article>") == (PROSE * 20000).strip()


def test_column(spark):
    pages = spark.createDataFrame([(1, h) for h, _ in PAGES.values()], "page_id int, html string")
    assert sorted(r.t for r in pages.select(page_text("html").alias("t")).collect()) == sorted(t for _, t in PAGES.values())
    assert pages.limit(0).select(page_text("html")).count() == 0
