"""An independent, event-driven statement of the paragraph and title rules,
used to check the regex-based Spark functions."""

from __future__ import annotations

import re
from html.parser import HTMLParser

BLOCKS = {"p", "div", "article", "section", "body", "html", "main", "header", "footer", "nav",
          "aside", "blockquote", "ul", "ol", "li", "dl", "table", "tbody", "thead", "tr", "td",
          "th", "form", "figure", "figcaption", "h1", "h2", "h3", "h4", "h5", "h6", "pre",
          "address", "fieldset", "details", "summary"}
SPACE = re.compile(r"[\s\x1c-\x1f]+")


class _Paragraphs(HTMLParser):
    def __init__(self):
        super().__init__(convert_charrefs=True)
        self.paras: list[list[str]] = []
        self.open = False
        self.hidden = 0
        self.h1: list[list[str]] = []
        self.in_h1 = False
        self.title: list[str] | None = None
        self.in_title = False

    def handle_starttag(self, tag, attrs):
        if tag in ("script", "style"):
            self.hidden += 1
        elif self.hidden:
            return
        elif tag == "p":
            self.paras.append([])
            self.open = True
        elif tag == "h1":
            self.h1.append([])
            self.in_h1 = True
        elif tag == "title" and self.title is None:
            self.title = []
            self.in_title = True

    def handle_endtag(self, tag):
        if tag in ("script", "style"):
            self.hidden = max(0, self.hidden - 1)
            return
        if self.hidden:
            return
        if tag in BLOCKS:
            self.open = False
        if tag == "h1":
            self.in_h1 = False
        if tag == "title":
            self.in_title = False

    def handle_data(self, data):
        if self.hidden:
            return
        if self.open:
            self.paras[-1].append(data)
        if self.in_h1:
            self.h1[-1].append(data)
        if self.in_title:
            self.title.append(data)


def parse(doc: str) -> _Paragraphs:
    p = _Paragraphs()
    p.feed(doc)
    p.close()
    return p


def page_text(doc: str) -> str:
    return " ".join(SPACE.sub(" ", "".join(x)).strip() for x in parse(doc).paras)


def last_paragraph(doc: str) -> str:
    paras = parse(doc).paras
    return "".join(paras[-1]) if paras else ""


def page_title(url: str, doc: str) -> str | None:
    p = parse(doc)
    if "reddit" in url:
        return "".join("".join(h) for h in p.h1)
    return None if p.title is None else "".join(p.title)
