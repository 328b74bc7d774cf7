"""URL rules against a check of every rule; all URLs are made up."""

import re

import pytest

from feedloom.llm import url_filter

URLS = ["http://a.NET/x", "http://net", "http://net/", "http://www.Example.net/en/1?x=/de/", "http://example.net/en",
        "http://badexample.com/de/", "http://example.com/de/a/b/c", "http://x.org/fr/", "http://x.org/en/#/fr/", "no url",
        None, "", "://", "http:///en/", "ftp://u@example.com:80/de/", "http://a..net//", "x://net/://example.com/de/",
        "http://" + "a." * 500 + "net/" + "b/" * 500, "line\n://org/fr/\nx"]
RULES = url_filter.RULES + [("com", "", "allow"), ("a.net", "/x/y/", "allow"), ("net", "/", "allow")]


def expected(url, rules):
    m = re.match(r"(?s).*?://([^/?#]*)([^?#]*)", url or "")
    host, path = (m[1].lower(), m[2]) if m else ("", "")
    fits = [(len(h + p), v == "block", h + p, v) for h, p, v in rules
            if (host == h or host.endswith("." + h)) and path.startswith(p)]
    best = max(fits, default=(0, 0, None, "allow"))
    return host, path, best[2], best[3]


@pytest.mark.parametrize("rules", [url_filter.RULES, RULES, []])
def test_verdicts(spark, rules):
    rows = list(enumerate(URLS + URLS[:3], 1)) + [(1, URLS[0])]
    pages = spark.createDataFrame([(i, u, "clash") for i, u in rows], "page_id long, url string, rule string")
    out = url_filter.judge_urls(pages, url_filter.rule_table(spark, rules))
    found = sorted(((r.page_id, r.host, r.path, r.rule, r.verdict) for r in out.collect()), key=repr)
    assert found == sorted(((i, *expected(u, rules)) for i, u in rows), key=repr)


def test_rules_are_checked(spark):
    with pytest.raises(ValueError):
        url_filter.rule_table(spark, [("net", "/en", "block")])
