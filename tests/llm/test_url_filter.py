"""Place rules case by case; the token index against trying every pattern."""

import re

from tablecraft.llm.url_filter import PATTERN_RULES, PLACE_RULES, PatternRule, filter_urls

CASES = {
    None: ("", "", None, "allow"), "": ("", "", None, "allow"), "no scheme.org/x": ("", "", None, "allow"),
    "http://A.Example.ORG/es/1?x": ("a.example.org", "/es/1", "example.org/es/", "block"), "http://example.org/en/12": ("example.org", "/en/12", "example.org/en/1", "block"),
    "http://example.org/en/2": ("example.org", "/en/2", "org/", "allow"), "http://notexample.com/de/": ("notexample.com", "/de/", "com/de/", "block"),
    "http://x.org": ("x.org", "", None, "allow"), "http://x.com/fr/#a": ("x.com", "/fr/", "com/fr/", "allow"), "http://x.net/login?next=1": ("x.net", "/login", None, "block"),
    "http://x.net/about/login": ("x.net", "/about/login", None, "allow"), "http://x.net/loginless": ("x.net", "/loginless", None, "allow"),
    "http://spam-farm.example.net/en": ("spam-farm.example.net", "/en", None, "block"), "http://a.net/search?lang=en&q=1": ("a.net", "/search", None, "block"),
}


def test_cases(spark):
    pages = spark.createDataFrame([(i, u, "x") for i, u in enumerate(CASES)], "page_id long, url string, verdict string")
    got = {r["url"]: (r["host"], r["path"], r["rule"], r["verdict"]) for r in filter_urls(pages, PLACE_RULES, PATTERN_RULES).collect()}
    assert got == CASES
    assert filter_urls(pages.limit(0), PLACE_RULES, PATTERN_RULES).count() == 0


def test_index_loses_no_rule(spark):
    rules = [*PATTERN_RULES, PatternRule("a*b", "block"), PatternRule("/en/7^", "block"), PatternRule("q", "block")]
    urls = [f"http://h{i}.net/{p}/{i}{q}" for i in range(40) for p in ("en", "login", "cart", "ab") for q in ("", "?q=1", "/wp-admin/", ".xxx/")]
    got = {r["url"]: r["verdict"] for r in filter_urls(spark.createDataFrame([(u,) for u in urls], "url string"), [], rules).collect()}
    assert got == {u: min((r.verdict for r in rules if re.search(r.regex(), u)), default="allow") for u in urls}
