"""Company enrichment: URL rules, HTML metadata and patch rules."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from clientele import schemas
from clientele.functions.html_meta import describe, extract
from clientele.functions.urls import resolve_href, website_url
from clientele.operators import enrich as ops


def test_parser_handles_real_html():
    html = ('<html><HEAD><!-- <link rel="shortcut icon" href="/decoy.ico"> -->'
            '<script>var s = "<meta property=\'og:title\' content=\'no\'>";</script>'
            '<link rel="icon" href="/other.png">'
            '<LINK HREF="/a&amp;b.ico" REL="shortcut icon">'
            '<link rel="shortcut icon" href="/second.ico">'
            '<META content="R&amp;D " property="og:description"/>'
            '<meta property="og:title" content="">'
            '<meta property="og:title" content="later">')
    found = extract(html)
    assert found == {"icon": "/a&b.ico", "description": "R&D ", "title": ""}


def test_parser_distinguishes_absent_and_empty():
    d = describe("http://a.com", '<link rel="shortcut icon"><meta property="og:description">')
    assert d["has_icon"] and d["icon_href"] is None and d["icon_url"] is None
    assert d["has_description"] and d["og_description"] is None
    assert not d["has_title"] and d["og_title"] is None
    d = describe("http://a.com", '<link rel="shortcut icon" href>')
    assert d["icon_href"] == "" and d["icon_url"] is None
    assert describe("http://a.com", None)["has_icon"] is False


def test_href_resolution():
    base = "http://a.com/x/y"
    assert resolve_href(base, "/favicon.ico") == "http://a.com/favicon.ico"
    assert resolve_href(base, "i.ico") == "http://a.com/x/i.ico"
    assert resolve_href(base, "../i.ico") == "http://a.com/i.ico"
    assert resolve_href(base, "//cdn.b.com/i.ico") == "http://cdn.b.com/i.ico"
    assert resolve_href(base, "HTTPS://cdn.b.com/i.ico") == "https://cdn.b.com/i.ico"
    assert resolve_href("HTTP://A.com", "i.ico") == "http://A.com/i.ico"
    assert resolve_href(base, "") is None


def test_website_url_rules(spark):
    sites = ["a.com", "www.a.com", "http://a.com", "HTTPS://A.com/x?q=1", "HTTP://a.com",
             " a.com ", "httpd.example.com", "ftp://a.com"]
    df = spark.createDataFrame([(s,) for s in sites], "w string")
    new = dict(df.select("w", website_url(F.col("w")).alias("u")).collect())
    old = dict(df.select("w", website_url(F.col("w"), legacy=True).alias("u")).collect())
    assert new["a.com"] == "http://a.com" and new["HTTPS://A.com/x?q=1"] == "HTTPS://A.com/x?q=1"
    assert new[" a.com "] == "http:// a.com " and new["httpd.example.com"] == "http://httpd.example.com"
    assert new["ftp://a.com"] == "http://ftp://a.com"
    assert old["httpd.example.com"] == "httpd.example.com"
    assert old["HTTP://a.com"] == "http://HTTP://a.com"
    again = df.select(website_url(website_url(F.col("w"))).alias("u"),
                      website_url(F.col("w")).alias("v")).where("u <> v").count()
    assert again == 0


def _companies(spark, rows):
    return spark.createDataFrame(rows, schemas.COMPANIES)


def _crawl(spark, rows):
    return spark.createDataFrame(rows, schemas.CRAWL)


T0, T1 = dt.datetime(2026, 1, 1), dt.datetime(2026, 2, 1)


def test_candidates(spark):
    rows = [("1", None, {"website": "a.com"}), ("2", "", {"website": "a.com"}),
            ("3", None, {"twitter": "x"}), ("4", None, {"website": ""}), ("5", None, None),
            ("6", None, {"website": None}), ("7", None, {"website": "a.com"})]
    got = sorted(r["_id"] for r in ops.enrichment_candidates(_companies(spark, rows)).collect())
    assert got == ["1", "7"]


def test_latest_fetch_decides(spark):
    crawl = _crawl(spark, [("http://a.com", T0, 200, "<p>old</p>"), ("http://a.com", T1, None, None),
                           ("http://b.com", T0, 200, "<p>b</p>"), ("http://b.com", T0, 200, "<p>b</p>"),
                           ("http://c.com", T1, 404, "<p>gone</p>"), ("http://c.com", T0, 200, "x")])
    pages = {r.url: r.html for r in ops.current_pages(crawl).collect()}
    assert pages == {"http://b.com": "<p>b</p>", "http://c.com": "<p>gone</p>"}


def _patches(spark, website, html, legacy=False):
    comp = _companies(spark, [("co", None, {"website": website})])
    url = website if website.lower().startswith(("http://", "https://")) else "http://" + website
    crawl = _crawl(spark, [(url, T0, 200, html)])
    cands = ops.with_urls(ops.enrichment_candidates(comp))
    rows = ops.company_modifier(cands, crawl, legacy=legacy).collect()
    return [(r.website, r.modifier.avatar, r.modifier.description) for r in rows]


def test_patch_rules(spark):
    icon = '<link rel="shortcut icon" href="/i.ico">'
    title = '<meta property="og:title" content="T">'
    empty_desc = '<meta property="og:description" content="">'
    assert _patches(spark, "a.com", icon + title) == [("http://a.com", "http://a.com/i.ico", "T")]
    assert _patches(spark, "a.com", icon + title, legacy=True) == []
    assert _patches(spark, "a.com", empty_desc + title) == [("http://a.com", None, "T")]
    assert _patches(spark, "a.com", empty_desc + title, legacy=True) == [("http://a.com", None, "T")]
    assert _patches(spark, "a.com", empty_desc) == []
    assert _patches(spark, "a.com", empty_desc, legacy=True) == [("http://a.com", None, "")]
    desc = '<meta property="og:description" content="D">'
    abs_icon = '<link rel="shortcut icon" href="https://cdn.b.com/i.ico">'
    assert _patches(spark, "a.com", abs_icon + desc, legacy=True) == [
        ("http://a.com", "a.comhttps://cdn.b.com/i.ico", "D")]
    assert _patches(spark, "a.com", abs_icon + desc) == [
        ("http://a.com", "https://cdn.b.com/i.ico", "D")]
    no_href = '<link rel="shortcut icon">'
    assert _patches(spark, "a.com", no_href + desc, legacy=True) == []
    assert _patches(spark, "a.com", no_href + desc) == [("http://a.com", None, "D")]
    assert _patches(spark, "a.com", '<link rel="icon" href="/x.png">') == []


def test_repeated_attribute_keeps_first_value():
    found = extract('<meta property="og:title" content="first" content="second">'
                    '<link rel="shortcut icon" rel="icon" href="/a.ico">')
    assert found == {"title": "first", "icon": "/a.ico"}


# Resolution examples of RFC 3986, section 5.4, against the base URI it uses.
RFC3986_BASE = "http://a/b/c/d;p?q"
RFC3986_CASES = [
    ("g:h", "g:h"), ("g", "http://a/b/c/g"), ("./g", "http://a/b/c/g"), ("g/", "http://a/b/c/g/"),
    ("/g", "http://a/g"), ("//g", "http://g"), ("?y", "http://a/b/c/d;p?y"),
    ("g?y", "http://a/b/c/g?y"), ("#s", "http://a/b/c/d;p?q#s"), ("g#s", "http://a/b/c/g#s"),
    ("g?y#s", "http://a/b/c/g?y#s"), (";x", "http://a/b/c/;x"), ("g;x", "http://a/b/c/g;x"),
    ("g;x?y#s", "http://a/b/c/g;x?y#s"), (".", "http://a/b/c/"), ("./", "http://a/b/c/"),
    ("..", "http://a/b/"), ("../", "http://a/b/"), ("../g", "http://a/b/g"), ("../..", "http://a/"),
    ("../../", "http://a/"), ("../../g", "http://a/g"),
    ("../../../g", "http://a/g"), ("../../../../g", "http://a/g"), ("/./g", "http://a/g"),
    ("/../g", "http://a/g"), ("g.", "http://a/b/c/g."), (".g", "http://a/b/c/.g"),
    ("g..", "http://a/b/c/g.."), ("..g", "http://a/b/c/..g"), ("./../g", "http://a/b/g"),
    ("./g/.", "http://a/b/c/g/"), ("g/./h", "http://a/b/c/g/h"), ("g/../h", "http://a/b/c/h"),
    ("g;x=1/./y", "http://a/b/c/g;x=1/y"), ("g;x=1/../y", "http://a/b/c/y"),
    ("g?y/./x", "http://a/b/c/g?y/./x"), ("g?y/../x", "http://a/b/c/g?y/../x"),
    ("g#s/./x", "http://a/b/c/g#s/./x"), ("g#s/../x", "http://a/b/c/g#s/../x"),
]


@pytest.mark.parametrize("href,want", RFC3986_CASES)
def test_rfc3986_resolution(href, want):
    assert resolve_href(RFC3986_BASE, href) == want
