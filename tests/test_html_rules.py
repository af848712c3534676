"""Markup and links at the edges of the HTML and URL rules; all pages are made up for the tests."""

import pytest

from clientele.functions.html_meta import extract
from clientele.functions.urls import resolve_href

ICON = '<link rel="shortcut icon" href="%s">'


@pytest.mark.parametrize("before", [
    "<![x[ ]]>", "<script>var a = '<link>';</script foo>", "<!-- <link> -->", "<!doctype html><?x ?>", "</ x>", "<p title=it's>",
    "<title>" + ICON % "/wrong" + "</title>", "<textarea>" + ICON % "/wrong" + "</textarea>"])
def test_tags_are_found_behind(before):
    assert extract(before + ICON % "/right") == {"icon": "/right"}


@pytest.mark.parametrize("raw, text", [("/i?a=1&copy=2", "/i?a=1&copy=2"), ("/i?a&copy2", "/i?a&copy2"), ("&copy;&amp;b", "\xa9&b"),
                                       ("&#47;i&#x2F;", "/i/"), ("&amp", "&")])
def test_references_in_links(raw, text):
    assert extract(ICON % raw)["icon"] == text


@pytest.mark.parametrize("base, href, url", [
    ("http://a.com/x", "/favicon.ico?", "http://a.com/favicon.ico?"), ("http://a.com/x//y/", "i.ico", "http://a.com/x//y/i.ico"),
    ("http://a.com", "i.ico", "http://a.com/i.ico"), ("HTTP://a.com/b/c?q", "../../i", "http://a.com/i"),
    ("http://a.com/b/c?q", "?r", "http://a.com/b/c?r"), ("http://a.com/b/c?q", "#f", "http://a.com/b/c?q#f")])
def test_links_resolve(base, href, url):
    assert resolve_href(base, href) == url
