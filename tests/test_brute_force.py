"""Queries without SQL, checked against plain-Python versions over the real tables."""

from __future__ import annotations

import html as htmllib
import re
from collections import Counter
from urllib.parse import urljoin

import pyarrow.parquet as pq
import pytest

from clientele.plans import enrich, scoring

from .conftest import sf_dir

FIELDS = [("visitorContactInfo", 1), ("firstName", 5), ("lastName", 5), ("primaryEmail", 5),
          ("primaryPhone", 5)]


def _present(name, value):
    return bool(value) if name == "visitorContactInfo" else (value is not None and len(value) > 0)


@pytest.mark.parametrize("legacy", [False, True])
@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_explanations(spark, sf, legacy):
    folder = sf_dir(sf)
    customers = pq.read_table(f"{folder}/customers.parquet").to_pylist()
    links = Counter()
    for r in pq.read_table(f"{folder}/conformities.parquet").to_pylist():
        if r["mainType"] == "customer" and r["relType"] in ("deal", "ticket", "task"):
            links[(r["mainTypeId"], r["relType"])] += 1
    want = {}
    for c in customers:
        e = {f: f"+{w}" for f, w in FIELDS if _present(f, c[f])}
        deals, tickets, tasks = (links[(c["_id"], k)] for k in ("deal", "ticket", "task"))
        e["totalTasks"] = f"+{20 * tasks}"
        e["totalTickets"] = f"+{30 * tickets}"
        e["totalDeals"] = f"+{50 * (tickets if legacy else deals)}"
        want[c["_id"]] = e
    query = scoring.score_explanation_legacy if legacy else scoring.score_explanation
    got = {r["_id"]: dict(r.explanation) for r in query(spark, folder).collect()}
    assert got == want


_TAG = re.compile(r"<(link|meta)\b([^>]*)>", re.I)
_ATTR = re.compile(r'([a-zA-Z_:][-a-zA-Z0-9_:.]*)\s*=\s*"([^"]*)"|([a-zA-Z_:][-a-zA-Z0-9_:.]*)\s*=\s*'
                   r"'([^']*)'|([a-zA-Z_:][-a-zA-Z0-9_:.]*)(?=[\s/>]|$)")
_HIDDEN = re.compile(r"<!--.*?-->|<script\b[^>]*>.*?</script\s*>|<style\b[^>]*>.*?</style\s*>",
                     re.I | re.S)


def _regex_extract(page):
    found = {}
    for m in _TAG.finditer(_HIDDEN.sub("", page)):
        attrs = {}
        for a in _ATTR.finditer(m.group(2)):
            name, value = ((a.group(1), htmllib.unescape(a.group(2))) if a.group(1) else
                           (a.group(3), htmllib.unescape(a.group(4))) if a.group(3) else
                           (a.group(5), ""))
            attrs.setdefault(name.lower(), value)
        tag = m.group(1).lower()
        if tag == "link" and attrs.get("rel") == "shortcut icon":
            found.setdefault("icon", attrs.get("href"))
        if tag == "meta" and attrs.get("property") in ("og:description", "og:title"):
            found.setdefault(attrs["property"][3:], attrs.get("content"))
    return found


def _current_pages(folder):
    latest = {}
    for r in pq.read_table(f"{folder}/crawl.parquet").to_pylist():
        if r["url"] not in latest or r["fetched_at"] > latest[r["url"]]["fetched_at"]:
            latest[r["url"]] = r
    return {u: r["html"] for u, r in latest.items() if r["html"] is not None}


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_page_metadata_and_patches(spark, sf):
    folder = sf_dir(sf)
    pages = _current_pages(folder)
    meta = {r.url: r for r in enrich.page_metadata(spark, folder).collect()}
    assert set(meta) == set(pages)
    for url, page in pages.items():
        f = _regex_extract(page)
        r = meta[url]
        assert (r.has_icon, r.icon_href) == ("icon" in f, f.get("icon"))
        assert (r.has_description, r.og_description) == ("description" in f, f.get("description"))
        assert (r.has_title, r.og_title) == ("title" in f, f.get("title"))
    want = {}
    for c in pq.read_table(f"{folder}/companies.parquet").to_pylist():
        site = dict(c["links"] or []).get("website")
        if c["avatar"] is not None or not site:
            continue
        url = site if re.match(r"(?i)^https?://", site) else "http://" + site
        if url not in pages:
            continue
        f = _regex_extract(pages[url])
        icon = f.get("icon")
        avatar = None
        if icon:
            avatar = urljoin(url, icon)
            avatar = re.sub(r"^([A-Za-z][A-Za-z0-9+.\-]*):", lambda m: m.group(1).lower() + ":",
                            avatar, count=1)
        description = f.get("description") or f.get("title") or None
        if avatar is not None or description is not None:
            want[c["_id"]] = (url, avatar, description)
    got = {r["_id"]: (r.website, r.modifier.avatar, r.modifier.description)
           for r in enrich.company_modifier(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
def test_legacy_patches(spark, sf):
    folder = sf_dir(sf)
    pages = _current_pages(folder)
    want = {}
    for c in pq.read_table(f"{folder}/companies.parquet").to_pylist():
        site = dict(c["links"] or []).get("website")
        if c["avatar"] is not None or not site:
            continue
        url = site if site.find("http") >= 0 else "http://" + site
        if url not in pages:
            continue
        f = _regex_extract(pages[url])
        if "description" not in f or ("icon" in f and f["icon"] is None):
            continue
        description = f["description"]
        if description is None:
            continue
        if description == "" and "title" in f:
            if f["title"] is None:
                continue
            description = f["title"]
        avatar = site + f["icon"] if "icon" in f else None
        want[c["_id"]] = (url, avatar, description)
    got = {r["_id"]: (r.website, r.modifier.avatar, r.modifier.description)
           for r in enrich.enrichment_results(spark, folder, legacy=True).collect()}
    assert got == want
