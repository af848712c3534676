"""Page metadata: the shortcut icon link and the og:description / og:title tags.

Real pages need real HTML rules: tag and attribute names in any case,
entities in attribute values, and comments or scripts holding tag-like text.
``html_tags`` follows them; it runs in an Arrow-batched pandas UDF once per
distinct page, after the pages have been cut down to the ones a job needs.
"""

from __future__ import annotations

import sys

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clientele.functions import html_tags as _html_tags
from clientele.functions import urls as _urls
from clientele.functions.html_tags import start_tags
from clientele.functions.urls import resolve_href

# Ship this module's code with the UDF itself, so Python workers need no
# installed copy of the package.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
cloudpickle.register_pickle_by_value(_urls)
cloudpickle.register_pickle_by_value(_html_tags)

# The link rel and meta properties the enrichment reads, matched exactly.
ICON_REL = "shortcut icon"
DESCRIPTION = "og:description"
TITLE = "og:title"

METADATA_TYPE = T.StructType([
    T.StructField("has_icon", T.BooleanType()),
    T.StructField("icon_href", T.StringType()),
    T.StructField("has_description", T.BooleanType()),
    T.StructField("og_description", T.StringType()),
    T.StructField("has_title", T.BooleanType()),
    T.StructField("og_title", T.StringType()),
    T.StructField("icon_url", T.StringType()),
])


def extract(html: str | None) -> dict[str, str | None]:
    """First matching tags of one page: keys ``icon``, ``description``, ``title`` when present."""
    found: dict[str, str | None] = {}
    for name, attributes in start_tags(html or "", frozenset(("link", "meta"))):
        if name == "link" and attributes.get("rel") == ICON_REL:
            found.setdefault("icon", attributes.get("href"))
        elif name == "meta" and attributes.get("property") == DESCRIPTION:
            found.setdefault("description", attributes.get("content"))
        elif name == "meta" and attributes.get("property") == TITLE:
            found.setdefault("title", attributes.get("content"))
    return found


def describe(url: str | None, html: str | None) -> dict:
    found = extract(html)
    return {
        "has_icon": "icon" in found, "icon_href": found.get("icon"),
        "has_description": "description" in found, "og_description": found.get("description"),
        "has_title": "title" in found, "og_title": found.get("title"),
        "icon_url": resolve_href(url, found.get("icon")),
    }


@F.pandas_udf(METADATA_TYPE)
def _page_metadata(url: pd.Series, html: pd.Series) -> pd.DataFrame:
    rows = [describe(u, h) for u, h in zip(url, html)]
    return pd.DataFrame(rows, columns=[f.name for f in METADATA_TYPE.fields])


# Marked nondeterministic only so the optimizer never copies the call into a
# pushed-down filter: each page is parsed exactly once.
_page_metadata_once = _page_metadata.asNondeterministic()


def page_metadata(url: Column, html: Column) -> Column:
    """Struct of tag flags, raw values and the resolved icon URL for a page."""
    return _page_metadata_once(url, html)
