"""Website URLs: making typed websites fetchable, and resolving icon links."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

# Scheme put in front of websites typed without one.
HTTP_PREFIX = "http://"
_PARTS = re.compile(r"(?s)(?:([A-Za-z][A-Za-z0-9+.\-]*):)?(?://([^/?#]*))?([^?#]*)(?:\?([^#]*))?(?:#(.*))?$")


def website_url(website: Column, *, legacy: bool = False) -> Column:
    """The URL to fetch for a website as typed.

    A website that starts with ``http://`` or ``https://`` (any case) is used
    as it is; anything else gets ``http://`` in front.  Nothing is trimmed.
    ``legacy`` applies the legacy loose rule: any website containing
    ``http`` anywhere (case-sensitive) is left alone.
    """
    has_scheme = website.contains("http") if legacy else website.rlike("(?i)^https?://")
    return F.when(has_scheme, website).otherwise(F.concat(F.lit(HTTP_PREFIX), website))


def _without_dots(path: str) -> str:
    """Removes ``.`` and ``..`` segments; empty segments stay."""
    out: list[str] = []
    parts = path.split("/")
    for i, part in enumerate(parts):
        last = i == len(parts) - 1
        if part == "..":
            if len(out) > 1:
                out.pop()
        elif part != ".":
            out.append(part)
            continue
        if last:
            out.append("")
    return "/".join(out)


def resolve_href(base: str | None, href: str | None) -> str | None:
    """Resolve a link against the page URL (RFC 3986, section 5.2), with a lower-case scheme.

    Runs inside the page-metadata UDF, once per page.  Empty or missing
    hrefs resolve to nothing.
    """
    if not href or base is None:
        return None
    # scheme, authority, path, query and fragment, each None where absent
    scheme, authority, path, query, fragment = _PARTS.match(href).groups()
    if scheme is None:
        scheme, base_authority, base_path, base_query, _ = _PARTS.match(base).groups()
        if authority is None:
            authority = base_authority
            if not path:
                path, query = base_path, base_query if query is None else query
            elif path[0] != "/":
                folder = base_path[:base_path.rfind("/") + 1] or ("/" if authority is not None else "")
                path = _without_dots(folder + path)
            else:
                path = _without_dots(path)
        else:
            path = _without_dots(path)
    else:
        path = _without_dots(path)
    return "".join((f"{scheme.lower()}:" if scheme else "", "" if authority is None else f"//{authority}", path,
                    "" if query is None else f"?{query}", "" if fragment is None else f"#{fragment}"))
