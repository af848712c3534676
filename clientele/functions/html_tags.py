"""Start tags of a web page with their attributes, read by the rules of HTML.

Comments, scripts, styles and other raw text hold no tags.  Every page can be
read: markup that fits no rule is text.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterator
from html.entities import html5

TAG = re.compile(r"""<!--(?:>|->|.*?(?:--!?>|\Z))|<(/?)([a-zA-Z][^\s/>]*)((?>[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*+)>"""
                 r"""|<[!?/][^>]*>?""", re.S)
_ATTRIBUTE = re.compile(r"""([^\s/>=][^\s/>=]*)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s>]+)))?""")
_REFERENCE = re.compile(r"&(?:#[0-9]+;?|#[xX][0-9a-fA-F]+;?|([a-zA-Z][a-zA-Z0-9]*;?)(?!=))")
# Elements whose content is text up to their own end tag.
RAW = frozenset("script style title textarea xmp iframe noembed noframes".split())


def attribute_text(value: str) -> str:
    """Decodes character references; a name that runs on into other characters is left alone, as in links."""
    return _REFERENCE.sub(lambda m: m[0] if m[1] and m[1] not in html5 else html.unescape(m[0]), value)


def attributes_of(tag: str) -> dict[str, str]:
    """Attributes in the inside of a start tag, by lower-case name; repeated ones keep their first value."""
    found: dict[str, str] = {}
    for key, double, single, bare in _ATTRIBUTE.findall(tag):
        found.setdefault(key.lower(), attribute_text(double or single or bare))
    return found


def tags_end(page: str) -> int:
    """Where the last tag can end; looking for tags only up to there keeps long runs of unclosed tags cheap."""
    return page.rfind(">") + 1


def start_tags(page: str, wanted: frozenset[str]) -> Iterator[tuple[str, dict[str, str]]]:
    """Lower-case name and attributes of each start tag in ``wanted``."""
    at, last = 0, tags_end(page)
    while tag := TAG.search(page, at, last):
        at = tag.end()
        name = (tag[2] or "").lower()
        if tag[1] or not name:
            continue
        if name in wanted:
            yield name, attributes_of(tag[3])
        if name in RAW:
            end = re.compile(rf"</{name}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
