"""Main text of web pages, without what their site repeats around it.

A page is read as a stream of tags.  Its elements are hashed with all they
contain; an element that stands on many pages of a host belongs to the site's
template and is deleted.  Menus, adverts, forms and the like that differ from
page to page are left out by name or class.
"""

from __future__ import annotations

import html
import re
from collections.abc import Iterable, Iterator
from itertools import accumulate
from typing import NamedTuple

import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clientele.functions.html_tags import TAG, attributes_of, tags_end
from clientele.llm.common import chunks, map_batches, stored, table

#: Pages of a host on which an element must stand to count as template.
MANY_PAGES = 5

# What no tag closes after the last one: a comment, or an end tag cut off.
_CUT_OFF = re.compile(r"<[!?/].*", re.S)
# Elements whose content is not markup, elements that never hold main text, and elements without content.
RAW = frozenset("script style textarea title noscript iframe xmp noembed noframes".split())
ASIDE = frozenset("nav header footer aside form menu dialog button select template svg canvas object head".split())
VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
INLINE = frozenset("""a abbr acronym b bdi bdo big cite code data del dfn em font i ins kbd label mark q s samp small span
                   strike strong sub sup time tt u var br wbr img""".split())
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 blockquote pre li dd td".split())
# Elements inside an article in which a site puts promotions and notices.
BOXES = frozenset("div section article".split())
# Words in class, id and role that name what stands beside the main text; "has-sidebar" and the like name its frame.
BESIDE = re.compile(r"""(?:^|(?<!\bwith)(?<!\bhas)(?<!\bno)[\s_-])(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|notices?|popup|modal|menu
                    |nav\w*|breadcrumbs?|sidebar|header|footer|comments?|disqus|replies|related|share|social|newsletter
                    |subscribe|login|search|complementary|contentinfo)(?=$|[\s_-])""", re.X | re.I)


def _beside(name: str, tag: str) -> bool:
    """Whether an element stands beside the main text, by its name or by its class, id or role.

    Classes of a block of text often tell what it is about, so there a whole name must match.
    """
    if name in ASIDE:
        return True
    attributes = attributes_of(tag) if "=" in tag else {}
    test = BESIDE.fullmatch if name in TEXT_BLOCKS else BESIDE.search
    return any(test(word) for key in ("class", "id", "role") for word in attributes.get(key, "").split())


def _events(page: str) -> Iterator[tuple[str, str, int, int, str]]:
    """Texts, tags, and starts and ends of elements, in order: kind, name, from, to and attributes.

    An end runs from where its element starts.
    """
    stack: list[tuple[str, int]] = []
    at, last = 0, tags_end(page)
    while tag := TAG.search(page, at, last):
        yield "text", "", at, tag.start(), ""
        at = tag.end()
        if not tag[2]:
            continue
        name = tag[2].lower()
        yield "tag", name, tag.start(), at, ""
        if tag[1]:
            depth = next((i for i in range(len(stack) - 1, -1, -1) if stack[i][0] == name), len(stack))
            while len(stack) > depth:
                yield "end", *stack.pop(), at, ""
        elif name in RAW:
            end = re.compile(rf"</{name}[\s/>]", re.I).search(page, at)
            at = end.start() if end else len(page)
        elif name not in VOID:
            if name == "p" and stack and stack[-1][0] == "p":
                yield "end", *stack.pop(), tag.start(), ""
            stack.append((name, tag.start()))
            yield "start", name, tag.start(), at, tag[3]
    cut = _CUT_OFF.search(page, max(at, last))
    yield "text", "", at, cut.start() if cut else len(page), ""
    yield "tag", "html", len(page), len(page), ""
    while stack:
        yield "end", *stack.pop(), len(page), ""


class _Marked(NamedTuple):
    """An ``article`` or ``main`` element: its letters, those outside parts left out, and the elements around it."""

    start: int
    letters: int
    plain: int
    above: list[int]


def _article(page: str, events: list[tuple], beside: set[int]) -> list[_Marked]:
    """The elements that hold the main text, if the page marks them; ``beside`` are the elements to leave out.

    These are the outermost articles, within ``main`` if there is one, or else
    ``main``.  One inside an element to be left out counts if it is longer than
    all text outside such elements.
    """
    articles: list[_Marked] = []
    mains: list[_Marked] = []
    stack: list[tuple[int, str, int, int]] = []
    letters = plain = left_out = 0
    for kind, name, start, end, _ in events:
        if kind == "text":
            size = len(page[start:end].strip())
            letters += size
            plain += 0 if left_out else size
        elif kind == "start":
            stack.append((start, name, letters, plain))
            left_out += start in beside
        elif kind == "end":
            *_, letters_before, plain_before = stack.pop()
            left_out -= start in beside
            if name in ("article", "main") and start not in beside and letters > letters_before:
                found = _Marked(start, letters - letters_before, plain - plain_before, [s[0] for s in stack])
                if name == "main":
                    mains.append(found)
                elif all(s[1] != "article" for s in stack):
                    articles.append(found)
    shown = [m for m in mains if m.plain and beside.isdisjoint(m.above)]
    if shown:
        articles = [a for a in articles if any(m.start in a.above or a.start in m.above for m in shown)]
        plain = sum(m.plain for m in shown)
    if clear := [a for a in articles if beside.isdisjoint(a.above)]:
        return clear
    for hidden in (articles, [] if shown else mains):
        longest = max(hidden, key=lambda a: a.letters, default=None)
        if longest and longest.letters > plain:
            return [a for a in hidden if a.above == longest.above]
    return shown


class Element(NamedTuple):
    """An element that a site may repeat: a hash of all it contains, and its blocks, from ``start`` to before ``stop``.

    ``beside`` is a hash of the longest other block, for elements inside the
    article.  Copies and versions of one article mostly share it.
    """

    hash: int
    beside: int | None
    start: int
    stop: int


def _hash(text: str) -> int:
    return xxhash.xxh64_intdigest(text) - (1 << 63)


def _longest(texts: Iterable[str]) -> list[str]:
    """The longest text so far, before each text and after the last."""
    return list(accumulate(texts, lambda a, b: max(a, b, key=len), initial=""))


def blocks(page: str, host: str) -> tuple[list[str], list[Element]]:
    """Text blocks of a page, and the elements that are left out if they turn out to be the site's template.

    Inside the article these are its boxes.  Paragraphs, headings and lists
    there are text, even if other articles have the same.
    """
    events = list(_events(page))
    beside = {start for kind, name, start, _, attributes in events
              if kind == "start" and name not in ("html", "body") and _beside(name, attributes)}
    marked = any(kind == "start" and name in ("article", "main") for kind, name, *_ in events)
    article = _article(page, events, beside) if marked else []
    own = {a.start for a in article}
    beside.difference_update(*(a.above for a in article))
    texts: list[str] = []
    elements: list[Element] = []
    boxes: list[Element] = []
    parts: list[str] = []
    firsts: list[int] = []  # first block of each open element
    wanted = left_out = 0
    for kind, name, start, end, _ in events:
        if kind == "text":
            if not left_out and (wanted or not article):
                parts.append(page[start:end])
        elif kind == "tag":
            if name == "br":
                parts.append(" ")
            elif name not in INLINE:
                text = " ".join(html.unescape("".join(parts)).split())
                if text:
                    texts.append(text)
                parts.clear()
        elif kind == "start":
            firsts.append(len(texts))
            left_out += start in beside
            wanted += start in own
        else:
            first = firsts.pop()
            left_out -= start in beside
            wanted -= start in own
            if start in own or name in INLINE or name in ("html", "body") or (wanted and name not in BOXES):
                continue
            # what stands around or beside the article is counted, but takes nothing from it
            stop = first if own and not wanted else len(texts)
            (boxes if wanted else elements).append(Element(_hash(f"{host}\n{page[start:end]}"), None, first, stop))
    if boxes:
        before, after = _longest(texts), _longest(reversed(texts))[::-1]
        elements += [b._replace(beside=_hash(max(before[b.start], after[b.stop], key=len))) for b in boxes]
    return texts, elements


_ELEMENTS = {"hash": pa.int64(), "beside": pa.int64(), "start": pa.int32(), "stop": pa.int32()}


def _parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in chunks(batches, "html"):
        rows = [blocks(h or "", u or "") for h, u in zip(batch.column("html").to_pylist(),
                                                        batch.column("host").to_pylist())]
        flat = [e for _, elements in rows for e in elements]
        fields = [pa.array([e[i] for e in flat], t) for i, t in enumerate(_ELEMENTS.values())]
        ends = pa.array(accumulate((len(elements) for _, elements in rows), initial=0), pa.int32())
        yield pa.RecordBatch.from_arrays(
            [batch.column("page_id"), batch.column("url"), pa.array([texts for texts, _ in rows], pa.list_(pa.string())),
             pa.ListArray.from_arrays(ends, pa.StructArray.from_arrays(fields, list(_ELEMENTS)))],
            ["page_id", "url", "texts", "elements"])


def _host(url: Column) -> Column:
    return F.lower(F.regexp_extract(url, r"^[^:/?#]*:?//([^/?#]*)", 1))


def main_text(pages: DataFrame, many_pages: int = MANY_PAGES) -> DataFrame:
    """``page_id``, ``url`` and ``text``: the main text of each page, blocks joined by line ends.

    Elements that stand on ``many_pages`` pages of a host are deleted from
    every page.  Of what is left, the article is the main text where a page
    marks it, and else all text.  A box inside the article is counted once
    for all copies of that article, so copies delete nothing from each other.
    Null and empty pages have an empty text.  Rows are read one by one, so
    repeated ids stay apart.
    """
    parsed = stored(map_batches(
        pages.select("page_id", "url", "html", _host(F.col("url")).alias("host")), _parse,
        "page_id long, url string, texts array<string>,"
        " elements array<struct<hash: bigint, beside: bigint, start: int, stop: int>>")
        .withColumn("row", F.monotonically_increasing_id()), "parsed-pages")
    elements = parsed.select("row", F.inline("elements"))
    template = (elements.select("hash", F.coalesce("beside", "row").alias("place")).distinct()
                .groupBy("hash").count().where(F.col("count") >= many_pages))
    # stored, so that Spark knows its size and moves the texts only if many pages lose a part
    repeated = stored(elements.where("start < stop").join(template, "hash", "left_semi")
                      .groupBy("row").agg(F.collect_list(F.struct("start", "stop")).alias("parts")), "site-templates")
    gone = F.flatten(F.transform("parts", lambda part: F.sequence(part["start"], part["stop"] - 1)))
    left = F.array_except(F.sequence(F.lit(0), F.size("texts") - 1), gone)
    kept = F.when(F.col("parts").isNull(), F.col("texts")).otherwise(F.transform(left, lambda i: F.get("texts", i)))
    return parsed.join(repeated, "row", "left").select("page_id", "url", F.array_join(kept, "\n").alias("text"))


def page_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Main text of every page and its number of characters."""
    return main_text(table(spark, tables_dir, "pages")).withColumn("n_chars", F.length("text").cast("long"))
