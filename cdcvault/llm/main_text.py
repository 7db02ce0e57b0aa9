"""Main text of web pages, by wrappers inferred from pages of the same host.

A wrapper is a regular expression over tags without alternatives: elements in a fixed order, each of
them required, optional or repeated, with constant or free text.  It starts as one page and is
aligned with further pages: neighbours of the same kind become one repeated element, elements that
a page lacks become optional, and texts that differ become free slots.  Aligning two wrappers works
the same way, so wrappers are built from parts of a host's pages and then merged.

The wrapper tells where a host keeps its articles (the element that holds all free text) and which
texts inside are the same on every page.  Elements that are navigation, adverts, forms or comments
by their tag or class are never part of an article.
"""

from __future__ import annotations

import hashlib
import html
import json
import re
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cdcvault.llm.joins import broadcast_if_small

TOKEN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<svg(?:\s(?:[^<>"']|"[^"<]*"|'[^'<]*')*+)?(?<=/)>|<svg/>"""
    r"""|<(script|style|noscript|template|textarea|title|svg|iframe)(?=[\s/>]).*?(?:</\1\s*>|\Z)|<!\[CDATA\[|<[!?][^>]*>"""
    r"""|<(/?)([a-zA-Z][^\s/>]*)((?:[^<>"']|"[^"<]*"|'[^'<]*')*+)>?|([^<]+|<)""",
    re.S | re.I,
)
_ATTRIBUTE = re.compile(r"""([^\s=/>"']+)(?:\s*=\s*(?:"([^"]*)"?|'([^']*)'?|([^\s>]+)))?""")
_WORDS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")

SIDE_TAGS = frozenset("nav header footer aside form button select option menu dialog object canvas audio video head".split())
SIDE_WORDS = frozenset(
    "ad ads advert adverts advertisement advertising sponsor sponsored promo promotion banner nav navbar navigation menu "
    "sidebar footer header masthead breadcrumb breadcrumbs cookie cookies consent notice popup modal overlay newsletter "
    "subscribe subscription share sharing social related recommended comment comments disqus reply replies respond "
    "pagination pager toolbar widget login signup search hidden".split()
)
"""Words in a class, id or role that mark what isn't part of an article, unless the element contains the article."""
PLAIN_WORDS = frozenset(
    "site page main top bottom left right list section area box block wrap wrapper container content inner outer bar item "
    "items link links thread primary secondary global user users post entry".split()
)
"""Words that can stand beside side words in an id. With any others, as in "comments-in-python", it names a part of the article."""
HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())
HEADER_WORDS = frozenset({"header", "masthead"})
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark q rp rt ruby s samp small "
    "span strike strong sub sup time tt u var wbr".split()
)
EMPTY = frozenset("area base br col embed hr img input link meta param source track wbr".split())
MAIN = ("article", "main")
CONSTANT_ARTICLES = 8
"""A text must be the same beside this many different articles, and on all pages that have its place, to count as furniture."""
SALTS = 64
HOSTS_AT_ONCE = 2000


@dataclass
class Element:
    """An element of a page or wrapper.

    ``text``: digest of its own constant text, or None if it varies.  ``articles``: digests of the
    different articles it stands beside, as many as `CONSTANT_ARTICLES` asks for.
    """

    name: str
    side: bool = False
    repeated: bool = False
    articles: list[int] = field(default_factory=list)
    chars: int = 0
    text: int | None = 0
    children: list[Element] = field(default_factory=list)

    def packed(self) -> list:
        return [self.name, self.side, self.repeated, self.articles, self.chars, self.text, [c.packed() for c in self.children]]

    @classmethod
    def unpacked(cls, x: list) -> Element:
        return cls(*x[:6], [cls.unpacked(c) for c in x[6]])


@dataclass(eq=False, slots=True)
class _Open:
    """An element of a page. ``worded``: only words in its attributes mark it as no part of an article."""

    tag: str
    name: str
    side: bool
    worded: bool


def _marked(name: str) -> bool:
    return name.split(".")[0] in MAIN


def _describe(tag: str, attributes: str, in_article: bool) -> _Open:
    """An element with its name in wrappers, and whether it is marked as no part of an article.

    Side words don't mark headings, and a header inside an article holds its headline.
    """
    hidden, worded, name, body = False, False, tag, tag in ("html", "body", *MAIN, *HEADINGS)
    side_words = SIDE_WORDS - HEADER_WORDS if in_article else SIDE_WORDS
    for key, *values in _ATTRIBUTE.findall(attributes) if attributes else ():
        key, value = key.lower(), "".join(values)
        if key == "hidden" or key == "aria-hidden" and value.lower() == "true":
            hidden = True
        elif key in ("class", "id", "role"):
            words = {w.lower() for w in _WORDS.findall(value)}
            worded |= bool(words & side_words) and (key != "id" or words <= SIDE_WORDS | PLAIN_WORDS)
            if key == "class" and value.split() and not _marked(name):
                name = f"{tag}.{value.split()[0]}"
        elif key == "itemprop" and value == "articleBody":
            name, body = "article", True
    fixed = tag in SIDE_TAGS and not (in_article and tag == "header") or hidden and tag not in ("html", "body")
    return _Open(tag, name, fixed or worded and not body, worded and not body and not fixed)


def _spare_containers(found: list[tuple[tuple[_Open, ...], str]]) -> None:
    """Side words say nothing about an element that contains the article, such as "no-sidebar".

    That is one with nine tenths of the page's text, or with half of it and a marked article, if no
    marked article stands elsewhere.
    """
    while True:
        total, sizes, marked = 0, {}, set()
        for path, text in found:
            first = next((e for e in path if e.side), None)
            if first is None and any(_marked(e.name) for e in path):
                return
            if any(e.side and not e.worded for e in path):
                continue
            total += len(text)
            if first is not None:
                sizes[first] = sizes.get(first, 0) + len(text)
                if any(_marked(e.name) for e in path):
                    marked.add(first)
        container = next((e for e, n in sizes.items() if 10 * n >= (5 if e in marked else 9) * total), None)
        if container is None:
            return
        container.side = container.worded = False


def blocks(page: str) -> list[tuple[tuple[tuple[str, bool], ...], str]]:
    """Each block's enclosing elements, outermost first, and its text with tidied white space.

    Inline elements belong to their block.  End tags that are missing are implied by the next block
    or by the end of an outer element; end tags without a beginning are ignored.
    """
    stack: list[_Open] = []
    parts: list[str] = []
    found: list[tuple[tuple[_Open, ...], str]] = []

    def block() -> None:
        text = " ".join(html.unescape("".join(parts)).split())
        parts.clear()
        if text:
            found.append((tuple(stack), text))

    for token in TOKEN.finditer(page):
        closing, tag, attributes, text = token.group(2, 3, 4, 5)
        if text is not None:
            parts.append(text)
        elif tag is not None:
            tag = tag.lower()
            if tag in INLINE:
                if tag == "br":
                    parts.append(" ")
                continue
            block()
            if closing:
                for depth in range(len(stack) - 1, -1, -1):
                    if stack[depth].tag == tag:
                        del stack[depth:]
                        break
            elif tag not in EMPTY:
                if stack and (stack[-1].tag == "p" or stack[-1].tag == tag and tag in ("li", "tr", "td", "th", "dt", "dd", "option")):
                    stack.pop()
                stack.append(_describe(tag, attributes, any(_marked(e.name) for e in stack)))
    block()
    _spare_containers(found)
    return [(tuple((e.name, e.side) for e in path), text) for path, text in found]


def _digest(text: str) -> int:
    return int.from_bytes(hashlib.blake2b(text.encode("utf-8", "replace"), digest_size=6).digest(), "big")


def wrapper_of(page: str) -> Element:
    """A page as the wrapper of itself; neighbours of the same kind are one repeated element.

    Its longest block stands for the article: copies share it, whatever else their pages show.
    """
    found = [(path, text) for path, text in blocks(page) if not any(side for _, side in path)]
    articles = [_digest(max((text for _, text in found), key=len))] if found else []
    root = Element("", articles=articles)
    for path, text in found:
        at = root
        for name, _ in path:
            if not at.children or at.children[-1].name != name:
                at.children.append(Element(name, articles=articles))
            at = at.children[-1]
        at.repeated |= at.chars > 0
        at.text = _digest(text) if at.chars == 0 else None
        at.chars += len(text)
    return root


def merge(a: Element, b: Element) -> Element:
    """The narrowest wrapper that fits what either fits. Elements that only one side has are optional."""
    articles = a.articles if a.articles == b.articles else sorted({*a.articles, *b.articles})[:CONSTANT_ARTICLES]
    out = Element(a.name, a.side, a.repeated or b.repeated, articles, a.chars + b.chars, a.text if a.text == b.text else None)
    places = {}
    for i, child in enumerate(b.children):
        places.setdefault(child.name, []).append(i)
    done = 0
    for child in a.children:
        at = next((i for i in places.get(child.name, ()) if i >= done), None)
        if at is None:
            out.children.append(child)
        else:
            out.children += [*b.children[done:at], merge(child, b.children[at])]
            done = at + 1
    out.children += b.children[done:]
    return _folded(out)


def _folded(element: Element) -> Element:
    """Neighbours of the same kind, which an alignment can leave, become one repeated element."""
    kept: list[Element] = []
    for child in element.children:
        if kept and kept[-1].name == child.name:
            kept[-1] = merge(kept[-1], child)
            kept[-1].repeated = True
        else:
            kept.append(child)
    element.children = kept
    return element


def _constant(element: Element) -> bool:
    """Whether an element's own text is the same beside enough different articles."""
    return element.text is not None and len(element.articles) >= CONSTANT_ARTICLES and not element.repeated


def article_place(wrapper: Element) -> tuple[str, ...]:
    """Names of the elements around a host's articles: marked ones, or the innermost with all free text."""
    queue = [((), wrapper)]
    for path, element in queue:
        if _marked(element.name):
            return path
        queue += [((*path, c.name), c) for c in element.children]

    def weight(e: Element) -> int:
        return (0 if _constant(e) else e.chars) + sum(map(weight, e.children))

    path, at = (), wrapper
    while at.children:
        best = max(at.children, key=weight)
        if not best.children or weight(best) < weight(at) or not weight(at):
            break
        path, at = (*path, best.name), best
    return path


def furniture(wrapper: Element, path: tuple[str, ...] = ()) -> list[tuple[tuple[str, ...], int]]:
    """Places and digests of texts that are the same beside different articles, outside marked articles."""
    if _marked(wrapper.name):
        return []
    own = [(path, wrapper.text)] if wrapper.text and _constant(wrapper) else []
    return own + [t for c in wrapper.children for t in furniture(c, (*path, c.name))]


def main_text(page: str, place: tuple[str, ...], constant: frozenset[tuple[tuple[str, ...], int]] = frozenset()) -> str:
    """The blocks of a page's article, one to a line. Without the place, the page is its own wrapper."""
    found = [(tuple(n for n, _ in path), text) for path, text in blocks(page) if not any(side for _, side in path)]

    def within(place: tuple[str, ...]) -> list[str]:
        inside = [(names, text) for names, text in found if names[: len(place)] == place]
        return [text for names, text in inside if not constant or (names, _digest(text)) not in constant]

    inside = within(place)
    if not inside and found:
        inside = within(article_place(wrapper_of(page)))
    return "\n".join(inside)


def _emit(wrappers: dict[str, Element]) -> pa.RecordBatch:
    rows = [*wrappers], [json.dumps(w.packed()) for w in wrappers.values()]
    return pa.RecordBatch.from_arrays([pa.array(x, pa.string()) for x in rows], ["host", "wrapper"])


def _fold(read: Callable[[str], Element]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Merges the wrappers of each host that a task sees, holding a limited number of hosts."""

    def fold(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wrappers: dict[str, Element] = {}
        for batch in batches:
            for host, text in zip(*(c.to_pylist() for c in batch.columns[:2])):
                if host not in wrappers and len(wrappers) >= HOSTS_AT_ONCE:
                    yield _emit(wrappers)
                    wrappers = {}
                wrappers[host] = merge(wrappers[host], read(text)) if host in wrappers else read(text)
        yield _emit(wrappers)

    return fold


def _stored(text: str) -> Element:
    return Element.unpacked(json.loads(text))


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """One row per host, ``host, wrapper``, from all its pages (``host, html``).

    Tasks merge what they read, then what shares a host and a salt, then what shares a host, so no
    task sees more than a few wrappers of a large host.  Rows are folded as they stream in.
    """
    schema = "host string, wrapper string"
    parts = pages.where("html is not null").select("host", "html").mapInArrow(_fold(wrapper_of), schema)
    salted = parts.repartition("host", F.pmod(F.xxhash64("wrapper"), F.lit(SALTS))).sortWithinPartitions("host", "wrapper")
    merged = salted.mapInArrow(_fold(_stored), schema).repartition("host").sortWithinPartitions("host", "wrapper")
    return merged.mapInArrow(_fold(_stored), schema)


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    known: dict[str | None, tuple[tuple[str, ...], frozenset[tuple[tuple[str, ...], int]]]] = {}
    for batch in batches:
        texts = []
        for page, wrapper in zip(batch.column(2).to_pylist(), batch.column(3).to_pylist()):
            if wrapper not in known:
                if len(known) > HOSTS_AT_ONCE:
                    known.clear()
                found = _stored(wrapper) if wrapper else None
                known[wrapper] = (article_place(found), frozenset(furniture(found))) if found else ((), frozenset())
            texts.append(main_text(page or "", *known[wrapper]))
        yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(texts, pa.string())], ["id", "url", "text"])


def extract_main_text(
    pages: DataFrame, host: Column, id_column: str = "page_id", url_column: str = "url", html_column: str = "html"
) -> DataFrame:
    """One row per page: ``id_column, url_column, text``.

    ``host`` names the group of pages that share a wrapper; pages without one form a group.  A null
    or empty page, and one without an article, has an empty text.  Broken markup is read as far as
    it goes.  Rows that repeat an id are read one by one.
    """
    id_type = pages.schema[id_column].dataType.simpleString()
    rows = pages.select(F.col(id_column).alias("id"), F.col(url_column).cast("string").alias("url"), F.col(html_column).cast("string").alias("html"), F.coalesce(host, F.lit("")).alias("host"))
    wrappers = infer_wrappers(rows).checkpoint()
    joined = rows.join(broadcast_if_small(wrappers), "host", "left").select("id", "url", "html", "wrapper")
    return joined.mapInArrow(_texts, f"id {id_type}, url string, text string").toDF(id_column, url_column, "text")
