"""The main text of web pages, found by scoring their element trees.

Every paragraph passes points, for its length and its commas, to the elements
that contain it: all of them to its parent, half to the one above, a third to
the next. An element's score is discounted by the share of its text that lies
in links. The best element is kept with the whole <article> or <main> around it;
where there is none, with all that stands beside it and isn't mostly links.
Menus, forms and the like have no part in it."""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from html import unescape
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from talentframe.llm.common import slices

TAG = re.compile(r"<(/?)([a-zA-Z][\w:-]*)")
STOP = re.compile(r"""[>"']""")
#: Elements whose content is no text of the page.
OPAQUE = {name: re.compile(rf"</{name}\s*>", re.I) for name in ("script", "style", "noscript", "template", "textarea", "title", "iframe", "svg", "math")}
NAMES = re.compile(r"""(?<![\w-])(class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s>]+)""", re.I)
PARTS = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
#: Classes, ids and roles that mark an element as no part of the article, whole or
#: as a part of a name, such as "site-footer".
ASIDE = re.compile(r"(?:ads?|advert\w*|sponsor\w*|promo\w*|banner|cookies?|consent|popup|modal|newsletter|subscribe|share|sharing|related|sidebar"
                   r"|menu|nav|navbar|navigation|breadcrumbs?|pagination|masthead|footer|copyright|comments?|disqus|signup)", re.I)
#: Those that do so only as the whole name.
ALONE = re.compile(r"(?:notice|social|recommend\w*|side|aside|widget|pager|header|replies|reply|login|search|complementary|contentinfo)", re.I)
#: Parts of names that tell of a layout or a state, as in "has-sidebar" or "comments-open".
STATES = {"has", "no", "with", "without", "open", "closed", "enabled", "disabled"}
REPLIES = re.compile(r"comments?|replies|reply|disqus", re.I)
#: Elements whose id tells of their use. That of others is mostly a link's target.
BOXES = {"div", "ul", "ol", "table", "td"}
HEADINGS = {"h1", "h2", "h3", "h4", "h5", "h6"}
LEFT_OUT = {"nav", "header", "footer", "aside", "form", "button", "select", "dialog", "head", "object", "audio", "video", "canvas", "menu"}
#: Elements that don't end a block of text.
INLINE = {"a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "ins", "kbd", "label", "mark", "q", "s",
          "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "nobr", "ruby", "rb", "rt", "rp", "img"}
VOID = {"area", "base", "br", "col", "embed", "hr", "img", "input", "link", "meta", "param", "source", "track", "wbr"}
#: An opening tag ends an open element of these, up to the nearest of the second set.
ENDS = {"li": ({"li"}, {"ul", "ol"}), "dt": ({"dt", "dd"}, {"dl"}), "dd": ({"dt", "dd"}, {"dl"}), "tr": ({"tr", "td", "th"}, {"table"}),
        "td": ({"td", "th"}, {"tr", "table"}), "th": ({"td", "th"}, {"tr", "table"}), "option": ({"option"}, {"select"})}


class Element:
    """`part` says whether it stands in an article or a section, and `block` is the
    nearest element around its text that isn't inline."""

    __slots__ = ("above", "inside", "name", "out", "replies", "score", "size", "linked", "part", "block", "link", "paragraph", "commented", "points")

    def __init__(self, name: str, above: Element | None, out: bool = False, replies: bool = False):
        self.name, self.above, self.out, self.replies = name, above, out, replies
        self.inside: list[Element | str] = []
        self.score = self.size = self.linked = self.points = 0.0
        inline = name in INLINE
        self.block: Element = above.block if above and inline else self
        self.part: bool = name in ("article", "main", "section") or above is not None and above.part
        self.link: bool = name == "a" or above is not None and above.link
        self.paragraph: bool = name == "p" or inline and above is not None and above.paragraph
        self.commented: bool = replies or above is not None and above.commented


def marks(name: str, attributes: str) -> list[str]:
    """What in the classes, ids and roles of an element marks it as no part of the article."""
    if not attributes or name in HEADINGS or name in ("html", "body", "article", "main"):
        return []
    found: list[str] = []
    for kind, value in NAMES.findall(attributes):
        if kind.lower() != "id" or name in BOXES:
            for word in value.strip("\"'").split():
                parts = PARTS.findall(word)
                if ALONE.fullmatch(word) or ASIDE.fullmatch(word):
                    found.append(word)
                elif not STATES.intersection(map(str.lower, parts)):
                    found += filter(ASIDE.fullmatch, parts)
    return found


def tags(html: str) -> Iterator[tuple[int, int, str, str, str]]:
    """The page's markup, from front to back: (start, end, "/" of an end tag, name,
    attributes), the name empty for comments and the like. Each character is
    looked at a few times at most, whatever is left unclosed."""
    at, last, quoted = html.find("<"), html.rfind(">"), True
    while 0 <= at:
        if html.startswith("<!--", at):
            end = html.find("-->", at)
            end = end + 3 if end >= 0 else len(html)
            yield at, end, "", "", ""
        elif at > last:
            return
        elif html[at + 1] in "!?":
            end = html.find(">", at) + 1
            yield at, end, "", "", ""
        elif m := TAG.match(html, at):
            end, name = m.end(), m[2].lower()
            while quoted and (stop := STOP.search(html, end)) and stop[0] != ">":
                end = html.find(stop[0], stop.end()) + 1
                # A quote without an end: from here on, quotes count as any other sign.
                quoted = end > 0
            if not quoted or not stop:
                quoted, end = False, m.end()
            end = html.find(">", end) + 1
            attributes = html[m.end():end - 1]
            if name in OPAQUE and not m[1]:
                close = None if attributes.endswith("/") and name in ("svg", "math") else OPAQUE[name].search(html, end)
                end, name = close.end() if close else end if attributes.endswith("/") and name in ("svg", "math") else len(html), ""
            yield at, end, m[1], name, attributes
        else:
            end = at + 1
        at = html.find("<", end)


def parse(html: str) -> Element:
    """The tree of a page, with end tags added where the page leaves them out."""
    path, depths, at = [Element("", None)], defaultdict(list), 0

    def close(names: set[str], within: set[str] | frozenset[str] = frozenset()) -> None:
        """Ends the innermost open element of `names`, unless one of `within` is inside."""
        inner = lambda some: max((depths[n][-1] for n in some if depths[n]), default=0)
        depth = inner(names)
        if depth > inner(within):
            for x in path[depth:]:
                depths[x.name].pop()
            del path[depth:]

    for start, end, closing, name, attributes in tags(html):
        if start > at:
            path[-1].inside.append(html[at:start])
        at = end
        if not name:
            continue
        if closing:
            if name not in VOID:
                close({name}, frozenset() if name not in INLINE else {"p", "div", "article", "section", "li", "td", "body"})
            continue
        if name not in INLINE and name not in VOID or name == "hr":
            close({"p"}, {"table", "button", "object"})
        if name in ENDS:
            close(*ENDS[name])
        words, here = marks(name, attributes), path[-1]
        x = Element(name, here, bool(words) or name in LEFT_OUT and not (name == "header" and here.part), any(map(REPLIES.fullmatch, words)))
        here.inside.append(x)
        if name not in VOID and not attributes.endswith("/"):
            depths[name].append(len(path))
            path.append(x)
    if at < len(html):
        path[-1].inside.append(html[at:])
    return path[0]


def elements(root: Element, all_: bool = True) -> list[Element]:
    """The element and those in it, outer before inner and last before first. Without
    `all_`, those left out are skipped with all that they hold."""
    found, open_ = [], [root]
    while open_:
        found.append(x := open_.pop())
        open_ += [y for y in x.inside if not isinstance(y, str) and (all_ or not y.out)]
    return found


def keep_article(root: Element) -> None:
    """Takes back the marks of elements around the page's article: around its
    largest <main> or <article>, and around most of its paragraphs. Comments are
    the article only where nothing else is declared as one."""
    declared: list[tuple[bool, float, int, Element]] = []
    every = elements(root)
    for x in reversed(every):
        for y in x.inside:
            if isinstance(y, str) and x.name != "a" and (x.paragraph or len(y) > 80) and y.strip():
                # Long texts outside of paragraphs tell only where a page has none.
                x.points += (1 + y.count(",") + len(y) / 100) * (1 if x.paragraph else 1e-6)
        if x.name in ("article", "main"):
            declared.append((not x.commented, x.points, -len(declared), x))
        if x.above and not x.replies:
            x.above.points += x.points
    for x in every:
        if x.out and not x.replies:
            x.out = x.points <= root.points / 2
    x = max(declared)[3] if declared else None
    while x is not None:
        x.out, x = False, x.above


def blocks(x: Element) -> list[str]:
    """The element's text, a string for each block, white space as one space."""
    parts: list[str] = []
    open_: list[Element | str | None] = [x]
    while open_:
        y = open_.pop()
        if y is None:
            parts.append("\0")
        elif isinstance(y, str):
            parts.append(unescape(y).replace("\0", "�"))
        elif not y.out:
            around = [None] if y.name not in INLINE else []
            open_ += [*around, *reversed(y.inside), *around]
    return [t for b in "".join(parts).split("\0") if (t := " ".join(b.split()))]


def main_text(html: str | None) -> str:
    """The article of a page: its blocks in page order, joined by one space.
    Empty for a null or empty page and for one without text outside of menus."""
    root = parse(html or "")
    keep_article(root)
    held = elements(root, False)
    for x in reversed(held):
        own = commas = 0
        for y in x.inside:
            if isinstance(y, str):
                own, commas = own + (len(y) - y.count(" ") if y.strip() else 0), commas + y.count(",")
        x.size, x.linked = x.size + own, x.linked + own * x.link
        if x.above and x is not root:
            x.above.size, x.above.linked = x.above.size + x.size, x.above.linked + x.linked
        if own and not x.link:
            up, share = x.block.above or x.block, 1
            while up and share <= 3:
                up.score += (1 + commas + own / 100) / share
                up, share = up.above, share + 1
    if not root.size:
        return ""
    worth = lambda x: x.score * (1 - x.linked / x.size) if x.size else 0.0
    best = max(held, key=worth)
    part, x = best, best
    while x is not None:
        part, x = x if x.name in ("article", "main") else part, x.above
    if part.name == "main" or part.above is None:
        return " ".join(blocks(part))
    least, beside = max(1.0, worth(best) / 5), []
    # Loose text and what is inline in it are judged as one block.
    for _, run in groupby(part.above.inside, lambda y: 0 if isinstance(y, str) or y.name in INLINE else id(y)):
        run = list(run)
        size = sum(len("".join(y.split())) if isinstance(y, str) else y.size for y in run)
        linked = sum(y.linked for y in run if isinstance(y, Element))
        x = run[0] if isinstance(run[0], Element) else None
        name = x.name if x else ""
        if x is part:
            stays = True
        elif part.name == "article":
            # Beside an article stand its title, other articles and longer texts, but also a page's small print.
            stays = linked <= size / 2 and (name == "article" or name in HEADINGS) or x is not None and worth(x) >= least or name not in BOXES and size > 80 and linked < size / 4
        else:
            stays = linked <= size / 2 or name in HEADINGS
        beside += run if stays else []
    part.above.inside = beside
    return " ".join(blocks(part.above))


def extract_pages(pages: DataFrame, html: str = "html", text: str = "text") -> DataFrame:
    """Adds `text`, the main text of the whole page, to every row of `pages`,
    in place of a column of that name."""
    pages = pages.drop(*[text] if text != html else [])
    at, schema = pages.columns.index(html), T.StructType([*pages.schema.fields, T.StructField(text, T.StringType())])

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = pa.array(map(main_text, batch.column(at).to_pylist()), pa.string())
            yield pa.RecordBatch.from_arrays([*batch.columns, found], names=schema.names)

    return pages.mapInArrow(extract, schema)


def page_texts(spark: SparkSession, path: str) -> DataFrame:
    """The main text of every page, and its length in characters."""
    pages = spark.read.parquet(f"{path}/pages.parquet").select("page_id", "url", "html")
    return extract_pages(pages).select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))
