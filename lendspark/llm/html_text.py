"""Main text of web pages by scoring the elements of the page tree."""

from __future__ import annotations

import re
from collections.abc import Sequence
from html.parser import HTMLParser

import pyarrow as pa
from pyspark.sql import DataFrame

from lendspark.llm.batches import add_text_columns

# Elements that stand inside a line of text; all others begin a new block.
INLINE = frozenset(
    "a abbr acronym b bdi bdo big br cite code data del dfn em font i img ins kbd label mark nobr q ruby rb rp rt s samp "
    "small span strike strong sub sup time tt u var wbr".split()
)
VOID = frozenset("area base br col embed hr img input link meta param source track wbr".split())
# Elements whose text is never part of an article.
SKIPPED = frozenset(
    "head title script style noscript template nav header footer aside button select textarea input iframe object svg "
    "canvas audio video dialog menu".split()
)
# Words that turn a mark round: an element "with-sidebar" or "no-comments" is often the one around the article.
TURNED = frozenset("with without has no".split())
# An element that may only surround the article is kept if it holds so many times the text that is left without it.
SURROUNDS = 10
# Elements that hold the article whatever their class or id says.
ARTICLE = frozenset("html body main article".split())
# Words in a class, id or role that mark menus, headers, footers, sidebars, notices, adverts, forms and comments.
MARKED = frozenset(
    "ad ads adv advert adverts advertisement advertising advertisements sponsor sponsored promo promotion banner nav navbar "
    "navigation menu breadcrumb breadcrumbs header masthead footer contentinfo complementary sidebar aside cookie cookies "
    "consent gdpr notice notices popup modal overlay newsletter subscribe subscription signup login form search share sharing "
    "social related recommended comment comments commentlist disqus respond replies pagination pager toolbar widget".split()
)
# Elements that an opening tag of the same group ends.
CLOSES = {
    "p": frozenset(["p"]), "li": frozenset(["li"]), "dt": frozenset(["dt", "dd"]), "dd": frozenset(["dt", "dd"]),
    "tr": frozenset(["tr", "td", "th"]), "td": frozenset(["td", "th"]), "th": frozenset(["td", "th"]), "option": frozenset(["option"]),
}
# Elements that are menus as a whole if they consist of links for the most part.
LISTS = frozenset("ul ol dl table".split())
# Share of linked characters from which a part outside the best elements isn't taken.
LINKED = 0.5
# White space in HTML: other spaces, such as the no-break space, are text.
_BLANK = re.compile(r"[ \t\n\r\f]+")
_NAME = re.compile(r"[a-z]+")


class Element:
    """A block element: ``parts`` holds its child elements and its own texts, in page order."""

    __slots__ = ("tag", "parent", "parts", "points", "length", "linked", "doubtful")

    def __init__(self, tag: str, parent: Element | None, doubtful: bool = False) -> None:
        self.tag, self.parent, self.parts, self.doubtful = tag, parent, [], doubtful
        self.points, self.length, self.linked = 0.0, 0, 0


def is_marked(attrs: list[tuple[str, str | None]]) -> tuple[bool, bool]:
    """Whether a class, id or role marks what surrounds an article, and whether one does so only in a turned form."""
    plain = turned = False
    for name, value in attrs:
        if value and name in ("class", "id", "role"):
            for word in value.lower().split():
                parts = _NAME.findall(word)
                if not MARKED.isdisjoint(parts):
                    plain, turned = plain or TURNED.isdisjoint(parts), turned or not TURNED.isdisjoint(parts)
    return plain, turned and not plain


class PageTree(HTMLParser):
    """Builds the tree of block elements, without those that can't belong to an article."""

    def __init__(self) -> None:
        super().__init__(convert_charrefs=True)
        self.root = self.at = Element("html", None)
        self.links = 0
        self.skip: list[str] = []  # the skipped element and elements of the same name inside it
        self.text: list[str] = []
        self.linked = 0

    def end_block(self) -> None:
        """Ends the current run of text and adds it to the open element."""
        text = _BLANK.sub(" ", "".join(self.text)).strip(" ")
        if text:
            self.at.parts.append((text, min(self.linked, len(text))))
        self.text, self.linked = [], 0

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if self.skip:
            if tag == self.skip[0] and tag not in VOID:
                self.skip.append(tag)
            return
        if tag in INLINE and not attrs or tag in ("br", "wbr", "img"):
            self.links += tag == "a"
            if tag == "br":
                self.text.append(" ")
            return
        marked, turned = is_marked(attrs) if attrs and tag not in ARTICLE else (False, False)
        skipped = tag in SKIPPED or marked
        if tag in INLINE:
            if skipped:
                self.skip = [tag]
            else:
                self.links += tag == "a"
            return
        self.end_block()
        if tag not in VOID:
            if "p" == self.at.tag or tag in CLOSES and self.at.tag in CLOSES[tag]:
                self.at = self.at.parent
                if tag == "tr" and self.at.tag == "tr":
                    self.at = self.at.parent
            if skipped:
                self.skip = [tag]
            elif tag not in ("html", "body"):
                element = Element(tag, self.at, turned or tag == "form")
                self.at.parts.append(element)
                self.at = element

    def handle_endtag(self, tag: str) -> None:
        if self.skip:
            if tag == self.skip[0]:
                self.skip.pop()
            elif tag in ("body", "html"):
                self.skip = []
            return
        if tag in INLINE:
            self.links -= tag == "a" and self.links > 0
            return
        self.end_block()
        open_one = self.at
        while open_one is not self.root and open_one.tag != tag:
            open_one = open_one.parent
        if open_one is not self.root:
            self.at = open_one.parent
            self.links = 0

    def handle_data(self, data: str) -> None:
        if not self.skip:
            self.text.append(data)
            if self.links:
                self.linked += len(data)

    def unknown_decl(self, data: str) -> None:
        """Sections such as CDATA are markup."""


def drop_surroundings(root: Element) -> None:
    """Removes doubtful elements, such as forms, but for those that hold nearly all of the page's text."""
    order, stack = [], [root]
    while stack:
        order.append(stack.pop())
        stack.extend(p for p in order[-1].parts if isinstance(p, Element))
    if not any(e.doubtful for e in order):
        return
    # Text that isn't linked and stands in no further doubtful element.
    plain: dict[int, int] = {}
    for element in reversed(order):
        plain[id(element)] = sum(
            (0 if p.doubtful else plain[id(p)]) if isinstance(p, Element) else len(p[0]) - p[1] for p in element.parts
        )
    left, kept = plain[id(root)], set()
    for element in sorted((e for e in order if e.doubtful), key=lambda e: -plain[id(e)]):
        if plain[id(element)] > SURROUNDS * left:
            left += plain[id(element)]
            kept.update(id(e) for e in ancestors(element))
        elif id(element) not in kept:
            element.parts = []


def score_tree(root: Element) -> list[Element]:
    """All elements, each with its text length, link length and points.

    Every run of text earns points for its length and its commas, less the
    share that is linked. Its element gets them whole, the next ancestor half,
    the one above a third, and so on.
    """
    order, stack = [], [root]
    while stack:
        element = stack.pop()
        order.append(element)
        stack.extend(p for p in element.parts if isinstance(p, Element))
    for element in reversed(order):
        holder = element.parent if element.tag in ("p", "pre", "li", "blockquote", "h1", "h2", "h3", "h4", "h5", "h6") else element
        for part in element.parts:
            if isinstance(part, Element):
                element.length += part.length
                element.linked += part.linked
                continue
            text, linked = part
            element.length += len(text)
            element.linked += linked
            points = (len(text) / 100 + text.count(",") + text.count("，")) * (1 - linked / len(text))
            at, share = holder or element, 1
            while at is not None and share <= 5:
                at.points += points / share
                at, share = at.parent, share + 1
    return order


def link_density(element: Element) -> float:
    return element.linked / element.length if element.length else 0.0


def ancestors(element: Element) -> list[Element]:
    """All elements that hold this one, from the page down, and itself."""
    found = [element]
    while found[-1].parent is not None:
        found.append(found[-1].parent)
    return found[::-1]


def main_elements(root: Element) -> list[Element | tuple[str, int]]:
    """The article's elements and texts, in page order.

    Where a page marks articles itself, they are taken whole, with what else stands
    in the smallest container of all of them. Otherwise the element with the
    most points is taken whole, with what else stands on the page. Of the rest,
    only what consists of links for the most part is left out.
    """
    elements = score_tree(root)
    marked = [e for e in elements if e.tag in ("article", "main") and e.length]
    marked = [e for e in marked if link_density(e) < LINKED] or marked
    best = max(marked or elements, key=lambda e: e.points * (1 - link_density(e)))
    whole = [e for e in marked if e.tag == "article"] or [best]
    paths = [ancestors(e) for e in marked or [root]]
    container = [level[0] for level in zip(*paths) if all(e is level[0] for e in level)][-1]
    if container in whole and container is not root:
        return [container]
    opened = {id(e) for w in whole for e in ancestors(w)[:-1]} | {id(container)}
    taken = {id(e) for e in whole} - {id(container)}
    kept, stack = [], [container]
    while stack:
        part = stack.pop()
        if not isinstance(part, Element):
            text, linked = part
            if best is root or linked < LINKED * len(text):
                kept.append(part)
        elif id(part) in taken:
            kept.append(part)
        elif id(part) in opened:
            stack.extend(reversed(part.parts))
        elif link_density(part) < LINKED:
            kept.append(part)
        elif part.tag not in LISTS:
            # A menu may share its element with a part of the article.
            stack.extend(reversed(part.parts))
    return kept


def main_text(html: str | None) -> str:
    """The article of a page: one line per block, in page order; empty if there is none."""
    if not html:
        return ""
    page = PageTree()
    page.feed(html)
    page.close()
    page.end_block()
    drop_surroundings(page.root)
    lines, stack = [], list(reversed(main_elements(page.root)))
    while stack:
        part = stack.pop()
        if isinstance(part, Element):
            stack.extend(reversed(part.parts))
        else:
            lines.append(part[0])
    return "\n".join(lines)


def extract_main_text(pages: DataFrame, html: str = "html", keep: Sequence[str] | None = None) -> DataFrame:
    """Adds ``text``, the main text of each page, and ``n_chars``, its characters.

    A null or empty page, or one without an article, has an empty text and 0
    characters. Markup that is broken or cut off is read as far as it goes.
    Columns named ``text`` or ``n_chars`` are replaced.
    """

    def compute(pages: pa.Array) -> list[pa.Array]:
        texts = [main_text(page) for page in pages.to_pylist()]
        return [pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]

    return add_text_columns(pages, html, "text string, n_chars bigint", compute, keep)
