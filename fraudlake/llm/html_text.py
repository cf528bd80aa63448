"""Main text of web pages by composite text density."""

from __future__ import annotations

import re
from html import unescape
from math import e, log

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Tags, comments and declarations; an attribute value may hold ">".
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>|<(/?)([a-zA-Z][^\s/>]*+)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>=]|=)*+)>""", re.S
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*(?:"([^"]*)"|'([^']*)'|([^\s"'>]+))""", re.I)

VOID = frozenset("area base br col embed hr img input link meta source track wbr".split())
BLOCKS = frozenset(
    "address article aside blockquote body center dd details dialog div dl dt fieldset figcaption figure "
    "footer form h1 h2 h3 h4 h5 h6 header hr html li main nav ol p pre section summary table tbody tfoot "
    "thead tr ul".split()
)
TEXT_BLOCKS = frozenset("p h1 h2 h3 h4 h5 h6 li dt dd pre blockquote tr summary figcaption".split())
# An article may hold these, but is none of them.
PARTS = frozenset("blockquote details dl figure ol pre section table tbody tfoot thead tr ul li dd td th".split())
# Content of these is not text of the page.
HIDDEN = frozenset("head script style noscript template iframe object svg canvas audio video textarea title".split())
RAW = frozenset("script style textarea title iframe noscript template".split())
IN_HEAD = frozenset("base link meta noscript script style template title".split())
BOILERPLATE = frozenset("nav footer aside button select menu dialog".split())
# Words in a class, id or role: what readers and advertisers add, what surrounds an article, and what may
# also name a part of one when it is joined to other words, as in "share-price".
_ADDED = re.compile(r"ads?|advert\w*|sponsor\w*|comments?|replies|respond|disqus", re.I)
_AROUND = re.compile(
    r"promo\w*|cookies?|consent|popup|modal|breadcrumbs?|sidebar|footer|masthead|newsletter|subscribe|contentinfo|"
    r"complementary|navigation",
    re.I,
)
_PERHAPS = re.compile(
    r"banner|notice|nav\w*|menu|side|widget|related|recommend\w*|share|sharing|social|login|search", re.I
)
ADDED, AROUND, PERHAPS = 3, 2, 1
# With less other text than this for each link, an element is made of links.
CHARS_PER_LINK = 20
_CONTENT = re.compile(r"(?:^|[\s_-])(?:article|main|content|post|entry|story)(?:$|[\s_-])", re.I)
# An opening tag on the left ends an open element on the right.
_ENDS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "tr": {"tr", "td", "th"},
    "td": {"td", "th"},
    "th": {"td", "th"},
    "option": {"option"},
}
_SCOPES = {"li": {"ul", "ol"}, "dt": {"dl"}, "dd": {"dl"}, "tr": {"table"}, "td": {"tr", "table"}, "th": {"tr", "table"}}


class Node:
    __slots__ = ("tag", "parts", "skip", "doubt", "named", "chars", "tags", "link_chars", "link_tags", "density", "total", "up")

    def __init__(self, tag: str, skip: bool = False, doubt: int = 0, up: Node | None = None):
        self.tag, self.parts, self.skip, self.doubt, self.up = tag, [], skip, doubt, up
        self.named = False  # whether its class, id or role says that it holds the content

    def inner(self) -> list[Node]:
        """Elements directly inside that may hold text of the article."""
        return [p for p in self.parts if isinstance(p, Node) and not p.skip]


def parse(html: str) -> Node:
    """The element tree; elements left open are closed where a browser would close them."""
    root = Node("html")
    stack, at, size = [root], 0, len(html)
    last = html.rfind(">")
    while at < size:
        found = _MARKUP.search(html, at) if at <= last else None
        if not found:
            _add_text(stack, html[at:].split("<!--")[0])
            break
        if found.start() > at:
            _add_text(stack, html[at : found.start()])
        at = found.end()
        closing, tag, rest = found.groups()
        if not tag:
            continue
        tag = tag.lower()
        if closing:
            _close(stack, {tag}, set())
        elif tag != "html":
            if stack[-1].tag == "head" and tag not in IN_HEAD:
                stack.pop()
            if tag in BLOCKS:
                _close(stack, {"p"}, BLOCKS - {"p"})
            if tag in _ENDS:
                _close(stack, _ENDS[tag], _SCOPES.get(tag, set()))
            node = Node(tag, _surrounds(tag, stack), _doubtful(tag, rest, stack), stack[-1])
            if tag == "div" and rest:
                node.named = any(_CONTENT.search(" ".join(filter(None, m))) for m in _NAMES.findall(rest))
            stack[-1].parts.append(node)
            if tag in RAW:
                end = re.compile(rf"</{re.escape(tag)}\b[^>]*>", re.I).search(html, at)
                at = end.end() if end else size
            elif tag not in VOID and not rest.endswith("/"):
                stack.append(node)
    return root


def _add_text(stack: list[Node], text: str) -> None:
    """Add text to the innermost open element; a head holds none, so text ends it."""
    if stack[-1].tag == "head" and text.strip():
        stack.pop()
    stack[-1].parts.append(unescape(text))


def _close(stack: list[Node], tags: set[str] | frozenset, scope: set[str] | frozenset) -> None:
    """Close the innermost open element in ``tags``, unless one in ``scope`` comes first."""
    for i in range(len(stack) - 1, 0, -1):
        if stack[i].tag in tags:
            del stack[i:]
            return
        if stack[i].tag in scope:
            return


def _surrounds(tag: str, stack: list[Node]) -> bool:
    """Whether an element is hidden, or part of the page around the article."""
    if tag == "header":
        return not any(n.tag in ("article", "main") for n in stack)
    return tag in HIDDEN or tag in BOILERPLATE


def _doubtful(tag: str, rest: str, stack: list[Node]) -> int:
    """How surely a form or an element's names mark it as no part of the article; 0 for not at all.

    Headings, and sections of an article, are named after their subject.
    """
    if tag == "form":
        return ADDED
    if not rest or tag in ("html", "body", "article", "main", "h1", "h2", "h3", "h4", "h5", "h6"):
        return 0
    doubt = 0
    for name in " ".join(" ".join(found) for found in _NAMES.findall(rest)).split():
        words = re.split("[_-]+", name)
        if any(map(_ADDED.fullmatch, words)):
            return ADDED
        if any(map(_AROUND.fullmatch, words)) or _PERHAPS.fullmatch(name):
            doubt = AROUND
        elif any(map(_PERHAPS.fullmatch, words)):
            doubt = max(doubt, PERHAPS)
    return 0 if tag == "section" and any(n.tag == "article" for n in stack) else doubt


def _of_links(tag: str, plain: int, linked: int, links: int) -> bool:
    """Whether an element consists of links, by its characters outside and inside them."""
    prose = tag in TEXT_BLOCKS or tag in PARTS
    return linked > 0 and (linked >= plain or (not prose and plain <= CHARS_PER_LINK * links))


def _settle(root: Node) -> None:
    """Skip the elements in doubt, except those round the article and those that are part of it.

    The article is the ``article`` or ``main`` with the most text, where each
    doubt above it counts against it, as comments may be articles too. Inside
    it a name that may also be a subject needs a second sign: the element
    consists of links. What holds most of the text stays, comments aside. On a
    page without such an element, the whole page is judged like an article.
    """
    order = [root]
    for node in order:
        order.extend(node.inner())
        node.tags = (node.up.tags if node.up else 0) + bool(node.doubt)
    for node in reversed(order):
        children = node.inner()
        own = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        node.chars = own + sum(c.chars for c in children if c.doubt != ADDED)
        link = node.tag == "a"
        plain, linked = own + sum(c.total for c in children), sum(c.link_chars for c in children)
        node.total, node.link_chars = (0, plain + linked) if link else (plain, linked)
        node.link_tags = link + sum(c.link_tags for c in children)
    articles = [n for n in order if n.tag in ("article", "main") and n.chars]
    article = max(articles, key=lambda n: n.chars / 10 ** min(n.tags, 9), default=root)
    if article.tag == "main":
        parts = [n for n in articles if n.tag == "article" and not n.doubt and 2 * n.chars >= article.chars and article in _above(n)]
        article = parts[0] if parts else article
    if articles:
        for node in (article, *_above(article)):
            node.doubt = 0
    inside = {article}
    for node in order:
        if node.up in inside:
            inside.add(node)
        node.skip = bool(node.doubt)
        if node.doubt and node in inside:
            most = 2 * node.total > article.total and (node.doubt != ADDED or not articles)
            named_only = node.doubt == PERHAPS and not _of_links(node.tag, node.total, node.link_chars, node.link_tags)
            node.skip = not (most or named_only)


def _above(node: Node) -> list[Node]:
    """The elements around a node, innermost first."""
    found = []
    while node.up:
        node = node.up
        found.append(node)
    return found


def _measure(root: Node) -> None:
    """Characters, tags and links of every element, children before parents."""
    order = [root]
    for node in order:
        order.extend(node.inner())
    body = order[0]
    for node in reversed(order):
        children = node.inner()
        own = sum(len("".join(p.split())) for p in node.parts if isinstance(p, str))
        node.chars = own + sum(c.chars for c in children)
        node.tags = sum(c.tags + 1 for c in children)
        link = node.tag == "a"
        node.link_chars = node.chars if link else sum(c.link_chars for c in children)
        node.link_tags = sum(c.link_tags + (c.tag == "a") for c in children)
    share = body.link_chars / max(body.chars, 1)
    for node in order:
        node.density = _density(node, share)
    for node in order:
        # a paragraph is content, never the container of an article
        whole = node.tag in BLOCKS and node.tag not in TEXT_BLOCKS
        node.total = sum(p.density for p in node.inner() if p.tag in BLOCKS) if whole else 0.0


def _density(node: Node, share: float) -> float:
    """Characters per tag, the less the more of them stand in links."""
    if not node.chars:
        return 0.0
    tags, links, link_tags = max(node.tags, 1), max(node.link_chars, 1), max(node.link_tags, 1)
    plain = max(node.chars - node.link_chars, 1)
    base = log(node.chars / plain * node.link_chars + share * node.chars + e)
    return node.chars / tags * log(1 + node.chars / links * tags / link_tags) / base


def main_node(root: Node) -> tuple[Node, float]:
    """The element whose children's densities have the greatest sum, and the least density above it."""
    best, least = root, root.density
    pending = [(root, root.density)]
    while pending:
        node, path = pending.pop()
        path = min(path, node.density)
        if node.total > best.total:
            best, least = node, path
        pending.extend((p, path) for p in node.inner())
    return best, least


def container(node: Node) -> Node:
    """The article around an element: an ``article``, else ``main``, else what is named or built as one."""
    above = [node, *_above(node)]
    for tag in ("article", "main"):
        found = [n for n in above if n.tag == tag]
        if found:
            return found[-1]
    whole = [n for n in above if n.tag not in PARTS]
    return next((n for n in whole if n.named), whole[0])


def blocks(node: Node, out: list[list[str]]) -> None:
    """Texts of the block elements below a node, in page order."""
    pending: list = [node]
    while pending:
        part = pending.pop()
        if isinstance(part, str):
            out[-1].append(part)
        elif part is None:
            out.append([])
        elif not part.skip:
            if part.tag in BLOCKS:
                out.append([])
                pending.append(None)
            elif part.tag in ("br", "td", "th"):
                out[-1].append(" ")
            pending.extend(reversed(part.parts))


def extract(html: str | None) -> str:
    """The article of a page: its blocks in order, white space inside each made one space."""
    if not html:
        return ""
    root = parse(html)
    _settle(root)
    _measure(root)
    best, least = main_node(root)
    article = container(best)
    _skip_menus(article)
    out: list[list[str]] = [[]]
    for node in _content(article, least):
        out.append([])
        blocks(node, out)
    texts = (" ".join("".join(b).split()) for b in out)
    return "\n\n".join(t for t in texts if t)


def _skip_menus(article: Node) -> None:
    """Skip what consists of links directly inside an article that only density found, as it may be the whole body."""
    if article.tag in ("article", "main") or article.named:
        return
    pending = [article]
    for node in pending:
        inner = node.inner()
        if node.tag == "html" or len(inner) == 1:
            pending.extend(inner)
        for part in inner:
            menu = _of_links(part.tag, part.chars - part.link_chars, part.link_chars, part.link_tags)
            part.skip = menu and part.tag in BLOCKS and part.tag not in TEXT_BLOCKS and 2 * part.chars < article.chars


def _content(best: Node, least: float) -> list[Node]:
    """The article and what stands beside its path to the body, if at least as dense, in page order."""
    before: list[Node] = []
    after: list[Node] = []
    node = best
    while node.up:
        beside = node.up.inner()
        at = beside.index(node)
        dense = [p.tag in BLOCKS and p.chars > 0 and (p.density >= least or p.tag in ("h1", "h2")) for p in beside]
        before = [p for p, ok in zip(beside[:at], dense) if ok] + before
        after += [p for p, ok in zip(beside[at + 1 :], dense[at + 1 :]) if ok]
        node = node.up
    return [*before, best, *after]


def extract_pages(pages: DataFrame, keep: tuple[str, ...] = ("page_id", "url")) -> DataFrame:
    """Add ``text`` and ``n_chars`` to the ``keep`` columns of pages.

    Menus, headers, footers, sidebars, notices, adverts, forms, scripts and
    reader comments are left out by element and by the words in class, id and
    role, unless they hold the article or the name fits a part of it. Density
    finds the article, of which all the rest stays, and decides on what stands
    outside it. A null or empty page has an empty text. Every input row gives
    one row.
    """

    @F.pandas_udf("string")
    def main_text(html: pd.Series) -> pd.Series:
        return html.map(extract, na_action=None)

    kept = [c for c in keep if c not in ("text", "n_chars")]
    made = pages.select(*kept, main_text("html").alias("text"))
    return made.withColumn("n_chars", F.char_length("text").cast("long"))
