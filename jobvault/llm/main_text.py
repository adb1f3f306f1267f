"""The main text of web pages, told from menus and notices by the ratios of their tag paths.

Every block of text hangs on a path of tags from the root. Articles put much text
and punctuation on few paths, whereas menus, teasers and notices spread little text over
many blocks. Both are added up per path, divided by its blocks and fused into one
ratio. It is smoothed with the level of the text in the same container (an
article is one), so a heading or a short list goes with the paragraphs around
it. Paths that reach a share of the page's level are kept.

Elements that never belong to an article by their name or class take no part.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from html import unescape

import pyarrow as pa
from pyspark.sql import DataFrame

from jobvault.llm.carried import carried

#: Share of the level of the page's text that a path has to reach.
THRESHOLD = 0.2

# Elements whose content is no text of the page; up to their end tag nothing else is read.
_RAW = {"script", "style", "title", "textarea", "iframe", "noscript", "noembed", "noframes", "template", "svg", "math", "object", "video", "audio", "canvas"}
# Elements outside any article.
_ASIDE = {"nav", "footer", "aside", "form", "dialog", "menu", "select", "button", "fieldset"}
# The same, as words of a class, an id or a role.
_ASIDE_WORDS = {
    "ad", "ads", "advert", "advertisement", "adverts", "advertising", "sponsor", "sponsored", "promo", "promotion", "banner",
    "nav", "navbar", "navigation", "menu", "breadcrumb", "breadcrumbs", "pagination", "pager", "toolbar",
    "footer", "sidebar", "aside", "complementary", "contentinfo", "widget", "related", "recommended",
    "cookie", "cookies", "consent", "gdpr", "notice", "popup", "modal", "newsletter", "subscribe", "subscription", "signup", "login", "paywall",
    "share", "sharing", "social", "comment", "comments", "commentlist", "disqus", "respond", "replies",
}
# Page heads, unless an article holds them.
_HEAD_WORDS = {"header", "masthead", "topbar"}

# Elements within a line of text; all others end a block.
_INLINE = {
    "a", "abbr", "acronym", "b", "bdi", "bdo", "big", "cite", "code", "data", "del", "dfn", "em", "font", "i", "img", "ins", "kbd", "label", "mark",
    "q", "rp", "rt", "ruby", "s", "samp", "small", "span", "strike", "strong", "sub", "sup", "time", "tt", "u", "var", "wbr", "br", "nobr", "input",
}
_EMPTY = {"area", "base", "col", "embed", "hr", "link", "meta", "param", "source", "track", "basefont", "frame"}
# Blocks that belong to the text around them; the rest are containers.
_TEXTUAL = {"p", "h1", "h2", "h3", "h4", "h5", "h6", "li", "ul", "ol", "dl", "dt", "dd", "blockquote", "pre", "table", "thead", "tbody", "tfoot", "tr", "td", "th", "caption", "figure", "figcaption", "address", "hgroup", "details", "summary", "center"}
# Open elements that a start tag ends, and the elements at which looking for them stops.
_ENDS = {"li": {"li"}, "dt": {"dt", "dd"}, "dd": {"dt", "dd"}, "tr": {"tr", "td", "th"}, "td": {"td", "th"}, "th": {"td", "th"}, "option": {"option"}}
_SCOPE = {"ul", "ol", "dl", "table", "div", "section", "article", "main", "body"}

_TAG = re.compile(
    r"""<!--.*?(?:-->|\Z)|<(/?)([a-zA-Z][^\s/>]*)((?:=\s*"[^"]*"|=\s*'[^']*'|[^>])*+)>|<[!?/][^>]*(?:>|\Z)""",
    re.DOTALL,
)
_NAMES = re.compile(r"""\b(?:class|id|role)\s*=\s*("[^"]*"|'[^']*'|[^\s"'>]+)""", re.IGNORECASE)
_HIDDEN = re.compile(r"""(?:^|\s)hidden(?:\s|=|/|$)|display\s*:\s*none""", re.IGNORECASE)
_WORD = re.compile(r"[a-z]+")
_PUNCTUATION = re.compile(r"[.,;:!?…。、，；：！？،؛؟।]")


@dataclass
class Block:
    """A block of text: its path, the container's path, whether an article holds it, and characters outside links."""

    path: str
    container: str
    in_article: bool
    text: str
    unlinked: int


@dataclass
class _Open:
    """An open element with what holds for all text below it."""

    tag: str
    path: str
    container: str
    aside: bool
    in_article: bool


def _enter(up: _Open, tag: str, attributes: str) -> _Open:
    names = " ".join(x.strip("\"'") for x in _NAMES.findall(attributes)).lower() if attributes else ""
    words = set(_WORD.findall(names))
    in_article = up.in_article or tag in ("article", "main")
    aside = up.aside or tag in _ASIDE or (tag != "body" and not words.isdisjoint(_ASIDE_WORDS))
    if not in_article:
        aside = aside or tag == "header" or not words.isdisjoint(_HEAD_WORDS)
    if attributes and _HIDDEN.search(attributes):
        aside = True
    path = f"{up.path}/{tag}"
    if tag in _TEXTUAL or up.in_article:
        return _Open(tag, path, up.container, aside, in_article)
    path += f".{names}" if names else ""
    return _Open(tag, path, path, aside, in_article)


def text_blocks(html: str) -> list[Block]:
    """All blocks of text that may belong to an article, in page order."""
    out: list[Block] = []
    stack = [_Open("", "", "", False, False)]
    line: list[str] = []
    linked, link_from, at = 0, -1, 0
    length = 0

    def flush() -> None:
        nonlocal linked, link_from, length
        if line:
            top = stack[-1]
            if not top.aside and (text := " ".join("".join(line).split())):
                over = linked + (length - link_from if link_from >= 0 else 0)
                out.append(Block(top.path, top.container, top.in_article, text, max(0, len(text) - over)))
            line.clear()
        linked, length = 0, 0
        link_from = 0 if link_from >= 0 else -1

    def read(start: int, end: int) -> None:
        nonlocal length
        if end > start:
            text = html[start:end]
            line.append(unescape(text) if "&" in text else text)
            length += len(line[-1])

    while tag := _TAG.search(html, at):
        read(at, tag.start())
        at = tag.end()
        if not tag[2]:
            continue
        closing, name = bool(tag[1]), tag[2].lower()
        if name in _INLINE:
            if name == "br":
                line.append(" ")
            elif name == "a":
                if link_from >= 0:
                    linked += length - link_from
                link_from = -1 if closing else length
            continue
        if name in _RAW:
            if not closing and not tag[3].endswith("/"):
                end = re.compile(rf"</{re.escape(name)}\s*>", re.IGNORECASE).search(html, at)
                at = end.end() if end else len(html)
            continue
        flush()
        if name in _EMPTY:
            continue
        if closing:
            depth = next((k for k in range(len(stack) - 1, 0, -1) if stack[k].tag == name), 0)
            if depth:
                del stack[depth:]
            continue
        if stack[-1].tag == "p":
            stack.pop()
        for k in range(len(stack) - 1, 0, -1):
            if stack[k].tag in _ENDS.get(name, ()):
                del stack[k:]
            elif stack[k].tag in _SCOPE:
                break
        link_from = -1
        stack.append(_enter(stack[-1], name, tag[3]))
    read(at, len(html))
    flush()
    return out


def main_text(html: str | None) -> str:
    """The blocks of the page's article, joined by empty lines."""
    blocks = text_blocks(html or "")
    if any(b.in_article for b in blocks):
        blocks = [b for b in blocks if b.in_article]
    if not blocks:
        return ""
    # Characters outside links, punctuation marks and blocks of each path.
    sums: dict[str, list[int]] = defaultdict(lambda: [0, 0, 0])
    for b in blocks:
        marks = len(_PUNCTUATION.findall(b.text)) if b.unlinked else 0
        for k, x in enumerate((b.unlinked, marks, 1)):
            sums[b.path][k] += x
    ratio = {path: chars / n * (1 + marks / n) ** 0.5 for path, (chars, marks, n) in sums.items()}

    def level(some: list[Block]) -> float:
        """The ratio at which their text stands, on average over its characters."""
        return sum(ratio[b.path] * b.unlinked for b in some) / max(1, sum(b.unlinked for b in some))

    containers: dict[str, list[Block]] = defaultdict(list)
    for b in blocks:
        containers[b.container].append(b)
    around = {name: level(some) for name, some in containers.items()}
    least = THRESHOLD * level(blocks)
    return "\n\n".join(b.text for b in blocks if (ratio[b.path] + around[b.container]) / 2 >= least)


def _extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for k in range(0, len(batch), 500):
            part = batch.slice(k, 500)
            texts = [main_text(html.as_py()) for html in part.column("html")]
            columns = [*part.columns[:-1], pa.array(texts, pa.string()), pa.array([len(t) for t in texts], pa.int64())]
            yield pa.RecordBatch.from_arrays(columns, names=[*part.schema.names[:-1], "text", "n_chars"])


def extract_main_text(pages: DataFrame) -> DataFrame:
    """``pages`` with the main text of ``html``: ``text`` and ``n_chars``, its characters.

    Character references are decoded and white space within a block becomes one
    space; blocks are joined by an empty line. A null or empty page, and one
    without an article, gives an empty text. Other columns stay, except that
    ``text`` and ``n_chars`` are replaced; ``html`` goes. Repeated rows stay. A
    page is read whole by one task, which needs a few times its size.
    """
    names, columns, schema = carried(pages, ("html", "text", "n_chars"))
    texts = pages.select(*columns, "html").mapInArrow(_extract, ", ".join([*schema, "text string, n_chars bigint"]))
    return texts.toDF(*names, "text", "n_chars")
