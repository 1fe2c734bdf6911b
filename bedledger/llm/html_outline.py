"""Parse an HTML page, even a malformed one, into layout nodes and text blocks.

A node is a layout element, such as a `div`, or a text block that has a class or id. Plain
paragraphs and headings belong to their enclosing node. Nodes are keyed by their path from the
root, so the same layout position has the same key on every page of a site.
"""

import functools
import re
from dataclasses import dataclass, field
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# HTML elements, grouped by their role in text extraction.
_LAYOUT_TAGS = frozenset(
    "article aside center details dialog div dl fieldset figure footer form header main menu nav "
    "ol section table td ul".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    "address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup legend li p pre summary "
    "tbody tfoot th thead tr".split()
)
_WIDGET_TAGS = frozenset(
    "audio button canvas datalist label object select svg template video".split()
)
_RAW_TEXT_TAGS = "iframe noembed noframes noscript script style textarea title".split()
# Tag -> (open tags that it implicitly closes, container tags that stop the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dd": ({"dd", "dt"}, {"dl"}),
    "dt": ({"dd", "dt"}, {"dl"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "tr": ({"tr"}, {"table"}),
}
# Tags, and keywords in a class, id or role, that mark an element as boilerplate.
_BOILERPLATE_TAGS = _WIDGET_TAGS | {"aside", "dialog", "footer", "form", "menu", "nav"}
_BOILERPLATE_WORDS = frozenset(
    "ad ads advert advertisement adverts banner breadcrumb breadcrumbs comment comments "
    "complementary consent contentinfo cookie cookies footer masthead menu modal nav navbar "
    "navigation newsletter notice pagination popup promo related replies reply share sharing "
    "sidebar social sponsor sponsored subscribe".split()
)

_MARKUP = re.compile(
    r"""<(?:(/?)([A-Za-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)"""
    r"|!--(?:-?>|.*?(?:--!?>|\Z))|[!?/][^>]*+(?:>|\Z))",
    re.DOTALL,
)
_RAW_TEXT_ENDS = {
    tag: re.compile(rf"</{tag}(?=[\s/>])|\Z", re.IGNORECASE) for tag in _RAW_TEXT_TAGS
}
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_HIDING_STYLE = re.compile(r"display\s*:\s*none|visibility\s*:\s*hidden")
_MODIFIER_CLASS = re.compile(r"(?<![a-z])(?:has|no|with|without)[-_]\S*")
_OVERLONG_REFERENCE = re.compile(r"&#0*+([0-9]{1,8})?[0-9]*+(?<=[0-9]{9})")
_MAX_STACK_SEARCH_DEPTH = 32


@dataclass(slots=True)
class LayoutNode:
    """A node in a page's layout tree, with the text it directly contains."""

    key: int
    parent: int
    style: str = ""
    is_furniture: bool = False
    is_article: bool = False
    in_article: bool = False
    has_title: bool = False
    children: dict[str, int] = field(default_factory=dict)
    phrases: list[bytes] = field(default_factory=list)
    size: int = 0
    link_size: int = 0


class Outline(NamedTuple):
    """A page's layout nodes, parents first, and its (node index, text) blocks in document order."""

    branches: list[LayoutNode]
    blocks: list[tuple[int, bytes]]


def read_outline(html: str, site: str) -> Outline:
    """Parse a page, dropping scripts, styles and comments and decoding character references."""
    parser, position = _OutlineParser(site), 0
    html = html.removeprefix("\N{BYTE ORDER MARK}")
    while markup := _MARKUP.search(html, position):
        if markup.start() > position:
            parser.add_text(html[position : markup.start()])
        position = markup.end()
        closing, tag, attributes = markup.groups("")
        tag = tag.lower()
        if closing:
            parser.end(tag)
        elif tag not in _RAW_TEXT_ENDS:
            parser.start(tag, attributes)
        elif not attributes.endswith("/"):
            position = _RAW_TEXT_ENDS[tag].search(html, position).start()
    parser.add_text(html[position:])
    parser.end_block()
    return Outline(parser.branches, parser.blocks)


class _OutlineParser:
    def __init__(self, site: str):
        self.branches = [LayoutNode(xxh3_64_intdigest(site), parent=-1)]
        self.blocks: list[tuple[int, bytes]] = []
        self._open = [("", 0)]
        self._open_count = dict.fromkeys(
            _LAYOUT_TAGS | _TEXT_BLOCK_TAGS | _WIDGET_TAGS, 0
        )
        self._pending: list[bytes] = []
        self._in_link = False

    def start(self, tag: str, attributes: str) -> None:
        if tag in self._open_count:
            if not (tag in _WIDGET_TAGS and attributes.endswith("/")):
                self._start_block(tag, attributes)
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br":
            self._pending.append(b" ")
        elif tag == "hr":
            self.end_block()

    def end(self, tag: str) -> None:
        if self._open_count.get(tag):
            self.end_block()
            closed_tag, self._in_link = "", False
            while closed_tag != tag:
                closed_tag, _ = self._open.pop()
                self._open_count[closed_tag] -= 1
        elif tag == "a":
            self._in_link = False
        elif tag == "p":
            self.end_block()

    def add_text(self, raw: str) -> None:
        if "&#" in raw:
            raw = _OVERLONG_REFERENCE.sub(r"&#0\1", raw)
        text = unescape(raw).encode()
        self._pending.append(text)
        if phrase := text.strip():
            node = self.branches[self._open[-1][1]]
            node.phrases.append(phrase)
            node.size += len(phrase)
            node.link_size += len(phrase) * self._in_link

    def end_block(self) -> None:
        if self._pending:
            self.blocks.append((self._open[-1][1], b"".join(self._pending)))
            self._pending.clear()

    def _start_block(self, tag: str, attributes: str) -> None:
        self.end_block()
        if self._open[-1][0] == "p" and tag not in _WIDGET_TAGS:
            self.end("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[tag])
        style = _parse_style(tag, attributes)
        index = self._open[-1][1]
        parent = self.branches[index]
        ordinal = parent.children[style.name] = parent.children.get(style.name, 0) + 1
        if style.name not in _TEXT_BLOCK_TAGS or style.is_furniture:
            # Layout elements without a class or id can only be distinguished by sibling order.
            path_segment = f"{tag}:{ordinal}" if style.name == tag else style.name
            node = LayoutNode(
                xxh3_64_intdigest(path_segment, parent.key),
                parent=index,
                style=style.name,
                is_furniture=style.is_furniture
                or (tag == "header" and not parent.in_article),
                is_article=style.is_article,
                in_article=style.is_article or parent.in_article,
            )
            index = len(self.branches)
            self.branches.append(node)
        self.branches[index].has_title |= tag == "h1"
        self._open.append((tag, index))
        self._open_count[tag] += 1

    def _end_sibling(self, siblings: set[str], containers: set[str]) -> None:
        for tag, _ in self._open[:-_MAX_STACK_SEARCH_DEPTH:-1]:
            if tag in siblings:
                self.end(tag)
            if tag in siblings or tag in containers:
                return


class _ElementStyle(NamedTuple):
    name: str
    is_furniture: bool
    is_article: bool


@functools.lru_cache(maxsize=4096)
def _parse_style(tag: str, attributes: str) -> _ElementStyle:
    """Return an element's style name and its boilerplate and article flags.

    The name joins the tag with the words in its class, id and role, ignoring their digits.
    """
    attrs = {
        name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes.lower())
    }
    labels = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
    words = re.findall(r"[^\W\d_]+", labels)
    is_hidden = "hidden" in attrs or bool(_HIDING_STYLE.search(attrs.get("style", "")))
    base_labels = _MODIFIER_CLASS.sub("", labels)
    has_boilerplate_label = not _BOILERPLATE_WORDS.isdisjoint(
        re.split(r"[\W_]+", base_labels)
    )
    return _ElementStyle(
        ".".join([tag, *words]),
        is_furniture=is_hidden or has_boilerplate_label or tag in _BOILERPLATE_TAGS,
        is_article=tag in ("article", "main")
        or attrs.get("role") in ("article", "main"),
    )
