"""Tokenise HTML into a flat sequence of tag and text tokens, each linked to its enclosing element.

Malformed markup is tolerated: missing end tags are inferred and unmatched ones are ignored.
"""

import re
from collections import Counter
from html import unescape
from typing import NamedTuple

MARKUP_PATTERN = re.compile(
    r"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<(/?)([A-Za-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.S,
)
ATTRIBUTE_PATTERN = re.compile(r"""([^\s=/]+)(?:\s*=\s*("[^"]*"|'[^']*'|\S*))?""")
NAME_PART_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+")
# No code point needs more than eight digits, and Python rejects integer strings with thousands of digits.
LONG_CHAR_REF_PATTERN = re.compile("&#0*([0-9]{1,8})[0-9]*")

# HTML element categories: not rendered as text, void (no end tag), and block-level.
NON_RENDERED_TAGS = {
    "script",
    "style",
    "title",
    "textarea",
    "noscript",
    "template",
    "iframe",
}
NON_RENDERED_END_PATTERNS = {
    name: re.compile(rf"</{name}\b[^>]*>?|\Z", re.I) for name in NON_RENDERED_TAGS
}
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
BLOCK_TAGS = frozenset(
    """address article aside blockquote body br caption center dd details dialog div dl dt fieldset figcaption figure
    footer form h1 h2 h3 h4 h5 h6 header hgroup hr html li main menu nav ol p pre section summary table tbody td tfoot
    th thead tr ul""".split()
)
CONTAINER_TAGS = frozenset("article body div main td".split())
# The open blocks that each start tag implicitly closes, in addition to any open paragraph.
IMPLIED_END_TAGS = {
    "li": {"li"},
    "dd": {"dd", "dt"},
    "dt": {"dd", "dt"},
    "td": {"td", "th"},
    "th": {"td", "th"},
}
IMPLIED_END_TAGS["tr"] = {"td", "th", "tr"}
HEADINGS = {"h1": 2, "h2": 1, "h3": 1}
# Names such as `has-comments` or `tag-social` describe an element's contents, not its purpose.
MODIFIER_PREFIXES = ("has-", "with-", "tag-", "category-")


class Element:
    """An HTML element, numbered in document order, with its nearest `block`, `container` and `article` (self included).

    `hints` maps each class, id and role keyword to its source attribute. After parsing, the counts, `has_article` and
    `heading` (2 for a title, 1 for a subheading) are aggregated over the element and its descendants.
    """

    def __init__(
        self,
        index: int,
        name: str,
        parent: "Element | None",
        attributes: str = "",
        position: int = 0,
    ):
        hints = self.hints = _extract_hints(attributes) if attributes else {}
        self.number = index
        self.last_descendant = index
        self.name = name
        self.parent = parent
        self.position = position
        self.heading = HEADINGS.get(name, 0)
        self.has_article = name in ("article", "main") or "role" in (
            hints.get("article"),
            hints.get("main"),
        )
        self.block = name if name in BLOCK_TAGS else parent.block
        self.container = self if name in CONTAINER_TAGS else parent.container
        self.article = self if self.has_article else parent and parent.article
        self.in_link = name == "a" or bool(parent and parent.in_link)
        self.links = int(name == "a")
        self.words = 0
        self.link_words = 0

    def holds(self, other: "Element") -> bool:
        """Return whether `other` is this element or one of its descendants."""
        return self.number <= other.number <= self.last_descendant


class Token(NamedTuple):
    """Either a tag, such as `p` or `/p`, or a run of `text` with its word count in `words`."""

    position: int
    element: Element
    tag: str = ""
    text: str = ""
    words: int = 0


class Page(NamedTuple):
    """A parsed page: its elements, root first, and its tokens."""

    elements: list[Element]
    tokens: list[Token]


def _extract_hints(attributes: str) -> dict[str, str]:
    hints = {}
    for name, value in ATTRIBUTE_PATTERN.findall(attributes):
        name, value = name.lower(), value.strip("\"'")
        if name in ("class", "id", "role"):
            labels = (
                label
                for label in value.split()
                if not label.startswith(MODIFIER_PREFIXES)
            )
            hints.update(
                (part.lower(), name)
                for label in labels
                for part in NAME_PART_PATTERN.findall(label)
            )
        elif name == "hidden" or (
            name == "style" and "display:none" in value.replace(" ", "")
        ):
            hints["hidden"] = "style"
    return hints


class _PageParser:
    """Tracks open elements and collects tokens while a page is parsed."""

    def __init__(self):
        self.current = Element(0, "body", None)
        self.elements = [self.current]
        self.tokens = []
        self._open = Counter()

    def text(self, position: int, text: str) -> None:
        if "&" in text:
            text = unescape(LONG_CHAR_REF_PATTERN.sub(r"&#\1", text))
        word_count = len(text.split())
        self.tokens.append(Token(position, self.current, "", text, word_count))
        if word_count > 1 or any(map(str.isalnum, text)):
            self.current.words += word_count
            self.current.link_words += word_count * self.current.in_link

    def start(self, position: int, name: str, attributes: str) -> None:
        if name in BLOCK_TAGS and name != "br":
            while (
                self.current.block == "p"
                or self.current.block in IMPLIED_END_TAGS.get(name, ())
            ):
                self.end(position, self.current.block)
        if name not in VOID_TAGS and not (
            attributes.endswith("/") and name not in BLOCK_TAGS and name != "a"
        ):
            self.current = Element(
                len(self.elements), name, self.current, attributes, position
            )
            self.elements.append(self.current)
            self._open[name] += 1
        self.tokens.append(Token(position, self.current, name))

    def end(self, position: int, name: str) -> None:
        closed = self.current
        while self._open[name]:
            closed, self.current = self.current, self.current.parent
            self._open[closed.name] -= 1
            if closed.name == name:
                break
        self.tokens.append(Token(position, closed, "/" + name))


def _aggregate_child_counts(elements: list[Element]) -> None:
    for element in reversed(elements[1:]):
        parent = element.parent
        parent.words += element.words
        parent.link_words += element.link_words
        parent.links += element.links
        parent.last_descendant = max(parent.last_descendant, element.last_descendant)
        parent.heading = max(parent.heading, element.heading)
        parent.has_article |= element.has_article


def tokenise(html: str) -> Page:
    """Parse HTML into elements and tokens, skipping comments, scripts and styles."""
    parser, position = _PageParser(), 0
    while match := MARKUP_PATTERN.search(html, position):
        if match.start() > position:
            parser.text(position, html[position : match.start()])
        slash, name, attributes = match.groups("")
        name, position = name.lower(), match.end()
        if slash:
            parser.end(match.start(), name)
        elif name in NON_RENDERED_TAGS:
            position = (
                position
                if attributes.endswith("/")
                else NON_RENDERED_END_PATTERNS[name].search(html, position).end()
            )
        elif name:
            parser.start(match.start(), name, attributes)
    parser.text(position, html[position:])
    _aggregate_child_counts(parser.elements)
    return Page(parser.elements, parser.tokens)
