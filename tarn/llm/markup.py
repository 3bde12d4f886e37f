"""Tokenize an HTML page into block-level tags and text blocks.

A token's id depends on its role, the path of ancestor elements and classes, so the same tag or text
gets different ids in a menu and in an article. The parser accepts any string, even malformed HTML.
"""

import re
from collections import Counter
from collections.abc import Iterator
from html import unescape
from typing import NamedTuple

from xxhash import xxh3_64_intdigest

# Block-level tags: layout containers, text blocks, and boilerplate that never contains the article.
CONTAINERS = frozenset("article center div main section td".split())
_TEXT_BLOCKS = frozenset(
    """address blockquote caption dd details dl dt fieldset figcaption figure h1 h2 h3 h4 h5 h6
    hgroup legend li ol p pre summary table tbody tfoot th thead tr ul""".split()
)
_BOILERPLATE_TAGS = frozenset("aside dialog footer form header menu nav".split())
_BLOCKS = CONTAINERS | _TEXT_BLOCKS | _BOILERPLATE_TAGS

# Inline elements whose content is not rendered as text, and void elements, which have no content.
_WIDGETS = frozenset(
    "audio button canvas label object select svg template video".split()
)
_VOID = frozenset(
    "area base br col embed hr img input link meta source track wbr".split()
)

# Open elements that each start tag implicitly closes, in addition to <p>.
_IMPLIED_END_TAGS = {
    "li": ("li",),
    "dd": ("dd", "dt"),
    "dt": ("dd", "dt"),
    "td": ("td", "th"),
    "th": ("td", "th"),
    "tr": ("td", "th", "tr"),
}

# Keywords in a class, id or role attribute that indicate menus, notices, ads and user comments.
_BOILERPLATE_PATTERN = re.compile(
    r"""(?<![a-z])(?<!has-)(?<!with-)(?<!no-)
    (ads?|advert\w*|banner|breadcrumbs?|comments?|complementary|consent|contentinfo|cookies?|footer
    |masthead|menu|nav|navbar|navigation|newsletter|notice|popup|promo|related|share|sidebar|social
    |sponsor\w*|subscribe|(?<!entry-)(?<!post-)(?<!article-)header)(?![a-z])""",
    re.VERBOSE,
)

# Unclosed markup extends to the end of the page, as in a browser, so scanning takes a single pass.
_MARKUP = re.compile(
    r"""<!--.*?(?:-->|\Z)
    | <(iframe|noscript|script|style|textarea|title)[\s/>].*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
    | <(/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)>?
    | <[!?][^>]*+>?""",
    re.VERBOSE | re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE = re.compile(r"""([^\s=]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?""")
_ROLE_STRIP_PATTERN = re.compile(r"""[\d"']+""")


class Element:
    """A block-level element. `is_furniture` flags it as boilerplate.

    `size` counts the characters in its subtree, excluding links and boilerplate. `own_size` also
    excludes nested containers.
    """

    def __init__(
        self, name: str, role: int, parent: "Element | None", is_boilerplate: bool
    ):
        self.name = name
        self.role = role
        self.parent = parent
        self.is_furniture = is_boilerplate
        self.in_article = name == "article" or (
            parent is not None and parent.in_article
        )
        self.size = self.own_size = self.start = self.stop = 0

    def lineage(self) -> Iterator["Element"]:
        element = self
        while element is not None:
            yield element
            element = element.parent

    def holds(self, other: "Element") -> bool:
        return self.start <= other.start < self.stop


class Token(NamedTuple):
    """A tag or text block of `element`. `size` counts the characters of `text` outside links."""

    id: int
    element: Element
    text: str = ""
    size: int = 0


def _hash(value: str, seed: int) -> int:
    return xxh3_64_intdigest(value.encode(), seed) >> 1


def _parse_attributes(attributes: str) -> tuple[str, bool]:
    """Return a label (class, id and role, with digits stripped) and a boilerplate flag."""
    if not attributes:
        return "", False
    values = dict(_ATTRIBUTE.findall(attributes.lower()))
    label = _ROLE_STRIP_PATTERN.sub(
        "", " ".join(values.get(name, "") for name in ("class", "id", "role"))
    )
    is_hidden = "hidden" in values or "display:none" in values.get("style", "").replace(
        " ", ""
    )
    return label.strip(), is_hidden or bool(_BOILERPLATE_PATTERN.search(label))


class Page:
    """A parsed page, with `tokens` and block `elements` in document order. `root` is the body."""

    def __init__(self, html: str):
        self.root = self._current = Element("body", 0, None, False)
        self.elements, self.tokens = [self.root], [Token(0, self.root)]
        self._open = Counter()
        self._parts: list[str] = []
        self._n_linked = 0
        self._in_link = False
        self._in_widget = ""

        parts = _MARKUP.split(html)
        self._text(parts[0])
        for is_end_tag, name, attributes, text in zip(
            *(parts[i::5] for i in (2, 3, 4, 5))
        ):
            if is_end_tag:
                self._end_tag(name.lower())
            elif name:
                self._start_tag(name.lower(), attributes)
            if text:
                self._text(text)
        while self._current is not None:
            self._close()
        self._weigh()

    def _text(self, text: str) -> None:
        if not self._in_widget:
            self._parts.append(unescape(text))
            self._n_linked += len(self._parts[-1]) + 1 if self._in_link else 0

    def _start_tag(self, name: str, attributes: str) -> None:
        if name in _BLOCKS:
            self._start_block(name, attributes)
        elif name == "a":
            self._in_link = True
        elif name == "br":
            self._parts.append(" ")
        elif name == "hr":
            self._end_text()
        elif not self._in_widget and name not in _VOID and not attributes.endswith("/"):
            if name in _WIDGETS or (
                name == "span" and _parse_attributes(attributes)[1]
            ):
                self._in_widget = name

    def _start_block(self, name: str, attributes: str) -> None:
        while self._current.name == "p" or self._current.name in _IMPLIED_END_TAGS.get(
            name, ()
        ):
            self._close()
        self._end_text()
        parent = self._current
        label, has_boilerplate_attrs = _parse_attributes(attributes)
        is_boilerplate = name in _BOILERPLATE_TAGS and not (
            name == "header" and parent.in_article
        )
        is_boilerplate = (
            is_boilerplate or has_boilerplate_attrs or bool(self._in_widget)
        )
        element = Element(
            name, _hash(f"<{name} {label}", parent.role), parent, is_boilerplate
        )
        element.start = len(self.tokens)
        self.elements.append(element)
        self.tokens.append(Token(element.role, element))
        self._current = element
        self._open[name] += 1

    def _end_tag(self, name: str) -> None:
        if name == "a":
            self._in_link = False
        elif name == self._in_widget:
            self._in_widget = ""
        elif self._open[name]:
            while self._close().name != name:
                pass
        elif name == "p":
            self._end_text()

    def _close(self) -> Element:
        self._end_text()
        element, self._current = self._current, self._current.parent
        if not element.is_furniture:
            self._in_widget = ""
        self._open[element.name] -= 1
        self.tokens.append(Token(element.role ^ 1, element))
        element.stop = len(self.tokens)
        return element

    def _end_text(self) -> None:
        if self._parts:
            if text := " ".join("".join(self._parts).split()):
                element = self._current
                size = max(len(text) - self._n_linked, 0)
                self.tokens.append(
                    Token(_hash(text, element.role), element, text, size)
                )
            self._parts, self._n_linked = [], 0

    def _weigh(self) -> None:
        # Ancestors of <main> are wrappers, not boilerplate, regardless of their tag or attributes.
        landmark = next(
            (element for element in self.elements if element.name == "main"), self.root
        )
        for element in landmark.lineage():
            element.is_furniture = False
        for element in self.elements[1:]:
            element.is_furniture |= element.parent.is_furniture
        for token in self.tokens:
            if token.size and not token.element.is_furniture:
                token.element.size += token.size
                token.element.own_size += token.size
        for element in reversed(self.elements[1:]):
            element.parent.size += element.size
            if element.name not in CONTAINERS:
                element.parent.own_size += element.own_size
