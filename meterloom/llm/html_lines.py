"""Extract visible text from HTML as one line per block, with metadata derived from the markup."""

from __future__ import annotations

import re
from collections import defaultdict
from html import unescape
from typing import NamedTuple

# HTML tags grouped by their role in a page.
PROSE_TAGS = frozenset(
    "p h1 h2 h3 h4 h5 h6 li dt dd blockquote pre td th caption figcaption".split()
)
BLOCK_TAGS = PROSE_TAGS.union(
    """address article aside body br center details dialog div dl fieldset figure footer form header
    hgroup hr legend main menu nav ol section summary table tbody tfoot thead tr ul""".split()
)
VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
NON_TEXT_TAGS = frozenset(
    "button canvas iframe noscript object select svg template".split()
)

# Elements whose end tag may be omitted before a sibling.
SIBLING_TAGS = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th"},
}

# Keywords in tags, classes, ids and roles that mark an element as article content or boilerplate.
ARTICLE_KEYWORDS = frozenset("article entry post".split())
BOILERPLATE_KEYWORDS = frozenset(
    """ad ads advert advertisement aside banner breadcrumb breadcrumbs comment comments
    complementary consent contentinfo cookie cookies dialog footer form masthead menu modal nav
    navbar navigation newsletter notice pagination popup promo related replies reply share sidebar
    social sponsor sponsored subscribe widget""".split()
)
# A class such as "has-sidebar" or "tag-cookies" describes the page, not the element.
_PAGE_CLASS = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S+")
_HIDDEN_STYLE = re.compile(r"display:\s*none|visibility:\s*hidden")

_MARKUP = re.compile(
    r"""<(?:
        (script|style|textarea|title)(?=[\s/>]) .*? (?:</\1[^>]*+>?|\Z)
        | (/?) ([a-z][^\s/>]*+) ((?:[^>=]++ | =\s*+(?:"[^"]*+"|'[^']*+')?)*+) >?
        | !-- .*? (?:-->|\Z)
        | [!?/] [^>]*+ >?
    )""",
    re.ASCII | re.DOTALL | re.IGNORECASE | re.VERBOSE,
)
_ATTRIBUTE = re.compile(
    r"""([^\s=/]++)(?:\s*+=\s*+(?:"([^"]*+)"|'([^']*+)'|(\S*+)))?"""
)
_RELEVANT_ATTRIBUTES = re.compile(r"(?:class|id|role|style)\s*=|hidden")


class Line(NamedTuple):
    """A line of visible text.

    Lines share a ``slot`` if their block elements have the same parent, tag and class.
    ``is_furniture`` flags boilerplate such as navigation and ads.
    """

    text: str
    tag: str
    slot: tuple
    in_article: bool
    is_furniture: bool


class _Element(NamedTuple):
    tag: str
    number: int
    slot: tuple
    is_hidden: bool
    in_link: bool
    in_article: bool
    is_furniture: bool


def extract_text_lines(html: str | None) -> list[Line]:
    """Return visible lines in document order, with entities decoded and whitespace collapsed."""
    reader = _LineReader()
    parts = iter(_MARKUP.split(html or ""))
    reader.add_text(next(parts))
    for _, slash, tag, attributes, text in zip(*[parts] * 5, strict=True):
        if slash:
            reader.close(tag.lower())
        elif tag:
            reader.open(tag.lower(), attributes.lower())
        if text:
            reader.add_text(text)
    reader.end_line()
    return reader.lines


class _LineReader:
    def __init__(self) -> None:
        self.lines: list[Line] = []
        self._open = [_Element("", 0, (0, "", ""), False, False, False, False)]
        self._open_tags: defaultdict[str, int] = defaultdict(int)
        self._n_elements = 0
        self._parts: list[str] = []
        self._has_plain_text = self._has_link = False

    def open(self, tag: str, attributes: str) -> None:
        if tag in BLOCK_TAGS:
            self.close("br" if tag == "br" else "p")
            if self._open[-1].tag in SIBLING_TAGS.get(tag, ()):
                self.close(self._open[-1].tag)
        if tag not in VOID_TAGS and not (
            tag in NON_TEXT_TAGS and attributes.endswith("/")
        ):
            self._n_elements += 1
            self._open.append(
                _create_child_element(self._open[-1], tag, attributes, self._n_elements)
            )
            self._open_tags[tag] += 1

    def close(self, tag: str) -> None:
        """Close the innermost open ``tag`` element and any unclosed descendants."""
        if self._parts and tag in BLOCK_TAGS and not self._open[-1].is_hidden:
            self.end_line()
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._open.pop().tag
            self._open_tags[closed_tag] -= 1

    def add_text(self, text: str) -> None:
        element = self._open[-1]
        if not element.is_hidden:
            self._parts.append(text := unescape(text))
            self._has_plain_text |= not element.in_link and any(map(str.isalnum, text))
            self._has_link |= element.in_link

    def end_line(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            element = self._open[-1]
            tag = element.slot[1]
            is_prose = self._has_plain_text or (
                element.in_article and tag in PROSE_TAGS
            )
            is_boilerplate = element.is_furniture or (self._has_link and not is_prose)
            self.lines.append(
                Line(text, tag, element.slot, element.in_article, is_boilerplate)
            )
        self._parts, self._has_plain_text, self._has_link = [], False, False


def _create_child_element(
    parent: _Element, tag: str, attributes: str, element_id: int
) -> _Element:
    _, parent_id, slot, is_hidden, in_link, in_article, in_boilerplate = parent
    attrs, keywords = {}, {tag}
    if (
        attributes
        and tag not in ("html", "body")
        and _RELEVANT_ATTRIBUTES.search(attributes)
    ):
        attrs = {
            name: "".join(value) for name, *value in _ATTRIBUTE.findall(attributes)
        }
        attr_text = " ".join(attrs.get(name, "") for name in ("class", "id", "role"))
        keywords.update(re.findall("[a-z]+", _PAGE_CLASS.sub("", attr_text)))
        is_hidden |= "hidden" in attrs or bool(
            _HIDDEN_STYLE.search(attrs.get("style", ""))
        )

    is_main = tag == "main" or attrs.get("role") == "main"
    is_page_header = (
        "header" in keywords
        and not in_article
        and keywords.isdisjoint(ARTICLE_KEYWORDS)
    )
    has_boilerplate_marker = not is_main and (
        is_page_header or not keywords.isdisjoint(BOILERPLATE_KEYWORDS)
    )
    if tag in BLOCK_TAGS:
        slot = (parent_id, tag, attrs.get("class"))
    else:
        is_hidden = (
            is_hidden
            or tag in NON_TEXT_TAGS
            or (has_boilerplate_marker and slot[1] != "pre")
        )
        in_link = in_link or (tag == "a" and "href" in attributes)
    in_article = in_article or is_main or tag == "article"
    is_boilerplate = has_boilerplate_marker or (in_boilerplate and not is_main)
    return _Element(
        tag, element_id, slot, is_hidden, in_link, in_article, is_boilerplate
    )
