"""Tokenize HTML, including malformed pages, into a flat sequence of tags and text blocks."""

from __future__ import annotations

import html
import re
from collections import Counter
from typing import NamedTuple

# Text block kinds: contains unlinked text, is a single-link heading or paragraph, or is any other link-only text.
WORDS = "words"
LINKED_PROSE = "linked prose"
LINKS = "links"
# Token zones: inside an article, inside the main element but outside any article, or outside both.
ARTICLE = "article"
MAIN = "main"
UNDECLARED = "undeclared"

TEXT_TAGS = frozenset(
    "p br h1 h2 h3 h4 h5 h6 blockquote pre ul ol li dl dt dd figure figcaption".split()
)
_PROSE_TAGS = ("p", "h2", "h3", "h4", "h5", "h6")
_BOILERPLATE_TAGS = frozenset(
    "nav footer aside form menu dialog button select svg template object video".split()
)
_LAYOUT_TAGS = frozenset(
    """html head body main article section div center address hr details summary fieldset hgroup
    table caption thead tbody tfoot tr td th nav header footer aside form menu dialog""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_IMPLICITLY_CLOSED_TAGS = frozenset("a li dt dd td th tr option".split())

_TOKEN_PATTERN = re.compile(
    r"""<(?:
        !--.*?(?:-->|\Z)
        | (script|style|title|textarea|noscript|iframe)(?=[\s/>]).*?(?:</\1(?=[\s/>])[^>]*+>?|\Z)
        | (/?)([a-z][^\s/>]*+)((?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+)(?:>|\Z)
        | [!?/][^>]*+>?
    )""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
_ATTRIBUTE_PATTERN = re.compile(
    r"""([^\s=/]++)\s*+(?:=\s*+("[^"]*+"|'[^']*+'|\S*+))?"""
)
# Keywords in classes, ids and roles that commonly indicate boilerplate.
_BOILERPLATE_NAME_PATTERN = re.compile(
    r"""(?<![a-z])(?:ads?|advert[a-z]*|adsbygoogle|sponsor[a-z]*|promo|banner|nav|navbar|navigation|menu|menubar
    |breadcrumbs?|pagination|header|masthead|footer|contentinfo|side-?bar|complementary|widget|related|recommended
    |share|sharing|social|cookies?|consent|gdpr|notice|alert|popup|modal|dialog|newsletter|subscribe|signup|login|search
    |comments?|replies|reply|respond|disqus)(?![a-z])""",
    re.VERBOSE,
)
# Modifier classes such as 'has-sidebar' or 'tag-social' describe the article or its wrapper, not boilerplate.
_MODIFIER_NAME_PATTERN = re.compile(
    r"(?<![a-z])(?:has|with|without|no|tag|category)[-_]"
)


class Token(NamedTuple):
    """A tag such as ``<p>`` or ``</div>``, or a text block of ``size`` words."""

    kind: str
    zone: str
    size: int
    text: str


class _Element(NamedTuple):
    name: str
    is_furniture: bool
    is_link: bool
    in_article_header: bool
    zone: str


def tokenize_html(page: str) -> list[Token]:
    """Return a page's block-level tags and text blocks, excluding scripts, styles, comments and boilerplate text.

    Boilerplate is any element whose tag, class, id or role marks it as a menu, advert, notice, form or similar. The
    title in an article's header is kept. If no ``WORDS`` block remains, the page is parsed again to recover articles
    nested inside boilerplate.
    """
    parser = _PageParser(page, trust_articles=False)
    if not any(kind == WORDS for kind, _, _ in parser.found):
        parser = _PageParser(page, trust_articles=True)
    return [
        Token(kind, element.zone, text.count(" ") + 1, text)
        for kind, element, text in parser.found
    ]


class _PageParser:
    """Single-pass HTML parser. ``found`` holds the kind, enclosing element and text of each token."""

    def __init__(self, page: str, trust_articles: bool) -> None:
        self.found: list[tuple[str, _Element, str]] = []
        self._trusted = ("main", "article") if trust_articles else ("main",)
        self._open = [_Element("", False, False, False, UNDECLARED)]
        self._open_names = Counter()
        self._start_block()
        position = 0
        for match in _TOKEN_PATTERN.finditer(page):
            self._add_text(page[position : match.start()])
            position = match.end()
            if match[2]:
                self._close_tag(match[3].lower())
            elif match[3]:
                self._open_tag(match[3].lower(), match[4])
        self._add_text(page[position:])
        self._end_block()

    def _start_block(self) -> None:
        self._parts, self._links, self._has_linked_text, self._has_own_words = (
            [],
            0,
            False,
            False,
        )

    def _add_text(self, text: str) -> None:
        if text and not self._open[-1].is_furniture:
            self._parts.append(_decode_entities(text))
            if self._open[-1].is_link and not self._open_names["h1"]:
                self._has_linked_text = True
            else:
                self._has_own_words |= any(map(str.isalnum, self._parts[-1]))

    def _end_block(self) -> None:
        if text := " ".join("".join(self._parts).split()):
            self.found.append((self._block_kind(), self._open[-1], text))
        self._start_block()

    def _block_kind(self) -> str:
        if self._has_own_words or not self._has_linked_text:
            return WORDS
        is_prose = (
            any(self._open_names[tag] for tag in _PROSE_TAGS)
            and not self._open_names["li"]
        )
        return LINKED_PROSE if is_prose and self._links == 1 else LINKS

    def _open_tag(self, tag: str, attributes: str) -> None:
        is_block = tag in TEXT_TAGS or tag in _LAYOUT_TAGS
        if is_block:
            self._end_block()
        if is_block and tag != "br":
            self._leave("p")
        if tag in _IMPLICITLY_CLOSED_TAGS and self._open[-1].name == tag:
            self._leave(tag)
        parent = self._open[-1]
        role = _classify_element(tag, attributes)
        is_title = tag == "h1" and parent.in_article_header
        is_link = tag == "a" and "href" in attributes.lower()
        is_article_header = (
            role == "header" and parent.zone != UNDECLARED and not parent.is_furniture
        )
        self._links += is_link
        element = _Element(
            tag,
            role in ("furniture", "header")
            or (parent.is_furniture and role not in self._trusted and not is_title),
            parent.is_link or is_link,
            is_article_header or (parent.in_article_header and role != "furniture"),
            role if role in (ARTICLE, MAIN) and parent.zone != ARTICLE else parent.zone,
        )
        if is_block and not (parent.is_furniture and element.is_furniture):
            self.found.append((f"<{tag}>", element, ""))
        if tag not in _VOID_TAGS and not (tag == "svg" and attributes.endswith("/")):
            self._open.append(element)
            self._open_names[tag] += 1

    def _close_tag(self, tag: str) -> None:
        if tag in TEXT_TAGS or tag in _LAYOUT_TAGS:
            self._end_block()
            if not self._open[-1].is_furniture:
                self.found.append((f"</{tag}>", self._open[-1], ""))
        self._leave(tag)

    def _leave(self, tag: str) -> None:
        """Close the innermost open element with this tag, if any, along with its unclosed descendants."""
        remaining = self._open_names[tag] - 1
        while self._open_names[tag] > remaining >= 0:
            self._open_names[self._open.pop().name] -= 1


def _classify_element(tag: str, attributes: str) -> str | None:
    """Classify an element as 'header', 'furniture' (other boilerplate), 'article' or 'main', or return None."""
    if tag in _BOILERPLATE_TAGS:
        return "furniture"
    if not attributes or tag in ("html", "body", "main", "header"):
        return tag if tag in ("article", "main", "header") else None
    normalized = re.sub(r"(?<=[a-z])(?=[A-Z])", "-", attributes).lower()
    values = {
        key: value.strip("\"'") for key, value in _ATTRIBUTE_PATTERN.findall(normalized)
    }
    names = [
        name for key in ("class", "id", "role") for name in values.get(key, "").split()
    ]
    if "hidden" in values or "display:none" in values.get("style", "").replace(" ", ""):
        return "furniture"
    is_heading = tag in TEXT_TAGS and tag.startswith("h")
    keywords = {
        keyword
        for name in names
        for keyword in _BOILERPLATE_NAME_PATTERN.findall(name)
        if not _MODIFIER_NAME_PATTERN.search(name)
    }
    if keywords and not is_heading:
        return "header" if keywords == {"header"} else "furniture"
    if (
        tag == "article"
        or values.get("role") == "article"
        or values.get("itemprop") == "article-body"
    ):
        return "article"
    return "main" if values.get("role") == "main" else None


def _decode_entities(text: str) -> str:
    # Python refuses to parse integers with thousands of digits, and such values are not valid code points anyway.
    return (
        html.unescape(re.sub(r"&#[0-9]{64,};?", "\N{REPLACEMENT CHARACTER}", text))
        if "&" in text
        else text
    )
