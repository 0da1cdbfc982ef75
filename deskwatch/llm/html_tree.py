"""Parse HTML into text blocks and a tree of elements, each with a hash of its subtree.

The parser tolerates malformed markup: missing end tags are implied, and unmatched ones are ignored.
"""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

import xxhash

# Tag names, grouped by their role in HTML.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PARAGRAPH_TAGS = HEADING_TAGS | {"p", "pre", "blockquote"}
_BLOCK_TAGS = PARAGRAPH_TAGS | frozenset(
    "address article aside caption center dd details dialog div dl dt fieldset figcaption figure footer form header "
    "hgroup legend li main menu nav ol section summary table tbody td tfoot th thead tr ul".split()
)
_BREAK_TAGS = frozenset("body br head hr html".split())
_VOID_TAGS = frozenset(
    "area base col embed img input link meta param source track wbr".split()
)
_NON_TEXT_TAG_PATTERN = "iframe|noscript|script|style|template|textarea|title"
_BOILERPLATE_TAGS = frozenset(
    "aside audio button canvas dialog footer menu nav object select svg video".split()
)
_CODE_TAGS = frozenset("code pre".split())
_IMPLICITLY_CLOSED_BY = {
    "p": _BLOCK_TAGS,
    "li": {"li"},
    **dict.fromkeys(HEADING_TAGS, PARAGRAPH_TAGS),
    **dict.fromkeys(("dd", "dt"), {"dd", "dt"}),
    **dict.fromkeys(("td", "th"), {"td", "th", "tr", "tbody", "tfoot"}),
    "tr": {"tr", "tbody", "tfoot"},
}

# Keywords in a class, id or role that indicate boilerplate, article content or a layout container.
_BOILERPLATE_WORDS = frozenset(
    "ad ads adsbygoogle advert advertisement advertising adverts alert banner breadcrumb breadcrumbs comentarios "
    "comment commentaires commentlist comments complementary consent contentinfo cookie cookies copyright dialog "
    "disclaimer disqus footer gdpr kommentare masthead menu modal nav navbar navigation newsletter notice pager "
    "pagination popup promo publicidad publicite related replies reply respond responses search share sharing sidebar "
    "signup social sponsor sponsored subscribe toolbar topbar werbung widget".split()
)
_ARTICLE_WORDS = frozenset("article entry post story".split())
_LAYOUT_WORDS = _ARTICLE_WORDS | frozenset(
    "container content layout main page wrap wrapper".split()
)

_TOKEN_RE = re.compile(
    rf"""<!--.*?(?:-->|\Z)|<[!?][^>]*>?|<({_NON_TEXT_TAG_PATTERN})(?=[\s>]).*?(?:</\1\s*>|\Z)"""
    r"""|<(/?)([a-z][^\s/>]*)((?:[^>=]+|=\s*"[^"]*"|=\s*'[^']*'|=)*)>?""",
    re.DOTALL | re.IGNORECASE | re.ASCII,
)
_ATTRIBUTE_RE = re.compile(r"""([^\s=/]+)(?:\s*=\s*(?:"([^"]*)"|'([^']*)'|(\S*)))?""")
_HIDDEN_STYLE_RE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
# A class like "has-sidebar" describes the surrounding layout, not the element itself.
_MODIFIER_CLASS_RE = re.compile(r"\b(?:has|with|no|tag|category)[-_]\S*")
_NAME_WORD_RE = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_OVERSIZED_CHARREF_RE = re.compile(r"&#[0-9]{100,};?")


@dataclass(eq=False)
class Element:
    """A block-level element.

    ``kind`` is inferred from the markup: "furniture" (boilerplate), "article", "main", "doubtful" or
    empty. "doubtful" marks elements that are usually boilerplate but wrap the whole article on some
    sites: forms, nested articles, and containers with names like "content-sidebar-wrap".
    """

    tag: str
    parent: Element | None = None
    kind: str = ""
    # Space-separated values of the class, id and role attributes.
    names: str = ""
    in_article: bool = False
    digest: int | None = None
    parts: list[str] = field(default_factory=list)
    # Stack of open inline elements, innermost last, as (tag, is_link, is_boilerplate).
    inline: list[tuple[str, bool, bool]] = field(
        default_factory=lambda: [("", False, False)]
    )


@dataclass(eq=False)
class Block:
    """A run of text between two block boundaries."""

    text: str
    element: Element
    link_share: float


def _tokenize_names(names: str) -> set[str]:
    return (
        {
            word.lower()
            for word in _NAME_WORD_RE.findall(_MODIFIER_CLASS_RE.sub("", names))
        }
        if names
        else set()
    )


def _classify_element(tag: str, raw_attrs: str, parent: Element) -> tuple[str, str]:
    attributes = (
        {
            name.lower(): "".join(values)
            for name, *values in _ATTRIBUTE_RE.findall(raw_attrs)
        }
        if raw_attrs
        else {}
    )
    # A heading's id is usually generated from its text, so it says nothing about its role in the page.
    name_attrs = ("class", "role") if tag in HEADING_TAGS else ("class", "id", "role")
    names = " ".join(attributes[name] for name in name_attrs if name in attributes)
    words = _tokenize_names(names)
    is_hidden = "hidden" in attributes or attributes.get("aria-hidden") == "true"
    if is_hidden or _HIDDEN_STYLE_RE.search(attributes.get("style", "")):
        return "furniture", names
    if "main" in (tag, attributes.get("role")):
        return "main", names
    is_header = (tag == "header" or "header" in words) and not parent.in_article
    if tag in _BOILERPLATE_TAGS or (
        is_header and not (words | _tokenize_names(parent.names)) & _ARTICLE_WORDS
    ):
        return "furniture", names
    if words & _BOILERPLATE_WORDS:
        return "doubtful" if words & _LAYOUT_WORDS else "furniture", names
    if tag == "form":
        return "doubtful", names
    return "article" if "article" in (tag, attributes.get("role")) else "", names


class Page:
    """A parsed page, with ``elements`` ordered parent first and ``blocks`` in document order.

    An element's ``digest`` hashes the tags and text of its subtree using ``seed``, and is None if
    the subtree has no text. Attributes are excluded because they often differ between pages that
    share a template.
    """

    def __init__(self, html: str | None, seed: int = 0):
        self._seed = seed
        self._open = Counter()
        self._pending = []
        self._linked = 0
        self._current = Element("")
        self.elements, self.blocks = [self._current], []
        tokens = [*_TOKEN_RE.split(html or ""), None, None, None, None]
        for text, closing_slash, tag, raw_attrs in zip(
            tokens[0::5], tokens[2::5], tokens[3::5], tokens[4::5]
        ):
            if text:
                self._add_text(text)
            if closing_slash:
                self._end(tag.lower())
            elif tag:
                self._start(tag.lower(), raw_attrs)
        while self._current:
            self._close()

    def _add_text(self, text: str) -> None:
        _, is_link, is_boilerplate = self._current.inline[-1]
        if not is_boilerplate:
            text = (
                unescape(_OVERSIZED_CHARREF_RE.sub("\N{REPLACEMENT CHARACTER}", text))
                if "&" in text
                else text
            )
            self._pending.append(text)
            self._linked += len(text.strip()) if is_link else 0

    def _end_block(self) -> None:
        if self._pending:
            if text := " ".join("".join(self._pending).split()):
                self.blocks.append(Block(text, self._current, self._linked / len(text)))
                self._current.parts.append(text)
            self._pending, self._linked = [], 0

    def _close(self) -> Element:
        self._end_block()
        element, self._current = self._current, self._current.parent
        self._open[element.tag] -= 1
        if element.parts:
            element.digest = (
                xxhash.xxh3_64_intdigest(
                    "\n".join([element.tag, *element.parts]), self._seed
                )
                >> 1
            )
            if element.parent:
                element.parent.parts.append(f" {element.digest}")
        return element

    def _start(self, tag: str, raw_attrs: str) -> None:
        if tag in _BREAK_TAGS:
            self._end_block()
        elif tag in _BLOCK_TAGS:
            self._end_block()
            while tag in _IMPLICITLY_CLOSED_BY.get(self._current.tag, ()):
                self._close()
            parent = self._current
            _, is_link, is_boilerplate = parent.inline[-1]
            kind, names = (
                ("furniture", "")
                if is_boilerplate
                else _classify_element(tag, raw_attrs, parent)
            )
            if kind == "article" and self._open["article"]:
                kind = "doubtful"
            in_article = parent.in_article or kind in ("article", "main")
            self._current = Element(
                tag, parent, kind, names, in_article, inline=[("", is_link, False)]
            )
            self.elements.append(self._current)
            self._open[tag] += 1
        elif tag not in _VOID_TAGS and not (raw_attrs.endswith("/") and tag != "a"):
            outer_tag, is_link, is_boilerplate = self._current.inline[-1]
            # Inside a code block, a class such as "comment" is only syntax highlighting.
            is_highlight = tag == "span" and (
                outer_tag in _CODE_TAGS or self._current.tag in _CODE_TAGS
            )
            if not (is_boilerplate or is_highlight):
                is_boilerplate = _classify_element(tag, raw_attrs, self._current)[
                    0
                ] in ("furniture", "doubtful")
            self._current.inline.append(
                (
                    tag,
                    is_link or (tag == "a" and "href" in raw_attrs.lower()),
                    is_boilerplate,
                )
            )

    def _end(self, tag: str) -> None:
        if tag in _BLOCK_TAGS or tag in _BREAK_TAGS:
            self._end_block()
            while self._open[tag] and self._close().tag != tag:
                pass
            return
        inline_stack = self._current.inline
        # Limit the lookback to avoid quadratic time on pages with many unmatched tags.
        for depth in range(len(inline_stack) - 1, max(len(inline_stack) - 32, 0), -1):
            if inline_stack[depth][0] == tag:
                del inline_stack[depth:]
                return
