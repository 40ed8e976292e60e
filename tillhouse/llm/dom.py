"""Parse HTML, even if malformed, into a tree of block elements with text blocks as leaves."""

from __future__ import annotations

import re
from collections import Counter
from dataclasses import dataclass, field
from html import unescape

# Tags that end a text block, grouped by the node kind used in the model.
TAGS_BY_KIND = {
    "paragraph": "p",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6",
    "quotation": "blockquote pre figure figcaption",
    "list": "ul ol dl li dt dd",
    "table": "table caption thead tbody tfoot tr td th",
    "article": "article",
    "main": "main",
    "header": "header",
    "furniture": "nav menu aside footer dialog",
    "form": "form fieldset legend",
    "division": "div section center details summary address hgroup hr",
}
KIND_OF_TAG = {tag: kind for kind, tags in TAGS_BY_KIND.items() for tag in tags.split()}

_VOID_TAGS = set(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = set(
    "audio button canvas datalist object select svg template video".split()
)
_FORM_CONTROL_TAGS = {"button", "input", "select", "textarea"}
# Elements that a start tag implicitly closes when they are innermost. Any block tag closes a <p>.
_IMPLICIT_CLOSE_RULES = dict(
    li="li", dt="dt dd", dd="dt dd", td="td th", th="td th", tr="td th tr"
)
_IMPLICITLY_CLOSED_TAGS = {
    tag: {"p", *_IMPLICIT_CLOSE_RULES.get(tag, "").split()} for tag in KIND_OF_TAG
}

_ATTRIBUTES = r"""(?:[^>=]++|=\s*+(?:"[^"]*+"|'[^']*+')?)*+"""
_MARKUP = re.compile(
    rf"""<(?:!--(?:-?>|.*?(?:--!?>|\Z))
        |(script|style|title|textarea|iframe|noscript|noframes)(?![^\s/>]).*?(?:</\1[^>]*+>?|\Z)
        |(/?[a-z][^\s/>]*+)({_ATTRIBUTES})>?
        |[!?/][^>]*+>?
        |\Z)""",
    re.IGNORECASE | re.DOTALL | re.VERBOSE | re.ASCII,
)
# Python refuses to parse integers with thousands of digits, and no code point needs that many.
_OVERLONG_NUMBER = re.compile(r"&#[0-9]{1000,};?")
_QUOTED = re.compile(r""""[^"]*"|'[^']*'""")
_HIDDEN_BY_STYLE = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_HIDDEN_BY_FLAG = re.compile(r"\shidden(?![\w-])", re.IGNORECASE)


@dataclass
class Forest:
    """Nodes of multiple pages in document order (parents first). Roots have parent -1."""

    parents: list[int] = field(default_factory=list)
    depths: list[int] = field(default_factory=list)
    kinds: list[str] = field(default_factory=list)
    attributes: list[str] = field(default_factory=list)
    texts: list[str] = field(default_factory=list)
    link_chars: list[int] = field(default_factory=list)
    # Indices of nodes that directly contain a form control.
    with_control: list[int] = field(default_factory=list)

    def add(
        self,
        parent: int,
        kind: str,
        attributes: str = "",
        text: str = "",
        link_chars: int = 0,
    ) -> int:
        self.parents.append(parent)
        self.depths.append(self.depths[parent] + 1 if parent >= 0 else 0)
        self.kinds.append(kind)
        self.attributes.append(attributes)
        self.texts.append(text)
        self.link_chars.append(link_chars)
        return len(self.parents) - 1

    def add_page(self, html: str) -> None:
        """Parse ``html`` and append its nodes.

        Scripts, styles, comments and hidden elements are dropped. A single ``br`` becomes a space.
        """
        parser = _PageParser(self)
        parts = _MARKUP.split(_OVERLONG_NUMBER.sub("\N{REPLACEMENT CHARACTER}", html))
        for text, skipped_tag, tag, attributes in zip(*[iter(parts)] * 4):
            if text:
                parser.text(text)
            if skipped_tag:
                parser.note_control(skipped_tag.lower())
            elif tag and tag[0] == "/":
                parser.end(tag[1:].lower())
            elif tag:
                parser.start(tag.lower(), attributes)
        parser.text(parts[-1])
        parser.end_block()


class _PageParser:
    def __init__(self, forest: Forest):
        self._forest = forest
        # Stack of open elements: (tag, node that owns its text, whether that text is visible).
        self._open = [("", forest.add(-1, "page"), True)]
        self._open_tags: Counter[str] = Counter()
        self._pieces: list[str] = []
        self._linked = 0
        self._in_link = self._after_break = False

    def text(self, text: str) -> None:
        if self._open[-1][2]:
            self._pieces.append(text := unescape(text))
            self._linked += len(text) * self._in_link
            self._after_break = self._after_break and text.isspace()

    def start(self, tag: str, attributes: str) -> None:
        kind = KIND_OF_TAG.get(tag)
        if kind:
            while self._open[-1][0] in _IMPLICITLY_CLOSED_TAGS[tag]:
                self.end(self._open[-1][0])
            self.end_block()
        elif tag == "a":
            self._in_link = "href" in attributes.lower()
        elif tag == "br" and self._after_break:
            self.end_block()
        elif tag == "br":
            self.text(" ")
            self._after_break = True
        else:
            self.note_control(tag)
        hidden = tag in _NON_TEXT_TAGS or (
            _is_hidden(attributes) and tag not in ("html", "body")
        )
        # Track an inline element only if it hides text, or its end tag could close one that does.
        should_track = kind or (
            (hidden or self._open_tags[tag]) and not attributes.endswith("/")
        )
        if should_track and tag not in _VOID_TAGS:
            _, node, parent_visible = self._open[-1]
            if kind and parent_visible and not hidden:
                node = self._forest.add(node, kind, attributes)
            self._open.append((tag, node, parent_visible and not hidden))
            self._open_tags[tag] += 1

    def end(self, tag: str) -> None:
        if tag in KIND_OF_TAG:
            self.end_block()
        if tag in KIND_OF_TAG or tag == "a":
            self._in_link = False
        closed_tag = None
        while closed_tag != tag and self._open_tags[tag]:
            closed_tag = self._open.pop()[0]
            self._open_tags[closed_tag] -= 1

    def note_control(self, tag: str) -> None:
        if tag in _FORM_CONTROL_TAGS:
            self._forest.with_control.append(self._open[-1][1])

    def end_block(self) -> None:
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            self._forest.add(
                self._open[-1][1], "text", "", text, min(self._linked, len(text))
            )
        self._pieces, self._linked, self._after_break = [], 0, False


def _is_hidden(attributes: str) -> bool:
    lowered = attributes.lower()
    if "hidden" not in lowered and "none" not in lowered:
        return False
    outside_quotes = _QUOTED.sub("", lowered)
    return bool(
        _HIDDEN_BY_STYLE.search(lowered) or _HIDDEN_BY_FLAG.search(outside_quotes)
    )
