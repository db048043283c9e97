"""Lenient HTML parser that builds a tree of block elements with text runs as leaves."""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Callable
from html.parser import HTMLParser

# HTML elements grouped by parsing and rendering behavior.
_INLINE_TAGS = frozenset(
    "a abbr acronym b bdi bdo big cite code data del dfn em font i img ins kbd label mark nobr q "
    "rp rt ruby s samp small span strike strong sub sup time tt u var wbr".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_NON_TEXT_TAGS = frozenset(
    "audio button canvas iframe noscript object script select style svg template textarea title "
    "video".split()
)
_DOCUMENT_TAGS = frozenset(["html", "head", "body"])

# Elements with optional end tags, mapped to the start tags that implicitly close them.
_IMPLICITLY_CLOSED_BY = {
    "li": {"li"},
    "dt": {"dt", "dd"},
    "dd": {"dt", "dd"},
    "td": {"td", "th", "tr"},
    "th": {"td", "th", "tr"},
    "tr": {"tr"},
}

_LEADING_ZEROS = re.compile(r"(?<=&#)0+(?=[0-9])")
_OVERSIZED_CHAR_REF = re.compile(r"&#[0-9]{100,};?")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


class Node:
    """A block element or, if `text` is set, a text run including its inline elements.

    Character and tag counts cover the whole subtree. Besides the totals, they are tracked for
    boilerplate (`furniture_*`) and for links outside boilerplate (`link_*`).
    """

    def __init__(self, tag: str, attributes: dict, parent: Node | None):
        self.tag = tag
        self.attributes = attributes
        self.parent = parent
        self.children: list[Node] = []
        self.text = ""
        self.chars = self.link_chars = self.link_tags = 0
        self.tags = 1
        self.is_furniture = False
        self.furniture_chars = self.furniture_tags = 0
        self.density = self.density_sum = 0.0
        self.anchors = (
            0,
            0,
        )  # Link character and tag counts of a text run, even in boilerplate

    @property
    def own_chars(self) -> int:
        """Number of characters outside boilerplate."""
        return self.chars - self.furniture_chars

    def path(self) -> list[Node]:
        """Return this node and its ancestors up to the body."""
        nodes = [self]
        while nodes[-1].parent:
            nodes.append(nodes[-1].parent)
        return nodes

    def walk(self, predicate=None) -> list[Node]:
        """Return this node and its descendants in pre-order, pruning those failing `predicate`."""
        nodes, stack = [], [self]
        while stack:
            nodes.append(stack.pop())
            stack.extend(filter(predicate, reversed(nodes[-1].children)))
        return nodes


def parse_html(html: str, is_muted: Callable[[str, dict], bool] | None = None) -> Node:
    """Parse `html` and return the body node, with the page `title` as an attribute.

    Scripts, styles, controls and hidden elements are dropped. Outside code elements, the text of an
    inline element is also dropped if `is_muted(tag, attributes)` returns true.
    """
    builder = _TreeBuilder(is_muted)
    # HTMLParser can raise on marked sections, which browsers treat as comments, and on numeric
    # character references with thousands of digits.
    html = _LEADING_ZEROS.sub("", html) if "&#0" in html else html
    builder.feed(_OVERSIZED_CHAR_REF.sub("\ufffd", html.replace("<![", "<! [")))
    builder.close()
    builder.end_run()
    builder.body.attributes["title"] = " ".join("".join(builder.title).split())
    update_subtree_counts(builder.body)
    return builder.body


def update_subtree_counts(body: Node) -> None:
    """Recompute each element's counts bottom-up by summing those of its children."""
    for node in reversed(body.walk()):
        node.link_chars, node.link_tags = node.anchors
        node.furniture_chars = node.furniture_tags = 0
        if not node.text:
            # Avoid double counting: the first text run already includes the element's own tag.
            node.chars, node.tags = 0, int(
                not any(child.text for child in node.children)
            )
        for child in node.children:
            node.chars += child.chars
            node.tags += child.tags
            node.link_chars += child.link_chars
            node.link_tags += child.link_tags
            node.furniture_chars += child.furniture_chars
            node.furniture_tags += child.furniture_tags
        if node.is_furniture:
            node.furniture_chars, node.furniture_tags = node.chars, node.tags
            node.link_chars = node.link_tags = 0


class _TreeBuilder(HTMLParser):
    def __init__(self, is_muted: Callable[[str, dict], bool] | None):
        super().__init__()
        self._is_muted = is_muted
        self._muted_from: int | None = (
            None  # Depth of the suppressed inline element in this run
        )
        self.body = self._block = Node("body", {}, None)
        self.title: list[str] = []
        self._open: list[tuple[str, bool]] = (
            []
        )  # Stack of (open tag, whether it created a node)
        self._open_counts: Counter[str] = Counter()
        self._hidden_from: int | None = None  # Depth of the outermost hidden element
        self._pieces: list[str] = []
        self._inline_tags = self._link_tags = self._link_chars = 0

    def handle_starttag(self, tag, attrs):
        if tag in _DOCUMENT_TAGS:
            return
        attributes = dict(attrs)
        is_block = tag not in _INLINE_TAGS and tag not in _NON_TEXT_TAGS
        if tag == "a":
            self.handle_endtag("a")
        elif is_block and tag not in _VOID_TAGS:
            self._end_implied(tag)
        is_visible = self._hidden_from is None and not _is_hidden_element(
            tag, attributes
        )
        if is_visible and is_block:
            self.end_run()
        elif is_visible:
            self._inline_tags += 1
            self._link_tags += tag == "a"
        if tag in _VOID_TAGS or (
            tag == "a" and is_visible and "href" not in attributes
        ):
            return
        if is_visible and is_block:
            self._block = self._add(tag, attributes)
        elif not is_visible and self._hidden_from is None:
            self._hidden_from = len(self._open)
        elif attributes and self._muted_from is None and self._mutes(tag, attributes):
            self._muted_from = len(self._open)
        self._open.append((tag, is_visible and is_block))
        self._open_counts[tag] += 1

    def handle_endtag(self, tag):
        """Close the innermost open `tag`, if any, along with all unclosed elements inside it."""
        remaining = self._open_counts[tag] - 1
        while 0 <= remaining < self._open_counts[tag]:
            closed_tag, has_node = self._open.pop()
            self._open_counts[closed_tag] -= 1
            if has_node:
                self.end_run()
                self._block = self._block.parent
            if self._hidden_from == len(self._open):
                self._hidden_from = None
            if self._muted_from == len(self._open):
                self._muted_from = None

    def handle_data(self, data):
        if self._hidden_from is not None:
            if self._open[self._hidden_from][0] == "title":
                self.title.append(data)
        elif self._muted_from is None:
            self._pieces.append(data)
            if self._open_counts["a"]:
                self._link_chars += len(data.strip())

    def end_run(self) -> None:
        """Flush any text buffered since the last block boundary into a leaf node."""
        if self._pieces and (text := " ".join("".join(self._pieces).split())):
            run = self._add("", {})
            run.text, run.chars, run.tags = text, len(text), 1 + self._inline_tags
            run.anchors = min(self._link_chars, len(text)), self._link_tags
        self._pieces, self._muted_from = [], None
        self._inline_tags = self._link_tags = self._link_chars = 0

    def _mutes(self, tag: str, attributes: dict) -> bool:
        in_code = self._open_counts["pre"] or self._open_counts["code"]
        return bool(self._is_muted) and not in_code and self._is_muted(tag, attributes)

    def _add(self, tag: str, attributes: dict) -> Node:
        self._block.children.append(Node(tag, attributes, self._block))
        return self._block.children[-1]

    def _end_implied(self, tag: str) -> None:
        if self._hidden_from is not None:
            hidden_tag = self._open[self._hidden_from][0]
            if hidden_tag != "p" and tag not in _IMPLICITLY_CLOSED_BY.get(
                hidden_tag, ()
            ):
                return
            self.handle_endtag(hidden_tag)
        while self._block.tag == "p" or tag in _IMPLICITLY_CLOSED_BY.get(
            self._block.tag, ()
        ):
            self.handle_endtag(self._block.tag)


def _is_hidden_element(tag: str, attributes: dict) -> bool:
    style = attributes.get("style")
    return (
        tag in _NON_TEXT_TAGS
        or "hidden" in attributes
        or bool(style and _HIDDEN_STYLE_PATTERN.search(style))
    )
