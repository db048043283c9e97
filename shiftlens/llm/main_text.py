"""Main text extraction from web pages using composite text density (Sun, Song and Liao, 2011).

A node's density is its characters per tag, penalized for links. The core node is the one whose
children have the highest total density. The minimum density on the path from the core node to the
body is the threshold that any additional content must meet.

No nodes are pruned before the core node is selected. Markup and structure only affect the scores:
text identified as boilerplate counts as link text, and text away from the title is down-weighted.
"""

from __future__ import annotations

import math
from collections.abc import Iterable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import length

from shiftlens.llm.dom import Node, parse_html, update_subtree_counts
from shiftlens.llm.page_parts import (
    HEADINGS,
    find_trailing_comments,
    find_boilerplate,
    has_prose,
    holds_title,
    is_article,
    is_declared_content,
    is_menu,
    is_named_advert,
    is_comment_thread,
    is_title,
    mark_headline,
    may_be_content,
    find_headline_container,
)
from shiftlens.llm.texts import map_texts

# Tags for article prose, plus those that are also included when the article's container is known.
_PROSE_TAGS = HEADINGS | frozenset("blockquote dl header ol p pre section ul".split())
_ARTICLE_TAGS = _PROSE_TAGS | {"figure", "table"}

# Additional content must reach this fraction of the core node's density sum, to exclude fine print.
_MIN_DENSITY_SUM_RATIO = 1 / 3

# If the page has an article container, density sums of prose outside it are divided by this factor.
_OUTSIDE_ARTICLE_PENALTY = 4

_EXTRACTED_SCHEMA = pa.schema({"text": pa.string()})


def extract_main_text(
    pages: DataFrame,
    *,
    keep: tuple[str, ...] = ("page_id", "url"),
    html_column: str = "html",
) -> DataFrame:
    """Return each page's `keep` columns, its `main_text` as `text`, and the length as `n_chars`.

    Null, empty and boilerplate-only pages produce empty text. Long, deeply nested and malformed
    pages are parsed in full. Ties in density sum are broken by document order. Duplicate rows and
    rows with null ids each produce an output row. Empty input produces empty output, and other
    columns are ignored. No shuffle is required.

    Raises `ValueError` if `keep` includes `text` or `n_chars`.
    """
    if conflicting_columns := {"text", "n_chars"} & set(keep):
        raise ValueError(
            f"Rename {' and '.join(sorted(conflicting_columns))} to keep it beside the result"
        )

    def extract_batch(html_batch: pa.Array) -> dict:
        return {"text": list(map(main_text, html_batch.to_pylist()))}

    text = map_texts(extract_batch, html_column, _EXTRACTED_SCHEMA)["text"]
    return pages.select(*keep, text.alias("text")).withColumn(
        "n_chars", length("text").cast("long")
    )


def main_text(html: str) -> str:
    """Return the content blocks in document order, one per line, with whitespace collapsed."""
    body = parse_html(html, is_muted=is_named_advert)
    nodes = body.walk()
    page_link_ratio = body.link_chars / max(body.chars, 1)
    headline = mark_headline(body)
    boilerplate = find_boilerplate(body, headline)
    _mark_boilerplate(body, boilerplate)
    if (
        not has_prose(body)
        and not _find_article_containers(nodes)
        and not _has_heading(nodes)
    ):
        _mark_boilerplate(
            body,
            _exclude_densest_from_boilerplate(
                body, boilerplate, headline, page_link_ratio
            ),
        )
    headline_container = find_headline_container(headline)
    if headline_container and (comments := find_trailing_comments(headline_container)):
        _mark_boilerplate(
            body, [comments, *(node for node in nodes if node.is_furniture)]
        )

    measure(body, page_link_ratio)
    content_nodes = set()
    for root in _find_content_roots(nodes, headline_container):
        comments = find_trailing_comments(root)
        content_nodes.update(
            root.walk(lambda node: node is not comments and not is_menu(node))
        )
    # Text with zero density is entirely boilerplate, unless it is too short to have a density.
    text_nodes = (
        node
        for node in nodes
        if node.text and (node.density > 0 or node.own_chars == 1)
    )
    return "\n".join(
        text_node.text for text_node in text_nodes if text_node in content_nodes
    )


def composite_density(node: Node, page_link_ratio: float) -> float:
    """Return characters per tag, scaled by a log factor favoring fewer links than the page average."""
    if not node.chars:
        return 0.0
    chars = node.chars
    penalized_chars = node.link_chars + node.furniture_chars
    link_chars = max(penalized_chars, 1)
    non_link_chars = max(chars - penalized_chars, 1)
    inverse_link_ratio = (
        chars / link_chars * node.tags / max(node.link_tags + node.furniture_tags, 1)
    )
    log_base = math.log(
        chars / non_link_chars * link_chars + page_link_ratio * chars + math.e
    )
    return chars / node.tags * math.log(inverse_link_ratio, log_base)


def measure(body: Node, page_link_ratio: float) -> None:
    """Set each node's `density` and `density_sum`, the total density of its children."""
    for node in body.walk():
        node.density, node.density_sum = composite_density(node, page_link_ratio), 0.0
        if node.parent:
            node.parent.density_sum += node.density


def compute_density_threshold(core_node: Node) -> float:
    """Return the minimum density on the path from the core node to the body."""
    return min(node.density for node in core_node.path())


def _mark_boilerplate(body: Node, boilerplate: Iterable[Node]) -> None:
    """Flag the given nodes and their descendants as boilerplate, and clear the flag elsewhere."""
    boilerplate_roots = set(boilerplate)
    for node in body.walk()[1:]:
        node.is_furniture = node.parent.is_furniture or node in boilerplate_roots
    update_subtree_counts(body)


def _has_heading(nodes: list[Node]) -> bool:
    return any(node.tag in HEADINGS and not node.is_furniture for node in nodes)


def _exclude_densest_from_boilerplate(
    body: Node, boilerplate: list[Node], headline: Node | None, page_link_ratio: float
) -> list[Node]:
    """Recompute boilerplate for a page with no prose left, letting density override name hints."""
    _mark_boilerplate(
        body, (node for node in body.walk()[1:] if not may_be_content(node))
    )
    measure(body, page_link_ratio)
    core_node = max(body.walk(), key=lambda node: node.density_sum)
    if len(core_node.children) < 2 or not (
        _has_heading(core_node.children) or has_prose(core_node)
    ):
        return boilerplate
    path_nodes = set(core_node.path()[:-1])
    for node in path_nodes:
        node.tag, node.attributes = "div" if node.tag == "form" else node.tag, {}
    return find_boilerplate(body, headline)


def _find_content_roots(
    nodes: list[Node], headline_container: Node | None
) -> list[Node]:
    """Return the roots of the content subtrees, given all nodes in document order.

    The traversal starts at the body, visits only nodes that meet the density threshold, and selects
    the subtree with the largest density sum under each.
    """
    body = nodes[0]
    article_nodes = set(_find_article_containers(nodes)) or {body}
    for node in nodes:
        if node.parent in article_nodes:
            article_nodes.add(node)

    def score_node(node: Node) -> float:
        is_outside_article = node not in article_nodes and not node.is_furniture
        return node.density_sum / (
            _OUTSIDE_ARTICLE_PENALTY if is_outside_article else 1
        )

    densest = {}
    for node in reversed(nodes):
        densest[node] = max([node, *map(densest.get, node.children)], key=score_node)
    core_node = densest[body]
    min_density = compute_density_threshold(core_node)
    min_density_sum = _MIN_DENSITY_SUM_RATIO * core_node.density_sum
    candidates = (
        densest[node] for node in body.walk(lambda node: node.density >= min_density)
    )
    roots = {node for node in candidates if node.density_sum >= min_density_sum}
    roots = roots & article_nodes if core_node in article_nodes else roots
    return _find_outermost_nodes(
        body, roots | _find_related_nodes(core_node, headline_container)
    )


def _find_article_containers(nodes: list[Node]) -> list[Node]:
    """Return containers with a title, falling back to articles, then nodes declared as content."""
    candidates = [node for node in nodes if not node.is_furniture and not node.text]
    matches = (
        list(filter(predicate, candidates))
        for predicate in (holds_title, is_article, is_declared_content)
    )
    return next(filter(None, matches), [])


def _find_related_nodes(core_node: Node, headline_container: Node | None) -> set[Node]:
    """Return nodes in the core node's article, even those too short to meet the density threshold.

    Use the enclosing `article` element if there is one. Otherwise, include sibling sections with
    the same tag and class, plus any title and prose among the siblings or in the headline container.
    """
    if article := next(filter(is_article, core_node.path()), None):
        return {article}
    # A paragraph split into many text nodes by line breaks is still only part of its container.
    core_node = core_node.parent if core_node.tag == "p" else core_node
    if not core_node.parent:
        return {core_node}
    tag_and_class = core_node.tag, core_node.attributes.get("class")
    is_distinctive = core_node.tag == "section" or tag_and_class[1]
    has_heading = any(
        node.tag in HEADINGS or is_title(node) for node in core_node.parent.children
    )
    related = [
        node
        for node in core_node.parent.children
        if (has_heading and (node.tag in _PROSE_TAGS or is_title(node)))
        or (
            is_distinctive and (node.tag, node.attributes.get("class")) == tag_and_class
        )
    ]
    related += _collect_prose_along_path(
        headline_container or next(filter(holds_title, core_node.path()[:-1]), None),
        core_node,
    )
    return {core_node} | {
        node for node in related if not (is_menu(node) or is_comment_thread(node))
    }


def _collect_prose_along_path(container: Node | None, core_node: Node) -> list[Node]:
    """Return prose siblings along the path from `core_node` up to `container`, if it is an ancestor."""
    path = core_node.path()
    path_nodes = set(path)
    if container not in path_nodes:
        return []
    return [
        node
        for ancestor in path[1 : path.index(container) + 1]
        for node in ancestor.children
        if node not in path_nodes
        and (has_prose(node) or _starts_with_article_tag(node))
    ]


def _starts_with_article_tag(node: Node) -> bool:
    return any(element.tag in _ARTICLE_TAGS for element in [node, *node.children[:1]])


def _find_outermost_nodes(body: Node, selected: set[Node]) -> list[Node]:
    if body in selected:
        return [body]
    return [
        node
        for node in body.walk(lambda node: node.parent not in selected)
        if node in selected
    ]
