"""Classify DOM nodes as title, article, boilerplate or comments from their markup and structure."""

from __future__ import annotations

import re

from shiftlens.llm.dom import Node

# Tags and ARIA roles that mark boilerplate around the main content.
_BOILERPLATE_TAGS = frozenset("aside dialog footer header menu nav".split())
_BOILERPLATE_ROLES = frozenset(
    "alert alertdialog banner complementary contentinfo dialog form menu menubar navigation "
    "search".split()
)

# Keywords in class names and ids: strong boilerplate indicators, weaker hints that are also common
# words, layout terms for a position or container type, and state modifiers.
_ADVERT_WORDS = frozenset(
    "ad ads advert advertisement adverts promo sponsor sponsored".split()
)
_BOILERPLATE_WORDS = _ADVERT_WORDS | frozenset(
    "breadcrumb breadcrumbs comment comments cookie cookies disqus footer masthead menu modal nav "
    "navbar navigation newsletter pagination popup sidebar".split()
)
_BOILERPLATE_HINT_WORDS = frozenset(
    "banner consent header notice related replies share sharing social subscribe widget".split()
)
_LAYOUT_WORDS = frozenset(
    "area article articles bar block body bottom box buttons container content entry form global "
    "icons inline inner item left links list main media page panel post posts primary reader right "
    "section site slot stories text tools top user wrap wrapper".split()
)
_STATE_WORDS = frozenset(
    "category closed disabled enabled free has is layout no open show tag topic with "
    "without".split()
)
_ALL_BOILERPLATE_WORDS = _BOILERPLATE_WORDS | _BOILERPLATE_HINT_WORDS
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+(?![a-z])")

# Class names and ids that mark the main content.
_CONTENT_NAMES = frozenset("article content entry main post story".split())

HEADINGS = frozenset("h1 h2 h3 h4 h5 h6".split())

# On these elements, "header" describes their role in the content and does not imply boilerplate.
_CONTENT_HEADER_TAGS = HEADINGS | frozenset("caption dt td th thead tr".split())

# A shorter heading that appears in the page title is more likely the site name.
_MIN_HEADLINE_WORDS = 3

# Link density above which a multi-link element is a menu; lower if its class or id hints at one.
_MENU_LINK_DENSITY = 0.7
_HINTED_LINK_DENSITY = 0.4

# A shorter text node without sentence-ending punctuation is treated as a label, such as a byline.
_MAX_LABEL_CHARS = 80
_SENTENCE_ENDS = tuple(".!?…:。！？")


def mark_headline(body: Node) -> Node | None:
    """Find the longest heading that appears in the page title and retag it as `h1`.

    A heading inside boilerplate may be the site name, so it is used only if the rest of the page
    has no title. Wrappers with no other text count as part of the heading, and the outermost one
    is returned.
    """
    title = body.attributes["title"]

    def find_title_matches(nodes: list[Node]) -> list[Node]:
        return [
            n for n in nodes if n.text and n.parent.tag in HEADINGS and n.text in title
        ]

    content_nodes = body.walk(lambda node: not _is_declared_boilerplate(node))
    matches = find_title_matches(content_nodes)
    if not matches and not any(node.tag == "h1" for node in content_nodes):
        matches = [
            match
            for match in find_title_matches(body.walk())
            if 2 * match.chars > len(title)
        ]
    match = max(
        matches, key=lambda match: (match.chars, -match.link_chars), default=None
    )
    if not match or len(match.text.split()) < _MIN_HEADLINE_WORDS:
        return None
    headline = match.parent
    while headline.parent is not body and headline.parent.chars == headline.chars:
        headline = headline.parent
    headline.tag = "h1"
    return headline


def find_boilerplate(container: Node, headline: Node | None) -> list[Node]:
    """Return the outermost elements in `container` marked up as menus, adverts, comments, etc.

    Some pages wrap their main content or title in a form, a misleading class or an unclosed menu.
    Such wrappers are preserved, as are the headings of a header within the content.
    """
    main_ancestors, title_ancestors = set(), set()
    for node in reversed(container.walk()):
        if node in main_ancestors or _is_main(node):
            main_ancestors.update((node, node.parent))
        if node in title_ancestors or node.tag == "h1":
            title_ancestors.update((node, node.parent))
    headline_ancestors = set(headline.path() if headline else ())

    def wraps_content(node: Node) -> bool:
        is_unclosed = node.tag in ("header", "nav") and any(
            map(is_article, node.children)
        )
        has_most_text = (
            may_be_content(node) or is_unclosed
        ) and 2 * node.chars > container.chars
        is_content = node.tag == "h1" or is_article(node) or has_most_text
        return node in main_ancestors or (node in title_ancestors and is_content)

    def is_content_header(node: Node) -> bool:
        words = {
            word
            for name in _get_class_and_id_names(node.attributes)
            for word in _words(name)
        }
        in_content = is_article(node.parent) or is_declared_content(node.parent)
        if node in title_ancestors:
            return (
                in_content
                or node in headline_ancestors
                or not _CONTENT_NAMES.isdisjoint(words)
            )
        return "header" in {node.tag, *words} and node.parent.parent is not None

    boilerplate = []
    stack = [(child, False) for child in container.children]
    while stack:
        node, in_header = stack.pop()
        if node is headline or (in_header and node.tag in HEADINGS):
            continue
        if in_header and node.text:
            boilerplate.append(node)
        elif not _is_declared_boilerplate(node) or wraps_content(node):
            stack += [(child, in_header) for child in node.children]
        elif is_content_header(node):
            stack += [(child, True) for child in node.children]
        else:
            boilerplate.append(node)
    return boilerplate


def may_be_content(node: Node) -> bool:
    """Check that an element has no boilerplate tag or role. Any class, id or `form` tag passes."""
    role = node.attributes.get("role")
    return node.tag not in _BOILERPLATE_TAGS and role not in _BOILERPLATE_ROLES


def has_boilerplate_name(tag: str, attributes: dict) -> bool:
    """Check whether a class or id clearly indicates boilerplate.

    One strong keyword is enough for a class, unless it describes a state, as `has-sidebar` does.
    Ids are often generated from headings, so they match only if all their other words are layout
    terms. The same rule applies to classes with only a hint keyword.
    """
    for name in _get_class_and_id_names(attributes):
        words = _words(name) - ({"header"} if tag in _CONTENT_HEADER_TAGS else set())
        if (
            words & _ALL_BOILERPLATE_WORDS
            and words <= _ALL_BOILERPLATE_WORDS | _LAYOUT_WORDS
        ):
            return True
        if (
            words & _BOILERPLATE_WORDS
            and not words & _STATE_WORDS
            and name != attributes.get("id")
        ):
            return True
    return False


def is_named_advert(tag: str, attributes: dict) -> bool:
    """Check whether a class or id clearly marks an advert, the only mid-sentence boilerplate."""
    has_advert_word = any(
        _words(name) & _ADVERT_WORDS for name in _get_class_and_id_names(attributes)
    )
    return has_advert_word and has_boilerplate_name(tag, attributes)


def find_headline_container(headline: Node | None) -> Node | None:
    """Return the headline's nearest ancestor with other text, or None if that is the body."""
    ancestors = headline.path()[1:-1] if headline else ()
    return next(
        (ancestor for ancestor in ancestors if ancestor.own_chars > headline.chars),
        None,
    )


def find_trailing_comments(container: Node) -> Node | None:
    """Return an unmarked comment thread that follows prose at the end of `container`, if any."""
    blocks = [
        child for child in container.children if child.own_chars and not is_menu(child)
    ]
    follows_prose = any(map(has_prose, blocks[:-1]))
    has_comments = (
        follows_prose
        and blocks[-1].tag in ("div", "section")
        and is_comment_thread(blocks[-1])
    )
    return blocks[-1] if has_comments else None


def has_prose(node: Node) -> bool:
    """Check whether the node's text, excluding links and boilerplate, is too long for a label."""
    return node.own_chars - node.link_chars >= _MAX_LABEL_CHARS


def is_article(node: Node) -> bool:
    """Check whether the node's tag or role marks it as an article."""
    return node.tag == "article" or node.attributes.get("role") == "article"


def is_declared_content(node: Node) -> bool:
    """Check whether the node's tag, role, class or id marks it as the main content."""
    return _is_main(node) or not _CONTENT_NAMES.isdisjoint(
        _get_class_and_id_names(node.attributes)
    )


def is_title(node: Node) -> bool:
    """Check whether the node is an `h1`, or a header whose only non-boilerplate text is an `h1`."""
    if node.tag == "h1":
        return not node.is_furniture
    is_header = node.tag == "header" or 0 < node.own_chars < node.chars
    titles = (
        child for child in node.children if child.tag == "h1" and not child.is_furniture
    )
    return is_header and any(title.own_chars == node.own_chars for title in titles)


def holds_title(node: Node) -> bool:
    """Check whether any direct child is a title."""
    return any(map(is_title, node.children))


def is_menu(node: Node) -> bool:
    """Check whether an element is mostly links, or wraps a single link as an advert does."""
    if (
        node.text
        or node.tag == "p"
        or node.link_chars <= _HINTED_LINK_DENSITY * node.own_chars
    ):
        return False
    if node.tag not in _CONTENT_HEADER_TAGS and not has_prose(node):
        if any(
            _words(name) & _ALL_BOILERPLATE_WORDS
            for name in _get_class_and_id_names(node.attributes)
        ):
            return True
    if node.link_chars <= _MENU_LINK_DENSITY * node.own_chars:
        return False
    return node.link_tags > 1 or (
        node.tag == "div" and all(child.text for child in node.children)
    )


def is_comment_thread(node: Node) -> bool:
    """Check whether an element has multiple text blocks that each start with a linked byline."""
    if node.link_tags < 2:
        return False
    first_text_nodes: dict[Node, Node] = {}
    for descendant in reversed(node.walk()):
        if descendant.text:
            first_text_nodes[descendant] = descendant
        if descendant in first_text_nodes:
            first_text_nodes[descendant.parent] = first_text_nodes[descendant]
    bylines = {
        text_node
        for container, text_node in first_text_nodes.items()
        if container is not node.parent and container.tag in ("article", "div", "li")
        if container.own_chars - container.link_chars > text_node.chars
        and _is_byline(text_node)
    }
    return len(bylines) > 1


def _is_byline(text_node: Node) -> bool:
    is_label = text_node.chars < _MAX_LABEL_CHARS and not text_node.text.endswith(
        _SENTENCE_ENDS
    )
    return (
        is_label and text_node.link_chars > 0 and text_node.parent.tag not in HEADINGS
    )


def _is_declared_boilerplate(node: Node) -> bool:
    name_matches = node.attributes and has_boilerplate_name(node.tag, node.attributes)
    return bool(name_matches) or node.tag == "form" or not may_be_content(node)


def _is_main(node: Node) -> bool:
    return node.tag == "main" or node.attributes.get("role") == "main"


def _words(name: str) -> set[str]:
    return {word.lower() for word in _NAME_WORD_PATTERN.findall(name)}


def _get_class_and_id_names(attributes: dict) -> list[str]:
    return f"{attributes.get('class') or ''} {attributes.get('id') or ''}".split()
