"""Parsing an HTML page into a tree of container nodes and their text blocks.

A container node (a "box" in the output) is a layout element: a container tag, or any block element
that has a class. Plain paragraphs, headings and list items are text blocks of the enclosing node.
"""

import re
from collections import Counter, defaultdict
from dataclasses import dataclass
from hashlib import blake2b
from html.parser import HTMLParser

PLAIN = "plain"
ARTICLE = "article"
MAIN = "main"
FURNITURE = "furniture"

# Element categories, based on the HTML standard.
_CONTAINER_TAGS = frozenset(
    """article aside center details dialog div dl fieldset figure footer form header main menu nav
    ol search section table ul""".split()
)
_TEXT_BLOCK_TAGS = frozenset(
    """address blockquote caption dd dt figcaption h1 h2 h3 h4 h5 h6 hgroup hr legend li p pre
    summary tbody td tfoot th thead tr""".split()
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_SKIPPED_TAGS = frozenset(
    """audio button canvas iframe label noscript object script select style svg template textarea
    title video""".split()
)
_IMPLIED_TAGS = frozenset({"html", "head", "body"})
_BLOCK_TAGS = _CONTAINER_TAGS | _TEXT_BLOCK_TAGS
# Elements and ARIA roles that are always boilerplate.
_BOILERPLATE_TAGS_AND_ROLES = frozenset(
    """alert alertdialog aside banner complementary contentinfo dialog footer menu menubar nav
    navigation search""".split()
)
# Keywords in classes and ids that commonly indicate boilerplate.
_BOILERPLATE_KEYWORDS = frozenset(
    """ad ads adsbygoogle advert advertisement adverts banner breadcrumb breadcrumbs comment
    comments consent cookie cookies footer masthead menu modal nav navbar navigation newsletter
    notice pagination popup promo related replies reply share sharing sidebar social sponsor
    sponsored subscribe widget""".split()
)
_ARTICLE_KEYWORDS = frozenset("article content entry main post story".split())
# Modifier classes such as has-sidebar or tag-social do not identify an element's role.
_MODIFIER_CLASS_PATTERN = re.compile(
    r"(?<!\S)(?:has|with|without|no|tag|category)[-_]\S+"
)
_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")


def parse_outline(html: str) -> dict:
    """Parse a page into container nodes, text blocks and a content hash.

    ``boxes`` lists the nodes, parents first, ``blocks`` lists the text blocks in document order,
    and ``story`` is a hash of the non-boilerplate text. A node's ``path`` hash is the same on all
    pages that have it in the same position, and its ``style`` hashes its children's labels in order.
    """
    parser = _OutlineParser()
    parser.feed(html.removeprefix("﻿"))
    parser.close()
    child_labels = defaultdict(list)
    for node in parser.boxes:
        child_labels[node.parent].append(node.label)
    sibling_counts = Counter((node.parent, node.label) for node in parser.boxes)

    nodes, seen_counts = [], Counter()
    for node_id, node in enumerate(parser.boxes):
        sibling_key = node.parent, node.label
        seen_counts[sibling_key] += 1
        parent = nodes[node.parent] if node_id else {"path": 0, "role": PLAIN}
        nodes.append(
            {
                "path": _hash(
                    f"{parent['path']} {node.label} {seen_counts[sibling_key]} {sibling_counts[sibling_key]}"
                ),
                "style": _hash("/".join(child_labels[node_id])),
                "parent": node.parent,
                "role": FURNITURE if parent["role"] == FURNITURE else node.role,
                "has_headline": node.has_headline,
                "has_twin": sibling_counts[sibling_key] > 1,
            }
        )
    content_text = " ".join(
        text
        for node_id, text, _ in parser.blocks
        if nodes[node_id]["role"] != FURNITURE
    )
    return {"boxes": nodes, "blocks": parser.blocks, "story": _hash(content_text)}


def _hash(text: str) -> int:
    return int.from_bytes(blake2b(text.encode(), digest_size=8).digest(), signed=True)


@dataclass
class _ContainerNode:
    parent: int
    label: str
    role: str
    in_article: bool = False
    only_suspected: bool = False
    has_headline: bool = False


@dataclass
class _Element:
    tag: str
    box: int
    muted: bool
    block_depth: int


class _OutlineParser(HTMLParser):
    """Collects nodes and (node id, text, link character count) blocks; tolerates unclosed tags."""

    def __init__(self) -> None:
        super().__init__()
        self.boxes = [_ContainerNode(-1, "body", PLAIN)]
        self.blocks: list[tuple[int, str, int]] = []
        self._open = [_Element("body", 0, False, 0)]
        self._depths: dict[str, list[int]] = defaultdict(list)
        self._pieces: list[str] = []
        self._linked = 0
        self._has_story = False

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in _BLOCK_TAGS
        if is_block:
            self._end_block()
            self._close_if_innermost("p")
            if tag in ("li", "dd", "dt", "td", "th"):
                self._close_if_innermost(tag)
        elif tag == "br":
            self.handle_data(" ")
        if tag in _VOID_TAGS or tag in _IMPLIED_TAGS:
            return

        parent = self._open[-1]
        attributes = {name: value or "" for name, value in attrs}
        class_and_id = _MODIFIER_CLASS_PATTERN.sub(
            "", f"{attributes.get('class', '')} {attributes.get('id', '')}"
        )
        keywords = [word.lower() for word in _WORD_PATTERN.findall(class_and_id)]
        is_hidden = "hidden" in attributes or "display:none" in attributes.get(
            "style", ""
        ).replace(" ", "")
        node_id = parent.box
        skip_text = parent.muted or is_hidden or tag in _SKIPPED_TAGS
        if not is_block:
            in_code = self._depths["pre"] or self._depths["code"]
            skip_text |= not in_code and not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        elif not skip_text:
            if tag in _CONTAINER_TAGS or keywords or "role" in attributes:
                node_id = self._add_box(tag, keywords, attributes.get("role", ""))
            if tag == "h1":
                self._mark_headline(node_id)
        depth = len(self._open)
        self._depths[tag].append(depth)
        self._open.append(
            _Element(tag, node_id, skip_text, depth if is_block else parent.block_depth)
        )

    def handle_endtag(self, tag: str) -> None:
        depths = self._depths[tag]
        if tag in _BLOCK_TAGS:
            self._end_block()
        if depths and (
            tag in _BLOCK_TAGS
            or tag in _SKIPPED_TAGS
            or depths[-1] > self._open[-1].block_depth
        ):
            self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        if not self._open[-1].muted:
            self._pieces.append(data)
            is_link_separator = self._linked and not any(map(str.isalnum, data))
            self._linked += len(data) if self._depths["a"] or is_link_separator else 0

    def close(self) -> None:
        super().close()
        self._end_block()

    def _end_block(self) -> None:
        if text := " ".join("".join(self._pieces).split()):
            self.blocks.append((self._open[-1].box, text, min(self._linked, len(text))))
        self._pieces, self._linked = [], 0

    def _close_if_innermost(self, tag: str) -> None:
        depth = self._open[-1].block_depth
        if self._open[depth].tag == tag:
            self._close_from(depth)

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            self._depths[self._open.pop().tag].pop()

    def _add_box(self, tag: str, keywords: list[str], aria_role: str) -> int:
        parent_id = self._open[-1].box
        tag_and_role = {tag, aria_role}
        node = _ContainerNode(
            parent_id,
            " ".join([tag, *keywords]),
            PLAIN,
            self.boxes[parent_id].in_article,
        )
        is_site_header = "header" in (tag, *keywords) and not node.in_article
        if tag_and_role & _BOILERPLATE_TAGS_AND_ROLES:
            node.role = FURNITURE
        elif MAIN in tag_and_role:
            node.role = MAIN
            self._clear_suspicions(parent_id)
        elif (
            tag == "form"
            or is_site_header
            or not _BOILERPLATE_KEYWORDS.isdisjoint(keywords)
        ):
            node.role, node.only_suspected = FURNITURE, True
        elif ARTICLE in tag_and_role:
            node.role = ARTICLE
        node.in_article |= node.role in (
            ARTICLE,
            MAIN,
        ) or not _ARTICLE_KEYWORDS.isdisjoint(keywords)
        self.boxes.append(node)
        return len(self.boxes) - 1

    def _mark_headline(self, node_id: int) -> None:
        self.boxes[node_id].has_headline = True
        for wrapper_tag in ("article", "form"):
            if self._depths[wrapper_tag] and not self._has_story:
                self._clear_suspicions(self._open[self._depths[wrapper_tag][0]].box)
        self._has_story |= bool(self._depths["article"])

    def _clear_suspicions(self, node_id: int) -> None:
        """Reset heuristic boilerplate roles on a node and its ancestors.

        A wrapper around the main content is not boilerplate, even if it is a form or matches a
        boilerplate keyword.
        """
        while node_id > 0:
            if self.boxes[node_id].only_suspected:
                self.boxes[node_id].role = PLAIN
            node_id = self.boxes[node_id].parent
