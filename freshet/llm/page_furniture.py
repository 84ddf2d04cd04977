"""Remove boilerplate that text density cannot distinguish from an article: notices, ads, teasers and comments.

Most boilerplate is identified by its markup. The rest is inferred from its leading text or its structure.
"""

import re
from collections import defaultdict
from collections.abc import Iterator
from typing import NamedTuple

from freshet.llm.page_tree import BLOCK_TAGS, HEADING_TAGS, PROSE_TAGS, Node

# Minimum number of characters after the headline before the article body is considered to have started.
MIN_ARTICLE_LENGTH = 40
_LONGEST_SIGNATURE = 80
_LONGEST_PROMOTION = 200
_LONGEST_NOTICE = 600
_BOX_TAGS = frozenset("div section article ul ol li".split())
# Patterns for boilerplate captions and the leading text of notices.
_CAPTION_PATTERN = re.compile(
    r"(ads?|advertisement|sponsored( \w+)?|(\d+ |reader )?(comments?|responses|replies)|leave a (comment|reply)"
    r"|related (articles|posts|stories)|share( this)?)[\W\d]*",
    re.IGNORECASE,
)
_NOTICE_PATTERN = re.compile(
    r"(we use|this (web)?site uses) cookies|©|copyright (©|\d{4})|(advertisement|sponsored):",
    re.IGNORECASE,
)


class _SubtreeSummary(NamedTuple):
    """Summary of an element's subtree. ``parts`` holds the children that contain text."""

    parts: list[Node | str]
    chars: int
    plain_chars: int
    opening: str
    ends_in_link: bool


def remove_boilerplate(nodes: list[Node]) -> list[Node]:
    """Empty all boilerplate elements in place and return the remaining ``nodes``."""
    nodes = _prune_boilerplate(
        nodes, set(_find_declared_boilerplate(nodes, _summarise_subtrees(nodes)))
    )
    return _prune_boilerplate(
        nodes, set(_infer_boilerplate(nodes, _summarise_subtrees(nodes)))
    )


def find_headline(nodes: list[Node]) -> Node | None:
    """Return the longest heading that is either an ``h1`` or an ``h2`` repeated in the page title.

    The site name is rarely longer than the headline. Link text counts at half weight.
    """
    lengths, heading_by_node = defaultdict(float), {}
    for node in nodes:
        if heading := heading_by_node.get(node.parent) or (
            node if node.tag in ("h1", "h2") else None
        ):
            heading_by_node[node] = heading
            if node.chars and (heading.tag == "h1" or node.is_in_title):
                lengths[heading] += node.chars - node.link_chars / 2
    return max(lengths, key=lengths.get, default=None)


def _find_declared_boilerplate(
    nodes: list[Node], summaries: dict[Node, _SubtreeSummary]
) -> Iterator[Node]:
    """Yield elements marked up as boilerplate, unless they wrap the article or contain its headline."""
    nodes_containing = {
        tag: {node for node in nodes if node.tag == tag}
        for tag in ("main", "article", "h1")
    }
    for node in reversed(nodes[1:]):
        for containers in nodes_containing.values():
            if node in containers and not node.is_comments:
                containers.add(node.parent)
    paragraph_parents = {node.parent for node in nodes if node.tag == "p"} - {nodes[0]}

    def is_protected(node: Node) -> bool:
        if node in nodes_containing["main"] or (
            node in nodes_containing["h1"]
            and (node.parent.is_content or node.parent in paragraph_parents)
        ):
            return True
        is_declared_content = node in nodes_containing["article"] or (
            node.is_content and not nodes_containing["h1"]
        )
        has_article = node in nodes_containing["h1"] or (
            is_declared_content and not node.is_comments
        )
        return (
            has_article
            and node.tag != "header"
            and 2 * summaries[node].plain_chars > summaries[nodes[0]].plain_chars
        )

    return (node for node in nodes[1:] if node.is_furniture and not is_protected(node))


def _infer_boilerplate(
    nodes: list[Node], summaries: dict[Node, _SubtreeSummary]
) -> Iterator[Node]:
    """Yield containers that match the boilerplate heuristics.

    The first text after the headline is never flagged on structure alone.
    """
    headline = find_headline(nodes)
    headline_path = set(headline.path_to_body()) if headline else set()
    article_chars = MIN_ARTICLE_LENGTH if headline else 0
    for node in nodes:
        summary = summaries[node]
        if node is headline:
            article_chars = -summary.plain_chars
        elif node.tag in _BOX_TAGS and node not in headline_path:
            if _has_boilerplate_marker(node, summary):
                yield node
            elif article_chars >= MIN_ARTICLE_LENGTH and (
                _is_promotion(node, summary) or _is_thread(node, summaries)
            ):
                yield node
            elif (
                node.tag == "article"
                and node.parent.tag == "article"
                and node.parent in headline_path
            ):
                yield node
        article_chars += node.chars - node.link_chars


def _has_boilerplate_marker(node: Node, summary: _SubtreeSummary) -> bool:
    is_notice = summary.chars <= _LONGEST_NOTICE and _NOTICE_PATTERN.match(
        summary.opening
    )
    return node.tag not in PROSE_TAGS and bool(
        is_notice or _CAPTION_PATTERN.fullmatch(summary.opening)
    )


def _is_promotion(node: Node, summary: _SubtreeSummary) -> bool:
    """Return whether the node is a container, rather than a plain paragraph, with short text ending in a link."""
    is_container = node.tag not in PROSE_TAGS and (
        bool(node.style) or _has_blocks(summary)
    )
    return is_container and summary.ends_in_link and summary.chars <= _LONGEST_PROMOTION


def _is_thread(node: Node, summaries: dict[Node, _SubtreeSummary]) -> bool:
    """Return whether the node looks like a comment thread or a teaser list.

    Apart from headings, it must contain only entries with the same tag and style, each with a byline (a name or link).
    """
    entries = [
        child
        for child in summaries[node].parts
        if isinstance(child, str) or child.tag not in HEADING_TAGS
    ]
    entry_types = {
        isinstance(entry, Node) and entry.tag in _BOX_TAGS and (entry.tag, entry.style)
        for entry in entries
    }
    if len(entry_types) != 1 or False in entry_types:
        return False
    # An inline entry that just starts with a bold word could also be an ordinary list item.
    allow_inline = len(entries) > 1 and entries[0].tag != "li"
    return all(
        _has_byline(entry, summaries)
        and (allow_inline or _has_blocks(summaries[entry]))
        for entry in entries
    )


def _has_byline(entry: Node, summaries: dict[Node, _SubtreeSummary]) -> bool:
    def is_byline(child: Node | str) -> bool:
        if isinstance(child, str) or summaries[child].chars > _LONGEST_SIGNATURE:
            return False
        if child.tag in HEADING_TAGS:
            return not summaries[child].plain_chars
        first = summaries[child].parts[0]
        if child.tag not in BLOCK_TAGS or (
            isinstance(first, Node) and first.tag not in BLOCK_TAGS
        ):
            return True
        return (
            bool(child.style)
            and sum(
                isinstance(other, Node) and other.style == child.style
                for other in children
            )
            == 1
        )

    children = summaries[entry].parts
    return (
        entry.tag not in ("ul", "ol")
        and len(children) > 1
        and (is_byline(children[0]) or is_byline(children[-1]))
    )


def _has_blocks(summary: _SubtreeSummary) -> bool:
    return any(
        isinstance(child, Node) and child.tag in BLOCK_TAGS for child in summary.parts
    )


def _summarise_subtrees(nodes: list[Node]) -> dict[Node, _SubtreeSummary]:
    summaries: dict[Node, _SubtreeSummary] = {}
    for node in reversed(nodes):
        children = [
            child
            for child in node.children
            if (child.strip() if isinstance(child, str) else summaries[child].chars)
        ]
        child_summaries = [
            summaries[child] for child in children if isinstance(child, Node)
        ]
        first, last = (children[0], children[-1]) if children else ("", "")
        summaries[node] = _SubtreeSummary(
            children,
            node.chars + sum(summary.chars for summary in child_summaries),
            node.chars
            - node.link_chars
            + sum(summary.plain_chars for summary in child_summaries),
            first.strip() if isinstance(first, str) else child_summaries[0].opening,
            node.tag == "a"
            or (isinstance(last, Node) and child_summaries[-1].ends_in_link),
        )
    return summaries


def _prune_boilerplate(nodes: list[Node], boilerplate: set[Node]) -> list[Node]:
    remaining_nodes = {nodes[0]: None}
    for node in nodes[1:]:
        if node.parent in remaining_nodes and node.parent not in boilerplate:
            remaining_nodes[node] = None
    for node in boilerplate:
        node.children, node.chars, node.link_chars = [], 0, 0
    return list(remaining_nodes)
