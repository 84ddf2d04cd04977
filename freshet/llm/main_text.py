"""Extract the main text of web pages using composite text density (Sun, Song and Liao, 2011).

An element's density is its characters per tag, penalised by its link ratio. The element with the highest sum of
child densities is the content root. The minimum density on the path from there to the body is the threshold, used
both to include article sections next to the content root and to exclude link lists inside it.
Boilerplate is removed first, since it can be as dense as article text.
"""

import math
from collections.abc import Iterator
from itertools import takewhile

import pyarrow as pa
from pyspark.sql import DataFrame

from freshet.llm.page_furniture import (
    MIN_ARTICLE_LENGTH,
    find_headline,
    remove_boilerplate,
)
from freshet.llm.page_tree import (
    BLOCK_TAGS,
    CONTAINER_TAGS,
    HEADING_TAGS,
    PROSE_TAGS,
    Node,
    parse_page,
)
from freshet.llm.text import batched_text_udf

# Density sum multiplier, applied once inside elements marked up as content and again inside the headline's container.
_CONTENT_WEIGHT = 3
_LINK_LIST_SHARE = 0.6
# A byline may link to an author and a section. A headline wrapper with more links is treated as the site header.
_BYLINE_LINKS = 2
_LIST_TAGS = CONTAINER_TAGS - {"td", "th"} | {"ul", "ol", "table"}


def extract_main_text(
    pages: DataFrame, html_column: str = "html", output_column: str = "text"
) -> DataFrame:
    """Add or replace ``output_column`` with each page's article text, one line per block in document order.

    Character references are decoded, and whitespace within a block is collapsed to a single space. Each page is
    processed independently and in full, regardless of length or nesting depth. Null, empty and boilerplate-only pages
    produce an empty string. Ties for the content root go to the first element. No shuffle is needed: duplicate rows
    and other columns pass through, and empty input produces empty output.
    """
    extract_udf = batched_text_udf(
        lambda batch: pa.array(map(main_text, batch.to_pylist()), pa.string()), "string"
    )
    return pages.withColumn(output_column, extract_udf(html_column))


def main_text(html: str) -> str:
    """Extract the article text from a single HTML page."""
    nodes = parse_page(html)
    link_ratio = sum(node.link_chars for node in nodes) / max(
        sum(node.chars for node in nodes), 1
    )
    nodes = remove_boilerplate(nodes)
    headline = find_headline(nodes)
    headline_path = list(headline.path_to_body()) if headline else []
    _compute_densities(nodes, link_ratio)
    content_path = list(_find_content_root(nodes, headline_path).path_to_body())
    threshold = min(node.density for node in content_path)
    protected_nodes = {*content_path, *headline_path}
    parts = _parts(content_path, set(headline_path), threshold)
    blocks = (
        " ".join(block.split())
        for part in parts
        for block in _iter_block_texts(part, protected_nodes, threshold)
    )
    return "\n".join(filter(None, blocks))


def composite_density(
    chars: int, link_chars: int, tags: int, link_tags: int, page_link_ratio: float
) -> float:
    """Return characters per tag, scaled by a log factor that penalises links. Zero divisors are treated as 1."""
    if not chars:
        return 0.0
    tags = max(tags, 1)
    plain_chars = max(chars - link_chars, 1)
    link_chars = max(link_chars, 1)
    base = math.log(chars / plain_chars * link_chars + page_link_ratio * chars + math.e)
    return chars / tags * math.log(chars / link_chars * tags / max(link_tags, 1), base)


def _compute_densities(nodes: list[Node], link_ratio: float) -> None:
    for node in nodes:
        if node.tag in CONTAINER_TAGS:
            # Treat text directly inside a container as an additional child.
            node.density_sum = composite_density(
                node.chars, node.link_chars, 0, 0, link_ratio
            )
    for node in reversed(nodes):
        node.density = composite_density(
            node.chars, node.link_chars, node.tags, node.link_tags, link_ratio
        )
        if parent := node.parent:
            parent.chars += node.chars
            parent.link_chars += node.link_chars
            parent.tags += node.tags + 1
            parent.link_tags += node.link_tags + (node.tag == "a")
            parent.density_sum += node.density


def _find_content_root(nodes: list[Node], headline_path: list[Node]) -> Node:
    """Return the container with the highest weighted density sum.

    ``headline_path`` is the path from the headline to the body.
    """
    headline_container = next(
        (
            node
            for node in headline_path
            if node.chars - node.link_chars
            >= headline_path[0].chars + MIN_ARTICLE_LENGTH
        ),
        None,
    )
    declared_content, headline_subtree = set(), set()
    for node in nodes:
        if node.is_content or node.parent in declared_content:
            declared_content.add(node)
        if node is headline_container or node.parent in headline_subtree:
            headline_subtree.add(node)

    def weighted_sum(node: Node) -> float:
        return node.density_sum * _CONTENT_WEIGHT ** (
            (node in declared_content) + (node in headline_subtree)
        )

    return max((node for node in nodes if node.tag in CONTAINER_TAGS), key=weighted_sum)


def _parts(
    content_path: list[Node], headline_path: set[Node], threshold: float
) -> list[Node]:
    """Return the elements that make up the article, in document order.

    If an ``article`` element encloses the content root, return just that element. Otherwise, start with the content
    root and walk up ``content_path`` until the headline is enclosed, adding sibling headings and paragraphs as well as
    siblings with the same tag and style that meet the threshold.
    """
    if article := next((node for node in content_path if node.tag == "article"), None):
        return [article]
    before, after = [], []
    for node in takewhile(lambda node: node not in headline_path, content_path[:-1]):
        siblings = [child for child in node.parent.children if isinstance(child, Node)]
        index = siblings.index(node)
        for sibling in reversed(siblings[:index]):
            if _is_continuation(node, sibling, threshold) or (
                sibling in headline_path and sibling.link_tags <= _BYLINE_LINKS
            ):
                before.append(sibling)
        after += [
            sibling
            for sibling in siblings[index + 1 :]
            if _is_continuation(node, sibling, threshold)
        ]
    return [*reversed(before), content_path[0], *after]


def _is_continuation(node: Node, sibling: Node, threshold: float) -> bool:
    is_top_level = node.parent.parent is None
    if sibling.tag in PROSE_TAGS:
        return (
            not is_top_level
            or sibling.tag in HEADING_TAGS
            or sibling.density >= threshold
        )
    if (sibling.tag, sibling.style, sibling.is_content) != (
        node.tag,
        node.style,
        node.is_content,
    ):
        return False
    # Unstyled containers trivially match on style, so their density must also be comparable to the node's.
    return (
        node.tag == "section"
        or bool(node.style)
        or sibling.density >= max(threshold, node.density / 2)
    )


def _iter_block_texts(
    root: Node, protected_nodes: set[Node], threshold: float
) -> Iterator[str]:
    """Yield the raw text of each block. ``None`` on the stack is an end-of-block sentinel."""
    fragments, stack = [], [None, root]
    while stack:
        item = stack.pop()
        if item is None:
            yield "".join(fragments)
            fragments = []
        elif isinstance(item, str):
            fragments.append(item)
        elif _is_link_list(item, threshold) and item not in protected_nodes:
            stack.append(None)
        elif item.tag in BLOCK_TAGS or item.tag == "br":
            stack += [None, *reversed(item.children), None]
        else:
            stack += reversed(item.children)


def _is_link_list(node: Node, threshold: float) -> bool:
    return (
        node.tag in _LIST_TAGS
        and node.density < threshold
        and node.link_chars > _LINK_LIST_SHARE * node.chars
    )
