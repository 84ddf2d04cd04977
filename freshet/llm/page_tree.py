"""Parse HTML into a tree of visible elements, annotated with role hints from the markup."""

import re
from collections import Counter
from collections.abc import Iterator
from contextlib import suppress
from dataclasses import dataclass, field
from functools import lru_cache
from html.parser import HTMLParser

# HTML tags grouped by role.
HEADING_TAGS = frozenset("h1 h2 h3 h4 h5 h6".split())
PROSE_TAGS = HEADING_TAGS | frozenset(
    "p pre blockquote ul ol li dl dt dd table caption figure figcaption address".split()
)
CONTAINER_TAGS = frozenset(
    "body main article section div center td th form header footer nav aside details".split()
)
BLOCK_TAGS = (
    PROSE_TAGS
    | CONTAINER_TAGS
    | frozenset("tr thead tbody tfoot hgroup summary fieldset menu dialog hr".split())
)
_VOID_TAGS = frozenset(
    "area base br col embed hr img input link meta param source track wbr".split()
)
_INVISIBLE_TAGS = frozenset(
    "title script style noscript template svg canvas iframe object audio video".split()
)
_CONTROL_TAGS = frozenset("button select textarea label".split())
_BOILERPLATE_TAGS = frozenset("nav aside header footer form menu dialog".split())
# Elements whose end tag may be omitted: tag -> (open tags it implicitly closes, ancestor tags that bound the search).
_IMPLIED_END_TAGS = {
    "li": ({"li"}, {"ul", "ol", "menu"}),
    "dt": ({"dt", "dd"}, {"dl"}),
    "dd": ({"dt", "dd"}, {"dl"}),
    "tr": ({"tr"}, {"table"}),
    "td": ({"td", "th"}, {"table"}),
    "th": ({"td", "th"}, {"table"}),
    "a": ({"a"}, BLOCK_TAGS),
}

# Keywords in class, id and role attributes that indicate boilerplate, user comments and main content.
_BOILERPLATE_WORDS = frozenset(
    """nav navbar navigation menu breadcrumb breadcrumbs pagination pager toolbar topbar search header masthead banner
    footer foot contentinfo copyright legal sidebar side aside complementary widget related recommended share sharing
    social tags cookie cookies consent gdpr notice alert dialog popup modal overlay newsletter subscribe signup login
    ad ads advert adverts advertisement advertising adsbygoogle sponsor sponsored promo""".split()
)
_COMMENT_WORDS = frozenset(
    "comment comments reply replies respond responses disqus".split()
)
_CONTENT_WORDS = frozenset("article main content post entry story".split())
_NAME_WORD_PATTERN = re.compile(r"[A-Z]?[a-z]+|[A-Z]+")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)


@dataclass(slots=True, eq=False)
class Node:
    """An HTML element. Counts cover the whole subtree after ``main_text`` has aggregated them."""

    tag: str
    parent: "Node | None" = None
    style: str = ""
    is_furniture: bool = False
    is_comments: bool = False
    is_content: bool = False
    is_hidden: bool = False
    is_in_title: bool = False
    children: "list[Node | str]" = field(default_factory=list)
    chars: int = 0
    link_chars: int = 0
    tags: int = 0
    link_tags: int = 0
    density: float = 0.0
    density_sum: float = 0.0

    def path_to_body(self) -> Iterator["Node"]:
        node = self
        while node:
            yield node
            node = node.parent


def parse_page(html: str) -> list[Node]:
    """Return all visible elements in document order, body first, with browser-style recovery from malformed HTML."""
    builder = _TreeBuilder()
    builder.feed(html)
    builder.close()
    return builder.nodes


class _TreeBuilder(HTMLParser):
    def __init__(self):
        super().__init__()
        self._current = Node("body")
        self._open = Counter()
        self._title = ""
        self.nodes = [self._current]

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        if tag in ("html", "head", "body"):
            return
        if tag in BLOCK_TAGS:
            self.handle_endtag("p")
        if tag in _IMPLIED_END_TAGS:
            self._end_sibling(*_IMPLIED_END_TAGS[tag])
        parent = self._current
        node = Node(
            tag,
            parent,
            is_furniture=tag in _BOILERPLATE_TAGS,
            is_content=tag in ("article", "main"),
        )
        node.is_hidden = (
            parent.is_hidden or tag in _INVISIBLE_TAGS or tag in _CONTROL_TAGS
        )
        if attrs:
            _read_attributes(node, dict(attrs))
        if not node.is_hidden:
            parent.children.append(node)
            self.nodes.append(node)
        if tag not in _VOID_TAGS:
            self._current = node
            self._open[tag] += 1

    def handle_endtag(self, tag: str) -> None:
        closed_tag = None
        while self._open.get(tag) and closed_tag != tag:
            closed_tag, self._current = self._current.tag, self._current.parent
            self._open[closed_tag] -= 1

    def handle_data(self, data: str) -> None:
        node, num_chars = self._current, len(data.strip())
        node.children.append(data)
        node.chars += num_chars
        if self._open.get("a"):
            node.link_chars += num_chars
        if node.tag == "title":
            self._title = self._title or data
        elif num_chars and (self._open.get("h1") or self._open.get("h2")):
            node.is_in_title = data.strip() in self._title

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Parse an unknown ``<![...`` section as a comment, as browsers do. Some Python versions reject it."""
        with suppress(AssertionError):
            return super().parse_marked_section(i, report)
        return self.parse_bogus_comment(i)

    def _end_sibling(self, sibling_tags: set[str], scope_tags: set[str]) -> None:
        if any(map(self._open.get, sibling_tags)):
            node = self._current
            while node.tag not in sibling_tags and node.tag not in scope_tags:
                node = node.parent
            if node.tag in sibling_tags:
                self.handle_endtag(node.tag)


def _read_attributes(node: Node, attributes: dict[str, str | None]) -> None:
    if "hidden" in attributes or _HIDDEN_STYLE_PATTERN.search(
        attributes.get("style") or ""
    ):
        node.is_hidden = True
    if node.tag in BLOCK_TAGS and node.tag not in HEADING_TAGS:
        node.style = attributes.get("class") or ""
        words = _tokenize_names(
            f"{node.style} {attributes.get('id') or ''} {attributes.get('role') or ''}"
        )
        node.is_comments = not words.isdisjoint(_COMMENT_WORDS)
        node.is_furniture |= node.is_comments or not words.isdisjoint(
            _BOILERPLATE_WORDS
        )
        node.is_content |= not words.isdisjoint(_CONTENT_WORDS)


@lru_cache(maxsize=4096)
def _tokenize_names(names: str) -> frozenset[str]:
    return frozenset(word.lower() for word in _NAME_WORD_PATTERN.findall(names))
