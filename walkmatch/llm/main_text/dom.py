"""Parse HTML pages into DOM trees, stored as a flat list of nodes in document order.

A node is a page, a block element, an inline element whose attributes hint at boilerplate, or a run
of text. The parser never fails: it closes unclosed elements and ignores unmatched end tags.
"""

import re
from collections import defaultdict
from collections.abc import Iterable
from dataclasses import dataclass, field
from html.parser import HTMLParser

from walkmatch.llm.markup import (
    BLOCK_TAGS,
    BREAK_TAGS,
    NON_CONTENT_TAGS,
    VOID_TAGS,
    shorten_numeric_char_refs,
)

PAGE, RUN = "#page", "#run"

# Keywords in class, id and role attributes, grouped by the type of content they suggest.
HINT_WORDS = {
    "content": "article blog body content entry main post prose story text",
    "menu": "breadcrumb breadcrumbs crumbs menu menubar nav navbar navigation pager pagination skip"
    " tabs toc toolbar topnav",
    "header": "banner hdr header logo masthead topbar",
    "footer": "colophon contentinfo copyright foot footer ftr imprint legal",
    "sidebar": "aside complementary more popular rail recommended related side sidebar tags teaser"
    " trending widget widgets",
    "notice": "alert alertdialog announcement consent cookie cookies dialog disclaimer gdpr modal"
    " notice notification overlay paywall popup",
    "advert": "ad ads adsbygoogle adslot adv advert advertisement advertising adverts promo"
    " promoted promotion sponsor sponsored",
    "form": "form login newsletter search signin signup subscribe subscription",
    "comment": "comment commentlist comments discussion feedback replies reply respond responses",
    "social": "follow share sharing social",
}
HINT_BITS = {name: 1 << bit for bit, name in enumerate(HINT_WORDS)}

_HINT_BIT_BY_WORD = {
    word: HINT_BITS[name]
    for name, keywords in HINT_WORDS.items()
    for word in keywords.split()
}
_HINT_ATTRIBUTES = frozenset(["class", "id", "role", "itemprop"])
_TOKEN_PATTERN = re.compile("[A-Z]?[a-z]+|[A-Z]+(?![a-z])")
_HIDDEN_STYLE_PATTERN = re.compile(
    r"display\s*:\s*none|visibility\s*:\s*hidden", re.IGNORECASE
)
_FORM_CONTROL_TAGS = frozenset(["button", "input", "select", "textarea"])

# Start tag -> (tags it closes, scope boundary tags). The innermost open match is closed unless a
# boundary element is open inside it.
_IMPLIED_END_TAGS = {
    "li": (("li",), ("ul", "ol", "menu")),
    "dd": (("dd", "dt"), ("dl",)),
    "dt": (("dd", "dt"), ("dl",)),
    "td": (("td", "th"), ("table",)),
    "th": (("td", "th"), ("table",)),
    "tr": (("tr",), ("table",)),
}


@dataclass(slots=True)
class Node:
    """A DOM node. Its descendants follow it in the list, up to index ``end`` (exclusive).

    Counts cover only the node's direct content. Text runs with the same ``line`` form one block.
    """

    tag: str
    parent: int
    hints: int = 0
    end: int = 0
    elements: int = 0
    controls: int = 0
    chars: int = 0
    link_chars: int = 0
    line: int = -1
    pieces: list[str] = field(default_factory=list)


class _DomParser(HTMLParser):
    """HTML parser that appends the nodes of one page to a list."""

    def __init__(self, nodes: list[Node]) -> None:
        super().__init__()
        self._nodes = nodes
        # Stack of open elements: (tag, index of its own or enclosing node, whether it is hidden,
        # depth of its own or enclosing block).
        self._open = [(PAGE, len(nodes), False, 0)]
        self._depths = defaultdict(list)
        self._run = self._line = None
        nodes.append(Node(PAGE, len(nodes)))

    def _innermost(self, tags: Iterable[str]) -> int:
        return max(
            (self._depths[tag][-1] for tag in tags if self._depths[tag]), default=0
        )

    def _close_from(self, depth: int) -> None:
        while len(self._open) > depth:
            tag, node_idx, is_hidden, _ = self._open.pop()
            self._depths[tag].pop()
            if node_idx != self._open[-1][1]:
                self._nodes[node_idx].end, self._run = len(self._nodes), None
            if tag in BLOCK_TAGS and not is_hidden:
                self._line = None

    def _close_implied(self, tag: str) -> None:
        if (
            self._depths["p"]
            and not self._open[-1][2] > self._open[self._depths["p"][-1]][2]
        ):
            self._close_from(self._depths["p"][-1])
        if tag in _IMPLIED_END_TAGS:
            close_depth, boundary_depth = map(self._innermost, _IMPLIED_END_TAGS[tag])
            if close_depth > boundary_depth:
                self._close_from(close_depth)

    def handle_starttag(self, tag: str, attrs: list[tuple[str, str | None]]) -> None:
        is_block = tag in BLOCK_TAGS
        if is_block:
            self._close_implied(tag)
        _, node_idx, is_hidden, block_depth = self._open[-1]
        self._nodes[node_idx].elements += 1
        self._nodes[node_idx].controls += tag in _FORM_CONTROL_TAGS
        if tag in BREAK_TAGS and not is_hidden:
            self._run = self._line = None
        if tag in VOID_TAGS:
            return
        is_hidden = is_hidden or tag in NON_CONTENT_TAGS
        hints = 0
        for name, value in attrs if tag not in ("html", "body") else ():
            if name in _HINT_ATTRIBUTES and value:
                for token in _TOKEN_PATTERN.findall(value):
                    hints |= _HINT_BIT_BY_WORD.get(token.lower(), 0)
            elif name == "hidden" or (
                name == "style" and value and _HIDDEN_STYLE_PATTERN.search(value)
            ):
                is_hidden = True
        if not is_hidden and (is_block or hints > HINT_BITS["content"]):
            self._nodes.append(Node(tag, node_idx, hints))
            node_idx, self._run = len(self._nodes) - 1, None
            self._line = None if is_block else self._line
        self._depths[tag].append(len(self._open))
        self._open.append(
            (tag, node_idx, is_hidden, len(self._open) if is_block else block_depth)
        )

    def handle_endtag(self, tag: str) -> None:
        if depths := self._depths[tag]:
            if (
                tag in BLOCK_TAGS
                or tag in NON_CONTENT_TAGS
                or depths[-1] > self._open[-1][3]
            ):
                self._close_from(depths[-1])

    def handle_data(self, data: str) -> None:
        _, node_idx, is_hidden, _ = self._open[-1]
        n_chars = len(data.strip())
        if is_hidden or (self._line is None and not n_chars):
            return
        if self._run is None:
            run_idx = len(self._nodes)
            self._line = run_idx if self._line is None else self._line
            self._run = Node(RUN, node_idx, end=run_idx + 1, line=self._line)
            self._nodes.append(self._run)
        self._run.pieces.append(data)
        self._run.chars += n_chars
        if self._depths["a"]:
            self._run.link_chars += n_chars

    def parse_marked_section(self, i: int, report: int = 1) -> int:
        """Treat ``<![...>`` as a comment, as browsers do. The base class may raise on it."""
        return self.parse_bogus_comment(i, report)

    def read(self, html: str) -> None:
        """Parse the whole page."""
        self.feed(shorten_numeric_char_refs(html).removeprefix("\ufeff"))
        # Buffered markup with no closing bracket is a truncated tag or comment, so don't flush it.
        if not re.match("<[A-Za-z/!?]", self.rawdata):
            self.close()
        self._close_from(1)
        self._nodes[self._open[0][1]].end = len(self._nodes)


def parse(pages: Iterable[str]) -> list[Node]:
    """Parse all pages into one node list. Each page starts with a root that is its own parent."""
    nodes: list[Node] = []
    for html in pages:
        _DomParser(nodes).read(html)
    return nodes


def get_line_text(runs: Iterable[Node]) -> str:
    """Concatenate text runs from one block, trimming and collapsing whitespace."""
    return " ".join("".join(piece for run in runs for piece in run.pieces).split())
