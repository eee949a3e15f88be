"""Language-independent numeric features for DOM nodes."""

from operator import attrgetter

import numpy as np

from walkmatch.llm.main_text.dom import HINT_BITS, PAGE, RUN, Node

# HTML tags grouped by structural role.
_TAG_GROUPS = {
    "run": RUN,
    "root": f"{PAGE} html body",
    "title": "h1",
    "heading": "h2 h3 h4 h5 h6 hgroup",
    "paragraph": "p pre blockquote",
    "list": "ul ol dl",
    "item": "li dd dt",
    "table": "table thead tbody tfoot tr td th caption",
    "article": "article",
    "main": "main",
    "box": "div section center",
    "header": "header",
    "aside": "nav menu aside footer address dialog",
    "form": "form fieldset legend search",
}
_GROUP_BY_TAG = {
    tag: i for i, tags in enumerate(_TAG_GROUPS.values()) for tag in tags.split()
}
_NODE_FIELDS = ("parent", "end", "hints", "elements", "controls", "chars", "link_chars")


class _TreeAggregator:
    """Vectorized aggregations over each node's descendants and ancestors."""

    def __init__(self, parent: np.ndarray, end: np.ndarray) -> None:
        self.parent = parent
        self.end = end
        self.number = np.arange(len(parent))
        self.root = np.maximum.accumulate(
            np.where(parent == self.number, self.number, 0)
        )

    def below(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its descendants."""
        prefix_sums = np.concatenate([[0], np.cumsum(values)])
        return prefix_sums[self.end] - prefix_sums[:-1]

    def above(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node and its ancestors."""
        return np.cumsum(values - np.bincount(self.end, values, len(values) + 1)[:-1])

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the preceding nodes on the same page."""
        prefix_sums = np.cumsum(values) - values
        return prefix_sums - prefix_sums[self.root]

    def of_children(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's direct children."""
        return np.bincount(
            self.parent, values * (self.parent != self.number), len(values)
        )

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return the index of each node's nearest ancestor-or-self in ``mask``, else its root."""
        ancestor = np.where(mask, self.number, self.parent)
        while ((next_ancestor := ancestor[ancestor]) != ancestor).any():
            ancestor = next_ancestor
        return ancestor

    def best_of_page(self, values: np.ndarray) -> np.ndarray:
        """Return a mask selecting the first node with the highest positive value on each page."""
        page_max = np.zeros(len(values))
        np.maximum.at(page_max, self.root, values)
        is_max = (values == page_max[self.root]) & (values > 0)
        return is_max & (self.before(is_max) == 0)


def node_features(nodes: list[Node]) -> np.ndarray:
    """Return one row per node of tag, hint, subtree, ancestry, position and sibling features."""
    fields = np.array(list(map(attrgetter(*_NODE_FIELDS), nodes)), np.int64).T
    parent, end, hints, elements, controls, node_chars, node_link_chars = fields
    tree = _TreeAggregator(parent, end)
    root, ones = tree.root, np.ones(len(nodes))
    group = np.array([_GROUP_BY_TAG.get(node.tag, len(_TAG_GROUPS)) for node in nodes])
    tag = {name: group == index for index, name in enumerate(_TAG_GROUPS)}
    hint = {name: hints & bit > 0 for name, bit in HINT_BITS.items()}

    chars = tree.below(node_chars)
    runs = tree.below(tag["run"])
    non_link_chars = node_chars - node_link_chars
    link_density = tree.below(node_link_chars) / np.maximum(chars, 1)
    text_density = chars / (tree.below(elements) + 1)
    char_ratio = chars / np.maximum(chars[root], 1)
    has_title = tree.below(tag["title"]) > 0
    has_controls = tree.below(controls) > 0
    subtree = [
        chars,
        runs,
        chars / np.maximum(runs, 1),
        link_density,
        text_density,
        char_ratio,
    ]
    has_copyright = np.array(
        [any("©" in piece for piece in node.pieces) for node in nodes]
    )
    subtree += [
        has_title,
        has_controls,
        tree.below(has_copyright) / np.maximum(runs, 1),
    ]

    is_header = tag["header"] | hint["header"]
    is_boilerplate = hints & ~(HINT_BITS["content"] | HINT_BITS["header"]) > 0
    is_boilerplate |= tag["aside"] | tag["form"]
    is_semantic = tag["article"] | tag["main"]
    is_content = (is_semantic | hint["content"]) & ~is_boilerplate & ~is_header
    # Don't exclude page-level wrappers, which are often named after a sidebar they contain.
    is_excluded = is_boilerplate & ~has_title & (tree.below(tag["main"]) == 0)
    excluded_depth = tree.above(is_excluded)
    valid_content = is_content & (excluded_depth == 0)
    valid_article = tag["article"] & valid_content
    boilerplate_idx = tree.nearest(is_boilerplate)
    ancestry = [
        *(
            tree.above(mask)
            for mask in (ones, is_boilerplate, is_header, is_content, hint["comment"])
        ),
        *(
            tree.above(mask)
            for mask in (tag["aside"], tag["table"], tag["list"], tag["title"])
        ),
        *(tree.above(mask) for mask in (valid_content, valid_article)),
        *(tree.below(mask) for mask in (valid_content, valid_article)),
        *(
            tree.below(mask)[root]
            for mask in (valid_content, valid_article, is_boilerplate, tag["title"])
        ),
        *(
            np.where(is_boilerplate[boilerplate_idx], v[boilerplate_idx], -1)
            for v in (char_ratio, tree.below(is_content), hints)
        ),
        is_boilerplate,
        excluded_depth,
        tree.nearest(is_content) > boilerplate_idx,
    ]

    prose = non_link_chars * (excluded_depth == 0) * (tree.above(is_header) == 0)
    is_leaf = tree.of_children(~tag["run"]) == 0
    # The core node has the most prose in children that are, or wrap, a single block.
    blocks = tree.below(is_leaf & ~tag["run"])
    is_core = tree.best_of_page(
        tree.of_children(tree.below(prose) * (blocks <= 1)) * (runs > 1)
    )
    # A section is an innermost element containing both a heading and non-heading prose.
    has_prose = tree.below(prose * (tree.above(tag["title"] | tag["heading"]) == 0)) > 0
    section_masks = [
        has_prose & (tree.below(tag[name]) > 0) for name in ("title", "heading")
    ]
    core_ancestor = tree.nearest(tree.below(is_core) > 0)
    title_ancestor = tree.nearest(has_title)
    depth = tree.above(ones)
    position = [
        tree.above(is_core),
        *(tree.above(mask & (tree.below(mask) == 1)) for mask in section_masks),
        *(
            v
            for idx in (core_ancestor, title_ancestor)
            for v in (depth - depth[idx], tag["root"][idx])
        ),
        *(link_density[idx] for idx in (core_ancestor, title_ancestor)),
        tree.below(prose) / np.maximum(tree.below(prose)[root], 1),
        tree.before(is_core),
        tree.before(prose),
        tree.below(prose)[root] - tree.before(prose) - tree.below(prose),
        tree.before(tag["title"]),
        tree.before(node_chars) / np.maximum(chars[root], 1),
    ]

    # Text runs use the sibling features of their enclosing element.
    element = np.where(tag["run"], parent, tree.number)
    container = parent[element]
    _, inverse, counts = np.unique(
        parent * 32 + group, return_inverse=True, return_counts=True
    )
    siblings = [
        tree.of_children(ones)[container],
        tree.of_children(tag["paragraph"])[container],
        counts[inverse][element],
        group[element],
        is_leaf[element],
        chars[element] / np.maximum(chars[container], 1),
        *(
            v[container]
            for v in (link_density, text_density, char_ratio, has_title, has_controls)
        ),
    ]
    columns = [*tag.values(), *hint.values(), *subtree, *ancestry, *position, *siblings]
    return np.array(columns, np.float32).T
