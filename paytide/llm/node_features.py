"""Subtree, attribute, ancestor and sibling features for every node in a DOM forest."""

from itertools import chain

import numpy as np

from paytide.llm.dom import HINTS, NODE_KINDS, DomForest, Node
from paytide.llm.text import sizes_to_offsets

_MAIN_CONTENT_HINT_MASK = sum(1 << HINTS.index(name) for name in ("article", "content"))
_LONG_TEXT_RUN_THRESHOLD = 80


class ForestIndex:
    """Columnar representation of a DOM forest, with vectorized subtree sums and ancestor lookups."""

    def __init__(self, forest: DomForest):
        columns = (
            np.fromiter(chain.from_iterable(forest.nodes), np.int64)
            .reshape(-1, len(Node._fields))
            .T
        )
        self.node = Node(*columns.copy())
        self.numbers = np.arange(len(forest.nodes))
        self.root = np.repeat(
            forest.roots, np.diff(forest.roots, append=len(forest.nodes))
        )
        self.end = self.numbers + 1
        self.end[list(forest.subtree_ends)] = list(forest.subtree_ends.values())

    def within(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over each node's subtree."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[self.end] - prefix_sums[:-1]

    def before(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over the nodes of the same page that precede each node in document order."""
        prefix_sums = sizes_to_offsets(values)
        return prefix_sums[:-1] - prefix_sums[self.root]

    def nearest(self, mask: np.ndarray) -> np.ndarray:
        """Return each node's nearest ancestor-or-self selected by ``mask``, falling back to the root."""
        ancestor = np.where(mask, self.numbers, self.node.parent)
        while not np.array_equal(next_ancestor := ancestor[ancestor], ancestor):
            ancestor = next_ancestor
        return ancestor

    def among_siblings(self, values: np.ndarray) -> np.ndarray:
        """Sum ``values`` over all children of each node's parent."""
        return np.bincount(self.node.parent, values * (self.node.depth > 0))[
            self.node.parent
        ]


def extract_node_features(forest: DomForest, index: ForestIndex) -> np.ndarray:
    """Return a matrix with one row per feature and one column per node. Features never depend on other pages."""
    node = index.node
    root = index.root
    parent = index.node.parent
    num_nodes = len(index.numbers)
    subtree_chars = index.within(node.characters)
    non_link_chars = node.characters - node.linked
    tag_counts = index.within(
        np.bincount(np.array(forest.inline_parents, int), minlength=num_nodes) + 1
    )
    is_box = node.kind == NODE_KINDS.index("box")
    has_content_hint = node.hints & _MAIN_CONTENT_HINT_MASK > 0
    is_boilerplate = node.hints & ~_MAIN_CONTENT_HINT_MASK > 0
    is_article = (node.hints >> HINTS.index("article") & 1 > 0) & ~is_boilerplate
    page_share = index.within(non_link_chars) / np.maximum(
        index.within(non_link_chars)[root], 1
    )
    nearest_boilerplate = index.nearest(is_boilerplate)
    is_content = has_content_hint & ~is_boilerplate
    # Treat a top-level heading in a small boilerplate element outside the main content as the site name.
    is_site_name = (
        is_boilerplate[nearest_boilerplate]
        & (page_share[nearest_boilerplate] < 0.5)
        & ~is_content[index.nearest(is_content)]
    )
    is_title = (node.kind == NODE_KINDS.index("title")) & ~is_site_name

    subtree_features = [
        np.log1p(subtree_chars),
        np.log1p(subtree_chars / tag_counts),
        index.within(node.linked) / np.maximum(subtree_chars, 1),
        page_share,
        title_counts := np.minimum(index.within(is_title), 2),
        article_counts := np.minimum(index.within(is_article), 2),
        index.within(
            np.bincount(np.array(forest.control_parents, int), minlength=num_nodes)
        )
        > 0,
    ]
    node_features = [
        *(node.kind == kind for kind in range(len(NODE_KINDS))),
        *(node.hints >> bit & 1 for bit in range(len(HINTS))),
        is_boilerplate,
        node.depth,
        np.log1p(index.within(non_link_chars >= _LONG_TEXT_RUN_THRESHOLD)),
        np.log1p(index.within(node.kind == NODE_KINDS.index("paragraph"))),
        index.before(non_link_chars)
        / np.maximum(index.within(non_link_chars)[root], 1),
        np.minimum(index.before(is_title), 2),
        index.within(is_title)[root] > index.before(is_title) + index.within(is_title),
        title_counts[root],
        article_counts[root],
        np.minimum(index.within(is_boilerplate)[root], 4),
        index.within(is_content)[root] > 0,
    ]

    ancestor_features = [
        node.kind[parent],
        *(feature[parent] for feature in subtree_features),
    ]
    for mask in (
        is_boilerplate,
        is_content,
        is_article,
        title_counts > 0,
        page_share > 0.5,
        is_box,
    ):
        ancestor = index.nearest(mask)
        distance = np.where(
            mask[ancestor], np.minimum(node.depth - node.depth[ancestor], 8), 9
        )
        ancestor_features += [
            distance,
            page_share[ancestor],
            title_counts[ancestor],
            node.depth[ancestor] > node.depth[nearest_boilerplate],
        ]
    ancestor_features += [
        node.hints[nearest_boilerplate] == 1 << HINTS.index("header"),
        article_counts[nearest_boilerplate],
    ]
    # Root of the largest enclosing subtree that does not contain a title.
    branch_root = index.nearest(title_counts[parent] > 0)
    ancestor_features += [
        node.kind[branch_root],
        *(feature[branch_root] for feature in subtree_features),
    ]

    _, sibling_group, group_sizes = np.unique(
        parent * (node.look.max() + 1) + node.look,
        return_inverse=True,
        return_counts=True,
    )
    has_next = index.end < index.end[parent]
    next_sibling = np.where(has_next, index.end, num_nodes)
    prev_sibling = np.full(num_nodes, num_nodes)
    prev_sibling[index.end[has_next]] = index.numbers[has_next]
    sibling_features = [
        np.log1p(index.among_siblings(np.ones(num_nodes))),
        np.log1p(index.among_siblings(node.kind == NODE_KINDS.index("paragraph"))),
        np.log1p(group_sizes[sibling_group]),
        np.log1p(group_sizes[sibling_group][parent]),
        np.bincount(sibling_group, page_share)[sibling_group][index.nearest(is_box)],
        np.bincount(sibling_group, title_counts * (node.look % 2))[sibling_group][
            branch_root
        ]
        > 0,
        np.minimum(index.among_siblings(is_boilerplate), 3)[branch_root],
        subtree_chars / np.maximum(subtree_chars[parent], 1),
        *(
            np.append(feature, -1)[sibling]
            for feature in subtree_features[:3]
            for sibling in (prev_sibling, next_sibling)
        ),
    ]
    return np.array(
        [*subtree_features, *node_features, *ancestor_features, *sibling_features],
        np.float32,
    )
