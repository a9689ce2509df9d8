"""Extract the main text of web pages using boosted trees over their DOM nodes.

The model predicts the log odds that each node's subtree contains main text. Decoding then selects
the most likely set of nodes in which every node's parent is also selected. As a result, a long
comment is dropped along with its comment section, while a wrapper with a misleading name is kept
if it contains the article.
"""

from collections.abc import Iterable, Iterator, Sequence
from functools import cache
from itertools import groupby

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import length, xxhash64

from paytide.llm.boosted_trees import (
    BoostedTrees,
    TreeBoostingParams,
    fit_boosted_trees,
)
from paytide.llm.dom import DomForest
from paytide.llm.node_features import ForestIndex, extract_node_features
from paytide.llm.page_layouts import generate_labelled_pages
from paytide.llm.text import map_text_chunks

_NUM_SYNTHETIC_PAGES = 2500


def extract_main_text(pages: DataFrame, model: BoostedTrees | None = None) -> DataFrame:
    """Return ``page_id``, ``url``, the main ``text`` of the full HTML, and its ``n_chars``, without a shuffle.

    Character references are decoded, whitespace within a block is collapsed to one space, and the trimmed
    blocks are joined with newlines in document order. The default model is ``general_extractor()``.

    Returns one row per input row, including rows with a null or duplicate id or url. Null or empty HTML
    and pages without main text give an empty string. Malformed markup is parsed on a best-effort basis.
    Empty input gives an empty result.
    """
    model = model or general_extractor()

    def extract_chunk(chunk: list[bytes]) -> dict[str, object]:
        return {
            "text": predict_main_texts(
                [html.decode(errors="replace") for html in chunk], model
            )
        }

    extracted = map_text_chunks(
        pages, extract_chunk, "text string", keep=["page_id", "url"], text="html"
    )
    return extracted.withColumn("n_chars", length("text").cast("long"))


def train_extractor(
    labelled_pages: DataFrame,
    max_pages: int = 2000,
    params: TreeBoostingParams = TreeBoostingParams(),
) -> BoostedTrees:
    """Fit a model to at most ``max_pages`` rows of ``html`` and ``main_text``, sampled by hash.

    Rows with a null in either column are ignored. Falls back to ``general_extractor()`` if no rows remain.
    """
    valid_pages = labelled_pages.select("html", "main_text").dropna()
    sample = (
        valid_pages.orderBy(xxhash64("html", "main_text")).limit(max_pages).collect()
    )
    return fit_extractor(sample, params) if sample else general_extractor()


@cache
def general_extractor() -> BoostedTrees:
    """Return the default model, trained on synthetic examples of common page layouts."""
    return fit_extractor(
        generate_labelled_pages(_NUM_SYNTHETIC_PAGES), TreeBoostingParams()
    )


def fit_extractor(
    examples: Sequence[tuple[str, str]], params: TreeBoostingParams
) -> BoostedTrees:
    """Fit a model to (html, main text) pairs. A block is labelled positive if it equals a line of the main text."""
    forest = DomForest(html for html, _ in examples)
    index = ForestIndex(forest)
    main_lines_by_root = {
        root: set(text.split("\n")) for root, (_, text) in zip(forest.roots, examples)
    }
    is_main = np.zeros(len(forest.nodes), bool)
    for runs, line in _iter_text_blocks(forest, forest.texts):
        is_main[runs] = line in main_lines_by_root[index.root[runs[0]]]
    return fit_boosted_trees(
        extract_node_features(forest, index),
        (index.within(is_main) > 0).astype(int),
        params,
    )


def predict_main_texts(pages: Sequence[str], model: BoostedTrees) -> list[str]:
    """Return the main text of each page. ``pages`` must not be empty."""
    forest = DomForest(pages)
    index = ForestIndex(forest)
    is_selected = decode_tree(
        index.node.parent.tolist(),
        model.logits(extract_node_features(forest, index)).tolist(),
    )
    lines_by_root = {root: [] for root in forest.roots}
    for runs, line in _iter_text_blocks(
        forest,
        (
            run
            for run, text in forest.texts.items()
            if is_selected[run] or text.isspace()
        ),
    ):
        lines_by_root[index.root[runs[0]]].append(line)
    return ["\n".join(lines) for lines in lines_by_root.values()]


def decode_tree(parents: list[int], logits: list[float]) -> list[bool]:
    """Return a mask of the nodes that maximize the sum of logits, given that a selected node's parent must be selected.

    Parents must precede their children, and a root is its own parent.
    """
    subtree_scores = list(logits)
    for node in reversed(range(len(subtree_scores))):
        if subtree_scores[node] > 0 and parents[node] != node:
            subtree_scores[parents[node]] += subtree_scores[node]
    is_selected = [score > 0 for score in subtree_scores]
    for node, parent in enumerate(parents):
        is_selected[node] &= is_selected[parent]
    return is_selected


def _iter_text_blocks(
    forest: DomForest, runs: Iterable[int]
) -> Iterator[tuple[list[int], str]]:
    """Group text runs by block and yield each block's runs and whitespace-normalized text, skipping empty blocks."""
    for _, group in groupby(runs, lambda run: forest.nodes[run].block):
        block_runs = list(group)
        if line := " ".join("".join(forest.texts[run] for run in block_runs).split()):
            yield block_runs, line
