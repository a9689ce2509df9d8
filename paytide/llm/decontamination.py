"""Detect benchmark text in training documents using winnowing.

In each window of words, only the k-gram with the minimum hash is kept as a fingerprint
(Schleimer, Wilkerson and Aiken, 2003). A window shared by a document and a benchmark item selects
the same k-gram in both, so joining on fingerprints has no false negatives. Each hit is then
extended word by word in both directions, and counts as a match if it spans at least one window.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_distinct,
    array_position,
    bit_or,
    coalesce,
    col,
    collect_set,
    expr,
    flatten,
    get,
    inline,
    monotonically_increasing_id,
    reverse,
    sequence,
    shiftright,
    size,
    sort_array,
    struct,
    zip_with,
)

from paytide.llm.staging import settle, exclude_documents
from paytide.llm.text import (
    ALPHANUMERIC_TABLE,
    WordBatch,
    ngram_hashes,
    to_list_array,
    map_text_chunks,
    concat_ranges,
)

# A seed is a fingerprint plus the hashes of the surrounding words that its windows can cover.
_SEEDS_SCHEMA = """
    n_words long,
    seeds array<struct<fingerprint long, width long, position long, before array<long>, onward array<long>>>
"""
# The bitmap filter is fixed at 8 MiB. Saturating it only lets more false positives reach the join.
_SIEVE_CELLS = 2**20


@dataclass(frozen=True)
class WinnowingParams:
    """Every shared span of ``window_words`` is found. ``gram_words`` only trades candidate hits against fingerprint count."""

    window_words: int = 10
    gram_words: int = 6

    def __post_init__(self):
        if not 1 <= self.gram_words <= self.window_words:
            raise ValueError("gram_words must lie between 1 and window_words")


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingParams = WinnowingParams(),
) -> DataFrame:
    """Find the words of each document that match a window of a benchmark item (``item_id``, ``text``).

    Words are runs of digits, letters and non-ASCII characters, with A-Z lowercased, and are
    compared by 64-bit hash. An item shorter than a window is treated as one window. Returns ``doc_id``,
    ``n_words``, ``n_hit``, ``spans`` (the matched words as maximal half-open ``begin``, ``end`` ranges
    of zero-based word indices), the sorted ``item_ids`` and ``contaminated``.

    Returns one row per input row, including rows with null or duplicate ids. Null and empty texts have
    no words and match nothing. Duplicate item ids are listed once; an item with a null id still matches
    but is not listed. An empty benchmark matches nothing, and empty ``documents`` gives an empty result.
    """
    all_widths = range(1, winnowing.window_words + 1)
    extract_item_seeds = partial(
        _extract_seeds, winnowing=winnowing, widths=all_widths, sieve=None
    )
    items = map_text_chunks(
        benchmark, extract_item_seeds, _SEEDS_SCHEMA, keep=["item_id"]
    )
    item_seeds = settle(
        items.select("item_id", inline("seeds")).drop("position").distinct()
    )

    widths = sorted(item_seeds.agg(collect_set("width")).first()[0]) or [
        winnowing.window_words
    ]
    extract_doc_seeds = partial(
        _extract_seeds,
        winnowing=winnowing,
        widths=widths,
        sieve=_build_fingerprint_filter(item_seeds),
    )
    doc_seeds = map_text_chunks(documents, extract_doc_seeds, _SEEDS_SCHEMA)
    doc_seeds = settle(doc_seeds.withColumn("row_no", monotonically_increasing_id()))

    hits = _extend_hits(doc_seeds.select("row_no", inline("seeds")), item_seeds)
    hits_by_doc = hits.groupBy("row_no").agg(
        sort_array(array_distinct(flatten(collect_set("words")))).alias("words"),
        sort_array(collect_set("item_id")).alias("item_ids"),
    )
    matched_words = coalesce("words", array())
    return doc_seeds.join(hits_by_doc, "row_no", "left").select(
        "doc_id",
        "n_words",
        size(matched_words).cast("long").alias("n_hit"),
        _collapse_to_ranges(matched_words).alias("spans"),
        coalesce("item_ids", array()).alias("item_ids"),
        col("words").isNotNull().alias("contaminated"),
    )


def drop_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    winnowing: WinnowingParams = WinnowingParams(),
) -> DataFrame:
    """Return the uncontaminated rows with all columns. Rows that share an id are all dropped if any is contaminated."""
    return exclude_documents(
        documents,
        find_contamination(documents, benchmark, winnowing).filter("contaminated"),
    )


def winnow(
    gram_hashes: np.ndarray, start_mask: np.ndarray, window_size: int
) -> np.ndarray:
    """Return the position of the minimum hash (rightmost on ties) in each window whose start is set in ``start_mask``."""
    n_windows = max(len(gram_hashes) - window_size + 1, 0)
    min_hashes = gram_hashes[:n_windows].copy()
    offsets = np.zeros(n_windows, np.int32)
    for offset in range(1, window_size):
        candidates = gram_hashes[offset : offset + n_windows]
        np.maximum(offsets, (candidates <= min_hashes) * np.int32(offset), out=offsets)
        np.minimum(min_hashes, candidates, out=min_hashes)
    starts = np.flatnonzero(start_mask[:n_windows])
    is_selected = np.zeros(len(gram_hashes), bool)
    is_selected[starts + offsets[starts]] = True
    return np.flatnonzero(is_selected)


def _extract_seeds(
    texts: list[bytes],
    winnowing: WinnowingParams,
    widths: Sequence[int],
    sieve: Broadcast | None,
) -> dict[str, object]:
    """Extract document seeds for every window width or, if ``sieve`` is None, item seeds for each item's own width."""
    words = WordBatch(texts, ALPHANUMERIC_TABLE, lower=True)
    hashes = words.hashes()
    remaining = words.remaining()
    seeds_by_width = []
    for width in widths:
        start_mask = remaining >= width
        if sieve is None:
            start_mask &= np.repeat(
                np.minimum(words.counts, winnowing.window_words) == width, words.counts
            )
        gram_size = min(winnowing.gram_words, width)
        gram_hashes = ngram_hashes(hashes, gram_size).view(np.int64)
        selected = winnow(gram_hashes, start_mask, width - gram_size + 1)
        seeds = np.stack(
            [gram_hashes[selected] ^ width, np.full(len(selected), width), selected]
        )
        if sieve is not None:
            seeds = seeds[
                :,
                sieve.value[seeds[0] >> 6 & _SIEVE_CELLS - 1] >> (seeds[0] & 63) & 1
                == 1,
            ]
        seeds_by_width.append(seeds)
    seeds = np.hstack(seeds_by_width)
    fingerprint, width, position = np.ascontiguousarray(
        seeds[:, np.argsort(seeds[2], kind="stable")]
    )
    text_index = np.searchsorted(words.bounds, position, side="right") - 1
    word_index = position - words.bounds[text_index]
    n_before = np.clip(width - winnowing.gram_words, 0, word_index)
    n_onward = np.minimum(width, remaining[position])
    fields = {
        "fingerprint": fingerprint,
        "width": width,
        "position": word_index,
        "before": to_list_array(
            hashes[concat_ranges(position - n_before, n_before)].view(np.int64),
            n_before,
        ),
        "onward": to_list_array(
            hashes[concat_ranges(position, n_onward)].view(np.int64), n_onward
        ),
    }
    records = pa.StructArray.from_arrays(list(fields.values()), list(fields))
    return {
        "n_words": words.counts,
        "seeds": to_list_array(records, np.bincount(text_index, minlength=len(texts))),
    }


def _build_fingerprint_filter(item_seeds: DataFrame) -> Broadcast:
    """Broadcast a bitmap of benchmark fingerprints so that most training fingerprints are dropped before the shuffle."""
    cell_index = shiftright("fingerprint", 6).bitwiseAND(_SIEVE_CELLS - 1)
    bit_mask = expr("shiftleft(1L, int(fingerprint & 63))")
    nonzero_cells = (
        item_seeds.groupBy(cell_index.alias("cell"))
        .agg(bit_or(bit_mask).alias("bits"))
        .toArrow()
    )
    bitmap = np.zeros(_SIEVE_CELLS, np.int64)
    bitmap[nonzero_cells["cell"].to_numpy()] = nonzero_cells["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitmap)


def _extend_hits(doc_seeds: DataFrame, item_seeds: DataFrame) -> DataFrame:
    """Return the indices of the matching words around each shared fingerprint, if they span a full window."""
    item_seeds = item_seeds.withColumnsRenamed(
        {"before": "item_before", "onward": "item_onward"}
    )
    extended = doc_seeds.join(item_seeds, ["fingerprint", "width"]).select(
        "row_no",
        "item_id",
        "width",
        (
            col("position")
            - _common_prefix_length(reverse("before"), reverse("item_before"))
        ).alias("begin"),
        (
            col("position") + _common_prefix_length(col("onward"), col("item_onward"))
        ).alias("end"),
    )
    full_matches = extended.filter(col("end") - col("begin") >= col("width"))
    return full_matches.select(
        "row_no", "item_id", sequence("begin", col("end") - 1).alias("words")
    )


def _common_prefix_length(left: Column, right: Column) -> Column:
    """Return the number of leading elements that two arrays share."""
    is_equal = zip_with(left, right, lambda x, y: x.eqNullSafe(y))
    return array_position(array_append(is_equal, False), False) - 1


def _collapse_to_ranges(numbers: Column) -> Column:
    """Collapse sorted distinct integers into half-open ranges of consecutive values."""
    run_starts = F.filter(
        numbers, lambda number, i: ~get(numbers, i - 1).eqNullSafe(number - 1)
    )
    run_ends = F.filter(
        numbers, lambda number, i: ~get(numbers, i + 1).eqNullSafe(number + 1)
    )
    return zip_with(
        run_starts,
        run_ends,
        lambda first, last: struct(first.alias("begin"), (last + 1).alias("end")),
    )
