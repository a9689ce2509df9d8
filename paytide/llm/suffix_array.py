"""Find repeated substrings using a suffix array and its longest common prefix (LCP) array."""

import numpy as np

from paytide.llm.text import run_start_mask


def build_suffix_array(symbols: np.ndarray) -> tuple[np.ndarray, list[np.ndarray]]:
    """Build the suffix array by prefix doubling. The last symbol must be a unique sentinel.

    Also returns the rank array of each step: two suffixes have equal ranks at step ``s`` if and only
    if their first ``2**s`` symbols are equal. Each step sorts only the suffixes that are still tied.
    """
    suffix_array = np.argsort(symbols)
    unresolved = np.arange(len(symbols))
    keys = symbols[suffix_array]
    rank = np.empty(len(symbols), np.int32)
    ranks_by_step = []
    while len(unresolved):
        is_group_start = run_start_mask(keys)
        rank[suffix_array[unresolved]] = np.maximum.accumulate(
            unresolved * is_group_start
        )
        unresolved = unresolved[~(is_group_start & np.append(is_group_start[1:], True))]
        tied_suffixes = suffix_array[unresolved]
        keys = (
            rank[tied_suffixes].astype(np.int64) << 32
            | rank[tied_suffixes + 2 ** len(ranks_by_step)]
        )
        sort_order = np.argsort(keys)
        suffix_array[unresolved], keys = tied_suffixes[sort_order], keys[sort_order]
        ranks_by_step.append(rank.copy())
    return suffix_array, ranks_by_step


def build_lcp_array(
    suffix_array: np.ndarray, ranks_by_step: list[np.ndarray]
) -> np.ndarray:
    """Return the longest common prefix length of each pair of adjacent suffixes in the suffix array."""
    lcp = np.zeros(len(suffix_array) - 1, np.int64)
    pairs, pairs_by_step = np.arange(len(lcp)), []
    for rank in ranks_by_step:
        pairs = pairs[rank[suffix_array[pairs]] == rank[suffix_array[pairs + 1]]]
        pairs_by_step.append(pairs)
    for step in reversed(range(len(ranks_by_step))):
        pairs = pairs_by_step[step]
        rank = ranks_by_step[step]
        matched_len = lcp[pairs]
        lcp[pairs] += (
            rank[suffix_array[pairs] + matched_len]
            == rank[suffix_array[pairs + 1] + matched_len]
        ) * 2**step
    return lcp


def find_maximal_repeats(symbols: np.ndarray) -> np.ndarray:
    """Return the length of the maximal repeat starting at each position, or 0 if there is none.

    The deepest LCP interval containing a suffix gives its longest repeated prefix, and that
    interval's depth is the larger of the suffix's LCP values with its two neighbours. An occurrence
    that can be extended to the left is omitted, since it is contained in a longer one.
    Occurrences may overlap.
    """
    suffix_array, ranks_by_step = build_suffix_array(symbols)
    lcp = np.pad(build_lcp_array(suffix_array, ranks_by_step), 1)
    repeat_lengths = np.empty(len(symbols), np.int64)
    repeat_lengths[suffix_array] = np.maximum(lcp[:-1], lcp[1:])
    return np.where(
        np.append(0, repeat_lengths[:-1]) > repeat_lengths, 0, repeat_lengths
    )


def covered(repeat_lengths: np.ndarray, min_length: int) -> np.ndarray:
    """Return a mask of the positions covered by a maximal repeat of at least ``min_length`` symbols."""
    positions = np.arange(len(repeat_lengths))
    return (
        np.maximum.accumulate(
            (positions + repeat_lengths) * (repeat_lengths >= min_length)
        )
        > positions
    )
