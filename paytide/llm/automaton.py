"""A smoothed n-gram model as a weighted automaton with failure arcs (Allauzen, Mohri and Roark, 2003).

Each state represents an n-gram history. It has an arc for each token that followed it in training, and
a failure arc, which carries the backoff weight, to the history without its oldest token. The empty
history has an arc for every token. Only the states and arcs reachable from one block of texts are built.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np

from paytide.llm.text import WordBatch, combine_hashes, sizes_to_offsets, run_start_mask

# A single token serves as both the end-of-text marker and the start-of-text history for the next text.
_BOUNDARY_TOKEN = 0
_ROOT_STATE = 0
_LANE_TOKENS = 32


@dataclass(frozen=True)
class SmoothingParams:
    """Parameters for Dirichlet smoothing (MacKay and Peto, 1995) over additively smoothed unigrams.

    With ``c`` for training counts, ``h'`` for the history ``h`` without its oldest token, ``N``
    training tokens and vocabulary size ``V``::

        P(w)     = (c(w) + pseudo_count) / (N + pseudo_count * (V + 1))
        P(w | h) = (c(h w) + a * P(w | h')) / (c(h) + a),  where a = prior * sqrt(c(h) + 1)

    The lower-order weight ``a`` grows with ``c(h)``, mirroring the growth in a history's distinct continuations.
    """

    order: int = 3
    pseudo_count: float = 0.1
    prior: float = 10.0

    def __post_init__(self):
        if self.order < 1 or self.pseudo_count <= 0 or self.prior <= 0:
            raise ValueError("order, pseudo_count and prior must be positive")


@dataclass(frozen=True)
class NGrams:
    """The distinct n-grams of one order in a block."""

    keys: np.ndarray
    """N-gram hashes, in ascending order."""
    examples: np.ndarray
    """The end position of one occurrence of each n-gram."""
    at: np.ndarray
    """The index of the n-gram ending at each position, or -1 if too close to the start of a text."""


class TokenBlock:
    """Texts concatenated into one token stream: each text's lowercased words, followed by the boundary token."""

    def __init__(self, texts: Sequence[bytes]):
        words = WordBatch(texts, lower=True)
        self.tokens = np.insert(words.hashes(), words.bounds[1:], _BOUNDARY_TOKEN)
        self.counts = words.counts + 1
        self.bounds = sizes_to_offsets(self.counts)

    def grams(self, length: int) -> NGrams:
        keys = self.tokens
        for _ in range(1, length):
            keys = combine_hashes(np.roll(keys, 1), self.tokens)
        offsets = np.arange(len(keys)) - np.repeat(self.bounds[:-1], self.counts)
        positions = np.flatnonzero(offsets >= length - 2)
        positions = positions[np.argsort(keys[positions])]
        is_run_start = run_start_mask(keys[positions])
        ngram_ids = np.full(len(keys), -1)
        ngram_ids[positions] = np.cumsum(is_run_start) - 1
        return NGrams(keys[positions[is_run_start]], positions[is_run_start], ngram_ids)


class BackoffAutomaton:
    """The states and arcs for a block's n-grams. Arc labels are indices into the block's distinct tokens."""

    def __init__(
        self,
        ngrams: Sequence[NGrams],
        counts: Sequence[np.ndarray],
        words: np.ndarray,
        smoothing: SmoothingParams,
    ):
        """Build the automaton from corpus-wide n-gram training ``counts`` and the unigram probabilities in ``words``."""
        labels = ngrams[0].at
        self._label_count = len(words)
        self._history_length = len(ngrams) - 1
        state_offsets = 1 + sizes_to_offsets([len(level.keys) for level in ngrams])
        priors = [smoothing.prior * np.sqrt(count + 1) for count in counts[:-1]]
        keys = []
        weights = []
        targets = []
        failures = [[_ROOT_STATE]]
        probability = words
        for length, (level, count) in enumerate(zip(ngrams, counts), start=1):
            if length == 1:
                source = backoff_state = np.full(len(count), _ROOT_STATE)
            else:
                lower_order = ngrams[length - 2]
                prior = priors[length - 2]
                history = lower_order.at[level.examples - 1]
                suffix = lower_order.at[level.examples]
                probability = (count + prior[history] * probability[suffix]) / (
                    counts[length - 2] + prior
                )[history]
                source = state_offsets[length - 2] + history
                backoff_state = state_offsets[length - 2] + suffix
            label = labels[level.examples]
            target = (
                backoff_state
                if length == len(ngrams)
                else state_offsets[length - 1] + np.arange(len(count))
            )
            if len(ngrams) > 1:
                target = np.where(label == labels[-1], state_offsets[0] + label, target)
            arcs = np.flatnonzero((count > 0) | (length == 1))
            keys.append((source * self._label_count + label)[arcs])
            weights.append(np.log10(probability[arcs]))
            targets.append(target[arcs])
            failures.append(backoff_state)

        sort_order = np.argsort(np.concatenate(keys))
        self._keys, self._weights, self._targets = (
            np.concatenate(parts)[sort_order] for parts in (keys, weights, targets)
        )
        self._failures = np.concatenate(failures[:-1])
        self._backoffs = np.log10(
            np.concatenate(
                [[1.0], *(a / (count + a) for count, a in zip(counts, priors))]
            )
        )

    def step(
        self, states: np.ndarray, labels: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Consume one label per state, following failure arcs until it matches. Return the new states and weights."""
        states, weights, pending = (
            states.copy(),
            np.zeros(len(states)),
            np.arange(len(states)),
        )
        while len(pending):
            lookup_keys = states[pending] * self._label_count + labels[pending]
            arcs = np.searchsorted(self._keys, lookup_keys, side="right") - 1
            found = self._keys[arcs] == lookup_keys
            matched = pending[found]
            arcs = arcs[found]
            pending = pending[~found]
            weights[matched] += self._weights[arcs]
            states[matched] = self._targets[arcs]
            weights[pending] += self._backoffs[states[pending]]
            states[pending] = self._failures[states[pending]]
        return states, weights

    def traverse(self, labels: np.ndarray) -> np.ndarray:
        """Return the log10 probability of each label in a block, given the labels before it.

        The state depends only on the last ``order - 1`` labels, so the stream is split into lanes for
        vectorized processing. Each lane first consumes the preceding labels to initialize its state.
        """
        overlap = self._history_length
        padded = np.pad(
            labels, (overlap, -len(labels) % _LANE_TOKENS), constant_values=labels[-1]
        )
        lanes = np.lib.stride_tricks.sliding_window_view(
            padded, overlap + _LANE_TOKENS
        )[::_LANE_TOKENS]
        states = np.full(len(lanes), _ROOT_STATE)
        weights = np.empty(lanes.shape)
        for column in range(lanes.shape[1]):
            states, weights[:, column] = self.step(states, lanes[:, column])
        return weights[:, overlap:].ravel()[: len(labels)]
