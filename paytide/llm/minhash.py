"""Word shingling and b-bit MinHash sketches (Li and König, 2010)."""

import math
from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import bit_count, lit, shiftrightunsigned

from paytide.llm.text import (
    WordBatch,
    combine_hashes,
    ngram_hashes,
    to_list_array,
    sizes_to_offsets,
    concat_ranges,
    reduce_segments,
    run_start_mask,
    mix64,
)

SKETCH_SCHEMA = (
    "n_shingles long, digest long, signature array<long>, buckets array<long>"
)
# Number of standard errors a similarity estimate may fall below the threshold before the pair is pruned.
_MARGIN = 5


@dataclass(frozen=True)
class MinHash:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold shares no band with probability 2.5e-7.
    """

    shingle_words: int = 5
    min_percent: int = 75
    bands: int = 40
    band_rows: int = 4
    bits: int = 2
    seed: int = 0

    def __post_init__(self):
        if self.bits not in (1, 2, 4, 8):
            raise ValueError("bits must be 1, 2, 4 or 8")

    @property
    def minima(self) -> int:
        return self.bands * self.band_rows

    def shingle(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's sorted, distinct shingle hashes in one flat array, and the count per text."""
        words = WordBatch(texts, lower=True)
        width = self.shingle_words
        pad_counts = np.maximum(width - words.counts, 0)
        padded = np.insert(words.hashes(), np.repeat(words.bounds[1:], pad_counts), 0)
        sizes = (words.counts + pad_counts - width + 1) * (words.counts > 0)
        shingles = ngram_hashes(padded, width)[
            concat_ranges(sizes_to_offsets(words.counts + pad_counts)[:-1], sizes)
        ]
        offsets = sizes_to_offsets(sizes)
        for text_shingles in np.split(shingles, offsets[1:-1]):
            text_shingles.sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][sizes > 0]] = True
        return shingles[is_first], reduce_segments(np.add, is_first, offsets)

    def full_sets(self, texts: list[bytes]) -> dict[str, object]:
        shingles, sizes = self.shingle(texts)
        return {"shingles": to_list_array(shingles.view(np.int64), sizes)}

    def sketch(self, texts: list[bytes]) -> dict[str, object]:
        """Compute the ``SKETCH_SCHEMA`` columns: shingle count, set digest, packed b-bit signature and LSH band keys.

        Band keys use all bits of their MinHash values, since a few low bits would collide increasingly
        often as the corpus grows.
        """
        shingles, sizes = self.shingle(texts)
        offsets = sizes_to_offsets(sizes)
        multipliers = (
            mix64(
                np.arange(1, self.minima + 1, dtype=np.uint64) + self.seed * self.minima
            )
            | 1
        )
        min_hashes = mix64(
            np.stack(
                [
                    reduce_segments(np.minimum, shingles * multiplier, offsets)
                    for multiplier in multipliers
                ],
                axis=1,
            )
        )

        buckets = np.arange(self.bands, dtype=np.uint64)
        for row in range(self.band_rows):
            buckets = combine_hashes(buckets, min_hashes[:, row :: self.band_rows])
        low_bits = np.unpackbits(
            min_hashes.astype(np.uint8)[:, :, None],
            axis=2,
            count=self.bits,
            bitorder="little",
        )
        low_bits = np.pad(
            low_bits.reshape(len(texts), -1),
            ((0, 0), (0, -self.minima * self.bits % 64)),
        )
        signature = np.packbits(low_bits, axis=1, bitorder="little").view("<i8")
        return {
            "n_shingles": sizes,
            "digest": reduce_segments(np.add, shingles, offsets).view(np.int64),
            "signature": to_list_array(
                signature.ravel(), np.full(len(texts), signature.shape[1])
            ),
            "buckets": to_list_array(
                buckets.ravel().view(np.int64), np.full(len(texts), self.bands)
            ),
        }

    def estimate(self, left: Column, right: Column) -> Column:
        """Estimate Jaccard similarity from two signatures, correcting for random collisions in the low bits."""
        low_bit_mask = lit(
            sum(1 << shift for shift in range(0, 64, self.bits))
            if self.bits > 1
            else -1
        ).cast("long")
        num_mismatches = lit(0)
        for word_index in range(math.ceil(self.minima * self.bits / 64)):
            diff_bits = left[word_index].bitwiseXOR(right[word_index])
            for step in range(self.bits.bit_length() - 1):
                diff_bits = diff_bits.bitwiseOR(shiftrightunsigned(diff_bits, 2**step))
            num_mismatches += bit_count(diff_bits.bitwiseAND(low_bit_mask))
        return 1 - num_mismatches / (self.minima * (1 - 2.0**-self.bits))

    def may_match(self, left: Column, right: Column) -> Column:
        """Check whether two signatures are similar enough to verify the pair on full shingle sets."""
        threshold = self.min_percent / 100
        collision_prob = 2.0**-self.bits
        match_prob = collision_prob + (1 - collision_prob) * threshold
        std_error = math.sqrt(match_prob * (1 - match_prob) / self.minima) / (
            1 - collision_prob
        )
        return self.estimate(left, right) >= threshold - _MARGIN * std_error
