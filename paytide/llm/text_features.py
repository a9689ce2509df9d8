"""Language-agnostic document features for distinguishing prose from low-quality text."""

import numpy as np
import zstandard

from paytide.llm.text import (
    UTF8_CONTINUATION_BYTES,
    WordBatch,
    ngram_hashes,
    reduce_segments,
    run_start_mask,
)

_CHARACTER_CLASSES = {
    "lower_case": b"abcdefghijklmnopqrstuvwxyz",
    "upper_case": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "non_ascii": bytes(range(0xC0, 0x100)),
    "digit": b"0123456789",
    "space": b" \t\r",
    "line_break": b"\n",
    "full_stop": b".",
    "comma": b",;:",
    "exclamation": b"!?",
    "quote": b"\"'()-",
    "symbol": b"#*$%&@^~+=_",
    "markup": b"|<>{}[]/\\`",
}
_CONTINUATION_CLASS = len(_CHARACTER_CLASSES)
_CLASS_COUNT = _CONTINUATION_CLASS + 2
_CLASS_BY_BYTE = {
    byte: class_id
    for class_id, members in enumerate(
        [*_CHARACTER_CLASSES.values(), UTF8_CONTINUATION_BYTES]
    )
    for byte in members
}
_BYTE_CLASS_TABLE = bytes(
    _CLASS_BY_BYTE.get(byte, _CLASS_COUNT - 1) for byte in range(256)
)
_IS_LETTER = np.isin(
    np.arange(_CLASS_COUNT), [*b"aA\xc3\x80".translate(_BYTE_CLASS_TABLE)]
)

FEATURE_NAMES = (
    *(f"{name}_share" for name in _CHARACTER_CLASSES),
    "log_words",
    "mean_word_length",
    "word_length_spread",
    "short_word_share",
    "long_word_share",
    "letter_first_share",
    "letter_last_share",
    "vocabulary_growth",
    "top_word_share",
    "stutter_share",
    "repeated_pair_share",
    "repeated_phrase_share",
    "log_words_per_line",
    "repeated_line_share",
    "finished_line_share",
    "compression_ratio",
)


def extract_text_features(texts: list[bytes]) -> np.ndarray:
    """Return one feature row per UTF-8 text, in ``FEATURE_NAMES`` order. All values are finite, even for empty text."""
    words = WordBatch(texts)
    byte_classes = np.frombuffer(words.data.translate(_BYTE_CLASS_TABLE), np.uint8)
    hashes = words.hashes()
    n_words = np.maximum(words.counts, 1)

    def mean_per_text(values: np.ndarray) -> np.ndarray:
        return reduce_segments(np.add, values, words.bounds) / n_words

    classes_by_text = (
        np.frombuffer(text.translate(_BYTE_CLASS_TABLE), np.uint8) for text in texts
    )
    class_counts = np.array(
        [
            np.bincount(class_ids, minlength=_CLASS_COUNT)
            for class_ids in classes_by_text
        ]
    )
    n_code_points = np.maximum(
        class_counts.sum(axis=1) - class_counts[:, _CONTINUATION_CLASS], 1
    )
    n_distinct_words, top_word_count = _ngram_counts(words, hashes, 1)
    lines_by_text = [
        [line for line in map(bytes.strip, text.split(b"\n")) if line] for text in texts
    ]
    n_lines = np.maximum([len(lines) for lines in lines_by_text], 1)
    compress = zstandard.ZstdCompressor(level=1).compress
    features = {
        f"{name}_share": class_counts[:, class_id] / n_code_points
        for class_id, name in enumerate(_CHARACTER_CLASSES)
    } | {
        "log_words": np.log1p(words.counts),
        "mean_word_length": mean_per_text(words.lengths),
        "word_length_spread": np.sqrt(
            np.maximum(
                mean_per_text(words.lengths**2) - mean_per_text(words.lengths) ** 2, 0
            )
        ),
        "short_word_share": mean_per_text(words.lengths <= 3),
        "long_word_share": mean_per_text(words.lengths > 20),
        "letter_first_share": mean_per_text(_IS_LETTER[byte_classes[words.begins]]),
        "letter_last_share": mean_per_text(
            _IS_LETTER[byte_classes[words.begins + words.lengths - 1]]
        ),
        "vocabulary_growth": np.log1p(n_distinct_words) / np.log1p(n_words),
        "top_word_share": top_word_count / n_words,
        "stutter_share": mean_per_text(
            (hashes == np.roll(hashes, -1)) & (words.remaining() > 1)
        ),
        "repeated_pair_share": (
            np.maximum(words.counts - 1, 0) - _ngram_counts(words, hashes, 2)[0]
        )
        / n_words,
        "repeated_phrase_share": (
            np.maximum(words.counts - 4, 0) - _ngram_counts(words, hashes, 5)[0]
        )
        / n_words,
        "log_words_per_line": np.log1p(words.counts / n_lines),
        "repeated_line_share": [len(lines) - len(set(lines)) for lines in lines_by_text]
        / n_lines,
        "finished_line_share": [
            sum(line[-1] in b'.!?"' for line in lines) for lines in lines_by_text
        ]
        / n_lines,
        "compression_ratio": [
            min(len(compress(text)) / (len(text) + 1), 1) for text in texts
        ],
    }
    return np.column_stack([features[name] for name in FEATURE_NAMES])


def _ngram_counts(
    words: WordBatch, hashes: np.ndarray, ngram_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's number of distinct word n-grams and the count of its most frequent one."""
    ngram_starts = np.flatnonzero(words.remaining() >= ngram_size)
    text_id_bits = len(words.counts).bit_length()
    text_ids = words.owners()[ngram_starts]
    keys = np.sort(
        text_ids.astype(np.uint64) << 64 - text_id_bits
        | ngram_hashes(hashes, ngram_size)[ngram_starts] >> text_id_bits
    )
    run_starts = np.flatnonzero(run_start_mask(keys))
    offsets = np.searchsorted(text_ids[run_starts], np.arange(len(words.bounds)))
    return np.diff(offsets), reduce_segments(
        np.maximum, np.diff(run_starts, append=len(keys)), offsets
    )
