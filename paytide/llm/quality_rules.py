"""Filter out short or repetitive documents, detecting repeats with a word-level suffix array."""

from dataclasses import dataclass
from functools import partial

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from paytide.llm.staging import exclude_documents
from paytide.llm.suffix_array import covered, find_maximal_repeats
from paytide.llm.text import (
    UTF8_CONTINUATION_BYTES,
    WHITESPACE_BYTES,
    WordBatch,
    map_text_chunks,
    sizes_to_offsets,
    reduce_segments,
    mix64,
)

SYMBOLS = b"#*$%&|<>"

_METRICS_SCHEMA = """
    n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long,
    n_passages long, n_passage_words long, longest_repeat long
"""


@dataclass(frozen=True)
class QualityRules:
    """Per-document thresholds. Lengths are in words, and percentages are relative to the word count.

    Short *phrases* recur in any prose, so they may cover much of a document. A repeated *passage* is
    too long to occur by chance, so it has a stricter threshold.
    """

    min_words: int = 50
    phrase_words: int = 3
    max_phrase_percent: int = 50
    passage_words: int = 8
    max_passage_percent: int = 40
    max_repeat_words: int = 200


def evaluate_quality_rules(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Compute quality metrics and pass/fail flags over each document's full text, without a shuffle.

    Words are split on ASCII whitespace and compared case-sensitively. Returns ``doc_id`` and:

    - ``n_words``, ``word_chars`` (code points in words) and ``n_symbols`` (characters in ``SYMBOLS``);
    - ``n_dup_lines``: non-blank lines that duplicate an earlier line;
    - ``n_repeat_words`` and ``n_passage_words``: words covered by any occurrence of a repeated phrase
      or passage, including the first;
    - ``n_passages``: occurrences of maximal repeated passages, and ``longest_repeat``;
    - ``base_failed``: too few words, or too many in repeated phrases;
    - ``kept``: not ``base_failed``, and within the passage and longest-repeat thresholds.

    Rows are evaluated independently, including those with a null or duplicate id. Null or empty text
    has all-zero metrics and fails. Memory scales with the longest text. Empty input returns no rows.
    """
    metrics_df = map_text_chunks(
        documents, partial(_compute_quality_metrics, rules=rules), _METRICS_SCHEMA
    )
    n_words = col("n_words")
    base_failed = (n_words < rules.min_words) | (
        100 * col("n_repeat_words") > rules.max_phrase_percent * n_words
    )
    within_passage_limit = (
        100 * col("n_passage_words") <= rules.max_passage_percent * n_words
    )
    passes_rules = (
        ~base_failed
        & within_passage_limit
        & (col("longest_repeat") <= rules.max_repeat_words)
    )
    return metrics_df.withColumns({"base_failed": base_failed, "kept": passes_rules})


def drop_low_quality(
    documents: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Return the passing rows with all their columns. If a row fails, all rows with its id are dropped."""
    return exclude_documents(
        documents, evaluate_quality_rules(documents, rules).filter(~col("kept"))
    )


def _compute_quality_metrics(
    texts: list[bytes], rules: QualityRules
) -> dict[str, object]:
    words = WordBatch(texts)
    offsets = sizes_to_offsets(words.counts + 1)
    # Salt the word hashes and end sentinel per text, so one suffix array can serve the whole chunk.
    salts = np.repeat(mix64(np.arange(len(texts), dtype=np.uint64)), words.counts + 1)
    repeat_lengths = find_maximal_repeats(
        np.insert(words.hashes(), words.bounds[1:], 0) + salts
    )
    return {
        "n_words": words.counts,
        "word_chars": [
            len(text.translate(None, WHITESPACE_BYTES + UTF8_CONTINUATION_BYTES))
            for text in texts
        ],
        "n_symbols": [len(text) - len(text.translate(None, SYMBOLS)) for text in texts],
        "n_dup_lines": [_count_duplicate_lines(text) for text in texts],
        "n_repeat_words": reduce_segments(
            np.add, covered(repeat_lengths, rules.phrase_words), offsets
        ),
        "n_passages": reduce_segments(
            np.add, repeat_lengths >= rules.passage_words, offsets
        ),
        "n_passage_words": reduce_segments(
            np.add, covered(repeat_lengths, rules.passage_words), offsets
        ),
        "longest_repeat": reduce_segments(np.maximum, repeat_lengths, offsets),
    }


def _count_duplicate_lines(text: bytes) -> int:
    lines = [line for line in text.split(b"\n") if line.strip()]
    return len(lines) - len(set(lines))
