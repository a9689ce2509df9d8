"""Tests for repetition metrics against a brute-force n-gram count."""

import re
from collections import Counter

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from paytide.llm import queries
from paytide.llm.quality_rules import drop_low_quality, evaluate_quality_rules
from paytide.llm.suffix_array import build_lcp_array, build_suffix_array
from paytide.llm.text import WORD_PATTERN
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assign_shuffled_ids,
    prose,
    read_stored_rows,
    table,
)
from tests.support.compare import assert_same_rows

METRIC_COLUMNS = "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words n_passage_words".split()


def count_repeated_words(words: list[str], ngram_size: int) -> int:
    ngrams = [
        tuple(words[start : start + ngram_size])
        for start in range(len(words) - ngram_size + 1)
    ]
    counts = Counter(ngrams)
    return len(
        {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(ngram_size)
        }
    )


def expected_metrics(doc_id: int, text: str | None) -> tuple:
    text = text or ""
    words = re.findall(WORD_PATTERN, text)
    lines = [line for line in text.split("\n") if re.search(WORD_PATTERN, line)]
    counts = (
        len(words),
        len("".join(words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        count_repeated_words(words, 3),
        count_repeated_words(words, 8),
    )


@settings(deadline=None)
@given(st.lists(st.integers(1, 3), max_size=60))
def test_suffix_and_lcp_arrays_match_brute_force(symbols):
    symbols = [*symbols, 0]
    suffix_order, steps = build_suffix_array(np.array(symbols))
    suffixes = [symbols[start:] for start in suffix_order]
    assert suffixes == sorted(symbols[start:] for start in range(len(symbols)))
    expected_lcp = [
        [a == b for a, b in zip(*pair)].index(False)
        for pair in zip(suffixes, suffixes[1:])
    ]
    assert build_lcp_array(suffix_order, steps).tolist() == expected_lcp


def test_metrics_match_brute_force_for_edge_case_long_and_duplicate_rows(spark):
    rows = assign_shuffled_ids(
        [
            *EDGE_CASE_TEXTS,
            "#a* <b> | $%&",
            prose(0, 150_000, 60),
            *(prose(n, 80, n) for n in range(1, 12)),
        ]
    )
    rows += [rows[-1], (None, "no id here")]
    assert_same_rows(
        evaluate_quality_rules(table(spark, rows)).select(METRIC_COLUMNS),
        [expected_metrics(*row) for row in rows],
    )


def test_each_threshold_rejects_independently(spark):
    texts = {
        1: prose(1, 50),
        2: prose(2, 49),
        3: " ".join(f"buy it now w{n}" for n in range(30)),
        4: " ".join([prose(4, 22), prose(5, 56), prose(4, 22)]),
        5: " ".join([prose(6, 201), prose(7, 3000), prose(6, 201)]),
        6: " ".join([prose(6, 200), prose(7, 3000), prose(6, 200)]),
    }
    documents = table(spark, list(texts.items()))
    assert_same_rows(
        evaluate_quality_rules(documents).select(
            "doc_id", "n_passages", "longest_repeat", "base_failed", "kept"
        ),
        [
            (1, 0, 0, False, True),
            (2, 0, 0, True, False),
            (3, 0, 3, True, False),
            (4, 2, 22, False, False),
            (5, 2, 201, False, False),
            (6, 2, 200, False, True),
        ],
    )
    assert_same_rows(drop_low_quality(documents), documents.filter("doc_id IN (1, 6)"))


def test_empty_input(spark):
    assert (
        evaluate_quality_rules(table(spark, [])).count()
        == drop_low_quality(table(spark, [])).count()
        == 0
    )


def test_sample_metrics_match_and_good_documents_pass_unless_base_rules_fail(
    spark, sample_dir
):
    result_df = queries.quality_rules(spark, sample_dir)
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        result_df.select(METRIC_COLUMNS), [expected_metrics(*row) for row in rows]
    )
    labels = dict(read_stored_rows(sample_dir, "labels", "doc_id", "quality"))
    assert all(
        row.kept != row.base_failed
        for row in result_df.collect()
        if labels.get(row.doc_id)
    )
