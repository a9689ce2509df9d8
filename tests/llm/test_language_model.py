"""Tests for the sharded n-gram automaton against a per-token reference implementation of the smoothing formula."""

import json
import math
import subprocess
import sys
import zlib
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from paytide.llm import queries
from paytide.llm.automaton import SmoothingParams
from paytide.llm.language_model import score_documents
from paytide.llm.text import encode_varints, decode_varints
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assign_shuffled_ids,
    prose,
    read_stored_rows,
    table,
)
from tests.support.compare import assert_same_rows

# Scores 300 MB of synthetic text in a single partition. Each text is one of 100 distinct 10,000-character words.
SMALL_HEAP_JOB = """
import json
from pyspark.sql import SparkSession, functions as F
from paytide.llm.language_model import score_documents

settings = {"spark.driver.memory": "512m", "spark.sql.shuffle.partitions": "8", "spark.ui.enabled": "false"}
spark = SparkSession.builder.master("local[1]").config(map=settings).getOrCreate()
texts = spark.range(30_000, numPartitions=1).selectExpr("id AS doc_id", "repeat(string(1000 + id % 100), 2500) AS text")
scored = score_documents(texts, F.lit(True))
print(json.dumps(scored.groupBy("n_tokens", "n_known", "train_tokens", "base_score", "score").count().collect()))
"""


def expected_scores(rows: list[tuple], is_training, order: int) -> list[tuple]:
    def extract_ngrams(text: str | None) -> list[tuple]:
        tokens = ["begin", *(text or "").encode().lower().split(), "end"]
        return [
            tuple(tokens[max(i + 1 - order, 0) : i + 1]) for i in range(1, len(tokens))
        ]

    train_ngrams = [
        ngram
        for doc_id, text in rows
        if is_training(doc_id)
        for ngram in extract_ngrams(text)
    ]
    all_order_ngrams = [
        ngram[start:] for ngram in train_ngrams for start in range(len(ngram))
    ]
    ngram_counts = Counter(all_order_ngrams)
    context_counts = Counter(ngram[:-1] for ngram in all_order_ngrams)
    vocab_size = sum(len(ngram) == 1 for ngram in ngram_counts)

    def compute_probability(ngram: tuple) -> float:
        if len(ngram) == 1:
            return (ngram_counts[ngram] + 0.1) / (
                context_counts[()] + 0.1 * (vocab_size + 1)
            )
        weight = 10 * math.sqrt(context_counts[ngram[:-1]] + 1)
        return (ngram_counts[ngram] + weight * compute_probability(ngram[1:])) / (
            context_counts[ngram[:-1]] + weight
        )

    return [
        (
            doc_id,
            not is_training(doc_id),
            len(doc_ngrams := extract_ngrams(text)),
            sum(ngram_counts[ngram[-1:]] > 0 for ngram in doc_ngrams),
            context_counts[()],
            sum(math.log10(compute_probability(ngram[-1:])) for ngram in doc_ngrams),
            sum(math.log10(compute_probability(ngram)) for ngram in doc_ngrams),
        )
        for doc_id, text in rows
    ]


@pytest.mark.parametrize("order", [1, 2, 4])
def test_scores_match_reference_across_blocks_and_shards(spark, order):
    rows = assign_shuffled_ids(
        [
            *EDGE_CASE_TEXTS * 2,
            prose(0, 20_000, 30),
            *(prose(n, n, 6) for n in range(60)),
        ]
    )
    rows += [*rows[-6:], (None, "w1 w2")]
    scored_df = score_documents(
        table(spark, rows), col("doc_id") % 3 != 0, SmoothingParams(order), 300, 9000
    )
    expected = expected_scores(
        rows, lambda doc_id: doc_id is not None and doc_id % 3 != 0, order
    )
    assert_same_rows(scored_df.drop("perplexity"), expected, tolerance=1e-7)


def test_scores_large_partition_with_small_heap():
    repo_root = Path(__file__).parents[2]
    job = subprocess.run(
        [sys.executable, "-c", SMALL_HEAP_JOB],
        cwd=repo_root,
        capture_output=True,
        text=True,
        timeout=600,
    )
    assert job.returncode == 0, job.stderr
    _, _, *expected = expected_scores(
        [(n, f"w{n % 100}") for n in range(30_000)], lambda doc_id: True, 3
    )[0]
    assert json.loads(job.stdout.splitlines()[-1]) == [
        pytest.approx([*expected, 30_000], abs=1e-7)
    ]


def test_varints_round_trip_and_small_values_use_one_byte():
    boundary_values = [2**bits + offset for bits in range(1, 63) for offset in (-1, 0)]
    encoded = encode_varints(
        np.array([0, 1, 127, 2**63 - 1, *boundary_values]),
        np.array([3, 0, 1, len(boundary_values)]),
    )
    assert [len(chunk) for chunk in encoded.to_pylist()[:3]] == [3, 0, 9]
    assert decode_varints(encoded.take([2, 0, 1, 3])).tolist() == [
        2**63 - 1,
        0,
        1,
        127,
        *boundary_values,
    ]


def test_word_order_affects_score(spark):
    phrase = "the cat sat on the mat"
    rows = [
        (0, phrase),
        (1, "mat the on sat cat the"),
        *((n, phrase) for n in range(2, 60)),
    ]
    fluent, shuffled = (
        score_documents(table(spark, rows), col("doc_id") > 1).orderBy("doc_id").take(2)
    )
    assert fluent.base_score == pytest.approx(shuffled.base_score)
    assert shuffled.score < fluent.base_score < fluent.score


def test_handles_empty_training_set_and_empty_input(spark):
    scored_df = score_documents(table(spark, [(1, "a b"), (2, None)]), lit(False))
    assert_same_rows(
        scored_df,
        [(1, True, 3, 0, 0, 0.0, 0.0, 1.0), (2, True, 1, 0, 0, 0.0, 0.0, 1.0)],
    )
    assert score_documents(table(spark, []), lit(True)).count() == 0


def test_sample_scores_match_reference_and_beat_unigram_baseline_on_held_out_texts(
    spark, sample_dir
):
    scored_rows = (
        queries.language_model_scores(spark, sample_dir).drop("perplexity").collect()
    )
    rows = read_stored_rows(sample_dir, "documents", "doc_id", "text")
    assert_same_rows(
        scored_rows,
        expected_scores(rows, lambda doc_id: zlib.crc32(b"%d" % doc_id) % 10 != 0, 3),
        tolerance=1e-7,
    )
    assert sum(row.score - row.base_score for row in scored_rows if row.held_out) > 0
