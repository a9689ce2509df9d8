"""Tests for MinHash near-duplicate groups against a brute-force pairwise comparison of shingle sets."""

from itertools import combinations
from random import Random

import pytest
from pyspark.sql.functions import col

from paytide.llm import definitions, near_duplicates, queries
from paytide.llm.components import connected_components
from paytide.llm.minhash import MinHash
from paytide.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    replace_random_words,
    assign_shuffled_ids,
    prose,
    table,
)
from tests.support.compare import assert_same_rows


def shingles(text: str | None) -> set:
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def groups(rows: list[tuple]) -> list[tuple]:
    shingles_by_id = {doc_id: shingles(text) for doc_id, text in rows}
    group_by_id = {doc_id: {doc_id} for doc_id in shingles_by_id}
    for left_id, right_id in combinations(shingles_by_id, 2):
        overlap = len(shingles_by_id[left_id] & shingles_by_id[right_id])
        if overlap and 100 * overlap >= 75 * (
            len(shingles_by_id[left_id]) + len(shingles_by_id[right_id]) - overlap
        ):
            merged = group_by_id[left_id] | group_by_id[right_id]
            group_by_id.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingles_by_id[doc_id]), min(group), min(group) == doc_id)
        for doc_id, group in group_by_id.items()
    ]


def make_near_duplicate_rows() -> list[tuple]:
    """Build near-threshold duplicates, a transitive chain, texts sharing a passage, and a pair exactly at the threshold."""
    chain_words = prose(1, 700).split()
    long_text = prose(2, 100_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        long_text,
        replace_random_words(long_text, 0, 900),
    ]
    texts += [prose(3, 34), prose(3, 44), prose(4, 33), prose(4, 44)]
    texts += [replace_random_words(prose(5 + n % 3, 120), n, n % 7) for n in range(210)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 600, 12)]
    texts += [f"{prose(9, 70)} {prose(100 + n, 6 + n % 30)}" for n in range(90)]
    return assign_shuffled_ids(texts)


def test_groups_match_brute_force(spark):
    assert_same_rows(
        find_near_duplicates(table(spark, make_near_duplicate_rows())),
        groups(make_near_duplicate_rows()),
    )


def test_second_pass_finds_edges_missed_by_first_pass(spark, monkeypatch):
    first_pass = near_duplicates._links_with_centres
    monkeypatch.setattr(
        near_duplicates,
        "_links_with_centres",
        lambda *args: first_pass(*args).filter("node % 3 = 0"),
    )
    assert_same_rows(
        find_near_duplicates(table(spark, make_near_duplicate_rows())),
        groups(make_near_duplicate_rows()),
    )


@pytest.mark.parametrize("bits", [1, 2, 8])
def test_jaccard_estimates_correct_for_random_collisions(spark, bits):
    minhash = MinHash(bands=256, bits=bits)
    base_text = prose(0, 400)
    texts = [
        base_text,
        replace_random_words(base_text, 1, 10),
        replace_random_words(base_text, 2, 40),
        prose(3, 400),
    ]
    signatures = minhash.sketch([text.encode() for text in texts])[
        "signature"
    ].to_pylist()
    pairs_df = spark.createDataFrame(
        [(signatures[0], other) for other in signatures], "a array<long>, b array<long>"
    )
    exact_jaccard = [
        len(shingles(base_text) & shingles(text))
        / len(shingles(base_text) | shingles(text))
        for text in texts
    ]
    estimates = [
        row[0]
        for row in pairs_df.select(minhash.estimate(col("a"), col("b"))).collect()
    ]
    assert estimates == pytest.approx(exact_jaccard, abs=0.09)


def test_path_and_star_graphs_form_two_connected_components(spark):
    path = Random(0).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((500, leaf) for leaf in range(300, 700)),
        (900, 900),
    ]
    expected = [
        *((node, 0) for node in range(1, 200)),
        *((node, 300) for node in range(301, 700)),
    ]
    assert_same_rows(
        connected_components(spark.createDataFrame(edges, "a long, b long")), expected
    )


def test_handles_null_and_duplicate_ids(spark):
    text = prose(0, 100)
    documents = table(
        spark,
        [
            (None, text),
            (2, text),
            (2, text),
            (3, replace_random_words(text, 1, 1)),
            (4, None),
            (5, None),
        ],
    )
    expected = [
        (None, 96, None, True),
        *[(2, 96, 2, True)] * 2,
        (3, 96, 2, False),
        (4, 0, 4, True),
        (5, 0, 5, True),
    ]
    assert_same_rows(find_near_duplicates(documents), expected)
    assert_same_rows(
        drop_near_duplicates(documents), documents.filter("doc_id IS DISTINCT FROM 3")
    )


def test_handles_empty_input(spark):
    assert find_near_duplicates(table(spark, [])).count() == 0


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.near_duplicates(spark, sample_dir),
        sample_dir,
        definitions.NEAR_DUPLICATES_SQL,
    )
