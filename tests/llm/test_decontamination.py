"""Tests for winnowing-based decontamination against a brute-force comparison of all windows."""

import re
from random import Random

import pytest

from paytide.llm import definitions, queries
from paytide.llm.decontamination import (
    WinnowingParams,
    drop_contaminated,
    find_contamination,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    assert_matches_sql,
    assign_shuffled_ids,
    prose,
    table,
)
from tests.support.compare import assert_same_rows


def tokenize(text: str | None) -> list[bytes]:
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def expected_overlap(doc_id: int, text: str | None, items: list[tuple]) -> tuple:
    item_ids_by_window = {}
    for item_id, item_text in items:
        item_words = tokenize(item_text)
        for start in range(max(len(item_words) - 9, 1) if item_words else 0):
            item_ids_by_window.setdefault(
                tuple(item_words[start : start + 10]), set()
            ).add(item_id)
    words = tokenize(text)
    matched_positions = set()
    matched_item_ids = set()
    for width in {len(window) for window in item_ids_by_window}:
        for start in range(len(words) - width + 1):
            if item_ids := item_ids_by_window.get(tuple(words[start : start + width])):
                matched_positions.update(range(start, start + width))
                matched_item_ids |= item_ids
    return (
        doc_id,
        len(words),
        len(matched_positions),
        sorted(matched_item_ids - {None}),
        bool(matched_positions),
    )


@pytest.mark.parametrize("gram_words", [1, 6, 10])
def test_finds_all_shared_windows_without_false_positives(spark, gram_words):
    rng = Random(1)
    items = [(n, prose(n, n + 1, 4 if n % 2 else 1000)) for n in range(1, 30)]
    items += [(40, None), (41, "?!"), (42, "Tick " * 12), (43, "one")]
    items += [items[20], (None, prose(50, 14)), (20, prose(51, 11))]
    texts = [
        *EDGE_CASE_TEXTS,
        *(prose(100 + n, 300, 4) for n in range(8)),
        prose(7, 100_000) + " " + prose(28, 29, 1000),
    ]
    for n, (_, item_text) in enumerate(items * 3):
        item_words = (item_text or "").split()
        start = rng.randrange(len(item_words) // 2 + 1)
        texts.append(
            f"{prose(n, n % 4)} {', '.join(item_words[start : start + 9 + n % 4]).upper()} {prose(-n, n % 3)}"
        )
    rows = [
        *assign_shuffled_ids(texts),
        (None, "one"),
        (5, "one two"),
        (5, "one two"),
        (5, "two"),
    ]
    result = find_contamination(
        table(spark, rows),
        table(spark, items, "item_id text"),
        WinnowingParams(10, gram_words),
    )
    assert_same_rows(
        result.drop("spans"), [expected_overlap(*row, items) for row in rows]
    )


def test_extends_matches_to_full_spans_and_drops_contaminated_documents(spark):
    item_words = prose(1, 40).split()
    text = " ".join(
        [
            prose(2, 5),
            *item_words[3:30],
            prose(3, 7),
            *item_words[:9],
            "gap",
            *item_words[30:],
        ]
    )
    documents = table(spark, [(1, text), (2, prose(4, 50))])
    benchmark = table(spark, [(7, " ".join(item_words))], "item_id text")
    spans = dict(
        find_contamination(documents, benchmark).select("doc_id", "spans").collect()
    )
    assert spans == {1: [(5, 32), (49, 59)], 2: []}
    assert_same_rows(
        drop_contaminated(documents, benchmark), documents.filter("doc_id = 2")
    )


def test_handles_empty_tables(spark):
    assert (
        find_contamination(
            table(spark, []), table(spark, [(1, "a b")], "item_id text")
        ).count()
        == 0
    )
    result = find_contamination(
        table(spark, [(1, "a b")]), table(spark, [], "item_id text")
    )
    assert_same_rows(result, [(1, 2, 0, [], [], False)])


def test_query_matches_reference_sql(spark, sample_dir):
    assert_matches_sql(
        queries.benchmark_overlap(spark, sample_dir),
        sample_dir,
        definitions.BENCHMARK_OVERLAP_SQL,
    )
