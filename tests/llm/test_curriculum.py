"""Tests for source mixing: targets, document repeats and training positions."""

import numpy as np
import pytest

from paytide.llm import queries
from paytide.llm.curriculum import mix_sources, plan_mix
from tests.llm.corpora import EDGE_CASE_TEXTS, prose, read_stored_rows, table
from tests.support.compare import assert_same_rows, get_physical_plan

DOCUMENT_COLUMNS = "doc_id source text"


def corpus(**doc_counts_by_source: int) -> list[tuple]:
    sources = [
        source for source, count in doc_counts_by_source.items() for _ in range(count)
    ]
    return [
        (n, None if source == "null" else source, prose(n, 10))
        for n, source in enumerate(sources)
    ]


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # Weights are 1, 2, 3 and 1. "é" hits its cap immediately, and "a" only after receiving part of that excess.
    plan = plan_mix(
        table(spark, corpus(Z=500, a=110, é=10, null=380), DOCUMENT_COLUMNS)
    )
    totals = plan.groupBy("source", "source_size", "target").sum("taken")
    targets = [
        ("Z", 5000, 3200),
        ("a", 1100, 3300),
        ("é", 100, 300),
        (None, 3800, 3200),
    ]
    assert_same_rows(
        totals,
        [(source, size, float(target), target) for source, size, target in targets],
    )


def test_positions_follow_inverse_cdf_of_schedule(spark):
    schedule_by_source = {
        "rising": [0.0, 2.0],
        "gap": [4.0, 0.0, 0.0, 2.0],
        "steady": [2.0],
        "off": [0.0, 0.0],
    }
    schedules = spark.createDataFrame(
        list(schedule_by_source.items()), "source string, schedule array<double>"
    )
    documents = table(
        spark,
        corpus(rising=100, gap=60, steady=160, off=40, unlisted=40),
        DOCUMENT_COLUMNS,
    )
    plan = plan_mix(documents, schedules).collect()
    assert {row.source for row in plan if row.taken} == {"rising", "gap", "steady"}
    times = np.linspace(0, 1, 100_001)
    for source, num_samples in (("rising", 100), ("gap", 100), ("steady", 200)):
        cumulative_weight = np.cumsum(
            np.interp(
                times,
                np.linspace(0, 1, len(schedule_by_source[source])),
                schedule_by_source[source],
            )
        )
        expected = times[
            np.searchsorted(
                cumulative_weight / cumulative_weight[-1],
                (np.arange(num_samples) + 0.5) / num_samples,
            )
        ]
        positions = sorted(
            position
            for row in plan
            if row.source == source
            for position in row.positions
        )
        assert positions == pytest.approx(expected, abs=1e-4)


def test_mix_returns_planned_rows_in_order_regardless_of_partitioning(spark):
    rows = [
        *corpus(a=60, b=20, c=15),
        *((200 + n, "b", text) for n, text in enumerate(EDGE_CASE_TEXTS)),
    ]
    rows += [
        rows[90],
        (None, "c", "no id"),
        (300, "wordless", None),
        (301, "a", prose(0, 100_000)),
    ]
    documents = table(spark, rows, DOCUMENT_COLUMNS)
    plan = plan_mix(table(spark, rows[::-1], DOCUMENT_COLUMNS).repartition(5)).collect()
    expected_sizes = [
        (doc_id, len((text or "").encode().split())) for doc_id, _, text in rows
    ]
    assert_same_rows([(row.doc_id, row.size) for row in plan], expected_sizes)

    mixed_df = mix_sources(documents)
    assert mixed_df.columns == documents.columns
    expected_order = sorted(
        (position, row.draw, row.doc_id) for row in plan for position in row.positions
    )
    assert [row.doc_id for row in mixed_df.collect()] == [
        doc_id for *_, doc_id in expected_order
    ]


def test_shuffles_texts_once_for_join_and_once_for_sort(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    physical_plan = get_physical_plan(
        mix_sources(table(session, corpus(a=9), DOCUMENT_COLUMNS))
    )
    assert (
        physical_plan.count("Exchange hashpartitioning"),
        physical_plan.count("Exchange rangepartitioning"),
    ) == (2, 1)


def test_handles_empty_input_and_null_text(spark):
    assert mix_sources(table(spark, [], DOCUMENT_COLUMNS)).count() == 0
    assert_same_rows(
        plan_mix(table(spark, [(1, None, None)], DOCUMENT_COLUMNS)).drop("draw"),
        [(1, 0, 0, 0.0, 0, None, [])],
    )


def test_sample_sources_are_within_half_a_document_of_target(spark, sample_dir):
    source_by_doc_id = dict(
        read_stored_rows(sample_dir, "documents", "doc_id", "source")
    )
    rows_by_source = {}
    for row in queries.source_mix(spark, sample_dir).collect():
        rows_by_source.setdefault(source_by_doc_id.pop(row.doc_id), []).append(row)
        assert row.taken in (0, row.size, 2 * row.size, 3 * row.size)
    assert not source_by_doc_id
    assert sum(
        rows[0].target - rows[0].source_size for rows in rows_by_source.values()
    ) == pytest.approx(0, abs=1e-6)
    for rows in rows_by_source.values():
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2
        )
