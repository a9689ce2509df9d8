"""Tests for applying revisions to a stored series."""

from datetime import datetime

import pytest

from paytide.jobs import revisions as jobs
from paytide.operators.revisions import figures_as_of, revision_history
from tests.support.awkward import make_edge_case_feeds
from tests.support.builders import feed, make_figure_rows, month
from tests.support.compare import assert_same_rows, column


def make_revision(
    revision_id: int, month_index: int | None, volume: int | None
) -> tuple:
    """Build a synthetic revision row, received on day ``revision_id``. A null volume marks a delete."""
    return (
        revision_id,
        1,
        None if month_index is None else month(month_index),
        datetime(2025, 1, revision_id),
        volume is None,
        10,
        volume,
        volume,
    )


@pytest.fixture
def location(spark, tmp_path) -> str:
    return jobs.create_series(
        feed(spark, "monthly_figures", make_figure_rows([100] * 5, [100] * 5)),
        str(tmp_path),
    ).root


def read_growth(store):
    return jobs.read_active_series(store).select(
        "report_month", "volume_mom_pct", "revision_id"
    )


def test_apply_revisions_counts_changes_and_ignores_duplicate_and_stale_revisions(
    spark, location
):
    revisions = [
        make_revision(5, 1, None),
        make_revision(6, 2, 200),
        make_revision(7, 5, 150),
        make_revision(8, None, 1),
        make_revision(9, 9, None),
    ]
    expected = [
        (month(0), None, None),
        (month(2), 100.0, 6),
        (month(3), -50.0, None),
        (month(4), 0.0, None),
        (month(5), 50.0, 7),
    ]

    store = jobs.apply_revisions(feed(spark, "monthly_revisions", revisions), location)
    assert_same_rows(read_growth(store), expected)
    assert store.notes[jobs.LATEST_CHANGES] == {
        "rows": 5,
        "inserted": 1,
        "updated": 1,
        "deleted": 1,
        "recomputed": 1,
    }

    stale_revisions = [
        make_revision(1, 1, 1),
        make_revision(2, 2, 1),
        make_revision(3, 9, 1),
    ]
    store = jobs.apply_revisions(
        feed(spark, "monthly_revisions", revisions[2:4] + stale_revisions), location
    )
    assert_same_rows(read_growth(store), expected)
    assert store.notes[jobs.LATEST_CHANGES]["rows"] == 0
    assert_same_rows(
        store.read(jobs.REJECTED_REVISIONS).select("revision_id", "reject_reason"),
        [(8, "no_month")],
    )


def test_append_new_months_is_insert_only_and_idempotent(spark, location):
    revisions_df = feed(
        spark,
        "monthly_revisions",
        [make_revision(1, 4, 1), make_revision(2, 5, 110), make_revision(3, 5, 999)],
    )
    assert (
        jobs.append_new_months(revisions_df, location).notes[jobs.LATEST_CHANGES][
            "inserted"
        ]
        == 1
    )
    store = jobs.append_new_months(revisions_df, location)
    assert store.read(jobs.LATEST_CHANGES).isEmpty()
    assert_same_rows(
        read_growth(store).filter("volume_mom_pct != 0"), [(month(5), 10.0, 2)]
    )


def test_revision_history_supports_point_in_time_queries(spark):
    revisions_df = feed(
        spark, "monthly_revisions", [make_revision(2, 0, 7), make_revision(4, 0, None)]
    )
    history_df = revision_history(
        feed(spark, "monthly_figures", make_figure_rows([5])), revisions_df
    )
    volumes = [
        column(figures_as_of(history_df, datetime(2025, 1, day)), "volume_mn")
        for day in (1, 2, 4)
    ]
    assert volumes == [[5], [7], []]


@pytest.mark.parametrize("max_per_task", [1, 6])
def test_splitting_skewed_months_does_not_change_history(spark, max_per_task):
    feeds = make_edge_case_feeds()
    hot_key_rows = [
        (
            1000 + i,
            1,
            month(0),
            datetime(2025, 1, 1 + i // 25),
            False,
            5,
            i // 20 % 2,
            1,
        )
        for i in range(70)
    ]
    figures_df = feed(spark, "monthly_figures", feeds["monthly_figures"])
    revisions_df = feed(
        spark,
        "monthly_revisions",
        feeds["monthly_revisions"][:60] + hot_key_rows + hot_key_rows[:5],
    )
    assert_same_rows(
        revision_history(figures_df, revisions_df, max_per_task),
        revision_history(figures_df, revisions_df),
    )
